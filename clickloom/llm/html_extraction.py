"""Extract the main text of web pages as the maximum-scoring subsequence of their words and tags.

Words have positive scores and tags negative scores, so the best contiguous region has a high text-to-markup ratio.
If an element is content with probability p, each of its words scores -log(1 - p) and each of its tags log(p).

The probabilities are learnt from labelled pages. A logistic regression predicts whether an element contains content
given that its parent does, and these conditional probabilities are multiplied from the root down. Tags, class names and
`article` markup are model features (see `html_features`), not hard rules, so the scan alone decides what is extracted.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from clickloom.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    segment_sums,
)
from clickloom.llm.fitting import logistic_loss, minimize
from clickloom.llm.html_features import extract_element_features
from clickloom.llm.html_tokens import Page, Token, parse
from clickloom.llm.tasks import map_partitions, split_batches
from clickloom.llm.texts import Texts

# Maps each feature to its contribution to the log odds.
Weights = Mapping[str, float]

MAX_TRAINING_ELEMENTS = 100_000
# Score penalty for skipping an entire element, such as an advert between two paragraphs.
SKIP_COST = 2.0

# Clip probabilities to these bounds so that no single token can dominate a page's score.
_WORD_SHARES = (1e-9, 0.99)
_TAG_SHARES = (1e-3, 1 - 1e-6)
# Logit scale factor. Word scores are always positive, so without it long, low-probability text would be extracted.
_SHARPNESS = 5
_MIN_FEATURE_USES = 4
_PENALTY = 0.6
_ITERATIONS = 150


def learn_weights(
    labelled_pages: DataFrame, max_elements: int = MAX_TRAINING_ELEMENTS
) -> Weights:
    """Fit feature weights on pages with `html` and expected `text` columns, where `text` has one block per line.

    Rows with a null in either column are dropped. At most `max_elements` elements are sampled, by hash order.
    """

    def build_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in split_batches(batches, "html"):
            pages = zip(_decode_texts(batch["html"]), _decode_texts(batch["text"]))
            examples = [example for page in pages for example in label_elements(*page)]
            yield [
                [features for features, _ in examples],
                [label for _, label in examples],
            ]

    pages_df = labelled_pages.selectExpr(
        "binary(html) AS html", "binary(text) AS text"
    ).dropna()
    examples_df = map_partitions(
        pages_df, build_examples, "features array<string>, label boolean"
    )
    sample = (
        examples_df.orderBy(xxhash64("features", "label")).limit(max_elements).toArrow()
    )
    if not len(sample):
        raise ValueError("there are no labelled pages to learn from")
    return fit_weights(sample["features"].combine_chunks(), sample["label"].to_numpy())


def label_elements(html: str, text: str) -> Iterator[tuple[list[str], bool]]:
    """Yield `(features, label)` for each element whose parent contains part of the expected `text`.

    The label is true if the element also contains part of it.
    """
    page = parse(html)
    expected_counts = Counter(" ".join(line.split()) for line in text.split("\n"))
    has_content = [False] * len(page.elements)
    for block in _blocks(page.tokens):
        # Also try matching the block without its inline elements, such as a button.
        for candidate in (block, [token for token in block if token.element.is_block]):
            if expected_counts[_get_block_text(candidate)] > 0:
                expected_counts[_get_block_text(candidate)] -= 1
                for token in candidate:
                    has_content[token.element.number] |= token.words > 0
                break
    for element in reversed(page.elements):
        has_content[element.number] |= element.number == 0 or any(
            has_content[child.number] for child in element.children
        )
    for parent, child, features in extract_element_features(page):
        if has_content[parent.number]:
            yield sorted(features), has_content[child.number]


def fit_weights(features: pa.Array, labels: np.ndarray) -> Weights:
    """Fit an L2-regularized logistic regression of `labels` on lists of `features`, dropping very rare features."""
    encoded = features.flatten().dictionary_encode()
    offsets = lengths_to_offsets(features.value_lengths().to_numpy())
    columns = encoded.indices.to_numpy().astype(np.intp)
    rows = offsets_to_segment_ids(offsets).astype(np.intp)
    feature_counts = np.bincount(columns)
    # Scale by feature frequency so that rare features converge as fast as frequent ones.
    scales = (feature_counts >= _MIN_FEATURE_USES) / np.sqrt(feature_counts + 50)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params * scales
        loss, logit_grad = logistic_loss(
            segment_sums(weights[columns], offsets), labels, np.ones(len(labels))
        )
        gradient = np.bincount(columns, logit_grad[rows]) + _PENALTY * weights
        return loss + _PENALTY / 2 * (weights @ weights), gradient * scales

    weights = minimize(objective, np.zeros(len(feature_counts)), _ITERATIONS) * scales
    return {
        name: weight
        for name, weight in zip(encoded.dictionary.to_pylist(), weights.tolist())
        if weight
    }


def extract_main_text(pages: DataFrame, weights: Weights) -> DataFrame:
    """Apply `main_text` to the `html` of each row in `pages`, returning `page_id`, `url` and `text`.

    Null or empty HTML produces empty text, long pages are not truncated, and score ties resolve to the first region.
    Null ids and duplicate rows are preserved, other columns are ignored, and empty input returns no rows.
    """
    html_df = pages.selectExpr("page_id", "url", "binary(html) AS html")

    def extract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in split_batches(batches, "html"):
            yield [
                batch["page_id"],
                batch["url"],
                [main_text(page, weights) for page in _decode_texts(batch["html"])],
            ]

    return map_partitions(
        html_df,
        extract_partition,
        html_df.selectExpr("page_id", "url", "string(html) AS text").schema,
    )


def main_text(html: str, weights: Weights) -> str:
    """Return the text of the highest-scoring region, one block per line, with whitespace collapsed in each block."""
    page = parse(html)
    open_indices = [
        token.element.opening if token.text is None else index
        for index, token in enumerate(page.tokens)
    ]
    region = [
        page.tokens[index]
        for index in best_region(score_tokens(page, weights), open_indices)
    ]
    return "\n".join(filter(None, map(_get_block_text, _blocks(region))))


def score_tokens(page: Page, weights: Weights) -> list[float]:
    """Return the score of each token. An element without words inherits its parent's content probability."""
    conditional_probs = {}
    for _, element, features in extract_element_features(page):
        logit = math.fsum([weights.get(feature, 0) for feature in features])
        conditional_probs[element.number] = (1 + math.tanh(_SHARPNESS * logit / 2)) / 2
    probs = [1.0] * len(page.elements)
    for element in page.elements:
        for child in element.children:
            probs[child.number] = probs[element.number] * conditional_probs.get(
                child.number, 1
            )
    word_scores, tag_scores = -np.log1p(-np.clip(probs, *_WORD_SHARES)), np.log(
        np.clip(probs, *_TAG_SHARES)
    )
    word_scores, tag_scores = word_scores.tolist(), tag_scores.tolist()
    return [
        (
            tag_scores[element.number]
            if text is None
            else word_count * word_scores[element.number]
        )
        for element, text, word_count, _ in page.tokens
    ]


def best_region(
    scores: Sequence[float], open_indices: Sequence[int], skip_cost: float = SKIP_COST
) -> list[int]:
    """Return the indices of the maximum-sum region of `scores`, using Kadane's algorithm with element skipping.

    Ties resolve to the first region. The result is empty unless the best sum exceeds `skip_cost`.

    If `open_indices[i] < i`, token `i` closes the element opened at that earlier index. The region may skip the entire
    element for a penalty of `skip_cost`, in which case only its closing index is included.
    """
    best_sums, backpointers = [0.0], [0]
    for index, (score, open_index) in enumerate(zip(scores, open_indices)):
        extend_score = best_sums[index] + score
        skip_score = best_sums[open_index] - skip_cost
        should_skip = open_index < index and skip_score > extend_score
        best_sums.append(max(skip_score if should_skip else extend_score, 0.0))
        backpointers.append(open_index if should_skip else index)
    indices = []
    end = best_sums.index(max(best_sums)) if max(best_sums) > skip_cost else 0
    while best_sums[end] > 0:
        indices.append(end - 1)
        end = backpointers[end]
    return indices[::-1]


def _blocks(tokens: list[Token]) -> Iterator[list[Token]]:
    """Group text tokens into blocks, splitting at line breaks and block-level tags."""
    runs = groupby(
        tokens,
        key=lambda token: (
            token.element.is_block if token.text is None else not token.text
        ),
    )
    return (
        [token for token in run if token.text] for is_break, run in runs if not is_break
    )


def _get_block_text(block: list[Token]) -> str:
    return " ".join("".join(token.text for token in block).split())


def _decode_texts(values: pa.Array) -> Iterator[str]:
    return (value.decode(errors="replace") for value in Texts.of(values).to_list())
