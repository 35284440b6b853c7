"""Toxicity detection by multiple-instance learning: train on document labels to identify toxic sentences.

Each sentence is scored by a logistic model over its words and character n-grams. The scores are combined with a
noisy-OR: a document is toxic if any sentence is, or with a small background `leak` probability. Training maximises
the likelihood of the document labels, which forces the model to attribute toxicity to individual sentences.

Only cue features are weighted: n-grams that are far more frequent in toxic documents, and the words that contain
them, so that word weights can offset an offensive stem in a non-toxic word. A sentence without a cue scores 0 in
both training and inference, so length alone does not raise a document's score.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clickloom.llm.arrays import (
    lengths_to_offsets,
    is_run_start,
    offsets_to_segment_ids,
    segment_sums,
)
from clickloom.llm.fitting import (
    Sample,
    SampleLimit,
    sample_labelled_texts,
    minimize,
    sigmoid,
)
from clickloom.llm.ngrams import BUCKETS, WordFeatures, dense_weights, word_features
from clickloom.llm.tasks import map_partitions, split_batches, with_text_bytes
from clickloom.llm.texts import Texts, Words, is_char_start

THRESHOLD = 0.3
TRAINING_BOUND = SampleLimit(rows=10_000, text_bytes=10 * 1024**2)

_NGRAM_SIZES = (4, 5, 6, 7, 8)
_MIN_CUE_RATIO = 4.0
_MIN_CUE_EVIDENCE = 6.0
_REGULARIZATION = 0.5
_INITIAL_INTERCEPT = -6.0
_INITIAL_LEAK_LOGIT = -4.0
_ITERATIONS = 200

# ASCII characters other than letters and digits become spaces.
_PUNCTUATION_TO_SPACE = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)], np.uint8
)

_SENTENCE_TYPE = "struct<start int, length int, score double>"
_REPORT_SCHEMA = (
    f"doc_id long, score double, predicted int, sentences array<{_SENTENCE_TYPE}>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """Model parameters: cue bucket weights, the intercept for sentences with cues, and the log odds of the leak."""

    buckets: np.ndarray
    weights: np.ndarray
    intercept: float
    leak_logit: float

    def hazards(self, words: Words) -> np.ndarray:
        """Return -log P(non-toxic) for each sentence. These values are additive under a noisy-OR."""
        features = word_features(words.vocabulary, _NGRAM_SIZES, fold_case=True)
        word_scores = np.bincount(
            features.words, self._table[features.buckets], len(words.vocabulary)
        )
        logits = segment_sums(word_scores[words.codes], words.offsets)
        return np.where(logits != 0, np.logaddexp(0, logits + self.intercept), 0)

    @cached_property
    def _table(self) -> np.ndarray:
        return dense_weights(self.buckets, self.weights)


def train_toxicity_model(
    documents: DataFrame, labels: DataFrame, limit: SampleLimit = TRAINING_BOUND
) -> ToxicityModel:
    """Train the model on a sample of the documents in `labels` (`doc_id`, `toxic`), capped at `limit` per class."""
    return fit_toxicity_model(
        sample_labelled_texts(
            documents, labels.selectExpr("doc_id", "toxic AS label"), limit
        )
    )


def fit_toxicity_model(sample: Sample) -> ToxicityModel:
    """Fit the model to document labels. If either class is missing, it has no cues and scores all texts equally."""
    _, sentence_offsets, words = _split_sentences(sample.texts)
    features = word_features(words.vocabulary, _NGRAM_SIZES, fold_case=True)
    is_cue = _select_cues(
        features,
        *_count_document_frequencies(
            words, words.offsets[sentence_offsets], sample.labels
        ),
    )
    cue_words = features.words[is_cue]
    buckets, cue_columns = np.unique(features.buckets[is_cue], return_inverse=True)

    # Sentences without a cue word do not contribute to the likelihood.
    cue_idx = np.flatnonzero(
        np.isin(np.arange(len(words.vocabulary)), cue_words)[words.codes]
    )
    sentences, sentence_idx = np.unique(
        np.searchsorted(words.offsets, cue_idx, side="right") - 1, return_inverse=True
    )
    doc_idx = np.searchsorted(sentence_offsets, sentences, side="right") - 1
    word_idx = words.codes[cue_idx]
    n_words = len(words.vocabulary)
    is_toxic = sample.labels == 1
    initial_params = np.append(
        np.zeros(len(buckets)), [_INITIAL_INTERCEPT, _INITIAL_LEAK_LOGIT]
    )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        word_scores = np.bincount(cue_words, params[cue_columns], n_words)
        logits = np.bincount(sentence_idx, word_scores[word_idx]) + params[-2]
        hazards = np.bincount(
            doc_idx, np.logaddexp(0, logits), len(is_toxic)
        ) + np.logaddexp(0, params[-1])
        scores = np.maximum(-np.expm1(-hazards), 1e-100)
        loss = sample.weights @ np.where(is_toxic, -np.log(scores), hazards)

        hazard_grad = sample.weights * np.where(is_toxic, 1 - 1 / scores, 1)
        logit_grad = hazard_grad[doc_idx] * sigmoid(logits)
        word_grad = np.bincount(word_idx, logit_grad[sentence_idx], n_words)
        weight_grad = np.bincount(cue_columns, word_grad[cue_words], len(buckets))
        gradient = np.append(
            weight_grad, [logit_grad.sum(), hazard_grad.sum() * sigmoid(params[-1])]
        )
        delta = params - initial_params
        return (
            loss + _REGULARIZATION / 2 * (delta @ delta),
            gradient + _REGULARIZATION * delta,
        )

    fitted_params = minimize(objective, initial_params, _ITERATIONS)
    return ToxicityModel(
        buckets,
        fitted_params[:-2].astype(np.float32),
        fitted_params[-2],
        fitted_params[-1],
    )


def toxicity_report(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return each row's `doc_id`, `score` (0 to 1), `predicted` (1 if score >= `threshold`) and toxic `sentences`.

    For a document predicted toxic, `sentences` lists those that reach the threshold or, if none do, all that tie for
    the highest score. Each has a `start` (1-based, like `substring`) and `length` in characters, and a `score`.
    A sentence ends at a line feed, or at a space after ".", "!" or "?".

    Null or empty texts score the leak probability, and long texts are not truncated. Null ids and duplicate rows are
    preserved, other columns are ignored, and empty input returns no rows.
    """

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in split_batches(batches, "text"):
            sentences, offsets, words = _split_sentences(Texts.of(batch["text"]))
            hazards = model.hazards(words)
            scores = -np.expm1(
                -segment_sums(hazards, offsets) - np.logaddexp(0, model.leak_logit)
            )
            predicted = scores >= threshold
            sentence_scores = (
                -np.expm1(-hazards) * predicted[offsets_to_segment_ids(offsets)]
            )
            toxic_sentences = _collect_toxic_sentences(
                sentences, offsets, sentence_scores, threshold
            )
            yield [batch["doc_id"], scores, predicted.astype(np.int32), toxic_sentences]

    return map_partitions(with_text_bytes(documents), score_partition, _REPORT_SCHEMA)


def _split_sentences(texts: Texts) -> tuple[Texts, np.ndarray, Words]:
    """Split the texts and return their sentences, each text's sentence offsets, and each sentence's words."""
    data = texts.data
    is_start = np.zeros(len(texts.data), bool)
    is_terminator = (data == ord(".")) | (data == ord("!")) | (data == ord("?"))
    is_terminator[texts.offsets[texts.offsets > 0] - 1] = False
    is_start[2:] = is_terminator[:-2] & (data[1:-1] == ord(" "))
    is_start[1:] |= data[:-1] == ord("\n")
    sentences, offsets = texts.cut(is_start)
    return (
        sentences,
        offsets,
        Words.of(Texts(_PUNCTUATION_TO_SPACE[data], sentences.offsets).ascii_lower()),
    )


def _count_document_frequencies(
    words: Words, document_offsets: np.ndarray, labels: np.ndarray
) -> list[np.ndarray]:
    """Count the non-toxic and the toxic documents that contain each vocabulary word."""
    pairs = np.sort(
        offsets_to_segment_ids(document_offsets).astype(np.int64) << 32 | words.codes
    )
    pairs = pairs[is_run_start(pairs)]
    is_toxic = (labels == 1)[pairs >> 32]
    return [
        np.bincount(pairs[mask] & 0xFFFFFFFF, minlength=len(words.vocabulary))
        for mask in (~is_toxic, is_toxic)
    ]


def _select_cues(
    features: WordFeatures, nontoxic_freqs: np.ndarray, toxic_freqs: np.ndarray
) -> np.ndarray:
    """Return a mask of the cues in `features`. Evidence is measured by the log-likelihood ratio of a binomial test."""
    if not nontoxic_freqs.any() or not toxic_freqs.any():
        return np.zeros(len(features.words), bool)
    nontoxic_counts, toxic_counts = np.zeros((2, BUCKETS), np.int32)
    np.add.at(
        nontoxic_counts,
        features.buckets,
        nontoxic_freqs.astype(np.int32)[features.words],
    )
    np.add.at(
        toxic_counts, features.buckets, toxic_freqs.astype(np.int32)[features.words]
    )
    candidates = np.flatnonzero(toxic_counts)
    n_pos = toxic_counts[candidates]
    n_neg = np.maximum(nontoxic_counts[candidates], 1e-9)
    base_rate = toxic_freqs.sum() / (toxic_freqs.sum() + nontoxic_freqs.sum())
    toxic_rate = n_pos / (n_pos + n_neg)
    llr = n_pos * np.log(toxic_rate / base_rate) + n_neg * np.log(
        n_neg / (n_pos + n_neg) / (1 - base_rate)
    )
    is_overrepresented = n_pos / base_rate >= _MIN_CUE_RATIO * n_neg / (1 - base_rate)

    is_cue_bucket = np.zeros(BUCKETS, bool)
    is_cue_bucket[candidates] = is_overrepresented & (llr >= _MIN_CUE_EVIDENCE)
    is_cue = is_cue_bucket[features.buckets]
    is_cue[features.words[is_cue]] = True
    return is_cue


def _collect_toxic_sentences(
    sentences: Texts, offsets: np.ndarray, scores: np.ndarray, threshold: float
) -> pa.Array:
    doc_idx = offsets_to_segment_ids(offsets)
    max_scores = np.zeros(len(offsets) - 1)
    np.maximum.at(max_scores, doc_idx, scores)
    mask = (scores > 0) & (scores >= np.minimum(max_scores, threshold)[doc_idx])
    lengths = segment_sums(is_char_start(sentences.data), sentences.offsets)
    char_offsets = lengths_to_offsets(lengths)
    starts = char_offsets[:-1] - char_offsets[offsets[doc_idx]] + 1
    fields = {"start": starts[mask], "length": lengths[mask], "score": scores[mask]}
    return pa.LargeListArray.from_arrays(
        lengths_to_offsets(mask)[offsets], pa.record_batch(fields).to_struct_array()
    )
