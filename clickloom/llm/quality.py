"""Quality filtering: two fixed rules, then a calibrated logistic regression on hashed n-grams.

The rules reject texts that are very short or highly repetitive. The model scores the rest on word unigrams, bigrams
and character n-grams, with counts normalised by word count so that length does not affect the score.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clickloom.llm.arrays import (
    mixed,
    offsets_to_segment_ids,
    segment_sums,
    rolling_hashes,
)
from clickloom.llm.fitting import (
    Sample,
    SampleLimit,
    sample_labelled_texts,
    logistic_loss,
    minimize,
    sigmoid,
)
from clickloom.llm.ngrams import (
    BUCKETS,
    hashes_to_buckets,
    dense_weights,
    word_features,
)
from clickloom.llm.tables import alias_columns
from clickloom.llm.tasks import map_partitions, split_batches, with_text_bytes
from clickloom.llm.texts import Texts, Words, is_char_start

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"

KEEP_THRESHOLD = 0.5
TRAINING_SAMPLE_LIMIT = SampleLimit(rows=5_000, text_bytes=3 * 1024**2)

_NGRAM_SIZES = (1, 2, 3)
_MIN_OCCURRENCES = 3
_L2_PENALTY = 0.01
_ITERATIONS = 25

_REPORT_SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, quality_score double"
)


@dataclass(frozen=True)
class QualityModel:
    """A logistic regression model with sparse weights over feature buckets, and an intercept."""

    buckets: np.ndarray
    weights: np.ndarray
    intercept: float

    def logits(self, words: Words) -> np.ndarray:
        """Return the log odds of each text being labelled good."""
        return _FeatureMatrix(words).times(self._table) + self.intercept

    @cached_property
    def _table(self) -> np.ndarray:
        return dense_weights(self.buckets, self.weights)


def train_quality_model(
    documents: DataFrame, labels: DataFrame, limit: SampleLimit = TRAINING_SAMPLE_LIMIT
) -> QualityModel:
    """Train the model on a sample of the documents in `labels` (`doc_id`, `quality`), capped at `limit` per class."""
    return fit_quality_model(
        sample_labelled_texts(
            documents, labels.selectExpr("doc_id", "quality AS label"), limit
        )
    )


def fit_quality_model(sample: Sample) -> QualityModel:
    """Fit the model on texts with at least `MIN_WORDS` words. If either class is missing, it accepts every text.

    The texts are split into two folds, a regression is fitted on each, and the two are averaged. The result is
    calibrated by Platt scaling on the out-of-fold scores of the texts that pass the rules.
    """
    words = Words.of(sample.texts)
    eligible = np.flatnonzero(words.counts >= MIN_WORDS)
    eligible = eligible[np.argsort(sample.labels[eligible], kind="stable")]
    if len(np.unique(sample.labels[eligible])) < 2:
        return QualityModel(np.zeros(0, np.int32), np.zeros(0), np.inf)

    folds = [eligible[0::2], eligible[1::2]]
    words_by_fold = [Words.of(sample.texts.take(fold)) for fold in folds]
    models = [
        _fit_regression(fold_words, sample.labels[fold])
        for fold_words, fold in zip(words_by_fold, folds)
    ]
    out_of_fold_logits = np.concatenate(
        [
            model.logits(fold_words)
            for model, fold_words in zip(reversed(models), words_by_fold)
        ]
    )
    indices = np.concatenate(folds)
    sample_weights = sample.weights * ~_fails_rules(
        words.counts, _count_repeated_words(words)
    )
    slope, bias = _fit_platt_scaling(
        out_of_fold_logits, sample.labels[indices], sample_weights[indices]
    )

    buckets, columns = np.unique(
        np.concatenate([model.buckets for model in models]), return_inverse=True
    )
    weights = (
        np.bincount(columns, np.concatenate([model.weights for model in models])) / 2
    )
    intercept = np.mean([model.intercept for model in models])
    return QualityModel(
        buckets, (slope * weights).astype(np.float32), slope * intercept + bias
    )


def quality_report(
    documents: DataFrame, model: QualityModel, threshold: float = KEEP_THRESHOLD
) -> DataFrame:
    """Return each row's `doc_id`, text metrics, `base_failed` (rejected by the rules), `kept` and `quality_score`.

    Words are separated by ASCII whitespace. The metrics are `n_words`; `word_chars`, the code points in those words;
    `n_symbols`; `n_dup_lines`, the non-blank lines that duplicate an earlier line; and `n_repeat_words`, the words
    covered by a `REPEAT_WINDOW`-word sequence that occurs more than once in the text. A text is kept if it passes the
    rules and scores at least `threshold`.

    A null or empty text has no words and fails the rules. Long texts are not truncated. Null ids and duplicate rows
    each get a result, other columns are ignored, and an empty table returns no rows.
    """

    def compute_metrics(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in split_batches(batches, "text"):
            texts = Texts.of(batch["text"])
            words = Words.of(texts)
            word_chars = _count_marked_bytes(
                words, is_char_start(words.vocabulary.data)
            )
            n_symbols = _count_marked_bytes(
                words, np.isin(words.vocabulary.data, list(SYMBOLS))
            )
            n_dup_lines = [_count_duplicate_lines(text) for text in texts.to_list()]
            yield [
                batch["doc_id"],
                words.counts,
                word_chars,
                n_symbols,
                n_dup_lines,
                *_evaluate_texts(words, model, threshold),
            ]

    return map_partitions(with_text_bytes(documents), compute_metrics, _REPORT_SCHEMA)


def filter_by_quality(
    documents: DataFrame, model: QualityModel, threshold: float = KEEP_THRESHOLD
) -> DataFrame:
    """Return the rows that `quality_report` would mark as `kept`, with all their columns. Requires no shuffle."""
    aliased, aliases = alias_columns(documents)

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in split_batches(batches, aliases["text"]):
            _, _, keep_mask, _ = _evaluate_texts(
                Words.of(Texts.of(batch[aliases["text"]])), model, threshold
            )
            yield batch.filter(keep_mask).columns

    return map_partitions(aliased, filter_batches, aliased.schema).toDF(
        *documents.columns
    )


def _evaluate_texts(
    words: Words, model: QualityModel, threshold: float
) -> tuple[np.ndarray, ...]:
    """Return each text's repeated word count, rule failure flag, keep flag and score."""
    n_repeated = _count_repeated_words(words)
    failed = _fails_rules(words.counts, n_repeated)
    scores = sigmoid(model.logits(words))
    return n_repeated, failed, ~failed & (scores >= threshold), scores


def _fails_rules(n_words: np.ndarray, n_repeated: np.ndarray) -> np.ndarray:
    return (n_words < MIN_WORDS) | (100 * n_repeated > MAX_REPEAT_PERCENT * n_words)


def _count_marked_bytes(words: Words, byte_mask: np.ndarray) -> np.ndarray:
    """Count the bytes of each text selected by `byte_mask`, a mask over the vocabulary bytes."""
    return segment_sums(
        segment_sums(byte_mask, words.vocabulary.offsets)[words.codes], words.offsets
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Words) -> np.ndarray:
    text_ids = offsets_to_segment_ids(words.offsets)
    hashes = rolling_hashes(
        mixed(text_ids.astype(np.int64) << 32 | words.codes), REPEAT_WINDOW
    )
    starts = np.flatnonzero(text_ids[: len(hashes)] == text_ids[REPEAT_WINDOW - 1 :])
    starts = starts[np.argsort(hashes[starts])]
    duplicates = np.flatnonzero(np.diff(hashes[starts]) == 0)
    repeated_starts = np.concatenate([starts[duplicates], starts[duplicates + 1]])
    is_repeated = np.zeros(len(words.codes), bool)
    for step in range(REPEAT_WINDOW):
        is_repeated[repeated_starts + step] = True
    return segment_sums(is_repeated, words.offsets)


class _FeatureMatrix:
    """A sparse text-by-bucket matrix of length-normalised counts, factored into text-by-word and word-by-bucket."""

    def __init__(self, words: Words) -> None:
        self._words = words
        self._scale = 1 / np.maximum(words.counts, 1)
        self._feature_words, self._feature_buckets = word_features(
            words.vocabulary, _NGRAM_SIZES, fold_case=False
        )
        text_ids = offsets_to_segment_ids(words.offsets)
        within_text = text_ids[:-1] == text_ids[1:]
        self._pair_texts = text_ids[:-1][within_text]
        # All bigrams of two identical words share a bucket, so word repetition is detected in any vocabulary.
        bigram_hashes = rolling_hashes(words.vocabulary.hashes()[words.codes], 2) * (
            words.codes[:-1] != words.codes[1:]
        )
        self._pair_buckets = hashes_to_buckets(bigram_hashes[within_text])

    def keep_frequent(self) -> np.ndarray:
        """Drop rare feature columns and reindex the rest in place. Return the bucket of each remaining column."""
        occurrences = np.zeros(BUCKETS, np.int32)
        word_counts = np.bincount(
            self._words.codes, minlength=len(self._words.vocabulary)
        ).astype(np.int32)
        np.add.at(occurrences, self._feature_buckets, word_counts[self._feature_words])
        np.add.at(occurrences, self._pair_buckets, np.int32(1))
        is_frequent = occurrences >= _MIN_OCCURRENCES
        columns = np.cumsum(is_frequent, dtype=np.int32) - 1
        keep_mask = is_frequent[self._feature_buckets]
        self._feature_words = self._feature_words[keep_mask].astype(np.intp)
        self._feature_buckets = columns[self._feature_buckets[keep_mask]].astype(
            np.intp
        )
        keep_mask = is_frequent[self._pair_buckets]
        self._pair_texts, self._pair_buckets = (
            self._pair_texts[keep_mask],
            columns[self._pair_buckets[keep_mask]],
        )
        return np.flatnonzero(is_frequent).astype(np.int32)

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector with one weight per column."""
        word_scores = np.bincount(
            self._feature_words,
            weights[self._feature_buckets],
            len(self._words.vocabulary),
        )
        bigram_scores = np.bincount(
            self._pair_texts, weights[self._pair_buckets], len(self._scale)
        )
        return (
            segment_sums(word_scores[self._words.codes], self._words.offsets)
            + bigram_scores
        ) * self._scale

    def transposed_times(self, values: np.ndarray, n_columns: int) -> np.ndarray:
        """Multiply the transposed matrix by a vector with one value per text."""
        values = values * self._scale
        word_sums = np.bincount(
            self._words.codes,
            np.repeat(values, self._words.counts),
            len(self._words.vocabulary),
        )
        word_feature_sums = np.bincount(
            self._feature_buckets, word_sums[self._feature_words], n_columns
        )
        return word_feature_sums + np.bincount(
            self._pair_buckets, values[self._pair_texts], n_columns
        )


def _fit_regression(words: Words, labels: np.ndarray) -> QualityModel:
    """Fit an uncalibrated logistic regression with an L2 penalty."""
    features = _FeatureMatrix(words)
    buckets = features.keep_frequent()

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:-1]
        loss, logit_grads = logistic_loss(
            features.times(weights) + params[-1], labels, np.ones(len(labels))
        )
        gradient = (
            features.transposed_times(logit_grads, len(buckets)) + _L2_PENALTY * weights
        )
        return loss + _L2_PENALTY / 2 * (weights @ weights), np.append(
            gradient, logit_grads.sum()
        )

    fitted_params = minimize(objective, np.zeros(len(buckets) + 1), _ITERATIONS)
    return QualityModel(buckets, fitted_params[:-1], fitted_params[-1])


def _fit_platt_scaling(
    scores: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Fit the slope and bias that map scores to log odds.

    A unit-variance prior centred on the identity transform keeps the fit stable on small samples.
    """
    prior_mean = np.array([1.0, 0.0])

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, logit_grads = logistic_loss(
            params[0] * scores + params[1], labels, sample_weights
        )
        deviation = params - prior_mean
        return (
            loss + (deviation @ deviation) / 2,
            np.array([logit_grads @ scores, logit_grads.sum()]) + deviation,
        )

    return minimize(objective, prior_mean, 100)
