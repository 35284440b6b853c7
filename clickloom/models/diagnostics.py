"""Feature diagnostics for a training set: importance, pairwise correlation and drift."""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clickloom.distributed.joins import join_lookup
from clickloom.distributed.matrices import packed, unpacked
from clickloom.distributed.ordering import add_running_totals
from clickloom.distributed.parallel import limit_partitions, run_concurrently
from clickloom.distributed.quantiles import summarise_columns
from clickloom.distributed.scratch import materialize
from clickloom.distributed.workers import ship_library
from clickloom.functions.columns import aggregate, project, create_small_dataframe
from clickloom.functions.ratios import share
from clickloom.models.inputs import feature_names
from clickloom.operators.feature_tables import feature_catalog
from clickloom.settings import DEFAULTS, Settings

DRIFT_TOLERANCE = 0.002

# Pseudo-count of purchases used to smooth each bin's purchase rate towards the overall rate.
_PRIOR_PURCHASES = 2
# A feature is near-constant if its standard deviation is below this fraction of 1 + abs(mean).
_NEAR_CONSTANT_TOLERANCE = 1e-5
# For quantiles, Spark buffers 50,000 boxed values per column in each task. Hundreds of columns would exhaust the heap.
_COLUMNS_PER_SCAN = 16


def feature_importance(
    training_set: DataFrame,
    bins: int = 12,
    folds: int = 5,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return each feature's 1-based rank, grain, family and importance (relative reduction in held-out log loss).

    Each feature is split into `bins` quantile bins, plus one for nulls. Folds are assigned by user, and each fold's
    labels are predicted from the per-bin purchase rates of the other folds. Noise scores about 0 or less. Scoring is
    univariate, so correlated features do not mask each other. Tied scores share a rank.
    """
    features = feature_names(training_set)
    row_counts, purchases = _label_histograms(training_set, features, bins, folds)
    train_rows, train_purchases = (
        counts.sum(axis=1, keepdims=True) - counts for counts in (row_counts, purchases)
    )
    base_rate = (train_purchases.sum(axis=2, keepdims=True) + 0.5) / (
        train_rows.sum(axis=2, keepdims=True) + 1
    )

    def compute_log_loss(axes: tuple[int, ...]) -> np.ndarray:
        positives, trials = (
            counts.sum(axis=axes, keepdims=True)
            for counts in (train_purchases, train_rows)
        )
        rates = (positives + _PRIOR_PURCHASES) / (trials + _PRIOR_PURCHASES / base_rate)
        return -(
            purchases * np.log(rates) + (row_counts - purchases) * np.log1p(-rates)
        ).sum(axis=(1, 2))

    baseline_loss = compute_log_loss((2,))
    feature_loss = compute_log_loss(())
    scores = np.round(
        (baseline_loss - feature_loss) / np.maximum(baseline_loss, 1e-12), 12
    ).tolist()
    metadata = {
        feature.name: (feature.grain, feature.family)
        for feature in feature_catalog(settings)
    }
    ranking = [
        (
            1 + sum(other > score for other in scores),
            name,
            *metadata.get(name, (None, None)),
            score,
        )
        for name, score in zip(features, scores)
    ]
    schema = "importance_rank int, feature string, grain string, family string, importance double"
    return create_small_dataframe(training_set.sparkSession, ranking, schema)


def feature_correlations(training_set: DataFrame) -> DataFrame:
    """Return the Pearson `correlation` of each feature pair over the `shared_rows` where both are finite.

    The correlation is null if there are fewer than two such rows or either feature is near-constant on them. Each task
    pre-aggregates its rows with matrix products, so the shuffle size depends only on the number of features and cores.
    """
    features = sorted(feature_names(training_set))

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums, squares, products = np.zeros((4, len(features), len(features)))
        for batch in batches:
            values = unpacked(batch["numbers"].flatten(), len(batch))
            is_finite = np.isfinite(values)
            values[~is_finite] = 0
            # Features in a family are missing on the same rows, so deduplicate the masks before multiplying.
            first_index_by_mask: dict[bytes, int] = {}
            first_indices = [
                first_index_by_mask.setdefault(mask.tobytes(), i)
                for i, mask in enumerate(is_finite)
            ]
            unique_indices, mask_ids = np.unique(first_indices, return_inverse=True)
            masks = is_finite[unique_indices].astype(np.float64)
            counts += (masks @ masks.T)[np.ix_(mask_ids, mask_ids)]
            sums += (values @ masks.T)[:, mask_ids]
            products += values @ values.T
            squares += (np.square(values, out=values) @ masks.T)[:, mask_ids]
        a, b = np.triu_indices(len(features), 1)
        columns = [
            a,
            b,
            counts[a, b],
            sums[a, b],
            sums[b, a],
            squares[a, b],
            squares[b, a],
            products[a, b],
        ]
        yield pa.record_batch(columns, names=["a", "b", *moment_aggs])

    moment_aggs = {name: f"sum({name})" for name in ("n", "x", "y", "xx", "yy", "xy")}
    schema = ", ".join(
        ["a long", "b long", *(f"{name} double" for name in moment_aggs)]
    )
    ship_library(training_set.sparkSession)
    vectors = limit_partitions(project(training_set, [], {"numbers": packed(features)}))
    moments = aggregate(
        vectors.mapInArrow(compute_moments, schema), ["a", "b"], moment_aggs
    )

    quoted_names = ", ".join(f"'{feature}'" for feature in features)
    squared_deviations = {
        side: f"({side}{side} - {side} * {side} / n)" for side in "xy"
    }
    has_variance = " AND ".join(
        f"{squared_deviations[side]} / (n - 1) >= pow({_NEAR_CONSTANT_TOLERANCE} * (1 + abs({side} / n)), 2)"
        for side in "xy"
    )
    pearson = f"(xy - x * y / n) / sqrt({squared_deviations['x']}) / sqrt({squared_deviations['y']})"
    columns = {
        "feature_a": f"array({quoted_names})[a]",
        "feature_b": f"array({quoted_names})[b]",
        "shared_rows": "bigint(n)",
        "correlation": f"CASE WHEN n < 2 THEN NULL WHEN {has_variance} THEN greatest(-1D, least(1D, {pearson})) END",
    }
    return project(moments, [], columns)


def feature_drift(
    training_set: DataFrame, scoring_set: DataFrame, tolerance: float = DRIFT_TOLERANCE
) -> DataFrame:
    """Return each feature's row and null counts in both datasets, and its Kolmogorov-Smirnov distance as `drift`.

    Values are rounded to nine decimals. Null and NaN sort below all numbers, so a change in their share also counts as
    drift. The counts are exact. The distance has an error below `tolerance`, and is null if either dataset is empty.

    Each dataset is scanned once, and only the per-task quantile summaries are shuffled. Both datasets' summaries are
    biased in the same direction, so their errors do not add up.
    """
    features = feature_names(training_set)
    datasets = {"training": training_set, "scoring": scoring_set}
    rounded_value = "IF(abs(value) < 1e6, rint(value * 1e9) / 1e9, value) AS value"
    training_summary, scoring_summary = (
        summarise_columns(df, features, tolerance).selectExpr(
            "place", rounded_value, "weight", f"'{name}' AS origin"
        )
        for name, df in datasets.items()
    )
    weight_aggs = {name: f"sum(IF(origin = '{name}', weight, 0))" for name in datasets}
    histogram = materialize(
        aggregate(
            training_summary.union(scoring_summary), ["place", "value"], weight_aggs
        )
    )
    totals = aggregate(
        histogram.filter("place = 0"), [], {name: f"sum({name})" for name in datasets}
    ).first()
    row_counts = {name: f"{totals[name] or 0}L" for name in datasets}
    cumulative, _ = add_running_totals(
        histogram, ["place", "value"], {f"{name}_so_far": name for name in datasets}
    )

    # Every feature has one value per row, so each preceding feature adds exactly the row count to the running total.
    cdf_exprs = [
        share(f"{name}_so_far - place * {row_counts[name]}", row_counts[name])
        for name in datasets
    ]
    null_aggs = {
        f"{name}_nulls": f"sum(IF(value IS NULL, {name}, 0))" for name in datasets
    }
    drift_stats = aggregate(
        cumulative,
        ["place"],
        null_aggs | {"drift": f"max(abs({' - '.join(cdf_exprs)}))"},
    )
    indexed_features = create_small_dataframe(
        training_set.sparkSession,
        list(enumerate(features)),
        "place int, feature string",
    )
    count_exprs = {f"{name}_rows": row_counts[name] for name in datasets} | {
        name: f"coalesce({name}, 0)" for name in null_aggs
    }
    return project(
        join_lookup(indexed_features, drift_stats, ["place"]),
        ["feature"],
        count_exprs | {"drift": "drift"},
    )


def _bin_edges(df: DataFrame, features: Sequence[str], bins: int) -> np.ndarray:
    """Return each feature's quantile bin edges, accurate to a tenth of a bin, or zeros if it has no values."""
    probabilities = [i / bins for i in range(1, bins)]
    scans = [
        partial(df.approxQuantile, list(columns), probabilities, 0.1 / bins)
        for columns in batched(features, _COLUMNS_PER_SCAN)
    ]
    quantiles = chain.from_iterable(run_concurrently(df.sparkSession, scans))
    return np.array([edges or [0.0] * (bins - 1) for edges in quantiles])


def _label_histograms(
    training_set: DataFrame, features: Sequence[str], bins: int, folds: int
) -> np.ndarray:
    """Count rows and purchases by feature, fold and bin. Nulls go in the last bin."""
    edges = _bin_edges(training_set, features, bins)
    num_cells = folds * (bins + 1)

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row_counts, purchases = np.zeros((2, len(features), num_cells), np.int64)
        for batch in batches:
            is_purchase, fold = (
                column.to_numpy(zero_copy_only=False) for column in batch.columns[:2]
            )
            flat_values = batch["numbers"].flatten()
            is_null = unpacked(flat_values.is_null(), len(batch))
            for i, values in enumerate(unpacked(flat_values, len(batch))):
                # Average the left and right insertion points, so a value that spans several edges gets its own bin.
                index_sum = edges[i].searchsorted(values, "left") + edges[
                    i
                ].searchsorted(values, "right")
                cell_ids = fold * (bins + 1) + np.where(
                    is_null[i], bins, index_sum // 2
                )
                row_counts[i] += np.bincount(cell_ids, minlength=num_cells)
                purchases[i] += np.bincount(cell_ids[is_purchase], minlength=num_cells)
        yield pa.record_batch(
            {
                "cell": np.arange(row_counts.size),
                "rows": row_counts.ravel(),
                "purchases": purchases.ravel(),
            }
        )

    ship_library(training_set.sparkSession)
    columns = {
        "bought": "label <=> 1",
        "fold": f"pmod(xxhash64(user_id), {folds})",
        "numbers": packed(features),
    }
    partial_counts = limit_partitions(project(training_set, [], columns)).mapInArrow(
        build_histograms, "cell long, rows long, purchases long"
    )
    counts = np.zeros((2, len(features) * num_cells))
    for row in aggregate(
        partial_counts, ["cell"], {"rows": "sum(rows)", "purchases": "sum(purchases)"}
    ).collect():
        counts[:, row.cell] = row.rows, row.purchases
    return counts.reshape(2, len(features), folds, bins + 1)
