import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from clickloom.distributed.quantiles import summarise_columns
from clickloom.distributed.scratch import materialize
from clickloom.models.diagnostics import (
    feature_correlations,
    feature_drift,
    feature_importance,
)
from clickloom.session import configured
from tests.support import index_by_key, frame, to_sorted_rows


def test_weak_signals_among_300_features_rank_above_all_noise(spark):
    rng = np.random.default_rng(0)
    labels = (rng.random(4000) < 0.2).astype(np.int32)
    noise_cols = {f"noise_{i}": rng.normal(size=4000) for i in range(294)}
    shifted = rng.normal(size=4000) + 0.35 * labels
    signal_cols = {
        "z_shifted": shifted,
        "a_twin": shifted,
        "wider": rng.normal(size=4000) * (1 + 0.35 * labels),
        "often_missing": pa.array(
            np.ones(4000), mask=rng.random(4000) < 0.3 + 0.15 * labels
        ),
    }
    constant_cols = {"constant": np.ones(4000), "empty": pa.nulls(4000, pa.float64())}
    table = pa.table(
        {
            "user_id": np.arange(4000),
            **noise_cols,
            **signal_cols,
            **constant_cols,
            "label": labels,
        }
    )
    ranking = {
        row.feature: row
        for row in feature_importance(
            materialize(spark.createDataFrame(table))
        ).collect()
    }

    assert len(ranking) == 300 and {
        name for name, row in ranking.items() if row.importance_rank <= 4
    } == set(signal_cols)
    assert ranking["a_twin"].importance_rank == ranking["z_shifted"].importance_rank
    assert ranking["constant"].importance == ranking["empty"].importance == 0
    assert len({row.importance_rank for row in ranking.values()}) == 298
    assert np.mean([ranking[name].importance for name in noise_cols]) < 0


def test_importance_computes_quantile_bins_in_column_batches(spark, monkeypatch):
    base_exprs = (
        "id div 5 AS user_id",
        "id AS rising",
        "id div 75 AS quarter",
        "IF(id < 225, NULL, 7) AS gappy",
    )
    noise_exprs = [f"id % {modulus} AS other_{modulus}" for modulus in range(2, 32)]
    df = spark.range(300, numPartitions=1).selectExpr(
        *noise_exprs, *base_exprs, "int(id >= 225) AS label"
    )
    batch_sizes = []
    approx_quantile = type(df).approxQuantile
    monkeypatch.setattr(
        type(df),
        "approxQuantile",
        lambda *args: batch_sizes.append(len(args[1])) or approx_quantile(*args),
    )
    scores = {
        row.feature: row.importance for row in feature_importance(df, bins=4).collect()
    }
    assert sum(batch_sizes) == 33 and max(batch_sizes) <= 16
    assert (
        set(sorted(scores, key=scores.get)[-3:]) == {"gappy", "rising", "quarter"}
        and scores["gappy"] > 0.9
    )


def test_correlations_use_pairwise_complete_rows(spark):
    rng = np.random.default_rng(0)
    base = rng.normal(size=200)
    features_pdf = pd.DataFrame(
        {
            "base": base,
            "Offset": 9999 - 3 * base,
            "gappy": np.where(
                rng.random(200) < 0.4, np.nan, base + rng.normal(size=200)
            ),
            "step": np.where(base > 0, 1.0, np.inf),
            "nearly_flat": 9999 + base / 100,
            "lone": [1.0] + [np.nan] * 199,
        }
    )
    df = spark.createDataFrame(
        pa.Table.from_pandas(features_pdf.assign(user_id=1, label=0))
    ).repartition(3)
    finite_pdf = features_pdf.replace(np.inf, np.nan)
    correlations = index_by_key(feature_correlations(df), 2)

    assert len(correlations) == 15
    for (first, second), row in correlations.items():
        assert first < second and row.shared_rows == len(
            finite_pdf[[first, second]].dropna()
        )
        if {first, second} & {"step", "nearly_flat", "lone"}:
            assert row.correlation is None
        else:
            assert row.correlation == pytest.approx(
                finite_pdf[first].corr(finite_pdf[second]), abs=1e-6
            )


def test_correlations_limit_partial_aggregation_to_two_partitions_per_core(
    spark, monkeypatch
):
    num_cores = spark.sparkContext.defaultParallelism
    input_rdds = []
    df = spark.range(3000, numPartitions=10 * num_cores).selectExpr(
        "id AS a", "IF(id % 3 = 0, NULL, -id) AS b"
    )
    map_in_arrow = type(df).mapInArrow
    monkeypatch.setattr(
        type(df),
        "mapInArrow",
        lambda *args: input_rdds.append(args[0].rdd) or map_in_arrow(*args),
    )
    assert to_sorted_rows(feature_correlations(df)) == [
        ("a", "b", 2000, pytest.approx(-1))
    ]
    assert [rdd.getNumPartitions() for rdd in input_rdds] == [2 * num_cores]


def test_drift_equals_ks_statistic_with_nulls_first(spark):
    schema = "user_id bigint, same double, moved int, emptied double"
    training_df = frame(
        spark,
        schema,
        [(1, 0.3, 1, 1.0), (1, 0.3, 2, 1.0), (1, 5.0, 3, 1.0), (1, 5.0, 4, None)],
    )
    scoring_df = frame(
        spark, schema, [(1, 0.1 + 0.2, 4, float("nan")), (1, 5.0, 9999, 1.0)]
    )
    assert to_sorted_rows(
        feature_drift(training_df.selectExpr("*", "0 AS label"), scoring_df)
    ) == [
        ("emptied", 4, 2, 1, 1, 0.25),
        ("moved", 4, 2, 0, 0, 0.75),
        ("same", 4, 2, 0, 0, 0),
    ]
    assert to_sorted_rows(feature_drift(training_df, scoring_df.where("false")))[0] == (
        "emptied",
        4,
        0,
        1,
        0,
        None,
    )


def test_drift_is_within_tolerance_and_quantile_summaries_do_not_grow_with_row_count(
    spark, tmp_path
):
    def generate_features(size: int, shift: float) -> dict[str, np.ndarray]:
        values = rng.normal(shift, size=size)
        return {
            "smooth": values,
            "sorted": np.sort(values * (1 + shift)),
            "tied": np.where(rng.random(size) < 0.6 + shift, 9999, values.round(3)),
            "gappy": np.where(
                rng.random(size) < 0.4 - shift,
                np.nan,
                np.where(values > 2, np.inf, values),
            ),
        }

    def compute_ks_statistic(*samples: np.ndarray) -> float:
        samples = [
            np.sort(np.where(np.isnan(sample), -np.inf, sample.round(9)))
            for sample in samples
        ]
        cdf_a, cdf_b = (
            np.searchsorted(sample, np.concatenate(samples), side="right") / len(sample)
            for sample in samples
        )
        return np.abs(cdf_a - cdf_b).max()

    rng = np.random.default_rng(0)
    datasets = generate_features(300_000, 0), generate_features(50_000, 0.05)
    for name, dataset in zip(("training", "scoring"), datasets):
        pq.write_table(pa.table(dataset), tmp_path / name)
    training_df, scoring_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("training", "scoring")
    )
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4100"}):
        report = index_by_key(feature_drift(training_df.coalesce(1), scoring_df))
        assert (
            summarise_columns(training_df.coalesce(1), ["smooth"], 0.002).count() < 2010
        )
    for name in datasets[0]:
        samples = [dataset[name] for dataset in datasets]
        assert report[name][1:5] == (
            *map(len, samples),
            *(np.isnan(sample).sum() for sample in samples),
        )
        assert report[name].drift == pytest.approx(
            compute_ks_statistic(*samples), abs=0.002
        )


def test_quantile_summaries_do_not_grow_with_partition_count(spark):
    num_cores = spark.sparkContext.defaultParallelism
    summaries = summarise_columns(
        spark.range(1000 * num_cores, numPartitions=10 * num_cores), ["id"], 0.4
    ).collect()
    assert sum(row.weight for row in summaries) == 1000 * num_cores
    assert len(summaries) < 25 * num_cores
