import math
import random
from collections import Counter, defaultdict
from itertools import pairwise

import pandas as pd
import pytest

from clickloom import DateWindow, Settings
from clickloom.distributed.scratch import materialize
from clickloom.models.clusters import user_rhythm_clusters
from clickloom.models.recommend import PRIOR_INTEREST, SHRINKAGE, recommend
from clickloom.operators.rhythm import user_hour_profile
from clickloom.queries.learning_sql import LABELLED_CANDIDATES
from clickloom.queries.standard import FEATURE_WINDOW, get_feature_window_actions
from clickloom.sources.shop import Shop
from clickloom.sources.store import TableStore
from tests.support import action, data_dir, frame, to_sorted_rows, run_sql

NO_COALESCE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "7",
}


@pytest.fixture(scope="module")
def shop(spark):
    return Shop(spark, data_dir("sf0.01"))


@pytest.fixture(scope="module")
def labels(shop):
    candidates = run_sql(LABELLED_CANDIDATES, shop.folder).to_pylist()
    return {(row["user_id"], row["sku_id"]): row["label"] for row in candidates}


@pytest.fixture(scope="module")
def kept(spark, tmp_path_factory):
    return TableStore(spark, tmp_path_factory.mktemp("models"))


def compute_roc_auc(scored: pd.DataFrame) -> float:
    positives = scored.label.sum()
    rank_sum = scored.score.rank()[scored.label == 1].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (
        positives * (len(scored) - positives)
    )


def assert_scores_every_candidate(scored: pd.DataFrame, labels: dict) -> None:
    assert (
        len(scored) == len(labels)
        and scored.set_index(["user_id", "sku_id"]).label.to_dict() == labels
    )
    assert scored.score.between(0, 1).all()
    assert compute_roc_auc(scored) > 0.8


def make_noisy_examples(spark, num_rows: int = 600):
    rng = random.Random(0)
    signals = [rng.choice([None, -5, 0, 3, 9999]) for _ in range(num_rows)]
    rows = [
        (i, 1, signal, rng.random(), 1, int(signal == 9999 and i % 5 > 0))
        for i, signal in enumerate(signals)
    ]
    return frame(
        spark,
        "user_id bigint, sku_id bigint, signal int, noise double, constant int, label int",
        rows,
    )


def test_rhythm_within_cluster_variance_is_below_total_variance(spark, shop, store):
    actions = get_feature_window_actions(spark, shop.folder)
    users = (
        user_rhythm_clusters(actions, store, FEATURE_WINDOW)
        .toPandas()
        .set_index("user_id")
        .sort_index()
    )
    profiles = user_hour_profile(actions).toPandas().set_index("user_id").sort_index()
    distances = (
        (profiles - profiles.groupby(users.cluster_id).transform("mean")) ** 2
    ).sum(axis=1) ** 0.5

    assert users.index.equals(profiles.index) and set(users.cluster_id) == {
        0,
        1,
        2,
        3,
        4,
    }
    assert users.distance.tolist() == pytest.approx(distances.tolist())
    assert (distances**2).sum() < 0.8 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()
    assert len(profiles.assign(cluster=users.cluster_id).drop_duplicates()) == len(
        profiles.drop_duplicates()
    )
    assert store.read("rhythm_clusters", FEATURE_WINDOW.label).count() == 5


@pytest.mark.parametrize(
    "hours",
    [["09", "09", "09"], ["09", "09", "21"]],
    ids=["one profile", "two profiles"],
)
def test_one_cluster_per_distinct_profile_when_fewer_profiles_than_clusters(
    spark, store, hours
):
    actions = frame(
        spark,
        "action_log",
        [action(user, 1, f"04-01 {hour}:00") for user, hour in enumerate(hours)],
    )
    users = user_rhythm_clusters(actions, store, FEATURE_WINDOW).collect()
    assert [user.distance for user in users] == [0, 0, 0]
    assert len({user.cluster_id for user in users}) == len(set(hours))


def test_all_clusters_are_used_when_one_profile_dominates(spark, store):
    hours = [9] * 3000 + [21] * 1000 + [1, 2, 3, 4]
    actions = frame(
        spark,
        "action_log",
        [action(user, 1, f"04-01 {hour:02d}:00") for user, hour in enumerate(hours)],
    )
    assert {
        user.cluster_id
        for user in user_rhythm_clusters(actions, store, FEATURE_WINDOW).collect()
    } == set(range(5))


def test_recommendations_match_brute_force_with_high_degree_product(spark):
    rng = random.Random(0)
    samples = [
        [int(150 * rng.random() ** 1.5) + 1 for _ in range(1 + user % 3)]
        for user in range(700)
    ]
    paths = [[0, *skus] if user % 4 else skus for user, skus in enumerate(samples)]
    log = [
        action(user, sku, f"04-10 10:0{step}")
        for user, path in enumerate(paths)
        for step, sku in enumerate(path)
    ]
    weights = defaultdict(Counter)
    visitors = Counter(sku for path in paths for sku in set(path))
    for path in paths:
        for source, target in {*pairwise(path), *pairwise(reversed(path))}:
            weights[source][target] += source != target
    assert len(weights[0]) > 100

    expected = []
    smoothed_totals = {sku: SHRINKAGE + edges.total() for sku, edges in weights.items()}
    for user, path in enumerate(paths):
        scores = {
            sku: PRIOR_INTEREST * visitors[sku] / visitors.total()
            for sku in visitors.keys() - path
        }
        for sku, browse_count in Counter(path).items():
            for neighbour in weights[sku].keys() - path:
                scores[neighbour] += (
                    math.log1p(browse_count)
                    * weights[sku][neighbour]
                    / smoothed_totals[sku]
                )
        top_skus = sorted(scores, key=lambda sku: (-round(scores[sku], 10), sku))[:10]
        expected += [
            (user, rank, sku, pytest.approx(scores[sku], abs=1e-8))
            for rank, sku in enumerate(top_skus, 1)
        ]

    tables = frame(spark, "action_log", log), frame(
        spark, "product_catalog", [(sku, None) for sku in visitors]
    )
    assert (
        to_sorted_rows(
            recommend(
                *tables, FEATURE_WINDOW, first_depth=8, settings=Settings(daily_decay=1)
            )
        )
        == expected
    )


def test_candidate_count_stays_bounded_when_many_products_tie_on_popularity(
    spark, monkeypatch
):
    def materialize_and_count(df):
        materialized = materialize(df)
        row_counts.append(materialized.count())
        return materialized

    n_users, row_counts = 600, []
    log = [
        action(user, sku, f"04-10 10:0{step}")
        for user in range(n_users)
        for step, sku in enumerate([-1, user])
    ]
    catalog = frame(
        spark, "product_catalog", [(sku, None) for sku in range(-1, n_users)]
    )
    monkeypatch.setattr("clickloom.models.recommend.materialize", materialize_and_count)
    actual = to_sorted_rows(
        recommend(frame(spark, "action_log", log), catalog, FEATURE_WINDOW).drop(
            "score"
        )
    )

    expected_skus = {
        user: [sku for sku in range(11) if sku != user][:10] for user in range(n_users)
    }
    assert actual == [
        (user, *ranked_sku)
        for user, skus in expected_skus.items()
        for ranked_sku in enumerate(skus, 1)
    ]
    assert (
        max(row_counts) < 100 * n_users
    ), "all users times all products would be 600 each"


def test_recommendations_fill_top_k_with_unseen_products_and_rank_neighbours_first(
    spark,
):
    history = {
        1: [1, 2, 3, 4, 5],
        2: [1, 2, 3, 4],
        3: [1, 2],
        4: [1],
        5: [4, 5],
        6: [4, 5],
        7: [5],
        8: [99],
    }
    log = [
        action(user, sku, "04-10", 1 if user in (5, 6) else 6)
        for user, skus in history.items()
        for sku in skus
    ]
    log += [action(7, 5, "04-10", 7)] * 50
    catalog = frame(
        spark, "product_catalog", [(sku, None) for sku in (1, 1, 2, 3, 4, 5, 6)]
    )
    recommendations = defaultdict(list)
    window = DateWindow.parse("2016-04-01", "2016-04-11")
    for user, _, sku, _ in to_sorted_rows(
        recommend(frame(spark, "action_log", log), catalog, window, picks=2)
    ):
        recommendations[user].append(sku)
    assert recommendations == {
        2: [5],
        3: [4, 5],
        4: [4, 5],
        5: [1, 2],
        6: [1, 2],
        7: [4, 1],
    }
