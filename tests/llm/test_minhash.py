import random
from itertools import combinations

import numpy as np
import pytest

from clickloom.distributed.joins import BROADCAST_SETTING
from clickloom.llm import minhash, signatures
from clickloom.llm.minhash import BlockSize, drop_near_duplicates, near_duplicate_groups
from clickloom.llm.signatures import (
    SimilarityConfig,
    ShingleSets,
    merge_duplicate_clusters,
)
from clickloom.llm.tables import checkpoint_rows
from clickloom.llm.texts import Texts
from clickloom.session import configured
from tests.llm.support import EDGE_CASE_TEXTS, documents, sort_rows, prose
from tests.support import to_sorted_rows


def shingles(text: str | None) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    } - {()}


def group_by_brute_force(rows: list[tuple]) -> list[tuple]:
    shingle_sets = [(doc_id, shingles(text)) for doc_id, text in rows]
    component = {doc_id: doc_id for doc_id, _ in rows}
    for (a_id, a), (b_id, b) in combinations(shingle_sets, 2):
        if a and None not in (a_id, b_id) and 100 * len(a & b) >= 75 * len(a | b):
            smaller, larger = sorted([component[a_id], component[b_id]])
            component = {
                doc_id: smaller if label == larger else label
                for doc_id, label in component.items()
            }
    return sort_rows(
        (doc_id, len(ngrams), component[doc_id], doc_id == component[doc_id])
        for doc_id, ngrams in shingle_sets
    )


def make_numbered_words(prefix: str, start: int, end: int) -> str:
    return " ".join(f"{prefix}{i}" for i in range(start, end))


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


def test_groups_match_brute_force_for_threshold_transitive_and_edge_cases(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        (20, "ONE"),
        (21, "É two"),
        (22, "é  TWO"),
        (23, "é\ttwo"),
        (30, make_numbered_words("at", 0, 104)),
        (31, make_numbered_words("at", 0, 79)),
        (32, make_numbered_words("below", 0, 104)),
        (33, make_numbered_words("below", 0, 78)),
        *(
            (
                140 - step * 7 % 40,
                make_numbered_words("chain", 10 * step, 10 * step + 100),
            )
            for step in range(40)
        ),
        *((200 + i, f"{prose('boilerplate', 60)} {prose(i, 30)}") for i in range(30)),
        *[(300, prose("repeated", 50))] * 3,
        (300, prose("second text", 50)),
        (299, prose("second text", 50)),
        (301, prose("repeated", 50)),
        (None, prose("repeated", 50)),
        (400, prose("long", 50_000)),
        (-400, apply_random_edits(prose("long", 50_000), 500, 0)),
    ]
    expected = group_by_brute_force(rows)
    known_groups = {
        9: 9,
        20: 3,
        23: 22,
        31: 30,
        33: 33,
        140: 101,
        229: 229,
        301: 299,
        400: -400,
    }
    assert {
        row[0]: row[2] for row in expected if row[0] in known_groups
    } == known_groups
    assert to_sorted_rows(near_duplicate_groups(documents(spark, rows))) == expected


def test_large_cluster_spanning_many_blocks_matches_brute_force(spark):
    base_text = make_numbered_words("word", 0, 200)
    rows = [(i, apply_random_edits(base_text, 1 + i % 7, i)) for i in range(120)]
    rows += [(1000 + i, apply_random_edits(text, 1, -i)) for i, text in rows[6::7]]
    rows += [
        (2000 + i, make_numbered_words("word", 3 * i, 3 * i + 60)) for i in range(40)
    ]
    expected = group_by_brute_force(rows)
    assert 10 < len({row[2] for row in expected}) < 60
    with configured(spark, {BROADCAST_SETTING: "0"}):
        assert (
            to_sorted_rows(
                near_duplicate_groups(
                    documents(spark, rows), block=BlockSize(documents=2)
                )
            )
            == expected
        )


def test_finds_duplicates_among_templated_pages_with_bounded_tile_replication(
    spark, monkeypatch
):
    def make_page(page_id: int, num_unique_words: int = 20) -> str:
        return f"{make_numbered_words('template', 0, 84)} {make_numbered_words(f'own{page_id}x', 0, num_unique_words)}"

    def join_tiles_spy(tiles_df, *args):
        tiles_df = checkpoint_rows(tiles_df)
        tile_row_counts.append(tiles_df.count())
        return original_join_tiles(tiles_df, *args)

    rows = [(i, make_page(i)) for i in range(1200)]
    rows += [(2000 + i, make_page(i, 12 + i)) for i in range(0, 70, 5)]
    rows += [
        (3000 + i, make_page(3000 + i, num_unique_words))
        for i, num_unique_words in enumerate([8, 12, 18, 19])
    ]
    expected = group_by_brute_force(rows)
    assert 10 < sum(not row[-1] for row in expected) < 20

    tile_row_counts = []
    original_join_tiles = minhash._join_tiles
    monkeypatch.setattr(minhash, "_join_tiles", join_tiles_spy)
    assert (
        to_sorted_rows(
            near_duplicate_groups(documents(spark, rows), block=BlockSize(documents=10))
        )
        == expected
    )
    assert sum(tile_row_counts) < 3 * len(
        rows
    ), "meeting every other block would send each text 120 times"


def test_drop_near_duplicates_keeps_one_row_per_group_and_preserves_columns(spark):
    text = prose(0, 100)
    docs_df = documents(
        spark,
        [
            (5, text),
            (3, f"{text} more"),
            (3, f"{text} more"),
            (4, None),
            (6, None),
            (None, text),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert [row[0] for row in to_sorted_rows(deduplicated_df)] == [None, 3, 4, 6]


def test_collisions_estimate_jaccard_similarity_and_threshold_pairs_reach_min_collisions():
    config = SimilarityConfig()
    texts = [
        make_numbered_words(f"pair{pair}x", 0, end)
        for pair in range(1000)
        for end in (44, 34)
    ]
    minhashes = ShingleSets.of(Texts.of(texts), 5).signatures(config.coordinates)
    collisions = (minhashes[0::2] == minhashes[1::2]).sum(axis=1)
    assert collisions.mean() == pytest.approx(0.75 * 96, abs=0.5)
    assert collisions.std() == pytest.approx(18**0.5, rel=0.1)
    assert collisions.min() >= config.min_collisions == 50


def test_each_near_duplicate_needs_one_exact_comparison(monkeypatch):
    comparisons = []
    between = signatures._IntersectionCounter.between
    monkeypatch.setattr(
        signatures._IntersectionCounter,
        "between",
        lambda *args: comparisons.extend(args[2]) or between(*args),
    )
    shingle_sets = ShingleSets.of(
        Texts.of([apply_random_edits(prose(0, 300), 1, seed) for seed in range(300)]), 5
    )
    minhashes = shingle_sets.signatures(96)
    assert not merge_duplicate_clusters(
        minhashes,
        np.ones(minhashes.shape, bool),
        shingle_sets,
        np.arange(300),
        SimilarityConfig(),
    ).any()
    assert len(comparisons) == 299


def test_small_cluster_limits_stages_that_use_all_shuffle_partitions(spark):
    rows = [(i, make_numbered_words("word", 3 * i, 3 * i + 60)) for i in range(60)]
    sc, num_partitions = spark.sparkContext, 13
    shuffle_conf = {
        "spark.sql.shuffle.partitions": str(num_partitions),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    sc.setLocalProperty("spark.jobGroup.id", "crowd")
    try:
        with configured(
            spark, shuffle_conf | {"spark.sql.autoBroadcastJoinThreshold": "-1"}
        ):
            actual = to_sorted_rows(
                near_duplicate_groups(
                    documents(spark, rows), block=BlockSize(documents=2)
                )
            )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup("crowd")
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    task_counts = [
        stage.numCompletedTasks
        for stage in map(tracker.getStageInfo, stage_ids)
        if stage
    ]
    assert actual == group_by_brute_force(rows)
    assert 0 < task_counts.count(num_partitions) < 50
