import random
from collections import defaultdict

import numpy as np
import pytest

from clickloom.operators import browsing, graph
from clickloom.operators.graph import connected_components, page_rank
from clickloom.queries.browsing import sku_browse_rank
from clickloom.queries.browsing_sql import BROWSE_LINKS
from tests.support import action, frame, to_sorted_rows, run_sql


def solve_page_rank(edges: list[tuple]) -> dict[int, float]:
    nodes = sorted({node for edge in edges for node in edge[:2]})
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[nodes.index(source), nodes.index(target)] += weight
    weights[weights.sum(axis=1) == 0] = 1
    probs = (weights / weights.sum(axis=1, keepdims=True)).T
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                np.eye(len(nodes)) - 0.85 * probs,
                np.full(len(nodes), 0.15 / len(nodes)),
            ),
        )
    )


@pytest.mark.parametrize("busy_browses", [0, 3, browsing.HEAVY_USER_BROWSES])
def test_transitions_are_ordered_by_time_then_sku_with_30_minute_timeout(
    spark, busy_browses
):
    browses = [
        (1, "01:35"),
        (2, "01:59:59"),
        (2, "01:59:59"),
        (4, "02:00"),
        (3, "02:00"),
        (5, "02:30"),
    ]
    browses += [(6, "03:00:01"), (7, "23:30")]
    log = [action(1, sku, f"04-01 {time}") for sku, time in browses]
    log += [
        action(1, 8, "04-02"),
        action(1, 9, "04-01 02:10", 6),
        action(2, 9, "04-01 02:10"),
    ]
    transitions = browsing.browse_transitions(
        frame(spark, "action_log", log), busy_browses=busy_browses
    )
    assert to_sorted_rows(transitions) == [
        (1, 1, 2),
        (1, 2, 3),
        (1, 3, 4),
        (1, 4, 5),
        (1, 7, 8),
    ]


def test_page_rank_handles_hub_cycle_chain_and_dangling_nodes(spark):
    edges = [(node, 0, node) for node in range(1, 60)] + [
        (0, 100, 1),
        (0, 0, 2),
        (0, 200, 5),
    ]
    edges += [(100, 101, 1), (101, 100, 1)] + [
        (node, node + 1, 1) for node in range(200, 230)
    ]
    scores = dict(
        page_rank(
            frame(spark, "source bigint, target bigint, weight bigint", edges)
        ).collect()
    )
    assert scores == pytest.approx(solve_page_rank(edges), rel=0.01)


def test_page_rank_iteration_emits_exactly_one_contribution_per_edge(spark):
    edges = frame(
        spark,
        "source bigint, target bigint, weight bigint",
        [(1, 2, 3), (1, 3, 1), (2, 3, 1)],
    )
    transitions, _ = graph._build_transition_tables(edges, 0.5)
    masses = frame(spark, "target bigint, mass double", [(2, 4.0), (3, 8.0)])
    assert to_sorted_rows(graph._compute_contributions(transitions, masses)) == [
        (2, 0.375),
        (3, 0.125),
        (3, 2.0),
    ]


def test_browse_rank_matches_exact_page_rank(spark, awkward_shop):
    edges = [
        tuple(edge.values()) for edge in run_sql(BROWSE_LINKS, awkward_shop).to_pylist()
    ]
    scores = dict(sku_browse_rank(spark, awkward_shop).collect())
    assert sum(scores.values()) == pytest.approx(1, abs=1e-12)
    assert scores == pytest.approx(solve_page_rank(edges), rel=0.01)


def test_connected_components_handles_long_chain_star_and_disjoint_trees(spark):
    rng = random.Random(0)
    expected = [
        list(range(1500)),
        list(range(2000, 2300)),
        [-(2**63), 2**63 - 1],
        [5000],
    ]
    expected += [list(range(start, start + 12)) for start in range(3000, 3600, 12)]
    edges = [(node, node + 1) for node in range(1499)] + [
        (2299, node) for node in range(2000, 2299)
    ] * 2
    edges += [(2**63 - 1, -(2**63)), (5000, 5000)]
    edges += [
        (node, rng.choice(tree[:index]))
        for tree in expected[4:]
        for index, node in enumerate(tree)
        if index
    ]

    members = defaultdict(list)
    for node, component in to_sorted_rows(
        connected_components(frame(spark, "source bigint, target bigint", edges))
    ):
        members[component].append(node)
    assert sorted(members.values()) == sorted(expected)
