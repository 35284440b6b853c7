"""Product features derived from users' transitions between product pages."""

from pyspark.sql import DataFrame

from clickloom.distributed.joins import join_lookup, broadcast_if_small
from clickloom.distributed.ordering import top_n_per_key, with_previous_row
from clickloom.distributed.scratch import materialize
from clickloom.functions.actions import BROWSE, SKU_KEYS, USER_KEYS
from clickloom.functions.columns import aggregate, project
from clickloom.operators.graph import connected_components, page_rank

MAX_TRANSITION_MINUTES = 30
TRANSITION_KEYS = ("sku_id", "next_sku_id")
HEAVY_USER_BROWSES = 10_000

_BROWSE_ORDER = ("user_id", "action_time", "sku_id")


def browse_transitions(
    actions: DataFrame,
    max_minutes: int = MAX_TRANSITION_MINUTES,
    busy_browses: int = HEAVY_USER_BROWSES,
) -> DataFrame:
    """Return one row (`user_id`, `sku_id`, `next_sku_id`) per pair of consecutive browses of different products.

    A user's distinct browses are ordered by time, then product, and the two must be at most `max_minutes` apart.

    Most browses are shuffled once, by user. To avoid skew, users with more than `busy_browses` browses are spread over
    many tasks, even if their browses fall in a short time span. This threshold does not affect the result.
    """
    browses = actions.filter(f"action_type = {BROWSE}").selectExpr(*_BROWSE_ORDER)
    browse_counts = aggregate(browses, USER_KEYS, {"volume": "count(*)"})
    heavy_users = broadcast_if_small(
        browse_counts.filter(f"volume > {busy_browses}").selectExpr(*USER_KEYS)
    )
    # No deduplication is needed here: duplicates sort together, and same-product transitions are filtered out below.
    lag_expr = f"lag(struct({', '.join(_BROWSE_ORDER)})) OVER (PARTITION BY user_id ORDER BY action_time, sku_id)"
    with_previous = project(
        join_lookup(browses, heavy_users, USER_KEYS, "left_anti"),
        ["*"],
        {"previous": lag_expr},
    )
    if not heavy_users.isEmpty():
        with_previous = with_previous.unionByName(
            with_previous_row(
                join_lookup(browses, heavy_users, USER_KEYS, "left_semi").distinct(),
                _BROWSE_ORDER,
            )
        )
    within_max_gap = (
        f"action_time <= previous.action_time + INTERVAL '{max_minutes}' MINUTE"
    )
    transitions = with_previous.filter(
        f"previous.user_id = user_id AND previous.sku_id <> sku_id AND {within_max_gap}"
    )
    return transitions.selectExpr(
        *USER_KEYS, "previous.sku_id AS sku_id", "sku_id AS next_sku_id"
    )


def count_transition_users(transitions: DataFrame) -> DataFrame:
    """Count the distinct users (`movers`) of each directed product-to-product transition."""
    return aggregate(
        transitions, TRANSITION_KEYS, {"movers": "count(DISTINCT user_id)"}
    )


def count_undirected_transition_users(transitions: DataFrame) -> DataFrame:
    """Like `count_transition_users`, but ignoring direction. The smaller product id comes first."""
    undirected_keys = {
        "sku_id": "least(sku_id, next_sku_id)",
        "next_sku_id": "greatest(sku_id, next_sku_id)",
    }
    return count_transition_users(project(transitions, USER_KEYS, undirected_keys))


def sku_next_browsed(actions: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the `top_n` products that the most users browsed directly after each product. Ties go to the smaller id."""
    return top_n_per_key(
        count_transition_users(browse_transitions(actions)),
        SKU_KEYS,
        ["movers DESC", "next_sku_id"],
        top_n,
        "next_rank",
    )


def sku_browse_rank(
    actions: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Compute the PageRank of each product in the transition graph, with edges weighted by distinct users."""
    edges = count_transition_users(browse_transitions(actions)).toDF(
        "source", "target", "weight"
    )
    return page_rank(materialize(edges), damping, tolerance).withColumnRenamed(
        "node", "sku_id"
    )


def sku_substitute_groups(
    actions: DataFrame, min_users: int = 2, min_percent: int = 5
) -> DataFrame:
    """Assign each browsed product to a substitute group: its connected component in the transition graph.

    Two products share an edge if at least `min_users` users, and `min_percent` percent of each product's viewers,
    navigated between them. The group id is the smallest product id in the group.
    """
    browses = actions.filter(f"action_type = {BROWSE}")
    skus = materialize(
        aggregate(browses, SKU_KEYS, {"browsers": "count(DISTINCT user_id)"})
    )
    edges = count_undirected_transition_users(browse_transitions(actions)).filter(
        f"movers >= {min_users}"
    )
    for join_key in TRANSITION_KEYS:
        edges = join_lookup(
            edges, skus.toDF(join_key, f"{join_key}_browsers"), [join_key]
        )
    edges = edges.filter(
        f"100 * movers >= {min_percent} * greatest(sku_id_browsers, next_sku_id_browsers)"
    )

    components = connected_components(
        edges.selectExpr("sku_id AS source", "next_sku_id AS target")
    )
    members = materialize(components.withColumnRenamed("node", "sku_id"))
    groups = aggregate(
        members, ["component"], {"smallest": "min(sku_id)", "size": "count(*)"}
    )
    sku_groups = skus.join(
        join_lookup(members, groups, ["component"]), "sku_id", "left"
    )
    return project(
        sku_groups,
        SKU_KEYS,
        {"group_id": "coalesce(smallest, sku_id)", "group_size": "coalesce(size, 1)"},
    )
