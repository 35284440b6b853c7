"""Recommend catalogue products that a user has not interacted with yet.

The model is item-to-item similarity with a popularity prior. A product's score for a user is its share of all visits,
plus its similarity to each product that the user showed interest in, weighted by that interest.

Scores account for every edge in the similarity graph. However, joining a best seller's users to all its edges is nearly
a cross join of users and products, so the search starts with each product's most similar and most popular neighbours.
It bounds the contribution of the remaining edges, and goes deeper only for users whose top picks could still change.
A product with no edge from a user's products scores only its prior, so only the most popular few need to be considered.
"""

from pyspark.sql import DataFrame

from clickloom.distributed.joins import union_by_name, join_lookup
from clickloom.distributed.ordering import (
    add_row_numbers,
    add_running_totals,
    top_n_per_key,
)
from clickloom.distributed.parallel import run_concurrently
from clickloom.distributed.scratch import materialize, release
from clickloom.functions.actions import BROWSE, PAIR_KEYS, SKU_KEYS, USER_KEYS
from clickloom.functions.columns import aggregate, project
from clickloom.functions.times import decay_weight
from clickloom.operators.browsing import (
    browse_transitions,
    count_undirected_transition_users,
)
from clickloom.operators.products import filter_to_catalog
from clickloom.settings import DEFAULTS, Settings
from clickloom.windows import DateWindow

# Pseudo-count added to the denominator to shrink the similarities of products with few transitions.
SHRINKAGE = 5
# Weight of the popularity prior: the baseline interest that every user is assumed to have in popular products.
PRIOR_INTEREST = 5

_DEPTH_GROWTH_FACTOR = 8
_POSITIONS_PER_BLOCK = 4096
# A user's candidates are scored in one hash bucket, plus another for every this many products they interacted with.
_PRODUCTS_PER_BUCKET = 256
# Scores are rounded so that floating-point summation order cannot break ties. The bounds allow for this rounding.
_ROUNDING_STEP = 1e-9


def recommend(
    actions: DataFrame,
    catalog: DataFrame,
    window: DateWindow,
    picks: int = 10,
    first_depth: int = 64,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return up to `picks` top-scoring unseen, active catalogue products for each user with catalogue activity.

    The search starts with at most `first_depth` edges per product. This value does not affect the result.
    """
    interest_expr = f"log1p(sum({decay_weight(window.age(), settings.daily_decay)}))"
    interests, edges = run_concurrently(
        actions.sparkSession,
        [
            lambda: materialize(
                filter_to_catalog(
                    aggregate(actions, PAIR_KEYS, {"interest": interest_expr}), catalog
                )
            ),
            lambda: materialize(similar_products(actions, catalog)),
        ],
    )
    visitor_counts = aggregate(interests, SKU_KEYS, {"visitors": "count(*)"})
    ranked, totals = add_running_totals(
        visitor_counts,
        ["visitors DESC", "sku_id"],
        {"position": "1", "visits": "visitors"},
    )
    prior_expr = f"{PRIOR_INTEREST} * visitors / {max(totals['visits'], 1)}"
    priors = materialize(
        project(ranked, [*SKU_KEYS, "position"], {"prior": prior_expr})
    )
    edges = _with_search_depths(edges, priors)

    scored_batches, depth = [], first_depth
    while not scored_batches or not interests.isEmpty():
        scores, unresolved_users = _search_at_depth(
            interests, edges, priors, totals["position"], picks, depth
        )
        scored_batches.append(scores)
        interests = materialize(
            join_lookup(interests, unresolved_users, USER_KEYS, "left_semi")
        )
        depth = depth * _DEPTH_GROWTH_FACTOR
    top_picks = top_n_per_key(
        union_by_name(scored_batches),
        USER_KEYS,
        ["score DESC", "sku_id"],
        picks,
        "pick_rank",
    )
    return top_picks.selectExpr(*USER_KEYS, "pick_rank", *SKU_KEYS, "score")


def similar_products(actions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each catalogue product's `similarity` to every `neighbour` browsed directly before or after it.

    A product's similarities sum to less than 1.
    """
    edges = count_undirected_transition_users(
        browse_transitions(
            filter_to_catalog(actions.filter(f"action_type = {BROWSE}"), catalog)
        )
    )
    symmetric_edges = edges.selectExpr(
        "stack(2, sku_id, next_sku_id, next_sku_id, sku_id) AS (sku_id, neighbour)",
        "movers",
    )
    with_totals = join_lookup(
        symmetric_edges,
        aggregate(symmetric_edges, SKU_KEYS, {"all_movers": "sum(movers)"}),
        SKU_KEYS,
    )
    return project(
        with_totals,
        [*SKU_KEYS, "neighbour"],
        {"similarity": f"movers / ({SHRINKAGE} + all_movers)"},
    )


def _with_search_depths(edges: DataFrame, priors: DataFrame) -> DataFrame:
    """Add to each edge its neighbour's `prior` and the minimum search `depth` at which it is traversed.

    The depth budget is split evenly between the most similar and the most popular neighbours. Similarity is ranked from
    a histogram and popularity over balanced range partitions, so a best seller's edges do not all land in one task.
    """
    edges = join_lookup(
        edges, priors.selectExpr("sku_id AS neighbour", "prior"), ["neighbour"]
    )
    numbered = materialize(
        add_row_numbers(edges, [*SKU_KEYS, "prior DESC", "neighbour"], "turn")[0]
    )
    rank_keys = [*SKU_KEYS, "similarity"]
    rank_exprs = {
        "place": "sum(equals) OVER (PARTITION BY sku_id ORDER BY similarity DESC)"
    }
    ranked = join_lookup(
        numbered,
        project(
            aggregate(numbered, rank_keys, {"equals": "count(*)"}),
            rank_keys,
            rank_exprs,
        ),
        rank_keys,
    )
    ranked = join_lookup(
        ranked, aggregate(numbered, SKU_KEYS, {"first_turn": "min(turn)"}), SKU_KEYS
    )
    ranked = materialize(
        project(
            ranked, edges.columns, {"depth": "2 * least(place, turn - first_turn + 1)"}
        )
    )
    release(numbered)
    return ranked


def _score_expr(affinity: str, prior: str) -> str:
    return f"(rint({affinity} / {_ROUNDING_STEP}) * {_ROUNDING_STEP} + {prior})"


def _ranking_key_expr(score: str, sku: str) -> str:
    """Build a sort key that is greater for a higher `score`, with ties going to the smaller product id."""
    return f"named_struct('score', {score}, 'precedence', ~{sku})"


def _search_at_depth(
    interests: DataFrame,
    edges: DataFrame,
    priors: DataFrame,
    num_products: int,
    picks: int,
    depth: int,
) -> tuple[DataFrame, DataFrame]:
    """Return exact scores for the possible picks of users resolved at `depth`, and the unresolved users."""
    pruned_edges = edges.filter(f"depth > {depth}")
    max_aggs = {
        "strongest": "max(similarity)",
        "likeliest": f"max({_ranking_key_expr('prior', 'neighbour')})",
    }
    interests = materialize(
        join_lookup(interests, aggregate(pruned_edges, SKU_KEYS, max_aggs), SKU_KEYS)
    )
    # Pruned edges add at most `slack` to a score, and `outside` bounds the ranking key of products reached only
    # through them. Both are null for a user with no pruned edges.
    upper_bound = _score_expr("sum(interest * strongest)", "max(likeliest).score")
    user_aggs = {
        "touched": "count(*)",
        "lanes": f"1 + count(*) div {_PRODUCTS_PER_BUCKET}",
        "slack": f"sum(interest * strongest) + {_ROUNDING_STEP}",
        "outside": _ranking_key_expr(upper_bound, "(~max(likeliest).precedence)"),
    }
    user_stats = materialize(aggregate(interests, USER_KEYS, user_aggs))
    popular_products = join_lookup(
        _popular_positions(user_stats, picks, num_products),
        priors,
        ["position"],
        "inner",
    )
    active_edges = edges.filter(f"depth <= {depth}")
    candidates = materialize(
        _partial_scores(
            join_lookup(interests, user_stats, USER_KEYS),
            active_edges,
            popular_products,
            picks,
        )
    )

    # Scoring more than `depth` extra candidates exactly costs more than searching deeper, so a user is resolved only
    # if the next candidate cannot reach the top picks.
    max_candidates = picks + depth
    score_expr = _score_expr("affinity", "prior")
    top_candidates = top_n_per_key(
        candidates,
        USER_KEYS,
        [f"{score_expr} DESC", "sku_id"],
        max_candidates + 1,
        "place",
    )
    threshold_aggs = {
        "entry": f"min(IF(place <= {picks}, affinity + prior, NULL)) - {2 * _ROUNDING_STEP}",
        "last_pick": f"min(IF(place <= {picks}, {_ranking_key_expr(score_expr, 'sku_id')}, NULL))",
        "runner_up": f"max(IF(place > {max_candidates}, affinity + prior, NULL))",
    }
    resolved_flag = {
        "settled": "slack IS NULL OR (outside < last_pick AND coalesce(runner_up + slack < entry, true))"
    }
    bounds = user_stats.join(
        aggregate(top_candidates, USER_KEYS, threshold_aggs), "user_id"
    )
    bounds = materialize(project(bounds, [*USER_KEYS, "slack", "entry"], resolved_flag))
    shortlist = join_lookup(candidates, bounds.filter("settled"), USER_KEYS, "inner")
    shortlist = shortlist.filter(
        "affinity + prior + coalesce(slack, 0) >= entry"
    ).select(candidates.columns)
    scores = _exact_scores(
        shortlist, interests.filter("strongest IS NOT NULL"), pruned_edges.drop("prior")
    )
    return scores, bounds.filter("NOT settled").select(*USER_KEYS)


def _partial_scores(
    interests: DataFrame, edges: DataFrame, popular_products: DataFrame, picks: int
) -> DataFrame:
    """Return the `prior` and partial `affinity` of unseen products reached through `edges` or in `popular_products`.

    Candidates that trail `picks` others in their bucket by more than the user's `slack` cannot qualify and are dropped.
    """
    neighbours = join_lookup(interests, edges, SKU_KEYS, "inner")
    user_columns = [*USER_KEYS, "lanes", "slack"]
    neighbour_exprs = {
        "sku_id": "neighbour",
        "affinity": "interest * similarity",
        "touched": "false",
    }
    contributions = union_by_name(
        [
            project(neighbours, [*user_columns, "prior"], neighbour_exprs),
            project(
                popular_products,
                [*user_columns, *SKU_KEYS, "prior"],
                {"affinity": "0D", "touched": "false"},
            ),
            project(
                interests,
                [*user_columns, *SKU_KEYS],
                {"prior": "0D", "affinity": "0D", "touched": "true"},
            ),
        ]
    )
    bucketed = project(
        contributions, ["* EXCEPT (lanes)"], {"lane": "pmod(xxhash64(sku_id), lanes)"}
    )
    candidate_aggs = {"affinity": "sum(affinity)"} | {
        name: f"max({name})" for name in ("prior", "slack", "touched")
    }
    candidates = aggregate(
        bucketed.repartition(*USER_KEYS, "lane"), [*PAIR_KEYS, "lane"], candidate_aggs
    ).filter("NOT touched")
    window_spec = "PARTITION BY user_id, lane ORDER BY affinity + prior DESC ROWS UNBOUNDED PRECEDING"
    ranked = project(
        candidates,
        ["*"],
        {"entry": f"nth_value(affinity + prior, {picks}) OVER ({window_spec})"},
    )
    can_qualify = f"entry IS NULL OR affinity + prior + coalesce(slack, 0) >= entry - {2 * _ROUNDING_STEP}"
    return ranked.filter(can_qualify).selectExpr(*PAIR_KEYS, "affinity", "prior")


def _exact_scores(
    candidates: DataFrame, interests: DataFrame, edges: DataFrame
) -> DataFrame:
    """Complete the partial scores by joining only the `edges` that lead to a candidate."""
    edge_lookups = candidates.selectExpr(
        *USER_KEYS, "sku_id AS neighbour", "prior"
    ).join(interests, "user_id")
    contributions = edge_lookups.join(edges, [*SKU_KEYS, "neighbour"]).selectExpr(
        *USER_KEYS, "neighbour", "interest * similarity", "prior"
    )
    return aggregate(
        candidates.union(contributions),
        PAIR_KEYS,
        {"score": _score_expr("sum(affinity)", "max(prior)")},
    )


def _popular_positions(
    user_stats: DataFrame, num_extra: int, num_products: int
) -> DataFrame:
    """Return one row per user and popularity `position`, up to `touched` + `num_extra`.

    Long ranges are split into blocks to avoid skew.
    """
    max_position = f"least(touched + {num_extra}, {num_products})"
    blocks = project(
        user_stats,
        ["*"],
        {"block": f"explode(sequence(1L, {max_position}, {_POSITIONS_PER_BLOCK}L))"},
    )
    block_positions = (
        f"sequence(block, least(block + {_POSITIONS_PER_BLOCK - 1}, {max_position}))"
    )
    return project(
        blocks.repartition("user_id", "block"),
        user_stats.columns,
        {"position": f"explode({block_positions})"},
    )
