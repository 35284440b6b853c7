"""PageRank and connected components implemented as iterative joins and aggregations.

Adjacency lists are never collected, so a high-degree node is just a hot join key. Lineage is truncated by writing
to the shared checkpoint directory, so losing an executor costs at most the current iteration.
"""

from pyspark.sql import DataFrame

from clickloom.distributed.joins import join_lookup
from clickloom.distributed.scratch import materialize, materialize_ids, release
from clickloom.functions.columns import aggregate, project

STEPS_PER_CHECK = 8
PASSES_IN_ID_ORDER = 3


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Compute the weighted PageRank `score` of every `node` in `edges` (`source`, `target`, `weight`).

    Dangling nodes use the same distribution as random teleportation. PageRank is therefore proportional to the
    solution of `mass = 1 + damping * inflow`, and an iteration needs no global sum. If an iteration changes no mass
    by more than e, every mass has a relative error of at most e. Iteration stops once that bound, plus the
    corresponding bound for the total, guarantees that each score is within the relative `tolerance`.
    """
    transitions, nodes = map(materialize, _build_transition_tables(edges, damping))
    ranks = nodes.selectExpr("target", "1D AS mass", "0D AS last_mass", "passed_on")
    convergence_aggs = {
        "nodes": "count(*)",
        "total": "coalesce(sum(mass), 1)",
        "lost": "sum(mass * (1 - passed_on))",
        "error": f"max(abs(mass - last_mass)) + sum(abs(mass - last_mass)) / sum(mass) / {1 - damping}D",
    }
    stats = aggregate(ranks, [], convergence_aggs).first()
    checkpoints = []
    while stats.nodes and stats.error > tolerance / (1 + tolerance):
        # At the fixed point, each iteration loses as much mass as it adds. Rescaling to match speeds up convergence.
        ranks = project(
            ranks, ["target"], {"mass": f"mass * {stats.nodes / stats.lost}D"}
        )
        for _ in range(STEPS_PER_CHECK - 1):
            ranks = aggregate(
                _compute_contributions(transitions, ranks),
                ["target"],
                {"mass": "1 + sum(arrived)"},
            )
        ranks = materialize(_step_with_previous_mass(transitions, nodes, ranks))
        release(*checkpoints)
        stats = aggregate(ranks, [], convergence_aggs).first()
        checkpoints = [ranks]
    return ranks.selectExpr("target AS node", f"mass / {stats.total}D AS score")


def _build_transition_tables(
    edges: DataFrame, damping: float
) -> tuple[DataFrame, DataFrame]:
    """Return edges with their damped transition probability (`flow`) and nodes with their total outflow (`passed_on`)."""
    out_weights = aggregate(edges, ["source"], {"out_weight": "sum(weight)"})
    transitions = join_lookup(edges, out_weights, ["source"]).selectExpr(
        "source", "target", f"{damping}D * weight / out_weight AS flow"
    )
    endpoints = edges.selectExpr(
        f"stack(2, source, {damping}D, target, 0D) AS (target, passed_on)"
    )
    return transitions, aggregate(
        endpoints, ["target"], {"passed_on": "max(passed_on)"}
    )


def _compute_contributions(transitions: DataFrame, ranks: DataFrame) -> DataFrame:
    """Compute each edge's contribution to its target. Nodes with no in-edges have mass 1 and need no row in `ranks`."""
    joined = join_lookup(
        transitions, ranks.selectExpr("target AS source", "mass AS sent"), ["source"]
    )
    return joined.selectExpr("target", "flow * coalesce(sent, 1D) AS arrived")


def _step_with_previous_mass(
    transitions: DataFrame, nodes: DataFrame, ranks: DataFrame
) -> DataFrame:
    """Run one iteration and return every node with its updated `mass` and its previous mass as `last_mass`."""
    combined = _compute_contributions(transitions, ranks)
    for df in (ranks, nodes):
        combined = combined.unionByName(df, allowMissingColumns=True)
    update_aggs = {
        "mass": "1 + coalesce(sum(arrived), 0D)",
        "last_mass": "coalesce(max(mass), 1D)",
        "passed_on": "max(passed_on)",
    }
    return aggregate(combined, ["target"], update_aggs)


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a `component` id to every `node` in the undirected `edges` (`source`, `target`).

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration maps every node to the minimum of
    its closed neighbourhood under a new pseudo-random order, which shrinks the graph by a constant factor regardless
    of topology. A path of a million nodes takes about twenty iterations, each on fewer edges. The first iterations
    order by node id, which contracts a star centred on its smallest node in one step.
    """
    edges = materialize_ids(edges)
    components = edges.selectExpr("source AS node", "source AS component").filter(
        "false"
    )
    mappings = []
    while not edges.isEmpty():
        incident_edges = edges.selectExpr(
            "explode(array(source, target)) AS node", "source", "target"
        )
        sort_key = (
            "{}"
            if len(mappings) < PASSES_IN_ID_ORDER
            else f"xxhash64({len(mappings)}, {{}})"
        ).format
        min_endpoint = (
            f"IF({sort_key('source')} < {sort_key('target')}, source, target)"
        )
        representative_agg = {
            "name": f"min_by({min_endpoint}, {sort_key(min_endpoint)})"
        }
        mapping = materialize_ids(
            aggregate(incident_edges, ["node"], representative_agg)
        )
        mappings.append(mapping)
        relabelled = edges
        for key in ("source", "target"):
            relabelled = join_lookup(
                relabelled,
                mapping.selectExpr(f"node AS {key}", f"name AS {key}_name"),
                [key],
            )
        contracted = relabelled.filter("source_name <> target_name").selectExpr(
            "least(source_name, target_name) AS source",
            "greatest(source_name, target_name) AS target",
        )
        previous_edges = edges
        edges = materialize_ids(contracted.distinct())
        release(previous_edges)

    for mapping in reversed(mappings):
        resolved = join_lookup(
            mapping, components.withColumnRenamed("node", "name"), ["name"]
        )
        components = materialize_ids(
            resolved.selectExpr("node", "coalesce(component, name) AS component")
        )
    return components
