"""Exact overlap bounds that prune near-duplicate candidates in a large bucket, so the rest are never compared.

Shingles are ordered by ascending frequency. Given the first shingle two sets have in common, their overlap is at most
the shorter of the two suffixes starting there. Each shingle of a document therefore has a `reach`: the size of the
largest set that could still meet the similarity threshold. Two documents can match only if they share a shingle at
which each one's size is within the other's reach. This is the positional filter of Xiao, Wang, Lin and Yu (2008).

A page's unique content sorts first and its boilerplate last. When the boilerplate alone cannot meet the threshold, the
reach of its shingles is below the size of every page, and the whole bucket is pruned without any pairwise comparison.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clickloom.distributed.joins import join_lookup
from clickloom.functions.columns import aggregate, project
from clickloom.llm.signatures import SimilarityConfig, ShingleSets
from clickloom.llm.tables import checkpoint_rows, checkpoint_ids
from clickloom.llm.tasks import map_partitions, split_batches
from clickloom.llm.texts import Texts

_MULTIPLE_CLASSES_AGG = {"is_divided": "min(class) < max(class)"}


def find_candidate_groups(
    documents: DataFrame, keys: Sequence[str], config: SimilarityConfig
) -> DataFrame:
    """Group `documents` (`keys`, `text`, `class`) so that any near-duplicates from different classes share a group.

    Returns each member's `keys`, its group's `leader`, and `reach`, the size of its largest possible match in the group.
    """
    prefixes = checkpoint_ids(
        _get_prefix_shingles(documents.select(*keys, "class", "text"), keys, config)
    )
    bounds = aggregate(
        prefixes, ["shingle"], {"smallest": "min(size)", "widest": "max(reach)"}
    )
    candidates = checkpoint_ids(
        join_lookup(prefixes, bounds, ["shingle"]).filter(
            "smallest <= reach AND size <= widest"
        )
    )
    groups = aggregate(
        candidates, ["shingle"], {"leader": f"min({keys[0]})"} | _MULTIPLE_CLASSES_AGG
    ).filter("is_divided")
    return aggregate(
        join_lookup(candidates, groups, ["shingle"], "inner"),
        ["leader", *keys],
        {"reach": "max(reach)"},
    )


def _get_prefix_shingles(
    documents: DataFrame, keys: Sequence[str], config: SimilarityConfig
) -> DataFrame:
    """Return each `shingle` that could be a document's first match with a near-duplicate, with `size` and `reach`."""

    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in split_batches(batches, "text"):
            shingle_sets = ShingleSets.of(Texts.of(batch["text"]), config.shingle_words)
            shingles = pa.LargeListArray.from_arrays(
                shingle_sets.offsets, shingle_sets.members.view(np.int64)
            )
            yield [*batch.drop_columns("text").columns, shingle_sets.sizes, shingles]

    doc_columns = [*keys, "class", "size"]
    schema = documents.drop("text").schema.toDDL() + ", size long, shingles array<long>"
    postings = checkpoint_rows(
        map_partitions(documents, compute_shingles, schema)
    ).selectExpr(*doc_columns, "explode(shingles) AS shingle")

    # A shingle found in only one class cannot produce a cross-class match, and implicitly ranks before all others.
    shared_shingles = aggregate(
        postings, ["shingle"], {"frequency": "count(*)"} | _MULTIPLE_CLASSES_AGG
    ).filter("is_divided")
    rank_agg = {
        "ranked": "sort_array(collect_list(struct(frequency, shingle))).shingle"
    }
    ranked = aggregate(
        join_lookup(postings, shared_shingles, ["shingle"], "inner"),
        doc_columns,
        rank_agg,
    )

    min_percent = config.min_percent
    prefix_expr = f"slice(ranked, 1, int(greatest(size(ranked) - ({min_percent} * size - 1) div 100, 0)))"
    exploded = ranked.selectExpr(
        *doc_columns,
        "size(ranked) AS n_shared",
        f"posexplode({prefix_expr}) AS (passed, shingle)",
    )
    reach_expr = (
        f"bigint(n_shared - passed) * {100 + min_percent} div {min_percent} - size"
    )
    return project(exploded, [*doc_columns, "shingle"], {"reach": reach_expr})
