"""Near-duplicate detection using an inverted-index join on MinHash signature coordinates.

1. Documents with the same shingle set are deduplicated to one representative.
2. Each representative is indexed by the coordinate-value pairs of its signature. If two signatures collide on at least
   t of k coordinates, they collide among their k - t + 1 rarest pairs, so only that prefix is joined (prefix
   filtering). Pairs that come from boilerplate are frequent, so they fall outside the prefix.
3. Posting lists that start with the same document (the *leader*) are joined in one task, which counts collisions and
   verifies matches on the full sets (see `signatures.merge_duplicate_clusters`). The task emits only links that merge
   separate clusters.
4. The connected components of the links are the duplicate groups.

Candidate groups that are too large for one task are split into blocks. Adjacent blocks are joined first, which connects
most of a large set of near duplicates in linear time. Exact bounds then identify documents in different clusters that
could still be similar (see `overlap_bounds`), and only their blocks are joined. Pages that only share a template are pruned.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from clickloom.distributed.joins import join_lookup, broadcast_if_small
from clickloom.functions.columns import aggregate, project
from clickloom.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    find_run_offsets,
)
from clickloom.llm.overlap_bounds import find_candidate_groups
from clickloom.llm.signatures import (
    COORDINATE_MASK,
    SimilarityConfig,
    ShingleSets,
    merge_duplicate_clusters,
)
from clickloom.llm.tables import TEXT_KEY, checkpoint_rows, checkpoint_ids
from clickloom.llm.tasks import map_partitions, split_batches, with_text_bytes
from clickloom.llm.texts import Texts
from clickloom.operators.graph import connected_components
from clickloom.session import SharedSettings

_KEYS = ["doc_id", "text_key"]
_SKETCH_SCHEMA = "doc_id long, text_key long, n_shingles long, fingerprint binary, signature array<long>"
# Spark estimates a join's size as the product of its inputs, and would otherwise shuffle tables measured to be small.
_MEASURED_SIZES = SharedSettings({"spark.sql.maxSinglePartitionBytes": str(2**63 - 1)})


@dataclass(frozen=True)
class BlockSize:
    """Upper limits on the average block size. A task joins two blocks at a time; block size does not affect the result."""

    documents: int = 1_000
    shingles: int = 500_000


def near_duplicate_groups(
    documents: DataFrame,
    resemblance: SimilarityConfig = SimilarityConfig(),
    block: BlockSize = BlockSize(),
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, `component_id` (the smallest id in its component) and `kept` flag.

    Words are split on ASCII whitespace and compared with A to Z lowercased. A text that is null or has no words has no
    shingles and no links. Rows that share an id are treated as one document with the links of all their texts. A row
    with a null id has no links and no component, and is kept. The similarity threshold is inclusive. Long texts are not
    truncated, other columns are ignored, and empty input returns no rows.
    """
    sketches, components = _cluster_documents(documents, resemblance, block)
    rows = join_lookup(sketches.select("doc_id", "n_shingles"), components, ["doc_id"])
    rows = rows.withColumn("component_id", coalesce("component_id", "doc_id"))
    return rows.selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id <=> component_id AS kept"
    )


def drop_near_duplicates(
    documents: DataFrame,
    resemblance: SimilarityConfig = SimilarityConfig(),
    block: BlockSize = BlockSize(),
) -> DataFrame:
    """Return the rows kept by `near_duplicate_groups` with all their columns, deduplicated by id and text."""
    sketches, components = _cluster_documents(documents, resemblance, block)
    rows = documents.selectExpr(
        "struct(*) AS document", "doc_id", f"{TEXT_KEY} AS text_key"
    )
    rows = rows.join(
        broadcast_if_small(
            components.filter("doc_id <> component_id").select("doc_id")
        ),
        "doc_id",
        "anti",
    )
    dup_keys = broadcast_if_small(
        sketches.groupBy(_KEYS).count().filter("count > 1").select(_KEYS)
    )
    if not dup_keys.isEmpty():
        rows = join_lookup(rows, dup_keys, _KEYS, "anti").union(
            join_lookup(rows, dup_keys, _KEYS, "semi").dropDuplicates(_KEYS)
        )
    return rows.select("document.*")


def _cluster_documents(
    documents: DataFrame, resemblance: SimilarityConfig, block: BlockSize
) -> tuple[DataFrame, DataFrame]:
    """Return the sketch of every row and the `component_id` of every `doc_id` that has shingles."""
    texts = with_text_bytes(documents, f"{TEXT_KEY} AS text_key")
    sketches = checkpoint_rows(_compute_sketches(texts, resemblance))
    valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    deduplicated = aggregate(
        valid_sketches,
        ["fingerprint"],
        {"first": "min(struct(doc_id, text_key, n_shingles, signature))"},
    )
    representatives = checkpoint_rows(deduplicated.select("fingerprint", "first.*"))

    members = checkpoint_ids(_group_candidates_by_leader(representatives, resemblance))
    member_keys = broadcast_if_small(members.select(_KEYS).distinct())
    contents = texts.join(member_keys, _KEYS, "semi").dropDuplicates(_KEYS)
    contents = checkpoint_rows(
        contents.join(
            representatives.join(member_keys, _KEYS, "semi").select(
                *_KEYS, "signature"
            ),
            _KEYS,
        )
    )
    with _MEASURED_SIZES.applied(documents.sparkSession):
        components = _find_components(members, contents, resemblance, block)

    groups = representatives.join(components, "doc_id", "left")
    groups = groups.selectExpr(
        "fingerprint", "coalesce(component_id, doc_id) AS component_id"
    )
    assigned = join_lookup(
        valid_sketches.select("doc_id", "fingerprint"), groups, ["fingerprint"]
    )
    return sketches, _merge_components_by_id(
        checkpoint_ids(assigned.select("doc_id", "component_id").distinct())
    )


def _compute_sketches(texts: DataFrame, resemblance: SimilarityConfig) -> DataFrame:
    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in split_batches(batches, "text"):
            shingles = ShingleSets.of(
                Texts.of(batch["text"]), resemblance.shingle_words
            )
            packed = Texts(
                shingles.members.view(np.uint8),
                shingles.offsets * shingles.members.itemsize,
            )
            fingerprints = list(map(xxhash.xxh3_128_digest, packed.to_list()))
            offsets = np.arange(len(batch) + 1) * resemblance.coordinates
            signatures = pa.LargeListArray.from_arrays(
                offsets, shingles.signatures(resemblance.coordinates).ravel()
            )
            yield [
                batch["doc_id"],
                batch["text_key"],
                shingles.sizes,
                fingerprints,
                signatures,
            ]

    return map_partitions(texts, sketch_partition, _SKETCH_SCHEMA)


def _group_candidates_by_leader(
    representatives: DataFrame, resemblance: SimilarityConfig
) -> DataFrame:
    """Return the documents in each `leader`'s prefix posting lists, with the `coordinates` of those lists."""
    postings = representatives.selectExpr(*_KEYS, "explode(signature) AS posting")
    shared_postings = checkpoint_rows(
        aggregate(postings, ["posting"], {"frequency": "count(*)"}).filter(
            "frequency > 1"
        )
    )
    ranked_agg = {"ranked": "sort_array(collect_list(struct(frequency, posting)))"}
    candidates = aggregate(
        postings.join(shared_postings.hint("shuffle_hash"), "posting"),
        _KEYS,
        ranked_agg,
    )

    # Pairs that are unique to the document make up the rest of its prefix.
    min_collisions = resemblance.min_collisions
    prefix_expr = f"explode(slice(ranked.posting, 1, greatest(size(ranked) - {min_collisions} + 1, 0))) AS posting"
    prefixes = checkpoint_ids(candidates.selectExpr(*_KEYS, prefix_expr))
    posting_lists = aggregate(
        prefixes, ["posting"], {"leader": "min(doc_id)", "length": "count(*)"}
    ).filter("length > 1")
    coordinates_agg = {"coordinates": f"collect_list(int(posting & {COORDINATE_MASK}))"}
    members = aggregate(
        join_lookup(prefixes, posting_lists, ["posting"], "inner"),
        ["leader", *_KEYS],
        coordinates_agg,
    )
    return members.join(representatives.select(*_KEYS, "n_shingles"), _KEYS)


def _find_components(
    members: DataFrame,
    contents: DataFrame,
    resemblance: SimilarityConfig,
    block: BlockSize,
) -> DataFrame:
    """Return the `component_id` for the `doc_id` of every representative that has a link."""
    blocked = checkpoint_ids(_assign_blocks(members, ["leader"], block))
    large_groups = blocked.filter("blocks > 2")
    small_groups = blocked.filter("blocks <= 2")
    if large_groups.isEmpty():
        return _assign_component_ids(
            _join_tiles(_build_adjacent_tiles(small_groups), contents, resemblance)
        )

    # Assign each document to one primary large group. One block of each other group is enough to connect their large clusters.
    with_primary_leader = project(
        large_groups,
        ["*"],
        {"home": f"min(leader) OVER (PARTITION BY {', '.join(_KEYS)})"},
    )
    pruned = checkpoint_ids(
        with_primary_leader.filter("leader = home OR block = 0").select(members.columns)
    )
    pruned = _assign_blocks(pruned, ["leader"], block)
    components = _assign_component_ids(
        _join_tiles(
            _build_adjacent_tiles(small_groups.unionByName(pruned)),
            contents,
            resemblance,
        )
    )

    unresolved = checkpoint_ids(_find_unresolved_documents(large_groups, components))
    if unresolved.isEmpty():
        return components
    candidates = find_candidate_groups(
        unresolved.join(contents, _KEYS), _KEYS, resemblance
    )
    candidates = checkpoint_ids(candidates.join(unresolved, _KEYS))
    if candidates.isEmpty():
        return components
    new_links = checkpoint_ids(
        _join_tiles(_build_remaining_tiles(candidates, block), contents, resemblance)
    )
    return (
        components
        if new_links.isEmpty()
        else _assign_component_ids(new_links.union(components))
    )


def _assign_blocks(members: DataFrame, keys: list[str], block: BlockSize) -> DataFrame:
    """Group members by `keys`, and add the number of `blocks` per group and each member's hash-assigned `block`."""
    n_blocks_expr = f"ceil(greatest(count(*) / {block.documents}, sum(n_shingles) / {block.shingles}))"
    with_block_counts = join_lookup(
        members,
        aggregate(members, keys, {"blocks": f"least({n_blocks_expr}, count(*))"}),
        keys,
    )
    return with_block_counts.withColumn(
        "block", expr("pmod(xxhash64(leader, doc_id, text_key), blocks)")
    )


def _build_adjacent_tiles(blocked: DataFrame) -> DataFrame:
    """Build a tile for each pair of a leader's consecutive blocks, with every member in its own cluster (`class`)."""
    tile_expr = "explode(sequence(greatest(block - 1, 0), least(block, greatest(blocks - 2, 0)))) AS tile"
    return blocked.selectExpr("*", tile_expr, "doc_id AS class")


def _find_unresolved_documents(
    large_groups: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the `class`, size and prefix `coordinates` of documents in large groups that still span several clusters."""
    clustered = large_groups.join(components, "doc_id", "left").withColumn(
        "class", coalesce("component_id", "doc_id")
    )
    unresolved = aggregate(
        clustered, ["leader"], {"is_divided": "min(class) < max(class)"}
    ).filter("is_divided")
    coordinates_agg = {"coordinates": "flatten(collect_list(coordinates))"}
    return aggregate(
        join_lookup(clustered, unresolved, ["leader"], "inner"),
        [*_KEYS, "class", "n_shingles"],
        coordinates_agg,
    )


def _build_remaining_tiles(candidates: DataFrame, block: BlockSize) -> DataFrame:
    """Build one tile for a leader with few `candidates`, or else one per block pair that could produce a new link.

    A pair needs a `stray` (outside the largest cluster), a `host` (can be the smaller document), and compatible sizes.
    """
    sizes = aggregate(
        candidates,
        ["leader", "class"],
        {"size": "count(*)", "shingles": "sum(n_shingles)"},
    )
    is_large_group = (
        f"sum(size) > {2 * block.documents} OR sum(shingles) > {2 * block.shingles}"
    )
    largest = aggregate(
        sizes,
        ["leader"],
        {"largest": "max(struct(size, class)).class", "is_crowd": is_large_group},
    )
    flags = {
        "stray": "class <> largest OR NOT is_crowd",
        "host": "n_shingles <= reach OR NOT is_crowd",
    }
    blocked = _assign_blocks(
        project(join_lookup(candidates, largest, ["leader"]), ["*"], flags),
        ["leader", *flags],
        block,
    )
    blocked = checkpoint_ids(
        blocked.withColumn("block", expr("4 * block + 2 * int(stray) + int(host)"))
    )

    size_bounds = {"smallest": "min(n_shingles)", "reach": "max(reach)"}
    blocks = aggregate(blocked, ["leader", "block", *flags], size_bounds)
    host_blocks = blocks.filter("host").selectExpr("leader", "struct(*) AS a")
    pairs = join_lookup(
        blocks.selectExpr("leader", "struct(*) AS b"), host_blocks, ["leader"], "inner"
    )
    pairs = pairs.filter("(a.stray OR b.stray) AND (a.block <= b.block OR NOT b.host)")
    pairs = pairs.filter("a.smallest <= b.reach AND b.smallest <= a.reach")
    block_expr = "explode(array_distinct(array(a.block, b.block))) AS block"
    tiles = pairs.selectExpr(
        "leader", block_expr, "shiftleft(a.block, 32) + b.block AS tile"
    )
    return join_lookup(blocked, tiles, ["leader", "block"], "inner")


def _join_tiles(
    tiles: DataFrame, contents: DataFrame, resemblance: SimilarityConfig
) -> DataFrame:
    """Compare the documents in each (`leader`, `tile`) and return links (`source`, `target`) between their clusters."""

    def join_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch, offsets in _rebatch_by_tile(batches):
            shingles = ShingleSets.of(
                Texts.of(batch["text"]), resemblance.shingle_words
            )
            signatures = batch["signature"].flatten().to_numpy().reshape(len(batch), -1)
            in_prefix = np.zeros(signatures.shape, bool)
            row_indices = offsets_to_segment_ids(
                lengths_to_offsets(batch["coordinates"].value_lengths().to_numpy())
            )
            in_prefix[row_indices, batch["coordinates"].flatten().to_numpy()] = True
            cluster_ids = batch["class"].to_numpy()
            merged_ids = np.concatenate(
                [
                    merge_duplicate_clusters(
                        signatures[tile],
                        in_prefix[tile],
                        shingles.part(tile),
                        cluster_ids[tile],
                        resemblance,
                    )
                    for tile in map(slice, offsets[:-1], offsets[1:])
                ]
            )
            yield [
                cluster_ids[merged_ids != cluster_ids],
                merged_ids[merged_ids != cluster_ids],
            ]

    rows = tiles.select("leader", "tile", *_KEYS, "class", "coordinates").join(
        contents, _KEYS
    )
    sorted_rows = rows.repartition("leader", "tile").sortWithinPartitions(
        "leader", "tile", *_KEYS
    )
    return map_partitions(sorted_rows, join_partition, "source long, target long")


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch sorted rows so that no tile is split across batches, and yield each batch with its tile offsets."""
    remainder = None
    for chunk in split_batches(batches, "text"):
        batch = chunk if remainder is None else pa.concat_batches([remainder, chunk])
        offsets = find_run_offsets(batch["leader"].to_numpy(), batch["tile"].to_numpy())
        remainder = batch.slice(offsets[-2])
        if len(offsets) > 2:
            yield batch.slice(0, offsets[-2]), offsets[:-1]
    if remainder is not None:
        yield remainder, np.array([0, len(remainder)])


def _merge_components_by_id(assigned: DataFrame) -> DataFrame:
    """Merge components that contain different texts with the same `doc_id`."""
    if assigned.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return assigned
    return _assign_component_ids(assigned.toDF("source", "target"))


def _assign_component_ids(links: DataFrame) -> DataFrame:
    nodes = connected_components(links)
    component_ids = aggregate(nodes, ["component"], {"component_id": "min(node)"})
    return checkpoint_ids(
        join_lookup(nodes, component_ids, ["component"]).selectExpr(
            "node AS doc_id", "component_id"
        )
    )
