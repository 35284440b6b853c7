"""Align two tokenizations of a corpus and score each link by its corpus-wide frequency.

Tokens from the two tokenizers are *linked* when their byte ranges overlap. Shared token boundaries delimit *groups*.

1. The first pass aligns every text and counts the linked token id pairs. The counts are tree-aggregated as dense
   vectors indexed by a minimal perfect hash of the distinct pairs (see `pair_counts`).
2. The second pass recomputes the alignments, which is cheaper than storing the links, and looks up each link's count.

If the counts fit within the broadcast threshold, no texts or links are shuffled. Otherwise each document's distinct
pairs are shuffled to the shards that hold their counts.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from clickloom.distributed.joins import fits_broadcast
from clickloom.functions.columns import aggregate
from clickloom.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    ranges,
    segment_sums,
)
from clickloom.llm.pair_counts import (
    LANE_KEYS,
    PARTIAL_COUNTS_SCHEMA,
    PairCounts,
    PairTable,
    AggregationTree,
    replicate_per_lane,
    aggregate_partial_counts,
)
from clickloom.llm.tables import checkpoint_rows
from clickloom.llm.tasks import (
    map_groups,
    map_partitions,
    split_batches,
    with_text_bytes,
)
from clickloom.llm.texts import Texts
from clickloom.llm.tokenizer_pair import Alignment, load_tokenizer_pair

_SIZE_SCHEMA = "doc_id long, n_a long, n_b long, n_groups long, n_links long"
_SCORE_SCHEMA = "n_best long, count_sum long"


def broadcast_tokenizers(
    spark: SparkSession, byte_level_file: str, piece_model_file: str
) -> Broadcast:
    """Broadcast the model files of tokenizers A and B. Their sizes depend only on the vocabularies."""
    models = (
        Path(byte_level_file).read_text(encoding="utf-8"),
        Path(piece_model_file).read_bytes(),
    )
    return spark.sparkContext.broadcast(models)


def count_links(
    documents: DataFrame,
    tokenizers: Broadcast,
    tree: AggregationTree = AggregationTree(),
) -> PairCounts:
    """Count the links for each token id pair across all rows, including duplicate rows. See `align_documents`."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        alignments = (alignment for _, alignment in _align_batches(batches, tokenizers))
        return aggregate_partial_counts(
            ((alignment.pairs(), alignment.occurrences()) for alignment in alignments),
            tree,
        )

    return PairCounts.summed(
        map_partitions(
            with_text_bytes(documents), count_partition, PARTIAL_COUNTS_SCHEMA
        ),
        tree,
    )


def align_documents(
    documents: DataFrame, tokenizers: Broadcast, counts: PairCounts
) -> DataFrame:
    """Align the two tokenizations of each document and score its links against `counts`.

    Returns one row per input row: `doc_id`, `n_a`, `n_b`, `n_groups`, `n_links`, `n_best`, `count_sum` and `groups`.

    Tokenizer A encodes the text with a leading space, while B adds that space itself. Neither adds special tokens or
    recognizes them in the text. `groups` is a string of token ids like `a1,a2|b1;a3|b2,b3`. `count_sum` is the sum of
    the links' `counts`, and `n_best` is the number of links with the highest count for their B id, including ties. The
    job fails if a pair is missing from `counts`, so it must be computed from these documents or a superset of them.

    Texts that are null, empty or not reproduced by one of the tokenizations get zeros and empty groups. Very long
    texts are aligned in full. Null ids and duplicate rows are kept, other columns are ignored, and empty input returns
    no rows.
    """
    spark = documents.sparkSession
    texts = with_text_bytes(documents)
    if not fits_broadcast(spark, counts.table_bytes()):
        return _score_by_shard(texts, tokenizers, counts)
    lookup_table = spark.sparkContext.broadcast(
        PairTable.of(counts.shards.toArrow(), counts.tree)
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for doc_ids, alignment in _align_batches(batches, tokenizers):
            scores = map(
                alignment.per_text, lookup_table.value.look_up(alignment.pairs())
            )
            yield [
                doc_ids,
                *alignment.sizes(),
                *scores,
                load_tokenizer_pair(*tokenizers.value).groups(alignment),
            ]

    return map_partitions(
        texts, score_partition, f"{_SIZE_SCHEMA}, {_SCORE_SCHEMA}, groups string"
    )


def _align_batches(
    batches: Iterator[pa.RecordBatch], tokenizers: Broadcast
) -> Iterator[tuple[pa.Array, Alignment]]:
    for batch in split_batches(batches, "text"):
        yield batch["doc_id"], load_tokenizer_pair(*tokenizers.value).align(
            Texts.of(batch["text"])
        )


def _score_by_shard(
    texts: DataFrame, tokenizers: Broadcast, counts: PairCounts
) -> DataFrame:
    """Compute the result of `align_documents` with each task loading only one shard of the counts at a time."""
    tree = counts.tree

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for doc_ids, alignment in _align_batches(batches, tokenizers):
            groups = load_tokenizer_pair(*tokenizers.value).groups(alignment)
            yield [
                doc_ids,
                *alignment.sizes(),
                groups,
                _links_by_shard(alignment, tree),
            ]

    def score_requests(requests: pa.Table, shard: pa.Table) -> Iterator[list]:
        lookup_table = PairTable.of(shard, tree)
        for batch in requests.to_batches(max_chunksize=10_000):
            links, offsets = batch["links"].flatten(), lengths_to_offsets(
                batch["links"].value_lengths().to_numpy()
            )
            scores = lookup_table.look_up(links.field("pair").to_numpy())
            yield [
                batch["row"],
                *(
                    segment_sums(score * links.field("times").to_numpy(), offsets)
                    for score in scores
                ),
            ]

    aligned = map_partitions(
        texts,
        align_partition,
        f"{_SIZE_SCHEMA}, groups string, by_shard array<array<struct<pair long, times long>>>",
    )
    # Checkpoint the generated row ids so that they stay stable across retries.
    indexed = checkpoint_rows(
        aligned.selectExpr(
            "*", "monotonically_increasing_id() AS row", "spark_partition_id() AS lane"
        )
    )
    requests = tree.narrowed(
        indexed.selectExpr("row", "lane", "posexplode(by_shard) AS (shard, links)")
    )
    partial_scores = map_groups(
        requests,
        LANE_KEYS,
        score_requests,
        f"row long, {_SCORE_SCHEMA}",
        replicate_per_lane(counts.shards, requests),
    )
    sum_exprs = {name: f"sum({name})" for name in partial_scores.drop("row").columns}
    size_columns = aligned.drop("groups", "by_shard").columns
    return indexed.join(aggregate(partial_scores, ["row"], sum_exprs), "row").select(
        *size_columns, *sum_exprs, "groups"
    )


def _links_by_shard(alignment: Alignment, tree: AggregationTree) -> pa.Array:
    """Group each text's distinct pairs by shard, along with each pair's link count in that text (`times`)."""
    n_texts = len(alignment.offsets) - 1
    lengths = np.diff(alignment.link_offsets)[alignment.codes]
    pairs, pair_indices = np.unique(alignment.pairs(), return_inverse=True)
    pair_indices = pair_indices[
        ranges(alignment.link_offsets[alignment.codes], lengths)
    ]
    list_indices = (
        np.repeat(offsets_to_segment_ids(alignment.offsets), lengths) * tree.shards
        + tree.shard_of(pairs)[pair_indices]
    )
    packed_keys, link_counts = np.unique(
        list_indices << 32 | pair_indices, return_counts=True
    )
    list_indices, pair_indices = np.divmod(packed_keys, 2**32)
    links = pa.record_batch(
        {"pair": pairs[pair_indices], "times": link_counts}
    ).to_struct_array()
    link_lists = pa.LargeListArray.from_arrays(
        np.searchsorted(list_indices, np.arange(n_texts * tree.shards + 1)), links
    )
    return pa.LargeListArray.from_arrays(
        np.arange(n_texts + 1) * tree.shards, link_lists
    )
