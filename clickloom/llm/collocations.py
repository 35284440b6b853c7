"""Collocation mining: find phrases whose parts co-occur far more often than expected by chance."""

from pyspark.sql import DataFrame

from clickloom.distributed.joins import join_lookup
from clickloom.distributed.ordering import add_row_numbers
from clickloom.functions.columns import aggregate, project
from clickloom.llm.phrase_counts import PhraseCounts, PartitionSizing, count_phrases
from clickloom.llm.tables import checkpoint_rows

MAX_WORDS = 5
MIN_COUNT = 100
SUBSUMPTION_PERCENT = 100

# Scaled by 1000 and rounded down. Counts are cast to decimal because their products can overflow 64 bits.
SCORE_EXPR = "(1000 * CAST(a AS decimal(19)) * n) div (CAST(l AS decimal(19)) * r)"


def mine_collocations(
    documents: DataFrame,
    max_words: int = MAX_WORDS,
    min_count: int = MIN_COUNT,
    absorbing_percent: int = SUBSUMPTION_PERCENT,
    sizing: PartitionSizing = PartitionSizing(),
) -> DataFrame:
    """Compute a `score` per `lang` for each `phrase` of 2 to `max_words` words with count `a` >= `min_count`.

    Texts are lowercased (ASCII only) and split into segments at line breaks and at any of ".,;:!?". Spaces and tabs
    separate words. Phrases never cross segments, and occurrences may overlap. Each split of a phrase gives two parts
    with counts `l` and `r` among the language's `n` words, and scores floor(1000 * a * n / (l * r)). The lowest-scoring
    split is used, with ties going to the first. A phrase is dropped if it is subsumed by a longer phrase whose count
    is at least `min_count` and at least `absorbing_percent` percent of the shorter phrase's count.

    Null and empty texts have no words, and a null language defaults to "und". Duplicate rows are counted, and long
    texts are not truncated. Ids and other columns are ignored, and empty input returns no rows.
    """
    if max_words < 2 or min_count < 1:
        raise ValueError("max_words must be 2 or more, and min_count positive")
    splits = checkpoint_rows(
        _cuts(count_phrases(documents, max_words, min_count, sizing), sizing)
    )
    min_scores = aggregate(
        splits,
        ["key", "a", "n"],
        {"cut": f"min(struct({SCORE_EXPR} AS score, head_words, l, r))"},
    )

    # Any subsumed phrase is also subsumed by a phrase one word longer, so checking heads and tails is sufficient.
    parts = splits.selectExpr("a", "stack(2, head, l, tail, r) AS (key, count)")
    subsumed = parts.filter(
        f"size(key) > 2 AND 100 * a >= {absorbing_percent} * count"
    ).select("key")
    phrase_expr = (
        "array_join(CAST(slice(key, 2, size(key)) AS array<string>), ' ') AS phrase"
    )
    collocations = min_scores.join(subsumed, "key", "left_anti")
    return collocations.selectExpr(
        "string(key[0]) AS lang", phrase_expr, "a", "cut.l", "cut.r", "n", "cut.score"
    )


def get_top_collocations(collocations: DataFrame, top_n: int) -> DataFrame:
    """Return the top `top_n` collocations per language, with a 1-based `rank` by score, count, then UTF-8 byte order.

    Ranks are computed over balanced range partitions to avoid sending an entire language to one task.
    """
    numbered, _ = add_row_numbers(
        checkpoint_rows(collocations),
        ["lang", "score DESC", "a DESC", "phrase"],
        "place",
    )
    lang_offsets = aggregate(numbered, ["lang"], {"first_place": "min(place)"})
    ranked = project(
        join_lookup(numbered, lang_offsets, ["lang"]),
        ["*"],
        {"rank": "place - first_place + 1"},
    )
    return ranked.filter(f"rank <= {top_n}").select(
        "lang", "rank", *collocations.drop("lang").columns
    )


def _cuts(counts: PhraseCounts, sizing: PartitionSizing) -> DataFrame:
    """Return every split of each frequent `key`: `head_words`, the `head` and `tail` keys, and counts a, n, l and r."""
    phrases = checkpoint_rows(counts.entries().filter("size(key) > 2"))
    splits = phrases.selectExpr(
        "key", "count AS a", "explode(sequence(1, size(key) - 2)) AS head_words"
    )
    key_exprs = {
        "language": "slice(key, 1, 1)",
        "head": "slice(key, 1, 1 + head_words)",
        "tail": "concat(language, slice(key, 2 + head_words, size(key)))",
    }
    splits = project(splits, ["*"], key_exprs)
    part_counts = checkpoint_rows(
        counts.look_up(splits.selectExpr("explode(array(head, tail)) AS key"), sizing)
    )
    for key_col, count_col in zip(key_exprs, "nlr"):
        splits = join_lookup(splits, part_counts.toDF(key_col, count_col), [key_col])
    return splits
