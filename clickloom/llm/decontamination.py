"""Detect benchmark contamination in documents using a prefix-filtered set join.

Each benchmark item is split into windows, and each window is a set of positional shingles. A document contains a
window only if it has all of its shingles, so with shingles ordered by corpus frequency, the join prefix is just the
rarest one. Its offset in the window determines the candidate start position in the document. Length and position
filters prune candidates where the window cannot fit, and the rest are verified word by word.

The search takes two corpus scans regardless of benchmark size: one to count shingles and one to join them. Both use a
size-bounded broadcast to filter out shingles that no window needs. Only a few context words are kept for each remaining
shingle, and these are shuffled only if the window index is too large to broadcast.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, size

from clickloom.distributed.joins import (
    join_lookup,
    broadcast_if_small,
    add_might_match_flag,
)
from clickloom.functions.columns import aggregate, project
from clickloom.llm.tables import TEXT_KEY, checkpoint_rows
from clickloom.llm.word_grams import split_words, explode_ngram_hashes, with_words

WINDOW_WORDS = 10
SHINGLE_WORDS = 3

_DOCUMENT_KEYS = ["doc_id", "text_key"]

_COVERED_WORDS_EXPR = """
    aggregate(
        array_sort(collect_set(struct(start, start + size AS end))),
        struct(0L AS words, 0 AS end),
        (seen, hit) -> struct(
            seen.words + greatest(hit.end - greatest(hit.start, seen.end), 0) AS words,
            greatest(hit.end, seen.end) AS end
        )
    ).words
"""


def contamination_report(
    documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit` (words in any matched window), sorted `item_ids` and `contaminated` per row.

    Matching is case-insensitive for ASCII letters. A window is `window_words` consecutive words of a benchmark item
    (`item_id`, `text`), or the entire item if it is shorter. Null and empty texts have no words in either input. Items
    with a null id count towards `n_hit` but are not listed, and duplicate items are listed once. Every document row
    gets its own result, even if its id is null or duplicated. Long texts are not truncated, and other columns are
    ignored. An empty benchmark matches nothing, and an empty `documents` table returns no rows.
    """
    windows = checkpoint_rows(_windows(benchmark, window_words))
    matches = _find_window_matches(documents, windows, window_words)
    coverage = aggregate(matches, _DOCUMENT_KEYS, {"n_hit": _COVERED_WORDS_EXPR})
    sources = (
        matches.select(*_DOCUMENT_KEYS, "window_id")
        .distinct()
        .join(windows.select("window_id", "item_id"), "window_id")
    )
    items = aggregate(
        sources, _DOCUMENT_KEYS, {"item_ids": "array_sort(collect_set(item_id))"}
    )
    df = documents.select(
        "doc_id", expr(TEXT_KEY).alias("text_key"), size(split_words()).alias("n_words")
    )
    return join_lookup(
        df,
        checkpoint_rows(join_lookup(coverage, items, _DOCUMENT_KEYS)),
        _DOCUMENT_KEYS,
    ).selectExpr(
        "doc_id",
        "bigint(n_words) AS n_words",
        "coalesce(n_hit, 0) AS n_hit",
        "coalesce(item_ids, array()) AS item_ids",
        "n_hit IS NOT NULL AS contaminated",
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the rows that `contamination_report` would flag as contaminated, preserving all columns."""
    matches = _find_window_matches(
        documents, checkpoint_rows(_windows(benchmark, window_words)), window_words
    )
    contaminated_keys = broadcast_if_small(matches.select(*_DOCUMENT_KEYS).distinct())
    df = documents.selectExpr(
        "struct(*) AS document", "doc_id", f"{TEXT_KEY} AS text_key"
    )
    return join_lookup(df, contaminated_keys, _DOCUMENT_KEYS, "left_anti").select(
        "document.*"
    )


def _windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each item's distinct windows as `item_id`, `words` and `window_id` (a hash of the words)."""
    items = with_words(benchmark, "item_id").filter("size(words) > 0")
    starts = items.selectExpr(
        "*",
        f"explode(sequence(1, greatest(size(words) - {window_words} + 1, 1))) AS start",
    )
    windows = starts.selectExpr(
        "item_id", f"slice(words, start, {window_words}) AS words"
    ).distinct()
    return windows.selectExpr(
        "*", "unhex(sha2(array_join(words, ' '), 256)) AS window_id"
    )


def _find_window_matches(
    documents: DataFrame, windows: DataFrame, window_words: int
) -> DataFrame:
    """Return one row per window match, with the document keys, `window_id`, `start` word offset and `size`."""
    unique_windows = windows.select("window_id", "words").dropDuplicates(["window_id"])
    width_expr = f"least(size(words), {SHINGLE_WORDS})"
    widths = [
        row[0] for row in windows.selectExpr(width_expr).distinct().collect()
    ] or [SHINGLE_WORDS]
    shingles = checkpoint_rows(
        explode_ngram_hashes(
            unique_windows, f"array({width_expr})", SHINGLE_WORDS, "shingle"
        ).drop("words")
    )
    corpus = with_words(documents, "doc_id", f"{TEXT_KEY} AS text_key")
    corpus = explode_ngram_hashes(
        corpus,
        f"array({', '.join(map(str, sorted(widths)))})",
        SHINGLE_WORDS,
        "shingle",
    )

    frequencies = checkpoint_rows(
        aggregate(
            _prefilter_shingles(shingles, corpus),
            ["shingle"],
            {"frequency": "count(*)"},
        )
    )
    rarest_expr = "min(struct(coalesce(frequency, 0) AS frequency, shingle, position))"
    prefixes = aggregate(
        join_lookup(shingles, frequencies, ["shingle"]),
        ["window_id"],
        {"rarest": rarest_expr},
    )
    index_exprs = (
        "rarest.shingle",
        "rarest.position AS lead",
        "window_id",
        "words AS window",
        "size(words) AS size",
    )
    index = checkpoint_rows(
        prefixes.filter("rarest.frequency > 0")
        .join(unique_windows, "window_id")
        .selectExpr(*index_exprs)
    )
    return checkpoint_rows(
        _verify_matches(
            _prefilter_shingles(index, corpus), broadcast_if_small(index), window_words
        )
    )


def _prefilter_shingles(lookup: DataFrame, corpus: DataFrame) -> DataFrame:
    """Filter the corpus to shingles that may be in `lookup`. False positives are possible."""
    return add_might_match_flag(corpus, lookup, "shingle", "passes").filter("passes")


def _verify_matches(
    shingles: DataFrame, index: DataFrame, window_words: int
) -> DataFrame:
    context_exprs = {
        "before": f"least(position, {window_words - 1})",
        "context": f"slice(words, position - before + 1, before + {window_words})",
    }
    contexts = project(
        shingles, [*_DOCUMENT_KEYS, "shingle", "position"], context_exprs
    )
    candidates = join_lookup(contexts, index, ["shingle"], "inner")
    length_filter = "size(context) >= size"
    position_filter = "before >= lead AND size(context) - before >= size - lead"
    match_filter = f"IF({length_filter} AND {position_filter}, slice(context, before - lead + 1, size) = window, false)"
    return candidates.filter(match_filter).selectExpr(
        *_DOCUMENT_KEYS, "window_id", "position - lead AS start", "size"
    )
