"""Detect licence names and notices in documents using n-gram matching and diagonal voting.

1. Every word n-gram in the corpus is hashed and joined to its occurrences in the templates.
2. Each match votes for a *diagonal*: its position in the document minus its position in the template. A copy of a
   template puts all its votes on one diagonal, while random matches are spread across many.
3. Inserted or deleted words shift the rest of a copy to a nearby diagonal, so nearby diagonals are merged into a *band*.
4. For each band with enough votes, its span is extracted from the document and compared with the template word by word.

The corpus is scanned twice, using only SQL functions. Votes are aggregated before the shuffle, and only texts with a
candidate band may be shuffled.
"""

from pyspark.sql import DataFrame

from clickloom.distributed.joins import (
    join_lookup,
    broadcast_if_small,
    add_might_match_flag,
)
from clickloom.functions.columns import aggregate, prevent_inlining, project
from clickloom.llm.tables import TEXT_KEY, checkpoint_rows
from clickloom.llm.word_grams import explode_ngram_hashes, with_words

GRAM_WORDS = 4
MAX_DRIFT = 10

_DOCUMENT_KEYS = ["doc_id", "text_key"]
_MATCH_KEYS = [*_DOCUMENT_KEYS, "template_id"]
_RULE_COLUMNS = ["size", "drift", "min_votes"]

# Document position of each template word that matches the excerpt on one of the diagonals.
_MATCHING_POSITIONS_EXPR = """
    array_distinct(array_compact(transform(
        words,
        (word, place) -> place + get(filter(diagonals, shift -> get(excerpt, shift + place - origin) = word), 0)
    )))
"""


def scan_licenses(
    documents: DataFrame,
    templates: DataFrame,
    ngram_size: int = GRAM_WORDS,
    max_drift: int = MAX_DRIFT,
) -> DataFrame:
    """Return each row's `doc_id`, `n_words` and sorted `findings` (`start`, `length`, `template`, `label`, `score`).

    Words are split on ASCII whitespace, control characters and punctuation, indexed from 0, and compared with A to Z
    lowercased. Each template has a `name`, `label`, `text` and `min_score`. A span's score is the number of its words
    that match the template, divided by the length of the longer of the two.

    A `min_score` of 1 or null finds every exact match, including overlapping ones. A lower value allows a proportional
    number of edits, each of which may insert or delete up to `max_drift` words. When several fuzzy templates match the
    same passage, only the highest-scoring matches are returned, including ties.

    Null and empty texts have no words, in both documents and templates, and templates are deduplicated. Every input row
    produces a result, even if its id is null or duplicated. Long texts are not truncated, other columns are ignored,
    and empty input returns no rows.
    """
    templates = checkpoint_rows(_with_match_rules(templates, ngram_size, max_drift))
    corpus = with_words(documents, "doc_id", f"{TEXT_KEY} AS text_key")
    rows = checkpoint_rows(
        _with_excerpts(
            corpus, _find_diagonal_bands(_find_ngram_matches(corpus, templates))
        )
    )
    spans = _verify_excerpts(
        rows.selectExpr(*_DOCUMENT_KEYS, "inline(excerpts)"), templates
    )
    findings_agg = {
        "findings": "array_sort(collect_set(struct(start, length, name AS template, label, score)))"
    }
    findings = aggregate(_drop_overlapping_spans(spans), _DOCUMENT_KEYS, findings_agg)
    return join_lookup(rows, findings, _DOCUMENT_KEYS).selectExpr(
        "doc_id", "n_words", "coalesce(findings, array()) AS findings"
    )


def _with_match_rules(
    templates: DataFrame, ngram_size: int, max_drift: int
) -> DataFrame:
    """Add each template's `words`, n-gram `width`, maximum `drift` between merged diagonals, and `min_votes`."""
    tokenized = with_words(
        templates, "name", "label", "least(double(min_score), 1D) AS min_score"
    ).distinct()
    max_edits = "int(size * (1 - min_score) + 1e-9)"
    rules = {
        "template_id": "xxhash64(to_json(struct(*)))",
        "size": "size(words)",
        "width": f"IF(size >= {2 * ngram_size}, {ngram_size}, least(size, 2))",
        "drift": f"least({max_edits}, {max_drift})",
        # A single edit invalidates at most `width` n-grams.
        "min_votes": f"greatest(size - width + 1 - width * {max_edits}, 1)",
    }
    return project(tokenized.filter("size(words) > 0"), ["*"], rules)


def _find_ngram_matches(corpus: DataFrame, templates: DataFrame) -> DataFrame:
    """Return one row per n-gram shared by a document and a template, with its template position (`place`) and `diagonal`."""
    widths = sorted(
        row.width for row in templates.select("width").distinct().collect()
    ) or [1]
    index = explode_ngram_hashes(templates, "array(width)", widths[-1], "gram")
    index = index.selectExpr("gram", "template_id", "position AS place", *_RULE_COLUMNS)
    ngrams = explode_ngram_hashes(
        corpus, f"array({', '.join(map(str, widths))})", widths[-1], "gram"
    ).drop("words")
    candidates = add_might_match_flag(ngrams, index, "gram", "known").filter("known")
    matches = join_lookup(candidates, broadcast_if_small(index), ["gram"], "inner")
    return project(
        matches,
        [*_MATCH_KEYS, *_RULE_COLUMNS, "place"],
        {"diagonal": "position - place"},
    )


def _find_diagonal_bands(matches: DataFrame) -> DataFrame:
    """Merge nearby `diagonals` into bands and keep those with enough votes. Diagonals are listed by descending votes."""
    # Count votes with a bitmap so that duplicate rows are not counted twice.
    bucketed = project(matches, ["*"], {"page": "place div 64"})
    votes_agg = {"votes": "bit_count(bit_or(shiftleft(1L, place % 64)))"}
    diagonals = aggregate(
        bucketed, [*_MATCH_KEYS, *_RULE_COLUMNS, "diagonal", "page"], votes_agg
    )

    window = f"OVER (PARTITION BY {', '.join(_MATCH_KEYS)} ORDER BY diagonal)"
    with_start_flags = project(
        diagonals, ["*"], {"opens": f"diagonal - lag(diagonal) {window} > drift"}
    )
    with_band_ids = project(
        with_start_flags, ["*"], {"band": f"count_if(opens) {window}"}
    )
    band_aggs = {
        "band_votes": "sum(votes)",
        "diagonals": "array_distinct(sort_array(collect_list(struct(votes, diagonal)), false).diagonal)",
    }
    return aggregate(
        with_band_ids, [*_MATCH_KEYS, *_RULE_COLUMNS, "band"], band_aggs
    ).filter("band_votes >= min_votes")


def _with_excerpts(corpus: DataFrame, bands: DataFrame) -> DataFrame:
    """Return each row's keys, `n_words`, and the `excerpt` of words that each band can cover, starting at `origin`."""
    bounds = "greatest(array_min(diagonals), 0) AS origin, array_max(diagonals) + size AS stop"
    lookup = checkpoint_rows(
        aggregate(
            bands,
            _DOCUMENT_KEYS,
            {"bands": f"collect_list(struct(template_id, diagonals, {bounds}))"},
        )
    )
    rows = add_might_match_flag(corpus, lookup, "text_key", "suspect").selectExpr(
        *_DOCUMENT_KEYS,
        "bigint(size(words)) AS n_words",
        "IF(suspect, words, NULL) AS words",
    )
    excerpt_expr = "struct(b.template_id, b.diagonals, b.origin, slice(words, b.origin + 1, b.stop - b.origin) AS excerpt)"
    with_bands = join_lookup(rows, broadcast_if_small(lookup), _DOCUMENT_KEYS)
    return project(
        with_bands,
        [*_DOCUMENT_KEYS, "n_words"],
        {"excerpts": f"transform(bands, b -> {excerpt_expr})"},
    )


def _verify_excerpts(excerpts: DataFrame, templates: DataFrame) -> DataFrame:
    """Compare excerpts with their templates and return the `start`, `length` and `score` of those meeting `min_score`."""
    joined = join_lookup(
        excerpts, broadcast_if_small(templates), ["template_id"], "inner"
    )
    with_positions = project(
        joined, ["*"], {"places": prevent_inlining(_MATCHING_POSITIONS_EXPR)}
    )
    exprs = {
        "start": "array_min(places)",
        "length": "array_max(places) - start + 1",
        "score": "size(places) / greatest(size, length)",
    }
    return (
        project(with_positions, [*_DOCUMENT_KEYS, "name", "label", "min_score"], exprs)
        .filter("score >= min_score")
        .distinct()
    )


def _drop_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Keep only the highest-scoring fuzzy matches among heavily overlapping spans, such as those of related licences."""
    partition_by = f"PARTITION BY {', '.join(_DOCUMENT_KEYS)}, min_score < 1"
    window = f"{partition_by} ORDER BY start, length"
    prev_max_end = f"max(start + length) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    with_start_flags = project(
        spans.repartition(*_DOCUMENT_KEYS),
        ["*"],
        {"opens": f"start + length / 2 > {prev_max_end}"},
    )
    with_passage_ids = project(
        with_start_flags, ["*"], {"passage": f"count_if(opens) OVER ({window})"}
    )
    with_best_score = project(
        with_passage_ids, ["*"], {"best": f"max(score) OVER ({partition_by}, passage)"}
    )
    return with_best_score.filter("score = best")
