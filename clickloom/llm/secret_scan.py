"""Detect and redact credentials in documents.

A high-recall regex extracts candidates: key blocks, complete assigned values and long contiguous tokens. Most are
hashes, numbers, names or placeholders, so a random forest trained on labeled findings scores each one using its length,
character class transitions, dictionary word coverage, document path and surrounding context.

The scan is a projection of SQL functions. Candidates stay in their document's row, so no shuffle is needed.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, xxhash64

from clickloom.functions.columns import Expressions, prevent_inlining
from clickloom.llm import secret_patterns as patterns
from clickloom.llm.forest import fit_forest, forest_expression
from clickloom.llm.tables import checkpoint_rows, alias_columns

THRESHOLD = 0.5
MASK = "[SECRET]"
MAX_TRAINING_FINDINGS = 100_000
CONTEXT_CHARS = 64

# Words that are common in names and placeholders, and unlikely in a random string.
DICTIONARY = """
    access account admin api application auth build change class client code config content context control create
    data default demo dummy enable environ error event example factory fake file format function get handler here
    host http index info insert instance item key list load local login manager message method model name none
    null number object option page pass path placeholder private property public read redacted replace request
    required response result sample secret server service session set source state string system test text the
    time todo token true type undefined update user value version view word your
""".split()

_NUM_TREES = 20
_TREE_DEPTH = 11
# Offsets are summed in blocks of this many candidates to avoid quadratic work on texts with many candidates.
_BLOCK_SIZE = 256

# Density features: the number of matches of each pattern in a value, divided by the value's length.
DENSITY_PATTERNS = {
    "letter_digit_transitions": "[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])",
    "case_transitions": "[a-z](?=[A-Z])|[A-Z](?=[a-z])",
    "symbol_transitions": "[^A-Za-z0-9]+",
    "repeats": r"(.)(?=\1)",
    "digits": "[0-9]",
    "spaces": " ",
}
# Indicator features: whether a pattern matches the value, the text before or after it, or the document path.
INDICATOR_PATTERNS = {
    "provider_prefix": ("value", patterns.PROVIDER_PREFIX),
    "reference": ("value", patterns.REFERENCE),
    "sample_path": ("path", "(?i)test|fixture|mock|example|sample|docs?/|lock"),
    "settings_path": ("path", r"(?i)\.env|config|secret|credential|deploy"),
    "password_before": ("before", patterns.PASSWORD_CONTEXT),
    "token_before": ("before", patterns.TOKEN_CONTEXT),
    "identifier_before": ("before", patterns.IDENTIFIER_CONTEXT),
    "assigned": ("before", r"""[=>"'`][ \t]*\z"""),
    "quote_after": ("after", """^["'`]"""),
}


@dataclass(frozen=True)
class SecretModel:
    """A fitted random forest and the `dictionary` used to compute its features."""

    dictionary: Sequence[str]
    forest: RandomForestRegressionModel


def train_secret_model(
    findings: DataFrame,
    dictionary: Sequence[str] = DICTIONARY,
    max_findings: int = MAX_TRAINING_FINDINGS,
) -> SecretModel:
    """Train the model on reviewed findings with columns `value`, `before`, `after`, `path` and `is_secret`.

    Findings without a value or label are ignored. Larger inputs are downsampled by hash to `max_findings` rows.
    """
    labeled_df = findings.filter("value <> '' AND is_secret IS NOT NULL")
    labeled_df = labeled_df.selectExpr(
        f"{_candidate_expr('value', 'before', 'after')} AS c",
        "double(is_secret) AS label",
    )
    sampled_df = (
        checkpoint_rows(labeled_df).orderBy(xxhash64("c", "label")).limit(max_findings)
    )
    if sampled_df.isEmpty():
        raise ValueError("there are no labelled findings to train on")
    training_df = sampled_df.selectExpr(
        f"{_feature_array_expr(dictionary)} AS features", "label"
    )
    return SecretModel(
        tuple(dictionary),
        fit_forest(checkpoint_rows(training_df), _NUM_TREES, _TREE_DEPTH),
    )


def scan_secrets(
    documents: DataFrame,
    model: SecretModel,
    path_column: str | None = None,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return each row's `doc_id`, `n_candidates`, detected `secrets` and `redacted` text (secrets replaced by `MASK`).

    Each secret has a `start` (1-based, as in `substring`) and `length` in characters, and a `score` of at least
    `threshold`. Null text has no candidates and stays null, and a null path is treated as empty. Null ids and
    duplicate rows are preserved, and long texts are not truncated. Other columns are ignored, and empty input
    produces no rows.
    """
    widths_expr = "transform(candidates, (c, i) -> length(gaps[i]) + length(c.value))"
    block_sums_expr = f"transform(sequence(0, size(widths), {_BLOCK_SIZE}), i -> {_array_sum_expr(f'slice(widths, i + 1, {_BLOCK_SIZE})')})"
    block_offset = _array_sum_expr(f"slice(blocks, 1, int(i div {_BLOCK_SIZE}))")
    offset_in_block = _array_sum_expr(
        f"slice(widths, i - i % {_BLOCK_SIZE} + 1, i % {_BLOCK_SIZE} + 1)"
    )
    start_expr = f"{block_offset} + {offset_in_block} - length(c.value) + 1"
    finding_expr = (
        f"struct({start_expr} AS start, length(c.value) AS length, scores[i] AS score)"
    )
    scored_df, aliases = _score_candidates(documents, model, path_column)
    return _with_columns(
        scored_df, {"widths": widths_expr, "blocks": block_sums_expr}
    ).selectExpr(
        f"{aliases['doc_id']} AS doc_id",
        "size(candidates) AS n_candidates",
        f"filter(transform(candidates, (c, i) -> {finding_expr}), found -> found.score >= {threshold}) AS secrets",
        f"{_redaction_expr(threshold)} AS redacted",
    )


def redact_secrets(
    documents: DataFrame,
    model: SecretModel,
    path_column: str | None = None,
    length_column: str | None = None,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Redact `text` as in `scan_secrets`, keeping all rows and columns. Update `length_column` for changed rows."""
    df, aliases = _score_candidates(documents, model, path_column)
    updates = {aliases["text"]: col("redacted")}
    if length_column:
        updates[aliases[length_column]] = expr(
            f"IF(redacted <> text, length(redacted), {aliases[length_column]})"
        )
    df = _with_columns(df, {"redacted": _redaction_expr(threshold)}).withColumns(
        updates
    )
    return df.select(df.columns[: len(documents.columns)]).toDF(*documents.columns)


def _score_candidates(
    documents: DataFrame, model: SecretModel, path_column: str | None
) -> tuple[DataFrame, dict[str, str]]:
    """Return the `alias_columns` result with `text`, `candidates`, their `scores` and the surrounding `gaps` added."""
    df, aliases = alias_columns(documents)
    path_expr = aliases[path_column] if path_column else "NULL"
    df = df.selectExpr(
        "*", f"{aliases['text']} AS text", f"string({path_expr}) AS path"
    )
    pattern = _sql_literal(patterns.CANDIDATE_PATTERN)
    prefix_pattern = _sql_literal(patterns.VALUE_PREFIX_PATTERN)
    append_prefix = f"(gap, match) -> concat_ws('', gap, regexp_extract(match, {prefix_pattern}, 0))"
    # The word before a candidate, such as "Bearer", may be a candidate itself.
    before_expr = "concat_ws('', get(gaps, i - 1), get(values, i - 1), gaps[i])"
    features_expr = _feature_array_expr(model.dictionary)
    score_expr = forest_expression(model.forest, "x")
    column_exprs = {
        "matches": f"regexp_extract_all(coalesce(text, ''), {pattern}, 0)",
        "values": f"transform(matches, match -> regexp_replace(match, {prefix_pattern}, ''))",
        "gaps": f"IF(size(matches) > 0, zip_with(split(text, {pattern}), matches, {append_prefix}), array())",
        "candidates": f"transform(values, (value, i) -> {_candidate_expr('value', before_expr, 'gaps[i + 1]')})",
        "scores": f"transform(transform(candidates, c -> {features_expr}), x -> {score_expr})",
    }
    return _with_columns(df, column_exprs), aliases


def _with_columns(df: DataFrame, column_exprs: Expressions) -> DataFrame:
    """Add columns in order, preventing inlining so that Spark does not recompute them for each array element."""
    for name, expression in column_exprs.items():
        df = df.selectExpr("*", f"{prevent_inlining(expression)} AS {name}")
    return df


def _candidate_expr(value: str, before: str, after: str) -> str:
    return (
        f"struct({value} AS value, right(coalesce({before}, ''), {CONTEXT_CHARS}) AS before, "
        f"left(coalesce({after}, ''), {CONTEXT_CHARS}) AS after, coalesce(path, '') AS path)"
    )


def _feature_array_expr(dictionary: Sequence[str]) -> str:
    """Build the features of candidate `c`: length, dictionary coverage, `DENSITY_PATTERNS` and `INDICATOR_PATTERNS`."""
    dictionary_pattern = "|".join(
        re.escape(word.lower()) for word in sorted(dictionary, key=len, reverse=True)
    )
    features = [
        "length(c.value)",
        f"1 - length(regexp_replace(lower(c.value), {_sql_literal(dictionary_pattern)}, '')) / length(c.value)",
        *(
            f"regexp_count(c.value, {_sql_literal(pattern)}) / length(c.value)"
            for pattern in DENSITY_PATTERNS.values()
        ),
        *(
            f"c.{field} RLIKE {_sql_literal(pattern)}"
            for field, pattern in INDICATOR_PATTERNS.values()
        ),
    ]
    return f"array({', '.join(f'double({feature})' for feature in features)})"


def _redaction_expr(threshold: float) -> str:
    replacement_expr = (
        f"IF(get(scores, i) >= {threshold}, {_sql_literal(MASK)}, get(values, i))"
    )
    redacted_expr = f"array_join(transform(gaps, (gap, i) -> concat_ws('', gap, {replacement_expr})), '')"
    return f"IF(array_max(scores) >= {threshold}, {redacted_expr}, text)"


def _array_sum_expr(array_expr: str) -> str:
    return f"aggregate({array_expr}, 0, (total, number) -> total + number)"


def _sql_literal(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
