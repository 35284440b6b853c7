"""Word tokenization and n-gram hashing using only Spark SQL functions."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    explode,
    expr,
    lit,
    split,
    translate,
)

# Every ASCII character other than a letter or digit separates words.
_SEPARATORS = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)


def split_words() -> Column:
    """Split `text` into words, lowercasing ASCII letters only. A null text yields an empty array."""
    normalized = translate(
        "text",
        string.ascii_uppercase + _SEPARATORS,
        string.ascii_lowercase + " " * len(_SEPARATORS),
    )
    return array_remove(split(coalesce(normalized, lit("")), " "), "")


def with_words(df: DataFrame, *keys: str) -> DataFrame:
    """Select `keys` and `words`. The `explode` generator stops Spark from re-splitting the text at each use."""
    return df.select(*map(expr, keys), explode(array(split_words())).alias("words"))


def explode_ngram_hashes(
    df: DataFrame, widths_expr: str, max_width: int, output_col: str
) -> DataFrame:
    """Emit one row per `position` in `words` and width in `widths_expr`, with the n-gram hash as `output_col`."""
    widths_df = df.selectExpr("*", f"explode({widths_expr}) AS gram_width").filter(
        "size(words) >= gram_width"
    )
    positions_df = widths_df.selectExpr(
        "*", "explode(sequence(0, size(words) - gram_width)) AS position"
    )
    hash_args = ", ".join(
        f"IF(gram_width > {offset}, words[position + {offset}], NULL)"
        for offset in range(max_width)
    )
    return positions_df.selectExpr(
        *df.columns, "position", f"xxhash64({hash_args}) AS {output_col}"
    )
