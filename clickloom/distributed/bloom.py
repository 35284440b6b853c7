"""A DataFrame-backed Bloom filter that prunes rows before a shuffle join with a table too large to broadcast."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from clickloom.distributed.scratch import materialize
from clickloom.functions.columns import aggregate, project

# Each key sets four bits in one 64-bit word. At four keys per word, the false positive rate is about 0.5%.
KEYS_PER_WORD = 4
_WORDS_PER_ROW = 32


class BloomFilter:
    """Bloom filter over the values of the expression `key` in `rows`, using two bytes per value.

    The filter is broadcast and capped at `max_bytes`. Beyond that capacity, the false positive rate increases.
    """

    def __init__(self, rows: DataFrame, key: str, max_bytes: int) -> None:
        self._size = min(rows.count() // KEYS_PER_WORD + 1, max_bytes // 8)
        hashed_df = project(
            rows, [], {"word": self._word(key), "bits": _bit_mask_expr(key)}
        )
        words_df = aggregate(hashed_df, ["word"], {"bits": "bit_or(bits)"})
        grouped_df = project(
            words_df, ["*"], {"bloom_row": f"word div {_WORDS_PER_ROW}"}
        )
        sparse_df = aggregate(
            grouped_df,
            ["bloom_row"],
            {"words": "map_from_entries(collect_list(struct(word, bits)))"},
        )
        dense_expr = f"transform(sequence(0, {_WORDS_PER_ROW - 1}), i -> words[bloom_row * {_WORDS_PER_ROW} + i])"
        self._table = materialize(
            project(sparse_df, ["bloom_row"], {"bloom_words": dense_expr})
        )

    def test(self, rows: DataFrame, key: str, output_col: str) -> DataFrame:
        """Add the boolean column `output_col`, which is false only if `key` is definitely not in the filter."""
        word_index = self._word(key)
        joined_df = rows.join(
            broadcast(self._table),
            expr(f"bloom_row = {word_index} div {_WORDS_PER_ROW}"),
            "left",
        )
        stored_bits = (
            f"coalesce(get(bloom_words, int({word_index} % {_WORDS_PER_ROW})), 0L)"
        )
        return project(
            joined_df,
            rows.columns,
            {output_col: f"({_bit_mask_expr(key)} & ~{stored_bits}) = 0"},
        )

    def _word(self, key: str) -> str:
        return f"pmod(xxhash64({key}) & {2**40 - 1}, {self._size})"


def _bit_mask_expr(key: str) -> str:
    bits = (
        f"shiftleft(1L, int(shiftrightunsigned(xxhash64({key}), {shift}) & 63))"
        for shift in (40, 46, 52, 58)
    )
    return f"({' | '.join(bits)})"
