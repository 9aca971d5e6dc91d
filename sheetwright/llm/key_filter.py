"""A Bloom filter of bounded size, which lets rows bypass a join that does not concern them. Built-in functions only.

The filter is a table of 64-bit words, and a key sets a few bits in one of them (Putze, Sanders and Singler, "Cache-,
Hash- and Space-Efficient Bloom Filters", 2007). It only decides which rows are shuffled, never what a join returns.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    expr,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

# At most 8 MB of bits. That clears 99% of the other rows for 4 million keys, 80% for 16 million and 45% for 32 million.
MAX_WORDS = 1 << 20

_KEYS_PER_WORD, _MAX_KEYS_PER_WORD = 4, 32
_BITS_PER_KEY = 4


class KeyFilter:
    """The values of ``key`` in a stored table of about ``n_keys`` rows. Probe it with keys of the same type.

    A filter ``is_crowded`` once it can grow no more. One that would be too full to repay a second scan of the rows is
    never built, and makes every row a suspect.
    """

    def __init__(
        self, table: DataFrame, key: Column, n_keys: int, max_words: int = MAX_WORDS
    ) -> None:
        self._n_words = min(max_words, 1 + n_keys // _KEYS_PER_WORD)
        self.is_crowded = n_keys > _KEYS_PER_WORD * max_words
        self._is_full = n_keys > _MAX_KEYS_PER_WORD * max_words
        word_no, bits = self._place(key)
        self._words = table.groupBy(word_no.alias("word_no")).agg(
            bit_or(bits).alias("word")
        )

    def suspects(self, rows: DataFrame, key: Column) -> DataFrame:
        """Every row whose key is in the table, and a few others."""
        return rows if self._is_full else self._probe(rows, key, "left_semi")

    def cleared(self, rows: DataFrame, key: Column) -> DataFrame:
        """Exactly the rows that are not ``suspects``."""
        return rows.limit(0) if self._is_full else self._probe(rows, key, "left_anti")

    def _probe(self, rows: DataFrame, key: Column, how: str) -> DataFrame:
        word_no, bits = self._place(key)
        probes = rows.select(
            struct("*").alias("row"), word_no.alias("probed"), bits.alias("bits")
        )
        found = expr("probed = word_no AND word & bits = bits")
        return probes.join(broadcast(self._words), found, how).select("row.*")

    def _place(self, key: Column) -> tuple[Column, Column]:
        """The low bits of the key's hash choose the bits, six for each, and the others choose the word."""
        hashed = xxhash64(key)
        choices = (
            shiftrightunsigned(hashed, 6 * i).bitwiseAND(63).cast("int")
            for i in range(_BITS_PER_KEY)
        )
        singles = (
            call_function("shiftleft", lit(1).cast("long"), choice)
            for choice in choices
        )
        bits = reduce(lambda so_far, single: so_far.bitwiseOR(single), singles)
        return shiftrightunsigned(hashed, 6 * _BITS_PER_KEY) % self._n_words, bits
