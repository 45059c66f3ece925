"""Bloom filtering by a key set of any size, to avoid shuffling non-matching rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.distributed.joins import join_null_safe
from tillbook.functions.expressions import named_exprs, quoted
from tillbook.workspace import materialize

# Maximum number of 64-bit words in the broadcast filter. Each key sets a few bits in one word.
WORDS = 1 << 20
BITS_PER_KEY = 5


class BloomFilter:
    """A Bloom filter built from ``keys``, for tables with the same key column names and types.

    There are no false negatives, and the false positive rate grows with the number of keys.
    Rows with equal keys always get the same result, and matching is null-safe.
    """

    def __init__(self, keys: DataFrame):
        self._wanted = keys
        key_hash = f"xxhash64({', '.join(map(quoted, keys.columns))})"
        word_index = f"pmod({key_hash}, {WORDS})"
        bitmask = " | ".join(
            f"shiftleft(1L, int(shiftright({key_hash}, {58 - 6 * i}) & 63))"
            for i in range(BITS_PER_KEY)
        )
        words = keys.groupBy(*named_exprs(_word=word_index)).agg(
            *named_exprs(_bits=f"bit_or({bitmask})")
        )
        self._words = F.broadcast(materialize(words))
        self._passes = F.expr(f"{word_index} = _word AND ({bitmask} | _bits) = _bits")

    def passing(self, df: DataFrame) -> DataFrame:
        """Return candidate matches, including false positives, without a shuffle."""
        return df.join(self._words, self._passes, "left_semi")

    def failing(self, df: DataFrame) -> DataFrame:
        """Return the definite non-matches that the filter rejects, without a shuffle."""
        return df.join(self._words, self._passes, "left_anti")

    def wanted(self, df: DataFrame) -> DataFrame:
        """Return exactly the rows whose key is in the key set, joining only the candidates."""
        return join_null_safe(
            self.passing(df), self._wanted, self._wanted.columns, "left_semi"
        )

    def unwanted(self, df: DataFrame) -> DataFrame:
        """Return exactly the rows whose key is not in the key set, joining only the candidates."""
        false_positives = join_null_safe(
            self.passing(df), self._wanted, self._wanted.columns, "left_anti"
        )
        return self.failing(df).union(false_positives)
