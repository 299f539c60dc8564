"""Filter a large table by a set of keys without shuffling the whole table.

Small key sets are broadcast. Large ones broadcast only a Bloom filter of about one byte per key.
It eliminates nearly all non-matching rows before the shuffle, and an exact join checks the rest.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from tillhouse.operators.combine import fits_broadcast
from tillhouse.sources.scratch import materialize

MAX_BROADCAST_KEYS = 50_000
# The Bloom filter is a table of 64-bit words. Once it reaches MAX_WORDS, extra keys only raise
# the false positive rate, sending more rows to the exact join.
KEYS_PER_WORD = 8
MAX_WORDS = 2**21


@dataclass(frozen=True)
class KeySet:
    """Keys to match against columns of the same names. As in a join, nulls never match."""

    keys: DataFrame
    words: DataFrame | None = None
    n_words: int = 0

    @classmethod
    def of(cls, keys: DataFrame) -> "KeySet":
        """Build a key set. ``keys`` may have duplicates; materialize it, as it is read repeatedly."""
        n_keys = keys.count()
        if n_keys <= MAX_BROADCAST_KEYS and fits_broadcast(keys):
            return cls(broadcast(keys))
        n_words = min(n_keys // KEYS_PER_WORD + 1, MAX_WORDS)
        word_index, mask = _word_and_bits(keys.columns, n_words)
        bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
            bit_or(mask).alias("_bits")
        )
        return cls(keys.hint("merge"), materialize(bloom_filter, "key-filter"), n_words)

    def matching(self, df: DataFrame) -> DataFrame:
        """Return rows whose key is in the set (semi join)."""
        if self._can_filter(df):
            df = self._filtered(df, "left_semi")
        return df.join(self.keys, self.keys.columns, "left_semi")

    def others(self, df: DataFrame) -> DataFrame:
        """Return rows whose key is not in the set (anti join)."""
        if not self._can_filter(df):
            return df.join(self.keys, self.keys.columns, "left_anti")
        false_positives = self._filtered(df, "left_semi").join(
            self.keys, self.keys.columns, "left_anti"
        )
        return false_positives.unionByName(self._filtered(df, "left_anti"))

    def candidates(self, df: DataFrame) -> DataFrame:
        """Return rows whose key is in the set, allowing false positives to avoid the shuffle."""
        return (
            self._filtered(df, "left_semi")
            if self._can_filter(df)
            else self.matching(df)
        )

    def _can_filter(self, df: DataFrame) -> bool:
        # Key types must match, because equal values of different types hash differently.
        return (
            self.words is not None
            and df.select(self.keys.columns).dtypes == self.keys.dtypes
        )

    def _filtered(self, df: DataFrame, how: str) -> DataFrame:
        word_index, mask = _word_and_bits(self.keys.columns, self.n_words)
        might_contain = (word_index == col("_word")) & (
            col("_bits").bitwiseAND(mask) == mask
        )
        return df.join(broadcast(self.words), might_contain, how)


def _word_and_bits(key: Sequence[str], n_words: int) -> tuple[Column, Column]:
    """Return a key's Bloom filter word index and the mask of its four bit positions."""
    key_hash = xxhash64(*key)
    one = lit(1).cast("long")
    offsets = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (0, 6, 12, 18)
    )
    bits = (call_function("shiftleft", one, offset) for offset in offsets)
    return shiftrightunsigned(key_hash, 24) % n_words, reduce(
        lambda a, b: a.bitwiseOR(b), bits
    )
