"""Bloom filtering that separates out rows with no matching key before a shuffle."""

from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit, pmod, xxhash64

from tillhouse.operators.joins import get_broadcast_threshold, fits_broadcast
from tillhouse.storage.scratch import materialize

WORDS_PER_BLOCK = 8
# At this load, the false positive rate is about 1 in 250.
KEYS_PER_BLOCK = 40
# Caps the filter at about 100 MB. Beyond that, more keys raise the false positive rate.
MAX_BLOCKS = 1 << 20


class BloomFilterSplit(NamedTuple):
    """``near`` holds all matching rows plus any false positives. ``far`` holds the rest."""

    near: DataFrame
    far: DataFrame


class BlockedBloomFilter:
    """A blocked Bloom filter (Putze, Sanders and Singler, 2007) sized for ``num_keys`` keys.

    At two or three bytes per key, it can be broadcast even when the keys themselves are far too
    large. Null is treated as a regular key.
    """

    def __init__(self, keys: DataFrame, num_keys: int):
        self._digest = xxhash64(*keys.columns).alias("_digest")
        num_blocks = min(num_keys // KEYS_PER_BLOCK + 1, MAX_BLOCKS)
        self._block = pmod(F.hash("_digest"), lit(num_blocks))
        words = [bit_or(mask).alias(word) for word, mask in _build_bit_masks().items()]
        blocks_df = (
            keys.select(self._digest).groupBy(self._block.alias("_slot")).agg(*words)
        )
        self._blocks = broadcast(materialize(blocks_df, "filter"))

    @staticmethod
    def suits(keys: DataFrame, df: DataFrame) -> bool:
        """Return whether broadcasts are enabled and equal keys hash identically on both sides."""
        types_match = set(keys.dtypes) <= set(df.dtypes)
        no_collation = not any("collate" in data_type for _, data_type in keys.dtypes)
        return types_match and no_collation and get_broadcast_threshold(df) >= 0

    def divide(self, df: DataFrame) -> BloomFilterSplit:
        """Split ``df`` by the filter, preserving row order and keeping each key on one side."""
        bit_checks = (
            col(word).bitwiseAND(mask) != 0 for word, mask in _build_bit_masks().items()
        )
        might_contain = reduce(and_, bit_checks, self._block == col("_slot"))
        hashed_df = df.select("*", self._digest)
        candidate_df, unmatched_df = (
            hashed_df.join(self._blocks, might_contain, how)
            for how in ("left_semi", "left_anti")
        )
        return BloomFilterSplit(
            candidate_df.drop("_digest"), unmatched_df.drop("_digest")
        )


def split_by_bloom_filter(
    keys: DataFrame, *tables: DataFrame
) -> list[BloomFilterSplit]:
    """Split each table using one Bloom filter built from ``keys``.

    If the filter is not applicable or all tables are small, every row is returned in ``near``.
    """
    if not all(BlockedBloomFilter.suits(keys, df) for df in tables) or all(
        map(fits_broadcast, tables)
    ):
        return [BloomFilterSplit(df, df.limit(0)) for df in tables]
    return list(map(BlockedBloomFilter(keys, keys.count()).divide, tables))


def _build_bit_masks() -> dict[str, Column]:
    """Build the single-bit mask that a key sets in each word of its block."""
    return {
        f"_word_{n}": expr(f"shiftleft(1L, int(shiftright(_digest, {6 * n}) & 63))")
        for n in range(WORDS_PER_BLOCK)
    }
