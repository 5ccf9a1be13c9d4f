"""A DataFrame-backed blocked Bloom filter for prefiltering joins, using only Spark SQL functions.

Each key maps to one block of eight 64-bit words and one bit in each word (Putze, Sanders and
Singler, 2007), so a probe is a single lookup.
"""

from __future__ import annotations

import math
import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sectorloom.llm.corpus import unique_column_name

WORDS_PER_BLOCK = 8
BITS_PER_KEY = 16

# Below this many bits per key, nearly every row passes the filter.
MIN_BITS_PER_KEY = 2

# The filter is broadcast, so it is capped at 32 MB, or 16 million keys. The false positive rate is
# about 0.1% up to that limit; additional keys only increase the rate.
MAX_BLOCKS = 2**19


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter stored as one row per non-empty block, plus the total block count."""

    blocks: DataFrame
    n_blocks: int

    @classmethod
    def of(
        cls, df: DataFrame, key: Column, n_keys: int, max_blocks: int = MAX_BLOCKS
    ) -> BloomFilter:
        """Build a filter from the keys in ``df``. Bits are merged map-side before the shuffle."""
        n_blocks = min(
            max(math.ceil(n_keys * BITS_PER_KEY / (64 * WORDS_PER_BLOCK)), 1),
            max_blocks,
        )
        words = F.array(*map(F.bit_or, _bit_masks(key)))
        blocks_df = df.groupBy(_block(key, n_blocks).alias("block")).agg(
            words.alias("words")
        )
        return cls(blocks_df, n_blocks)

    def split(self, df: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows whose key may be in the filter and rows whose key definitely is not."""
        block_col = unique_column_name(df, "_block")
        words_col = unique_column_name(df, "_words")
        blocks_df = F.broadcast(self.blocks.toDF(block_col, words_col))
        probed_df = df.join(
            blocks_df, _block(key, self.n_blocks) == F.col(block_col), "left"
        )
        bit_checks = (
            F.col(words_col)[i].bitwiseAND(mask) != 0
            for i, mask in enumerate(_bit_masks(key))
        )
        might_contain = reduce(
            operator.and_, bit_checks, F.col(words_col).isNotNull() & key.isNotNull()
        )
        return probed_df.where(might_contain).drop(
            block_col, words_col
        ), probed_df.where(~might_contain).drop(block_col, words_col)


def bloom_filter_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    *,
    keep_unmatched: bool = False,
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Run an exact inner or left join, shuffling only rows that pass the lookup's Bloom filter.

    ``lookup_df`` is read several times, so it should be materialized. That also lets Spark split
    skewed partitions. The filter is skipped if the lookup is large enough to saturate it.
    """
    candidates_df, unmatched_df = df, df.limit(0)
    if (
        n_keys := lookup_df.count()
    ) * MIN_BITS_PER_KEY <= max_blocks * 64 * WORDS_PER_BLOCK:
        cast_key = F.col(join_key).cast(df.schema[join_key].dataType)
        candidates_df, unmatched_df = BloomFilter.of(
            lookup_df, cast_key, n_keys, max_blocks
        ).split(df, cast_key)
    if not keep_unmatched:
        return candidates_df.join(lookup_df, join_key)
    return unmatched_df.unionByName(
        candidates_df.join(lookup_df, join_key, "left"), allowMissingColumns=True
    )


def _block(key: Column, n_blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(n_blocks))


def _bit_masks(key: Column) -> list[Column]:
    key_hash = F.xxhash64(F.xxhash64(key))
    positions = (
        F.shiftrightunsigned(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(WORDS_PER_BLOCK)
    )
    return [
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in positions
    ]
