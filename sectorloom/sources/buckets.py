"""Partitioning scheme for keyed tables: by time period, then by key hash within each period.

Each period starts as a single bucket. A bucket that exceeds the size limit is split on the next
hash bit as part of a rewrite that is already needed (extendible hashing; Fagin et al., 1979). The
partition count therefore scales with table size, and growth never rewrites an untouched partition.

Bucket 1 splits into 2 and 3, bucket 2 into 4 and 5, and so on. A partition ID encodes both the
bucket and the period, and equals the period ID until that period is split.

A batch containing all keys for one day would touch every bucket of its month. In tables loaded
daily, an oversized period is therefore split into days first, and each day is treated as a period.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MIN_BYTES_KEY = "spark.sectorloom.bucket.minBytes"
MAX_BYTES_KEY = "spark.sectorloom.bucket.maxBytes"
MIN_BYTES, MAX_BYTES = 2**20, 2**27

# Bucket size limit as a fraction of table size, clamped to the bounds above.
BUCKET_SIZE_FRACTION = 1 / 1024

HASH_BITS = 24
PERIOD_RANGE = 10**10

# A day partition ID is its period ID with a two-digit prefix, unique across 99 consecutive days.
DAY_UNIT = 10**8


def bucket_size_limit(spark: SparkSession, table_bytes: float) -> float:
    """Return the bucket split threshold in bytes for a table of the given size."""
    min_bytes = int(spark.conf.get(MIN_BYTES_KEY, str(MIN_BYTES)))
    max_bytes = int(spark.conf.get(MAX_BYTES_KEY, str(MAX_BYTES)))
    return min(max(BUCKET_SIZE_FRACTION * table_bytes, min_bytes), max_bytes)


def period_of(part: int) -> int:
    """Extract the period ID from a partition ID."""
    return part % PERIOD_RANGE


def day_partition_sql(period: str, day: str) -> str:
    """Build SQL for a row's partition ID after its period is split into days."""
    day_prefix = (
        f"1 + pmod(zeroifnull(unix_date(date({day}))), {PERIOD_RANGE // DAY_UNIT - 1})"
    )
    return f"({day_prefix}) * {DAY_UNIT}L + pmod({period}, {DAY_UNIT})"


def day_or_period_sql(period: str, day: str, parts: Collection[int]) -> str:
    """Build SQL for a row's day ID if ``parts`` splits its period by day, else its period ID."""
    period_sql = f"pmod({period}, {DAY_UNIT})"
    split_ids = {part % DAY_UNIT for part in parts if period_of(part) >= DAY_UNIT}
    return f"if({_in_list_sql(period_sql, split_ids)}, {day_partition_sql(period, day)}, {period_sql})"


def estimate_partition_sizes(
    sizes: Mapping[int, int],
    added_bytes: Mapping[tuple[int, int | None], float],
    limit: float,
) -> dict[int, float]:
    """Estimate the sizes of partitions receiving ``added_bytes``, keyed by partition and day.

    An unsplit period that exceeds ``limit`` is replaced by its day partitions, if known. Its
    existing data was within the limit and is excluded from the per-day estimates.
    """
    totals = {part: sizes.get(part, 0) for part, _ in added_bytes}
    for (part, _), size in added_bytes.items():
        totals[part] += size
    to_split = {
        part
        for part, day in added_bytes
        if day and part < DAY_UNIT and totals[part] > limit
    }
    day_sizes = {
        day: size for (part, day), size in added_bytes.items() if part in to_split
    }
    return {
        part: size for part, size in totals.items() if part not in to_split
    } | day_sizes


def assign_partitions(
    df: DataFrame, key: str, period: str, parts: Collection[int]
) -> DataFrame:
    """Add ``_part``: the row's partition in ``parts``, or a new partition ID if none covers it."""
    splits = defaultdict(set)
    for part in parts:
        for depth in reversed(range(_split_depth(part))):
            part = _part(_bucket_id(part) // 2, period_of(part))
            if part in splits[depth]:
                break
            splits[depth].add(part)
    cases = (
        F.when(~_is_in_partitions(splits[n], n), F.expr(_number(n)))
        for n in sorted(splits)
    )
    return _with_partition_id(
        df, key, period, F.coalesce(*cases, F.expr(_number(len(splits))))
    )


def filter_to_partitions(df: DataFrame, parts: Collection[int]) -> DataFrame:
    """Filter the output of :func:`assign_partitions` to the partitions in ``parts``."""
    return df.where(_in_list_sql("_part", parts))


def split_oversized_partitions(
    df: DataFrame, key: str, period: str, sizes: Mapping[int, float], limit: float
) -> DataFrame:
    """Add ``_part``, splitting partitions until their estimated ``sizes`` are within ``limit``."""
    parts_by_depths = defaultdict(set)
    for part, size in sizes.items():
        n_splits = math.ceil(math.log2(max(size / limit, 1)))
        parts_by_depths[
            _split_depth(part), min(_split_depth(part) + n_splits, HASH_BITS)
        ].add(part)
    cases = (
        F.when(_is_in_partitions(parts, old_depth), F.expr(_number(new_depth)))
        for (old_depth, new_depth), parts in parts_by_depths.items()
        if new_depth
    )
    return _with_partition_id(df, key, period, F.coalesce(*cases, F.expr(_number(0))))


def _part(bucket: int, period: int) -> int:
    return (bucket - 1) * PERIOD_RANGE + period


def _bucket_id(part: int) -> int:
    return part // PERIOD_RANGE + 1


def _split_depth(part: int) -> int:
    return _bucket_id(part).bit_length() - 1


def _number(depth: int) -> str:
    """Build SQL for a row's partition ID at the given split depth."""
    bucket = f"{2**depth} + shiftrightunsigned(_hash, {64 - depth})"
    return f"({bucket} - 1) * {PERIOD_RANGE} + _period" if depth else "_period"


def _is_in_partitions(parts: Collection[int], depth: int) -> Column:
    """Build a predicate for whether a row's partition at split ``depth`` is in ``parts``.

    A period's buckets fill evenly, so ``parts`` usually contains all or none of them. Listing whole
    periods plus exceptions keeps the query plan small regardless of the partition count.
    """
    periods = [
        period
        for period, n in Counter(map(period_of, parts)).items()
        if 2 * n > 2**depth
    ]
    implied_parts = {
        _part(2**depth + n, period) for period in periods for n in range(2**depth)
    }
    exceptions = implied_parts.symmetric_difference(parts)
    return F.expr(_in_list_sql("_period", periods)) != F.expr(
        _in_list_sql(_number(depth), exceptions)
    )


def _in_list_sql(expr: str, values: Collection[int]) -> str:
    return f"{expr} IN ({', '.join(map(str, sorted(values)))})" if values else "false"


def _with_partition_id(df: DataFrame, key: str, period: str, part: Column) -> DataFrame:
    # Hash the key as a string so batches with narrower integer types map to the same buckets.
    temp_cols = {
        "_hash": F.xxhash64(F.col(key).cast("string")),
        "_period": F.pmod(F.expr(period), F.lit(PERIOD_RANGE)),
    }
    return df.withColumns(temp_cols).withColumn("_part", part).drop(*temp_cols)
