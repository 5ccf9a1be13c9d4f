"""Keyed table tests: partition count scales with table size, batch cost with the affected data."""

import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from sectorloom.sources import buckets
from sectorloom.sources.store import TableStore
from tests.helpers import to_tuples


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, tmp_path / "a folder")


def make_incompressible_rows(spark, *range_args, value=0):
    """Build a DataFrame of incompressible rows of about 70 bytes each."""
    filler = F.sha2(F.col("id").cast("string"), 256).alias("filler")
    return spark.range(*range_args).select(
        F.col("id").alias("key"), F.lit(value).alias("value"), filler
    )


def with_day(df, day):
    return df.withColumn("day", F.lit(date(2024, 1, day)))


@pytest.mark.parametrize(
    "table_bytes, limit", [(0, 2**20), (2**33, 2**23), (10**14, 2**27)]
)
def test_bucket_size_limit_scales_with_table_size_within_bounds(
    spark, table_bytes, limit
):
    assert buckets.bucket_size_limit(spark, table_bytes) == limit


def test_plan_size_is_bounded_for_100k_partitions(spark):
    """Check partition assignment and plan size across bucket layouts.

    Period 0 has uniform depth, 1 has one shallower bucket, 2 has one bucket split a level
    deeper, and 3 is empty.
    """
    uniform = set(range(2**15, 2**16))
    leaves = [
        uniform,
        {n for n in uniform if n >> 13 != 4} | {4},
        uniform - {2**15} | {2**16, 2**16 + 1},
    ]
    partition_ids = [
        (n - 1) * buckets.PERIOD_RANGE + period
        for period, bucket_ids in enumerate(leaves)
        for n in bucket_ids
    ]
    df = spark.range(400_000).withColumn("hash", F.xxhash64(F.col("id").cast("string")))
    assigned_df = buckets.assign_partitions(df, "id", "id % 4", partition_ids)
    for key, key_hash, partition_id in to_tuples(assigned_df.toArrow()):
        candidates = ((2**64 + key_hash % 2**64) >> 64 - depth for depth in (15, 2, 16))
        bucket = (
            next(n for n in candidates if n in leaves[key % 4]) if key % 4 < 3 else 1
        )
        assert divmod(partition_id, buckets.PERIOD_RANGE) == (bucket - 1, key % 4)

    balanced_df = buckets.assign_partitions(
        df, "id", "id % 4", [n for n in partition_ids if buckets.period_of(n) != 1]
    )
    assert len(balanced_df._jdf.queryExecution().analyzed().toJSON()) < 200_000
