"""Join helpers for skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sectorloom.session import repartition_across_cores

MAX_BROADCAST_ROWS = 100_000


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt: Column,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to ``lookup`` on a salted key to spread skewed keys across tasks.

    ``salt`` splits each key's rows into buckets, and each lookup row is replicated once per salt
    value present for its key. Typical keys have one bucket, so only hot keys incur replication.
    """
    df = df.withColumn("_slice", salt)
    replicated_lookup = lookup.join(df.select(*keys, "_slice").distinct(), list(keys))
    salted_key = [*keys, "_slice"]
    left = repartition_across_cores(df, salted_key)
    right = repartition_across_cores(replicated_lookup, salted_key)
    return left.join(right.hint("merge"), salted_key, how).drop("_slice")


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt: Column,
    how: str = "inner",
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Count ``lookup`` and use a broadcast join if it is small enough, otherwise a salted join."""
    if lookup.count() <= max_broadcast_rows:
        return df.join(F.broadcast(lookup), list(keys), how)
    return salted_join(df, lookup, keys, salt, how)


def semi_join(df: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose key appears in ``lookup``.

    The distinct lookup keys are counted and, if few enough, broadcast to avoid shuffling ``df``.
    """
    lookup = lookup.select(*keys).distinct()
    can_broadcast = lookup.count() <= MAX_BROADCAST_ROWS
    return df.join(F.broadcast(lookup) if can_broadcast else lookup, list(keys), "semi")
