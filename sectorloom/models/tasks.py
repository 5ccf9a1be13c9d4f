"""Helpers for applying a model function to each group of a DataFrame using Arrow."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sectorloom.session import repartition_across_cores

Columns = Mapping[str, Sequence]

# Errors caused by invalid values in one series. Anything else, such as MemoryError, fails the task.
SERIES_ERRORS = (ArithmeticError, ValueError)

# Just under the upper limit of glibc's dynamic mmap threshold; see mallopt(3).
_SCRATCH_BYTES = 2**25 - 2**17


def keep_scratch_memory() -> None:
    """Make this process reuse the memory of temporary arrays, regardless of session config.

    glibc releases memory to the OS unless a larger block has already been freed, so every tree
    level would incur new page faults. This block is never accessed, so it causes none itself.
    """
    np.empty(_SCRATCH_BYTES, np.uint8)


def to_matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length arrays to a matrix with one row per array."""
    values = column.combine_chunks().flatten()
    return values.to_numpy(zero_copy_only=False).reshape(len(column), -1)


def to_list_array(values: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(values) + 1) * values.shape[1], values.ravel()
    )


def get_row(table: pa.Table | pa.RecordBatch, index: int = 0) -> dict:
    """Return one row as a dict, converting arrays to NumPy vectors with NaN for null elements."""
    scalars = {name: table[name][index] for name in table.column_names}
    return {
        name: (
            np.asarray(scalar.values)
            if isinstance(scalar, pa.ListScalar)
            else scalar.as_py()
        )
        for name, scalar in scalars.items()
    }


def to_single_row(**values: object) -> Columns:
    """Wrap each value as a column of a single-row result."""
    return {name: [value] for name, value in values.items()}


def build_result_schema(
    df: DataFrame, passthrough: Sequence[str], extra_ddl: str
) -> StructType:
    """Build a schema from the ``passthrough`` columns of ``df`` followed by ``extra_ddl``."""
    return StructType(
        [df.schema[name] for name in passthrough] + StructType.fromDDL(extra_ddl).fields
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], Columns],
    result_schema: StructType,
) -> DataFrame:
    """Apply ``func`` per group and return the keys with its output. Repartition ``df`` first."""
    return flat_map_groups(df, keys, lambda table: [func(table)], result_schema)


def flat_map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], Iterable[Columns]],
    result_schema: StructType,
) -> DataFrame:
    """Like :func:`map_groups`, but stream each result chunk as soon as ``func`` yields it."""
    schema, build_result = _make_result_builder(df, keys, result_schema)

    def run(
        key: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        keep_scratch_memory()
        for columns in func(pa.Table.from_batches(batches)):
            yield from build_result(key, columns).to_batches()

    return df.groupBy(*keys).applyInArrow(run, schema)


def map_group_iterator(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    func: Callable[[Iterator[tuple[tuple, pa.Table]]], Iterable[tuple[tuple, Columns]]],
    result_schema: StructType,
) -> DataFrame:
    """Like :func:`map_groups`, for a function that processes several groups at once.

    ``func`` receives a lazy iterator of the partition's groups as ``(key, table)`` pairs, with each
    table sorted by ``order``, and yields ``(key, columns)`` pairs.
    """
    schema, build_result = _make_result_builder(df, keys, result_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keep_scratch_memory()
        groups = (
            (tuple(table[name][0] for name in keys), table)
            for table in _iter_groups(batches)
        )
        for key, columns in func(groups):
            yield from build_result(key, columns).to_batches()

    is_last = (
        F.lead(F.isnull(order)).over(Window.partitionBy(*keys).orderBy(order)).isNull()
    )
    flagged_df = df.withColumn("_is_last", is_last).sortWithinPartitions(*keys, order)
    return flagged_df.mapInArrow(run, schema)


def _iter_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield one table per group, splitting after each ``_is_last`` row. Groups may span batches."""
    buffered = []
    for batch in batches:
        start = 0
        for end in np.flatnonzero(batch["_is_last"].to_numpy(zero_copy_only=False)) + 1:
            yield pa.Table.from_batches([*buffered, batch.slice(start, end - start)])
            buffered, start = [], end
        buffered.append(batch.slice(start))


def map_rows(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Columns],
    result_schema: StructType,
) -> DataFrame:
    """Like :func:`map_groups`, but apply ``func`` to large, self-contained rows with no shuffle."""
    schema, build_result = _make_result_builder(df, keys, result_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(i, 1) for i in range(len(batch))):
                yield from build_result(
                    tuple(row[name][0] for name in keys), func(row)
                ).to_batches()

    return df.mapInArrow(run, schema)


def map_groups_with_model(
    df: DataFrame,
    models_df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], Columns],
    result_schema: StructType,
) -> DataFrame:
    """Like :func:`map_groups`, but cogroup rows with their model, skipping groups missing either.

    Models are shuffled by key like any other table, so their number is not limited by memory.
    """
    schema, build_result = _make_result_builder(df, keys, result_schema)

    def run(key: tuple, table: pa.Table, model: pa.Table) -> pa.Table:
        return build_result(
            key, func(table, model) if len(table) and len(model) else {}
        )

    # Re-alias the columns to avoid ambiguous references when both sides share the same lineage.
    models_df = models_df.toDF(*models_df.columns)
    left, right = (
        repartition_across_cores(side, keys).groupBy(*keys) for side in (df, models_df)
    )
    return left.cogroup(right).applyInArrow(run, schema)


def _make_result_builder(
    df: DataFrame, keys: Sequence[str], result_schema: StructType
) -> tuple[StructType, Callable[[tuple, Columns], pa.Table]]:
    """Return the full schema and a function that adds the keys and null-fills omitted columns."""
    schema = StructType(
        [df.schema[name] for name in keys] + result_schema.fields
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def build_result(key: tuple, columns: Columns) -> pa.Table:
        n_rows = len(next(iter(columns.values()), ()))
        null_cols = {field.name: pa.nulls(n_rows, field.type) for field in arrow_schema}
        key_cols = {name: pa.repeat(value, n_rows) for name, value in zip(keys, key)}
        return pa.table({**null_cols, **columns, **key_cols}, schema=arrow_schema)

    return schema, build_result
