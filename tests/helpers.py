"""Test helpers for building small input tables and comparing results."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date, datetime, time, timedelta
from itertools import count, groupby
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sectorloom import catalog
from sectorloom.operators import datasets
from sectorloom.sources.store import TableStore
from sectorloom.sources.tables import SCHEMAS

FIRST_DAY = date(2023, 1, 2)


def weekdays(length: int, start: date = FIRST_DAY) -> list[date]:
    days = (start + timedelta(n) for n in range(2 * length + 3))
    return [day for day in days if day.weekday() < 5][:length]


def random_walk(length: int, seed: int = 0, start: float = 100.0) -> list[float]:
    steps = np.random.default_rng(seed).normal(0.0005, 0.01, length)
    return (start * np.exp(steps.cumsum())).tolist()


def make_level_rows(
    index_id: int, values: Sequence[float | None], start: date = FIRST_DAY
) -> list[tuple]:
    levels = (None if value is None else float(value) for value in values)
    return [
        (index_id, day, level)
        for day, level in zip(weekdays(len(values), start), levels)
    ]


def make_quote_rows(days: Sequence[date], n_companies: int) -> list[tuple]:
    """Build one quote per day and company (c0, c1, ...), received at 18:00 that day."""
    return [
        (
            day.toordinal() * n_companies + n,
            f"c{n}",
            day,
            price,
            datetime.combine(day, time(18)),
        )
        for day in days
        for n, price in enumerate(random_walk(n_companies, day.toordinal()))
    ]


def make_levels_df(spark: SparkSession, *series: Sequence[float | None]) -> DataFrame:
    """Build index levels on consecutive weekdays, one series per argument, with IDs from 1."""
    rows = [
        row for n, values in enumerate(series, 1) for row in make_level_rows(n, values)
    ]
    return make_df(spark, rows, SCHEMAS["index_levels"])


def make_arrow_table(rows: Iterable[tuple], ddl: str) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_df(spark: SparkSession, rows: Iterable[tuple], ddl: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, ddl), ddl)


def add_input_files(folder: Path, **tables: Iterable[tuple] | pa.Table) -> str:
    """Add one Parquet file to each of the named input tables, and return the data folder."""
    for name, rows in tables.items():
        table = (
            rows
            if isinstance(rows, pa.Table)
            else make_arrow_table(rows, SCHEMAS[name])
        )
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        )
    return str(folder)


def read_input(data_dir: str, name: str) -> pa.Table:
    return pq.read_table(f"{data_dir}/{name}.parquet")


def run_reference_sql(data_dir: str, job: str) -> pa.Table:
    """Run a job's reference SQL in DuckDB and return the result."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            if Path(f"{data_dir}/{name}.parquet").exists():
                connection.register("given", read_input(data_dir, name))
                connection.execute(f"CREATE TABLE {name} AS FROM given")
        return connection.sql(catalog.load_reference_sql()[job]).to_arrow_table()


def to_tuples(result: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(zip(*(column.to_pylist() for column in result.columns)))
    return [tuple(row) for row in result]


def to_pandas_groups(
    result: DataFrame | pa.Table, by: str | list[str]
) -> dict[object, pd.DataFrame]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return dict(list(table.to_pandas().groupby(by)))


def collect_in_time_order(df: DataFrame, column: str) -> list:
    return [row[column] for row in df.orderBy("index_id", "trade_date").collect()]


def _sort_key(row: tuple) -> tuple:
    exact = [
        repr(cell)
        for cell in row
        if cell is not None and not isinstance(cell, (float, list))
    ]
    floats = [cell for cell in row if isinstance(cell, float) and not math.isnan(cell)]
    return exact, floats, repr(row)


def _close(left: object, right: object, rel: float, absolute: float) -> bool:
    if left == right:
        return True
    if isinstance(left, (tuple, list)) and isinstance(right, (tuple, list)):
        pairs = zip(left, right)
        return len(left) == len(right) and all(
            _close(a, b, rel, absolute) for a, b in pairs
        )
    if isinstance(left, float) and isinstance(right, (float, int)):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=rel, abs_tol=absolute)
    return False


def assert_same_rows(
    actual, expected, rel: float = 1e-9, absolute: float = 1e-9
) -> None:
    """Assert that rows match in any order, including duplicates, with doubles within tolerance."""
    actual, expected = (
        sorted(to_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    mismatches = [
        pair for pair in zip(actual, expected) if not _close(*pair, rel, absolute)
    ]
    assert not mismatches[:3], f"{len(mismatches)} rows differ, such as {mismatches[0]}"
    assert len(actual) == len(expected)


def assert_identical(actual, expected) -> None:
    assert_same_rows(actual, expected, rel=0, absolute=0)


def write_sheets(folder: Path, lines: pa.Table) -> str:
    """Write a table of sheet lines as one CSV file per sheet."""
    folder.mkdir(exist_ok=True)
    for sheet_id, sheet in groupby(sorted(to_tuples(lines)), key=lambda line: line[0]):
        text = "".join(f"{line_text}\r\n" for *_, line_text in sheet)
        (folder / f"export-{sheet_id}.csv").write_bytes(text.encode())
    return str(folder)


def run_cases_concurrently(
    request: pytest.FixtureRequest, run_case: Callable
) -> dict[tuple, Future]:
    """Call ``run_case`` with the parameters of each selected test that uses the requesting fixture.

    Cases run concurrently because a single job on such small data leaves most cores idle.
    """
    test_items = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    param_sets = [item.callspec.params for item in test_items]
    with ThreadPoolExecutor(4) as pool:
        return {
            tuple(params.values()): pool.submit(run_case, **params)
            for params in param_sets
        }


def describe_shuffles(df: DataFrame) -> str:
    """Return the physical plan's Exchange nodes, with their input columns and partition counts."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    plan_nodes = explain(df._jdf.queryExecution(), "formatted").split("\n\n")
    return "\n".join(
        node for node in plan_nodes if re.match(r"\s*\(\d+\) \w*Exchange", node)
    )


@contextmanager
def shuffles_by_table() -> Iterator[dict[str, str]]:
    """Capture the :func:`describe_shuffles` output for each saved table."""
    original_save, shuffles = TableStore.save, {}

    def record_and_save(
        store: TableStore, name: str, df: DataFrame, **layout
    ) -> DataFrame:
        shuffles[name] = describe_shuffles(df)
        return original_save(store, name, df, **layout)

    with mock.patch.object(TableStore, "save", record_and_save):
        yield shuffles


@contextmanager
def counted_moves(spark: SparkSession) -> Iterator[Accumulator]:
    """Count the rows produced by ``datasets.as_moves``, including recomputations."""
    original_as_moves = datasets.as_moves
    n_rows = spark.sparkContext.accumulator(0)

    def count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_rows.add(len(batch))
            yield batch

    def instrumented_as_moves(examples: DataFrame, level: str) -> DataFrame:
        moves = original_as_moves(examples, level)
        return moves.mapInArrow(count_rows, moves.schema)

    with mock.patch.object(datasets, "as_moves", instrumented_as_moves):
        yield n_rows


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stop_before(table: str, write: int = 1) -> Iterator[None]:
    """Simulate a crash at the start of the ``write``-th write to ``table``."""
    original_begin = TableStore._begin
    write_counter = count(1)

    def begin_or_crash(store: TableStore, name: str, *args) -> str:
        path = original_begin(store, name, *args)
        if name == table and next(write_counter) == write:
            raise SimulatedCrash(path)
        return path

    with mock.patch.object(TableStore, "_begin", begin_or_crash):
        yield
