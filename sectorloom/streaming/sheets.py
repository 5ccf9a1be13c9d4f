"""Streaming ingestion of CSV price exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sectorloom.operators import sheets
from sectorloom.session import run_concurrently
from sectorloom.sources.csv_files import number_lines, stream_sheet_folder
from sectorloom.sources.keyed_table import KeyedTable
from sectorloom.sources.store import TableStore
from sectorloom.sources.tables import stream_table
from sectorloom.streaming import runner

__all__ = ["stream_sheet_intake"]

COVERAGE_SCHEMA = (
    "company string, n_sheets bigint, n_cells bigint, n_missing bigint, "
    "first_date date, last_date date"
)


def stream_sheet_intake(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    csv_folder: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest complete exports as they arrive and update coverage statistics per company.

    Streams from ``csv_folder`` if given, otherwise from ``sheet_lines``. Appends to ``price_cells``
    and ``rejected_lines``, and merges each batch's counts into ``company_coverage``. Lines that
    arrive without their header are rejected.
    """
    store = TableStore(spark, output)
    coverage_table = KeyedTable(store, "company_coverage", ["company"])

    def ingest_batch(lines: DataFrame, batch_id: str) -> None:
        parsed = sheets.drop_price_text(sheets.parse_fields(lines))
        fields = store.stage("sheet_fields", lambda: parsed, batch_id)
        cells, _ = run_concurrently(
            spark,
            lambda: store.append(
                "price_cells", sheets.select_price_cells(fields), batch_id
            ),
            lambda: store.append(
                "rejected_lines", sheets.rejected_lines(fields), batch_id
            ),
        )
        coverage = sheets.company_coverage(cells)
        if coverage_table.exists():
            existing_coverage = coverage_table.around(cells).join(
                coverage, "company", "semi"
            )
            coverage = sheets.merge_coverage(coverage.unionByName(existing_coverage))
        coverage_table.upsert(coverage, batch_id)

    if csv_folder:
        files = stream_sheet_folder(spark, csv_folder, files_per_batch)
        runner.run(
            files,
            store,
            "arrived_lines",
            ingest_batch,
            reduce=number_lines,
            every=every,
        )
    else:
        lines = stream_table(spark, data_dir, "sheet_lines", files_per_batch)
        runner.run(lines, store, "arrived_lines", ingest_batch, every=every)
    return store.load(coverage_table.name, or_empty=COVERAGE_SCHEMA)
