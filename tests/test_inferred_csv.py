"""Tests for CSV loading with schema inference against manually computed examples."""

from datetime import date

import pytest

from sectorloom.plans import sheets, wide
from sectorloom.sources.store import TableStore
from tests.helpers import assert_identical, assert_same_rows

# The malformed cells and the invalid date are synthetic test data.
EXPORT_CSV = """\
#NAME?,VENUE ID,"Oil,  Gas & Co.",Whole,Junk,Nothing
4/1/2023,9007199254740993, 1.5 ,1,12.5d,NA
05/01/2023,9007199254740993,1.50,,2,
31/2/2023,9007199254740992,NA,3,#N/A,NA
NA,9007199254740992,,-8,"1,204.50",NA
6/1/2023,NA,6e0,NA,NaN,NA
9/1/2023,NA,NA,NA,4,NA
"""


def test_infers_types_then_drops_sparse_columns_and_fills_nulls_per_venue(
    spark, tmp_path
):
    csv_path = tmp_path / "export.csv"
    store = TableStore(spark, tmp_path / "out")
    csv_path.write_text(EXPORT_CSV)
    report = wide.inferred_csv_load(spark, str(csv_path), store.folder, max_missing=1)
    assert_same_rows(
        report.where("column_no != 2"),
        [
            (1, "date", "character", 6, 1, 6, None, None, None),
            (3, "oil,_gas_&_co.", "numeric", 6, 3, 3, 1, 1, 9 / 4),
            (4, "whole", "numeric", 6, 3, 4, 1, 1, -1.0),
            (5, "junk", "character", 6, 0, 6, 1, 2, 6 / 4),
            (6, "nothing", "logical", 6, 6, 1, 3, 0, None),
        ],
    )
    dtypes = [dtype for _, dtype in store.load("raw_prices").dtypes]
    assert dtypes == ["string", "bigint", "double", "bigint", "string", "boolean"]

    venue_a, venue_b = 2**53 + 1, 2**53
    dropped = [(venue_b, "oil,_gas_&_co."), (venue_b, "junk"), (None, "whole")]
    dropped += [(venue, "nothing") for venue in (venue_a, venue_b, None)]
    assert_identical(store.load("dropped_columns"), [(*pair, 2) for pair in dropped])
    assert_identical(
        store.load("clean_prices"),
        [
            (date(2023, 1, 4), venue_a, 1.5, 1.0, 0.0),
            (date(2023, 1, 5), venue_a, 1.5, 0.0, 2.0),
            (None, venue_b, None, 3.0, None),
            (None, venue_b, None, -8.0, None),
            (date(2023, 1, 6), None, 6.0, None, 0.0),
            (date(2023, 1, 9), None, 0.0, None, 4.0),
        ],
    )


def test_folder_without_venues_loads_as_one_table_and_infers_types_from_all_rows(
    spark, tmp_path
):
    lines = [
        f"1/1/2023,{n},{n},{'NA' if n < 366 else 1},{'' if n < 367 else 1}"
        for n in range(999)
    ]
    (tmp_path / "csv").mkdir()
    for name, file_lines in {
        "a": lines[:500],
        "b": [*lines[500:], "2/1/2023,0.5,x,1,1"],
    }.items():
        (tmp_path / "csv" / f"{name}.csv").write_text(
            "\r\n".join(["Day,A,B,Kept,Gone", *file_lines])
        )
    store = TableStore(spark, tmp_path / "out")
    store.save("clean_prices", spark.range(3))
    report = wide.inferred_csv_load(
        spark, str(tmp_path / "csv"), store.folder, fill=None
    )

    assert store.load("raw_prices").dtypes[1:3] == [("a", "double"), ("b", "string")]
    assert store.load("clean_prices").columns == ["date", "a", "b", "kept"]
    assert store.load("clean_prices").where("kept IS NULL").count() == 366
    assert_identical(store.load("dropped_columns"), [("gone", 367)])
    cleaning_stats = report.where("column_no > 3").select(
        "n_venues_dropped", "n_filled", "mean_price"
    )
    assert_identical(cleaning_stats, [(0, 0, 1.0), (1, 0, None)])


def test_loads_five_hundred_company_columns(spark, tmp_path):
    lines = [
        ["Date", *(f"Firm {n}" for n in range(500))],
        ["2/1/2023", *map(str, range(500))],
    ]
    lines.append(["3/1/2023", *["NA"] * 500])
    (tmp_path / "export.csv").write_text("\n".join(map(",".join, lines)))
    report = wide.inferred_csv_load(spark, str(tmp_path / "export.csv")).where(
        "column_no > 1"
    )
    expected = [(f"firm_{n}", 1, n / 2) for n in range(500)]
    assert_identical(report.select("column_name", "n_filled", "mean_price"), expected)


def test_accepts_header_only_csv_and_rejects_column_name_collisions(spark, tmp_path):
    (tmp_path / "empty.csv").write_text("#NAME?,A\n")
    assert_identical(
        wide.inferred_csv_load(spark, str(tmp_path / "empty.csv")),
        [
            (1, "date", "logical", 0, 0, 0, None, None, None),
            (2, "a", "logical", 0, 0, 0, 0, 0, None),
        ],
    )
    (tmp_path / "twice.csv").write_text("#NAME?,Big Oil,big_oil,DATE\n")
    with pytest.raises(ValueError, match="date, big_oil"):
        wide.inferred_csv_load(spark, str(tmp_path / "twice.csv"))


def test_direct_parquet_read_matches_ingested_cells(spark, tmp_path, awkward_data):
    cells = sheets.ingest_price_sheets(spark, awkward_data, str(tmp_path))
    parquet_df = spark.read.parquet(
        *TableStore(spark, tmp_path).locations("price_cells")
    )
    assert parquet_df.dtypes == cells.dtypes
    assert_identical(parquet_df, cells)
