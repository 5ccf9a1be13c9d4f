"""Tests for CSV I/O and wide-table cleaning. All company names are fictional."""

import csv
import math
from collections import defaultdict
from datetime import date
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sectorloom.functions.text import parse_dmy_date
from sectorloom.operators import cleaning, gaps, joins, sectors
from sectorloom.plans import feed, sheets, wide
from sectorloom.plans.sectors import sector_sheet_export
from sectorloom.series import COMPANY
from sectorloom.sources import csv_files
from sectorloom.sources.store import TableStore
from sectorloom.sources.tables import SchemaError, read_table
from tests.helpers import (
    add_input_files,
    assert_identical,
    assert_same_rows,
    make_df,
    read_input,
    to_tuples,
    write_sheets,
)

EXPORT_CSV = """#NAME?,NORTH  RES.,SMITH & SONS,GONE LTD,LONER
4/1/2010,10,20,NA,1
05/01/2010,NA,22,,1
6/1/2010,14,,3,1
"""


@pytest.fixture
def export(spark, tmp_path):
    (tmp_path / "prices.csv").write_text(EXPORT_CSV)
    raw_df = csv_files.read_wide_csv(spark, str(tmp_path / "prices.csv"))
    return raw_df.transform(cleaning.normalize_names).transform(cleaning.designate_date)


def test_profile_columns_handles_special_characters_in_names(export):
    assert_identical(
        cleaning.profile_columns(export),
        [
            ("date", "string", 3, 0, 3),
            ("north_res.", "int", 3, 1, 3),
            ("smith_&_sons", "int", 3, 1, 3),
            ("gone_ltd", "int", 3, 2, 2),
            ("loner", "int", 3, 0, 1),
        ],
    )


def test_builds_sector_index_from_wide_export(spark, export):
    dense_df = cleaning.drop_sparse_series(export, max_missing=1)
    assert dense_df.columns == ["date", "north_res.", "smith_&_sons", "loner"]
    pairs = [
        ("north_res.", "Oil"),
        ("smith_&_sons", "Oil"),
        ("gone_ltd", "Gas"),
        ("absent", "Gas"),
    ]
    mapping = make_df(spark, pairs, "company string, sector string")
    dated_df = dense_df.withColumn("trade_date", parse_dmy_date("date"))
    prices = cleaning.unpivot_prices(
        dated_df, ["trade_date"], [company for company, _ in pairs]
    )
    assert to_tuples(sectors.get_sectors_with_prices(mapping, prices)) == [("Oil",)]
    assert sectors.get_distinct_sectors(mapping).count() == 2
    constituents = sectors.assign_sectors(gaps.fill_gaps(prices, COMPANY), mapping)
    expected = [
        ("Oil", date(2010, 1, d), level, 2)
        for d, level in ((4, 15.0), (5, 17.0), (6, 18.0))
    ]
    assert_identical(sectors.cross_section_mean(constituents), expected)
    assert cleaning.unpivot_prices(dated_df, ["trade_date"], ["absent"]).isEmpty()


def test_clean_wide_csv_preserves_wide_format(spark, tmp_path):
    (tmp_path / "prices.csv").write_text(EXPORT_CSV + "31/2/2010,#N/A,23.5,NA,1\n")
    store = TableStore(spark, tmp_path / "out")
    csv_path = str(tmp_path / "prices.csv")
    cleaned = wide.clean_wide_csv(
        spark, "", store.folder, csv_path=csv_path, max_missing=2
    )
    assert cleaned.columns == ["date", "north_res.", "smith_&_sons", "loner"]
    days = [date(2010, 1, 4), date(2010, 1, 5), date(2010, 1, 6), None]
    assert_identical(
        cleaned, zip(days, [10.0, 0.0, 14.0, 0.0], [20.0, 22.0, 0.0, 23.5], [1.0] * 4)
    )
    assert ("north_res.", "string", 4, 1, 4) in to_tuples(store.load("column_profile"))
    assert "gone_ltd" in store.load("raw_prices").columns


def test_fills_or_drops_missing_and_infinite_values(spark):
    values = [1.0, None, math.nan, math.inf, -math.inf]
    df = make_df(spark, [*enumerate(values), (None, 2.0)], "n int, `a.b` double")
    assert sorted(row[1] for row in cleaning.fill_constant(df).collect()) == [
        0,
        0,
        0,
        0,
        1,
        2,
    ]
    assert {row.n for row in cleaning.drop_incomplete(df).collect()} == {0, 3, 4}
    assert {row.n for row in cleaning.drop_infinite(df).collect()} == {0, 1, 2, None}


def test_normalize_names_rejects_column_name_collisions(spark):
    with pytest.raises(ValueError, match="a_b"):
        cleaning.normalize_names(
            make_df(spark, [], "`A B` double, `a  b` double, c double")
        )


def test_read_wide_csv_raises_on_header_schema_mismatch(spark, tmp_path):
    (tmp_path / "prices.csv").write_text("b,a\n1,2\n")
    with pytest.raises(Exception, match="header"):
        csv_files.read_wide_csv(spark, str(tmp_path), "a double, b double").collect()


def test_quote_validation_fails_fast_on_mistyped_or_missing_columns(
    spark, tmp_path, tiny_data
):
    quotes = read_input(tiny_data, "price_quotes").drop_columns("company")
    quotes = quotes.set_column(0, "quote_id", quotes["quote_id"].cast(pa.string()))
    with pytest.raises(
        SchemaError, match="quote_id is string, not bigint; company is absent"
    ):
        feed.quote_validation(spark, add_input_files(tmp_path, price_quotes=quotes))


def test_read_sheet_folder_preserves_lines_across_input_splits(
    spark, tmp_path, sample_data, setting
):
    setting("spark.sql.files.maxPartitionBytes", 8192)
    lines = read_input(sample_data, "sheet_lines")
    folder = write_sheets(tmp_path, lines)
    assert spark.read.text(folder).rdd.getNumPartitions() > 30
    assert_identical(
        csv_files.read_sheet_folder(spark, folder).drop("file_name"), lines
    )


def test_sheet_ids_derive_from_file_names_and_must_be_unique(spark, tmp_path):
    for name in ("old prices.csv", "new prices 2024-01-31.csv"):
        (tmp_path / name).write_text("Date,A\n")
    ids = sorted(
        row.sheet_id
        for row in csv_files.read_sheet_folder(spark, str(tmp_path)).collect()
    )
    assert ids[0] < 0 and ids[1] == 20240131
    (tmp_path / "20240131.csv").write_text("Date,B\n")
    with pytest.raises(Exception, match="another file has the sheet id"):
        csv_files.read_sheet_folder(spark, str(tmp_path)).collect()


def test_validation_quarantines_lines_unchanged_and_counts_findings(
    spark, tmp_path, awkward_data
):
    findings = sheets.sheet_validation(spark, awkward_data, str(tmp_path))
    store = TableStore(spark, tmp_path)
    quarantined = set(to_tuples(store.load("rejected_lines").drop("problem")))
    assert len(quarantined) == 5
    assert quarantined < set(to_tuples(read_input(awkward_data, "sheet_lines")))
    assert (
        store.load("finding_counts").agg(F.sum("n_found")).first()[0]
        == findings.count()
    )


def test_union_of_accepted_and_rejected_quotes_equals_deduplicated_feed(
    spark, tmp_path, awkward_data
):
    feed.quote_validation(spark, awkward_data, str(tmp_path))
    store = TableStore(spark, tmp_path)
    all_quotes = store.load("accepted_quotes").union(
        store.load("rejected_quotes").drop("problem")
    )
    assert_identical(
        all_quotes, read_table(spark, awkward_data, "price_quotes").distinct()
    )


def test_load_sector_prunes_other_partitions(spark, tmp_path, awkward_data):
    all_prices = wide.sector_prices(spark, awkward_data, str(tmp_path))
    store = TableStore(spark, tmp_path)
    expected = all_prices.where("sector = 'Métaux/Ores'").toArrow()
    for other_file in tmp_path.glob("sector_prices/*/folder=Oil*/*.parquet"):
        other_file.write_bytes(b"spoilt on purpose: this file must not be opened")
    assert_identical(wide.load_sector(store, "Métaux/Ores"), expected)
    assert len(expected) > 0
    assert store.load("undated_rows").count() == 14


def read_exported_prices(folder):
    """Return the set of (company, date, price) tuples per sector folder and the file count."""
    prices = defaultdict(set)
    files = list(Path(folder).glob("*/part-*"))
    for file in files:
        header, *lines = csv.reader(file.read_text(encoding="utf-8").splitlines())
        assert header[0] == "Date"
        assert header[1:] == sorted(header[1:])
        assert lines == sorted(lines)
        for day, *cells in lines:
            values = (None if cell == "NA" else float(cell) for cell in cells)
            prices[file.parent] |= {
                (c, day, p) for c, p in zip(header[1:], values, strict=True)
            }
    return set(map(frozenset, prices.values())), len(files)


def test_lookup_join_matches_inner_join_with_and_without_broadcast(spark):
    df = spark.range(1000).withColumn("key", F.greatest(F.col("id") - 995, F.lit(0)))
    lookup = make_df(
        spark, [(0, "a"), (0, "b"), (2, "c"), (9, "d")], "key bigint, name string"
    )
    for limit in (3, 4):
        joined = joins.lookup_join(
            df, lookup, ["key"], F.col("id") % 7, max_broadcast_rows=limit
        )
        assert_same_rows(joined, df.join(lookup, "key"))


def test_csv_folder_history_merges_exports_with_lineage(spark, tmp_path):
    files = {
        "-20.csv": "Date,A\n2/1/2023,5\n",
        "9.csv": "Date,A,B\r\n2/1/2023,1,0\r\n3/1/2023,2,NA\r\n",
        "my export 10.csv": '#NAME?,a,A\n\n"open\n2/1/2023,3,4\n3/1/2023,,x\ry\nsoon,8,8',
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content.encode())
    store = TableStore(spark)
    assert_identical(
        sheets.csv_folder_history(spark, str(tmp_path), store.folder),
        [
            ("a", date(2023, 1, 2), 4.0, "my export 10.csv", 4, 4),
            ("a", date(2023, 1, 3), 2.0, "9.csv", 3, 1),
            ("b", date(2023, 1, 2), 0.0, "9.csv", 2, 1),
        ],
    )
    rejected = store.load("rejected_lines").select(
        "file_name", "file_line", "line_text"
    )
    assert_identical(rejected, [("my export 10.csv", 3, '"open')])
