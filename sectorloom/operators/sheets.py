"""Parse, validate and profile wide CSV price exports stored as ``sheet_id, line_no, line_text``.

Each sheet has its own header. Lines are parsed independently and matched to their header with a
salted join, which handles skew even if one sheet is as large as all the others combined.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sectorloom.functions import rolling, text
from sectorloom.operators.calendar import TradingCalendar
from sectorloom.operators.cleaning import MAX_MISSING, fill_constant
from sectorloom.operators.joins import lookup_join, salted_join
from sectorloom.operators.quotes import CLOSE_KEY
from sectorloom.operators.ranking import get_latest_by_key
from sectorloom.series import Series
from sectorloom.session import get_task_count

CELL_KEY = ("sheet_id", "line_no", "column_no")
COLUMN_KEY = ("sheet_id", "column_no")
NO_HEADER = "no_header"

# Filter and projection that select price cells from the parsed fields.
CELL_PREDICATE = "column_no > 1"
CELL_COLUMNS = (*CELL_KEY, "company", "trade_date", "price")

# Size of a sheet slice: approximate bytes for parsing, and line count for validation.
SLICE_BYTES = 250_000
SLICE_LINES = 5_000

# Target number of fields per profiling task. A task holds all their distinct strings at once.
FIELDS_PER_TASK = 500_000


class SheetSizeBounds(NamedTuple):
    """Upper bounds on the total field count and on the line count of any single sheet."""

    n_fields: int
    n_lines: int


def _slice_no(line_no_col: str = "line_no") -> Column:
    return F.floor(F.col(line_no_col) / SLICE_LINES)


def _evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so Spark doesn't inline it into every filter."""
    return F.explode(F.array(expr))


def _parse_headers(lines: DataFrame) -> DataFrame:
    raw_names = F.transform(text.split_fields("line_text"), text.field_text)
    return lines.where(F.col("line_no") == 1).select(
        "sheet_id", raw_names.alias("raw_names")
    )


def parse_header_columns(lines: DataFrame) -> DataFrame:
    """Return each header field with its normalised name. The first is always named ``date``."""
    name = F.when(F.col("pos") == 0, "date").otherwise(text.normalize_name("raw_name"))
    return (
        _parse_headers(lines)
        .select("sheet_id", F.posexplode("raw_names").alias("pos", "raw_name"))
        .select(
            "sheet_id",
            (F.col("pos") + 1).alias("column_no"),
            "raw_name",
            name.alias("column_name"),
        )
    )


def flag_duplicate_names(header_columns: DataFrame) -> DataFrame:
    """Add ``is_repeated``, true if another column in the sheet has the same normalised name."""
    name_window = Window.partitionBy("sheet_id", "column_name")
    return header_columns.withColumn("is_repeated", F.count("*").over(name_window) > 1)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse non-blank data lines, adding their ``fields``, header ``names`` and any ``problem``."""
    headers = _parse_headers(lines).select(
        "sheet_id", F.transform("raw_names", text.normalize_name).alias("names")
    )
    data_lines = lines.where((F.col("line_no") != 1) & ~text.is_blank("line_text"))
    approx_offset = F.col("line_no").cast("long") * F.octet_length("line_text")
    problem = (
        F.when(F.isnull("names"), NO_HEADER)
        .when(text.has_unclosed_quote("line_text"), "open_quote")
        .when(F.size("fields") != F.size("names"), "field_count")
    )
    return (
        salted_join(
            data_lines,
            headers,
            ["sheet_id"],
            F.floor(approx_offset / SLICE_BYTES),
            "left",
        )
        .withColumn("fields", _evaluate_once(text.split_fields("line_text")))
        .withColumn("problem", _evaluate_once(problem))
        .withColumn(
            "trade_date",
            _evaluate_once(text.parse_dmy_date(text.field_text(F.get("fields", 0)))),
        )
    )


def filter_valid_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return the lines that match their header."""
    return parsed_lines.where(F.isnull("problem"))


def parse_fields(lines: DataFrame) -> DataFrame:
    """Parse lines into fields, the common source of cells, rejected lines, profiles and findings.

    Each field of a valid line, including the date, becomes a row with its ``text`` and ``price``.
    The price is null unless the text is numeric. A rejected line becomes a single row at column 0,
    with its ``problem`` and full text.
    """
    is_valid = F.isnull("problem")
    raw_fields = F.when(is_valid, F.col("fields")).otherwise(F.array("line_text"))
    field_text = F.when(is_valid, text.field_text("col")).otherwise(F.col("col"))
    return (
        parse_lines(lines)
        .select(
            "sheet_id",
            "line_no",
            "trade_date",
            "names",
            "problem",
            F.posexplode(raw_fields),
        )
        .select(
            "sheet_id",
            "line_no",
            F.when(is_valid, F.col("pos") + 1).otherwise(0).alias("column_no"),
            F.get("names", "pos").alias("company"),
            "trade_date",
            "problem",
            _evaluate_once(field_text).alias("text"),
        )
        .withColumn("price", text.parse_number("text"))
    )


def drop_price_text(fields: DataFrame) -> DataFrame:
    """Set ``text`` to null for parsed prices to reduce storage. Only profiling needs that text."""
    is_price = F.expr(CELL_PREDICATE) & F.isnotnull("price")
    return fields.withColumn("text", F.when(~is_price, F.col("text")))


def rejected_lines(fields: DataFrame) -> DataFrame:
    """Return the original text and rejection reason of lines that can't be matched to a header."""
    return fields.where(F.col("column_no") == 0).select(
        "sheet_id", "line_no", "problem", F.col("text").alias("line_text")
    )


def select_price_cells(fields: DataFrame) -> DataFrame:
    """Select the fields in company columns, with their date and ``price``."""
    return fields.where(CELL_PREDICATE).select(*CELL_COLUMNS)


def estimate_sheet_size(lines: DataFrame) -> SheetSizeBounds:
    """Estimate upper bounds on sheet size by counting commas and lines, without parsing."""
    n_commas = F.octet_length("line_text") - F.octet_length(
        F.replace("line_text", F.lit(","))
    )
    sizes = lines.groupBy("sheet_id").agg(
        F.sum(n_commas + 1).alias("n_fields"), F.count("*").alias("n_lines")
    )
    return SheetSizeBounds(
        *sizes.agg(*map(F.zeroifnull, (F.sum("n_fields"), F.max("n_lines")))).first()
    )


def _count_column_values(
    fields: DataFrame, size_bounds: SheetSizeBounds | None
) -> DataFrame:
    """Return column values with a ``count``, flagging the first row of each string and number.

    Each column is hash-partitioned by value into as many buckets as the longest sheet has slices.
    Long sheets are pre-aggregated per slice, so a heavily repeated value does not cause skew.
    """
    n_tasks = n_buckets = get_task_count(fields.sparkSession)
    if size_bounds is None:
        value_counts = fields.groupBy(*COLUMN_KEY, "text").count()
    else:
        n_tasks = max(n_tasks, math.ceil(size_bounds.n_fields / FIELDS_PER_TASK))
        n_buckets = size_bounds.n_lines // SLICE_LINES + 1
        value_counts = fields.withColumn("count", F.lit(1))
        if n_buckets > 1:
            slice_key = [*COLUMN_KEY, "slice_no"]
            slices = fields.withColumn("slice_no", _slice_no()).repartition(
                n_tasks, *slice_key
            )
            value_counts = slices.groupBy(*slice_key, "text").count()

    # Adding zero normalises -0.0 to 0.0.
    number = text.parse_number("text") + 0.0
    value_hash = F.xxhash64("number", F.when(F.isnull("number"), F.col("text")))
    if n_buckets > 1:
        partition_key = [*COLUMN_KEY, "share"]
        bucketed = value_counts.withColumn("number", number).withColumn(
            "share", F.pmod(value_hash, n_buckets)
        )
        partitioned = bucketed.repartition(n_tasks, *partition_key)
    else:
        partition_key = COLUMN_KEY
        partitioned = value_counts.repartition(n_tasks, *partition_key).withColumn(
            "number", number
        )
    value_window = Window.partitionBy(*partition_key).orderBy("number", "text")
    return partitioned.withColumns(
        {
            f"is_new_{c}": ~F.col(c).eqNullSafe(F.lag(c).over(value_window))
            for c in ("number", "text")
        }
    )


def profile_columns(
    header_columns: DataFrame,
    fields: DataFrame,
    size_bounds: SheetSizeBounds | None = None,
    **extra_aggs: Column,
) -> DataFrame:
    """Infer each header column's data type and count its rows, missing values and distinct values.

    With ``size_bounds`` from :func:`estimate_sheet_size`, larger inputs use more tasks rather than
    more memory per task. ``extra_aggs`` adds named per-column aggregates, which receive each
    distinct ``text`` at least once.
    """
    is_missing = text.is_missing_text("text")
    is_new_text = F.col("is_new_text")
    is_number = F.isnotnull("number")
    counts = (
        _count_column_values(fields, size_bounds)
        .groupBy(*COLUMN_KEY)
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum(F.when(is_missing, F.col("count"))).alias("n_missing"),
            F.count_if(is_new_text & ~is_missing).alias("n_texts"),
            F.count_if(is_new_text & is_number).alias("n_numeric_texts"),
            F.count_if(F.col("is_new_number") & is_number).alias("n_numbers"),
            *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
        )
    )
    is_numeric = F.col("n_numeric_texts") == F.col("n_texts")
    data_type = (
        F.when(F.col("n_texts") == 0, "logical")
        .when(is_numeric, "numeric")
        .otherwise("character")
    )
    n_values = F.when(is_numeric, F.col("n_numbers")).otherwise(F.col("n_texts"))
    return (
        header_columns.join(counts, list(COLUMN_KEY), "left")
        .fillna(0)
        .select(
            *COLUMN_KEY,
            "column_name",
            data_type.alias("data_type"),
            "n_rows",
            "n_missing",
            (n_values + (F.col("n_missing") > 0).cast("long")).alias("n_distinct"),
            *extra_aggs,
        )
    )


def missing_prices(prices: DataFrame, max_missing: int = MAX_MISSING) -> DataFrame:
    """Count missing prices per company column and set ``is_dropped`` if above ``max_missing``."""
    return (
        prices.groupBy(*COLUMN_KEY, "company")
        .agg(F.count_if(F.isnull("price")).alias("n_missing"))
        .withColumn("is_dropped", F.col("n_missing") > max_missing)
    )


def clean_cells(prices: DataFrame, dropped_columns: DataFrame) -> DataFrame:
    """Remove cells in ``dropped_columns``, then zero-fill null prices and flag ``was_missing``."""
    retained_cells = lookup_join(
        prices, dropped_columns.select(*COLUMN_KEY), COLUMN_KEY, _slice_no(), "anti"
    )
    flagged_cells = retained_cells.select(
        *prices.columns, F.isnull("price").alias("was_missing")
    )
    return fill_constant(flagged_cells, ["price"])


def deduplicate_cells(prices: DataFrame) -> DataFrame:
    """Keep one price per company and date, from the latest export's last line and last column."""
    dated_cells = prices.select(*CELL_KEY, *CLOSE_KEY, "price").where(
        F.isnotnull("trade_date")
    )
    return get_latest_by_key(dated_cells, CLOSE_KEY, CELL_KEY).select(
        "company", "trade_date", "price"
    )


def get_cell_lineage(prices: DataFrame) -> DataFrame:
    """Return the latest non-null cell per company and date, with its location and ``n_cells``."""
    return get_latest_by_key(
        prices.dropna(), CLOSE_KEY, CELL_KEY, F.count("*").alias("n_cells")
    )


def with_file_names(df: DataFrame, files: DataFrame) -> DataFrame:
    """Replace ``sheet_id, line_no`` with ``file_name, file_line``."""
    joined = lookup_join(df, files, ["sheet_id"], _slice_no())
    return joined.withColumnRenamed("line_no", "file_line").drop("sheet_id")


def findings(fields: DataFrame) -> DataFrame:
    """Report malformed lines (as column 0), invalid or duplicate dates, and non-numeric cells."""

    def select_findings(df: DataFrame, problem: Column) -> DataFrame:
        return df.select(
            *CELL_KEY, problem.alias("problem"), F.col("text").alias("found_text")
        )

    dates = fields.where(F.col("column_no") == 1).withColumn("slice_no", _slice_no())
    slice_key = ["sheet_id", "trade_date", "slice_no"]
    first_line_no = F.min("first_in_slice").over(
        Window.partitionBy("sheet_id", "trade_date")
    )
    slices_with_duplicates = (
        dates.groupBy(*slice_key)
        .agg(
            F.min("line_no").alias("first_in_slice"),
            F.max("line_no").alias("last_in_slice"),
        )
        .withColumn("first_line_no", first_line_no)
        .where("first_line_no < last_in_slice")
    )
    date_problem = F.when(F.isnull("trade_date"), "bad_date").when(
        F.col("line_no") > F.col("first_line_no"), "repeated_date"
    )
    invalid_dates = dates.join(slices_with_duplicates, slice_key, "left").where(
        date_problem.isNotNull()
    )
    is_invalid_number = (
        F.expr(CELL_PREDICATE) & ~text.is_missing_text("text") & F.isnull("price")
    )
    return (
        select_findings(fields.where(F.col("problem") != NO_HEADER), F.col("problem"))
        .union(select_findings(invalid_dates, date_problem))
        .union(select_findings(fields.where(is_invalid_number), F.lit("bad_number")))
    )


def audit_dates(
    dates: DataFrame, sheets: DataFrame, calendar: TradingCalendar
) -> DataFrame:
    """Count each sheet's invalid, duplicate and out-of-order dates, and its missing trading days.

    Ordering is checked within each slice of lines, then across the boundaries of adjacent slices.
    """
    date = F.col("trade_date")
    line_series = Series(("sheet_id", "slice_no"), "line_no", "trade_date")
    slice_series = Series(("sheet_id",), "slice_no", "ends_on")
    out_of_order_counts = (
        dates.where(date.isNotNull())
        .withColumn("slice_no", _slice_no())
        .withColumn("steps_back", date < rolling.lagged(line_series))
        .groupBy(*line_series.keys)
        .agg(
            F.count_if("steps_back").alias("inside"),
            F.min_by(date, "line_no").alias("starts_on"),
            F.max_by(date, "line_no").alias("ends_on"),
        )
        .withColumn("steps_back", F.col("starts_on") < rolling.lagged(slice_series))
        .groupBy("sheet_id")
        .agg((F.sum("inside") + F.count_if("steps_back")).alias("n_backward"))
    )
    totals = (
        calendar.number(
            dates.groupBy("sheet_id", "trade_date").count(), keep_others=True
        )
        .groupBy("sheet_id")
        .agg(
            F.sum("count").alias("n_lines"),
            F.sum(F.when(date.isNull(), F.col("count"))).alias("n_bad"),
            F.sum(F.when(date.isNotNull(), F.col("count") - 1)).alias("n_repeated"),
            F.min(date).alias("first_date"),
            F.max(date).alias("last_date"),
            F.count("day_no").alias("n_covered"),
        )
        .withColumn("day_after", F.date_add("last_date", 1))
        .transform(calendar.count_before, "first_date", to="from_day_no")
        .transform(calendar.count_before, "day_after", to="to_day_no")
        .withColumn(
            "n_absent", F.col("to_day_no") - F.col("from_day_no") - F.col("n_covered")
        )
    )
    return (
        sheets.join(totals, "sheet_id", "left")
        .join(out_of_order_counts, "sheet_id", "left")
        .select(
            "sheet_id",
            "n_lines",
            "n_bad",
            "n_repeated",
            "n_backward",
            "first_date",
            "last_date",
            "n_absent",
        )
        .fillna(0)
    )


def company_coverage(prices: DataFrame) -> DataFrame:
    """Compute each company's sheet, cell and missing price counts, and its prices' date range."""
    priced_date = F.when(F.isnotnull("price"), F.col("trade_date"))
    sheet_coverage = prices.groupBy("company", "sheet_id").agg(
        F.lit(1).alias("n_sheets"),
        F.count("*").alias("n_cells"),
        F.count_if(F.isnull("price")).alias("n_missing"),
        F.min(priced_date).alias("first_date"),
        F.max(priced_date).alias("last_date"),
    )
    return merge_coverage(sheet_coverage)


def merge_coverage(partial_coverage: DataFrame) -> DataFrame:
    """Aggregate coverage rows from different sheets into one row per company."""
    return partial_coverage.groupBy("company").agg(
        *(
            F.sum(count_col).alias(count_col)
            for count_col in ("n_sheets", "n_cells", "n_missing")
        ),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )
