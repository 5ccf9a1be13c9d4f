"""Detect and fill missing prices.

Two layouts are supported. Gaps stored as null values are filled in place with window functions.
For gaps that are missing rows, as in a table of closes, each close is exploded into the days up
to the next close, which avoids building and joining a full company-by-day grid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sectorloom.functions import rolling
from sectorloom.operators.calendar import TradingCalendar
from sectorloom.series import CLOSES, Series
from sectorloom.session import repartition_across_cores

DIRECTIONS = ("down", "up", "downup", "updown")


def make_point(position: Column, value: Column) -> Column:
    """Build a ``(position, value)`` struct, or null if the value is null."""
    return F.when(
        value.isNotNull(), F.struct(position.alias("position"), value.alias("value"))
    )


def interpolate_between(before: Column, after: Column, position: Column) -> Column:
    """Linearly interpolate the value at ``position`` between two :func:`make_point` columns."""
    rise = after["value"] - before["value"]
    run = after["position"] - before["position"]
    return before["value"] + F.try_divide(rise * (position - before["position"]), run)


def choose_fill_point(before: Column, after: Column, direction: str) -> Column:
    """Select the point before or after a gap as the fill source, according to ``direction``."""
    if direction not in DIRECTIONS:
        raise ValueError(f"direction must be one of {DIRECTIONS}, not {direction!r}")
    points_by_direction = {
        "down": [before],
        "up": [after],
        "downup": [before, after],
        "updown": [after, before],
    }
    return F.coalesce(*points_by_direction[direction])


def with_neighbours(rows: DataFrame, series: Series, position: str) -> DataFrame:
    """Add ``_before`` and ``_after``, the previous and next non-null points for each row.

    ``lag`` and ``lead`` with ``IGNORE NULLS`` run in linear time, whereas an unbounded following
    frame would be quadratic.
    """
    return (
        rows.withColumn("_point", make_point(F.col(position), F.col(series.value)))
        .withColumns(
            {
                "_before": F.expr("lag(_point) IGNORE NULLS").over(series.ordered),
                "_after": F.expr("lead(_point) IGNORE NULLS").over(series.ordered),
            }
        )
        .drop("_point")
    )


def fill_gaps(
    rows: DataFrame,
    series: Series,
    *,
    interpolate: bool = True,
    direction: str | None = "downup",
) -> DataFrame:
    """Fill nulls by linear interpolation on row position, then by forward or backward fill."""
    before, after = F.col("_before"), F.col("_after")
    fill_exprs = (
        [interpolate_between(before, after, F.col("_position"))] if interpolate else []
    )
    if direction:
        fill_exprs.append(choose_fill_point(before, after, direction)["value"])
    return (
        rows.withColumn("_position", rolling.row_number(series))
        .transform(with_neighbours, series, "_position")
        .withColumn(series.value, F.coalesce(series.value, *fill_exprs))
        .drop("_position", "_before", "_after")
    )


def interpolate_linear(rows: DataFrame, series: Series) -> DataFrame:
    """Linearly interpolate interior nulls, leaving leading and trailing nulls unfilled."""
    return fill_gaps(rows, series, direction=None)


def fill_directional(
    rows: DataFrame, series: Series, direction: str = "downup"
) -> DataFrame:
    """Forward-fill or backward-fill nulls. Only ``down`` (forward fill) avoids look-ahead bias."""
    return fill_gaps(rows, series, interpolate=False, direction=direction)


def count_gaps(closes: DataFrame, calendar: TradingCalendar) -> DataFrame:
    """Count the trading days with and without a close for each company."""
    n_observed = F.count("day_no")
    return closes.groupBy("company").agg(
        n_observed.alias("n_observed"), (calendar.size - n_observed).alias("n_missing")
    )


def drop_sparse_companies(
    closes: DataFrame, calendar: TradingCalendar, max_missing: int
) -> DataFrame:
    """Drop companies that are missing a close on more than ``max_missing`` trading days."""
    counted = closes.withColumn(
        "_missing", calendar.size - F.count("day_no").over(CLOSES.whole)
    )
    return counted.where(F.col("_missing") <= max_missing).drop("_missing")


def _build_close_intervals(closes: DataFrame, *extra_cols: Column) -> DataFrame:
    """Pair each close with the ``_next`` one and flag each company's first with ``_is_first``.

    The placeholder row for invalid quotes is kept only for companies with no valid close.
    """
    point = make_point(F.col("day_no"), F.col("price"))
    return closes.select(
        "company",
        point.alias("_close"),
        F.lead(point).over(CLOSES.ordered).alias("_next"),
        F.isnull(F.lag("day_no").over(CLOSES.ordered)).alias("_is_first"),
        *extra_cols,
    ).where(F.isnotnull("_close") | F.isnull("_next"))


def _explode_intervals(intervals: DataFrame, calendar: TradingCalendar) -> DataFrame:
    """Explode intervals into daily rows with a nullable ``close``, ``_before`` and ``_after``."""
    day = F.col("day_no")
    close = F.col("_close")
    next_close = F.col("_next")
    start = F.when(F.col("_is_first"), 0).otherwise(close["position"])
    end = F.coalesce(next_close["position"], F.lit(calendar.size)) - 1
    return intervals.withColumn(
        "day_no", F.explode(F.when(start <= end, F.sequence(start, end)))
    ).select(
        "company",
        "day_no",
        F.when(day == close["position"], close["value"]).alias("close"),
        F.when(day >= close["position"], close).alias("_before"),
        F.when(day <= close["position"], close).otherwise(next_close).alias("_after"),
    )


def reindex_closes(closes: DataFrame, calendar: TradingCalendar) -> DataFrame:
    """Return ``company, day_no, close`` for every trading day, with null for missing closes."""
    return _explode_intervals(_build_close_intervals(closes), calendar).select(
        "company", "day_no", "close"
    )


def interpolate_closes(
    closes: DataFrame, calendar: TradingCalendar, *, fill_ends: bool = False
) -> DataFrame:
    """Return ``company, day_no, close, price`` for every trading day, interpolating gaps linearly.

    ``price`` is null before the first close and after the last, unless ``fill_ends`` is set, in
    which case the nearest close is used.
    """
    return _interpolate_prices(
        _explode_intervals(_build_close_intervals(closes), calendar),
        fill_ends=fill_ends,
    )


def interpolate_around_changes(
    closes: DataFrame, calendar: TradingCalendar, is_changed: Column
) -> DataFrame:
    """Interpolate only the intervals adjacent to a changed close.

    Prices match :func:`interpolate_closes` with ``fill_ends``. ``closes`` only needs to contain the
    changed closes and their neighbours. Each row includes the day numbers of its nearest closes,
    ``close_before`` and ``close_after``, so the next load can look up those neighbours.
    """
    is_affected = (is_changed | F.lead(is_changed).over(CLOSES.ordered)).alias(
        "_is_moved"
    )
    affected = _build_close_intervals(
        closes, is_affected, is_changed.alias("_is_changed")
    ).where("_is_moved")
    affected = affected.withColumn(
        "_is_first", F.col("_is_first") & F.col("_is_changed")
    )
    neighbour_cols = (
        F.col(f"_{side}.position").alias(f"close_{side}")
        for side in ("before", "after")
    )
    return _interpolate_prices(
        _explode_intervals(affected, calendar), *neighbour_cols, fill_ends=True
    )


def _interpolate_prices(
    daily_rows: DataFrame, *extra_cols: Column, fill_ends: bool
) -> DataFrame:
    before, after = F.col("_before"), F.col("_after")
    edge_fills = (
        [choose_fill_point(before, after, "downup")["value"]] if fill_ends else []
    )
    price = F.coalesce(
        "close", interpolate_between(before, after, F.col("day_no")), *edge_fills
    )
    return daily_rows.select(
        "company", "day_no", "close", price.alias("price"), *extra_cols
    )


def interpolate_listed_prices(
    closes: DataFrame, calendar: TradingCalendar
) -> DataFrame:
    """Interpolate daily prices from each company's first close to its last.

    Returns ``company, trade_date, day_no, price``.
    """
    prices = interpolate_closes(
        repartition_across_cores(closes, ["company"]), calendar
    ).where(F.isnotnull("price"))
    return calendar.date(prices).select("company", "trade_date", "day_no", "price")


def fill_closes_directional(
    closes: DataFrame, calendar: TradingCalendar, direction: str = "downup"
) -> DataFrame:
    """Return the filled ``price``, its source day and the fill kind per company and trading day."""
    source = choose_fill_point(F.col("_before"), F.col("_after"), direction)
    day = F.col("day_no")
    fill_kind = (
        F.when(source["position"] == day, "observed")
        .when(source["position"] < day, "down")
        .when(source["position"] > day, "up")
        .otherwise("missing")
    )
    return _explode_intervals(_build_close_intervals(closes), calendar).select(
        "company",
        "day_no",
        source["value"].alias("price"),
        source["position"].alias("source_day_no"),
        fill_kind.alias("fill_kind"),
    )


def find_gap_runs(closes: DataFrame, calendar: TradingCalendar) -> DataFrame:
    """Return the bounds, length and kind of each maximal run of trading days without a close."""

    def build_gap(start: Column, end_exclusive: Column, kind: Column) -> Column:
        end_exclusive = F.coalesce(end_exclusive, F.lit(calendar.size))
        return F.struct(
            start.alias("first_day_no"),
            (end_exclusive - 1).alias("last_day_no"),
            (end_exclusive - start).cast("long").alias("n_days"),
            kind.alias("gap_kind"),
        )

    day = F.col("_close.position")
    next_day = F.col("_next.position")
    leading_gap = build_gap(
        F.lit(0), day, F.when(day.isNull(), "all").otherwise("leading")
    )
    following_gap = build_gap(
        day + 1, next_day, F.when(next_day.isNull(), "trailing").otherwise("interior")
    )
    return (
        _build_close_intervals(closes)
        .select(
            "company",
            F.inline(F.array(F.when(F.col("_is_first"), leading_gap), following_gap)),
        )
        .where(F.col("n_days") > 0)
    )
