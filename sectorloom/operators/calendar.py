"""Trading calendar that maps dates to consecutive day numbers, so Friday to Monday is one step."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class TradingCalendar:
    """Trading days numbered from 0 as ``day_no``.

    Dates are deduplicated, so the size depends on the years covered (261 rows each) rather than on
    data volume. This bound is enforced, making the calendar safe to collect and broadcast.
    """

    MAX_DAYS = 9999 * 366

    def __init__(self, trading_days: DataFrame):
        collected = (
            trading_days.select("trade_date")
            .dropna()
            .limit(self.MAX_DAYS + 1)
            .toArrow()
        )
        if len(collected) > self.MAX_DAYS:
            raise ValueError("the calendar has more rows than there are dates")
        dates = collected["trade_date"].unique().sort()
        self.size = len(dates)
        self.last_date = dates[-1].as_py() if self.size else None
        self._days = trading_days.sparkSession.createDataFrame(
            pa.table(
                {
                    "trade_date": dates,
                    "day_no": pa.array(range(self.size), pa.int32()),
                    "previous_date": pa.concat_arrays(
                        [pa.nulls(1, pa.date32()), dates]
                    )[:-1],
                }
            )
        )

    def number(self, df: DataFrame, *, keep_others: bool = False) -> DataFrame:
        """Add ``day_no`` by ``trade_date``. Drop unmatched rows, or use null if ``keep_others``."""
        return df.join(self._lookup, "trade_date", "left" if keep_others else "inner")

    def date(
        self, df: DataFrame, day_no_col: str = "day_no", to: str = "trade_date"
    ) -> DataFrame:
        """Look up the date for each day number and add it as column ``to``."""
        return df.join(self._lookup.toDF(to, day_no_col), day_no_col, "left")

    def count_before(self, df: DataFrame, date_col: str, to: str) -> DataFrame:
        """Add the count of trading days before a date, i.e. the first ``day_no`` on or after it."""
        range_start = F.coalesce(F.date_add("previous_date", 1), "trade_date")
        all_dates_df = self._days.select(
            F.explode(
                F.sequence(F.unix_date(range_start), F.unix_date("trade_date"))
            ).alias("_day"),
            F.col("day_no").alias(to),
        )
        fallback_count = F.when(
            F.col(date_col) > F.lit(self.last_date), self.size
        ).otherwise(0)
        return (
            df.join(
                F.broadcast(all_dates_df),
                F.unix_date(date_col) == F.col("_day"),
                "left",
            )
            .withColumn(to, F.coalesce(to, fallback_count))
            .drop("_day")
        )

    @property
    def _lookup(self) -> DataFrame:
        return F.broadcast(self._days.select("trade_date", "day_no"))
