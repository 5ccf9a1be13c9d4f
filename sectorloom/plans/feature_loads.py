"""Incremental loads into a saved feature table, at a cost proportional to the load size."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sectorloom.operators import indicators
from sectorloom.series import Series
from sectorloom.sources.keyed_table import KeyedTable
from sectorloom.sources.store import TableStore

# Increment between a year's load numbers. The first load number is the year itself.
NEXT_LOAD = 10_000


@dataclass(frozen=True)
class IncrementalFeatureLoader:
    """Maintains three tables in a store, all bucketed by series.

    * ``index_features`` is partitioned by ``load_no``, so appending a load rewrites nothing.
    * ``feature_tails`` holds the state needed to resume a series from each year's last loaded row,
      and the series' cumulative row count (``n_rows``) at that point.
    * ``series_days`` holds the distinct dates received per series and year. A year is pending when
      their cumulative count exceeds its tail's ``n_rows``, so duplicates trigger no recomputation.

    Tails are written after features, so an interrupted load is rerun and overwrites its features.
    """

    store: TableStore
    series: Series

    @property
    def features(self) -> KeyedTable:
        """The feature table, keyed by series and load number."""
        return KeyedTable(
            self.store, "index_features", [*self.series.keys, "load_no"], "load_no"
        )

    @property
    def tails(self) -> KeyedTable:
        """The last rows of every series and year, with their moving-average state."""
        return KeyedTable(
            self.store, "feature_tails", [*self.series.keys, "year"], "year"
        )

    def extend(self, incoming: DataFrame, levels: DataFrame) -> None:
        """Load features for the ``incoming`` subset of ``levels``, one calendar year at a time.

        Rows after a series' last loaded date are appended. A late-arriving row causes its series to
        be recomputed from the start of that row's year.
        """
        pending = self.store.save(
            "due_years", self._due_years(self._note_days(incoming))
        )
        years = (
            pending.groupBy("year").agg(F.min("first_day"), F.sum("n_rows")).collect()
        )
        for year, first_day, n_rows in sorted(years):
            year_levels = levels.where(
                F.col(self.series.time).between(first_day, date(year, 12, 31))
            )
            self._load(year_levels, pending.where(F.col("year") == year), year, n_rows)

    def _note_days(self, incoming: DataFrame) -> DataFrame:
        """Upsert incoming dates into ``series_days`` and return all years of the affected series."""
        table = KeyedTable(self.store, "series_days", self.tails.keys, "year")
        day = F.col(self.series.time)
        days = incoming.select(
            *self.series.keys, F.year(day).alias("year"), day.alias("day")
        )
        if table.exists():
            existing = table.around(days).join(
                days.select(*table.keys).distinct(), table.keys, "semi"
            )
            days = days.unionByName(
                existing.select(*table.keys, F.explode("days").alias("day"))
            )
        changed = table.upsert(
            days.groupBy(*table.keys).agg(F.collect_set("day").alias("days"))
        )
        return table.history(changed)

    def _due_years(self, years: DataFrame) -> DataFrame:
        """Return pending series and years, with the ``first_day`` and ``tail_year`` to resume from."""
        year_window = Window.partitionBy(*self.series.keys).orderBy("year")
        counts = years.withColumns(
            {
                "n_rows": F.sum(F.size("days")).over(year_window),
                "before": F.lag("year").over(year_window),
            }
        )
        if self.tails.exists():
            watermark_aggs = F.max("n_rows").alias("n_loaded"), F.max(
                self.series.time
            ).alias("last_day")
            watermarks = (
                self.tails.around(years).groupBy(*self.tails.keys).agg(*watermark_aggs)
            )
            counts = counts.join(watermarks, self.tails.keys, "left")
        else:
            counts = counts.selectExpr("*", "0 AS n_loaded", "date(NULL) AS last_day")

        n_new = F.col("n_rows") - F.zeroifnull("n_loaded")
        is_append = n_new == F.size(
            F.filter("days", lambda day: day > F.col("last_day"))
        )
        year_start = F.make_date("year", F.lit(1), F.lit(1))
        return counts.where(n_new > 0).select(
            *self.tails.keys,
            "n_rows",
            F.when(is_append, F.date_add("last_day", 1))
            .otherwise(year_start)
            .alias("first_day"),
            F.when(is_append, F.col("year"))
            .otherwise(F.zeroifnull("before"))
            .alias("tail_year"),
            (~is_append & F.isnotnull("last_day")).alias("is_revised"),
        )

    def _load(
        self, levels: DataFrame, pending: DataFrame, year: int, n_rows: int
    ) -> None:
        series, keys = self.series, list(self.series.keys)
        tails, last_load_no = None, None
        if self.tails.exists():
            tail_keys = pending.select(*keys, F.col("tail_year").alias("year"))
            tails = self.tails.around(tail_keys).join(
                tail_keys, self.tails.keys, "semi"
            )
            tails = tails.drop("year", "n_rows", "load_no")
            (last_load_no,) = self.tails.during(pending).agg(F.max("load_no")).first()
        next_load_no = year if last_load_no is None else last_load_no + NEXT_LOAD
        load_no = F.lit(next_load_no).cast("long")
        batch_id = f"{year}-{next_load_no // NEXT_LOAD}-{n_rows}"

        rows = indicators.clean_series(levels, series).join(
            pending.select(*keys, "first_day"), keys
        )
        rows = rows.where(F.col(series.time) >= F.col("first_day")).drop("first_day")
        computed = indicators.compute_incremental_features(
            rows, tails, series
        ).persist()

        first_load_no = F.when(F.col("is_revised"), year).otherwise(load_no)
        stale_loads = pending.withColumn(
            "load_no", F.explode(F.sequence(first_load_no, load_no, F.lit(NEXT_LOAD)))
        )
        features = indicators.select_new_features(computed, series).withColumn(
            "load_no", load_no
        )
        new_tails = indicators.get_series_tails(computed, series).join(
            pending.select(*keys, "n_rows"), keys
        )
        try:
            self.features.upsert(features, batch_id, removed=stale_loads)
            self.tails.upsert(
                new_tails.withColumns({"year": F.lit(year), "load_no": load_no}),
                batch_id,
            )
        finally:
            computed.unpersist()
