"""Column roles and window specs for long-format tables that hold many time series."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Window, WindowSpec


@dataclass(frozen=True)
class Series:
    """The key, time and value columns of a time series table.

    Operators expect one row per ``keys`` and ``time``. When ``time`` is a date, each series is
    bounded (under 37,000 rows per century) regardless of table size, so it is safe to partition
    a window by series. For unbounded series, such as all quotes for a company, use
    :mod:`sectorloom.operators.long_series`.
    """

    keys: tuple[str, ...]
    time: str
    value: str

    @property
    def row_key(self) -> list[str]:
        """The columns that uniquely identify a row."""
        return [*self.keys, self.time]

    @property
    def ordered(self) -> WindowSpec:
        """Window partitioned by the series keys and ordered by time."""
        return Window.partitionBy(*self.keys).orderBy(self.time)

    @property
    def whole(self) -> WindowSpec:
        """Unbounded window over the entire series; shares its sort with :attr:`ordered`."""
        return self.ordered.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )

    @property
    def so_far(self) -> WindowSpec:
        """Expanding window from the start of the series through the current row."""
        return self.ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def trailing(self, length: int) -> WindowSpec:
        """Return a rolling window over the current row and the preceding ``length - 1`` rows."""
        if length < 1:
            raise ValueError(f"a window needs at least one row, not {length}")
        return self.ordered.rowsBetween(1 - length, Window.currentRow)

    def of(self, value: str) -> Series:
        """Return a copy with a different value column."""
        return replace(self, value=value)

    def by(self, *keys: str) -> Series:
        """Return a copy with ``keys`` appended to the series keys."""
        return replace(self, keys=(*self.keys, *keys))


INDEX = Series(("index_id",), "trade_date", "index_level")
SECTOR = Series(("sector",), "trade_date", "sector_index")
COMPANY = Series(("company",), "trade_date", "price")
CLOSES = Series(("company",), "day_no", "price")
