"""Recursive indicators, which depend on their own previous value: EMA, MACD and RSI.

Window frames cannot express a recurrence, so these are computed in a single Arrow pass. Each batch
holds many complete series and is vectorised, with no per-row or per-series Python code.

Spark re-aggregates a sliding window frame for every row. When this pass is needed anyway, it can
also compute the rolling means and standard deviations, which builds a feature table twice as fast.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from sectorloom.functions import rolling
from sectorloom.series import Series
from sectorloom.session import repartition_across_cores


@dataclass(frozen=True)
class SmoothingConfig:
    """Configuration of the indicator columns added by the smoothing pass.

    An exponential average of span N is seeded with the simple mean of N consecutive values, then
    updated with a smoothing factor of 2/(N+1), or Wilder's 1/N for the RSI. A null resets it.

    ``ema_spans`` adds ``emaN``; ``macd_spans`` (fast, slow) adds ``macd`` as a percentage of the
    slow EMA; ``signal_span`` adds ``macd_signal``; ``rsi_span`` adds ``rsi``.
    ``average_lengths`` adds ``maN``, and ``volatility_lengths`` adds ``volatilityN``.
    """

    ema_spans: tuple[int, ...] = ()
    macd_spans: tuple[int, ...] = ()
    signal_span: int | None = None
    rsi_span: int | None = None
    average_lengths: tuple[int, ...] = ()
    volatility_lengths: tuple[int, ...] = ()

    def __post_init__(self) -> None:
        lengths = (*self.average_lengths, *self.volatility_lengths)
        spans = (*lengths, *self.price_spans, self.signal_span, self.rsi_span)
        if any(span is not None and span < 1 for span in spans):
            raise ValueError("a span is at least one row")
        if len(self.macd_spans) != 2 and (self.macd_spans or self.signal_span):
            raise ValueError("MACD and its signal need a fast and a slow span")

    @property
    def price_spans(self) -> list[int]:
        """The spans of all EMAs computed directly from the series' value column."""
        return sorted({*self.ema_spans, *self.macd_spans})

    @property
    def columns(self) -> list[str]:
        """The names of the output indicator columns."""
        optional_columns = {
            "macd": self.macd_spans,
            "macd_signal": self.signal_span,
            "rsi": self.rsi_span,
        }
        return [
            *(f"ma{length}" for length in self.average_lengths),
            *(f"ema{span}" for span in self.ema_spans),
            *(name for name in optional_columns if optional_columns[name]),
            *(f"volatility{length}" for length in self.volatility_lengths),
        ]

    @property
    def state_columns(self) -> list[str]:
        """The columns holding each EMA's observation count and level before the current row."""
        ema_names = [f"ema{span}" for span in self.price_spans]
        ema_names += ["signal"] * bool(self.signal_span) + ["gain", "loss"] * bool(
            self.rsi_span
        )
        return [f"_{name}_{field}" for name in ema_names for field in ("seen", "level")]


def with_smoothing(
    rows: DataFrame,
    series: Series,
    smoothing: SmoothingConfig,
    *,
    keep_state: bool = False,
) -> DataFrame:
    """Add the configured indicators. RSI requires ``lag_1``; volatility requires ``log_returns``.

    ``keep_state`` also adds the state columns. If the first row of a series contains state, the
    computation resumes from it instead of warming up. No extra shuffle or sort is needed after a
    window over the same series.
    """
    added_columns = smoothing.columns + (smoothing.state_columns if keep_state else [])
    passthrough_columns = [
        c
        for c in rows.columns
        if c not in (*smoothing.columns, *smoothing.state_columns)
    ]
    fields = [rows.schema[c] for c in passthrough_columns] + [
        StructField(c, DoubleType()) for c in added_columns
    ]

    def add_columns(table: pa.Table, row_offsets: np.ndarray) -> pa.Table:
        results = _MovingAverages(table, row_offsets).all(series.value, smoothing)
        arrays = [
            pa.array(results[c], mask=~np.isfinite(results[c])) for c in added_columns
        ]
        return pa.table(
            table.select(passthrough_columns).columns + arrays,
            passthrough_columns + added_columns,
        )

    return map_complete_series(
        repartition_across_cores(rows, series.keys),
        series,
        add_columns,
        StructType(fields),
    )


def map_complete_series(
    rows: DataFrame,
    series: Series,
    func: Callable[[pa.Table, np.ndarray], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Apply ``func`` to Arrow tables of complete, sorted series.

    ``func`` also receives each row's zero-based offset within its series. The window that numbers
    the rows forces Spark to keep each series co-located and sorted, regardless of how adaptive
    query execution changes upstream joins and shuffles.
    """

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_series(batches):
            yield from func(
                table.drop_columns("_age"), table["_age"].to_numpy()
            ).to_batches()

    return rows.withColumn("_age", rolling.row_number(series) - 1).mapInArrow(
        process_batches, schema
    )


def smooth_array(
    values: np.ndarray, smoothing: SmoothingConfig
) -> dict[str, np.ndarray]:
    """Compute the recursive indicators for an in-memory series, using NaN for null."""
    results = _smooth_with_state(values, smoothing)
    return {
        c: np.where(np.isfinite(results[c]), results[c], np.nan)
        for c in smoothing.columns
    }


def compute_smoothing_state(
    values: np.ndarray, smoothing: SmoothingConfig
) -> dict[str, np.ndarray]:
    """Compute the state columns that let :func:`with_smoothing` resume at any row of the series."""
    recursive_config = replace(smoothing, average_lengths=(), volatility_lengths=())
    results = _smooth_with_state(values, recursive_config)
    return {name: results[name] for name in smoothing.state_columns}


def _smooth_with_state(
    values: np.ndarray, smoothing: SmoothingConfig
) -> dict[str, np.ndarray]:
    table = pa.table({"value": values, "lag_1": np.r_[np.nan, values[:-1]]})
    return _MovingAverages(table, np.arange(len(values))).all("value", smoothing)


def solve_recurrence(decay: np.ndarray, increment: np.ndarray) -> np.ndarray:
    """Solve ``level[t] = decay[t] * level[t - 1] + increment[t]`` by recursive doubling.

    A ``decay`` of zero resets the recurrence, so multiple series can be concatenated.
    """
    decay = decay.copy()
    level = increment.copy()
    stride = 1
    while decay[stride:].any():
        level[stride:] += decay[stride:] * level[:-stride]
        decay[stride:] = decay[stride:] * decay[:-stride]
        stride *= 2
    return level


def rebatch_by_series(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch at series starts (``_age`` 0), so results don't depend on input batch boundaries."""
    buffered: list[pa.Table] = []
    for batch in batches:
        table = pa.Table.from_batches([batch])
        last_series_start = np.flatnonzero(batch["_age"].to_numpy() == 0).max(initial=0)
        if last_series_start:
            yield pa.concat_tables(
                [*buffered, table[:last_series_start]]
            ).combine_chunks()
            buffered = []
        buffered.append(table[last_series_start:])
    if any(len(table) for table in buffered):
        yield pa.concat_tables(buffered).combine_chunks()


class _MovingAverages:
    """Compute moving averages for one batch of complete series, using NaN for null."""

    def __init__(self, table: pa.Table, row_offsets: np.ndarray):
        self.table = table
        self.age = row_offsets
        self.starts = np.flatnonzero(row_offsets == 0)
        self.state = {}

    def all(self, value_col: str, smoothing: SmoothingConfig) -> dict[str, np.ndarray]:
        price = self._column(value_col)
        results = {
            f"ema{n}": self._mean(f"ema{n}", price, n, 2 / (n + 1))
            for n in smoothing.price_spans
        }
        with np.errstate(all="ignore"):
            if smoothing.macd_spans:
                fast, slow = (results[f"ema{span}"] for span in smoothing.macd_spans)
                results["macd"] = 100 * (fast / slow - 1)
            if span := smoothing.signal_span:
                results["macd_signal"] = self._mean(
                    "signal", results["macd"], span, 2 / (span + 1)
                )
            if span := smoothing.rsi_span:
                change = price - self._column("lag_1")
                gain = self._mean("gain", np.maximum(change, 0), span, 1 / span)
                loss = self._mean("loss", np.maximum(-change, 0), span, 1 / span)
                results["rsi"] = 100 * (gain / (gain + loss))
            for n in smoothing.average_lengths:
                results[f"ma{n}"] = sum(self._window(price, n)) / n
            for n in smoothing.volatility_lengths:
                window = self._window(self._column("log_returns"), n)
                deltas = [lagged - window[0] for lagged in window]
                mean = sum(deltas) / n
                results[f"volatility{n}"] = np.sqrt(
                    sum((x - mean) ** 2 for x in deltas) / (n - 1)
                )
        return results | self.state

    def _window(self, values: np.ndarray, length: int) -> list[np.ndarray]:
        """Return lags 0 to ``length - 1``. Lag 0 is NaN where the window is incomplete."""
        padded = np.r_[np.zeros(length), values]
        current = np.where(self.age >= length - 1, values, np.nan)
        return [current, *(padded[length - lag : -lag] for lag in range(1, length))]

    def _column(self, name: str) -> np.ndarray:
        return self.table[name].cast(pa.float64()).to_numpy()

    def _resumed(self, name: str) -> np.ndarray:
        if name not in self.table.column_names:
            return np.zeros(self.starts.size)
        return np.nan_to_num(self._column(name)[self.starts])

    def _mean(
        self, name: str, values: np.ndarray, span: int, alpha: float
    ) -> np.ndarray:
        starts = self.starts
        positions = np.arange(values.size)
        is_valid = np.isfinite(values)
        initial_state = {
            field: self._resumed(f"_{name}_{field}") for field in ("seen", "level")
        }

        start_counts = np.zeros(values.size)
        start_counts[starts] = (initial_state["seen"] + 1) * is_valid[starts]
        last_reset = np.maximum.accumulate(
            np.where(~is_valid | (start_counts > 0), positions, 0)
        )
        n_observed = start_counts[last_reset] + (positions - last_reset)

        # During warm-up, the level is the running sum divided by the span, ending at the simple mean.
        is_warmup = n_observed <= span
        decay = np.where(is_warmup, n_observed > 1, 1 - alpha)
        increment = np.where(is_valid, values, 0) * np.where(is_warmup, 1 / span, alpha)
        increment[starts] += decay[starts] * initial_state["level"]
        decay[starts] = 0
        level = solve_recurrence(decay, increment)

        for field, current_state in (("seen", n_observed), ("level", level)):
            previous_state = self.state[f"_{name}_{field}"] = np.roll(current_state, 1)
            previous_state[starts] = initial_state[field]
        return np.where(n_observed >= span, level, np.nan)
