"""Exact gap filling and moving averages for series too large for a single task.

The table is range-partitioned, sorted and split into segments of bounded length, regardless of
series boundaries. Each segment is aggregated to one summary row. Only the summaries are grouped by
series, to derive each segment's context: its offset, the nearest non-null values, the preceding few
values and the state of each exponential moving average (EMA). Segments then run in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sectorloom.functions import rolling
from sectorloom.operators import gaps
from sectorloom.operators.smoothing import (
    SmoothingConfig,
    map_complete_series,
    solve_recurrence,
    with_smoothing,
)
from sectorloom.series import Series
from sectorloom.session import repartition_across_cores, get_task_count

# Segments must fit in a task's memory, but be long enough to keep the number of summaries small.
MIN_SEGMENT_ROWS = 5_000
MAX_SEGMENT_ROWS = 500_000
SEGMENTS_PER_TASK = 32


def choose_segment_length(df: DataFrame) -> int:
    """Choose a segment length that gives each task many segments, to balance the load."""
    target_length = df.count() // (SEGMENTS_PER_TASK * get_task_count(df.sparkSession))
    return min(max(target_length, MIN_SEGMENT_ROWS), MAX_SEGMENT_ROWS)


def split_into_segments(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], segment_length: int
) -> DataFrame:
    """Add a ``segment`` ID and a row ID, ``place``, that is consecutive within each segment.

    Row IDs increase with ``order``, which must uniquely identify each row of a series. Range
    boundaries are sampled and vary between runs, so materialise the result before passing it to
    the other functions in this module.
    """
    row_id = F.col("place")
    return (
        df.repartitionByRange(*keys, *order)
        .sortWithinPartitions(*keys, *order)
        .withColumn("place", F.monotonically_increasing_id())
        # The lower 33 bits of the ID hold the row number within its partition.
        .withColumn("segment", row_id - row_id % 2**33 % segment_length)
    )


def fill_segments(
    segmented: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add a 1-based ``position`` within each series and fill nulls as :func:`gaps.fill_gaps` does.

    ``segment_end`` is the last position in the row's segment, and ``is_cut`` indicates whether the
    series spans multiple segments. All-null series are dropped.
    """
    segments = Series(tuple(keys), "segment", "n_rows")
    non_null_row_id = F.when(F.isnotnull(value_col), F.col("place"))
    offset = (
        F.sum("n_rows").over(segments.so_far)
        - F.col("n_rows")
        + 1
        - F.col("first_place")
    )
    context = (
        segmented.groupBy(*segments.row_key)
        .agg(
            F.count("*").alias("n_rows"),
            F.min("place").alias("first_place"),
            F.min(non_null_row_id).alias("head_place"),
            F.min_by(value_col, non_null_row_id).alias("head_value"),
            F.max(non_null_row_id).alias("tail_place"),
            F.max_by(value_col, non_null_row_id).alias("tail_value"),
        )
        .withColumn("shift", offset)
        .withColumns(
            {
                end: gaps.make_point(
                    F.col(f"{end}_place") + F.col("shift"), F.col(f"{end}_value")
                )
                for end in ("head", "tail")
            }
        )
        .select(
            *segments.row_key,
            "shift",
            (F.col("first_place") + F.col("n_rows") - 1 + F.col("shift")).alias(
                "segment_end"
            ),
            (rolling.row_count(segments) > 1).alias("is_cut"),
            F.expr("lag(tail) IGNORE NULLS").over(segments.ordered).alias("earlier"),
            F.expr("lead(head) IGNORE NULLS").over(segments.ordered).alias("later"),
        )
    )
    before = F.coalesce("_before", "earlier")
    after = F.coalesce("_after", "later")
    interpolated = gaps.interpolate_between(before, after, F.col("position"))
    return (
        _join_segment_context(
            repartition_across_cores(segmented, segments.row_key),
            context,
            keys,
            "inner",
        )
        .withColumn("position", F.col("place") + F.col("shift"))
        .transform(gaps.with_neighbours, _segment_series(keys, value_col), "position")
        .withColumn(
            value_col,
            F.coalesce(value_col, interpolated, before["value"], after["value"]),
        )
        .where(F.isnotnull(value_col))
        .select(*segmented.drop("place").columns, "position", "segment_end", "is_cut")
    )


def smooth_segments(
    filled: DataFrame, keys: Sequence[str], value_col: str, config: SmoothingConfig
) -> DataFrame:
    """Add the configured ``maN``, ``emaN`` and ``macd`` columns to :func:`fill_segments` output."""
    if config.signal_span or config.rsi_span or config.volatility_lengths:
        raise ValueError(
            "only means of the value itself can be carried across segments"
        )
    segment_series = _segment_series(keys, value_col)
    lengths = config.average_lengths
    multi_segment_df = filled.where("is_cut")
    context = _compute_segment_context(
        multi_segment_df, keys, value_col, max(lengths, default=1), config.price_spans
    )

    def compute_boundary_average(length: int) -> Column:
        """Compute the moving average for windows that start before the row's segment."""
        preceding_values = F.slice("_recent", 1, length - F.col("_row_no"))
        total = F.aggregate(preceding_values, "_sum", lambda acc, x: acc + x)
        return F.when(
            (F.col("_row_no") < length) & (F.col("position") >= length), total / length
        )

    running_cols = {
        "_row_no": rolling.row_number(segment_series),
        "_sum": F.sum(value_col).over(segment_series.so_far),
    }
    boundary_averages = [
        compute_boundary_average(length).alias(f"_edge{length}") for length in lengths
    ]
    return (
        _join_segment_context(filled.withColumns(running_cols), context, keys, "left")
        .select(*filled.columns, *boundary_averages, *config.state_columns)
        .transform(with_smoothing, segment_series, config)
        .withColumns({f"ma{n}": F.coalesce(f"ma{n}", f"_edge{n}") for n in lengths})
        .select(*filled.columns, *config.columns)
    )


def _segment_series(keys: Sequence[str], value_col: str) -> Series:
    return Series((*keys, "segment"), "position", value_col)


def _join_segment_context(
    df: DataFrame, context: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join each segment's context row to ``df`` without reshuffling or re-sorting ``df``."""
    segment_key = [*keys, "segment"]
    return df.join(
        repartition_across_cores(context, segment_key).hint("shuffle_hash"),
        segment_key,
        how,
    )


def _compute_segment_context(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    lookback: int,
    spans: Sequence[int],
) -> DataFrame:
    """Compute each segment's preceding values (``_recent``, latest first) and initial EMA state.

    Over one segment, an EMA's level goes from ``x`` to ``decay * x + weighted_sum``. Both terms are
    plain aggregates, and solving the recurrence across segments gives each one's starting level.
    """
    segments = Series(tuple(keys), "segment", "_last")
    position = F.col("position")
    end = F.col("segment_end")

    def compute_decay(start: Column, span: int) -> Column:
        steps = F.greatest(end - F.greatest(start, F.lit(span)), F.lit(0))
        return F.pow(1 - 2 / (span + 1), steps)

    ema_aggs = []
    for span in spans:
        weight = F.when(position <= span, 1 / span).otherwise(2 / (span + 1))
        ema_aggs += [
            (F.min(position) - 1).cast("double").alias(f"_ema{span}_seen"),
            compute_decay(F.min(position) - 1, span).alias(f"_ema{span}_keep"),
            F.sum(F.col(value_col) * weight * compute_decay(position, span)).alias(
                f"_ema{span}_level"
            ),
        ]
    last_values = F.collect_list(
        F.when(position > end - lookback, F.struct(position, value_col))
    )
    preceding_tails = F.collect_list("_last").over(
        segments.ordered.rowsBetween(-lookback, -1)
    )
    summaries = (
        df.groupBy(*segments.row_key, end)
        .agg(F.sort_array(last_values)[value_col].alias("_last"), *ema_aggs)
        .withColumn(
            "_recent", F.slice(F.reverse(F.flatten(preceding_tails)), 1, lookback)
        )
        .drop("_last", "segment_end")
    )

    def propagate_ema_state(table: pa.Table, segment_index: np.ndarray) -> pa.Table:
        for span in spans:
            level_col = f"_ema{span}_level"
            decay = table[f"_ema{span}_keep"].to_numpy()
            end_levels = solve_recurrence(
                decay * (segment_index > 0), table[level_col].to_numpy()
            )
            start_levels = pa.array(np.roll(end_levels, 1) * (segment_index > 0))
            table = table.set_column(
                table.schema.get_field_index(level_col), level_col, start_levels
            )
        return table

    return map_complete_series(
        summaries, segments, propagate_ema_state, summaries.schema
    )
