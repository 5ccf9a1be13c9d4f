"""Tests for indicators against worked examples, reference implementations and invariants."""

from datetime import date
from statistics import fmean

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sectorloom import INDEX
from sectorloom.operators import indicators, signals
from sectorloom.operators.smoothing import (
    SmoothingConfig,
    smooth_array,
    rebatch_by_series,
    with_smoothing,
)
from sectorloom.sources.tables import SCHEMAS
from tests import by_hand
from tests.helpers import (
    assert_identical,
    make_df,
    collect_in_time_order,
    make_level_rows,
    make_levels_df,
    random_walk,
)

# Eleven days of a health care index from 4 March 2010, with published indicators for the last six.
LEVELS = [36.58036, 37.03756, 36.85822, 36.81236, 36.81862]
LEVELS += [37.01920, 36.92878, 37.09344, 37.25966, 37.24888, 37.60126]
PUBLISHED_VALUES = {
    "returns": [
        0.005447787,
        -0.0024425163,
        0.004458853,
        0.0044811158,
        -0.0002893209,
        0.0094601502,
    ],
    "ma5": [36.90919, 36.88744, 36.93448, 37.02394, 37.10999, 37.22640],
    "ema5": [36.88436, 36.89916, 36.96392, 37.06250, 37.12463, 37.28351],
    "ema50": [37.03687, 37.03264, 37.03502, 37.04383, 37.05187, 37.07342],
    "macd": [-0.06109699, -0.02846755, 0.03305842, 0.11676145, 0.17856724, 0.30076921],
    "macd_signal": [
        -0.26048563,
        -0.21408202,
        -0.16465393,
        -0.10837085,
        -0.05098324,
        0.01936725,
    ],
    "volatility5": [
        0.006717456,
        0.003837536,
        0.003492003,
        0.003396218,
        0.003477397,
        0.004632110,
    ],
}


def test_window_indicators_match_published_values(spark):
    df = make_df(
        spark, make_level_rows(1, LEVELS, date(2010, 3, 4)), SCHEMAS["index_levels"]
    )
    features = indicators.with_features(df, INDEX)
    for name, tolerance in (("returns", 1e-7), ("ma5", 2e-5), ("volatility5", 1e-7)):
        assert collect_in_time_order(features, name)[5:] == pytest.approx(
            PUBLISHED_VALUES[name], abs=tolerance
        )
    assert collect_in_time_order(features, "day_of_week")[5:] == [
        "Thu",
        "Fri",
        "Mon",
        "Tue",
        "Wed",
        "Thu",
    ]


def test_recursive_indicators_resume_from_published_state(spark):
    levels = dict(
        ema5=36.88436,
        ema50=37.03687,
        ema12=36.799087,
        ema26=36.821584,
        signal=-0.26048563,
    )
    state_exprs = [
        f"50d AS _{name}_seen, {level}d AS _{name}_level"
        for name, level in levels.items()
    ]
    df = make_levels_df(spark, LEVELS[6:]).selectExpr(
        "*", *", ".join(state_exprs).split(", ")
    )
    features = indicators.with_features(df, INDEX)
    for name in ("ema5", "ema50", "macd", "macd_signal"):
        assert collect_in_time_order(features, name) == pytest.approx(
            PUBLISHED_VALUES[name][1:], abs=2e-5
        )


@pytest.mark.parametrize("length", [1, 3, 5, 12, 50])
def test_window_and_array_moving_averages_match_reference(spark, length):
    values = [*random_walk(60), None, *random_walk(60, 1)]
    windows = (values[max(0, end - length) : end] for end in range(1, len(values) + 1))
    expected = [
        fmean(w) if len(w) == length and None not in w else None for w in windows
    ] * 2
    df = make_levels_df(spark, values, values)
    window_df = df.withColumns(indicators.moving_average_columns(INDEX, [length]))
    array_df = with_smoothing(df, INDEX, SmoothingConfig(average_lengths=(length,)))
    for result_df in (window_df, array_df):
        actual = np.array(collect_in_time_order(result_df, f"ma{length}"), float)
        np.testing.assert_allclose(actual, np.array(expected, float), rtol=1e-14)


def test_ema_is_seeded_with_sma_and_resets_after_null(spark):
    smoothed = indicators.with_emas(
        make_levels_df(spark, [1, 2, 6, 5, 10, None, 3, 3, 6]), INDEX, [3]
    )
    expected = [None, None, 3, 4, 7, None, None, None, 4]
    assert collect_in_time_order(smoothed, "ema3") == pytest.approx(expected)


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.floats(-1e6, 1e6), max_size=60), min_size=1, max_size=4),
    st.integers(1, 12),
)
def test_array_ema_matches_reference(segments, span):
    values = [value for segment in segments for value in (*segment, None)]
    actual = smooth_array(np.array(values, float), SmoothingConfig((span,)))[
        f"ema{span}"
    ]
    np.testing.assert_allclose(
        actual, np.array(by_hand.ema(values, span), float), atol=1e-8
    )


def test_ema_is_numerically_stable_on_long_series():
    values = random_walk(40_000)
    actual = smooth_array(np.array(values), SmoothingConfig((5, 200)))
    for span in (5, 200):
        expected = np.array(by_hand.ema(values, span), float)
        np.testing.assert_allclose(actual[f"ema{span}"], expected, rtol=1e-12)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 9), max_size=6), st.integers(1, 7))
def test_rebatch_splits_only_at_series_boundaries(lengths, batch_size):
    offsets = [offset for length in lengths for offset in range(length)]
    batches = pa.table({"_age": pa.array(offsets, pa.int32())}).to_batches(batch_size)
    rebatched = [table["_age"].to_pylist() for table in rebatch_by_series(batches)]
    assert [offset for batch in rebatched for offset in batch] == offsets
    assert all(batch[0] == 0 for batch in rebatched)


def test_series_are_not_split_when_aqe_replans_upstream_join(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.adaptive.autoBroadcastJoinThreshold", "1kb")
    levels = make_levels_df(spark, random_walk(400), random_walk(400, 1)).repartition(5)
    joined = levels.join(spark.range(3).toDF("index_id"), "index_id")
    assert_identical(
        indicators.with_emas(joined, INDEX), indicators.with_emas(levels, INDEX)
    )


def test_features_are_independent_of_other_series_and_batch_size(spark, setting):
    expected = indicators.build_feature_table(
        make_levels_df(spark, random_walk(120)), INDEX
    ).toArrow()
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 17)
    setting("spark.sql.shuffle.partitions", 1)
    multi_series_df = indicators.build_feature_table(
        make_levels_df(spark, random_walk(120), [1e300] * 70, random_walk(99, 5)), INDEX
    )
    assert_identical(multi_series_df.where("index_id = 1"), expected)


def test_feature_table_drops_warmup_and_twenty_rows_after_zero(spark):
    with_zero = random_walk(100)
    with_zero[59] = 0
    features = indicators.build_feature_table(
        make_levels_df(spark, random_walk(49), random_walk(50), with_zero), INDEX
    )
    expected = random_walk(50)[49:] + with_zero[49:59] + with_zero[80:]
    assert collect_in_time_order(features, "index_level") == expected


def test_percentage_macd_is_scale_invariant(spark):
    macd_df = indicators.with_macd(
        make_levels_df(spark, random_walk(60), [1000 * p for p in random_walk(60)]),
        INDEX,
    )
    gaps = collect_in_time_order(macd_df, "macd_gap")
    assert gaps[:33] == [None] * 33 and gaps[33] is not None
    assert gaps[:60] == pytest.approx(gaps[60:], abs=1e-10)


def test_rsi_for_rising_falling_and_constant_series(spark):
    rsi_df = indicators.with_rsi(
        make_levels_df(spark, range(15), range(15, 0, -1), [4] * 15), INDEX
    )
    assert collect_in_time_order(rsi_df, "rsi")[14::15] == [100, 0, None]
    assert collect_in_time_order(rsi_df, "rsi_zone")[14::15] == [
        "overbought",
        "oversold",
        None,
    ]


def test_constant_series_has_zero_width_bands_and_no_crossovers(spark):
    constant_df = make_levels_df(spark, [0.1] * 80)
    last = (
        indicators.with_bollinger_bands(constant_df, INDEX)
        .orderBy("trade_date")
        .collect()[-1]
    )
    assert last[3:] == (0.1, 0.1, 0.1, None)
    assert signals.find_crossovers(
        indicators.with_macd(constant_df, INDEX), INDEX
    ).isEmpty()


@pytest.mark.parametrize(
    "wrong", [dict(ema_spans=(0,)), dict(macd_spans=(12,)), dict(signal_span=9)]
)
def test_rejects_invalid_smoothing_config(wrong):
    with pytest.raises(ValueError):
        SmoothingConfig(**wrong)
