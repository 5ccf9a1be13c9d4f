"""Report tests on small datasets with hand-calculated expected values."""

import math
from datetime import date, datetime, time

import pytest

from sectorloom.plans import evaluation, feed, imported_models, indicators, sectors
from tests.helpers import add_input_files, assert_same_rows, make_level_rows, weekdays

# A Thursday and Friday at the end of March, then a Monday and Tuesday in April.
THU, FRI, MON, TUE = DAYS = weekdays(4, date(2023, 3, 30))


def write_market_data(data_dir, closes, mapping=None, more_quotes=()):
    """Write the four-day trading calendar, price quotes and sector mapping.

    Quotes built from `closes` are received on their trading day. The mapping
    defaults to sector S for every company.
    """
    quotes = [
        (company, day, price, day)
        for company, prices in closes.items()
        for day, price in zip(DAYS, prices)
        if price is not None
    ]
    quote_rows = [
        (quote_id, *quote[:3], datetime.combine(quote[3], time(18)))
        for quote_id, quote in enumerate([*quotes, *more_quotes])
    ]
    return add_input_files(
        data_dir,
        trading_days=zip(DAYS),
        price_quotes=quote_rows + quote_rows[:1],
        sector_members=mapping or [(company, "S") for company in closes],
    )


def test_causal_index_excludes_late_quotes_until_received(spark, tmp_path):
    late_quotes = [("b", THU, 20, MON), ("a", THU, 99, TUE)]
    data = write_market_data(
        tmp_path, {"a": [10, None, 14, None], "b": []}, more_quotes=late_quotes
    )
    assert_same_rows(
        sectors.causal_sector_index(spark, data).drop("sector"),
        [(THU, 10.0, 1, 0), (FRI, 10.0, 1, 1), (MON, 17.0, 2, 1), (TUE, 17.0, 2, 2)],
    )


def test_fill_comparison_reports_all_three_methods(spark, tmp_path):
    data = write_market_data(
        tmp_path, {"a": [10, None, None, 16], "b": [None, 0, None, -4], "c": [math.nan]}
    )
    assert_same_rows(
        sectors.fill_method_comparison(spark, data).drop("sector"),
        [
            (THU, 1, 10.0, 5.0, 5.0),
            (FRI, 1, 0.0, 0.0, 6.0),
            (MON, 2, None, 0.0, 6.0),
            (TUE, 0, 6.0, 6.0, 6.0),
        ],
    )


def test_movers_break_ties_by_name_and_require_consecutive_closes(spark, tmp_path):
    closes = {
        "a": [5, 3],
        "B": [5, 7],
        "c": [1, 2, 2],
        "d": [1, 5],
        "e": [1, None, 50, 51],
    }
    assert_same_rows(
        sectors.sector_index_movers(spark, write_market_data(tmp_path, closes)).drop(
            "sector"
        ),
        [
            (FRI, 1, "d", 4.0, 0.8),
            (FRI, 2, "B", 2.0, 0.4),
            (FRI, 3, "a", -2.0, -0.4),
            (TUE, 1, "e", 1.0, 0.2),
        ],
    )


def test_first_return_of_month_uses_previous_month_close(spark, tmp_path):
    assert_same_rows(
        sectors.sector_monthly_summary(
            spark, write_market_data(tmp_path, {"a": [1, 4, 8, 4]})
        ),
        [
            ("S", date(2023, 3, 1), 2, 1.0, 4.0, 4.0, None, None),
            ("S", date(2023, 4, 1), 2, 4.0, 8.0, 4.0, 0.0, math.sqrt(2) * math.log(2)),
        ],
    )


def test_peer_correlations_require_two_shared_days_and_nonzero_variance(
    spark, tmp_path
):
    closes = {
        "up": [1, 2, 2, 8],
        "twin": [3, 6, 6, 24],
        "down": [8, 4, 4, 1],
        "steady": [1, 2, 4, 8],
        "broken": [1, 0, 1, 3],
    }
    data = write_market_data(tmp_path, closes, [(name, name) for name in closes])
    assert_same_rows(
        sectors.sector_peer_correlations(spark, data, top=1),
        [
            ("up", 1, "twin", 3, 1.0),
            ("twin", 1, "up", 3, 1.0),
            ("down", 1, "twin", 3, -1.0),
        ],
    )


def test_price_gap_runs_classifies_all_four_gap_types(spark, tmp_path):
    closes = {
        "a": [None, 0],
        "b": [1, None, math.inf, -1],
        "c": [math.nan],
        "d": [1, 1, 1, 1],
    }
    assert_same_rows(
        feed.price_gap_runs(spark, write_market_data(tmp_path, closes)),
        [
            ("a", THU, THU, 1, "leading"),
            ("a", MON, TUE, 2, "trailing"),
            ("b", FRI, MON, 2, "interior"),
            ("c", THU, TUE, 4, "all"),
        ],
    )


def test_price_spikes_flags_reverting_moves_but_not_stock_splits(spark, tmp_path):
    closes = {
        "a": [2, 10, 1, 1],
        "b": [3, None, 0, 3],
        "split": [50, 5, 5],
        "mild": [2, 9.9, 2],
    }
    assert_same_rows(
        feed.price_spikes(spark, write_market_data(tmp_path, closes)),
        [("a", FRI, 10.0, 2.0, 1.0, "up"), ("b", MON, 0.0, 3.0, 3.0, "down")],
    )


def test_stale_price_runs_counts_closes_not_days(spark, tmp_path):
    data = write_market_data(tmp_path, {"a": [7, 7, None, 7], "b": [7, 7, 8, 7]})
    assert_same_rows(
        feed.stale_price_runs(spark, data, min_closes=3), [("a", THU, TUE, 3, 7.0)]
    )


def test_mapping_gaps_reports_unmapped_unquoted_and_multi_sector_companies(
    spark, tmp_path
):
    mapping = [
        ("a", None),
        ("A", "S"),
        ("A", "T"),
        ("b", "S"),
        ("b", "T"),
        ("c", "S"),
        ("c", "S"),
    ]
    data = write_market_data(
        tmp_path, {"a": [1, math.nan], "b": [1], "c": [1]}, mapping
    )
    assert_same_rows(
        sectors.mapping_gaps(spark, data),
        [
            ("a", "unmapped", 0, 2),
            ("A", "unquoted", 2, 0),
            ("b", "several_sectors", 2, 1),
        ],
    )


def test_series_preview_counts_missing_levels_and_ignores_duplicates(spark, tmp_path):
    days = weekdays(7)
    rows = make_level_rows(1, [math.nan, 2, 3, 4, 5, 6, 7])[::-1] + 2 * make_level_rows(
        2, [9]
    )
    assert_same_rows(
        indicators.series_preview(spark, add_input_files(tmp_path, index_levels=rows)),
        [
            (1, 1, days[0], None, 7, days[6]),
            *((1, n, days[n - 1], float(n), 7, days[6]) for n in range(2, 7)),
            (2, 1, days[0], 9.0, 1, days[0]),
        ],
    )


def test_zero_level_invalidates_20_feature_rows_and_null_invalidates_49(
    spark, tmp_path
):
    rows = make_level_rows(
        1, [5] * 60 + [0] + [5] * 30 + [None] + [5] * 52
    ) + make_level_rows(2, [None, 0])
    assert_same_rows(
        indicators.feature_row_audit(
            spark, add_input_files(tmp_path, index_levels=rows)
        ),
        [(1, 144, 49, 1, 1, 20 + 49, 11 + 10 + 3), (2, 2, 2, 0, 0, 0, 0)],
    )


def test_rsi_episode_ends_at_missing_level(spark, tmp_path):
    days = weekdays(32)
    rows = make_level_rows(1, [*range(16), None, *range(30, 15, -1)])
    assert_same_rows(
        indicators.rsi_episodes(spark, add_input_files(tmp_path, index_levels=rows)),
        [
            (1, days[14], days[15], "overbought", 2, 100.0, False),
            (1, days[31], days[31], "oversold", 1, 0.0, True),
        ],
    )


def test_calendar_profile_aggregates_returns_by_weekday_and_by_month(spark, tmp_path):
    rows = make_level_rows(1, [4, 6, 3, 0, 5], THU)
    assert_same_rows(
        indicators.calendar_return_profile(
            spark, add_input_files(tmp_path, index_levels=rows)
        ),
        [
            (1, "day_of_week", "Fri", 6, 1, 0.5, None),
            (1, "day_of_week", "Mon", 2, 1, -0.5, None),
            (1, "day_of_week", "Tue", 3, 1, -1.0, None),
            (1, "month", "Mar", 3, 1, 0.5, None),
            (1, "month", "Apr", 4, 2, -0.75, math.sqrt(0.125)),
        ],
    )


def test_indicator_board_uses_latest_non_null_level(spark, tmp_path):
    rows = make_level_rows(1, [*range(1, 21), None]) + make_level_rows(2, [None])
    expected_trend = 10.5, None, 10.5, None, None, None
    assert_same_rows(
        indicators.latest_indicator_board(
            spark, add_input_files(tmp_path, index_levels=rows)
        ),
        [(1, date(2023, 1, 27), 20.0, 1 / 19, *expected_trend, 100.0, "overbought", 3)],
    )


def run(
    run_id, index_id, model_kind="forest", year=2023, scaling=(None, None), error=None
):
    return run_id, index_id, model_kind, datetime(year, 1, 1), *scaling, None, error


@pytest.fixture
def one_run(tmp_path):
    """Write levels 10, 12, 9, 9 and one run whose z-score forecasts rescale to 10, 11, 13, 10."""
    forecasts = [
        (1, day, z) for day, z in zip(weekdays(5, THU), [0.0, 0.5, 1.5, 0.0, 7.0])
    ]
    return add_input_files(
        tmp_path,
        index_levels=2 * make_level_rows(7, [10, 12, 9, 9], THU),
        model_runs=[run(1, 7, "lstm", scaling=(10.0, 2.0), error="failed")],
        run_forecasts=[*forecasts, forecasts[1], (2, FRI, 1.0)],
    )


def test_prediction_table_converts_z_scores_to_index_points(spark, one_run):
    assert_same_rows(
        evaluation.prediction_table(spark, one_run).drop(
            "run_id", "index_id", "model_kind"
        ),
        [
            (THU, 10.0, 10.0, 0.0),
            (FRI, 12.0, 11.0, 1.0),
            (MON, 9.0, 13.0, -4.0),
            (TUE, 9.0, 10.0, -1.0),
        ],
    )


def test_forecast_skill_excludes_first_day_and_treats_flat_as_a_direction(
    spark, one_run
):
    expected = 1, 3, math.sqrt(18 / 3), math.sqrt(13 / 3), math.sqrt(18 / 13), 1 / 3
    assert_same_rows(evaluation.forecast_skill(spark, one_run), [expected])


def test_worst_forecast_days_breaks_ties_by_earliest_date(spark, one_run):
    assert_same_rows(
        evaluation.worst_forecast_days(spark, one_run, top=2),
        [(1, 1, MON, 9.0, 13.0, 4.0, -3.0), (1, 2, FRI, 12.0, 11.0, 1.0, 2.0)],
    )


def test_portfolio_backtest_uses_latest_successful_runs(spark, tmp_path):
    levels = make_level_rows(1, [10, 5, 15, 12], THU) + make_level_rows(
        2, [10, 15, 15, 0], THU
    )
    predictions = {1: [11, 6, 15], 2: [9, 16, 99], 3: [0, 0, 99], 4: [0, 0, 99]}
    runs = [
        run(1, 1),
        run(2, 2),
        run(3, 1, year=2022),
        run(4, 1, error="failed"),
        run(5, 1),
    ]
    forecasts = [
        (run_id, day, float(value))
        for run_id in predictions
        for day, value in zip(DAYS[1:], predictions[run_id])
    ]
    data = add_input_files(
        tmp_path, index_levels=levels, model_runs=runs, run_forecasts=forecasts
    )
    assert_same_rows(
        evaluation.forecast_portfolio_backtest(spark, data).drop("model_kind"),
        [
            (FRI, 2, 1, -0.5, 0.0, 0.5, 1.0, 0.5),
            (MON, 2, 2, 1.0, 1.0, 1.0, 2.0, 0.0),
            (TUE, 1, 0, 0.0, -0.2, 1.0, 1.6, 0.0),
        ],
    )


def test_status_report_uses_latest_run(spark, tmp_path):
    runs = [
        run(1, 1),
        run(2, 1, error=" no memory \nat"),
        run(3, 1, year=2020),
        run(4, 9, "other"),
    ]
    data = add_input_files(
        tmp_path, index_levels=make_level_rows(1, [1]), model_runs=runs
    )
    assert_same_rows(
        evaluation.run_status_report(spark, data),
        [
            (1, "forest", True, 3, 1, 2, "error", " no memory "),
            (1, "lstm", True, 0, 0, None, "never_run", None),
            (9, "other", False, 1, 0, 4, "ok", None),
        ],
    )


def test_feature_gain_is_averaged_over_all_trees_including_leaf_only_trees(
    spark, tmp_path
):
    splits = [
        (1, 1, "ma5", 3.0),
        (2, 6, "ma5", 3.0),
        (1, 2, "lag_1", 6.0),
        (1, 3, "macd", None),
    ]
    nodes = [
        (7, tree, node, feature, 0.0, None, gain)
        for tree, node, feature, gain in splits
    ]
    data = add_input_files(
        tmp_path, forest_nodes=[*nodes, (7, 3, 1, None, None, 1.0, 50.0)]
    )
    assert_same_rows(
        imported_models.saved_forest_top_features(spark, data),
        [(7, 1, "lag_1", 6.0, 2.0), (7, 2, "ma5", 6.0, 2.0)],
    )
