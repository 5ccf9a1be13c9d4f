"""Tests for column expressions against manually computed values."""

import csv
import math
import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from sectorloom.functions import aggregates, scalars, text
from sectorloom.operators.evaluation import compute_metrics, round_metrics
from tests.helpers import assert_same_rows, make_df, to_tuples


def evaluate_expression(spark, expression, values, dtype="string"):
    df = make_df(spark, enumerate(values), f"n int, x {dtype}")
    return [row[1] for row in sorted(df.select("n", expression("x")).collect())]


def test_parse_dmy_date_is_strict(spark):
    valid = ["4/1/2010", "04/01/2010"]
    invalid = [
        "31/02/2010",
        "4/1/10",
        "2010-01-04",
        "29/2/1500",
        "4/1/2010\n",
        "1/1/0000",
        "",
        None,
    ]
    assert (
        evaluate_expression(spark, text.parse_dmy_date, valid + invalid)
        == [date(2010, 1, 4)] * 2 + [None] * 8
    )


def test_coerce_date_accepts_strict_iso_strings_and_dates(spark):
    day = date(2024, 2, 29)
    date_strings = ["2024-02-29", "2023-02-29", "2024-2-29", "2024-02-29 10:00", "2024"]
    assert evaluate_expression(spark, text.coerce_date, date_strings) == [
        day,
        None,
        None,
        None,
        None,
    ]
    assert evaluate_expression(spark, text.coerce_date, [day, None], "date") == [
        day,
        None,
    ]


def test_parse_number_accepts_only_finite_decimals(spark):
    valid = {"1": 1, "-2.50": -2.5, "+.5": 0.5, "3.": 3, "7.47e0": 7.47, "1E-2": 0.01}
    invalid = [
        "12.5d",
        "NaN",
        "Infinity",
        "1,204.50",
        "0x1p3",
        "1e999",
        ".",
        "",
        "NA",
        None,
    ]
    actual = evaluate_expression(spark, text.parse_number, [*valid, *invalid])
    assert actual == [*valid.values()] + [None] * len(invalid)


def test_name_normalization_preserves_punctuation_and_is_idempotent(spark):
    names = {
        "AB & CO.": "ab_&_co.",
        "Old \t Mühle": "old_mühle",
        "ÉNERGIE (NEW)": "énergie_(new)",
    }
    assert (
        evaluate_expression(spark, text.normalize_name, [*names, *names.values()])
        == [*names.values()] * 2
    )
    assert [text.normalize_header(f" {name} ") for name in names] == [*names.values()]


def test_field_quoting_round_trips_and_matches_csv_module(spark):
    rng = random.Random(0)
    rows = [
        [
            "".join(rng.choices('a,"é', k=rng.randrange(5)))
            for _ in range(rng.randrange(1, 5))
        ]
        for _ in range(500)
    ]

    def format_line(fields):
        return F.array_join(F.transform(fields, text.quote_field), ",")

    def parse_line(line):
        return F.transform(text.split_fields(line), text.field_text)

    lines = evaluate_expression(spark, format_line, rows, "array<string>")
    assert list(csv.reader(lines)) == rows
    assert evaluate_expression(spark, parse_line, lines) == rows


def test_split_fields_handles_very_long_quoted_line(spark):
    line = '"a,""b""",' * 50_000 + '"x""' * 50_000 + "end"
    assert evaluate_expression(
        spark, lambda x: F.size(text.split_fields(x)), [line]
    ) == [50_001]


def test_folder_names_are_safe_and_distinct(spark):
    folders = evaluate_expression(
        spark, text.folder_name, ["a/b", "a b", "", "é", "x" * 500]
    )
    assert len(set(folders)) == 5
    assert all(
        name.isascii() and "/" not in name and len(name) < 100 for name in folders
    )


def test_finite_and_log_price_return_null_for_invalid_values(spark):
    values = [math.e, 0.0, -1.0, math.nan, math.inf, None]
    assert evaluate_expression(spark, scalars.finite, values, "double") == [
        math.e,
        0,
        -1,
        None,
        None,
        None,
    ]
    assert evaluate_expression(spark, scalars.log_price, values[:3], "double") == [
        1,
        None,
        None,
    ]


def test_calendar_labels(spark):
    days = [date(2010, 3, 11), date(2024, 12, 1)]
    assert evaluate_expression(spark, scalars.weekday_label, days, "date") == [
        "Thu",
        "Sun",
    ]
    assert evaluate_expression(spark, scalars.month_label, days, "date") == [
        "Mar",
        "Dec",
    ]


def test_inverse_scale_inverts_z_score(spark):
    def round_trip(x):
        return scalars.inverse_scale(
            scalars.z_score(x, F.lit(7.0), F.lit(4.0)), F.lit(7.0), F.lit(4.0)
        )

    assert evaluate_expression(spark, round_trip, [1.0, -2.5, None], "double") == [
        1.0,
        -2.5,
        None,
    ]


@pytest.mark.parametrize(
    "share, upward, expected",
    [
        (0.8, False, [0, 0, 12, 80]),
        (0.8, True, [0, 1, 12, 80]),
        (0.55, True, [0, 1, 9, 55]),
    ],
)
def test_fraction_of_count_rounds_exactly(spark, share, upward, expected):
    def apply_fraction(x):
        return scalars.fraction_of_count(F.col(x), share, upward=upward)

    assert (
        evaluate_expression(spark, apply_fraction, [0, 1, 15, 100], "int") == expected
    )


def test_deterministic_sum_is_independent_of_order_and_partitioning(spark):
    rng = random.Random(1)
    values = [rng.uniform(-1, 1) * 10 ** rng.randrange(-2, 7) for _ in range(5000)]
    sums = set()
    for n_partitions in (1, 3, 7):
        df = make_df(
            spark, zip(rng.sample(values, len(values))), "x double"
        ).repartition(n_partitions)
        sums.add(df.agg(aggregates.deterministic_sum("x")).first()[0])
    assert list(sums) == [pytest.approx(math.fsum(values), rel=1e-15)]


@pytest.mark.parametrize("value", [1e-300, -1e-12, 0.75, 1e300, math.inf])
def test_deterministic_mean_preserves_values_of_any_magnitude(spark, value):
    df = make_df(spark, zip([value, None, value]), "x double")
    assert df.agg(aggregates.deterministic_mean("x")).first()[0] == value


def test_metrics_for_biased_and_constant_series(spark):
    pairs = [(1, 1.0, 2.0), (1, 2.0, 3.0), (1, 3.0, 4.0), *[(2, 0.1, 2.1)] * 7]
    metrics = compute_metrics(
        make_df(spark, pairs, "run int, actual double, predicted double"), ["run"]
    )
    assert metrics.columns == [
        "run",
        "n_pairs",
        "mse",
        "rmse",
        "mae",
        "r2",
        "r2_clamped",
    ]
    assert_same_rows(
        metrics, [(1, 3, 1.0, 1.0, 1.0, -0.5, 0.0), (2, 7, 4.0, 2.0, 2.0, None, None)]
    )


def test_r2_is_null_for_constant_actuals_across_partitions(spark):
    pairs = spark.range(0, 20_000, numPartitions=7).selectExpr(
        "id % 500 AS run", "(id % 500) / 7 AS actual", "1d AS predicted"
    )
    assert compute_metrics(pairs, ["run"]).where("r2 IS NOT NULL").isEmpty()


def test_round_metrics_rounds_half_to_even(spark):
    report = make_df(spark, [(12345, 0.00125, 0.00135)], "n int, a double, b double")
    assert to_tuples(round_metrics(report)) == [(12345, 0.0012, 0.0014)]
