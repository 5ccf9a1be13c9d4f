"""A small, complete set of input tables covering the edge cases and bad data the jobs must handle.

All names, prices and malformed lines are synthetic.
"""

from __future__ import annotations

import random
from datetime import date, datetime, time, timedelta
from math import inf, nan
from pathlib import Path

import numpy as np

from sectorloom.operators.datasets import FOREST_FEATURES
from tests.helpers import (
    add_input_files,
    make_arrow_table,
    make_level_rows,
    random_walk,
    weekdays,
)

DAYS = weekdays(380, date(2022, 10, 3))
LONG_NAME = "very_" * 60 + "long"
MAPPING = [
    ("steady", "Oil & Gas"),
    ("steady", "Oil & Gas"),
    ("steady", "Métaux/Ores"),
    ("busy", "Oil & Gas"),
    ("late", "Oil & Gas"),
    ("a.b_res.", "Métaux/Ores"),
    ('say_"hi",_inc.', "Métaux/Ores"),
    ("énergie", "Métaux/Ores"),
    ("once", ""),
    (LONG_NAME, LONG_NAME),
    ("kept", "Thin"),
    ("dropped", "Thin"),
    ("signed", "Signed"),
    ("never", "Dormant"),
    ("STEADY", "Dormant"),
    ("unmapped", None),
    (None, "Empty"),
    (None, None),
]


def make_quotes() -> list[tuple]:
    rng, rows = random.Random(1), []

    def add_quote(company, day, price, delay=timedelta(hours=17)):
        received_at = datetime.combine(day or DAYS[5], time()) + delay
        rows.append(
            (
                company,
                day,
                None if price is None else round(float(price), 3),
                received_at,
            )
        )

    for seed, company in enumerate(
        ["steady", "a.b_res.", 'say_"hi",_inc.', "énergie", LONG_NAME]
    ):
        for day, price in zip(DAYS[10 * seed : 380 - 7 * seed], random_walk(380, seed)):
            if company == "steady" or rng.random() > 0.1:
                add_quote(
                    company,
                    day,
                    rng.choices([price, None, nan, inf, -inf], [60, 1, 1, 1, 1])[0],
                )
    for price in random_walk(900, 7):
        add_quote(
            "busy", rng.choice(DAYS[:30]), price, timedelta(hours=rng.randrange(9, 12))
        )
    for day, price in zip(DAYS[::3], random_walk(200, 8)):
        add_quote(
            "late", day, price, timedelta(days=rng.choice([-2, 0, 1, 3, 40, 900]))
        )
        add_quote(
            "late", day, rng.choice([price + 1, None]), timedelta(days=rng.randrange(6))
        )
    for n, day in enumerate(DAYS[:200]):
        add_quote("signed", day, {80: 0, 150: -1}.get(n, 5 + n % 7))
    for company, n_days in (("kept", 14), ("dropped", 13), ("unmapped", 3)):
        for day in DAYS[100 : 100 + n_days]:
            add_quote(company, day, 20)
    add_quote("once", DAYS[-1], 3)
    invalid_quotes = {DAYS[3]: nan, None: 4, date(1970, 1, 1): 5, date(2022, 10, 9): 6}
    for company in ("never", "steady", None):
        for day, price in invalid_quotes.items():
            add_quote(company, day, price, timedelta(hours=23))
    add_quote("blank", DAYS[0], None)

    rows_with_ids = [
        (quote_id, *row)
        for quote_id, row in zip(rng.sample(range(-50, 9999), len(rows)), rows)
    ]
    rows_with_duplicates = rows_with_ids + rows_with_ids[-20:] + rows_with_ids[::9]
    return rng.sample(rows_with_duplicates, len(rows_with_duplicates))


def sheet_lines() -> list[tuple]:
    def format_date(day: date) -> str:
        return f"{day.day}/{day.month:02d}/{day.year}"

    malformed = [
        '#NAME?, A.B  RES. ,"SAY ""HI"", INC.",ÉNERGIE,Steady,STEADY,,Date',
        '3/10/2022,1.5,"1,204.50",NA,,7.47e0,+.5,x',
        '03/10/2022,1.50, "2" ,\t3\t,1e999,NaN,-0,x',
        "",
        " \t ",
        '4/10/2022,"open,1,1,1,1,1,1',
        "5/10/2022,1,2",
        "6/10/2022,1,2,3,4,5,6,7,8",
        '31/02/2023,12.5d,0x10,Infinity,"",1.,0,"a""b"',
        "4/1/23,#N/A,na,1e,--1,1 2,0.0,NA",
        "2023-01-04,1,2,3,4,5,6,",
        ",,,,,,,",
        "NA,1,2,3,4,5,6,",
        "1/1/0000,1,2,3,4,5,6,",
        '" 14/10/2022 ",1,2,3,4,5,6,',
        "9/10/2022,1,2,3,4,5,6,",
        "1/1/2040,1,2,3,4,5,6,",
        "1/1/1999,١,2,3,4,5,6,",
        '"note" ' * 2000,
    ]
    sparse = ["day,kept,dropped,steady,blank"] + [
        f"{format_date(day)},{20 if n < 14 else 'NA'},{3 if n < 13 else ''},{price:.3f},"
        for n, (day, price) in enumerate(zip(DAYS, random_walk(380, 0)))
    ]
    newest_first = ["#NAME?,Signed,a.b res."] + [
        f"{format_date(day)},{'NA' if n == 30 else f'{price:.2f}'},{price + 1:.2f}"
        for n, (day, price) in enumerate(zip(DAYS[120::-1], random_walk(121, 3)))
    ]
    sheets = {
        1: malformed,
        2: sparse,
        3: newest_first,
        4: ["Date,Lonely"],
        5: ["", "3/10/2022", "1,2"],
    }
    rows = [
        (sheet, n, text)
        for sheet, lines in sheets.items()
        for n, text in enumerate(lines, 1)
    ]
    lines_with_gaps = [
        (7, 1, "d,steady"),
        (7, 60_000, "5/10/2022,9"),
        (7, 2**31 - 1, "5/10/2022,8"),
    ]
    return [*rows, (6, 2, "3/10/2022,1"), *lines_with_gaps, (7, 200_000, "4/10/2022,7")]


def wide_prices():
    rng = random.Random(2)

    def sample_price():
        return rng.choices(
            [rng.uniform(1, 9), None, nan, inf, 0.0, -0.0, -1.0], [9, 4, 1, 1, 1, 1, 1]
        )[0]

    rows = [
        (1, str(day), sample_price(), sample_price(), sample_price(), sample_price())
        for day in DAYS[:40:2]
    ]
    rows += [
        (2, str(day), None, 2.0 if day == DAYS[9] else None, nan, 1.0)
        for day in DAYS[:367]
    ]
    invalid_dates = [
        None,
        "total",
        "2023-1-4",
        "2023-02-30",
        " 2023-01-04",
        "2023-01-04\n",
        "0000-01-01",
    ]
    rows += [
        (venue, text, 1.0, 2.0, 0.1 + 0.2, 1e-300)
        for text in invalid_dates
        for venue in (1, 3)
    ]
    company_ddl = "steady double, `a.b_res.` double, busy double, unmapped double"
    return make_arrow_table(
        rows + rows[::5], f"venue_id bigint, date_text string, {company_ddl}"
    )


def index_levels() -> list[tuple]:
    levels_with_gaps = random_walk(260, 2)
    levels_with_gaps[60] = None
    levels_with_gaps[130] = nan
    levels_with_gaps[131] = inf
    levels_with_gaps[200] = 0.0
    series = {
        1: random_walk(300, 1),
        2: levels_with_gaps,
        3: [42.5] * 90,
        4: [None] * 70,
        5: [value - 100 for value in random_walk(150, 11)],
        6: random_walk(70, 6) + [77.0] * 60,
        7: [*random_walk(69, 7), 0.0],
        8: [*random_walk(80, 8), None, None],
        **{
            10 + length: random_walk(length, length)
            for length in (1, 6, 14, 15, 16, 17, 49, 50, 51)
        },
    }
    rows = [
        row
        for n, values in series.items()
        for row in make_level_rows(n, values, DAYS[0])
    ]
    rows += make_level_rows(-9, random_walk(30, 9), date(2021, 3, 1)) + make_level_rows(
        -9, random_walk(70, 10), date(2023, 12, 1)
    )
    return random.Random(3).sample(rows + rows[::7], len(rows) + len(rows[::7]))


def model_runs() -> list[tuple]:
    def make_loss_curve(*losses):
        return [{"train_loss": 1.0, "val_loss": loss} for loss in losses]

    early = datetime(2025, 1, 2)
    late = datetime(2025, 1, 3)
    return [
        (1, 1, "forest", early, None, None, None, None),
        (2, 1, "forest", early, None, 2.0, [], None),
        (3, 1, "forest", late, None, None, None, " worker lost \nretry 1"),
        (
            4,
            1,
            "lstm",
            late,
            100.0,
            5.0,
            make_loss_curve(*(1 / n for n in range(1, 40))),
            None,
        ),
        (
            5,
            2,
            "lstm",
            early,
            500.0,
            1.0,
            make_loss_curve(3, 2, 2, nan, None, -inf, 2.5, 1),
            None,
        ),
        (6, 2, "LSTM", early, nan, 1.0, make_loss_curve(nan, nan, inf, None, nan), ""),
        (7, 3, "forest", early, None, None, [None, *make_loss_curve(1, 2)], None),
        (8, 999, "lstm", early, 1.0, 1.0, make_loss_curve(nan), "\nempty first line"),
        (9, 2, "forest", early, None, None, None, None),
        (10, 5, "forest", early, None, None, None, None),
    ]


def run_forecasts() -> list[tuple]:
    rng, rows = random.Random(4), []
    for run_id in (*range(1, 10), 77):
        mean = 0 if run_id in (4, 5) else 100
        for day in [*DAYS[:270], date(2022, 10, 9)]:
            rows.append(
                (
                    run_id,
                    day,
                    rng.choices([rng.gauss(mean, 1), None, nan, inf], [30, 1, 1, 1])[0],
                )
            )
    return rows + rows[::4]


def forest_nodes() -> list[tuple]:
    rng, rows = random.Random(5), []

    def add_subtree(index_id: int, tree_no: int, node_no: int) -> None:
        if rng.random() < 0.03:
            return
        if node_no >= 16 or rng.random() < 0.15:
            value = rng.choices([rng.uniform(80, 120), None, inf], [20, 1, 1])[0]
            rows.append(
                (index_id, tree_no, node_no, None, 1.0, value, rng.choice([None, 9.0]))
            )
            return
        feature = rng.choice([*FOREST_FEATURES, "MA5"])
        split_value = 100 if feature.rstrip("0125_") in ("ma", "ema", "lag") else 0.001
        split_value = (
            4
            if feature in ("day_of_week", "month")
            else rng.gauss(split_value, split_value / 20)
        )
        threshold = rng.choices([split_value, None, nan], [30, 1, 1])[0]
        rows.append(
            (
                index_id,
                tree_no,
                node_no,
                feature,
                threshold,
                5.0,
                rng.choice([1.0, 2.5, None, nan]),
            )
        )
        add_subtree(index_id, tree_no, 2 * node_no)
        add_subtree(index_id, tree_no, 2 * node_no + 1)

    for index_id, tree_numbers in {
        1: range(-2, 130),
        2: range(5),
        3: [7],
        11: [1],
        999: [1],
    }.items():
        for tree_no in tree_numbers:
            add_subtree(index_id, tree_no, 1)
    deep_tree = [(8, 1, 2**depth, "month", 12.0, None, 1.0) for depth in range(62)]
    return [
        *rows,
        *deep_tree,
        (8, 1, 2**62, None, None, 3.0, None),
        (6, 1, 2, None, None, 1.0, None),
    ]


def saved_networks() -> list[tuple]:
    rng = np.random.default_rng(6)

    def make_network(index_id: int, hidden_size: int = 3, **overrides) -> tuple:
        sizes = {
            "w_input": 16 * hidden_size,
            "w_hidden": 4 * hidden_size**2,
            "gate_bias": 4 * hidden_size,
            "w_output": hidden_size,
        }
        fields = {
            name: rng.uniform(-1, 1, size).tolist() for name, size in sizes.items()
        }
        fields.update(
            output_bias=0.1,
            scale_means=[0.0] + [100.0] * 4,
            scale_sds=[0.01] + [5.0] * 4,
        )
        return index_id, hidden_size, *(fields | overrides).values()

    valid_networks = [
        make_network(index_id) for index_id in (2, 4, 7, 8, 24, 25, 26, 999)
    ]
    zero_forecast_network = make_network(27, w_output=[0.0] * 3, output_bias=-20.0)
    return [
        *valid_networks,
        make_network(1, hidden_size=8),
        zero_forecast_network,
        make_network(3, scale_sds=[1.0, 1.0, 0.0, 1.0, 1.0]),
        make_network(5, w_hidden=[0.5] * 35),
        make_network(6, gate_bias=None),
        make_network(59, w_output=[1.0, None, 1.0]),
        make_network(60, output_bias=nan),
        make_network(61, scale_means=[0.0, inf, 0.0, 0.0, 0.0]),
    ]


def write(folder: Path) -> str:
    """Write all input tables to the folder and return its path."""
    return add_input_files(
        folder,
        trading_days=[(day,) for day in reversed(DAYS)],
        sector_members=MAPPING,
        price_quotes=make_quotes(),
        sheet_lines=sheet_lines(),
        wide_prices=wide_prices(),
        index_levels=index_levels(),
        model_runs=model_runs(),
        run_forecasts=run_forecasts(),
        forest_nodes=forest_nodes(),
        saved_networks=saved_networks(),
    )
