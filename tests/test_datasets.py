"""Tests for sequence datasets, feature scaling and train/test splits."""

from collections import Counter
from math import ceil

import pytest
from pyspark.sql import functions as F

from sectorloom import INDEX
from sectorloom.operators import datasets, splits
from sectorloom.plans import datasets as jobs
from sectorloom.plans import feed
from sectorloom.sources.store import TableStore
from tests import by_hand
from tests.helpers import (
    add_input_files,
    assert_identical,
    collect_in_time_order,
    make_level_rows,
    make_levels_df,
    read_input,
    to_tuples,
    random_walk,
)


@pytest.mark.parametrize(
    "steps, counts", [(10, {2: 1, 3: 15}), (3, {1: 7, 2: 8, 3: 22})]
)
def test_sequence_dataset_yields_one_sample_per_row_after_warmup(
    spark, tmp_path, steps, counts
):
    levels = (
        make_level_rows(1, random_walk(15))
        + make_level_rows(2, random_walk(16))
        + make_level_rows(3, random_walk(30))
    )
    flattened_df = jobs.sequence_dataset(
        spark, add_input_files(tmp_path, index_levels=levels), str(tmp_path), steps
    )
    store = TableStore(spark, tmp_path)
    samples = store.load("sequence_samples").collect()
    assert Counter(sample.index_id for sample in samples) == counts
    assert {(len(sample.x), len(sample.x[0])) for sample in samples} == {(steps, 4)}
    assert flattened_df.count() == len(samples) * steps

    scaling = store.load("sequence_scaling").where("index_id = 3").first()
    last = max(samples)
    assert scaling.feature_names == ["returns", "lag_1", "lag_2", "lag_5"]
    assert last.y * scaling.target_sd + scaling.target_mean == pytest.approx(
        random_walk(30)[-1]
    )


def test_train_only_scaling_does_not_leak_test_data(spark, tmp_path):
    baseline = random_walk(115)
    levels = make_level_rows(1, baseline) + make_level_rows(
        2, baseline[:95] + [5 * level for level in baseline[95:]]
    )
    scaled = jobs.train_only_scaling(
        spark, add_input_files(tmp_path, index_levels=levels)
    ).where("is_train")
    first, second = (
        scaled.where(F.col("index_id") == n).drop("index_id") for n in (1, 2)
    )
    assert first.count() == 90
    assert_identical(first, second)


def test_split_by_time_trains_on_earliest_rows(spark):
    split_df = splits.split_by_time(
        make_levels_df(spark, random_walk(15), random_walk(1)), INDEX
    )
    assert collect_in_time_order(split_df, "is_train") == [True] * 12 + [False] * 4


@pytest.mark.parametrize("share", [0.8, 0.5])
def test_split_by_quartile_applies_train_fraction_to_each_bin(spark, share):
    df = make_levels_df(spark, random_walk(403), [1] * 30 + [2, 3], [7] * 9)
    split_df = splits.split_by_quartile(df, INDEX, share)
    sizes = {
        (index_id, label_bin): (train, test)
        for index_id, label_bin, train, test in to_tuples(
            splits.count_split_rows(split_df, ["index_id", "label_bin"])
        )
    }
    assert set(sizes) == {(1, 1), (1, 2), (1, 3), (1, 4), (2, 1), (3, 1)}
    assert all(train == ceil(share * (train + test)) for train, test in sizes.values())
    holdout_df = splits.exclude_training_rows(
        split_df, splits.get_training_rows(split_df), INDEX.row_key
    )
    assert_identical(holdout_df, splits.get_holdout_rows(split_df))


def test_split_by_quartile_is_deterministic_per_seed_and_spread_over_time(spark):
    def get_train_mask(df, seed=42):
        split_df = splits.split_by_quartile(df, INDEX, seed=seed).where("index_id = 1")
        return collect_in_time_order(split_df, "is_train")

    baseline = get_train_mask(make_levels_df(spark, random_walk(800)))
    assert (
        get_train_mask(
            make_levels_df(spark, random_walk(800), random_walk(50, 1)).repartition(5)
        )
        == baseline
    )
    assert get_train_mask(make_levels_df(spark, random_walk(800)), seed=43) != baseline
    assert all(
        20 < baseline[start : start + 200].count(False) < 60
        for start in range(0, 800, 200)
    )


def test_forecast_label_leads_by_horizon_rows(spark):
    examples = datasets.build_forecast_examples(
        make_levels_df(spark, random_walk(60)), INDEX, horizon=3
    )
    assert collect_in_time_order(examples, "label") == random_walk(60)[52:]
    assert collect_in_time_order(examples, "lag_1") == random_walk(60)[48:-4]


@pytest.mark.parametrize("data", ["awkward_data", "sample_data"])
def test_approx_company_profile_is_close_to_exact_profile(spark, request, data):
    data_dir = request.getfixturevalue(data)
    prices = {}
    for _, company, _, price, _ in to_tuples(read_input(data_dir, "price_quotes")):
        prices.setdefault(company, []).append(
            price if by_hand.is_finite(price) else None
        )
    profile = feed.approx_company_profile(spark, data_dir).collect()
    assert sorted(row.company for row in profile) == sorted(set(prices) - {None})
    for company, n_rows, n_missing, low, high, approx_distinct in profile:
        valid_prices = [p for p in prices[company] if p is not None]
        exact_distinct = len(set(prices[company]))
        assert (n_rows, n_missing) == (
            len(prices[company]),
            prices[company].count(None),
        )
        assert (low, high) == (
            min(valid_prices, default=None),
            max(valid_prices, default=None),
        )
        assert abs(approx_distinct - exact_distinct) <= max(1, 0.03 * exact_distinct)
