"""Tests common to all jobs: query plan scalability, empty input and the CLI."""

import re
from unittest import mock

import pytest
from pyspark.sql import DataFrame

from sectorloom import catalog, cli
from sectorloom.plans import indicators, inputs, sectors
from sectorloom.sources import store as store_module
from sectorloom.sources.store import TableStore
from sectorloom.sources.tables import SCHEMAS
from tests.helpers import add_input_files, read_input, run_cases_concurrently


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_scalable(df: DataFrame) -> None:
    """Assert that the plan has no Cartesian products, nested loop joins or row-wise Python UDFs.

    Only partial aggregates may be shuffled to a single partition.
    """
    plan = get_physical_plan(df)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
    for exchange_child in re.findall(r"Exchange SinglePartition.*\n(.*)", plan):
        assert re.search("Aggregate.*partial_", exchange_child)


@pytest.fixture(scope="module")
def empty_data(tmp_path_factory, awkward_data):
    tables = {name: read_input(awkward_data, name)[:0] for name in SCHEMAS}
    tables["trading_days"] = read_input(awkward_data, "trading_days")
    return add_input_files(tmp_path_factory.mktemp("empty"), **tables)


@pytest.fixture(scope="module")
def runs_on_nothing(request, spark, empty_data):
    """Return each job's result on empty input, checking the plans of the result and all writes."""
    original_write = store_module._write

    def check_and_write(writer, path):
        assert_scalable(writer._df)
        original_write(writer, path)

    def run_job(name):
        result = catalog.get_jobs()[name](spark, empty_data)
        assert_scalable(result)
        return result.collect()

    with mock.patch.object(store_module, "_write", check_and_write):
        return run_cases_concurrently(request, run_job)


def test_feature_table_uses_one_shuffle_and_sort_after_deduplication(spark, tiny_data):
    plan = get_physical_plan(inputs.features(spark, tiny_data))
    assert [
        plan.count(operator) for operator in ("Exchange", "Sort [", "MapInArrow")
    ] == [2, 1, 1]


def capture_write_plans(spark, job_name, data_dir):
    with mock.patch.object(
        store_module, "_write", side_effect=store_module._write
    ) as mock_write:
        catalog.get_jobs()[job_name](spark, data_dir)
    return [get_physical_plan(call.args[0]._df) for call in mock_write.call_args_list]


@pytest.mark.parametrize(
    "name", ["ingest_price_sheets", "clean_price_sheets", "sheet_validation"]
)
def test_sheet_data_lines_are_split_once(spark, tiny_data, name):
    plans = "".join(capture_write_plans(spark, name, tiny_data))
    assert (
        len(
            re.findall(r"Generate explode\(array\(CASE WHEN Contains\(line_text", plans)
        )
        == 1
    )


def test_stream_closing_prices_has_no_python_stage(spark, tiny_data):
    plans = "".join(capture_write_plans(spark, "stream_closing_prices", tiny_data))
    assert not re.search("InArrow|Python|Pandas", plans)


def test_quotes_are_partially_aggregated_before_first_shuffle(spark, tiny_data):
    plan = get_physical_plan(inputs.load_closes(spark, tiny_data)[0])
    assert "partial_max" in plan.partition("Exchange hashpartitioning")[2]
    assert "IsNotNull(company)" in plan


def test_scan_prunes_unused_columns(spark, tiny_data):
    assert "ReadSchema: struct<company:string>" in get_physical_plan(
        sectors.sector_coverage(spark, tiny_data)
    )


def test_series_filter_is_pushed_down_to_scan(spark, tiny_data):
    filtered_df = indicators.bollinger_bands(spark, tiny_data).where("index_id = 1")
    assert "EqualTo(index_id,1)" in get_physical_plan(filtered_df)


def test_cli_runs_job_and_saves_result(spark, tmp_path, tiny_data, capsys):
    path_args = ["--data", tiny_data, "--output", str(tmp_path)]
    cli.main(["simple_moving_averages", *path_args, "--set", "lengths=[3, 7]"])
    assert TableStore(spark, tmp_path).load("result").columns == [
        "index_id",
        "trade_date",
        "ma3",
        "ma7",
    ]
    assert "ma7" in capsys.readouterr().out


def test_cli_help_lists_every_job(capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main(["--help"])
    assert set(catalog.get_jobs()) <= set(capsys.readouterr().out.split())
