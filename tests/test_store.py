"""Tests for TableStore: overwrite, append, upsert and recovery from failed writes."""

from datetime import date
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sectorloom import session
from sectorloom.sources.store import TableStore
from tests.helpers import assert_identical, make_df


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, tmp_path)


@pytest.fixture
def rows(spark):
    return lambda **values: make_df(spark, values.items(), "key string, value int")


def test_save_replaces_table_and_retains_superseded_files(store, rows):
    store.save("t", rows(a=1))
    store.save("t", rows(b=2))
    assert_identical(store.load("t"), [("b", 2)])
    assert [Path(folder).exists() for folder in store.superseded("t")] == [True]


def test_save_can_overwrite_its_source_table(store, rows):
    store.save("t", rows(a=1))
    store.save("t", store.load("t").withColumn("value", F.col("value") + 1))
    assert_identical(store.load("t"), [("a", 2)])


def test_partitioned_tables_preserve_schema_even_when_empty(store, rows):
    assert_identical(
        store.save("t", rows(**{"007": 1}), partition_by=["key"]), [("007", 1)]
    )
    store.save("t", rows(), partition_by=["key"])
    assert store.load("t").dtypes == rows().dtypes
    assert store.load("t").isEmpty()


def test_small_appends_are_compacted_and_reads_skip_older_commits(
    store, rows, monkeypatch
):
    monkeypatch.setattr("sectorloom.sources.store.SMALL_APPENDS", 3)
    for n in range(8):
        assert_identical(store.append("t", rows(a=n), f"batch {n}"), [("a", n)])
        assert len(store.locations("t")) <= 3
    monkeypatch.setattr("sectorloom.sources.store.SMALL_BYTES", 1)
    locations_before = store.locations("t")
    other_store = TableStore(store.spark, store.folder)
    for n, writer in enumerate([store, store, other_store], start=8):
        writer.append("t", rows(a=n))
    assert other_store.locations("t")[:-3] == locations_before

    with mock.patch.object(
        store, "_note_path", side_effect=store._note_path
    ) as mock_commit_path:
        assert_identical(store.load("t"), [("a", n) for n in range(11)])
    assert min(call.args[1] for call in mock_commit_path.call_args_list) == 11
    with mock.patch.object(store, "_note") as mock_read_commit:
        assert store.locations("t") == other_store.locations("t")
    mock_read_commit.assert_not_called()


def test_append_is_idempotent_for_named_batches(store, rows):
    store.append("t", rows(a=1), "2024/05: [late]")
    assert_identical(store.append("t", rows(a=9), "2024/05: [late]"), [("a", 1)])
    store.append("t", rows(a=1))
    assert_identical(store.load("t"), [("a", 1)] * 2)


def test_append_metadata_lookups_do_not_grow_with_batch_history(spark, store, rows):
    def count_file_lookups(table_store):
        with mock.patch.object(
            TableStore, "_exists", autospec=True, side_effect=TableStore._exists
        ) as mock_exists:
            table_store.append("t", rows(a=1), "new")
        return mock_exists.call_count

    counts = []
    for n_batches in (2, 300):
        for n in range(n_batches):
            store._commit("t", str(n), StructType(), {})
        counts.append(count_file_lookups(store))
    assert counts[0] == counts[1]
    assert count_file_lookups(TableStore(spark, store.folder)) < 40


def test_staged_table_is_reused_only_by_same_named_run(store, rows):
    store.stage("t", lambda: rows(a=1), "one")
    assert_identical(store.stage("t", lambda: rows(a=2), "one"), [("a", 1)])
    assert_identical(store.stage("t", lambda: rows(a=3), "two"), [("a", 3)])
    store.stage("t", lambda: rows(a=4), "")
    assert_identical(store.stage("t", lambda: rows(a=5), ""), [("a", 5)])


def test_load_missing_table_raises_without_fallback_schema(store):
    assert store.load("t", or_empty="key string").collect() == []
    with pytest.raises(FileNotFoundError):
        store.load("t")


def test_stores_default_to_unique_paths_under_shared_folder(spark):
    first = TableStore(spark)
    second = TableStore(spark)
    assert first.folder != second.folder
    assert first.folder.startswith(session.get_shared_folder(spark))


def test_cluster_requires_configured_shared_folder(spark, monkeypatch):
    monkeypatch.setattr(session, "CHECKPOINT_SETTING", "spark.unset.for.this.test")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        TableStore(spark)


def test_task_count_respects_session_config_and_covers_all_cores(spark, setting):
    cores = spark.sparkContext.defaultParallelism
    setting("spark.sql.shuffle.partitions", 1)
    assert session.get_task_count(spark, waves=3) == 3 * cores
    setting("spark.sql.adaptive.coalescePartitions.initialPartitionNum", 50_000)
    assert session.get_task_count(spark) == 50_000


def test_file_listing_parallelism_is_capped_for_many_partitions(spark, store):
    sc = spark.sparkContext
    n_partitions = 2 * sc.defaultParallelism + 40
    store.rewrite(
        "t", spark.range(n_partitions).withColumn("_part", F.col("id")), "id", []
    )
    sc.setLocalProperty("spark.jobGroup.id", "opening")
    try:
        df = store.load("t")
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert df.count() == n_partitions
    tracker = sc.statusTracker()
    (listing_job_id,) = tracker.getJobIdsForGroup("opening")
    (stage_id,) = tracker.getJobInfo(listing_job_id).stageIds
    assert tracker.getStageInfo(stage_id).numTasks == 2 * sc.defaultParallelism


def test_store_preserves_configured_listing_parallelism(spark, tmp_path, setting):
    setting(session.LISTING_PARALLELISM_KEY, 3)
    TableStore(spark, tmp_path)
    assert spark.conf.get(session.LISTING_PARALLELISM_KEY) == "3"
