"""Run a job's Structured Streaming query."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from sectorloom.session import SHUFFLE_PARTITIONS_KEY, get_task_count
from sectorloom.sources.store import TableStore

# State is never evicted, so it must be stored on disk. Explicit session settings take precedence.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def distinct(rows: DataFrame) -> DataFrame:
    """Drop exact duplicates. Map-side deduplication keeps heavily repeated rows from causing skew."""
    return rows.distinct()


def run(
    stream: DataFrame,
    store: TableStore,
    staging_table: str,
    write_batch: Callable[[DataFrame, str], object],
    *,
    reduce: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    every: str | None = None,
) -> None:
    """Run the stream, calling ``write_batch(rows, batch_id)`` for each micro-batch.

    ``every`` is the trigger interval; without it, the query stops after processing the available
    input. Each micro-batch is computed once, passed through ``reduce`` and saved as
    ``staging_table``; ``write_batch`` receives the staged rows.

    A micro-batch replayed after a restart has the same rows and ``batch_id``, and the store skips
    writes already committed under that ID. This gives exactly-once semantics.
    """

    def process_batch(rows: DataFrame, epoch_id: int) -> None:
        batch_id = f"stream-{epoch_id}"
        if store.is_done(staging_table, batch_id):
            # The write will be skipped, but state advances only if the rows are computed.
            rows.write.format("noop").mode("append").save()
        write_batch(
            store.stage(staging_table, lambda: reduce(rows), batch_id), batch_id
        )

    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{store.folder}/_checkpoints/{staging_table}")
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .foreachBatch(process_batch)
    )
    shuffle_settings = {SHUFFLE_PARTITIONS_KEY: str(get_task_count(store.spark))}
    with _apply_default_settings(
        store.spark, ROCKSDB_STATE_SETTINGS | shuffle_settings
    ):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session settings; a query copies them when it starts."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
