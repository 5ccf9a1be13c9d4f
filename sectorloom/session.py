"""Spark session setup and helpers for cluster configuration and parallelism."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Jobs and micro-batches share many stages; the default cache size evicts their compiled code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the call site of every column expression slows down building a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # With glibc, let Python workers reuse temporary array memory instead of releasing it to the OS.
    "spark.executorEnv.MALLOC_MMAP_THRESHOLD_": str(2**25),
    "spark.executorEnv.MALLOC_TRIM_THRESHOLD_": str(2**26),
}


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the project defaults. Job results do not depend on them."""
    builder = SparkSession.builder.appName("sectorloom")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()
    if _is_local(spark) and spark.conf.get(SHUFFLE_PARTITIONS_KEY, None) is None:
        spark.conf.set(SHUFFLE_PARTITIONS_KEY, get_task_count(spark))
    return spark


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, which all executors share and which survives executor loss."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="sectorloom-"))
    return sc.getCheckpointDir()


def new_run_folder(spark: SparkSession) -> str:
    """Return a unique path for a run under the shared folder."""
    return f"{get_shared_folder(spark)}/sectorloom/{uuid.uuid4().hex}"


def get_task_count(spark: SparkSession, waves: int = 1) -> int:
    """Return the shuffle partition count, with a minimum of ``waves`` tasks per core.

    In local mode, Spark's default of 200 applies only if it is set explicitly.
    """
    shuffle_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    ) or spark.conf.get(SHUFFLE_PARTITIONS_KEY, "1" if _is_local(spark) else "200")
    return max(int(shuffle_partitions), waves * spark.sparkContext.defaultParallelism)


def configure_listing_parallelism(spark: SparkSession) -> None:
    """Set partition discovery parallelism to two tasks per core, unless already configured.

    By default Spark launches one task per folder, up to 10,000. That overhead far exceeds the
    listing itself and is incurred every time a table is opened.
    """
    if spark.conf.get(LISTING_PARALLELISM_KEY, None) is None:
        spark.conf.set(
            LISTING_PARALLELISM_KEY, 2 * spark.sparkContext.defaultParallelism
        )


def repartition_across_cores(
    df: DataFrame, keys: Sequence[str], waves: int = 1
) -> DataFrame:
    """Repartition by ``keys`` across all cores before a compute-heavy stage.

    Adaptive query execution sizes partitions by bytes alone and would leave most of the cluster
    idle. Windows and joins on the same keys reuse this shuffle, and Spark eliminates a redundant
    repartition. Increase ``waves`` to mitigate task skew.
    """
    return df.repartition(get_task_count(df.sparkSession, waves), *keys)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently so straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
