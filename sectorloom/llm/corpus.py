"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorloom.session import new_run_folder, get_task_count
from sectorloom.sources.store import TableStore

# Per-row overhead added to the text size, so blocks of empty texts are also bounded.
ROW_BYTES = 64

MAX_BLOCKS_PER_TASK = 32

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8_000_000


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already sets a limit.

    The JVM and Python each hold several off-heap copies of a batch. The size does not affect results.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def sanitize_text(text_col: str = "text") -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return F.coalesce(F.make_valid_utf8(F.col(text_col).cast("string")), F.lit(""))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def is_held_out(n_folds: int) -> Column:
    """Return true for documents in the holdout fold: one of ``n_folds``, never used for training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds == 0


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Drop null ids and deduplicate by ``doc_id``, keeping the row whose text sorts last.

    Texts are shuffled only if an id-only scan finds duplicates.
    """
    docs = docs.where(F.col("doc_id").isNotNull())
    if docs.groupBy("doc_id").count().where(F.col("count") > 1).isEmpty():
        return docs
    keyed_df = docs.select(
        "doc_id", sanitize_text().alias("text"), F.struct("*").alias("row")
    )
    return (
        keyed_df.groupBy("doc_id")
        .agg(F.max_by("row", "text").alias("row"))
        .select("row.*")
    )


def estimate_block_count(docs: DataFrame, block_bytes: int) -> int:
    """Estimate how many blocks of about ``block_bytes`` the texts need, with a minimum of one."""
    total_bytes = docs.agg(
        F.sum(F.zeroifnull(F.octet_length("text")) + ROW_BYTES)
    ).first()[0]
    return math.ceil((total_bytes or 1) / block_bytes)


def assign_blocks(docs: DataFrame, n_blocks: int) -> DataFrame:
    """Assign each document a ``block`` by hashing its id, then apply :func:`repartition_by_block`.

    Ids are unique, so no single source or duplicate cluster can skew a block.
    """
    block_id = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(n_blocks)).cast(
        "int"
    )
    return repartition_by_block(docs.withColumn("block", block_id), n_blocks)


def repartition_by_block(
    df: DataFrame, n_blocks: int, block_col: str = "block"
) -> DataFrame:
    """Distribute whole blocks evenly across partitions, which hash partitioning would not do."""
    blocks_per_task = min(
        max(n_blocks // get_task_count(df.sparkSession), 1), MAX_BLOCKS_PER_TASK
    )
    return df.repartitionById(math.ceil(n_blocks / blocks_per_task), block_col)


def materialize(df: DataFrame) -> DataFrame:
    """Save ``df`` as a table in shared storage, so it survives executor loss.

    The table is kept because operator results read from it. Use :func:`scratch` for temporary tables.
    """
    return TableStore(df.sparkSession).save("rows", df)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[TableStore]:
    """Yield a store for temporary tables, creating its directory on entry and deleting it on exit."""
    temp_dir = new_run_folder(spark)
    path = spark._jvm.org.apache.hadoop.fs.Path(temp_dir)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    fs.mkdirs(path)
    try:
        yield TableStore(spark, temp_dir)
    finally:
        fs.delete(path, True)
