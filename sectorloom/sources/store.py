"""Named Parquet tables in a single output folder, with atomic writes.

Each write goes to a new folder and is committed by a versioned manifest listing the table's current
folders. An interrupted job therefore leaves the previous version readable, and a read is always a
plain scan. Nothing is deleted; :meth:`TableStore.superseded` lists the folders a retention job may
remove. Each table supports only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.readwriter import DataFrameWriter
from pyspark.sql.types import StructType

from sectorloom.session import (
    configure_listing_parallelism,
    new_run_folder,
    run_concurrently,
)

# Compact this many consecutive appends into one file if their total size is below the threshold,
# so a table's folder count scales with its size rather than its age.
SMALL_APPENDS, SMALL_BYTES = 16, 2**25


class BucketSpec(NamedTuple):
    """Native Spark bucketing by ``keys``. Input partitioned to match yields one file per bucket."""

    keys: Sequence[str]
    n_buckets: int


class TableStore:
    """Read and write tables in ``folder``, which defaults to a new path under the shared folder.

    ``compression`` overrides the session's Parquet codec.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        compression: str | None = None,
    ):
        configure_listing_parallelism(spark)
        self.spark = spark
        self.compression = compression
        self.folder = str(folder).rstrip("/") if folder else new_run_folder(spark)
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.folder).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._versions: dict[str, int] = {}
        self._last_read: dict[str, tuple[int, dict]] = {}

    def save(
        self,
        name: str,
        df: DataFrame,
        *,
        partition_by: Sequence[str] = (),
        bucketing: BucketSpec | None = None,
        compression: str | None = None,
        batch: str = "",
    ) -> DataFrame:
        """Overwrite the table and read it back, which also truncates the lineage of ``df``."""
        path = self._begin(name)
        writer = self._writer(df, compression).partitionBy(*partition_by)
        if bucketing:
            with self._passing_table() as table:
                writer.bucketBy(bucketing.n_buckets, *bucketing.keys).saveAsTable(
                    table, path=path
                )
            self._commit(name, batch, df.schema, {"": path}, bucketing=bucketing)
        else:
            _write(writer, path)
            self._commit(name, batch, df.schema, {"": path})
        return self._read(df.schema, path)

    def stage(
        self, name: str, build: Callable[[], DataFrame], run_id: str, **layout
    ) -> DataFrame:
        """Load the table if ``run_id`` has already saved it; otherwise build and save it."""
        if self.is_done(name, run_id):
            return self.load(name)
        return self.save(name, build(), batch=run_id, **layout)

    def save_all(
        self, run_id: str = "", /, **tables: DataFrame
    ) -> dict[str, DataFrame]:
        """Save independent tables concurrently, each as a :meth:`stage` of the run."""
        actions = (
            partial(self.stage, name, partial(tables.get, name), run_id)
            for name in tables
        )
        return dict(zip(tables, run_concurrently(self.spark, *actions)))

    def append(self, name: str, df: DataFrame, batch: str = "") -> DataFrame:
        """Append ``df`` unless ``batch`` is already the latest commit; return the saved batch."""
        if not self.is_done(name, batch):
            folders, pending_dfs = self.locations(name), [df]
            recent_folders = folders[-SMALL_APPENDS:]
            if (
                len(recent_folders) == SMALL_APPENDS
                and self.size(*recent_folders) < SMALL_BYTES
            ):
                folders = folders[:-SMALL_APPENDS]
                pending_dfs = [self._read(df.schema, *recent_folders).coalesce(1), df]
            for pending_df in pending_dfs:
                folders.append(self._begin(name))
                _write(self._writer(pending_df), folders[-1])
            self._commit(name, batch, df.schema, dict(enumerate(folders)))
        return self._read(df.schema, self.locations(name)[-1])

    def rewrite(
        self,
        name: str,
        df: DataFrame,
        layout: str,
        parts: Collection[int],
        batch: str = "",
    ) -> None:
        """Overwrite the partitions in ``parts`` with ``df``, partitioned by ``_part``."""
        previous = self._latest(name) or {"layout": layout, "folders": {}, "bytes": {}}
        if previous.get("layout") != layout:
            raise ValueError(
                f"{name} is not partitioned by {layout}; start a new output"
            )
        path = self._begin(name)
        _write(self._writer(df.hint("rebalance", "_part")).partitionBy("_part"), path)
        new_sizes = _get_partition_sizes(self.spark, path)
        new = {part: f"{path}/_part={part}" for part in new_sizes}
        retained = {
            part: loc
            for part, loc in previous["folders"].items()
            if int(part) not in parts
        }
        sizes = {part: previous["bytes"][part] for part in retained} | new_sizes
        self._commit(
            name,
            batch,
            df.drop("_part").schema,
            retained | new,
            layout=layout,
            bytes=sizes,
        )

    def export(self, name: str, writer: DataFrameWriter) -> str:
        """Overwrite an export using the writer's format and return its folder."""
        path = self._begin(name)
        _write(writer, path)
        self._commit(name, "", StructType(), {"": path})
        return path

    def save_model(self, name: str, model: MLWritable) -> str:
        """Overwrite an MLlib model and return the folder to load it from."""
        path = self._begin(name)
        model.save(path)
        self._commit(name, "", StructType(), {"": path})
        return path

    def load(
        self,
        name: str,
        *,
        parts: Collection[int] | None = None,
        or_empty: str | None = None,
    ) -> DataFrame:
        """Load the table, optionally restricted to the partitions in ``parts``.

        If the table does not exist, return an empty DataFrame with the DDL schema ``or_empty``,
        or raise :class:`FileNotFoundError` if no schema is given.
        """
        if manifest := self._latest(name):
            return self._read(
                StructType.fromJson(manifest["schema"]), *self.locations(name, parts)
            )
        if or_empty is None:
            raise FileNotFoundError(f"no table {name} in {self.folder}")
        return self._read(StructType.fromDDL(or_empty))

    def load_bucketed(self, name: str) -> DataFrame:
        """Load the table with its saved bucketing, so joins on the bucket keys don't shuffle it."""
        manifest = self._latest(name)
        if "bucketing" not in manifest:
            return self.load(name)
        keys, n_buckets = manifest["bucketing"]
        schema_ddl = StructType.fromJson(manifest["schema"]).toNullable().toDDL()
        quoted_keys = ", ".join(f"`{key.replace('`', '``')}`" for key in keys)
        with self._passing_table() as table:
            self.spark.sql(
                f"CREATE TABLE {table} ({schema_ddl}) USING parquet "
                f"CLUSTERED BY ({quoted_keys}) INTO {n_buckets} BUCKETS LOCATION :path",
                {"path": manifest["folders"][""]},
            )
            return self.spark.table(table)

    def exists(self, name: str) -> bool:
        """Return whether the table has at least one committed write."""
        return self._exists(self._note_path(name, 1))

    def last_batch(self, name: str) -> str:
        """Return the batch ID of the latest commit, or an empty string if there is none."""
        return self._latest(name).get("batch", "")

    def is_done(self, name: str, batch: str) -> bool:
        """Return whether ``batch`` is the table's latest commit, as when a batch is replayed."""
        return bool(batch) and self.last_batch(name) == batch

    def batches(self, name: str) -> list[str]:
        """Return the IDs of all batches committed to the table, oldest first."""
        return [
            manifest["batch"] for manifest in self._notes(name) if manifest["batch"]
        ][::-1]

    def locations(self, name: str, parts: Collection[int] | None = None) -> list[str]:
        """Return the table's current folders, oldest first, optionally restricted to ``parts``."""
        entries = self._latest(name).get("folders", {}).items()
        return [loc for part, loc in entries if parts is None or int(part) in parts]

    def part_sizes(self, name: str) -> dict[int, int]:
        """Return the size in bytes of each partition of a table maintained by :meth:`rewrite`."""
        return {
            int(part): size
            for part, size in self._latest(name).get("bytes", {}).items()
        }

    def size(self, *folders: str) -> int:
        """Return the total size in bytes of the given store folders."""
        paths = map(self._hadoop_path, folders)
        return sum(self._files.getContentSummary(path).getLength() for path in paths)

    def superseded(self, name: str) -> list[str]:
        """Return previously committed folders that the latest manifest no longer references."""
        committed = {
            loc
            for manifest in self._notes(name)
            for loc in manifest["folders"].values()
        }
        return sorted(committed.difference(self.locations(name)))

    def _writer(self, df: DataFrame, compression: str | None = None) -> DataFrameWriter:
        writer = df.write.format("parquet")
        codec = compression or self.compression
        return writer.option("compression", codec) if codec else writer

    def _read(self, schema: StructType, *paths: str) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], schema.toNullable()).limit(0)
        return self.spark.read.schema(schema).parquet(*paths).to(schema.toNullable())

    @contextmanager
    def _passing_table(self) -> Iterator[str]:
        """Yield a temporary external table name for bucketing. Dropping it deletes no files."""
        table = f"sectorloom_{uuid.uuid4().hex}"
        try:
            yield table
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")

    def _begin(self, name: str) -> str:
        return (
            f"{self.folder}/{name}/{self._version(name) + 1:06d}-{uuid.uuid4().hex[:8]}"
        )

    def _commit(
        self, name: str, batch: str, schema: StructType, folders: dict, **metadata
    ) -> None:
        rel_paths = {
            part: loc.removeprefix(self.folder) for part, loc in folders.items()
        }
        manifest = {
            "batch": batch,
            "schema": schema.jsonValue(),
            "folders": rel_paths,
            **metadata,
        }
        path = self._note_path(name, self._version(name) + 1)
        temp_path = self._hadoop_path(f"{path}.{uuid.uuid4().hex[:8]}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(manifest).encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._hadoop_path(path)):
            raise OSError(f"could not write {path}")

    def _latest(self, name: str) -> dict:
        version = self._version(name)
        cached = self._last_read.get(name, (0, {}))
        if cached[0] != version:
            cached = self._last_read[name] = version, self._note(name, version)
        return cached[1]

    def _notes(self, name: str) -> Iterator[dict]:
        return (
            self._note(name, version) for version in range(self._version(name), 0, -1)
        )

    def _note(self, name: str, version: int) -> dict:
        stream = self._files.open(self._hadoop_path(self._note_path(name, version)))
        try:
            manifest = json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()
        return manifest | {
            "folders": {k: self.folder + v for k, v in manifest["folders"].items()}
        }

    def _version(self, name: str) -> int:
        """Find the latest manifest version by exponential search from the cached version."""
        version, step = self._versions.get(name, 0), 1
        while step:
            if self._exists(self._note_path(name, version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        self._versions[name] = version
        return version

    def _note_path(self, name: str, version: int) -> str:
        return f"{self.folder}/{name}/{version:06d}.json"

    def _exists(self, path: str) -> bool:
        return self._files.exists(self._hadoop_path(path))


def _get_partition_sizes(spark: SparkSession, path: str) -> dict[str, int]:
    """Return each partition's size in bytes, using Spark to list the folders in parallel."""
    files = spark.read.format("binaryFile").load(path)
    sizes = (
        files.groupBy("_part").sum("length").collect()
        if "_part" in files.columns
        else []
    )
    return {str(part): size for part, size in sorted(sizes)}


def _write(writer: DataFrameWriter, path: str) -> None:
    writer.mode("errorifexists").save(path)
