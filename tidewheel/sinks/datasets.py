"""A Hive-partitioned Parquet dataset with append, compaction and deduplication support."""

import math
import uuid
from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewheel.errors import ReconciliationError
from tidewheel.functions.hashing import row_hash
from tidewheel.session import (
    configured,
    create_literal_table,
    clone_session,
    estimate_task_count,
)
from tidewheel.sinks.files import copy_files
from tidewheel.sinks.formats import (
    append_table,
    cluster_by_partition,
    overwrite_partitions,
)
from tidewheel.sources.tables import read_or_empty
from tidewheel.storage import FolderEntry, Folder, open_folder

# Spark's directory names for the null partition and for a streaming sink's metadata log.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
STREAM_METADATA_DIR = "_spark_metadata"

# Input bytes per output file when a partition is rewritten. Each file is written by one task.
TARGET_FILE_BYTES = 64 << 20

# Spark sorts a task's rows by partition before writing, unless it can keep one writer open per partition.
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
MAX_OPEN_FILES = 16

# Staging directory for rewrites, which Spark's readers ignore, and the marker files that track their state.
REWRITES_DIR = "_rewrites"
DEDUPLICATE_MARKER = "_DROP_REPEATS"
VERIFIED_MARKER = "_VERIFIED"
PUBLISHED_MARKER = "_PUBLISHED"


@dataclass(frozen=True)
class PartitionedDataset:
    """The dataset at ``path``, partitioned by the string column ``key``. Concurrent writers are not supported.

    Null and empty keys share one partition, represented as None. A dataset that does not exist yet reads as empty.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: str
    file_bytes: int = TARGET_FILE_BYTES

    @cached_property
    def _folder(self) -> Folder:
        return open_folder(self.spark, self.path)

    def _partition_folders(self) -> dict[str | None, str]:
        prefix = f"{self.key}="
        names = [
            entry.name
            for entry in self._folder.entries()
            if entry.name.startswith(prefix)
        ]
        values = [unquote(name.removeprefix(prefix)) for name in names]
        return {
            None if value == NULL_PARTITION else value: name
            for value, name in zip(values, names)
        }

    def is_same(self, other: "PartitionedDataset") -> bool:
        """Return whether both dataset paths resolve to the same directory."""
        return self._folder == other._folder

    def data_files(
        self, partitions: Collection[str | None] | None = None
    ) -> dict[str | None, list[FolderEntry]]:
        """Return the data files by partition. If ``partitions`` is given, only those directories are listed."""
        partition_files = {
            value: [
                entry
                for entry in self._folder.entries(name)
                if entry.name[len(name) + 1] not in "._"
            ]
            for value, name in self._partition_folders().items()
            if partitions is None or value in partitions
        }
        if any(
            entry.is_folder for entries in partition_files.values() for entry in entries
        ):
            raise ValueError(
                f"The partitions of {self.path} have subfolders, as the batches of a streaming job do"
            )
        return partition_files

    def newest(self, count: int) -> list[str]:
        """Return the top ``count`` partition values in descending order, using only the directory listing."""
        return sorted(filter(None, self._partition_folders()), reverse=True)[:count]

    def read(self, partitions: Collection[str | None] | None = None) -> DataFrame:
        """Read the whole dataset, or only ``partitions`` without listing the other partition directories."""
        if partitions is None:
            return read_or_empty(self.spark, self.path, self.schema)
        paths = [
            f"{self.path}/{name}"
            for value, name in self._partition_folders().items()
            if value in partitions
        ]
        if not paths:
            return create_literal_table(self.spark, [], self.schema)
        # A streaming sink's log lists its committed files, but Spark only uses it when reading the root directory.
        paths = [self.path] if self._folder.exists(STREAM_METADATA_DIR) else paths
        df = self.spark.read.load(
            paths, "parquet", self.schema, basePath=self.path
        ).selectExpr(*self.schema.names)
        partition_filter = F.col(self.key).isin(
            [value for value in partitions if value is not None]
        )
        return df.where(
            partition_filter | F.isnull(self.key)
            if None in partitions
            else partition_filter
        )

    def append(self, df: DataFrame) -> None:
        """Append ``df`` as new files, streaming rows from the shuffle. Existing files are left unchanged."""
        self.recover()
        with configured(df.sparkSession, {OPEN_FILES_SETTING: str(MAX_OPEN_FILES)}):
            append_table(self._clustered(df), self.path, [self.key])

    def load(self, table_path: str) -> None:
        """Append the Parquet table at ``table_path`` as new files, without buffering its rows in memory.

        Rows stream directly from the scan to the writers. Only a table with many partitions is shuffled first.
        """
        self.recover()
        df = _clone_session_without_write_sort(self.spark).read.parquet(table_path)
        has_few_partitions = df.select(self.key).distinct().count() < MAX_OPEN_FILES
        append_table(
            df if has_few_partitions else cluster_by_partition(df, [self.key]),
            self.path,
            [self.key],
        )

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``. Use only for data that a rerun can recompute."""
        self.recover()
        overwrite_partitions(self._clustered(df), self.path, [self.key])

    def copy_distinct(self, source: "PartitionedDataset") -> None:
        """Overwrite the partitions present in ``source`` with its distinct rows, one file per deduplication task."""
        self.recover()
        if partitions := source.data_files():
            overwrite_partitions(
                source._distinct(source._comparing_tasks(partitions)),
                self.path,
                [self.key],
            )

    def compact(self) -> list[str | None]:
        """Compact the partitions that have more than one file, and return their values."""
        self.recover()
        fragmented_partitions = [
            value for value, files in self.data_files().items() if len(files) > 1
        ]
        if fragmented_partitions:
            self._rewrite(fragmented_partitions)
        return fragmented_partitions

    def deduplicate(self, partitions: Collection[str | None] | None = None) -> None:
        """Deduplicate and compact ``partitions`` in place. Defaults to all partitions."""
        self.recover()
        self._rewrite(
            self._partition_folders() if partitions is None else partitions,
            drop_repeats=True,
        )

    def merge(self, df: DataFrame) -> list[str | None]:
        """Merge ``df`` into the dataset, deduplicate the affected partitions, and return their values."""
        self.recover()
        values = df.agg(F.collect_set(F.coalesce(self.key, F.lit("")))).first()[0]
        affected_partitions = [value or None for value in values]
        self._rewrite(affected_partitions, added=df, drop_repeats=True)
        return affected_partitions

    def recover(self) -> None:
        """Complete any rewrite that was interrupted in an earlier run. Call this before reading."""
        if self._folder.exists(STREAM_METADATA_DIR):
            raise ValueError(
                f"{self.path} belongs to a streaming job, whose log would not list changed files"
            )
        for rewrite_dir in (entry.name for entry in self._folder.entries(REWRITES_DIR)):
            if self._folder.exists(
                f"{rewrite_dir}/{VERIFIED_MARKER}"
            ) and not self._folder.exists(f"{rewrite_dir}/{PUBLISHED_MARKER}"):
                self._publish(rewrite_dir)

    def _rewrite(
        self,
        partitions: Collection[str | None],
        added: DataFrame | None = None,
        drop_repeats: bool = False,
    ) -> None:
        """Rewrite ``partitions`` from their existing rows plus ``added``, compacting to the target file size.

        Spark's partition swap is not atomic, so a crash between its two steps would lose the only copy. The existing
        files are therefore first copied to a staging directory and verified by row count. That copy is kept until
        the new files are verified too. After a crash, ``recover`` replays the swap from it.
        """
        rewrite_dir = f"{REWRITES_DIR}/{uuid.uuid4().hex}"
        staged = self._staged(rewrite_dir)
        files = self.data_files(partitions)
        copy_files(
            self.spark,
            self.path,
            [file.name for entries in files.values() for file in entries],
            rewrite_dir,
        )
        _validate_row_count(staged.read(), self.read(partitions).count())
        if added is not None:
            staged.append(added)
        if drop_repeats:
            self._folder.write(f"{rewrite_dir}/{DEDUPLICATE_MARKER}", [])
        self._folder.write(f"{rewrite_dir}/{VERIFIED_MARKER}", [])
        self._publish(rewrite_dir)
        # Delete the marker first so that a partially deleted copy is never treated as complete.
        self._folder.filesystem.delete_file(
            self._folder.locate(f"{rewrite_dir}/{VERIFIED_MARKER}")
        )
        self._folder.filesystem.delete_dir(self._folder.locate(rewrite_dir))

    def _publish(self, rewrite_dir: str) -> None:
        staged = replace(
            self._staged(rewrite_dir),
            spark=_clone_session_without_write_sort(self.spark),
        )
        if partitions := staged.data_files():
            deduplicate = self._folder.exists(f"{rewrite_dir}/{DEDUPLICATE_MARKER}")
            metrics = Observation()
            df = staged._one_task_per_file(partitions, deduplicate).observe(
                metrics, F.count("*").alias("n_rows")
            )
            overwrite_partitions(df, self.path, [self.key])
            _validate_row_count(
                self.read(partitions),
                metrics.get["n_rows"] if deduplicate else staged.read().count(),
            )
        self._folder.write(f"{rewrite_dir}/{PUBLISHED_MARKER}", [])

    def _one_task_per_file(
        self, partitions: dict[str | None, list[FolderEntry]], drop_repeats: bool
    ) -> DataFrame:
        """Repartition the rows into one task per output file, deterministically across retries.

        With ``drop_repeats``, deduplication and writing share one shuffle if a file's rows fit in one task. Otherwise
        rows are deduplicated at higher parallelism first, and then streamed through the task that writes their file.
        """
        write_tasks = {
            value: self._files_needed(files) for value, files in partitions.items()
        }
        if drop_repeats:
            dedup_tasks = self._comparing_tasks(partitions)
            df = self._distinct(dedup_tasks)
            content_hash = row_hash(self.schema.names)
            return (
                df
                if dedup_tasks == write_tasks
                else self._deal(df, content_hash, write_tasks).drop("_task")
            )
        offset_hash = F.xxhash64("_metadata.file_name", "_metadata.row_index")
        return self._deal(
            self.spark.read.schema(self.schema).parquet(self.path),
            offset_hash,
            write_tasks,
        ).drop("_task")

    def _comparing_tasks(
        self, partitions: dict[str | None, list[FolderEntry]]
    ) -> dict[str | None, int]:
        """Return the number of tasks needed to deduplicate each partition."""
        row_counts = dict(self.read().groupBy(self.key).count().collect())
        return {
            value: max(
                self._files_needed(files), estimate_task_count(row_counts.get(value, 0))
            )
            for value, files in partitions.items()
        }

    def _distinct(self, task_counts: Mapping[str | None, int]) -> DataFrame:
        """Return the distinct rows, repartitioning by row hash to colocate duplicates in one task."""
        return (
            self._deal(self.read(), row_hash(self.schema.names), task_counts)
            .distinct()
            .drop("_task")
        )

    def _deal(
        self, df: DataFrame, hash_column: Column, task_counts: Mapping[str | None, int]
    ) -> DataFrame:
        """Repartition ``df`` by a new ``_task`` ID, chosen by ``hash_column`` within each partition's task range."""
        task_ranges, n_tasks = [], 0
        for value, count in task_counts.items():
            task_ranges.append((value, n_tasks, count))
            n_tasks += count
        task_ranges_df = create_literal_table(
            self.spark, task_ranges, "_value string, _first_task int, _n_tasks int"
        )
        return (
            df.withColumn("_lot", hash_column)
            # Safe to broadcast: the lookup table is built on the driver and has one row per partition.
            .join(
                F.broadcast(task_ranges_df),
                F.col(self.key).eqNullSafe(F.col("_value")),
                "left",
            )
            .selectExpr(
                *self.schema.names, "int(_first_task + pmod(_lot, _n_tasks)) AS _task"
            )
            .repartitionById(n_tasks, F.col("_task"))
        )

    def _files_needed(self, files: list[FolderEntry]) -> int:
        return max(
            1,
            min(
                math.ceil(sum(file.size for file in files) / self.file_bytes),
                len(files),
            ),
        )

    def _staged(self, rewrite_dir: str) -> "PartitionedDataset":
        return replace(self, path=f"{self.path}/{rewrite_dir}")

    def _clustered(self, df: DataFrame) -> DataFrame:
        return cluster_by_partition(df.selectExpr(*self.schema.names), [self.key])


def _clone_session_without_write_sort(spark: SparkSession) -> SparkSession:
    """Clone the session so that tasks writing fewer than ``MAX_OPEN_FILES`` partitions skip the pre-write sort."""
    return clone_session(spark, {OPEN_FILES_SETTING: str(MAX_OPEN_FILES)})


def _validate_row_count(df: DataFrame, expected: int) -> None:
    if (actual := df.count()) != expected:
        raise ReconciliationError(
            f"A rewrite holds {actual} rows instead of {expected}"
        )
