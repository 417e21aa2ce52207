"""Spark session setup, shared scratch storage and job execution helpers."""

import atexit
import math
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import Context, ContextVar, copy_context
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidewheel.storage import open_folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 10
# Each row group is read by one task, and at Parquet's default size it can hold millions of highly compressible rows.
ROW_GROUP_LIMIT = "parquet.block.row.count.limit"
ROWS_PER_GROUP = 200_000
# Spark sizes tasks by compressed bytes, but highly compressible rows take 30x as much space when compared in memory.
ROWS_PER_TASK = 400_000

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming state may exceed executor memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Streaming queries and jobs with many small steps frequently reuse the same generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_scratch_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit ``master`` when running under ``spark-submit``."""
    builder = SparkSession.builder.appName("tidewheel").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create a session with the config of ``spark`` overridden by ``settings``, without affecting concurrent jobs."""
    session = spark.newSession()
    for name, value in {
        **spark.conf.getAll,
        **settings,
    }.items() - session.conf.getAll.items():
        session.conf.set(name, value)
    return session


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``settings`` to the session. Use this for DataFrames already bound to it."""
    original_conf = spark.conf.getAll
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name in settings:
            if name in original_conf:
                spark.conf.set(name, original_conf[name])
            else:
                spark.conf.unset(name)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver process."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def make_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under ``spark.checkpoint.dir``, which is shared by all executors and survives their loss.

    The setting is optional only in local mode, which falls back to a temporary directory that is deleted on
    process exit.
    """
    name = f"{label}-{uuid.uuid4().hex[:12]}"
    if scope_path := _scratch_scope.get():
        return f"{scope_path}/{name}"
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        temp_dir = tempfile.TemporaryDirectory(
            prefix="tidewheel-", ignore_cleanup_errors=True
        )
        atexit.register(temp_dir.cleanup)
        sc.setCheckpointDir(temp_dir.name)
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/tidewheel-{sc.applicationId}/{name}"


def make_scratch_name(label: str) -> str:
    """Return a unique name for a scratch table or database, avoiding collisions with existing catalog objects."""
    return f"scratch_{label}_{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Context]:
    """Delete the block's scratch data on exit. All results must be written before the block ends.

    Scratch data created in the yielded context is stored outside this scope and is retained.
    """
    path = make_scratch_path(spark, "scope")
    outer_context = copy_context()
    folder = open_folder(spark, path)
    folder.create()
    token = _scratch_scope.set(path)
    try:
        yield outer_context
    finally:
        _scratch_scope.reset(token)
        folder.filesystem.delete_dir(folder.base)


def materialize(
    df: DataFrame,
    label: str,
    partition_by: Sequence[str] = (),
    rows_per_group: int = ROWS_PER_GROUP,
) -> DataFrame:
    """Write ``df`` to scratch storage as Parquet and read it back.

    This truncates the lineage, survives executor loss, and gives the planner accurate size statistics.
    """
    path = make_scratch_path(df.sparkSession, label)
    df.write.option(ROW_GROUP_LIMIT, rows_per_group).partitionBy(*partition_by).parquet(
        path
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_default_task_count(spark: SparkSession) -> int:
    """Return the task count to use when input size is a poor predictor of compute cost."""
    cores = spark.sparkContext.defaultParallelism
    # A cluster may still be scaling up, so its current core count is only a lower bound.
    return cores if is_local_mode(spark) else max(cores, get_shuffle_partitions(spark))


def estimate_task_count(n_rows: int) -> int:
    """Estimate the number of tasks needed to hold ``n_rows`` in memory, e.g. for deduplication."""
    return max(1, math.ceil(n_rows / ROWS_PER_TASK))


def repartition_by_row_count(df: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Repartition by ``keys`` into enough partitions to use all cores and fit up to ``n_rows`` in memory."""
    return df.repartition(
        max(
            df.sparkSession.sparkContext.defaultParallelism, estimate_task_count(n_rows)
        ),
        *keys,
    )


def repartition_small_scan(
    df: DataFrame, *keys: str, splits_are_even: bool = False
) -> DataFrame:
    """Repartition a scan with few splits across all cores before expensive per-row work; larger scans are unchanged.

    Spark divides a mid-sized input into one split per core, but with large row groups most splits are empty.
    One split per core is therefore enough only if they are known to be balanced, as with ``materialize`` output.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    min_partitions = cores if splits_are_even else cores + 1
    return (
        df
        if df.rdd.getNumPartitions() >= min_partitions
        else df.repartition(cores, *keys)
    )


def create_literal_table(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame of config or plan rows that Spark can read without starting Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_for_side_effects(df: DataFrame) -> None:
    """Evaluate ``df`` for its side effects and discard the output."""
    df.write.format("noop").mode("append").save()


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], Any]]
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order.

    All actions finish before the first failure is raised, so none is left writing in the background.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        targets = [inheritable_thread_target(spark)(action) for action in actions]
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]
