"""Helpers for running vectorized code on size-bounded Arrow batches inside Spark tasks."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter
from tempfile import SpooledTemporaryFile
from typing import Any, Generic, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")
Batches = Iterable[pa.RecordBatch]
Columns = Sequence[Any]

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# The arrays derived from a batch of text are roughly 20 times its size.
BATCH_BYTES = 2 << 20
# Buffered task output spills to a temporary file above this size.
MAX_BUFFERED_BYTES = 16 << 20


class LazyBroadcast(Generic[T]):
    """A value built lazily from a broadcast factory function, once per Python worker, and cached across tasks."""

    def __init__(self, spark: SparkSession, build: Callable[[], T]) -> None:
        self._broadcast = spark.sparkContext.broadcast(
            {"build": cloudpickle.dumps(build)}
        )

    def get(self) -> T:
        cache = self._broadcast.value
        if "value" not in cache:
            cache["value"] = pickle.loads(cache["build"])()
            del cache["build"]
        return cache["value"]


def sanitize_text(column: str) -> Column:
    """Normalize input text for all operators: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields array-like columns in ``schema`` order."""
    _set_default_batch_bytes(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        ),
        schema,
    )


def map_batches_buffered(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Like ``map_batches``, but buffer each task's output until all its input is consumed. Use for large outputs.

    A worker cannot read while it is blocked on a write. If the socket buffers between it and the executor fill up
    in both directions, a single dropped packet can cause a deadlock.
    """
    _set_default_batch_bytes(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        with SpooledTemporaryFile(MAX_BUFFERED_BYTES) as buffer:
            with pa.ipc.new_stream(pa.PythonFile(buffer, "w"), arrow_schema) as writer:
                for columns in func(batches):
                    writer.write_batch(_to_record_batch(columns, arrow_schema))
            buffer.seek(0)
            yield from pa.ipc.open_stream(pa.PythonFile(buffer, "r"))

    return df.mapInArrow(process_partition, schema)


def with_computed_columns(
    df: DataFrame, input_col: Column, func: Callable[[pa.Array], Columns], schema: str
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func`` to ``input_col``, replacing any with the same names."""
    _set_default_batch_bytes(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    @F.arrow_udf(schema)
    def compute_struct(values: pa.Array) -> pa.Array:
        return _to_record_batch(func(values), arrow_schema).to_struct_array()

    result = compute_struct(input_col)
    return df.withColumns({name: result[name] for name in arrow_schema.names})


def iter_group_batches(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    """Yield one batch per value of the integer column ``key``. The partition must be sorted by ``key``.

    This has far less per-group overhead than ``applyInArrow``, which matters when most groups are small.
    """
    for _, group in iter_group_streams(batches, key):
        group_batches = list(group)
        yield (
            group_batches[0]
            if len(group_batches) == 1
            else pa.concat_batches(group_batches)
        )


def iter_group_streams(batches: Batches, key: str) -> Iterator[tuple[int, Batches]]:
    """Yield each value of the sorted integer column ``key`` with a lazy iterator over its batches."""

    def iter_key_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = batch[key].to_numpy()
            for start, end in pairwise([*find_run_starts(keys), len(keys)]):
                yield keys[start], batch.slice(start, end - start)

    return (
        (value, map(itemgetter(1), group))
        for value, group in groupby(iter_key_slices(), itemgetter(0))
    )


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to cumulative offsets, from 0 to the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous bytes of a string or binary array and the zero-based offsets of its values."""
    values = values.cast(pa.binary())
    _, offsets, data = values.buffers()
    value_offsets = np.frombuffer(offsets, np.int32, len(values) + 1, 4 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[value_offsets[0] : value_offsets[-1]],
        value_offsets - value_offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from the segments of ``data`` without copying them."""
    byte_offsets = (offsets * data.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)],
    )


def list_array(values: Any, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def _to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, arrow_schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)


def _set_default_batch_bytes(spark: SparkSession) -> None:
    """Set an Arrow batch byte limit suited to long texts, unless the session already has one configured."""
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
