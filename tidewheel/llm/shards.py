"""Sharded lookups for models too large to broadcast. Each task loads one shard and processes a stream of requests.

Model entries and requests are only a few integers each, so they are packed into blocks: rows with a ``shard``, a
``size``, and one array of that size per column. Spark reads, converts and writes arrays element by element, so arrays
that are only accessed inside tasks are stored as binary values, using the narrowest integer type that fits.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewheel.llm.batches import (
    Batches,
    Columns,
    binary_array,
    map_batches_buffered,
    get_bytes_and_offsets,
    find_run_starts,
    iter_group_streams,
)
from tidewheel.session import create_literal_table

Entries = dict[str, np.ndarray]
RequestHandler = Callable[[pa.RecordBatch], Columns]
ArrayBuilder = Callable[[np.ndarray, np.ndarray], pa.Array]
EntryFunction = Callable[[Iterable[Entries]], Iterable[Columns]]

REQUESTS_PER_TASK = 4_000_000
ENTRIES_PER_BLOCK = 250_000
ARRAY, BINARY = "array<bigint>", "binary"


def array_fields(names: Sequence[str], kind: str = ARRAY) -> str:
    return ", ".join(f"{name} {kind}" for name in names)


def block_schema(names: Sequence[str], kind: str = ARRAY) -> str:
    return f"shard bigint, size bigint, {array_fields(names, kind)}"


def array_columns(blocks: DataFrame) -> list[str]:
    return [name for name, dtype in blocks.dtypes if dtype in (ARRAY, BINARY)]


def narrow_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Encode each segment of ``values`` as binary with 1, 2, 4 or 8 bytes per entry. Segments must be non-empty."""
    magnitudes = np.maximum(
        np.maximum.reduceat(values, offsets[:-1]),
        ~np.minimum.reduceat(values, offsets[:-1]),
    )
    widths = 1 << np.digitize(magnitudes, [2**7, 2**15, 2**31])
    chunks = [pa.array([], pa.binary())]
    for start, end in pairwise([*find_run_starts(widths), len(widths)]):
        run = values[offsets[start] : offsets[end]].astype(f"i{widths[start]}")
        chunks.append(binary_array(run, offsets[start : end + 1] - offsets[start]))
    return pa.concat_arrays(chunks)


def pack_blocks(
    shards: np.ndarray,
    columns: Iterable[np.ndarray],
    build_array: ArrayBuilder = narrow_array,
) -> Columns:
    """Pack the 64-bit ``columns`` into blocks grouped by shard, preserving entry order within each shard."""
    order = shards.astype(np.min_scalar_type(shards.max(initial=0))).argsort(
        kind="stable"
    )
    offsets = np.union1d(
        find_run_starts(shards[order]),
        [*range(0, len(order), ENTRIES_PER_BLOCK), len(order)],
    )
    return (
        shards[order[offsets[:-1]]],
        np.diff(offsets),
        *(build_array(column[order], offsets) for column in columns),
    )


def unpack_blocks(batches: Sequence[pa.RecordBatch], names: Sequence[str]) -> Entries:
    """Concatenate each named column across all blocks into an int64 array."""

    def iter_chunks(name: str) -> Iterator[np.ndarray]:
        for batch in batches:
            if pa.types.is_list(batch[name].type):
                yield batch[name].flatten().to_numpy()
                continue
            data, offsets = get_bytes_and_offsets(batch[name])
            widths = np.diff(offsets) // batch["size"].to_numpy()
            for start, end in pairwise([*find_run_starts(widths), len(widths)]):
                if widths[start]:
                    yield data[offsets[start] : offsets[end]].view(f"i{widths[start]}")

    return {
        name: np.concatenate([np.empty(0, np.int64), *iter_chunks(name)])
        for name in names
    }


def map_entries(blocks: DataFrame, func: EntryFunction, schema: str) -> DataFrame:
    """Apply ``func`` to the unpacked entries of each partition, streamed one batch at a time."""
    names = array_columns(blocks)
    return map_batches_buffered(
        blocks.select("size", *names),
        lambda batches: func(unpack_blocks([batch], names) for batch in batches),
        schema,
    )


def map_shards(blocks: DataFrame, func: EntryFunction, schema: str) -> DataFrame:
    """Like ``map_entries``, but repartition by shard so that ``func`` receives one complete shard at a time."""
    names = array_columns(blocks)

    def apply_by_shard(batches: Batches) -> Iterable[Columns]:
        return func(
            unpack_blocks(list(group), names)
            for _, group in iter_group_streams(batches, "shard")
        )

    return map_batches_buffered(
        blocks.repartition("shard").sortWithinPartitions("shard"),
        apply_by_shard,
        schema,
    )


def explode_blocks(blocks: DataFrame) -> DataFrame:
    """Explode blocks into one row per entry."""
    schema = array_fields(array_columns(blocks), "bigint")
    return map_entries(
        blocks, lambda batches: (list(entries.values()) for entries in batches), schema
    )


def process_shard_requests(
    model: DataFrame,
    requests: DataFrame,
    build_handler: Callable[[Entries], RequestHandler],
    schema: str,
) -> DataFrame:
    """Build a handler for each shard of ``model`` and apply it to batches of that shard's materialized ``requests``.

    A shard with many requests is replicated across several tasks, with its request blocks hash-partitioned by
    ``origin``.
    """
    tasks_per_shard = requests.groupBy("shard").agg(
        F.ceil(F.sum("size") / REQUESTS_PER_TASK)
    )
    ranges = []
    n_tasks = 0
    names = array_columns(model)
    for shard, count in sorted(tasks_per_shard.collect()):
        ranges.append((shard, n_tasks, count))
        n_tasks += count
    # Safe to broadcast: the layout has one row per shard and was built on the driver.
    layout = F.broadcast(
        create_literal_table(
            model.sparkSession, ranges, "shard bigint, first_task int, n_tasks int"
        )
    )
    replicas = model.join(layout, "shard").withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.col("n_tasks") - 1))
    )
    salted_requests = requests.join(layout, "shard").withColumn(
        "copy", F.pmod(F.hash("origin"), "n_tasks")
    )
    combined = replicas.withColumn("is_request", F.lit(0)).unionByName(
        salted_requests.withColumn("is_request", F.lit(1)), allowMissingColumns=True
    )

    def process_partition(batches: Batches) -> Iterator[Columns]:
        shard_entries = unpack_blocks([], names)
        for is_request, blocks in iter_group_streams(batches, "is_request"):
            if is_request:
                yield from map(build_handler(shard_entries), blocks)
            else:
                shard_entries = unpack_blocks(list(blocks), names)

    partitioned = combined.repartitionById(
        max(n_tasks, 1), F.col("first_task") + F.col("copy")
    )
    return map_batches_buffered(
        partitioned.sortWithinPartitions("is_request"), process_partition, schema
    )
