"""Write explicitly named files from Spark tasks.

Writes are atomic and idempotent: a file gets its final name only once it is complete, and a retried task writes
the same bytes. Failures and reruns therefore leave one complete file per name.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewheel.functions.csv_fields import quote_field
from tidewheel.operators.columns import quoted
from tidewheel.session import (
    create_literal_table,
    run_for_side_effects,
    get_default_task_count,
)
from tidewheel.sinks.formats import overwrite_json_lines
from tidewheel.sources.tables import read_json
from tidewheel.storage import Folder, open_folder


def write_files(files: DataFrame, path: str, content: Column | str) -> None:
    """Write each row's ``content`` to its ``file_path`` under ``path``."""
    folder = open_folder(files.sparkSession, path)
    with folder.staging_area() as staging:

        def write_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for name, value in zip(
                    batch["file_path"].to_pylist(), batch["content"]
                ):
                    folder.publish(folder.stage([value.as_buffer()], staging), name)
            return iter(())

        run_for_side_effects(
            _select_path_and_bytes(files, content).mapInArrow(
                write_batches, "file_path string"
            )
        )


def copy_files(
    spark: SparkSession, path: str, names: Sequence[str], subfolder: str
) -> None:
    """Copy the files ``names`` under ``path`` into its ``subfolder``, byte for byte and in parallel."""
    folder = open_folder(spark, path)

    def copy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in chain.from_iterable(batch["name"].to_pylist() for batch in batches):
            folder.write(f"{subfolder}/{name}", folder.chunks(name))
        return iter(())

    files_df = create_literal_table(spark, [(name,) for name in names], "name string")
    run_for_side_effects(
        files_df.repartition(get_default_task_count(spark), "name").mapInArrow(
            copy, files_df.schema
        )
    )


def write_documents(
    chunks_df: DataFrame,
    path: str,
    order_by: Sequence[Column | str],
    content: Column | str,
) -> None:
    """Write one file per ``file_path`` under ``path``, concatenating its rows' ``content`` sorted by ``order_by``.

    No document has to fit in memory or be sorted by a single task. The chunks are range-partitioned evenly, and each
    task streams its partition to files. Only a partition's first and last documents can span other partitions, so
    those are staged as part files and concatenated in a second stage.
    """
    spark = chunks_df.sparkSession
    folder = open_folder(spark, path)
    with folder.staging_area() as staging:
        run_for_side_effects(
            _select_path_and_bytes(chunks_df.orderBy("file_path", *order_by), content)
            .mapInArrow(
                partial(_write_partition, folder, staging),
                "file_path string, slice_no bigint, staged string",
            )
            .repartition(spark.sparkContext.defaultParallelism, "file_path")
            .sortWithinPartitions("file_path", "slice_no")
            .mapInArrow(
                partial(_concatenate_parts, folder, staging), "file_path string"
            )
        )


def write_lines(
    df: DataFrame,
    file_path: str,
    order_by: Sequence[str],
    line: Column,
    before: Column | str = "",
    after: str = "",
) -> None:
    """Write a single text file: ``before``, one ``line`` per row sorted by ``order_by``, then ``after``."""
    path, _, name = file_path.rpartition("/")
    header_footer = F.explode(
        F.create_map(F.lit(0), F.lit(before), F.lit(2), F.lit(after))
    ).alias("_rank", "_text")
    lines_df = df.select(
        F.lit(1).alias("_rank"), F.concat(line, F.lit("\n")).alias("_text"), *order_by
    )
    chunks_df = lines_df.unionByName(
        df.sparkSession.range(0, 1, 1, 1).select(header_footer),
        allowMissingColumns=True,
    )
    write_documents(
        chunks_df.withColumn("file_path", F.lit(name)),
        path or ".",
        ["_rank", *order_by],
        "_text",
    )


def write_csv_file(
    df: DataFrame,
    file_path: str,
    order_by: Sequence[str],
    columns: Sequence[str],
    rest: Column | None = None,
) -> None:
    """Write ``columns`` as a single sorted CSV file with a header. ``rest`` is raw CSV appended to each record."""
    header = F.concat_ws(",", *[quote_field(F.lit(name)) for name in columns])
    line = F.concat_ws(
        ",",
        *[quote_field(F.col(quoted(name)).cast("string")) for name in columns],
        F.lit(rest),
    )
    write_lines(df, file_path, order_by, line, before=F.concat(header, F.lit("\n")))


def write_json_array(df: DataFrame, file_path: str) -> None:
    """Write a column of distinct, non-null strings as a sorted JSON array with one element per line."""
    df = df.toDF("value")
    separator = F.when(
        F.col("value") == df.agg(F.min("value")).scalar(), " "
    ).otherwise(",")
    json_value = F.regexp_extract(F.to_json(F.array("value")), r"(?s)^\[(.*)\]\z", 1)
    write_lines(
        df,
        file_path,
        ["value"],
        F.concat(separator, json_value),
        before="[\n",
        after="]\n",
    )


def overwrite_text_files(
    lines_df: DataFrame, path: str, order_by: Sequence[str], file_name: str
) -> None:
    """Overwrite ``path`` with a text table that has one file, ``key=<key>/<file_name>``, per ``key`` in ``lines_df``.

    Keys must be safe as directory names. One task writes all ``line`` values for a key, sorted by ``order_by``. Spark
    overwrites the whole table, so no stale files remain. The new part files are then renamed to ``file_name``.
    """
    spark = lines_df.sparkSession
    keys_df = lines_df.select("key").distinct()
    sorted_df = (
        lines_df.where("line IS NOT NULL")
        .repartition("key")
        .sortWithinPartitions("key", *order_by)
    )
    writer = sorted_df.select("key", "line").write.options(
        partitionOverwriteMode="static", maxRecordsPerFile=0
    )
    writer.mode("overwrite").partitionBy("key").text(path)
    folder = open_folder(spark, path)

    def rename(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for subfolder in (
            f"key={key}" for batch in batches for key in batch["key"].to_pylist()
        ):
            parts = [
                file.name
                for file in folder.entries(subfolder)
                if file.name.startswith(f"{subfolder}/part-")
            ]
            if parts:
                folder.publish(*parts, f"{subfolder}/{file_name}")
            elif not folder.exists(f"{subfolder}/{file_name}"):
                folder.write(f"{subfolder}/{file_name}", [])
        return iter(())

    run_for_side_effects(
        keys_df.repartition(get_default_task_count(spark), "key").mapInArrow(
            rename, keys_df.schema
        )
    )


def write_manifest(manifest_df: DataFrame, path: str) -> DataFrame:
    """Overwrite the JSON manifest under ``path`` and read it back.

    Files from earlier runs are overwritten but never deleted, so the manifest identifies which ones are current.
    """
    overwrite_json_lines(manifest_df, f"{path}/manifest")
    return read_json(manifest_df.sparkSession, f"{path}/manifest", manifest_df.schema)


def _select_path_and_bytes(df: DataFrame, content: Column | str) -> DataFrame:
    content_column = F.col(content) if isinstance(content, str) else content
    return df.select(
        "file_path",
        F.coalesce(content_column.cast("binary"), F.lit(b"")).alias("content"),
    )


def _write_partition(
    folder: Folder, staging: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Publish all but the first and last documents of a partition, and yield those two as staged parts."""
    partition_id = TaskContext.get().partitionId()
    parts = []
    for name, chunks in groupby(
        chain.from_iterable(map(_iter_file_chunks, batches)), key=itemgetter(0)
    ):
        if len(parts) == 2:
            complete_file = parts.pop()
            folder.publish(complete_file["staged"], complete_file["file_path"])
        staged_path = folder.stage(map(itemgetter(1), chunks), staging)
        parts.append(
            {"file_path": name, "slice_no": partition_id, "staged": staged_path}
        )
    if parts:
        yield pa.RecordBatch.from_pylist(parts)


def _concatenate_parts(
    folder: Folder, staging: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Concatenate and publish each file's parts. They are copied, not moved, so a retried task can reread them."""
    rows = chain.from_iterable(batch.to_pylist() for batch in batches)
    for name, parts in groupby(rows, key=itemgetter("file_path")):
        chunks = chain.from_iterable(folder.chunks(part["staged"]) for part in parts)
        folder.publish(folder.stage(chunks, staging), name)
    return iter(())


def _iter_file_chunks(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.Buffer]]:
    """Return the path and concatenated content of each run of consecutive rows with the same ``file_path``."""
    path_runs = pc.run_end_encode(batch["file_path"])
    grouped = pa.ListArray.from_arrays(
        [0, *path_runs.run_ends.to_pylist()], batch["content"]
    )
    chunks = pc.binary_join(grouped, pa.scalar(b"", batch["content"].type))
    return zip(path_runs.values.to_pylist(), (chunk.as_buffer() for chunk in chunks))
