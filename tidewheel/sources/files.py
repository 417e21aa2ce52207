"""List, read and parse whole files in Spark tasks."""

import io
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from itertools import chain, islice
from typing import Any, BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StructType

from tidewheel.errors import DamagedFileError
from tidewheel.session import (
    materialize,
    repartition_small_scan,
    get_default_task_count,
)
from tidewheel.storage import FolderEntry, Folder, open_folder

Parser = Callable[[BinaryIO], Iterator[dict[str, Any]]]

LISTING_SCHEMA = "file_path string, file_size bigint, modified_ns bigint"
READ_BUFFER_BYTES = 1 << 18
CONTENT_BYTES_PER_BATCH = 32 << 20


@dataclass(frozen=True)
class FileSet:
    """Files identified by ``file_path``. Content comes from ``folder`` if set, otherwise from ``file_bytes``."""

    files: DataFrame
    folder: Folder | None = None

    def where(self, condition: Column | str) -> "FileSet":
        return replace(self, files=self.files.where(condition))

    def parse(
        self,
        parser: Parser,
        columns: str,
        batch_size: int = 10_000,
        partition_by: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Run ``parser`` on each file and return its rows as ``file_path``, ``columns`` and a null ``error``.

        Each file is read once, by one task that buffers about ``batch_size`` rows. The result is materialized in
        row groups of that size, so the rows of a large file can be processed in parallel. A corrupt file produces a
        single ``error`` row and no data rows, wherever the corruption occurs. Parsers report corruption by raising
        ``DamagedFileError``, and can isolate it to one part of the file with ``capture_parse_errors``.
        """
        schema = StructType.fromDDL(
            f"file_path string, {columns}, error string, _part int, _retracts boolean"
        )
        arrow_schema = to_arrow_schema(schema)
        folder = self.folder
        partition_by = dict(partition_by or {})

        def parse_file(file: dict[str, Any]) -> Iterator[dict[str, Any]]:
            raw = (
                folder.open(file["file_path"])
                if folder
                else io.BytesIO(file["file_bytes"])
            )
            with io.BufferedReader(raw, READ_BUFFER_BYTES) as stream:
                for row in capture_parse_errors(parser(stream), batch_size):
                    yield {"file_path": file["file_path"], **row}

        def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for file_batch in batches:
                rows = chain.from_iterable(map(parse_file, file_batch.to_pylist()))
                for batch in _prefetch_batches(rows, batch_size):
                    yield pa.RecordBatch.from_pylist(batch, arrow_schema)

        if folder:
            files_df = self._dealt_out(self.files.select("file_path"))
        else:
            files_df = repartition_small_scan(
                self.files.select("file_path", "file_bytes"), "file_path"
            )
        retractions = Observation()
        parsed_df = files_df.mapInArrow(parse_files, schema).observe(
            retractions, F.count_if("_retracts").alias("n_files")
        )
        stored_df = materialize(
            parsed_df.withColumns(partition_by),
            "parsed-files",
            list(partition_by),
            batch_size,
        )
        if retractions.get["n_files"]:
            corrupt_df = materialize(
                stored_df.where("_retracts").select("file_path", "_part"),
                "damaged-parts",
            )
            stored_df = stored_df.join(
                corrupt_df, corrupt_df.columns, "left_anti"
            ).unionByName(stored_df.where("_retracts"))
        return stored_df.drop("_part", "_retracts")

    def with_content(self, path_column: str = "file_path") -> DataFrame:
        """Return the rows with each file's full content in ``file_bytes``."""
        folder = self.folder
        if folder is None:
            return self.files

        def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                contents, buffered_bytes = [], 0
                for end, name in enumerate(batch[path_column].to_pylist(), start=1):
                    contents.append(folder.read(name))
                    buffered_bytes += len(contents[-1])
                    if buffered_bytes >= CONTENT_BYTES_PER_BATCH or end == len(batch):
                        rows = batch.slice(end - len(contents), len(contents))
                        yield rows.append_column(
                            "file_bytes", pa.array(contents, pa.binary())
                        )
                        contents, buffered_bytes = [], 0

        schema = StructType(list(self.files.schema)).add("file_bytes", BinaryType())
        return self._dealt_out(self.files).mapInArrow(read_files, schema)

    @staticmethod
    def _dealt_out(files_df: DataFrame) -> DataFrame:
        return files_df.repartition(
            get_default_task_count(files_df.sparkSession), "file_path"
        )


def list_files(spark: SparkSession, path: str, recursive: bool = True) -> FileSet:
    """List the files under ``path`` with their relative ``file_path``, ``file_size`` and ``modified_ns``.

    Unlike Spark's file readers, this includes zero-byte files and names that start with ``.`` or ``_``. Top-level
    directories are listed in parallel, and their subtrees are then redistributed and listed in parallel too.
    """
    folder = open_folder(spark, path)
    if not folder.exists():
        raise FileNotFoundError(path)

    def expand_folders(df: DataFrame, all_levels: bool) -> DataFrame:
        def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(batch["file_size"].is_valid())
                for name in (
                    batch["file_path"].filter(batch["file_size"].is_null()).to_pylist()
                ):
                    yield _build_listing_batch(folder.entries(name, all_levels))

        return df.repartition(get_default_task_count(spark), "file_path").mapInArrow(
            list_folders, LISTING_SCHEMA
        )

    entries_df = spark.range(0, 1, 1, 1).mapInArrow(
        lambda _: iter([_build_listing_batch(folder.entries())]), LISTING_SCHEMA
    )
    if recursive:
        entries_df = expand_folders(
            expand_folders(entries_df, all_levels=False), all_levels=True
        )
    return FileSet(entries_df.where("file_size IS NOT NULL"), folder)


def with_file_text(
    df: DataFrame, path: str, output_column: str, path_column: str = "file_path"
) -> DataFrame:
    """Add ``output_column`` with the text of the file at each row's ``path_column``, relative to ``path``."""
    files_df = FileSet(df, open_folder(df.sparkSession, path)).with_content(path_column)
    return files_df.withColumn(
        output_column, files_df["file_bytes"].cast("string")
    ).drop("file_bytes")


def with_file_size(df: DataFrame, path: str) -> DataFrame:
    """Add ``file_size``, the size in bytes of the file at each row's ``file_path``, relative to ``path``."""
    return df.join(
        list_files(df.sparkSession, path).files.drop("modified_ns"), "file_path", "left"
    )


def capture_parse_errors(
    rows: Iterator[dict], max_held: int, part_no: int = 0
) -> Iterator[dict]:
    """Yield the rows of one part of a file, ending with an error row if the part is corrupt.

    The first ``max_held`` rows are buffered, so rows only need retracting if corruption occurs later in a large part.
    """
    buffered_rows = []
    try:
        buffered_rows = list(islice(rows, max_held))
        yield from ({"_part": part_no, **row} for row in chain(buffered_rows, rows))
    except DamagedFileError as exc:
        yield {"_part": part_no, "error": str(exc), "_retracts": bool(buffered_rows)}


def decode_utf8_strict(content: bytes) -> str:
    """Decode ``content`` as UTF-8, raising ``DamagedFileError`` if it is invalid."""
    try:
        return content.decode()
    except UnicodeDecodeError as exc:
        raise DamagedFileError(f"Not UTF-8: {exc}") from exc


def _build_listing_batch(entries: list[FolderEntry]) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "file_path": pa.array([entry.name for entry in entries], pa.string()),
            "file_size": pa.array([entry.size for entry in entries], pa.int64()),
            "modified_ns": pa.array(
                [entry.modified_ns for entry in entries], pa.int64()
            ),
        }
    )


def _prefetch_batches(rows: Iterator[dict], batch_size: int) -> Iterator[list[dict]]:
    """Yield batches of ``rows``, prefetching the next batch while Spark processes the current one."""
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(list, islice(rows, batch_size))
        while batch := future.result():
            future = pool.submit(list, islice(rows, batch_size))
            yield batch
