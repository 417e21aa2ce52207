"""File-level access to shared storage for operations that Spark's readers and writers do not support."""

import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import SparkSession

STAGING_PREFIX = "_staging-"
COPY_BUFFER_BYTES = 8 << 20


@dataclass(frozen=True)
class FolderEntry:
    """A file or subfolder. ``name`` is relative to the ``Folder`` that listed it; ``size`` is None for subfolders."""

    name: str
    size: int | None
    modified_ns: int | None

    @property
    def is_folder(self) -> bool:
        return self.size is None


@dataclass(frozen=True)
class Folder:
    """A serializable handle to a folder in shared storage, usable in tasks. All paths are relative to ``base``."""

    filesystem: FileSystem
    base: str

    def locate(self, path: str) -> str:
        """Resolve ``path`` against ``base``. Paths come from input data, so path traversal is rejected."""
        if path.startswith("/") or ".." in path.split("/"):
            raise ValueError(f"{path!r} lies outside {self.base}")
        return f"{self.base}/{path}" if path else self.base

    def exists(self, path: str = "") -> bool:
        return (
            self.filesystem.get_file_info(self.locate(path)).type != FileType.NotFound
        )

    def create(self, path: str = "") -> None:
        """Create the subfolder ``path`` (by default, this folder) if it does not exist."""
        self.filesystem.create_dir(self.locate(path))

    def entries(self, path: str = "", recursive: bool = False) -> list[FolderEntry]:
        """List the subfolder ``path``, excluding staging entries. Return an empty list if it does not exist."""
        selector = FileSelector(
            self.locate(path), allow_not_found=True, recursive=recursive
        )
        all_entries = (
            FolderEntry(info.path[len(self.base) + 1 :], info.size, info.mtime_ns)
            for info in self.filesystem.get_file_info(selector)
            if info.type in (FileType.File, FileType.Directory)
        )
        return [
            entry
            for entry in all_entries
            if f"/{STAGING_PREFIX}" not in f"/{entry.name}"
        ]

    def open(self, path: str) -> pa.NativeFile:
        return self.filesystem.open_input_file(self.locate(path))

    def chunks(self, path: str) -> Iterator[bytes]:
        with self.open(path) as stream:
            while chunk := stream.read(min(COPY_BUFFER_BYTES, stream.size())):
                yield chunk

    def read(self, path: str) -> bytes:
        return b"".join(self.chunks(path))

    def write(self, path: str, chunks: Iterable[bytes]) -> None:
        """Atomically create or replace a file. Readers never see a partial file, even if the writer fails."""
        self.publish(self.stage(chunks, posixpath.dirname(path)), path)

    @contextmanager
    def staging_area(self) -> Iterator[str]:
        """Yield the path of a new staging subfolder, and delete it with any remaining contents on exit."""
        path = _make_staging_name()
        self.create(path)
        try:
            yield path
        finally:
            self.filesystem.delete_dir(self.locate(path))

    def stage(self, chunks: Iterable[bytes], subfolder: str) -> str:
        """Write a file to ``subfolder`` under a unique staging name that readers ignore, and return its path."""
        staging_path = posixpath.join(subfolder, _make_staging_name())
        self.create(subfolder)
        with self.filesystem.open_output_stream(
            self.locate(staging_path), compression=None
        ) as stream:
            for chunk in chunks:
                stream.write(chunk)
        return staging_path

    def publish(self, staging_path: str, path: str) -> None:
        """Move a staged file to its final path."""
        self.create(posixpath.dirname(path))
        self.filesystem.move(self.locate(staging_path), self.locate(path))


def open_folder(spark: SparkSession, path: str) -> Folder:
    """Resolve ``path`` as Spark does and return its ``Folder`` on a shared mount, HDFS or an object store."""
    uri = _to_hadoop_path(spark, path).toUri().toASCIIString()
    filesystem, base = FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
    return Folder(filesystem, base.rstrip("/"))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` fully qualified with the scheme and working directory that Spark would use."""
    return _to_hadoop_path(spark, path).toString()


def _to_hadoop_path(spark: SparkSession, path: str) -> JavaObject:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(
        hadoop_path
    )


def _make_staging_name() -> str:
    return STAGING_PREFIX + uuid.uuid4().hex
