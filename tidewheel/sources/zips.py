"""Zip files whose damage shows as ``DamagedFileError``, and as nothing else."""

import struct
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from lzma import LZMAError
from typing import BinaryIO
from zipfile import BadZipFile, ZipFile, ZipInfo

from tidewheel.errors import DamagedFileError

# What the zipfile module raises for damaged, missing, encrypted or strangely compressed content.
UNPACKING_ERRORS = (
    BadZipFile,
    EOFError,
    KeyError,
    LZMAError,
    RuntimeError,
    ValueError,
    struct.error,
    zlib.error,
)
# The bzip2 decoder has no error type of its own, only this message.
BZIP2_CORRUPTION_MESSAGE = "Invalid data stream"


def open_zip(stream: BinaryIO) -> ZipFile:
    with _translate_zip_errors():
        return ZipFile(stream)


class ZipMemberStream:
    """One member of a zip file as a stream that is opened by the first read."""

    def __init__(self, archive: ZipFile, member: str | ZipInfo) -> None:
        self._archive = archive
        self._member = member
        self._stream = None

    def read(self, size: int = -1) -> bytes:
        with _translate_zip_errors():
            self._stream = self._stream or self._archive.open(self._member)
            return self._stream.read(size)


@contextmanager
def _translate_zip_errors() -> Iterator[None]:
    """Storage errors pass through: they fail the task, which is retried."""
    try:
        yield
    except (*UNPACKING_ERRORS, OSError) as failure:
        if (
            isinstance(failure, UNPACKING_ERRORS)
            or str(failure) == BZIP2_CORRUPTION_MESSAGE
        ):
            raise DamagedFileError(f"{type(failure).__name__}: {failure}") from failure
        raise
