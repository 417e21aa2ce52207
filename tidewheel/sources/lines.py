"""Read text files as numbered lines, including hidden files that Spark's readers skip."""

import codecs
from collections.abc import Iterator
from typing import Any, BinaryIO

from pyspark.sql import DataFrame

from tidewheel.session import repartition_small_scan
from tidewheel.sources.files import FileSet

BLOCK_BYTES = 64 << 10
BLOCKS_PER_BATCH = 128


def read_lines(files: FileSet) -> DataFrame:
    """Return ``file_path``, a 1-based ``line_no`` and ``line_text`` per line. An empty file has one empty line.

    One task splits each file into blocks of lines, which are then processed in parallel. As in Spark's own readers,
    invalid UTF-8 bytes are replaced with U+FFFD.
    """

    def split_file(stream: BinaryIO) -> Iterator[dict[str, Any]]:
        line_no = 1
        for lines in iter_line_blocks(stream):
            yield {"first_line_no": line_no, "lines": lines}
            line_no += len(lines)

    blocks_df = files.parse(
        split_file, "first_line_no bigint, lines array<binary>", BLOCKS_PER_BATCH
    )
    return (
        repartition_small_scan(
            blocks_df, "file_path", "first_line_no", splits_are_even=True
        )
        .selectExpr("file_path", "first_line_no", "posexplode(lines)")
        .selectExpr(
            "file_path",
            "first_line_no + pos AS line_no",
            "make_valid_utf8(string(col)) AS line_text",
        )
    )


def iter_line_blocks(stream: BinaryIO) -> Iterator[list[bytes]]:
    """Yield the stream's lines in non-empty blocks. LF, CR and CRLF are all treated as line endings."""
    buffer = stream.read(len(codecs.BOM_UTF8)).removeprefix(codecs.BOM_UTF8)
    # Read at least as many bytes as are buffered so that very long lines still take linear time.
    while chunk := stream.read(max(BLOCK_BYTES, len(buffer))):
        *complete_lines, buffer = (buffer + chunk).splitlines(keepends=True)
        if complete_lines:
            yield b"".join(complete_lines).splitlines()
    yield buffer.splitlines() or [b""]
