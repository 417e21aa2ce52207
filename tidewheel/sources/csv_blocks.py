"""Read CSV files that Spark cannot split: zipped, or with multiline fields and per-file headers.

Reading has two stages. First, one task per file streams it and splits it into *blocks* of complete records, which is
the only sequential work. Blocks are ordinary rows, so Spark can then distribute and parse them in parallel regardless
of file size. Records end with LF or CRLF, empty lines are skipped, and empty or missing fields are null.

No data is silently dropped. Fields beyond the header width are kept with their record. A corrupt table produces a row
with an ``error``, as does each chunk of a record that is too long to parse.
"""

import codecs
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import islice
from typing import Any, BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.csv as arrow_csv
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidewheel.errors import DamagedFileError
from tidewheel.operators.columns import make_unique_names, quoted
from tidewheel.session import repartition_small_scan
from tidewheel.sources.files import FileSet, decode_utf8_strict, capture_parse_errors
from tidewheel.sources.zips import ZipMemberStream, open_zip

BLOCK_BYTES = 64 << 10
BLOCKS_PER_BATCH = 128
MAX_RECORD_BYTES = 256 << 20

# Every valid table has at least one block. `table_no` identifies archive members, whose names may not be unique.
# `header` holds the original column names; `columns` holds the same names made unique.
BLOCK_COLUMNS = (
    "table_no int, table_name string, header array<string>, columns array<string>, "
    "first_record_no bigint, n_records bigint, records binary"
)
RECORD_KEY = "file_path string, table_no int, table_name string, record_no bigint"
# Holds the extra fields, as raw CSV, when a record has more fields than its header.
SURPLUS_COLUMN = "surplus_fields"

# A quote opens a quoted field only at the start of a field; elsewhere it is a literal character.
RECORD_PATTERN = re.compile(rb'(?:[^"\n]++|(?<![^,\n])"[^"]*+(?:""[^"]*+)*+"?|")++')
FIELD_PATTERN = re.compile(r',(?:"((?:[^"]++|"")*+)"?)?([^,]*+)')


def read_csv_blocks(
    files: FileSet, partition_by: Mapping[str, Column] | None = None
) -> DataFrame:
    """Split CSV files into materialized blocks. A file with invalid UTF-8 produces one ``error`` row instead."""

    def split_file(stream: BinaryIO) -> Iterator[dict[str, Any]]:
        return (
            {"table_no": 1, "table_name": "", **block}
            for block in _split_csv_into_blocks(stream)
        )

    return files.parse(split_file, BLOCK_COLUMNS, BLOCKS_PER_BATCH, partition_by)


def read_archive_blocks(archives: FileSet) -> DataFrame:
    """Split the ``.csv`` members of zip archives into materialized blocks. Corruption is isolated per member."""
    return archives.parse(_split_archive_into_blocks, BLOCK_COLUMNS, BLOCKS_PER_BATCH)


def count_source_records(blocks_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return ``n_rows`` per group: the record count taken while splitting, independent of field parsing."""
    return (
        blocks_df.where("error IS NULL")
        .groupBy(*by)
        .agg(F.sum("n_records").alias("n_rows"))
    )


def parse_columns(blocks_df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Parse each record into string ``columns`` (output name to header name), plus ``SURPLUS_COLUMN``."""

    def select_fields(fields: list[pa.Array], block: dict[str, Any]) -> list[pa.Array]:
        fields_by_name = dict(zip(block["columns"], fields))
        nulls = pa.nulls(block["n_records"], pa.string())
        return [
            *(fields_by_name.get(source, nulls) for source in columns.values()),
            fields[-1],
        ]

    return _parse_blocks(
        blocks_df,
        [f"{quoted(name)} string" for name in [*columns, SURPLUS_COLUMN]],
        select_fields,
    )


def parse_cells(blocks_df: DataFrame) -> DataFrame:
    """Parse each record into a ``cells`` array: one value per header column, followed by any surplus fields."""

    def transpose_fields(
        fields: list[pa.Array], block: dict[str, Any]
    ) -> list[pa.Array]:
        *fields, surplus = fields
        width, n_rows = len(fields), block["n_records"]
        values = pa.concat_arrays(fields).take(
            np.arange(width * n_rows).reshape(width, n_rows).T.ravel()
        )
        cells = pa.ListArray.from_arrays(
            np.arange(n_rows + 1, dtype=np.int32) * width, values
        )
        if surplus.null_count == n_rows:
            return [cells]
        rows = zip(cells.to_pylist(), surplus.to_pylist())
        return [
            pa.array(
                [row if extra is None else row + _split(extra) for row, extra in rows],
                cells.type,
            )
        ]

    return _parse_blocks(blocks_df, ["cells array<string>"], transpose_fields)


def _parse_blocks(
    blocks_df: DataFrame,
    columns: list[str],
    project: Callable[[list[pa.Array], dict[str, Any]], list[pa.Array]],
) -> DataFrame:
    schema = StructType.fromDDL(", ".join([RECORD_KEY, *columns]))
    arrow_schema = to_arrow_schema(schema)

    def parse_block(block: dict[str, Any]) -> pa.RecordBatch:
        count = block["n_records"]
        table_keys = [
            pa.repeat(pa.scalar(block[field.name], field.type), count)
            for field in list(arrow_schema)[:3]
        ]
        record_numbers = pa.array(np.arange(count) + block["first_record_no"])
        fields = _parse_block_fields(block["records"], count, len(block["header"]))
        return pa.record_batch(
            [*table_keys, record_numbers, *project(fields, block)], schema=arrow_schema
        )

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BLOCKS_PER_BATCH):
                yield pa.concat_batches(
                    map(parse_block, batch.slice(start, BLOCKS_PER_BATCH).to_pylist())
                )

    non_empty_df = repartition_small_scan(
        blocks_df.where("n_records > 0"),
        "file_path",
        "first_record_no",
        splits_are_even=True,
    )
    return non_empty_df.mapInArrow(parse_batches, schema)


def _parse_block_fields(records: bytes, count: int, width: int) -> list[pa.Array]:
    """Parse a block into column arrays plus a surplus array. Uses Arrow, with a Python fallback for ragged rows."""
    types = {str(position): pa.string() for position in range(width)}
    try:
        table = arrow_csv.read_csv(
            pa.BufferReader(b"\n" + records),
            arrow_csv.ReadOptions(
                column_names=list(types), use_threads=False, block_size=len(records) + 2
            ),
            arrow_csv.ParseOptions(newlines_in_values=True),
            arrow_csv.ConvertOptions(
                column_types=types,
                null_values=[""],
                strings_can_be_null=True,
                check_utf8=False,
            ),
        )
        if table.num_rows == count:
            return [
                *(column.combine_chunks() for column in table.columns),
                pa.nulls(count, pa.string()),
            ]
    except pa.ArrowInvalid:
        pass
    rows = [
        _split_record_to_width(record.removesuffix(b"\r").decode(), width)
        for record in RECORD_PATTERN.findall(records)
    ]
    return [pa.array(values, pa.string()) for values in zip(*rows)]


def _split(record: str) -> list[str | None]:
    if '"' not in record:
        return [value or None for value in record.split(",")]
    return [
        escaped.replace('""', '"') + unquoted or None
        for escaped, unquoted in FIELD_PATTERN.findall("," + record)
    ]


def _split_record_to_width(record: str, width: int) -> list[str | None]:
    """Return exactly ``width`` values, null-padded if needed, followed by the surplus CSV text or None."""
    values = _split(record)
    if len(values) <= width:
        return values + [None] * (width + 1 - len(values))
    first_surplus_match = next(
        islice(FIELD_PATTERN.finditer("," + record), width, None)
    )
    return [*values[:width], record[first_surplus_match.start() :]]


def _split_archive_into_blocks(stream: BinaryIO) -> Iterator[dict[str, Any]]:
    with open_zip(stream) as archive:
        members = (
            member for member in archive.infolist() if member.filename.endswith(".csv")
        )
        for table_no, member in enumerate(members, start=1):
            for block in capture_parse_errors(
                _split_csv_into_blocks(ZipMemberStream(archive, member)),
                BLOCKS_PER_BATCH,
                table_no,
            ):
                yield {"table_no": table_no, "table_name": member.filename, **block}


def _split_csv_into_blocks(stream: BinaryIO) -> Iterator[dict[str, Any]]:
    """Yield the blocks of one table. The first always has ``first_record_no`` 1, even if it has to be empty."""
    metadata = {"header": [], "columns": []}
    next_record_no = 1
    for records, count in _iter_record_chunks(stream):
        if not isinstance(records, bytes):
            if not metadata["header"]:
                raise DamagedFileError(
                    f"The header is longer than {MAX_RECORD_BYTES} bytes; a quote may be unclosed"
                )
            if next_record_no == 1:
                yield {**metadata, "first_record_no": 1, "n_records": 0}
            for chunk_no, chunk in enumerate(records, start=1):
                yield {
                    "error": f"Record {next_record_no} is too long to parse; piece {chunk_no}",
                    "records": chunk,
                }
            next_record_no += 1
            continue
        decode_utf8_strict(records)
        if count and not metadata["header"]:
            header_match = RECORD_PATTERN.match(records)
            header = _split(header_match.group().removesuffix(b"\r").decode())
            metadata.update(header=header, columns=make_unique_names(header))
            records = records[header_match.end() + 1 :]
            count = count - 1
        if count:
            yield {
                **metadata,
                "first_record_no": next_record_no,
                "n_records": count,
                "records": records,
            }
            next_record_no += count
    if next_record_no == 1:
        yield {**metadata, "first_record_no": 1, "n_records": 0}


def _iter_record_chunks(
    stream: BinaryIO,
) -> Iterator[tuple[bytes | Iterator[bytes], int]]:
    """Yield roughly block-sized chunks of records with their record counts, skipping empty lines.

    A record exceeding ``MAX_RECORD_BYTES`` is yielded as an iterator of chunks, which the caller must exhaust.
    """
    buffer = stream.read(len(codecs.BOM_UTF8)).removeprefix(codecs.BOM_UTF8)

    def iter_oversized_record() -> Iterator[bytes]:
        nonlocal buffer
        quote_state = b""
        while buffer:
            end = RECORD_PATTERN.match(quote_state + buffer).end() - len(quote_state)
            yield buffer[:end]
            if end < len(buffer):
                buffer = buffer[end:]
                return
            quote_state, buffer = _get_quote_state(quote_state + buffer), stream.read(
                BLOCK_BYTES
            )

    # Read at least as many bytes as are buffered so that very long records still take linear time.
    while chunk := stream.read(max(BLOCK_BYTES, len(buffer))):
        records, count, buffer = _split_records_fast(buffer + chunk) or _split_records(
            buffer + chunk, is_last=False
        )
        yield records, count
        if len(buffer) > MAX_RECORD_BYTES:
            yield iter_oversized_record(), 1
    yield _split_records(buffer, is_last=True)[:2]


def _get_quote_state(partial_record: bytes) -> bytes:
    """Return a one-byte prefix that reproduces the quoting state at the end of ``partial_record``."""
    if RECORD_PATTERN.fullmatch(partial_record + b"\n"):
        return b'"'
    return b"," if RECORD_PATTERN.fullmatch(partial_record + b'"\n') else b"x"


def _split_records(text: bytes, is_last: bool) -> tuple[bytes, int, bytes]:
    """Return the complete records in ``text``, their count, and the trailing partial record."""
    matches = RECORD_PATTERN.findall(text)
    remainder = (
        matches.pop() if matches and not is_last and text.endswith(matches[-1]) else b""
    )
    records = [record for record in matches if record != b"\r"]
    return b"\n".join(records), len(records), remainder


def _split_records_fast(text: bytes) -> tuple[bytes, int, bytes] | None:
    """Fast path for ``_split_records`` using quote parity. Return None if a stray quote or short line rules it out."""
    data = np.frombuffer(b"\n" + text, np.uint8)
    quote_offsets = np.flatnonzero(data == ord('"'))
    newline_offsets = np.flatnonzero(data == ord("\n"))
    record_ends = newline_offsets[
        np.searchsorted(quote_offsets, newline_offsets) % 2 == 0
    ]
    has_stray_quote = data[quote_offsets[::2] - 1].tobytes().strip(b',\n"')
    if (
        has_stray_quote
        or len(record_ends) < 2
        or np.diff(record_ends).min() <= len(b"\r\n")
    ):
        return None
    return text[: record_ends[-1] - 1], len(record_ends) - 1, text[record_ends[-1] :]
