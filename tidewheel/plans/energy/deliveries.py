"""Load the yearly fuel files from a folder of CSV files or from a table of their lines."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidewheel.functions.csv_fields import (
    CSV_OPTIONS,
    field_count,
    last_field,
    split_fields,
)
from tidewheel.functions.paths import safe_file_name
from tidewheel.operators.columns import cast_text_columns
from tidewheel.plans.energy.layout import AS_WRITTEN, FIELD_TYPES, FIELDS, SUMMED_FIELDS
from tidewheel.session import materialize, repartition_small_scan
from tidewheel.sources.files import FileSet, decode_utf8_strict, list_files
from tidewheel.sources.lines import iter_line_blocks, read_lines

# Spark's readers skip hidden files. The success markers and checksums that its writers create hold no data.
HIDDEN_FILE = r"(?:^|/)[._]|\._COPYING_(?:/|\z)"
WRITER_METADATA_FILE = r"(?:^|/)(?:_SUCCESS|\.[^/]*\.crc)\z"
# Restored files use CRLF line endings, so a bare LF can appear inside a quoted field.
RESTORED_LINE_END = "\r\n"
TEXT_FIELDS = ", ".join(f"{name} string" for name in FIELDS)


@dataclass(frozen=True)
class Delivery:
    """Header validation results (``files``) and the accepted files' typed rows with their ``file_name`` (``rows``).

    Every non-empty line after a header is a row. Missing fields and malformed numbers become null, and extra
    fields are dropped.
    """

    files: DataFrame
    rows: DataFrame


def list_delivered_files(spark: SparkSession, source_dir: str) -> FileSet:
    """List the files in ``source_dir`` recursively, including hidden files but excluding writer metadata."""
    return list_files(spark, source_dir).where(
        ~F.col("file_path").rlike(WRITER_METADATA_FILE)
    )


def from_folder(spark: SparkSession, source_dir: str) -> Delivery:
    """Load the CSV files under ``source_dir``, named by relative path. Lines may end in LF, CR or CRLF."""

    def read_header(stream: BinaryIO) -> Iterator[dict[str, str | None]]:
        yield {"header": decode_utf8_strict(next(iter_line_blocks(stream))[0]) or None}

    listing = list_delivered_files(spark, source_dir)
    is_hidden = F.col("file_path").rlike(HIDDEN_FILE)
    metrics = Observation()
    headers = listing.parse(read_header, "header string").withColumn(
        "file_name", F.col("file_path")
    )
    files = validate_headers(
        headers.observe(metrics, F.count_if(is_hidden).alias("n_hidden"))
    )

    reader = spark.read.schema(TEXT_FIELDS).options(**CSV_OPTIONS)
    # Spark reports paths URL-encoded, except for the plus sign.
    full_path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    base = f"{listing.folder.base}/"
    raw_rows = reader.csv(source_dir, header=True, recursiveFileLookup=True)
    raw_rows = raw_rows.withColumn(
        "file_path", F.substr(full_path, F.instr(full_path, base) + len(base))
    )
    if metrics.get["n_hidden"]:
        hidden_lines = read_lines(FileSet(files.where(is_hidden), listing.folder))
        raw_rows = raw_rows.where(~is_hidden).unionByName(
            _parse_data_lines(hidden_lines, "file_path")
        )
    return _build_delivery(files, raw_rows, "file_path")


def from_lines(lines: DataFrame) -> Delivery:
    """Load files from a table of ``file_name``, ``line_no`` and ``line_text``, where line 1 is the header."""
    raw_rows = _parse_data_lines(
        repartition_small_scan(lines, "file_name", "line_no"), "file_name"
    )
    return _build_delivery(
        validate_headers(extract_headers(lines)), raw_rows, "file_name"
    )


def from_restored_files(lines: DataFrame, path: str) -> Delivery:
    """Write a table of lines as CSV files to the new folder ``path``, and load them from there.

    Each file becomes a partition directory of part files, so no task sorts or copies a whole file. File names come
    from the data and may be arbitrary, so the directory names are sanitized.
    """
    reader = lines.sparkSession.read
    text = F.col("line_text")
    is_header = F.col("line_no") == 1
    file_names = (
        lines.select("file_name")
        .distinct()
        .withColumn("file", safe_file_name(F.col("file_name")))
    )
    # Spark's CSV reader skips whitespace-only lines, so quote them to preserve them as records.
    line = F.when(
        ~is_header & text.rlike(r"^[\x00- ]+\z"), F.concat(F.lit('"'), text, F.lit('"'))
    ).otherwise(text)
    output_lines = lines.where("line_no > 0 AND line_text != ''").join(
        file_names, "file_name", "left"
    )
    output_lines = output_lines.select(
        "file", is_header.alias("is_header"), line.alias("line")
    )
    output_lines.write.partitionBy("file", "is_header").text(
        path, lineSep=RESTORED_LINE_END
    )

    def read_restored(storage_format: str, data_schema: str) -> DataFrame:
        schema = f"{data_schema}, file string, is_header boolean"
        return reader.load(
            path, storage_format, schema, lineSep=RESTORED_LINE_END, **CSV_OPTIONS
        )

    headers = file_names.join(
        read_restored("text", "header string").where("is_header"), "file", "left"
    )
    files = validate_headers(
        headers.selectExpr("file", "file_name", "header", "string(NULL) AS error")
    )
    return _build_delivery(
        files, read_restored("csv", TEXT_FIELDS).where("NOT is_header"), "file"
    )


def extract_headers(lines: DataFrame) -> DataFrame:
    """Return each file's ``header``, which is null if line 1 is missing or empty."""
    header = F.expr("IF(line_no = 1, nullif(line_text, ''), NULL) AS header")
    headers = (
        lines.select("file_name", header)
        .distinct()
        .groupBy("file_name")
        .agg(F.max("header").alias("header"))
    )
    return headers.withColumn("error", F.lit(None).cast("string"))


def validate_headers(headers: DataFrame) -> DataFrame:
    """Validate each header and materialize its column count, last column, ``accepted`` and rejection ``reason``."""
    header = F.col("header")
    n_expected = len(FIELDS)
    expected_last = FIELDS[-1]
    parsed = headers.withColumns(
        {"n_columns": field_count(header), "last_column": last_field(header)}
    )
    reason = (
        F.when(header.isNull(), F.coalesce("error", F.lit("no header")))
        .when(
            F.col("n_columns") != n_expected,
            F.concat("n_columns", F.lit(f" columns instead of {n_expected}")),
        )
        .when(
            ~F.lower("last_column").eqNullSafe(expected_last),
            f"the last column is not '{expected_last}'",
        )
    )
    return materialize(
        parsed.withColumns({"reason": reason, "accepted": reason.isNull()}).drop(
            "error"
        ),
        "headers",
    )


def _parse_data_lines(lines: DataFrame, file_column: str) -> DataFrame:
    return lines.where("line_no > 1 AND line_text != ''").select(
        file_column, split_fields(F.col("line_text"), FIELDS)
    )


def _build_delivery(files: DataFrame, raw_rows: DataFrame, join_key: str) -> Delivery:
    raw_text_expr = f"struct({', '.join(SUMMED_FIELDS)}) AS {AS_WRITTEN}"
    accepted_rows = raw_rows.join(files.where("accepted"), join_key).selectExpr(
        "file_name", *FIELDS, raw_text_expr
    )
    return Delivery(files, cast_text_columns(accepted_rows, FIELD_TYPES))
