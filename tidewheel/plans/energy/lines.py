"""Parse, validate and profile yearly files stored as a table of ``file_name``, ``line_no`` and ``line_text``."""

from collections import Counter
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewheel.functions.csv_fields import field_count, split_fields
from tidewheel.functions.numbers import PLAIN_DECIMAL, parse_number
from tidewheel.operators.columns import clean_name, matches_name_or_prefix
from tidewheel.operators.type_inference import numeric_type_checks, type_mask, type_name
from tidewheel.plans.energy import layout
from tidewheel.session import create_literal_table

# Placeholder for a missing numeric value in the source files.
NOT_AVAILABLE = "."
HEADING_SCHEMA = "column_no int, raw_name string, clean_name string, collides boolean, in_silver boolean"


def with_fields(lines: DataFrame) -> DataFrame:
    """Add ``n_fields`` and one string column per layout field."""
    text = F.col("line_text")
    return lines.select(
        "*", field_count(text).alias("n_fields"), split_fields(text, layout.FIELDS)
    )


def find_bad_lines(lines: DataFrame) -> DataFrame:
    """Return the data lines that loading would drop or corrupt, each with the first failed check as its reason."""
    n_fields = F.col("n_fields")
    n_expected = len(layout.FIELDS)
    reason = (
        F.when(n_fields == 0, "empty")
        .when(n_fields < n_expected, "short")
        .when(n_fields > n_expected, "long")
        .when(parse_number(F.col("plant_id"), "int").isNull(), "no_plant")
        .when(parse_number(F.col("year"), "int").isNull(), "no_year")
        .when(F.isnull("state"), "no_state")
        .when(
            reduce(
                or_,
                [~F.col(name).rlike(PLAIN_DECIMAL) for name in layout.YEARLY_FIELDS],
            ),
            "bad_number",
        )
    )
    validated = with_fields(lines.where("line_no > 1")).withColumn("reason", reason)
    return validated.where("reason IS NOT NULL").select(
        "file_name", "line_no", "n_fields", "reason", "line_text"
    )


def find_exemplar(
    lines: DataFrame, prefix: str = f"{layout.FILE_PREFIX}{layout.EXEMPLAR_YEAR}"
) -> str | None:
    """Return the first file name in sort order that starts with ``prefix``, if any."""
    return (
        lines.where(F.col("file_name").startswith(prefix))
        .agg(F.min("file_name"))
        .first()[0]
    )


def describe_file(lines: DataFrame, file_name: str | None) -> DataFrame:
    """Describe each column of a file: its names, whether silver keeps it, and the type inferred from plant rows."""
    file_lines = lines.where(F.col("file_name") == F.lit(file_name))
    raw_names = _parse_header(file_lines.where("line_no = 1"))
    clean_names = [raw_name and clean_name(raw_name) for raw_name in raw_names]
    name_counts = Counter(filter(None, clean_names))
    columns = [
        (
            column_no,
            raw_name,
            name,
            name_counts[name] > 1,
            not matches_name_or_prefix(
                name or "",
                layout.SILVER_EXCLUDED_PREFIXES,
                layout.SILVER_EXCLUDED_COLUMNS,
            ),
        )
        for column_no, (raw_name, name) in enumerate(
            zip(raw_names, clean_names), start=1
        )
    ]

    fields = _numbered_fields(max(len(raw_names), 1))
    type_masks = (
        file_lines.where("line_no > 1")
        .select(split_fields(F.col("line_text"), fields))
        .where(parse_number(F.col(fields[0]), "int").isNotNull())
        .selectExpr(f"posexplode(array({', '.join(fields)})) AS (place, value)")
        .where(F.col("value") != NOT_AVAILABLE)
        .groupBy((F.col("place") + 1).alias("column_no"))
        .agg(F.bit_and(type_mask(numeric_type_checks(F.col("value")))).alias("mask"))
    )
    profiles = create_literal_table(lines.sparkSession, columns, HEADING_SCHEMA).join(
        type_masks, "column_no", "left"
    )
    inferred_type = type_name(F.col("mask")).alias("inferred_type")
    return profiles.select(
        "column_no", "raw_name", "clean_name", "collides", inferred_type, "in_silver"
    )


def _parse_header(header: DataFrame) -> list[str | None]:
    text = F.col("line_text")
    n_fields = header.agg(F.max(field_count(text))).first()[0]
    return (
        list(header.select(split_fields(text, _numbered_fields(n_fields))).first())
        if n_fields
        else []
    )


def _numbered_fields(n_fields: int) -> list[str]:
    return [f"field_{position}" for position in range(1, n_fields + 1)]
