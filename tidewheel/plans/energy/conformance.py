"""Load the yearly files using the schema inferred from a reference file, and report schema mismatches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewheel.functions.csv_fields import split_fields
from tidewheel.operators.columns import (
    cast_text_columns,
    clean_name_expr,
    make_unique_names,
    quoted,
    safe_cast_sql,
)
from tidewheel.plans.energy.deliveries import (
    list_delivered_files,
    extract_headers,
    validate_headers,
)
from tidewheel.plans.energy.layout import FIELDS
from tidewheel.plans.energy.lines import describe_file
from tidewheel.session import create_literal_table, run_concurrently
from tidewheel.sinks.formats import overwrite_table
from tidewheel.sources.lines import read_lines

LINE_KEY = ["file_name", "line_no"]
COLUMN_KEY = ["file_name", "column_no"]
REPORT_SCHEMA = (
    "file_name string, column_no int, clean_name string, stored_type string, heading_differs boolean, n_rows bigint, "
    "n_values bigint, n_misfits bigint, first_misfit string, least_value double, greatest_value double"
)


def conform_folder(
    spark: SparkSession, source_dir: str, reference_file: str, target_dir: str
) -> DataFrame:
    """Run ``conform_lines`` on the CSV files under ``source_dir``. ``reference_file`` is relative to that directory."""
    files = list_delivered_files(spark, source_dir)
    if not files.folder.exists(reference_file):
        raise FileNotFoundError(f"{source_dir}/{reference_file}")
    return conform_lines(
        read_lines(files).withColumnRenamed("file_path", "file_name"),
        reference_file,
        target_dir,
    )


def conform_lines(
    lines: DataFrame, reference_file: str | None, target_dir: str
) -> DataFrame:
    """Cast all accepted files to the reference file's schema, overwriting ``typed`` in ``target_dir`` with the result
    and ``quarantine`` with the values that failed to cast and were set to null.

    Returns one row per accepted file and column, with statistics computed from the written data. If the reference file
    has an unexpected column count or colliding column names, nothing is written and the report is empty.
    """
    spark = lines.sparkSession
    reference_columns = (
        describe_file(lines, reference_file).orderBy("column_no").take(len(FIELDS) + 1)
    )
    if len(reference_columns) != len(FIELDS) or any(
        column.collides for column in reference_columns
    ):
        return create_literal_table(spark, [], REPORT_SCHEMA)
    clean_names = [column.clean_name for column in reference_columns]
    column_types = dict(
        zip(
            make_unique_names(clean_names, LINE_KEY),
            (column.inferred_type for column in reference_columns),
        )
    )

    accepted_files = validate_headers(extract_headers(lines)).where("accepted")
    data_lines = lines.where("line_no > 1 AND line_text != ''").join(
        accepted_files, "file_name", "left_semi"
    )
    raw_records = data_lines.select(
        *LINE_KEY, split_fields(F.col("line_text"), FIELDS)
    ).toDF(*LINE_KEY, *column_types)
    typed_records, cast_failures = run_concurrently(
        spark,
        [
            lambda: overwrite_table(
                cast_text_columns(raw_records, column_types),
                f"{target_dir}/typed",
                ["file_name"],
            ),
            lambda: overwrite_table(
                _find_cast_failures(raw_records, column_types),
                f"{target_dir}/quarantine",
            ),
        ],
    )
    stored_types = [data_type for _, data_type in typed_records.drop(*LINE_KEY).dtypes]
    failure_counts = cast_failures.groupBy(*COLUMN_KEY).agg(
        F.count("*").alias("n_misfits"),
        F.min_by("value", "line_no").alias("first_misfit"),
    )
    return (
        _build_column_metadata(accepted_files, clean_names, stored_types)
        .join(_compute_column_stats(typed_records), COLUMN_KEY, "left")
        .join(failure_counts, COLUMN_KEY, "left")
        .fillna(0, ["n_rows", "n_values", "n_misfits"])
        .select(create_literal_table(spark, [], REPORT_SCHEMA).columns)
    )


def _find_cast_failures(
    raw_records: DataFrame, column_types: dict[str, str]
) -> DataFrame:
    failed_values_sql = ", ".join(
        f"IF({safe_cast_sql(name, data_type)} IS NULL, {quoted(name)}, NULL)"
        for name, data_type in column_types.items()
    )
    fields = raw_records.selectExpr(
        *LINE_KEY, f"posexplode(array({failed_values_sql})) AS (place, value)"
    )
    return fields.where("value IS NOT NULL").selectExpr(
        *LINE_KEY, "place + 1 AS column_no", "value"
    )


def _build_column_metadata(
    files: DataFrame, clean_names: Sequence[str | None], stored_types: Sequence[str]
) -> DataFrame:
    headers = files.select("file_name", split_fields(F.col("header"), FIELDS))
    clean_name = F.lit(clean_names)[F.col("place")]
    return headers.selectExpr(
        "file_name", f"posexplode(array({', '.join(FIELDS)})) AS (place, heading)"
    ).select(
        "file_name",
        (F.col("place") + 1).alias("column_no"),
        clean_name.alias("clean_name"),
        F.lit(stored_types)[F.col("place")].alias("stored_type"),
        (~clean_name_expr(F.col("heading")).eqNullSafe(clean_name)).alias(
            "heading_differs"
        ),
    )


def _compute_column_stats(typed_records: DataFrame) -> DataFrame:
    cells_sql = ", ".join(
        f"struct({quoted(name)} IS NOT NULL AS is_filled, double({'NULL' if data_type == 'string' else quoted(name)}) AS n)"
        for name, data_type in typed_records.drop(*LINE_KEY).dtypes
    )
    return (
        typed_records.selectExpr(
            "file_name", f"posexplode(array({cells_sql})) AS (place, cell)"
        )
        .groupBy("file_name", F.expr("place + 1 AS column_no"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if("cell.is_filled").alias("n_values"),
            F.min("cell.n").alias("least_value"),
            F.max("cell.n").alias("greatest_value"),
        )
    )
