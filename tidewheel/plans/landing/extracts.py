"""Infer column types for a directory tree of CSV extracts, and convert the files to one table per dataset.

The *dataset* of a file is its base name up to the first dot.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tidewheel.functions.paths import base_name, safe_file_name, stem
from tidewheel.operators.columns import cast_text_columns, make_unique_names, quoted
from tidewheel.operators.quality import reconcile_row_counts
from tidewheel.operators.type_inference import (
    lossless_fits,
    parse_fits,
    type_mask,
    type_name,
)
from tidewheel.plans.landing.datasets import dataset_layouts, write_datasets
from tidewheel.plans.landing.drop_folder import quarantine_unreadable
from tidewheel.session import materialize, run_concurrently
from tidewheel.sinks.formats import overwrite_csv, overwrite_table
from tidewheel.sources.csv_blocks import (
    SURPLUS_COLUMN,
    read_csv_blocks,
    parse_cells,
    parse_columns,
    count_source_records,
)
from tidewheel.sources.files import FileSet

# Files with this name have empty trailing columns whose names start with this prefix.
FILLER_FILE = "store.csv"
FILLER_PREFIX = "Column"
LINEAGE_COLUMNS = ["file_path", "table_no", "table_name", "record_no", SURPLUS_COLUMN]


def infer_types(extracts: FileSet) -> DataFrame:
    """Infer each file's column types. ``drifts`` flags columns whose type differs between files of a dataset."""
    profiles = _profile_columns(read_csv_blocks(extracts), parse_fits)
    column_types = materialize(
        profiles.withColumn("inferred_type", type_name(F.col("mask"), "empty")),
        "column-types",
    )
    column_types = column_types.withColumn("column", F.struct("dataset", "column_name"))
    n_types = F.count_distinct(F.nullif("inferred_type", F.lit("empty")))
    drifting_columns = (
        column_types.groupBy("column")
        .agg((n_types > 1).alias("drifts"))
        .where("drifts")
    )
    return (
        column_types.join(
            materialize(drifting_columns, "drifting-columns"), "column", "left"
        )
        .fillna(False, ["drifts"])
        .select(
            "file_path",
            "column_no",
            "dataset",
            "column_name",
            "n_values",
            "inferred_type",
            "drifts",
        )
    )


def convert_extracts(extracts: FileSet, target: str) -> DataFrame:
    """Overwrite ``csv/<dataset>`` and ``parquet/<dataset>`` in ``target`` with the extracts, minus filler columns.

    Columns are matched by name, and each gets the narrowest type that holds all its values in the dataset.
    Returns one row per file with its retained columns, and its row and non-null value counts in the Parquet output.
    """
    spark = extracts.files.sparkSession
    # Partition by dataset so that writing one dataset does not scan the others.
    blocks = read_csv_blocks(
        extracts, partition_by={"folder": safe_file_name(stem("file_path"))}
    )
    writer = partial(_write_dataset, blocks, target)
    counts_schema = "file_path string, n_rows bigint, n_values bigint"
    _, written_counts = run_concurrently(
        spark,
        [
            lambda: quarantine_unreadable(blocks, f"{target}/quarantine"),
            lambda: write_datasets(
                dataset_layouts(_get_output_columns(blocks)), writer, counts_schema
            ),
        ],
    )
    reconcile_row_counts(
        count_source_records(blocks, ["file_path"]), written_counts, ["file_path"]
    )

    header = F.coalesce("header", F.array())
    retained_columns = F.filter(header, lambda name: ~_is_filler(name))
    files = blocks.where("first_record_no = 1 OR table_no IS NULL").select(
        "file_path",
        stem("file_path").alias("dataset"),
        retained_columns.alias("column_names"),
        (F.array_size(header) - F.array_size(retained_columns)).alias("n_dropped"),
    )
    return files.join(written_counts, "file_path", "left").fillna(
        0, ["n_rows", "n_values"]
    )


def _is_filler(column_name: Column) -> Column:
    return (
        (base_name("file_path") == FILLER_FILE)
        & column_name.isNotNull()
        & column_name.startswith(FILLER_PREFIX)
    )


def _profile_columns(
    blocks: DataFrame, type_checks: Callable[[Column], dict[str, Column]]
) -> DataFrame:
    """Profile each header column of each file: names, non-null count and a ``mask`` of types that fit all values."""
    values = (
        parse_cells(blocks)
        .select("file_path", F.posexplode("cells").alias("place", "value"))
        .dropna()
    )
    column_stats = values.groupBy("file_path", "place").agg(
        F.count("*").alias("n_values"),
        F.bit_and(type_mask(type_checks(F.col("value")))).alias("mask"),
    )
    names = F.posexplode(F.arrays_zip("header", "columns")).alias("place", "names")
    return (
        blocks.where("first_record_no = 1")
        .select("file_path", names)
        .join(column_stats, ["file_path", "place"], "left")
        .select(
            "file_path",
            (F.col("place") + 1).alias("column_no"),
            stem("file_path").alias("dataset"),
            F.col("names.header").alias("column_name"),
            F.col("names.columns").alias("distinct_name"),
            F.coalesce("n_values", F.lit(0)).alias("n_values"),
            "mask",
        )
    )


def _get_output_columns(blocks: DataFrame) -> DataFrame:
    retained_columns = _profile_columns(blocks, lossless_fits).where(
        ~_is_filler(F.col("column_name"))
    )
    renamed = retained_columns.withColumnsRenamed(
        {"distinct_name": "name", "column_no": "place"}
    )
    return renamed.withColumn("folder", safe_file_name(F.col("dataset")))


def _write_dataset(
    blocks: DataFrame, target: str, folder: str, columns: list[Row]
) -> DataFrame:
    """Write one dataset as CSV and Parquet, and return the stored row and non-null value counts per file."""
    columns_by_name = dict(
        zip(
            make_unique_names([column.name for column in columns], LINEAGE_COLUMNS),
            columns,
        )
    )
    source_names = {name: column.name for name, column in columns_by_name.items()}
    # Null out filler column names, since another file in the dataset may have a real column with the same name.
    masked_names = F.zip_with(
        "header", "columns", lambda raw_name, name: F.when(~_is_filler(raw_name), name)
    )
    dataset_blocks = blocks.where(F.col("folder") == folder).withColumn(
        "columns", masked_names
    )
    raw_rows = parse_columns(dataset_blocks, source_names).select(
        "file_path", "record_no", SURPLUS_COLUMN, *map(quoted, columns_by_name)
    )
    typed_rows = cast_text_columns(
        raw_rows, {name: column.data_type for name, column in columns_by_name.items()}
    )
    write_jobs = [
        lambda: overwrite_csv(raw_rows, f"{target}/csv/{folder}"),
        lambda: overwrite_table(typed_rows, f"{target}/parquet/{folder}"),
    ]
    _, stored = run_concurrently(blocks.sparkSession, write_jobs)
    non_null_flags = ", ".join(
        f"nvl2({quoted(name)}, 1, NULL)" for name in columns_by_name
    )
    n_values = F.expr(f"sum(size(array_compact(array({non_null_flags})))) AS n_values")
    return stored.groupBy("file_path").agg(F.count("*").alias("n_rows"), n_values)
