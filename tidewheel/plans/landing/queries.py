"""Conversion jobs that read the ``landing_files`` table from a data directory.

For jobs that need a directory tree, the files in the table are first restored to the session's scratch space.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewheel.plans.landing import loans
from tidewheel.plans.landing.drop_folder import (
    EXTRACT_FOLDER,
    is_archive,
    is_extract,
    is_included_extract,
    is_workbook,
)
from tidewheel.plans.landing.extracts import convert_extracts, infer_types
from tidewheel.plans.landing.ledger import FILE_VERSION_COLUMNS, ConversionStore
from tidewheel.plans.landing.sheet_tables import convert_workbooks
from tidewheel.plans.landing.sheets import export_sheets, read_sheets
from tidewheel.session import make_scratch_path, repartition_small_scan
from tidewheel.sinks.files import write_files
from tidewheel.sources.csv_blocks import SURPLUS_COLUMN, read_archive_blocks
from tidewheel.sources.files import FileSet, list_files, with_file_text
from tidewheel.sources.tables import read_table


def archive_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all zip archives into one table of string records with source lineage columns."""
    archives = _restore_and_list_files(spark, data_dir, is_archive())
    blocks = loans.unpack_archives(
        archives, make_scratch_path(spark, "unreadable-archives")
    )
    return loans.loan_records(blocks).drop("table_no", SURPLUS_COLUMN)


def archive_to_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the archives to a string-typed Parquet dataset in ten buckets and return counts per bucket."""
    archives = _restore_and_list_files(spark, data_dir, is_archive())
    return loans.summarize_buckets(
        loans.convert_to_buckets(archives, make_scratch_path(spark, "loan-buckets"))
    )


def archive_trial_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the first million loan records to a trial extract and return a summary per archive member."""
    blocks = loans.read_leading_blocks(
        _read_landing_files(spark, data_dir, is_archive())
    )
    return loans.write_trial_extract(
        blocks, f"{make_scratch_path(spark, 'trial')}/loans.csv"
    )


def loan_respondent_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast loan amounts and incomes to numbers and aggregate them by lender and year."""
    return loans.summarize_lenders(
        read_archive_blocks(_read_landing_files(spark, data_dir, is_archive()))
    )


def approx_heavy_respondents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lenders with roughly 1% or more of all records, which would skew the buckets."""
    return loans.find_heavy_lenders(
        read_archive_blocks(_read_landing_files(spark, data_dir, is_archive()))
    )


def workbook_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every sheet of every workbook into one table, with cell values as strings."""
    rows = read_sheets(
        _restore_and_list_files(spark, data_dir, is_workbook()),
        make_scratch_path(spark, "unreadable-workbooks"),
    )
    return rows.where("row_no IS NOT NULL").select(
        "file_path", "sheet_name", "row_no", "cells"
    )


def workbook_sheets_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one CSV file per sheet and return each sheet's dimensions and CSV content."""
    target = make_scratch_path(spark, "sheets")
    sheets = export_sheets(
        _restore_and_list_files(spark, data_dir, is_workbook()), target
    )
    return with_file_text(sheets, target, "csv_text", path_column="csv_path").select(
        "file_path",
        "sheet_no",
        "sheet_name",
        "n_rows",
        "n_columns",
        "csv_text",
        "csv_path",
    )


def workbooks_to_typed_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one typed Parquet table per sheet name and return every written value with its column name and type."""
    return convert_workbooks(
        _restore_and_list_files(spark, data_dir, is_workbook()),
        make_scratch_path(spark, "sheet-tables"),
    )


def csv_inferred_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of every CSV extract and flag type drift within a dataset."""
    return infer_types(_read_landing_files(spark, data_dir, is_extract()))


def csv_tree_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write cleaned CSV and typed Parquet copies of the extracts and report the result for each file."""
    extract_files = _restore_and_list_files(
        spark, data_dir, F.col("file_path").startswith(f"{EXTRACT_FOLDER}/")
    )
    return convert_extracts(
        extract_files.where(is_included_extract()), make_scratch_path(spark, "extracts")
    )


def convert_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the whole drop folder to Parquet and return the ledger with one row per file."""
    source_dir = _restore_files(_read_landing_files(spark, data_dir, F.lit(True)))
    return (
        ConversionStore(spark, make_scratch_path(spark, "converted"))
        .run(source_dir)
        .drop(*FILE_VERSION_COLUMNS)
    )


def landing_table_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the drop folder and return every discovered table with its header and row count."""
    store = ConversionStore(spark, make_scratch_path(spark, "converted"))
    store.run(_restore_files(_read_landing_files(spark, data_dir, F.lit(True))))
    return store.read("tables").drop("table_no")


def _read_landing_files(spark: SparkSession, data_dir: str, wanted: Column) -> FileSet:
    return FileSet(read_table(spark, data_dir, "landing_files").where(wanted))


def _restore_files(files: FileSet) -> str:
    path = make_scratch_path(files.files.sparkSession, "drop-folder")
    write_files(repartition_small_scan(files.files, "file_path"), path, "file_bytes")
    return path


def _restore_and_list_files(
    spark: SparkSession, data_dir: str, wanted: Column
) -> FileSet:
    return list_files(
        spark, _restore_files(_read_landing_files(spark, data_dir, wanted))
    )
