"""Classify the files in a drop folder by path, and quarantine unreadable files."""

import logging

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tidewheel.functions.paths import parent_dir_name
from tidewheel.sinks.formats import overwrite_table

logger = logging.getLogger(__name__)

ARCHIVE_FOLDER = "archives"
WORKBOOK_FOLDER = "workbooks"
EXTRACT_FOLDER = "raw"
SKIPPED_FOLDER_SUFFIX = "_skip"


def is_archive() -> Column:
    return F.col("file_path").rlike(rf"^{ARCHIVE_FOLDER}/[^/]*\.zip\z")


def is_workbook() -> Column:
    return F.col("file_path").rlike(rf"^{WORKBOOK_FOLDER}/[^/]*\.xlsx\z")


def is_extract() -> Column:
    """Match ``.csv`` files at any depth under ``raw``."""
    return F.col("file_path").like(f"{EXTRACT_FOLDER}/%.csv")


def is_included_extract() -> Column:
    """Match extracts that are not directly inside a skipped folder. Files in its subfolders are still included."""
    return is_extract() & ~parent_dir_name("file_path").endswith(SKIPPED_FOLDER_SUFFIX)


def file_kind() -> Column:
    """Classify each file as 'archive', 'workbook', 'csv' or 'other'."""
    return (
        F.when(is_archive(), "archive")
        .when(is_workbook(), "workbook")
        .when(is_included_extract(), "csv")
        .otherwise("other")
    )


def unreadable(parsed: DataFrame) -> DataFrame:
    """Return parse failures with their ``error``: files, individual tables, and oversized records with their bytes."""
    optional_types = {"table_name": "string", "records": "binary"}
    optional_columns = [
        name if name in parsed.columns else f"{dtype}(NULL) AS {name}"
        for name, dtype in optional_types.items()
    ]
    return parsed.where("error IS NOT NULL").selectExpr(
        "file_path", *optional_columns, "error"
    )


def quarantine_unreadable(parsed: DataFrame, path: str) -> None:
    """Overwrite the table of unreadable files at ``path``, and log a warning if there are any."""
    metrics = Observation()
    overwrite_table(
        unreadable(parsed).observe(metrics, F.count("*").alias("n_files")), path
    )
    if metrics.get["n_files"]:
        logger.warning(
            "%d unreadable files or parts of files are listed in %s",
            metrics.get["n_files"],
            path,
        )
