"""Export each workbook sheet to its own CSV file."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewheel.functions.csv_fields import quote_field
from tidewheel.functions.paths import safe_file_name
from tidewheel.plans.landing.drop_folder import quarantine_unreadable
from tidewheel.sinks.files import overwrite_text_files, write_manifest
from tidewheel.sources.files import FileSet
from tidewheel.sources.workbooks import read_sheet_rows

SHEET_KEY = ["file_path", "sheet_no", "sheet_name"]
SHEET_FILE = "sheet.csv"


def read_sheets(workbooks: FileSet, quarantine_path: str) -> DataFrame:
    """Return the materialized ``read_sheet_rows`` output for readable workbooks and quarantine the rest."""
    rows = read_sheet_rows(workbooks)
    quarantine_unreadable(rows, quarantine_path)
    return rows.where("error IS NULL").drop("error")


def export_sheets(workbooks: FileSet, target: str) -> DataFrame:
    """Write each sheet as CSV, from A1 to its last non-empty row and column, and return the sheet manifest.

    ``csv_path`` is relative to ``target``. A rerun overwrites the entire ``sheets`` directory.
    """
    rows = read_sheets(workbooks, f"{target}/quarantine").fillna(0, ["row_no"])
    rows = rows.withColumn(
        "key", safe_file_name(F.concat_ws(" ", "sheet_no", "file_path"))
    )

    # The file format caps a sheet at about a million rows, which bounds the window partition size.
    sheet_window = Window.partitionBy("key")
    n_columns = F.max(F.array_size("cells")).over(sheet_window)
    n_cells = F.array_size("cells")
    n_blank_before = (
        F.col("row_no") - F.lag("row_no").over(sheet_window.orderBy("row_no")) - 1
    )
    lines = F.concat(
        F.repeat(
            F.concat(F.repeat(F.lit(","), n_columns - 1), F.lit("\n")),
            n_blank_before.cast("int"),
        ),
        F.array_join(F.transform("cells", quote_field), ","),
        F.repeat(F.lit(","), n_columns - n_cells),
    )
    overwrite_text_files(
        rows.withColumn("line", lines), f"{target}/sheets", ["row_no"], SHEET_FILE
    )
    csv_path = F.format_string(f"sheets/key=%s/{SHEET_FILE}", "key").alias("csv_path")
    sheet_sizes = rows.groupBy(*SHEET_KEY, csv_path).agg(
        F.max("row_no").alias("n_rows"),
        F.coalesce(F.max(n_cells), F.lit(0)).alias("n_columns"),
    )
    return write_manifest(sheet_sizes, target)
