"""Convert workbook sheets to typed Parquet tables with named columns, one table per *dataset*.

A sheet's dataset is its name up to the first dot. Row 1 is the header, and every later row is a record.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tidewheel.functions.paths import safe_file_name
from tidewheel.operators.columns import cast_text_columns, make_unique_names, quoted
from tidewheel.operators.type_inference import TYPE_BITS, parse_fits, type_mask
from tidewheel.plans.landing.datasets import dataset_layouts, write_datasets
from tidewheel.plans.landing.extracts import FILLER_PREFIX
from tidewheel.plans.landing.sheets import SHEET_KEY, read_sheets
from tidewheel.session import create_literal_table, materialize
from tidewheel.sinks.formats import overwrite_table
from tidewheel.sources.files import FileSet
from tidewheel.sources.tables import read_or_empty

FILLER_SHEET = "store"
UNNAMED_PREFIX = "Unnamed: "
ROW_KEY = [*SHEET_KEY, "row_no"]
VALUE_COLUMNS = {
    data_type: f"{data_type}_value" for data_type in [*TYPE_BITS, "string"]
}
CELL_SCHEMA = ", ".join(
    [
        "file_path string, sheet_no int, sheet_name string, row_no bigint, column_name string, column_type string",
        *(f"{name} {data_type}" for data_type, name in VALUE_COLUMNS.items()),
    ]
)


def convert_workbooks(workbooks: FileSet, target: str) -> DataFrame:
    """Overwrite ``tables/<dataset>``, the column ``catalog`` and the ``quarantine`` in ``target``.

    Columns are matched by name and cast to the narrowest type that fits all their values in the dataset. Datasets
    from previous runs that no longer have a sheet are overwritten with empty tables. Returns the written values in
    long format: one row per record and sheet column, with each value in the value column for its type.
    """
    rows = read_sheets(workbooks, f"{target}/quarantine").where("row_no IS NOT NULL")
    columns = materialize(_sheet_columns(rows), "sheet-columns")
    column_positions = F.map_from_entries(
        F.collect_list(F.struct("name", "place"))
    ).alias("places")
    records = rows.where("row_no > 1").join(
        columns.groupBy(*SHEET_KEY, "folder").agg(column_positions), SHEET_KEY
    )
    # Partition by dataset so that writing one dataset does not scan the others.
    records = materialize(records, "sheet-records", ["folder"])

    previous_catalog = read_or_empty(
        rows.sparkSession, f"{target}/catalog", "folder string"
    )
    layouts = dataset_layouts(columns).join(previous_catalog, "folder", "full")
    layouts = materialize(
        layouts.withColumn("columns", F.coalesce("columns", F.array())), "layouts"
    )
    cells = write_datasets(
        overwrite_table(layouts, f"{target}/catalog"),
        partial(_write_and_read_cells, records, target),
        CELL_SCHEMA,
    )
    return cells.join(
        columns.withColumnRenamed("name", "column_name"), [*SHEET_KEY, "column_name"]
    ).select(
        "file_path",
        "sheet_name",
        "row_no",
        "column_name",
        "dataset",
        "column_type",
        *VALUE_COLUMNS.values(),
    )


def _sheet_columns(rows: DataFrame) -> DataFrame:
    """Return the columns to keep for each sheet. Those with a missing or conflicting header are named by position."""
    value = F.col("value")
    is_header = F.col("row_no") == 1
    non_empty_columns = (
        rows.select(*ROW_KEY, F.posexplode("cells").alias("place", "value"))
        .where(value.isNotNull())
        .groupBy(*SHEET_KEY, "place")
        .agg(
            F.max(F.when(is_header, value)).alias("heading"),
            F.bit_and(F.when(~is_header, type_mask(parse_fits(value)))).alias("mask"),
        )
    )
    header = F.col("heading")
    dataset = F.substring_index("sheet_name", ".", 1)
    is_first_occurrence = F.col("place") == F.min("place").over(
        Window.partitionBy(*SHEET_KEY, "heading")
    )
    column_name = F.when(
        is_first_occurrence & ~header.startswith(UNNAMED_PREFIX), header
    ).otherwise(F.concat(F.lit(UNNAMED_PREFIX), "place"))
    named_columns = non_empty_columns.withColumns(
        {"name": column_name, "dataset": dataset, "folder": safe_file_name(dataset)}
    ).drop("heading")
    return named_columns.where(
        ~(
            (F.col("sheet_name") == FILLER_SHEET)
            & F.col("name").startswith(FILLER_PREFIX)
        )
    )


def _write_and_read_cells(
    records: DataFrame, target: str, folder: str, columns: list[Row]
) -> DataFrame:
    """Write one dataset, then read it back unpivoted to one row per record and column."""
    columns_by_output_name = dict(
        zip(make_unique_names([column.name for column in columns], ROW_KEY), columns)
    )
    fields = [
        F.get("cells", F.try_element_at("places", F.lit(column.name)))
        for column in columns
    ]
    raw_df = (
        records.where(F.col("folder") == folder)
        .select(*ROW_KEY, *fields)
        .toDF(*ROW_KEY, *columns_by_output_name)
    )
    typed_df = cast_text_columns(
        raw_df,
        {name: column.data_type for name, column in columns_by_output_name.items()},
    )
    written_df = overwrite_table(typed_df, f"{target}/tables/{folder}")
    if not columns:
        return create_literal_table(records.sparkSession, [], CELL_SCHEMA)

    def build_cell_struct(name: str, column: Row) -> Column:
        values = [
            F.expr(
                f"{quoted(name) if data_type == column.data_type else f'{data_type}(NULL)'} AS {value_column}"
            )
            for data_type, value_column in VALUE_COLUMNS.items()
        ]
        return F.struct(
            F.lit(column.name).alias("column_name"),
            F.lit(column.data_type).alias("column_type"),
            *values,
        )

    return written_df.select(
        *ROW_KEY,
        F.inline(
            F.array(
                *(build_cell_struct(*item) for item in columns_by_output_name.items())
            )
        ),
    )
