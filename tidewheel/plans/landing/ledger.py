"""Incremental, resumable conversion of a whole drop folder to Parquet."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewheel.operators.columns import make_unique_names
from tidewheel.operators.quality import reconcile_row_counts
from tidewheel.operators.ranking import first_per_key
from tidewheel.plans.landing.drop_folder import file_kind, unreadable
from tidewheel.session import materialize, run_concurrently, scratch_scope
from tidewheel.sinks.batches import BATCH_ID, BatchTable
from tidewheel.sinks.formats import overwrite_table
from tidewheel.sources.csv_blocks import (
    read_archive_blocks,
    read_csv_blocks,
    parse_cells,
)
from tidewheel.sources.files import FileSet, list_files
from tidewheel.sources.workbooks import read_sheet_rows

FILES_PER_COMMIT = 200_000
TABLE_KEY = ["file_path", "table_no"]
# A file is reprocessed if any of these columns changes.
FILE_VERSION_COLUMNS = ["file_size", "modified_ns"]


@dataclass(frozen=True)
class ConversionStore:
    """The output tables of a conversion, stored under ``target``.

    ``ledger`` has one row per file. ``tables`` has the header of every CSV file, archive member and sheet, and
    ``rows`` has their rows as string arrays. ``quarantine`` lists unreadable input. Files are converted in batches,
    and a batch is committed once its ledger rows are fully written. A file that is replaced is converted again.
    """

    spark: SparkSession
    target: str

    def read(self, table: str) -> DataFrame:
        """Read one of the four tables, excluding rows from uncommitted batches and superseded file versions."""
        committed_batches = self._table("ledger").committed()
        df = self._table(table).read(committed_batches)
        if len(committed_batches) > 1:
            versions = (
                self._table("ledger")
                .read(committed_batches)
                .select("file_path", BATCH_ID)
            )
            superseded = versions.subtract(
                first_per_key(versions, ["file_path"], [F.desc(BATCH_ID)])
            )
            df = df.join(
                materialize(superseded, "superseded-files"),
                versions.columns,
                "left_anti",
            )
        return df.drop(BATCH_ID)

    def read_columns(self, column_names: Sequence[str]) -> DataFrame:
        """Read ``column_names`` as string columns from every table that has at least one of them."""
        positions = F.transform(
            F.lit(list(column_names)), lambda name: F.array_position("header", name)
        )
        tables = self.read("tables").where(F.array_max(positions) > 0)
        rows = self.read("rows").join(
            tables.select("file_path", "table_no", positions.alias("places")), TABLE_KEY
        )
        lineage = [*TABLE_KEY, "table_name", "record_no"]
        cell_exprs = [
            f"get(cells, int(places[{index}]) - 1)"
            for index in range(len(column_names))
        ]
        return rows.selectExpr(*lineage, *cell_exprs).toDF(
            *lineage, *make_unique_names(column_names, lineage)
        )

    def run(
        self, source_dir: str, files_per_commit: int = FILES_PER_COMMIT
    ) -> DataFrame:
        """Convert the new or changed files under ``source_dir``, and return the ledger."""
        committed_batches = self._table("ledger").committed()
        listing = list_files(self.spark, source_dir)
        with scratch_scope(self.spark):
            pending = listing.files
            if committed_batches:
                join_key = {"stamp": F.struct("file_path", *FILE_VERSION_COLUMNS)}
                pending = pending.withColumns(join_key).join(
                    self.read("ledger").withColumns(join_key), "stamp", "anti"
                )
            pending = materialize(
                pending.withColumn("file_kind", file_kind()), "pending-files"
            )
            n_batches = max(
                math.ceil(pending.count() / files_per_commit),
                0 if committed_batches else 1,
            )
            for batch_no in range(n_batches):
                batch = pending.where(
                    F.pmod(F.xxhash64("file_path"), F.lit(n_batches)) == batch_no
                )
                with scratch_scope(self.spark):
                    self._convert(
                        replace(listing, files=batch), len(committed_batches) + batch_no
                    )
        return self.read("ledger")

    def _table(self, name: str) -> BatchTable:
        return BatchTable(self.spark, f"{self.target}/{name}")

    def _convert(self, batch: FileSet, batch_id: int) -> None:
        def write_batch(table: str, df: DataFrame) -> DataFrame:
            return overwrite_table(df, self._table(table).folder(batch_id))

        archive_blocks, extract_blocks, sheets = run_concurrently(
            self.spark,
            [
                lambda: read_archive_blocks(batch.where("file_kind = 'archive'")),
                lambda: read_csv_blocks(batch.where("file_kind = 'csv'")),
                lambda: read_sheet_rows(batch.where("file_kind = 'workbook'")),
            ],
        )
        blocks = archive_blocks.union(extract_blocks)
        sheets = sheets.withColumnsRenamed(
            {"sheet_no": "table_no", "sheet_name": "table_name"}
        )
        sheets = sheets.withColumn("record_no", F.col("row_no") - 1)
        records = parse_cells(blocks)
        records = records.union(sheets.where("record_no > 0").select(*records.columns))
        table_summaries, stored = run_concurrently(
            self.spark,
            [
                lambda: materialize(_summarize_tables(blocks, sheets), "tables"),
                lambda: write_batch("rows", records),
            ],
        )
        written_counts = stored.groupBy("file_path").agg(F.count("*").alias("n_rows"))
        run_concurrently(
            self.spark,
            [
                lambda: reconcile_row_counts(
                    table_summaries, written_counts, ["file_path"]
                ),
                lambda: write_batch(
                    "tables", table_summaries.where("error IS NULL").drop("error")
                ),
                lambda: write_batch(
                    "quarantine", unreadable(blocks).union(unreadable(sheets))
                ),
            ],
        )
        self._table("ledger").write(
            _build_ledger_rows(batch.files, table_summaries), batch_id
        )


def _summarize_tables(blocks: DataFrame, sheets: DataFrame) -> DataFrame:
    """Return one row per table with its ``header`` and the ``n_rows`` read, and one per unreadable table or file."""
    group_keys = [*TABLE_KEY, "table_name", "error"]
    blocks = blocks.where("error IS NULL OR records IS NULL")
    partial_counts = blocks.selectExpr(
        *group_keys, "header", "n_records AS n_rows"
    ).union(
        sheets.selectExpr(
            *group_keys, "IF(record_no = 0, cells, NULL)", "bigint(record_no > 0)"
        )
    )
    header = F.coalesce(F.max("header"), F.array())
    n_rows = F.coalesce(F.sum("n_rows"), F.lit(0))
    return partial_counts.groupBy(*group_keys).agg(
        header.alias("header"), n_rows.alias("n_rows")
    )


def _build_ledger_rows(files: DataFrame, table_summaries: DataFrame) -> DataFrame:
    """Build one ledger row per file with its status, table count and row count.

    An archive that opens is marked as converted. Its corrupt members count as tables and are listed in the quarantine.
    """
    totals = table_summaries.groupBy("file_path").agg(
        F.count_if(F.isnull("table_no")).alias("n_refusals"),
        F.count("table_no").cast("int").alias("n_tables"),
        F.sum("n_rows").alias("n_rows"),
    )
    status = (
        F.when(F.col("file_kind") == "other", "skipped")
        .when(F.col("n_refusals") > 0, "unreadable")
        .otherwise("converted")
    )
    ledger = files.join(totals, "file_path", "left").fillna(0, ["n_tables", "n_rows"])
    return ledger.select(
        "file_path",
        "file_kind",
        status.alias("status"),
        "n_tables",
        "n_rows",
        *FILE_VERSION_COLUMNS,
    )
