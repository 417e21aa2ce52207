"""Incrementally convert loan archives from a landing folder to Parquet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewheel.plans.landing.drop_folder import ARCHIVE_FOLDER, is_archive, unreadable
from tidewheel.plans.landing.loans import (
    NUM_BUCKETS,
    LOAN_COLUMNS,
    all_columns,
    loan_records,
    with_bucket,
)
from tidewheel.session import create_literal_table, run_concurrently, scratch_scope
from tidewheel.sinks.batches import BATCH_ID, append_once
from tidewheel.sources.csv_blocks import SURPLUS_COLUMN, read_archive_blocks
from tidewheel.sources.files import FileSet
from tidewheel.storage import open_folder, qualify_path
from tidewheel.streaming.runner import SOURCE_OPTIONS, run_available_now

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
LOANS_SCHEMA = ", ".join(
    [
        "file_path string, table_no int, member_name string, record_no bigint",
        *[f"{name} string" for name in [*LOAN_COLUMNS, SURPLUS_COLUMN]],
        "partition_key int",
    ]
)


def convert_arriving_archives(
    spark: SparkSession, drop_folder: str, root: str, buckets: int = NUM_BUCKETS
) -> DataFrame:
    """Append records from new archives to ``loans``, partitioned by bucket. Log unreadable archives in ``quarantine``.

    The stream supplies only file paths and tasks read the contents, so archives can be of any size. The output
    includes the union of all header columns, with nulls where an archive lacks a column.
    """
    folder = open_folder(spark, drop_folder)
    prefix = qualify_path(spark, drop_folder) + "/"
    folder.create(ARCHIVE_FOLDER)
    reader = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .options(**SOURCE_OPTIONS)
    )
    files_df = reader.load(f"{drop_folder}/{ARCHIVE_FOLDER}")
    paths_df = files_df.select(
        F.substr("path", F.lit(len(prefix) + 1)).alias("file_path")
    ).where(is_archive())

    def convert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            blocks = read_archive_blocks(FileSet(batch_df, folder))
            records_df = with_bucket(loan_records(blocks, all_columns(blocks)), buckets)
            run_concurrently(
                spark,
                [
                    lambda: append_once(
                        records_df, f"{root}/loans", batch_id, ["partition_key"]
                    ),
                    lambda: append_once(
                        unreadable(blocks), f"{root}/quarantine", batch_id
                    ),
                ],
            )

    run_available_now(root, loans=paths_df.writeStream.foreachBatch(convert_batch))
    return _read_loans(spark, f"{root}/loans")


def _read_loans(spark: SparkSession, path: str) -> DataFrame:
    if not any(
        entry.name.startswith("partition_key=")
        for entry in open_folder(spark, path).entries()
    ):
        return create_literal_table(spark, [], LOANS_SCHEMA)
    loans_df = spark.read.parquet(path, mergeSchema=True).drop(BATCH_ID)
    return loans_df.withColumn("partition_key", F.col("partition_key").cast("int"))
