"""Ingest loan records from zipped CSV files that are far larger than memory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewheel.errors import DataQualityError
from tidewheel.functions.numbers import digit_bucket
from tidewheel.operators.columns import make_unique_names
from tidewheel.operators.quality import reconcile_row_counts
from tidewheel.operators.ranking import with_running_total
from tidewheel.plans.landing.drop_folder import quarantine_unreadable
from tidewheel.session import materialize, scratch_scope
from tidewheel.sinks.batches import BATCH_ID
from tidewheel.sinks.files import write_csv_file
from tidewheel.sinks.formats import overwrite_table
from tidewheel.sources.csv_blocks import (
    SURPLUS_COLUMN,
    read_archive_blocks,
    parse_columns,
    count_source_records,
)
from tidewheel.sources.files import FileSet

# Expected columns in the loan files.
LOAN_COLUMNS = [
    "as_of_year",
    "respondent_id",
    "loan_type_name",
    "loan_purpose_name",
    "loan_amount_000s",
    "action_taken_name",
    "state_abbr",
    "county_name",
    "applicant_income_000s",
    "denial_reason",
]
MEMBER_KEY = ["file_path", "member_name"]
ADDED_COLUMNS = [
    *MEMBER_KEY,
    "table_no",
    "table_name",
    "record_no",
    SURPLUS_COLUMN,
    "partition_key",
    "position",
    BATCH_ID,
]
# Exceeding this many distinct column names means data rows were parsed as headers; the table would be too wide.
MAX_COLUMNS = 10_000
NUM_BUCKETS = 10
TRIAL_RECORDS = 1_000_000
INITIAL_TRIAL_ARCHIVES = 128
# This many counters keeps the sketch's count error below 0.1% of the records.
SKETCH_COUNTERS = 10_000


def unpack_archives(archives: FileSet, quarantine_path: str) -> DataFrame:
    """Return the materialized blocks of all CSV members, quarantining unreadable archives and members."""
    blocks = read_archive_blocks(archives)
    quarantine_unreadable(blocks, quarantine_path)
    return blocks


def loan_records(blocks: DataFrame, columns: Sequence[str] = LOAN_COLUMNS) -> DataFrame:
    """Parse each record into a row of string columns, with its source archive, member and record number."""
    column_mapping = dict(
        zip(make_unique_names(columns, reserved=ADDED_COLUMNS), columns)
    )
    return parse_columns(blocks, column_mapping).withColumnRenamed(
        "table_name", "member_name"
    )


def all_columns(blocks: DataFrame) -> list[str]:
    """Return the expected columns, followed by any additional columns found in the headers."""
    header_columns = (
        blocks.select(F.explode("columns").alias("name"))
        .distinct()
        .take(MAX_COLUMNS + 1)
    )
    if len(header_columns) > MAX_COLUMNS:
        raise DataQualityError(
            f"The headers name more than {MAX_COLUMNS} different columns"
        )
    return [
        *LOAN_COLUMNS,
        *sorted({row.name for row in header_columns} - set(LOAN_COLUMNS)),
    ]


def with_bucket(records: DataFrame, n_buckets: int = NUM_BUCKETS) -> DataFrame:
    """Add ``partition_key``: the digits of ``respondent_id`` as a number, modulo ``n_buckets``."""
    return records.withColumn(
        "partition_key", digit_bucket(F.col("respondent_id"), n_buckets)
    )


def convert_to_buckets(
    archives: FileSet, target: str, n_buckets: int = NUM_BUCKETS
) -> DataFrame:
    """Overwrite ``loans`` in ``target`` with all records, partitioned by bucket, and reconcile row counts.

    Each task writes its own rows to every bucket, so skew toward one lender does not slow the write.
    """
    with scratch_scope(archives.files.sparkSession):
        blocks = unpack_archives(archives, f"{target}/quarantine")
        records = with_bucket(loan_records(blocks, all_columns(blocks)), n_buckets)
        written_df = overwrite_table(records, f"{target}/loans", ["partition_key"])
        written_counts = written_df.groupBy("file_path").agg(
            F.count("*").alias("n_rows")
        )
        reconcile_row_counts(
            count_source_records(blocks, ["file_path"]), written_counts, ["file_path"]
        )
    return written_df


def summarize_buckets(loans: DataFrame) -> DataFrame:
    """Return the row and distinct lender counts per bucket, along with the total row count."""
    bucket_counts = loans.groupBy("partition_key")
    bucket_counts = bucket_counts.agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("respondent_id").alias("n_respondents"),
    )
    return bucket_counts.withColumn("total_rows", loans.agg(F.count("*")).scalar())


def read_leading_blocks(
    archives: FileSet,
    min_records: int = TRIAL_RECORDS,
    n_archives: int = INITIAL_TRIAL_ARCHIVES,
) -> DataFrame:
    """Read blocks from enough archives, in path order, to cover ``min_records`` (0 reads all archives).

    Starts with ``n_archives`` and quadruples the count until there are enough records or no more archives.
    """
    while min_records > 0:
        leading_paths = (
            archives.files.select("file_path").orderBy("file_path").limit(n_archives)
        )
        last_path, n_found = leading_paths.agg(F.max("file_path"), F.count("*")).first()
        if n_found < n_archives:
            break
        blocks = read_archive_blocks(archives.where(F.col("file_path") <= last_path))
        if (count_source_records(blocks, []).first().n_rows or 0) >= min_records:
            return blocks
        n_archives *= 4
    return read_archive_blocks(archives)


def write_trial_extract(
    blocks: DataFrame, output_path: str, max_records: int = TRIAL_RECORDS
) -> DataFrame:
    """Write the first ``max_records`` records (0 for all) to one CSV file and return a summary per archive member.

    Offsets are computed from the members' record counts, so blocks past the limit are never parsed.
    """
    table_key = ["file_path", "table_name", "table_no"]
    member_offsets = with_running_total(
        count_source_records(blocks, table_key).where("n_rows > 0"),
        "through",
        F.col("n_rows"),
        table_key,
    )

    def is_within_limit(position: Column) -> Column:
        return position <= max_records if max_records > 0 else F.lit(True)

    member_offsets = member_offsets.select(
        *table_key, (F.col("through") - F.col("n_rows")).alias("position")
    )
    member_offsets = materialize(
        member_offsets.where(is_within_limit(F.col("position") + 1)), "member-offsets"
    )
    selected_blocks = blocks.join(member_offsets, table_key)
    selected_blocks = selected_blocks.where(
        is_within_limit(F.col("position") + F.col("first_record_no"))
    )
    records = loan_records(selected_blocks, all_columns(selected_blocks))
    numbered_records = records.join(
        member_offsets.drop("table_name"), ["file_path", "table_no"]
    )
    numbered_records = numbered_records.withColumn(
        "position", F.col("position") + F.col("record_no")
    )
    extract = materialize(
        numbered_records.where(is_within_limit(F.col("position"))), "trial-extract"
    )
    columns = [name for name in records.columns if name not in ADDED_COLUMNS]
    write_csv_file(
        extract, output_path, ["position"], columns, rest=F.col(SURPLUS_COLUMN)
    )
    return extract.groupBy(*MEMBER_KEY).agg(
        F.count("*").alias("n_taken"),
        F.min("position").alias("first_position"),
        F.max("position").alias("last_position"),
        F.max_by("respondent_id", "position").alias("last_respondent_id"),
    )


def summarize_lenders(blocks: DataFrame) -> DataFrame:
    """Return the loan count, total amount and amount-to-income ratio per lender and year."""
    amount, income = (
        F.when(F.col(name).rlike(r"^[0-9]{1,9}\z"), F.col(name).try_cast("bigint"))
        for name in ("loan_amount_000s", "applicant_income_000s")
    )
    has_amount_and_income = amount.isNotNull() & income.isNotNull()
    records = loan_records(
        blocks,
        ["respondent_id", "as_of_year", "loan_amount_000s", "applicant_income_000s"],
    )
    return records.groupBy("respondent_id", "as_of_year").agg(
        F.count("*").alias("n_loans"),
        F.sum(amount).alias("amount_sum"),
        F.try_divide(
            F.sum(F.when(has_amount_and_income, amount)),
            F.sum(F.when(has_amount_and_income, income)),
        ).alias("amount_to_income"),
    )


def find_heavy_lenders(
    blocks: DataFrame, min_share: float = 0.01, n_buckets: int = NUM_BUCKETS
) -> DataFrame:
    """Find lenders with roughly ``min_share`` or more of all records, using a single-pass frequent-items sketch.

    The threshold is 25% below ``min_share`` so that underestimated counts do not cause false negatives.
    """
    threshold = 0.75 * min_share
    n_candidates = int(1 / threshold) + 1
    sketch_sql = f"approx_top_k(respondent_id, {n_candidates}, {max(SKETCH_COUNTERS, 50 * n_candidates)})"
    top_k_df = loan_records(blocks, ["respondent_id"]).agg(
        F.expr(f"{sketch_sql} FILTER (WHERE respondent_id IS NOT NULL) AS lenders"),
        F.count("*").alias("total_rows"),
    )
    lenders = top_k_df.select(
        F.inline("lenders").alias("respondent_id", "est_rows"), "total_rows"
    )
    heavy_hitters = with_bucket(
        lenders.where(F.col("est_rows") >= F.col("total_rows") * threshold), n_buckets
    )
    return heavy_hitters.select(
        "respondent_id", "partition_key", "est_rows", "total_rows"
    )
