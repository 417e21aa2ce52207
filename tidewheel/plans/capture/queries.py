"""Queries that run the capture jobs against the tables in a data directory.

``state_changes`` holds the existing history and ``state_replies`` holds recorded service replies. Jobs that modify
the history operate on a month-partitioned copy in the session's scratch space.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewheel.functions.times import to_epoch
from tidewheel.operators.ranking import with_running_total
from tidewheel.plans.capture import upkeep
from tidewheel.plans.capture.clients import RecordedClient
from tidewheel.plans.capture.history import (
    DAY,
    HISTORY_COLUMNS,
    HOUR,
    WATERMARK_LOOKBACK_MONTHS,
    MONTH,
    get_latest_months,
    open_history,
    plan_windows,
    report_watermarks,
    get_server_watermarks,
)
from tidewheel.plans.capture.jobs import (
    CaptureStore,
    capture_by_server,
    capture_strictly,
    issue_requests,
    run_capture_cycle,
)
from tidewheel.plans.capture.replies import audit_replies, explode_replies
from tidewheel.plans.capture.timelines import measure_availability, publish_gaps
from tidewheel.session import materialize, make_scratch_path, repartition_small_scan
from tidewheel.sinks.formats import append_table
from tidewheel.sources.tables import read_table

DAILY_RUN_AT = datetime(2023, 7, 30, 6)
FINAL_RUN_AT = datetime(2023, 8, 3)
FIRST_START = datetime(2023, 7, 1)
ROWS_PER_APPEND = 250_000


def server_high_water(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each server's watermark and which servers the daily capture would skip."""
    return report_watermarks(read_table(spark, data_dir, "state_changes"), DAILY_RUN_AT)


def backfill_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily and hourly request windows needed to backfill each server."""
    return plan_windows(
        _get_recent_watermarks(spark, data_dir), DAILY_RUN_AT, DAY, HOUR
    )


def reply_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the raw replies into one row per entry, with its server, month and timestamp."""
    entries = explode_replies(
        repartition_small_scan(_read_replies(spark, data_dir), "reply_id")
    ).where("entry_no IS NOT NULL")
    entries = entries.selectExpr("reply_id", "entry_no", *HISTORY_COLUMNS, "state_ts")
    return entries.withColumn("state_epoch", to_epoch(F.col("state_ts")))


def reply_batch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each reply's entry and column counts, and whether it passes strict and lenient validation."""
    return audit_replies(
        repartition_small_scan(_read_replies(spark, data_dir), "reply_id")
    )


def capture_daily_by_server(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily capture from per-server watermarks and return the appended rows."""
    return capture_by_server(
        _store(spark, data_dir), _create_client(spark, data_dir), DAILY_RUN_AT
    ).appended


def capture_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily capture's audit log, with one row per request."""
    store = CaptureStore(spark, make_scratch_path(spark, "capture"))
    issue_requests(
        store,
        _create_client(spark, data_dir),
        _get_recent_watermarks(spark, data_dir),
        DAILY_RUN_AT,
        DAY,
    )
    request_log = store.read_log("request_log")
    return request_log.select(
        "server_name", "window_end", "window_start", "n_rows", "n_columns", "outcome"
    )


def capture_hourly_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows the hourly capture appends from the global watermark, rejecting invalid replies in full."""
    return capture_strictly(
        _store(spark, data_dir), _create_client(spark, data_dir), FINAL_RUN_AT
    ).appended


def capture_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the entries quarantined by the hourly capture per reply and reason, for inspection or refetching."""
    store = _store(spark, data_dir)
    capture_strictly(store, _create_client(spark, data_dir), FINAL_RUN_AT)
    grouped_rejections = store.read_log("quarantine").groupBy(
        "reply_id", "server_name", "reason"
    )
    return grouped_rejections.agg(F.count("entry_no").alias("n_entries"))


def capture_and_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the history by month and server after a full fetch, deduplication and compaction cycle."""
    store = _store(spark, data_dir)
    run = run_capture_cycle(
        store, _create_client(spark, data_dir), FINAL_RUN_AT, FIRST_START
    )
    new_rows = upkeep.find_new_rows(
        run.appended, read_table(spark, data_dir, "state_changes")
    )
    return upkeep.summarize_history(store.history.read(), new_rows)


def incremental_merge_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows added by an insert-only merge with a two-day lookback for late-arriving entries."""
    return upkeep.merge_entries(
        _store(spark, data_dir).history, _read_replies(spark, data_dir)
    )


def refresh_touched_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's row count before and after rebuilding only the partitions affected by the replies."""
    return upkeep.refresh_months(
        _store(spark, data_dir).history, _read_replies(spark, data_dir)
    )


def dedup_state_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deduplicated copy of the history to a new month-partitioned dataset and return its rows."""
    target = open_history(spark, make_scratch_path(spark, "distinct-history"))
    return upkeep.copy_deduplicated(_store(spark, data_dir).history, target)


def compact_state_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a history written as separate files per server and return each month's row and file counts."""
    path = make_scratch_path(spark, "scattered-history")
    _write_by_server(read_table(spark, data_dir, "state_changes"), path)
    return upkeep.compact_and_measure(open_history(spark, path))


def approx_partition_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the duplicate rows in each month to identify partitions worth rewriting."""
    return upkeep.estimate_duplicates(read_table(spark, data_dir, "state_changes"))


def capture_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each server's covered, failed and unrequested time intervals, and publish the gaps as a worklist."""
    return publish_gaps(
        repartition_small_scan(_read_replies(spark, data_dir), "reply_id"),
        make_scratch_path(spark, "gap-worklist"),
    )


def check_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time per state, availability and outage statistics for each monitored check."""
    return measure_availability(read_table(spark, data_dir, "state_changes"))


def _get_recent_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    changes = read_table(spark, data_dir, "state_changes")
    return get_server_watermarks(
        changes.where(
            F.col(MONTH).isin(get_latest_months(changes, WATERMARK_LOOKBACK_MONTHS))
        )
    )


def _read_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "state_replies")


def _create_client(spark: SparkSession, data_dir: str) -> RecordedClient:
    return RecordedClient(_read_replies(spark, data_dir))


def _store(spark: SparkSession, data_dir: str) -> CaptureStore:
    store = CaptureStore(spark, make_scratch_path(spark, "capture"))
    store.history.load(f"{data_dir}/state_changes.parquet")
    return store


def _write_by_server(changes: DataFrame, path: str) -> None:
    """Write the history as if appended incrementally: one server per file, and many files for high-volume servers."""
    task_counts = changes.groupBy("server_name").agg(
        F.ceil(F.count("*") / ROWS_PER_APPEND).alias("n_tasks")
    )
    task_ranges = materialize(
        with_running_total(task_counts, "last_task", F.col("n_tasks"), ["server_name"]),
        "appends",
    )
    salt = F.xxhash64("_metadata.file_name", "_metadata.row_index")
    salted_changes = changes.withColumn("place", salt).join(task_ranges, "server_name")
    n_tasks = task_ranges.agg(F.max("last_task")).first()[0] or 1
    salted_changes = salted_changes.repartitionById(
        n_tasks, F.expr("int(last_task - 1 - pmod(place, n_tasks))")
    )
    append_table(salted_changes.selectExpr(*HISTORY_COLUMNS), path, [MONTH])
