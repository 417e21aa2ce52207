"""Incremental capture jobs that fetch each server's state changes since a watermark and append them to the history."""

import hashlib
import logging
import time
import uuid
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidewheel.functions.times import time_literal
from tidewheel.plans.capture.clients import HistoryClient
from tidewheel.plans.capture.history import (
    DAY,
    HISTORY_COLUMNS,
    HOUR,
    WATERMARK_LOOKBACK_MONTHS,
    MONTH,
    watermark_status,
    open_history,
    plan_windows,
    get_server_watermarks,
    state_ts,
)
from tidewheel.plans.capture.replies import (
    BatchLimits,
    batch_width,
    rejection_reason,
    raw_content,
)
from tidewheel.session import create_literal_table, materialize, run_concurrently
from tidewheel.sinks.batches import BATCH_ID, BatchTable
from tidewheel.sinks.datasets import PartitionedDataset
from tidewheel.sinks.formats import overwrite_table

logger = logging.getLogger(__name__)

REQUEST_KEY = ["server_name", "window_no", "window_start", "window_end"]
IS_VALID = "reason IS NULL AND state_ts IS NOT NULL"
MALFORMED_REPLY_ERROR = (
    "A reply is cut off, not JSON or without its entries; see the quarantine"
)
PARTITION_STATE_SCHEMA = (
    f"{MONTH} string, n_files bigint, n_bytes bigint, fingerprint string"
)


@dataclass(frozen=True)
class CaptureStore:
    """Storage for a capture's ``history`` dataset and its ``request_log``, ``server_log`` and ``quarantine`` tables."""

    spark: SparkSession
    root: str

    @property
    def history(self) -> PartitionedDataset:
        return open_history(self.spark, f"{self.root}/history")

    def recent_changes(self, n_months: int) -> DataFrame:
        """Read the latest ``n_months`` monthly partitions without scanning older ones."""
        self.history.recover()
        return self.history.read(self.history.newest(n_months))

    def log(self, table: str, df: DataFrame, now: datetime) -> DataFrame:
        """Write ``df`` to a new partition of a log table and return the stored rows."""
        path = f"{self.root}/{table}/entry=id-{uuid.uuid4().hex}"
        return overwrite_table(df.withColumn("run_at", time_literal(now)), path).drop(
            "run_at"
        )

    def read_log(self, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{table}").drop("entry")


@dataclass(frozen=True)
class CaptureRun:
    """The rows that one run appended to the history and to the request log."""

    appended: DataFrame
    request_log: DataFrame


def capture_by_server(
    store: CaptureStore,
    client: HistoryClient,
    now: datetime,
    limits: BatchLimits = BatchLimits(),
) -> CaptureRun:
    """Capture daily windows from each server's watermark. Batches that violate ``limits`` are stored with a warning."""
    watermarks = materialize(
        get_server_watermarks(store.recent_changes(WATERMARK_LOOKBACK_MONTHS)), "marks"
    )
    return capture_incremental(store, client, watermarks, now, DAY, limits)


def capture_strictly(
    store: CaptureStore,
    client: HistoryClient,
    now: datetime,
    limits: BatchLimits = BatchLimits(),
) -> CaptureRun:
    """Capture hourly windows from the global watermark for all servers, including new ones. Reject invalid replies."""
    global_watermark = store.recent_changes(1).agg(F.max(state_ts())).scalar()
    watermarks = materialize(
        client.servers().withColumn("mark", global_watermark), "marks"
    )
    return capture_incremental(
        store, client, watermarks, now, HOUR, limits, strict=True
    )


def run_capture_cycle(
    store: CaptureStore,
    client: HistoryClient,
    now: datetime,
    default_start: datetime,
    limits: BatchLimits = BatchLimits(),
) -> CaptureRun:
    """Fetch new entries, deduplicate and compact. Servers without a recent watermark start at ``default_start``.

    A cycle checkpoints its start times first and commits to ``cycle_log`` last. After an interruption, the next call
    refetches from the same start times, so a partial append leaves no gap and its duplicates are removed.
    """
    history = store.history
    history.recover()
    cycle_starts, cycle_log = (
        BatchTable(store.spark, f"{store.root}/{name}")
        for name in ("cycle_starts", "cycle_log")
    )
    committed_cycles = cycle_log.committed()
    cycle_no = len(committed_cycles)
    watermarks = get_server_watermarks(
        store.recent_changes(WATERMARK_LOOKBACK_MONTHS)
    ).join(client.servers(), "server_name", "full")
    cycle_starts.write(
        watermarks.withColumn("mark", F.coalesce("mark", time_literal(default_start))),
        cycle_no,
    )
    run = capture_incremental(
        store, client, cycle_starts.read([cycle_no]).drop(BATCH_ID), now, DAY, limits
    )

    # Partitions whose files are unchanged since the previous cycle are already compacted and deduplicated.
    # Deduplicating the remaining partitions also compacts them.
    previous_fingerprints = (
        {row.fingerprint for row in cycle_log.read(committed_cycles[-1:]).collect()}
        if committed_cycles
        else set()
    )
    history.deduplicate(
        [
            month
            for month, *_, fingerprint in _get_partition_states(history)
            if fingerprint not in previous_fingerprints
        ]
    )
    partition_states = create_literal_table(
        store.spark, _get_partition_states(history), PARTITION_STATE_SCHEMA
    )
    cycle_log.write(partition_states.withColumn("run_at", time_literal(now)), cycle_no)
    return run


def capture_incremental(
    store: CaptureStore,
    client: HistoryClient,
    watermarks: DataFrame,
    now: datetime,
    step: timedelta,
    limits: BatchLimits = BatchLimits(),
    strict: bool = False,
) -> CaptureRun:
    """Fetch each server's state changes from its watermark (``mark``) to ``now`` and append them to the history.

    Malformed replies and entries without a valid timestamp are quarantined; with ``strict``, so are entire replies
    that violate ``limits``. Windows newer than a failed request are deferred to the next run, so no watermark advances
    past a gap. This affects only the failing server, or all servers with ``strict``, where the watermark is global.
    """
    reply_rows, request_log = issue_requests(
        store, client, watermarks, now, step, limits, strict
    )
    # An entry on a window boundary is returned for both windows; keep the copy from the later one.
    deduplicated = reply_rows.where(
        "state_ts IS NULL OR state_ts < window_end OR window_no = 1"
    )
    accepted = deduplicated.where(IS_VALID)
    if not (failed_requests := request_log.where("outcome = 'failed'")).isEmpty():
        accepted = _filter_before_oldest_failure(
            accepted, failed_requests, all_servers=strict
        )
    quarantined = deduplicated.where("reason IS NOT NULL").select(
        *REQUEST_KEY, "reply_id", "entry_no", "reason", "content"
    )
    run_concurrently(
        store.spark,
        [
            lambda: store.history.append(accepted),
            lambda: store.log("quarantine", quarantined, now),
            lambda: store.log(
                "server_log", _audit_servers(watermarks, request_log, now), now
            ),
        ],
    )
    return CaptureRun(accepted.selectExpr(*HISTORY_COLUMNS), request_log)


def issue_requests(
    store: CaptureStore,
    client: HistoryClient,
    watermarks: DataFrame,
    now: datetime,
    step: timedelta,
    limits: BatchLimits = BatchLimits(),
    strict: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Send and log one request per server and window. Return the exploded replies and the new log rows."""
    plan_metrics = Observation()
    log_metrics = Observation()
    requests = plan_windows(watermarks, now, step).select(*REQUEST_KEY)
    requests = materialize(
        requests.observe(plan_metrics, F.count("*").alias("n_requests")), "requests"
    )
    start_time = time.perf_counter()
    # Materialize immediately so that each call is made only once and its reply survives executor loss.
    reply_rows = materialize(
        _with_rejection_reason(client.fetch(requests), limits, strict), "answers"
    )
    avg_request_seconds = (time.perf_counter() - start_time) / max(
        plan_metrics.get["n_requests"], 1
    )

    request_log = _audit_requests(requests, reply_rows, limits, avg_request_seconds)
    n_anomalous = F.count_if(
        ~F.col("outcome").isin("ok", "empty") | (F.col("n_quarantined") > 0)
    )
    request_log = store.log(
        "request_log", request_log.observe(log_metrics, n_anomalous.alias("n_odd")), now
    )
    if log_metrics.get["n_odd"]:
        logger.warning(
            "%d requests had odd answers; see %s/request_log",
            log_metrics.get["n_odd"],
            store.root,
        )
    return reply_rows, request_log


def _with_rejection_reason(
    reply_rows: DataFrame, limits: BatchLimits, strict: bool
) -> DataFrame:
    """Add a ``reason`` to rows that fail validation, and drop entries outside the requested window."""
    verdict = limits.reply_verdict()
    reason = (
        F.coalesce(F.when(~verdict.isin("ok", "empty"), verdict), rejection_reason())
        if strict
        else rejection_reason()
    )
    return (
        reply_rows.where(
            "state_ts IS NULL OR state_ts BETWEEN window_start AND window_end"
        )
        .withColumn("reason", F.when(F.isnull("error"), reason))
        .withColumn("content", F.when(F.isnotnull("reason"), raw_content()))
        .withColumn("field_names", F.to_json(F.map_keys("entry")))
        .drop("entry", "broken_body", "n_entries", "n_columns", "has_time_field")
    )


def _audit_requests(
    requests: DataFrame,
    reply_rows: DataFrame,
    limits: BatchLimits,
    avg_request_seconds: float,
) -> DataFrame:
    """Build one audit row per request, with an ``error`` if the call failed or returned a malformed reply.

    Requests that the client did not time default to ``avg_request_seconds`` and are flagged with ``seconds_shared``.
    """
    is_valid = F.expr(IS_VALID)
    field_lists_json = F.collect_set(F.when(is_valid, F.col("field_names")))
    field_names = F.array_distinct(
        F.flatten(
            F.transform(
                field_lists_json, lambda text: F.from_json(text, "array<string>")
            )
        )
    )
    request_stats = reply_rows.groupBy("server_name", "window_no").agg(
        F.count_if(is_valid).alias("n_rows"),
        batch_width(F.count_if(is_valid), field_names).alias("n_columns"),
        F.count("reason").alias("n_quarantined"),
        F.max("seconds").alias("seconds"),
        F.coalesce(
            F.max("error"),
            F.when(F.bool_or(F.col("reason") == "broken"), MALFORMED_REPLY_ERROR),
        ).alias("error"),
        F.bool_or(F.isnotnull("error")).alias("has_failed"),
    )
    defaults = {
        "n_rows": 0,
        "n_columns": 0,
        "n_quarantined": 0,
        "seconds": avg_request_seconds,
    }
    outcome = F.when(F.col("has_failed"), "failed").otherwise(
        limits.verdict(F.col("n_rows"), F.col("n_columns"))
    )
    audited = requests.join(request_stats, ["server_name", "window_no"], "left")
    with_defaults = audited.withColumn("seconds_shared", F.isnull("seconds")).fillna(
        defaults
    )
    return with_defaults.withColumn("outcome", outcome).drop("has_failed")


def _audit_servers(
    watermarks: DataFrame, request_log: DataFrame, now: datetime
) -> DataFrame:
    totals = request_log.groupBy("server_name").agg(
        F.count("*").alias("n_requests"),
        F.sum("n_rows").alias("n_rows"),
        F.sum("seconds").alias("seconds"),
        F.bool_or("seconds_shared").alias("seconds_shared"),
    )
    return (
        watermarks.withColumn("status", watermark_status(now))
        .join(totals, "server_name", "left")
        .fillna(0)
    )


def _filter_before_oldest_failure(
    accepted: DataFrame, failed_requests: DataFrame, all_servers: bool
) -> DataFrame:
    if all_servers:
        return accepted.where(
            F.col("window_no") > failed_requests.agg(F.max("window_no")).scalar()
        )
    oldest_failures = failed_requests.groupBy("server_name").agg(
        F.max("window_no").alias("oldest_failed")
    )
    return accepted.join(oldest_failures, "server_name", "left").where(
        "window_no > coalesce(oldest_failed, 0)"
    )


def _get_partition_states(
    history: PartitionedDataset,
) -> list[tuple[str | None, int, int, str]]:
    """Return each partition's value, file count, size in bytes and a fingerprint of its file names."""
    return [
        (
            month,
            len(files),
            sum(file.size for file in files),
            hashlib.sha256(
                "\n".join(sorted(file.name for file in files)).encode()
            ).hexdigest(),
        )
        for month, files in history.data_files().items()
    ]
