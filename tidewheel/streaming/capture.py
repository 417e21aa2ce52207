"""Streaming jobs that process raw monitoring server replies. Each writes its tables under ``root``."""

from collections.abc import Iterator
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewheel.functions.times import parse_exact_time, to_epoch
from tidewheel.plans.capture.history import HISTORY_COLUMNS, HISTORY_SCHEMA, MONTH
from tidewheel.plans.capture.replies import (
    REPLY_SCHEMA,
    rejection_reason,
    parse_replies,
    raw_content,
    explode_replies,
)
from tidewheel.session import run_concurrently
from tidewheel.sinks.batches import UpsertTable, append_once
from tidewheel.sources.tables import read_or_empty
from tidewheel.streaming.runner import (
    build_append_writer,
    run_available_now,
    read_inbox,
    build_upsert_writer,
)

DEDUP_WINDOW = timedelta(hours=24)
LINEAGE_COLUMNS = ["reply_id", "server_name", "fetched_at", "entry_no"]


def ingest_replies(spark: SparkSession, inbox: str, root: str) -> DataFrame:
    """Append entries with valid timestamps to month-partitioned ``history``, and malformed rows to ``quarantine``."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = explode_replies(batch_df).withColumn("reason", rejection_reason())
        content = F.when(F.isnotnull("reason"), raw_content()).alias("content")
        # Cache the batch so that each reply is parsed only once for both writes.
        cached_df = parsed_df.select(
            *dict.fromkeys([*HISTORY_COLUMNS, *LINEAGE_COLUMNS]), "reason", content
        ).persist()
        history_df = cached_df.where(F.isnotnull(MONTH)).select(*HISTORY_COLUMNS)
        rejected_df = cached_df.where("reason IS NOT NULL").select(
            *LINEAGE_COLUMNS, "reason", "content"
        )
        writes = [
            lambda: append_once(history_df, f"{root}/history", batch_id, [MONTH]),
            lambda: append_once(rejected_df, f"{root}/quarantine", batch_id),
        ]
        try:
            run_concurrently(spark, writes)
        finally:
            cached_df.unpersist()

    run_available_now(
        root,
        ingest=read_inbox(spark, inbox, REPLY_SCHEMA).writeStream.foreachBatch(
            write_batch
        ),
    )
    return read_or_empty(spark, f"{root}/history", HISTORY_SCHEMA)


def drop_refetched(
    spark: SparkSession, inbox: str, root: str, memory: timedelta = DEDUP_WINDOW
) -> DataFrame:
    """Deduplicate state changes, appending the first occurrence of each to ``history``.

    ``memory`` is the length of the deduplication window, which ends at each reply's ``fetched_at``. Entries without
    a timestamp in that window go to ``untimely``. Input batches must arrive in ``fetched_at`` order; the run fails if
    an out-of-order batch causes rows to be dropped. Given that order, no in-window duplicate of a row can arrive once
    event time has advanced more than ``memory`` past it, which is when the watermark lets Spark evict its state.
    """
    entries_df = explode_replies(
        read_inbox(spark, inbox, REPLY_SCHEMA, all_at_once=True)
    ).where("entry_no IS NOT NULL")
    fetched_at = F.col("fetched_at")
    is_in_window = F.coalesce(
        F.col("state_ts").between(fetched_at - F.lit(memory), fetched_at), F.lit(False)
    )
    event_time = F.timestamp_seconds(to_epoch(F.col("state_ts"))).alias("event_time")
    in_window_df = entries_df.where(is_in_window).select(*HISTORY_COLUMNS, event_time)
    deduplicated_df = (
        in_window_df.mapInArrow(_deduplicate_within_batch, in_window_df.schema)
        .withWatermark("event_time", f"{int(memory.total_seconds()) + 1} seconds")
        .dropDuplicates()
        .drop("event_time")
    )
    out_of_window_df = entries_df.where(~is_in_window).select(
        *LINEAGE_COLUMNS, raw_content().alias("content")
    )
    run_available_now(
        root,
        history=build_append_writer(deduplicated_df, f"{root}/history", MONTH),
        untimely=build_append_writer(out_of_window_df, f"{root}/untimely"),
    )
    return read_or_empty(spark, f"{root}/history", HISTORY_SCHEMA)


def track_marks(spark: SparkSession, inbox: str, root: str) -> DataFrame:
    """Upsert each server's reply and entry counts, state-time high-water mark and last fetch time into ``marks``."""
    state_times = F.transform(
        "entries",
        lambda entry: parse_exact_time(F.try_element_at(entry, F.lit("state_time"))),
    )
    server_stats = parse_replies(read_inbox(spark, inbox, REPLY_SCHEMA)).groupBy(
        "server_name"
    )
    server_stats = server_stats.agg(
        F.count("*").alias("n_replies"),
        F.count_if(F.isnull("n_entries")).alias("n_broken"),
        F.coalesce(F.sum("n_entries"), F.lit(0)).alias("n_entries"),
        F.max(F.array_max(state_times)).alias("mark"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    marks_table = UpsertTable(
        spark, f"{root}/marks", server_stats.schema, ["server_name"]
    )
    run_available_now(root, marks=build_upsert_writer(server_stats, marks_table))
    return marks_table.read()


def _deduplicate_within_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch to reduce skew: streaming deduplication shuffles all copies of a row to one task."""
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.schema.names, use_threads=False
        ).aggregate([]).to_batches()
