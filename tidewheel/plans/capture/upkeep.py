"""History table maintenance: merge fetched entries and compute partition statistics."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewheel.functions.hashing import row_fingerprint, row_hash
from tidewheel.plans.capture.history import (
    HISTORY_COLUMNS,
    MONTH,
    PAYLOAD_FIELDS,
    get_server_watermarks,
    state_ts,
)
from tidewheel.plans.capture.replies import explode_replies
from tidewheel.session import (
    repartition_by_row_count,
    create_literal_table,
    materialize,
    repartition_small_scan,
)
from tidewheel.sinks.datasets import PartitionedDataset

LOOKBACK = timedelta(hours=48)
# 2^17 registers give the HyperLogLog sketch a standard error of about 0.3%.
SKETCH_BITS = 17


def extract_valid_entries(replies: DataFrame) -> DataFrame:
    """Return the history columns and ``state_ts`` for all entries with a valid timestamp."""
    entries = explode_replies(repartition_small_scan(replies, "reply_id")).where(
        "state_ts IS NOT NULL"
    )
    return entries.selectExpr(*HISTORY_COLUMNS, "state_ts")


def find_new_rows(candidates: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the distinct ``candidates`` not in ``existing``, using null-safe equality. Expects valid timestamps.

    The scan of ``existing`` is pruned to the months and times that could match a candidate. A single aggregation
    replaces the anti-join, with the number of partitions based on the row count.
    """
    months, min_state_time = candidates.agg(
        F.collect_set(MONTH), F.min("state_time")
    ).first()
    pruned = existing.where(
        F.col(MONTH).isin(months) & (F.col("state_time") >= F.lit(min_state_time))
    )
    combined = candidates.selectExpr(*HISTORY_COLUMNS, "false AS is_stored")
    combined = combined.unionByName(
        pruned.selectExpr(*HISTORY_COLUMNS, "true AS is_stored")
    )
    return (
        repartition_by_row_count(combined, combined.count(), *HISTORY_COLUMNS)
        .groupBy(*HISTORY_COLUMNS)
        .agg(F.bool_or("is_stored").alias("is_stored"))
        .where("NOT is_stored")
        .drop("is_stored")
    )


def merge_entries(
    history: PartitionedDataset, replies: DataFrame, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Append new entries to the history, accepting late arrivals up to ``lookback`` before each server's watermark.

    Returns the inserted rows, with ``is_late`` set for those before the watermark. Idempotent: a rerun inserts nothing.
    """
    history.recover()
    watermarks = materialize(get_server_watermarks(history.read()), "marks")
    within_lookback = F.isnull("mark") | (
        F.col("state_ts") >= F.col("mark") - F.lit(lookback)
    )
    candidates = materialize(
        extract_valid_entries(replies)
        .join(watermarks, "server_name", "left")
        .where(within_lookback),
        "fetched",
    )
    inserted = find_new_rows(candidates, history.read()).join(
        watermarks, "server_name", "left"
    )
    is_late = F.coalesce(state_ts() < F.col("mark"), F.lit(False))
    inserted = materialize(
        inserted.select(*HISTORY_COLUMNS, is_late.alias("is_late")), "inserted"
    )
    history.append(inserted)
    return inserted


def refresh_months(history: PartitionedDataset, replies: DataFrame) -> DataFrame:
    """Rebuild and deduplicate only the month partitions that have entries in ``replies``.

    Returns the before and after row counts for every month, computed from the stored files.
    """
    history.recover()
    fetched = materialize(extract_valid_entries(replies).drop("state_ts"), "fetched")
    counts_before = materialize(
        history.read().groupBy(MONTH).agg(F.count("*").alias("rows_before")),
        "month-sizes",
    )
    replaced_months = history.merge(fetched)
    counts_after = history.read().groupBy(MONTH).agg(F.count("*").alias("rows_after"))
    return _left_join_on_month(counts_after, counts_before).select(
        MONTH,
        F.coalesce(F.col(MONTH).isin(replaced_months), F.lit(False)).alias("replaced"),
        F.coalesce("rows_before", F.lit(0)).alias("rows_before"),
        "rows_after",
    )


def copy_deduplicated(
    source: PartitionedDataset, target: PartitionedDataset
) -> DataFrame:
    """Overwrite the target's partitions with the deduplicated source partitions, and return the target's rows."""
    source.recover()
    if source.is_same(target):
        source.deduplicate()
    else:
        target.copy_distinct(source)
    return target.read()


def compact_and_measure(history: PartitionedDataset) -> DataFrame:
    """Compact the history in place, and return per-month row, server and before/after file counts."""
    history.recover()
    files_before = history.data_files()
    history.compact()
    file_counts = [
        (month, len(files_before[month]), len(files))
        for month, files in history.data_files().items()
    ]
    fingerprint_counts = (
        history.read()
        .groupBy(MONTH, "server_name", *row_fingerprint(PAYLOAD_FIELDS))
        .count()
    )
    month_stats = fingerprint_counts.groupBy(MONTH).agg(
        F.sum("count").alias("n_rows"),
        F.count("*").alias("n_distinct_rows"),
        F.count_distinct("server_name").alias("n_servers"),
    )
    schema = f"{MONTH} string, files_before bigint, files_after bigint"
    return _left_join_on_month(
        month_stats, create_literal_table(history.spark, file_counts, schema)
    )


def summarize_history(changes: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Return the row count, new row count and latest valid timestamp per month and server."""
    tagged_history = changes.select(
        MONTH, "server_name", state_ts().alias("time"), F.lit(False).alias("is_new")
    )
    tagged_new = new_rows.select(MONTH, "server_name", F.lit(True).alias("is_new"))
    grouped = tagged_history.unionByName(tagged_new, allowMissingColumns=True).groupBy(
        MONTH, "server_name"
    )
    return grouped.agg(
        F.count_if(~F.col("is_new")).alias("n_rows"),
        F.count_if("is_new").alias("n_new"),
        F.max("time").alias("last_time"),
    )


def estimate_duplicates(changes: DataFrame) -> DataFrame:
    """Estimate distinct and duplicate row counts per month. Only HyperLogLog sketches are shuffled, not rows."""
    hashed = changes.select(MONTH, row_hash(HISTORY_COLUMNS).alias("content"))
    approx_distinct = F.hll_sketch_estimate(F.hll_sketch_agg("content", SKETCH_BITS))
    counts = hashed.groupBy(MONTH).agg(
        F.count("*").alias("n_rows"),
        F.least(approx_distinct, F.count("*")).alias("est_distinct"),
    )
    return counts.withColumn("est_repeats", F.col("n_rows") - F.col("est_distinct"))


def _left_join_on_month(left: DataFrame, right: DataFrame) -> DataFrame:
    """Left join on the month column using null-safe equality."""
    join_condition = F.col(MONTH).eqNullSafe(F.col("_month"))
    return left.join(
        right.withColumnRenamed(MONTH, "_month"), join_condition, "left"
    ).drop("_month")
