"""The state change history dataset and its per-server watermarks."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidewheel.functions.numbers import truncating_div
from tidewheel.functions.times import parse_exact_time, time_literal, to_epoch
from tidewheel.sinks.datasets import PartitionedDataset

# Entry field names, as returned by the history service.
PAYLOAD_FIELDS = [
    "instance_id",
    "state_time",
    "object_id",
    "objecttype_id",
    "host_name",
    "service_description",
    "state_change",
    "state",
    "state_type",
    "current_check_attempt",
    "max_check_attempts",
    "last_state",
    "last_hard_state",
    "output",
]
MONTH = "ym_state_time"
HISTORY_COLUMNS = [*PAYLOAD_FIELDS, "server_name", MONTH]
HISTORY_SCHEMA = StructType(
    [StructField(name, StringType()) for name in HISTORY_COLUMNS]
)

DAY = timedelta(days=1)
HOUR = timedelta(hours=1)
# Number of most recent months scanned to compute per-server watermarks.
WATERMARK_LOOKBACK_MONTHS = 2


def open_history(spark: SparkSession, path: str) -> PartitionedDataset:
    """Open the month-partitioned dataset of state changes at ``path``."""
    return PartitionedDataset(spark, path, HISTORY_SCHEMA, MONTH)


def state_ts() -> Column:
    """Parse ``state_time``, returning null unless it is a valid timestamp in the service's format."""
    return parse_exact_time(F.col("state_time"))


def get_latest_months(changes: DataFrame, n_months: int) -> list[str]:
    """Return the latest ``n_months`` months, newest first, from a table that is not partitioned by month."""
    months = changes.select(MONTH).dropna().distinct().orderBy(F.desc(MONTH))
    return [row[MONTH] for row in months.take(n_months)]


def get_server_watermarks(changes: DataFrame) -> DataFrame:
    """Return each server's watermark (``mark``): its latest valid timestamp in ``changes``, or null if it has none."""
    return changes.groupBy("server_name").agg(F.max(state_ts()).alias("mark"))


def watermark_status(now: datetime) -> Column:
    """Classify the ``mark`` column as 'ok' (a capture can start from it), 'none' or 'future'."""
    return (
        F.when(F.isnull("mark"), "none")
        .when(F.col("mark") > time_literal(now), "future")
        .otherwise("ok")
    )


def report_watermarks(changes: DataFrame, now: datetime) -> DataFrame:
    """Report the per-server watermark, global watermark, status and lag for every server in the history."""
    months = get_latest_months(changes, WATERMARK_LOOKBACK_MONTHS)
    server_watermark = F.max(F.when(F.col(MONTH).isin(months), state_ts()))
    global_watermark = (
        changes.where(F.col(MONTH).isin(months[:1])).agg(F.max(state_ts())).scalar()
    )
    watermarks = changes.groupBy("server_name").agg(server_watermark.alias("mark"))
    return watermarks.withColumns(
        {
            "global_mark": global_watermark,
            "status": watermark_status(now),
            "lag_seconds": to_epoch(time_literal(now)) - to_epoch(F.col("mark")),
        }
    )


def plan_windows(watermarks: DataFrame, now: datetime, *steps: timedelta) -> DataFrame:
    """Split the range from each server's watermark to ``now`` into windows of each step size, numbered newest first.

    Adjacent windows share a boundary. The oldest window is clipped at the watermark, and has zero length if the
    range is an exact multiple of the step. A null or future watermark produces no windows.
    """
    end = time_literal(now)
    step_seconds = F.col("step_seconds")
    n_windows = (
        truncating_div(to_epoch(end) - to_epoch(F.col("mark")), step_seconds) + 1
    )

    def get_window_boundary(n_steps: Column) -> Column:
        return F.timestamp_add("second", -n_steps * step_seconds.cast("bigint"), end)

    return (
        watermarks.where(F.col("mark") <= end)
        .withColumn(
            "step_seconds",
            F.explode(F.lit([int(step.total_seconds()) for step in steps])),
        )
        .withColumn("window_no", F.explode(F.sequence(F.lit(1), n_windows.cast("int"))))
        .select(
            "server_name",
            "step_seconds",
            "window_no",
            F.greatest(get_window_boundary(F.col("window_no")), "mark").alias(
                "window_start"
            ),
            get_window_boundary(F.col("window_no") - 1).alias("window_end"),
        )
    )
