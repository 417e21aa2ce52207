"""Time-based reports: fetch coverage intervals per server, and time spent in each state per check."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewheel.functions.times import TICKS_PER_SECOND, from_epoch, to_epoch
from tidewheel.operators.series import with_next_value, with_running_sums
from tidewheel.plans.capture.history import DAY, state_ts
from tidewheel.plans.capture.replies import BatchLimits, parse_replies
from tidewheel.session import materialize
from tidewheel.sinks.formats import overwrite_table

SERVER_KEY = ["server_name"]
CHECK_KEY = [*SERVER_KEY, "host_name", "service_description"]
# State codes reported by a check, mapped to their labels.
STATES = {"0": "fine", "1": "warning", "2": "critical", "3": "unknown"}
OK_STATE = "0"
DAY_SECONDS = int(DAY.total_seconds())
DAY_MICROSECONDS = DAY_SECONDS * TICKS_PER_SECOND["microsecond"]


def find_coverage_intervals(
    replies: DataFrame, limits: BatchLimits = BatchLimits()
) -> DataFrame:
    """Split the time range of all replies into maximal 'covered', 'failed' and 'unasked' intervals per server.

    Windows are half-open, [start, end), and zero-length windows are ignored. No self-join is needed: running counts
    of opened and closed windows give both the status at each timestamp and the number of replies that overlap
    each interval.
    """
    epoch_micros = F.col("tick")
    count_cols = {
        name: f"n_{name}"
        for name in ("opened", "closed", "unsound_opened", "unsound_closed")
    }
    running_counts = with_running_sums(
        _count_window_boundaries(replies, limits),
        count_cols,
        epoch_micros,
        SERVER_KEY,
        DAY_MICROSECONDS,
    )
    status = F.expr(
        "CASE WHEN opened - closed > unsound_opened - unsound_closed THEN 'covered' "
        "WHEN opened > closed THEN 'failed' ELSE 'unasked' END"
    )
    boundaries = materialize(running_counts.withColumn("status", status), "coverage")
    transitions = with_next_value(
        boundaries,
        "before",
        F.col("status"),
        -epoch_micros,
        SERVER_KEY,
        DAY_MICROSECONDS,
    )
    prior_counts = F.expr(
        "struct(tick, opened - n_opened AS opened, unsound_opened - n_unsound_opened AS unsound)"
    )
    transitions = transitions.where("bounds_span OR status != before")
    return (
        with_next_value(
            transitions,
            "next",
            prior_counts,
            epoch_micros,
            SERVER_KEY,
            DAY_MICROSECONDS,
        )
        .where("next IS NOT NULL")
        .select(
            *SERVER_KEY,
            from_epoch(epoch_micros, "microsecond").alias("stretch_start"),
            from_epoch(F.col("next.tick"), "microsecond").alias("stretch_end"),
            "status",
            F.expr("next.opened - closed AS n_replies"),
            F.expr("next.unsound - unsound_closed AS n_unsound"),
        )
    )


def publish_gaps(
    replies: DataFrame, gaps_path: str, limits: BatchLimits = BatchLimits()
) -> DataFrame:
    """Overwrite the table at ``gaps_path`` with the intervals to backfill, and return all intervals."""
    intervals = materialize(find_coverage_intervals(replies, limits), "stretches")
    overwrite_table(intervals.where("status != 'covered'"), gaps_path)
    return intervals


def measure_availability(changes: DataFrame) -> DataFrame:
    """Compute seconds in each state, availability (the fraction of time OK) and outage statistics per check.

    Rows with the same check and second are merged into one reading with the worst state. A reading lasts until the
    check's next one or, if there is none, the server's last one. An outage is a run of consecutive non-OK readings.
    """
    epoch_secs = F.col("tick")
    is_down = F.col("state") != OK_STATE
    events = changes.where(F.col("state").isin(*STATES)).withColumn(
        "tick", to_epoch(state_ts())
    )
    readings = events.groupBy(*CHECK_KEY, "tick").agg(
        F.max(F.col("state").cast("int")).cast("string").alias("state")
    )
    readings = materialize(readings.where(epoch_secs.isNotNull()), "readings")
    server_end_times = materialize(
        readings.groupBy(*SERVER_KEY).agg(F.max(epoch_secs).alias("end")), "server-ends"
    )
    intervals = with_next_value(
        readings,
        "next",
        F.struct(epoch_secs, is_down.alias("is_down")),
        epoch_secs,
        CHECK_KEY,
        DAY_SECONDS,
    )
    intervals = materialize(
        intervals.join(server_end_times, SERVER_KEY, "left"), "spells"
    )

    duration_secs = F.coalesce("next.tick", "end") - epoch_secs
    totals = intervals.groupBy(*CHECK_KEY, "end").agg(
        F.min(F.struct(epoch_secs, is_down.alias("is_down"))).alias("turn"),
        *(
            F.sum(F.when(F.col("state") == state, duration_secs).otherwise(0)).alias(
                f"seconds_{name}"
            )
            for state, name in STATES.items()
        ),
    )
    later_transitions = intervals.where(F.col("next.is_down") != is_down).select(
        *CHECK_KEY, "end", "next.*"
    )
    transitions = totals.select(*CHECK_KEY, "end", "turn.*").union(later_transitions)
    outages = with_next_value(
        transitions, "recovery", epoch_secs, epoch_secs, CHECK_KEY, DAY_SECONDS
    ).where("is_down")
    outages = outages.groupBy(F.struct(*CHECK_KEY).alias("check")).agg(
        F.count("*").alias("n_outages"),
        F.max(F.coalesce("recovery", "end") - epoch_secs).alias(
            "longest_outage_seconds"
        ),
    )
    return totals.join(outages, F.struct(*CHECK_KEY) == F.col("check"), "left").select(
        *CHECK_KEY,
        from_epoch(F.col("turn.tick")).alias("first_time"),
        *(f"seconds_{name}" for name in STATES.values()),
        F.try_divide("seconds_fine", F.col("end") - F.col("turn.tick")).alias(
            "availability"
        ),
        F.coalesce("n_outages", F.lit(0)).alias("n_outages"),
        "longest_outage_seconds",
    )


def _count_window_boundaries(replies: DataFrame, limits: BatchLimits) -> DataFrame:
    """Count window starts and ends per server and timestamp. Every server gets rows for the global start and end."""
    start, end = (
        to_epoch(F.col(name), "microsecond").alias(name)
        for name in ("window_start", "window_end")
    )
    is_invalid = (~limits.reply_verdict().isin("ok", "empty")).alias("is_unsound")
    flagged = parse_replies(replies.where("window_end > window_start")).select(
        *SERVER_KEY, start, end, is_invalid
    )
    windows = materialize(flagged, "windows")
    time_range = [
        F.lit(bound).cast("bigint")
        for bound in windows.selectExpr("min(window_start)", "max(window_end)").first()
    ]
    window_bounds = windows.selectExpr(
        *SERVER_KEY,
        "is_unsound",
        "stack(2, window_start, true, window_end, false) AS (tick, opens)",
    )
    global_bounds = (
        windows.select(*SERVER_KEY)
        .distinct()
        .withColumn("tick", F.explode(F.array(*time_range)))
    )
    return (
        window_bounds.unionByName(global_bounds, allowMissingColumns=True)
        .groupBy(*SERVER_KEY, "tick")
        .agg(
            F.expr("count_if(opens) AS n_opened"),
            F.expr("count_if(NOT opens) AS n_closed"),
            F.expr("count_if(opens AND is_unsound) AS n_unsound_opened"),
            F.expr("count_if(NOT opens AND is_unsound) AS n_unsound_closed"),
            F.expr("bool_or(opens IS NULL) AS bounds_span"),
        )
    )
