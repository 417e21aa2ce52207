"""Reports on incident storms and related monitoring activity."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewheel.functions.evaluation import prevent_pushdown
from tidewheel.functions.hashing import row_fingerprint
from tidewheel.functions.numbers import floor_div
from tidewheel.functions.times import from_epoch, to_epoch
from tidewheel.operators.salting import replicate_per_salt, merge_salt_masks
from tidewheel.operators.windows import centered_sums
from tidewheel.plans.capture.history import state_ts
from tidewheel.plans.storms.features import (
    SALTED_TICK_KEY,
    StormRule,
    build_burst_series,
    build_note_series,
    deduplicate_incidents,
    with_close_count,
    with_tick,
)
from tidewheel.session import repartition_by_row_count

CRITICAL_STATE = "2"


def find_episodes(incidents: DataFrame, rule: StormRule = StormRule()) -> DataFrame:
    """Sessionize storm incidents into one row per episode, by close note and with a maximum gap of ``storm_reach``."""
    episode_aggs = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("n_incidents").alias("n_incidents"),
        F.min("first_number").alias("first_number"),
    ]
    series = build_note_series(
        deduplicate_incidents(incidents, ["close_notes"]),
        rule,
        F.min("opened_at").alias("started_at"),
        F.max("opened_at").alias("ended_at"),
        F.min("number").alias("first_number"),
    )
    # A time bucket spanning storm_reach cannot contain an episode boundary, so pre-aggregate each bucket to one row.
    # This limits the window below to about 200 rows per note per day, regardless of incident volume.
    buckets = (
        with_close_count(series, rule)
        .where("label")
        .groupBy("note", floor_div(F.col("tick"), rule.storm_reach + 1).alias("slot"))
        .agg(
            F.min("tick").alias("first_tick"),
            F.max("tick").alias("last_tick"),
            *episode_aggs,
        )
    )
    note_window = Window.partitionBy("note").orderBy("slot")
    is_new_episode = (
        F.col("first_tick") - F.lag("last_tick").over(note_window) > rule.storm_reach
    )
    return (
        buckets.withColumn("after_gap", is_new_episode)
        .withColumn("episode", F.count_if("after_gap").over(note_window))
        .groupBy(F.col("note").alias("close_notes"), "episode")
        .agg(*episode_aggs)
        .drop("episode")
    )


def summarize_days(incidents: DataFrame, rule: StormRule = StormRule()) -> DataFrame:
    """Return daily incident counts, storm share, number of distinct storm notes and peak burst count."""
    series = build_note_series(deduplicate_incidents(incidents, ["close_notes"]), rule)
    day = from_epoch(F.col("tick"), rule.unit).cast("date").alias("opened_day")
    totals = with_close_count(series, rule).groupBy(day)
    totals = totals.agg(
        F.sum("n_incidents").alias("n_incidents"),
        F.expr("sum(IF(label, n_incidents, 0)) AS n_storm"),
        F.expr("sum(IF(label, n_incidents, 0)) / sum(n_incidents) AS storm_share"),
        F.expr("count(DISTINCT IF(label, note, NULL)) AS n_storm_notes"),
    )
    peaks = (
        build_burst_series(series, rule)
        .groupBy(day)
        .agg(F.max("minute_count").alias("peak_minute_count"))
    )
    return totals.join(peaks, "opened_day")


def find_flapping(state_changes: DataFrame, rule: StormRule = StormRule()) -> DataFrame:
    """Flag flapping hosts with the storm rule, counting each host's state changes per tick and per storm window."""
    changes = _deduplicate_changes(
        state_changes.where("host_name IS NOT NULL"), rule, F.col("host_name")
    )
    series = changes.groupBy("host_name", "tick").agg(F.count("*").alias("n_changes"))
    return centered_sums(
        series, "tick", {"near_count": ("n_changes", rule.storm_reach)}, ["host_name"]
    ).select(
        "host_name",
        from_epoch(F.col("tick"), rule.unit).alias("state_ts"),
        "n_changes",
        "near_count",
        (F.col("near_count") >= rule.threshold).alias("flapping"),
    )


def count_nearby_changes(
    incidents: DataFrame, state_changes: DataFrame, rule: StormRule = StormRule()
) -> DataFrame:
    """Count state changes in each incident's burst and storm windows, and critical changes in its storm window.

    Incident ticks are unioned into the change series with zero weight, which avoids a range join.
    """
    incident_ticks = with_tick(
        deduplicate_incidents(
            repartition_by_row_count(incidents, incidents.count(), "number"), []
        ),
        rule,
    )
    is_critical = (F.col("state") == CRITICAL_STATE).alias("is_critical")
    changes = _deduplicate_changes(state_changes, rule, is_critical).withColumn(
        "is_change", F.lit(True)
    )
    series = (
        changes.unionByName(
            incident_ticks.select(*SALTED_TICK_KEY), allowMissingColumns=True
        )
        .groupBy("tick")
        .agg(
            F.count_if("is_change").alias("n_changes"),
            F.count_if("is_critical").alias("n_critical"),
            merge_salt_masks(),
        )
    )
    sum_specs = {
        f"changes_{rule.burst_seconds}s": ("n_changes", rule.burst_reach),
        f"changes_{rule.storm_seconds}s": ("n_changes", rule.storm_reach),
        f"critical_{rule.storm_seconds}s": ("n_critical", rule.storm_reach),
    }
    window_counts = replicate_per_salt(centered_sums(series, "tick", sum_specs))
    return incident_ticks.join(window_counts, SALTED_TICK_KEY, "left").select(
        "number", "opened_at", *sum_specs
    )


def _deduplicate_changes(
    state_changes: DataFrame, rule: StormRule, extra_col: Column
) -> DataFrame:
    """Deduplicate rows with valid timestamps, shuffling only ``tick``, ``extra_col`` and a row fingerprint."""
    valid_df = state_changes.withColumn("state_ts", prevent_pushdown(state_ts())).where(
        "state_ts IS NOT NULL"
    )
    tick = to_epoch(F.col("state_ts"), rule.unit).alias("tick")
    hashed_df = valid_df.select(
        tick, extra_col, *row_fingerprint(state_changes.columns)
    )
    return repartition_by_row_count(
        hashed_df, state_changes.count(), *hashed_df.columns
    ).distinct()
