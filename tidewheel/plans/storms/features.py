"""Per-incident feature engineering and labelling for mass-closure storms."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewheel.functions.text import keyword_flags
from tidewheel.functions.times import TICKS_PER_SECOND, to_epoch
from tidewheel.operators.quality import enforce_unique_key
from tidewheel.operators.salting import (
    SALT,
    replicate_per_salt,
    salt_mask,
    merge_salt_masks,
)
from tidewheel.operators.windows import centered_max, centered_sums
from tidewheel.session import run_concurrently
from tidewheel.sinks.formats import overwrite_table

# Description keywords that identify the type of system that raised the incident.
KEYWORDS = {
    "network_incident": (
        "socket timeout",
        "nic redundancy",
        "ping failure",
        "networkredundancylostalarm",
    ),
    "nagios_incident": ("nagios",),
    "autosys_incident": ("autosys",),
}
FLAGS = list(KEYWORDS)
NO_NOTES = "no notes"

SALTED_TICK_KEY = ["tick", SALT]
INCIDENT_COLUMNS = ["number", "opened_at", "description", "close_notes"]
FEATURE_COLUMNS = [
    "number",
    "time_opened",
    *FLAGS,
    "avg_count",
    "description",
    "close_notes",
    "close_count",
    "minute_count",
    "label",
]


@dataclass(frozen=True)
class StormRule:
    """Defines a storm as at least ``threshold`` incidents with the same close note within +/- ``storm_seconds``.

    A burst includes all incidents within +/- ``burst_seconds``. Timestamps are first truncated to ``unit``.
    """

    storm_seconds: int = 450
    burst_seconds: int = 30
    threshold: int = 15
    unit: str = "second"

    @property
    def storm_reach(self) -> int:
        return self.storm_seconds * TICKS_PER_SECOND[self.unit]

    @property
    def burst_reach(self) -> int:
        return self.burst_seconds * TICKS_PER_SECOND[self.unit]


def deduplicate_incidents(
    incidents: DataFrame, columns: Sequence[str] = ("description", "close_notes")
) -> DataFrame:
    """Return distinct rows of ``number``, ``opened_at`` and ``columns``, excluding null opening times."""
    return (
        incidents.where("opened_at IS NOT NULL")
        .select("number", "opened_at", *columns)
        .distinct()
    )


def with_keyword_flags(incidents: DataFrame) -> DataFrame:
    """Add one boolean column per keyword group."""
    return incidents.withColumns(keyword_flags(F.col("description"), KEYWORDS))


def with_tick(incidents: DataFrame, rule: StormRule) -> DataFrame:
    """Add ``tick`` (``opened_at`` as epoch time in ``rule.unit``) and a salt column for joins on it."""
    salted = incidents.withColumns(
        {"tick": to_epoch(F.col("opened_at"), rule.unit), SALT: salt_mask("number")}
    )
    # Filter nulls explicitly, or Spark infers this filter on only one side of the join and cannot reuse the scan.
    return salted.where(f"tick IS NOT NULL AND {SALT} IS NOT NULL")


def build_note_series(
    incidents: DataFrame, rule: StormRule, *aggregates: Column
) -> DataFrame:
    """Group deduplicated incidents by ``note`` and ``tick``, computing ``n_incidents`` and ``aggregates``."""
    grouped = _with_note_and_tick(incidents, rule).groupBy("note", "tick")
    return grouped.agg(
        F.count("*").alias("n_incidents"), merge_salt_masks(), *aggregates
    )


def with_close_count(series: DataFrame, rule: StormRule) -> DataFrame:
    """Add ``close_count`` (incidents with the same note in the storm window) and the derived ``label``."""
    close_counts = centered_sums(
        series, "tick", {"close_count": ("n_incidents", rule.storm_reach)}, by=["note"]
    )
    return close_counts.withColumn("label", F.col("close_count") >= rule.threshold)


def build_burst_series(series: DataFrame, rule: StormRule) -> DataFrame:
    """Return one row per ``tick`` with ``minute_count``, the incident count across all notes in the burst window."""
    tick_counts = series.groupBy("tick").agg(
        F.sum("n_incidents").alias("n_incidents"), merge_salt_masks()
    )
    return centered_sums(
        tick_counts, "tick", {"minute_count": ("n_incidents", rule.burst_reach)}
    ).drop("n_incidents")


def with_storm_label(
    incidents: DataFrame, rule: StormRule = StormRule(), peak: bool = True
) -> DataFrame:
    """Add ``close_count``, ``label``, ``minute_count`` and, if ``peak``, ``avg_count`` to deduplicated incidents.

    Range windows run over per-tick counts that are joined back once, so the number of window rows depends on a
    storm's duration in ticks rather than its incident count.
    """
    series = build_note_series(incidents, rule)
    burst_counts = (
        _build_peak_series(series, rule) if peak else build_burst_series(series, rule)
    )
    close_counts = with_close_count(series, rule).drop("n_incidents")
    counts = replicate_per_salt(close_counts).join(
        replicate_per_salt(burst_counts), SALTED_TICK_KEY, "left"
    )
    return (
        _with_note_and_tick(incidents, rule)
        .join(counts, ["note", *SALTED_TICK_KEY], "left")
        .drop("note", *SALTED_TICK_KEY)
    )


def with_peak_count(incidents: DataFrame, rule: StormRule = StormRule()) -> DataFrame:
    """Add only ``minute_count`` and ``avg_count``, which are available before a ticket has a close note."""
    salted = with_tick(incidents, rule)
    peak_counts = _build_peak_series(salted.withColumn("n_incidents", F.lit(1)), rule)
    return salted.join(replicate_per_salt(peak_counts), SALTED_TICK_KEY, "left").drop(
        *SALTED_TICK_KEY
    )


def build_features(incidents: DataFrame, rule: StormRule = StormRule()) -> DataFrame:
    """Build features from a raw incident export. ``avg_count`` is the maximum burst count in the storm window."""
    return _compute_features(deduplicate_incidents(incidents), rule)


def model_features(incidents: DataFrame, rule: StormRule = StormRule()) -> DataFrame:
    """Build only the features the model needs, reducing descriptions to flags before any shuffle."""
    labelled = with_storm_label(
        deduplicate_incidents(with_keyword_flags(incidents), [*FLAGS, "close_notes"]),
        rule,
    )
    return labelled.select(
        "number", F.col("opened_at").alias("time_opened"), *FLAGS, "avg_count", "label"
    )


def publish_features(
    incidents: DataFrame,
    quarantine_path: str,
    view: str = "incident_features",
    rule: StormRule = StormRule(),
) -> DataFrame:
    """Validate key uniqueness, quarantine rows with a null ``opened_at``, and create or replace the feature view."""
    spark = incidents.sparkSession
    distinct_incidents, _ = run_concurrently(
        spark,
        [
            lambda: enforce_unique_key(incidents.select(*INCIDENT_COLUMNS), "number"),
            lambda: overwrite_table(
                incidents.where("opened_at IS NULL"), quarantine_path
            ),
        ],
    )
    _compute_features(
        distinct_incidents.where("opened_at IS NOT NULL"), rule
    ).createOrReplaceTempView(view)
    return spark.table(view)


def _compute_features(distinct_incidents: DataFrame, rule: StormRule) -> DataFrame:
    labelled = with_keyword_flags(with_storm_label(distinct_incidents, rule))
    return labelled.withColumnRenamed("opened_at", "time_opened").select(
        *FEATURE_COLUMNS
    )


def _with_note_and_tick(incidents: DataFrame, rule: StormRule) -> DataFrame:
    return with_tick(incidents, rule).withColumn(
        "note", F.coalesce("close_notes", F.lit(NO_NOTES))
    )


def _build_peak_series(series: DataFrame, rule: StormRule) -> DataFrame:
    return centered_max(
        build_burst_series(series, rule),
        "tick",
        "avg_count",
        "minute_count",
        rule.storm_reach,
    )
