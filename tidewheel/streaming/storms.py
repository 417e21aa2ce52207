"""Incrementally compute storm labels and scores, allowing for arbitrarily late incidents.

A late incident changes the window counts of nearby incidents, so no watermark can finalize a time range. Instead
of keeping all incidents in streaming state, each micro-batch is appended to a month-partitioned table, and only
the time ranges around its incidents are read back and recomputed.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml import Transformer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewheel.functions.numbers import floor_div
from tidewheel.functions.times import from_epoch, month_key, to_epoch
from tidewheel.plans.storms.features import (
    FLAGS,
    StormRule,
    with_keyword_flags,
    with_peak_count,
    with_storm_label,
)
from tidewheel.session import materialize, run_concurrently, scratch_scope
from tidewheel.sinks.batches import UpsertTable, append_once
from tidewheel.sources.tables import read_or_empty
from tidewheel.streaming.runner import (
    build_append_writer,
    run_available_now,
    read_inbox,
)

INCIDENT_SCHEMA = "number string, opened_at timestamp_ntz, description string, close_notes string, received_at timestamp_ntz"
LABEL_SCHEMA = "number string, time_opened timestamp_ntz, close_count bigint, minute_count bigint, label boolean"
SCORE_SCHEMA = "number string, avg_count bigint, n_flags int, probability double, predicted_label boolean"


def label_storms(
    spark: SparkSession, inbox: str, root: str, rule: StormRule = StormRule()
) -> DataFrame:
    """Upsert each incident's storm label into ``labels`` and return that table."""

    def compute_labels(incidents_df: DataFrame) -> DataFrame:
        return with_storm_label(incidents_df, rule, peak=False).withColumnRenamed(
            "opened_at", "time_opened"
        )

    labels_table = UpsertTable(
        spark, f"{root}/labels", StructType.fromDDL(LABEL_SCHEMA), ["number"]
    )
    _upsert_affected_incidents(
        labels_table,
        compute_labels,
        read_inbox(spark, inbox, INCIDENT_SCHEMA),
        ["close_notes"],
        root,
        rule,
    )
    return labels_table.read()


def score_storms(
    spark: SparkSession,
    inbox: str,
    root: str,
    model: Transformer,
    rule: StormRule = StormRule(),
) -> DataFrame:
    """Upsert each incident's score into ``scores`` and return that table. ``model`` must include feature scaling."""

    def compute_scores(incidents_df: DataFrame) -> DataFrame:
        n_flags = F.expr(" + ".join(f"int({flag})" for flag in FLAGS))
        return model.transform(with_peak_count(incidents_df, rule)).withColumn(
            "n_flags", n_flags
        )

    scores_table = UpsertTable(
        spark, f"{root}/scores", StructType.fromDDL(SCORE_SCHEMA), ["number"]
    )
    _upsert_affected_incidents(
        scores_table,
        compute_scores,
        with_keyword_flags(read_inbox(spark, inbox, INCIDENT_SCHEMA)),
        FLAGS,
        root,
        rule,
    )
    return scores_table.read()


def _upsert_affected_incidents(
    table: UpsertTable,
    transform_fn: Callable[[DataFrame], DataFrame],
    stream_df: DataFrame,
    input_columns: Sequence[str],
    root: str,
    rule: StormRule,
) -> None:
    """Recompute and upsert each micro-batch's affected incidents. ``transform_fn`` requires ``input_columns``."""
    history = _IncidentHistory(table.spark, f"{root}/seen", rule)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(table.spark):
            updates_df = transform_fn(
                history.add_and_look_around(batch_df, batch_id)
            ).where("is_affected")
            table.upsert(updates_df.selectExpr(*table.schema.names), batch_id)

    valid_df = stream_df.where("opened_at IS NOT NULL").select(
        "number", "opened_at", *input_columns
    )
    run_available_now(
        root,
        revisions=valid_df.writeStream.foreachBatch(upsert_batch),
        quarantine=build_append_writer(
            stream_df.where("opened_at IS NULL"), f"{root}/quarantine"
        ),
    )


@dataclass(frozen=True)
class _IncidentHistory:
    """All ingested incidents, bucketed into time slots as wide as the largest gap at which one can affect another."""

    spark: SparkSession
    path: str
    rule: StormRule

    @property
    def slot_ticks(self) -> int:
        return max(1, self.rule.storm_reach + self.rule.burst_reach)

    def add_and_look_around(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Append ``batch_df`` to the history and return the distinct incidents within two slots of any of its rows.

        Incidents within one slot are flagged ``is_affected``; the rest only provide context for recomputing them.
        """
        slot = floor_div(to_epoch(F.col("opened_at"), self.rule.unit), self.slot_ticks)
        date_columns = self._day_and_month()
        batch_df = batch_df.withColumn("slot", slot).withColumns(date_columns)
        slots_df = (
            batch_df.selectExpr("slot", "explode(sequence(-2, 2)) AS step")
            .groupBy(F.expr("slot + step AS slot"))
            .agg(F.expr("min(abs(step)) <= 1 AS is_affected"))
        )
        slots_df, _ = run_concurrently(
            self.spark,
            [
                lambda: materialize(slots_df, "slots"),
                lambda: append_once(batch_df, self.path, batch_id, ["month"]),
            ],
        )
        # Days have low cardinality at any data volume. As literals they enable partition and row group pruning.
        days, months = slots_df.agg(*map(F.collect_set, date_columns.values())).first()
        date_filter = F.col("month").isin(months) & F.expr(
            f"day IN ({', '.join(map(str, days)) or 'NULL'})"
        )
        nearby_df = (
            read_or_empty(self.spark, self.path, batch_df.schema)
            .where(date_filter)
            .join(slots_df, "slot")
        )
        return nearby_df.drop("slot", *date_columns).distinct()

    def _day_and_month(self) -> dict[str, Column]:
        day = from_epoch(F.col("slot") * self.slot_ticks, self.rule.unit).cast("date")
        return {"day": F.unix_date(day), "month": month_key(day)}
