"""Batch storm prediction for incidents, using a saved model or an external scorer."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.ml import Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewheel.functions.times import from_epoch, to_epoch
from tidewheel.operators.model_calls import Scorer, score_rows
from tidewheel.plans.storms.features import (
    FLAGS,
    NO_NOTES,
    StormRule,
    deduplicate_incidents,
    with_keyword_flags,
    with_storm_label,
)
from tidewheel.plans.storms.model import (
    MODEL_INPUTS,
    SCALED_COUNT,
    STORM_INPUTS,
    Scaling,
)
from tidewheel.session import materialize
from tidewheel.sinks.formats import overwrite_json_lines, overwrite_table
from tidewheel.sources.tables import read_json

NO_DESCRIPTION = "no description"
RECENT_WINDOW = timedelta(days=3)
THRESHOLD_PERCENTS = range(5, 100, 5)

# Input schema for external scorers; opened_at is in epoch milliseconds.
SCORER_INPUT_TYPES = {
    "number": "string",
    "opened_at": "bigint",
    "description": "string",
    "close_notes": "string",
    "max_close_count": "bigint",
    "avg_count": "bigint",
    **dict.fromkeys(FLAGS, "boolean"),
    **dict.fromkeys([SCALED_COUNT, *STORM_INPUTS], "double"),
}


def publish_recent_predictions(
    features: DataFrame,
    model: Transformer,
    view_name: str = "storm_predictions",
    span: timedelta = RECENT_WINDOW,
) -> DataFrame:
    """Create or replace a temp view of predicted and true labels for the ``span`` ending at the latest incident."""
    latest_ts = features.agg(F.max("time_opened")).scalar()
    predictions = model.transform(
        features.where(F.col("time_opened") >= latest_ts - F.lit(span))
    )
    columns = [
        "number",
        "time_opened",
        "predicted_label",
        "probability",
        "label",
        "avg_count",
        *FLAGS,
    ]
    predictions.select(*columns).createOrReplaceTempView(view_name)
    return features.sparkSession.table(view_name)


def evaluate_alerts(
    features: DataFrame,
    model: Transformer,
    target: str,
    threshold_percents: Sequence[int] = THRESHOLD_PERCENTS,
) -> DataFrame:
    """Overwrite ``target`` with each incident's prediction and label, and return a confusion matrix per threshold.

    An incident is flagged if its probability exceeds the threshold. Empty input produces an empty result.
    """
    predictions = model.transform(features).select(
        "number", "time_opened", "probability", "predicted_label", "label"
    )
    # Probabilities have low cardinality, so aggregate before exploding by threshold.
    counts = (
        overwrite_table(predictions, target).groupBy("probability", "label").count()
    )
    counts_by_threshold = counts.withColumn(
        "threshold_pct", F.explode(F.lit(list(threshold_percents)))
    )
    count_filters = {
        "n_eval": "true",
        "n_storm": "label",
        "true_positives": "flagged AND label",
        "false_positives": "flagged AND NOT label",
        "false_negatives": "NOT flagged AND label",
        "true_negatives": "NOT flagged AND NOT label",
    }
    return (
        counts_by_threshold.withColumn(
            "flagged", F.expr("probability > threshold_pct / 100")
        )
        .groupBy("threshold_pct")
        .agg(
            *(
                F.expr(f"sum(IF({condition}, count, 0)) AS {name}")
                for name, condition in count_filters.items()
            )
        )
        .selectExpr(
            "*",
            "try_divide(true_positives, true_positives + false_positives) AS precision",
            "try_divide(true_positives, n_storm) AS recall",
        )
    )


def export_month_features(incidents: DataFrame, month: str, path: str) -> None:
    """Write one month's scorer inputs as JSON Lines.

    The month is processed independently: other months are not read, range windows use milliseconds, and the
    count is scaled using only that month's statistics.
    """
    df = deduplicate_incidents(incidents.where(F.col("ym_opened") == month))
    df = with_keyword_flags(with_storm_label(df, StormRule(unit="millisecond")))
    df = materialize(
        df.fillna({"description": NO_DESCRIPTION, "close_notes": NO_NOTES}),
        "month-features",
    )
    scaled_df = Scaling.fit(df).transformer().transform(df)
    output_df = scaled_df.withColumns(
        {
            "opened_at": to_epoch(F.col("opened_at"), "millisecond"),
            "max_close_count": F.col("close_count"),
        }
    )
    overwrite_json_lines(output_df.select(*SCORER_INPUT_TYPES), path)


def score_json_lines(
    spark: SparkSession, source: str, target: str, scorer: Scorer
) -> DataFrame:
    """Score the JSON Lines at ``source``, write them to ``target`` with ``predicted_values``, and read them back."""
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in SCORER_INPUT_TYPES.items()
    )
    scored_df = score_rows(
        read_json(spark, source, schema), MODEL_INPUTS, scorer, "predicted_values"
    )
    overwrite_json_lines(scored_df, target)
    output_df = read_json(spark, target, scored_df.schema)
    return output_df.withColumn(
        "opened_at", from_epoch(F.col("opened_at"), "millisecond")
    )
