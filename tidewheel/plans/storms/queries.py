"""Storm queries over the ``incidents`` table in a data directory. Output goes to the session's scratch directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewheel.functions.times import from_epoch, to_epoch
from tidewheel.plans.storms import reports
from tidewheel.plans.storms.features import (
    INCIDENT_COLUMNS,
    model_features,
    publish_features,
    deduplicate_incidents,
)
from tidewheel.plans.storms.model import MODEL_INPUTS, Scaling, load_model, save_model
from tidewheel.plans.storms.scorers import ThresholdScorer
from tidewheel.plans.storms.scoring import (
    evaluate_alerts,
    export_month_features,
    publish_recent_predictions,
    score_json_lines,
)
from tidewheel.plans.storms.training import (
    TrainingSet,
    describe_weights,
    estimate_split,
    fit_model,
    filter_training_period,
    split_by_time,
    tune_l2,
)
from tidewheel.session import (
    create_literal_table,
    materialize,
    make_scratch_path,
    make_scratch_name,
)
from tidewheel.sinks.catalog import create_external_table
from tidewheel.sinks.formats import (
    cluster_by_partition,
    overwrite_json_lines,
    overwrite_table,
)
from tidewheel.sources.tables import read_json, read_table

TRAINING_ANCHOR = datetime(2023, 7, 1)
SCORED_MONTH = "2023-07"
MODEL_NAME = "storm_classifier"
DEFAULT_L2 = 1.0

# Schemas for the empty results returned when there is insufficient training data.
WEIGHTS_SCHEMA = "term string, weight double, n_train bigint, objective double"
TRIALS_SCHEMA = (
    "trial_no int, l2 double, n_train bigint, n_eval bigint, eval_auc double, eval_log_loss double, "
    "is_best boolean"
)
PREDICTIONS_SCHEMA = (
    "number string, time_opened timestamp_ntz, predicted_label boolean, probability double, label boolean, "
    "avg_count bigint, network_incident boolean, nagios_incident boolean, autosys_incident boolean"
)
ALERTS_SCHEMA = (
    "threshold_pct int, n_eval bigint, n_storm bigint, true_positives bigint, false_positives bigint, "
    "false_negatives bigint, true_negatives bigint, precision double, recall double"
)
SCORES_SCHEMA = (
    "number string, time_opened timestamp_ntz, avg_count bigint, label boolean, probability double, "
    "probability_before double, predicted_label boolean"
)


def incident_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the feature view with each incident's keyword flags, time window counts and storm label."""
    return publish_features(
        read_table(spark, data_dir, "incidents"),
        make_scratch_path(spark, "untimed-incidents"),
    )


def incident_external_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write incidents partitioned by month, register an external table, and query it to profile each month."""
    incidents = read_table(spark, data_dir, "incidents")
    path = make_scratch_path(spark, "incidents")
    overwrite_table(cluster_by_partition(incidents, ["ym_opened"]), path, ["ym_opened"])
    table = create_external_table(
        spark, make_scratch_name("incidents"), path, incidents.schema, ["ym_opened"]
    )
    return table.groupBy("ym_opened").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("number").alias("n_incidents"),
        F.min("opened_at").alias("first_opened"),
        F.max("opened_at").alias("last_opened"),
    )


def incident_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all incident rows as JSON Lines with epoch millisecond timestamps, then read them back."""
    incidents = read_table(spark, data_dir, "incidents").select(*INCIDENT_COLUMNS)
    export_df = incidents.withColumn(
        "opened_at", to_epoch(F.col("opened_at"), "millisecond")
    )
    path = make_scratch_path(spark, "incident-lines")
    overwrite_json_lines(export_df, path)
    return read_json(spark, path, export_df.schema).select(
        "number",
        F.col("opened_at").alias("opened_ms"),
        from_epoch(F.col("opened_at"), "millisecond").alias("opened_at"),
        "description",
        "close_notes",
    )


def storm_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training period's seven model inputs, split by time, with scaling fitted on the train split only."""
    split_features = _split(_materialize_features(spark, data_dir))
    inputs = (
        Scaling.fit(split_features.where("split = 'train'"))
        .transformer()
        .transform(split_features)
    )
    return inputs.select("number", "time_opened", "split", "label", *MODEL_INPUTS)


def approx_split_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the train/eval cutoff time for datasets too large to compute it exactly."""
    incidents = deduplicate_incidents(read_table(spark, data_dir, "incidents"), [])
    return estimate_split(
        filter_training_period(
            incidents.withColumnRenamed("opened_at", "time_opened"), TRAINING_ANCHOR
        )
    )


def storm_logistic_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the classifier to convergence with the default L2 regularization and return its weights."""
    dataset = TrainingSet.of(_split(_materialize_features(spark, data_dir)))
    if not dataset.has_both_labels("train"):
        return create_literal_table(spark, [], WEIGHTS_SCHEMA)
    return describe_weights(dataset, fit_model(dataset, DEFAULT_L2), DEFAULT_L2)


def storm_l2_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ten L2 regularization strengths on a holdout set of the most recent 25% of incidents."""
    dataset = TrainingSet.of(_split(_materialize_features(spark, data_dir)))
    if not (dataset.has_both_labels("train") and dataset.has_both_labels("eval")):
        return create_literal_table(spark, [], TRIALS_SCHEMA)
    return tune_l2(dataset).trials


def storm_model_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune and save the classifier, then return predictions and actual labels for the last three days."""
    features = _materialize_features(spark, data_dir)
    dataset = TrainingSet.of(_split(features))
    if not dataset.has_both_labels("train"):
        return create_literal_table(spark, [], PREDICTIONS_SCHEMA)
    registry_dir = make_scratch_path(spark, "models")
    save_model(tune_l2(dataset).best_model(), registry_dir, MODEL_NAME)
    return publish_recent_predictions(features, load_model(registry_dir, MODEL_NAME))


def storm_history_rescoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all incidents with both the in-memory model and its saved and reloaded copy."""
    features = _materialize_features(spark, data_dir)
    dataset = TrainingSet.of(_split(features))
    if not dataset.has_both_labels("train"):
        return create_literal_table(spark, [], SCORES_SCHEMA)
    model = fit_model(dataset, DEFAULT_L2)
    registry_dir = make_scratch_path(spark, "models")
    save_model(model, registry_dir, MODEL_NAME)
    original_scores = model.pipeline().transform(features)
    original_scores = original_scores.select(
        *features.columns, F.col("probability").alias("probability_before")
    )
    scores = load_model(registry_dir, MODEL_NAME).transform(original_scores)
    scores = scores.select(
        "number",
        "time_opened",
        "avg_count",
        "label",
        "probability",
        "probability_before",
        "predicted_label",
    )
    return overwrite_table(scores, make_scratch_path(spark, "storm-scores"))


def storm_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a saved model's confusion matrix, precision and recall on the holdout set at each alert threshold."""
    split_features = _split(_materialize_features(spark, data_dir))
    dataset = TrainingSet.of(split_features)
    if not dataset.has_both_labels("train"):
        return create_literal_table(spark, [], ALERTS_SCHEMA)
    registry_dir = make_scratch_path(spark, "models")
    output_dir = make_scratch_path(spark, "held-out-scores")
    save_model(fit_model(dataset, DEFAULT_L2), registry_dir, MODEL_NAME)
    return evaluate_alerts(
        split_features.where("split = 'eval'"),
        load_model(registry_dir, MODEL_NAME),
        output_dir,
    )


def storm_month_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one month of incident features as JSON Lines for an external scorer, and return its predictions."""
    output_dir = make_scratch_path(spark, "month-scoring")
    export_month_features(
        read_table(spark, data_dir, "incidents"), SCORED_MONTH, f"{output_dir}/features"
    )
    return score_json_lines(
        spark, f"{output_dir}/features", f"{output_dir}/predictions", ThresholdScorer()
    )


def storm_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per mass closure with its close note, time range and incident count."""
    return reports.find_episodes(read_table(spark, data_dir, "incidents"))


def storm_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's storm incident count and peak incidents per minute."""
    return reports.summarize_days(read_table(spark, data_dir, "incidents"))


def host_flap_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each monitored host's state change times, flagging those where the host is flapping."""
    return reports.find_flapping(read_table(spark, data_dir, "state_changes"))


def alerts_around_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monitoring state changes in a window around each incident's opening time."""
    incidents, state_changes = (
        read_table(spark, data_dir, name) for name in ("incidents", "state_changes")
    )
    return reports.count_nearby_changes(incidents, state_changes)


def _materialize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the model features once, since splitting, scaling, fitting and scoring all reuse them."""
    features = materialize(
        model_features(read_table(spark, data_dir, "incidents")), "model-features"
    )
    features.createOrReplaceTempView("storm_model_features")
    return features


def _split(features: DataFrame) -> DataFrame:
    return split_by_time(filter_training_period(features, TRAINING_ANCHOR))
