"""Tests for the storm pipeline steps, and for the storm model against an exact reference solution."""

import json
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.errors import PySparkException

from tests.odd_tables import incidents
from tests.support import assert_same_rows, collect_rows, run_sql, write_tables
from tidewheel.errors import DataQualityError
from tidewheel.plans.storms import queries, sql
from tidewheel.plans.storms.features import FLAGS, publish_features
from tidewheel.plans.storms.model import (
    MODEL_INPUTS,
    Scaling,
    StormModel,
    load_model,
    save_model,
)
from tidewheel.plans.storms.scorers import HostedScorer
from tidewheel.plans.storms.scoring import export_month_features, score_json_lines
from tidewheel.sources.tables import read_table


def build_design_matrix(rows):
    inputs = np.array([[1.0, *(row[name] for name in MODEL_INPUTS)] for row in rows])
    return inputs, np.array([row["label"] for row in rows], dtype=float)


def compute_log_losses(inputs, labels, weights):
    log_odds = inputs @ weights
    return np.logaddexp(0, log_odds) - labels * log_odds


def objective(inputs, labels, weights, l2):
    return (
        compute_log_losses(inputs, labels, weights).sum()
        + l2 / 2 * weights[1:] @ weights[1:]
    )


def fit_reference_weights(inputs, labels, l2):
    """Fit L2-regularized logistic regression on unaggregated rows using damped Newton steps."""
    weights = np.zeros(8)
    penalty = np.diag([0] + [l2] * 7)
    for _ in range(200):
        probs = 1 / (1 + np.exp(-inputs @ weights))
        hessian = inputs.T * (probs * (1 - probs)) @ inputs + penalty
        weights -= 0.5 * np.linalg.solve(
            hessian, inputs.T @ (probs - labels) + penalty @ weights
        )
    return weights


def roc_auc(scores, labels):
    scores = np.round(scores, 12)
    labels = np.asarray(labels, dtype=bool)
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


@pytest.fixture(scope="module")
def splits(data_dir):
    rows = run_sql(sql.STORM_MODEL_INPUTS, data_dir)
    return {
        split: [row for row in rows if row["split"] == split]
        for split in ("train", "eval")
    }


def test_weights_converge_to_optimum(spark, data_dir, splits):
    train = build_design_matrix(splits["train"])
    rows = collect_rows(queries.storm_logistic_weights(spark, data_dir))
    assert [row["term"] for row in rows] == ["intercept", *MODEL_INPUTS]
    assert {row["n_train"] for row in rows} == {len(splits["train"])}
    assert rows[0]["objective"] == pytest.approx(
        objective(*train, np.array([row["weight"] for row in rows]), 1)
    )
    assert rows[0]["objective"] == pytest.approx(
        objective(*train, fit_reference_weights(*train, 1), 1), rel=1e-5
    )


def test_l2_search_metrics_match_reference_on_eval_split(spark, data_dir, splits):
    train, (inputs, labels) = build_design_matrix(splits["train"]), build_design_matrix(
        splits["eval"]
    )
    trials = sorted(
        collect_rows(queries.storm_l2_search(spark, data_dir)),
        key=lambda trial: trial["trial_no"],
    )
    assert [trial["l2"] for trial in trials] == pytest.approx(
        [0.1 * 10 ** (step / 3) for step in range(10)]
    )
    for trial in trials:
        weights = fit_reference_weights(*train, trial["l2"])
        assert (trial["n_train"], trial["n_eval"]) == (
            len(splits["train"]),
            len(splits["eval"]),
        )
        assert trial["eval_auc"] == pytest.approx(
            roc_auc(inputs @ weights, labels), abs=1e-3
        )
        assert trial["eval_log_loss"] == pytest.approx(
            compute_log_losses(inputs, labels, weights).mean(), abs=1e-3
        )
    assert [trial for trial in trials if trial["is_best"]] == [
        max(trials, key=lambda trial: trial["eval_auc"])
    ]


def test_history_rescoring_uses_training_set_scaling(spark, data_dir, splits):
    features = {row["number"]: row for row in run_sql(sql.INCIDENT_FEATURES, data_dir)}
    weights = fit_reference_weights(*build_design_matrix(splits["train"]), 1)
    log_counts = np.log1p(
        [features[row["number"]]["avg_count"] for row in splits["train"]]
    )
    rows = collect_rows(queries.storm_history_rescoring(spark, data_dir))
    assert sorted(row["number"] for row in rows) == sorted(features)
    for row in rows:
        feature_row = features[row["number"]]
        flags = np.array([feature_row[flag] for flag in FLAGS])
        scaled = (
            np.log1p(feature_row["avg_count"]) - log_counts.mean()
        ) / log_counts.std()
        expected = 1 / (1 + np.exp(-weights @ [1, *flags, scaled, *(flags * scaled)]))
        assert all(
            row[name] == feature_row[name]
            for name in ("time_opened", "avg_count", "label")
        )
        assert abs(row["probability"] - expected) < 1e-3
        assert (row["probability_before"], row["predicted_label"]) == (
            row["probability"],
            row["probability"] > 0.5,
        )


def test_confusion_matrix_matches_reference_at_every_threshold(spark, data_dir, splits):
    inputs, labels = build_design_matrix(splits["eval"])
    probs = 1 / (
        1
        + np.exp(
            -inputs @ fit_reference_weights(*build_design_matrix(splits["train"]), 1)
        )
    )
    rows = collect_rows(queries.storm_model_evaluation(spark, data_dir))
    assert sorted(row["threshold_pct"] for row in rows) == list(range(5, 100, 5))
    for threshold, n_eval, n_storm, tp, fp, fn, tn, precision, recall in map(
        dict.values, rows
    ):
        strict_mask, loose_mask = (
            probs > threshold / 100 + tolerance for tolerance in (0.002, -0.002)
        )
        assert labels[strict_mask].sum() <= tp <= labels[loose_mask].sum()
        assert strict_mask.sum() <= tp + fp <= loose_mask.sum()
        assert (
            (n_eval, n_storm)
            == (tp + fp + fn + tn, tp + fn)
            == (len(labels), labels.sum())
        )
        assert (precision, recall) == (
            tp / (tp + fp) if tp + fp else None,
            tp / n_storm,
        )


def test_tuning_runs_bounded_number_of_spark_jobs(spark, sample_dir):
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "tuning")
    try:
        queries.storm_model_predictions(spark, sample_dir).collect()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert (
        0 < len(spark.sparkContext.statusTracker().getJobIdsForGroup("tuning")) <= 116
    )


def test_recent_predictions_auc_is_comparable_to_raw_count_baseline(spark, sample_dir):
    features = run_sql(sql.INCIDENT_FEATURES, sample_dir)
    cutoff = max(row["time_opened"] for row in features) - timedelta(hours=72)
    predictions_df = queries.storm_model_predictions(spark, sample_dir)
    features_df = predictions_df.drop("predicted_label", "probability")
    expected = [
        {name: row[name] for name in features_df.columns}
        for row in features
        if row["time_opened"] >= cutoff
    ]
    assert_same_rows(features_df, expected)
    scored = spark.table("storm_predictions").toArrow().to_pydict()
    assert (
        roc_auc(scored["probability"], scored["label"])
        > roc_auc(scored["avg_count"], scored["label"]) - 0.05
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.storm_logistic_weights,
        queries.storm_l2_search,
        queries.storm_model_predictions,
        queries.storm_history_rescoring,
        queries.storm_model_evaluation,
    ],
)
def test_model_queries_return_no_rows_without_storms(spark, tmp_path, query):
    no_storms_dir = write_tables(
        tmp_path,
        incidents=[row for row in incidents() if row.get("close_notes") == "calm"],
    )
    assert collect_rows(query(spark, no_storms_dir)) == []


def test_approx_split_cutoff_is_within_tolerance_and_counts_are_exact(spark, data_dir):
    times = [row["time_opened"] for row in run_sql(sql.STORM_MODEL_INPUTS, data_dir)]
    [row] = collect_rows(queries.approx_split_cutoff(spark, data_dir))
    tolerance = len(times) / 1000 + 1
    assert row["cutoff"] in times
    assert (
        row["n_train"]
        == sum(time <= row["cutoff"] for time in times)
        >= 0.75 * len(times) - tolerance
    )
    assert sum(time < row["cutoff"] for time in times) <= 0.75 * len(times) + tolerance
    assert row["n_train"] + row["n_eval"] == row["n_incidents"] == len(times)


def test_save_model_overwrites_existing_model(spark, tmp_path):
    for intercept in (5.0, 0.0):
        save_model(
            StormModel(
                Scaling(1.0, 0.0), intercept, dict.fromkeys(MODEL_INPUTS, -1e-05)
            ),
            str(tmp_path),
            "m",
        )
    features_df = spark.range(1).selectExpr(
        "9L AS avg_count", *[f"false AS {flag}" for flag in FLAGS]
    )
    scored = load_model(str(tmp_path), "m").transform(features_df).first()
    assert (scored.probability, scored.predicted_label) == (0.5, False)


def test_publish_features_quarantines_null_timestamps_and_rejects_conflicts(
    spark, odd_dir, tmp_path
):
    incidents_df = read_table(spark, odd_dir, "incidents")
    publish_features(incidents_df, str(tmp_path))
    assert_same_rows(
        spark.read.parquet(str(tmp_path)), incidents_df.where("opened_at IS NULL")
    )
    with pytest.raises(DataQualityError):
        publish_features(
            incidents_df.union(incidents_df.fillna("changed")), str(tmp_path)
        )


def test_exported_features_use_epoch_milliseconds_and_invalid_scorer_fails_job(
    spark, odd_dir, tmp_path
):
    source = tmp_path / "features"
    target = tmp_path / "predictions"
    export_month_features(
        read_table(spark, odd_dir, "incidents"), "2023-07", str(source)
    )
    lines = [
        json.loads(line)
        for part in source.glob("*.json")
        for line in part.read_bytes().splitlines()
    ]
    assert (
        min(line["opened_at"] for line in lines)
        == (datetime(2023, 7, 1) - datetime(1970, 1, 1)).days * 86_400_000
    )
    for scorer in (
        lambda inputs: 1 / 0,
        lambda inputs: [[]] * len(inputs),
        lambda inputs: [["maybe"]] * len(inputs),
    ):
        with pytest.raises(PySparkException):
            score_json_lines(spark, str(source), str(target), scorer)


def test_hosted_scorer_batches_requests_with_seven_features_per_row(
    spark, odd_dir, tmp_path
):
    def fake_post(url, body, headers):
        instances = json.loads(body)["instances"]
        if len(instances) > 4 or any(len(instance) != 7 for instance in instances):
            raise ValueError(instances)
        return json.dumps(
            {
                "predictions": [
                    {"predicted_label": [str(row["nagios_incident"])]}
                    for row in instances
                ]
            }
        )

    export_month_features(
        read_table(spark, odd_dir, "incidents"), "2023-07", str(tmp_path / "in")
    )
    scorer = HostedScorer("https://scorer.invalid", rows_per_call=4, post=fake_post)
    rows = collect_rows(
        score_json_lines(spark, str(tmp_path / "in"), str(tmp_path / "out"), scorer)
    )
    assert {(row["nagios_incident"], row["predicted_values"]) for row in rows} == {
        (True, True),
        (False, False),
    }
