"""Training and tuning the storm classifier.

The model uses only three flags and one count, so any number of incidents aggregates to a small table of
distinct feature combinations and their row counts. MLlib fits on that table with the counts as sample weights,
which gives the same optimum while scanning the incidents once instead of once per iteration and trial.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewheel.errors import DataQualityError
from tidewheel.functions.times import from_epoch, time_literal, to_epoch
from tidewheel.operators.ranking import exact_quantile
from tidewheel.plans.storms.features import FLAGS
from tidewheel.plans.storms.model import MODEL_INPUTS, Scaling, StormModel
from tidewheel.session import materialize, run_concurrently

TRAINING_PERIOD = timedelta(days=120)
TRAIN_FRACTION = 0.75
L2_STRENGTHS = tuple(np.geomspace(0.1, 100, 10).tolist())
MAX_ITERATIONS = 500
TOLERANCE = 1e-7
INTERCEPT_SCALE = 10_000
# The approximate cutoff has a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def filter_training_period(
    features: DataFrame, anchor: datetime, period: timedelta = TRAINING_PERIOD
) -> DataFrame:
    """Keep incidents opened at or after ``anchor - period``. There is no upper bound."""
    return features.where(F.col("time_opened") >= time_literal(anchor - period))


def split_by_time(
    features: DataFrame, train_fraction: float = TRAIN_FRACTION
) -> DataFrame:
    """Add ``split``: 'train' for the earliest ``train_fraction`` of rows, including ties, and 'eval' for the rest."""
    cutoff = exact_quantile(
        features, to_epoch(F.col("time_opened"), "microsecond"), train_fraction
    )
    is_train = F.col("time_opened") <= from_epoch(
        F.lit(cutoff).cast("bigint"), "microsecond"
    )
    return features.withColumn("split", F.when(is_train, "train").otherwise("eval"))


def estimate_split(
    features: DataFrame, train_fraction: float = TRAIN_FRACTION
) -> DataFrame:
    """Return one row with an approximate quantile ``cutoff`` and the exact sizes of the resulting splits."""
    approx_cutoff = features.agg(
        F.percentile_approx("time_opened", train_fraction, QUANTILE_ACCURACY)
    ).scalar()
    return features.withColumn("trains", F.col("time_opened") <= approx_cutoff).agg(
        F.count("*").alias("n_incidents"),
        F.max(F.when(F.col("trains"), F.col("time_opened"))).alias("cutoff"),
        F.count_if("trains").alias("n_train"),
        F.count_if(~F.col("trains")).alias("n_eval"),
    )


@dataclass(frozen=True)
class TrainingSet:
    """Aggregated samples: ``cells`` has one row per split, label and feature combination, weighted by ``n_rows``."""

    cells: DataFrame
    scaling: Scaling
    label_counts: dict[tuple[str, bool], int]

    @classmethod
    def of(cls, split_features: DataFrame) -> "TrainingSet":
        counts = split_features.groupBy("split", "label", *FLAGS, "avg_count").agg(
            F.count("*").alias("n_rows")
        )
        samples = materialize(counts, "cells")
        scaling, totals = run_concurrently(
            samples.sparkSession,
            [
                lambda: Scaling.fit_weighted(samples.where("split = 'train'")),
                lambda: samples.groupBy("split", "label").sum("n_rows").collect(),
            ],
        )
        return cls(
            scaling.transformer().transform(samples),
            scaling,
            {row[:2]: row[2] for row in totals},
        )

    def size(self, split: str) -> int:
        return sum(self.label_counts.get((split, label), 0) for label in (False, True))

    def has_both_labels(self, split: str) -> bool:
        return all((split, label) in self.label_counts for label in (False, True))

    def part(self, split: str) -> DataFrame:
        return self.cells.where(F.col("split") == split)


def fit_model(data: TrainingSet, l2: float) -> StormModel:
    """Fit a model by minimising the total training log loss plus ``l2 / 2`` times the sum of squared weights."""
    return fit_models(data, [l2])[0]


def fit_models(data: TrainingSet, l2_strengths: Sequence[float]) -> list[StormModel]:
    """Fit one model per L2 strength in a single MLlib fit, so all trials share each pass over the data.

    Samples are replicated per trial into a block-diagonal design matrix, which makes the objective separable.
    Dividing a feature block by the square root of its L2 strength makes the shared penalty equivalent to that
    strength, and a large constant feature gives each trial its own, almost unregularised, intercept. Features are
    also rotated onto their principal axes, which leaves the penalty unchanged and converges in far fewer iterations.
    """
    if not data.has_both_labels("train"):
        raise DataQualityError(
            "The training rows must hold both storm and other incidents"
        )
    train_df = data.part("train")
    n_trials = len(l2_strengths)
    width = len(MODEL_INPUTS) + 1
    axes = _compute_principal_axes(train_df)
    scales = 1 / np.sqrt(l2_strengths)
    rotated_sql = ", ".join(
        StormModel(data.scaling, 0, dict(zip(MODEL_INPUTS, axis))).log_odds_sql()
        for axis in axes
    )
    block = f"transform(array({rotated_sql}), input -> input * shrink) || array({INTERCEPT_SCALE}D)"
    inputs = f"array_repeat(0D, trial * {width}) || {block} || array_repeat(0D, ({n_trials - 1} - trial) * {width})"
    replicated_df = train_df.select(
        "*", F.posexplode(F.lit(scales.tolist())).alias("trial", "shrink")
    )
    estimator = LogisticRegression(
        weightCol="n_rows",
        regParam=1 / (n_trials * data.size("train")),
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
    )
    features = array_to_vector(F.expr(inputs)).alias("features")
    model = estimator.fit(
        replicated_df.select(F.col("label").cast("double"), "n_rows", features)
    )
    coefs = model.coefficients.toArray().reshape(n_trials, width)
    intercepts = model.intercept + INTERCEPT_SCALE * coefs[:, -1]
    weights = scales[:, None] * coefs[:, :-1] @ axes
    return [
        StormModel(data.scaling, intercept, dict(zip(MODEL_INPUTS, trial_weights)))
        for intercept, trial_weights in zip(intercepts.tolist(), weights.tolist())
    ]


def describe_weights(data: TrainingSet, model: StormModel, l2: float) -> DataFrame:
    """Return one row per model term with its weight, the training row count and the training objective value."""
    terms = {"intercept": model.intercept, **model.weights}
    penalty = l2 / 2 * sum(weight**2 for weight in model.weights.values())
    loss = _log_loss(F.expr(model.log_odds_sql()), F.col("label"))
    train_metrics = data.part("train").agg(
        F.sum("n_rows").alias("n_train"),
        (F.sum(loss * F.col("n_rows")) + penalty).alias("objective"),
    )
    weights = F.map_from_arrays(
        F.lit(list(terms)), F.lit([float(weight) for weight in terms.values()])
    )
    return train_metrics.select(
        F.explode(weights).alias("term", "weight"), "n_train", "objective"
    )


def evaluate_models(samples: DataFrame, models: Sequence[StormModel]) -> DataFrame:
    """Compute ``eval_auc`` and ``eval_log_loss`` per ``trial_no`` for all models in one pass.

    Tied scores get half credit in the ROC AUC, which is null unless both classes are present.
    """
    log_odds = F.array(*[F.expr(model.log_odds_sql()) for model in models])
    scored_df = samples.select(
        "label", "n_rows", F.posexplode(log_odds).alias("model", "log_odds")
    )
    totals_by_score = scored_df.groupBy(
        (F.col("model") + 1).alias("trial_no"), "log_odds"
    ).agg(
        F.expr("sum(IF(label, n_rows, 0D)) AS storms"),
        F.expr("sum(IF(label, 0D, n_rows)) AS others"),
        F.sum(_log_loss(F.col("log_odds"), F.col("label")) * F.col("n_rows")).alias(
            "loss"
        ),
    )
    cumulative_negatives = F.sum("others").over(
        Window.partitionBy("trial_no").orderBy("log_odds")
    )
    return (
        totals_by_score.withColumn("beaten", cumulative_negatives - F.col("others") / 2)
        .groupBy("trial_no")
        .agg(
            F.expr(
                "try_divide(sum(storms * beaten), sum(storms) * sum(others)) AS eval_auc"
            ),
            F.expr("sum(loss) / sum(storms + others) AS eval_log_loss"),
        )
    )


@dataclass(frozen=True)
class TuningResult:
    """The fitted model and holdout metrics for each trial."""

    models: list[StormModel]
    trials: DataFrame

    def best_model(self) -> StormModel:
        """Return the model of the ``is_best`` trial, or the first model if the holdout set is empty."""
        best_trial = self.trials.where("is_best").first()
        return self.models[best_trial.trial_no - 1 if best_trial else 0]


def tune_l2(
    data: TrainingSet, l2_strengths: Sequence[float] = L2_STRENGTHS
) -> TuningResult:
    """Fit one model per L2 strength and select the highest holdout AUC, breaking ties by earliest trial."""
    models = fit_models(data, l2_strengths)
    metrics = materialize(evaluate_models(data.part("eval"), models), "trials")
    best_trial_no = (
        metrics.orderBy(F.desc("eval_auc"), "trial_no")
        .select("trial_no")
        .limit(1)
        .scalar()
    )
    trials = metrics.select(
        "trial_no",
        F.element_at(
            F.lit([float(l2) for l2 in l2_strengths]), F.col("trial_no")
        ).alias("l2"),
        F.lit(data.size("train")).cast("bigint").alias("n_train"),
        F.lit(data.size("eval")).cast("bigint").alias("n_eval"),
        "eval_auc",
        "eval_log_loss",
        (F.col("trial_no") == best_trial_no).alias("is_best"),
    )
    return TuningResult(models, trials)


def _compute_principal_axes(samples: DataFrame) -> np.ndarray:
    """Return the orthonormal principal axes that decorrelate the weighted model inputs, one axis per row."""
    terms = ["1D", *(f"double({name})" for name in MODEL_INPUTS)]
    products = ", ".join(f"{left} * {right}" for left in terms for right in terms)
    sums = (
        samples.selectExpr("n_rows", f"posexplode(array({products}))")
        .groupBy("pos")
        .agg(F.expr("sum(col * n_rows)"))
    )
    moments = np.array([total for _, total in sorted(sums.collect())]).reshape(
        len(terms), -1
    )
    return np.linalg.eigh(
        moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:]) / moments[0, 0]
    ).eigenvectors.T


def _log_loss(log_odds: Column, label: Column) -> Column:
    """Compute the log loss ``ln(1 + exp(x))`` without overflow, where ``x`` is the log odds of the wrong class."""
    neg_margin = F.when(label, -log_odds).otherwise(log_odds)
    return F.greatest(neg_margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(neg_margin)))
