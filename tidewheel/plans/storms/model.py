"""Feature scaling, scoring and persistence for the storm classifier."""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewheel.plans.storms.features import FLAGS

SCALED_COUNT = "scaled_log_avg_count"
STORM_INPUTS = {flag.replace("_incident", "_storm"): flag for flag in FLAGS}
MODEL_INPUTS = [*FLAGS, SCALED_COUNT, *STORM_INPUTS]


@dataclass(frozen=True)
class Scaling:
    """Mean and population standard deviation of ``ln(avg_count + 1)``. A deviation of 0 scales all values to 0."""

    mean: float
    deviation: float

    @classmethod
    def fit(cls, features: DataFrame) -> "Scaling":
        log_count = F.log1p("avg_count")
        has_variance = F.min("avg_count") < F.max("avg_count")
        mean, stddev = features.agg(
            F.avg(log_count), F.when(has_variance, F.stddev_pop(log_count))
        ).first()
        return cls(mean or 0.0, stddev or 0.0)

    @classmethod
    def fit_weighted(cls, weighted_features: DataFrame) -> "Scaling":
        """Fit the scaling parameters on pre-aggregated rows, weighted by their incident count ``n_rows``."""
        moments = [
            F.sum(F.log1p("avg_count") ** power * F.col("n_rows")) / F.sum("n_rows")
            for power in (1, 2)
        ]
        mean, mean_square, has_variance = weighted_features.agg(
            *moments, F.min("avg_count") < F.max("avg_count")
        ).first()
        return cls(
            mean or 0.0,
            math.sqrt(max(mean_square - mean**2, 0)) if has_variance else 0.0,
        )

    def transformer(self) -> SQLTransformer:
        """Return a transformer that adds the scaled count and its interaction term with each flag."""
        scaled_sql = f"(log1p(avg_count) - {_to_double_literal(self.mean)}) / {_to_double_literal(self.deviation)}"
        interactions_sql = ", ".join(
            f"IF({flag}, {SCALED_COUNT}, 0D) AS {name}"
            for name, flag in STORM_INPUTS.items()
        )
        return SQLTransformer(
            statement=f"SELECT *, {interactions_sql} "
            f"FROM (SELECT *, {scaled_sql if self.deviation else '0D'} AS {SCALED_COUNT} FROM __THIS__)"
        )


@dataclass(frozen=True)
class StormModel:
    """A logistic regression model over ``MODEL_INPUTS``, with the scaling parameters used in training."""

    scaling: Scaling
    intercept: float
    weights: Mapping[str, float]

    def log_odds_sql(self) -> str:
        """Return the log odds of a storm as a SQL expression over the model inputs."""
        terms = [
            f"{_to_double_literal(self.weights[name])} * double({name})"
            for name in MODEL_INPUTS
        ]
        return " + ".join([_to_double_literal(self.intercept), *terms])

    def pipeline(self) -> PipelineModel:
        """Build a pipeline that adds ``probability`` and ``predicted_label`` from flags and unscaled ``avg_count``.

        Both stages are SQL, so scoring benefits from Spark codegen and a saved model needs only Spark to load.
        """
        predictor = SQLTransformer(
            statement="SELECT *, probability > 0.5 AS predicted_label "
            f"FROM (SELECT *, 1 / (1 + exp(-({self.log_odds_sql()}))) AS probability FROM __THIS__)"
        )
        return PipelineModel([self.scaling.transformer(), predictor])


def save_model(model: StormModel, registry_dir: str, name: str) -> None:
    """Save the model and its scaling parameters in ``registry_dir``, overwriting any model with the same name."""
    model.pipeline().write().overwrite().save(_model_path(registry_dir, name))


def load_model(registry_dir: str, name: str) -> PipelineModel:
    """Load a saved model whose ``transform`` accepts unscaled features."""
    return PipelineModel.load(_model_path(registry_dir, name))


def _model_path(registry_dir: str, name: str) -> str:
    if not name.replace("-", "_").isidentifier():
        raise ValueError(
            f"A model name is made of letters, digits, '_' and '-', not {name!r}"
        )
    return f"{registry_dir}/{name}"


def _to_double_literal(value: float) -> str:
    return f"({float(value)!r}D)"
