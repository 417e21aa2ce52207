"""Data quality checks that fail a job before it publishes invalid data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewheel.errors import DataQualityError, ReconciliationError
from tidewheel.functions.hashing import row_hash
from tidewheel.session import materialize

MAX_ERROR_EXAMPLES = 5


def require_empty(
    violations: DataFrame, message: str, error_type: type[Exception] = DataQualityError
) -> None:
    """Raise ``error_type`` with a few example rows if ``violations`` is not empty."""
    if examples := violations.take(MAX_ERROR_EXAMPLES):
        raise error_type(f"{message}, for example {[row.asDict() for row in examples]}")


def enforce_unique_key(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate on ``key`` and materialize the result. Raise if a key is null or has conflicting rows.

    A single aggregation both drops duplicates and detects conflicts by comparing row hashes.
    """
    content_hash = row_hash(df.columns)
    row = F.any_value(F.struct(*df.columns)).alias("_row")
    deduplicated = df.groupBy(key).agg(
        row, (F.min(content_hash) != F.max(content_hash)).alias("_differs")
    )
    materialized = materialize(deduplicated.select("_row.*", "_differs"), "keyed")
    violations = materialized.where(F.isnull(key) | F.col("_differs")).select(key)
    require_empty(violations, f"{key} must be filled and must identify one row")
    return materialized.drop("_differs")


def reconcile_row_counts(
    source_counts: DataFrame, target_counts: DataFrame, by: Sequence[str]
) -> None:
    """Raise if the sum of ``n_rows`` differs between source and target for any key."""
    counts = source_counts.selectExpr(
        *by, "n_rows AS n_read", "0 AS n_written"
    ).unionByName(target_counts.selectExpr(*by, "0 AS n_read", "n_rows AS n_written"))
    totals = counts.groupBy(*by).agg(
        F.sum("n_read").alias("n_read"), F.sum("n_written").alias("n_written")
    )
    require_empty(
        totals.where("n_read != n_written"),
        "Row counts do not match",
        ReconciliationError,
    )
