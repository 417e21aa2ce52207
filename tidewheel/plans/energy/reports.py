"""Aggregate reports over the silver table."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewheel.functions.evaluation import prevent_pushdown
from tidewheel.functions.exact import exact_ratio, exact_sum, exact_value
from tidewheel.functions.text import starts_with_any
from tidewheel.operators.ranking import with_row_number, with_running_total
from tidewheel.plans.energy.layout import (
    AS_WRITTEN,
    ELECTRIC_FUEL,
    NET_GENERATION,
    SUMMED_FIELDS,
    TOTAL_FUEL,
)

SHARE = "percent_electric_consumption"


@dataclass(frozen=True)
class ShareRange:
    """Inclusive range of electric fuel shares to report."""

    lower: float = 0.1
    upper: float = 0.9

    def holds(self, share: Column) -> Column:
        return share.between(self.lower, self.upper)


def written_total(field: str) -> Column:
    """Return the exact sum of a silver field, computed from its raw text."""
    return exact_sum(F.col(AS_WRITTEN)[field]).alias(field)


def share_of_fuel() -> Column:
    """Return the ratio of electric to total fuel, rounded to three decimals. Both columns must hold exact sums."""
    return exact_ratio(F.col(ELECTRIC_FUEL), F.col(TOTAL_FUEL), 3)


def electric_share(
    silver: DataFrame, share_range: ShareRange = ShareRange()
) -> DataFrame:
    """Compute net generation and electric fuel share by year and state, keeping rounded shares in ``share_range``."""
    totals = (
        silver.dropna(subset=["year", "state"])
        .groupBy("year", "state")
        .agg(*map(written_total, SUMMED_FIELDS))
    )
    metrics = F.struct(
        exact_value(F.col(NET_GENERATION), 1).alias("net_generation"),
        share_of_fuel().alias(SHARE),
    )
    shares = totals.select("year", "state", prevent_pushdown(metrics).alias("figures"))
    return shares.select("year", "state", "figures.*").where(
        share_range.holds(F.col(SHARE))
    )


def share_of_selected_states(
    silver: DataFrame,
    excluded_prefixes: Sequence[str],
    share_range: ShareRange = ShareRange(),
) -> DataFrame:
    """Compute ``electric_share`` for states with no excluded prefix, adding a row number ordered by year and state."""
    filtered = silver.where(~starts_with_any(F.col("state"), excluded_prefixes))
    return with_row_number(
        electric_share(filtered, share_range), "position", ["year", "state"]
    )


def count_by_year(silver: DataFrame) -> DataFrame:
    """Count rows and distinct plants per year partition, with running and grand totals of the row count."""
    counts = silver.groupBy("year").agg(
        F.count("*").alias("n_rows"), F.count_distinct("plant_id").alias("n_plants")
    )
    has_year = F.isnotnull("year")
    running_totals = with_running_total(
        counts, "rows_up_to", F.when(has_year, F.col("n_rows")), ["year"]
    )
    return running_totals.withColumns(
        {
            "rows_up_to": F.when(has_year, F.col("rows_up_to")),
            "total_rows": silver.agg(F.count("*")).scalar(),
        }
    )
