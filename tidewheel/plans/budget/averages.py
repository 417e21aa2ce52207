"""Aggregate category plans into weekly totals and period averages.

Plans are aggregated by week before the calendar join, so the join input has one row per department and week
regardless of how many categories a department has.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUDGET, FORECAST = "BUD", "FOR"
ACTIVE_VERSION = 0


def filter_active_plans(plans: DataFrame, indicators: Sequence[str]) -> DataFrame:
    """Filter plans to the given indicators and the active version."""
    return plans.where(
        F.col("bud_ind").isin(*indicators) & (F.col("for_ver") == ACTIVE_VERSION)
    )


def weekly_sums(plans: DataFrame) -> DataFrame:
    """Return ``n_rows`` and the sum of ``bud_sls_amt`` per department, week, indicator and version."""
    grouped = plans.groupBy("dept_store_nbr", "fin_eow_dt", "bud_ind", "for_ver")
    return grouped.agg(
        F.count("*").alias("n_rows"), F.sum("bud_sls_amt").alias("bud_sls_amt")
    )


def weekly_totals(plans: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return weekly sums with each week's latest fiscal period, dropping weeks missing from the calendar."""
    periods = calendar.groupBy("fin_eow_dt").agg(F.max("yr_per").alias("yr_per"))
    totals = weekly_sums(plans).join(periods, "fin_eow_dt")
    return totals.select(
        "dept_store_nbr",
        "fin_eow_dt",
        "bud_ind",
        "for_ver",
        "yr_per",
        "n_rows",
        "bud_sls_amt",
    )


def period_averages(plans: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return ``avg_amount``, the mean of the non-null weekly sums, per period, indicator and department."""
    grouped = _weekly_sums_by_period(plans, calendar).groupBy(
        "yr_per", "bud_ind", "dept_store_nbr"
    )
    return grouped.agg(F.avg("bud_sls_amt").alias("avg_amount"))


def compare_with_forecast(plans: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compare the average weekly budget and forecast per period and department in a single pass."""

    def amount_for(indicator: str) -> Column:
        return F.when(F.col("bud_ind") == indicator, F.col("bud_sls_amt"))

    weekly_amounts = _weekly_sums_by_period(
        filter_active_plans(plans, [BUDGET, FORECAST]), calendar
    )
    averages = weekly_amounts.groupBy("yr_per", "dept_store_nbr").agg(
        F.count(amount_for(BUDGET)).alias("budget_weeks"),
        F.count(amount_for(FORECAST)).alias("forecast_weeks"),
        F.avg(amount_for(BUDGET)).alias("budget_avg"),
        F.avg(amount_for(FORECAST)).alias("forecast_avg"),
    )
    return averages.withColumn(
        "difference", F.col("forecast_avg") - F.col("budget_avg")
    )


def _weekly_sums_by_period(plans: DataFrame, calendar: DataFrame) -> DataFrame:
    return weekly_sums(plans).join(
        calendar.select("fin_eow_dt", "yr_per").distinct(), "fin_eow_dt"
    )
