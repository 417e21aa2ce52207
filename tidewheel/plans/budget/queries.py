"""Budget jobs that run on the ``category_budget`` and ``fiscal_days`` tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tidewheel.plans.budget.averages import (
    BUDGET,
    FORECAST,
    compare_with_forecast,
    filter_active_plans,
    period_averages,
    weekly_totals,
)
from tidewheel.plans.budget.extract import export_extract, find_violations
from tidewheel.session import make_scratch_path
from tidewheel.sources.tables import read_table

BUDGET_RUN_DATE = date(2023, 11, 21)
YEAR_END_RUN_DATE = date(2024, 1, 16)


def budget_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each department's average weekly budget for the current period as zero-padded lines."""
    return export_extract(
        *_read_tables(spark, data_dir),
        make_scratch_path(spark, "budget"),
        BUDGET_RUN_DATE,
        BUDGET
    )


def forecast_extract_year_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the forecast in the year's last period, when the extract rolls over to the next fiscal year."""
    output_dir = make_scratch_path(spark, "forecast")
    return export_extract(
        *_read_tables(spark, data_dir), output_dir, YEAR_END_RUN_DATE, FORECAST
    )


def budget_weekly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum category plans per department, week, indicator and version, and add the fiscal period."""
    return weekly_totals(*_read_tables(spark, data_dir))


def budget_export_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extract rows that the fixed-width format would silently corrupt, across all periods."""
    plans, calendar = _read_tables(spark, data_dir)
    return find_violations(
        period_averages(filter_active_plans(plans, [BUDGET, FORECAST]), calendar)
    )


def budget_against_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the average weekly budget and forecast for every department and fiscal period."""
    return compare_with_forecast(*_read_tables(spark, data_dir))


def _read_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "category_budget"), read_table(
        spark, data_dir, "fiscal_days"
    )
