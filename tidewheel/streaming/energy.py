"""Streaming aggregation of fuel totals from the lines of the yearly energy files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewheel.functions.exact import exact_sum, exact_value
from tidewheel.operators.columns import cast_text_columns
from tidewheel.plans.energy.layout import (
    ELECTRIC_FUEL,
    FIELDS,
    SILVER_YEARS,
    TOTAL_FUEL,
)
from tidewheel.plans.energy.lines import with_fields
from tidewheel.plans.energy.reports import SHARE, ShareRange, share_of_fuel
from tidewheel.sinks.batches import UpsertTable
from tidewheel.streaming.runner import (
    build_append_writer,
    run_available_now,
    read_inbox,
    build_upsert_writer,
)

LINE_SCHEMA = "file_name string, line_no bigint, line_text string"


def track_fuel_share(
    spark: SparkSession,
    inbox: str,
    root: str,
    band: ShareRange = ShareRange(),
    years: Sequence[int] = SILVER_YEARS,
) -> DataFrame:
    """Upsert fuel totals and the electric share per year and state into ``shares``.

    Each line is validated independently and must have the expected field count, a plant ID, a state and a year in
    ``years``. All other lines, including headers, go to ``quarantine``.
    """
    lines_df = read_inbox(spark, inbox, LINE_SCHEMA)
    required_columns = [
        "n_fields",
        "plant_id",
        "state",
        "year",
        TOTAL_FUEL,
        ELECTRIC_FUEL,
    ]
    parsed_df = cast_text_columns(
        with_fields(lines_df).select(*lines_df.columns, *required_columns),
        {"plant_id": "int", "year": "int"},
    )
    reason = (
        F.when(F.col("n_fields") != len(FIELDS), "wrong_width")
        .when(F.isnull("plant_id"), "no_plant")
        .when(F.isnull("state"), "no_state")
        .when(F.isnull("year") | ~F.col("year").isin(*years), "other_year")
    )
    validated_df = parsed_df.withColumn("reason", reason)
    sums = [
        exact_sum(F.col(field)).alias(field) for field in (TOTAL_FUEL, ELECTRIC_FUEL)
    ]
    totals_df = (
        validated_df.where("reason IS NULL")
        .groupBy("year", "state")
        .agg(F.count("*").alias("n_lines"), *sums)
    )
    totals_df = totals_df.select(
        "year",
        "state",
        "n_lines",
        exact_value(F.col(TOTAL_FUEL)).alias("total_fuel"),
        exact_value(F.col(ELECTRIC_FUEL)).alias("electric_fuel"),
        share_of_fuel().alias(SHARE),
    ).withColumn("in_band", F.coalesce(band.holds(F.col(SHARE)), F.lit(False)))
    shares_table = UpsertTable(
        spark, f"{root}/shares", totals_df.schema, ["year", "state"]
    )
    rejected_df = validated_df.where("reason IS NOT NULL").select(
        *lines_df.columns, "reason"
    )
    run_available_now(
        root,
        shares=build_upsert_writer(totals_df, shares_table),
        quarantine=build_append_writer(rejected_df, f"{root}/quarantine"),
    )
    return shares_table.read()
