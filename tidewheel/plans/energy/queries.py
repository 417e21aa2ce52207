"""Fuel queries over the ``energy_lines`` table in a folder. Layers are written to the session's scratch space."""

from pyspark.sql import DataFrame, SparkSession

from tidewheel.plans.energy.conformance import conform_lines
from tidewheel.plans.energy.deliveries import Delivery, from_lines, from_restored_files
from tidewheel.plans.energy.layout import AS_WRITTEN
from tidewheel.plans.energy.lines import describe_file, find_bad_lines, find_exemplar
from tidewheel.plans.energy.medallion import Medallion
from tidewheel.plans.energy.reports import count_by_year, share_of_selected_states
from tidewheel.session import (
    make_scratch_path,
    make_scratch_name,
    repartition_small_scan,
)
from tidewheel.sinks.formats import overwrite_table
from tidewheel.sources.tables import read_table

EXCLUDED_STATE_PREFIXES = ("M", "N")


def energy_exemplar_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the 2011 file's schema: cleaned names, data types and the columns silver keeps."""
    lines = read_table(spark, data_dir, "energy_lines")
    return describe_file(lines, find_exemplar(lines))


def energy_schema_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every accepted file with the 2011 file's schema, and report the mismatches per column."""
    lines = read_table(spark, data_dir, "energy_lines")
    return conform_lines(
        repartition_small_scan(lines, "file_name", "line_no"),
        find_exemplar(lines),
        make_scratch_path(spark, "typed"),
    )


def energy_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the lines that loading would drop or corrupt to a quarantine table, with the reason for each."""
    lines = repartition_small_scan(
        read_table(spark, data_dir, "energy_lines"), "file_name", "line_no"
    )
    return overwrite_table(
        find_bad_lines(lines), make_scratch_path(spark, "bad-fuel-lines")
    )


def energy_bronze_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the yearly files into bronze, and report each file's header validation results and row counts."""
    medallion = _create_medallion(spark)
    medallion.load_bronze(_restore_delivery(spark, data_dir))
    return medallion.bronze_report()


def energy_silver_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver from bronze: typed plant rows for 2008 to 2021, without the monthly and reserved columns."""
    medallion = _create_medallion(spark)
    return medallion.build_silver(
        medallion.load_bronze(_restore_delivery(spark, data_dir))
    ).drop(AS_WRITTEN)


def energy_rows_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the silver rows per year partition, with running and grand totals."""
    return count_by_year(_build_silver(spark, data_dir))


def energy_ratio_selected_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the electric fuel share of the states that do not start with M or N, numbered by year and state."""
    return share_of_selected_states(
        _build_silver(spark, data_dir), EXCLUDED_STATE_PREFIXES
    )


def energy_medallion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all layers from the files, and return the gold table of electric fuel share by year and state."""
    return _create_medallion(spark).run(_restore_delivery(spark, data_dir))


def _create_medallion(spark: SparkSession) -> Medallion:
    return Medallion(
        spark, make_scratch_path(spark, "energy"), database=make_scratch_name("energy")
    )


def _restore_delivery(spark: SparkSession, data_dir: str) -> Delivery:
    return from_restored_files(
        read_table(spark, data_dir, "energy_lines"),
        make_scratch_path(spark, "fuel-files"),
    )


def _build_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and register the silver table directly from the lines, for reports that do not need bronze."""
    return _create_medallion(spark).build_silver(
        from_lines(read_table(spark, data_dir, "energy_lines")).rows
    )
