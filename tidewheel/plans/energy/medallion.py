"""Bronze, silver and gold layers. Each is fully rebuilt from its input, so a failed run can resume at any layer."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewheel.functions.csv_fields import split_fields
from tidewheel.functions.paths import stem
from tidewheel.functions.text import starts_with_any
from tidewheel.operators.columns import (
    clean_name,
    make_unique_names,
    drop_matching_columns,
    quoted,
)
from tidewheel.plans.energy import layout
from tidewheel.plans.energy.deliveries import Delivery
from tidewheel.plans.energy.reports import ShareRange, electric_share
from tidewheel.session import run_concurrently
from tidewheel.sinks.catalog import create_external_table, recreate_database
from tidewheel.sinks.formats import cluster_by_partition, overwrite_table

SILVER_TABLE = "fuel_use"
GOLD_TABLE = "electric_share"


@dataclass(frozen=True)
class Medallion:
    """Medallion layers stored under ``root`` in ``storage_format`` and registered in the catalog's ``database``."""

    spark: SparkSession
    root: str
    storage_format: str = "parquet"
    database: str = "energy"
    file_prefix: str = layout.FILE_PREFIX

    def run(
        self, delivery: Delivery, share_range: ShareRange = ShareRange()
    ) -> DataFrame:
        """Build all three layers, and return the gold table."""
        self.build_silver(self.load_bronze(delivery))
        return self.build_gold(share_range)

    def load_bronze(self, delivery: Delivery) -> DataFrame:
        """Write the accepted files with the exemplar's cleaned column names, and quarantine the rejected files.

        Returns the stored rows with the layout's field names, like ``bronze``.
        """
        renamed = delivery.rows.toDF(
            "file_name", *self._bronze_names(delivery.files), layout.AS_WRITTEN
        )
        rejected = delivery.files.where("NOT accepted").select(
            "file_name", "reason", "header"
        )
        stored, *_ = run_concurrently(
            self.spark,
            [
                lambda: self._store(renamed, "bronze", ["file_name"]),
                lambda: self._store(delivery.files, "files"),
                lambda: self._store(rejected, "quarantine"),
            ],
        )
        return stored.toDF(*delivery.rows.columns)

    def bronze(self) -> DataFrame:
        """Read the bronze rows with their ``file_name``, using the layout's field names."""
        names = self._bronze_names(self._read("files"))
        types = [layout.FIELD_TYPES.get(field, "string") for field in layout.FIELDS]
        schema = ", ".join(
            f"{quoted(name)} {data_type}" for name, data_type in zip(names, types)
        )
        raw_text_fields = ", ".join(f"{name}: string" for name in layout.SUMMED_FIELDS)
        stored = self._read(
            "bronze",
            f"{schema}, {layout.AS_WRITTEN} struct<{raw_text_fields}>, file_name string",
        )
        return stored.toDF(*layout.FIELDS, layout.AS_WRITTEN, "file_name")

    def bronze_report(self) -> DataFrame:
        """Report each file's header validation results and its row counts in the bronze layer."""
        counts = self.bronze().groupBy("file_name")
        counts = counts.agg(
            F.count("*").alias("n_rows"), F.count("plant_id").alias("n_plant_rows")
        )
        files = self._read("files").select(
            "file_name",
            stem("file_name").alias("bronze_name"),
            "n_columns",
            "last_column",
            "accepted",
        )
        return files.join(counts, "file_name", "left").fillna(
            0, ["n_rows", "n_plant_rows"]
        )

    def build_silver(
        self, bronze: DataFrame, years: Sequence[int] = layout.SILVER_YEARS
    ) -> DataFrame:
        """Build silver from the plant rows of the files for ``years``, dropping the monthly and reserved columns."""
        in_years = starts_with_any(
            F.col("file_name"), [f"{self.file_prefix}{year}" for year in years]
        )
        plant_rows = bronze.where(in_years & F.isnotnull("plant_id")).drop("file_name")
        silver = drop_matching_columns(
            plant_rows, layout.SILVER_EXCLUDED_PREFIXES, layout.SILVER_EXCLUDED_COLUMNS
        )
        self._store(cluster_by_partition(silver, ["year"]), "silver", ["year"])
        recreate_database(
            self.spark,
            self.database,
            f"{self.root}/catalog",
            [SILVER_TABLE, GOLD_TABLE],
        )
        return self._declare(SILVER_TABLE, "silver", silver, ["year"])

    def build_gold(self, share_range: ShareRange = ShareRange()) -> DataFrame:
        """Build the gold table of electric fuel share by year and state, filtered to ``share_range``."""
        gold = electric_share(
            self.spark.table(f"{quoted(self.database)}.{SILVER_TABLE}"), share_range
        )
        self._store(gold, "gold")
        return self._declare(GOLD_TABLE, "gold", gold)

    def _bronze_names(self, files: DataFrame) -> list[str]:
        is_exemplar = F.col("file_name").startswith(
            f"{self.file_prefix}{layout.EXEMPLAR_YEAR}"
        )
        exemplar = (
            files.where("accepted").orderBy(is_exemplar.desc(), "file_name").limit(1)
        )
        raw_names = (
            exemplar.select(split_fields(F.col("header"), layout.FIELDS)).first()
            or layout.FIELDS
        )
        return make_unique_names(
            (clean_name(name or "") for name in raw_names),
            ["file_name", layout.AS_WRITTEN],
        )

    def _store(
        self, df: DataFrame, folder: str, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        return overwrite_table(
            df, f"{self.root}/{folder}", partition_by, self.storage_format
        )

    def _read(self, folder: str, schema: str | None = None) -> DataFrame:
        return self.spark.read.load(
            f"{self.root}/{folder}", self.storage_format, schema
        )

    def _declare(
        self, table: str, folder: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        name = f"{self.database}.{table}"
        path = f"{self.root}/{folder}"
        return create_external_table(
            self.spark, name, path, df.schema, partition_by, self.storage_format
        )
