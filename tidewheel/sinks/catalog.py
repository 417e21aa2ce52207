"""Register directories as catalog tables. All tables are external: dropping one leaves its files in place."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidewheel.operators.columns import quoted
from tidewheel.storage import qualify_path

OWNED_DATABASE_COMMENT = "External tables declared by tidewheel"


def create_external_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: StructType,
    partition_by: Sequence[str] = (),
    storage_format: str = "parquet",
) -> DataFrame:
    """Create or replace the external table ``name`` over the files at ``path``, and load it from the catalog."""
    drop_external_table(spark, name)
    partition_clause = (
        f"PARTITIONED BY ({', '.join(map(quoted, partition_by))})"
        if partition_by
        else ""
    )
    spark.sql(
        f"CREATE TABLE {_quote_identifier(name)} ({schema.toNullable().toDDL()}) USING {quoted(storage_format)} "
        f"{partition_clause} LOCATION {_resolve_location(spark, path)}"
    )
    # A new table appears empty until its partitions are registered in the catalog; Delta tracks them itself.
    if partition_by and storage_format != "delta":
        spark.catalog.recoverPartitions(_quote_identifier(name))
    return spark.table(_quote_identifier(name))


def drop_external_table(spark: SparkSession, name: str) -> None:
    """Drop an external table if it exists. Raise for a managed table, because dropping it would delete its data."""
    if spark.catalog.tableExists(_quote_identifier(name)):
        if spark.catalog.getTable(_quote_identifier(name)).tableType != "EXTERNAL":
            raise ValueError(f"{name} exists and is not an external table")
        spark.sql(f"DROP TABLE {_quote_identifier(name)}")


def recreate_database(
    spark: SparkSession, name: str, location: str, tables: Sequence[str]
) -> None:
    """Drop ``tables`` and their database, then recreate the database at ``location``.

    The database itself is not dropped if it contains other tables or was not created by tidewheel.
    """
    if spark.catalog.databaseExists(name):
        for table in tables:
            drop_external_table(spark, f"{name}.{table}")
        is_owned = spark.catalog.getDatabase(name).description == OWNED_DATABASE_COMMENT
        if (
            is_owned
            and spark.sql(f"SHOW TABLES IN {quoted(name)}")
            .where("NOT isTemporary")
            .isEmpty()
        ):
            spark.sql(f"DROP DATABASE {quoted(name)}")
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quoted(name)} "
        f"COMMENT {_to_string_literal(OWNED_DATABASE_COMMENT)} LOCATION {_resolve_location(spark, location)}"
    )


def _quote_identifier(name: str) -> str:
    return ".".join(map(quoted, name.split(".")))


def _resolve_location(spark: SparkSession, path: str) -> str:
    """Qualify and quote ``path``. Unlike Spark I/O, the catalog resolves relative paths against the warehouse."""
    return _to_string_literal(qualify_path(spark, path))


def _to_string_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
