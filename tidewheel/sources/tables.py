"""Read file-based tables into DataFrames."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewheel.session import create_literal_table
from tidewheel.storage import open_folder


def read_table(
    spark: SparkSession, base_path: str, name: str, storage_format: str = "parquet"
) -> DataFrame:
    """Read the table ``<name>.<storage_format>`` under ``base_path``. It can be a single file or a directory."""
    return spark.read.format(storage_format).load(
        f"{base_path}/{name}.{storage_format}"
    )


def read_or_empty(
    spark: SparkSession, path: str, schema: str | StructType
) -> DataFrame:
    """Read Parquet with exactly the columns of ``schema``, or return an empty DataFrame if no data exists yet."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if not open_folder(spark, path).exists():
        return create_literal_table(spark, [], schema)
    return spark.read.schema(schema).parquet(path).selectExpr(*schema.names)


def read_json(
    spark: SparkSession, path: str, schema: str | StructType, lines: bool = True
) -> DataFrame:
    """Read JSON Lines, or one array of records per file if ``lines`` is false. A malformed record fails the read."""
    return spark.read.schema(schema).json(path, multiLine=not lines, mode="FAILFAST")


def read_json_array(
    spark: SparkSession, file_path: str, output_column: str
) -> DataFrame:
    """Read a JSON array of strings with one element per line, a layout that makes the file splittable."""
    json_array = F.concat(F.lit("["), F.btrim("value", F.lit(" ,")), F.lit("]"))
    lines_df = spark.read.text(file_path).where("value NOT IN ('[', ']')")
    return lines_df.select(
        F.get(F.from_json(json_array, "array<string>", {"mode": "FAILFAST"}), 0).alias(
            output_column
        )
    )
