"""Write tables as directories of part files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tidewheel.functions.csv_fields import CSV_OPTIONS
from tidewheel.operators.columns import quoted
from tidewheel.session import ROW_GROUP_LIMIT, ROWS_PER_GROUP


def cluster_by_partition(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance by the partition columns to avoid small files. Spark splits oversized partitions."""
    return df.hint("rebalance", *partition_by) if partition_by else df


def overwrite_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    storage_format: str = "parquet",
) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and read it back."""
    writer = (
        df.write.format(storage_format)
        .option(ROW_GROUP_LIMIT, ROWS_PER_GROUP)
        .partitionBy(*partition_by)
    )
    writer.mode("overwrite").option("partitionOverwriteMode", "static").save(path)
    # Without an explicit schema, a string partition value such as '007' would be inferred as the integer 7.
    stored_df = df.sparkSession.read.format(storage_format).schema(df.schema).load(path)
    return stored_df.selectExpr(*map(quoted, df.columns))


def overwrite_partitions(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    storage_format: str = "parquet",
) -> None:
    """Overwrite only the partitions present in ``df``, using dynamic partition overwrite."""
    writer = (
        df.write.format(storage_format)
        .option(ROW_GROUP_LIMIT, ROWS_PER_GROUP)
        .partitionBy(*partition_by)
    )
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").save(path)


def append_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append ``df`` to a Parquet table, creating the table if it does not exist."""
    df.write.mode("append").option(ROW_GROUP_LIMIT, ROWS_PER_GROUP).partitionBy(
        *partition_by
    ).parquet(path)


def overwrite_json_lines(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with JSON Lines files, including null fields."""
    df.write.mode("overwrite").json(path, ignoreNullFields=False)


def overwrite_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with CSV part files that have a header, preserving leading and trailing whitespace."""
    df.write.mode("overwrite").options(header=True, **CSV_OPTIONS).csv(path)
