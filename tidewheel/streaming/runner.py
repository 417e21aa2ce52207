"""Helpers for streaming from an inbox folder and running queries with the ``availableNow`` trigger."""

from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tidewheel.errors import DataQualityError
from tidewheel.sinks.batches import UpsertTable

REPLAY_BATCHES = 3
# By default Spark ignores files over a week older than the newest file it has seen, even if they just arrived.
NO_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}
# Split a large backlog into several micro-batches so that an interruption does not lose all progress.
SOURCE_OPTIONS = {**NO_AGE_LIMIT_OPTIONS, "maxFilesPerTrigger": "10000"}


def read_inbox(
    spark: SparkSession, inbox: str, schema: str | StructType, all_at_once: bool = False
) -> DataFrame:
    """Read the Parquet files in ``inbox`` as a stream, processing each file exactly once.

    Files that arrive together are not ordered by event time. Watermarked streams must set ``all_at_once`` to read
    all available files in one micro-batch, or the first batch could advance the watermark past rows in the next.
    """
    return (
        spark.readStream.schema(schema)
        .options(**NO_AGE_LIMIT_OPTIONS if all_at_once else SOURCE_OPTIONS)
        .parquet(inbox)
    )


def build_append_writer(
    df: DataFrame, path: str, *partition_by: str
) -> DataStreamWriter:
    """Build a writer that appends to a Parquet folder. The file sink's metadata log ensures exactly-once output."""
    return (
        df.writeStream.format("parquet").option("path", path).partitionBy(*partition_by)
    )


def build_upsert_writer(
    aggregated_df: DataFrame, table: UpsertTable
) -> DataStreamWriter:
    """Build a writer that upserts the changed rows of a streaming aggregation after each micro-batch."""
    return aggregated_df.writeStream.outputMode("update").foreachBatch(table.upsert)


def run_available_now(root: str, **writers: DataStreamWriter) -> None:
    """Run the writers concurrently until all available data is processed, then stop.

    Each query checkpoints to, and resumes from, ``root/checkpoints/<name>``. Raise ``DataQualityError`` if any query
    dropped late rows because of its watermark.
    """
    queries = []
    try:
        for name, writer in writers.items():
            checkpointed_writer = writer.option(
                "checkpointLocation", f"{root}/checkpoints/{name}"
            )
            queries.append(checkpointed_writer.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
        operators = [
            op
            for query in queries
            for progress in query.recentProgress
            for op in progress.stateOperators
        ]
        if n_dropped := sum(op.numRowsDroppedByWatermark for op in operators):
            raise DataQualityError(
                f"{n_dropped} rows arrived behind the watermark and are missing below {root}"
            )
    finally:
        for query in queries:
            query.stop()


def split_by_arrival(
    df: DataFrame, arrival_order: Column, n_batches: int = REPLAY_BATCHES
) -> Iterator[DataFrame]:
    """Split a static table into consecutive batches of similar size by the integer ``arrival_order``, nulls first."""
    fractions = [batch_no / n_batches for batch_no in range(1, n_batches)]
    boundaries = (
        df.agg(F.percentile_approx(arrival_order, fractions)).first()[0]
        if fractions
        else []
    )
    for lower, upper in pairwise([None, *(boundaries or []), None]):
        lower_filter = F.lit(True) if lower is None else arrival_order > lower
        upper_filter = (
            F.lit(True)
            if upper is None
            else arrival_order.isNull() | (arrival_order <= upper)
        )
        yield df.where(lower_filter & upper_filter)
