"""Run the streaming jobs by replaying static tables from a data directory.

Each table is split into batches and written, in arrival order, to an inbox in the session's scratch space. The job
is restarted after each batch to simulate scheduled runs, and its final output table is returned.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewheel.functions.times import to_epoch
from tidewheel.plans.landing.drop_folder import ARCHIVE_FOLDER
from tidewheel.plans.storms.features import FLAGS
from tidewheel.plans.storms.model import SCALED_COUNT, STORM_INPUTS, Scaling, StormModel
from tidewheel.session import make_scratch_path
from tidewheel.sinks.files import write_files
from tidewheel.sinks.formats import append_table
from tidewheel.sources.tables import read_table
from tidewheel.streaming.archives import convert_arriving_archives
from tidewheel.streaming.capture import drop_refetched, ingest_replies, track_marks
from tidewheel.streaming.energy import track_fuel_share
from tidewheel.streaming.orders import track_changed_orders
from tidewheel.streaming.runner import split_by_arrival
from tidewheel.streaming.storms import label_storms, score_storms

# Hard-coded weights used in place of a trained model.
STUB_MODEL = StormModel(
    Scaling(mean=2.0, deviation=1.5),
    intercept=-2.0,
    weights={
        SCALED_COUNT: 2.0,
        **dict.fromkeys(FLAGS, 0.5),
        **dict.fromkeys(STORM_INPUTS, 0.25),
    },
)


def stream_capture_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month-partitioned history built by streaming ingestion of the service's replies."""
    return _replay_as_stream(
        read_table(spark, data_dir, "state_replies"),
        _to_epoch_column("fetched_at"),
        partial(ingest_replies, spark),
    )


def stream_state_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state changes after streaming deduplication with a 24-hour window."""
    return _replay_as_stream(
        read_table(spark, data_dir, "state_replies"),
        _to_epoch_column("fetched_at"),
        partial(drop_refetched, spark),
    )


def stream_server_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each server's state-time high-water mark and reply counts, updated incrementally."""
    return _replay_as_stream(
        read_table(spark, data_dir, "state_replies"),
        _to_epoch_column("fetched_at"),
        partial(track_marks, spark),
    )


def stream_storm_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return storm labels computed incrementally and corrected for late-arriving incidents."""
    return _replay_as_stream(
        read_table(spark, data_dir, "incidents"),
        _to_epoch_column("received_at"),
        partial(label_storms, spark),
    )


def stream_storm_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return storm scores computed incrementally and updated as incidents close in event time arrive."""
    job = partial(score_storms, spark, model=STUB_MODEL.pipeline())
    return _replay_as_stream(
        read_table(spark, data_dir, "incidents"), _to_epoch_column("received_at"), job
    )


def stream_energy_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fuel totals and the electric share per state and year, updated as new lines arrive."""
    return _replay_as_stream(
        read_table(spark, data_dir, "energy_lines"),
        F.col("line_no"),
        partial(track_fuel_share, spark),
    )


def stream_order_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the worklist of orders whose documents need rebuilding, updated as records arrive."""
    job = partial(track_changed_orders, read_table(spark, data_dir, "work_orders"))
    return _replay_as_stream(
        read_table(spark, data_dir, "order_records"),
        _to_epoch_column("time_stamp"),
        job,
    )


def stream_archive_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert loan archives incrementally and return the record count per archive and bucket."""
    files_df = read_table(spark, data_dir, "landing_files").where(
        F.col("file_path").startswith(ARCHIVE_FOLDER)
    )
    write_archives = partial(write_files, content="file_bytes")
    loans_df = _replay_as_stream(
        files_df,
        _to_epoch_column("modified_at"),
        partial(convert_arriving_archives, spark),
        write_archives,
    )
    return loans_df.groupBy("file_path", "partition_key").agg(
        F.count("*").alias("n_rows")
    )


def _to_epoch_column(column_name: str) -> Column:
    return to_epoch(F.col(column_name))


def _replay_as_stream(
    df: DataFrame,
    arrival_order: Column,
    job: Callable[[str, str], DataFrame],
    write_batch: Callable[[DataFrame, str], None] = append_table,
) -> DataFrame:
    root = make_scratch_path(df.sparkSession, "stream")
    inbox = f"{root}/inbox"
    for batch_df in split_by_arrival(df, arrival_order):
        write_batch(batch_df.hint("rebalance"), inbox)
        result_df = job(inbox, root)
    return result_df
