"""Write one typed table per dataset, each with its own schema."""

from collections.abc import Callable
from functools import partial
from itertools import islice

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tidewheel.operators.type_inference import type_name
from tidewheel.session import MAX_CONCURRENT_JOBS, run_concurrently, make_scratch_path
from tidewheel.sources.tables import read_or_empty

DatasetWriter = Callable[[str, list[Row]], DataFrame]
"""Writes a dataset given its folder and columns (``name``, ``data_type``), and returns a result read back from it."""


def dataset_layouts(columns: DataFrame) -> DataFrame:
    """Return one row per ``folder`` with its ordered ``columns``, built from their ``name``, ``place`` and ``mask``."""
    typed = columns.groupBy("folder", "name").agg(
        F.min("place").alias("place"), type_name(F.bit_and("mask")).alias("data_type")
    )
    return typed.groupBy("folder").agg(
        F.expr("sort_array(collect_list(struct(place, name, data_type))) AS columns")
    )


def write_datasets(
    layouts: DataFrame, writer: DatasetWriter, result_schema: str
) -> DataFrame:
    """Write every dataset, and return the writer's results as one DataFrame.

    A Spark write has one schema, so each dataset needs its own job. Layouts are fetched in small batches, and the
    results are staged in a scratch folder, so no query plan grows with the number of datasets.
    """
    spark = layouts.sparkSession
    results_path = make_scratch_path(spark, "datasets")

    def write_dataset(dataset_no: int, layout: Row) -> None:
        writer(layout.folder, layout.columns).write.parquet(
            f"{results_path}/dataset_no={dataset_no}"
        )

    pending = enumerate(layouts.toLocalIterator())
    while batch := list(islice(pending, MAX_CONCURRENT_JOBS)):
        run_concurrently(
            spark, [partial(write_dataset, *indexed_layout) for indexed_layout in batch]
        )
    return read_or_empty(spark, results_path, result_schema)
