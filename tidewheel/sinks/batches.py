"""Idempotent batch sinks: replaying a batch ID after a restart does not create duplicates."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from tidewheel.operators.ranking import first_per_key
from tidewheel.session import create_literal_table, run_for_side_effects
from tidewheel.sinks.formats import overwrite_partitions
from tidewheel.storage import open_folder

BATCH_ID = "batch_id"
COMMIT_MARKER = "_committed"


def append_once(
    df: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = ()
) -> None:
    """Append ``df`` to a partitioned Parquet dataset, overwriting any earlier attempt at the same batch."""
    overwrite_partitions(
        df.withColumn(BATCH_ID, F.lit(batch_id)), path, [*partition_by, BATCH_ID]
    )


@dataclass(frozen=True)
class BatchTable:
    """A Parquet table with one partition per batch. A batch is committed only once it is fully written.

    Without a ``schema``, the table can be read only after its first batch.
    """

    spark: SparkSession
    path: str
    schema: StructType | None = None

    def folder(self, batch_id: int) -> str:
        return f"{self.path}/{BATCH_ID}={batch_id}"

    def committed(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        markers = open_folder(self.spark, f"{self.path}/{COMMIT_MARKER}").entries()
        return sorted(int(marker.name) for marker in markers)

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write and commit ``df`` as the given batch, unless that batch is already committed."""
        markers = open_folder(self.spark, f"{self.path}/{COMMIT_MARKER}")
        if not markers.exists(str(batch_id)):
            df.write.mode("overwrite").parquet(self.folder(batch_id))
            markers.write(str(batch_id), [])

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default, including the ``batch_id`` column."""
        batch_ids = self.committed() if batch_ids is None else batch_ids
        schema = self.schema and StructType(list(self.schema)).add(BATCH_ID, LongType())
        if schema and not batch_ids:
            return create_literal_table(self.spark, [], schema)
        return self.spark.read.load(
            list(map(self.folder, batch_ids)), "parquet", schema, basePath=self.path
        )


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table: each batch stores only changed rows, and reads return the latest version per key.

    Every ``snapshot_every``-th batch stores a full snapshot instead, so a read never merges more batches
    than that. Batches before the latest snapshot are no longer read.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    snapshot_every: int = 100

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Upsert ``changes``, which must have one row per key."""
        batch_table = BatchTable(self.spark, self.path, self.schema)
        committed_ids = batch_table.committed()
        if batch_id in committed_ids:
            # A streaming aggregation commits its state only when its output is evaluated, even for a replayed batch.
            run_for_side_effects(changes)
            return
        if committed_ids and len(committed_ids) % self.snapshot_every == 0:
            versions = self._versions().unionByName(
                changes.withColumn(BATCH_ID, F.lit(batch_id))
            )
            changes = self._newest(versions)
        batch_table.write(changes, batch_id)

    def read(self) -> DataFrame:
        """Return the latest record for each key."""
        return self._newest(self._versions())

    def _versions(self) -> DataFrame:
        batch_table = BatchTable(self.spark, self.path, self.schema)
        batch_ids = batch_table.committed()
        latest_snapshot_index = (
            (len(batch_ids) - 1) // self.snapshot_every * self.snapshot_every
        )
        return batch_table.read(batch_ids[latest_snapshot_index:])

    def _newest(self, versions: DataFrame) -> DataFrame:
        return first_per_key(versions, self.keys, [F.desc(BATCH_ID)]).drop(BATCH_ID)
