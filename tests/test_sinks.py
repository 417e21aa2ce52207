import json
import os
import random
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException
from pyspark.sql.types import StructType

from tests.support import (
    assert_same_rows,
    read_files_recursively,
    get_physical_plan,
    collect_rows,
)
from tidewheel.errors import ReconciliationError
from tidewheel.session import (
    create_literal_table,
    materialize,
    make_scratch_path,
    scratch_scope,
)
from tidewheel.sinks import datasets
from tidewheel.sinks.batches import BatchTable, UpsertTable, append_once
from tidewheel.sinks.catalog import (
    create_external_table,
    drop_external_table,
    recreate_database,
)
from tidewheel.sinks.datasets import PartitionedDataset
from tidewheel.sinks.files import write_documents, write_files, write_json_array
from tidewheel.sinks.formats import overwrite_table
from tidewheel.sources.tables import read_json, read_json_array
from tidewheel.storage import Folder, open_folder

SCHEMA = "value bigint, month string"


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@pytest.fixture
def dataset(spark, tmp_path):
    return PartitionedDataset(
        spark, str(tmp_path / "data set"), StructType.fromDDL(SCHEMA), "month"
    )


def append_twice(dataset, rows):
    for _ in range(2):
        dataset.append(create_literal_table(dataset.spark, rows, SCHEMA))


def test_partition_values_remain_strings(dataset):
    assert collect_rows(dataset.read()) == []
    append_twice(dataset, [(1, "007"), (2, "1/2"), (3, None), (4, "")])
    assert dataset.newest(5) == ["1/2", "007"]
    assert {
        row["value"]: row["month"] for row in collect_rows(dataset.read([None, "007"]))
    } == {1: "007", 3: None, 4: None}


def test_overwrite_preserves_other_partitions(spark, dataset):
    append_twice(dataset, [(1, "a"), (2, "b")])
    files_before = dataset.data_files()["b"]
    dataset.overwrite_partitions(create_literal_table(spark, [(9, "a")], SCHEMA))
    assert sorted(row["value"] for row in collect_rows(dataset.read())) == [2, 2, 9]
    assert dataset.data_files()["b"] == files_before


def test_compaction_rewrites_only_fragmented_partitions(spark, dataset):
    append_twice(dataset, [(1, "a"), (1, "a"), (2, None)])
    dataset.append(create_literal_table(spark, [(3, "single")], SCHEMA))
    rows_before = collect_rows(dataset.read())
    files_before = dataset.data_files()["single"]
    assert set(dataset.compact()) == {"a", None}
    assert_same_rows(dataset.read(), rows_before)
    assert [len(files) for files in dataset.data_files().values()] == [1, 1, 1]
    assert dataset.data_files()["single"] == files_before
    assert dataset.compact() == []
    assert not read_files_recursively(Path(dataset.path, datasets.REWRITES_DIR))


def test_large_partition_of_identical_rows_is_compacted_into_multiple_files(
    spark, dataset
):
    duplicates_df = spark.range(0, 12_000, 1, 12).selectExpr(
        "7L AS value", "'a' AS month"
    )
    duplicates_df.write.partitionBy("month").parquet(dataset.path)
    file_bytes = dataset.data_files()["a"][0].size
    PartitionedDataset(
        spark, dataset.path, dataset.schema, "month", 2 * file_bytes
    ).compact()
    assert 1 < len(dataset.data_files()["a"]) <= 6
    assert dataset.read().count() == 12_000


@pytest.mark.parametrize(("megabytes", "n_files"), [(10, 5), (47, 3)])
def test_typical_monthly_partition_is_compacted_into_one_file(
    spark, dataset, megabytes, n_files
):
    df = spark.range(0, megabytes * 125_000, 1, n_files).selectExpr(
        "xxhash64(id) AS value", "'a' AS month"
    )
    df.write.partitionBy("month").parquet(dataset.path)
    assert dataset.compact() == ["a"]
    assert len(dataset.data_files()["a"]) == 1


def test_copy_distinct_uses_one_shuffle(dataset, monkeypatch):
    append_twice(dataset, [(1, "a"), (2, None)])
    written_dfs = []
    monkeypatch.setattr(
        datasets, "overwrite_partitions", lambda df, *args: written_dfs.append(df)
    )
    dataset.copy_distinct(dataset)
    assert get_physical_plan(written_dfs[0]).count("- Exchange") == 1
    assert_same_rows(written_dfs[0], dataset.read().distinct())


def test_partition_rewrite_does_not_list_other_partitions(dataset, monkeypatch):
    append_twice(dataset, [(1, "a"), (2, "b")])
    original_entries = Folder.entries

    def fail_on_partition_b(folder, name="", recursive=False):
        assert name != "month=b"
        return original_entries(folder, name, recursive)

    monkeypatch.setattr(Folder, "entries", fail_on_partition_b)
    dataset.deduplicate(["a"])
    assert sorted(row["value"] for row in collect_rows(dataset.read())) == [1, 2, 2]


def test_next_writer_completes_interrupted_rewrite(spark, dataset, monkeypatch):
    append_twice(dataset, [(1, "a"), (2, "b")])
    overwrite = datasets.overwrite_partitions

    def corrupt_and_crash(_, path, partition_by):
        overwrite(create_literal_table(spark, [(-1, "a")], SCHEMA), path, partition_by)
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(datasets, "overwrite_partitions", corrupt_and_crash)
        dataset.compact()
    append_twice(dataset, [(3, "a")])
    assert sorted(row["value"] for row in collect_rows(dataset.read())) == [
        1,
        1,
        2,
        2,
        3,
        3,
    ]


def test_compaction_rejects_streaming_output(dataset):
    append_twice(dataset, [(1, "a")])
    Path(dataset.path, datasets.STREAM_METADATA_DIR).mkdir()
    with pytest.raises(ValueError, match="streaming"):
        dataset.compact()


def test_row_count_mismatch_preserves_original_files(dataset, monkeypatch):
    append_twice(dataset, [(1, "a")])
    files_before = dataset.data_files()
    copy = datasets.copy_files
    monkeypatch.setattr(
        datasets,
        "copy_files",
        lambda spark, path, names, dest: copy(spark, path, names[1:], dest),
    )
    with pytest.raises(ReconciliationError):
        dataset.compact()
    dataset.recover()
    assert dataset.data_files() == files_before


def test_rows_lost_during_overwrite_are_detected_and_recovered(dataset, monkeypatch):
    append_twice(dataset, [(1, "a"), (2, "a")])
    overwrite = datasets.overwrite_partitions
    with monkeypatch.context() as patch, pytest.raises(ReconciliationError):
        patch.setattr(
            datasets,
            "overwrite_partitions",
            lambda df, *args: overwrite(df.where("value = 1"), *args),
        )
        dataset.deduplicate()
    dataset.recover()
    assert sorted(row["value"] for row in collect_rows(dataset.read())) == [1, 2]


@pytest.fixture
def tasks_fail_once(monkeypatch):
    """Fail the first attempt of each task immediately after it publishes a file."""
    original_publish = Folder.publish

    def publish_and_fail(folder, staged, name):
        original_publish(folder, staged, name)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor is lost")

    monkeypatch.setattr(Folder, "publish", publish_and_fail)


def test_documents_are_assembled_across_partitions_and_retries(
    spark, tmp_path, unmerged_partitions, tasks_fail_once
):
    rng = random.Random(1)
    names = ["hot/é 1.txt"] * 30 + [f"{i}.txt" for i in range(40)]
    fragments = [
        (rng.choice(names), position, rng.choice([f"<{position}>", None]))
        for position in range(2_000)
    ]
    expected = defaultdict(bytes)
    for name, _, text in fragments:
        expected[name] += (text or "").encode()
    rng.shuffle(fragments)
    df = create_literal_table(
        spark, fragments, "file_path string, place int, text string"
    )
    for _ in range(2):
        write_documents(df, str(tmp_path), ["place"], "text")
        assert read_files_recursively(tmp_path) == expected


def test_write_files_rejects_path_traversal(spark, tmp_path):
    traversal_df = create_literal_table(
        spark, [("a/../../escaped", "x")], "file_path string, text string"
    )
    with pytest.raises(PythonException, match="lies outside"):
        write_files(traversal_df, str(tmp_path / "inside"), "text")
    assert not read_files_recursively(tmp_path)


@pytest.mark.parametrize("values", [[], ["", " ,", '"\n', "[", "]", "é"]])
def test_json_array_round_trip(spark, tmp_path, values):
    file = tmp_path / "values.json"
    write_json_array(
        create_literal_table(spark, [(value,) for value in values], "text string"),
        str(file),
    )
    assert json.loads(file.read_bytes()) == values
    assert (
        sorted(
            row["text"]
            for row in collect_rows(read_json_array(spark, str(file), "text"))
        )
        == values
    )


def test_read_json_applies_schema_to_array_of_records(spark, tmp_path):
    (tmp_path / "rows.json").write_text(
        '[\n{"value": 1},\n{"value": 2, "month": "007"}\n]'
    )
    df = read_json(spark, str(tmp_path), SCHEMA, lines=False)
    assert_same_rows(df, [{"value": 1, "month": None}, {"value": 2, "month": "007"}])


def test_append_once_is_idempotent_per_batch(spark, tmp_path):
    df = create_literal_table(spark, [(1, "a"), (2, None)], SCHEMA)
    for batch_id in (0, 1, 1):
        append_once(df, str(tmp_path), batch_id, ["month"])
    assert spark.read.parquet(str(tmp_path)).count() == 4


def test_uncommitted_batch_is_ignored_and_overwritten(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path))
    table.write(spark.range(1), 0)
    spark.range(50).write.parquet(table.folder(1))
    assert table.read().count() == 1
    table.write(spark.range(2), 1)
    assert table.read().count() == 3


def test_upserts_are_consistent_across_snapshots_and_replays(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), StructType.fromDDL(SCHEMA), ["month"], snapshot_every=2
    )
    expected = {}
    assert collect_rows(table.read()) == []
    for batch_id, keys in [(0, "ab"), (1, "bc"), (2, "d"), (2, "d"), (3, "a")]:
        table.upsert(
            create_literal_table(spark, [(batch_id, key) for key in keys], SCHEMA),
            batch_id,
        )
        expected |= dict.fromkeys(keys, batch_id)
        assert {
            row["month"]: row["value"] for row in collect_rows(table.read())
        } == expected
    assert not any("batch_id=1" in file for file in table.read().inputFiles())


def test_recreating_and_dropping_external_table_preserves_files(spark, tmp_path):
    path = os.path.relpath(tmp_path / "it's here")
    df = overwrite_table(
        create_literal_table(spark, [(1, "007"), (2, None)], SCHEMA), path, ["month"]
    )
    for _ in range(2):
        assert_same_rows(
            create_external_table(spark, "declared", path, df.schema, ["month"]), df
        )
    drop_external_table(spark, "declared")
    assert not spark.catalog.tableExists("declared")
    assert df.count() == 2


def test_catalog_managed_data_is_never_dropped(spark, tmp_path):
    (tmp_path / "precious.txt").write_text("keep")
    spark.sql(f"CREATE DATABASE theirs LOCATION '{tmp_path}'")
    recreate_database(spark, "theirs", str(tmp_path / "new"), ["managed"])
    assert (tmp_path / "precious.txt").exists()
    spark.range(1).write.saveAsTable("theirs.managed")
    with pytest.raises(ValueError, match="not an external table"):
        drop_external_table(spark, "theirs.managed")


def test_scratch_scope_removes_only_its_own_data(spark):
    outside_df = materialize(spark.range(3), "outside")
    with scratch_scope(spark):
        scoped_path = make_scratch_path(spark, "inside")
        spark.range(3).write.parquet(scoped_path)
    assert not open_folder(spark, scoped_path).exists()
    assert outside_df.count() == 3
