"""Each request is processed against its complete shard, regardless of the number of requests."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tests.support import collect_rows
from tidewheel.llm import shards
from tidewheel.session import create_literal_table


def test_hot_shard_is_replicated_and_each_request_is_processed_once(spark, monkeypatch):
    monkeypatch.setattr(shards, "REQUESTS_PER_TASK", 10)
    model = create_literal_table(
        spark,
        [(1, 2, [1, 2]), (1, 1, [4]), (2, 1, [8]), (4, 1, [16])],
        shards.block_schema(["n"]),
    )
    request_rows = [
        (origin, shard, 1, [origin]) for origin, shard in enumerate([1] * 40 + [2, 3])
    ]
    requests = create_literal_table(
        spark, request_rows, f"origin bigint, {shards.block_schema(['id'])}"
    )

    def load_shard(shard):
        return lambda blocks: (
            blocks["id"].flatten(),
            np.full(len(blocks), shard["n"].sum()),
        )

    responses = shards.process_shard_requests(
        model, requests, load_shard, "id bigint, total bigint"
    )
    rows = collect_rows(responses.withColumn("task", F.spark_partition_id()))
    assert sorted((row["id"], row["total"]) for row in rows) == list(
        enumerate([7] * 40 + [8, 0])
    )
    assert len({row["task"] for row in rows if row["id"] < 40}) == 4


def test_blocks_respect_size_limit_and_use_smallest_integer_type(monkeypatch):
    monkeypatch.setattr(shards, "ENTRIES_PER_BLOCK", 2)
    pairs = [
        (-128, 127),
        (0, 128),
        (-129, 0),
        (2**15, 0),
        (-(2**31), 2**31 - 1),
        (2**31, 0),
        (-(2**63), 2**63 - 1),
    ]
    values = np.array([*np.ravel(pairs), 1])
    blocks = pa.record_batch(
        list(shards.pack_blocks(np.ones_like(values), [values])), ["shard", "size", "n"]
    )
    assert [len(block["n"]) // block["size"] for block in blocks.to_pylist()] == [
        1,
        2,
        2,
        4,
        4,
        8,
        8,
        1,
    ]
    assert (
        shards.unpack_blocks([blocks[:3], blocks[3:]], ["n"])["n"].tolist()
        == values.tolist()
    )
