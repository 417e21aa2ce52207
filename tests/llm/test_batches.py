"""Test that results buffered by a task are returned intact."""

from tidewheel.llm.batches import MAX_BUFFERED_BYTES, map_batches_buffered


def test_results_exceeding_buffer_limit_preserve_content_and_order(spark):
    def generate_large_results(batches):
        for batch in batches:
            yield from (
                ([row_id], [bytes([row_id]) * (MAX_BUFFERED_BYTES // 2)])
                for row_id in batch["id"].to_pylist()
            )

    results = map_batches_buffered(
        spark.range(5, numPartitions=1),
        generate_large_results,
        "id bigint, data binary",
    ).collect()
    assert [(row["id"], row["data"].count(row["id"])) for row in results] == [
        (n, MAX_BUFFERED_BYTES // 2) for n in range(5)
    ]
