"""A sort-merge range join that matches keys to their prefixes.

In sorted order, the keys that start with a prefix form one interval, and any two such intervals are nested or
disjoint. A single pass over the sorted keys and prefixes therefore only needs a stack of the active intervals.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewheel.llm.batches import Batches, Columns, map_batches
from tidewheel.llm.layout import (
    sample_range_bounds,
    range_partition_id,
    estimate_partition_count,
)
from tidewheel.session import materialize

# This byte never occurs in UTF-8, so a prefix followed by it sorts after every key that starts with the prefix.
INTERVAL_END = b"\xff"


def join_prefixes(
    df: DataFrame, key: Column, rules: DataFrame, prefix: Column
) -> DataFrame:
    """Return the rows of ``df`` whose ``key`` starts with the ``prefix`` of any rule. ``rules`` must be distinct.

    Matching rules are added as ``matches``, an array of structs ordered from shortest to longest prefix. Rows are
    evenly range-partitioned by key, with a salt so that a hot key can span partitions. Each rule is replicated to
    the partitions that its interval overlaps. Neither side is broadcast.
    """
    row = F.struct(*df.columns)
    rule = F.struct(*rules.columns)
    keyed_rows = materialize(
        df.select(key.cast("binary").alias("key"), row.alias("row")), "prefix-keys"
    )
    salted_key = F.concat(
        "key", F.lit(b"\0"), F.xxhash64("row").cast("string").cast("binary")
    )
    bounds = sample_range_bounds(
        keyed_rows, salted_key, estimate_partition_count(keyed_rows)
    )

    intervals = rules.select(prefix.cast("binary").alias("key"), rule.alias("rule"))
    first, last = (
        range_partition_id(endpoint, bounds)
        for endpoint in (F.col("key"), F.concat("key", F.lit(INTERVAL_END)))
    )
    events = (
        keyed_rows.withColumn("slice", range_partition_id(salted_key, bounds))
        .unionByName(
            intervals.withColumn("slice", F.explode(F.sequence(first, last))),
            allowMissingColumns=True,
        )
        .repartitionById(len(bounds) + 1, F.col("slice"))
        .sortWithinPartitions("key", F.isnull("rule"))
    )
    types = dict(events.dtypes)
    matched = map_batches(
        events, _match_prefixes, f"row {types['row']}, matches array<{types['rule']}>"
    )
    return matched.select("row.*", "matches")


def _match_prefixes(events: Batches) -> Iterator[Columns]:
    prefix_stack: list[bytes] = []
    active_rules: list[dict] = []
    for batch in events:
        indices, matches = [], []
        for index, (key, rule) in enumerate(
            zip(batch["key"].to_pylist(), batch["rule"].to_pylist())
        ):
            while prefix_stack and not key.startswith(prefix_stack[-1]):
                del prefix_stack[-1], active_rules[-1]
            if rule is not None:
                prefix_stack.append(key)
                active_rules.append(rule)
            elif active_rules:
                indices.append(index)
                matches.append(active_rules.copy())
        yield batch["row"].take(pa.array(indices, pa.int32())), matches
