"""Mix sources to target weights with systematic sampling, using only native DataFrame operations.

Within each source, a running total of expected copy counts gives every document an interval. The intervals are
shifted by a single random offset, and a document is emitted once for each integer in its interval. Its copy count is
therefore the expected count rounded down or up. Because documents are sorted by size, each source deviates from its
target by less than the size of its largest document.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewheel.functions.hashing import row_hash
from tidewheel.llm.batches import sanitize_text
from tidewheel.llm.layout import broadcast_if_small
from tidewheel.llm.lookups import look_up
from tidewheel.llm.words import WORD_PATTERN
from tidewheel.operators.ranking import nulls_last, with_row_number, with_running_total
from tidewheel.session import create_literal_table, materialize

# Copy counts use fixed-point integers with this many fractional bits. Sums are exact and fit 10^11 documents per source.
FRACTION_BITS = 24


@dataclass(frozen=True)
class Mixture:
    """Sampling configuration for a mixture of sources.

    ``weights`` maps each source to its weight; unlisted sources are excluded. If it is a sequence, the weights are
    assigned round-robin to the sources in code point order, nulls last. The total word budget is ``total_share``
    times the corpus word count. Each source is capped at ``max_epochs`` times its own word count, and any excess is
    redistributed to the other sources in proportion to their weights.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    total_share: float = 1.0
    max_epochs: float = 4.0
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or not all(
            0 <= value < math.inf
            for value in (*weights, self.total_share, self.max_epochs)
        ):
            raise ValueError(
                "A mixture needs weights, and none of its numbers may be negative or infinite"
            )


def plan_mix(
    docs: DataFrame,
    mixture: Mixture,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """Build a sampling plan with the number of copies of each document.

    Returns ``doc_id``, ``source``, ``row_hash``, ``size``, ``source_size``, ``target`` and ``copies``. Sizes are word
    counts. The plan is deterministic for the same rows and seed, regardless of row order or partitioning.

    A null source is treated as a regular source, and ids may be null or duplicated. Rows with the same id, source
    and text are sampled together as one document with their combined size. Null text has size 0, and a source with
    no words gets a target of 0 and no copies. Empty input returns an empty plan. Other columns are ignored.
    """
    row_sizes = docs.select(
        F.col(id_col).alias("doc_id"),
        F.col(source_col).cast("string").alias("source"),
        row_hash([id_col, source_col, text_col]).alias("row_hash"),
        F.regexp_count(sanitize_text(text_col), F.lit(WORD_PATTERN)).alias("size"),
    )
    sizes = materialize(
        row_sizes.groupBy("doc_id", "source", "row_hash").agg(
            F.sum("size").alias("size")
        ),
        "mix-sizes",
    )
    targets = compute_source_targets(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size")), mixture
    )
    # Wrap the join key in a struct to make the join null-safe.
    sizes, targets = (
        df.withColumn("key", F.struct("source")) for df in (sizes, targets)
    )
    scale = 1 << FRACTION_BITS
    expected = F.coalesce(
        F.round(F.try_divide("target", "source_size") * scale).cast("bigint"), F.lit(0)
    )
    expected_df = look_up(
        sizes, targets.drop("source"), "key", "row_hash", "left"
    ).withColumn("expected", expected)

    order_by = ["size", F.xxhash64(F.lit(mixture.seed), "row_hash"), "doc_id"]
    # Any source may be too large for a single task.
    totals_df = with_running_total(
        expected_df,
        "reach",
        F.col("expected"),
        order_by,
        by=["source"],
        max_group_rows=0,
    )
    end = F.col("reach") + F.pmod(F.xxhash64(F.lit(mixture.seed), "source"), scale)
    copies = F.shiftright(end, FRACTION_BITS) - F.shiftright(
        end - F.col("expected"), FRACTION_BITS
    )
    return totals_df.select(
        "doc_id",
        "source",
        "row_hash",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
    )


def mix_sources(
    docs: DataFrame,
    mixture: Mixture,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """Resample ``docs`` using the copy counts from ``plan_mix``, preserving all columns."""
    plan = plan_mix(docs, mixture, id_col, source_col, text_col).where("copies > 0")
    sampled = broadcast_if_small(
        materialize(plan.select("doc_id", "row_hash", "copies"), "mix-plan")
    ).alias("plan")
    join_cond = [
        F.col(f"doc.{id_col}").eqNullSafe(F.col("plan.doc_id")),
        row_hash([f"doc.{name}" for name in (id_col, source_col, text_col)])
        == F.col("plan.row_hash"),
    ]
    copy_index = F.explode(F.sequence(F.lit(1), F.col("plan.copies")))
    return (
        docs.alias("doc")
        .join(sampled, join_cond)
        .select(F.struct("doc.*").alias("row"), copy_index)
        .select("row.*")
    )


def compute_source_targets(sources: DataFrame, mixture: Mixture) -> DataFrame:
    """Add the ``target`` word count to a DataFrame of ``source`` and ``source_size``.

    Uses water-filling: each target is the source's weight times a shared level, subject to the source's cap. Each
    iteration raises the level to redistribute the excess from capped sources, until no more sources reach their cap.
    """
    weighted = materialize(_with_weights(sources, mixture.weights), "mix-sources")
    weight = F.col("weight")
    cap = F.col("source_size") * float(mixture.max_epochs)
    level = 0.0
    while True:
        is_capped = weight * level > cap
        remaining = F.sum("source_size") * float(mixture.total_share) - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_level = weighted.agg(
            F.try_divide(remaining, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return weighted.select(
                "source", "source_size", F.least(weight * level, cap).alias("target")
            )
        level = next_level


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        weights_df = create_literal_table(
            sources.sparkSession, list(weights.items()), "named string, weight double"
        )
        return sources.join(weights_df, F.expr("source <=> named"), "left").fillna(
            {"weight": 0.0}
        )
    weight_array = F.lit([float(weight) for weight in weights])
    ranked = with_row_number(sources, "place", nulls_last("source"))
    return ranked.withColumn(
        "weight", weight_array[((F.col("place") - 1) % len(weights)).cast("int")]
    )
