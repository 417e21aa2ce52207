"""Perplexity under a hierarchical Pitman-Yor bigram model that is trained on the whole corpus.

The model uses the Chinese restaurant process (CRP) representation. Each context word has a restaurant whose dishes
are the words that follow it. Each of its tables is a customer in a single parent restaurant shared by all contexts,
and the parent's tables draw from a uniform base distribution. Table counts are sampled by blocked Gibbs sweeps, and
the predictive probabilities are averaged over the sweeps after burn-in.

The vocabulary is not pruned: every training word is both a context and a dish. The words and the cells (one per
distinct context-dish bigram) grow with the corpus, so they stay distributed. The most common ones are broadcast to
avoid shuffle skew. The others are looked up in shards, or joined when both words of a scored bigram are rare.
The lookup strategy does not affect the results.
"""

import math
import pickle
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextvars import Context
from dataclasses import dataclass
from functools import partial, reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewheel.llm.batches import (
    Batches,
    Columns,
    LazyBroadcast,
    list_array,
    map_batches_buffered,
    lengths_to_offsets,
    offsets_to_segment_ids,
    find_run_starts,
    iter_group_batches,
    sanitize_text,
)
from tidewheel.llm.hashing import NOT_FOUND, HashIndex, hash_strings, mix64
from tidewheel.llm.seating import (
    TableCountSampler,
    sample_strength,
    sample_gamma_by_key,
)
from tidewheel.llm.shards import (
    BINARY,
    Entries,
    EntryFunction,
    process_shard_requests,
    array_columns,
    array_fields,
    pack_blocks,
    explode_blocks,
    block_schema,
    unpack_blocks,
    map_entries,
    map_shards,
    narrow_array,
)
from tidewheel.llm.words import split_words
from tidewheel.operators.joins import force_sort_merge_join
from tidewheel.session import (
    configured,
    create_literal_table,
    materialize,
    scratch_scope,
)

PairFunction = Callable[[pa.RecordBatch, np.ndarray, np.ndarray], Columns]
CellFunction = Callable[[Entries], np.ndarray]

# Id of the end-of-text token. As a context, it also marks the start of a text.
END_ID = 0
# A word's key is its hash with the sign bit set, so it cannot collide with a common vocabulary index.
SIGN_BIT = np.iinfo(np.int64).min
NULL_ID = SIGN_BIT
PAIR_SIDES = ("context", "dish")
# A block holds only singleton (LONE) or only repeated (SHARED) cells or words. Common words are always SHARED.
LONE, SHARED = "NOT is_shared", "is_shared"
# During scoring, cells of two rare words are joined instead of being loaded into a task's memory.
JOIN_SHARD = 0
# Shards are processed in waves, so their shuffle files are never all on disk at once.
LAST_WAVE = 3
# Approximate upper bound on the cells per shard. Prose produces about a quarter as many.
TOKENS_PER_SHARD = 4_000_000
# Number of batches over which a task pre-aggregates word counts before emitting rows.
BATCHES_PER_SUM = 8
# Cells of two common words with at least this share of the tokens are broadcast: at most 1 / HOT_SHARE cells.
HOT_SHARE = 2e-7
# Partial scores and weights are fixed-point integers in these units, so their sums are order-independent.
SCORE_UNIT = 2.0**-32
WEIGHT_UNIT = 2.0**-20
SCORES = ("base_score", "score")
RESULT_COLUMNS = ("doc_id", "n_known", *SCORES)
WORD_COUNT_COLUMNS = ("word", "key", "n")
COUNTS_SCHEMA = block_schema(["tallied", "by_context", "by_dish"], BINARY)

# Each step is materialized, so its shuffle files can be deleted when it ends without waiting for garbage collection.
STEP_SPARK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # The cardinality of ids and hashes is too high for dictionary encoding.
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
    # Let a task write the requests for all waves concurrently, which avoids a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # Batches are also limited in bytes, and these rows are only a few integers each.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "100000",
}


@dataclass(frozen=True)
class PitmanYorSettings:
    """Model hyperparameters and Gibbs sampling settings.

    Words that occur at least twice and make up at least ``menu_share`` of the tokens form the broadcast common
    vocabulary, which therefore has at most ``1 / menu_share`` words.

    The strength of the context restaurants is sampled along with the table counts; ``parent_strength`` is fixed.
    """

    discount: float = 0.8
    parent_strength: float = 1.0
    burn_in: int = 3
    samples: int = 3
    menu_share: float = 4e-7
    seed: int = 0


@dataclass(frozen=True)
class CommonVocabulary:
    """Keys of ``END_ID`` and the common words. A common word's id is its index here; a rare word's id is its key."""

    words: HashIndex

    @property
    def size(self) -> int:
        return len(self.words.keys)

    def ids_of(self, keys: np.ndarray) -> np.ndarray:
        indices = self.words.find(keys)
        return np.where(indices == NOT_FOUND, keys, indices)

    def read(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the context id, word id and text index of each token in ``texts``."""
        ids, tokens, offsets = self._tokenize(texts)
        dish = ids[tokens]
        return np.roll(dish, 1), dish, offsets_to_segment_ids(offsets)

    def count_pairs(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the context id, dish id and count of each distinct bigram in ``texts``."""
        ids, tokens, _ = self._tokenize(texts)
        pairs, counts = np.unique(
            np.roll(tokens, 1) * len(ids) + tokens, return_counts=True
        )
        return ids[pairs // len(ids)], ids[pairs % len(ids)], counts

    def _tokenize(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words = split_words(texts)
        ids = np.append(self.ids_of(_hash_words(words.distinct)), END_ID)
        tokens = np.insert(
            words.index.astype(np.int64), words.offsets[1:], len(ids) - 1
        )
        return ids, tokens, words.offsets + np.arange(len(texts) + 1)


@dataclass(frozen=True)
class Sharding:
    """Assigns words and bigrams to shards.

    ``JOIN_SHARD`` is followed by ``count`` shards for bigrams of two common words, then ``count`` shards for bigrams
    with exactly one rare word. A rare word is co-located with all its cells of the latter kind.
    """

    count: int

    def of(self, context: np.ndarray, dish: np.ndarray) -> np.ndarray:
        min_id = np.minimum(context, dish)
        shard_key = np.where(min_id < 0, min_id, context << 32 | dish)
        shards = (
            1
            + (mix64(shard_key) % self.count).view(np.int64)
            + self.count * (min_id < 0)
        )
        return np.where(np.maximum(context, dish) < 0, JOIN_SHARD, shards)

    def of_word(self, ids: np.ndarray) -> np.ndarray:
        return self.of(ids, np.full(len(ids), END_ID))

    def while_seated(self, context: np.ndarray, dish: np.ndarray) -> np.ndarray:
        """Return the shards for sampling: like ``of``, but a cell of two rare words goes to its context's shard."""
        return self.of(context, np.where(context < 0, END_ID, dish))

    def on_menu(self) -> Column:
        return F.col("shard").between(1, self.count)

    def wave(self) -> Column:
        """Return 0 for ``JOIN_SHARD``, 1 or 2 for each half of the common-word shards, and ``LAST_WAVE`` otherwise."""
        wave = F.ceil(F.col("shard") * (LAST_WAVE - 1) / self.count)
        return F.when(wave > LAST_WAVE, LAST_WAVE).otherwise(wave)

    def in_wave(self, wave: int) -> Column:
        """Return a range predicate for the shards of a nonzero wave, so that other shards' files are skipped."""
        last_shard = (
            2 * self.count
            if wave == LAST_WAVE
            else wave * self.count // (LAST_WAVE - 1)
        )
        return F.col("shard").between(
            (wave - 1) * self.count // (LAST_WAVE - 1) + 1, last_shard
        )

    def count_cells(
        self, texts: DataFrame, vocab: LazyBroadcast[CommonVocabulary]
    ) -> DataFrame:
        """Count each cell's ``customers``. A task handles one shard, or one of ``count`` buckets of ``JOIN_SHARD``.

        Most bigrams occur once per task, so map-side aggregation would cost more than it saves. They are shuffled
        in blocks and exploded into rows only on the reduce side.
        """

        def pack_pairs(batch: pa.RecordBatch) -> Columns:
            context, dish, _ = pairs = vocab.get().count_pairs(batch["text"])
            partitions = self.of(context, dish)
            rare = np.flatnonzero(partitions == JOIN_SHARD)
            buckets = (
                mix64(mix64(context[rare]) ^ dish[rare].view(np.uint64)) % self.count
            )
            partitions[rare] = 2 * self.count + 1 + buckets
            return pack_blocks(partitions, pairs, list_array)

        blocks = map_batches_buffered(
            texts,
            lambda batches: map(pack_pairs, batches),
            block_schema([*PAIR_SIDES, "n"]),
        )
        partitioned = blocks.withColumn(
            "task", F.expr("int(shard - 1)")
        ).repartitionById(3 * self.count, F.col("task"))
        # Zipping the arrays instead would box every value.
        exploded = partitioned.selectExpr(
            "task", "dish", "n", "posexplode(context) AS (place, context)"
        )
        rows = exploded.selectExpr(
            "task", "context", "get(dish, place) AS dish", "get(n, place) AS n"
        )
        return (
            rows.groupBy("task", *PAIR_SIDES)
            .agg(F.sum("n").alias("customers"))
            .drop("task")
        )

    def cell_blocks(self, cells: DataFrame) -> DataFrame:
        names = cells.columns

        def pack_cells(batches: Batches) -> Iterator[Columns]:
            for batch in batches:
                is_repeated = batch["customers"].to_numpy() > 1
                for flag in (True, False):
                    subset = batch.filter(is_repeated == flag)
                    shards, *blocks = pack_blocks(
                        self.of(*_to_numpy_columns(subset, PAIR_SIDES)),
                        _to_numpy_columns(subset, names),
                    )
                    yield np.full(len(shards), flag), shards, *blocks

        return map_batches_buffered(
            cells, pack_cells, f"is_shared boolean, {block_schema(names, BINARY)}"
        )

    def tally(
        self, added: CellFunction, chunks: Iterable[Entries]
    ) -> Iterator[Columns]:
        """Yield blocks of per-word sums of the ``added`` tables, by context and by dish. Common words come last."""
        common_counts = np.zeros((2, 0), np.int64)
        for cells in chunks:
            tables, rare_counts = added(cells), []
            for side_index, side in enumerate(PAIR_SIDES):
                ids, is_common = cells[side], cells[side] >= 0
                if (
                    padding := ids.max(initial=END_ID) + 1 - common_counts.shape[1]
                ) > 0:
                    common_counts = np.pad(common_counts, [(0, 0), (0, padding)])
                np.add.at(common_counts[side_index], ids[is_common], tables[is_common])
                rare = np.flatnonzero(~is_common & (tables > 0))
                rare_counts.append(
                    [
                        ids[rare],
                        *(tables[rare] * (column == side) for column in PAIR_SIDES),
                    ]
                )
            sums = _sum_by_key(*np.hstack(rare_counts))
            yield pack_blocks(self.of_word(sums[0]), sums)
        seen_ids = np.flatnonzero(common_counts.any(axis=0))
        yield pack_blocks(
            self.of_word(seen_ids), [seen_ids, *common_counts.take(seen_ids, axis=1)]
        )


@dataclass(frozen=True)
class SeatingTotals:
    """Context strength and total context and parent table counts after one Gibbs sweep."""

    number: int
    strength: float
    n_tables: int
    n_parent_tables: int


@dataclass(frozen=True)
class Predictor:
    """Scoring formulas and global totals. ``n_dishes`` counts the training words, ``END_ID`` and the unknown word."""

    settings: PitmanYorSettings
    n_tokens: int
    n_dishes: int
    samples: Sequence[SeatingTotals] = ()

    def columns(self, *names: str) -> list[str]:
        """Return the per-sample column names for the given counts."""
        return [f"{name}_{sample.number}" for name in names for sample in self.samples]

    def parent_weight(
        self, totals: SeatingTotals, by_dish: np.ndarray, parent_tables: np.ndarray
    ) -> np.ndarray:
        """Return each dish's unnormalized parent probability, given its parent customers (``by_dish``) and tables."""
        discount = self.settings.discount
        new_table_weight = (
            self.settings.parent_strength + discount * totals.n_parent_tables
        )
        return by_dish - discount * parent_tables + new_table_weight / self.n_dishes

    def base_score(self, counts: np.ndarray) -> np.ndarray:
        n_types = self.n_dishes - 1 if self.n_tokens else 0
        return _to_fixed_point(
            np.log10((counts + 1) / (self.n_tokens + n_types + 1)), SCORE_UNIT
        )

    def score(
        self, cells: pa.RecordBatch, context: np.ndarray, dish: np.ndarray
    ) -> np.ndarray:
        """Return each cell's log10 predictive probability in fixed point.

        ``context`` and ``dish`` hold the word count ``n``, followed by the sampled table counts.
        """
        discount = self.settings.discount
        prob_sum = np.zeros(len(cells))
        customers, *tables = _to_numpy_columns(
            cells, ["customers", *self.columns("tables")]
        )
        for sample, cell_tables, by_context, *dish_counts in zip(
            self.samples, tables, context[1:], *np.split(dish[1:], 2)
        ):
            parent_prob = self.parent_weight(sample, *dish_counts) / (
                self.settings.parent_strength + sample.n_tables
            )
            new_table_weight = sample.strength + discount * by_context
            prob_sum += (
                customers - discount * cell_tables + new_table_weight * parent_prob
            ) / (sample.strength + context[0])
        return _to_fixed_point(np.log10(prob_sum / len(self.samples)), SCORE_UNIT)


class WordLookup:
    """Looks up per-word columns for bigrams, using a broadcast for common words and joins for rare words."""

    def __init__(
        self,
        words: DataFrame,
        sharding: Sharding,
        context_cols: Sequence[str],
        dish_cols: Sequence[str],
    ) -> None:
        names = ["word", *dict.fromkeys([*context_cols, *dish_cols])]
        words = words.select("shard", "size", *names)
        self.unlisted = words.where(~sharding.on_menu())
        self.columns = {"context": context_cols, "dish": dish_cols}
        common = unpack_blocks(
            words.where(sharding.on_menu()).toArrow().to_batches(), names
        )
        order = common["word"].argsort()
        values = {
            side: np.array([common[name][order] for name in cols])
            for side, cols in self.columns.items()
        }
        # Every executor keeps each sweep's broadcast on disk, and small counts compress well.
        compressed = zlib.compress(pickle.dumps(values), zlib.Z_BEST_SPEED)
        self.listed = LazyBroadcast(
            words.sparkSession, lambda: pickle.loads(zlib.decompress(compressed))
        )

    def off_menu(
        self, pairs: DataFrame, compute: PairFunction, names: Sequence[str]
    ) -> DataFrame:
        """Apply ``compute`` to each batch and its context and dish values, returning bigint columns.

        Each of the ``pairs`` must contain at least one rare word. All values default to 0 for unknown words.
        """
        common_bc = self.listed
        joined_cols = {
            side: [f"{side}_{name}" for name in cols]
            for side, cols in self.columns.items()
        }
        for side, other in (("context", "dish"), ("dish", "context")):
            rare_words = explode_blocks(
                self.unlisted.select("size", "word", *self.columns[side])
            ).toDF(f"{side}_id", *joined_cols[side])
            # Common words never match here, so derive their join key from the other word to avoid skew.
            join_key = F.when(F.col(side) < 0, F.col(side)).otherwise(
                F.bitwise_not(other)
            )
            pairs = pairs.join(
                force_sort_merge_join(rare_words),
                join_key == F.col(f"{side}_id"),
                "left",
            ).drop(f"{side}_id")

        def iter_word_values(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
            for side, common_values in common_bc.get().items():
                ids = batch[side].to_numpy()
                yield np.where(
                    ids < 0,
                    _to_numpy_columns(batch, joined_cols[side]),
                    common_values.take(ids.clip(0), axis=1),
                )

        return _map_to_bigints(
            pairs, lambda batch: compute(batch, *iter_word_values(batch)), names
        )


class ShardScorer:
    """Scores bigrams using the common vocabulary and one shard.

    Words are indexed in this order: common words, the unknown word, then the shard's own words.
    """

    def __init__(
        self,
        predictor: Predictor,
        common: Entries,
        columns: dict[str, Sequence[str]],
        shard: Entries,
    ) -> None:
        self._predictor = predictor
        self._words = HashIndex(shard["word"])
        self._first_own = common["dish"].shape[1] + 1
        self._values = {
            side: np.hstack(
                [common[side], [np.append(0, shard[name]) for name in columns[side]]]
            )
            for side in PAIR_SIDES
        }
        context, dish = (
            self._places(np.append(shard[side], shard[f"lone_{side}"]))
            for side in PAIR_SIDES
        )
        self._cells = HashIndex(context << 32 | dish)
        self._n_shared = len(shard["customers"])
        # Append two entries to the repeated cells' counts: 1 for any singleton cell and 0 for an unseen bigram.
        self._counts = {
            name: np.append(shard[name], [1, 0])
            for name in ("customers", *predictor.columns("tables"))
        }

    def answer(self, requests: pa.RecordBatch) -> Columns:
        """Return each request block's ``origin`` and per-document ``RESULT_COLUMNS``.

        Contributions already computed from the common vocabulary are excluded.
        """
        pairs = unpack_blocks([requests], ["doc_id", *PAIR_SIDES])
        block_offsets = lengths_to_offsets(requests["size"].to_numpy())
        context, dish = (self._places(pairs[side]) for side in PAIR_SIDES)
        cell_indices = np.minimum(
            self._cells.find(context << 32 | dish), self._n_shared
        )
        cells = pa.record_batch(
            {name: counts[cell_indices] for name, counts in self._counts.items()}
        )
        context_values = self._values["context"].take(context, axis=1)
        dish_values = self._values["dish"].take(dish, axis=1)
        is_rare = pairs["dish"] < 0
        is_known = is_rare & (dish_values[0] > 0)
        base_score = self._predictor.base_score(dish_values[0]) * is_rare
        metrics = (
            is_known,
            base_score,
            self._predictor.score(cells, context_values, dish_values),
        )
        starts = find_run_starts(pairs["doc_id"])
        starts = np.sort(
            np.append(
                starts, np.setdiff1d(block_offsets[:-1], starts, assume_unique=True)
            )
        )
        sums = pairs["doc_id"][starts], *(
            np.add.reduceat(values, starts, dtype=np.int64) for values in metrics
        )
        offsets = np.searchsorted(starts, block_offsets)
        return (
            requests["origin"],
            np.diff(offsets),
            *(narrow_array(values, offsets) for values in sums),
        )

    def _places(self, ids: np.ndarray) -> np.ndarray:
        indices, is_rare = ids.copy(), ids < 0
        indices[is_rare] = self._first_own + self._words.find(ids[is_rare])
        return indices


@dataclass(frozen=True)
class PitmanYorModel:
    """A fitted model: a ``Predictor`` and two materialized DataFrames with CRP table count columns for each sample.

    ``word_blocks`` holds the words and ``blocks`` holds the cells, both grouped by shard.
    """

    predictor: Predictor
    menu: CommonVocabulary
    sharding: Sharding
    word_blocks: DataFrame
    blocks: DataFrame

    @property
    def words(self) -> DataFrame:
        """One row per ``word``, with its count ``n`` and its CRP table counts.

        ``by_context`` counts the tables in its restaurant, ``by_dish`` the context tables that serve it, and
        ``parent_tables`` the parent tables that serve it.
        """
        return explode_blocks(self.word_blocks)

    @property
    def cells(self) -> DataFrame:
        """One row per cell: ``context``, ``dish``, ``customers`` and ``tables``."""
        return explode_blocks(self.blocks)

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        settings: PitmanYorSettings = PitmanYorSettings(),
        text_col: str = "text",
    ) -> "PitmanYorModel":
        """Fit the model on every full text, tokenized into words (with A-Z lowercased) followed by one end token.

        A null text is just the end token, and duplicate rows count each time. Empty input gives a uniform model.
        The result depends on the texts and the seed, not on row order or partitioning.
        """
        spark = docs.sparkSession
        texts = docs.select(sanitize_text(text_col).alias("text"))
        with configured(spark, STEP_SPARK_CONF), scratch_scope(spark) as outer_scope:
            counts = materialize(_count_words(texts), "word-counts")
            n_types, n_tokens = counts.agg(F.count("*"), F.sum("n")).first()
            vocab = _build_common_vocabulary(
                counts, max(2, n_tokens * settings.menu_share)
            )
            vocab_bc = LazyBroadcast(spark, lambda: vocab)
            sharding = Sharding(
                max(
                    spark.sparkContext.defaultParallelism,
                    math.ceil(n_tokens / TOKENS_PER_SHARD),
                )
            )
            blocks = outer_scope.run(
                materialize,
                sharding.cell_blocks(sharding.count_cells(texts, vocab_bc)),
                "cells",
            )
            words = outer_scope.run(
                materialize,
                _build_word_blocks(counts, blocks, vocab_bc, sharding),
                "words",
            )
            initial_predictor = Predictor(settings, n_tokens, n_types + 1)
            samples, words, blocks = _run_gibbs_sweeps(
                words, blocks, initial_predictor, sharding, outer_scope
            )
        return cls(
            Predictor(settings, n_tokens, n_types + 1, samples),
            vocab,
            sharding,
            words,
            blocks,
        )

    def score(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` per integer id.

        ``score`` is the log10 probability of the whole text, and ``base_score`` the same under add-one unigrams.
        A null text is just the end token. Rows with the same id, including null, are summed as one document.
        Empty input returns no rows, and other columns are ignored.
        """
        doc_id = F.coalesce(F.col(id_col).cast("bigint"), F.lit(NULL_ID))
        sharding = self.sharding
        texts = docs.select(
            doc_id.alias("doc_id"), sanitize_text(text_col).alias("text")
        )
        sample_columns = self.predictor.columns
        context_cols = ["n", *sample_columns("by_context")]
        dish_cols = ["n", *sample_columns("by_dish", "parent_tables")]
        lookup = WordLookup(self.word_blocks, sharding, context_cols, dish_cols)
        with configured(docs.sparkSession, STEP_SPARK_CONF), scratch_scope(
            docs.sparkSession
        ) as outer_scope:
            first_pass, persist = self._read(texts, lookup).withColumn(
                "wave", sharding.wave()
            ), partial(outer_scope.run, materialize)
            # Spark reads thousands of rows at once if it can, so limit each row group to the blocks of a few batches.
            first_pass = materialize(
                first_pass,
                "open-pairs",
                partition_by=["wave"],
                rows_per_group=2 * sharding.count,
            )
            partial_scores = [
                persist(
                    explode_blocks(first_pass.where("wave IS NULL").drop(*PAIR_SIDES)),
                    "partial-scores",
                )
            ]
            requests = first_pass.select(
                "wave", "origin", "shard", "size", "doc_id", *PAIR_SIDES
            )
            for wave in range(1, LAST_WAVE + 1):
                cells, wave_requests = self.blocks.where(
                    sharding.in_wave(wave)
                ), requests.where(F.col("wave") == wave)
                singletons = cells.where(LONE).selectExpr(
                    "shard", "size", *(f"{side} AS lone_{side}" for side in PAIR_SIDES)
                )
                words = (
                    lookup.unlisted if wave == LAST_WAVE else lookup.unlisted.limit(0)
                )
                shards = _union_all(cells.where(SHARED), singletons, words)
                partial_scores.append(
                    persist(
                        self._answer(wave_requests, shards, lookup), "partial-scores"
                    )
                )
            rare_pairs = persist(
                explode_blocks(requests.where(F.col("wave") == JOIN_SHARD)),
                "rare-pairs",
            )
        partial_scores.append(self._join(rare_pairs, lookup))
        totals = (
            _union_all(*partial_scores)
            .groupBy(F.nullif("doc_id", F.lit(NULL_ID)).alias("doc_id"))
            .agg(
                *(F.sum(name).alias(name) for name in ("n_tokens", "n_known")),
                *(
                    (_overflow_safe_sum(name) * SCORE_UNIT).alias(name)
                    for name in SCORES
                ),
            )
        )
        return totals.withColumn(
            "perplexity", F.pow(F.lit(10), -F.col("score") / F.col("n_tokens"))
        )

    def _read(self, texts: DataFrame, lookup: WordLookup) -> DataFrame:
        """Compute partial scores from broadcast data and build shard requests for the remaining bigrams.

        Each batch, identified by ``origin``, yields its request blocks and one block with a null shard. The latter
        holds each text's token counts, base scores for common words, and scores for hot cells.
        """
        predictor = self.predictor
        vocab = self.menu
        sharding = self.sharding
        hot_pairs, hot_scores = _score_frequent_pairs(
            self.blocks.where(sharding.on_menu()).where(SHARED), lookup, predictor
        )
        scoring_bc = LazyBroadcast(
            texts.sparkSession, lambda: (vocab, HashIndex(hot_pairs), hot_scores)
        )
        common_bc = lookup.listed

        def score_and_route(batches: Batches) -> Iterator[Columns]:
            counts = common_bc.get()["dish"][0]
            vocab_scores = predictor.base_score(counts)
            for batch in batches:
                context, dish, text_indices = scoring_bc.get()[0].read(batch["text"])
                doc_ids, origins = _to_numpy_columns(batch, ["doc_id", "origin"])
                is_common, vocab_indices = dish >= 0, dish.clip(0)
                hot_indices = scoring_bc.get()[1].find(
                    np.where(
                        is_common & (context >= 0), context << 32 | dish, NOT_FOUND
                    )
                )
                is_known = is_common & (counts[vocab_indices] > 0)
                base_score = vocab_scores[vocab_indices] * is_common
                starts = np.searchsorted(text_indices, np.arange(len(batch)))
                metrics = (
                    np.ones_like(dish),
                    is_known,
                    base_score,
                    scoring_bc.get()[2][hot_indices],
                )
                sums = (
                    [np.add.reduceat(values, starts, dtype=np.int64).tobytes()]
                    for values in metrics
                )
                yield origins[:1], [None], [len(batch)], [doc_ids.tobytes()], [None], [
                    None
                ], *sums

                unscored = np.flatnonzero(hot_indices == NOT_FOUND)
                context, dish = context[unscored], dish[unscored]
                shards, *blocks = pack_blocks(
                    sharding.of(context, dish),
                    [doc_ids[text_indices[unscored]], context, dish],
                )
                yield np.full(len(shards), origins[0]), shards, *blocks, *[
                    [None] * len(shards)
                ] * len(metrics)

        schema = f"origin bigint, {block_schema(['doc_id', *PAIR_SIDES, 'n_tokens', 'n_known', *SCORES], BINARY)}"
        return map_batches_buffered(
            texts.withColumn("origin", F.monotonically_increasing_id()),
            score_and_route,
            schema,
        )

    def _answer(
        self, requests: DataFrame, shards: DataFrame, lookup: WordLookup
    ) -> DataFrame:
        """Score ``requests`` against ``shards``, returning ``RESULT_COLUMNS`` summed per source batch and document."""
        predictor = self.predictor
        common_bc = lookup.listed
        columns = lookup.columns

        def sum_by_document(batches: Batches) -> Iterator[Columns]:
            for blocks in iter_group_batches(batches, "origin"):
                yield _sum_by_key(*unpack_blocks([blocks], RESULT_COLUMNS).values())

        results = process_shard_requests(
            shards,
            requests,
            lambda shard: ShardScorer(
                predictor, common_bc.get(), columns, shard
            ).answer,
            f"origin bigint, size bigint, {array_fields(RESULT_COLUMNS, BINARY)}",
        )
        return map_batches_buffered(
            results.repartition("origin").sortWithinPartitions("origin"),
            sum_by_document,
            _bigint_schema(RESULT_COLUMNS),
        )

    def _join(self, pairs: DataFrame, lookup: WordLookup) -> DataFrame:
        """Score bigrams of two rare words using sort-merge joins, returning ``RESULT_COLUMNS``."""
        predictor = self.predictor
        cells = explode_blocks(self.blocks.where(F.col("shard") == JOIN_SHARD))

        def score_batch(
            batch: pa.RecordBatch, context: np.ndarray, dish: np.ndarray
        ) -> Columns:
            is_known = np.minimum(dish[0], 1)
            base_score = predictor.base_score(dish[0])
            return (
                batch["doc_id"],
                is_known,
                base_score,
                predictor.score(batch, context, dish),
            )

        return lookup.off_menu(
            pairs.join(force_sort_merge_join(cells), list(PAIR_SIDES), "left"),
            score_batch,
            RESULT_COLUMNS,
        )


def _hash_words(words: pa.Array) -> np.ndarray:
    return hash_strings(words) | SIGN_BIT


def _to_fixed_point(values: np.ndarray, unit: float) -> np.ndarray:
    return np.rint(values / unit).astype(np.int64)


def _overflow_safe_sum(name: str) -> Column:
    """Sum an integer column to a double, adding high and low bits separately so a huge document cannot overflow."""
    return F.sum(F.shiftright(name, 20)) * 2.0**20 + F.sum(F.pmod(name, F.lit(2**20)))


def _sum_by_key(keys: np.ndarray, *metrics: np.ndarray) -> Columns:
    """Return the distinct ``keys`` and the per-key sum of each of the ``metrics``."""
    order = keys.argsort()
    starts = find_run_starts(keys[order])
    return keys[order[starts]], *(
        np.add.reduceat(values[order], starts) for values in metrics
    )


def _find_positions(words: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Return an index into ``words`` for each id. ``words`` must contain all ``ids`` and may have duplicates."""
    order = words.argsort()
    return order[np.searchsorted(words[order], ids)]


def _chunk_batches(batches: Batches) -> Iterator[list[pa.RecordBatch]]:
    batch_iter = iter(batches)
    while chunk := list(islice(batch_iter, BATCHES_PER_SUM)):
        yield chunk


def _union_all(*tables: DataFrame) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def _to_numpy_columns(
    batch: pa.RecordBatch | pa.Table, names: Sequence[str]
) -> list[np.ndarray]:
    return [batch[name].fill_null(0).to_numpy() for name in names]


def _collect_numpy_columns(small_df: DataFrame) -> list[np.ndarray]:
    return [column.to_numpy() for column in small_df.toArrow().columns]


def _bigint_schema(names: Sequence[str]) -> str:
    return ", ".join(f"{name} bigint" for name in names)


def _map_to_bigints(
    df: DataFrame, compute: Callable[[pa.RecordBatch], Columns], names: Sequence[str]
) -> DataFrame:
    return map_batches_buffered(
        df, lambda batches: map(compute, batches), _bigint_schema(names)
    )


def _count_words(texts: DataFrame) -> DataFrame:
    """Return the ``key`` and count ``n`` of every word, including ``END_ID``."""

    def count_batch(batch: pa.RecordBatch) -> Columns:
        words = split_words(batch["text"])
        return np.append(_hash_words(words.distinct), END_ID), np.append(
            words.counts(), len(batch)
        )

    def pre_aggregate(batches: Batches) -> Iterator[Columns]:
        return (
            _sum_by_key(*np.hstack([count_batch(batch) for batch in chunk]))
            for chunk in _chunk_batches(batches)
        )

    counts = map_batches_buffered(texts, pre_aggregate, _bigint_schema(["key", "n"]))
    counts = counts.union(
        create_literal_table(texts.sparkSession, [(END_ID, 0)], counts.schema)
    )
    return counts.groupBy("key").agg(F.sum("n").alias("n"))


def _build_common_vocabulary(counts: DataFrame, min_count: float) -> CommonVocabulary:
    keys, n = _collect_numpy_columns(
        counts.where((F.col("n") >= min_count) & (F.col("key") != END_ID))
    )
    # The most frequent words get the smallest ids, which compress well.
    return CommonVocabulary(HashIndex(np.append(END_ID, keys[np.lexsort([keys, -n])])))


def _score_frequent_pairs(
    common_blocks: DataFrame, lookup: WordLookup, predictor: Predictor
) -> tuple[np.ndarray, np.ndarray]:
    """Return the most frequent bigrams and their scores, with a trailing zero score for all other bigrams."""
    names = array_columns(common_blocks)
    common_bc = lookup.listed
    min_count = max(2, predictor.n_tokens * HOT_SHARE)

    def score_batch(batch: pa.RecordBatch) -> Columns:
        cells = unpack_blocks([batch], names)
        hot_cells = pa.record_batch(cells).filter(cells["customers"] >= min_count)
        context, dish = ids = _to_numpy_columns(hot_cells, PAIR_SIDES)
        word_values = (
            common_bc.get()[side].take(side_ids, axis=1)
            for side, side_ids in zip(PAIR_SIDES, ids)
        )
        return context << 32 | dish, predictor.score(hot_cells, *word_values)

    pairs, scores = _collect_numpy_columns(
        _map_to_bigints(common_blocks, score_batch, ["pair", "score"])
    )
    return pairs, np.append(scores, 0)


def _sum_shard_counts(shard: Entries) -> np.ndarray:
    """Sum the partial counts of each word in a shard, by context and by dish."""
    indices = HashIndex(shard["word"]).find(shard["tallied"])
    sums = np.zeros((2, len(shard["word"])), np.int64)
    for total, side in zip(sums, PAIR_SIDES):
        np.add.at(total, indices, shard[f"by_{side}"])
    return sums


def _build_word_blocks(
    counts: DataFrame,
    cells: DataFrame,
    vocab: LazyBroadcast[CommonVocabulary],
    sharding: Sharding,
) -> DataFrame:
    """Build word blocks with counts of distinct successors (``followers``) and predecessors (``forerunners``)."""

    def assign_ids(batch: pa.RecordBatch) -> Columns:
        keys, n = _to_numpy_columns(batch, ["key", "n"])
        ids = vocab.get().ids_of(keys)
        return pack_blocks(sharding.of_word(ids), [ids, keys, n])

    def aggregate_counts(shards: Iterable[Entries]) -> Iterator[Columns]:
        for shard in shards:
            columns = [
                *(shard[name] for name in WORD_COUNT_COLUMNS),
                *_sum_shard_counts(shard),
            ]
            is_repeated = (shard["n"] > 1) | (shard["word"] >= 0)
            for flag, mask in ((True, is_repeated), (False, ~is_repeated)):
                blocks = pack_blocks(
                    sharding.of_word(shard["word"][mask]),
                    (column[mask] for column in columns),
                )
                yield np.full(len(blocks[0]), flag), *blocks

    words = map_batches_buffered(
        counts,
        lambda batches: map(assign_ids, batches),
        block_schema(WORD_COUNT_COLUMNS, BINARY),
    )
    count_distinct_pairs = partial(
        sharding.tally, lambda chunk: np.ones_like(chunk["dish"])
    )
    schema = f"is_shared boolean, {block_schema([*WORD_COUNT_COLUMNS, 'followers', 'forerunners'], BINARY)}"
    return map_shards(
        _union_all(
            words,
            map_entries(cells.drop("customers"), count_distinct_pairs, COUNTS_SCHEMA),
        ),
        aggregate_counts,
        schema,
    )


def _word_columns(number: int) -> list[str]:
    return [f"{name}_{number}" for name in ("by_context", "by_dish", "parent_tables")]


def _make_cell_block_builder(
    shard_fn: Callable[[np.ndarray, np.ndarray], np.ndarray], names: Sequence[str]
) -> tuple[EntryFunction, str]:
    """Return a function that packs the given cell columns into blocks, along with the block schema."""

    def pack_cells(cells: Entries) -> Columns:
        return pack_blocks(
            shard_fn(cells["context"], cells["dish"]), (cells[name] for name in names)
        )

    return partial(map, pack_cells), block_schema(names, BINARY)


def _build_cross_shard_refs(cells: DataFrame, sharding: Sharding) -> DataFrame:
    """For cells of two rare words, build blocks that map the dish (``guest``) to the cell's shard (``host``)."""

    def pack_refs(chunk: Entries) -> Columns:
        rare = np.flatnonzero(np.maximum(chunk["context"], chunk["dish"]) < 0)
        context, dish = (chunk[side][rare] for side in PAIR_SIDES)
        return pack_blocks(sharding.of_word(dish), [dish, sharding.of_word(context)])

    return map_entries(
        cells.where(~sharding.on_menu()),
        partial(map, pack_refs),
        block_schema(["guest", "host"], BINARY),
    )


def _run_gibbs_sweeps(
    words: DataFrame,
    blocks: DataFrame,
    model: Predictor,
    sharding: Sharding,
    outer_scope: Context,
) -> tuple[list[SeatingTotals], DataFrame, DataFrame]:
    """Run the Gibbs sampler and return the sample totals, plus word and cell blocks with per-sample table counts.

    Sweep 0 initializes every cell with one table. Later sweeps alternate between the context restaurants and their
    parent. A single customer always has one table, so singleton cells and words need no sampling. Only the last
    sweep's files outlive the scratch scope.
    """
    settings, samples = model.settings, []
    rng = np.random.default_rng(settings.seed)
    sampler = TableCountSampler(settings.discount)
    sizes, size_freqs = _collect_numpy_columns(
        explode_blocks(words.select("size", "n")).groupBy("n").count()
    )
    singleton_words, words = (
        words.where(predicate).drop("is_shared") for predicate in (LONE, SHARED)
    )
    n_singletons = singleton_words.agg(F.sum("size")).first()[0] or 0
    n_parent_tables = int(size_freqs[sizes > 0].sum())
    cells = map_entries(
        blocks.where(SHARED),
        *_make_cell_block_builder(sharding.while_seated, array_columns(blocks)),
    )
    cells = materialize(cells, "shared-cells")
    cross_shard_refs = materialize(_build_cross_shard_refs(cells, sharding), "guests")

    totals = None
    replicated_words = words
    last_sweep = settings.burn_in + settings.samples
    for sweep in range(last_sweep + 1):
        persist, tables_col = (
            partial(outer_scope.run, materialize)
            if sweep == last_sweep
            else materialize
        ), f"tables_{sweep}"
        count_extra_tables = partial(
            sharding.tally, lambda chunk, tables_col=tables_col: chunk[tables_col] - 1
        )
        extra_tables = create_literal_table(words.sparkSession, [], COUNTS_SCHEMA)
        if totals:
            map_resampled = _resample_context_tables(
                cells,
                words,
                replicated_words,
                n_singletons,
                model,
                sharding,
                totals,
                sampler,
                rng,
            )
            if sweep > settings.burn_in:
                shard_fn = sharding.of if sweep == last_sweep else sharding.while_seated
                cells = persist(
                    map_resampled(
                        *_make_cell_block_builder(
                            shard_fn, [*array_columns(cells), tables_col]
                        )
                    ),
                    "seated-cells",
                )
                extra_tables = map_entries(
                    cells.select("size", *PAIR_SIDES, tables_col),
                    count_extra_tables,
                    COUNTS_SCHEMA,
                )
            else:
                extra_tables = map_resampled(count_extra_tables, COUNTS_SCHEMA)
            if totals not in samples:
                words = words.drop(*_word_columns(totals.number))
        parent_rate = (
            rng.gamma(settings.parent_strength / settings.discount + n_parent_tables)
            / model.n_dishes
        )
        seed = int(rng.integers(2**32))
        replicated_words = _resample_parent_tables(
            words,
            extra_tables,
            cross_shard_refs,
            sharding,
            sweep,
            parent_rate,
            sampler,
            seed,
        )
        replicated_words = persist(replicated_words, "seated-words")
        words = replicated_words.where("NOT is_copy").drop("is_copy")

        by_context, _, parent_tables = _word_columns(sweep)
        table_counts = explode_blocks(words.select("size", by_context, parent_tables))
        tables, table_freqs, parent_sums = _collect_numpy_columns(
            table_counts.groupBy(by_context).agg(F.count("*"), F.sum(parent_tables))
        )
        strength = sample_strength(
            (sizes, size_freqs), (tables, table_freqs), settings.discount, rng
        )
        n_parent_tables = n_singletons + int(parent_sums.sum())
        totals = SeatingTotals(
            sweep, strength, n_singletons + int(tables @ table_freqs), n_parent_tables
        )
        if sweep > settings.burn_in:
            samples.append(totals)

    word_defaults = {
        name: F.col("n")
        for name in words.columns
        if name not in singleton_words.columns
    }
    cell_defaults = {
        name: F.col("customers") for name in cells.columns if name not in blocks.columns
    }
    repeated_cells = cells.withColumn("is_shared", F.lit(True))
    singleton_cells = blocks.where(LONE).withColumns(cell_defaults)
    return (
        samples,
        words.unionByName(singleton_words.withColumns(word_defaults)),
        repeated_cells.unionByName(singleton_cells),
    )


def _resample_context_tables(
    cells: DataFrame,
    words: DataFrame,
    replicated_words: DataFrame,
    n_singletons: int,
    model: Predictor,
    sharding: Sharding,
    prev_totals: SeatingTotals,
    sampler: TableCountSampler,
    rng: np.random.Generator,
) -> Callable[[EntryFunction, str], DataFrame]:
    """Return a function that resamples the tables of ``cells`` for the next sweep and maps them to a given schema.

    The parent distribution is a Dirichlet draw: one gamma variable per dish, normalized by their sum. The unknown
    word and the ``n_singletons`` words missing from ``words`` only affect that sum, so they share a single draw.
    """
    context_seed, parent_seed, table_seed = rng.integers(2**32, size=3).tolist()
    by_context, *dish_cols = _word_columns(prev_totals.number)

    def sample_weights(keys: np.ndarray, *counts: np.ndarray) -> np.ndarray:
        return sample_gamma_by_key(
            keys, model.parent_weight(prev_totals, *counts), parent_seed
        )

    def sum_weights(chunks: Iterable[Entries]) -> Iterator[Columns]:
        yield [
            [
                sum(
                    _to_fixed_point(sample_weights(*chunk.values()), WEIGHT_UNIT).sum()
                    for chunk in chunks
                )
            ]
        ]

    (sums,) = _collect_numpy_columns(
        map_entries(
            words.select("size", "key", *dish_cols), sum_weights, "weight bigint"
        )
    )
    remaining_weight = n_singletons * model.parent_weight(
        prev_totals, 1, 1
    ) + model.parent_weight(prev_totals, 0, 0)
    total_weight = sum(sums.tolist()) * WEIGHT_UNIT + rng.gamma(remaining_weight)
    lookup = WordLookup(
        replicated_words, sharding, ["key", by_context], ["key", *dish_cols]
    )
    # Cache the common words' variables so they are sampled once per task instead of once per cell.
    common_bc = lookup.listed
    columns = lookup.columns
    common_cache = {}

    def sample_variables(side: str, keys: np.ndarray, *counts: np.ndarray) -> Columns:
        """Return keys and auxiliary gamma variables for contexts, or keys and sampled weights for dishes."""
        if side == "context":
            return mix64(keys), sample_gamma_by_key(
                keys, prev_totals.strength / sampler.discount + counts[0], context_seed
            )
        return keys.view(np.uint64), sample_weights(keys, *counts)

    def get_variables(side: str, chunk: Entries) -> Columns:
        if side not in common_cache:
            common_cache[side] = sample_variables(side, *common_bc.get()[side])
        keys, values = (column[chunk[side].clip(0)] for column in common_cache[side])
        if len(rare := np.flatnonzero(chunk[side] < 0)):
            indices = _find_positions(chunk["word"], chunk[side][rare])
            keys[rare], values[rare] = sample_variables(
                side, *(chunk[name][indices] for name in columns[side])
            )
        return keys, values

    def resample(chunk: Entries) -> Entries:
        (context, context_rate), (dish, weight) = (
            get_variables(side, chunk) for side in PAIR_SIDES
        )
        tables = sampler.draw(
            context ^ dish,
            chunk["customers"],
            context_rate * weight / total_weight,
            table_seed,
        )
        return chunk | {f"tables_{prev_totals.number + 1}": tables}

    def map_resampled(compute: EntryFunction, schema: str) -> DataFrame:
        def resample_and_compute(chunks: Iterable[Entries]) -> Iterable[Columns]:
            return compute(map(resample, chunks))

        common_blocks = cells.where(sharding.on_menu())
        rare_blocks = _union_all(cells.where(~sharding.on_menu()), lookup.unlisted)
        return map_entries(common_blocks, resample_and_compute, schema).union(
            map_shards(rare_blocks, resample_and_compute, schema)
        )

    return map_resampled


def _resample_parent_tables(
    words: DataFrame,
    extra_tables: DataFrame,
    cross_shard_refs: DataFrame,
    sharding: Sharding,
    number: int,
    parent_rate: float,
    sampler: TableCountSampler,
    seed: int,
) -> DataFrame:
    """Return ``words`` with resampled parent table counts. The parent's customers are the context tables.

    ``extra_tables`` counts the tables beyond each cell's first. Words in ``cross_shard_refs`` are replicated to the
    shards that reference them, so in the next sweep both words of every cell are either broadcast or in its shard.
    """
    names = array_columns(words)

    def resample(shards: Iterable[Entries]) -> Iterator[Columns]:
        for shard in shards:
            by_context, by_dish = _sum_shard_counts(shard) + [
                shard["followers"],
                shard["forerunners"],
            ]
            tables = sampler.draw(
                shard["key"].view(np.uint64),
                by_dish,
                np.full(len(by_dish), parent_rate),
                seed,
            )
            columns = [*(shard[name] for name in names), by_context, by_dish, tables]
            ref_indices = _find_positions(shard["word"], shard["guest"])
            replicas = pack_blocks(
                shard["host"], (column[ref_indices] for column in columns)
            )
            for is_copy, blocks in (
                (False, pack_blocks(sharding.of_word(shard["word"]), columns)),
                (True, replicas),
            ):
                yield np.full(len(blocks[0]), is_copy), *blocks

    schema = (
        f"is_copy boolean, {block_schema([*names, *_word_columns(number)], BINARY)}"
    )
    return map_shards(
        _union_all(words, extra_tables, cross_shard_refs), resample, schema
    )
