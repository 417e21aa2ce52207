"""Exact token counting without materializing token ids or shuffling.

Each task looks up pre-tokens in two tiers: first a broadcast hash table of token counts for the corpus's most frequent
pre-tokens, then a per-worker cache that encodes the pre-token on a miss.
"""

import json
import math
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tidewheel.llm.batches import (
    Batches,
    Columns,
    LazyBroadcast,
    list_array,
    map_batches,
    lengths_to_offsets,
    sanitize_text,
    with_computed_columns,
)
from tidewheel.llm.bpe import BpeMerger, read_byte_bpe
from tidewheel.llm.hashing import NOT_FOUND, HashIndex, hash_strings
from tidewheel.llm.pieces import MAX_CACHED_CHARS, PieceCache, PieceSplitter
from tidewheel.session import materialize

DEFAULT_TABLE_ENTRIES = 65_000
SUMMARIES_PER_MERGE = 16
SUMMARY_SCHEMA = "pieces array<string>, counts array<bigint>"


@dataclass(frozen=True)
class TokenLengthTable:
    """Token counts of frequent pre-tokens, keyed by 64-bit hash. Uses about 18 bytes per entry."""

    tokenizer_json: str
    index: HashIndex
    lengths: np.ndarray


def build_length_table(
    docs: DataFrame,
    tokenizer_file: str | os.PathLike,
    entries: int = DEFAULT_TABLE_ENTRIES,
    text_col: str = "text",
) -> TokenLengthTable:
    """Build the lookup table for the ``entries`` most frequent pre-tokens in ``docs``.

    Each task reduces its texts to one summary of that many entries, and the materialized summaries are combined by
    tree aggregation. The table is only an optimization: counts are correct for any corpus, even with an empty table.
    """
    tokenizer_json = read_byte_bpe(tokenizer_file)
    spec = json.loads(tokenizer_json)
    splitter = PieceSplitter(spec)

    def count_pieces(batches: Batches) -> Iterator[pa.Table]:
        for batch in batches:
            pieces = splitter.cut(batch["text"])
            is_cacheable = (
                pc.binary_length(pieces.distinct).to_numpy() <= MAX_CACHED_CHARS
            )
            yield pa.table({"piece": pieces.distinct, "count": pieces.counts()}).filter(
                is_cacheable
            )

    def merge_summaries(batches: Batches) -> Iterator[Columns]:
        return _summarize_counts(_unpack_summaries(batches), entries)

    texts = docs.select(sanitize_text(text_col).alias("text"))
    summaries = materialize(
        map_batches(
            texts,
            lambda batches: _summarize_counts(count_pieces(batches), entries),
            SUMMARY_SCHEMA,
        ),
        "pieces",
    )
    while (n_summaries := len(summaries.inputFiles())) > SUMMARIES_PER_MERGE:
        coalesced = summaries.coalesce(math.ceil(n_summaries / SUMMARIES_PER_MERGE))
        summaries = materialize(
            map_batches(coalesced, merge_summaries, SUMMARY_SCHEMA), "pieces"
        )

    top_pieces = _merge_top_counts(
        _unpack_summaries(summaries.toArrow().to_batches()), entries
    )["piece"].combine_chunks()
    merger = BpeMerger(spec)
    lengths = np.array(
        [len(merger.encode(piece)) for piece in top_pieces.to_pylist()], np.uint8
    )
    return TokenLengthTable(
        tokenizer_json, HashIndex(hash_strings(top_pieces)), lengths
    )


def count_tokens(
    docs: DataFrame, table: TokenLengthTable, text_col: str = "text"
) -> DataFrame:
    """Add an ``n_tokens`` column with the untruncated token count of each text, using the table's tokenizer.

    Null or empty text counts as 0, duplicate rows are preserved, and an existing ``n_tokens`` column is replaced.
    """

    def build_lookups() -> tuple[PieceSplitter, TokenLengthTable, PieceCache[int]]:
        spec = json.loads(table.tokenizer_json)
        merger = BpeMerger(spec)
        return (
            PieceSplitter(spec),
            table,
            PieceCache(lambda pieces: (len(merger.encode(piece)) for piece in pieces)),
        )

    lookups = LazyBroadcast(docs.sparkSession, build_lookups)

    def count_batch_tokens(texts: pa.Array) -> Columns:
        splitter, length_table, cache = lookups.get()
        pieces = splitter.cut(texts)
        positions = length_table.index.find(hash_strings(pieces.distinct))
        is_miss = positions == NOT_FOUND
        lengths = np.empty(len(positions), np.int64)
        lengths[~is_miss] = length_table.lengths[positions[~is_miss]]
        lengths[is_miss] = cache.look_up(pieces.distinct.filter(is_miss))
        return [np.diff(lengths_to_offsets(lengths[pieces.index])[pieces.offsets])]

    return with_computed_columns(
        docs, sanitize_text(text_col), count_batch_tokens, "n_tokens bigint"
    )


def _merge_top_counts(partial_counts: Iterable[pa.Table], entries: int) -> pa.Table:
    """Sum partial counts by piece, keeping only the ``entries`` most frequent pieces after each merge."""
    top_counts = pa.schema({"piece": pa.string(), "count": pa.int64()}).empty_table()
    for counts in partial_counts:
        totals = (
            pa.concat_tables([top_counts, counts])
            .group_by("piece", use_threads=False)
            .aggregate([("count", "sum")])
        )
        top_indices = np.argsort(-totals["count_sum"].to_numpy())[:entries]
        top_counts = pa.table(
            {"piece": totals["piece"], "count": totals["count_sum"]}
        ).take(top_indices)
    return top_counts


def _summarize_counts(
    partial_counts: Iterable[pa.Table], entries: int
) -> Iterator[Columns]:
    top_counts = _merge_top_counts(partial_counts, entries)
    yield [
        list_array(column.combine_chunks(), np.array([0, len(top_counts)]))
        for column in top_counts.columns
    ]


def _unpack_summaries(summaries: Batches) -> Iterator[pa.Table]:
    for batch in summaries:
        yield pa.table(
            {"piece": batch["pieces"].flatten(), "count": batch["counts"].flatten()}
        )
