"""Byte-level BPE encoding and decoding for DataFrames, using a contiguous array of merge ranks."""

import heapq
import json
import os
import re
import sys
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

from tidewheel.llm.batches import (
    Columns,
    LazyBroadcast,
    binary_array,
    list_array,
    get_bytes_and_offsets,
    sanitize_text,
    with_computed_columns,
)
from tidewheel.llm.pieces import (
    CachedEncoder,
    TokenizerSpec,
    build_token_ids_column,
    token_ids_field,
    read_tokenizer,
)

DECODED_FIELD = "decoded_text string"
NO_MERGE = sys.maxsize
# Scanning is quadratic in word length, so longer words use a heap instead. Both give the same result.
MAX_SCANNED_BYTES = 256
# Byte-level vocabularies map these bytes to the same code points, and all others to code points starting at 256.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def encode_documents(
    docs: DataFrame, tokenizer_file: str | os.PathLike, text_col: str = "text"
) -> DataFrame:
    """Add a ``token_ids`` column that matches the ``tokenizers`` library's encoding of each full text.

    No special tokens are added, but any that appear in the text are encoded as their ids. Requires no shuffle. Null
    or empty text yields no ids, duplicate rows are preserved, and an existing ``token_ids`` column is replaced.
    """
    tokenizer_json = read_byte_bpe(tokenizer_file)
    encoder = LazyBroadcast(
        docs.sparkSession, lambda: _build_encoder(json.loads(tokenizer_json))
    )
    return with_computed_columns(
        docs,
        sanitize_text(text_col),
        lambda texts: [list_array(*encoder.get().encode(texts))],
        token_ids_field(packed=False),
    )


def decode_documents(
    docs: DataFrame, tokenizer_file: str | os.PathLike, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode token ids, including special tokens, into a ``decoded_text`` column.

    Null and unknown ids are skipped, and a null array decodes to an empty string. Invalid UTF-8 is replaced with
    U+FFFD. An existing ``decoded_text`` column is replaced.
    """
    tokenizer_json = read_byte_bpe(tokenizer_file)
    token_bytes = LazyBroadcast(
        docs.sparkSession, lambda: _bytes_by_id(json.loads(tokenizer_json))
    )

    def decode_batch(id_lists: pa.Array) -> Columns:
        return [
            _decode(
                pc.fill_null(id_lists.values, -1).to_numpy(),
                id_lists.offsets.to_numpy(),
                token_bytes.get(),
            )
        ]

    return with_computed_columns(docs, F.col(ids_col), decode_batch, DECODED_FIELD)


def encode_and_decode(
    docs: DataFrame,
    tokenizer_file: str | os.PathLike,
    text_col: str = "text",
    packed: bool = False,
) -> DataFrame:
    """Combine ``encode_documents`` and ``decode_documents``, using one Python worker per task instead of two.

    If ``packed`` is true, each row's ids are stored as one binary value of little-endian unsigned 32-bit integers.
    """
    tokenizer_json = read_byte_bpe(tokenizer_file)
    codec = LazyBroadcast(
        docs.sparkSession,
        lambda: [
            build(json.loads(tokenizer_json))
            for build in (_build_encoder, _bytes_by_id)
        ],
    )

    def round_trip_batch(texts: pa.Array) -> Columns:
        encoder, token_bytes = codec.get()
        ids, offsets = encoder.encode(texts)
        return build_token_ids_column(ids, offsets, packed), _decode(
            ids, offsets, token_bytes
        )

    return with_computed_columns(
        docs,
        sanitize_text(text_col),
        round_trip_batch,
        f"{token_ids_field(packed)}, {DECODED_FIELD}",
    )


def read_byte_bpe(tokenizer_file: str | os.PathLike) -> str:
    """Read the JSON of a plain byte-level BPE tokenizer. Reject other types, which would encode incorrectly."""
    tokenizer_json = read_tokenizer(tokenizer_file)
    spec = json.loads(tokenizer_json)
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = [
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[flag]
            for token in spec["added_tokens"]
            for flag in ("lstrip", "rstrip", "single_word")
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(f"{tokenizer_file} is not a plain byte-level BPE tokenizer")
    return tokenizer_json


class BpeMerger:
    """Encodes a piece of text as token ids. Ties in merge rank are resolved left to right."""

    def __init__(self, spec: TokenizerSpec) -> None:
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        )
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
        self._ids = spec["model"]["vocab"]
        self._added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        added_token_pattern = "|".join(
            map(re.escape, sorted(self._added, key=len, reverse=True))
        )
        self._around_added = re.compile(f"({added_token_pattern or '(?!)'})").split
        # Reuse the library's pre-tokenizer so letters are classified identically in any Unicode version.
        self._split = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str

    def encode(self, piece: str) -> list[int]:
        ids = []
        for part in self._around_added(piece):
            if part in self._added:
                ids.append(self._added[part])
                continue
            for word, _ in self._split(part):
                merge = (
                    self.merge_by_scanning
                    if len(word) <= MAX_SCANNED_BYTES
                    else self.merge_by_heap
                )
                ids += [
                    self._ids[word[start:end]] for start, end in pairwise(merge(word))
                ]
        return ids

    def merge_by_scanning(self, word: str) -> list[int]:
        """Return the word's token boundaries. ``ranks[i]`` is the merge rank of tokens ``i`` and ``i + 1``."""
        get_rank = self._ranks.get
        bounds = list(range(len(word) + 1))
        ranks = [get_rank(pair, NO_MERGE) for pair in pairwise(word)]
        while ranks and (min_rank := min(ranks)) != NO_MERGE:
            i = ranks.index(min_rank)
            del bounds[i + 1], ranks[i]
            start, end = bounds[i], bounds[i + 1]
            if i > 0:
                ranks[i - 1] = get_rank(
                    (word[bounds[i - 1] : start], word[start:end]), NO_MERGE
                )
            if i < len(ranks):
                ranks[i] = get_rank(
                    (word[start:end], word[end : bounds[i + 2]]), NO_MERGE
                )
        return bounds

    def merge_by_heap(self, word: str) -> list[int]:
        """Return the same boundaries as ``merge_by_scanning`` in ``O(n log n)`` time."""
        next_bound = {bound: bound + 1 for bound in range(len(word))}
        prev_bound = {bound + 1: bound for bound in range(len(word))}
        heap: list[tuple[int, int, int, int]] = []

        def push_candidate(middle: int) -> None:
            if middle in prev_bound and middle in next_bound:
                start = prev_bound[middle]
                end = next_bound[middle]
                if (
                    rank := self._ranks.get((word[start:middle], word[middle:end]))
                ) is not None:
                    heapq.heappush(heap, (rank, start, middle, end))

        for bound in range(1, len(word)):
            push_candidate(bound)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if next_bound.get(start) == middle and next_bound.get(middle) == end:
                del next_bound[middle], prev_bound[middle]
                next_bound[start], prev_bound[end] = end, start
                push_candidate(start)
                push_candidate(end)
        return [*sorted(next_bound), len(word)]


def _build_encoder(spec: TokenizerSpec) -> CachedEncoder:
    merger = BpeMerger(spec)
    return CachedEncoder(spec, lambda pieces: map(merger.encode, pieces))


def _decode(ids: np.ndarray, offsets: np.ndarray, token_bytes: pa.Array) -> list[str]:
    data, byte_offsets = get_bytes_and_offsets(
        token_bytes.take(
            np.where((ids >= 0) & (ids < len(token_bytes)), ids, len(token_bytes) - 1)
        )
    )
    return [
        raw.decode(errors="replace")
        for raw in binary_array(data, byte_offsets[offsets]).to_pylist()
    ]


def _bytes_by_id(spec: TokenizerSpec) -> pa.Array:
    """Return each token's bytes, indexed by id, with a trailing empty entry for unknown ids."""
    non_printable_bytes = sorted(set(range(256)) - set(PRINTABLE_BYTES))
    code_point_to_byte = {256 + i: byte for i, byte in enumerate(non_printable_bytes)}
    id_to_bytes = {
        token_id: token.translate(code_point_to_byte).encode("latin-1")
        for token, token_id in spec["model"]["vocab"].items()
    }
    id_to_bytes |= {
        token["id"]: token["content"].encode() for token in spec["added_tokens"]
    }
    return pa.array(
        [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 2)],
        pa.binary(),
    )
