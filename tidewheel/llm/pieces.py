"""Split texts into pieces that can be tokenized independently, and cache the encoding of each piece.

A piece is almost always a single pre-token, such as a word with its leading space, and otherwise a short sequence of
pre-tokens. Pieces repeat heavily across texts, so each worker only tokenizes cache misses.
"""

import os
from collections.abc import Callable, Iterable, Mapping, Sequence
from pathlib import Path
from struct import pack
from typing import Any, Generic, TypeVar

import numpy as np
import pyarrow as pa

from tidewheel.llm.batches import binary_array, list_array, get_bytes_and_offsets
from tidewheel.llm.words import Words

T = TypeVar("T")
TokenizerSpec = Mapping[str, Any]

# About 50 MB per Python worker.
CACHE_ENTRIES = 300_000
MAX_CACHED_CHARS = 48
ASCII_SPACES = b"\t\n\v\f\r "
PUNCTUATION = b"!,.:;?"
# Non-ASCII whitespace, and the Latin, Greek and Cyrillic code points that take at most two bytes in UTF-8.
UNICODE_SPACES = [
    0x85,
    0xA0,
    0x1680,
    0x180E,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
ALPHABETS = [*range(0x41, 0x250), *range(0x391, 0x482)]
# Code points that are still letters after lowercasing. Dotted capital I, for example, gains a combining mark.
COMMON_LETTERS = [
    code_point for code_point in ALPHABETS if chr(code_point).lower().isalpha()
]
# Tokenizer pipeline steps that never cross a word boundary.
WORD_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
SPLITTING_STEPS = [
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": WORD_SPLIT},
        "behavior": "Removed",
        "invert": True,
    },
]
NEUTRAL_STEPS = [
    {"type": "ByteLevel", "add_prefix_space": False},
    {"type": "Lowercase"},
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]


def read_tokenizer(path: str | os.PathLike) -> str:
    """Read a ``tokenizers`` JSON file as a string. Relative paths resolve against ``TOKENIZER_DIR``, if set."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), path).read_text(encoding="utf-8")


class PieceSplitter:
    """Splits text before each run of whitespace and before punctuation that follows a letter.

    Texts are left unsplit unless the tokenizer is known to split at the same boundaries.
    """

    def __init__(self, spec: TokenizerSpec) -> None:
        added_token_bytes = "".join(
            token["content"] for token in spec["added_tokens"]
        ).encode()
        self._may_start = np.zeros(256, bool)
        self._may_start[list(ASCII_SPACES + PUNCTUATION)] = splits_on_word_boundaries(
            spec
        )
        self._may_start[list(added_token_bytes)] = False
        self._ends_space = _build_suffix_table([*ASCII_SPACES, *UNICODE_SPACES])
        self._ends_letter = _build_suffix_table(COMMON_LETTERS)

    def cut(self, texts: pa.Array) -> Words:
        data, text_offsets = get_bytes_and_offsets(texts)
        positions = np.flatnonzero(self._may_start[data])
        prev_bytes = data.take(positions - 2, mode="wrap"), data[positions - 1]
        can_split = np.where(
            data[positions] <= ord(" "),
            ~self._ends_space[prev_bytes],
            self._ends_letter[prev_bytes],
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[positions[can_split]] = is_boundary[text_offsets] = True
        offsets = np.flatnonzero(is_boundary)
        return Words.of(
            binary_array(data, offsets).view(pa.string()),
            np.searchsorted(offsets, text_offsets),
        )


class PieceCache(Generic[T]):
    """Bounded cache of ``compute`` results for short pieces.

    When full, it evicts the newest entries (LIFO), because frequent pieces tend to be seen first.
    """

    def __init__(
        self, compute: Callable[[list[str]], Iterable[T]], capacity: int = CACHE_ENTRIES
    ) -> None:
        self._compute, self._capacity = compute, capacity
        self._known: dict[str, T] = {}

    def __len__(self) -> int:
        return len(self._known)

    def look_up(self, distinct_pieces: pa.Array) -> list[T]:
        pieces = distinct_pieces.to_numpy(zero_copy_only=False).tolist()
        results = list(map(self._known.get, pieces))
        miss_indices = [i for i, result in enumerate(results) if result is None]
        for i, result in zip(
            miss_indices, self._compute([pieces[i] for i in miss_indices]), strict=True
        ):
            results[i] = result
            if len(pieces[i]) <= MAX_CACHED_CHARS:
                self._known[pieces[i]] = result
        if len(self._known) > self._capacity:
            for _ in range(len(self._known) - self._capacity * 3 // 4):
                self._known.popitem()
        return results


class CachedEncoder:
    """Encodes texts by concatenating the cached token ids of their pieces."""

    def __init__(
        self,
        spec: TokenizerSpec,
        encode_pieces: Callable[[list[str]], Iterable[Sequence[int]]],
    ) -> None:
        self._cutter = PieceSplitter(spec)
        self._cache = PieceCache(
            lambda pieces: (
                pack(f"<{len(ids)}i", *ids) for ids in encode_pieces(pieces)
            )
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the offsets that delimit each text."""
        pieces = self._cutter.cut(texts)
        encoded = pa.array(self._cache.look_up(pieces.distinct), pa.binary())
        data, byte_offsets = get_bytes_and_offsets(encoded.take(pieces.index))
        return data.view("<i4"), byte_offsets[pieces.offsets] // 4


def token_ids_field(packed: bool) -> str:
    """Return the DDL for ``token_ids``: an int array, or binary holding little-endian uint32 values if ``packed``."""
    return "token_ids binary" if packed else "token_ids array<int>"


def build_token_ids_column(
    ids: np.ndarray, offsets: np.ndarray, packed: bool
) -> pa.Array:
    return (binary_array if packed else list_array)(
        ids.astype("<i4", copy=False), offsets
    )


def splits_on_word_boundaries(spec: TokenizerSpec) -> bool:
    """Return whether every tokenizer step is known to process words independently."""

    def matches_any(step: TokenizerSpec, patterns: Sequence[TokenizerSpec]) -> bool:
        return any(
            all(step.get(key) == value for key, value in pattern.items())
            for pattern in patterns
        )

    steps = _get_steps(spec["normalizer"], "normalizers") + _get_steps(
        spec["pre_tokenizer"], "pretokenizers"
    )
    return (
        any(
            matches_any(step, SPLITTING_STEPS)
            for step in _get_steps(spec["pre_tokenizer"], "pretokenizers")[:1]
        )
        and all(matches_any(step, SPLITTING_STEPS + NEUTRAL_STEPS) for step in steps)
        and not any(
            token[flag]
            for token in spec["added_tokens"]
            for flag in ("lstrip", "rstrip", "single_word")
        )
    )


def _get_steps(component: TokenizerSpec | None, steps_key: str) -> list[TokenizerSpec]:
    return component.get(steps_key, [component]) if component else []


def _build_suffix_table(code_points: Iterable[int]) -> np.ndarray:
    """Build a lookup table that flags the two-byte UTF-8 suffixes that may end in one of ``code_points``."""
    table = np.zeros((256, 256), bool)
    for code_point in code_points:
        *leading_bytes, last_byte = chr(code_point).encode()
        table[leading_bytes[-1] if leading_bytes else slice(None), last_byte] = True
    return table
