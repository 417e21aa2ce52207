"""Tokenize a batch of texts into dictionary-encoded words, so expensive work runs once per distinct word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidewheel.llm.batches import lengths_to_offsets, offsets_to_segment_ids

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch: text ``i`` consists of ``distinct[index[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    index: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, offsets: np.ndarray) -> "Words":
        encoded = pc.dictionary_encode(words)
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the source text for each word occurrence."""
        return offsets_to_segment_ids(self.offsets)

    def counts(self) -> np.ndarray:
        """Return the number of occurrences of each distinct word."""
        return np.bincount(self.index, minlength=len(self.distinct))


def split_words(texts: pa.Array) -> Words:
    """Split ``texts`` into words matching ``WORD_PATTERN``, with ASCII letters lowercased."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    return Words.of(
        tokens.values.filter(is_word),
        lengths_to_offsets(is_word)[tokens.offsets.to_numpy()],
    )
