"""I-Match fingerprints: hashes of a document's mid-frequency terms.

Very common terms are uninformative and very rare ones are often noise, so the lexicon is limited to a range of inverse
document frequencies (IDF). A document's distinct lexicon terms are sorted and hashed. Because changing a single term
changes that hash, this is repeated for several random subsets of the lexicon, each of which tolerates different edits.
The subsets get progressively smaller, so long documents tolerate more edits than short ones.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewheel.llm.batches import (
    Batches,
    Columns,
    LazyBroadcast,
    list_array,
    map_batches,
    lengths_to_offsets,
    find_run_starts,
    sanitize_text,
    with_computed_columns,
)
from tidewheel.llm.hashing import NOT_FOUND, HashIndex, hash_strings, hash_to_uniform
from tidewheel.llm.lookups import SkewSalts
from tidewheel.llm.words import split_words
from tidewheel.session import materialize

MAX_BROADCAST_TERMS = 4_000_000
SEPARATOR = "-"


@dataclass(frozen=True)
class IMatchSettings:
    """IDF is ``ln(documents / documents with the term)``. The default range keeps terms in 0.01% to 10% of documents.

    Subset ``k`` samples each lexicon term with probability ``shrink ** k``, so the first is the full lexicon. A subset
    with fewer than ``min_terms`` of a document's terms produces no hash, since it would match unrelated texts.
    """

    min_idf: float = math.log(10)
    max_idf: float = math.log(10_000)
    subsets: int = 12
    shrink: float = 2 / 3
    min_terms: int = 4
    seed: int = 0


class IMatch:
    """Computes I-Match fingerprints for arbitrary texts using a lexicon fitted on a corpus."""

    def __init__(
        self,
        lexicon: DataFrame,
        settings: IMatchSettings,
        max_broadcast_terms: int = MAX_BROADCAST_TERMS,
    ) -> None:
        """``lexicon`` is a materialized table of ``term`` hashes. It is broadcast if small, and joined otherwise."""
        self.lexicon, self.settings = lexicon, settings
        self._index = None
        if lexicon.count() <= max_broadcast_terms:
            terms = lexicon.toArrow()["term"].to_numpy()
            self._index = LazyBroadcast(lexicon.sparkSession, lambda: HashIndex(terms))

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        settings: IMatchSettings = IMatchSettings(),
        text_col: str = "text",
    ) -> "IMatch":
        """Build the lexicon from document frequencies. Every row of ``docs`` counts, including nulls and duplicates.

        Terms are words with ASCII letters lowercased and surrounding punctuation stripped.
        """

        def count_doc_frequencies(batches: Batches) -> Iterator[Columns]:
            for batch in batches:
                yield np.unique(
                    _hash_distinct_terms(batch["text"])[0], return_counts=True
                )

        partial_counts = map_batches(
            docs.select(sanitize_text(text_col).alias("text")),
            count_doc_frequencies,
            "term bigint, n bigint",
        )
        idf = F.log(docs.count() / F.sum("n"))
        terms = partial_counts.groupBy("term").agg(idf.alias("idf"))
        lexicon = terms.where(F.col("idf").between(settings.min_idf, settings.max_idf))
        return cls(materialize(lexicon, "lexicon"), settings)

    def fingerprint(
        self, docs: DataFrame, text_col: str = "text", output_col: str = "fingerprint"
    ) -> DataFrame:
        """Add the fingerprint of each full text to ``docs``: one hex digest per subset, joined by ``SEPARATOR``.

        Identical texts get identical fingerprints, and null is treated as empty. If a text has too few lexicon terms,
        its first hash covers all its terms. Duplicate rows are preserved, and an existing ``output_col`` is replaced.
        """
        if self._index is None:
            return self._fingerprint_by_join(docs, text_col, output_col)
        index, settings = self._index, self.settings

        def fingerprint_batch(texts: pa.Array) -> Columns:
            terms, offsets = _hash_distinct_terms(texts)
            return [
                _compute_fingerprints(
                    terms, offsets, index.get().find(terms) != NOT_FOUND, settings
                )
            ]

        return with_computed_columns(
            docs, sanitize_text(text_col), fingerprint_batch, f"{output_col} string"
        )

    def _fingerprint_by_join(
        self, docs: DataFrame, text_col: str, output_col: str
    ) -> DataFrame:
        settings = self.settings
        rows = docs.select(
            sanitize_text(text_col).alias("text"), F.struct("*").alias("row")
        )
        rows = rows.withColumn("key", F.unhex(F.md5("text")))
        term_sets = with_computed_columns(
            rows,
            F.col("text"),
            lambda texts: [list_array(*_hash_distinct_terms(texts))],
            "terms array<bigint>",
        )
        terms = materialize(
            term_sets.select("key", F.explode("terms").alias("term")).distinct(),
            "text-terms",
        )
        terms_with_idf = SkewSalts(terms.groupBy("term").count()).join(
            terms, self.lexicon, "key", "left"
        )
        flagged_terms = F.sort_array(
            F.collect_set(F.struct("term", F.isnotnull("idf").alias("in_lexicon")))
        )

        def fingerprint_batch(term_lists: pa.Array) -> Columns:
            term, in_lexicon = (
                field.to_numpy(zero_copy_only=False)
                for field in term_lists.values.flatten()
            )
            return [
                _compute_fingerprints(
                    term, term_lists.offsets.to_numpy(), in_lexicon, settings
                )
            ]

        terms_by_text = terms_with_idf.groupBy("key").agg(flagged_terms.alias("marks"))
        rows = SkewSalts(rows.groupBy("key").count()).join(
            rows, terms_by_text, F.col("row").cast("string"), "left"
        )
        fingerprinted = with_computed_columns(
            rows, F.col("marks"), fingerprint_batch, "fingerprint string"
        )
        return fingerprinted.select(
            F.col("row").withField(output_col, F.col("fingerprint")).alias("row")
        ).select("row.*")


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of subsets with matching hashes, ignoring subsets where neither fingerprint has a hash."""
    matches = F.zip_with(
        F.split(left, SEPARATOR),
        F.split(right, SEPARATOR),
        lambda a, b: F.when((a != "") | (b != ""), a == b),
    )
    return F.size(F.filter(matches, lambda is_match: is_match)) / F.size(
        F.array_compact(matches)
    )


def _hash_distinct_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct term hashes as a flat array with per-text offsets."""
    words = split_words(texts)
    trimmed = pc.ascii_trim(words.distinct, punctuation)
    normalized = pc.if_else(pc.equal(trimmed, ""), words.distinct, trimmed)
    terms, word_to_term = np.unique(hash_strings(normalized), return_inverse=True)
    doc_term_keys = np.sort(words.owners() << 32 | word_to_term[words.index])
    doc_term_keys = doc_term_keys[find_run_starts(doc_term_keys)]
    return terms[doc_term_keys & 0xFFFFFFFF], np.searchsorted(
        doc_term_keys, np.arange(len(texts) + 1) << 32
    )


def _compute_fingerprints(
    terms: np.ndarray,
    offsets: np.ndarray,
    in_lexicon: np.ndarray,
    settings: IMatchSettings,
) -> list[str]:
    def hash_segments(
        values: np.ndarray, segment_offsets: np.ndarray, min_terms: int
    ) -> list[str]:
        return [
            (
                xxhash.xxh3_64_hexdigest(values[start:end])
                if end - start >= min_terms
                else ""
            )
            for start, end in pairwise(segment_offsets.tolist())
        ]

    lexicon_terms = terms[in_lexicon]
    lexicon_offsets = lengths_to_offsets(in_lexicon)[offsets]
    hashes_by_subset = []
    for subset in range(settings.subsets):
        indices = np.flatnonzero(
            hash_to_uniform(lexicon_terms, settings.seed * settings.subsets + subset)
            < settings.shrink**subset
        )
        hashes_by_subset.append(
            hash_segments(
                lexicon_terms[indices],
                np.searchsorted(indices, lexicon_offsets),
                settings.min_terms,
            )
        )
    fallbacks = hash_segments(terms, offsets, 0)
    return [
        SEPARATOR.join([first or fallback, *rest])
        for fallback, first, *rest in zip(fallbacks, *hashes_by_subset)
    ]
