"""Task-local steps of near-duplicate detection: shingling, signatures, collision counting and exact verification."""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa

from tidewheel.llm.batches import lengths_to_offsets
from tidewheel.llm.hashing import hash_strings, mix64
from tidewheel.llm.words import split_words

COORDINATE_BITS = 8
COORDINATES_PER_STEP = 32
NOT_POSTED, ELSEWHERE, HERE = range(3)


@dataclass(frozen=True)
class MinHashSettings:
    """Texts match if their sets of ``shingle_words``-word shingles have a Jaccard index of at least ``similarity``.

    ``miss_chance`` bounds the signature filter's false negative probability for a pair at exactly that similarity.
    The probability is far lower for more similar pairs.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    coordinates: int = 128
    miss_chance: float = 1e-6
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.similarity <= 1
            or self.coordinates > 1 << COORDINATE_BITS
        ):
            raise ValueError(f"Invalid {self}")
        if self.min_matches < 1:
            raise ValueError(
                "So low a similarity needs more coordinates or a larger miss_chance"
            )

    @property
    def min_matches(self) -> int:
        """The highest collision count threshold that keeps the false negative probability within ``miss_chance``."""
        n, p = self.coordinates, self.similarity
        binomial_cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n)
        )
        return sum(probability <= self.miss_chance for probability in binomial_cdf)


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes as a flat array with per-text offsets.

    A text shorter than ``shingle_words`` yields a single shingle of all its words. A text with no words yields none.
    """
    words = split_words(texts)
    hashes = np.pad(
        hash_strings(words.distinct).view(np.uint64)[words.index], (0, shingle_words)
    )
    lengths = np.diff(words.offsets)
    n_words = len(words.index)
    remaining_words = np.repeat(words.offsets[1:], lengths) - np.arange(n_words)
    shingles = np.zeros(n_words, np.uint64)
    for shift, multiplier in enumerate(mix64(np.arange(shingle_words)) | 1):
        shingles += (
            hashes[shift : shift + n_words] * multiplier * (remaining_words > shift)
        )
    shingles = mix64(
        shingles[
            (remaining_words >= shingle_words)
            | (remaining_words == np.repeat(lengths, lengths))
        ]
    )

    offsets = lengths_to_offsets(np.maximum(lengths - shingle_words + 1, lengths > 0))
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first_occurrence = np.ones(len(shingles), bool)
    is_first_occurrence[1:] = shingles[1:] != shingles[:-1]
    is_first_occurrence[offsets[:-1][lengths > 0]] = True
    return (
        shingles[is_first_occurrence],
        lengths_to_offsets(is_first_occurrence)[offsets],
    )


def compute_signatures(
    shingles: np.ndarray, offsets: np.ndarray, settings: MinHashSettings
) -> np.ndarray:
    """Return one MinHash signature per non-empty set. Each entry packs a hash with its coordinate in the low bits."""
    starts = offsets[:-1][np.diff(offsets) > 0]
    signatures = np.empty((len(starts), settings.coordinates), np.uint64)
    permuted = np.empty_like(shingles)
    for coordinate, multiplier in enumerate(
        mix64(np.arange(settings.coordinates), settings.seed + 1) | 1
    ):
        min_hashes = np.minimum.reduceat(
            np.multiply(shingles, multiplier, out=permuted), starts
        )
        signatures[:, coordinate] = min_hashes << COORDINATE_BITS | coordinate
    return signatures.view(np.int64)


def filter_colliding_pairs(
    signatures: np.ndarray,
    posting_status: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    min_matches: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row pairs that collide in at least ``min_matches`` columns of ``signatures``.

    ``posting_status`` marks each row's prefix posting lists as ``HERE`` or ``ELSEWHERE``. To avoid duplicates, a pair
    is counted only where its first shared prefix list is joined. Coordinates are compared in chunks, and a pair is
    pruned as soon as it is known to be handled elsewhere or cannot reach the threshold.
    """
    n_coordinates = signatures.shape[1]
    mismatch_budget = np.full(len(left), n_coordinates - min_matches)
    owner = np.full(len(left), NOT_POSTED, np.int8)
    for start in range(0, n_coordinates, COORDINATES_PER_STEP):
        chunk = slice(start, start + COORDINATES_PER_STEP)
        collides = signatures[left, chunk] == signatures[right, chunk]
        mismatch_budget -= collides.shape[1] - np.count_nonzero(collides, axis=1)
        shared_status = collides * np.minimum(
            posting_status[left, chunk], posting_status[right, chunk]
        )
        first_status = shared_status[
            np.arange(len(left)), (shared_status != NOT_POSTED).argmax(axis=1)
        ]
        owner = np.where(owner == NOT_POSTED, first_status, owner)
        is_candidate = (mismatch_budget >= 0) & (owner != ELSEWHERE)
        left = left[is_candidate]
        right = right[is_candidate]
        mismatch_budget = mismatch_budget[is_candidate]
        owner = owner[is_candidate]
    return left[owner == HERE], right[owner == HERE]


def verify_candidate_pairs(
    shingles: np.ndarray,
    offsets: np.ndarray,
    candidate_lists: Iterable[np.ndarray],
    groups: np.ndarray,
    similarity: float,
) -> Iterator[tuple[int, int]]:
    """Yield edges between ``groups`` for candidates that pass an exact Jaccard check, skipping pairs already merged."""
    numerator, denominator = Fraction(similarity).limit_denominator().as_integer_ratio()
    distinct_shingles, codes = np.unique(shingles, return_inverse=True)
    sizes = np.diff(offsets).astype(np.int64)
    merged_groups = groups.copy()
    in_current_set = np.zeros(len(distinct_shingles), bool)
    for set_id, candidates in enumerate(candidate_lists):
        if not len(
            candidates := candidates[merged_groups[candidates] != merged_groups[set_id]]
        ):
            continue
        current_codes = codes[offsets[set_id] : offsets[set_id + 1]]
        in_current_set[current_codes] = True
        overlap = np.add.reduceat(
            in_current_set.take(codes), offsets[:-1], dtype=np.int64
        )[candidates]
        in_current_set[current_codes] = False
        matches = candidates[
            overlap * denominator
            >= (sizes[set_id] + sizes[candidates] - overlap) * numerator
        ]
        min_group, *other_groups = np.unique(merged_groups[[set_id, *matches]]).tolist()
        merged_groups[np.isin(merged_groups, other_groups)] = min_group
        yield from ((group, min_group) for group in other_groups)
