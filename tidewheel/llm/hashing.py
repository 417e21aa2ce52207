"""Vectorized, stable 64-bit hash functions and a vectorized hash table."""

import numpy as np
import pyarrow as pa
import xxhash

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
NOT_FOUND = -1


def hash_strings(values: pa.Array) -> np.ndarray:
    """Return the XXH3 hash of each string or binary value."""
    raw = values.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, raw), np.uint64, len(raw)).view(
        np.int64
    )


def mix64(keys: np.ndarray, seed: int = 0) -> np.ndarray:
    """Map 64-bit keys one-to-one to pseudorandom unsigned integers using SplitMix64."""
    bits = keys.view(np.uint64) + np.uint64((seed + 1) * int(GOLDEN_GAMMA) % 2**64)
    bits = (bits ^ (bits >> 30)) * MIX_MULTIPLIERS[0]
    bits = (bits ^ (bits >> 27)) * MIX_MULTIPLIERS[1]
    return bits ^ (bits >> 31)


def hash_to_uniform(keys: np.ndarray, seed: int) -> np.ndarray:
    """Map each key to a uniform value in [0, 1) that depends only on the key and the seed."""
    return (mix64(keys, seed) >> 11) * 2.0**-53


class HashIndex:
    """An open-addressing hash table mapping distinct 64-bit keys to their positions. The load factor is at most 0.5."""

    def __init__(self, keys: np.ndarray) -> None:
        self.keys = keys
        self._bits = len(keys).bit_length() + 1
        self._slots = np.full(1 << self._bits, NOT_FOUND, np.int32)
        pending = np.arange(len(keys))
        slot = self._home(keys)
        while len(pending):
            is_free = self._slots[slot] == NOT_FOUND
            self._slots[slot[is_free]] = pending[is_free]
            is_collision = self._slots[slot] != pending
            pending = pending[is_collision]
            slot = (slot[is_collision] + 1) % len(self._slots)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the position of each key in ``self.keys``, or ``NOT_FOUND``."""
        positions = np.full(len(keys), NOT_FOUND)
        pending = np.arange(len(keys))
        slot = self._home(keys)
        while len(pending) and len(self.keys):
            candidates = self._slots[slot]
            is_occupied = candidates != NOT_FOUND
            is_hit = is_occupied & (self.keys[candidates] == keys[pending])
            positions[pending[is_hit]] = candidates[is_hit]
            is_collision = is_occupied & ~is_hit
            pending = pending[is_collision]
            slot = (slot[is_collision] + 1) % len(self._slots)
        return positions

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * GOLDEN_GAMMA) >> (64 - self._bits)).view(
            np.int64
        )
