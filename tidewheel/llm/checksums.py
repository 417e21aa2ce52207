"""Vectorized CRC-32C for batches of messages.

CRCs are linear: the CRC of ``a + b`` is the CRC of ``a``, advanced over ``len(b)`` zero bytes, XOR the CRC of ``b``.
This allows a vectorized pairwise tree reduction over the 32-bit words of all messages.
"""

from collections.abc import Sequence

import numpy as np

from tidewheel.llm.batches import lengths_to_offsets

# The Castagnoli polynomial in reflected (bit-reversed) form.
POLYNOMIAL = 0x82F63B78


def crc32c(messages: Sequence[bytes]) -> np.ndarray:
    """Return the unsigned CRC-32C checksum of each message, as defined in RFC 3720."""
    sizes = np.array([len(message) for message in messages], np.int64)
    # Leading zero padding does not affect the CRC; trailing zeros make room for the remainder.
    parts = (
        part
        for message in messages
        for part in (bytes(-len(message) % 4), message, bytes(4))
    )
    padded = np.frombuffer(bytearray().join(parts), np.uint8)
    n_words = (sizes + 3) // 4 + 1
    starts = 4 * lengths_to_offsets(n_words)[:-1] + -sizes % 4
    padded[starts[:, None] + np.arange(4)] ^= 0xFF

    words = padded.view("<u4")
    shift_table = _WORD_SHIFT_TABLE
    while len(words) > len(messages):
        words = np.insert(words, lengths_to_offsets(n_words)[:-1][n_words % 2 == 1], 0)
        words = _advance_crc(words[::2], shift_table) ^ words[1::2]
        n_words = (n_words + 1) // 2
        shift_table = _advance_crc(shift_table, shift_table)
    return ~words


def _advance_crc(crcs: np.ndarray, shift_table: np.ndarray) -> np.ndarray:
    """Advance ``crcs`` over a run of zeros. ``shift_table`` holds the result for each byte position and value."""
    crc_bytes = crcs[..., None].view(np.uint8)
    return np.bitwise_xor.reduce(
        [shift_table[position].take(crc_bytes[..., position]) for position in range(4)]
    )


def _build_word_shift_table() -> np.ndarray:
    table = (np.arange(256) << 8 * np.arange(4)[:, None]).astype("<u4")
    for _ in range(32):
        table = table >> 1 ^ (table & 1) * POLYNOMIAL
    return table


_WORD_SHIFT_TABLE = _build_word_shift_table()
