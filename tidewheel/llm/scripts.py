"""Unicode script ranges and segmentation of text into single-script words."""

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from tidewheel.llm.batches import (
    binary_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
)
from tidewheel.llm.words import Words

# Inclusive code point ranges of each script's Unicode blocks. All other letters map to ``OTHER_SCRIPT``.
SCRIPT_RANGES = {
    "Latin": [
        (0x0041, 0x036F),
        (0x1E00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFB00, 0xFB06),
        (0xFF21, 0xFF5A),
    ],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F), (0xA640, 0xA69F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF), (0xFB1D, 0xFB4F)],
    "Arabic": [
        (0x0600, 0x06FF),
        (0x0750, 0x077F),
        (0x08A0, 0x08FF),
        (0xFB50, 0xFDFF),
        (0xFE70, 0xFEFF),
    ],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Oriya": [(0x0B00, 0x0B7F)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF), (0x1C90, 0x1CBF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7FF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Mongolian": [(0x1800, 0x18AF)],
    "Kana": [(0x3040, 0x30FF), (0x31F0, 0x31FF), (0xFF66, 0xFF9F)],
    "Han": [
        (0x3005, 0x3007),
        (0x3400, 0x4DBF),
        (0x4E00, 0x9FFF),
        (0xF900, 0xFAFF),
        (0x20000, 0x323AF),
    ],
}
NO_SCRIPT, OTHER_SCRIPT = 0, 1
N_SCRIPTS = len(SCRIPT_RANGES) + 2


@dataclass(frozen=True)
class ScriptWords:
    """The words in a batch of texts, where a word is a run of letters and marks in a single script.

    ``starts`` and ``ends`` are the code point offsets of each occurrence within its text. ``points`` holds the
    concatenated lowercase code points of the distinct words, ``borders`` their offsets, and ``scripts`` their
    script ids.
    """

    words: Words
    starts: np.ndarray
    ends: np.ndarray
    points: np.ndarray
    borders: np.ndarray
    scripts: np.ndarray


class ScriptSplitter:
    """Splits text into single-script words using script and lowercase lookup tables indexed by code point."""

    def __init__(self) -> None:
        self._lower = np.arange(sys.maxunicode + 1, dtype="<u4")
        all_chars = self._lower.tobytes().decode("utf-32-le", "surrogatepass")
        for upper_char in regex.findall(r"\p{Lu}", all_chars):
            self._lower[ord(upper_char)] = ord(upper_char.lower()[0])
        self._is_letter = _members(r"\p{L}+", all_chars)
        self._script = np.where(self._is_letter, OTHER_SCRIPT, NO_SCRIPT).astype(
            np.uint8
        )
        for script_id, ranges in enumerate(SCRIPT_RANGES.values(), OTHER_SCRIPT + 1):
            for first, last in ranges:
                self._script[first : last + 1] = script_id
        self._script[~self._is_letter & ~_members(r"\p{M}+", all_chars)] = NO_SCRIPT

    def split(self, texts: pa.Array) -> ScriptWords:
        code_points = np.frombuffer(
            str(get_bytes_and_offsets(texts)[0], "utf-8").encode("utf-32-le"), "<u4"
        )
        text_offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy())
        script_ids = self._script.take(code_points)
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = script_ids[1:] != script_ids[:-1]
        is_boundary[text_offsets] = True
        run_offsets = np.flatnonzero(is_boundary)
        # Keep only runs that contain a letter, since combining marks alone do not form a word.
        word_runs = np.flatnonzero(
            np.logical_or.reduceat(self._is_letter.take(code_points), run_offsets[:-1])
        )
        starts = run_offsets[word_runs]
        ends = run_offsets[word_runs + 1]
        words = Words.of(
            binary_array(code_points, run_offsets).take(word_runs),
            np.searchsorted(starts, text_offsets),
        )

        word_data, word_offsets = get_bytes_and_offsets(words.distinct)
        word_data = word_data.view("<u4")
        word_offsets = word_offsets // 4
        text_start = np.repeat(text_offsets[:-1], np.diff(words.offsets))
        scripts = self._script[word_data[word_offsets[:-1]]]
        return ScriptWords(
            words,
            starts - text_start,
            ends - text_start,
            self._lower[word_data],
            word_offsets,
            scripts,
        )


def _members(pattern: str, all_chars: str) -> np.ndarray:
    mask = np.zeros(len(all_chars), bool)
    for match in regex.finditer(pattern, all_chars):
        mask[match.start() : match.end()] = True
    return mask
