"""Join texts to the substrings they contain without a cross join."""

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewheel.operators.tiling import TILE_KEY, assign_tiles, key_sizes
from tidewheel.session import get_default_task_count

TEXT_BYTES_PER_TILE = 32 << 20
PATTERNS_PER_TILE = 250_000


def join_contains(
    texts: DataFrame,
    patterns: DataFrame,
    by: str,
    text_id: str,
    text: str,
    needle: str,
    text_bytes_per_tile: int = TEXT_BYTES_PER_TILE,
    needles_per_tile: int = PATTERNS_PER_TILE,
) -> DataFrame:
    """Return one ``(by, text_id, needle)`` row per text and distinct pattern it contains, within each ``by`` group.

    Patterns are read from the ``needle`` column and matched literally. Each group's texts and patterns are hashed into
    bands of bounded size, and each pair of bands forms a tile. A task builds one Aho-Corasick automaton per tile and
    streams the tile's texts through it, so each text is scanned once per pattern band rather than once per pattern.
    """
    texts = texts.select(by, text_id, F.col(text).alias("_value")).dropna(
        subset=[by, "_value"]
    )
    patterns = patterns.select(by, F.col(needle).alias("_value")).dropna()
    band_counts = {
        "_left_tiles": F.expr(f"greatest(ceil(n_left / {text_bytes_per_tile}), 1)"),
        "_right_tiles": F.expr(f"greatest(ceil(n_right / {needles_per_tile}), 1)"),
    }
    sizes = key_sizes(texts, patterns, [by], F.octet_length("_value"))
    grid = sizes.withColumns(band_counts).where("_left_tiles > 1 OR _right_tiles > 1")
    tiled_texts, tiled_patterns = assign_tiles(
        texts, patterns, [by], grid, text_id, "_value"
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_tile, matcher = None, None
        for batch in batches:
            row_indices, matched_patterns = [], []
            columns = [
                batch[name].to_pylist()
                for name in ("_value", "_is_text", by, *TILE_KEY)
            ]
            for row_index, (value, is_text, *tile) in enumerate(zip(*columns)):
                if tile != current_tile:
                    current_tile, matcher = tile, _SubstringMatcher()
                if is_text:
                    matches = matcher.find(value)
                    row_indices += [row_index] * len(matches)
                    matched_patterns += matches
                else:
                    matcher.add(value)
            matched_rows = batch.select([by, text_id]).take(
                pa.array(row_indices, pa.int32())
            )
            yield matched_rows.append_column(
                "_value", pa.array(matched_patterns, pa.string())
            )

    return (
        tiled_texts.withColumn("_is_text", F.lit(True))
        .unionByName(
            tiled_patterns.withColumn("_is_text", F.lit(False)),
            allowMissingColumns=True,
        )
        .repartition(get_default_task_count(texts.sparkSession), by, *TILE_KEY)
        .sortWithinPartitions(by, *TILE_KEY, "_is_text")
        .mapInArrow(search_partition, texts.schema)
        .toDF(by, text_id, needle)
    )


class _SubstringMatcher:
    """Aho-Corasick matcher for one tile. All patterns must be added before the first search."""

    def __init__(self) -> None:
        self._automaton = ahocorasick.Automaton()
        self._in_every_text: set[str] = set()

    def add(self, needle: str) -> None:
        if needle:
            self._automaton.add_word(needle, needle)
        else:
            self._in_every_text.add(needle)

    def find(self, text: str) -> set[str]:
        if self._automaton.kind == ahocorasick.TRIE:
            self._automaton.make_automaton()
        matches = self._automaton.iter(text) if len(self._automaton) else ()
        return {pattern for _, pattern in matches} | self._in_every_text
