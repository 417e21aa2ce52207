"""Read repository checkouts and diffs and decode them as text.

The input is a table of files: ``repo``, ``kind`` ('source' for a file in the checkout, 'diff' for a complete
unified diff), ``file_path`` and ``file_bytes``. Files that are not valid UTF-8 are skipped, not repaired.
"""

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidewheel.functions.paths import base_name, stem
from tidewheel.functions.text import decode_utf8
from tidewheel.sinks.formats import overwrite_table
from tidewheel.sources.files import list_files

logger = logging.getLogger(__name__)

CONTEXT_CHARS = 7_000

# Lines excluded from prompt context: blank lines, unindented '//' comments, and lines that start with
# a literal backslash followed by 'n'.
NOISE_LINE = r"^(?://|\p{IsWhite_Space}*+(?:\z|\\n))"
# The second alternative preserves an unclosed comment and ends the search, as no later comment can be closed either.
MARKUP_COMMENT = r"(?s)<!--.*?-->|(<!--.*)"


def read_checkouts(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory tree laid out as ``<repo>/source/...`` and ``<repo>/diff/...`` into a table of files."""
    files = (
        list_files(spark, path)
        .where(F.col("file_path").rlike("^[^/]+/(source|diff)/"))
        .with_content()
    )
    repo, kind, file_path = (F.split("file_path", "/", 3)[level] for level in range(3))
    return files.select(
        repo.alias("repo"),
        kind.alias("kind"),
        file_path.alias("file_path"),
        "file_bytes",
    )


def decode_text_files(files: DataFrame, kind: str) -> DataFrame:
    """Return ``repo``, ``file_path`` and ``file_text`` for the valid UTF-8 files of the given kind."""
    decoded = files.where(F.col("kind") == kind).withColumn(
        "file_text", decode_utf8(F.col("file_bytes"))
    )
    return decoded.where("file_text IS NOT NULL").select(
        "repo", "file_path", "file_text"
    )


def import_sources(files: DataFrame, path: str) -> tuple[DataFrame, int]:
    """Overwrite the table at ``path`` with the decoded sources, and return it with the count of undecodable files."""
    observation = Observation()
    n_skipped = F.count_if(decode_utf8(F.col("file_bytes")).isNull()).alias("n_skipped")
    sources = decode_text_files(
        files.where("kind = 'source'").observe(observation, n_skipped), "source"
    ).select(
        "repo",
        "file_path",
        base_name("file_path").alias("base_name"),
        stem("file_path").alias("stem"),
        F.length("file_text").cast("bigint").alias("n_chars"),
        "file_text",
    )
    stored = overwrite_table(sources, path)
    logger.info(
        "Skipped %d source files that are not UTF-8", observation.get["n_skipped"]
    )
    return stored, observation.get["n_skipped"]


def summarize_files(files: DataFrame) -> DataFrame:
    """Count files, bytes and undecodable files (which every job skips) per repository and kind."""
    return files.groupBy("repo", "kind").agg(
        F.count("*").alias("n_files"),
        F.sum(F.octet_length("file_bytes")).alias("n_bytes"),
        F.count_if(decode_utf8(F.col("file_bytes")).isNull()).alias("n_skipped"),
    )


def strip_noise(text: Column) -> Column:
    """Remove lines matching ``NOISE_LINE``, then ``<!-- -->`` comments. Only LF counts as a line terminator."""
    filtered_lines = F.filter(F.split(text, "\n"), lambda line: ~line.rlike(NOISE_LINE))
    return F.regexp_replace(F.array_join(filtered_lines, "\n"), MARKUP_COMMENT, "$1")


def build_contexts(
    sources: DataFrame, max_chars: int | None = CONTEXT_CHARS
) -> DataFrame:
    """Strip noise from each source, then truncate to ``max_chars`` (None: no limit). ``was_cut`` flags truncation."""
    stripped = sources.withColumn("stripped", strip_noise(F.col("file_text")))
    char_limit = F.length("stripped") if max_chars is None else F.lit(max_chars)
    return stripped.select(
        "repo",
        "file_path",
        F.left("stripped", char_limit).alias("context"),
        (F.length("stripped") > char_limit).alias("was_cut"),
    )
