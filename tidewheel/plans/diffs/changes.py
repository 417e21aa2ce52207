"""Split unified diffs into per-file changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewheel.operators.joins import force_sort_merge_join
from tidewheel.plans.diffs.checkouts import decode_text_files

# Unified diff format markers.
SECTION_START = "diff --git "
NEW_PATH_LINE = "\n+++ b/"
BINARY_NOTICE = "Binary files"

CHANGE_KEY = ["repo", "diff_path", "section_no"]


def split_changes(files: DataFrame) -> DataFrame:
    """Return one row per diff section that changes a text file, with its ``changed_path`` and its hunks as ``chunk``.

    Binary changes, deletions, pure renames and mode changes produce no row but still count toward ``section_no``.
    """
    # Prepend a newline so that element 0 is always the preamble before the first section.
    sections = F.split(
        F.concat(F.lit("\n"), "file_text"), f"(?<=\n)(?={SECTION_START})"
    )
    section = F.col("section")
    path_and_hunks = section.substr(
        F.instr(section, NEW_PATH_LINE) + len(NEW_PATH_LINE), F.octet_length(section)
    )
    return (
        decode_text_files(files, "diff")
        .select(
            "repo",
            F.col("file_path").alias("diff_path"),
            F.posexplode(sections).alias("section_no", "section"),
        )
        .where(
            (F.col("section_no") > 0)
            & section.contains(NEW_PATH_LINE)
            & ~section.contains(BINARY_NOTICE)
        )
        .withColumn("path_and_hunks", F.split(path_and_hunks, "\n", 2))
        .select(
            *CHANGE_KEY,
            F.get("path_and_hunks", 0).alias("changed_path"),
            F.regexp_replace(
                F.coalesce(F.get("path_and_hunks", 1), F.lit("")), r"\n\z", ""
            ).alias("chunk"),
        )
    )


def changes_with_sources(files: DataFrame) -> DataFrame:
    """Join each change to its file's ``source_text``, which is null if the file is not in the checkout or not text."""
    sources = decode_text_files(files, "source").toDF(
        "repo", "changed_path", "source_text"
    )
    joined = split_changes(files).join(
        force_sort_merge_join(sources), ["repo", "changed_path"], "left"
    )
    return joined.select(*CHANGE_KEY, "changed_path", "chunk", "source_text")
