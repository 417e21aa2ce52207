"""Diff jobs over the ``repo_files`` table in a data directory. Output files go to the session's scratch space."""

from pyspark.sql import DataFrame, SparkSession

from tidewheel.plans.diffs.changes import changes_with_sources
from tidewheel.plans.diffs.checkouts import (
    build_contexts,
    import_sources,
    summarize_files,
    decode_text_files,
)
from tidewheel.plans.diffs.prompts import REPORT_KEY, build_prompts, publish_reports
from tidewheel.plans.diffs.referrers import choose_referrers, trace_impact
from tidewheel.plans.diffs.text_models import echo_model
from tidewheel.session import make_scratch_path, repartition_small_scan
from tidewheel.sources.files import with_file_text
from tidewheel.sources.tables import read_table


def repo_text_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import all checkouts as a table of text files, skipping files that cannot be decoded."""
    sources, _ = import_sources(
        _read_repo_files(spark, data_dir), make_scratch_path(spark, "source-texts")
    )
    return sources


def repo_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the source and diff files per repository, including how many are skipped as undecodable."""
    return summarize_files(_read_repo_files(spark, data_dir))


def clean_contexts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip blank lines and comments from each source file and truncate it to the prompt context limit."""
    return build_contexts(
        repartition_small_scan(
            decode_text_files(_read_repo_files(spark, data_dir), "source"),
            "repo",
            "file_path",
        )
    )


def diff_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per changed text file in each diff, with its hunks and the file's content."""
    return changes_with_sources(_read_repo_files(spark, data_dir))


def diff_referring_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the referrer count and the referrer used as context for each changed file name in a repository."""
    return choose_referrers(_read_repo_files(spark, data_dir))


def diff_transitive_referrers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every file that a diff may affect, using the transitive closure of file references."""
    return trace_impact(_read_repo_files(spark, data_dir))


def diff_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one model prompt per change from its hunks, the changed file and a cleaned file that references it."""
    return build_prompts(_read_repo_files(spark, data_dir))


def diff_test_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the report job with the stub echo model, and return five reports per diff with their text."""
    target_dir = make_scratch_path(spark, "diff-reports")
    manifest = publish_reports(
        _read_repo_files(spark, data_dir), echo_model, target_dir
    )
    return with_file_text(manifest, target_dir, "report").select(
        *REPORT_KEY, "n_entries", "n_no_result", "report"
    )


def _read_repo_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "repo_files")
