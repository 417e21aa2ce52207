"""Prompt a text model to generate unit tests for each change, and write reports of its replies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewheel.functions.paths import base_name, safe_file_name
from tidewheel.functions.text import fill_template
from tidewheel.operators.model_calls import TextModel, generate_text
from tidewheel.operators.tiling import tiled_join
from tidewheel.plans.diffs.changes import CHANGE_KEY, changes_with_sources
from tidewheel.plans.diffs.checkouts import (
    CONTEXT_CHARS,
    build_contexts,
    decode_text_files,
)
from tidewheel.plans.diffs.referrers import NAME, choose_referrers
from tidewheel.session import materialize
from tidewheel.sinks.files import write_documents, write_manifest
from tidewheel.sinks.formats import overwrite_table

TEMPLATE = "Write a unit test for this change:\n{chunk}\nChanged file:\n{source}\nReferenced in:\n{context}"
PASSES = 5

# Report formatting: minimum reply length (shorter replies are noise), missing-reply placeholder and separator line.
MIN_REPLY_CHARS = 100
NO_RESULT = "No result"
SEPARATOR_LINE = "=" * 80

REPORT_KEY = ["repo", "diff_path", "pass_no"]


def build_prompts(
    files: DataFrame,
    template: str = TEMPLATE,
    require_context: bool = True,
    context_chars: int | None = CONTEXT_CHARS,
) -> DataFrame:
    """Build one ``prompt`` per change from its ``{chunk}``, its file's ``{source}`` and a referrer's ``{context}``.

    Changes missing a source or context are dropped if ``require_context`` is set; otherwise empty strings are used.
    The context is truncated to ``context_chars`` unless that is None.
    """
    referrers = materialize(
        choose_referrers(files).select(*NAME, "referrer_path"), "referrers"
    )
    contexts = build_contexts(
        decode_text_files(files, "source"), context_chars
    ).withColumnRenamed("file_path", "referrer_path")
    changes = changes_with_sources(files).withColumn(
        "base_name", base_name("changed_path")
    )
    changes = materialize(
        changes.join(referrers, NAME, "left").withColumn(
            "lot", F.xxhash64(*CHANGE_KEY)
        ),
        "changes",
    )
    # The join key can be skewed: the max path is chosen as referrer, so most changes in a repository may share one.
    changes = tiled_join(
        changes, contexts, ["repo", "referrer_path"], "left", "lot", "referrer_path"
    )
    if require_context:
        changes = changes.where("source_text IS NOT NULL AND context != ''")
    prompt = fill_template(
        template,
        chunk=F.col("chunk"),
        source=F.col("source_text"),
        context=F.col("context"),
    )
    filled = changes.fillna("", ["source_text", "context"])
    return filled.select(
        *CHANGE_KEY, "changed_path", "referrer_path", "chunk", prompt.alias("prompt")
    )


def generate_replies(
    prompts: DataFrame, model: TextModel, target_dir: str, passes: int = PASSES
) -> DataFrame:
    """Return a model ``reply`` or ``error`` per prompt and pass, persisting replies in ``target_dir`` for restarts."""
    return generate_text(prompts, CHANGE_KEY, model, passes, f"{target_dir}/replies")


def draft_unit_tests(
    files: DataFrame,
    model: TextModel,
    target_dir: str,
    n_candidates: int = PASSES,
    context_chars: int | None = None,
) -> DataFrame:
    """Generate candidate unit tests for each change with ``model``, and overwrite ``unit_tests`` in ``target_dir``."""
    prompts = build_prompts(files, require_context=False, context_chars=context_chars)
    replies = generate_replies(prompts, model, target_dir, n_candidates)
    drafts = replies.selectExpr(
        *CHANGE_KEY,
        "changed_path",
        "pass_no AS candidate_no",
        "reply AS unit_test",
        "error",
    )
    return overwrite_table(drafts, f"{target_dir}/unit_tests")


def publish_reports(
    files: DataFrame,
    model: TextModel,
    target_dir: str,
    template: str = TEMPLATE,
    passes: int = PASSES,
) -> DataFrame:
    """Write one text report per diff and pass, with each change's hunks above the model's reply.

    Returns the manifest: one row per report with its counts and its ``file_path`` relative to ``target_dir``.
    """
    reply = F.nullif("reply", F.lit(""))
    entry_parts = [
        base_name("changed_path"),
        "chunk",
        F.lit(SEPARATOR_LINE),
        F.coalesce(reply, F.lit(NO_RESULT)),
    ]
    entries = (
        generate_replies(build_prompts(files, template), model, target_dir, passes)
        .where(reply.isNull() | (F.length(reply) >= MIN_REPLY_CHARS))
        .select(
            *REPORT_KEY,
            "section_no",
            reply.isNull().alias("no_result"),
            F.concat_ws(
                "\n", *entry_parts, F.lit(f"{SEPARATOR_LINE}\n{SEPARATOR_LINE}\n")
            ).alias("entry"),
        )
    )
    # Add a placeholder row per diff and pass so that a report is written even if it has no entries.
    placeholders = files.where("kind = 'diff'").select(
        "repo", "file_path", F.explode(F.lit(list(range(1, passes + 1))))
    )
    report_rows = materialize(
        entries.unionByName(placeholders.toDF(*REPORT_KEY), allowMissingColumns=True),
        "report-entries",
    )
    file_path = F.format_string(
        "reports/%s/%s/pass-%d.txt",
        safe_file_name(F.col("repo")),
        safe_file_name(F.col("diff_path")),
        "pass_no",
    )
    write_documents(
        report_rows.withColumn("file_path", file_path),
        target_dir,
        ["section_no"],
        "entry",
    )
    counts = report_rows.groupBy(*REPORT_KEY).agg(
        F.count("entry").alias("n_entries"),
        F.count_if("no_result").alias("n_no_result"),
    )
    return write_manifest(counts.withColumn("file_path", file_path), target_dir)
