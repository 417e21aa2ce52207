import json
from functools import partial

import pytest
from pyspark.sql import functions as F

from tests.odd_tables import make_diff_section
from tests.support import (
    assert_same_rows,
    read_files_recursively,
    get_physical_plan,
    collect_rows,
    run_sql,
    read_table_rows,
    write_tables,
    write_files,
)
from tidewheel.operators.tiling import tiled_join
from tidewheel.plans.diffs import queries, referrers, sql
from tidewheel.plans.diffs.checkouts import import_sources, read_checkouts
from tidewheel.plans.diffs.prompts import (
    build_prompts,
    draft_unit_tests,
    publish_reports,
)
from tidewheel.plans.diffs.text_models import HostedModel
from tidewheel.sinks.formats import overwrite_table
from tidewheel.sources import web
from tidewheel.sources.tables import read_table


@pytest.fixture
def files(spark, odd_dir):
    return read_table(spark, odd_dir, "repo_files")


def test_directory_import_matches_table_and_counts_skipped_files(
    spark, odd_dir, tmp_path
):
    sources = [
        file
        for file in read_table_rows(odd_dir, "repo_files")
        if file["kind"] == "source"
    ]
    write_files(
        tmp_path / "tree",
        {
            "{repo}/{kind}/{file_path}".format(**file): file["file_bytes"]
            for file in sources
        },
    )
    text_files_df, n_skipped = import_sources(
        read_checkouts(spark, str(tmp_path / "tree")), str(tmp_path / "texts")
    )
    assert_same_rows(text_files_df, run_sql(sql.REPO_TEXT_FILES, odd_dir))
    assert n_skipped == 1


def test_each_traversal_hop_uses_distributed_join(spark, data_dir, monkeypatch):
    plans = []

    def record_plan_and_overwrite(df, path):
        plans.append(get_physical_plan(df))
        return overwrite_table(df, path)

    monkeypatch.setattr(referrers, "overwrite_table", record_plan_and_overwrite)
    impacted_df = referrers.trace_impact(read_table(spark, data_dir, "repo_files"))
    assert_same_rows(impacted_df, run_sql(sql.DIFF_TRANSITIVE_REFERRERS, data_dir))
    assert plans[1:] and all(
        "Join" in plan and "MapInArrow" not in plan for plan in plans[1:]
    )


def test_skewed_repository_diffs_can_be_split_across_tasks(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(referrers, "tiled_join", partial(tiled_join, rows_per_band=2))
    impacted_df = queries.diff_transitive_referrers(spark, sample_dir)
    assert_same_rows(impacted_df, run_sql(sql.DIFF_TRANSITIVE_REFERRERS, sample_dir))


def test_reference_traversal_has_no_depth_limit(spark, tmp_path):
    cyclic_sources = [("source", f"<{i}>", f"<{(i - 1) % 500}>") for i in range(500)]
    rows = [
        {"repo": "ring", "kind": kind, "file_path": path, "file_bytes": text.encode()}
        for kind, path, text in [
            *cyclic_sources,
            ("diff", "d", make_diff_section("<0>")),
        ]
    ]
    impacted_rows = collect_rows(
        queries.diff_transitive_referrers(
            spark, write_tables(tmp_path, repo_files=rows)
        )
    )
    assert {row["file_path"]: row["hops"] for row in impacted_rows} == {
        f"<{i}>": i for i in range(500)
    }


def test_prompt_template_is_configurable(files):
    df = build_prompts(files, "100% {{of}} {chunk}")
    assert (
        df.count()
        == df.where(F.col("prompt") == F.concat(F.lit("100% {of} "), "chunk")).count()
        > 0
    )


def test_restart_skips_completed_model_calls(files, tmp_path):
    publish_reports(
        files,
        lambda prompt, pass_no: prompt[: 60 * pass_no] or None,
        str(tmp_path),
        passes=4,
    )
    initial_reports = read_files_recursively(tmp_path / "reports")
    publish_reports(
        files, lambda prompt, pass_no: "asked anew " * 20, str(tmp_path), passes=5
    )
    reports = read_files_recursively(tmp_path / "reports")
    assert initial_reports.items() < reports.items()
    assert {name[-10:] for name, text in reports.items() if b"asked anew" in text} == {
        "pass-5.txt"
    }


def make_flaky_endpoint(n_failures, max_attempts):
    """Return a ``HostedModel`` backed by a fake endpoint that fails each request ``n_failures`` times.

    Subsequent attempts return the request's seed and prompt length.
    """
    request_bodies = []

    def fake_post(url, body, headers):
        request_bodies.append(body)
        if request_bodies.count(body) <= n_failures:
            raise OSError("too many requests")
        request = json.loads(body)
        return json.dumps(
            {"choices": [{"text": f"{request['seed']} {len(request['prompt'])}"}]}
        )

    return HostedModel("https://model.invalid", post=fake_post, attempts=max_attempts)


def test_generates_five_distinct_candidate_tests_per_change(
    spark, data_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(web, "PAUSE_SECONDS", 0)
    tests_df = draft_unit_tests(
        read_table(spark, data_dir, "repo_files"),
        make_flaky_endpoint(2, 3),
        str(tmp_path),
    )
    key_columns = ["repo", "diff_path", "section_no", "changed_path"]
    assert_same_rows(
        tests_df.groupBy(*key_columns).agg(
            F.count("*").alias("n"), F.count_distinct("unit_test").alias("n_different")
        ),
        run_sql(
            f"SELECT {', '.join(key_columns)}, 5 AS n, 5 AS n_different FROM ({sql.DIFF_CHUNKS})",
            data_dir,
        ),
    )


def test_rerun_retries_failed_calls_with_full_context(files, tmp_path):
    failed_rows = collect_rows(
        draft_unit_tests(files, make_flaky_endpoint(99, 1), str(tmp_path))
    )
    assert {(row["unit_test"], row["error"]) for row in failed_rows} == {
        (None, "OSError: too many requests")
    }
    retried_rows = collect_rows(
        draft_unit_tests(files, make_flaky_endpoint(0, 1), str(tmp_path))
    )
    assert [row["error"] for row in retried_rows] == [None] * len(failed_rows)
    # The longest source file (over 7,000 characters) is also its own context, so it appears twice in the prompt.
    assert max(int(row["unit_test"].split()[1]) for row in retried_rows) > 14_110


def test_hosted_model_posts_prompt_and_returns_first_choice():
    def fake_post(url, body, headers):
        return json.dumps(
            {"choices": [{"text": [url, json.loads(body), headers["api-key"]]}]}
        )

    # Dummy API key for testing.
    model = HostedModel(
        "https://model.invalid", {"api-key": "not-a-key"}, post=fake_post
    )
    assert model("é", 2) == [
        "https://model.invalid",
        {"prompt": "é", "max_tokens": 2000, "seed": 2},
        "not-a-key",
    ]
    assert "not-a-key" not in repr(model)
