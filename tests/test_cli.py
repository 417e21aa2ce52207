import pytest

from tests.odd_tables import make_fuel_line, workbook, make_zip_archive
from tests.support import (
    read_files_recursively,
    read_table_rows,
    count_row_tuples,
    write_files,
)
from tidewheel.cli import STREAM_JOBS, main, discover_queries
from tidewheel.plans.capture.history import open_history
from tidewheel.plans.energy.layout import FIELDS
from tidewheel.plans.storms.model import load_model

pytestmark = pytest.mark.usefixtures("spark")


def test_all_queries_have_docstrings():
    assert all(query.__doc__ for query in discover_queries().values())


def test_query_command_writes_result(spark, odd_dir, tmp_path):
    main(["query", "energy_bad_lines", odd_dir, "--output", str(tmp_path / "result")])
    assert spark.read.parquet(str(tmp_path / "result")).count() > 0


def test_first_capture_cycle_initializes_empty_store(spark, odd_dir, tmp_path):
    recording_args = ["--recording", f"{odd_dir}/state_replies.parquet"]
    main(
        [
            "capture",
            str(tmp_path),
            *recording_args,
            "--now",
            "2023-08-03",
            "--first-start",
            "2023-07-31",
        ]
    )
    main(["dedup", str(tmp_path / "history"), str(tmp_path / "copy")])
    main(["compact", str(tmp_path / "copy")])
    assert open_history(spark, str(tmp_path / "copy")).read().count() == 3


def test_budget_command_writes_run_date_extract_in_multiple_formats(
    spark, odd_dir, tmp_path
):
    options = [
        "--run-date",
        "2024-01-16",
        "--indicator",
        "FOR",
        "--format",
        "json",
        "orc",
    ]
    main(["budget", odd_dir, str(tmp_path), *options])
    json_df = spark.read.json(str(tmp_path / "extract"))
    orc_df = spark.read.orc(str(tmp_path / "extract_orc"))
    assert count_row_tuples(json_df, "line_text") == count_row_tuples(
        orc_df, "line_text"
    )
    assert "001,2345,678,00000007,202401\n" in (tmp_path / "extract.txt").read_text()


def test_trained_model_is_saved_and_used_for_prediction_and_evaluation(
    spark, odd_dir, tmp_path
):
    main(
        [
            "train",
            f"{odd_dir}/incidents.parquet",
            str(tmp_path),
            "storms",
            "--anchor",
            "2023-07-01",
        ]
    )
    assert len(load_model(str(tmp_path), "storms").stages) == 2
    common_args = [f"{odd_dir}/incidents.parquet", str(tmp_path), "storms"]
    main(["predict", *common_args, str(tmp_path / "recent"), "--days", "0.5"])
    assert count_row_tuples(
        spark.read.parquet(str(tmp_path / "recent")), "day(time_opened)"
    ) == {(4,): 19}
    main(["evaluate", *common_args, str(tmp_path)])
    n_scored = spark.read.parquet(str(tmp_path / "predictions")).count()
    assert count_row_tuples(
        spark.read.parquet(str(tmp_path / "thresholds")), "n_eval"
    ) == {(n_scored,): 19}


def test_exported_month_can_be_scored(spark, odd_dir, tmp_path):
    main(
        [
            "export-month",
            f"{odd_dir}/incidents.parquet",
            "2023-05",
            str(tmp_path / "may"),
        ]
    )
    main(["score", str(tmp_path / "may"), str(tmp_path / "scored")])
    scored_df = spark.read.json(str(tmp_path / "scored"))
    assert count_row_tuples(scored_df, "close_notes", "predicted_values IS NULL") == {
        ("gaps", False): 45
    }


def test_converts_archives_workbooks_and_yearly_files_from_any_directory(
    spark, tmp_path
):
    sheet_xml = '<row r="1"><c r="A1" t="str"><v>n</v></c></row><row r="2"><c r="A2"><v>5</v></c></row>'
    files = {
        "deep/a.zip": make_zip_archive({"a.csv": "respondent_id\n7\n8\n"}),
        "b.xlsx": workbook({"counts": sheet_xml}),
        "c.csv": f"{','.join(FIELDS)}\n{make_fuel_line()}".encode(),
    }
    write_files(tmp_path / "in", files)
    source = str(tmp_path / "in")
    target = str(tmp_path / "out")
    main(["buckets", source, target, "--buckets", "3"])
    assert set(
        count_row_tuples(spark.read.parquet(f"{target}/loans"), "partition_key")
    ) == {(1,), (2,)}
    main(["workbooks", source, target])
    assert count_row_tuples(spark.read.parquet(f"{target}/tables/counts"), "n") == {
        (5,): 1
    }
    main(["conform", source, "c.csv", target])
    assert count_row_tuples(
        spark.read.parquet(f"{target}/report"), "file_name", "n_rows"
    ) == {("c.csv", 1): len(FIELDS)}


def test_gaps_command_writes_backfill_worklist(spark, odd_dir, tmp_path):
    main(["gaps", f"{odd_dir}/state_replies.parquet", str(tmp_path)])
    assert set(count_row_tuples(spark.read.parquet(str(tmp_path)), "status")) == {
        ("failed",),
        ("unasked",),
    }


def test_generates_diff_reports_from_directory_tree(odd_dir, tmp_path):
    files = [
        file
        for file in read_table_rows(odd_dir, "repo_files")
        if file["repo"] == "only diffs"
    ]
    write_files(
        tmp_path / "in",
        {
            "{repo}/{kind}/{file_path}".format(**file): file["file_bytes"]
            for file in files
        },
    )
    main(["diff-reports", str(tmp_path / "in"), str(tmp_path / "out"), "--passes", "2"])
    assert len(read_files_recursively(tmp_path / "out/reports")) == 2


@pytest.mark.parametrize("job", STREAM_JOBS)
def test_stream_starts_with_empty_input_directory(tmp_path, job):
    (tmp_path / "inbox").mkdir()
    main(["stream", str(tmp_path / "inbox"), str(tmp_path / "job"), "--job", job])
    assert (tmp_path / "job/checkpoints").is_dir()
