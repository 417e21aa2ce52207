import csv
import io
import zipfile
from collections import defaultdict
from dataclasses import replace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext

from tests.odd_tables import make_zip_archive
from tests.support import collect_rows, write_files
from tidewheel.sources import csv_blocks, files, lines
from tidewheel.sources.files import list_files
from tidewheel.storage import Folder


@settings(max_examples=400, deadline=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from(["a", "é", " ", ",", ",", '"', '""', "\n", "\r\n"]), max_size=40
    ).map("".join),
    st.integers(1, 20),
)
def test_csv_records_are_independent_of_block_size(body, block_bytes):
    text = f"x,y,z\n{body}"
    expected = [
        record for record in csv.reader(io.StringIO(text, newline="")) if record
    ][1:]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(csv_blocks, "BLOCK_BYTES", block_bytes)
        blocks = [
            block
            for block in csv_blocks._split_csv_into_blocks(io.BytesIO(text.encode()))
            if block["n_records"]
        ]
    columns = [
        csv_blocks._parse_block_fields(block["records"], block["n_records"], 3)
        for block in blocks
    ]
    records = [
        record
        for fields in columns
        for record in zip(*[values.to_pylist() for values in fields])
    ]
    actual = [
        values + ([] if surplus is None else csv_blocks._split(surplus))
        for *values, surplus in records
    ]
    assert actual == [
        [value or None for value in record + [""] * (3 - len(record))]
        for record in expected
    ]


@settings(max_examples=400, deadline=None, derandomize=True)
@given(
    st.lists(st.sampled_from(["a", "aaaa", ",", '"', '""', "\n"]), max_size=60).map(
        "".join
    ),
    st.integers(1, 5),
)
def test_oversized_record_is_quarantined_without_data_loss(body, block_bytes):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(csv_blocks, "BLOCK_BYTES", block_bytes)
        patch.setattr(csv_blocks, "MAX_RECORD_BYTES", 6)
        blocks = list(
            csv_blocks._split_csv_into_blocks(io.BytesIO(f"x,y\n{body}".encode()))
        )
    actual = defaultdict(bytes)
    for block in blocks:
        if "error" in block:
            actual[int(block["error"].split()[1])] += block["records"]
        else:
            actual.update(
                enumerate(
                    csv_blocks.RECORD_PATTERN.findall(block.get("records", b"")),
                    block["first_record_no"],
                )
            )
    assert actual == dict(
        enumerate(csv_blocks.RECORD_PATTERN.findall(body.encode()), 1)
    )
    assert sum(block.get("first_record_no") == 1 for block in blocks) == 1


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    st.lists(st.sampled_from([b"a", b"\r", b"\n", b"\r\n"]), max_size=20).map(b"".join),
    st.integers(1, 5),
)
def test_lines_are_independent_of_block_size(content, block_bytes):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(lines, "BLOCK_BYTES", block_bytes)
        assert sum(lines.iter_line_blocks(io.BytesIO(content)), []) == (
            content.splitlines() or [b""]
        )


def test_large_archive_member_is_parsed_by_multiple_tasks_preserving_order(
    spark, tmp_path
):
    n_records = 200_000
    csv_text = "id,text\n" + "".join(
        f'{i},"{"x" * 200}\n{i}"\n' for i in range(1, n_records + 1)
    )
    # Corrupt the end of the second member, so most of its blocks are already stored when the error occurs.
    write_files(
        tmp_path,
        {
            "large.zip": make_zip_archive(
                {"a.csv": csv_text, "b.csv": csv_text.encode() + b"\xff"}
            )
        },
    )
    blocks_df = csv_blocks.read_archive_blocks(list_files(spark, str(tmp_path)))
    assert [
        row["error"][:9]
        for row in collect_rows(blocks_df.where("table_name = 'b.csv'"))
    ] == ["Not UTF-8"]
    records_df = csv_blocks.parse_columns(blocks_df, {"id": "id"}).selectExpr(
        "*", "spark_partition_id() AS task"
    )
    totals = records_df.selectExpr(
        "count(*)", "count_if(id = record_no)", "count(DISTINCT task) > 1"
    ).first()
    assert tuple(totals) == (n_records, n_records, True)


@settings(max_examples=400, deadline=None, derandomize=True)
@given(st.sampled_from([zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2]), st.data())
def test_corrupt_archive_yields_complete_members_or_errors(compression, data):
    # Build a synthetic archive and deliberately corrupt one byte.
    content = bytearray(
        make_zip_archive(
            {"a.csv": "id\n" + "1\n" * 50, "b.csv": "id\n" + "2\n" * 50}, compression
        )
    )
    content[data.draw(st.integers(0, len(content) - 1))] = data.draw(
        st.integers(0, 255)
    )
    rows = list(
        files.capture_parse_errors(
            csv_blocks._split_archive_into_blocks(io.BytesIO(content)), max_held=10
        )
    )
    assert len({row["_part"] for row in rows}) == len(rows)
    assert all(row.get("n_records") == (None if "error" in row else 50) for row in rows)


@pytest.mark.parametrize(
    "failure", [ConnectionResetError, KeyError, RuntimeError, ValueError]
)
def test_storage_failures_and_bugs_are_not_captured_as_parse_errors(failure):
    def failing_parser():
        yield {}
        raise failure

    with pytest.raises(failure):
        list(files.capture_parse_errors(failing_parser(), max_held=10))


def test_top_level_folders_are_listed_by_multiple_tasks(spark, tmp_path, monkeypatch):
    write_files(tmp_path, {f"folder {i}/file": b"" for i in range(20)})
    original_entries = Folder.entries

    def tag_entries_with_partition_id(*args):
        return [
            replace(entry, modified_ns=TaskContext.get().partitionId())
            for entry in original_entries(*args)
        ]

    monkeypatch.setattr(Folder, "entries", tag_entries_with_partition_id)
    assert (
        list_files(spark, str(tmp_path)).files.select("modified_ns").distinct().count()
        > 1
    )


def test_listing_finds_all_files_recursively(spark, tmp_path):
    contents_by_path = {
        "top": b"1",
        "a/.hidden": b"",
        "a/b/_c/d e/%20é.csv": b"22",
        "a/b/f": b"333",
    }
    write_files(tmp_path, contents_by_path)
    listed_files = collect_rows(list_files(spark, str(tmp_path)).with_content())
    assert {
        file["file_path"]: file["file_bytes"] for file in listed_files
    } == contents_by_path
    assert all(file["file_size"] == len(file["file_bytes"]) for file in listed_files)


def test_listing_missing_folder_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        list_files(spark, str(tmp_path / "missing"))
