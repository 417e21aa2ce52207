"""Test that every value in a landed file is stored or quarantined, and that reruns leave no stale output.

The input files are synthetic, and some are deliberately corrupt.
"""

from collections import Counter
from datetime import date

import pytest

from tests.odd_tables import workbook, make_zip_archive
from tests.support import (
    read_files_recursively,
    collect_rows,
    count_row_tuples,
    write_files,
)
from tidewheel.plans.landing.extracts import convert_extracts
from tidewheel.plans.landing.ledger import ConversionStore
from tidewheel.plans.landing.loans import (
    convert_to_buckets,
    write_trial_extract,
    read_leading_blocks,
)
from tidewheel.plans.landing.sheet_tables import convert_workbooks
from tidewheel.plans.landing.sheets import export_sheets
from tidewheel.sources import csv_blocks
from tidewheel.sources.files import list_files

OVERSIZED_RECORD = '3,"' + "long\n" * 100 + '"'
ARCHIVE = make_zip_archive(
    [
        ("a.csv", 'respondent_id,as_of_year\n1,2,KEPT,"x,y"\n'),
        ("bad.csv", b"respondent_id\n\xff\n"),
        ("a.csv", f"respondent_id,as_of_year\n2,2\n{OVERSIZED_RECORD}\n4,2\n"),
    ]
)


@pytest.fixture
def land(spark, tmp_path, monkeypatch):
    """Return a function that writes files to a drop folder and lists it. Limit records to 100 bytes."""
    monkeypatch.setattr(csv_blocks, "BLOCK_BYTES", 16)
    monkeypatch.setattr(csv_blocks, "MAX_RECORD_BYTES", 100)

    def write_and_list_files(files):
        write_files(tmp_path / "drop", files)
        return list_files(spark, str(tmp_path / "drop"))

    return write_and_list_files


def sheet(*rows):
    return "".join(
        "<row>" + "".join(f'<c t="str"><v>{text}</v></c>' for text in row) + "</row>"
        for row in rows
    )


def test_bucketing_keeps_surplus_fields_and_same_name_members_and_quarantines_bad_data(
    spark, land, tmp_path
):
    loans_df = convert_to_buckets(land({"a.zip": ARCHIVE}), str(tmp_path))
    expected = [(1, 1, "1", 'KEPT,"x,y"'), (3, 1, "2", None), (3, 3, "4", None)]
    assert count_row_tuples(
        loans_df, "table_no", "record_no", "respondent_id", "surplus_fields"
    ) == Counter(expected)
    corrupt_member, *oversized_chunks = sorted(
        collect_rows(spark.read.parquet(str(tmp_path / "quarantine"))),
        key=lambda row: 0 if row["records"] is None else int(row["error"].split()[-1]),
    )
    assert corrupt_member["table_name"] == "bad.csv"
    assert (
        b"".join(chunk["records"] for chunk in oversized_chunks)
        == OVERSIZED_RECORD.encode()
    )


def test_trial_extract_appends_surplus_fields_to_record(land, tmp_path):
    ranges_df = write_trial_extract(
        csv_blocks.read_archive_blocks(land({"a.zip": ARCHIVE})),
        str(tmp_path / "trial.csv"),
        2,
    )
    assert count_row_tuples(ranges_df) == {("a.zip", "a.csv", 2, 1, 2, "2"): 1}
    assert (tmp_path / "trial.csv").read_text().splitlines()[1:] == [
        '2,1,,,,,,,,,KEPT,"x,y"',
        "2,2,,,,,,,,",
    ]


@pytest.mark.parametrize(("size", "n_unpacked"), [(3, 4), (99, 6)])
def test_trial_extract_unpacks_only_required_archives(land, size, n_unpacked):
    archives_df = land(
        {f"{i}.zip": make_zip_archive({"a.csv": "id\n1\n"}) for i in range(6)}
    )
    unpacked = count_row_tuples(
        read_leading_blocks(archives_df, size, n_archives=1), "file_path"
    )
    assert set(unpacked) == {(f"{i}.zip",) for i in range(n_unpacked)}


def test_extracts_keep_surplus_fields_across_many_datasets(spark, land, tmp_path):
    report_df = convert_extracts(
        land({f"set{i}.csv": f"a,b\n{i},2,KEPT".encode() for i in range(11)}),
        str(tmp_path),
    )
    assert count_row_tuples(report_df, "n_rows", "n_values") == {(1, 2): 11}
    assert count_row_tuples(
        spark.read.parquet(f"{tmp_path}/parquet/set10"), "a", "surplus_fields"
    ) == {(10, "KEPT"): 1}


def test_modified_file_is_reprocessed_and_supersedes_old_rows(spark, land, tmp_path):
    store = ConversionStore(spark, str(tmp_path / "out"))
    land(
        {
            "archives/a.zip": ARCHIVE,
            "raw/mended.csv": b"\xff",
            "raw/changed.csv": b"a\nold\n",
        }
    )
    store.run(str(tmp_path / "drop"))
    land({"raw/mended.csv": b"a\nmended\n", "raw/changed.csv": b"a\nnew\n"})
    ledger_df = store.run(str(tmp_path / "drop"))
    assert count_row_tuples(ledger_df, "status", "n_tables", "n_rows") == {
        ("converted", 3, 3): 1,
        ("converted", 1, 1): 2,
    }
    expected_cells = [
        ["1", "2", "KEPT", "x,y"],
        ["2", "2"],
        ["4", "2"],
        ["mended"],
        ["new"],
    ]
    assert (
        sorted(row["cells"] for row in collect_rows(store.read("rows")))
        == expected_cells
    )
    expected_rows = [
        ("1", None),
        ("2", None),
        ("4", None),
        (None, "mended"),
        (None, "new"),
    ]
    assert count_row_tuples(
        store.read_columns(["respondent_id", "a"]), "respondent_id", "a"
    ) == Counter(expected_rows)
    assert set(count_row_tuples(store.read("quarantine"), "file_path")) == {
        ("archives/a.zip",)
    }
    assert spark.read.parquet(str(tmp_path / "out/ledger/batch_id=1")).count() == 2


def test_rerun_removes_stale_sheet_files(land, tmp_path):
    workbook_bytes = workbook({"one": sheet("ab"), "empty": ""})
    export_sheets(
        land({"a.xlsx": workbook_bytes, "b.xlsx": workbook_bytes}), str(tmp_path)
    )
    manifest = collect_rows(
        export_sheets(land({"a.xlsx": workbook_bytes[:-30]}), str(tmp_path))
    )
    csv_files = {
        f"sheets/{name}": text
        for name, text in read_files_recursively(tmp_path / "sheets").items()
        if name.endswith(".csv")
    }
    assert csv_files == {row["csv_path"]: b"a,b\n" * row["n_rows"] for row in manifest}
    assert [row["file_path"] for row in manifest] == ["b.xlsx"] * 2


def test_sheet_tables_infer_schema_and_are_overwritten_on_rerun(spark, land, tmp_path):
    store_sheet = sheet(
        ["id", "ID", "id", "", "Unnamed: 0", "Column1", "row_no"],
        ["1", "TRUE", "x", "", "2024-02-29", "?"],
    )
    workbooks = {
        "a.xlsx": workbook({"store": store_sheet, "gone": sheet("a", "1")}),
        "b.xlsx": workbook({"store.old": sheet(["Column1", "id"], ["007", "2.5"])}),
    }
    convert_workbooks(land(workbooks), str(tmp_path))
    first, second = sorted(
        collect_rows(spark.read.parquet(f"{tmp_path}/tables/store")),
        key=lambda row: row["id"],
    )
    assert first == {
        **{
            "file_path": "a.xlsx",
            "sheet_no": 1,
            "sheet_name": "store",
            "row_no": 2,
            "Column1": None,
            "id": 1.0,
        },
        **{
            "ID_2": True,
            "Unnamed: 2": "x",
            "Unnamed: 4": date(2024, 2, 29),
            "row_no_2": None,
        },
    }
    assert (second["Column1"], second["id"]) == (7, 2.5)

    cells_df = convert_workbooks(land({"a.xlsx": b""}), str(tmp_path))
    assert set(count_row_tuples(cells_df, "column_name", "column_type")) == {
        ("Column1", "bigint"),
        ("id", "double"),
    }
    assert spark.read.parquet(f"{tmp_path}/tables/gone").isEmpty()
    assert count_row_tuples(
        spark.read.parquet(f"{tmp_path}/quarantine"), "file_path"
    ) == {("a.xlsx",): 1}
