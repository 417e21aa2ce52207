"""Compare the conversion jobs with reference results computed using the standard library."""

import csv
import io
import re
import zipfile
from collections import Counter, defaultdict
from contextlib import suppress
from datetime import date
from itertools import groupby
from operator import itemgetter
from pathlib import PurePosixPath
from xml.dom.minidom import parseString
from xml.parsers.expat import ExpatError

import pytest

from tests.support import (
    assert_same_rows,
    read_files_recursively,
    collect_rows,
    read_table_rows,
    count_row_tuples,
    write_files,
)
from tidewheel.plans.landing import ledger, queries
from tidewheel.plans.landing.drop_folder import is_archive, is_included_extract
from tidewheel.plans.landing.extracts import convert_extracts
from tidewheel.plans.landing.ledger import ConversionStore
from tidewheel.plans.landing.loans import (
    LOAN_COLUMNS,
    convert_to_buckets,
    write_trial_extract,
)
from tidewheel.sources.csv_blocks import SURPLUS_COLUMN, read_archive_blocks
from tidewheel.sources.files import list_files
from tidewheel.streaming.queries import stream_archive_buckets

ARCHIVES = r"archives/[^/]*\.zip"
WORKBOOKS = r"workbooks/[^/]*\.xlsx"
EXTRACTS = r"raw/.*\.csv"
EXTRACT_PATH_PATTERN = r"(?!.*_skip/[^/]*$)raw/.*\.csv"


def read_landed_files(data_dir, pattern=".*"):
    files = read_table_rows(data_dir, "landing_files")
    return {
        file["file_path"]: file["file_bytes"]
        for file in files
        if re.fullmatch(pattern, file["file_path"])
    }


def read_csv(content):
    """Return the CSV header and records, or None if the content is not valid UTF-8."""
    try:
        header, *records = list(
            filter(None, csv.reader(io.StringIO(content.decode(), newline="")))
        ) or [[]]
    except UnicodeDecodeError:
        return None
    return header, [
        [value or None for value in record + [""] * len(header)][: len(header)]
        for record in records
    ]


def read_archive(content):
    """Map each CSV member to its parsed table (None if corrupt). Return None if the archive cannot be opened."""

    def read_member(name):
        with suppress(zipfile.BadZipFile):
            return read_csv(archive.read(name))

    with suppress(zipfile.BadZipFile):
        archive = zipfile.ZipFile(io.BytesIO(content))
        return {
            name: read_member(name)
            for name in archive.namelist()
            if name.endswith(".csv")
        }


def read_workbook(content):
    """Return each sheet's values keyed by row and column number, or None if the workbook is unreadable."""

    def extract_text(node, tag):
        elements = [
            element
            for element in node.getElementsByTagName(tag)
            if element.parentNode.tagName != "rPh"
        ]
        return "".join(
            child.data for element in elements for child in element.childNodes
        )

    def read_elements(part, tag):
        return parseString(
            package.read(f"xl/{part.removeprefix('/xl/')}")
        ).getElementsByTagName(tag)

    try:
        package = zipfile.ZipFile(io.BytesIO(content))
        relationships = read_elements("_rels/workbook.xml.rels", "Relationship")
        parts = {
            rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
        }
        shared_strings = [
            extract_text(item, "t") for item in read_elements("sharedStrings.xml", "si")
        ]
        sheets = {}
        for sheet in read_elements("workbook.xml", "sheet"):
            grid = sheets[sheet.getAttribute("name")] = {}
            for cell in read_elements(parts[sheet.getAttribute("r:id")], "c"):
                letters, row_no = re.fullmatch(
                    r"(\D+)(\d+)", cell.getAttribute("r")
                ).groups()
                column_no = sum(
                    (ord(letter) - 64) * 26**power
                    for power, letter in enumerate(reversed(letters))
                )
                raw_value = extract_text(cell, "v") or extract_text(cell, "t")
                if value := (
                    shared_strings[int(raw_value)]
                    if cell.getAttribute("t") == "s"
                    else raw_value
                ):
                    grid[int(row_no), column_no] = value
        return sheets
    except (zipfile.BadZipFile, KeyError, ExpatError):
        return None


def get_bucket(respondent_id):
    digits = re.sub("[^0-9]", "", respondent_id or "")
    return int(digits) % 10 if digits else None


def group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups.items()


@pytest.fixture(scope="module")
def loans(data_dir):
    return read_loan_rows(data_dir)


def read_loan_rows(data_dir):
    return [
        {
            "file_path": path,
            "member_name": name,
            "record_no": record_no,
            **{
                column: dict(zip(header, record)).get(column) for column in LOAN_COLUMNS
            },
        }
        for path, content in sorted(read_landed_files(data_dir, ARCHIVES).items())
        for name, (header, records) in sorted(
            filter(itemgetter(1), (read_archive(content) or {}).items())
        )
        for record_no, record in enumerate(records, start=1)
    ]


@pytest.fixture(scope="module")
def sheets(data_dir):
    return [
        (path, sheet_no, name, grid)
        for path, content in read_landed_files(data_dir, WORKBOOKS).items()
        for sheet_no, (name, grid) in enumerate(
            (read_workbook(content) or {}).items(), start=1
        )
    ]


@pytest.fixture
def drop_folder(odd_dir, tmp_path):
    write_files(tmp_path / "drop", read_landed_files(odd_dir))
    return str(tmp_path / "drop")


def test_archive_rows(spark, data_dir, loans):
    assert_same_rows(queries.archive_rows(spark, data_dir), loans)


def test_archive_buckets(spark, data_dir, loans):
    expected = [
        {
            "partition_key": key,
            "n_rows": len(rows),
            "n_respondents": len({row["respondent_id"] for row in rows} - {None}),
            "total_rows": len(loans),
        }
        for key, rows in group_rows(loans, lambda row: get_bucket(row["respondent_id"]))
    ]
    assert_same_rows(queries.archive_to_buckets(spark, data_dir), expected)


def test_streamed_archive_buckets(spark, data_dir, loans):
    counts = Counter(
        (row["file_path"], get_bucket(row["respondent_id"])) for row in loans
    )
    expected = [
        {"file_path": path, "partition_key": key, "n_rows": n}
        for (path, key), n in counts.items()
    ]
    assert_same_rows(stream_archive_buckets(spark, data_dir), expected)


def test_bucketing_is_idempotent_and_quarantines_unreadable_archives(
    spark, odd_dir, drop_folder, tmp_path
):
    for _ in range(2):
        loans_df = convert_to_buckets(
            list_files(spark, drop_folder).where(is_archive()), str(tmp_path / "out")
        )
    assert loans_df.count() == len(read_loan_rows(odd_dir))
    assert "extra" in loans_df.columns
    quarantined = {
        row["file_path"]
        for row in collect_rows(spark.read.parquet(str(tmp_path / "out/quarantine")))
    }
    assert quarantined == {
        "archives/cut.zip",
        "archives/bad_checksum.zip",
        "archives/zero.zip",
    }


def expected_member_ranges(loans):
    numbered = enumerate(loans, start=1)
    members = [
        list(rows)
        for _, rows in groupby(
            numbered, lambda item: (item[1]["file_path"], item[1]["member_name"])
        )
    ]
    return [
        {
            "file_path": last_row["file_path"],
            "member_name": last_row["member_name"],
            "n_taken": len(preceding_rows) + 1,
            "first_position": position - len(preceding_rows),
            "last_position": position,
            "last_respondent_id": last_row["respondent_id"],
        }
        for *preceding_rows, (position, last_row) in members
    ]


def test_trial_extract(spark, data_dir, loans):
    assert_same_rows(
        queries.archive_trial_extract(spark, data_dir), expected_member_ranges(loans)
    )


@pytest.mark.parametrize("size", [0, 4, 5])
def test_trial_extract_contains_first_n_records(
    spark, odd_dir, drop_folder, tmp_path, size
):
    blocks_df = read_archive_blocks(list_files(spark, drop_folder).where(is_archive()))
    expected = read_loan_rows(odd_dir)[: size or None]
    assert_same_rows(
        write_trial_extract(blocks_df, str(tmp_path / "trial.csv"), size),
        expected_member_ranges(expected),
    )
    header, records = read_csv((tmp_path / "trial.csv").read_bytes())
    assert header == [*LOAN_COLUMNS, "extra"]
    assert [record[:-1] for record in records] == [
        [row[name] for name in LOAN_COLUMNS] for row in expected
    ]


def test_lender_summary(spark, data_dir, loans):
    def parse_int(text):
        return int(text) if re.fullmatch("[0-9]{1,9}", text or "") else None

    expected = []
    for (lender, year), rows in group_rows(
        loans, lambda row: (row["respondent_id"], row["as_of_year"])
    ):
        pairs = [
            (
                parse_int(row["loan_amount_000s"]),
                parse_int(row["applicant_income_000s"]),
            )
            for row in rows
        ]
        amounts = [amount for amount, _ in pairs if amount is not None]
        complete_pairs = [pair for pair in pairs if None not in pair]
        total_income = sum(pair[1] for pair in complete_pairs)
        expected.append(
            {
                "respondent_id": lender,
                "as_of_year": year,
                "n_loans": len(rows),
                "amount_sum": sum(amounts) if amounts else None,
                "amount_to_income": (
                    sum(pair[0] for pair in complete_pairs) / total_income
                    if total_income
                    else None
                ),
            }
        )
    assert_same_rows(queries.loan_respondent_summary(spark, data_dir), expected)


def test_heavy_hitter_estimates_are_within_error_bound(spark, data_dir, loans):
    counts = Counter(row["respondent_id"] for row in loans if row["respondent_id"])
    estimates = {
        row["respondent_id"]: row
        for row in collect_rows(queries.approx_heavy_respondents(spark, data_dir))
    }
    assert (
        estimates.keys()
        >= {lender for lender, n in counts.items() if n >= len(loans) / 100}
        != set()
    )
    for lender, row in estimates.items():
        assert (
            counts[lender] >= len(loans) / 200 >= abs(row["est_rows"] - counts[lender])
        )
        assert (row["partition_key"], row["total_rows"]) == (
            get_bucket(lender),
            len(loans),
        )


def test_workbook_rows(spark, data_dir, sheets):
    expected = [
        {
            "file_path": path,
            "sheet_name": name,
            "row_no": row_no,
            "cells": [
                grid.get((row_no, column_no))
                for column_no in range(1, max(coords)[1] + 1)
            ],
        }
        for path, _, name, grid in sheets
        for row_no, coords in group_rows(grid, lambda coord: coord[0])
    ]
    assert_same_rows(queries.workbook_rows(spark, data_dir), expected)


def test_exports_sheets_to_csv(spark, data_dir, sheets):
    def quote_field(value):
        return (
            '"' + value.replace('"', '""') + '"'
            if set(value) & set(',"\r\n')
            else value
        )

    expected = []
    for path, sheet_no, name, grid in sheets:
        height, width = (
            max((coord[axis] for coord in grid), default=0) for axis in (0, 1)
        )
        lines = [
            ",".join(quote_field(grid.get((r + 1, c + 1), "")) for c in range(width))
            + "\n"
            for r in range(height)
        ]
        dimensions = {"n_rows": height, "n_columns": width}
        sheet = {"file_path": path, "sheet_no": sheet_no, "sheet_name": name}
        expected.append({**sheet, **dimensions, "csv_text": "".join(lines)})
    rows = collect_rows(queries.workbook_sheets_to_csv(spark, data_dir))
    assert len({row.pop("csv_path").lower() for row in rows}) == len(rows)
    assert_same_rows(rows, expected)


def is_day(text):
    try:
        return date.fromisoformat(text).isoformat() == text
    except ValueError:
        return False


def inferred_type(values):
    type_checks = {
        "empty": lambda text: False,
        "bigint": lambda text: re.fullmatch("-?[0-9]+", text)
        and -(2**63) <= int(text) < 2**63,
        "double": lambda text: re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text),
        "boolean": lambda text: text.lower() in ("true", "false"),
        "date": is_day,
        "string": lambda text: True,
    }
    return next(
        dtype for dtype, check in type_checks.items() if all(map(check, values))
    )


def test_converts_sheets_to_typed_tables(spark, data_dir, sheets):
    cells_by_column = defaultdict(list)
    for path, _, name, grid in sheets:
        for column_no in {column_no for _, column_no in grid}:
            *preceding_names, column_name = (
                grid.get((1, i + 1)) for i in range(column_no)
            )
            if (
                not column_name
                or column_name in preceding_names
                or column_name.startswith("Unnamed: ")
            ):
                column_name = f"Unnamed: {column_no - 1}"
            if not (name == "store" and column_name.startswith("Column")):
                row_numbers = {row_no for row_no, _ in grid} - {1}
                cells_by_column[column_name, name.split(".")[0]] += [
                    (path, name, r, grid.get((r, column_no))) for r in row_numbers
                ]
    parsers = {
        "bigint": int,
        "double": float,
        "boolean": lambda text: text.lower() == "true",
        "date": date.fromisoformat,
        "string": str,
    }
    expected = Counter()
    for column, cells in cells_by_column.items():
        dtype = inferred_type([text for *_, text in cells if text]).replace(
            "empty", "string"
        )
        for *source, text in cells:
            values = [
                parse(text) if text and name == dtype else None
                for name, parse in parsers.items()
            ]
            expected[(*source, *column, dtype, *values)] += 1
    assert (
        count_row_tuples(queries.workbooks_to_typed_parquet(spark, data_dir))
        == expected
    )


def test_infers_types_and_detects_schema_drift(spark, data_dir):
    expected = []
    for path, content in read_landed_files(data_dir, EXTRACTS).items():
        header, records = read_csv(content) or ([], [])
        for index, name in enumerate(header):
            values = [record[index] for record in records if record[index]]
            expected.append(
                {
                    "file_path": path,
                    "column_no": index + 1,
                    "dataset": PurePosixPath(path).name.split(".")[0],
                    "column_name": name,
                    "n_values": len(values),
                    "inferred_type": inferred_type(values),
                }
            )
    for _, columns in group_rows(
        expected, lambda row: (row["dataset"], row["column_name"])
    ):
        for column in columns:
            column["drifts"] = (
                len({other["inferred_type"] for other in columns} - {"empty"}) > 1
            )
    assert_same_rows(queries.csv_inferred_types(spark, data_dir), expected)


def test_extract_report_matches_source_files(spark, data_dir):
    expected = []
    for path, content in read_landed_files(data_dir, EXTRACT_PATH_PATTERN).items():
        header, records = read_csv(content) or ([], [])
        selected_indices = [
            i
            for i, name in enumerate(header)
            if not (path.endswith("/store.csv") and name.startswith("Column"))
        ]
        expected.append(
            {
                "file_path": path,
                "dataset": PurePosixPath(path).name.split(".")[0],
                "column_names": [header[i] for i in selected_indices],
                "n_dropped": len(header) - len(selected_indices),
                "n_rows": len(records),
                "n_values": sum(
                    record[i] is not None
                    for record in records
                    for i in selected_indices
                ),
            }
        )
    assert_same_rows(queries.csv_tree_to_parquet(spark, data_dir), expected)


def test_dataset_type_conversion_is_lossless(spark, drop_folder, tmp_path):
    convert_extracts(
        list_files(spark, drop_folder).where(is_included_extract()), str(tmp_path)
    )
    stores_df = spark.read.parquet(str(tmp_path / "parquet/store")).drop(
        "file_path", "record_no", SURPLUS_COLUMN
    )
    assert_same_rows(
        stores_df,
        [
            {"ID": "007", "Column1": None, "OPEN": "2023-02-28", "ACTIVE": True},
            {"ID": "8", "Column1": None, "OPEN": "2023-02-30", "ACTIVE": False},
            {
                "ID": "9223372036854775808",
                "Column1": "kept",
                "OPEN": "2023-01-01",
                "ACTIVE": None,
            },
        ],
    )
    prices_df = spark.read.parquet(str(tmp_path / "parquet/price"))
    assert prices_df.select("N", "P").dtypes == [("N", "bigint"), ("P", "double")]
    parts = [
        read_csv(part.read_bytes()) for part in (tmp_path / "csv/price").glob("*.csv")
    ]
    assert {record[-1] for _, records in parts for record in records} == {
        "a\nb",
        '5" pipe',
        None,
    }


def expected_ledger(files):
    rows = []
    for path, content in files.items():
        if re.fullmatch(ARCHIVES, path):
            kind, tables = "archive", read_archive(content)
            row_counts = tables and [
                len(table[1]) if table else 0 for table in tables.values()
            ]
        elif re.fullmatch(WORKBOOKS, path):
            kind, tables = "workbook", read_workbook(content)
            row_counts = tables and [
                len({row_no for row_no, _ in grid} - {1}) for grid in tables.values()
            ]
        elif re.fullmatch(EXTRACT_PATH_PATTERN, path):
            kind, tables = "csv", read_csv(content)
            row_counts = tables and [len(tables[1])]
        else:
            kind, row_counts = "other", []
        status = (
            "skipped"
            if kind == "other"
            else "unreadable" if row_counts is None else "converted"
        )
        counts = {"n_tables": len(row_counts or []), "n_rows": sum(row_counts or [])}
        rows.append({"file_path": path, "file_kind": kind, "status": status, **counts})
    return rows


def test_ledger(spark, data_dir):
    assert_same_rows(
        queries.convert_landing_files(spark, data_dir),
        expected_ledger(read_landed_files(data_dir)),
    )


def test_table_catalog(spark, data_dir, sheets):
    tables = {
        (path, ""): read_csv(content)
        for path, content in read_landed_files(data_dir, EXTRACT_PATH_PATTERN).items()
    }
    for path, content in read_landed_files(data_dir, ARCHIVES).items():
        tables |= {
            (path, name): table for name, table in (read_archive(content) or {}).items()
        }
    for path, _, name, grid in sheets:
        width = max((column_no for row_no, column_no in grid if row_no == 1), default=0)
        tables[path, name] = [grid.get((1, i + 1)) for i in range(width)], {
            row_no for row_no, _ in grid
        } - {1}
    expected = [
        {
            "file_path": path,
            "table_name": name,
            "header": table[0],
            "n_rows": len(table[1]),
        }
        for (path, name), table in tables.items()
        if table
    ]
    assert_same_rows(queries.landing_table_catalog(spark, data_dir), expected)


def test_interrupted_conversion_resumes_from_last_commit(
    spark, odd_dir, drop_folder, tmp_path, monkeypatch
):
    store = ConversionStore(spark, str(tmp_path / "out"))
    original_write = ledger.BatchTable.write

    def fail_on_second_commit(table, df, batch_id):
        if batch_id == 1:
            raise InterruptedError
        original_write(table, df, batch_id)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ledger.BatchTable, "write", fail_on_second_commit)
        store.run(drop_folder, files_per_commit=7)
    committed_files = read_files_recursively(tmp_path / "out/rows/batch_id=0")
    expected = expected_ledger(read_landed_files(odd_dir))
    for _ in range(2):
        assert_same_rows(
            store.run(drop_folder).drop(*ledger.FILE_VERSION_COLUMNS), expected
        )
        assert store.read("rows").count() == sum(row["n_rows"] for row in expected)
    unreadable_files = [
        (row["file_path"], None) for row in expected if row["status"] == "unreadable"
    ]
    quarantined = count_row_tuples(store.read("quarantine"), "file_path", "table_name")
    assert quarantined == Counter(
        [*unreadable_files, ("archives/bad_checksum.zip", "b.csv")]
    )
    assert (
        read_files_recursively(tmp_path / "out/rows/batch_id=0")
        == committed_files
        != {}
    )
