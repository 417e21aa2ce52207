"""Read ``.xlsx`` worksheets as rows of raw cell values."""

import posixpath
from collections.abc import Iterator
from functools import reduce
from typing import Any, BinaryIO, NoReturn
from xml.etree.ElementTree import Element, ParseError, iterparse
from zipfile import ZipFile

from pyspark.sql import DataFrame

from tidewheel.errors import DamagedFileError
from tidewheel.sources.files import FileSet
from tidewheel.sources.zips import ZipMemberStream, open_zip

SHEET_ROW_COLUMNS = (
    "sheet_no int, sheet_name string, row_no bigint, cells array<string>"
)
ROWS_PER_BATCH = 50_000
# Worksheet size limits of the XLSX format.
MAX_ROWS, MAX_COLUMNS = 1_048_576, 16_384


def read_sheet_rows(workbooks: FileSet) -> DataFrame:
    """Materialize one row per non-empty worksheet row, with ``cells`` from column A to the last non-empty cell.

    Strings are returned in full, numbers and dates as their raw stored values, and formulas as their cached results.
    Each sheet also produces one row with a null ``row_no`` so that empty sheets are included. An unreadable
    workbook produces only a row with ``error`` set.
    """
    return workbooks.parse(_read_workbook, SHEET_ROW_COLUMNS, ROWS_PER_BATCH)


class _RequiredLookup(dict):
    """A dict of workbook parts, attributes or shared strings that raises ``DamagedFileError`` on a missing key."""

    def __missing__(self, key: object) -> NoReturn:
        raise DamagedFileError(f"The workbook lacks {key!r}")


def _read_workbook(stream: BinaryIO) -> Iterator[dict[str, Any]]:
    with open_zip(stream) as package:
        workbook_path = _read_relationships(package, "")["officeDocument"]
        parts = _read_relationships(package, workbook_path)
        strings_path = parts.get("sharedStrings")
        shared_strings = _RequiredLookup(
            enumerate(
                map(_extract_rich_text, _iter_elements(package, strings_path, "si"))
                if strings_path
                else []
            )
        )
        for sheet_no, sheet_element in enumerate(
            _iter_elements(package, workbook_path, "sheet"), start=1
        ):
            attributes = _get_attributes(sheet_element)
            sheet = {"sheet_no": sheet_no, "sheet_name": attributes["name"]}
            yield sheet
            row_no = 0
            for row in _iter_elements(package, parts[attributes["id"]], "row"):
                row_no = _validate_bounds(
                    _parse_int(row.get("r", str(row_no + 1))), MAX_ROWS
                )
                if cells := _cells(row, shared_strings):
                    yield {**sheet, "row_no": row_no, "cells": cells}


def _read_relationships(package: ZipFile, part: str) -> dict[str, str]:
    """Return the target paths of the relationships of ``part``, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part)
    targets = _RequiredLookup()
    for rel in map(
        _get_attributes,
        _iter_elements(
            package, posixpath.join(folder, "_rels", f"{name}.rels"), "Relationship"
        ),
    ):
        target = posixpath.normpath(posixpath.join(folder, rel["Target"])).lstrip("/")
        targets[rel["Id"]] = targets[posixpath.basename(rel["Type"])] = target
    return targets


def _iter_elements(package: ZipFile, part: str, local_name: str) -> Iterator[Element]:
    """Stream the XML elements matching ``local_name``, clearing each one after it is consumed."""
    try:
        for _, element in iterparse(ZipMemberStream(package, part)):
            if _get_local_name(element.tag) == local_name:
                yield element
                element.clear()
    # The XML parser raises LookupError or ValueError for unknown or unsupported encodings.
    except (ParseError, LookupError, ValueError) as exc:
        raise DamagedFileError(f"{part} is not XML: {exc}") from exc


def _cells(row: Element, shared_strings: dict[int, str]) -> list[str | None]:
    values, column_no = {}, 0
    for cell in row.iterfind("{*}c"):
        column_letters = cell.get("r", "").rstrip("0123456789")
        parsed_column_no = reduce(
            lambda acc, letter: acc * 26 + ord(letter) - ord("A") + 1, column_letters, 0
        )
        column_no = _validate_bounds(parsed_column_no or column_no + 1, MAX_COLUMNS)
        if cell.get("t") == "inlineStr":
            value = "".join(map(_extract_rich_text, cell.iterfind("{*}is")))
        else:
            value = cell.findtext("{*}v")
            if value and cell.get("t") == "s":
                value = shared_strings[_parse_int(value)]
        if value:
            values[column_no] = value
    return [values.get(index) for index in range(1, max(values, default=0) + 1)]


def _extract_rich_text(item: Element) -> str:
    """Concatenate the plain text and rich text runs of a string item, excluding phonetic hints."""
    return "".join(
        node.text or ""
        for node in (*item.iterfind("{*}t"), *item.iterfind("{*}r/{*}t"))
    )


def _get_attributes(element: Element) -> dict[str, str]:
    return _RequiredLookup(
        {_get_local_name(name): value for name, value in element.items()}
    )


def _parse_int(text: str) -> int:
    try:
        return int(text)
    except ValueError as exc:
        raise DamagedFileError(str(exc)) from exc


def _validate_bounds(number: int, limit: int) -> int:
    if not 1 <= number <= limit:
        raise DamagedFileError(f"Row or column {number} lies outside a sheet")
    return number


def _get_local_name(name: str) -> str:
    return name.rpartition("}")[2]
