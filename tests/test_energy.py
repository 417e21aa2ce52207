"""End-to-end medallion pipeline tests covering CSV input, an alternative storage format and mid-pipeline restarts."""

import csv
import re
from collections import Counter, defaultdict

import pytest

from tests.odd_tables import make_fuel_line
from tests.support import (
    assert_same_rows,
    collect_rows,
    run_sql,
    read_table_rows,
    count_row_tuples,
    write_tables,
    write_files,
)
from tidewheel.plans.energy import queries, sql
from tidewheel.plans.energy.conformance import conform_folder
from tidewheel.plans.energy.deliveries import from_folder
from tidewheel.plans.energy.layout import AS_WRITTEN, FIELDS
from tidewheel.plans.energy.medallion import Medallion
from tidewheel.plans.energy.reports import ShareRange, share_of_selected_states
from tidewheel.streaming.queries import stream_energy_ratio

HEADER = ",".join(FIELDS)


@pytest.fixture(scope="module")
def source(sample_dir, tmp_path_factory):
    files = defaultdict(bytes)
    for line in sorted(
        read_table_rows(sample_dir, "energy_lines"), key=lambda line: line["line_no"]
    ):
        files[line["file_name"]] += line["line_text"].encode() + (
            b"\n" if "1" in line["file_name"] else b"\r\n"
        )
    csv_dir = tmp_path_factory.mktemp("csv")
    write_files(csv_dir, files)
    return str(csv_dir)


@pytest.fixture(scope="module")
def layers(spark, source, tmp_path_factory):
    pipeline = Medallion(
        spark,
        str(tmp_path_factory.mktemp("layers")),
        storage_format="orc",
        database="fuel",
    )
    pipeline.run(from_folder(spark, source))
    return pipeline


def test_restart_after_any_layer_produces_same_gold_table(
    spark, sample_dir, source, layers
):
    expected = run_sql(sql.ENERGY_MEDALLION, sample_dir)
    assert_same_rows(spark.table("fuel.electric_share"), expected)
    assert_same_rows(layers.build_gold(), expected)
    layers.build_silver(layers.bronze())
    assert_same_rows(layers.build_gold(), expected)
    assert_same_rows(layers.run(from_folder(spark, source)), expected)
    assert_same_rows(
        layers.bronze_report(), run_sql(sql.ENERGY_BRONZE_LOAD, sample_dir)
    )


def test_bronze_uses_normalized_column_names_from_reference_file(
    spark, sample_dir, layers
):
    names = [
        row["clean_name"]
        for row in run_sql(
            f"{sql.ENERGY_EXEMPLAR_SCHEMA} ORDER BY column_no", sample_dir
        )
    ]
    assert spark.read.orc(f"{layers.root}/bronze").columns == [
        *names,
        AS_WRITTEN,
        "file_name",
    ]


def test_rejected_files_are_quarantined_with_reason(spark, layers):
    reasons = {
        row["reason"]
        for row in collect_rows(spark.read.orc(f"{layers.root}/quarantine"))
    }
    assert reasons == {"96 columns instead of 97", "the last column is not 'year'"}


def test_state_filter_and_share_bounds_are_configurable(spark, sample_dir, layers):
    filtered_df = share_of_selected_states(
        spark.table("fuel.fuel_use"), ["A", "T"], ShareRange(0.4, 0.6)
    )
    predicate = "state[1] NOT IN ('A', 'T') AND percent_electric_consumption BETWEEN 0.4 AND 0.6"
    assert_same_rows(
        filtered_df.drop("position"),
        run_sql(f"{sql.ENERGY_MEDALLION} WHERE {predicate}", sample_dir),
    )


def test_file_table_and_stream_results_match_for_extreme_values_and_any_file_name(
    spark, tmp_path
):
    files = {
        "fuel_2011.csv": [
            make_fuel_line(
                state="BIG", total="2000000000000000000", electric="1000000000000000000"
            ),
            make_fuel_line(state="BIG", total="10", electric="2"),
            make_fuel_line(
                state="TINY",
                total="0.0000000004",
                electric="0.0000000001",
                generated="0.0499999999",
            ),
        ],
        "fuel_2013/a.csv": [
            make_fuel_line(
                state="DEEP",
                total="20000000000000000001",
                electric="2470000000000000000",
            )
        ],
        "fuel_2014/.a/_b.csv": [make_fuel_line(state="HIDDEN", generated="-0.05")],
        "_fuel_2012.csv": [make_fuel_line(year="2022")],
    }
    lines = [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, records in files.items()
        for line_no, text in enumerate([HEADER, *records], start=1)
    ]
    tables_dir = write_tables(tmp_path / "tables", energy_lines=lines)
    write_files(
        tmp_path / "csv",
        {
            name: "\n".join([HEADER, *records]).encode()
            for name, records in files.items()
        },
    )
    pipeline = Medallion(spark, str(tmp_path / "layers"), database="extremes")
    # DEEP's share is just below 0.1235; the difference would be lost in double precision.
    expected = [
        ("BIG", 0.5, 2.0),
        ("TINY", 0.25, 0.0),
        ("DEEP", 0.123, 1.0),
        ("HIDDEN", 0.5, -0.1),
    ]
    share_cols = ["state", "percent_electric_consumption"]
    for gold_df in (
        pipeline.run(from_folder(spark, str(tmp_path / "csv"))),
        queries.energy_medallion(spark, tables_dir),
        queries.energy_ratio_selected_states(spark, tables_dir),
    ):
        assert count_row_tuples(gold_df, *share_cols, "net_generation") == Counter(
            expected
        )
    assert count_row_tuples(
        stream_energy_ratio(spark, tables_dir), *share_cols
    ) == Counter(row[:2] for row in expected)
    for report_df in (
        pipeline.bronze_report(),
        queries.energy_bronze_load(spark, tables_dir),
    ):
        assert count_row_tuples(report_df, "file_name", "n_rows") == Counter(
            zip(files, map(len, files.values()))
        )


def test_infers_schema_from_reference_file_and_quarantines_type_mismatches(
    spark, tmp_path
):
    files = {
        "model.csv": [
            HEADER.replace("plant_id", "Plant (No.)"),
            make_fuel_line(state="7", electric="0.5"),
        ],
        "other.csv": [
            HEADER,
            "",
            make_fuel_line(state="9" * 19, total="1.5"),
            make_fuel_line(state=" 1"),
            make_fuel_line(state="-3"),
        ],
        "narrow.csv": ["a,year", "1,2"],
    }
    write_files(
        tmp_path / "in",
        {name: "\r\n".join(lines).encode() for name, lines in files.items()},
    )
    report_df = conform_folder(spark, str(tmp_path / "in"), "model.csv", str(tmp_path))
    assert count_row_tuples(
        report_df.where("column_no IN (1, 7) AND file_name != 'model.csv'")
    ) == Counter(
        [
            ("other.csv", 1, "plant_no_", "bigint", True, 3, 3, 0, None, 1.0, 1.0),
            ("other.csv", 7, "state", "bigint", False, 3, 1, 2, "9" * 19, -3.0, -3.0),
        ]
    )
    mismatches = [
        ("other.csv", 3, 7, "9" * 19),
        ("other.csv", 3, 92, "1.5"),
        ("other.csv", 4, 7, " 1"),
    ]
    assert count_row_tuples(
        spark.read.parquet(str(tmp_path / "quarantine"))
    ) == Counter(mismatches)
    assert ("plant_no_", "bigint") in spark.read.parquet(str(tmp_path / "typed")).dtypes
    assert (
        collect_rows(
            conform_folder(spark, str(tmp_path / "in"), "narrow.csv", str(tmp_path))
        )
        == []
    )


def test_sample_conformance_report_matches_python_csv_parsing(spark, sample_dir):
    columns = run_sql(f"{sql.ENERGY_EXEMPLAR_SCHEMA} ORDER BY column_no", sample_dir)
    records_by_file = {
        row["file_name"]: []
        for row in run_sql(sql.ENERGY_BRONZE_LOAD, sample_dir)
        if row["accepted"]
    }
    for line in sorted(
        read_table_rows(sample_dir, "energy_lines"), key=lambda line: line["line_no"]
    ):
        if (
            line["file_name"] in records_by_file
            and line["line_no"] > 1
            and line["line_text"]
        ):
            records_by_file[line["file_name"]].append(
                next(csv.reader([line["line_text"]])) + [""] * len(FIELDS)
            )
    patterns = {
        "bigint": "-?[0-9]+",
        "double": r"-?[0-9]+(\.[0-9]+)?",
        "string": "(?s).+",
    }
    expected = Counter()
    for name, records in records_by_file.items():
        for index, dtype in enumerate(column["inferred_type"] for column in columns):
            values = [record[index] for record in records if record[index]]
            mismatches = [
                value for value in values if not re.fullmatch(patterns[dtype], value)
            ]
            numbers = [
                float(value)
                for value in values
                if dtype != "string" and value not in mismatches
            ] or [None]
            counts = len(records), len(values) - len(mismatches), len(mismatches)
            expected[
                (
                    name,
                    index + 1,
                    dtype,
                    *counts,
                    next(iter(mismatches), None),
                    min(numbers),
                    max(numbers),
                )
            ] += 1
    report_df = queries.energy_schema_conformance(spark, sample_dir)
    assert (
        count_row_tuples(report_df.drop("clean_name", "heading_differs"))
        == expected
        != {}
    )
