from datetime import date

import pytest

from tests.support import read_files_recursively, collect_rows, run_sql
from tidewheel.errors import DataQualityError
from tidewheel.plans.budget import sql
from tidewheel.plans.budget.averages import FORECAST
from tidewheel.plans.budget.extract import build_extract, export_extract
from tidewheel.plans.budget.queries import BUDGET_RUN_DATE, YEAR_END_RUN_DATE
from tidewheel.sources.tables import read_table

CSV_HEADER = "corp,store,dept,bud_sls_amt,yr_per\n"


def tables(spark, folder):
    return read_table(spark, folder, "category_budget"), read_table(
        spark, folder, "fiscal_days"
    )


def test_each_run_overwrites_all_three_outputs(
    spark, sample_dir, tmp_path, unmerged_partitions
):
    export_extract(*tables(spark, sample_dir), str(tmp_path), BUDGET_RUN_DATE)
    exported = export_extract(
        *tables(spark, sample_dir), str(tmp_path), YEAR_END_RUN_DATE, FORECAST
    )
    expected = run_sql(f"{sql.FORECAST_EXTRACT_YEAR_END} ORDER BY line_no", sample_dir)
    expected_text = "".join(f"{row['line_text']}\n" for row in expected)
    expected_csv_body = "".join(
        ",".join(row[name] or "" for name in CSV_HEADER.strip().split(",")) + "\n"
        for row in expected
    )
    assert (tmp_path / "extract.txt").read_text() == expected_text
    assert (tmp_path / "extract.csv").read_text() == CSV_HEADER + expected_csv_body
    assert exported.count() == len(expected)

    assert (
        collect_rows(
            export_extract(*tables(spark, sample_dir), str(tmp_path), date(1999, 1, 1))
        )
        == []
    )
    assert (
        (tmp_path / "extract.txt").read_text(),
        (tmp_path / "extract.csv").read_text(),
    ) == ("", CSV_HEADER)


def test_strict_mode_rejects_nulls_and_overflow_but_allows_negative_amounts(
    spark, odd_dir, tmp_path
):
    plans, calendar = tables(spark, odd_dir)
    with pytest.raises(DataQualityError):
        export_extract(plans, calendar, str(tmp_path), BUDGET_RUN_DATE, strict=True)
    assert not read_files_recursively(tmp_path)
    valid_plans = plans.where("dept_store_nbr = 12345678").distinct()
    [line] = collect_rows(
        build_extract(valid_plans, calendar, BUDGET_RUN_DATE, strict=True)
    )
    assert line["line_text"] == "001,2345,678,00000150,202311"
