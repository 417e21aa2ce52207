"""Parse the generated order documents and compare them with the source tables."""

import json
from collections import Counter
from pathlib import Path
from xml.etree.ElementTree import fromstring

import pytest

from tests.support import (
    assert_same_rows,
    read_files_recursively,
    get_physical_plan,
    collect_rows,
    run_sql,
    count_row_tuples,
    write_tables,
)
from tidewheel.operators.nesting import merge_pages
from tidewheel.plans.orders import queries, sql
from tidewheel.plans.orders.daily import DISPLAY_FIELDS, publish_daily_batch
from tidewheel.plans.orders.documents import SECTIONS, OrderTables, publish_documents
from tidewheel.plans.orders.fields import build_nested_pages


def read_json_lines(folder):
    return [
        json.loads(line)
        for part in folder.glob("*.json")
        for line in part.read_bytes().splitlines()
    ]


def test_documents_preserve_all_source_entries(spark, data_dir):
    documents_df = queries.order_documents(spark, data_dir)
    assert_same_rows(
        documents_df.drop("document", "file_path"),
        run_sql(sql.ORDER_DOCUMENT_COUNTS, data_dir),
    )
    roots_by_order = {}
    for row in collect_rows(documents_df):
        root = roots_by_order[row["order_id"]] = fromstring(row["document"])
        assert [child.tag for child in root] == ["header", *SECTIONS]
        assert root.findtext("header/order_no", "") == row["order_no"]
        assert [len(root.find(section)) for section in SECTIONS] == [
            row[f"n_{section}"] for section in SECTIONS
        ]

    def assert_xml_matches_sql(element_path, field_paths, query, columns):
        actual = Counter(
            (order_id, *map(element.findtext, field_paths))
            for order_id, root in roots_by_order.items()
            for element in root.iterfind(element_path)
        )
        rows = [
            row for row in run_sql(query, data_dir) if row["order_id"] in roots_by_order
        ]
        assert actual == Counter(
            (row["order_id"], *[row[name] or None for name in columns]) for row in rows
        )

    assert_xml_matches_sql(
        "measurements/*",
        ["planned/title", "detail/dc_value"],
        sql.ORDER_MEASUREMENTS,
        ["title", "dc_value"],
    )
    assert_xml_matches_sql(
        "buyoffs/*",
        ["planned/code", "detail/status"],
        sql.ORDER_BUYOFFS,
        ["buyoff_type", "buyoff_status"],
    )
    operation_texts_sql = (
        f"FROM ({sql.ORDER_OPERATION_TEXTS}) WHERE oper_spec_id IS NOT NULL"
    )
    assert_xml_matches_sql(
        "operation_texts/*",
        ["planned/oper_no", "detail/note_text"],
        operation_texts_sql,
        ["oper_no", "note_text"],
    )
    first_operations_sql = f"FROM ({sql.ORDER_OPERATIONS}) WHERE is_first"
    assert_xml_matches_sql(
        "header/first_operation",
        ["oper_no", "title"],
        first_operations_sql,
        ["oper_no", "title"],
    )
    lookups_sql = f"SELECT order_id, min(plan_no) AS plan, min(bom_config) AS bom FROM ({sql.ORDER_HEADERS}) GROUP BY 1"
    assert_xml_matches_sql(
        "header", ["plan_no", "bom_config"], lookups_sql, ["plan", "bom"]
    )


def test_rerun_leaves_one_file_per_order_and_reports_skipped_orders(
    spark, odd_dir, tmp_path
):
    tables = OrderTables.read(spark, odd_dir)
    publish_documents(tables, str(tmp_path))
    documents = read_files_recursively(tmp_path / "documents")
    publish_documents(tables, str(tmp_path))
    assert read_files_recursively(tmp_path / "documents") == documents
    manifest = read_json_lines(tmp_path / "manifest")
    orders_by_id = {row["order_id"]: row for row in read_json_lines(tmp_path / "data")}
    assert sorted(row["file_path"] for row in manifest) == sorted(
        f"documents/{name}" for name in documents
    )
    assert_same_rows(
        read_json_lines(tmp_path / "skipped"),
        run_sql(sql.ORDERS_WITHOUT_MEASUREMENTS, odd_dir),
    )
    assert all(
        len(orders_by_id[row["order_id"]][name]) == row[f"n_{name}"]
        for row in manifest
        for name in SECTIONS
    )
    assert (
        orders_by_id[3]["sched_start_date"],
        orders_by_id[3]["actual_start_date"],
    ) == ("2023-03-12", "2023-03-12T02:30:00")


def test_print_layout_has_running_header_on_every_section(spark, data_dir):
    layouts_df = queries.order_print_layout(spark, data_dir)
    assert_same_rows(
        layouts_df.drop("file_path", "file_size"),
        run_sql(sql.ORDER_DOCUMENT_COUNTS, data_dir),
    )
    for row in collect_rows(layouts_df):
        document = Path(row["file_path"].removeprefix("file:")).read_bytes()
        assert len(document) == row["file_size"]
        cover, *sections = fromstring(document).findall("{*}page-sequence")
        for pages in (cover, *sections):
            assert row["order_no"] in pages.findtext(
                "{*}static-content[@flow-name='xsl-region-before']/{*}block"
            )
            assert pages.find(".//{*}page-number") is not None
        n_entries = [len(pages.find(".//{*}table-body")) - 1 for pages in sections]
        assert n_entries == [row[f"n_{section}"] for section in SECTIONS]


def test_daily_batch_uses_first_row_of_each_section(spark, data_dir):
    batch_df = queries.order_documents_daily_batch(spark, data_dir)
    assert_same_rows(
        batch_df.drop("file_path"), run_sql(sql.ORDER_DAILY_VALUES, data_dir)
    )


@pytest.mark.parametrize("batch_size", [0, 4])
def test_daily_batch_writes_order_numbers_and_documents(
    spark, odd_dir, tmp_path, batch_size
):
    tables = OrderTables.read(spark, odd_dir)
    manifest = collect_rows(
        publish_daily_batch(
            tables.orders, tables.specs, tables.records, str(tmp_path), batch_size
        )
    )
    order_numbers = sorted({row["order_no"] for row in collect_rows(tables.orders)})[
        : batch_size or None
    ]
    assert json.loads((tmp_path / "order_numbers.json").read_bytes()) == order_numbers
    assert {row["order_no"] for row in manifest} == set(order_numbers) - {"idle"}
    for row in manifest:
        document = fromstring((tmp_path / row["file_path"]).read_bytes())
        assert [document.findtext(name) for name in DISPLAY_FIELDS] == [
            row[name] or None for name in DISPLAY_FIELDS
        ]


def test_orders_are_paginated_only_above_page_limit(spark, odd_dir):
    expected = run_sql(sql.ORDER_NESTED_RECORDS, odd_dir)
    assert_same_rows(
        queries.order_nested_pages(spark, odd_dir).where("page_no = 1").drop("page_no"),
        expected,
    )
    tables = OrderTables.read(spark, odd_dir)
    pages_df = build_nested_pages(
        tables.orders, tables.specs, tables.records, max_page_rows=3
    )
    assert pages_df.where("order_id = 2").count() > 5
    assert_same_rows(merge_pages(pages_df, ["order_id", "order_no"]), expected)


@pytest.fixture(scope="module")
def hot_dir(tmp_path_factory):
    """Write a skewed dataset in which one order has 1,500 each of item, tool and text specs.

    Item and tool specs have two records each, except the first of each kind, which has none.
    Both kinds also have one orphan record with no matching spec.
    """
    record_kinds = {"ITEM": "USAGE", "TOOL": "TOOL", "ORDER_TEXT": None}
    specs = list(enumerate(kind for _ in range(1500) for kind in record_kinds))
    records = [
        (i, record_kinds[kind]) for i, kind in specs[3:] if record_kinds[kind]
    ] * 2 + [(None, "USAGE"), (-1, "TOOL")]
    return write_tables(
        tmp_path_factory.mktemp("hot"),
        order_specs=[
            {"spec_id": i, "order_id": 1, "kind": kind, "note_text": f"<{i}>"}
            for i, kind in specs
        ],
        order_records=[
            {"record_id": i, "order_id": 1, "spec_id": spec_id, "kind": kind}
            for i, (spec_id, kind) in enumerate(records)
        ],
        work_orders=[
            {"order_id": i, "order_no": "A", "plan_id": 1} for i in range(600)
        ],
        plan_catalog=[
            {"kind": "PLAN", "plan_id": 1, "plan_no": str(i)} for i in range(600)
        ],
    )


@pytest.mark.parametrize(
    "query", [queries.order_items_by_spec, queries.order_tools_by_spec]
)
def test_join_on_spec_avoids_row_explosion_for_skewed_order(spark, hot_dir, query):
    match_counts = count_row_tuples(
        query(spark, hot_dir), "is_planned", "record_id IS NOT NULL"
    )
    assert match_counts == {(True, True): 2 * 1499, (True, False): 1, (False, True): 1}


def test_skewed_order_texts_are_paginated(spark, hot_dir):
    texts = [f"<text>&lt;{i}&gt;</text>" for i in range(2, 4500, 3)]
    expected = [
        (1, "ORDER_TEXT", page_no, len(page), f"<section>{''.join(page)}</section>")
        for page_no, page in [(1, texts[:1000]), (2, texts[1000:])]
    ]
    assert count_row_tuples(queries.order_text_pages(spark, hot_dir)) == Counter(
        expected
    )


def test_skewed_lookup_key_uses_tiled_join(spark, hot_dir):
    headers_df = queries.order_headers(spark, hot_dir)
    assert "_left_tile" in get_physical_plan(headers_df)
    assert (
        headers_df.select("order_id", "plan_no").distinct().count()
        == headers_df.count()
        == 600 * 600
    )
