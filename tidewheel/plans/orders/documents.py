"""Generate one XML document per work order.

Each section entry is a row. Rows are rendered in parallel and streamed to their order's file, so no
document is built in memory.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewheel.functions.markup import xml_element, xml_leaf_elements
from tidewheel.functions.paths import safe_file_name
from tidewheel.operators.columns import with_iso_times
from tidewheel.operators.nesting import nest_in_pages
from tidewheel.operators.tiling import tiled_join
from tidewheel.plans.orders.sections import (
    BOM,
    get_first_operations,
    select_by_kind,
    order_numbers,
    filter_unmeasured_orders,
)
from tidewheel.session import materialize, run_concurrently, scratch_scope
from tidewheel.sinks.files import write_documents, write_manifest
from tidewheel.sinks.formats import overwrite_json_lines
from tidewheel.sources.tables import read_table

ORDERS = "work_orders"
CATALOG = "plan_catalog"
SPECS = "order_specs"
RECORDS = "order_records"
XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8"?>\n'

# Maps each section, in document order, to the kind of spec it contains.
SECTIONS = {
    "order_texts": "ORDER_TEXT",
    "operation_texts": "OPER",
    "tools": "TOOL",
    "buyoffs": "BUYOFF",
    "measurements": "DAT_COL",
}
HEADER_FIELDS = [
    "order_no",
    "order_id",
    "plan_title",
    "part_no",
    "order_status",
    "order_qty",
    "plan_no",
    "bom_config",
    "sched_start_date",
    "actual_start_date",
    "actual_end_date",
]
OPERATION_FIELDS = ["oper_no", "step_no", "code", "title"]
PLANNED_FIELDS = [
    *OPERATION_FIELDS,
    "note_text",
    "qty",
    "lower_limit",
    "target_value",
    "upper_limit",
]
TEXT_FIELDS = ["code", "title", "note_text"]
RECORD_FIELDS = [
    "code",
    "qty",
    "status",
    "dc_value",
    "remarks",
    "updt_userid",
    "time_stamp",
]
ENTRY_ORDER = ["section_no", "spec_id", "detail_id"]


@dataclass(frozen=True)
class OrderTables:
    """Source tables: order headers, plan and bill-of-materials lookups, planned specs and execution records."""

    orders: DataFrame
    catalog: DataFrame
    specs: DataFrame
    records: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "OrderTables":
        return cls(
            *[
                read_table(spark, data_dir, name)
                for name in (ORDERS, CATALOG, SPECS, RECORDS)
            ]
        )


@dataclass(frozen=True)
class DocumentData:
    """Data needed to render the documents.

    ``headers`` has one row per document. ``entries`` has one row per entry: the ``planned`` spec with one
    ``detail``, which is a matching instruction or execution record, or null. ``skipped`` lists the order numbers
    that have no measurements.
    """

    headers: DataFrame
    entries: DataFrame
    skipped: DataFrame

    def counts(self) -> DataFrame:
        """Return the number of entries per section for each document's order."""
        count_exprs = [
            F.count_if(F.col("section_no") == section_no).alias(f"n_{name}")
            for section_no, name in enumerate(SECTIONS)
        ]
        counts = self.entries.groupBy("order_id").agg(*count_exprs)
        return (
            self.headers.select("order_no", "order_id")
            .join(counts, "order_id", "left")
            .fillna(0)
        )


def build_document_path(extension: str) -> Column:
    """Build a path relative to the output directory, sanitizing ``order_no`` since it may contain any character."""
    return F.concat(
        F.lit("documents/"), safe_file_name(F.col("order_no")), F.lit(f".{extension}")
    )


def extract_documents(tables: OrderTables) -> DocumentData:
    """Select the first measured order for each order number and extract all its sections."""
    order_numbers_df = materialize(
        order_numbers(tables.orders, tables.records), "order-numbers"
    )
    selected_ids = order_numbers_df.selectExpr("measured_order_id AS order_id")
    orders, specs = (
        df.join(selected_ids, "order_id", "left_semi")
        for df in (tables.orders, tables.specs)
    )
    headers, entries = run_concurrently(
        order_numbers_df.sparkSession,
        [
            lambda: materialize(
                _build_headers(orders, tables.catalog, tables.specs), "document-headers"
            ),
            lambda: materialize(_build_entries(specs, tables), "document-entries"),
        ],
    )
    return DocumentData(headers, entries, filter_unmeasured_orders(order_numbers_df))


def publish_documents(tables: OrderTables, target: str) -> DataFrame:
    """Write the XML ``documents``, plus their ``data``, the ``skipped`` order numbers and a ``manifest`` as JSON.

    Returns the manifest, which is written last so that it lists only complete files.
    """
    spark = tables.orders.sparkSession
    with scratch_scope(spark):
        data = extract_documents(tables)
        run_concurrently(
            spark,
            [
                lambda: write_sections(
                    data,
                    target,
                    build_document_path("xml"),
                    _build_section_delimiters(),
                    _render_entry_xml(data.entries),
                ),
                lambda: overwrite_json_lines(_nest_entries(data), f"{target}/data"),
                lambda: overwrite_json_lines(data.skipped, f"{target}/skipped"),
            ],
        )
        return write_manifest(
            data.counts().withColumn("file_path", build_document_path("xml")), target
        )


def write_sections(
    data: DocumentData,
    target: str,
    file_path: Column,
    delimiters: Sequence[Column],
    entry_text: Column,
) -> None:
    """Write one file per header, alternating delimiters with each section's entries.

    ``file_path`` and ``delimiters`` are evaluated on the header row. There must be one more delimiter than sections.
    """
    files = data.headers.withColumn("file_path", file_path)
    delimiter_rows = files.select(
        "file_path", F.posexplode(F.array(*delimiters)).alias("section_no", "text")
    )
    salted_entries = data.entries.withColumn("lot", F.xxhash64(*ENTRY_ORDER))
    entries = tiled_join(
        salted_entries,
        files.select("order_id", "file_path"),
        ["order_id"],
        "inner",
        "lot",
        "order_id",
    )
    fragments = delimiter_rows.unionByName(entries, allowMissingColumns=True)
    write_documents(fragments, target, ENTRY_ORDER, F.coalesce("text", entry_text))


def _build_headers(
    orders: DataFrame, catalog: DataFrame, specs: DataFrame
) -> DataFrame:
    """Build one header row per order. Duplicate lookup keys resolve to their minimum value."""
    plans = (
        select_by_kind(catalog, "PLAN")
        .groupBy("plan_id")
        .agg(F.min("plan_no").alias("plan_no"))
    )
    bom_configs = (
        select_by_kind(catalog, "BOM")
        .groupBy(*BOM)
        .agg(F.min("bom_config").alias("bom_config"))
    )
    first_operations = get_first_operations(specs).select(
        "order_id", F.struct(*OPERATION_FIELDS).alias("first_operation")
    )
    joined_df = (
        orders.join(plans, "plan_id", "left")
        .join(bom_configs, BOM, "left")
        .join(first_operations, "order_id", "left")
    )
    return with_iso_times(joined_df).select(*HEADER_FIELDS, "first_operation")


def _build_entries(selected_specs: DataFrame, tables: OrderTables) -> DataFrame:
    """Build all five sections in one join: steps to texts on the step keys, other specs to records on ``spec_id``."""
    join_keys = ["order_id", "kind", "link", "sublink"]
    kinds = list(SECTIONS.values())
    planned_specs = selected_specs.where(F.col("kind").isin(kinds)).selectExpr(
        "order_id",
        "kind",
        "IF(kind = 'OPER', oper_key, spec_id) AS link",
        "IF(kind = 'OPER', step_key, 0) AS sublink",
        "spec_id",
        f"struct({', '.join(PLANNED_FIELDS)}) AS planned",
    )
    step_key_exprs = [
        "'OPER' AS kind",
        "oper_key AS link",
        "step_key AS sublink",
        "spec_id AS detail_id",
    ]
    texts = select_by_kind(
        tables.specs, "OPER_TEXT", "order_id", *step_key_exprs, *TEXT_FIELDS
    )
    records = with_iso_times(
        tables.records.where("kind IN ('TOOL', 'BUYOFF', 'DAT_COL')")
    ).selectExpr(
        "order_id",
        "kind",
        "spec_id AS link",
        "0L AS sublink",
        "record_id AS detail_id",
        *RECORD_FIELDS,
    )
    detail = F.struct(*dict.fromkeys([*TEXT_FIELDS, *RECORD_FIELDS])).alias("detail")
    details = texts.unionByName(records, allowMissingColumns=True).select(
        *join_keys, "detail_id", detail
    )
    section_no = (
        (F.array_position(F.lit(kinds), F.col("kind")) - 1)
        .cast("int")
        .alias("section_no")
    )
    joined_df = tiled_join(
        planned_specs, details, join_keys, "left", "spec_id", "detail_id"
    )
    return joined_df.select(
        "order_id", section_no, "spec_id", "detail_id", "planned", "detail"
    )


def _nest_entries(data: DocumentData) -> DataFrame:
    entry = F.struct("spec_id", "planned", "detail_id", "detail")
    element_exprs = {
        name: F.when(F.col("section_no") == section_no, entry)
        for section_no, name in enumerate(SECTIONS)
    }
    rows = data.entries.unionByName(
        data.headers.select("order_id"), allowMissingColumns=True
    )
    return data.headers.join(
        nest_in_pages(rows, ["order_id"], ENTRY_ORDER, element_exprs), "order_id"
    )


def _build_section_delimiters() -> list[Column]:
    first_operation = _render_record_xml("first_operation", OPERATION_FIELDS)
    header = xml_element("header", xml_leaf_elements(HEADER_FIELDS), first_operation)
    section_names = list(SECTIONS)
    opening = F.concat(
        F.lit(f"{XML_DECLARATION}<work_order>\n"),
        header,
        F.lit(f"\n<{section_names[0]}>"),
    )
    separators = [
        F.lit(f"</{prev_name}>\n<{next_name}>")
        for prev_name, next_name in zip(section_names, section_names[1:])
    ]
    return [opening, *separators, F.lit(f"</{section_names[-1]}>\n</work_order>\n")]


def _render_entry_xml(entries: DataFrame) -> Column:
    child_elements = [
        _render_record_xml(column, entries.schema[column].dataType.names)
        for column in ("planned", "detail")
    ]
    return xml_element("entry", *child_elements)


def _render_record_xml(column: str, fields: Sequence[str]) -> Column:
    return F.when(
        F.isnotnull(column),
        xml_element(column, xml_leaf_elements([f"{column}.{name}" for name in fields])),
    )
