"""Work order queries over the order tables in a data directory. Output goes to the session's scratch directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewheel.operators.nesting import merge_pages
from tidewheel.plans.orders import fields, sections
from tidewheel.plans.orders.daily import publish_daily_batch
from tidewheel.plans.orders.documents import (
    CATALOG,
    ORDERS,
    RECORDS,
    SECTIONS,
    SPECS,
    OrderTables,
    publish_documents,
)
from tidewheel.plans.orders.printing import publish_print_layouts
from tidewheel.session import materialize, make_scratch_path
from tidewheel.sinks.formats import overwrite_json_lines
from tidewheel.sources.files import with_file_size, with_file_text
from tidewheel.sources.tables import read_json, read_table

DOCUMENT_COLUMNS = ["order_no", "order_id", *(f"n_{section}" for section in SECTIONS)]
PRINTED_AT = datetime(2024, 7, 1)
DATABASE_READERS = 4
HEADER_QUERY = (
    'SELECT "order_id", "order_no", "plan_id", "plan_title", "order_status", "order_qty", '
    '"sched_start_date", "actual_start_date", "actual_end_date" FROM work_orders'
)


def order_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's header with its plan number and bill-of-materials configuration."""
    return sections.headers(*_read(spark, data_dir, ORDERS, CATALOG))


def order_serials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's units, ranked by lot and serial number."""
    return sections.extract_serials(*_read(spark, data_dir, RECORDS))


def order_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each order's steps in execution order and flag the first step."""
    return sections.operations(*_read(spark, data_dir, SPECS))


def order_operation_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join steps with their instruction texts."""
    return sections.operation_texts(*_read(spark, data_dir, SPECS))


def order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order with its used components and planned items."""
    return sections.items(*_read(spark, data_dir, ORDERS, SPECS, RECORDS))


def order_items_by_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join planned items with used components by spec, including unplanned components."""
    return sections.join_items_by_spec(*_read(spark, data_dir, SPECS, RECORDS))


def order_item_serials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each installed component with its as-built lot and serial number."""
    return sections.join_item_serials(*_read(spark, data_dir, RECORDS))


def order_tools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each planned tool with all tools assigned to its order, numbering rows in step order."""
    return sections.tools(*_read(spark, data_dir, SPECS, RECORDS))


def order_tools_by_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join planned tools with assigned tools by spec, including unplanned tools."""
    return sections.join_tools_by_spec(*_read(spark, data_dir, SPECS, RECORDS))


def order_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return measurements with their specifications and limits."""
    return sections.measurements(*_read(spark, data_dir, SPECS, RECORDS))


def measurement_limit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each specification's measurements against its limits."""
    return sections.summarize_measurements(*_read(spark, data_dir, SPECS, RECORDS))


def order_buyoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each planned sign-off with its recorded sign-offs."""
    return sections.buyoffs(*_read(spark, data_dir, SPECS, RECORDS))


def orders_without_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order numbers excluded from document generation because they have no measurements."""
    return sections.filter_unmeasured_orders(
        sections.order_numbers(*_read(spark, data_dir, ORDERS, RECORDS))
    )


def order_header_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled document header fields from each order and its first operation."""
    return fields.extract_header_fields(*_read(spark, data_dir, ORDERS, SPECS))


def order_section_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot planned tools, sign-offs and measurements into label/value rows, dropping empty and zero values."""
    return fields.extract_section_fields(*_read(spark, data_dir, SPECS))


def order_text_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each order's instructions as one escaped XML section per text kind."""
    return fields.build_text_sections(*_read(spark, data_dir, SPECS))


def order_text_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each order's instructions as size-limited, escaped XML sections, paginating large orders."""
    return fields.build_text_pages(*_read(spark, data_dir, SPECS))


def order_nested_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders and their child rows as size-limited nested JSON records, paginating large orders."""
    pages = fields.build_nested_pages(*_read(spark, data_dir, ORDERS, SPECS, RECORDS))
    path = make_scratch_path(spark, "nested-orders")
    overwrite_json_lines(pages, path)
    return read_json(spark, path, pages.schema)


def order_nested_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the pages read back from JSON into one nested record per order with all its child rows."""
    return merge_pages(order_nested_pages(spark, data_dir), ["order_id", "order_no"])


def order_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one XML document per order number with measurements, and return its content and entry counts."""
    output_dir = make_scratch_path(spark, "order-documents")
    manifest = publish_documents(OrderTables.read(spark, data_dir), output_dir)
    return with_file_text(manifest, output_dir, "document").select(
        *DOCUMENT_COLUMNS, "document", "file_path"
    )


def order_print_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write order documents as paginated XSL-FO with a running header, and return entry counts and file sizes."""
    output_dir = make_scratch_path(spark, "order-prints")
    manifest = with_file_size(
        publish_print_layouts(
            OrderTables.read(spark, data_dir), output_dir, PRINTED_AT
        ),
        output_dir,
    )
    full_path = F.concat(F.lit(f"{output_dir}/"), "file_path").alias("file_path")
    return manifest.select(*DOCUMENT_COLUMNS, full_path, "file_size")


def order_documents_daily_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily summary documents for the first 100 order numbers and return their field values."""
    output_dir = make_scratch_path(spark, "daily-documents")
    return publish_daily_batch(
        *_read(spark, data_dir, ORDERS, SPECS, RECORDS), output_dir
    )


def _read(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]
