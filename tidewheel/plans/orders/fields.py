"""Transform orders into the labelled fields and nested records that templates consume."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewheel.functions.markup import xml_element, escape_markup
from tidewheel.functions.records import (
    default_label,
    drop_empty_fields,
    merge_records,
    number_field,
    text_field,
    text_record,
)
from tidewheel.operators.columns import with_iso_times
from tidewheel.operators.nesting import MAX_PAGE_ROWS, merge_pages, nest_in_pages
from tidewheel.plans.orders.sections import get_first_operations

TEXT_SECTION_KEY = ["order_id", "kind"]

# Column labels for each part of a document, in display order. None derives the label from the column name.
HEADER_LABELS = {
    "order_no": None,
    "plan_title": "Order Title",
    "order_qty": None,
    "order_status": None,
    "sched_start_date": None,
    "actual_start_date": None,
    "alt_count": "Alterations",
}
OPERATION_LABELS = {
    "oper_no": None,
    "title": "Oper Title",
    "actual_start_date": None,
    "alt_count": "Alterations",
}
SPEC_LABELS = {
    "TOOL": {
        "code": "Tool No",
        "qty": None,
        "title": "Tool Title",
        "alt_count": "Alterations",
    },
    "BUYOFF": {
        "code": "Buyoff Type",
        "title": "Buyoff Cert",
        "alt_count": "Alterations",
    },
    "DAT_COL": {
        "title": "Data Collection Title",
        "code": "UOM",
        "lower_limit": None,
        "target_value": None,
        "upper_limit": None,
        "alt_count": "Alterations",
    },
}

# Maps each array column of a nested record to its (row kind, struct fields).
NESTED_SPECS = {
    "texts": ("ORDER_TEXT", ["spec_id", "note_text"]),
    "operations": ("OPER", ["spec_id", "oper_no", "step_no", "title"]),
    "tools": ("TOOL", ["spec_id", "code", "title"]),
}
NESTED_RECORDS = {
    "buyoffs": ("BUYOFF", ["record_id", "spec_id", "status"]),
    "measurements": ("DAT_COL", ["record_id", "spec_id", "dc_value"]),
}


def spec_place() -> Column:
    """Return the sort key for specs of one kind: steps in execution order, tools by step, all others by ID."""

    def build_nulls_last_keys(kind: str, column: str) -> list[Column]:
        value = F.when(F.col("kind") == kind, F.col(column))
        return [value.isNull(), value]

    step_no = F.when(F.col("kind") == "OPER", F.coalesce("step_no", F.lit(0)))
    execution_order = [
        *build_nulls_last_keys("OPER", "oper_no"),
        *build_nulls_last_keys("OPER", "exe_order"),
        step_no,
    ]
    return F.struct(
        *execution_order,
        *build_nulls_last_keys("TOOL", "oper_key"),
        *build_nulls_last_keys("TOOL", "step_key"),
        "spec_id"
    )


def extract_header_fields(orders: DataFrame, specs: DataFrame) -> DataFrame:
    """Return one row per order and header label. The first operation's fields take precedence, even when null."""

    def select_labelled_record(
        df: DataFrame, labels: dict[str, str | None], output_column: str
    ) -> DataFrame:
        values = {
            label or default_label(column): F.col(column)
            for column, label in labels.items()
        }
        return with_iso_times(df).select(
            "order_id", text_record(values).alias(output_column)
        )

    first_operations = select_labelled_record(
        get_first_operations(specs), OPERATION_LABELS, "operation"
    )
    return (
        select_labelled_record(orders, HEADER_LABELS, "header")
        .join(first_operations, "order_id", "left")
        .select(
            "order_id", F.inline(merge_records(F.col("header"), F.col("operation")))
        )
        .selectExpr("order_id", "label", "text_value AS field_value")
    )


def extract_section_fields(specs: DataFrame, drop_zeros: bool = True) -> DataFrame:
    """Return one row per non-empty field of each planned tool, buyoff and measurement, numbered within its spec."""
    column_types = dict(specs.dtypes)

    def build_field(column: str, label: str | None) -> Column:
        field_builder = text_field if column_types[column] == "string" else number_field
        return field_builder(label or default_label(column), F.col(column))

    field_arrays = [
        F.when(
            F.col("kind") == kind,
            F.array(*[build_field(column, label) for column, label in labels.items()]),
        )
        for kind, labels in SPEC_LABELS.items()
    ]
    non_empty_fields = F.posexplode(
        drop_empty_fields(F.coalesce(*field_arrays), drop_zeros)
    ).alias("place", "field")
    return (
        specs.where(F.col("kind").isin(*SPEC_LABELS))
        .select("spec_id", "order_id", "kind", non_empty_fields)
        .selectExpr("spec_id", "place + 1 AS position", "order_id", "kind", "field.*")
    )


def build_nested_pages(
    orders: DataFrame,
    specs: DataFrame,
    records: DataFrame,
    max_page_rows: int = MAX_PAGE_ROWS,
) -> DataFrame:
    """Nest each order's child rows into sorted arrays. Very large orders are paginated by ``page_no``."""

    def select_child_structs(
        df: DataFrame,
        array_definitions: dict[str, tuple[str, list[str]]],
        sort_key: Column,
    ) -> DataFrame:
        kind = F.col("kind")
        structs = [
            F.when(kind == child_kind, F.struct(*columns)).alias(name)
            for name, (child_kind, columns) in array_definitions.items()
        ]
        return df.where(
            kind.isin([child_kind for child_kind, _ in array_definitions.values()])
        ).select("order_id", sort_key, *structs)

    # Add a row for each order header so that an order without children still gets a page.
    children = (
        select_child_structs(specs, NESTED_SPECS, spec_place().alias("spec_place"))
        .unionByName(
            select_child_structs(records, NESTED_RECORDS, F.col("record_id")),
            allowMissingColumns=True,
        )
        .unionByName(orders.select("order_id"), allowMissingColumns=True)
    )
    element_exprs = {name: F.col(name) for name in [*NESTED_SPECS, *NESTED_RECORDS]}
    pages = nest_in_pages(
        children,
        ["order_id"],
        ["record_id", "spec_place"],
        element_exprs,
        max_page_rows,
    )
    return orders.select("order_id", "order_no").join(pages, "order_id")


def build_text_sections(specs: DataFrame) -> DataFrame:
    """Render instructions as one XML section per order and kind, with markup characters escaped."""
    return _render_sections(
        merge_pages(_paginate_texts(specs, MAX_PAGE_ROWS), TEXT_SECTION_KEY)
    )


def build_text_pages(specs: DataFrame, max_page_rows: int = MAX_PAGE_ROWS) -> DataFrame:
    """Render instructions as paginated XML sections, for orders with too much text for a single value."""
    return _render_sections(_paginate_texts(specs, max_page_rows))


def _paginate_texts(specs: DataFrame, max_page_rows: int) -> DataFrame:
    texts = specs.where("kind IN ('ORDER_TEXT', 'OPER_TEXT') AND note_text != ''")
    texts = texts.select(
        *TEXT_SECTION_KEY,
        "spec_id",
        xml_element("text", escape_markup(F.col("note_text"))).alias("xml")
    )
    return nest_in_pages(
        texts, TEXT_SECTION_KEY, ["spec_id"], {"texts": F.col("xml")}, max_page_rows
    )


def _render_sections(nested_df: DataFrame) -> DataFrame:
    section_columns = {
        "n_texts": F.array_size("texts").cast("bigint"),
        "section_xml": xml_element("section", F.col("texts")),
    }
    return nested_df.withColumns(section_columns).drop("texts")
