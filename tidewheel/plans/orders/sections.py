"""Transformations that extract each work order section for all orders at once.

``specs`` holds planned work and ``records`` holds execution records; ``kind`` is the row type discriminator. Both
can be heavily skewed by order, so row numbering and many-to-many joins use skew-aware operators.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewheel.functions.numbers import parse_number
from tidewheel.operators.columns import with_iso_times
from tidewheel.operators.ranking import first_per_key, nulls_last, with_row_number
from tidewheel.operators.tiling import tiled_join
from tidewheel.session import materialize

STEP_KEY = ["order_id", "oper_key", "step_key"]
SPEC_KEY = ["order_id", "spec_id"]
BOM = ["bom_no", "mfg_bom_chg"]


def select_by_kind(df: DataFrame, kind: str, *columns: str) -> DataFrame:
    """Filter by ``kind`` and select the given SQL expressions, or all columns if none are given."""
    return df.where(F.col("kind") == kind).selectExpr(*columns or ["*"])


def get_step_sort_keys() -> list[Column]:
    """Return the sort keys that put steps in execution order."""
    return [
        *nulls_last("oper_no", "exe_order"),
        F.coalesce("step_no", F.lit(0)),
        F.col("spec_id"),
    ]


def get_first_operations(specs: DataFrame) -> DataFrame:
    """Return the first step of each order. Orders without steps are omitted."""
    return first_per_key(
        select_by_kind(specs, "OPER"), ["order_id"], get_step_sort_keys()
    )


def headers(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return orders with plan number, BOM configuration and ISO dates. Multiple lookup matches yield multiple rows."""
    plans = select_by_kind(catalog, "PLAN", "plan_id", "plan_no")
    configurations = select_by_kind(catalog, "BOM", *BOM, "bom_config")
    with_plans = tiled_join(orders, plans, ["plan_id"], "left", "order_id", "plan_no")
    with_configurations = tiled_join(
        with_plans, configurations, BOM, "left", "order_id", "bom_config"
    )
    return with_iso_times(with_configurations).selectExpr(
        "order_id",
        "order_no",
        "plan_title AS order_title",
        "part_no",
        "order_status",
        "order_qty",
        "plan_no",
        "bom_config",
        "sched_start_date AS sched_start",
        "actual_start_date AS actual_start",
        "actual_end_date AS actual_end",
    )


def extract_serials(records: DataFrame) -> DataFrame:
    """Return each order's units, ranked by lot and serial number."""
    units = select_by_kind(
        records,
        "SERIAL",
        "record_id",
        "order_id",
        "code AS item_no",
        "lot_no",
        "serial_no",
        "status",
    )
    numbered = with_row_number(
        units, "position", nulls_last("lot_no", "serial_no", "record_id"), ["order_id"]
    )
    return numbered.selectExpr(
        "record_id",
        "order_id",
        "int(position) AS position",
        "item_no",
        "lot_no",
        "serial_no",
        "status",
    )


def operations(specs: DataFrame) -> DataFrame:
    """Return each order's steps, numbered in execution order."""
    detail_columns = ["oper_no", "exe_order", "step_no", "title"]
    steps = select_by_kind(
        specs, "OPER", "spec_id", "order_id", *detail_columns, "code AS work_center"
    )
    return with_row_number(
        steps, "place", get_step_sort_keys(), ["order_id"]
    ).selectExpr(
        "spec_id",
        "order_id",
        "int(place) AS position",
        "place = 1 AS is_first",
        *detail_columns,
        "work_center",
    )


def operation_texts(specs: DataFrame) -> DataFrame:
    """Full outer join steps with their instruction texts."""
    steps = select_by_kind(
        specs, "OPER", *STEP_KEY, "spec_id AS oper_spec_id", "oper_no", "step_no"
    )
    texts = select_by_kind(
        specs,
        "OPER_TEXT",
        *STEP_KEY,
        "spec_id AS text_spec_id",
        "code AS text_type",
        "note_text",
    )
    joined = tiled_join(steps, texts, STEP_KEY, "full", "oper_spec_id", "text_spec_id")
    return joined.select(
        "oper_spec_id",
        "text_spec_id",
        *STEP_KEY,
        "oper_no",
        "step_no",
        "text_type",
        "note_text",
    )


def items(orders: DataFrame, specs: DataFrame, records: DataFrame) -> DataFrame:
    """Return each order with every combination of its used components and planned items."""
    planned = select_by_kind(
        specs,
        "ITEM",
        *SPEC_KEY,
        "code AS planned_part_no",
        "title AS part_title",
        "qty AS planned_qty",
    )
    used = select_by_kind(
        records,
        "USAGE",
        "order_id",
        "record_id",
        "code AS used_part_no",
        "status AS part_action",
    )
    order_keys = orders.select("order_id", "order_no")
    with_items = tiled_join(
        order_keys, planned, ["order_id"], "left", "order_id", "spec_id"
    )
    return tiled_join(
        with_items, used, ["order_id"], "left", "spec_id", "record_id"
    ).select(
        "order_id",
        "record_id",
        "spec_id",
        "order_no",
        *used.columns[2:],
        *planned.columns[2:],
    )


def join_items_by_spec(specs: DataFrame, records: DataFrame) -> DataFrame:
    """Join planned items with used components by spec, so the row count per order grows only linearly.

    The full outer join keeps unused items and unplanned components.
    """
    planned = select_by_kind(
        specs,
        "ITEM",
        *SPEC_KEY,
        "code AS planned_part_no",
        "title AS part_title",
        "qty AS planned_qty",
    )
    used = select_by_kind(
        records,
        "USAGE",
        *SPEC_KEY,
        "record_id",
        "code AS used_part_no",
        "status AS part_action",
    )
    return _join_on_spec(planned, used)


def join_item_serials(records: DataFrame) -> DataFrame:
    """Left join installed components with their as-built lot and serial numbers."""
    join_keys = [*STEP_KEY, "lot_id", "serial_id", "spec_id"]
    item_columns = [
        "record_id AS item_record_id",
        "code AS part_no",
        "status",
        "time_stamp",
    ]
    installed = select_by_kind(records, "ITEM", *join_keys, *item_columns)
    as_built = select_by_kind(
        records,
        "AS_BUILT",
        *join_keys,
        "record_id AS built_record_id",
        "lot_no",
        "serial_no",
    )
    return tiled_join(
        installed, as_built, join_keys, "left", "item_record_id", "built_record_id"
    ).select(
        "item_record_id",
        "built_record_id",
        "order_id",
        "part_no",
        "status",
        "time_stamp",
        "lot_no",
        "serial_no",
    )


def tools(specs: DataFrame, records: DataFrame) -> DataFrame:
    """Join each planned tool with all tools assigned to its order, numbering rows in step order.

    Positions are derived from row numbers computed separately on each side, which avoids sorting the join output.
    """
    planned = select_by_kind(
        specs,
        "TOOL",
        *STEP_KEY,
        "spec_id",
        "code AS tool_no",
        "title AS tool_title",
        "qty",
    )
    assigned = select_by_kind(
        records,
        "TOOL",
        "order_id",
        "record_id",
        "code AS assigned_tool_no",
        "qty AS assigned_qty",
        "status",
    )
    counts = materialize(
        assigned.groupBy("order_id").agg(F.count("*").alias("n_assigned")),
        "tool-counts",
    )
    step_order = nulls_last("oper_key", "step_key", "spec_id")
    planned = with_row_number(
        planned.join(counts, "order_id", "left"),
        "planned_place",
        step_order,
        ["order_id"],
    )
    assigned = with_row_number(assigned, "assigned_place", ["record_id"], ["order_id"])
    return tiled_join(
        planned, assigned, ["order_id"], "left", "spec_id", "record_id"
    ).selectExpr(
        "spec_id",
        "record_id",
        "order_id",
        "(planned_place - 1) * coalesce(n_assigned, 1) + coalesce(assigned_place, 1) AS position",
        "oper_key",
        "step_key",
        "tool_no",
        "tool_title",
        "qty",
        "assigned_tool_no",
        "assigned_qty",
        "status",
    )


def join_tools_by_spec(specs: DataFrame, records: DataFrame) -> DataFrame:
    """Full outer join planned tools with assigned tools by spec."""
    planned = select_by_kind(
        specs,
        "TOOL",
        *STEP_KEY,
        "spec_id",
        "code AS tool_no",
        "title AS tool_title",
        "qty",
    )
    assigned = select_by_kind(
        records,
        "TOOL",
        *SPEC_KEY,
        "record_id",
        "code AS assigned_tool_no",
        "qty AS assigned_qty",
        "status",
    )
    return _join_on_spec(planned, assigned)


def measurements(specs: DataFrame, records: DataFrame) -> DataFrame:
    """Join specifications and their limits with measurements, keeping specifications that have none."""
    limit_columns = ["lower_limit", "target_value", "upper_limit"]
    measurement_columns = ["serial_id", "dc_value", "remarks", "time_stamp"]
    measurement_specs = select_by_kind(
        specs, "DAT_COL", *SPEC_KEY, "title", "code AS uom", *limit_columns
    )
    measurement_records = select_by_kind(
        records, "DAT_COL", *SPEC_KEY, "record_id", *measurement_columns
    )
    joined = tiled_join(
        measurement_specs, measurement_records, SPEC_KEY, "left", "spec_id", "record_id"
    )
    return joined.select(
        "spec_id",
        "record_id",
        "order_id",
        "title",
        "uom",
        *limit_columns,
        *measurement_columns,
    )


def summarize_measurements(specs: DataFrame, records: DataFrame) -> DataFrame:
    """Compute total, numeric and out-of-limit measurement counts and min/max values per specification."""
    values = measurements(specs, records).withColumn(
        "value", parse_number(F.trim("dc_value"), "double")
    )
    return values.groupBy("spec_id", "order_id").agg(
        F.count("record_id").alias("n_values"),
        F.count("value").alias("n_numeric"),
        F.expr("count_if(value < lower_limit) AS n_below"),
        F.expr("count_if(value > upper_limit) AS n_above"),
        F.min("value").alias("least_value"),
        F.max("value").alias("greatest_value"),
    )


def buyoffs(specs: DataFrame, records: DataFrame) -> DataFrame:
    """Left join planned sign-offs with recorded ones. A matched record's step keys take precedence, even if null."""
    step_struct = "struct(oper_key, step_key)"
    planned = select_by_kind(
        specs,
        "BUYOFF",
        *SPEC_KEY,
        f"{step_struct} AS planned",
        "code AS buyoff_type",
        "title AS buyoff_cert",
    )
    outcome_columns = [
        "status AS buyoff_status",
        "qty AS percent_complete",
        "updt_userid",
        "time_stamp",
    ]
    recorded = select_by_kind(
        records,
        "BUYOFF",
        *SPEC_KEY,
        "record_id",
        f"{step_struct} AS recorded",
        *outcome_columns,
    )
    joined = tiled_join(planned, recorded, SPEC_KEY, "left", "spec_id", "record_id")
    return joined.withColumn("step", F.coalesce("recorded", "planned")).select(
        "spec_id",
        "record_id",
        "order_id",
        "step.*",
        "buyoff_type",
        "buyoff_cert",
        *recorded.columns[-len(outcome_columns) :],
    )


def order_numbers(orders: DataFrame, records: DataFrame) -> DataFrame:
    """Return one row per order number with ``n_orders``, ``first_order`` and ``measured_order_id``.

    ``measured_order_id`` is the lowest order ID with a measurement. If it is null, no document is generated.
    """
    measured = select_by_kind(
        records, "DAT_COL", "order_id", "order_id AS measured_order_id"
    ).distinct()
    return (
        orders.join(measured, "order_id", "left")
        .groupBy("order_no")
        .agg(
            F.count("*").alias("n_orders"),
            F.min(F.struct("order_id", "order_status")).alias("first_order"),
            F.min("measured_order_id").alias("measured_order_id"),
        )
    )


def filter_unmeasured_orders(order_summary: DataFrame) -> DataFrame:
    """Return the ``order_numbers`` rows without measurements, each with its first order."""
    return order_summary.where("measured_order_id IS NULL").select(
        "order_no", "n_orders", "first_order.*"
    )


def _join_on_spec(planned: DataFrame, recorded: DataFrame) -> DataFrame:
    joined = tiled_join(
        planned.withColumn("is_planned", F.lit(True)),
        recorded,
        SPEC_KEY,
        "full",
        "spec_id",
        "record_id",
    )
    return joined.fillna({"is_planned": False})
