"""Daily batch job that writes order summary documents containing the first row of each section."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewheel.functions.markup import xml_element, xml_leaf_elements
from tidewheel.operators.ranking import first_per_key
from tidewheel.plans.orders.documents import XML_DECLARATION, build_document_path
from tidewheel.plans.orders.fields import spec_place
from tidewheel.plans.orders.sections import order_numbers
from tidewheel.session import materialize
from tidewheel.sinks.files import write_files, write_json_array, write_manifest
from tidewheel.sources.tables import read_json_array

BATCH_SIZE = 100

# Maps each summary document field to its (source table, row kind, source column).
DISPLAY_FIELDS = {
    "oper_no": ("specs", "OPER", "oper_no"),
    "oper_title": ("specs", "OPER", "title"),
    "order_text": ("specs", "ORDER_TEXT", "note_text"),
    "tool_no": ("specs", "TOOL", "code"),
    "buyoff_type": ("specs", "BUYOFF", "code"),
    "buyoff_status": ("records", "BUYOFF", "status"),
    "dc_title": ("specs", "DAT_COL", "title"),
    "dc_value": ("records", "DAT_COL", "dc_value"),
}


def publish_daily_batch(
    orders: DataFrame,
    specs: DataFrame,
    records: DataFrame,
    target: str,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Write summary documents for the lowest ``batch_size`` order numbers (0 for all).

    The selected numbers are saved to ``order_numbers.json``. Those without a measurement are skipped, not
    replaced. Returns the manifest, including each document's field values.
    """
    batch_numbers = orders.select("order_no").distinct()
    if batch_size > 0:
        batch_numbers = batch_numbers.orderBy("order_no").limit(batch_size)
    write_json_array(batch_numbers, f"{target}/order_numbers.json")
    batch_numbers = read_json_array(
        orders.sparkSession, f"{target}/order_numbers.json", "order_no"
    )

    # Materialize so that Spark can detect a small batch and filter the large tables without shuffling them.
    batch_orders = materialize(
        orders.join(batch_numbers, "order_no", "left_semi"), "batch-orders"
    )
    specs, records = (
        df.join(batch_orders, "order_id", "left_semi") for df in (specs, records)
    )
    selected_orders = order_numbers(batch_orders, records).selectExpr(
        "order_no", "measured_order_id AS order_id"
    )
    summaries = selected_orders.join(
        _get_first_values(specs, records), "order_id"
    ).select("order_no", "order_id", *DISPLAY_FIELDS)
    summaries = materialize(
        summaries.withColumn("file_path", build_document_path("xml")), "order-summaries"
    )

    body = xml_element(
        "work_order", xml_leaf_elements(["order_no", "order_id", *DISPLAY_FIELDS])
    )
    write_files(summaries, target, F.concat(F.lit(XML_DECLARATION), body, F.lit("\n")))
    return write_manifest(summaries, target)


def _get_first_values(specs: DataFrame, records: DataFrame) -> DataFrame:
    tagged_specs = specs.withColumns(
        {"source": F.lit("specs"), "spec_place": spec_place()}
    )
    rows = tagged_specs.unionByName(
        records.withColumn("source", F.lit("records")), allowMissingColumns=True
    )
    rows = rows.where(
        F.col("kind").isin(sorted({kind for _, kind, _ in DISPLAY_FIELDS.values()}))
    )
    first_rows = first_per_key(
        rows, ["order_id", "source", "kind"], ["record_id", "spec_place"]
    )
    agg_exprs = [
        F.expr(
            f"max(IF(source = '{source}' AND kind = '{kind}', {column}, NULL)) AS {name}"
        )
        for name, (source, kind, column) in DISPLAY_FIELDS.items()
    ]
    return first_rows.groupBy("order_id").agg(*agg_exprs)
