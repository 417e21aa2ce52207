"""Track orders whose documents need rebuilding as shop-floor records arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewheel.session import materialize, scratch_scope
from tidewheel.sinks.batches import UpsertTable, append_once
from tidewheel.streaming.runner import run_available_now, read_inbox

RECORD_SCHEMA = (
    "record_id bigint, order_id bigint, kind string, oper_key bigint, step_key bigint, spec_id bigint, "
    "lot_id bigint, serial_id bigint, lot_no string, serial_no string, code string, qty double, status string, "
    "dc_value string, remarks string, updt_userid string, time_stamp timestamp_ntz"
)


def track_changed_orders(orders: DataFrame, inbox: str, root: str) -> DataFrame:
    """Upsert the record counts, last change time and latest value of each order with measurements into ``worklist``.

    Records with no matching order in the static ``orders`` table are written to ``orphans``.
    """
    spark = orders.sparkSession
    headers_df = orders.select("order_id", "order_no")
    records_df = read_inbox(spark, inbox, RECORD_SCHEMA)
    is_measurement = F.col("kind") == "DAT_COL"
    # Structs sort nulls first, so a measurement with a null timestamp is treated as the oldest.
    latest_measurement = F.max(
        F.when(is_measurement, F.struct("time_stamp", "record_id", "dc_value"))
    )
    totals_df = records_df.groupBy("order_id").agg(
        F.count("*").alias("n_records"),
        F.count_if(is_measurement).alias("n_measurements"),
        F.max("time_stamp").alias("last_change"),
        latest_measurement["dc_value"].alias("last_dc_value"),
    )
    worklist_table = UpsertTable(
        spark,
        f"{root}/worklist",
        headers_df.join(totals_df, "order_id").schema,
        ["order_id"],
    )

    def upsert_worklist(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize first: an empty join may skip partitions, leaving their streaming state uncommitted.
        with scratch_scope(spark):
            measured_orders_df = materialize(batch_df, "changed-orders").where(
                "n_measurements > 0"
            )
            worklist_table.upsert(
                headers_df.join(measured_orders_df, "order_id"), batch_id
            )

    def write_orphans(batch_df: DataFrame, batch_id: int) -> None:
        orphans_df = batch_df.join(headers_df, "order_id", "left_anti").selectExpr(
            *batch_df.columns
        )
        append_once(orphans_df, f"{root}/orphans", batch_id)

    run_available_now(
        root,
        worklist=totals_df.writeStream.outputMode("update").foreachBatch(
            upsert_worklist
        ),
        orphans=records_df.writeStream.foreachBatch(write_orphans),
    )
    return worklist_table.read()
