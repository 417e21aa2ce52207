"""Tests for the streaming jobs under different micro-batch boundaries, arrival orders and interruptions."""

from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.odd_tables import entry, build_order_tables, reply, make_zip_archive
from tests.support import (
    assert_same_rows,
    collect_rows,
    run_sql,
    count_row_tuples,
    write_tables,
    write_files,
)
from tidewheel.errors import DataQualityError
from tidewheel.session import create_literal_table
from tidewheel.sinks.batches import UpsertTable, append_once
from tidewheel.sinks.formats import append_table
from tidewheel.sources.tables import read_table
from tidewheel.streaming import archives, capture, runner, sql
from tidewheel.streaming.capture import drop_refetched, ingest_replies, track_marks
from tidewheel.streaming.energy import track_fuel_share
from tidewheel.streaming.orders import track_changed_orders
from tidewheel.streaming.queries import STUB_MODEL
from tidewheel.streaming.runner import split_by_arrival
from tidewheel.streaming.storms import label_storms, score_storms


@pytest.fixture
def folders(tmp_path):
    return str(tmp_path / "inbox"), str(tmp_path / "job")


def score_with_stand_in(spark, inbox, root):
    return score_storms(spark, inbox, root, STUB_MODEL.pipeline())


def track_odd_orders(spark, inbox, root):
    orders = [
        (order["order_id"], order["order_no"])
        for order in build_order_tables()["work_orders"]
    ]
    return track_changed_orders(
        create_literal_table(spark, orders, "order_id bigint, order_no string"),
        inbox,
        root,
    )


def append_and_stop(*arguments):
    append_once(*arguments)
    raise InterruptedError


@pytest.mark.parametrize(
    ("job", "table", "expected"),
    [
        (label_storms, "incidents", sql.STREAM_STORM_LABELS),
        (track_marks, "state_replies", sql.STREAM_SERVER_MARKS),
        (track_fuel_share, "energy_lines", sql.STREAM_ENERGY_RATIO),
        (score_with_stand_in, "incidents", sql.STREAM_STORM_SCORING),
        (track_odd_orders, "order_records", sql.STREAM_ORDER_REFRESH),
    ],
    ids=["storms", "marks", "fuel", "scores", "orders"],
)
def test_arrival_order_and_replay_do_not_affect_results(
    spark, odd_dir, folders, monkeypatch, job, table, expected
):
    df = read_table(spark, odd_dir, table)
    original_upsert = UpsertTable.upsert
    first_df, second_df = split_by_arrival(df, F.hash(*df.columns), 2)

    def upsert_and_stop(*arguments):
        original_upsert(*arguments)
        raise InterruptedError

    append_table(first_df, folders[0])
    job(spark, *folders)
    append_table(second_df, folders[0])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(UpsertTable, "upsert", upsert_and_stop)
        job(spark, *folders)
    assert_same_rows(job(spark, *folders), run_sql(expected, odd_dir))


def test_late_incident_relabels_only_nearby_incidents(spark, odd_dir, folders):
    inbox, root = folders
    incidents_df = read_table(spark, odd_dir, "incidents")
    is_late = F.year("received_at") * 100 + F.month("received_at") == 202310
    append_table(incidents_df.where(~is_late), inbox)
    count_before = label_storms(spark, inbox, root).where("label").count()
    append_table(incidents_df.where(is_late), inbox)
    assert label_storms(spark, inbox, root).where("label").count() == count_before + 15
    assert spark.read.parquet(f"{root}/labels/batch_id=1").count() == 15
    assert spark.read.parquet(f"{root}/quarantine").count() == 3


def test_ingestion_quarantines_invalid_records_and_is_idempotent(
    spark, odd_dir, folders, monkeypatch
):
    append_table(read_table(spark, odd_dir, "state_replies"), folders[0])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(capture, "append_once", append_and_stop)
        ingest_replies(spark, *folders)
    for _ in range(2):
        assert_same_rows(
            ingest_replies(spark, *folders), run_sql(sql.STREAM_CAPTURE_INGEST, odd_dir)
        )
    reason_counts_df = (
        spark.read.parquet(f"{folders[1]}/quarantine").groupBy("reason").count()
    )
    assert dict(reason_counts_df.collect()) == {"broken": 9, "invalid_time": 5}


def test_deduplication_state_is_retained_for_one_day_then_evicted(
    spark, folders, tmp_path
):
    inbox, root = folders
    first, second, third = (entry(f"2023-07-{day} 00:00:00") for day in (10, 11, 20))
    batches = [
        ("10", [first, first]),
        ("11", [second]),
        ("11", [first]),
        ("20", [first, third]),
    ]
    for reply_id, (day, entries) in enumerate(batches):
        path = write_tables(
            tmp_path / str(reply_id),
            state_replies=[reply(reply_id, "a", f"2023-07-{day}", entries)],
        )
        append_table(read_table(spark, path, "state_replies"), inbox)
        history_df = drop_refetched(spark, inbox, root)
    assert sorted(row["state_time"][8:10] for row in collect_rows(history_df)) == [
        "10",
        "11",
        "20",
    ]
    assert spark.read.parquet(f"{root}/untimely").count() == 1
    assert (
        spark.read.format("statestore").load(f"{root}/checkpoints/history").count() == 1
    )


def test_records_without_order_header_are_quarantined(spark, odd_dir, folders):
    records_df = read_table(spark, odd_dir, "order_records")
    append_table(records_df, folders[0])
    track_changed_orders(read_table(spark, odd_dir, "work_orders"), *folders)
    assert_same_rows(
        spark.read.parquet(f"{folders[1]}/orphans").drop("batch_id"),
        records_df.where("order_id = 99"),
    )


def test_multi_file_input_loses_no_rows_and_data_behind_watermark_raises(
    spark, folders, tmp_path, monkeypatch
):
    def append_reply(day):
        replies = [
            reply(day, "a", f"2023-07-{day}", [entry(f"2023-07-{day} 00:00:00")] * 2)
        ]
        tables_dir = write_tables(tmp_path / str(day), state_replies=replies)
        append_table(read_table(spark, tables_dir, "state_replies"), folders[0])

    monkeypatch.setitem(runner.SOURCE_OPTIONS, "maxFilesPerTrigger", "1")
    for day in (28, 24, 20, 16):
        append_reply(day)
    assert count_row_tuples(
        drop_refetched(spark, *folders), "day(state_time)"
    ) == Counter([(16,), (20,), (24,), (28,)])
    append_reply(10)
    with pytest.raises(DataQualityError, match="behind the watermark"):
        drop_refetched(spark, *folders)


def test_archive_stream_preserves_all_columns_and_recovers_from_interruption(
    spark, folders, tmp_path, monkeypatch
):
    write_files(
        tmp_path / "inbox",
        {"archives/a.zip": make_zip_archive({"a.csv": "respondent_id\n1\n"})},
    )
    archives.convert_arriving_archives(spark, *folders)
    write_files(
        tmp_path / "inbox",
        {
            "archives/b.zip": make_zip_archive(
                {"b.csv": "census_tract,respondent_id\n07,1,more\n"}
            )
        },
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(archives, "append_once", append_and_stop)
        archives.convert_arriving_archives(spark, *folders)
    loans_df = archives.convert_arriving_archives(spark, *folders)
    expected = [("archives/a.zip", None, None), ("archives/b.zip", "07", "more")]
    assert count_row_tuples(
        loans_df, "file_path", "census_tract", "surplus_fields"
    ) == Counter(expected)
