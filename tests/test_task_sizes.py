"""Check that per-task memory usage does not grow with the history size. All state changes here are synthetic."""

import re
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    get_physical_plan,
    run_sql,
    read_table_rows,
    write_tables,
)
from tidewheel import session
from tidewheel.plans.capture import queries, sql
from tidewheel.plans.capture.history import open_history
from tidewheel.plans.capture.upkeep import find_new_rows
from tidewheel.plans.storms.queries import alerts_around_incidents
from tidewheel.plans.storms.sql import ALERTS_AROUND_INCIDENTS
from tidewheel.sinks import datasets
from tidewheel.sources.tables import read_table

ROWS_PER_TASK = 100
START = datetime(2023, 7, 28)


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", ROWS_PER_TASK, raising=False)


@pytest.fixture(scope="module")
def busy_dir(odd_dir, tmp_path_factory):
    """Write tables whose latest month has enough rows for twenty tasks, with each row appearing twice."""
    times = [START + timedelta(seconds=offset) for offset in range(1_000)] * 2
    changes = [
        {"state_time": str(time), "server_name": "a", "ym_state_time": "2023-07"}
        for time in times
    ]
    other_changes = [
        {"server_name": "a", "ym_state_time": month}
        for month in ("2023-01", "2023-01", "", None)
    ]
    tables = {
        name: read_table_rows(odd_dir, name) for name in ("state_replies", "incidents")
    }
    return write_tables(
        tmp_path_factory.mktemp("busy"), state_changes=changes + other_changes, **tables
    )


@pytest.fixture
def rewritten(monkeypatch):
    """Record the physical plan of each partition overwrite and require concurrent writers, which avoid a sort."""
    plans = []
    original_overwrite = datasets.overwrite_partitions

    def overwrite_spy(df, *args):
        plans.append(get_physical_plan(df))
        assert (
            int(df.sparkSession.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
            > 1
        )
        original_overwrite(df, *args)

    monkeypatch.setattr(datasets, "overwrite_partitions", overwrite_spy)
    return plans


@pytest.fixture
def streamed(monkeypatch):
    """Record the row count of each dataset append that needs neither a shuffle nor a sort."""
    row_counts = []
    original_append = datasets.append_table

    def append_spy(df, path, partition_by):
        max_writers = int(
            df.sparkSession.conf.get("spark.sql.maxConcurrentOutputFileWriters")
        )
        if (
            "Exchange" not in get_physical_plan(df)
            and df.select(*partition_by).distinct().count() < max_writers
        ):
            row_counts.append(df.count())
        original_append(df, path, partition_by)

    monkeypatch.setattr(datasets, "append_table", append_spy)
    return row_counts


@pytest.fixture
def sorted_appends(monkeypatch):
    """Record whether each dataset append requires its tasks to sort their rows before writing."""
    sort_flags = []
    original_append = datasets.append_table

    def append_spy(df, path, partition_by):
        max_writers = int(
            df.sparkSession.conf.get("spark.sql.maxConcurrentOutputFileWriters")
        )
        sort_flags.append(df.select(*partition_by).distinct().count() >= max_writers)
        original_append(df, path, partition_by)

    monkeypatch.setattr(datasets, "append_table", append_spy)
    return sort_flags


def get_shuffle_partition_counts(plan):
    """Return the partition count of each shuffle in a physical plan, last shuffle first."""
    return [
        int(n_partitions)
        for n_partitions in re.findall(r"- Exchange .*, (\d+)\), [A-Z]", plan)
    ]


def largest(df, group_col):
    return df.groupBy(group_col).count().agg(F.max("count")).first()[0]


def test_skewed_month_is_deduplicated_across_many_tasks(spark, busy_dir):
    deduplicated_df = queries.dedup_state_partitions(spark, busy_dir)
    assert_same_rows(deduplicated_df, run_sql(sql.DEDUP_STATE_PARTITIONS, busy_dir))
    assert largest(deduplicated_df, F.input_file_name()) <= ROWS_PER_TASK


def test_capture_cycle_deduplicates_skewed_month_in_many_tasks_and_compacts_in_one(
    spark, busy_dir, rewritten
):
    summary_df = queries.capture_and_upkeep(spark, busy_dir)
    assert_same_rows(summary_df, run_sql(sql.CAPTURE_AND_UPKEEP, busy_dir))
    n_write_tasks, n_dedup_tasks = get_shuffle_partition_counts(*rewritten)
    assert (
        n_write_tasks == summary_df.select("ym_state_time").distinct().count()
        and n_dedup_tasks > 20
    )
    assert spark.conf.get(datasets.OPEN_FILES_SETTING) == "0"


def test_find_new_rows_scales_task_count_with_row_count(spark, busy_dir):
    changes_df = read_table(spark, busy_dir, "state_changes").where(
        "state_time IS NOT NULL"
    )
    new_df = find_new_rows(changes_df, changes_df.where("state_time LIKE '%0'"))
    assert new_df.count() == 900
    assert largest(new_df, F.spark_partition_id()) <= ROWS_PER_TASK


def test_cloned_session_inherits_config(spark, configure):
    configure({"spark.sql.parquet.compression.codec": "gzip"})
    clone = session.clone_session(spark, {"spark.sql.shuffle.partitions": "3"})
    assert (
        clone.conf.getAll
        == {**spark.conf.getAll, "spark.sql.shuffle.partitions": "3"}
        != spark.conf.getAll
    )


def test_refresh_deduplicates_skewed_month_in_many_tasks_and_writes_in_one(
    spark, busy_dir, rewritten
):
    months_df = queries.refresh_touched_months(spark, busy_dir)
    assert_same_rows(months_df, run_sql(sql.REFRESH_TOUCHED_MONTHS, busy_dir))
    n_write_tasks, n_dedup_tasks = get_shuffle_partition_counts(*rewritten)
    assert n_write_tasks == months_df.where("replaced").count() and n_dedup_tasks > 20


def test_incident_and_change_deduplication_scales_task_count_with_row_count(
    spark, tmp_path
):
    n_tasks = spark.sparkContext.defaultParallelism + 9
    times = [
        START + timedelta(seconds=offset) for offset in range(n_tasks * ROWS_PER_TASK)
    ]
    changes = [
        {"state_time": str(time), "server_name": "a", "state": str(time.second % 3)}
        for time in times
    ]
    incidents = [{"number": str(time), "opened_at": time} for time in times]
    tables_dir = write_tables(
        tmp_path, state_changes=changes * 3, incidents=incidents * 2
    )
    alerts_df = alerts_around_incidents(spark, tables_dir)
    assert {3 * n_tasks, 2 * n_tasks} <= set(
        get_shuffle_partition_counts(get_physical_plan(alerts_df))
    )
    assert_same_rows(alerts_df, run_sql(ALERTS_AROUND_INCIDENTS, tables_dir))


def test_load_writes_one_file_per_month_when_months_exceed_open_file_limit(
    spark, tmp_path
):
    changes = [
        {"server_name": name, "ym_state_time": f"{year}-01"}
        for year in range(1980, 2020)
        for name in "abcd"
    ]
    changes_df = read_table(
        spark, write_tables(tmp_path, state_changes=changes), "state_changes"
    )
    changes_df.repartition(4, "server_name").write.parquet(str(tmp_path / "table"))
    history = open_history(spark, str(tmp_path / "history"))
    history.load(str(tmp_path / "table"))
    assert_same_rows(history.read(), changes_df)
    assert [len(files) for files in history.data_files().values()] == [1] * 40


def test_daily_capture_loads_history_without_sorting(spark, busy_dir, streamed):
    assert_same_rows(
        queries.capture_daily_by_server(spark, busy_dir),
        run_sql(sql.CAPTURE_DAILY_BY_SERVER, busy_dir),
    )
    assert streamed == [2_004]


def test_hourly_capture_loads_history_without_sorting(spark, busy_dir, streamed):
    expected = run_sql(sql.CAPTURE_HOURLY_STRICT, busy_dir)
    assert_same_rows(queries.capture_hourly_strict(spark, busy_dir), expected)
    assert streamed == [2_004]


def test_rejection_report_loads_history_without_sorting(spark, busy_dir, streamed):
    expected = run_sql(sql.CAPTURE_REJECTIONS, busy_dir)
    assert_same_rows(queries.capture_rejections(spark, busy_dir), expected)
    assert streamed == [2_004]


def test_lookback_merge_loads_history_without_sorting(spark, busy_dir, streamed):
    expected = run_sql(sql.INCREMENTAL_MERGE_LOOKBACK, busy_dir)
    assert_same_rows(queries.incremental_merge_lookback(spark, busy_dir), expected)
    assert streamed == [2_004]


def test_config_overrides_are_reverted_on_exception(spark):
    original_conf = spark.conf.getAll
    overrides = {
        "spark.sql.shuffle.partitions": "3",
        "parquet.enable.dictionary": "false",
    }
    with pytest.raises(InterruptedError), session.configured(spark, overrides):
        assert spark.conf.getAll == original_conf | overrides
        raise InterruptedError
    assert spark.conf.getAll == original_conf


def test_refresh_stages_fetched_rows_without_sorting(spark, busy_dir, sorted_appends):
    assert_same_rows(
        queries.refresh_touched_months(spark, busy_dir),
        run_sql(sql.REFRESH_TOUCHED_MONTHS, busy_dir),
    )
    assert sorted_appends == [False, False]


def test_hourly_capture_appends_fetched_rows_without_sorting(
    spark, busy_dir, sorted_appends
):
    assert_same_rows(
        queries.capture_hourly_strict(spark, busy_dir),
        run_sql(sql.CAPTURE_HOURLY_STRICT, busy_dir),
    )
    assert sorted_appends == [False, False]


def test_rejection_report_appends_accepted_rows_without_sorting(
    spark, busy_dir, sorted_appends
):
    assert_same_rows(
        queries.capture_rejections(spark, busy_dir),
        run_sql(sql.CAPTURE_REJECTIONS, busy_dir),
    )
    assert sorted_appends == [False, False]


def test_lookback_merge_appends_new_rows_without_sorting(
    spark, busy_dir, sorted_appends
):
    expected = run_sql(sql.INCREMENTAL_MERGE_LOOKBACK, busy_dir)
    assert_same_rows(queries.incremental_merge_lookback(spark, busy_dir), expected)
    assert sorted_appends == [False, False]
