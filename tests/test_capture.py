"""Tests for capture job outputs, idempotent reruns, and recovery from interruptions and server failures."""

import json
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from urllib.parse import parse_qs, urlsplit

import pytest

from tests.odd_tables import entry
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    run_sql,
    count_row_tuples,
)
from tidewheel.plans.capture import queries, sql
from tidewheel.plans.capture.clients import (
    MISSING_API_KEY_ERROR,
    RecordedClient,
    ServiceClient,
)
from tidewheel.plans.capture.history import HISTORY_COLUMNS, open_history
from tidewheel.plans.capture.jobs import (
    MALFORMED_REPLY_ERROR,
    CaptureStore,
    capture_by_server,
    capture_strictly,
    run_capture_cycle,
)
from tidewheel.plans.capture.queries import DAILY_RUN_AT, FINAL_RUN_AT, FIRST_START
from tidewheel.plans.capture.replies import BatchLimits, audit_replies
from tidewheel.plans.capture.upkeep import (
    copy_deduplicated,
    merge_entries,
    refresh_months,
)
from tidewheel.sinks.datasets import PartitionedDataset
from tidewheel.sources import web
from tidewheel.sources.tables import read_table

# Dummy credentials for testing.
API_KEYS = {"a": "key for a", "A": "key for A"}


@pytest.fixture
def store(spark, odd_dir, tmp_path):
    store = CaptureStore(spark, str(tmp_path / "store"))
    store.history.append(read_table(spark, odd_dir, "state_changes"))
    return store


@pytest.fixture
def replies(spark, odd_dir):
    return read_table(spark, odd_dir, "state_replies")


def column(df, name):
    return df.toArrow()[name].to_pylist()


def service(spark, down_at=None):
    """Return a client for a fake service that reports one state change at the start of each window.

    Requests to server 'a' fail for the window starting at ``down_at``.
    """
    entry_template = entry(None)

    def fake_get(url):
        url_parts = urlsplit(url)
        start = datetime.fromtimestamp(
            int(parse_qs(url_parts.query)["starttime"][0]), UTC
        ).replace(tzinfo=None)
        if url_parts.path == "/a" and start == down_at:
            raise OSError(f"cannot open {url}")
        return json.dumps(
            {"stateentry": [{**entry_template, "state_time": str(start)}]}
        )

    return ServiceClient(
        spark, "https://monitoring.invalid/{server}", API_KEYS, fake_get, attempts=1
    )


def test_watermark_lookup_scans_only_latest_partitions(store):
    assert store.history.newest(2) == ["2023-07", "2023-06"]
    assert "IN (2023-07,2023-06)], PushedFilters" in get_physical_plan(
        store.recent_changes(2)
    )


def test_daily_capture_logs_warns_and_quarantines(store, replies, caplog):
    existing_files = {
        file for files in store.history.data_files().values() for file in files
    }
    initial_count = store.history.read().count()
    run = capture_by_server(
        store, RecordedClient(replies), DAILY_RUN_AT, BatchLimits(max_rows=6)
    )
    assert store.history.read().count() == initial_count + run.appended.count()
    assert existing_files < {
        file for files in store.history.data_files().values() for file in files
    }
    assert sorted(column(store.read_log("quarantine"), "reason")) == [
        "broken",
        *["invalid_time"] * 3,
    ]
    assert set(column(store.read_log("request_log"), "outcome")) == {
        "ok",
        "empty",
        "too_many",
    }
    assert "odd answers" in caplog.text
    servers = {
        row["server_name"]: row for row in collect_rows(store.read_log("server_log"))
    }
    assert (servers["future"]["status"], servers["future"]["n_requests"]) == (
        "future",
        0,
    )
    assert (
        servers["a"]["n_requests"] == 3
        and servers["a"]["seconds"] > 0
        and servers["a"]["seconds_shared"]
    )
    assert set(column(run.request_log, "error")) == {None, MALFORMED_REPLY_ERROR}


def test_strict_capture_rejects_invalid_replies_entirely(store, replies):
    run = capture_strictly(
        store, RecordedClient(replies), FINAL_RUN_AT, BatchLimits(max_rows=2)
    )
    assert sorted(column(run.appended, "state_time")) == [
        "2023-07-31 00:30:00",
        "2023-07-31 01:30:00",
    ]
    assert set(column(store.read_log("quarantine"), "reason")) == {
        "broken",
        "no_time",
        "too_many",
        "wrong_width",
    }


def test_failed_request_defers_newer_rows_to_next_run(spark, store):
    def get_server_a_times(run):
        return sorted(column(run.appended.where("server_name = 'a'"), "state_time"))

    now = DAILY_RUN_AT + timedelta(days=1)
    first_run = capture_by_server(
        store, service(spark, down_at=datetime(2023, 7, 29, 6)), now
    )
    assert get_server_a_times(first_run) == ["2023-07-28 06:00:00"]
    assert first_run.appended.where("server_name = 'A'").count() == 31
    [error] = [
        msg
        for msg in column(first_run.request_log.where("outcome = 'failed'"), "error")
        if msg != MISSING_API_KEY_ERROR
    ]
    assert "cannot open" in error and "key+for" not in error
    second_run = capture_by_server(store, service(spark), now)
    assert get_server_a_times(second_run) == [
        f"2023-07-{day} 06:00:00" for day in (28, 29, 30)
    ]


def test_request_without_api_key_is_logged_as_failed(spark, store):
    run = capture_by_server(
        store, replace(service(spark), api_keys={"a": API_KEYS["a"]}), DAILY_RUN_AT
    )
    unsent_df = run.request_log.where("server_name = 'A'")
    assert set(
        count_row_tuples(unsent_df, "outcome", "error", "seconds", "seconds_shared")
    ) == {("failed", MISSING_API_KEY_ERROR, 0, False)}


@pytest.mark.parametrize(("attempts", "outcome"), [(1, "failed"), (2, "ok")])
def test_truncated_reply_is_retried_or_does_not_advance_watermark(
    spark, store, monkeypatch, attempts, outcome
):
    get_full_reply = service(spark).get
    requested_urls = set()

    def truncate_first_reply(url):
        is_retry = url in requested_urls
        requested_urls.add(url)
        return get_full_reply(url) if is_retry else get_full_reply(url)[:-5]

    monkeypatch.setattr(web, "PAUSE_SECONDS", 0)
    run = capture_by_server(
        store,
        replace(service(spark), get=truncate_first_reply, attempts=attempts),
        DAILY_RUN_AT,
    )
    assert set(
        count_row_tuples(run.request_log, "outcome", "error LIKE '%cut off%'")
    ) == {(outcome, attempts == 1 or None)}
    assert run.appended.isEmpty() == (attempts == 1)


def test_cycle_interrupted_during_append_resumes_without_gaps_or_duplicates(
    store, replies, odd_dir, monkeypatch
):
    original_append = PartitionedDataset.append

    def append_latest_and_interrupt(dataset, df):
        original_append(dataset, df.where("state_time >= '2023-07-30'"))
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PartitionedDataset, "append", append_latest_and_interrupt)
        run_capture_cycle(store, RecordedClient(replies), FINAL_RUN_AT, FIRST_START)
    expected = run_sql(
        f"SELECT ym_state_time, server_name, n_rows AS count FROM ({sql.CAPTURE_AND_UPKEEP})",
        odd_dir,
    )
    files_per_run = []
    for _ in range(2):
        run_capture_cycle(store, RecordedClient(replies), FINAL_RUN_AT, FIRST_START)
        assert_same_rows(
            store.history.read().groupBy("ym_state_time", "server_name").count(),
            expected,
        )
        files_per_run.append(store.history.data_files())
    assert {len(partition_files) for partition_files in files_per_run[1].values()} == {
        1
    }
    assert files_per_run[0]["2023-03"] == files_per_run[1]["2023-03"]


def test_merge_into_empty_history_is_idempotent(spark, replies, odd_dir, tmp_path):
    history = open_history(spark, str(tmp_path / "new"))
    expected_sql = f"WITH {sql.REPLY_CTES} SELECT DISTINCT {sql.COLUMNS} FROM entries WHERE state_ts IS NOT NULL"
    assert set(column(merge_entries(history, replies), "is_late")) == {False}
    assert merge_entries(history, replies, lookback=timedelta(days=400)).count() == 0
    assert_same_rows(history.read(), run_sql(expected_sql, odd_dir))


def test_refresh_preserves_other_partitions_and_is_idempotent(store, replies):
    march_files = store.history.data_files()["2023-03"]
    refresh_months(store.history, replies)
    rows = collect_rows(store.history.read())
    refresh_months(store.history, replies)
    assert_same_rows(store.history.read(), rows)
    assert store.history.data_files()["2023-03"] == march_files


def test_in_place_deduplication_does_not_lose_data(spark, store, odd_dir):
    aliased_history = open_history(spark, f"file:{store.history.path}/")
    assert store.history.is_same(aliased_history)
    assert_same_rows(
        copy_deduplicated(store.history, aliased_history),
        run_sql(sql.DEDUP_STATE_PARTITIONS, odd_dir),
    )


def test_compaction_preserves_rows_and_writes_one_file_per_partition(spark, data_dir):
    partition_stats_df = queries.compact_state_partitions(spark, data_dir)
    expected_sql = f"""
        WITH {sql.HISTORY_CTES}
        SELECT ym_state_time, count(*) AS n_rows, count(DISTINCT ({sql.COLUMNS})) AS n_distinct_rows,
               count(DISTINCT server_name) AS n_servers, n_servers AS files_before, 1 AS files_after
        FROM stored GROUP BY 1"""
    assert_same_rows(partition_stats_df, run_sql(expected_sql, data_dir))


def test_audit_limits_are_configurable(replies):
    audit_df = audit_replies(replies, BatchLimits(max_rows=2, width=15))
    assert column(audit_df.where("passes_strict"), "reply_id") == [12]


def test_approx_distinct_counts_are_within_two_percent(spark, data_dir):
    exact_sql = f"SELECT ym_state_time, count(*) AS n, count(DISTINCT ({', '.join(HISTORY_COLUMNS)})) AS n_distinct"
    exact_counts = {
        row["ym_state_time"]: row
        for row in run_sql(f"{exact_sql} FROM state_changes GROUP BY 1", data_dir)
    }
    estimates = collect_rows(queries.approx_partition_duplicates(spark, data_dir))
    assert len(estimates) == len(exact_counts)
    for row in estimates:
        expected = exact_counts[row["ym_state_time"]]
        assert (
            row["est_distinct"] + row["est_repeats"] == row["n_rows"] == expected["n"]
        )
        assert row["est_distinct"] == pytest.approx(expected["n_distinct"], rel=0.02)
