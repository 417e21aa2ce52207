"""Test queries on small synthetic datasets against manually calculated results."""

from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tests.odd_tables import make_diff_section, make_fuel_line, reply, stored
from tests.support import count_row_tuples, write_tables
from tidewheel.cli import discover_queries

MIDNIGHT = datetime(2023, 7, 1)


def timestamp_at(seconds):
    return MIDNIGHT + timedelta(seconds=seconds)


def incidents(*events):
    """Build an incident per (seconds after midnight, close note) pair, plus a duplicate and one with no open time."""
    rows = [
        {
            "number": f"N{index:02d}",
            "opened_at": timestamp_at(seconds),
            "close_notes": note,
            "received_at": MIDNIGHT,
        }
        for index, (seconds, note) in enumerate(events)
    ]
    return [*rows, rows[0], {"number": "untimed", "received_at": MIDNIGHT}]


# Fourteen incidents before midnight and one on the window boundary form a storm.
# A second storm starts one second outside the window.
STORMS = incidents(
    *[(-10, None)] * 14,
    (440.9, "no notes"),
    *[(891, None)] * 15,
    (20, "other"),
    (21, "other"),
)


@pytest.fixture
def expect(spark, tmp_path, odd_dir):
    """Return a helper that runs a named query on the given tables (default: ``odd_dir``) and checks selected columns."""

    def assert_query_result(name, expected_rows, columns="*", where="true", **tables):
        result_df = discover_queries()[name](
            spark, write_tables(tmp_path, **tables) if tables else odd_dir
        )
        assert count_row_tuples(result_df.where(where), *columns.split()) == Counter(
            expected_rows
        )

    return assert_query_result


def test_storm_episodes(expect):
    episodes = [
        ("no notes", timestamp_at(-10), timestamp_at(440.9), 15, "N00"),
        ("no notes", timestamp_at(891), timestamp_at(891), 15, "N15"),
    ]
    expect("storm_episodes", episodes, incidents=STORMS)


def test_storm_daily_summary(expect):
    expected = [
        (date(2023, 6, 30), 14, 14, 1.0, 1, 15),
        (date(2023, 7, 1), 18, 16, 16 / 18, 1, 16),
    ]
    expect("storm_daily_summary", expected, incidents=STORMS)


def test_host_flap_windows(expect):
    burst = [stored(f"server {index}", str(timestamp_at(-1))) for index in range(14)]
    other_changes = [
        stored("a", str(timestamp_at(449))),
        stored("a", str(timestamp_at(450))),
        stored("a", str(timestamp_at(0)), host_name=None),
    ]
    expected = [
        ("host", timestamp_at(-1), 14, 15, True),
        ("host", timestamp_at(449), 1, 16, True),
        ("host", timestamp_at(450), 1, 2, False),
    ]
    expect(
        "host_flap_windows",
        expected,
        state_changes=[
            *burst,
            *burst,
            *other_changes,
            stored("a", "2023-7-1 00:00:00"),
        ],
    )


def test_alerts_around_incidents(expect):
    states = [(-451, "2"), (-450, "2"), (-30, "0"), (30, "2"), (30, "2"), (31, "2 ")]
    changes = [
        stored("a", str(timestamp_at(seconds)), state=state)
        for seconds, state in states
    ]
    counts = [("N00", timestamp_at(0.9), 2, 4, 2), ("N01", timestamp_at(5000), 0, 0, 0)]
    expect(
        "alerts_around_incidents",
        counts,
        incidents=incidents((0.9, "a"), (5000, "b")),
        state_changes=changes,
    )


def test_backfill_windows(expect):
    four_am, five_am, six_am = (datetime(2023, 7, 30, hour) for hour in (4, 5, 6))
    event_times = [
        ("a", four_am),
        ("a", "2023-06-01 00:00:00"),
        ("old", "2023-05-01 00:00:00"),
        ("b", "2023-07-31 00:00:00"),
    ]
    windows = [
        (86400, 1, four_am, six_am),
        (3600, 1, five_am, six_am),
        (3600, 2, four_am, five_am),
        (3600, 3, four_am, four_am),
    ]
    changes = [stored(server, str(time)) for server, time in event_times]
    expect(
        "backfill_windows",
        [("a", *window) for window in windows],
        state_changes=changes,
    )


def test_capture_coverage_gaps(expect):
    day = 86_400
    windows = [
        ("a", 0, 10, []),
        ("a", 0, 10, []),
        ("a", 10, day, []),
        ("a", 5, 3 * day, None),
        ("b", 1.5, 2, "cut"),
    ]
    ignored_windows = [("b", 9 * day, 9 * day, []), ("c", 2, 1, [])]
    responses = [
        {
            **reply(index, server, str(timestamp_at(end)), body),
            "window_start": timestamp_at(start),
        }
        for index, (server, start, end, body) in enumerate(windows + ignored_windows)
    ]
    intervals = [
        ("a", timestamp_at(0), timestamp_at(day), "covered", 4, 1),
        ("a", timestamp_at(day), timestamp_at(3 * day), "failed", 1, 1),
        ("b", timestamp_at(0), timestamp_at(1.5), "unasked", 0, 0),
        ("b", timestamp_at(1.5), timestamp_at(2), "failed", 1, 1),
        ("b", timestamp_at(2), timestamp_at(3 * day), "unasked", 0, 0),
    ]
    expect("capture_coverage_gaps", intervals, state_replies=responses)


def test_check_availability(expect):
    states = [
        (-100, "0"),
        (-60, "1"),
        (-60, "0"),
        (200_000, "2"),
        (200_010, "0"),
        (200_050, "3"),
        (999_999, "9"),
    ]
    changes = [
        stored("a", str(timestamp_at(seconds)), state=state, host_name=None)
        for seconds, state in states
    ]
    changes += [
        stored("a", str(timestamp_at(50)), state="0"),
        stored("b", str(timestamp_at(0)), state="0"),
    ]
    expected = [
        (
            "a",
            None,
            "1",
            timestamp_at(-100),
            80,
            200_060,
            10,
            0,
            80 / 200_150,
            2,
            200_070,
        ),
        ("a", "host", "1", timestamp_at(50), 200_000, 0, 0, 0, 1.0, 0, None),
        ("b", "host", "1", timestamp_at(0), 0, 0, 0, 0, None, 0, None),
    ]
    expect("check_availability", expected, state_changes=changes * 2)


def test_energy_bad_lines(expect):
    lines = [
        "header",
        make_fuel_line(),
        "",
        '"a,b",c',
        f"{make_fuel_line()},",
        make_fuel_line(plant="2147483648", year=""),
    ]
    lines += [
        make_fuel_line(year="2011.0", state=""),
        make_fuel_line(state='""', total="."),
        make_fuel_line(total='"1,250"'),
    ]
    expected = [
        (3, 0, "empty"),
        (4, 2, "short"),
        (5, 98, "long"),
        (6, 97, "no_plant"),
        (7, 97, "no_year"),
    ]
    expected += [(8, 97, "no_state"), (9, 97, "bad_number")]
    rows = [
        {"file_name": "f", "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(lines, start=1)
    ]
    expect("energy_bad_lines", expected, "line_no n_fields reason", energy_lines=rows)


def test_budget_against_forecast(expect):
    weeks = [date(2023, 11, day) for day in (4, 11, 18)]
    plans = [
        (1, 0, "1", "BUD"),
        (1, 0, "1", "BUD"),
        (1, 1, "0", "BUD"),
        (1, 2, "0", "BUD"),
        (1, 0, "-3", "FOR"),
    ]
    plans += [(1, 1, None, "FOR"), (1, 2, "9", "for"), (None, 0, None, "BUD")]
    budget = [
        {
            "dept_store_nbr": key,
            "fin_eow_dt": weeks[week],
            "bud_sls_amt": amount and Decimal(amount),
            "bud_ind": indicator,
        }
        for key, week, amount, indicator in plans
    ]
    expect(
        "budget_against_forecast",
        [
            (
                "202311",
                1,
                3,
                1,
                Decimal("0.66666667"),
                Decimal(-3),
                Decimal("-3.66666667"),
            ),
            ("202311", None, 0, 0, None, None, None),
        ],
        category_budget=[
            {**row, "for_ver": version} for row in budget for version in (0, 1)
        ],
        fiscal_days=[
            {"eod_dt": week, "fin_eow_dt": week, "yr_per": "202311"}
            for week in weeks * 2
        ],
    )


def repo_files(**files):
    return [
        {
            "repo": "r",
            "kind": "diff" if name == "diff" else "source",
            "file_path": name,
            "file_bytes": content,
        }
        for name, content in files.items()
    ]


def test_clean_contexts(expect):
    noisy = "// gone\n  // kept\n \n \\n gone\na<!-- x\ny -->b\r\n<!-- open"
    files = repo_files(
        noisy=noisy.encode(),
        fits=b"x" * 7000,
        long="é".encode() * 7001,
        empty=b"",
        binary=b"\xff",
    )
    cleaned = [
        ("noisy", "  // kept\nab\r\n<!-- open", False),
        ("fits", "x" * 7000, False),
        ("long", "é" * 7000, True),
    ]
    expect(
        "clean_contexts",
        [*cleaned, ("empty", "", False)],
        "file_path context was_cut",
        repo_files=files,
    )


def test_diff_chunks(expect):
    sections = [
        make_diff_section("a", "@@\n+x diff --git y\r\n"),
        make_diff_section("logo", "Binary files differ\n"),
        "diff --git a/gone b/gone\n+++ /dev/null\n",
        make_diff_section("missing", "@@\n+++ b/second"),
    ]
    chunks = [
        (1, "a", "@@\n+x diff --git y\r", "A"),
        (4, "missing", "@@\n+++ b/second", None),
    ]
    files = repo_files(diff="".join(sections).encode(), a=b"A")
    expect("diff_chunks", [("r", "diff", *chunk) for chunk in chunks], repo_files=files)


# Expected columns and rows per section for order 2 in ``odd_tables``, where IDs start at 1 in definition order.
ORDER_SECTIONS = {
    "order_headers": ("plan_no bom_config", [("P7", "mk 1"), ("P7", "mk 2")] * 2),
    "order_serials": (
        "position lot_no serial_no",
        [
            (1, "L", "S10"),
            (2, "L", "S9"),
            (3, "L", None),
            (4, None, "S10"),
            (5, None, "S9"),
            (6, None, None),
        ],
    ),
    "order_operations": (
        "position spec_id is_first",
        [(1, 2, True), (2, 1, False), (3, 4, False), (4, 3, False)],
    ),
    "order_operation_texts": (
        "oper_spec_id text_spec_id",
        [(1, 5), (1, 6), (2, 5), (2, 6), (3, None), (4, None), (None, 7)],
    ),
    "order_items": (
        "record_id planned_part_no",
        [(27, "I1"), (27, "I2"), (28, "I1"), (28, "I2")],
    ),
    "order_item_serials": (
        "item_record_id built_record_id",
        [(31, 33), (31, 34), (32, 33), (32, 34), (35, None)],
    ),
    "order_tools": (
        "position tool_no assigned_tool_no",
        [(1, "0", "T&1"), (2, "0", "T2"), (3, "T-null", "T&1"), (4, "T-null", "T2")],
    ),
    "order_tools_by_spec": (
        "spec_id tool_no assigned_tool_no is_planned",
        [(11, "T-null", None, True), (12, "0", "T&1", True), (404, None, "T2", False)],
    ),
    "order_measurements": (
        "spec_id record_id",
        [*((15, record_id) for record_id in range(1, 10)), (16, None)],
    ),
    "order_buyoffs": (
        "spec_id oper_key step_key buyoff_status",
        [(13, None, 5, None), (13, None, None, "DONE"), (14, 1, 1, None)],
    ),
    "order_text_sections": ("kind n_texts", [("ORDER_TEXT", 1), ("OPER_TEXT", 3)]),
}


@pytest.mark.parametrize("name", ORDER_SECTIONS)
def test_order_section(expect, name):
    columns, rows = ORDER_SECTIONS[name]
    expect(name, rows, columns, where="order_id = 2")
