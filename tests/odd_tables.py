"""Small tables of edge-case rows. All test data here is synthetic, including the corrupt files and malformed text."""

import io
import json
import warnings
import zipfile
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import count
from xml.sax.saxutils import quoteattr

from tidewheel.plans.capture.history import PAYLOAD_FIELDS
from tidewheel.plans.energy.layout import FIELDS


def build_all_tables():
    return {
        "incidents": incidents(),
        "state_changes": state_changes(),
        "state_replies": state_replies(),
        "energy_lines": energy_lines(),
        "fiscal_days": fiscal_days(),
        "category_budget": category_budget(),
        **build_order_tables(),
        "landing_files": landing_files(),
        "repo_files": repo_files(),
    }


def incidents():
    rows, incident_numbers = [], count(1)
    descriptions = [
        "NAGIOS: PING Failure",
        "xautosysx",
        "socket  timeout",
        "nic redundancy",
        "",
        None,
        'é "q"\r\n',
    ]

    def add_incidents(start, offsets, notes, late_days=0):
        for index, offset in enumerate(offsets):
            opened_at = start + timedelta(seconds=offset)
            number = next(incident_numbers)
            rows.append(
                {
                    "number": f"INC{number:04d}",
                    "opened_at": opened_at,
                    "description": descriptions[number % len(descriptions)],
                    "close_notes": notes[index % len(notes)],
                    "received_at": opened_at + timedelta(days=late_days, minutes=5),
                    "ym_opened": f"{opened_at:%Y-%m}",
                }
            )

    add_incidents(
        datetime(1969, 12, 31, 23, 59, 30), [-0.5, 0.5, 29.999, 30.5], ["old"]
    )
    # Starts in the daylight saving time gap for America/New_York.
    add_incidents(datetime(2023, 3, 12, 2, 55), range(0, 600, 20), ["mass"])
    add_incidents(
        datetime(2023, 4, 1),
        [0, 30, 61, 450, 901, 901, 901.9],
        ["edge", "Edge", "edge "],
    )
    add_incidents(datetime(2023, 4, 2), range(14), ["one short"])
    add_incidents(datetime(2023, 4, 2), [450], ["one short"], late_days=200)
    add_incidents(datetime(2023, 5, 1), [0] * 15 + [450] * 15 + [901] * 15, ["gaps"])
    add_incidents(datetime(2023, 6, 30, 23, 58), range(0, 240, 6), [None, "no notes"])
    add_incidents(datetime(2023, 7, 2), range(0, 90_000, 6_000), ["calm", ""])
    add_incidents(
        datetime(2023, 7, 4),
        [0, 30.0004, 30.0014, 450.0009, 450.001] + [7] * 14,
        ["last"],
    )
    missing_opened_at = {
        "number": "INC9999",
        "received_at": datetime(2023, 5, 5),
        "ym_opened": "",
    }
    return [
        *rows,
        *rows[::9],
        missing_opened_at,
        missing_opened_at,
        {**missing_opened_at, "number": "INC9998", "ym_opened": None},
    ]


def entry(state_time, **overrides):
    return {
        **dict.fromkeys(PAYLOAD_FIELDS, "1"),
        "host_name": "host",
        "state_time": state_time,
        **overrides,
    }


def stored(server, state_time, **overrides):
    month = state_time and state_time[:7]
    return {
        **entry(state_time),
        "server_name": server,
        "ym_state_time": month,
        **overrides,
    }


def reply(reply_id, server, window_end, body, late_hours=0):
    end = datetime.fromisoformat(window_end)
    return {
        "reply_id": reply_id,
        "server_name": server,
        "window_start": end - timedelta(hours=1),
        "window_end": end,
        "fetched_at": end + timedelta(hours=late_hours),
        "reply_body": (
            json.dumps({"stateentry": body}) if isinstance(body, list) else body
        ),
    }


def state_changes():
    timestamps = [
        f"2023-03-12 02:{minute}:{second}0"
        for minute in (55, 57, 59)
        for second in range(6)
    ]
    flapping = [stored("a", timestamp, state="2") for timestamp in timestamps]
    return [
        *flapping,
        *flapping[:3],
        stored("a", "2023-07-28 06:00:00"),
        stored("a", "2023-07-28 06:00:00"),
        stored("a", "2023-07-28 06:00:00", output=""),
        stored("a", "2023-07-28 06:00:00", output=None),
        stored("a", "2023-07-28 06:00:00", output="1 "),
        stored("a", "2023-07-32 06:00:00"),
        stored("a", "2023-7-29 06:00:00", ym_state_time="2023-07"),
        stored("A", "2023-06-30 23:59:59", host_name=None),
        stored("future", "2023-07-30 06:00:01"),
        stored("stale", "2023-04-01 00:00:10"),
        stored("stale", "2023-07-29 00:00:00", ym_state_time=None),
        stored("stale", None, ym_state_time=""),
        stored("timeless", None),
        stored("odd month", "2023-01-01 00:00:00", ym_state_time="007"),
        stored("odd month", "2023-01-01 00:00:00", ym_state_time="1/2=%:"),
    ]


def state_replies():
    boundary_entry = entry("2023-07-29 06:00:00")
    valid_body = json.dumps({"stateentry": [entry("2023-07-31 00:30:00")]})
    entry_without_output = {
        name: value
        for name, value in entry("2023-07-31 01:30:00").items()
        if name != "output"
    }
    bodies = [
        (
            "a",
            "2023-07-26 06:00",
            [entry("2023-07-26 05:59:59"), entry("2023-07-26 06:00:00")],
        ),
        (
            "a",
            "2023-07-28 06:00",
            [entry("2023-07-28 06:00:00"), entry("2023-07-28 06:00:00", output=None)],
        ),
        (
            "a",
            "2023-07-29 06:00",
            [
                boundary_entry,
                boundary_entry,
                entry("2023-07-29 05:30:00", output='é\n"x"', extra="1"),
            ],
        ),
        (
            "a",
            "2023-07-29 07:00",
            [
                boundary_entry,
                entry("2023-07-29 06:30:00 "),
                entry(None),
                entry("pending"),
            ],
        ),
        (
            "a",
            "2023-07-30 06:00",
            [entry("2023-07-30 06:00:00"), 7, None, "{}", [boundary_entry]],
        ),
        ("a", "2023-07-29 09:00", "<html>busy</html>"),
        ("A", "2023-07-31 01:00", valid_body[:-2]),
        ("A", "2023-07-31 01:00", valid_body + " trailing"),
        ("A", "2023-07-31 01:00", valid_body + "}"),
        ("A", "2023-07-31 01:00", valid_body.replace('"', "'")),
        ("A", "2023-07-31 01:00", f"[{valid_body}]"),
        ("A", "2023-07-31 01:00", f" \n{valid_body}\n"),
        ("A", "2023-07-31 02:00", [entry_without_output]),
        ("A", "2023-07-31 02:00", [{**entry_without_output, "message": "renamed"}]),
        ("A", "2023-07-31 03:00", [{"state": "1"}, {}]),
        (
            "future",
            "2023-07-30 07:00",
            [entry("2023-07-30 06:00:01"), entry("2023-07-30 07:00:00")],
        ),
        (
            "stale",
            "2023-07-25 00:00",
            [entry("2023-06-30 23:59:59"), entry("2023-07-01 00:00:00")],
        ),
        (
            "new",
            "2023-08-03 01:00",
            [entry("2023-08-03 00:00:00"), entry("2023-08-03 00:00:01")],
        ),
        ("silent", "2023-08-01 00:00", []),
        ("silent", "2023-08-01 01:00", None),
        ("silent", "2023-08-01 02:00", ""),
        ("silent", "2023-08-01 03:00", '{"stateentry": {"state": "1"}}'),
    ]
    replies = [
        reply(reply_id, *reply_args) for reply_id, reply_args in enumerate(bodies)
    ]
    return [
        *replies,
        reply(
            100,
            "a",
            "2023-07-29 06:00",
            [boundary_entry, entry("2023-07-29 05:59:59")],
            late_hours=24,
        ),
        reply(
            101, "a", "2023-07-29 06:00", [entry("2023-07-29 05:10:00")], late_hours=200
        ),
    ]


def make_fuel_line(
    plant="1",
    state="TX",
    year="2011",
    total="100",
    electric="50",
    generated="1",
    name="Plant",
):
    values = {
        "plant_id": plant,
        "plant_name": name,
        "state": state,
        "year": year,
        "total_fuel_consumption_quantity": total,
        "electric_fuel_consumption_quantity": electric,
        "net_generation_megawatthours": generated,
        "quantity_jan": ".",
    }
    return ",".join(values.get(field, "") for field in FIELDS)


def energy_lines():
    column_names = [
        field.replace("_and_", " & ").replace("_", " ").title() for field in FIELDS
    ]
    column_names[3:5] = ['"Name, (Full)"', '"name,.full"']
    header = ",".join(column_names)
    files = {
        "fuel_2011 a+b%20.v1.csv": [
            header,
            make_fuel_line(total="0.1", electric="0.05", generated="0.02"),
            make_fuel_line(
                total="0.2", electric="", generated="0.03", name='" A ""big"", plant "'
            ),
            make_fuel_line(
                state="AZ",
                total="2000",
                electric="199",
                generated="-0.25",
                name='"two\nlines"',
            ),
            make_fuel_line(state="CO", total="10000000", electric="1234999.6"),
            make_fuel_line(
                state="NY", total="-10", electric="-5", generated="withheld"
            ),
            make_fuel_line(state="ny", total="1000", electric="900.5"),
            make_fuel_line(state=" TX", total="0", electric="0"),
            make_fuel_line(state='""', total='"1,250"'),
            make_fuel_line(plant="2147483648"),
            make_fuel_line(plant=" 1"),
            make_fuel_line(plant="-007", total="1e3", electric="+1", year="2022"),
            make_fuel_line(year="2011.0"),
            make_fuel_line() + ",extra",
            "5,short",
            "",
            "  ",
            header,
        ],
        "fuel_2021.csv": [
            header.upper().replace("YEAR", '"YEAR"'),
            make_fuel_line(year="2021"),
            make_fuel_line(year="2021"),
        ],
        "fuel_2022.csv": [header, make_fuel_line(year="2021", state="WA")],
        "fuel_2012_narrow.csv": [header.partition(",")[2], make_fuel_line(year="2012")],
        "fuel_2013_reordered.csv": [
            "Year," + header.rpartition(",")[0],
            make_fuel_line(year="2013"),
        ],
        "fuel_2014_header_only.csv": [header],
        "fuel_2015_blank_header.csv": ["", header, make_fuel_line(year="2015")],
        "fuel_2016_no_header.csv": [None, header, make_fuel_line(year="2016")],
    }
    return [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
        if text is not None
    ]


def fiscal_days():
    days = [
        (date(2023, 11, 21), date(2023, 11, 25), "202311"),
        (date(2023, 11, 21), date(2023, 11, 25), "202311"),
        (date(2023, 11, 14), date(2023, 11, 18), "202311"),
        (date(2023, 11, 28), date(2023, 12, 2), "202311"),
        (date(2023, 11, 29), date(2023, 12, 2), "202312"),
        (date(2024, 1, 16), date(2024, 1, 20), "202313"),
        (date(2024, 2, 5), date(2024, 2, 10), "202401"),
    ]
    return [dict(zip(["eod_dt", "fin_eow_dt", "yr_per"], day)) for day in days]


def category_budget():
    weeks = [
        date(2023, 11, 18),
        date(2023, 11, 25),
        date(2023, 12, 2),
        date(2024, 2, 10),
        date(2024, 1, 20),
    ]
    amounts = {
        12_345_678: ["-100.5", "-201", None, "7", "9"],
        10_001_001: ["0.0001", "0", "0.0001", "-0.0002"],
        None: ["1", "2", None, "3"],
        -12_345_678: ["5"],
        12_340_005_006: ["99999999.9999"],
        1_230_005_006: [None, None, None, None],
    }
    rows = [
        {
            "dept_store_nbr": key,
            "fin_eow_dt": week,
            "bud_sls_amt": amount and Decimal(amount),
            "for_ver": 0,
        }
        for key, values in amounts.items()
        for week, amount in zip(weeks, values)
    ]
    budget = [{**row, "bud_ind": "BUD"} for row in rows]
    forecast = [{**row, "bud_ind": "FOR"} for row in rows[1:]]
    overflow_rows = [row for row in budget if row["dept_store_nbr"] == 12_340_005_006]
    unmatched_values = {
        "bud_ind": ["bud", None],
        "for_ver": [1],
        "fin_eow_dt": [None, date(2023, 11, 21)],
    }
    unmatched_rows = [
        {**budget[0], column: value}
        for column, values in unmatched_values.items()
        for value in values
    ]
    return [*budget, *budget[1::2], *forecast, *overflow_rows, *unmatched_rows]


def build_order_tables():
    started_at = datetime(2023, 3, 12, 2, 30, 0, 999_999)
    orders = [
        {"order_id": 1, "order_no": "100", "order_status": "OPEN"},
        {
            "order_id": 2,
            "order_no": "100",
            "plan_id": 7,
            "bom_no": "B",
            "mfg_bom_chg": "A",
            "plan_title": "<a> & é",
        },
        {
            "order_id": 3,
            "order_no": "../1 ü",
            "sched_start_date": date(2023, 3, 12),
            "actual_start_date": started_at,
        },
        {
            "order_id": 4,
            "order_no": "ab",
            "bom_no": "b",
            "mfg_bom_chg": "A",
            "order_qty": 0,
            "alt_count": 2,
        },
        {"order_id": 5, "order_no": "AB", "plan_title": " padded "},
        {"order_id": 6, "order_no": '",\n]', "plan_title": ""},
        {"order_id": 7, "order_no": "idle"},
        {"order_id": -8, "order_no": "idle", "order_status": None},
        {"order_id": 9, "order_no": ""},
    ]
    catalog = [
        {"kind": "PLAN", "plan_id": 7, "plan_no": "P7"},
        {"kind": "PLAN", "plan_id": 7, "plan_no": "P7"},
        {"kind": "PLAN", "plan_id": None, "plan_no": "none"},
        {"kind": "BOM", "bom_no": "B", "mfg_bom_chg": "A", "bom_config": "mk 2"},
        {"kind": "BOM", "bom_no": "B", "mfg_bom_chg": "A", "bom_config": "mk 1"},
    ]
    step_keys = {"oper_key": 1, "step_key": 1}
    specs = [
        {
            "kind": "OPER",
            **step_keys,
            "oper_no": "010",
            "exe_order": 1,
            "step_no": 1,
            "title": "second",
        },
        {
            "kind": "OPER",
            **step_keys,
            "oper_no": "010",
            "exe_order": 1,
            "step_no": None,
            "title": "first",
            "code": "W",
        },
        {"kind": "OPER", "oper_no": None, "exe_order": 0, "step_no": -1},
        {
            "kind": "OPER",
            "oper_key": 2,
            "step_key": 1,
            "oper_no": "010",
            "exe_order": None,
            "step_no": -1,
        },
        {
            "kind": "OPER_TEXT",
            **step_keys,
            "note_text": "a < b &amp; ]]>\r\n",
            "code": "NOTE",
        },
        {"kind": "OPER_TEXT", **step_keys, "note_text": " "},
        {"kind": "OPER_TEXT", "note_text": "no step"},
        {"kind": "ORDER_TEXT", "note_text": None},
        {"kind": "ORDER_TEXT", "note_text": ""},
        {"kind": "ORDER_TEXT", "note_text": '"it\'s"\t😀'},
        {"kind": "TOOL", "code": "T-null", "qty": 0.0, "alt_count": 0},
        {
            "kind": "TOOL",
            **step_keys,
            "code": "0",
            "qty": 2.5,
            "title": " ",
            "alt_count": 1,
        },
        {"kind": "BUYOFF", **step_keys, "code": "QA", "title": ""},
        {"kind": "BUYOFF", **step_keys},
        {
            "kind": "DAT_COL",
            "title": "Bore",
            "lower_limit": 1.0,
            "upper_limit": 12.5,
            "target_value": -0.0,
        },
        {"kind": "DAT_COL", "code": "mm"},
        {"kind": "ITEM", "code": "I1", "qty": 1.0},
        {"kind": "ITEM", "code": "I2"},
        {
            "kind": "OPER",
            "order_id": 4,
            "alt_count": None,
            "actual_start_date": started_at,
        },
        {"kind": "TOOL", "order_id": 99, "code": "orphan"},
    ]
    item_join_keys = {**step_keys, "spec_id": 17, "lot_id": 1, "serial_id": 1}
    measurements = [" 12.50 ", "12,50", "0.99", "13", "PASS", "", None, "-1.", "\t5"]
    records = [
        *[
            {
                "kind": "DAT_COL",
                "spec_id": 15,
                "dc_value": value,
                "time_stamp": started_at,
            }
            for value in measurements
        ],
        {"kind": "DAT_COL", "spec_id": None, "dc_value": "no time"},
        *[
            {"kind": "DAT_COL", "order_id": order_id, "spec_id": 15}
            for order_id in (3, 4, 5, 6, 9, 99)
        ],
        {"kind": "TOOL", "spec_id": 12, "code": "T&1", "status": "USED", "qty": 0.0},
        {"kind": "TOOL", "spec_id": 404, "code": "T2"},
        {
            "kind": "BUYOFF",
            "spec_id": 13,
            "status": None,
            "oper_key": None,
            "step_key": 5,
        },
        {
            "kind": "BUYOFF",
            "spec_id": 13,
            "status": "DONE",
            "time_stamp": datetime(2024, 1, 1),
        },
        *[
            {"kind": "SERIAL", "lot_no": lot_no, "serial_no": serial_no}
            for lot_no in ("L", None)
            for serial_no in ("S9", None, "S10")
        ],
        *[
            {"kind": "USAGE", "order_id": order_id, "code": "C"}
            for order_id in (2, 2, 7, 99)
        ],
        *[
            {"kind": kind, **item_join_keys, "lot_no": "L"}
            for kind in ("ITEM", "ITEM", "AS_BUILT", "AS_BUILT")
        ],
        *[
            {"kind": kind, **item_join_keys, "lot_id": None}
            for kind in ("ITEM", "AS_BUILT")
        ],
    ]
    return {
        "work_orders": orders,
        "plan_catalog": catalog,
        "order_specs": [
            {"spec_id": spec_id, "order_id": 2, **spec}
            for spec_id, spec in enumerate(specs, start=1)
        ],
        "order_records": [
            {"record_id": record_id, "order_id": 2, **row}
            for record_id, row in enumerate(records, start=1)
        ],
    }


def make_zip_archive(members, compression=zipfile.ZIP_DEFLATED):
    """Return a ZIP archive of ``members`` as bytes. Pass a list of (name, data) pairs to allow duplicate names."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive, warnings.catch_warnings(
        action="ignore"
    ):
        for name, data in members.items() if isinstance(members, dict) else members:
            archive.writestr(name, data)
    return buffer.getvalue()


def workbook(sheets, shared_strings=""):
    """Build an XLSX workbook from a mapping of sheet names to row XML. Worksheet parts are numbered in reverse."""
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel_namespace = (
        "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    )

    def build_relationships_xml(*targets):
        items = "".join(
            f'<Relationship Id="{rel_id}" Type="{rel_namespace}/{rel_type}" Target="{target}"/>'
            for rel_id, rel_type, target in targets
        )
        namespace = "http://schemas.openxmlformats.org/package/2006/relationships"
        return f'<Relationships xmlns="{namespace}">{items}</Relationships>'

    names_by_id = dict(zip(range(len(sheets), 0, -1), sheets))
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} sheetId="{sheet_id}" r:id="r{sheet_id}"/>'
        for sheet_id, name in names_by_id.items()
    )
    return make_zip_archive(
        {
            "_rels/.rels": build_relationships_xml(
                ("r", "officeDocument", "xl/workbook.xml")
            ),
            "xl/workbook.xml": f'<workbook {main_xmlns} xmlns:r="{rel_namespace}"><sheets>{sheets_xml}</sheets></workbook>',
            "xl/_rels/workbook.xml.rels": build_relationships_xml(
                ("s", "sharedStrings", "sharedStrings.xml"),
                *[
                    (f"r{sheet_id}", "worksheet", f"/xl/worksheets/sheet{sheet_id}.xml")
                    for sheet_id in names_by_id
                ],
            ),
            "xl/sharedStrings.xml": f"<sst {main_xmlns}>{shared_strings}</sst>",
            **{
                f"xl/worksheets/sheet{sheet_id}.xml": f"<worksheet {main_xmlns}><sheetData>{sheets[name]}</sheetData></worksheet>"
                for sheet_id, name in names_by_id.items()
            },
        }
    )


def landing_files():
    header = (
        "respondent_id,as_of_year,loan_amount_000s,applicant_income_000s,county_name"
    )
    records = [
        '00-17,2007,010,0,"a,""b""\r\nc"',
        "",
        f"{'9' * 22},2007,NA,5,",
        "none,,7,2,NA",
        '"",2007,1,1, x ',
    ]
    loans_csv = "\r\n".join([header, *records])
    ragged_csv = f"{header},extra\n17,2007\n17,2007,1,2,c,d,e\n,\n"
    corrupt_archive = make_zip_archive(
        {"a.csv": loans_csv, "b.csv": ragged_csv}, zipfile.ZIP_STORED
    ).replace(b"1,2,c", b"1,2,X")
    rows_xml = (
        '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="C1" t="inlineStr"><is><t> a,"b"&#13;\n</t></is></c></row>'
        '<row r="2"><c r="A2" t="s"><v>1</v></c></row>'
        '<row r="4"><c r="B4"><f>1+1</f><v>2.50</v></c><c r="AA4" t="str"><v>x</v></c><c r="AB4"/></row>'
    )
    shared_strings = (
        "<si><r><t>Ri</t></r><r><t>ch é</t></r><rPh><t>hint</t></rPh></si><si><t/></si>"
    )
    files = {
        "archives/a b.zip": make_zip_archive(
            {
                "z.csv": loans_csv,
                "data/é.csv": ragged_csv,
                "notes.txt": "1,2",
                "UP.CSV": loans_csv,
            }
        ),
        "archives/B.zip": make_zip_archive(
            {"empty.csv": "", "header.csv": header, "one.csv": f"\n{header}\n,,,,\n"}
        ),
        "archives/cut.zip": make_zip_archive({"a.csv": loans_csv})[:-30],
        "archives/bad_checksum.zip": corrupt_archive,
        "archives/no_tables.zip": make_zip_archive({"readme.txt": "hello"}),
        "archives/zero.zip": b"",
        "archives/upper.ZIP": make_zip_archive({"a.csv": loans_csv}),
        "workbooks/book.xlsx": workbook(
            {
                "a/b": rows_xml,
                "Empty": "",
                "A_B": '<row r="3"><c r="A3"><v>1</v></c></row>',
            },
            shared_strings,
        ),
        "workbooks/bad_sheet.xlsx": workbook(
            {"good": rows_xml, "bad": "<row>"}, shared_strings
        ),
        "workbooks/not_a_workbook.xlsx": make_zip_archive({"a.csv": loans_csv}),
        "raw/store.csv": b"ID,OPEN,ACTIVE,Column1,Column2\n007,2023-02-28,TRUE,,\n8,2023-02-30,false,stray,\n",
        "raw/x/store.v2.csv": b"ID,Column1,OPEN\r\n9223372036854775808,kept,2023-01-01\r\n",
        "raw/x/y z/.hidden/price.csv": b'N,P,NOTE\n1,1.50,"a\nb"\n-2,3,5" pipe\n\n3\n',
        "raw/x/price.csv": b"N,P,NOTE\n",
        "raw/_x/price.csv": b"",
        "raw/x/shelf.csv": b"a b,file_path,A B\n1,2,3",
        "raw/load_skip/price.csv": b"N\n 1\n",
        "raw/load_skip/kept/price.csv": b"P,N\n,4\n",
        "raw/x/dept.csv": b"N\n\xff\n",
        "raw/x/price.CSV": b"N\n1\n",
        "notes.csv": b"N\n1\n",
    }
    return [
        {
            "file_path": path,
            "modified_at": datetime(2024 - index, 1, 1),
            "file_bytes": content,
        }
        for index, (path, content) in enumerate(files.items())
    ]


def make_diff_section(path, hunks="@@ -1 +1 @@\n-old\n+new {chunk} $1 %s\n"):
    return (
        f"diff --git a/{path} b/{path}\nindex 1..2\n--- a/{path}\n+++ b/{path}\n{hunks}"
    )


def repo_files():
    main_diff = "".join(
        [
            "preamble\n+++ b/not/a/section\n",
            make_diff_section(
                "src/a(1).x", "@@ -1 +1 @@\r\n+see diff --git a b\r\n+++ b/second\n\n"
            ),
            "diff --git a/logo b/logo\nBinary files a/logo and b/logo differ\n",
            "diff --git a/gone b/gone\n--- a/gone\n+++ /dev/null\n@@ -1 +0,0 @@\n-x\n",
            make_diff_section("missing.x"),
            make_diff_section("quiet.x", ""),
            make_diff_section("broken.x"),
            make_diff_section("c.x", "@@ -1 +1 @@\n+😀 no final line break"),
        ]
    )
    sources = {
        "src/a(1).x": "uses b.x\n",
        "b.x": "// a(1).x\n  // kept\n \n\r\n \\n dropped\nx <!-- one\n\ntwo --> y\r\n<!-->--> <!-- open",
        "lib/ab.x": "b.x and missing.x",
        "c.x": "lib/ab.x c.x " + "é" * 7_000,
        "quiet.x": "",
        "z/comments.x": "// quiet.x",
        "deep/c.x": "comments.x",
    }
    files = [
        *[("one", "source", path, text.encode()) for path, text in sources.items()],
        ("one", "source", "broken.x", b"a(1).x \xed\xa0\x80"),
        ("one", "diff", "main..dev", main_diff.encode()),
        ("one", "diff", "again/../dev", make_diff_section("src/a(1).x").encode()),
        ("one", "diff", "empty", b""),
        ("one", "diff", "undecodable", make_diff_section("b.x").encode() + b"\xff"),
        ("One", "source", "zz.x", b"a(1).x b.x"),
        ("only diffs", "diff", "main..dev", make_diff_section("b.x").encode()),
    ]
    return [
        dict(zip(["repo", "kind", "file_path", "file_bytes"], file)) for file in files
    ]
