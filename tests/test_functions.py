import csv
import re
from datetime import datetime, timedelta, timezone
from xml.etree.ElementTree import fromstring

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tidewheel.functions.csv_fields import field_count, last_field, quote_field
from tidewheel.functions.exact import exact_ratio, exact_sum, exact_value
from tidewheel.functions.markup import xml_leaf_elements
from tidewheel.functions.numbers import (
    digit_bucket,
    floor_div,
    parse_number,
    split_packed_key,
)
from tidewheel.functions.paths import base_name, parent_dir_name, safe_file_name, stem
from tidewheel.functions.records import drop_empty_fields, number_field, text_field
from tidewheel.functions.text import fill_template
from tidewheel.functions.times import (
    from_epoch,
    iso_text,
    parse_exact_time,
    time_literal,
    to_epoch,
)
from tidewheel.session import create_literal_table


@pytest.fixture
def evaluate(spark):
    def apply(column_fn, values, data_type="string"):
        df = create_literal_table(
            spark, [(value,) for value in values], f"value {data_type}"
        )
        return (
            df.select(column_fn(F.col("value")).alias("result"))
            .toArrow()["result"]
            .to_pylist()
        )

    return apply


def test_parse_number_accepts_only_plain_decimal_notation(evaluate):
    inputs = [
        "007",
        "-1",
        "2147483648",
        "1.5",
        "1.",
        ".5",
        "+1",
        " 1",
        "1\n",
        "1e3",
        "NaN",
        "١",
        None,
    ]
    assert (
        evaluate(lambda col: parse_number(col, "int"), inputs) == [7, -1] + [None] * 11
    )
    assert (
        evaluate(lambda col: parse_number(col, "double"), inputs)
        == [7, -1, 2147483648, 1.5] + [None] * 9
    )


def test_floor_div_rounds_toward_negative_infinity(evaluate):
    numbers = [-7, -6, -1, 0, 5, 6]
    assert evaluate(lambda col: floor_div(col, 3), numbers, "bigint") == [
        number // 3 for number in numbers
    ]


def test_exact_ratio_rounds_half_away_from_zero_without_double_rounding(spark):
    pairs = [
        ("1234999.6", "10000000"),
        ("1235", "10000"),
        ("1235", "-10000"),
        ("-1", "-3"),
        ("1", "0"),
        (".", "1"),
    ]
    ratio = exact_ratio(exact_sum(F.col("a")), exact_sum(F.col("b")), 3)
    rows = (
        create_literal_table(spark, pairs, "a string, b string")
        .groupBy("a", "b")
        .agg(ratio)
        .collect()
    )
    assert {row[:2]: row[2] for row in rows} == dict(
        zip(pairs, [0.123, 0.124, -0.124, 0.333, None, None])
    )


def test_exact_sum_preserves_precision_and_rejects_excess_digits(spark):
    def compute_sum(*values):
        df = create_literal_table(spark, [(value,) for value in values], "text string")
        return df.agg(exact_value(exact_sum(F.col("text")))).first()[0]

    large, tiny = "9" * 28, "0." + "0" * 27 + "1"
    assert (
        compute_sum(large, tiny + "0" * 50, f"-000{large}", "-0.5", "0.5", "1e3", None)
        == 1e-28
    )
    for oversized_value in (large + "9", tiny + "1"):
        with pytest.raises(PySparkException, match="Too many digits"):
            compute_sum("1", oversized_value)


@pytest.mark.parametrize("buckets", [10, 16, 7])
def test_digit_bucket_supports_arbitrary_length_numbers(evaluate, buckets):
    ids = ["00-17", " 5 ", "9" * 50 + "x3", "none", "٣", "", None]
    digits = [re.sub("[^0-9]", "", raw_id or "") for raw_id in ids]
    expected = [int(number) % buckets if number else None for number in digits]
    assert evaluate(lambda col: digit_bucket(col, buckets), ids) == expected


def test_split_packed_key_returns_zero_padded_fields(evaluate):
    def format_key(key):
        return F.concat_ws(
            "|", *split_packed_key(key, {"corp": 3, "store": 4, "dept": 3}).values()
        )

    assert evaluate(format_key, [12_345_678, 0, 12_340_005_006], "bigint") == [
        "001|2345|678",
        "000|0000|000",
        "123|0005|006",
    ]


def test_timestamp_conversions_ignore_session_timezone(evaluate):
    inputs = [
        datetime(2023, 3, 12, 2, 30, 0, 999_999),
        datetime(1969, 12, 31, 23, 59, 59, 500_500),
    ]
    assert evaluate(to_epoch, inputs, "timestamp_ntz") == [1_678_588_200, -1]
    assert evaluate(iso_text, inputs, "timestamp_ntz") == [
        "2023-03-12T02:30:00",
        "1969-12-31T23:59:59",
    ]
    truncated = evaluate(
        lambda col: from_epoch(to_epoch(col, "millisecond"), "millisecond"),
        inputs,
        "timestamp_ntz",
    )
    assert [timestamp.microsecond for timestamp in truncated] == [999_000, 500_000]


def test_time_literal_converts_aware_datetime_to_utc(evaluate):
    noon = datetime(2023, 7, 1, 12, tzinfo=timezone(timedelta(hours=2)))
    assert evaluate(lambda _: time_literal(noon), [""]) == [datetime(2023, 7, 1, 10)]


def test_parse_exact_time_accepts_only_valid_timestamps_in_exact_format(evaluate):
    invalid_inputs = [
        "2023-02-29 00:00:00",
        "2023-07-01 24:00:00",
        "2023-7-01 00:00:00",
        "2023-07-01T00:00:00",
        "2023",
    ]
    inputs = ["2024-02-29 23:59:59", "2024-02-29 23:59:59\n", *invalid_inputs]
    assert (
        evaluate(parse_exact_time, inputs)
        == [datetime(2024, 2, 29, 23, 59, 59)] + [None] * 6
    )


def test_extracts_path_components(evaluate):
    def split_path(path):
        return F.array(parent_dir_name(path), base_name(path), stem(path))

    assert evaluate(split_path, ["a/b.c/d.e.f", "plain", "a/.hidden"]) == [
        ["b.c", "d.e.f", "d"],
        ["", "plain", "plain"],
        ["a", ".hidden", ""],
    ]


def test_file_names_are_sanitized_and_unique(evaluate):
    keys = [
        "100",
        "ab",
        "AB",
        "a/b",
        "a_b",
        "..",
        "",
        "_x",
        ".x",
        "é" * 500,
        "é" * 501,
        "a" * 65,
    ]
    names = evaluate(safe_file_name, keys)
    assert names[:2] == ["100", "ab"]
    assert len({name.lower() for name in names}) == len(keys)
    assert all(
        re.fullmatch(r"[A-Za-z0-9~][A-Za-z0-9_~-]{0,99}", name) for name in names
    )


def test_csv_field_parsing_matches_standard_library(evaluate):
    records = [
        "",
        ",",
        "a",
        'a,"b,c"',
        '"a"",b",',
        '5" pipe,6" pipe',
        '"","x ""y"""',
        f'a,"{"," * 50_000}"',
    ]
    fields = [next(csv.reader([record])) for record in records]
    assert evaluate(field_count, records) == [len(values) for values in fields]
    assert evaluate(last_field, records) == [
        values and values[-1] or None for values in fields
    ]


def test_fields_are_quoted_only_when_needed(evaluate):
    assert evaluate(quote_field, [" a ", 'a"b', "a,b", "a\r", None]) == [
        " a ",
        '"a""b"',
        '"a,b"',
        '"a\r"',
        "",
    ]


def test_xml_text_round_trips_through_parser(evaluate):
    inputs = ["a < b &amp; ]]> \r\n\t😀", "bell\x07", "", None]
    elements = evaluate(lambda _: xml_leaf_elements(["value"])[0], inputs)
    assert [fromstring(xml).text for xml in elements[:2]] == [inputs[0], "bell�"]
    assert elements[2:] == [None, None]


def test_fill_template_substitutes_values_verbatim(evaluate):
    rendered = evaluate(
        lambda col: fill_template("{{{a}}} 100% {a}", a=col), ["{a} $1 %s"]
    )
    assert rendered == ["{{a} $1 %s} 100% {a} $1 %s"]
    with pytest.raises(ValueError, match="unknown"):
        fill_template("{unknown}", a=F.lit(""))


@pytest.mark.parametrize(
    ("drop_zeros", "expected"), [(True, ["text"]), (False, ["text", "number"])]
)
def test_drop_empty_fields_optionally_drops_zeros(evaluate, drop_zeros, expected):
    def get_remaining_labels(col):
        record = F.array(
            text_field("text", col), number_field("number", col.try_cast("int"))
        )
        return drop_empty_fields(record, drop_zeros)["label"]

    assert evaluate(get_remaining_labels, ["0", "", None]) == [expected, [], []]
