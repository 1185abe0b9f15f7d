"""Tests for column expressions. All malformed inputs are synthetic."""

from datetime import datetime

from pyspark.sql.functions import col, concat, lit

from tablewise.functions import times
from tablewise.functions.columns import search_sorted_right, array_indices_of
from tablewise.functions.json_text import json_integer, parse_json_object, json_string
from tablewise.functions.text import (
    parse_decimal,
    parse_minute,
    parse_percent,
    has_any_path_prefix,
)
from tests.support import assert_rows_equal, table

# A local time that falls in the session time zone's DST gap.
SKIPPED = datetime(2024, 3, 10, 2, 30)


def assert_maps(spark, kind, column_fn, expected):
    input_df = table(spark, f"value {kind}", [(value,) for value in expected])
    assert_rows_equal(
        input_df.select("value", column_fn(col("value"))), expected.items()
    )


def test_parse_decimal_requires_full_match(spark):
    rejected = dict.fromkeys(
        [None, "", " 1", "1\n", "1.", ".5", "+1", "1e3", "NaN", "1,5", "٣"]
    )
    assert_maps(
        spark, "STRING", parse_decimal, {"-12.50": -12.5, "007": 7.0} | rejected
    )


def test_parse_minute_requires_valid_timestamp_in_exact_format(spark):
    rejected = dict.fromkeys(
        [
            "2024-3-5 7:05",
            "2023-02-29 10:00",
            "2024-03-01 24:00",
            "2024-03-01 10:00:00",
            "M",
        ]
    )
    assert_maps(spark, "STRING", parse_minute, {"2024-03-10 02:30": SKIPPED} | rejected)


def test_parse_percent(spark):
    expected = {
        "+1.20%": 1.2,
        "−0.35%": -0.35,
        "2%%": 2.0,
        "3": 3.0,
        "1,5%": None,
        "%1": None,
        "1%[a]": None,
    }
    assert_maps(spark, "STRING", parse_percent, expected)


def test_path_prefixes_match_whole_segments(spark):
    expected = {
        "a": True,
        "a/b": True,
        "a_b": False,
        "x/y/z": True,
        "x/yz": False,
        "x": False,
    }
    assert_maps(
        spark, "STRING", lambda key: has_any_path_prefix(key, ["a", "x/y"]), expected
    )


def test_parse_json_object_requires_single_complete_object(spark):
    valid = ["{}", ' {"a":1} ', '{"n":1,"n":2}', '{"n":[{}]}']
    invalid = [
        "",
        "null",
        "[]",
        "[{}]",
        '"text"',
        '{"n":1',
        '{"n":1} x',
        "{},{}",
        "{'n':1}",
        '{"n":NaN}',
        '{"n":1}}',
    ]
    # Synthetic injection attempts that try to close the JSON envelope wrapped around the input for parsing.
    injections = [
        '{"n":1},"more":2',
        '{"n":1}],"count":1} junk',
        '{"n":1}],"seal":1} junk',
    ]
    expected = dict.fromkeys(valid, True) | dict.fromkeys(
        [*invalid, *injections], False
    )
    assert_maps(
        spark,
        "STRING",
        lambda text: parse_json_object(text, "n: VARIANT").isNotNull(),
        expected,
    )


def test_json_values_are_not_coerced(spark):
    def make_parser(extract):
        return lambda text: extract(
            parse_json_object(concat(lit('{"n":'), text, lit("}")), "n: VARIANT")["n"]
        )

    rejected = dict.fromkeys(["1.0", "1e2", "true", "null", "[1]", "9" * 20])
    assert_maps(
        spark, "STRING", make_parser(json_integer), {"-5": -5, '"5"': None} | rejected
    )
    assert_maps(
        spark, "STRING", make_parser(json_string), {"-5": None, '"5"': "5"} | rejected
    )


def test_timestamps_round_trip_through_strings_and_zoned_timestamps(spark):
    formatted = {
        SKIPPED: "2024-03-10 02:30:00.000000 +0000",
        datetime(1969, 12, 31, 23, 59, 59, 120): "1969-12-31 23:59:59.000120 +0000",
        None: None,
    }
    assert_maps(spark, "TIMESTAMP_NTZ", times.format_with_offset, formatted)
    extra_cases = {"2024-03-10 08:00:00.000000 +0530": SKIPPED, "soon": None}
    assert_maps(
        spark,
        "STRING",
        times.parse_with_offset,
        {text: ts for ts, text in formatted.items()} | extra_cases,
    )
    assert_maps(
        spark,
        "TIMESTAMP_NTZ",
        lambda ts: times.from_zoned(times.to_zoned(ts)),
        {ts: ts for ts in formatted},
    )


def test_schedule_tick_to_utc_handles_dst_transitions(spark):
    def make_chicago_converter(hourly):
        return lambda local_ts: times.schedule_tick_to_utc(
            local_ts, lit("America/Chicago"), lit(hourly)
        )

    nonexistent = datetime(2019, 3, 10, 2, 30)
    ambiguous = datetime(2019, 11, 3, 1, 30)
    common = {datetime(2019, 11, 2, 1, 30): datetime(2019, 11, 2, 6, 30)}
    daily = {
        nonexistent: datetime(2019, 3, 10, 8),
        ambiguous: datetime(2019, 11, 3, 7, 30),
    }
    assert_maps(spark, "TIMESTAMP_NTZ", make_chicago_converter(False), common | daily)
    assert_maps(
        spark,
        "TIMESTAMP_NTZ",
        make_chicago_converter(True),
        common | {nonexistent: None, ambiguous: datetime(2019, 11, 3, 6, 30)},
    )


def test_binary_search_for_every_length_and_position(spark):
    cases = [
        (list(range(0, 2 * length, 2)), value)
        for length in range(18)
        for value in range(-1, 2 * length + 1)
    ]
    result_df = table(spark, "items ARRAY<INT>, value INT", cases).select(
        "*", search_sorted_right(col("items"), col("value"))
    )
    assert_rows_equal(
        result_df,
        [
            (items, value, sum(item <= value for item in items))
            for items, value in cases
        ],
    )


def test_array_indices_of_handles_unsorted_array(spark):
    df = table(
        spark,
        "items ARRAY<STRING>, wanted ARRAY<STRING>",
        [(list("cab"), list("bzcA")), ([], ["a"])],
    )
    assert_rows_equal(
        df.select(array_indices_of("items", "wanted")),
        [([2, None, 0, None],), ([None],)],
    )
