"""Tests for parsing metrics from event bodies and building series. All bodies, valid or malformed, are synthetic."""

from datetime import datetime

from tablewise.functions.json_text import parse_json_number_map
from tablewise.operators.history.events import MATERIALIZATION, OBSERVATION
from tablewise.operators.history.metrics import metric_series
from tests.support import assert_rows_equal, table


def test_parses_only_direct_numeric_fields_and_uses_last_duplicate_key(spark):
    cases = {
        '{"metadata": {"a": 1, "A": -2.5e1 , "": 0, "b": "3", "c": true, "e": [4]}}': {
            "": 0,
            "A": -25,
            "a": 1,
        },
        '{"metadata": {"a": 1, "a": 2, "b": 1, "b": "x", "c": {"n": 1, "n": 2}, "d": 1, "d": null}}': {
            "a": 2
        },
        r'{"note": "\\", "metadata": {"é\"": 123456789012345678901}}': {
            'é"': 123456789012345678901.0
        },
        '{"long": "' + r"x\n" * 30_000 + '", "metadata": {"a": 1}}': {"a": 1},
        '{"metadata": {"a": 1}': {},
        '{"metadata": {"a": 1}} x': {},
        '{"metadata": {"a": NaN}}': {},
        '{"metadata": [{"a": 1}], "other": {"a": 1}}': {},
    }
    parsed_df = table(spark, "body STRING", zip(cases)).select(
        "body", parse_json_number_map("body", "metadata")
    )
    assert {body: metrics or {} for body, metrics in parsed_df.collect()} == cases


def test_time_and_partition_series_report_gaps_as_nulls(spark):
    def make_event(event_id, hour, event_type, asset_key, partition_key, metadata):
        return (
            event_id,
            "r",
            event_type,
            datetime(2024, 1, 1, hour),
            None,
            asset_key,
            partition_key,
            f'{{"metadata": {{{metadata}}}}}',
        )

    events = [
        make_event(1, 9, MATERIALIZATION, "plain", "stray", '"rows": 5'),
        make_event(2, 8, OBSERVATION, "plain", None, '"rows": 7, "size": 1'),
        make_event(3, 1, MATERIALIZATION, "plain", None, '"wiped": 1'),
        make_event(4, 1, MATERIALIZATION, "keyed", "x", '"rows": 1, "superseded": 1'),
        make_event(5, 2, MATERIALIZATION, "keyed", "x", ""),
        make_event(6, 3, OBSERVATION, "keyed", "x", '"rows": 2'),
        make_event(7, 3, OBSERVATION, "keyed", "y", '"rows": 3'),
        make_event(8, 3, MATERIALIZATION, "undeclared", None, '"rows": 3'),
    ]
    unpartitioned_asset = {
        "asset_key": "plain",
        "wipe_timestamp": datetime(2024, 1, 1, 1),
    }
    assets = table(
        spark,
        "asset_nodes",
        [unpartitioned_asset, {"asset_key": "keyed", "static_keys": ["z", "y", "x"]}],
    )
    expected = [
        ("plain", "rows", 0, None, 2, 7.0, 5.0, 7.0),
        ("plain", "rows", 1, None, 1, 5.0, 5.0, 7.0),
        ("plain", "size", 0, None, 2, 1.0, 1.0, 1.0),
        ("plain", "size", 1, None, 1, None, 1.0, 1.0),
        ("keyed", "rows", 0, "z", None, None, 3.0, 3.0),
        ("keyed", "rows", 1, "y", 7, 3.0, 3.0, 3.0),
        ("keyed", "rows", 2, "x", 5, None, 3.0, 3.0),
    ]
    assert_rows_equal(
        metric_series(table(spark, "event_logs", events), assets, datetime(2024, 2, 1)),
        expected,
    )
