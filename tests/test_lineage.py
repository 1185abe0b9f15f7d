"""Tests for logical versions, staleness, data time and freshness, with hand-computed expected results."""

from datetime import date, datetime
from hashlib import sha256

import pytest

from tablewise.operators.history.events import MATERIALIZATION, OBSERVATION
from tablewise.operators.history.tags import (
    CODE_VERSION,
    DATA_VERSION,
    INPUT_VERSION_PREFIX,
)
from tablewise.operators.lineage.backfills import backfill_progress
from tablewise.operators.lineage.data_time import data_times
from tablewise.operators.lineage.freshness import freshness_report
from tablewise.operators.lineage.provenance import logical_versions
from tablewise.operators.lineage.staleness import assess_staleness, root_causes
from tablewise.operators.ordered_joins import AsOfIndex
from tablewise.operators.partitions.calendars import Calendar
from tests.support import assert_rows_equal, table


def at(hour, minute=0):
    return datetime(2022, 1, 1, hour, minute)


def make_assets(spark, names, **overrides):
    defaults = {"is_source": False, "is_observable": True}
    return table(
        spark,
        "asset_nodes",
        [{"asset_key": name, **defaults, **overrides.get(name, {})} for name in names],
    )


def make_deps(spark, edges):
    """Build the dependency table from parent-child pairs: ``"ab bc"`` means a -> b and b -> c."""
    return table(
        spark,
        "asset_deps",
        [{"parent": parent, "child": child} for parent, child in edges.split()],
    )


def make_history(spark, *events):
    """Build the event log and tag tables from (asset key, event type, tags) tuples. Event n occurs at hour n."""
    log = [
        {"id": n, "ts": at(n), "asset_key": key, "event_type": event_type}
        for n, (key, event_type, _) in enumerate(events)
    ]
    tags = [
        (n, key, *tag)
        for n, (key, _, tags) in enumerate(events)
        for tag in tags.items()
    ]
    tag_rows = [(tag_id, *tag) for tag_id, tag in enumerate(tags)]
    return table(spark, "event_logs", log), table(spark, "asset_event_tags", tag_rows)


def built(key, version="d1", **inputs):
    input_tags = {
        INPUT_VERSION_PREFIX + parent: value for parent, value in inputs.items()
    }
    return (
        key,
        MATERIALIZATION,
        {CODE_VERSION: "v1", DATA_VERSION: version, **input_tags},
    )


def test_logical_version_hashes_longer_key_before_its_prefix(spark):
    _, tags = make_history(
        spark,
        built("x", **{"a": "1", "a/b": "2", "b": "3"}),
        built("x"),
        built("x", a="UNKNOWN"),
    )
    expected = [
        (3, sha256(b"v1213").hexdigest()),
        (0, sha256(b"v1").hexdigest()),
        (1, "UNKNOWN"),
    ]
    assert_rows_equal(
        logical_versions(tags).select("n_inputs", "logical_version"), expected
    )


def test_staleness_propagates_downstream_and_reports_root_causes(spark):
    events = [
        built("a"),
        built("b", a="d1"),
        built("c", b="d1"),
        built("a", "d2"),
        built("p"),
        built("q", p="old"),
    ]
    assets = make_assets(
        spark, "abcmpq", c={"code_version": "v2"}, p={"static_keys": ["x"]}
    )
    staleness = assess_staleness(
        *make_history(spark, *events), assets, make_deps(spark, "ab bc cm pq")
    )
    assert_rows_equal(
        staleness.statuses,
        zip("abcmpq", ["FRESH", "STALE", "STALE", "MISSING", "FRESH", "FRESH"]),
    )
    expected_causes = [
        ("b", "a", "new_version"),
        ("c", "b", "stale_parent"),
        ("c", None, "code_changed"),
    ]
    assert_rows_equal(staleness.causes.drop("category"), expected_causes)
    expected_root_causes = [
        ("b", "a", "new_version", 1),
        ("c", "a", "new_version", 2),
        ("c", "c", "code_changed", 0),
    ]
    assert_rows_equal(
        root_causes(staleness.causes).drop("category", "dependency"),
        expected_root_causes,
    )


def test_data_time_derives_from_consumed_upstream_records(spark):
    log, tags = make_history(spark, *map(built, "aceabd"))
    times = data_times(
        log,
        tags,
        make_assets(spark, "abcdef"),
        make_deps(spark, "ab ac bd cd ce df"),
        as_of=at(23),
    )
    assert_rows_equal(times, zip("abcdef", [at(3), at(3), at(0), at(0), at(0), None]))


def test_input_lookups_are_limited_to_lineage_of_requested_assets(spark, monkeypatch):
    row_counts = []
    original_look_up = AsOfIndex.look_up
    monkeypatch.setattr(
        AsOfIndex,
        "look_up",
        lambda *args: row_counts.append(args[1].count()) or original_look_up(*args),
    )
    log, tags = make_history(spark, *map(built, "abcd" * 5))
    assets = make_assets(spark, "abcd")
    times = data_times(
        log,
        tags,
        assets,
        make_deps(spark, "ab bc ad"),
        at(23),
        wanted=assets.filter("asset_key = 'c'"),
    )
    assert_rows_equal(times, [("c", at(16))])
    assert row_counts == [1, 1, 1]


@pytest.mark.parametrize(
    "before, after, complete_to",
    [([], [1], None), ([2, 3], [1], None), ([1, 2, 4], [3], 3)],
)
def test_data_time_reflects_daily_parent_completeness_at_read_time(
    spark, before, after, complete_to
):
    keys = [
        *(f"2021-12-0{day}" for day in before),
        None,
        *(f"2021-12-0{day}" for day in after),
    ]
    events = [
        (n, "r", MATERIALIZATION, at(n), None, "a" if key else "b", key)
        for n, key in enumerate(keys)
    ]
    assets = make_assets(
        spark, "ab", a={"grain": "daily", "start_date": date(2021, 12, 1)}
    )
    log = table(spark, "event_logs", events)
    tags = table(spark, "asset_event_tags", [])
    times = data_times(log, tags, assets, make_deps(spark, "ab"), at(23)).filter(
        "asset_key = 'b'"
    )
    assert_rows_equal(times, [("b", complete_to and datetime(2021, 12, complete_to))])


def test_observed_source_is_current_until_data_version_changes(spark):
    def make_observation(version):
        return "s", OBSERVATION, {DATA_VERSION: version}

    log, tags = make_history(
        spark,
        make_observation("1"),
        built("a"),
        make_observation("1"),
        make_observation(None),
        built("b"),
        make_observation("2"),
        built("c"),
    )
    times = data_times(
        log,
        tags,
        make_assets(spark, "sabc", s={"is_source": True}),
        make_deps(spark, "sa sb sc"),
        at(23),
    )
    assert_rows_equal(times, zip("sabc", [at(23), at(5), None, at(23)]))


@pytest.mark.parametrize(
    "policy, calendar, data_time, as_of, minutes",
    [
        ({"max_lag_minutes": 30}, None, at(0), at(1), 30.0),
        ({"max_lag_minutes": 30}, None, at(0, 45), at(1), 0.0),
        ({"max_lag_minutes": 30}, None, None, at(1), None),
        (
            {"max_lag_minutes": 60, "due_hour": 9, "tz_name": "Asia/Kolkata"},
            None,
            at(0),
            at(20),
            150.0,
        ),
        ({"max_lag_minutes": 300}, Calendar.hourly(), at(1, 15), at(7, 45), 45.0),
    ],
)
def test_minutes_overdue(spark, policy, calendar, data_time, as_of, minutes):
    times = table(
        spark, "asset_key STRING, data_time TIMESTAMP_NTZ", [("a", data_time)]
    )
    report = freshness_report(times, make_assets(spark, "a", a=policy), as_of, calendar)
    assert_rows_equal(report.select("minutes_overdue"), [(minutes,)])


def test_failure_propagates_downstream_only_within_same_backfill(spark):
    daily = {"grain": "daily", "start_date": date(2021, 12, 30)}
    first_key, last_key = "2021-12-30", "2021-12-31"
    ranges = table(
        spark,
        "backfill_targets",
        [(name, None, key, first_key, last_key) for name in "xy" for key in "ab"],
    )
    flag_schema = "requested BOOLEAN, materialized BOOLEAN, abandoned BOOLEAN"
    events = [
        ("x", "a", first_key, True, False, True),
        *[("x", key, last_key, True, True, False) for key in "ab"],
    ]
    activity = table(
        spark,
        f"backfill_id STRING, asset_key STRING, partition_key STRING, {flag_schema}",
        events,
    )
    progress = backfill_progress(
        ranges,
        activity,
        make_assets(spark, "ab", a=daily, b=daily),
        make_deps(spark, "ab"),
        at(0),
    )
    expected = [
        (name, key, int(name == "x"), name == "x") for name in "xy" for key in "ab"
    ]
    assert_rows_equal(
        progress.select("backfill_id", "asset_key", "n_failed", "is_complete"), expected
    )
