"""Tests for partition calendars, spines, ranges and mappings, using cases that can be verified by hand."""

from bisect import bisect_left, bisect_right
from datetime import UTC, date, datetime, timedelta
from zoneinfo import ZoneInfo

import pytest

from tablewise.operators.lineage.partition_graph import partition_links
from tablewise.operators.lineage.ranges import partition_impact
from tablewise.operators.partitions import coverage, mappings, spine
from tablewise.operators.partitions.calendars import (
    Calendar,
    TickRule,
    assign_partitions,
)
from tests.support import assert_rows_equal, table


def asset(key, grain=None, start=None, **extra_fields):
    return {
        "asset_key": key,
        "grain": grain,
        "start_date": start and date.fromisoformat(start),
        **extra_fields,
    }


def brute_force_ticks(calendar, start, end):
    """Compute expected UTC ticks by scanning in 15-minute steps, accounting for local times skipped by DST."""
    step = timedelta(minutes=15)
    zone = ZoneInfo(calendar.zone)
    ticks = {}
    utc_times = [start + step * i for i in range((end - start) // step)]
    local_times = [
        utc_time.replace(tzinfo=UTC).astimezone(zone).replace(tzinfo=None)
        for utc_time in utc_times
    ]
    for utc_time, previous, current in zip(utc_times[1:], local_times, local_times[1:]):
        for local_time in {
            current,
            *[previous + step * i for i in range(1, (current - previous) // step)],
        }:
            fields = (
                local_time.minute,
                local_time.hour,
                local_time.day,
                local_time.month,
                local_time.isoweekday() % 7,
            )
            for rule in calendar.rules:
                allowed_values = (
                    rule.minutes,
                    rule.hours,
                    rule.days,
                    rule.months,
                    rule.weekdays,
                )
                is_due = all(
                    values is None or field in values
                    for field, values in zip(fields, allowed_values)
                )
                if is_due and (
                    rule.hours is not None
                    or (local_time == current and (rule, local_time) not in ticks)
                ):
                    ticks[rule, local_time] = utc_time
    return sorted(set(ticks.values()))


@pytest.mark.parametrize(
    "calendar, end_closed",
    [
        (Calendar.hourly(15), True),
        (Calendar.weekly(3, 6, 30), False),
        (Calendar.hourly(30, "America/Chicago"), False),
        (Calendar.daily(2, 15, "Australia/Lord_Howe"), True),
        (Calendar.daily(0, 0, "America/Havana"), False),
        (Calendar.monthly(31, 23, 45, "Pacific/Kiritimati"), False),
        (
            Calendar(
                (
                    TickRule((0, 30), (2, 9), weekdays=(0,)),
                    TickRule((30,), (9,), (1, 29), (2, 3)),
                ),
                "Europe/Berlin",
            ),
            False,
        ),
    ],
)
def test_assigns_rows_to_correct_partition_windows(spark, calendar, end_closed):
    ticks = brute_force_ticks(calendar, datetime(2023, 12, 1), datetime(2025, 2, 5))
    timestamps = [datetime(2024, 1, 1) + timedelta(minutes=75) * i for i in range(7000)]
    tick_indices = [
        (bisect_left if end_closed else bisect_right)(ticks, ts) for ts in timestamps
    ]
    assigned_df = assign_partitions(
        table(spark, "ts TIMESTAMP_NTZ", [(None,), *zip(timestamps)]),
        "ts",
        calendar,
        end_closed,
    )
    expected = [
        (ts, ticks[index - 1], ticks[index])
        for ts, index in zip(timestamps, tick_indices)
    ]
    assert_rows_equal(
        assigned_df.drop("partition_key"), [(None, None, None), *expected]
    )


def test_calendar_supports_multi_year_gaps_between_ticks(spark):
    leap_days = Calendar((TickRule(hours=(0,), days=(29,), months=(2,)),))
    assigned_df = assign_partitions(
        table(spark, "ts TIMESTAMP_NTZ", [(datetime(2101, 1, 1),)]), "ts", leap_days
    )
    assert_rows_equal(
        assigned_df.drop("ts"),
        [("2096-02-29", datetime(2096, 2, 29), datetime(2104, 2, 29))],
    )


@pytest.mark.parametrize(
    "fields", [{"hours": (24,)}, {"minutes": ()}, {"days": (30,), "months": (2,)}]
)
def test_rejects_unsatisfiable_tick_rules(fields):
    with pytest.raises(ValueError):
        TickRule(**fields)


def test_spine_generates_expected_partition_keys(spark):
    assets = [
        asset("ahead", "daily", "2021-05-05", end_offset=1),
        asset("behind", "daily", "2021-05-05", end_offset=-1),
        asset("future", "weekly", "2021-06-01", end_offset=1),
        asset("month_end", "monthly", "2020-12-15", day_offset=31),
        asset("grid", "daily", "2021-05-06", static_keys=["z", "a", "z"]),
        asset("no_keys", static_keys=[]),
        asset("no_start", "daily"),
        asset("plain"),
    ]
    keys_by_asset = {}
    for row in (
        spine.partitions(table(spark, "asset_nodes", assets), datetime(2021, 5, 7))
        .orderBy("ordinal")
        .collect()
    ):
        keys_by_asset.setdefault(row.asset_key, []).append(row.partition_key)
    assert keys_by_asset == {
        "ahead": ["2021-05-05", "2021-05-06", "2021-05-07"],
        "behind": ["2021-05-05"],
        "future": ["2021-06-06"],
        "month_end": ["2020-12-31", "2021-01-31"],
        "grid": ["2021-05-06|z", "2021-05-06|a"],
        "plain": [None],
    }


def test_compact_and_expand_key_ranges_round_trip(spark, at_any_size):
    spine_df = spine.partitions(
        table(spark, "asset_nodes", [asset("a", "hourly", "2021-05-01")]),
        datetime(2021, 5, 7),
    )
    subset_df = spine_df.filter("ordinal % 7 != 0 AND ordinal % 5 != 0")
    ranges = coverage.compact_key_ranges(subset_df)
    assert ranges.agg({"n_partitions": "max"}).first()[0] == 4
    assert_rows_equal(
        coverage.expand_key_ranges(ranges, spine_df).partitions, subset_df.collect()
    )


def test_reports_invalid_key_ranges(spark):
    spine_df = spine.partitions(
        table(spark, "asset_nodes", [asset("a", static_keys=["S", "M", "L"])]),
        datetime(2021, 5, 7),
    )
    ranges = [
        ("a", "S", "M"),
        ("a", "M", "M"),
        ("a", "L", "S"),
        ("a", None, "S"),
        ("a", "S", "XL"),
    ]
    expanded = coverage.expand_key_ranges(
        table(spark, "asset_key STRING, first_key STRING, last_key STRING", ranges),
        spine_df,
    )
    assert_rows_equal(expanded.partitions.select("partition_key"), [("S",), ("M",)])
    reasons = ["reversed", "unknown_first_key", "unknown_last_key"]
    assert_rows_equal(
        expanded.rejected,
        [(*bounds, reason) for bounds, reason in zip(ranges[2:], reasons)],
    )


def test_overlapping_ranges_are_flattened_by_priority(spark):
    def make_ranges(*rows):
        return [
            ("a", status, datetime(2022, 1, start), datetime(2022, 1, end))
            for status, start, end in rows
        ]

    input_rows = make_ranges(
        ("ok", 2, 6),
        ("ok", 4, 9),
        ("bad", 5, 7),
        ("busy", 6, 7),
        ("ok", 9, 10),
        ("bad", 12, 13),
        ("busy", 3, 3),
    )
    ranges = table(
        spark,
        "key STRING, status STRING, range_start TIMESTAMP_NTZ, range_end TIMESTAMP_NTZ",
        input_rows,
    )
    flattened_df = coverage.flatten_ranges(
        ranges, ["key"], priority=["busy", "bad", "ok"]
    )
    assert_rows_equal(
        flattened_df,
        make_ranges(
            ("ok", 2, 5), ("bad", 5, 6), ("busy", 6, 7), ("ok", 7, 10), ("bad", 12, 13)
        ),
    )


def test_windows_map_across_grains_and_shifts(spark):
    assets = [
        asset(grain, grain, "2021-05-01") for grain in ("hourly", "daily", "monthly")
    ]
    deps = [
        ("daily", "hourly"),
        ("hourly", "daily"),
        ("monthly", "daily"),
        ("daily", "daily", None, -1, -1),
    ]
    edges = mappings.enrich_edges(
        table(spark, "asset_nodes", assets), table(spark, "asset_deps", deps)
    )
    parent_keys = {}
    for pair in (
        mappings.rule_based_partition_pairs(edges, datetime(2021, 7, 1))
        .orderBy("parent_key")
        .collect()
    ):
        parent_keys.setdefault((pair.child, pair.child_key, pair.parent), []).append(
            pair.parent_key
        )
    assert parent_keys["hourly", "2021-05-07-05:00", "daily"] == ["2021-05-07"]
    assert parent_keys["daily", "2021-05-07", "hourly"] == [
        f"2021-05-07-{hour:02}:00" for hour in range(24)
    ]
    assert parent_keys["monthly", "2021-06-01", "daily"] == [
        f"2021-06-{day:02}" for day in range(1, 31)
    ]
    assert parent_keys["daily", "2021-05-02", "daily"] == ["2021-05-01"]
    assert ("daily", "2021-05-01", "daily") not in parent_keys


def test_window_coverage_counts_only_existing_parent_partitions(spark):
    start_dates = {
        "whole": "2021-05-02",
        "late": "2021-05-08",
        "future": "2021-06-01",
        "unstarted": None,
    }
    assets = [asset("weeks", "weekly", "2021-05-02")]
    assets += [
        asset(name, "daily", start, end_offset=1) for name, start in start_dates.items()
    ]
    deps = table(spark, "asset_deps", [("weeks", name) for name in start_dates])
    edges = mappings.enrich_edges(table(spark, "asset_nodes", assets), deps)
    overlaps = mappings.window_overlaps(edges, datetime(2021, 5, 9)).groupBy(
        "parent", "covered"
    )
    expected = [
        ("whole", True, 7),
        ("late", False, 1),
        ("future", False, 0),
        ("unstarted", False, 0),
    ]
    assert_rows_equal(overlaps.agg({"parent_key": "count"}), expected)


def test_maps_large_static_key_lists(spark):
    keys = [f"customer {i}" for i in range(30_000)]
    assets = table(
        spark,
        "asset_nodes",
        [asset("a", static_keys=keys), asset("b", static_keys=keys[:9:-1])],
    )
    edges = mappings.enrich_edges(assets, table(spark, "asset_deps", [("b", "a")]))
    pairs = mappings.rule_based_partition_pairs(edges, datetime(2021, 5, 1))
    assert_rows_equal(
        pairs.select("child_key", "parent_key"), zip(keys[10:], keys[10:])
    )


def test_all_partitions_mapping_avoids_cartesian_product(spark):
    assets = table(
        spark, "asset_nodes", [asset(name, "hourly", "2021-05-01") for name in "abc"]
    )
    edges = mappings.enrich_edges(
        assets, table(spark, "asset_deps", [("b", "a", "all"), ("c", "a", "all")])
    )
    assert (
        partition_links(mappings.rule_based_reads(edges, datetime(2021, 5, 11))).count()
        == 3 * 240
    )


def test_impact_propagates_through_long_self_dependency_chain(spark):
    assets = table(
        spark,
        "asset_nodes",
        [asset("a", "hourly", "2021-05-01"), asset("b", "daily", "2021-05-01")],
    )
    deps = table(spark, "asset_deps", [("a", "a", None, -2, -1), ("b", "a")])
    changed_df = table(
        spark,
        "event_logs",
        [{"id": 1, "asset_key": "a", "partition_key": "2021-05-01-00:00"}],
    )
    impact_df = partition_impact(changed_df, assets, deps, datetime(2021, 5, 21)).drop(
        "partition_key"
    )
    expected_hourly = [("a", (hour + 1) // 2) for hour in range(480)]
    assert_rows_equal(
        impact_df, expected_hourly + [("b", 12 * day + 1) for day in range(20)]
    )
