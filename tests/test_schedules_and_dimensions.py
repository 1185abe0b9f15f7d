"""Tests for per-asset irregular calendars and multi-dimensional partitions, using hand-computed expected values."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    left,
    lit,
    sort_array,
)

from tablewise.functions.times import format_local
from tablewise.operators.joins import union_all
from tablewise.operators.lineage.freshness import deadline_history
from tablewise.operators.partitions import dimensions
from tablewise.operators.partitions.audits import (
    audit_windows,
    calendar_edges,
    window_inputs,
)
from tablewise.operators.partitions.dimensions import (
    DimensionMapping,
    grid,
    dimension_from_list,
    roll_up,
)
from tablewise.operators.partitions.schedules import (
    build_calendar,
    build_rule,
    build_schedule,
    scheduled_windows,
)
from tablewise.plans.partitions.coverage import (
    daily_list_gaps,
    update_partition_registry,
)
from tests.support import assert_rows_equal, table

WRITES_SCHEMA = "asset_key STRING, partition_key STRING, ts TIMESTAMP_NTZ"


def may(day, hour=0):
    """Return a datetime in May 2021. May 3 is a Monday."""
    return datetime(2021, 5, day, hour)


def calendar(
    *rules,
    start=date(2021, 5, 6),
    key_format="yyyy/MM/dd",
    zone="UTC",
    end=None,
    offset=0,
):
    return build_calendar(
        build_schedule(array(*rules), lit(zone)),
        lit(start),
        lit(key_format),
        lit(end),
        offset,
    )


def make_assets(spark, **calendars):
    dfs = [
        spark.range(1).select(lit(key), spec).toDF("asset_key", "calendar")
        for key, spec in calendars.items()
    ]
    return union_all(dfs)


def test_scheduled_windows_use_per_asset_schedule_key_format_and_end_date(spark):
    daily_rule = build_rule(hours=[0])
    assets = make_assets(
        spark,
        workdays=calendar(build_rule(hours=[0], weekdays=range(1, 6))),
        union=calendar(
            build_rule(hours=[0], days=[7, 9]),
            build_rule(hours=[0], weekdays=[0, 1]),
            key_format="d.M.",
        ),
        retired=calendar(daily_rule, end=date(2021, 5, 8), offset=5),
        shortened=calendar(daily_rule, end=date(2021, 5, 8), offset=-1),
        leap_days=calendar(
            build_rule(hours=[0], days=[29], months=[2]), key_format="yyyy", offset=1
        ),
        unstarted=calendar(daily_rule, start=None, offset=3),
    )
    expected = [
        ("workdays", 0, "2021/05/06", may(6), may(7)),
        ("workdays", 1, "2021/05/07", may(7), may(10)),
        ("union", 0, "7.5.", may(7), may(9)),
        ("union", 1, "9.5.", may(9), may(10)),
        ("retired", 0, "2021/05/06", may(6), may(7)),
        ("retired", 1, "2021/05/07", may(7), may(8)),
        ("shortened", 0, "2021/05/06", may(6), may(7)),
        ("leap_days", 0, "2024", datetime(2024, 2, 29), datetime(2028, 2, 29)),
    ]
    assert_rows_equal(scheduled_windows(assets, may(10, 23)), expected)


def test_format_local_preserves_time_in_session_timezone_dst_gap(spark):
    dst_gap_df = table(spark, "at TIMESTAMP_NTZ", [(datetime(2024, 3, 10, 2, 30),)])
    assert_rows_equal(
        dst_gap_df.select(format_local(col("at"), lit("'summer' MM-dd'T'HHmm"))),
        [("summer 03-10T0230",)],
    )


def test_window_inputs_match_overlapping_parent_windows_after_offsets(spark):
    daily_rule = build_rule(hours=[0])
    assets = make_assets(
        spark,
        shifts=calendar(build_rule(hours=[0, 8, 16]), key_format="d-HH"),
        workdays=calendar(build_rule(hours=[0], weekdays=range(1, 6)), key_format="d"),
        abroad=calendar(daily_rule, zone="Asia/Tokyo"),
    )
    writes = table(
        spark,
        WRITES_SCHEMA,
        [("shifts", "6-08"), ("shifts", "6-08"), ("workdays", "6"), ("workdays", "8")],
    )
    audit = audit_windows(scheduled_windows(assets, may(11)), writes)
    states = audit.filter("asset_key = 'workdays'").select("partition_key", "state")
    assert_rows_equal(
        states,
        [("6", "filled"), ("7", "missing"), ("10", "missing"), ("8", "unexpected")],
    )

    self_dependency = ("workdays", "workdays", None, -2, -1)
    deps = [
        ("workdays", "shifts"),
        self_dependency,
        ("shifts", "workdays"),
        ("abroad", "shifts"),
    ]
    edges, rejected = calendar_edges(assets, table(spark, "asset_deps", deps))
    assert_rows_equal(rejected, [("abroad", "shifts", "Asia/Tokyo", "UTC")])
    inputs = (
        window_inputs(edges, audit, may(11))
        .filter("child = 'workdays' OR child_key = '9-16'")
        .drop("child")
    )
    expected = [
        ("shifts", "6", 3, 2, "6-00", "6-16"),
        ("shifts", "7", 9, 9, "7-00", "9-16"),
        ("shifts", "10", 3, 3, "10-00", "10-16"),
        ("workdays", "6", 0, 0, None, None),
        ("workdays", "7", 1, 0, "6", "6"),
        ("workdays", "10", 2, 1, "6", "7"),
        ("workdays", "9-16", 1, 1, "7", "7"),
    ]
    assert_rows_equal(inputs, expected)


def test_late_write_fills_gap_only_for_later_deadlines(spark):
    policy = {
        "asset_key": "a",
        "grain": "daily",
        "start_date": date(2021, 5, 4),
        "max_lag_minutes": 600.0,
    }
    noon_utc_schedule = build_schedule(
        array(build_rule(hours=[14], weekdays=range(1, 6))), lit("Europe/Berlin")
    )
    policies = table(spark, "asset_nodes", [policy]).withColumn(
        "schedule", noon_utc_schedule
    )
    writes = [
        ("a", "2021-05-04", may(5, 12)),
        ("a", "2021-05-06", may(7)),
        ("a", "2021-05-05", may(8)),
    ]
    history = deadline_history(
        table(spark, WRITES_SCHEMA, writes), policies, may(4), may(10, 12)
    ).drop("asset_key")
    expected = [
        (4, None, None),
        (5, may(5), 120.0),
        (6, may(5), 1560.0),
        (7, may(5), 3000.0),
        (10, may(7), 4440.0),
    ]
    assert_rows_equal(history, [(may(day, 12), *metrics) for day, *metrics in expected])


@pytest.fixture
def parent(spark):
    return {
        "number": dimension_from_list(spark, [2, 1, 2]),
        "letter": dimension_from_list(spark, "ab"),
    }


def reads(parent, child, *mappings):
    upstream_keys = array_join(sort_array(collect_list("partition_key")), " ")
    rows = roll_up(grid(parent), parent, child, mappings, read=upstream_keys).collect()
    assert all(row.n_upstream == len((row.read or "").split()) for row in rows)
    return {row.partition_key: row.read for row in rows}


def test_partition_key_components_are_ordered_by_dimension_name(parent, at_any_size):
    partitions = grid(parent).select("partition_key", "letter_no", "number_no")
    assert_rows_equal(
        partitions, [("a|2", 0, 0), ("a|1", 0, 1), ("b|2", 1, 0), ("b|1", 1, 1)]
    )


def test_roll_up_applies_per_dimension_mappings(spark, parent):
    child = {
        "kind": dimension_from_list(spark, "xy"),
        "size": dimension_from_list(spark, [1, 3]),
    }
    pairs = dimensions.paired_keys(
        table(
            spark, "parent_key STRING, child_key STRING", ["ax", "bx", "by", "by", "cy"]
        )
    )
    upstream_keys = reads(
        parent,
        child,
        DimensionMapping("kind", "letter", pairs),
        DimensionMapping("size", "number"),
    )
    assert upstream_keys == {"x|1": "a|1 b|1", "y|1": "b|1", "x|3": None, "y|3": None}
    specific_keys_mapping = DimensionMapping(
        "kind", "letter", dimensions.specific_keys("ac")
    )
    last_key_mapping = DimensionMapping("size", "number", dimensions.last_key)
    assert set(
        reads(parent, child, specific_keys_mapping, last_key_mapping).values()
    ) == {"a|1"}


def test_single_dimension_maps_by_name_in_both_directions(spark, parent):
    single_dim = {"name": dimension_from_list(spark, "a1")}
    assert reads(parent, single_dim, DimensionMapping("name", "letter")) == {
        "a": "a|1 a|2",
        "1": None,
    }
    assert reads(parent, single_dim, DimensionMapping("name", "number")) == {
        "a": None,
        "1": "a|1 b|1",
    }
    fanned_out = reads(single_dim, parent, DimensionMapping("letter", "name"))
    assert fanned_out == {"a|1": "a", "a|2": "a", "b|1": None, "b|2": None}
    with pytest.raises(ValueError, match="no dimension 'colour'"):
        reads(parent, single_dim, DimensionMapping("name", "colour"))


def test_dynamic_dimension_reflects_partition_registry_updates(spark, schema):
    def apply_requests_and_get_gaps(tick_id, request_type, keys):
        requests = [
            {
                "partitions_def": "files",
                "request_type": request_type,
                "partition_key": key,
            }
            for key in keys
        ]
        tick = {"id": tick_id, "status": "SUCCESS", "partition_requests": requests}
        update_partition_registry(table(spark, "job_ticks", [tick]), f"{schema}.lists")
        gaps = daily_list_gaps(f"{schema}.lists", writes, day, day)
        return gaps.select(
            left("first_key", lit(1)), "last_key", "status", "n_partitions"
        )

    day = date(2021, 5, 1)
    writes = table(
        spark,
        "partitions_def STRING, batch STRING, day DATE",
        [("files", key, day) for key in "acz"],
    )
    expected = [
        (key, f"{key}|{day}", "MISSING" if key == "b" else "MATERIALIZED", 1)
        for key in "abc"
    ]
    assert_rows_equal(
        apply_requests_and_get_gaps(1, "ADD", ["c", "b", "b|b", "a"]), expected
    )
    assert_rows_equal(
        apply_requests_and_get_gaps(2, "DELETE", "b"),
        [("c", f"a|{day}", "MATERIALIZED", 2)],
    )


def test_format_local_matches_strftime(spark):
    patterns = {
        "yyyy-MM-dd H:mm": "%Y-%m-%d {hour}:%M",
        "hh a": "%I %p",
        "EEE, dd MMM yy 'at' hh 'o''clock'": "%a, %d %b %y at %I o'clock",
        "yyyyDDDHHmmss.SSSSSS": "%Y%j%H%M%S.%f",
        "'Z[h]'''dd": "Z[h]'%d",
    }
    timestamps = [datetime(2024, 3, 10, hour, 30, 5, 7) for hour in (0, 2, 12, 14)]
    cases = [
        (ts, fmt, ts.strftime(py_fmt.format(hour=ts.hour)))
        for ts in timestamps
        for fmt, py_fmt in patterns.items()
    ]
    df = table(
        spark,
        "at TIMESTAMP_NTZ, pattern STRING",
        [*cases, (None, "HH"), (timestamps[0], None)],
    )
    formatted_df = df.select(format_local(col("at"), col("pattern")))
    assert_rows_equal(
        formatted_df, [*((text,) for _, _, text in cases), (None,), (None,)]
    )


@pytest.mark.parametrize(
    "pattern", ["HH:mmxx", "HH z", "yyyy[ HH]", "HH ii", "HH 'open"]
)
def test_format_local_rejects_unsupported_patterns(spark, pattern):
    df = table(
        spark, "at TIMESTAMP_NTZ, pattern STRING", [(datetime(2024, 3, 5), pattern)]
    )
    with pytest.raises(Exception, match="(?i)pattern|no zone"):
        df.select(format_local(col("at"), col("pattern"))).collect()
