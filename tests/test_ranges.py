"""Tests for downstream propagation of partition ranges, checked against hand-computed and per-partition results."""

from datetime import date, datetime, timedelta
from itertools import product

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tablewise.operators.lineage import ranges
from tablewise.operators.lineage.intervals import (
    Range,
    consecutive_runs,
    merge_min_distance_ranges,
)
from tablewise.plans.lineage.rebuilds import (
    backfill_downstream_ranges,
    partition_impact,
)
from tests.support import (
    arrow_table,
    assert_matches_specification,
    assert_rows_equal,
    table,
)

NOW = datetime(2024, 4, 15)


def spans(max_value):
    return st.lists(st.integers(0, max_value), min_size=2, max_size=2).map(sorted)


@given(st.lists(st.tuples(st.integers(0, 2), spans(2), spans(9)), max_size=6))
def test_merged_ranges_and_consecutive_runs_match_per_partition_results(range_specs):
    candidates, min_distances = [
        Range(distance, True, *statics, *windows)
        for distance, statics, windows in range_specs
    ], {}

    def get_ordinals(bounds):
        index_pairs = product(
            range(bounds.first, bounds.last + 1),
            range(bounds.first_static, bounds.last_static + 1),
        )
        return [3 * window + static for window, static in index_pairs]

    for candidate in sorted(candidates, reverse=True):
        min_distances |= dict.fromkeys(get_ordinals(candidate), candidate.distance)
    merged = merge_min_distance_ranges(candidates, [], farthest=9)
    assert sorted(
        (n, interval.distance) for interval in merged for n in get_ordinals(interval)
    ) == sorted(min_distances.items())
    starts, ends = (
        sorted(n for n in min_distances if n + step not in min_distances)
        for step in (-1, 1)
    )
    expected_runs = [
        (start, end, sum(min_distances[n] == 0 for n in range(start, end + 1)))
        for start, end in zip(starts, ends)
    ]
    assert consecutive_runs(merged, 3) == expected_runs


def test_year_of_self_dependent_hourly_partitions_needs_one_iteration_and_one_range_per_distance(
    spark, monkeypatch
):
    checkpoints = []
    original_checkpoint = ranges.observed_checkpoint
    monkeypatch.setattr(
        ranges,
        "observed_checkpoint",
        lambda *args, **kwargs: checkpoints.append(original_checkpoint(*args, **kwargs))
        or checkpoints[-1],
    )
    grains = {"a": "hourly", "b": "hourly", "c": "daily"}
    assets = [
        {"asset_key": key, "grain": grain, "start_date": date(2023, 1, 1)}
        for key, grain in grains.items()
    ]
    deps = [("a", "a", None, -1, -1), ("b", "a"), ("b", "b", None, -24, -1), ("c", "b")]
    graph = (table(spark, "asset_nodes", assets), table(spark, "asset_deps", deps), NOW)
    start = "2023-04-15-00:00"
    targets = table(spark, "backfill_targets", [("x", None, "a", start, start)])
    hourly_range = start, "2024-04-14-23:00", 366 * 24
    expected = [
        ("a", *hourly_range, 1),
        ("b", *hourly_range, 0),
        ("c", "2023-04-15", "2024-04-14", 366, 0),
    ]
    assert_rows_equal(ranges.downstream_ranges(targets, *graph), expected)
    [(state_df, _)] = checkpoints
    assert_rows_equal(
        state_df.select("asset_key", "ranges.distance"),
        [("a", [0, 1]), ("b", [1]), ("c", [1])],
    )

    impact_df = ranges.partition_impact(
        table(spark, "asset_key STRING, partition_key STRING", [("a", start)]), *graph
    )
    keys = [
        f"{datetime(2023, 4, 15) + timedelta(hours=n):%Y-%m-%d-%H:%M}"
        for n in range(366 * 24)
    ]
    distances = [("a", key, n) for n, key in enumerate(keys)] + [
        ("b", key, 1 - -n // 24) for n, key in enumerate(keys)
    ]
    assert_rows_equal(
        impact_df,
        distances + [("c", key[:10], 2 + day) for day, key in enumerate(keys[::24])],
    )
    assert len(checkpoints) == 2


@pytest.mark.parametrize("job", [partition_impact, backfill_downstream_ranges])
def test_all_mappings_match_specification_across_partition_schemes_and_self_dependencies(
    spark, tmp_path, job
):
    daily = {"grain": "daily", "start_date": date(2024, 4, 3)}
    day = "2024-04-07"
    schemes = {
        "whole": {},
        "days": daily,
        "weeks": {
            "grain": "weekly",
            "start_date": date(2024, 3, 20),
            "tz_name": "Europe/Berlin",
        },
        "list": {"static_keys": ["y", day, f"{day}|y", "z"]},
        "grid": {**daily, "static_keys": ["x", "y", "z"]},
    }
    seeds = {
        "days": (day, day),
        "weeks": (day, day),
        "list": ("y", f"{day}|y"),
        "grid": (f"{day}|y", "2024-04-09|x"),
    }
    mapping_kinds = "all", "last", "specific", "identity"
    rules = [
        {"mapping_kind": kind, "parent_keys": [day, f"{day}|y"]}
        for kind in mapping_kinds
    ]
    rules += [
        {"start_shift": start, "end_shift": end}
        for start, end in ((0, 0), (-2, -2), (1, 3), (-9, -6), (1, 0))
    ]
    rules += [
        {
            "start_shift": -1,
            "end_shift": -1,
            "key_pairs": [("y", "z"), ("z", "x"), ("x", "y"), ("y", "?")],
        }
    ]
    assets = [{"asset_key": name, **scheme} for name, scheme in schemes.items()]
    deps = [("whole", "days")]
    for (rule_index, rule), child, parent in product(
        enumerate(rules), schemes, [*schemes, "itself"]
    ):
        assets.append(
            {"asset_key": (key := f"{child}/{parent}/{rule_index}"), **schemes[child]}
        )
        deps += [{"child": key, "parent": parent if parent in schemes else key, **rule}]
        deps += [] if parent in schemes else [(key, child)]
    events = [
        (n, "r", "ASSET_MATERIALIZATION", NOW, None, key, bounds[1])
        for n, (key, bounds) in enumerate(seeds.items())
    ]
    targets = [(key, NOW, key, *bounds) for key, bounds in seeds.items()]
    targets += [
        ("end", NOW, "grid", "2024-04-14|z", "2024-04-14|z"),
        ("reversed", NOW, "grid", f"{day}|z", f"{day}|x"),
    ]
    tables = {
        "asset_nodes": assets,
        "asset_deps": deps,
        "event_logs": events,
        "backfill_targets": targets,
    }
    for name, rows in tables.items():
        pq.write_table(arrow_table(name, rows), tmp_path / f"{name}.parquet")
    assert_matches_specification(job, job(spark, str(tmp_path)), str(tmp_path))
