"""Tests for built-in jobs on small inputs with hand-computed expected results."""

import math
from datetime import date, datetime

import pandas as pd
import pyarrow.parquet as pq
import pytest

from tablewise.datasets import SCHEMAS
from tablewise.operators.history.events import MATERIALIZATION, OBSERVATION, PLANNED
from tablewise.operators.history.tags import INPUT_POINTER_PREFIX, ROOT_RUN
from tablewise.plans.catalog import all_jobs
from tests.support import arrow_table, assert_rows_equal, physical_plan

JOBS = all_jobs()


@pytest.fixture
def given(spark, tmp_path):
    """Return a factory that writes input tables (empty by default) and returns a function to run a job by name."""

    def write_tables(**tables):
        for name in SCHEMAS:
            pq.write_table(
                arrow_table(name, tables.get(name, [])), tmp_path / f"{name}.parquet"
            )
        return lambda job, **options: JOBS[job](spark, str(tmp_path), **options)

    return write_tables


def april(day, hour=0):
    return datetime(2024, 4, day, hour)


def day(day_of_month):
    return f"2024-04-{day_of_month:02d}"


def asset(key, **fields):
    return {"asset_key": key, "is_source": False, "is_observable": False, **fields}


def daily(key, first_day, **fields):
    """Build an asset row with daily partitions from April ``first_day`` through April 14."""
    return asset(key, grain="daily", start_date=date(2024, 4, first_day), **fields)


def event(
    event_id,
    asset_key=None,
    key=None,
    kind=MATERIALIZATION,
    run="r",
    ts=april(1),
    body="{}",
    step=None,
):
    return event_id, run, kind, ts, step, asset_key, key, body


def run_row(run_id, status, row_id=0, **fields):
    return {
        "run_id": run_id,
        "id": row_id,
        "job_name": "job",
        "status": status,
        **fields,
    }


def edge(parent, child, **fields):
    return {"parent": parent, "child": child, **fields}


def test_unreconciled_partitions_report_first_matching_reason(given):
    source = asset("source", is_source=True, is_observable=True)
    early_events = [
        event(1, "up", day(12)),
        event(2, "down", day(12)),
        event(3, "down", day(13)),
        event(4, "up", day(13)),
    ]
    later_events = [
        event(5, "down", day(14)),
        event(6, "report"),
        event(7, "copy"),
        event(8, "source", kind=OBSERVATION),
    ]
    run_job = given(
        asset_nodes=[
            source,
            daily("up", 12),
            daily("down", 12),
            asset("report"),
            asset("copy"),
            asset("fresh"),
        ],
        asset_deps=[
            edge("up", "down"),
            edge("down", "report"),
            edge("source", "copy"),
            edge("source", "fresh"),
        ],
        event_logs=[*early_events, *later_events, event(9, "fresh")],
    )
    expected = [
        ("up", day(14), "missing"),
        ("down", day(13), "parent_newer"),
        ("down", day(14), "parent_unreconciled"),
        ("report", None, "parent_unreconciled"),
        ("copy", None, "source_newer"),
    ]
    assert_rows_equal(run_job("unreconciled_partitions"), expected)


def test_input_pointer_tags_determine_lineage_and_freshness(given):
    pointers = [
        (1, 11, "4"),
        (2, 12, "NULL"),
        (3, 13, "5"),
        (4, 13, "2"),
        (5, 10, "1"),
        (6, 10, None),
    ]
    parent_events = [
        event(2, "up", ts=april(2)),
        event(5, "up", ts=april(5)),
        event(20, "up", ts=april(9)),
    ]
    run_job = given(
        asset_nodes=[asset("up"), asset("down", max_lag_minutes=1440.0)],
        asset_deps=[edge("up", "down")],
        event_logs=[
            *parent_events,
            *(event(event_id, "down") for event_id in (1, 10, 11, 12, 13)),
        ],
        asset_event_tags=[
            (tag_id, event_id, "down", INPUT_POINTER_PREFIX + "up", value)
            for tag_id, event_id, value in pointers
        ],
    )
    inputs_df = run_job("materialization_inputs").select("event_id", "input_event_id")
    assert_rows_equal(inputs_df, [(1, None), (10, 5), (11, 2), (12, None), (13, 2)])
    assert_rows_equal(
        run_job("lineage_freshness_report"),
        [("down", april(2), april(15), 12 * 1440.0)],
    )


def test_attempts_override_earlier_materializations_unless_run_was_canceled(given):
    materializations = [event(n, "a", day(n), run="done") for n in (8, 9, 10, 11, 14)]
    attempts = {8: "done", 9: "canceled", 10: "failed", 11: "running", 12: "deleted"}
    run_job = given(
        asset_nodes=[daily("a", 8), daily("later", 20)],
        event_logs=[
            *materializations,
            *(
                event(20 + n, "a", day(n), PLANNED, run_id)
                for n, run_id in attempts.items()
            ),
        ],
        runs=[
            run_row("canceled", "CANCELED"),
            run_row("failed", "FAILURE"),
            run_row("running", "STARTED"),
        ],
    )
    assert_rows_equal(
        run_job("unfinished_attempts"),
        [("a", day(n), run_id, 20 + n) for n, run_id in attempts.items() if n > 8],
    )
    assert_rows_equal(
        run_job("partition_status_totals"),
        [("a", 7, 3, 1, 2, 1), ("later", 0, 0, 0, 0, 0)],
    )
    ranges = [
        (8, 9, "MATERIALIZED"),
        (10, 10, "FAILED"),
        (11, 12, "MATERIALIZING"),
        (14, 14, "MATERIALIZED"),
    ]
    assert_rows_equal(
        run_job("partition_status_ranges"),
        [
            ("a", day(first), day(last), status, april(first), april(last + 1))
            for first, last, status in ranges
        ],
    )


def test_two_dimensional_partition_keys_and_status_grid(given):
    keys = [
        f"{day(11)}|x",
        f"{day(12)}|x",
        f"{day(14)}|y",
        f"{day(14)}|x",
        f"{day(14)}|x",
        f"x|{day(13)}",
        "a|b|c",
    ]
    run_job = given(
        asset_nodes=[daily("a", 11, static_keys=["y", "x"])],
        event_logs=[event(event_id, "a", key) for event_id, key in enumerate(keys)],
    )
    expected_grid = [
        ("a", day(11), day(12), ["x"], [], []),
        ("a", day(14), day(14), ["x", "y"], [], []),
    ]
    assert_rows_equal(run_job("partition_status_grid"), expected_grid)
    counts = {(11, "x"): 1, (12, "x"): 1, (14, "x"): 2, (14, "y"): 1}
    valid_rows = [
        (day(n), key, True, counts.get((n, key), 0))
        for n in range(11, 15)
        for key in "xy"
    ]
    audit_df = run_job("multi_partition_keys").drop("asset_key", "partition_key")
    assert_rows_equal(
        audit_df, [*valid_rows, ("x", day(13), False, 1), (None, None, False, 1)]
    )


def test_completeness_stops_at_first_gap_and_keys_must_match_exactly(given):
    keys = [day(10), day(11), "2024-4-12", day(14), day(15)]
    run_job = given(
        asset_nodes=[daily("a", 10), daily("unwritten", 10)],
        event_logs=[event(n, "a", key, ts=april(11 + n)) for n, key in enumerate(keys)],
    )
    assert_rows_equal(
        run_job("complete_through", earlier=april(12)),
        [("a", april(12), april(11)), ("unwritten", None, None)],
    )
    expected = [
        (day(10), True, april(10), april(11), None, day(11)),
        (day(11), True, april(11), april(12), day(10), day(12)),
        (day(14), True, april(14), april(15), day(13), None),
        *((key, False, None, None, None, None) for key in ("2024-4-12", day(15))),
    ]
    assert_rows_equal(run_job("resolve_partition_keys").drop("asset_key"), expected)


def test_each_sensor_uses_cursor_from_latest_tick(given):
    cursors = [
        (1, "rewound", 9),
        (2, "rewound", 1),
        (3, "new", None),
        (4, "current", 4),
    ]
    run_job = given(
        event_logs=[
            event(1, "a", "x"),
            event(2, "a", "x"),
            event(3, "a"),
            event(4, "a", "x", run="last"),
        ],
        job_ticks=[
            {"id": n, "instigator": sensor, "asset_key": "a", "cursor_id": cursor}
            for n, sensor, cursor in cursors
        ],
    )
    partitioned_rows = [
        ("rewound", "a", "x", 4, "last", 2),
        ("new", "a", "x", 4, "last", 3),
    ]
    assert_rows_equal(
        run_job("sensor_unconsumed_events"),
        partitioned_rows
        + [(sensor, "a", None, 3, "r", 1) for sensor in ("rewound", "new")],
    )


def test_runs_grouped_by_partition_root_run_and_tag(given):
    run_job = given(
        asset_nodes=[asset("a", job_name="job", static_keys=["x", "y", "z"])],
        runs=[
            run_row("first", "FAILURE", 1, partition_key="x"),
            run_row("second", "FAILURE", 2, partition_key="x"),
            run_row(
                "third", "SUCCESS", 3, partition_key="x", start_time=10.0, end_time=12.5
            ),
            run_row("orphan", "FAILURE", 4, partition_key="unknown"),
        ],
        run_tags=[
            *[
                (1, "second", ROOT_RUN, "first"),
                (2, "third", ROOT_RUN, "first"),
                (3, "orphan", ROOT_RUN, "deleted"),
            ],
            *[
                (4, "first", "env", "prod"),
                (5, "first", "team", "data"),
                (6, "third", "env", "prod"),
            ],
        ],
    )
    not_started_rows = [("job", key, None, "NOT_STARTED", None, 2) for key in "yz"]
    assert_rows_equal(
        run_job("partition_run_summary"),
        [("job", "x", "third", "SUCCESS", 2.5, 1), *not_started_rows],
    )
    expected_groups = [
        ("first", "FAILURE", 3, ["second", "first"]),
        ("deleted", None, 2, ["orphan"]),
    ]
    assert_rows_equal(run_job("run_retry_groups"), expected_groups)
    latest_runs_df = run_job("latest_runs_matching_tags", wanted={"env": ["prod"]}, n=1)
    assert_rows_equal(
        latest_runs_df,
        [
            ("job", "job", 1, "third", "SUCCESS"),
            ("team", "data", 1, "first", "FAILURE"),
        ],
    )


def test_step_skipped_on_rerun_keeps_previous_status_with_missing_suffix(given):
    outcomes = [
        ("old", "load", "SUCCESS"),
        ("old", "sum", "FAILURE"),
        ("new", "sum", "SKIPPED"),
    ]
    outcomes += [("y", "sum", "FAILURE")]
    run_job = given(
        runs=[
            run_row("old", "FAILURE", 2, partition_key="x", start_time=math.nan),
            run_row("new", "SUCCESS", 1, partition_key="x", start_time=5.0),
            *(
                run_row(key, "FAILURE", row_id, partition_key=key)
                for row_id, key in ((3, "y"), (4, "z"))
            ),
        ],
        event_logs=[
            event(n, kind=f"STEP_{status}", run=run_id, step=step)
            for n, (run_id, step, status) in enumerate(outcomes)
        ],
    )
    load_rows = [
        ("x", "load", "SUCCESS-MISSING", "old"),
        ("y", "load", "MISSING", None),
        ("z", "load", "MISSING", None),
    ]
    sum_rows = [
        ("x", "sum", "FAILURE-MISSING", "old"),
        ("y", "sum", "FAILURE", "y"),
        ("z", "sum", "MISSING", None),
    ]
    expected = [(*row, 0, 0) for row in load_rows] + [
        (*row, 67, 33) for row in sum_rows
    ]
    assert_rows_equal(run_job("partition_step_matrix").drop("job_name"), expected)


def test_asset_catalog_and_run_progress(given):
    planned_events = [
        event(n, f"core/{name}", kind=PLANNED, run="busy", ts=april(3))
        for n, name in enumerate("abc")
    ]
    steps = [(5, "STEP_START", "a"), (6, "STEP_SUCCESS", "a"), (7, "STEP_START", "b")]
    materializations = [
        event(-3, "core/a", run="wiped"),
        event(-2, "core/a", ts=april(4)),
        event(-1, "core_eu/d"),
    ]
    run_job = given(
        asset_nodes=[
            asset(f"core/{name}", op_name=name, wipe_timestamp=april(1))
            for name in "abc"
        ],
        event_logs=[
            *planned_events,
            *materializations,
            *(event(n, kind=kind, run="busy", step=step) for n, kind, step in steps),
        ],
        runs=[run_row("busy", "STARTED")],
    )
    planned_only_rows = [(f"core/{name}", "busy", 1, april(3), None) for name in "bc"]
    materialized_rows = [
        ("core/a", "r", 1, april(4), -2),
        ("core/a", "busy", 2, april(3), -2),
    ]
    assert_rows_equal(run_job("asset_catalog"), planned_only_rows + materialized_rows)
    progress_df = run_job("asset_run_progress").select("asset_key", "progress")
    assert_rows_equal(
        progress_df,
        [("core/a", None), ("core/b", "IN_PROGRESS"), ("core/c", "UNSTARTED")],
    )


def test_parses_markers_and_metadata_and_skips_truncated_event_bodies(given):
    # The last JSON body in each list is intentionally truncated.
    marker_bodies = [
        '{"marker_start":"boot"}',
        '{"marker_end":"boot","marker_start":"init"}',
        '{"marker_end":"init"',
    ]
    metadata_bodies = [
        '{"metadata":{"row_count":5,"branch":7}}',
        '{"metadata":{"row_count":"5","branch":"dev"}}',
        '{"meta',
    ]
    excluded_event_tag = (4, 20, "a", "c", "")
    run_job = given(
        event_logs=[
            *(
                event(n, kind="ENGINE_EVENT", ts=april(1, n), body=body, step="s")
                for n, body in enumerate(marker_bodies)
            ),
            *(event(10 + n, "a", body=body) for n, body in enumerate(metadata_bodies)),
            event(20, "a", ts=april(8)),
        ],
        asset_event_tags=[
            (1, 10, "a", "b", "old"),
            (2, 10, "a", "b", "new"),
            (3, 10, "a", "a", ""),
            excluded_event_tag,
        ],
    )
    assert_rows_equal(
        run_job("step_markers"),
        [
            ("r", "s", "boot", april(1), april(1, 1)),
            ("r", "s", "init", april(1, 1), None),
        ],
    )
    decoded_df = run_job("decode_asset_events").select(
        "id", "row_count", "branch", "tags"
    )
    assert_rows_equal(
        decoded_df, [(10, 5, None, ["a=", "b=new"]), (11, None, "dev", [])]
    )


def test_fixed_static_and_dimension_mappings(given):
    mapping_kinds = ["all", "last", "specific", "identity"]
    key_pairs = [
        {"parent_key": parent, "child_key": child}
        for parent, child in ["xy", "yy", "yy", "xq"]
    ]
    run_job = given(
        asset_nodes=[
            asset("up", static_keys=["y", "x"]),
            *(asset(name, static_keys=["y"]) for name in [*mapping_kinds, "paired"]),
            daily("grid", 13, static_keys=["x", "z"]),
            daily("lagged", 13),
        ],
        asset_deps=[
            *(
                edge("up", kind, mapping_kind=kind, parent_keys=["y", "y", "q"])
                for kind in mapping_kinds
            ),
            edge("up", "paired", key_pairs=key_pairs),
            edge("up", "grid"),
            edge("grid", "lagged", start_shift=-1, end_shift=-1),
        ],
    )
    fixed_mappings = [
        ("all", "x"),
        ("all", "y"),
        ("last", "x"),
        ("specific", "y"),
        ("identity", "y"),
    ]
    assert_rows_equal(
        run_job("map_fixed_partitions"),
        [(kind, "up", "y", parent_key, kind) for kind, parent_key in fixed_mappings],
    )
    static_df = run_job("map_static_partitions").select(
        "child_key", "parent_key", "is_valid"
    )
    assert_rows_equal(
        static_df, [("y", "x", True), ("y", "y", True), ("q", "x", False)]
    )
    fan_out_rows = [("grid", "up", f"{day(n)}|x", "x") for n in (13, 14)]
    fan_in_rows = [("lagged", "grid", day(14), f"{day(13)}|{key}") for key in "xz"]
    assert_rows_equal(run_job("map_dimension_partitions"), fan_out_rows + fan_in_rows)


def test_temperature_rollup_excludes_partial_weeks_and_pushes_down_date_filter(given):
    readings = {
        "03-02 10:00": "1",
        "03-02 10:30": "2",
        "03-03 10:00": "4",
        "02-29 23:59": "9",
        "03-03 11:00": "M",
    }
    run_job = given(
        temperatures=[("A", f"2024-{time}", value) for time, value in readings.items()]
    )
    trailing_stats = {
        2: (1, 2, 1.0, 2.0),
        **dict.fromkeys(range(3, 9), (2, 3, 1.0, 4.0)),
        9: (1, 1, 4.0, 4.0),
    }
    expected = [
        ("daily", 2, trailing_stats[2]),
        ("daily", 3, trailing_stats[9]),
        ("weekly", 3, trailing_stats[9]),
    ]
    expected += [("trailing_7", *day_stats) for day_stats in trailing_stats.items()]
    rollup_df = run_job("temperature_grain_rollup")
    assert_rows_equal(
        rollup_df,
        [(grain, f"2024-03-0{n}", "A", *stats) for grain, n, stats in expected],
    )
    assert "GreaterThanOrEqual(valid_at,2024-03-01)" in physical_plan(rollup_df)


def test_per_station_udf_receives_all_valid_readings(given):
    def count_and_sum(station_pdf):
        return pd.DataFrame(
            [
                (
                    station_pdf["station"].iat[0],
                    len(station_pdf),
                    station_pdf["temperature_f"].sum(),
                )
            ]
        )

    readings = [
        ("01 00:00", "1"),
        ("01 06:00", "2"),
        ("01 06:00", "2"),
        ("01 12:00", "4"),
        ("02 12:00", "8"),
    ]
    readings += [("03 00:00", "M"), ("03 12:01", "16")]
    station_b_reading = ("B", f"{day(1)} 00:00", "0")
    run_job = given(
        temperatures=[
            *(("A", f"2024-04-{time}", value) for time, value in readings),
            station_b_reading,
        ]
    )
    assert_rows_equal(
        run_job("station_fan_out"),
        [("A", april(2, 12), datetime(2024, 4, 3, 12, 1), 1441)],
    )
    totals_df = run_job(
        "station_fan_out",
        function=count_and_sum,
        schema="station STRING, n INT, total DOUBLE",
    )
    assert_rows_equal(totals_df, [("A", 6, 33.0), ("B", 1, 0.0)])


@pytest.mark.parametrize("piece_values", [1, 2, 100])
def test_gini_is_independent_of_chunk_size(given, at_any_size, piece_values):
    teacher_counts = {
        "uneven": [900.0, 0.0, 2.5, -3.0, math.nan],
        "unstaffed": [0.0, 0.0],
        "silent": [None],
    }
    run_job = given(
        schools=[
            {"municipio": town, "professores_qtd": n}
            for town, counts in teacher_counts.items()
            for n in counts
        ]
    )
    gini = round((2.5 + 900 + 897.5) / (3 * 902.5), 9)
    expected = [
        ("uneven", "gini", gini, False),
        ("unstaffed", "gini", 0.0, True),
        ("silent", "gini", None, False),
    ]
    expected += [
        (town, "negative_counts", float(town == "uneven"), town != "uneven")
        for town in teacher_counts
    ]
    assert_rows_equal(
        run_job("staffing_spread_checks", piece_values=piece_values).drop("ano"),
        expected,
    )
