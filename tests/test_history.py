"""Tests for run, step and tag history, using cases small enough to verify by hand."""

from datetime import datetime

from tablewise.datasets import load
from tablewise.operators.history import events, runs, steps, tags
from tests.support import assert_rows_equal, physical_plan, table


def at(hour):
    return datetime(2024, 3, 10, hour)


def make_event_log(spark, *event_types):
    """Build an event log for a single step, with event n timestamped at hour n."""
    return table(
        spark,
        "event_logs",
        [
            (n, "run", event_type, at(n), "step", "a")
            for n, event_type in enumerate(event_types)
        ],
    )


def test_step_stats_and_attempts_include_retries(spark, at_any_size):
    retry_events = ["STEP_UP_FOR_RETRY", "STEP_RESTARTED"]
    log = make_event_log(
        spark,
        "STEP_START",
        *retry_events,
        *retry_events,
        "STEP_FAILURE",
        "STEP_SUCCESS"
    )
    assert_rows_equal(
        steps.step_stats(log), [("run", "step", "SUCCESS", at(0), at(6), 3, 0, 0)]
    )
    attempts = [(1, at(0), at(1)), (2, at(2), at(3)), (3, at(4), at(6))]
    assert_rows_equal(steps.step_attempts(log).drop("run_id", "step_key"), attempts)


def test_run_end_time_uses_success_event_and_status_uses_latest_event(spark):
    log = make_event_log(spark, "RUN_START", "RUN_SUCCESS", "RUN_FAILURE")
    assert_rows_equal(
        runs.run_stats(log).select("started_at", "ended_at"), [(at(0), at(1))]
    )
    assert_rows_equal(runs.logged_statuses(log), [("run", "FAILURE", 2, at(2))])


def test_filter_bounds_are_exclusive_and_wipe_timestamp_is_inclusive(
    spark, at_any_size
):
    log = make_event_log(spark, *"abcde")
    assert_rows_equal(
        events.filter_events(log, after_id=1, before=at(4)).select("id"), [(2,), (3,)]
    )
    assert events.filter_events(log, types=[]).isEmpty()
    assets = table(spark, "asset_nodes", [{"asset_key": "a", "wipe_timestamp": at(2)}])
    assert_rows_equal(events.apply_wipes(log, assets).select("id"), [(3,), (4,)])


def test_filters_runs_by_columns_and_latest_tags(spark):
    runs_df = table(
        spark,
        "runs",
        [
            (name, n, "job", "SUCCESS", None, at(n), at(n))
            for n, name in enumerate("abc")
        ],
    )
    assert_rows_equal(
        runs.filter_runs(runs_df, statuses=["SUCCESS"], created_after=at(1)).select(
            "run_id"
        ),
        [("c",)],
    )
    rows = [
        ("a", "env", "dev"),
        ("a", "env", "prod"),
        ("b", "env", "prod"),
        ("b", "env", None),
        ("c", "team", "prod"),
    ]
    run_tags = table(
        spark, "run_tags", [(tag_id, *row) for tag_id, row in enumerate(rows)]
    )
    assert_rows_equal(
        tags.match_tags(runs_df, run_tags, "run_id", {"env": ["prod"]}).select(
            "run_id"
        ),
        [("a",)],
    )
    assert tags.match_tags(runs_df, run_tags, "run_id", {}).count() == 3
    assert_rows_equal(
        tags.tag_usage(run_tags, "run_id", keys=["env"], value_prefix="p"),
        [("env", "prod", 2)],
    )


def test_asset_events_pushes_down_type_filter_and_prunes_body_column(
    spark, small_data_dir, at_any_size
):
    log = load(spark, small_data_dir, "event_logs")
    assets = load(spark, small_data_dir, "asset_nodes")
    plan = physical_plan(
        events.asset_events(log, assets, events.OBSERVATION).select("id")
    )
    assert "EqualTo(event_type,ASSET_OBSERVATION)" in plan
    assert "body" not in plan
