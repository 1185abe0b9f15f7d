"""Tests that lookups and deletes in clustered stores scale with the affected data rather than the store size."""

import re
from datetime import datetime

import pytest
from pyspark.sql.functions import col, to_date

from tablewise.datasets import load_tables
from tablewise.session import overridden
from tablewise.sources import clustering, event_store, run_history, tables
from tablewise.sources.event_store import EventStore
from tablewise.sources.tables import read_table, create_scratch_schema
from tests.support import (
    assert_rows_equal,
    connect_duckdb,
    physical_plan,
    rows_scanned,
    table,
)

N_EVENTS = 200_000


@pytest.fixture(scope="module")
def log(spark):
    return spark.range(N_EVENTS).selectExpr(
        "id",
        "md5(string(id % 10000)) AS run_id",
        "IF(id % 2 = 0, 'WRITE', NULL) AS event_type",
        "TIMESTAMP_NTZ '2024-03-01' AS ts",
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN concat('hot/', id % 997) END AS asset_key",
        "string(id % 5) AS partition_key",
    )


@pytest.fixture(scope="module")
def store(spark, log):
    store = EventStore(spark, create_scratch_schema(spark, "events"), buckets=4)
    store.add(log.filter("id < 150000"), load_no=1)
    first_load_files = set(store.events().inputFiles())
    for _ in range(2):
        store.add(log.filter("id >= 150000"), load_no=2)
    assert first_load_files < set(store.events().inputFiles())
    return store


def test_run_and_asset_lookups_scan_few_rows(store, log):
    run_id = log.first().run_id
    run_events = store.of_runs([run_id, "no such run"])
    asset_events = store.of_assets(
        ["hot/1"], types=["WRITE"], partition_keys=["0", "1"], after_id=9000
    )
    assert_rows_equal(run_events, log.filter(col("run_id") == run_id).collect())
    assert_rows_equal(
        asset_events,
        log.filter("asset_key = 'hot/1' AND id % 10 IN (0, 6) AND id > 9000").collect(),
    )
    assert (
        0 < rows_scanned(run_events) < N_EVENTS / 50
        and 0 < rows_scanned(asset_events) < N_EVENTS / 50
    )
    with overridden(
        log.sparkSession,
        {"spark.sql.sources.bucketing.autoBucketedScan.enabled": "false"},
    ):
        assert "SelectedBucketsCount: 1 out of 4" in physical_plan(
            asset_events.select("*")
        )
    assert store.of_runs([]).isEmpty()


@pytest.mark.parametrize("pushed_keys", [1, 500])
def test_dataframe_keys_match_exactly_and_once_at_any_pushdown_limit(
    spark, store, log, monkeypatch, pushed_keys
):
    monkeypatch.setattr(clustering, "MAX_PUSHED_KEYS", pushed_keys)
    keys_df = table(
        spark,
        "asset_key STRING",
        [("hot/2",), ("hot/2",), ("hot/996",), ("ho",), (None,)],
    )
    assert_rows_equal(
        store.of_assets(keys_df),
        log.filter("asset_key IN ('hot/2', 'hot/996')").collect(),
    )


def test_delete_runs_retry_updates_both_copies_and_skips_unaffected_loads(
    spark, schema, monkeypatch, at_any_size
):
    loads = [
        [("kept", "a"), (None, "a")],
        [("kept", "a"), ("gone", "a")],
        [("gone", None)],
    ]
    store = EventStore(spark, schema, buckets=2)
    to_delete = table(spark, "run_id STRING", zip(["gone", "gone", None]))
    for load_no, events in enumerate(loads):
        rows = [
            {"id": load_no, "run_id": run_id, "asset_key": key}
            for run_id, key in events
        ]
        store.add(table(spark, "event_logs", rows), load_no)

    def list_files():
        return {*store.events().inputFiles(), *store.of_assets(["a"]).inputFiles()}

    files_before = list_files()
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(event_store, "delete_by_cluster_key", lambda *_, **__: 1 / 0)
        store.delete_runs(to_delete)
    store.delete_runs(to_delete)
    for events_df in (store.events(), store.of_assets(["a"])):
        assert_rows_equal(
            events_df.select("id", "run_id"), [(0, "kept"), (0, None), (1, "kept")]
        )
    assert files_before & list_files() == {
        path for path in files_before if "load_no=0" in path
    }


def test_purge_avoids_shuffling_stored_rows_and_skips_unaffected_weeks(
    spark, small_data_dir, schema, monkeypatch, at_any_size
):
    table_names = run_history.HISTORY_TABLES[:4]
    plans = []
    swap_in = tables._swap_in
    runs, run_tags, log, event_tags = load_tables(spark, small_data_dir, *table_names)
    run_history.store_history(schema, runs, run_tags, log, event_tags)
    monkeypatch.setattr(
        tables,
        "_swap_in",
        lambda df, name: plans.append(physical_plan(df)) or swap_in(df, name),
    )

    def list_files():
        return {
            path
            for name in table_names
            for path in read_table(spark, f"{schema}.{name}").inputFiles()
        }

    files_before = list_files()
    predicate = to_date("create_timestamp").between(
        datetime(2024, 3, 11).date(), "2024-03-14"
    )
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        run_history.purge_runs(spark, schema, predicate)
    assert files_before & list_files() == {
        path for path in files_before if "week=2024-03-11" not in path
    }
    assert len(plans) == 4 and not any(re.search(r"\bExchange", plan) for plan in plans)
    expected_df = log.join(runs.filter(predicate), "run_id", "left_anti").select(
        log.columns
    )
    assert_rows_equal(
        read_table(spark, f"{schema}.event_logs").select(log.columns),
        expected_df.collect(),
    )
    files_after = list_files()
    run_history.purge_runs(spark, schema, predicate)
    assert list_files() == files_after


def test_purge_removes_asset_when_its_last_event_is_deleted(spark, schema):
    runs = [
        {"run_id": str(day), "create_timestamp": datetime(2024, 3, day)}
        for day in (1, 11, 21)
    ]
    events = [
        ("1", "both"),
        ("21", "both"),
        ("1", "early"),
        ("11", "middle"),
        ("1", "orphan"),
        ("gone", "orphan"),
    ]
    log = table(
        spark,
        "event_logs",
        [{"run_id": run_id, "asset_key": key} for run_id, key in events],
    )
    empty_tags = table(spark, "run_tags", []), table(spark, "asset_event_tags", [])
    run_history.store_history(
        schema, table(spark, "runs", runs), empty_tags[0], log, empty_tags[1]
    )
    for run_id, remaining_keys in (
        ("21", "both early middle orphan"),
        ("1", "middle orphan"),
    ):
        run_history.purge_runs(spark, schema, col("run_id") == run_id)
        assert_rows_equal(
            read_table(spark, f"{schema}.asset_keys").select("asset_key"),
            zip(remaining_keys.split()),
        )
