"""Tests for streaming jobs across multiple micro-batches, including query restarts and batch replay."""

import os
import time
from dataclasses import replace
from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import count, day

from tablewise.datasets import SCHEMAS
from tablewise.operators.history.events import MATERIALIZATION, PLANNED
from tablewise.operators.partitions.calendars import Calendar
from tablewise.sources.files import write_files
from tablewise.sources.run_history import store_runs
from tablewise.sources.tables import read_table
from tablewise.streaming import partitions, sensors
from tablewise.streaming.freshness import get_freshness_evaluations, track_freshness
from tablewise.streaming.io import Destination, read_new_files
from tests.support import assert_rows_equal, rows_scanned, table


@pytest.fixture
def deliver(spark, schema, tmp_path):
    """Return a helper that appends source rows, runs a job on all available data and returns the target table."""
    source_dir = str(tmp_path / "inbox")
    destination = Destination(f"{schema}.target", str(tmp_path / "progress"))

    def run(job, rows, dataset="event_logs", file_format="parquet"):
        if rows:
            write_files(
                table(spark, dataset, rows).repartition(1),
                source_dir,
                file_format,
                mode="append",
            )
        job(
            read_new_files(spark, source_dir, file_format, SCHEMAS[dataset]),
            destination,
        ).awaitTermination()
        return read_table(spark, destination.table)

    return run


@pytest.fixture
def deliver_and_crash(deliver, monkeypatch):
    """Like ``deliver``, but the job fails after writing the batch and before committing it to the checkpoint."""
    original_for_each_batch = Destination.for_each_batch

    def failing_for_each_batch(destination, stream, process_batch):
        def process_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise RuntimeError("made-up crash")

        return original_for_each_batch(destination, stream, process_then_fail)

    def run(*args):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made-up crash"
        ):
            patch.setattr(Destination, "for_each_batch", failing_for_each_batch)
            deliver(*args)

    return run


def event(
    event_id,
    event_type=MATERIALIZATION,
    run="r",
    key=None,
    ts=datetime(2024, 3, 5),
    **overrides,
):
    return {
        "id": event_id,
        "event_type": event_type,
        "run_id": run,
        "asset_key": "a",
        "partition_key": key,
        "ts": ts,
        **overrides,
    }


def test_each_file_is_ingested_exactly_once(deliver):
    def job(stream, destination):
        return destination.append(stream)

    row = ("A", "two\nlines", "")
    for rows in ([row], [row], []):
        target_df = deliver(job, rows, "temperatures", "csv")
    assert_rows_equal(target_df, [row, row])


def test_ingests_file_with_old_mtime_and_rejects_mismatched_header(deliver, tmp_path):
    def ingest(*rows):
        return deliver(
            lambda stream, destination: destination.append(stream),
            rows,
            "temperatures",
            "csv",
        )

    ingest(("new", "", ""))
    old_file = tmp_path / "inbox" / "old.csv"
    old_file.write_text("station,valid_at,tmpf\nold,,\n")
    os.utime(old_file, (0, time.time() - timedelta(30).total_seconds()))
    for _ in range(2):
        assert_rows_equal(ingest().select("station"), [("new",), ("old",)])
    old_file.with_name("exchanged.csv").write_text("tmpf,valid_at,station\n1,,A\n")
    with pytest.raises(StreamingQueryException, match="exchanged.csv"):
        ingest()


def test_latest_materializations_keep_highest_event_id(
    spark, deliver, deliver_and_crash
):
    assets = table(
        spark,
        "asset_nodes",
        [{"asset_key": "a", "wipe_timestamp": datetime(2024, 3, 1)}],
    )

    def job(stream, destination):
        return sensors.track_latest_materializations(stream, assets, destination)

    deliver(job, [event(5), event(6, key="x")])
    deliver_and_crash(
        job, [event(4), event(7, key="x"), event(9, ts=datetime(2024, 3, 1))]
    )
    latest_df = sensors.latest_materializations(deliver(job, [event(1, PLANNED)]))
    assert_rows_equal(
        latest_df.select("partition_key", "event_id"), [(None, 5), ("x", 7)]
    )


def test_existing_files_are_not_rewritten_until_compaction(
    spark, deliver, deliver_and_crash
):
    assets = table(spark, "asset_nodes", [])

    def job(stream, destination):
        return sensors.track_latest_materializations(
            stream, assets, replace(destination, compact_after=2)
        )

    deliver(job, [event(1, key="x"), event(2, key="y")])
    compacted_files = {
        path
        for path in deliver(job, [event(3, key="x")]).inputFiles()
        if "batch_no=1" in path
    }
    target_df = deliver(job, [event(4, key="z")])
    assert compacted_files < set(target_df.inputFiles())
    assert_rows_equal(
        target_df.select("batch_no", "event_id"), [(1, 2), (1, 3), (2, 4)]
    )
    deliver_and_crash(job, [event(5, key="z")])
    assert_rows_equal(
        deliver(job, [event(6, key="x")]).select("batch_no", "event_id"),
        [(3, 2), (3, 3), (3, 5), (4, 6)],
    )


def test_stream_with_lost_checkpoint_does_not_overwrite_batches(
    spark, schema, tmp_path
):
    destination = Destination(f"{schema}.target", str(tmp_path))
    for batch_id in (0, 0, 1):
        destination.store_batch(spark.range(1), batch_id)
    with pytest.raises(ValueError, match="progress"):
        destination.store_batch(spark.range(1), 0)


@pytest.mark.parametrize(
    "job", [lambda ticks, dest: dest.append(ticks), sensors.accept_run_requests]
)
def test_new_checkpoint_is_rejected_even_for_single_batch_table(deliver, tmp_path, job):
    deliver(job, [tick(1, "s", "k")], "job_ticks")
    with pytest.raises(ValueError, match="progress"):
        deliver(
            lambda ticks, dest: job(
                ticks, replace(dest, progress=str(tmp_path / "new"))
            ),
            [],
            "job_ticks",
        )
    assert deliver(job, [], "job_ticks").count() == 1


def test_compaction_limits_partition_count_and_recovers_without_duplicates(
    spark, schema, tmp_path, monkeypatch
):
    destination = Destination(f"{schema}.target", str(tmp_path))
    for batch_id in range(100):
        batch_df = spark.range(batch_id, batch_id + 1, 1, 1)
        if batch_id == 63:
            with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
                patch.setattr("tablewise.streaming.io.drop_partition", lambda *_: 1 / 0)
                destination.add(batch_df, batch_id)
            assert_rows_equal(destination.added_rows(spark), zip(range(64)))
        destination.add(batch_df, batch_id)
    target_df = read_table(spark, destination.table)
    assert_rows_equal(target_df.select("id"), zip(range(100)))
    assert_rows_equal(
        target_df.select("batch_no").distinct(),
        zip([63, 71, 79, 87, 95, 96, 97, 98, 99]),
    )


def test_small_alert_batch_avoids_full_scan_of_runs(
    spark, schema, deliver, deliver_and_crash, monkeypatch
):
    ts_expr = "TIMESTAMP_NTZ '2024-03-01' + make_dt_interval(int(id % 30)) AS create_timestamp"
    df = spark.range(300_000).selectExpr(
        "id", "string(id) run_id", "'job' job_name", "'p' partition_key", ts_expr
    )
    runs = store_runs(df, f"{schema}.runs")
    lookups = []
    original_look_up = sensors.look_up
    monkeypatch.setattr(
        sensors,
        "look_up",
        lambda *args: lookups.append(original_look_up(*args)) or lookups[-1],
    )

    def job(stream, destination):
        return sensors.emit_run_status_alerts(stream, runs, "FAILURE", destination)

    deliver_and_crash(
        job, [event(i, "RUN_FAILURE", run=str(29_989 * i)) for i in range(10)]
    )
    assert_rows_equal(deliver(job, []).select("event_id"), zip(range(10)))
    assert 0 < rows_scanned(lookups[-1]) < 300_000 / 10


def test_run_status_alerts_filter_by_requested_status(spark, deliver):
    runs = table(spark, "runs", [{"run_id": "r", "job_name": "job"}])

    def job(stream, destination):
        return sensors.emit_run_status_alerts(stream, runs, "STARTED", destination)

    deliver(
        job,
        [
            event(1, "RUN_START"),
            event(2, "RUN_FAILURE"),
            event(3, "RUN_START", run="unknown"),
        ],
    )
    assert_rows_equal(
        deliver(job, [event(4, "RUN_START")]).select("event_id", "job_name"),
        [(1, "job"), (4, "job")],
    )


def tick(tick_id, instigator, *run_keys):
    return {
        "id": tick_id,
        "instigator": instigator,
        "run_requests": [{"run_key": key} for key in run_keys],
    }


def test_run_keys_are_deduplicated_after_crash(deliver, deliver_and_crash):
    deliver(
        sensors.accept_run_requests,
        [tick(2, "s", "k"), tick(1, "s", None, "k", "k")],
        "job_ticks",
    )
    deliver_and_crash(
        sensors.accept_run_requests,
        [tick(3, "s", "k", "K", ""), tick(4, "other", "k")],
        "job_ticks",
    )
    accepted = deliver(
        sensors.accept_run_requests, [tick(5, "s", "K", "")], "job_ticks"
    )
    assert_rows_equal(
        accepted.select("tick_id", "pos"),
        [(1, 0), (1, 1), (3, 1), (3, 2), (4, 0), (5, 1)],
    )


@pytest.mark.parametrize(
    ("remember", "again"),
    [(timedelta(days=1), []), (timedelta(milliseconds=1), [(3, "k")])],
)
def test_duplicate_run_key_is_accepted_only_after_ttl_expires(deliver, remember, again):
    def job(ticks, destination):
        return sensors.accept_run_requests(ticks, destination, remember)

    deliver(
        job,
        [tick(1, "s", "k", "k", None, None) | {"ts": datetime(2024, 3, 5)}],
        "job_ticks",
    )
    deliver(job, [tick(2, "s", "late") | {"ts": datetime(2020, 1, 1)}], "job_ticks")
    accepted = deliver(job, [tick(3, "s", "k")], "job_ticks")
    assert_rows_equal(
        accepted.select("tick_id", "run_key"),
        [(1, "k"), (1, None), (1, None), (2, "late"), *again],
    )


def test_materialization_by_planning_run_clears_failed_status(spark, deliver):
    assets = table(
        spark, "asset_nodes", [{"asset_key": "a", "static_keys": ["x", "y"]}]
    )
    runs = table(spark, "runs", [{"run_id": "r", "status": "FAILURE"}])

    def ingest_and_get_statuses(events):
        target_df = deliver(
            lambda stream, dest: partitions.track_partition_status(
                stream, assets, dest
            ),
            events,
        )
        return partitions.get_existing_partition_statuses(
            target_df, runs, assets, datetime(2024, 4, 1)
        ).drop("asset_key")

    initial_events = [
        event(1, PLANNED, key="x"),
        event(2, PLANNED, run="unknown", key="y"),
        event(3, key="no such key"),
    ]
    assert_rows_equal(
        ingest_and_get_statuses(initial_events),
        [("x", "FAILED"), ("y", "MATERIALIZING")],
    )
    assert_rows_equal(
        ingest_and_get_statuses([event(4, key="x"), event(5, key="y")]),
        [("x", "MATERIALIZED"), ("y", "MATERIALIZING")],
    )


def test_hourly_partition_is_emitted_once_after_watermark_passes(deliver):
    def job(stream, destination):
        return partitions.emit_closed_partitions(
            stream,
            "ts",
            Calendar.hourly(),
            timedelta(hours=2),
            destination,
            n=count("*"),
        )

    def make_events(*hours):
        return [
            event(0, ts=datetime(2024, 3, 10) + timedelta(hours=hour)) for hour in hours
        ]

    assert_rows_equal(deliver(job, make_events(2.5, 4.9)), [])
    assert_rows_equal(deliver(job, make_events(2.1, 5)), [("2024-03-10-02:00", 2)])
    assert_rows_equal(
        deliver(job, make_events(2.2, 7)),
        [("2024-03-10-02:00", 2), ("2024-03-10-04:00", 1)],
    )


def test_late_events_correct_earlier_evaluations_and_new_days_are_added(spark, deliver):
    assets = table(
        spark,
        "asset_nodes",
        [{"asset_key": "a", "is_source": False, "max_lag_minutes": 60.0}],
    )
    deps = table(spark, "asset_deps", [])

    def ingest_and_get_overdue(events, last_day):
        date_range = date(2024, 3, 2), date(2024, 3, last_day)
        target_df = deliver(
            lambda stream, dest: track_freshness(
                stream, assets, deps, *date_range, dest
            ),
            events,
        )
        return get_freshness_evaluations(target_df).select(
            day("evaluated_at"), "minutes_overdue", "previous_minutes_overdue"
        )

    on_time_events = [
        event(5, ts=datetime(2024, 3, 3)),
        event(6, ts=datetime(2024, 3, 4, 22)),
    ]
    assert_rows_equal(
        ingest_and_get_overdue(on_time_events, 3), [(2, None, None), (3, 0.0, None)]
    )
    expected = [(2, 30.0, None), (3, 0.0, 30.0), (4, 1380.0, 0.0), (5, 60.0, 1380.0)]
    assert_rows_equal(
        ingest_and_get_overdue([event(1, ts=datetime(2024, 3, 1, 22, 30))], 5), expected
    )
