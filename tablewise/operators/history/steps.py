"""Step-level run history: statuses, attempts and setup intervals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, max_by, struct, when

from tablewise.functions.json_text import json_string
from tablewise.functions.missing import nan_to_null
from tablewise.operators.history.events import (
    MATERIALIZATION,
    filter_events,
    parse_event_body,
)
from tablewise.operators.history.runs import count_events
from tablewise.operators.joins import enrich_join, join_groups, never_broadcast
from tablewise.operators.running import (
    WHOLE_GROUP,
    running_count,
    running_max,
    with_running_aggregates,
)
from tablewise.session import checkpoint

STEP_KEY_COLUMNS = ["run_id", "step_key"]

_START = "STEP_START"
_RESTART = "STEP_RESTARTED"
_RETRY = "STEP_UP_FOR_RETRY"
_EXPECTATION = "STEP_EXPECTATION_RESULT"
_END_EVENT_TO_STATUS = {
    "STEP_SUCCESS": "SUCCESS",
    "STEP_FAILURE": "FAILURE",
    "STEP_SKIPPED": "SKIPPED",
}
# The event types whose bodies may start or end a marker.
_MARKER_EVENTS = (
    "ENGINE_EVENT",
    "STEP_WORKER_STARTING",
    "STEP_WORKER_STARTED",
    "RESOURCE_INIT_STARTED",
    "RESOURCE_INIT_SUCCESS",
    "RESOURCE_INIT_FAILURE",
)


def _step_events(log: DataFrame, *types: str) -> DataFrame:
    return filter_events(log, types=types).filter("step_key != ''")


def _when_event_type(value: Column, *types: str) -> Column:
    return when(col("event_type").isin(*types), value)


def step_stats(log: DataFrame) -> DataFrame:
    """Return each step's status, latest start and end times, and event counts.

    A start event resets ``attempts`` to 1, and each restart increments it.
    """
    events = _step_events(
        log, _START, _RESTART, *_END_EVENT_TO_STATUS, MATERIALIZATION, _EXPECTATION
    )
    event_id = col("id")
    end_event_id = _when_event_type(event_id, *_END_EVENT_TO_STATUS)
    end_status_exprs = [
        when(
            F.max(_when_event_type(event_id, event_type)) == F.max(end_event_id), status
        )
        for event_type, status in _END_EVENT_TO_STATUS.items()
    ]
    steps = events.groupBy(*STEP_KEY_COLUMNS).agg(
        coalesce(*end_status_exprs, lit("IN_PROGRESS")).alias("status"),
        max_by("ts", _when_event_type(event_id, _START)).alias("started_at"),
        max_by("ts", end_event_id).alias("ended_at"),
        count_events(MATERIALIZATION).alias("materializations"),
        count_events(_EXPECTATION).alias("expectations"),
    )
    last_starts = (
        _step_events(log, _START)
        .groupBy(*STEP_KEY_COLUMNS)
        .agg(F.max("id").alias("_last_start"))
    )
    restart_counts = (
        join_groups(_step_events(log, _RESTART), last_starts, STEP_KEY_COLUMNS, "left")
        .filter("_last_start IS NULL OR id > _last_start")
        .groupBy(*STEP_KEY_COLUMNS)
        .agg(count("*").alias("_restarts"))
    )
    attempts_expr = "CAST(IF(started_at IS NULL, _restarts, 1 + coalesce(_restarts, 0)) AS INT) AS attempts"
    return steps.join(restart_counts, STEP_KEY_COLUMNS, "left").selectExpr(
        *STEP_KEY_COLUMNS,
        "status",
        "started_at",
        "ended_at",
        attempts_expr,
        "materializations",
        "expectations",
    )


def step_attempts(log: DataFrame) -> DataFrame:
    """Return the interval of each completed attempt: one per retry, plus one for the step's last end event.

    A retried attempt starts at the preceding restart, and the final attempt at the step's last restart. If there is
    no such restart, the step's last start event is used.
    """
    events = _step_events(log, _START, _RESTART, _RETRY, *_END_EVENT_TO_STATUS).select(
        *STEP_KEY_COLUMNS, "id", "event_type", "ts"
    )
    event = struct("id", "ts")
    is_retry = col("event_type") == _RETRY
    annotated_events = with_running_aggregates(
        events,
        by=STEP_KEY_COLUMNS,
        order=["id"],
        retry_no=running_count(is_retry),
        n_retries=running_count(is_retry, WHOLE_GROUP),
        previous_restart=running_max(_when_event_type(event, _RESTART)),
        last_restart=running_max(_when_event_type(event, _RESTART), WHOLE_GROUP),
        last_start=running_max(_when_event_type(event, _START), WHOLE_GROUP),
        last_ending=running_max(
            _when_event_type(col("id"), *_END_EVENT_TO_STATUS), WHOLE_GROUP
        ),
    )
    return (
        annotated_events.withColumn("retried", is_retry)
        .filter("retried OR id = last_ending")
        .selectExpr(
            *STEP_KEY_COLUMNS,
            "CAST(IF(retried, retry_no, n_retries + 1) AS INT) AS attempt_no",
            "coalesce(IF(retried, previous_restart, last_restart), last_start).ts AS started_at",
            "ts AS ended_at",
        )
    )


def step_markers(log: DataFrame) -> DataFrame:
    """Extract each step's named marker intervals from event bodies, using the latest start and end per marker."""
    events = parse_event_body(
        _step_events(log, *_MARKER_EVENTS), "marker_start: VARIANT, marker_end: VARIANT"
    )
    marker_cols = [
        json_string(col("body")[f"marker_{side}"]).alias(side)
        for side in ("start", "end")
    ]
    endpoints = events.select(*STEP_KEY_COLUMNS, "id", "ts", *marker_cols).unpivot(
        [*STEP_KEY_COLUMNS, "id", "ts"], ["start", "end"], "side", "marker"
    )
    return (
        endpoints.filter("marker != ''")
        .groupBy(*STEP_KEY_COLUMNS, "marker")
        .agg(
            expr("max_by(ts, IF(side = 'start', id, NULL)) AS started_at"),
            expr("max_by(ts, IF(side = 'end', id, NULL)) AS ended_at"),
        )
    )


def step_matrix(runs: DataFrame, log: DataFrame) -> DataFrame:
    """Return the ``outcome`` of each job step in every partition the job ran for, with per-step failure rates.

    The outcome is the step's latest success or failure in the partition, suffixed with ``-MISSING`` if it predates the
    latest run, or ``MISSING`` if there is none. ``final_failure_pct`` counts only failures in the latest run.
    """
    partition_cols = ["job_name", "partition_key"]
    step_cols = ["job_name", "step_key"]
    run_order = struct(
        coalesce(nan_to_null("start_time"), lit(0.0)).alias("start"), "id"
    ).alias("_turn")
    runs = runs.filter("partition_key IS NOT NULL").select(
        "run_id", *partition_cols, run_order
    )
    events = enrich_join(log, runs.select("run_id"), ["run_id"], "left_semi")
    step_result = when(
        col("status").isin("SUCCESS", "FAILURE"), struct("_turn", "run_id", "status")
    )
    steps = enrich_join(
        step_stats(events).select(*STEP_KEY_COLUMNS, "status"), runs, ["run_id"]
    )
    latest_results = checkpoint(
        steps.groupBy(*partition_cols, "step_key").agg(
            F.max(step_result).alias("_settled")
        )
    )
    partitions = checkpoint(
        runs.groupBy(*partition_cols).agg(F.max("_turn").alias("_last_turn"))
    )

    outcome_expr = "coalesce(_settled.status || IF(_settled._turn = _last_turn, '', '-MISSING'), 'MISSING') AS outcome"
    matrix = checkpoint(
        never_broadcast(
            enrich_join(
                partitions,
                checkpoint(latest_results.select(*step_cols).distinct()),
                ["job_name"],
            )
        )
        .join(latest_results, [*partition_cols, "step_key"], "left")
        .selectExpr(*partition_cols, "step_key", outcome_expr, "_settled.run_id")
    )
    percent_template = (
        "CAST((200 * count_if({}) + count(*)) div (2 * count(*)) AS INT) AS {}"
    )
    failure_rates = matrix.groupBy(*step_cols).agg(
        expr(percent_template.format("startswith(outcome, 'FAILURE')", "failure_pct")),
        expr(percent_template.format("outcome = 'FAILURE'", "final_failure_pct")),
    )
    return join_groups(matrix, failure_rates, step_cols)
