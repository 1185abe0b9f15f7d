"""Backfill target partitions and progress tracking."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, count_if, expr

from tablewise.operators.history.events import MATERIALIZATION, PLANNED, filter_events
from tablewise.operators.history.tags import BACKFILL, tag_columns
from tablewise.operators.joins import enrich_join, join_groups
from tablewise.operators.lineage.partition_graph import (
    CELL_COLUMNS,
    partition_links,
    partition_node,
    downstream_distances,
)
from tablewise.operators.partitions.coverage import ExpandedRanges, expand_key_ranges
from tablewise.operators.partitions.mappings import (
    enrich_edges,
    key_based_reads,
    rule_based_reads,
)
from tablewise.operators.partitions.spine import PARTITION, partitions
from tablewise.session import checkpoint


def backfill_partitions(
    ranges: DataFrame, assets: DataFrame, as_of: datetime
) -> ExpandedRanges:
    """Expand the key ranges of each ``backfill_id``. Partitions are generated only for the targeted assets."""
    target_assets = assets.join(
        ranges.select("asset_key").distinct(), "asset_key", "left_semi"
    )
    return expand_key_ranges(
        ranges, partitions(target_assets, as_of), by=["backfill_id"]
    )


def backfill_activity(
    log: DataFrame, runs: DataFrame, run_tags: DataFrame
) -> DataFrame:
    """Flag whether each backfill's runs ``requested``, ``materialized`` or ``abandoned`` a partition."""
    backfill_runs = runs.join(
        tag_columns(run_tags, "run_id", {"backfill_id": BACKFILL}).dropna(), "run_id"
    )
    events = filter_events(log, types=[PLANNED, MATERIALIZATION]).dropna(
        subset=PARTITION
    )
    backfill_events = enrich_join(
        events,
        checkpoint(backfill_runs.select("run_id", "backfill_id", "status")),
        ["run_id"],
    )
    is_planned = col("event_type") == PLANNED
    return backfill_events.groupBy("backfill_id", *PARTITION).agg(
        bool_or(is_planned).alias("requested"),
        bool_or(~is_planned).alias("materialized"),
        bool_or(is_planned & col("status").isin("FAILURE", "CANCELED")).alias(
            "abandoned"
        ),
    )


def backfill_progress(
    ranges: DataFrame,
    activity: DataFrame,
    assets: DataFrame,
    deps: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Count each backfill's target partitions per asset and flag whether the whole backfill ``is_complete``.

    An unmaterialized target counts as failed if the run that planned it failed or was canceled, or if it depends on a
    failed target of the same backfill, since it can then never be built.
    """
    scope = ["backfill_id"]
    targets = backfill_partitions(ranges, assets, as_of).partitions.join(
        activity, [*scope, *PARTITION], "left"
    )
    targets = checkpoint(
        targets.select(
            *scope, *CELL_COLUMNS, "requested", "materialized", "abandoned"
        ).fillna(False)
    )
    targets = targets.withColumn("node", partition_node(scope=scope))

    unmaterialized = targets.filter("NOT materialized")
    unmaterialized_assets = assets.join(
        unmaterialized.select("asset_key").distinct(), "asset_key", "left_semi"
    )
    edges = checkpoint(enrich_edges(unmaterialized_assets, deps))
    reads = rule_based_reads(edges, as_of).union(
        key_based_reads(edges, unmaterialized.select(CELL_COLUMNS).distinct())
    )
    child_partitions = unmaterialized.selectExpr(
        *scope, "asset_key AS child", "partition_key AS child_key"
    )
    links = partition_links(reads.join(child_partitions, ["child", "child_key"]), scope)
    failed = downstream_distances(unmaterialized.filter("abandoned"), links)

    target_status = targets.join(
        failed.selectExpr("node", "true AS failed"), "node", "left"
    )
    counts = checkpoint(
        target_status.groupBy("backfill_id", "asset_key").agg(
            count("*").alias("n_targeted"),
            count_if("requested").alias("n_requested"),
            count_if("materialized").alias("n_materialized"),
            count("failed").alias("n_failed"),
            expr(
                "count_if(requested AND NOT materialized AND failed IS NULL) AS n_in_progress"
            ),
        )
    )
    completion = counts.groupBy("backfill_id").agg(
        expr("every(n_materialized + n_failed = n_targeted) AS is_complete")
    )
    return join_groups(counts, completion, ["backfill_id"])
