"""Materialization provenance: the input records each materialization read, and its derived logical version."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    lit,
    replace,
    sha2,
    size,
    sort_array,
    struct,
    when,
)

from tablewise.functions.text import fully_matches
from tablewise.operators.history.assets import MAX_EVENT_ID
from tablewise.operators.history.events import MATERIALIZATION, OBSERVATION
from tablewise.operators.history.tags import (
    CODE_VERSION,
    INPUT_POINTER_PREFIX,
    INPUT_VERSION_PREFIX,
    current_tags,
    tag_key_suffix,
)
from tablewise.operators.joins import enrich_join
from tablewise.operators.ordered_joins import asof_join

UNKNOWN_VERSION = "UNKNOWN"


def logical_versions(event_tags: DataFrame) -> DataFrame:
    """Compute ``logical_version``, a SHA-256 of the code and input versions, for each event with a code version.

    The version is unknown if any input version is unknown. Inputs are sorted by their keys formatted as lists of path
    segments (``['a', 'b']`` for ``a/b``) before hashing, so ``a/b`` sorts before ``a``.
    """
    is_code = col("tag_key") == CODE_VERSION
    input_key = tag_key_suffix(INPUT_VERSION_PREFIX)
    version_tags = event_tags.filter(
        is_code | col("tag_key").startswith(INPUT_VERSION_PREFIX)
    )
    sort_key = concat(lit("['"), replace(input_key, lit("/"), lit("', '")), lit("']"))
    events = (
        current_tags(version_tags, "event_id", keep=["asset_key"])
        .groupBy("event_id")
        .agg(
            F.max(when(is_code, struct("asset_key", "tag_value"))).alias("code"),
            sort_array(collect_list(when(~is_code, struct(sort_key, "tag_value"))))[
                "tag_value"
            ].alias("inputs"),
        )
    )
    digest = sha2(concat_ws("", "code.tag_value", "inputs"), 256)
    return events.filter("code IS NOT NULL").select(
        "event_id",
        "code.asset_key",
        size("inputs").alias("n_inputs"),
        when(array_contains("inputs", UNKNOWN_VERSION), UNKNOWN_VERSION)
        .otherwise(digest)
        .alias("logical_version"),
    )


def input_pointers(event_tags: DataFrame) -> DataFrame:
    """Return the input ``pointer`` tag for each ``event_id`` and ``parent``."""
    pointers = current_tags(
        event_tags.filter(col("tag_key").startswith(INPUT_POINTER_PREFIX)), "event_id"
    )
    parent = tag_key_suffix(INPUT_POINTER_PREFIX).alias("parent")
    return pointers.select("event_id", parent, col("tag_value").alias("pointer"))


def input_bound(event_id: Column, pointer: Column) -> Column:
    """Return the highest parent event id an event could have read given its pointer, or null if it read nothing."""
    pointer_id = coalesce(pointer.try_cast("bigint"), lit(MAX_EVENT_ID))
    return when(pointer.isNull(), event_id - 1).when(
        fully_matches(pointer, "[0-9]+"), pointer_id
    )


def input_records(
    events: DataFrame, event_tags: DataFrame, edges: DataFrame
) -> DataFrame:
    """Return the ``input_event_id`` and ``input_ts`` each materialization read from each parent that keeps records.

    The input is the parent's latest record at or before the event referenced by the pointer tag, or before the
    materialization if there is no such tag. A non-numeric pointer means nothing was read. For source assets, the
    records are observations. ``edges`` is the output of ``declared_edges``.
    """
    record_type = (
        when(col("parent_is_source"), OBSERVATION)
        .otherwise(MATERIALIZATION)
        .alias("event_type")
    )
    parents = edges.filter("child != parent AND parent_has_records")
    parents = parents.select(col("child").alias("asset_key"), "parent", record_type)
    materializations = events.filter(col("event_type") == MATERIALIZATION).selectExpr(
        "id AS event_id", "asset_key"
    )
    lookups = (
        enrich_join(materializations, parents, ["asset_key"])
        .join(input_pointers(event_tags), ["event_id", "parent"], "left")
        .withColumn("_up_to", input_bound(col("event_id"), col("pointer")))
        .drop("pointer")
    )
    records = events.selectExpr(
        "asset_key AS parent", "event_type", "id AS input_event_id", "ts AS input_ts"
    )
    matched = asof_join(
        lookups, records, ["parent", "event_type"], "_up_to", "input_event_id"
    )
    return matched.select(
        "event_id", "parent", "asset_key", "input_event_id", "input_ts"
    )
