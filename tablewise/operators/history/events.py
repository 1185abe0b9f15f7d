"""Filtering and decoding the event log."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col

from tablewise.functions.columns import matches_allowed_values, within
from tablewise.functions.json_text import json_integer, parse_json_object, json_string
from tablewise.operators.history.tags import tag_lists
from tablewise.operators.joins import enrich_join
from tablewise.operators.transform import filter_parsed
from tablewise.session import checkpoint

MATERIALIZATION = "ASSET_MATERIALIZATION"
PLANNED = "ASSET_MATERIALIZATION_PLANNED"
OBSERVATION = "ASSET_OBSERVATION"

_METADATA_FIELDS = "metadata: STRUCT<row_count: VARIANT, branch: VARIANT>"


def filter_events(
    log: DataFrame,
    *,
    types: Collection[str] | None = None,
    run_ids: Collection[str] | None = None,
    asset_keys: Collection[str] | None = None,
    partition_keys: Collection[str] | None = None,
    ids: Collection[int] | None = None,
    after_id: int | None = None,
    before_id: int | None = None,
    after: datetime | None = None,
    before: datetime | None = None,
) -> DataFrame:
    """Return events matching all given filters. Bounds are exclusive, and all filters are pushed down to the scan."""
    allowed = {
        "event_type": types,
        "run_id": run_ids,
        "asset_key": asset_keys,
        "partition_key": partition_keys,
        "id": ids,
    }
    in_id_range = within(col("id"), after_id, before_id, strict=True)
    return log.filter(
        matches_allowed_values(allowed)
        & in_id_range
        & within(col("ts"), after, before, strict=True)
    )


def apply_wipes(events: DataFrame, assets: DataFrame) -> DataFrame:
    """Filter out events at or before their asset's ``wipe_timestamp``. Events of undeclared assets are kept."""
    wipes = assets.filter("wipe_timestamp IS NOT NULL").selectExpr(
        "asset_key", "wipe_timestamp AS _wiped"
    )
    with_wipes = enrich_join(events, wipes, ["asset_key"], "left")
    return with_wipes.filter("_wiped IS NULL OR ts > _wiped").select(events.columns)


def asset_events(log: DataFrame, assets: DataFrame, *types: str) -> DataFrame:
    """Return events of the given types that have an asset key, excluding wiped events."""
    return apply_wipes(
        filter_events(log, types=types).filter("asset_key IS NOT NULL"), assets
    )


def written_branch() -> Column:
    """Extract the target branch of a write from the event body."""
    return json_string(
        parse_json_object("body", _METADATA_FIELDS)["metadata"]["branch"]
    )


def error_class() -> Column:
    """Extract the error class name from the event body."""
    return json_string(
        parse_json_object("body", "error: STRUCT<cls_name: VARIANT>")["error"][
            "cls_name"
        ]
    )


def parse_event_body(events: DataFrame, fields: str) -> DataFrame:
    """Parse ``body`` into a struct of the given fields, dropping events whose body is not a complete JSON object."""
    return filter_parsed(
        events.withColumn("body", parse_json_object("body", fields)),
        col("body").isNotNull(),
    )


@dataclass(frozen=True)
class DecodedEvents:
    """Successfully decoded ``events``, and the ``unreadable`` events whose body could not be parsed."""

    events: DataFrame
    unreadable: DataFrame


def decode_events(events: DataFrame, event_tags: DataFrame) -> DecodedEvents:
    """Replace each event's body with its ``row_count`` and ``branch`` fields, and attach its sorted ``tags``."""
    metadata = col("body.metadata")
    fields = {
        "row_count": json_integer(metadata["row_count"]),
        "branch": json_string(metadata["branch"]),
    }
    parsed = events.withColumn("body", parse_json_object("body", _METADATA_FIELDS))
    decoded = checkpoint(
        parsed.withColumns({**fields, "_readable": col("body").isNotNull()}).drop(
            "body"
        )
    )
    readable_ids = decoded.filter("_readable").selectExpr("id AS event_id")
    matching_tags = enrich_join(event_tags, readable_ids, ["event_id"], "left_semi")
    tags = tag_lists(matching_tags, "event_id").withColumnRenamed("event_id", "id")
    tagged = decoded.filter("_readable").drop("_readable").join(tags, "id", "left")
    return DecodedEvents(
        events=tagged.withColumn("tags", coalesce("tags", array())),
        unreadable=decoded.filter("NOT _readable").drop("_readable", *fields),
    )
