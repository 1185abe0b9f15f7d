"""Run and event tags. The row with the highest ID per owner and key is current, and a null value means unset."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat_ws,
    count_distinct,
    create_map,
    lit,
    map_from_arrays,
    max_by,
    sort_array,
    struct,
    substr,
    when,
)

from tablewise.functions.columns import all_of
from tablewise.operators.ranking import latest_per_key

# System tag keys set by the orchestrator.
BACKFILL = "sys/backfill"
CODE_VERSION = "sys/code_version"
DATA_VERSION = "sys/data_version"
INPUT_POINTER_PREFIX = "sys/input_event_pointer/"
INPUT_VERSION_PREFIX = "sys/input_data_version/"
ROOT_RUN = "sys/root_run_id"


def current_tags(
    tags: DataFrame, owner_col: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the current ``tag_value`` for each owner and ``tag_key``, excluding unset tags."""
    latest = latest_per_key(
        tags.select(owner_col, "tag_key", "tag_value", "id", *keep),
        [owner_col, "tag_key"],
        ["id"],
    )
    return latest.filter("tag_value IS NOT NULL").drop("id")


def tag_key_suffix(prefix: str) -> Column:
    """Return ``tag_key`` with ``prefix`` removed, or null if it does not start with the prefix."""
    return when(
        col("tag_key").startswith(prefix), substr("tag_key", lit(len(prefix) + 1))
    )


def tag_columns(tags: DataFrame, owner_col: str, keys: Mapping[str, str]) -> DataFrame:
    """Pivot tags into columns, with one row per owner that has any of them. ``keys`` maps column name to tag key."""
    key = col("tag_key")
    values = [
        max_by("tag_value", when(key == tag, col("id"))).alias(name)
        for name, tag in keys.items()
    ]
    return tags.filter(key.isin(*keys.values())).groupBy(owner_col).agg(*values)


def match_tags(
    df: DataFrame,
    tags: DataFrame,
    owner_col: str,
    filters: Mapping[str, Collection[str]],
) -> DataFrame:
    """Keep rows whose owner has an allowed value for every key in ``filters``, adding the matches as a ``tags`` map."""
    keys = {f"_tag_{index}": key for index, key in enumerate(filters)}
    if not keys:
        return df.withColumn("tags", create_map().cast("map<string, string>"))
    matches_all = all_of(
        col(name).isin(list(filters[key])) for name, key in keys.items()
    )
    matched_tags = map_from_arrays(lit(list(filters)), array(*keys)).alias("tags")
    return df.join(
        tag_columns(tags, owner_col, keys)
        .filter(matches_all)
        .select(owner_col, matched_tags),
        owner_col,
    )


def tag_lists(tags: DataFrame, owner_col: str) -> DataFrame:
    """Return each owner's ``tags`` as an array of ``key=value`` strings, sorted by key."""
    sorted_tags = sort_array(
        collect_list(
            struct("tag_key", concat_ws("=", "tag_key", "tag_value").alias("text"))
        )
    )
    return (
        current_tags(tags, owner_col)
        .groupBy(owner_col)
        .agg(sorted_tags["text"].alias("tags"))
    )


def tag_usage(
    tags: DataFrame,
    owner_col: str,
    keys: Collection[str] | None = None,
    value_prefix: str | None = None,
) -> DataFrame:
    """Count distinct owners per key and value, including superseded values. Optionally filter by key or value prefix."""
    if keys is not None:
        tags = tags.filter(col("tag_key").isin(list(keys)))
    if value_prefix is not None:
        tags = tags.filter(col("tag_value").startswith(value_prefix))
    return tags.groupBy("tag_key", "tag_value").agg(
        count_distinct(owner_col).alias("n_owners")
    )
