"""Tests for cleaning, reshaping, nested data normalization and grouped-map UDFs."""

import math
from collections.abc import Iterator

import pandas as pd
import pytest

from tablewise.operators import transform
from tablewise.operators.fan_out import map_groups
from tablewise.operators.nested import normalize_nested
from tests.support import assert_rows_equal, table


@pytest.mark.parametrize(
    "name, expected",
    [
        ("RunId", "run_id"),
        ("HTTPResponseCode", "http_response_code"),
        ("ID", "id"),
        ("top10Items", "top10_items"),
        ("", ""),
    ],
)
def test_snake_case(name, expected):
    assert transform.snake_case(name) == expected


def test_fill_and_cast_truncates_toward_zero(spark):
    df = table(spark, "x DOUBLE", [(-2.7,), (2.7,), (None,), (math.nan,), (-math.inf,)])
    assert_rows_equal(
        transform.fill_and_cast(df, 0, {"x": "bigint"}), [(-2,), (2,), (0,), (0,), (0,)]
    )


def test_select_where_sorts_by_unselected_column(spark):
    df = table(
        spark, "a INT, b STRING, c INT", [(1, "it's", 2), (2, "it's", 1), (3, None, 0)]
    )
    assert transform.select_where(df, ["a"], {"b": "it's"}, ["c"]).collect() == [
        (2,),
        (1,),
    ]
    assert transform.select_where(df, filters={"b": None}).isEmpty()


def test_unknown_labels_fail_unless_ignored(spark):
    df = table(spark, "a INT, b INT", [(1, 1), (2, 2)])
    labels_df = table(spark, "b INT", [(2,), (9,)])
    with pytest.raises(KeyError, match="9"):
        transform.drop_labels(df, labels_df)
    assert_rows_equal(
        transform.drop_labels(df, labels_df, ignore_unknown=True), [(1, 1)]
    )
    assert transform.drop_columns(df, ["b", "z"], ignore_unknown=True).columns == ["a"]


def test_normalize_nested_handles_arrays_maps_and_name_collisions(spark):
    ddl = "id INT, grid ARRAY<ARRAY<INT>>, owner STRUCT<id: STRING>, notes MAP<STRING, INT>"
    flat_tables = normalize_nested(
        table(spark, ddl, [(1, [[7], None, [8, None]], ("x",), [("k", 2)]), {"id": 2}]),
        "t",
        ["id"],
    )
    assert {name: df.columns for name, df in flat_tables.items()} == {
        "t": ["id"],
        "t_grid": ["id", "pos"],
        "t_grid_value": ["id", "pos", "sub_pos", "value"],
        "t_owner": ["id", "owner_id"],
        "t_notes": ["id", "pos", "key", "value"],
    }
    assert_rows_equal(
        flat_tables["t_grid_value"], [(1, 0, 0, 7), (1, 2, 0, 8), (1, 2, 1, None)]
    )
    assert_rows_equal(flat_tables["t_owner"], [(1, "x")])


def test_map_groups_preaggregates_skewed_key_per_partition(spark):
    df = spark.range(1000, numPartitions=4).selectExpr("id < 990 AS key", "id")
    result_df = map_groups(
        df,
        ["key"],
        lambda group_pdf: group_pdf.nlargest(1, "id").assign(seen=len(group_pdf)),
        "key BOOLEAN, id BIGINT, seen INT",
        condense=lambda chunk_pdf: chunk_pdf.nlargest(1, "id"),
    )
    assert_rows_equal(result_df, [(True, 989, 4), (False, 999, 1)])


def test_map_groups_supports_batch_iterator_udf(spark):
    def compute_batch_sizes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"size": [len(batch)]})

    sizes = map_groups(
        spark.range(25_000).selectExpr("id < 0 AS key", "id"),
        ["key"],
        compute_batch_sizes,
        "size INT",
    ).collect()
    assert len(sizes) > 1 and sum(row.size for row in sizes) == 25_000
