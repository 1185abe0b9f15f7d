"""Tests for joins, running aggregates and ranking against brute force, with a hot key in a third of the rows."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import col, expr, spark_partition_id

from tablewise.operators import ranking, running
from tablewise.operators.joins import combine_key_sets, enrich_join, join_groups
from tablewise.operators.ordered_joins import AsOfIndex, asof_join, join_earlier
from tablewise.session import overridden
from tests.support import assert_rows_equal, physical_plan, table

ROW_SCHEMA = "key STRING, seq INT, value INT"
NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def skewed_rows(seed, count=240):
    rng = Random(seed)
    keys = ["hot"] * 4 + [None] * 2 + list("abcdef")
    return [
        (rng.choice(keys), seq, rng.choice([None, *range(5)]))
        for seq in rng.sample(range(300), count)
    ]


def busiest_task_share(df):
    rows_per_task = Counter(
        row.task for row in df.withColumn("task", spark_partition_id()).collect()
    )
    return max(rows_per_task.values()) / rows_per_task.total()


def test_running_aggregates(spark, at_any_size):
    rows = skewed_rows(1)
    result_df = running.with_running_aggregates(
        table(spark, ROW_SCHEMA, rows),
        ["key"],
        ["seq"],
        number=running.running_count(),
        total=running.running_sum("value"),
        least_before=running.running_min("value", running.PREVIOUS_ROW),
        group_total=running.running_sum("value", running.WHOLE_GROUP),
    )

    def compute_expected_row(key, seq, value):
        group = [row for row in rows if row[0] == key]
        values = {
            other_seq: other for _, other_seq, other in group if other is not None
        }
        window = [other for other_seq, other in values.items() if other_seq <= seq]
        preceding = [other for other_seq, other in values.items() if other_seq < seq]
        row_number = sum(row[1] <= seq for row in group)
        return (
            key,
            seq,
            value,
            row_number,
            sum(window) if window else None,
            min(preceding, default=None),
            sum(values.values()),
        )

    assert_rows_equal(result_df, [compute_expected_row(*row) for row in rows])


@pytest.mark.parametrize("count", [0, 200])
def test_number_rows_assigns_global_row_numbers(spark, at_any_size, count):
    rows = skewed_rows(2, count)
    numbered_df = running.number_rows(
        table(spark, ROW_SCHEMA, rows), [-col("seq")], "number"
    )
    assert_rows_equal(
        numbered_df.select("number", "seq"),
        enumerate(sorted((row[1] for row in rows), reverse=True)),
    )


def test_number_rows_distributes_single_group_across_tasks(spark, as_if_large):
    single_group_df = spark.range(20_000).withColumn("key", col("id") < 0)
    with overridden(spark, NO_COALESCE_SETTINGS):
        assert (
            busiest_task_share(
                running.number_rows(single_group_df, ["id"], "number", by=["key"])
            )
            < 0.33
        )


def test_enrich_join_distributes_duplicate_hot_key_rows_across_tasks(
    spark, as_if_large
):
    duplicates_df = spark.range(20_000, numPartitions=8).select(
        (col("id") < 0).alias("key")
    )
    labels = table(spark, "key BOOLEAN, label STRING", [(False, "a")])
    with overridden(spark, NO_COALESCE_SETTINGS):
        assert busiest_task_share(enrich_join(duplicates_df, labels, ["key"])) < 0.4


def test_join_groups_uses_skew_join_even_before_aggregation_on_join_key(spark):
    skew_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    df = spark.range(20_000, numPartitions=4).selectExpr(
        "id", "IF(id < 15000, NULL, id) AS key"
    )
    with overridden(spark, skew_settings):
        totals = (
            join_groups(df, df.groupBy("key").count(), ["key"])
            .groupBy("key")
            .agg(expr("sum(id * count)"))
        )
        totals.collect()
        assert "skew=true" in physical_plan(totals)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_enrich_join_matches_builtin_join(spark, at_any_size, how):
    facts = table(spark, ROW_SCHEMA, skewed_rows(3) * 10)
    labels = table(
        spark,
        "key STRING, label INT",
        [("hot", 1), ("hot", 2), ("a", 3), (None, 4), ("unused", 5)],
    )
    assert_rows_equal(
        enrich_join(facts, labels, ["key"], how),
        facts.join(labels, "key", how).collect(),
    )


@pytest.mark.parametrize("strict", [False, True])
def test_asof_join(spark, at_any_size, strict):
    left = [*skewed_rows(4), ("hot", None, 0), *[("hot", 150, 0)] * 30]
    right = skewed_rows(5)
    joined_df = asof_join(
        table(spark, ROW_SCHEMA, left),
        table(spark, "key STRING, at INT, got INT", right),
        ["key"],
        "seq",
        "at",
        strict,
    )

    def find_latest_match(key, seq):
        candidates = [
            row[1:]
            for row in right
            if None not in (key, seq) and row[0] == key and row[1] <= seq - strict
        ]
        return max(candidates, default=(None, None))

    assert_rows_equal(joined_df, [(*row, *find_latest_match(*row[:2])) for row in left])


def test_join_earlier(spark, at_any_size):
    left = skewed_rows(6)
    right = skewed_rows(7, 40) * 2
    joined_df = join_earlier(
        table(spark, ROW_SCHEMA, left),
        table(spark, "key STRING, at INT, got INT", right),
        ["key"],
        "seq",
        "at",
    )
    assert_rows_equal(
        joined_df,
        [
            (*a, *b[1:])
            for a in left
            for b in right
            if a[0] is not None and a[0] == b[0] and b[1] < a[1]
        ],
    )


def test_key_sets_treat_null_as_a_key(spark):
    left, right = [
        table(spark, "key INT", [(key,) for key in keys])
        for keys in ([1, 1, 2, None], [2, 3, None])
    ]
    assert_rows_equal(
        combine_key_sets(left, right, "union"), [(1,), (2,), (3,), (None,)]
    )
    assert_rows_equal(combine_key_sets(left, right, "intersection"), [(2,), (None,)])
    assert_rows_equal(combine_key_sets(left, right, "difference"), [(1,)])


def test_top_n_ties_share_rank_and_may_exceed_limit(spark):
    df = table(
        spark,
        "key STRING, value INT",
        [(None, value) for value in (9, 8, 8, 8, 7)] + [("a", 1)],
    )
    assert_rows_equal(
        ranking.top_n_with_ties(df, ["key"], "value", 2),
        [(None, 9, 1), *[(None, 8, 2)] * 3, ("a", 1, 1)],
    )


def test_top_n_applies_partial_limit_before_shuffle(spark):
    plan = physical_plan(
        ranking.top_n_per_group(
            table(spark, ROW_SCHEMA, skewed_rows(8)), ["key"], ["seq"], 3
        )
    )
    assert "row_number(), 3, Partial" in plan


def test_rows_at_group_max_keeps_ties_and_skips_all_null_groups(spark, at_any_size):
    df = table(
        spark, "key STRING, value INT", [(None, 2), (None, 2), (None, 1), ("a", None)]
    )
    assert_rows_equal(
        ranking.rows_at_group_max(df, ["key"], "value"), [(None, 2), (None, 2)]
    )


def test_keyset_pagination_advances_cursor_until_empty_page(spark):
    df = spark.range(0, 40, 10)
    cursor = None
    pages = []
    for _ in range(3):
        page = ranking.keyset_page(df, "id", 2, cursor, ascending=False)
        cursor = page.cursor
        pages.append(
            ([tuple(row) for row in page.rows.collect()], cursor, page.has_more)
        )
    assert pages == [
        ([(1, 30), (2, 20)], 20, True),
        ([(1, 10), (2, 0)], 0, True),
        ([], 0, False),
    ]


def test_enrich_join_splits_hot_key_from_single_input_partition(spark, as_if_large):
    facts = spark.range(0, 30_000, 1, 3).selectExpr(
        "IF(id < 10000, -1, id) AS key", "id"
    )
    with overridden(spark, NO_COALESCE_SETTINGS):
        assert (
            busiest_task_share(
                enrich_join(facts, spark.range(-1, 30_000).toDF("key"), ["key"])
            )
            < 0.35
        )


def test_asof_index_handles_dense_ranges_gaps_and_int64_bounds(spark, at_any_size):
    rng, bounds = Random(5), [-(2**63), 2**63 - 1]
    seq_values = {
        *range(-40, 70),
        *(rng.choice([-1, 1]) * rng.getrandbits(bits) for bits in range(63)),
    }
    rows = [(rng.choice("aaab"), seq) for seq in seq_values] + [
        ("a", bounds[1]),
        ("c", bounds[0]),
    ]
    lookups = [
        (key, up_to)
        for key in "abcd"
        for up_to in [None, *bounds, *seq_values, *(seq - 1 for seq in seq_values)]
    ]
    index = AsOfIndex(table(spark, "key STRING, seq BIGINT", rows), ["key"], "seq")
    result_df = index.look_up(
        table(spark, "key STRING, up_to BIGINT", lookups), "up_to"
    ).select("key", "up_to", "seq")
    candidates = [
        (
            key,
            up_to,
            [
                seq
                for row_key, seq in rows
                if row_key == key and up_to is not None and seq <= up_to
            ],
        )
        for key, up_to in lookups
    ]
    assert_rows_equal(
        result_df,
        [(key, up_to, max(matches)) for key, up_to, matches in candidates if matches],
    )
