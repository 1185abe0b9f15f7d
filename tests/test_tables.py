"""Tests for catalog table writes: row-level changes, slices, views, replication and branches."""

import re
from datetime import date, datetime
from functools import partial

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, count_distinct, raise_error

from tablewise.datasets import load
from tablewise.operators.quality.checks import ValidationError
from tablewise.operators.quality.contracts import ColumnContract, TableContract
from tablewise.session import unique_name
from tablewise.sources import replication, tables, views
from tablewise.sources.branches import Branch
from tablewise.sources.daily_tables import DailyTable
from tablewise.sources.slices import (
    KeyDimension,
    RangeDimension,
    overwrite_slice,
    read_slice,
)
from tests.support import assert_rows_equal, physical_plan, table

ITEM_SCHEMA = "id INT, size INT, color STRING"


@pytest.fixture(params=[(), ("color",)], ids=["plain", "partitioned"])
def items(request, spark, schema):
    rows = [(1, 1, "red"), (2, None, "red"), (3, 3, "it's/blue"), (None, 4, None)]
    tables.append_table(
        table(spark, ITEM_SCHEMA, rows), f"{schema}.items", partition_by=request.param
    )
    return f"{schema}.items"


def test_schema_and_table_lifecycle(spark):
    schema = unique_name("life")
    table_name = f"{schema}.items"
    assert not tables.schema_exists(spark, schema) and not tables.table_exists(
        spark, table_name
    )
    tables.create_table(spark, table_name, ITEM_SCHEMA)
    tables.insert_rows(
        table(spark, "COLOR STRING, id STRING", [("red", "7")]), table_name
    )
    assert_rows_equal(tables.read_table(spark, table_name), [(7, None, "red")])
    with pytest.raises(ValueError, match="weight"):
        tables.insert_rows(table(spark, "weight INT", [(1,)]), table_name)
    tables.truncate_table(spark, table_name)
    assert (
        tables.table_exists(spark, table_name)
        and tables.read_table(spark, table_name).isEmpty()
    )
    tables.drop_schema(spark, schema)
    assert not tables.schema_exists(spark, schema)


def test_delete_keeps_rows_with_null_predicate_and_can_empty_partitions(spark, items):
    tables.delete_where(spark, items, "size > 0")
    tables.insert_rows(table(spark, ITEM_SCHEMA, [(5, 5, None)]), items)
    assert_rows_equal(tables.read_table(spark, items), [(2, None, "red"), (5, 5, None)])


def test_update_can_move_row_to_another_partition(spark, items):
    tables.update_where(
        spark, items, {"id": 3, "size": 3}, {"color": "red", "size": col("size") * 10}
    )
    assert_rows_equal(
        tables.read_table(spark, items),
        [(1, 1, "red"), (2, None, "red"), (3, 30, "red"), (None, 4, None)],
    )


def test_upsert_is_idempotent(spark, items):
    updates = [(3, None, "red"), (None, 0, "green"), (9, 9, "green")]
    for _ in range(2):
        tables.upsert_rows(table(spark, ITEM_SCHEMA, updates), items, ["id"])
    assert_rows_equal(
        tables.read_table(spark, items), [(1, 1, "red"), (2, None, "red"), *updates]
    )


def test_failed_update_leaves_table_unchanged(spark, items):
    original_rows = tables.read_table(spark, items).collect()
    with pytest.raises(Exception, match="made-up failure"):
        tables.update_where(
            spark, items, {"id": 1}, {"size": raise_error("made-up failure")}
        )
    assert_rows_equal(tables.read_table(spark, items), original_rows)


@pytest.mark.parametrize(
    "replace",
    [tables.replace_table, partial(replication.sync_table, mode="full_overwrite")],
)
def test_replace_preserves_existing_rows_on_write_failure(spark, items, replace):
    original_rows = tables.read_table(spark, items).collect()
    with pytest.raises(Exception, match="made-up failure"):
        replace(
            spark.range(0, 4, 1, 4).selectExpr(
                "IF(id < 3, id, raise_error('made-up failure')) AS n"
            ),
            items,
        )
    assert_rows_equal(tables.read_table(spark, items), original_rows)
    replace(tables.read_table(spark, items).select("size").filter("size > 1"), items)
    assert_rows_equal(tables.read_table(spark, items), [(3,), (4,)])


@pytest.mark.parametrize("renames_done", [0, 1, 2])
def test_replace_interrupted_during_table_swap_loses_no_data(
    spark, items, monkeypatch, renames_done
):
    original_rows = tables.read_table(spark, items).select("id").collect()
    rename = tables._rename
    renames = []

    def rename_or_crash(*args):
        if len(renames) < renames_done:
            renames.append(rename(*args))
        if len(renames) == renames_done:
            raise RuntimeError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="made-up crash"
    ):
        patch.setattr(tables, "_rename", rename_or_crash)
        tables.replace_table(
            table(spark, ITEM_SCHEMA, [(9, 9, "new")]), items, ["color"]
        )
    assert_rows_equal(
        tables.read_table(spark, items).select("id"),
        original_rows if renames_done < 2 else [(9,)],
    )
    assert_rows_equal(tables.replace_table(spark.range(1), items), [(0,)])


def test_replace_preserves_null_and_special_character_partitions(spark, items):
    original_rows = tables.read_table(spark, items).collect()
    assert_rows_equal(
        tables.replace_table(tables.read_table(spark, items), items, ["color"]),
        original_rows,
    )
    tables.delete_where(spark, items, "id = 3")
    assert_rows_equal(
        tables.read_table(spark, items), [row for row in original_rows if row.id != 3]
    )


def test_failed_refresh_leaves_materialized_view_unchanged(spark, schema):
    base_table = f"{schema}.items"
    view = f"{schema}.shares"
    tables.append_table(table(spark, ITEM_SCHEMA, [(1, 2, None)]), base_table)
    views.create_materialized_view(
        spark, view, f"SELECT id / size AS share FROM {base_table}"
    )
    tables.append_table(table(spark, ITEM_SCHEMA, [(1, 0, None)]), base_table)
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        views.refresh_materialized_view(spark, view)
    assert_rows_equal(tables.read_table(spark, view), [(0.5,)])


def test_delete_matching_uses_null_safe_equality(spark, items):
    tables.delete_matching(table(spark, "id INT", [(None,), (3,), (3,), (8,)]), items)
    assert_rows_equal(tables.read_table(spark, items).select("id"), [(1,), (2,)])


def test_delete_scan_uses_partition_pruning_and_predicate_pushdown(
    spark, schema, monkeypatch
):
    table_name = f"{schema}.items"
    plans = []
    dataframe_cls = type(spark.range(1))
    tables.append_table(
        table(spark, ITEM_SCHEMA, [(1, 1, "red"), (2, 2, "blue")]),
        table_name,
        ["color"],
    )
    original_collect = dataframe_cls.collect
    monkeypatch.setattr(
        dataframe_cls,
        "collect",
        lambda df: plans.append(physical_plan(df)) or original_collect(df),
    )
    tables.delete_where(spark, table_name, "color = 'red' AND size > 5")
    assert any(
        re.search(
            r"PartitionFilters: .*= red.*PushedFilters: .*GreaterThan\(size,5\)", plan
        )
        for plan in plans
    )


@pytest.mark.parametrize("kind", ["TIMESTAMP_NTZ", "TIMESTAMP", "STRING"])
def test_sync_cursor_filter_is_pushed_down(spark, schema, tmp_path, monkeypatch, kind):
    table_name, inserts = f"{schema}.copy", []
    source_df = spark.range(3).selectExpr(
        "id", f"CAST(concat('2024-03-10 02:30:0', id, '.000001') AS {kind}) AS at"
    )
    source_df.write.parquet(str(tmp_path / "source"))
    replication.sync_table(
        source_df.filter("id < 2"), table_name, "incremental_append", "at"
    )
    monkeypatch.setattr(
        replication,
        "insert_rows",
        lambda df, _: inserts.append((physical_plan(df), df)),
    )
    replication.sync_table(
        spark.read.parquet(str(tmp_path / "source")),
        table_name,
        "incremental_append",
        "at",
    )
    [(plan, inserted_df)] = inserts
    assert "GreaterThan(at," in plan
    assert_rows_equal(inserted_df.select("id"), [(2,)])


def test_branch_writes_and_reads_only_matching_partitions(spark, schema):
    ddl = "partition_key STRING, day STRING"
    branch = Branch("dev", f"{schema}.dev", f"{schema}.main", ["day"])
    hourly_df = table(
        spark, ddl, [("mon-1", "mon"), ("mon-2", "mon"), ("tue-1", "tue")]
    )
    tables.append_table(hourly_df, branch.parent_table, branch.partition_by)
    branch.write(hourly_df)
    original_files = set(tables.read_table(spark, branch.table).inputFiles())
    branch.write(hourly_df.filter("partition_key = 'mon-1'"))
    assert [
        "day=tue" in path
        for path in original_files
        & set(tables.read_table(spark, branch.table).inputFiles())
    ] == [True]
    writes_df = table(
        spark,
        "id INT, partition_key STRING, body STRING",
        [(1, "mon-2", '{"metadata":{"branch":"dev"}}')],
    )
    monday_df = branch.read(writes_df, [KeyDimension("day", ["mon"])])
    assert (
        len(re.findall(r"PartitionFilters: [^]]*= mon", physical_plan(monday_df))) == 2
    )
    assert_rows_equal(monday_df, [("mon-1", "mon", "parent"), ("mon-2", "mon", "dev")])


def test_delete_does_not_rewrite_unaffected_partitions(spark, schema):
    table_name = f"{schema}.items"
    stored_df = tables.replace_table(
        table(spark, ITEM_SCHEMA, [(1, 1, "red"), (2, 2, "red"), (3, 3, "blue")]),
        table_name,
        ["color"],
    )
    original_files = set(stored_df.inputFiles())
    tables.delete_where(spark, table_name, "id = 1")
    assert [
        "color=blue" in path
        for path in original_files
        & set(tables.read_table(spark, table_name).inputFiles())
    ] == [True]


def test_empty_string_is_not_silently_stored_as_null_partition(spark, schema):
    with pytest.raises(Exception, match="color holds empty text"):
        tables.append_table(
            table(spark, ITEM_SCHEMA, [(1, 1, "")]),
            f"{schema}.items",
            partition_by=["color"],
        )


def test_overwrite_two_dimensional_slices(spark, schema):
    table_name = f"{schema}.slices"
    ddl = "day STRING, color STRING, write INT"

    def make_slice(day, color):
        return [
            RangeDimension(
                "CAST(day AS DATE)", date(2022, 1, day), date(2022, 1, day + 1)
            ),
            KeyDimension("color", [color]),
        ]

    for write_id, (day, color) in enumerate(
        [(1, "red"), (1, "blue"), (2, "red"), (1, "red")], start=1
    ):
        overwrite_slice(
            table(spark, ddl, [(f"2022-01-0{day}", color, write_id)] * 2),
            table_name,
            make_slice(day, color),
        )
    with pytest.raises(ValueError, match="outside the slice"):
        overwrite_slice(
            table(spark, ddl, [("2022-01-01", None, 5)]),
            table_name,
            make_slice(1, "red"),
        )
    assert_rows_equal(
        tables.read_table(spark, table_name).select("write"), [(2,), (3,), (4,)] * 2
    )
    overwrite_slice(table(spark, ddl, [(None, None, 6)]), table_name, [])
    assert_rows_equal(tables.read_table(spark, table_name).select("write"), [(6,)])


def test_read_slice_uses_predicate_pushdown_and_column_pruning(spark, small_data_dir):
    events_df = load(spark, small_data_dir, "event_logs")
    plan = physical_plan(
        read_slice(
            events_df,
            [RangeDimension("ts", datetime(2024, 3, 10, 2, 30), datetime(2024, 3, 11))],
            ["id"],
        )
    )
    assert "GreaterThanOrEqual(ts,2024-03-10T02:30)" in plan
    assert "ReadSchema: struct<id:bigint,ts:timestamp_ntz>" in plan


def test_daily_publish_validates_before_writing_and_records_empty_days(spark, schema):
    contract = TableContract(
        [ColumnContract("partition_key", "string"), ColumnContract("n", "integer")]
    )
    daily_table = DailyTable(spark, f"{schema}.counts", contract)
    days = [date(2024, 1, 1), date(2024, 1, 2)]
    with pytest.raises(ValidationError):
        daily_table.publish(
            table(spark, "partition_key STRING, n INT", [("2024-01-01", None)]), days
        )
    assert not tables.table_exists(spark, daily_table.name)
    for values in ([1, 2], [2, 1], [1, 3]):
        daily_table.publish(
            table(
                spark,
                "partition_key STRING, n INT",
                [("2024-01-01", n) for n in values],
            ),
            days,
        )
    versions = tables.read_table(spark, daily_table.ledger).groupBy(
        "partition_key", "row_count"
    )
    assert_rows_equal(
        versions.agg(count_distinct("data_version")),
        [("2024-01-01", 2, 2), ("2024-01-02", 0, 1)],
    )
    assert daily_table.first_unfinished(days[0]) == date(2024, 1, 3)


def test_sql_script_binds_parameters_and_stops_on_failure(spark, schema):
    # The simulated SQL injection payload must be treated as a literal value.
    parameters = {"notes": f"{schema}.notes", "text": "x'); DROP TABLE notes; --"}
    insert_sql = "INSERT INTO IDENTIFIER(:notes) VALUES (:text)"
    script = [
        "CREATE TABLE IDENTIFIER(:notes) (text STRING) USING parquet",
        insert_sql,
        "SELECT 1 / 0",
        insert_sql,
    ]
    with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"):
        views.run_sql(spark, script, parameters)
    assert_rows_equal(
        views.run_sql(spark, "SELECT * FROM IDENTIFIER(:notes)", parameters),
        [(parameters["text"],)],
    )


def test_materialized_view_preserves_definition_and_drop_rejects_regular_tables(
    spark, schema
):
    base_table = f"{schema}.items"
    view = f"{schema}.quoted"
    tables.append_table(table(spark, ITEM_SCHEMA, [(1, 1, "it's")]), base_table)
    views.create_materialized_view(
        spark, view, f"SELECT count(*) AS n\nFROM {base_table} WHERE color = 'it\\'s'"
    )
    tables.append_table(table(spark, ITEM_SCHEMA, [(2, 2, "it's")]), base_table)
    assert_rows_equal(tables.read_table(spark, view), [(1,)])
    views.refresh_materialized_view(spark, view)
    assert_rows_equal(tables.read_table(spark, view), [(2,)])
    for _ in range(2):
        views.drop_materialized_view(spark, view)
        views.drop_view(spark, view)
    with pytest.raises(ValueError, match="not a materialized view"):
        views.drop_materialized_view(spark, base_table)


def test_incremental_sync_derives_cursor_from_stored_rows(spark, schema):
    for batch in (
        [(1, 5, "old"), (2, None, "undated")],
        [(1, 5, "repeat"), (1, 6, "new"), (None, 7, "keyless")],
    ):
        replication.sync_table(
            table(spark, ITEM_SCHEMA, batch),
            f"{schema}.items",
            "incremental_dedup",
            "size",
            ["id"],
        )
    assert_rows_equal(
        tables.read_table(spark, f"{schema}.items_history").select("color"),
        [("old",), ("new",), ("keyless",)],
    )
    assert_rows_equal(tables.read_table(spark, f"{schema}.items"), [(1, 6, "new")])
    with pytest.raises(ValueError, match="cursor"):
        replication.sync_table(
            table(spark, ITEM_SCHEMA, []), f"{schema}.other", "incremental_append"
        )


def test_merge_snapshots_adds_scd2_version_only_on_change(spark, schema):
    latest_snapshot = [(1, 3, "red"), (2, 3, None)]
    for snapshot in (
        [(1, 1, "red"), (2, 1, None), (3, 1, "gone")],
        [(1, 2, "blue")],
        latest_snapshot,
        latest_snapshot,
    ):
        replication.merge_snapshots(
            table(spark, ITEM_SCHEMA, snapshot),
            f"{schema}.history",
            ["id"],
            "size",
            ["color"],
        )
    expected = [
        (1, 1, "red", 2),
        (1, 2, "blue", 3),
        (1, 3, "red", None),
        (2, 1, None, None),
        (3, 1, "gone", None),
    ]
    assert_rows_equal(tables.read_table(spark, f"{schema}.history"), expected)


def test_branch_overrides_parent_only_for_partitions_last_written_on_branch(
    spark, schema
):
    ddl = "partition_key STRING, value INT"
    branch = Branch("dev", f"{schema}.dev", f"{schema}.main")
    tables.append_table(
        table(spark, ddl, [("a", 1), ("b", 1), ("c", 1)]), branch.parent_table
    )
    branch.write(table(spark, ddl, [("a", 2), ("b", 2)]))
    branch.write(table(spark, ddl, [("a", 3), ("a", 3)]))
    dev_body = '{"metadata": {"branch": "dev"}}'
    writes_df = table(
        spark,
        "id INT, partition_key STRING, body STRING",
        [(1, "a", dev_body), (2, "b", dev_body), (3, "b", "{}")],
    )
    assert_rows_equal(
        branch.read(writes_df),
        [("a", 3, "dev"), ("a", 3, "dev"), ("b", 1, "parent"), ("c", 1, "parent")],
    )
    assert_rows_equal(
        tables.read_table(spark, branch.parent_table).select("value"), [(1,)] * 3
    )
