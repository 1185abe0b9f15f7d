"""Tests for publishing outputs and tables by pointer swap, and for write metrics. All failures are simulated."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, udf

from tablewise.operators.quality import checks
from tablewise.plans.census.publishing import audited_census_publish
from tablewise.plans.weather.reports import run_peak_report
from tablewise.sources import tables
from tablewise.sources.files import read_files, write_files
from tablewise.sources.outputs import OutputFolder, publish_output
from tablewise.sources.paths import StoragePath
from tablewise.sources.releases import OutputWrite
from tests.support import assert_rows_equal, table


def make_failing_df(spark):
    return spark.range(0, 4, 1, 4).selectExpr(
        "IF(id < 3, id, raise_error('made-up failure')) AS id"
    )


def test_release_is_atomic_and_does_not_move_files(spark, tmp_path):
    folder = OutputFolder(spark, str(tmp_path))
    with folder.release() as release:
        written_files = release.write(spark.range(1), "a").inputFiles()
        release.write(spark.range(2), "b")
        with pytest.raises(FileNotFoundError):
            folder.read("a")
    with pytest.raises(Exception, match="made-up failure"), folder.release() as release:
        release.write(spark.range(9), "a")
        release.write(make_failing_df(spark), "b")
    assert sorted(folder.read("a").inputFiles()) == sorted(written_files)
    publish_output(folder.read("b").filter("id > 0"), str(tmp_path), "b")
    assert_rows_equal(read_files(spark, f"{tmp_path}/b", "parquet"), [(1,)])
    assert_rows_equal(
        folder.read("b", release_no=1).union(folder.read("a")), [(0,), (1,), (0,)]
    )
    unused = folder.releases.unused_parts()
    assert len(unused) == 3 and not any(
        part.split("/")[-1] in path for part in unused for path in written_files
    )


def test_write_metrics_preserve_types_and_are_computed_in_single_pass(spark, tmp_path):
    folder = OutputFolder(spark, str(tmp_path))
    call_count = spark.sparkContext.accumulator(0)
    counting_udf = udf(lambda n: call_count.add(1) or n, "long", useArrow=True)
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 7)
    df = spark.range(100).select(
        counting_udf("id").alias("n"), expr(f"TIMESTAMP_NTZ '{timestamp}' AS at")
    )
    metrics = {
        "total": F.sum(expr("n * 0.01")),
        "last": F.max("at"),
        "odd": F.max(lit(float("inf"))),
    }
    for batch_df in (df, df.filter("false")):
        with folder.release() as release:
            release.write(
                batch_df.withColumn("half", expr("n div 50")),
                "rows",
                "csv",
                ["half"],
                metrics=metrics,
            )
        publish_output(spark.range(1), str(tmp_path), "other")
    columns = ["n:bigint", "at:timestamp_ntz", "half:bigint"]
    history = folder.history("rows").select(
        "release_no", "row_count", "column_types", "metrics.*"
    )
    assert_rows_equal(
        history,
        [
            (1, 100, columns, Decimal("49.50"), timestamp, float("inf")),
            (3, 0, columns, None, None, None),
        ],
    )
    assert_rows_equal(
        folder.history("other").select("release_no", "row_count"), [(2, 1), (4, 1)]
    )
    assert call_count.value == 100


def test_write_is_audited_in_single_pass_and_published_only_within_tolerance(
    spark, tmp_path
):
    folder = OutputFolder(spark, str(tmp_path))
    call_count = spark.sparkContext.accumulator(0)
    suite = [
        checks.compares("id", "lt", 6),
        checks.satisfies("id", lambda n: call_count.add(1) or n != 0),
    ]
    with folder.release() as release:
        release.write(spark.range(8), "rows", checks=suite, tolerance=0.25)
    assert call_count.value == 8
    with pytest.raises(
        checks.ValidationError, match=r"9 rows, 3 fail lt of id\."
    ), folder.release() as release:
        release.write(spark.range(1), "other")
        release.write(spark.range(9), "rows", checks=suite, tolerance=0.25)
    assert list(folder.releases.record()["outputs"]) == ["rows"]
    assert_rows_equal(
        spark.read.parquet(*folder.read("rows").inputFiles()), zip(range(8))
    )
    assert_rows_equal(
        folder.audits("rows"), [(1, 8, "lt", "id", 2), (1, 8, "custom", "id", 1)]
    )


def test_census_rows_are_quarantined_only_when_audit_fails(
    spark, small_data_dir, tmp_path
):
    folder = OutputFolder(spark, str(tmp_path))
    schools = spark.read.parquet(f"{small_data_dir}/schools.parquet")
    for release_no, tolerance in enumerate((0.0, 1.0), start=1):
        assert (
            audited_census_publish(
                spark, small_data_dir, str(tmp_path), tolerance
            ).count()
            == 6
        )
        assert folder.releases.record()["release_no"] == release_no
        assert folder.read("quarantine").isEmpty() == bool(tolerance)
        assert_rows_equal(
            folder.read("schools").union(folder.read("quarantine")), schools.collect()
        )


def test_append_rejects_mismatched_format_partitioning_or_schema(spark, tmp_path):
    folder = OutputFolder(spark, str(tmp_path))
    df = spark.range(1).selectExpr("id", "7 AS n")
    for compatible_df in (df, df.selectExpr("id", "IF(id = 0, NULL, n) AS n")):
        with folder.release() as release:
            release.write(compatible_df, "rows", append=True)
    cast_df = df.selectExpr("id", "string(n) AS n")
    for append_df, file_format, partition_by in (
        (df, "csv", []),
        (df, "parquet", ["n"]),
        (cast_df, "parquet", []),
    ):
        with pytest.raises(
            ValueError, match="An append to rows"
        ), folder.release() as release:
            release.write(append_df, "rows", file_format, partition_by, append=True)
    assert_rows_equal(folder.read("rows"), [(0, 7), (0, None)])
    assert not folder.releases.unused_parts()


def test_restore_reuses_files_of_earlier_release(spark, tmp_path):
    folder = OutputFolder(spark, str(tmp_path))
    original_df = publish_output(spark.range(1), str(tmp_path), "a")
    publish_output(spark.range(5), str(tmp_path), "a")
    folder.releases.publish({"b": OutputWrite("b/write_that_is_gone")}, {"position": 3})
    folder.releases.restore(1)
    record = folder.releases.record()
    assert (record["release_no"], list(record["outputs"]), record["notes"]) == (
        4,
        ["a"],
        {},
    )
    assert sorted(folder.read("a").inputFiles()) == sorted(original_df.inputFiles())
    assert_rows_equal(
        folder.history("a").select("release_no", "row_count"), [(1, 1), (2, 5)]
    )
    for invalid_release_no in (0, 3, 5):
        with pytest.raises(FileNotFoundError):
            folder.releases.restore(invalid_release_no)


@pytest.mark.parametrize("first_mode", ["overwrite", "error"])
def test_failed_overwrite_preserves_published_and_unversioned_files(
    spark, tmp_path, first_mode
):
    path = str(tmp_path / "out")
    df = spark.range(2).selectExpr("id", "id AS part")
    write_files(df, path, "parquet", first_mode, ["part"])
    with pytest.raises(Exception, match="made-up failure"):
        write_files(make_failing_df(spark), path, "parquet", "overwrite")
    write_files(df, path, "parquet", "append", ["part"])
    assert_rows_equal(read_files(spark, path, "parquet"), [(0, 0), (1, 1)] * 2)
    write_files(
        read_files(spark, path, "parquet").filter("part = 1"),
        path,
        "parquet",
        "overwrite",
    )
    assert_rows_equal(read_files(spark, path, "parquet"), [(1, 1)] * 2)


def test_failed_peak_report_rerun_preserves_all_outputs(spark, tmp_path):
    inputs = {
        "temperatures": "station,valid_at,tmpf\nA,t,9",
        "stations": "station,country,state_code,zip\nA,US,TX,1",
    }
    for name, text in inputs.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "a.csv").write_text(text)
    report = run_peak_report(spark, str(tmp_path), f"{tmp_path}/out")
    folder = OutputFolder(spark, f"{tmp_path}/out")
    original_record = folder.releases.record()
    (tmp_path / "temperatures" / "a.csv").write_text(
        "station,valid_at,tmpf\nA,t,99,too,many\n"
    )
    with pytest.raises(Exception, match="a.csv"):
        run_peak_report(spark, str(tmp_path), f"{tmp_path}/out")
    assert folder.releases.record() == original_record
    assert [folder.read(name).count() for name in original_record["outputs"]] == [1] * 4
    assert_rows_equal(folder.read("report"), report.collect())


def test_rejects_second_writer_of_same_release_record(spark, tmp_path):
    path = StoragePath(spark, f"{tmp_path}/a b/record")
    path.create_text("é")
    with pytest.raises(FileExistsError):
        path.create_text("other")
    assert path.read_text() == "é"


@pytest.mark.parametrize("partition_by", [(), ("part",)])
def test_table_swap_does_not_move_files_or_break_existing_readers(
    spark, schema, monkeypatch, partition_by
):
    table_name = f"{schema}.items"
    written_files = []
    original_insert = tables.insert_rows

    def insert_and_record_files(df, staging_table):
        original_insert(df, staging_table)
        written_files.append(
            sorted(tables.read_table(spark, staging_table).inputFiles())
        )

    monkeypatch.setattr(tables, "insert_rows", insert_and_record_files)
    for n_rows in (1, 2):
        table_df = tables.replace_table(
            spark.range(n_rows).selectExpr("id", "id AS part"), table_name, partition_by
        )
        assert sorted(table_df.inputFiles()) == written_files[-1]
    assert_rows_equal(spark.read.parquet(*written_files[0]).select("id"), [(0,)])
    [unused_version] = tables.unused_versions(spark, table_name)
    assert unused_version.split("/")[-1] in written_files[0][0]
    assert [entry.name for entry in spark.catalog.listTables(schema)] == ["items"]


def test_rows_deleted_from_swapped_table_do_not_reappear(spark, schema):
    table_name = f"{schema}.items"
    columns = "id INT, color STRING"
    df = table(spark, columns, [(1, "it's/{red}"), (2, None), (3, "blue")])
    tables.replace_table(df, table_name, ["color"], {"a": "b"})
    tables.delete_where(spark, table_name, "id < 3")
    tables.insert_rows(
        table(spark, columns, [(4, "it's/{red}"), (5, None)]), table_name
    )
    assert_rows_equal(
        tables.read_table(spark, table_name).select("id"), [(3,), (4,), (5,)]
    )
    tables.truncate_table(spark, table_name)
    tables.insert_rows(table(spark, columns, [(6, "blue")]), table_name)
    assert_rows_equal(tables.read_table(spark, table_name), [(6, "blue")])
    assert tables.table_properties(spark, table_name) == {"a": "b"}


def test_next_read_completes_table_swap_interrupted_before_final_rename(
    spark, schema, monkeypatch
):
    table_name = f"{schema}.items"
    original_rename = tables._rename
    tables.replace_table(spark.range(1), table_name)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            tables,
            "_rename",
            lambda _, old, new: 1 / (new != table_name)
            and original_rename(spark, old, new),
        )
        tables.replace_table(spark.range(1).selectExpr("'new' AS text"), table_name)
    assert_rows_equal(tables.read_table(spark, table_name), [("new",)])
