"""Tests for job side outputs and rerun behavior."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import input_file_name, raise_error

from tablewise.cli import main
from tablewise.datasets import load
from tablewise.plans.catalog import all_jobs
from tablewise.plans.census.analysis import run_census_report
from tablewise.plans.partitions.coverage import update_partition_registry
from tablewise.plans.warehouse.models import build_traffic_models
from tablewise.plans.weather import daily
from tablewise.plans.weather.readings import valid_readings
from tablewise.plans.weather.reports import run_peak_report
from tablewise.sources import tables
from tablewise.sources.daily_tables import DailyTable, days_between
from tablewise.sources.files import read_files, write_files
from tablewise.sources.outputs import OutputFolder
from tests.support import assert_matches_specification, assert_rows_equal, table

JOBS = all_jobs()


def test_census_report_writes_all_tables_and_keeps_null_statistics(spark, tmp_path):
    school = {
        "bairro_zona": "SUL",
        "fundamental_qtd": 8.0,
        "modalidade_fund": True,
        "nome": 'a;"b"\nc',
    }
    write_files(table(spark, "schools", [school]), str(tmp_path / "in"), "csv", sep=";")
    stats_df = run_census_report(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    stats = {(row.subject, row.statistic): row.figure for row in stats_df.collect()}
    folder = OutputFolder(spark, str(tmp_path / "out"))
    assert len(stats) == 29
    assert (stats["qtd", "median"], stats["qtd", "std"]) == (8.0, None)
    assert (stats["infantil_qtd", "count"], stats["infantil_qtd", "mean"]) == (
        0.0,
        None,
    )
    assert (stats["preschool_staff", "count"], stats["preschool_staff", "slope"]) == (
        0.0,
        None,
    )
    assert_rows_equal(
        folder.read("primary_schools").select("nome"), [(school["nome"],)]
    )
    assert_rows_equal(
        folder.read("stacked_enrolment"),
        [(8.0, "SUL", "fundamental"), (None, "SUL", "infantil")],
    )
    assert {"box_plots", "outliers", "preschools", "staff_scatter"} <= {
        path.name for path in tmp_path.glob("out/*")
    }


def test_census_report_is_independent_of_column_order(spark, small_data_dir, tmp_path):
    def run_report(name, schools):
        write_files(schools, str(tmp_path / name), "csv", sep=";")
        return run_census_report(
            spark, str(tmp_path / name), str(tmp_path / f"{name}_out")
        )

    schools = load(spark, small_data_dir, "schools")
    assert_rows_equal(
        run_report("reversed", schools.select(schools.columns[::-1])),
        run_report("declared", schools).collect(),
    )


def test_peak_report_compares_numerically_and_preserves_raw_text(spark, tmp_path):
    readings = [
        ("A", "t1", "9"),
        ("A", "t2", "71.0"),
        ("A", "", "71.00"),
        ("unlisted", "t", "1"),
        ("A", "t", "M"),
    ]
    write_files(
        table(spark, "temperatures", readings), str(tmp_path / "temperatures"), "csv"
    )
    write_files(
        table(spark, "stations", [("A", "US", "TX", "007")]),
        str(tmp_path / "stations"),
        "csv",
    )
    prefix = "Country: US, State: TX, Zip: 007, temp (Fahrenheit): "
    for _ in range(2):
        report = run_peak_report(spark, str(tmp_path), str(tmp_path / "out"))
        assert_rows_equal(
            report,
            [("A", "t2", 71.0, prefix + "71.0"), ("A", None, 71.0, prefix + "71.00")],
        )


def test_traffic_models_count_rows_with_null_day_or_user(spark, schema):
    day = date(2024, 1, 1)
    events = table(
        spark, "user_id BIGINT, day DATE", [(5, day), (5, day), (6, None), (None, day)]
    )
    users = table(spark, "user_id BIGINT, day DATE", [(5, day), (6, None)])
    assert_rows_equal(
        build_traffic_models(events, users, schema),
        [(day, 3, 1, 2, 2), (None, 1, 1, 1, 0)],
    )
    assert spark.table(f"{schema}.bot_labeled_users").columns == ["user_id", "is_bot"]


def test_catalog_sorts_nan_after_numbers_and_nulls_last(spark, tmp_path):
    parts = [
        (1, "PROMO", None),
        (2, "PROMO", float("nan")),
        (4, "promo", 5.0),
        (3, "ECONOMY", 5.0),
    ]
    table(
        spark, "p_partkey BIGINT, p_type STRING, p_retailprice DOUBLE", parts
    ).write.parquet(f"{tmp_path}/part.parquet")
    job = JOBS["sorted_catalog_models"]
    assert_matches_specification(job, job(spark, str(tmp_path)), str(tmp_path))


def test_partition_registry_applies_requests_incrementally(spark, awkward_dir, schema):
    ticks = load(spark, awkward_dir, "job_ticks")
    for batch_filter in ("id < 560", "id >= 560", "id >= 560"):
        registry = update_partition_registry(
            ticks.filter(batch_filter), f"{schema}.lists"
        )
    assert_matches_specification(
        JOBS["dynamic_partition_registry"], registry.drop("added_at"), awkward_dir
    )


def _partition_files(daily_table, day):
    return daily_table.read([day]).select(input_file_name()).collect()


def test_backfill_resumes_and_overwrites_incomplete_partition(spark, schema):
    day1, day2, day3, day4 = days_between(date(2024, 3, 1), date(2024, 3, 4))
    readings = table(
        spark,
        "temperatures",
        [("A", "2024-03-01 10:00", "50"), ("A", "2024-03-04 00:00", "40")],
    )
    records = DailyTable(spark, f"{schema}.records", daily.RECORDS_CONTRACT)
    daily.backfill_records(readings, records, day1, day2)
    files_before = _partition_files(records, day2)
    spark.sql(
        f"INSERT INTO {records.name} PARTITION (partition_key = '{day3}') VALUES ('A', 99, 99)"
    )
    daily.backfill_records(readings, records, day1, day4, days_per_step=1)
    carried_forward = [(str(day), "A", 1, 50.0) for day in (day1, day2, day3)]
    assert_rows_equal(records.read(), [*carried_forward, (str(day4), "A", 2, 50.0)])
    assert _partition_files(records, day2) == files_before


def test_late_readings_rebuild_only_affected_weeks(spark, schema):
    days = days_between(date(2024, 3, 1), date(2024, 3, 4))
    weeks = DailyTable(spark, f"{schema}.weeks", daily.TRAILING_CONTRACT)
    upstream = f"{schema}.readings"
    daily.store_readings(
        valid_readings(table(spark, "temperatures", [("A", "2024-03-01 10:00", "50")])),
        upstream,
    )
    daily.build_trailing_weeks(upstream, weeks, days, days[0], build_no=1)
    files_before = _partition_files(weeks, days[1])
    late_df = valid_readings(
        table(
            spark,
            "temperatures",
            [("A", "2024-03-03 10:00", "60"), ("A", "2024-02-29 10:00", "99")],
        )
    )
    daily.process_late_readings(late_df, upstream, weeks, days[0], days[-1], build_no=2)
    expected = [(1, 50.0, 1), (1, 50.0, 1), (2, 60.0, 2), (2, 60.0, 2)]
    assert_rows_equal(
        weeks.read(), [(str(day), "A", *values) for day, values in zip(days, expected)]
    )
    assert _partition_files(weeks, days[1]) == files_before


@pytest.mark.parametrize(
    "name, columns",
    [
        ("decode_asset_events", ["id"]),
        ("enrolment_boxplots", ["bairro_zona", "tipo", "value", "frequency"]),
        (
            "expand_backfill_ranges",
            ["backfill_id", "asset_key", "first_key", "last_key", "problem"],
        ),
        ("map_time_windows", ["child", "parent", "child_zone", "parent_zone"]),
        ("missing_partitions", ["asset_key", "n_missing", "is_complete"]),
    ],
)
def test_side_outputs_are_written_without_removing_existing_files(
    spark, awkward_dir, tmp_path, name, columns
):
    (tmp_path / "notes.txt").write_text("not the job's")
    JOBS[name](spark, awkward_dir, output=str(tmp_path))
    [report_dir] = [path for path in tmp_path.glob("[!_]*") if path.is_dir()]
    report = read_files(spark, str(report_dir), "parquet")
    assert (tmp_path / "notes.txt").exists()
    assert report.columns == columns
    assert not report.isEmpty()


def test_cli_passes_options_to_job(spark, small_data_dir, tmp_path, monkeypatch):
    monkeypatch.setattr("tablewise.cli.build_session", lambda: spark)
    main(
        [
            "hottest_dates",
            small_data_dir,
            "--n",
            "2",
            "--result",
            str(tmp_path / "result"),
        ]
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "result")).select("place").distinct(),
        [(1,), (2,)],
    )


def test_failed_update_leaves_partition_registry_unchanged(spark, schema):
    request = {"partitions_def": "files", "request_type": "ADD", "partition_key": "a"}
    ticks = table(
        spark,
        "job_ticks",
        [{"id": 1, "status": "SUCCESS", "partition_requests": [request]}],
    )
    rows_before = update_partition_registry(ticks, f"{schema}.lists").collect()
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="made-up failure"
    ):
        failing_expr = raise_error("made-up failure").cast("int")
        patch.setattr(
            tables,
            "lay_out_for_folders",
            lambda df, _: df.withColumn("ordinal", failing_expr),
        )
        update_partition_registry(ticks, f"{schema}.lists")
    assert_rows_equal(tables.read_table(spark, f"{schema}.lists"), rows_before)
