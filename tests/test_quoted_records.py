"""Tests that split reads of delimited files return the same rows as whole-file reads. All data is synthetic."""

import csv
from random import Random

import pytest
from pyspark.sql.functions import spark_partition_id

from tablewise.session import overridden
from tablewise.sources.files import read_files
from tests.awkward_data import TEXTS
from tests.support import assert_rows_equal

RECORD_SCHEMA = "note STRING, n INT, name STRING"


@pytest.fixture(autouse=True)
def tiny_splits(spark):
    settings = {
        "spark.sql.files.maxPartitionBytes": "1000",
        "spark.sql.files.openCostInBytes": "0",
    }
    with overridden(
        spark, settings | {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}
    ):
        yield


@pytest.mark.parametrize("line_end, encoding", [("\n", "utf-8"), ("\r\n", "utf-8-sig")])
def test_reads_files_with_quoted_newlines_in_parallel(
    spark, tmp_path, line_end, encoding
):
    rng = Random(0)
    values = [*TEXTS, '"', '"\n"', "\n", '1;"looks like";a record\n2;b;c']
    rows = [[n, rng.choice(values), rng.choice(values)] for n in range(300)]
    rows[70][1] = "longer than a split\n" * 200
    for name, file_rows in (("a", rows[:280]), ("b", rows[280:]), ("c", [])):
        with open(tmp_path / f"{name}.csv", "w", newline="", encoding=encoding) as file:
            writer = csv.writer(
                file, delimiter=";", lineterminator=line_end, quoting=csv.QUOTE_MINIMAL
            )
            writer.writerows([["n", "name", "note"], *file_rows, []])
    split_df = read_files(spark, str(tmp_path), "csv", RECORD_SCHEMA, sep=";")
    multiline_rows = read_files(
        spark, str(tmp_path), "csv", RECORD_SCHEMA, sep=";", multiLine=True
    ).collect()
    assert len(multiline_rows) == len(rows)
    assert_rows_equal(split_df, multiline_rows)
    assert split_df.select(spark_partition_id()).distinct().count() > 5


def test_reads_empty_strings_and_nulls_without_header_or_trailing_newline(
    spark, tmp_path
):
    (tmp_path / "a.csv").write_text('"",1,\n' * 200 + '"x\ny",, ')
    df = read_files(spark, str(tmp_path), "csv", RECORD_SCHEMA, header=False)
    assert_rows_equal(df, [("", 1, None)] * 200 + [("x\ny", None, " ")])
    assert not df.inputFiles()


@pytest.mark.parametrize(
    "oddity", ['a 5" disk,2,x\nand a 3" one,3,y\n', 'a,2,"never closed\n']
)
def test_unescaped_or_unclosed_quotes_fall_back_to_whole_file_read(
    spark, tmp_path, oddity
):
    (tmp_path / "a.csv").write_text(
        "note,n,name\n" + "a,1,b\n" * 300 + oddity + "c,4,d\n" * 300
    )
    multiline_rows = read_files(
        spark, str(tmp_path), "csv", RECORD_SCHEMA, multiLine=True
    ).collect()
    assert_rows_equal(
        read_files(spark, str(tmp_path), "csv", RECORD_SCHEMA), multiline_rows
    )


@pytest.mark.parametrize(
    "other, message",
    [("note,n,name\na,x,b\n", "MALFORMED"), ("name,n,note\na,1,b\n", "csv")],
)
def test_read_fails_on_malformed_value_or_header_mismatch(
    spark, tmp_path, other, message
):
    (tmp_path / "a.csv").write_text("note,n,name\n" + "a,1,b\n" * 300)
    (tmp_path / "b.csv").write_text(other)
    with pytest.raises(Exception, match=message):
        read_files(spark, str(tmp_path), "csv", RECORD_SCHEMA).collect()
