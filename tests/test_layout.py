"""Tests for size-based repartitioning and row size estimation."""

from itertools import pairwise
from random import Random

import pandas as pd
import pyarrow.parquet as pq

from tablewise.operators.layout import repartition_by_size, row_bytes
from tests.support import assert_rows_equal, table


def assert_valid_part_boundaries(pdf, key, target_bytes):
    partitions = pdf.groupby("part_no")
    sizes = partitions.row_bytes.sum()
    assert list(sizes.index) == list(range(len(sizes))) and len(sizes) > 3
    assert (
        partitions[key].max().to_numpy()[:-1] <= partitions[key].min().to_numpy()[1:]
    ).all()
    assert (sizes <= target_bytes + partitions.row_bytes.max()).all()
    assert all(
        size + next_size > target_bytes
        for size, next_size in pairwise(sizes.tolist()[:-1])
    )


def test_repartition_by_size_handles_variable_row_sizes_and_skewed_key(
    spark, at_any_size
):
    rng = Random(0)
    rows = [
        (rng.choice([7, 7, n]), n, "é" * rng.choice([0, 1, 5, 5, 40, 240, 3000]))
        for n in range(400)
    ]
    input_df = table(spark, "key INT, `a.b` BIGINT, text STRING", rows)
    repartitioned_df = repartition_by_size(input_df, "key", 500)
    assert_rows_equal(repartitioned_df.drop("part_no"), rows)
    assert_valid_part_boundaries(
        repartitioned_df.withColumn("row_bytes", row_bytes(input_df)).toPandas(),
        "key",
        500,
    )
    assert repartition_by_size(input_df.limit(0), "key", 500).isEmpty()


def test_row_bytes_sums_column_sizes(spark):
    ddl = "a BOOLEAN, b INT, c DOUBLE, d STRING, e BINARY, f ARRAY<INT>"
    df = table(spark, ddl, [(True, 1, 1.0, "é😀", b"\xff\x00", [1, 22]), ()])
    assert_rows_equal(
        df.select(row_bytes(df)), [(1 + 4 + 8 + 6 + 2 + len("[1, 22]"),), (0,)]
    )
