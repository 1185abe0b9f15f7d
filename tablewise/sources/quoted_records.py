"""Parallel reads of large delimited files with multiline quoted values.

A line starts a record if and only if an even number of quotes precede it in its file. The first pass counts quotes per
split, and a cumulative sum of those counts determines whether each split starts inside a quoted value. In the second
pass, each task assembles its lines into records. Only the few record fragments that cross a boundary are shuffled.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count_if,
    expr,
    sort_array,
    struct,
)

from tablewise.functions.text import fully_matches
from tablewise.session import checkpoint, observed_checkpoint, overridden

_SPLIT_KEY = ["file", "split"]
_FRAGMENT_SCHEMA = (
    "file long, split long, piece_no long, opens boolean, closes boolean, text string"
)


def read_records(
    spark: SparkSession, paths: Sequence[str], sep: str, has_header: bool
) -> DataFrame | None:
    """Return the ``text`` of each non-header record, without its line terminator, backed by a checkpoint.

    Returns ``None`` if the files have different headers or if quote counting is unreliable: a quote appears inside an
    unquoted value, a quote is never closed, or lines end in a bare carriage return.
    """
    # Both passes must use the same splits, even if the cluster scales up between them.
    with overridden(
        spark,
        {"spark.sql.files.minPartitionNum": str(spark.sparkContext.defaultParallelism)},
    ):
        lines_df = spark.read.text(list(paths), lineSep="\n").selectExpr(
            "xxhash64(_metadata.file_path) AS file",
            "_metadata.file_block_start AS split",
            """octet_length(value) - octet_length(replace(value, '"')) AS quotes""",
            "value",
        )
        # Safe to broadcast: one numeric row per split is smaller than the metadata Spark holds to plan the scan.
        joined_df = lines_df.join(
            broadcast(checkpoint(_count_quotes_before_splits(lines_df))),
            _SPLIT_KEY,
            "left",
        )
        fragments_df, metrics = observed_checkpoint(
            joined_df.mapInArrow(_pieces, _FRAGMENT_SCHEMA),
            faults=count_if(_is_malformed(sep)),
        )
    if metrics["faults"]:
        return None
    records_df = fragments_df.filter("opens AND closes").select(
        "split", "piece_no", "text"
    )
    partial_df = checkpoint(fragments_df.filter("NOT (opens AND closes)"))
    unclosed_flags_df = partial_df.groupBy("file").agg(
        expr("count_if(opens) > count_if(closes) AS unclosed")
    )
    if not unclosed_flags_df.filter("unclosed").isEmpty():
        return None
    # Match Spark's reader: in files with CRLF line endings, normalize line breaks inside values to LF.
    normalize_expr = r"IF(endswith(text, '\r'), replace(left(text, length(text) - 1), '\r\n', '\n'), text) AS text"
    records_df = records_df.union(_merge_fragments(partial_df)).selectExpr(
        normalize_expr, "split = 0 AND piece_no = 0 AS is_first"
    )
    if has_header:
        headers = [
            row.text
            for row in records_df.filter("is_first").select("text").distinct().take(2)
        ]
        if len(headers) > 1 or "" in headers:
            return None
        records_df = records_df.filter("NOT is_first")
    return records_df.filter("text != ''").select("text")


def _count_quotes_before_splits(lines_df: DataFrame) -> DataFrame:
    counts_df = lines_df.groupBy(*_SPLIT_KEY).agg(F.sum("quotes").alias("quotes"))
    preceding_quotes = F.sum("quotes").over(
        Window.partitionBy("file").orderBy("split")
    ) - col("quotes")
    return counts_df.select(*_SPLIT_KEY, preceding_quotes.alias("before_split"))


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate each batch's lines into fragments, flagging whether each ``opens`` and/or ``closes`` a record."""
    current_split, n_quotes, n_fragments = None, 0, 0
    for batch in _slice_batches_by_split(batches):
        if (split := [batch[name][0].as_py() for name in _SPLIT_KEY]) != current_split:
            current_split = split
            n_quotes = batch["before_split"][0].as_py()
            n_fragments = 0
        cumulative_quotes = n_quotes + np.append(
            0, np.cumsum(batch["quotes"].to_numpy())
        )
        is_boundary = cumulative_quotes % 2 == 0
        offsets = np.union1d(np.flatnonzero(is_boundary), [0, len(batch)]).astype(
            np.int32
        )
        yield pa.record_batch(
            {
                **{name: batch[name].take(offsets[:-1]) for name in _SPLIT_KEY},
                "piece_no": n_fragments + np.arange(len(offsets) - 1),
                "opens": is_boundary[offsets[:-1]],
                "closes": is_boundary[offsets[1:]],
                "text": pc.binary_join(
                    pa.ListArray.from_arrays(offsets, batch["value"]), "\n"
                ),
            }
        )
        n_quotes = cumulative_quotes[-1]
        n_fragments = n_fragments + len(offsets) - 1


def _slice_batches_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        boundaries = (
            np.flatnonzero(
                np.diff([batch[name].to_numpy() for name in _SPLIT_KEY]).any(axis=0)
            )
            + 1
        )
        yield from (
            batch[start:stop]
            for start, stop in zip([0, *boundaries], [*boundaries, len(batch)])
        )


def _is_malformed(sep: str) -> Column:
    """Flag fragments that, with quotes balanced at both ends, are not a delimited list of quoted or unquoted fields."""
    sep_pattern = rf"\x{{{ord(sep):x}}}"
    field_pattern = rf'(?:(?:"[^"]*+")++|[^"\r\n{sep_pattern}]*+)'
    balanced_text = expr("""concat(IF(opens, '', '"'), text, IF(closes, '', '"'))""")
    return ~fully_matches(
        balanced_text, rf"{field_pattern}(?:{sep_pattern}{field_pattern})*+\r?"
    )


def _merge_fragments(fragments_df: DataFrame) -> DataFrame:
    record_no = count_if("opens").over(
        Window.partitionBy("file").orderBy("split", "piece_no")
    )
    grouped = fragments_df.withColumn("record_no", record_no).groupBy(
        "file", "record_no"
    )
    collected_df = grouped.agg(
        sort_array(collect_list(struct("split", "piece_no", "text"))).alias("pieces")
    )
    return collected_df.selectExpr(
        "pieces[0].split", "pieces[0].piece_no", r"array_join(pieces.text, '\n')"
    )
