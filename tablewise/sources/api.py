"""Extract records from a JSON API that serves one document per key.

Documents are downloaded on the executors and parsed with Spark's JSON parser.
"""

from collections.abc import Iterator
from string import Formatter
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    inline,
    lit,
    raise_error,
    replace,
    url_encode,
)
from pyspark.sql.types import ArrayType, StructType

from tablewise.functions.json_text import STRICT_JSON

_TIMEOUT_SECONDS = 60


def fetch_records(spark: SparkSession, url: str, schema: StructType | str) -> DataFrame:
    """Fetch the records of a single JSON document, such as a listing."""
    return _records(
        spark.range(0, 1, numPartitions=1).select(lit(url).alias("_address")), schema
    )


def fetch_by_key(
    keys: DataFrame,
    template: str,
    schema: StructType | str,
    concurrency: int | None = None,
) -> DataFrame:
    """Fetch one document per row of ``keys`` and return all records, each with the columns of its input row.

    ``template`` is a URL whose ``{column}`` placeholders are replaced with percent-encoded column values. At most
    ``concurrency`` requests run at a time. A missing or malformed document fails the job.
    """
    requests = keys.withColumn("_address", _address(template))
    num_partitions = concurrency or keys.sparkSession.sparkContext.defaultParallelism
    return _records(requests.repartition(num_partitions, "_address"), schema)


def extract_by_listing(
    spark: SparkSession,
    listing_url: str,
    listing_schema: StructType | str,
    template: str,
    schema: StructType | str,
) -> DataFrame:
    """Fetch a listing, then fetch the document for each distinct entry with ``fetch_by_key``."""
    return fetch_by_key(
        fetch_records(spark, listing_url, listing_schema).distinct(), template, schema
    )


def _address(template: str) -> Column:
    parts = []
    for literal_text, column_name, _, _ in Formatter().parse(template):
        parts.append(lit(literal_text))
        if column_name is not None:
            parts.append(
                replace(
                    url_encode(col(column_name).cast("string")), lit("+"), lit("%20")
                )
            )
    return concat(*parts)


def _records(requests: DataFrame, schema: StructType | str) -> DataFrame:
    record_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    responses = requests.mapInArrow(
        _download_documents,
        StructType(requests.schema.fields[:]).add("_document", "string"),
    )
    parsed = from_json(
        "_document", ArrayType(record_schema), {**STRICT_JSON, "mode": "FAILFAST"}
    )
    parse_error = raise_error(concat(lit("No JSON records at "), "_address"))
    return responses.select(
        *requests.drop("_address").columns, inline(coalesce(parsed, parse_error))
    )


def _download_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Download each document and yield it as a single-row batch, so that a task holds only one in memory."""
    for batch in batches:
        for index, url in enumerate(batch["_address"].to_pylist()):
            with urlopen(url, timeout=_TIMEOUT_SECONDS) as response:
                document = response.read().decode("utf-8-sig")
            yield batch.slice(index, 1).append_column(
                "_document", pa.array([document], pa.string())
            )
