"""Profile a table's schema and metrics, either in a single scan or while it is being written."""

import json
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    length,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType, StringType, StructField

from tablewise.functions.times import MICROSECOND_FORMATS
from tablewise.operators.quality.checks import ValueCheck, outcome
from tablewise.session import unique_name

# JSON options that preserve null fields and microsecond timestamp precision.
LOSSLESS_JSON_OPTIONS = {"ignoreNullFields": "false", **MICROSECOND_FORMATS}

# 2^14 HyperLogLog registers give a standard error below one percent.
_SKETCH_BITS = 14


def profile_table(
    df: DataFrame, metrics: Mapping[str, Callable[[StructField], Column]] | None = None
) -> DataFrame:
    """Return one row per column: name, position, type, row count, null count, max string length and distinct count.

    The distinct count is a HyperLogLog estimate; the rest is exact. ``metrics`` maps additional output column names
    to functions that build an aggregate expression for a field.
    """

    def profile_column(position: int, field: StructField) -> Column:
        value = df[position]
        hashable = (
            value if isinstance(field.dataType, AtomicType) else value.cast("string")
        )
        sketch = hll_sketch_agg(
            when(value.isNotNull(), xxhash64(hashable)), _SKETCH_BITS
        )
        max_length = (
            F.max(length(value))
            if isinstance(field.dataType, StringType)
            else lit(None).cast("int")
        )
        return struct(
            lit(field.name).alias("column_name"),
            lit(position + 1).alias("column_no"),
            lit(field.dataType.simpleString()).alias("data_type"),
            count("*").alias("n_rows"),
            count_if(value.isNull()).alias("n_nulls"),
            max_length.alias("max_length"),
            hll_sketch_estimate(sketch).alias("approx_distinct"),
            *[metric(field).alias(name) for name, metric in (metrics or {}).items()],
        )

    column_profiles = array(
        *[profile_column(position, field) for position, field in enumerate(df.schema)]
    )
    return df.agg(column_profiles.alias("columns")).select(inline("columns"))


class WriteProfile:
    """Profile exactly the rows written, without a second scan. Pass ``rows`` to any writer, then call ``figures``.

    ``metrics`` are named aggregates that must be mergeable across tasks, so distinct aggregates are not supported.
    They are collected in the write stage, where retried tasks count only once. Do not add a shuffle after ``rows``.
    Rows that fail ``checks`` are counted the same way; a check passes if its failure rate is at most ``tolerance``.
    """

    def __init__(
        self,
        rows: DataFrame,
        metrics: Mapping[str, Column] | None = None,
        checks: Sequence[ValueCheck] = (),
        tolerance: float = 0.0,
    ) -> None:
        metrics_struct = struct(
            *[metric.alias(name) for name, metric in (metrics or {}).items()]
        )
        self._observation = Observation()
        row_count = count("*").alias("row_count")
        self._shape = {
            "column_types": [f"{name}:{dtype}" for name, dtype in rows.dtypes],
            "metric_types": rows.agg(metrics_struct, row_count)
            .schema[0]
            .dataType.json(),
        }
        # Evaluate checks before the observation, which runs in interpreted mode and cannot call a Python UDF.
        checks_by_flag = {unique_name("fails"): check for check in checks}
        max_failures = count("*") * tolerance
        flagged_df = rows.select(
            "*",
            *[check.fails(rows).alias(flag) for flag, check in checks_by_flag.items()],
        )
        outcomes = [
            outcome(
                check.name, check.column, count_if(flag), count_if(flag) <= max_failures
            )
            for flag, check in checks_by_flag.items()
        ]
        json_cols = to_json(metrics_struct, LOSSLESS_JSON_OPTIONS).alias(
            "metrics"
        ), to_json(array(*outcomes)).alias("audit")
        self.rows = flagged_df.observe(self._observation, row_count, *json_cols).drop(
            *checks_by_flag
        )

    def figures(self) -> dict[str, Any]:
        """Return ``row_count``, ``column_types``, and JSON-encoded ``metrics`` and ``metric_types`` after the write.

        The ``audit`` entry lists the ``check_name``, ``column_name``, ``n_failed`` and ``passed`` of each check.
        """
        observed = self._observation.get
        return {**self._shape, **observed, "audit": json.loads(observed["audit"])}
