"""The output folder of a job: named tables that are published together, each with a record of what was written."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, inline
from pyspark.sql.types import StructType

from tablewise.operators.profile import LOSSLESS_JSON_OPTIONS, WriteProfile
from tablewise.operators.quality.checks import ValidationError, ValueCheck
from tablewise.session import scratch_path
from tablewise.sources.files import read_paths, write_files
from tablewise.sources.releases import ReleaseLog, OutputWrite, new_part_path

_RELEASE_RECORD_SCHEMA = """
    release_no BIGINT,
    outputs MAP<STRING, STRUCT<
        release_no: BIGINT, row_count: BIGINT, column_types: ARRAY<STRING>, metrics: STRING,
        audit: ARRAY<STRUCT<check_name: STRING, column_name: STRING, n_failed: BIGINT>>>>"""


class Release:
    """Staged writes and ``notes``, invisible to readers until published together. May be shared across threads."""

    def __init__(self, release_log: ReleaseLog) -> None:
        self._releases = release_log
        self._folder = str(release_log.folder)
        self.writes: dict[str, OutputWrite] = {}
        self.notes: dict[str, Any] = {}

    def write(
        self,
        df: DataFrame,
        name: str,
        kind: str = "parquet",
        partition_by: Sequence[str] = (),
        *,
        metrics: Mapping[str, Column] | None = None,
        checks: Sequence[ValueCheck] = (),
        tolerance: float = 0.0,
        append: bool = False,
    ) -> DataFrame:
        """Stage ``df`` to overwrite or ``append`` to an output, and return a DataFrame over the written files.

        The row count, ``metrics`` (named aggregates) and ``checks`` are computed during the write. If the fraction of
        rows failing a check exceeds ``tolerance``, a ``ValidationError`` is raised and the write is not published.
        An append must match the output's file kind, schema and partitioning.
        """
        if name in self.writes:
            raise ValueError(f"This release has already written {name}.")
        layout = {
            "kind": kind,
            "columns": df.schema.simpleString(),
            "partition_by": list(partition_by),
        }
        if append:
            self._require_layout(name, layout)
        part_path = new_part_path(name)
        profile = WriteProfile(df, metrics, checks, tolerance)
        write_files(
            profile.rows, f"{self._folder}/{part_path}", kind, partition_by=partition_by
        )
        stats = profile.figures()
        _require_audit_passed(name, stats)
        self.writes[name] = OutputWrite(
            part_path, append, {**layout, "schema": df.schema.jsonValue(), **stats}
        )
        return read_paths(
            df.sparkSession, [f"{self._folder}/{part_path}"], kind, df.schema
        )

    def _require_layout(self, name: str, layout: Mapping[str, Any]) -> None:
        """Reject layout changes, because all parts of an output are read using the layout of the latest write."""
        published = self._releases.record()["outputs"].get(name, {})
        for key, value in layout.items():
            if published.get(key, value) != value:
                raise ValueError(
                    f"An append to {name} needs the {key} {published[key]}, not {value}."
                )


def _require_audit_passed(name: str, stats: Mapping[str, Any]) -> None:
    if failures := [result for result in stats["audit"] if not result["passed"]]:
        summary = ", ".join(
            "{n_failed} fail {check_name} of {column_name}".format(**result)
            for result in failures
        )
        raise ValidationError(
            f"{name} is not published. Of its {stats['row_count']} rows, {summary}."
        )


class OutputFolder:
    """A directory versioned by ``releases``. Other contents are preserved. Defaults to a new shared scratch path."""

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        self._spark = spark
        self.releases = ReleaseLog(spark, path or scratch_path(spark, "output"))

    @contextmanager
    def release(self) -> Iterator[Release]:
        """Publish all staged writes when the block exits. Nothing is published if it raises."""
        release = Release(self.releases)
        yield release
        self.releases.publish(release.writes, release.notes)

    def read(self, name: str, release_no: int | None = None) -> DataFrame:
        """Read an output as of the given release, defaulting to the latest."""
        output = self._output(name, release_no)
        schema = StructType.fromJson(output["schema"])
        return read_paths(
            self._spark, self.releases.paths(output), output["kind"], schema
        )

    def history(self, name: str) -> DataFrame:
        """Return ``release_no``, ``row_count``, ``column_types`` and ``metrics`` for each published write of an output.

        The metrics struct uses the schema of the latest write; metrics that an earlier write did not collect are null.
        """
        metrics = from_json(
            "metrics", self._output(name)["metric_types"], LOSSLESS_JSON_OPTIONS
        ).alias("metrics")
        return self._writes(name).select(
            "release_no", "row_count", "column_types", metrics
        )

    def audits(self, name: str) -> DataFrame:
        """Return the check results for each published write of an output.

        The columns are ``release_no``, ``row_count``, ``check_name``, ``column_name`` and ``n_failed``.
        """
        self._output(name)
        return self._writes(name).select("release_no", "row_count", inline("audit"))

    def _writes(self, name: str) -> DataFrame:
        manifests_df = self._spark.read.schema(_RELEASE_RECORD_SCHEMA).json(
            f"{self.releases.records}/*.json"
        )
        output = col("outputs")[name]
        writes_df = manifests_df.filter(
            output["release_no"] == col("release_no")
        ).select(output.alias("write"))
        return writes_df.select("write.*")

    def _output(self, name: str, release_no: int | None = None) -> dict[str, Any]:
        outputs = self.releases.record(release_no)["outputs"]
        if name not in outputs:
            raise FileNotFoundError(f"{self.releases.folder} has published no {name}.")
        return outputs[name]


def publish_output(
    df: DataFrame,
    output_dir: str | None,
    name: str,
    kind: str = "parquet",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Publish ``df`` to replace one output of an ``OutputFolder``, and return a DataFrame over the written files."""
    with OutputFolder(df.sparkSession, output_dir).release() as release:
        return release.write(df, name, kind, partition_by)
