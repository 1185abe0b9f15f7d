"""File readers and writers with default options for lossless round trips."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    from_csv,
    inline,
    lit,
    struct,
    substring,
    trim,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from tablewise.functions.columns import named
from tablewise.functions.missing import empty_to_null
from tablewise.functions.times import MICROSECOND_FORMATS
from tablewise.session import checkpoint
from tablewise.sources.quoted_records import read_records
from tablewise.sources.releases import (
    DEFAULT_OUTPUT_NAME,
    ReleaseLog,
    OutputWrite,
    new_part_path,
    resolve_published_paths,
)

_DELIMITED_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Options that affect neither file selection nor record boundaries.
_VALUE_OPTIONS = {
    "sep",
    "header",
    "nullValue",
    "emptyValue",
    "nanValue",
    "dateFormat",
    "locale",
    *MICROSECOND_FORMATS,
}
# An unquoted empty field is always null. A sentinel nullValue keeps quoted empty strings from being read as null too.
# The read fails on a header mismatch or on a value that cannot be parsed as its column's type.
_DELIMITED_READ_OPTIONS = {
    **_DELIMITED_OPTIONS,
    "nullValue": "\uffffnull\uffff",
    "multiLine": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
}

# File kind -> (Spark format, default read options, default write options).
_FILE_FORMATS = {
    "csv": (
        "csv",
        _DELIMITED_READ_OPTIONS,
        {**_DELIMITED_OPTIONS, **MICROSECOND_FORMATS},
    ),
    "tsv": (
        "csv",
        {**_DELIMITED_READ_OPTIONS, "sep": "\t"},
        {**_DELIMITED_OPTIONS, **MICROSECOND_FORMATS, "sep": "\t"},
    ),
    "json": ("json", {}, MICROSECOND_FORMATS),
    "orc": ("orc", {}, {}),
    "parquet": ("parquet", {}, {}),
    "text": ("text", {}, {}),
}


def _lookup_format(formats: Mapping[str, Any], kind: str) -> Any:
    if kind not in formats:
        raise ValueError(f"Unknown kind {kind!r}; use one of {sorted(formats)}.")
    return formats[kind]


def get_reader_options(kind: str, **options: Any) -> dict[str, Any]:
    """Return the format and options for a batch or streaming read of the given file kind."""
    file_format, defaults, _ = _lookup_format(_FILE_FORMATS, kind)
    return {"format": file_format, **defaults, **options}


def read_files(
    spark: SparkSession,
    path: str | list[str],
    kind: str,
    schema: StructType | str | None = None,
    **options: Any,
) -> DataFrame:
    """Read ``csv``, ``tsv``, ``json``, ``orc``, ``parquet`` or ``text`` files. Options are passed to Spark's reader.

    A path that refers to a published output resolves to its current release.

    Columns in delimited files are matched by header name, and all files must have the same header. The read fails if a
    schema column is missing from the header or a value cannot be parsed; ``find_malformed_values`` lists such values.
    Multiline values are supported, and files larger than a split are still read in parallel via ``read_records``. If
    the input is known to have no multiline values, ``multiLine=False`` is cheaper.
    """
    return read_paths(
        spark,
        resolve_published_paths(spark, [path] if isinstance(path, str) else path),
        kind,
        schema,
        **options,
    )


def read_paths(
    spark: SparkSession,
    paths: list[str],
    kind: str,
    schema: StructType | str | None = None,
    **options: Any,
) -> DataFrame:
    """Read like ``read_files``, without resolving releases. Each path may have its own partition directories."""
    multi_path_options = {"ignoreInvalidPartitionPaths": True} if len(paths) > 1 else {}
    user_options, options = options, get_reader_options(
        kind, **multi_path_options, **options
    )
    df = spark.read.load(paths, schema=schema, **options)
    if options["format"] != "csv" or not _estimate_size_bytes(df):
        return df
    has_header = str(options["header"]).lower() == "true"
    target_schema = file_schema = _as_struct(schema) if schema else df.schema
    if schema and has_header:
        fields_by_name = {field.name.lower(): field for field in target_schema}
        header_schema = spark.read.load(paths, **options).schema or target_schema
        if missing := fields_by_name.keys() - {
            name.lower() for name in header_schema.names
        }:
            raise ValueError(
                f"The header of {', '.join(paths)} lacks the columns {sorted(missing)}."
            )
        file_schema = StructType(
            [fields_by_name.get(field.name.lower(), field) for field in header_schema]
        )
    df = spark.read.load(paths, schema=file_schema, **options)
    sep = options.get("sep", ",")
    if (
        user_options.keys() <= _VALUE_OPTIONS
        and len(sep) == 1
        and _should_split_files(df, paths)
    ):
        if (records_df := read_records(spark, paths, sep, has_header)) is not None:
            csv_options = {name: str(value) for name, value in options.items()}
            df = records_df.select(
                from_csv("text", file_schema.toDDL(), csv_options).alias("row")
            ).select("row.*")
    return df.select(*map(named, target_schema.names))


def _estimate_size_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _should_split_files(df: DataFrame, paths: list[str]) -> bool:
    """Return whether any file exceeds the split size and the input has no partition columns."""
    spark = df.sparkSession
    split_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    if _estimate_size_bytes(df) <= split_bytes:
        return False
    files_df = spark.read.format("binaryFile").load(paths)
    return (
        files_df.columns[-1] == "content"
        and not files_df.filter(col("length") > split_bytes).isEmpty()
    )


def find_malformed_values(
    spark: SparkSession,
    path: str | list[str],
    kind: str,
    schema: StructType | str,
    **options: Any,
) -> DataFrame:
    """Return ``path``, ``column_name`` and ``value`` for delimited values that fail to cast to their column's type."""
    target_schema = _as_struct(schema)
    string_schema = StructType(
        [StructField(name, StringType()) for name in target_schema.names]
    )

    def check_cast(field: StructField) -> Column:
        raw_value = named(field.name)
        malformed_value = when(raw_value.try_cast(field.dataType).isNull(), raw_value)
        return struct(
            lit(field.name).alias("column_name"), malformed_value.alias("value")
        )

    output_columns = col("_metadata.file_path").alias("path"), inline(
        array(*map(check_cast, target_schema))
    )
    raw_df = read_files(
        spark, path, kind, string_schema, **{"multiLine": True, **options}
    )
    return raw_df.select(*output_columns).filter("value IS NOT NULL")


def _as_struct(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def write_files(
    df: DataFrame,
    path: str,
    kind: str,
    mode: str = "error",
    partition_by: Sequence[str] = (),
    **options: Any,
) -> None:
    """Write files that round-trip through ``read_files``. ``mode`` may be ``overwrite`` or ``append``.

    An overwrite is published as a new release, as are subsequent appends (see ``releases``). The exception is a
    directory that already contains unversioned files, which other tools may be reading: it is overwritten in place
    after the new rows have been materialized.
    """
    file_format, _, defaults = _lookup_format(_FILE_FORMATS, kind)

    def save(output_df: DataFrame, output_path: str) -> None:
        output_df.write.save(
            output_path,
            file_format,
            mode,
            list(partition_by) or None,
            **{**defaults, **options},
        )

    if (
        mode not in ("overwrite", "append")
        or options.get("partitionOverwriteMode") == "dynamic"
    ):
        save(df, path)
    elif (release_log := ReleaseLog(df.sparkSession, path)).records.exists() or (
        mode == "overwrite" and set(release_log.folder.names()) <= {DEFAULT_OUTPUT_NAME}
    ):
        write = OutputWrite(
            new_part_path(DEFAULT_OUTPUT_NAME), extends=mode == "append"
        )
        save(df, f"{path}/{write.part}")
        release_log.publish({DEFAULT_OUTPUT_NAME: write})
    else:
        save(checkpoint(df) if mode == "overwrite" else df, path)


def read_source(
    spark: SparkSession,
    spec: Mapping[str, Mapping[str, Any]],
    columns: Sequence[str] = (),
    where: Column | str | None = None,
) -> DataFrame:
    """Load a source from a single-key specification, such as ``{"csv": {"path": ..., "sep": ";"}}``.

    Supports the file kinds of ``read_files``, plus ``table`` (a catalog table ``name``), ``jdbc``, and ``other`` for
    any Spark ``format``. The projection and filter are pushed down to the scan.
    """
    if len(spec) != 1:
        raise ValueError(
            f"A source specification names exactly one kind, not {sorted(spec)}."
        )
    readers = {kind: partial(read_files, spark, kind=kind) for kind in _FILE_FORMATS}
    readers |= {
        "table": partial(_read_table, spark),
        "jdbc": partial(spark.read.load, format="jdbc"),
    }
    [(kind, options)] = spec.items()
    df = _lookup_format({**readers, "other": spark.read.load}, kind)(**options)
    return (df if where is None else df.filter(where)).select(*(columns or ["*"]))


def _read_table(
    spark: SparkSession, name: str, schema: StructType | str | None = None
) -> DataFrame:
    if schema is None:
        return spark.table(name)
    return spark.table(name).to(_as_struct(schema))


def read_text(spark: SparkSession, path: str, whole_files: bool = False) -> DataFrame:
    """Read ``text`` and its source ``path``, one row per line (ending in LF, CR or CRLF) or per whole file."""
    lines_df = read_files(spark, path, "text", wholetext=whole_files)
    return lines_df.selectExpr("value AS text", "_metadata.file_path AS path")


def count_lines(spark: SparkSession, path: str) -> DataFrame:
    """Count the occurrences of each distinct line in a directory of text files."""
    return (
        read_text(spark, path)
        .groupBy(col("text").alias("line_text"))
        .agg(count("*").alias("n_lines"))
    )


@dataclass(frozen=True)
class FixedWidthField:
    """A field at the zero-based character range ``[start, end)`` of each line, with its data type or parser."""

    name: str
    start: int
    end: int
    convert: str | Callable[[Column], Column] = "string"


def read_fixed_width(
    spark: SparkSession, path: str, fields: Sequence[FixedWidthField]
) -> DataFrame:
    """Read fixed-width files, one row per line. Fields are trimmed; blank or unparseable fields become null."""

    def parse_field(field: FixedWidthField) -> Column:
        raw_value = empty_to_null(
            trim(substring("text", field.start + 1, field.end - field.start))
        )
        value = (
            raw_value.try_cast(field.convert)
            if isinstance(field.convert, str)
            else field.convert(raw_value)
        )
        return value.alias(field.name)

    return read_text(spark, path).select(*map(parse_field, fields))
