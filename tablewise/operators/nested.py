"""Normalize nested columns into flat tables linked by key columns."""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, map_entries, posexplode
from pyspark.sql.types import ArrayType, MapType, StructField, StructType

_NESTED_TYPES = (ArrayType, MapType, StructType)


def normalize_nested(
    df: DataFrame, name: str, id_columns: Sequence[str]
) -> dict[str, DataFrame]:
    """Recursively flatten ``df`` into a root table ``name`` and a ``<parent>_<column>`` table per struct, array or map.

    Each child row includes the ``id_columns`` of its top-level row and its position in each enclosing array: ``pos``,
    ``sub_pos``, ``sub_sub_pos`` and so on. Non-struct elements go in a ``value`` column. Null structs and null or
    empty arrays produce no rows; a null element produces a row of nulls. A field whose name collides with a key
    column is prefixed with the name of its parent column.
    """
    return dict(_flat_tables(df, name, list(id_columns), depth=0))


def _flat_tables(
    df: DataFrame, name: str, parent_keys: list[str], depth: int
) -> Iterator[tuple[str, DataFrame]]:
    nested_fields = [
        field for field in df.schema if isinstance(field.dataType, _NESTED_TYPES)
    ]
    yield name, df.drop(*[field.name for field in nested_fields])
    for field in nested_fields:
        pos_columns = (
            [] if isinstance(field.dataType, StructType) else ["sub_" * depth + "pos"]
        )
        child = _child_rows(df, field, parent_keys, pos_columns)
        yield from _flat_tables(
            child,
            f"{name}_{field.name}",
            parent_keys + pos_columns,
            depth + len(pos_columns),
        )


def _child_rows(
    df: DataFrame, field: StructField, parent_keys: list[str], pos_columns: list[str]
) -> DataFrame:
    column = (
        map_entries(field.name)
        if isinstance(field.dataType, MapType)
        else col(field.name)
    )
    if pos_columns:
        entries = df.select(
            *parent_keys, posexplode(column).alias(*pos_columns, "_entry")
        )
    else:
        entries = df.filter(column.isNotNull()).select(
            *parent_keys, column.alias("_entry")
        )
    entry = col("_entry")
    entry_type = entries.schema["_entry"].dataType
    subfields = (
        {name: entry[name] for name in entry_type.names}
        if isinstance(entry_type, StructType)
        else {"value": entry}
    )
    keys = parent_keys + pos_columns
    return entries.select(
        *keys,
        *[
            value.alias(f"{field.name}_{name}" if name in keys else name)
            for name, value in subfields.items()
        ],
    )
