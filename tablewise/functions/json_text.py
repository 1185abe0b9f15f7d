"""Lenient JSON parsing, where a type mismatch in one field does not affect the other fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    map_from_arrays,
    regexp_replace,
    schema_of_variant,
    sort_array,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from tablewise.functions.columns import ColumnOrName

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json_object(text: ColumnOrName, fields: str) -> Column:
    """Parse the given JSON fields into a struct. Returns null unless the text is exactly one complete object.

    ``fields`` lists struct fields whose leaves are ``VARIANT``; read those with ``json_string`` or ``json_integer``.
    Spark's parser stops after the first value and returns partial results for malformed input. The text is therefore
    wrapped in an envelope whose last field is reached only if the object is complete and has no trailing content. That
    field holds a checksum of the text, so the input cannot spoof the end of the envelope.
    """
    checksum = xxhash64(text)
    wrapped = concat(
        lit('{"values":['), text, lit('],"seal":'), checksum.cast("string"), lit("}")
    )
    envelope = from_json(
        wrapped, f"`values` ARRAY<STRUCT<{fields}>>, seal BIGINT", STRICT_JSON
    )
    valid = F.filter(
        array(envelope),
        lambda parsed: (array_size(parsed["values"]) == 1)
        & (parsed["seal"] == checksum),
    )
    return get(get(valid, 0)["values"], 0)


def json_string(value: Column) -> Column:
    """Extract a JSON string. Returns null for any other JSON value."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def json_integer(value: Column) -> Column:
    """Extract a JSON integer. Returns null for any other JSON value, including ``"1"`` and ``1.0``."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def parse_json_number_map(text: ColumnOrName, field: str) -> Column:
    """Parse the numeric members of the object ``field`` into a map of doubles. Duplicate keys use the last value.

    Unlike a variant, a string map accepts duplicate keys at any depth, but it cannot distinguish ``"7"`` from ``7``.
    Every JSON string, including keys, is therefore prefixed with an underscore before parsing.
    """
    prefixed = regexp_replace(text, r'"((?:[^"\\]++|\\.)*+)"', '"_$1"')
    members = map_entries(
        parse_json_object(prefixed, f"_{field}: MAP<STRING, STRING>")[f"_{field}"]
    )

    def to_number_map(entries: Column) -> Column:
        def is_last_and_numeric(entry: Column, index: Column) -> Column:
            return ~get(entries, index + 1)["name"].eqNullSafe(entry["name"]) & entry[
                "text"
            ].rlike("^[-0-9]")

        numeric_entries = F.filter(entries, is_last_and_numeric)
        return map_from_arrays(
            numeric_entries["name"], numeric_entries["text"].cast("array<double>")
        )

    def strip_key_prefix(member: Column, index: Column) -> Column:
        return struct(
            substr(member["key"], lit(2)).alias("name"),
            index,
            member["value"].alias("text"),
        )

    return transform(
        array(sort_array(transform(members, strip_key_prefix))),
        lambda entries: to_number_map(entries),
    )[0]
