"""Parse raw JSON payloads into typed rows using Spark's variant type."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    arrays_zip,
    coalesce,
    col,
    concat,
    count,
    explode_outer,
    flatten,
    get,
    greatest,
    inline,
    lit,
    map_entries,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sort_array,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import DataType, VariantType

from loadstone.functions.columns import get_fields
from loadstone.functions.parsing import (
    JSON_STRING_BODY_PATTERN,
    JSON_NUMBER_PATTERN,
    from_variant,
    json_kind,
    parse_json,
    quote_numbers,
)

IS_READABLE = "is_readable"

_NODES_TYPE = "array<struct<path: string, value: variant>>"

# Patterns for valid JSON text: string values, and everything except structural brackets.
_STRING_VALUE_PATTERN = (
    rf'("{JSON_STRING_BODY_PATTERN}"\s*+:)|("){JSON_STRING_BODY_PATTERN}(")'
)
_NON_STRUCTURAL_PATTERN = rf'"{JSON_STRING_BODY_PATTERN}"|[^"\[\]{{}}]++'

# Only text matching this pattern can contain a number that a variant stores as a double.
_LONG_NUMBER_PATTERN = "[0-9][eE]|[0-9.]{38}"


@dataclass(frozen=True)
class PayloadField:
    """The JSON path and data type of a column to extract from a payload.

    Attributes:
        path: A case-sensitive path such as ``$.customer.key``.
        type: The column's type as a DDL string. Numbers may also arrive as strings.
        length: Extract the length of the array at the path instead of its value.
    """

    path: str
    type: str
    length: bool = False

    def read(self, document: Column, quoted_document: Column) -> Column:
        """Extract the field's value, or null if it is missing, has the wrong JSON type or overflows.

        ``quoted_document`` is the same document with its numbers as strings; it is rarely evaluated.
        """
        value = try_variant_get(document, self.path, "variant")
        if self.length:
            return array_size(value.try_cast("array<variant>")).cast(self.type)
        raw_text = try_variant_get(quoted_document, self.path, "string")
        return from_variant(
            value, DataType.fromDDL(self.type), quoted_numbers=True, spelling=raw_text
        )


def _parse_numbers_as_strings(payload_column: str) -> Column:
    """Parse the payload as a variant with numbers as strings, or null if none risks losing precision."""
    text = col(payload_column).cast("string")
    return when(text.rlike(_LONG_NUMBER_PATTERN), try_parse_json(quote_numbers(text)))


def _with_document(df: DataFrame, payload_column: str) -> DataFrame:
    """Add the payload as the variant column ``_document``, null unless it is a valid JSON object.

    Exploding a one-element array acts as an optimization barrier. Otherwise the optimizer would
    inline the parse into each downstream filter and parse every payload again.
    """
    (field,) = get_fields(df.schema, [payload_column])
    if isinstance(field.dataType, VariantType):
        document = when(json_kind(col(payload_column)) == "object", col(payload_column))
    else:
        document = when(
            col(payload_column).rlike(r"\A[ \t\r\n]*\{"),
            parse_json(col(payload_column)),
        )
    return df.withColumn("_document", explode_outer(array(document)))


def parse_payloads(
    df: DataFrame,
    payload_column: str,
    fields: Mapping[str, PayloadField],
    passthrough_columns: Sequence[str] = (),
) -> DataFrame:
    """Parse each payload into a typed row, with the passthrough columns and ``is_readable``.

    A payload is readable if it is a single JSON object without duplicate keys. The raw payload is
    retained only for unreadable rows.
    """
    document = col("_document")
    return _with_document(df, payload_column).select(
        *passthrough_columns,
        *[
            field.read(document, _parse_numbers_as_strings(payload_column)).alias(name)
            for name, field in fields.items()
        ],
        document.isNotNull().alias(IS_READABLE),
        when(document.isNull(), col(payload_column)).alias(payload_column),
    )


def explode_payload_array(
    df: DataFrame,
    payload_column: str,
    array_path: str,
    index_column: str,
    fields: Mapping[str, PayloadField],
    passthrough_columns: Sequence[str] = (),
) -> DataFrame:
    """Explode the array in each readable payload into typed rows with a zero-based index.

    Field paths are relative to the array element.
    """
    quoted_elements = try_variant_get(
        _parse_numbers_as_strings(payload_column), array_path, "array<variant>"
    )
    elements = arrays_zip(
        try_variant_get("_document", array_path, "array<variant>").alias("value"),
        coalesce(quoted_elements, array()).alias("text"),
    )
    exploded_df = _with_document(df, payload_column).select(
        *passthrough_columns, posexplode(elements).alias(index_column, "_element")
    )
    element = col("_element.value")
    quoted_element = col("_element.text")
    values = [
        field.read(element, quoted_element).alias(name)
        for name, field in fields.items()
    ]
    return exploded_df.select(*passthrough_columns, index_column, *values)


def profile_json_paths(
    df: DataFrame, payload_column: str, timestamp_column: str
) -> DataFrame:
    """Profile every JSON ``path`` and value ``kind`` in the readable payloads, at any depth.

    Each row reports ``value_count``, ``payload_count`` (the number of payloads that contain it),
    ``first_seen`` and ``last_seen``. Payloads typically have few distinct structures, so they are
    grouped by structure first and each structure is traversed only once.
    """
    shapes_df = (
        _with_document(df, payload_column)
        .filter(col("_document").isNotNull())
        .groupBy(_mask_json_values(col(payload_column).cast("string")).alias("shape"))
        .agg(
            count("*").alias("payloads"),
            F.min(timestamp_column).alias("first"),
            F.max(timestamp_column).alias("last"),
        )
        .withColumn(
            "labels",
            _collect_path_types(F.parse_json("shape"), _nesting_depth(col("shape"))),
        )
    )
    path_types = col("labels")
    occurrences = transform(
        path_types,
        lambda path_type, index: struct(
            path_type.alias("label"),
            (~path_type.eqNullSafe(get(path_types, index - 1))).alias("is_first"),
        ),
    )
    return (
        shapes_df.select("payloads", "first", "last", inline(occurrences))
        .groupBy("label.path", "label.kind")
        .agg(
            F.sum("payloads").alias("value_count"),
            F.sum(when(col("is_first"), col("payloads"))).alias("payload_count"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
        )
    )


def _mask_json_values(text: Column) -> Column:
    """Replace string values with empty strings and numbers with 0 in valid JSON text."""
    return regexp_replace(
        regexp_replace(text, _STRING_VALUE_PATTERN, "$1$2$3"),
        JSON_NUMBER_PATTERN,
        "${kept}0",
    )


def _nesting_depth(text: Column) -> Column:
    """Compute the maximum nesting depth of valid JSON text in one pass over its brackets."""

    def update_depth(acc: Column, bracket: Column) -> Column:
        depth = acc["now"] + when(bracket.isin("[", "{"), 1).otherwise(-1)
        return struct(depth.alias("now"), greatest(depth, acc["most"]).alias("most"))

    brackets = regexp_extract_all(
        regexp_replace(text, _NON_STRUCTURAL_PATTERN, ""), lit("."), 0
    )
    return aggregate(
        brackets, struct(lit(0).alias("now"), lit(0).alias("most")), update_depth
    )["most"]


def _collect_path_types(document: Column, depth: Column) -> Column:
    """Return the sorted (path, kind) pairs of all values in a document, traversed breadth-first."""

    def to_path_type(node: Column) -> Column:
        return struct(
            node["path"].alias("path"), json_kind(node["value"]).alias("kind")
        )

    def visit_level(acc: Column, _level: Column) -> Column:
        return struct(
            concat(acc["labels"], transform(acc["nodes"], to_path_type)).alias(
                "labels"
            ),
            flatten(transform(acc["nodes"], _child_nodes)).alias("nodes"),
        )

    initial_state = struct(
        array().cast("array<struct<path: string, kind: string>>").alias("labels"),
        array(_make_node(lit("$"), document)).cast(_NODES_TYPE).alias("nodes"),
    )
    levels = sequence(lit(0), depth)
    return aggregate(
        levels, initial_state, visit_level, lambda acc: sort_array(acc["labels"])
    )


def _child_nodes(node: Column) -> Column:
    path, value = node["path"], node["value"]
    object_children = transform(
        map_entries(value.try_cast("map<string, variant>")),
        lambda entry: _make_node(concat(path, lit("."), entry["key"]), entry["value"]),
    )
    array_children = transform(
        value.try_cast("array<variant>"),
        lambda element: _make_node(concat(path, lit("[]")), element),
    )
    return coalesce(object_children, array_children, array().cast(_NODES_TYPE))


def _make_node(path: Column, value: Column) -> Column:
    return struct(path.alias("path"), value.alias("value"))
