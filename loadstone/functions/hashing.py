"""Row hashes and checksums.

``row_hash`` is the hash stored in tables: an MD5 that any engine can reproduce from the canonical
text format below. ``row_digest`` is a much cheaper hash for comparisons within a single load.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_string,
    get,
    greatest,
    lit,
    map_keys,
    md5,
    rpad,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

from loadstone.functions.columns import get_fields

NULL_MARKER = "N"
SEPARATOR = "|"
NESTED_TYPES = (StructType, ArrayType, MapType, VariantType)

_SHORT_TEXT_LENGTH = 40


def canonical_text(value: Column, data_type: DataType) -> Column:
    """Serialize a value to a string that is independent of session settings, preserving nulls.

    Decimals keep their scale, floats have six decimal places, ``timestamp_ntz`` has six fractional digits,
    ``timestamp`` is epoch microseconds, binary is upper-case hex and nested values are JSON.
    """
    if isinstance(data_type, (FloatType, DoubleType)):
        decimal_text = value.try_cast("decimal(38,6)").try_cast("string")
        fallback_text = when(value.isNotNull(), format_string("%.6f", value))
        return coalesce(decimal_text, fallback_text)
    if isinstance(data_type, TimestampNTZType):
        text = value.cast("string")
        return rpad(rpad(text, greatest(F.length(text), lit(20)), "."), 26, "0")
    if isinstance(data_type, TimestampType):
        return unix_micros(value).cast("string")
    if isinstance(data_type, BinaryType):
        return F.hex(value)
    if isinstance(data_type, NESTED_TYPES):
        return to_json(
            _normalise_nested(value, data_type),
            {"timeZone": "UTC", "ignoreNullFields": "false"},
        )
    return value.try_cast("string")


def _normalise_nested(value: Column, data_type: DataType) -> Column:
    """Recursively sort map entries by key and convert timestamps to canonical text."""
    if isinstance(data_type, StructType):
        fields = [
            _normalise_nested(value[f.name], f.dataType).alias(f.name)
            for f in data_type
        ]
        return when(value.isNotNull(), struct(*fields))
    if isinstance(data_type, ArrayType):
        return transform(
            value, lambda element: _normalise_nested(element, data_type.elementType)
        )
    if isinstance(data_type, MapType):
        return transform(
            sort_array(map_keys(value)),
            lambda key: struct(
                _normalise_nested(key, data_type.keyType).alias("key"),
                _normalise_nested(value[key], data_type.valueType).alias("value"),
            ),
        )
    if isinstance(data_type, (TimestampType, TimestampNTZType)):
        return canonical_text(value, data_type)
    return value


def _canonical_texts(schema: StructType, names: Sequence[str]) -> list[Column]:
    return [
        canonical_text(col(field.name), field.dataType)
        for field in get_fields(schema, names)
    ]


def row_hash(schema: StructType, names: Sequence[str]) -> Column:
    """Compute the MD5 of the named columns in the given order. The result is never null.

    Values are length-prefixed, e.g. ``1:7|N|0:`` for 7, null and an empty string, so no
    value can be mistaken for a null or a column separator.
    """
    return hash_canonical_texts(_canonical_texts(schema, names))


def hash_canonical_texts(texts: Sequence[Column]) -> Column:
    """Compute ``row_hash`` from values already serialized with ``canonical_text``."""
    # Looking up prefixes for short lengths instead of formatting them cuts runtime by about 25%.
    length_prefixes = split(
        lit(" ".join(f"{length}:" for length in range(_SHORT_TEXT_LENGTH))), " "
    )
    separator, colon, null_marker, empty_string = map(
        lit, (SEPARATOR, ":", NULL_MARKER, "")
    )
    parts = []
    for text in texts:
        length = F.length(text)
        prefix = coalesce(
            get(length_prefixes, length), concat(length, colon), null_marker
        )
        parts += [separator, prefix, coalesce(text, empty_string)]
    return md5(concat(*parts[1:]))


def concat_hash(schema: StructType, names: Sequence[str]) -> Column:
    """Compute the MD5 used by legacy warehouse tables, concatenating columns without a separator.

    The result is null if any value is null, and (1, 23) collides with (12, 3). Use it only to match
    hashes that are already stored.
    """
    return md5(concat(*_canonical_texts(schema, names)))


def row_digest(schema: StructType, names: Sequence[str]) -> Column:
    """Compute a 64-bit hash of the named columns. Both sides of a comparison must have the same types."""
    parts = []
    for field in get_fields(schema, names):
        value = col(field.name)
        if isinstance(field.dataType, NESTED_TYPES):
            value = canonical_text(value, field.dataType)
        parts += [value.isNull(), value]
    return xxhash64(*parts)


def checksum(digest: Column) -> Column:
    """Sum row digests into an order-independent checksum that includes duplicate rows."""
    return coalesce(F.sum(digest.cast("decimal(38,0)")), lit(0))
