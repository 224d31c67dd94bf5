"""Strict conversions from text and JSON values to column types.

Spark's casts are lenient: they trim spaces, truncate fractions and coerce ``true`` to 1. Loads must
detect such values, so these functions return null for input that does not strictly match the type.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    create_map,
    from_json,
    get,
    is_variant_null,
    length,
    lit,
    regexp_replace,
    replace,
    schema_of_variant,
    substring_index,
    to_timestamp_ntz,
    transform,
    try_parse_json,
    try_to_date,
    try_to_timestamp,
    try_variant_get,
    unhex,
    unix_micros,
    when,
    xxhash64,
    year,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    FractionalType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

from loadstone.functions.times import from_epoch_micros

INTEGER_PATTERN = r"-?[0-9]+"
NUMBER = INTEGER_PATTERN + r"(\.[0-9]+)?([eE][+-]?[0-9]{1,4})?"
ISO_INSTANT_PATTERN = (
    r"\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d([.,]\d+)?)?(Z|[+-]\d\d(:?\d\d)?)"
)
ISO_DATE_FORMAT = "yyyy-MM-dd"
ISO_TIMESTAMP_FORMAT = "yyyy-MM-dd[ ]['T']HH:mm:ss[.SSSSSS]"

# These patterns assume valid JSON. They match a string's contents and a number outside any string.
JSON_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
JSON_NUMBER_PATTERN = (
    rf'\G(?<kept>(?:"{JSON_STRING_BODY_PATTERN}"|[^"0-9-]++)*+)(?<number>[-+.0-9eE]++)'
)

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL_FIELD = "_end_of_text"


def _null_unless_matches(text: Column, pattern: str) -> Column:
    return when(text.rlike(rf"\A(?:{pattern})\z"), text)


def _null_unless_valid_year(moment: Column) -> Column:
    return when(year(moment.cast("date")).between(1, 9999), moment)


def parse_text(
    text: Column,
    data_type: DataType,
    date_format: str = ISO_DATE_FORMAT,
    timestamp_format: str = ISO_TIMESTAMP_FORMAT,
    *,
    trailing_zeros: bool = False,
) -> Column:
    """Parse a delimited-file field as ``data_type``, returning null if the cast is invalid or lossy.

    With ``trailing_zeros``, a decimal may have zeros beyond its type's scale, as in 1.500.
    """
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, IntegralType):
        return _null_unless_matches(text, INTEGER_PATTERN).try_cast(data_type)
    if isinstance(data_type, DecimalType):
        fraction_pattern = (
            rf"(\.[0-9]{{1,{data_type.scale}}})?" if data_type.scale else ""
        )
        if trailing_zeros:
            fraction_pattern = rf"(\.(?=[0-9])[0-9]{{0,{data_type.scale}}}0*)?"
        return _null_unless_matches(text, INTEGER_PATTERN + fraction_pattern).try_cast(
            data_type
        )
    if isinstance(data_type, FractionalType):
        return _null_unless_matches(text, f"{NUMBER}|NaN|-?Infinity").try_cast(
            data_type
        )
    if isinstance(data_type, BooleanType):
        return _null_unless_matches(text, "(?i)true|false|yes|no|[tfyn01]").try_cast(
            data_type
        )
    if isinstance(data_type, DateType):
        return _null_unless_valid_year(try_to_date(text, date_format))
    if isinstance(data_type, TimestampType):
        return try_to_timestamp(text, lit(timestamp_format))
    if isinstance(data_type, TimestampNTZType):
        is_parseable = try_to_timestamp(text, lit(timestamp_format)).isNotNull()
        return _null_unless_valid_year(
            to_timestamp_ntz(when(is_parseable, text), lit(timestamp_format))
        )
    if isinstance(data_type, BinaryType):
        return when(length(text) % 2 == 0, unhex(text))
    if isinstance(data_type, VariantType):
        return parse_json(text)
    raise ValueError(f"text cannot be read as {data_type.simpleString()}")


def _evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, binding ``expr`` to a lambda variable so that it is evaluated only once."""
    return transform(array(expr), func)[0]


def _append_sentinel(text: Column) -> Column:
    """Wrap the text in a JSON array whose second element is a sentinel containing the text's hash.

    Spark's JSON functions stop after one value and ignore trailing content. Finding the hash in
    the second element confirms that the text was exactly one value.
    """
    text_hash = xxhash64(text).cast("string")
    return concat(lit("["), text, lit(f',{{"{_SENTINEL_FIELD}":'), text_hash, lit("}]"))


def parse_json(text: Column) -> Column:
    """Parse text as a variant, returning null unless it is a single JSON value without duplicate keys."""

    def extract_value(parsed: Column) -> Column:
        is_single_value = try_variant_get(
            parsed, f"$[1].{_SENTINEL_FIELD}", "bigint"
        ) == xxhash64(text)
        return when(is_single_value, try_variant_get(parsed, "$[0]", "variant"))

    return _evaluate_once(try_parse_json(_append_sentinel(text)), extract_value)


def parse_json_members(text: Column, names: Sequence[str]) -> Column:
    """Extract the named fields of a JSON object as an array of variants, or null for any other input.

    A field that is missing or JSON null produces a null element.
    """
    element_type = StructType([StructField(name, VariantType()) for name in names])
    schema = ArrayType(element_type.add(_SENTINEL_FIELD, LongType()))

    def extract_fields(parsed: Column) -> Column:
        record = get(parsed, 0)
        sentinel = get(parsed, 1)[_SENTINEL_FIELD]
        values = [when(~is_variant_null(record[name]), record[name]) for name in names]
        return when(record.isNotNull() & (sentinel == xxhash64(text)), array(*values))

    return _evaluate_once(
        from_json(_append_sentinel(text), schema, _STRICT_JSON), extract_fields
    )


def json_kind(value: Column) -> Column:
    """Return the type of a parsed JSON variant: 'object', 'array', 'string', 'number', 'boolean' or 'null'."""
    json_types = {
        "OBJECT": "object",
        "ARRAY": "array",
        "STRING": "string",
        "BIGINT": "number",
        "DECIMAL": "number",
        "DOUBLE": "number",
        "BOOLEAN": "boolean",
        "VOID": "null",
    }
    lookup = create_map(
        *[lit(type_name) for pair in json_types.items() for type_name in pair]
    )
    return lookup[
        substring_index(substring_index(schema_of_variant(value), "<", 1), "(", 1)
    ]


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 string with ``Z`` or an offset as a UTC ``timestamp_ntz``; otherwise return null."""
    normalized = replace(
        _null_unless_matches(text, ISO_INSTANT_PATTERN), lit(","), lit(".")
    )
    with_seconds = regexp_replace(normalized, r"\A.{16}(?!:)", "$0:00")
    utc_ts = from_epoch_micros(unix_micros(with_seconds.try_cast("timestamp")))
    return _evaluate_once(utc_ts, _null_unless_valid_year)


def quote_numbers(text: Column) -> Column:
    """Quote every number in valid JSON text, preserving its original representation."""
    return regexp_replace(text, JSON_NUMBER_PATTERN, '${kept}"${number}"')


def from_variant(
    value: Column,
    data_type: DataType,
    *,
    quoted_numbers: bool = False,
    spelling: Column | None = None,
) -> Column:
    """Convert a JSON value to ``data_type``, returning null if it has the wrong type or does not fit.

    Extra decimal places are rounded half up, and timestamps must be ISO 8601 instants. With
    ``quoted_numbers``, numeric strings are accepted as numbers.

    Variants store numbers with an exponent or more than 38 digits as doubles. ``spelling``, the number's
    raw text, is evaluated only in that case, so that decimals are rounded from the original digits.
    """
    variant_type = schema_of_variant(value)
    text = value.try_cast("string")
    string = when(variant_type == "STRING", text)
    if isinstance(data_type, NumericType):
        is_integral = isinstance(data_type, IntegralType)
        number = when(
            variant_type == "BIGINT" if is_integral else json_kind(value) == "number",
            text,
        )
        if quoted_numbers:
            number = number.otherwise(
                _null_unless_matches(string, INTEGER_PATTERN if is_integral else NUMBER)
            )
        if spelling is not None and isinstance(data_type, DecimalType):
            exact_number = _evaluate_once(
                spelling, lambda raw_text: _null_unless_matches(raw_text, NUMBER)
            )
            number = coalesce(when(variant_type == "DOUBLE", exact_number), number)
        return number.try_cast(data_type)
    if isinstance(data_type, BooleanType):
        return when(variant_type == "BOOLEAN", value.try_cast(data_type))
    if isinstance(data_type, TimestampNTZType):
        return parse_instant(string)
    if isinstance(data_type, TimestampType):
        return concat(parse_instant(string).cast("string"), lit("Z")).try_cast(
            data_type
        )
    if isinstance(data_type, (StringType, DateType, BinaryType)):
        return parse_text(string, data_type)
    return value.try_cast(data_type)
