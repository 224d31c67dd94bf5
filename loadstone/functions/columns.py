"""Helpers for column lists and predicates. Full names are matched case-insensitively, as in Spark."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructField, StructType


def exclude_names(names: Iterable[str], excluded: Iterable[str | None]) -> list[str]:
    """Return the names that are not in ``excluded``, preserving order."""
    excluded_lower = {name.lower() for name in excluded if name}
    return [name for name in names if name.lower() not in excluded_lower]


def intersect_names(names: Iterable[str], allowed: Iterable[str]) -> list[str]:
    """Return the names that are in ``allowed``, preserving order."""
    allowed_lower = {name.lower() for name in allowed}
    return [name for name in names if name.lower() in allowed_lower]


def get_fields(schema: StructType, names: Sequence[str]) -> list[StructField]:
    """Return the named fields in the given order. Raise ``ValueError`` for an empty list or unknown name."""
    if isinstance(names, str) or not names:
        raise ValueError(f"expected a list of at least one column, got {names!r}")
    if unknown_cols := exclude_names(names, schema.names):
        raise ValueError(
            f"unknown columns {unknown_cols}; the table has {schema.names}"
        )
    fields_by_name = {field.name.lower(): field for field in schema}
    return [fields_by_name[name.lower()] for name in names]


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast columns shared with ``schema`` to its types, so comparisons and hashes match stored values."""
    source_types = {field.name: field.dataType for field in df.schema}
    fields = [schema[name] for name in intersect_names(schema.names, source_types)]
    casts = {
        f.name: col(f.name).cast(f.dataType)
        for f in fields
        if source_types.get(f.name) != f.dataType
    }
    return df.withColumns(casts) if casts else df


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the schema's columns by name, filling missing columns with null."""
    df = cast_to_schema(df, schema)
    if missing_cols := exclude_names(schema.names, df.columns):
        df = df.withColumns(
            {name: lit(None).cast(schema[name].dataType) for name in missing_cols}
        )
    return df if df.columns == schema.names else df.select(*schema.names)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return reduce(operator.or_, conditions)


def all_not_null(names: Iterable[str]) -> Column:
    """Return a predicate that is true when all named columns are non-null."""
    return all_of(col(name).isNotNull() for name in names)


def matches_struct(names: Iterable[str], struct_col: Column) -> Column:
    """Check that ``struct_col`` is non-null and matches the named columns using null-safe equality."""
    return all_of(
        [
            struct_col.isNotNull(),
            *(col(name).eqNullSafe(struct_col[name]) for name in names),
        ]
    )


def yes_no_flag(condition: Column) -> Column:
    """Return 'Y' where the condition is true, otherwise 'N'."""
    return when(condition, "Y").otherwise("N")
