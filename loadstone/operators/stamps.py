"""Projections that add hash and load timestamp audit columns to a batch."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from loadstone.functions.columns import exclude_names
from loadstone.functions.hashing import row_hash
from loadstone.functions.times import timestamp_literal

# Standard names for the metadata columns added during a load.
HASH_KEY = "hash_key"
RECORDED_TS = "etl_recorded_ts"
KEY_HASH = "key_hash_key"
VALUE_HASH = "value_hash_key"
AUDIT_COLUMNS = (HASH_KEY, RECORDED_TS)


def with_row_hash(
    df: DataFrame, hash_column: str = HASH_KEY, exclude: Sequence[str] = AUDIT_COLUMNS
) -> DataFrame:
    """Add or replace ``hash_column`` with a hash of all other columns not in ``exclude``, in schema order."""
    return df.withColumn(
        hash_column,
        row_hash(df.schema, exclude_names(df.columns, [hash_column, *exclude])),
    )


def with_key_value_hashes(
    df: DataFrame, keys: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    """Prepend a hash of the tracked value columns and a hash of the key columns."""
    return df.select(
        row_hash(df.schema, value_columns).alias(VALUE_HASH),
        row_hash(df.schema, keys).alias(KEY_HASH),
        "*",
    )


def project_on_key_hash(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Select the key hash and the given columns."""
    return df.select(row_hash(df.schema, keys).alias(KEY_HASH), *columns)


def stamp(
    df: DataFrame,
    load_ts: datetime,
    hash_column: str = HASH_KEY,
    time_column: str = RECORDED_TS,
) -> DataFrame:
    """Add audit columns in the integration table layout: row hash, load timestamp, then value columns."""
    value_columns = exclude_names(df.columns, [hash_column, time_column])
    return df.select(
        row_hash(df.schema, value_columns).alias(hash_column),
        timestamp_literal(load_ts).alias(time_column),
        *value_columns,
    )
