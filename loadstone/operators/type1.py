"""SCD Type 1 operations: delete and insert rows without keeping history.

These are not ``MERGE`` operations. Every inserted row is kept, including rows with duplicate keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from loadstone.functions.columns import conform_to_schema, exclude_names
from loadstone.functions.times import date_literal
from loadstone.operators.joins import unmatched


def in_date_range(
    column: str, start_date: date, end_date: date | None = None
) -> Column:
    """Return a predicate matching a single date or an inclusive date range. Null dates yield false."""
    row_date = col(column).cast("date")
    return row_date.isNotNull() & row_date.between(
        date_literal(start_date), date_literal(end_date or start_date)
    )


def delete_where(target: DataFrame, condition: Column) -> DataFrame:
    """Remove rows matching ``condition``. As in SQL ``DELETE``, rows where it is null are kept."""
    return target.filter(~coalesce(condition, lit(False)))


def delete_keys(
    target: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Remove rows whose key exists in ``keys_df``. Keys containing a null never match."""
    return unmatched(target, keys_df, keys, nulls_match=False)


def align_to_schema(
    batch: DataFrame, schema: StructType, *, by_position: bool = False
) -> DataFrame:
    """Align a batch's columns and types with the target schema, as SQL ``INSERT`` does."""
    if by_position:
        batch = batch.toDF(*schema.names)
    elif unknown_columns := exclude_names(batch.columns, schema.names):
        raise ValueError(f"the target has no columns {unknown_columns}")
    return conform_to_schema(batch, schema)


def insert(
    target: DataFrame, batch: DataFrame, *, by_position: bool = False
) -> DataFrame:
    """Return the target with the batch appended."""
    return target.unionByName(
        align_to_schema(batch, target.schema, by_position=by_position)
    )


def upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Delete all target rows whose key exists in the batch, then insert the batch."""
    return insert(delete_keys(target, batch, keys), batch)
