"""Key integrity and data quality checks. Checks return the violating rows for loads to count."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, lit, posexplode, when

from loadstone.functions.columns import get_fields, all_not_null
from loadstone.functions.hashing import NESTED_TYPES, canonical_text
from loadstone.operators.joins import unmatched
from loadstone.sources.scratch import create_local_dataframe


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys that occur more than once, with their ``row_count``. Nulls compare equal."""
    get_fields(df.schema, keys)
    return (
        df.groupBy(*keys).agg(F.count("*").alias("row_count")).filter("row_count > 1")
    )


def orphans(
    child: DataFrame,
    parent: DataFrame,
    keys: Sequence[str],
    parent_keys: Sequence[str] | None = None,
) -> DataFrame:
    """Return child rows with no matching parent. A row with a null in its key is always an orphan."""
    parent_keys_df = parent.select(*(parent_keys or keys)).toDF(*keys)
    return unmatched(child, parent_keys_df, keys, nulls_match=False)


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's ``table_name`` and ``row_count``, counted in parallel in a single query."""
    counts = [
        df.agg(lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    ]
    return reduce(DataFrame.union, counts)


def find_concat_collisions(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return distinct composite keys that collide when concatenated, such as (2, 11) and (21, 1).

    Each row includes the concatenated ``key_text`` and the ``key_count`` of keys that share it. A
    string can be split in only a few ways, so the window partitions stay small.
    """
    key_parts = [
        canonical_text(col(field.name), field.dataType)
        for field in get_fields(df.schema, keys)
    ]
    distinct_keys = df.select(*keys).filter(all_not_null(keys)).distinct()
    return (
        distinct_keys.withColumn("key_text", concat(*key_parts))
        .withColumn("key_count", F.count("*").over(Window.partitionBy("key_text")))
        .filter("key_count > 1")
    )


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``row_count``, ``null_count``, ``distinct_count`` and ``top_count`` per ``column_name``.

    ``top_count`` is the frequency of the most common non-null value, which indicates how skewed the
    column would be as a key. All counts are exact, and all columns share one scan and one
    pre-aggregated shuffle.
    """
    fields = get_fields(df.schema, columns)
    string_columns = []
    for position, field in enumerate(fields):
        value = col(field.name)
        if (
            isinstance(field.dataType, NESTED_TYPES)
            or field.dataType.typeName() == "timestamp"
        ):
            value = canonical_text(value, field.dataType)
        string_columns.append(value.cast("string").alias(f"_{position}"))
    frequencies = (
        df.select(posexplode(array(*string_columns)).alias("position", "value"))
        .groupBy("position", "value")
        .count()
    )
    # Add a zero-count row per column so that it appears in the result even if the table is empty.
    zero_counts = [(position, None, 0) for position in range(len(fields))]
    padded = frequencies.union(
        create_local_dataframe(
            df.sparkSession, zero_counts, frequencies.schema.toNullable()
        )
    )
    is_null = col("value").isNull()
    count = col("count")
    column_name = lit([field.name for field in fields])[col("position")]
    return padded.groupBy(column_name.alias("column_name")).agg(
        F.sum(count).alias("row_count"),
        F.sum(when(is_null, count)).alias("null_count"),
        F.count("value").alias("distinct_count"),
        F.max(when(is_null, 0).otherwise(count)).alias("top_count"),
    )
