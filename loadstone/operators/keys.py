"""Deduplication by natural key and sequential surrogate key generation."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    conv,
    from_json,
    lit,
    max_by,
    shiftleft,
    shiftright,
    struct,
    substring,
)

from loadstone.functions.columns import get_fields, exclude_names
from loadstone.functions.hashing import row_hash

_BUCKETS_PER_PARTITION = 8


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count before AQE coalescing."""
    conf = df.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the entire latest row for each key, ranked by ``order``.

    Null keys form their own group, and nulls sort first. Map-side aggregation means a hot key
    shuffles only one row per task.
    """
    get_fields(df.schema, keys)
    values = struct(*exclude_names(df.columns, keys))
    latest = df.groupBy(*keys).agg(max_by(values, struct(*order)).alias("_latest"))
    return latest.select(*keys, "_latest.*").select(*df.columns)


def get_max_surrogate_key(df: DataFrame, column: str) -> int:
    """Return the maximum surrogate key in use, or 0 for an empty table."""
    return df.agg(coalesce(F.max(column).cast("bigint"), lit(0))).first()[0]


def with_surrogate_key(
    df: DataFrame,
    key_column: str,
    unique_columns: Sequence[str],
    after: int = 0,
    wave: str | None = None,
) -> DataFrame:
    """Prepend a column of consecutive surrogate keys starting at ``after + 1``.

    Rows are numbered in order of the hash of ``unique_columns``. The leading bits of the hash
    distribute rows evenly into buckets. One pass over just those columns counts the rows per
    bucket, and each bucket is then numbered from its own offset. This avoids a single-partition
    sort and keeps the keys independent of partitioning and task retries. ``df`` is evaluated twice,
    so it must be deterministic.

    Args:
        df: The rows to assign keys to.
        key_column: Name of the surrogate key column to add.
        unique_columns: Columns that together must uniquely identify a row.
        after: The maximum surrogate key already in use.
        wave: A low-cardinality integer column, such as a load number. Rows with lower values get
            smaller keys.
    """
    bucket_bits = (get_shuffle_partitions(df) * _BUCKETS_PER_PARTITION - 1).bit_length()
    bucket = shiftright(
        conv(substring("_hash", 1, 8), 16, 10).cast("bigint"), 32 - bucket_bits
    )
    if wave:
        bucket += shiftleft(col(wave).cast("bigint"), bucket_bits)
    hashed = df.withColumn("_hash", row_hash(df.schema, unique_columns))
    bucketed = hashed.withColumn("_bucket", bucket.cast("int"))

    bucket_sizes = dict(bucketed.groupBy("_bucket").count().collect())
    offsets = accumulate(
        (bucket_sizes.get(n, 0) for n in range(max(bucket_sizes, default=0))),
        initial=after,
    )
    offset = from_json(lit(str(list(offsets))), "array<bigint>")[col("_bucket")]
    row_number = F.row_number().over(
        Window.partitionBy("_bucket").orderBy("_hash", *unique_columns)
    )
    return bucketed.select((offset + row_number).alias(key_column), *df.columns)
