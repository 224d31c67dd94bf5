"""Skew-tolerant left, semi and anti joins.

The side that may contain duplicate keys is always on the left, and the right side has one row per
key. As a result, joins never fan out, Spark broadcasts the right side if it is small enough, and
adaptive query execution (AQE) can split a skewed left partition, which it cannot do for a full
outer join.

Join keys always use null-safe equality; when nulls must not match, they are filtered from the right
side. Null-safe equality also gives the join its own shuffle. This matters because a join that
reuses the partitioning of a preceding ``distinct`` is not eligible for skew join optimization.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from loadstone.functions.columns import all_of, get_fields, all_not_null


def left_join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    struct_column: str,
    *,
    nulls_match: bool,
) -> DataFrame:
    """Add the matching lookup row as a struct in ``struct_column``, or null if there is no match.

    ``lookup`` must have at most one row per key.
    """
    get_fields(lookup.schema, keys)
    if not nulls_match:
        lookup = lookup.filter(all_not_null(keys))
    lookup_structs = lookup.select(struct(*lookup.columns).alias(struct_column))
    return rows.join(
        lookup_structs,
        all_of(col(key).eqNullSafe(col(struct_column)[key]) for key in keys),
        "left",
    )


def semi_join(
    rows: DataFrame, others: DataFrame, keys: Sequence[str], *, nulls_match: bool
) -> DataFrame:
    """Return the rows whose key exists in ``others`` (left semi join)."""
    return _filter_by_keys(rows, others, keys, nulls_match, "left_semi")


def unmatched(
    rows: DataFrame, others: DataFrame, keys: Sequence[str], *, nulls_match: bool
) -> DataFrame:
    """Return the rows whose key does not exist in ``others`` (left anti join)."""
    return _filter_by_keys(rows, others, keys, nulls_match, "left_anti")


def _filter_by_keys(
    rows: DataFrame, others: DataFrame, keys: Sequence[str], nulls_match: bool, how: str
) -> DataFrame:
    get_fields(others.schema, keys)
    if not nulls_match:
        others = others.filter(all_not_null(keys))
    distinct_keys = others.select(
        *[col(key).alias(f"_other_{key}") for key in keys]
    ).distinct()
    return rows.join(
        distinct_keys,
        all_of(col(key).eqNullSafe(col(f"_other_{key}")) for key in keys),
        how,
    )
