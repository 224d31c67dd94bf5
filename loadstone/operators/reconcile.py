"""Source-to-target reconciliation using exact, null-safe comparisons."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    greatest,
    inline,
    least,
    left,
    length,
    lit,
    md5,
    sequence,
    struct,
    substring,
    when,
    zeroifnull,
)

from loadstone.functions.columns import get_fields
from loadstone.functions.hashing import (
    NULL_MARKER,
    SEPARATOR,
    canonical_text,
    row_digest,
    row_hash,
)
from loadstone.operators.joins import left_join_lookup, semi_join, unmatched
from loadstone.operators.keys import get_shuffle_partitions
from loadstone.sources.scratch import freeze

SIDES = ("source", "target")

_COPIES_PER_CHUNK = 10_000
_KEY_HASH_DIGITS = 32
_DIGITS_PER_PASS = 4


def count_rows_per_side(
    source: DataFrame, target: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return each distinct row with its ``source_rows`` and ``target_rows`` counts.

    Uses one pre-aggregated shuffle instead of a full outer join, so duplicates never fan out.
    """
    get_fields(source.schema, columns)
    in_source = col("_in_source")
    combined = source.select(*columns, lit(True).alias("_in_source")).union(
        target.select(*columns, lit(False))
    )
    return combined.groupBy(*columns).agg(
        count_if(in_source).alias("source_rows"),
        count_if(~in_source).alias("target_rows"),
    )


def find_unmatched_rows(
    source: DataFrame,
    target: DataFrame,
    columns: Sequence[str],
    *,
    count_copies: bool = False,
) -> DataFrame:
    """Return rows with no match on the other side, tagged with their ``side``.

    Differences in duplicate counts are ignored unless ``count_copies`` is set, in which case the
    extra duplicates are also returned.
    """
    count_diff = col("source_rows") - col("target_rows")
    is_mismatch = (
        count_diff != 0 if count_copies else least("source_rows", "target_rows") == 0
    )
    side = when(count_diff > 0, SIDES[0]).otherwise(SIDES[1])
    mismatches = count_rows_per_side(source, target, columns).filter(is_mismatch)
    return _replicate_rows(
        mismatches.select(
            side.alias("side"), *columns, F.abs(count_diff).alias("_copies")
        )
    )


def _replicate_rows(df: DataFrame) -> DataFrame:
    """Repeat each row ``_copies`` times, splitting large counts into chunks distributed across tasks."""
    copies = col("_copies")
    chunk_start = col("_first")
    chunks = df.withColumn(
        "_first", explode(sequence(lit(1), copies, lit(_COPIES_PER_CHUNK)))
    )
    copy_indices = sequence(
        chunk_start, least(chunk_start + _COPIES_PER_CHUNK - 1, copies)
    )
    repartitioned = chunks.repartition(get_shuffle_partitions(df), *chunks.columns)
    return repartitioned.withColumn("_copy", explode(copy_indices)).drop(
        "_copies", "_first", "_copy"
    )


def missing_rows(
    source: DataFrame, target: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return source rows that match no target row on ``columns``."""
    return unmatched(source, target, columns, nulls_match=True)


def find_digest_mismatches(
    source: DataFrame, target: DataFrame, columns: Sequence[str], *, both_ways: bool
) -> DataFrame:
    """Return source row digests missing from the target, and vice versa if ``both_ways`` is set.

    This shuffles only eight bytes per row, so loads use it to validate their own output.
    """
    source_digests, target_digests = (
        df.select(row_digest(df.schema, columns).alias("digest"))
        for df in (source, target)
    )
    is_mismatch = (
        "target_rows = 0 OR source_rows = 0" if both_ways else "target_rows = 0"
    )
    return count_rows_per_side(source_digests, target_digests, ["digest"]).filter(
        is_mismatch
    )


def find_unmatched_hashes(
    source: DataFrame,
    target: DataFrame,
    hash_column: str,
    side_labels: tuple[str, str] = SIDES,
) -> DataFrame:
    """Return rows whose stored hash is missing from the other side, tagged with their ``side``.

    Both tables must have the same columns. Null hashes never match.
    """
    unmatched_dfs = [
        unmatched(df, other_df, [hash_column], nulls_match=False).select(
            lit(side).alias("side"), "*"
        )
        for side, df, other_df in zip(
            side_labels, (source, target), (target, source), strict=True
        )
    ]
    return reduce(DataFrame.unionByName, unmatched_dfs)


def find_stale_hashes(
    df: DataFrame,
    hash_column: str,
    hashed_columns: Sequence[str],
    shown: Sequence[str] = (),
) -> DataFrame:
    """Recompute row hashes and return 'stored' hashes with no 'computed' match, and vice versa."""
    stored = df.select(*shown, hash_column)
    computed = df.select(*shown, row_hash(df.schema, hashed_columns).alias(hash_column))
    return find_unmatched_hashes(stored, computed, hash_column, ("stored", "computed"))


def find_column_differences(
    source: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    shown: Sequence[str],
) -> DataFrame:
    """Compare each target row to its source row by key, returning one row per differing ``column_name``.

    ``shown`` lists the target columns that identify the row in the output. ``target_value`` and
    ``source_value`` are strings. The source must have one row per key. Unmatched rows are excluded.
    """
    source_row = col("_source")
    joined = left_join_lookup(
        target, source.select(*keys, *columns), keys, "_source", nulls_match=True
    )
    differences = [
        when(
            ~col(field.name).eqNullSafe(source_row[field.name]),
            struct(
                lit(field.name).alias("column_name"),
                canonical_text(col(field.name), field.dataType).alias("target_value"),
                canonical_text(source_row[field.name], field.dataType).alias(
                    "source_value"
                ),
            ),
        )
        for field in get_fields(target.schema, columns)
    ]
    return joined.filter(source_row.isNotNull()).select(
        *shown, inline(array_compact(array(*differences)))
    )


def reconcile_by_group(
    source: DataFrame,
    target: DataFrame,
    columns: Sequence[str],
    group_column: str,
    measure_column: str,
) -> DataFrame:
    """Return per-group row counts for each side, the target's missing and surplus counts, and ``gap``.

    ``gap`` is the sum of ``measure_column`` in the source minus its sum in the target. ``columns``
    must include both ``group_column`` and ``measure_column``.
    """
    count_diff = col("source_rows") - col("target_rows")
    return (
        count_rows_per_side(source, target, columns)
        .groupBy(group_column)
        .agg(
            F.sum("source_rows").alias("source_rows"),
            F.sum("target_rows").alias("target_rows"),
            F.sum(greatest(count_diff, lit(0))).alias("missing_rows"),
            F.sum(greatest(-count_diff, lit(0))).alias("surplus_rows"),
            zeroifnull(F.sum(col(measure_column) * count_diff)).alias("gap"),
        )
    )


def find_mismatched_buckets(
    source: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    leaf_keys: int = 4,
) -> DataFrame:
    """Narrow the differences between two tables down to small hash buckets of keys.

    A ``bucket`` is a prefix of the key's MD5 hash. It is mismatched if any of its rows has different
    counts in the source and target. A mismatched bucket with more than ``leaf_keys`` keys is split
    by extending the prefix by one hex digit. The result lists every mismatched bucket visited, with
    ``source_rows``, ``target_rows`` and ``is_leaf``.

    The tables are scanned once and aggregated to one narrow row per key. Each pass processes four
    hex digits and keeps only the keys in buckets that need further splitting.
    """
    key_stats = (
        count_rows_per_side(source, target, columns)
        .groupBy(*keys)
        .agg(
            F.sum("source_rows").alias("source_rows"),
            F.sum("target_rows").alias("target_rows"),
            bool_or(col("source_rows") != col("target_rows")).alias("differs"),
        )
    )
    pending = key_stats.withColumn("address", _key_md5(source, keys)).drop(*keys)
    results = []
    for depth in range(_DIGITS_PER_PASS, _KEY_HASH_DIGITS + 1, _DIGITS_PER_PASS):
        pending = freeze(pending)
        mismatched_buckets = freeze(_find_buckets_for_pass(pending, depth, leaf_keys))
        results.append(mismatched_buckets)
        buckets_to_split = mismatched_buckets.filter(
            ~col("is_leaf") & (length("bucket") == depth)
        )
        if buckets_to_split.isEmpty():
            break
        bucketed = pending.withColumn("bucket", substring("address", 1, depth))
        pending = semi_join(
            bucketed, buckets_to_split, ["bucket"], nulls_match=False
        ).drop("bucket")
    return reduce(DataFrame.union, results)


def _key_md5(df: DataFrame, keys: Sequence[str]) -> Column:
    key_parts = [
        canonical_text(col(field.name), field.dataType)
        for field in get_fields(df.schema, keys)
    ]
    return md5(
        concat_ws(SEPARATOR, *[coalesce(part, lit(NULL_MARKER)) for part in key_parts])
    )


def _find_buckets_for_pass(
    key_stats: DataFrame, depth: int, leaf_keys: int
) -> DataFrame:
    """Return this pass's mismatched buckets that are top-level or whose parent exceeds ``leaf_keys`` keys."""
    prefix_length = explode(sequence(lit(depth - _DIGITS_PER_PASS + 1), lit(depth)))
    buckets = (
        key_stats.withColumn("digits", prefix_length)
        .groupBy("digits", left("address", "digits").alias("bucket"))
        .agg(
            F.sum("source_rows").alias("source_rows"),
            F.sum("target_rows").alias("target_rows"),
            bool_or("differs").alias("differs"),
            count("*").alias("keys"),
        )
    )
    parent_window = Window.partitionBy(left("bucket", col("digits") - 1))
    is_parent_split = (col("digits") == 1) | (
        F.sum("keys").over(parent_window) > leaf_keys
    )
    is_leaf = (col("keys") <= leaf_keys) | (col("digits") == _KEY_HASH_DIGITS)
    mismatched_buckets = buckets.withColumn("reached", is_parent_split).filter(
        "differs AND reached"
    )
    return mismatched_buckets.select(
        "bucket", "source_rows", "target_rows", is_leaf.alias("is_leaf")
    )
