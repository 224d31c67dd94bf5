"""Low-cost estimates to run before a load. Each shuffles small aggregates instead of raw rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    when,
    zeroifnull,
)

from loadstone.functions.columns import all_not_null
from loadstone.functions.hashing import row_digest
from loadstone.operators.integrity import orphans
from loadstone.sources.scratch import freeze, create_local_dataframe

# Log2 of the sketch sizes. Standard errors are about 0.8% (HLL) and 0.006 (Theta Jaccard similarity).
DISTINCT_SKETCH_BITS = 14
OVERLAP_SKETCH_BITS = 13
QUANTILE_ACCURACY = 5_000


def estimate_distinct_counts(
    df: DataFrame, group_column: str, column_sets: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return exact ``row_count`` and approximate distinct counts per group and overall (``is_total``).

    ``column_sets`` maps each output column to the input columns whose distinct combinations it
    counts, ignoring combinations that contain a null. The total is computed by merging the
    per-group HLL sketches, so the table is scanned once.
    """
    sketches = [
        hll_sketch_agg(
            when(all_not_null(columns), row_digest(df.schema, columns)),
            DISTINCT_SKETCH_BITS,
        ).alias(name)
        for name, columns in column_sets.items()
    ]
    group_sketches = df.groupBy(group_column).agg(
        count("*").alias("row_count"), *sketches
    )
    total_sketches = group_sketches.agg(
        zeroifnull(F.sum("row_count")).alias("row_count"),
        *[hll_union_agg(name).alias(name) for name in column_sets],
    )
    combined = group_sketches.withColumn("is_total", lit(False)).unionByName(
        total_sketches.withColumn("is_total", lit(True)), allowMissingColumns=True
    )
    return combined.withColumns(
        {name: hll_sketch_estimate(name) for name in column_sets}
    )


def estimate_successive_overlap(
    df: DataFrame, date_column: str, column_sets: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Estimate the Jaccard similarity between each date and its ``previous_date``.

    ``column_sets`` maps each output column to the input columns whose distinct values are compared.
    The table is scanned once to build a fixed-size Theta sketch per date and output column.
    """
    sketches = [
        theta_sketch_agg(row_digest(df.schema, columns), OVERLAP_SKETCH_BITS).alias(
            name
        )
        for name, columns in column_sets.items()
    ]
    date_sketches = freeze(
        df.filter(col(date_column).isNotNull()).groupBy(date_column).agg(*sketches)
    )
    dates = sorted(day for (day,) in date_sketches.select(date_column).collect())
    date_pairs = create_local_dataframe(
        df.sparkSession, pairwise(dates), f"previous_date date, {date_column} date"
    )
    previous = col("_previous")

    def estimate_jaccard(name: str) -> Column:
        union = theta_union(name, previous[name], OVERLAP_SKETCH_BITS)
        # Intersect with the union so both estimates use the same sample and their errors cancel.
        intersection = theta_intersection(
            theta_intersection(name, previous[name]), union
        )
        return (
            theta_sketch_estimate(intersection) / theta_sketch_estimate(union)
        ).alias(name)

    previous_sketches = date_sketches.select(
        col(date_column).alias("previous_date"), struct("*").alias("_previous")
    )
    joined = date_pairs.join(date_sketches, date_column).join(
        previous_sketches, "previous_date"
    )
    return joined.select(
        date_column, "previous_date", *map(estimate_jaccard, column_sets)
    )


def estimate_quantiles(
    df: DataFrame, group_column: str, value: Column, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return each group's non-null ``row_count`` and approximate quantiles (0.02% rank error)."""
    estimates = percentile_approx(value, list(quantiles.values()), QUANTILE_ACCURACY)
    return df.groupBy(group_column).agg(
        count(value).alias("row_count"),
        *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
    )


def find_orphan_keys(
    child: DataFrame, parent: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return child keys missing from the parent, with their ``row_count``.

    Keys containing a null are ignored. Both tables are pre-aggregated by key before the shuffle,
    which makes an exact check cheap enough.
    """
    key_counts = (
        child.filter(all_not_null(keys))
        .groupBy(*keys)
        .agg(count("*").alias("row_count"))
    )
    return orphans(key_counts, parent, keys)
