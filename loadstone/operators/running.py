"""Skew-tolerant window functions: lag, lead and running aggregates per key.

A window partitioned by key sends all rows of a key to one task. ``KeyedScan`` uses such a window
only after checking that there are no hot keys. Otherwise it range-partitions the table into evenly
sized blocks, evaluates the window within each block, and carries per-block partial aggregates
across block boundaries. Both strategies produce the same result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lag,
    last,
    lead,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from loadstone.operators.joins import left_join_lookup
from loadstone.operators.keys import get_shuffle_partitions
from loadstone.sources.scratch import freeze

HOT_KEY_SETTING = "spark.loadstone.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000

_BLOCK = "_block"
_BLOCKS_PER_PARTITION = 4
_PRECEDING_ROWS = (Window.unboundedPreceding, -1)
_ALL_ROWS = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class RunningFunction:
    """A window function that can also be computed block by block.

    Attributes:
        value: The input expression.
        over: Applies the function over an ordered window of rows or per-block partial aggregates.
        summary: Computes a block's partial aggregate from the input and each row's sort key.
        merge: Combines the within-block result with the cross-block result.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summary: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column]


def previous(value: Column) -> RunningFunction:
    """Return the previous row's value (lag). ``value`` must be non-null; wrap nullable values in a struct."""
    return RunningFunction(
        value, lambda column, window: lag(column).over(window), max_by, coalesce
    )


def following(value: Column) -> RunningFunction:
    """Return the next row's value (lead). ``value`` must be non-null."""
    return RunningFunction(
        value, lambda column, window: lead(column).over(window), min_by, coalesce
    )


def last_of_key(value: Column) -> RunningFunction:
    """Return the value from the key's last row. ``value`` must be non-null."""
    return RunningFunction(
        value, _aggregate_over_frame(last, _ALL_ROWS), max_by, _prefer_carried
    )


def last_seen(value: Column) -> RunningFunction:
    """Return the last non-null value among the preceding rows."""
    return RunningFunction(
        value,
        _aggregate_over_frame(
            lambda column: last(column, ignorenulls=True), _PRECEDING_ROWS
        ),
        lambda column, sort_key: max_by(column, when(column.isNotNull(), sort_key)),
        coalesce,
    )


def greatest_before(value: Column) -> RunningFunction:
    """Return the running maximum over the preceding rows."""
    return RunningFunction(
        value,
        _aggregate_over_frame(F.max, _PRECEDING_ROWS),
        lambda column, _: F.max(column),
        greatest,
    )


def sum_before(value: Column) -> RunningFunction:
    """Return the running sum over the preceding rows, or null if they have no non-null values."""
    return RunningFunction(
        value,
        _aggregate_over_frame(F.sum, _PRECEDING_ROWS),
        lambda column, _: F.sum(column),
        lambda within, carried: coalesce(within + carried, within, carried),
    )


def sum_of_key(value: Column) -> RunningFunction:
    """Return the sum over all rows with the same key."""
    return RunningFunction(
        value,
        _aggregate_over_frame(F.sum, _ALL_ROWS),
        lambda column, _: F.sum(column),
        _prefer_carried,
    )


def _aggregate_over_frame(
    aggregate: Callable, frame: tuple[int, int]
) -> Callable[[Column, WindowSpec], Column]:
    return lambda column, window: aggregate(column).over(window.rowsBetween(*frame))


def _prefer_carried(within: Column, carried: Column) -> Column:
    return coalesce(carried, within)


@dataclass(frozen=True)
class KeyedScan:
    """Computes ``RunningFunction`` columns per key. Null keys form their own group.

    Attributes:
        keys: The columns to partition by.
        split: Whether to split keys into blocks to mitigate skew.
    """

    keys: Sequence[str]
    split: bool

    @classmethod
    def sized_for(cls, rows: DataFrame, keys: Sequence[str]) -> KeyedScan:
        """Measure key skew once and return a scan reusable for ``rows`` and DataFrames derived from it.

        A key is hot if its row count exceeds both the average shuffle partition size and
        ``spark.loadstone.hotKeyRows``.
        """
        key_counts = rows.groupBy(*keys).agg(count("*").alias("_rows"))
        max_key_rows, total_rows = (
            n or 0 for n in key_counts.agg(F.max("_rows"), F.sum("_rows")).first()
        )
        hot_key_threshold = int(
            rows.sparkSession.conf.get(HOT_KEY_SETTING, str(DEFAULT_HOT_KEY_ROWS))
        )
        return cls(
            keys,
            max_key_rows
            > max(hot_key_threshold, total_rows / get_shuffle_partitions(rows)),
        )

    def add(
        self, rows: DataFrame, order: Sequence[str], **columns: RunningFunction
    ) -> DataFrame:
        """Add the window columns using a single sort. ``order`` must be unique within each key."""
        if not self.split:
            key_window = Window.partitionBy(*self.keys).orderBy(*order)
            return rows.withColumns(
                {
                    name: func.over(func.value, key_window)
                    for name, func in columns.items()
                }
            )

        blocks = self._cut(rows, order)
        # Safe to broadcast: at most two rows per block, as only its first and last keys can cross a boundary.
        carried = broadcast(self._carried(blocks, order, columns))
        block_window = Window.partitionBy(*self.keys, _BLOCK).orderBy(*order)
        within = blocks.withColumns(
            {
                name: func.over(func.value, block_window)
                for name, func in columns.items()
            }
        )
        merged_columns = {
            name: func.merge(col(name), col("_carried")[name])
            for name, func in columns.items()
        }
        joined = left_join_lookup(
            within, carried, [*self.keys, _BLOCK], "_carried", nulls_match=True
        )
        return joined.withColumns(merged_columns).drop(_BLOCK, "_carried")

    def _cut(self, rows: DataFrame, order: Sequence[str]) -> DataFrame:
        """Range-partition rows into numbered blocks, materialized because range bounds are nondeterministic."""
        num_blocks = get_shuffle_partitions(rows) * _BLOCKS_PER_PARTITION
        repartitioned = rows.repartitionByRange(num_blocks, *self.keys, *order)
        return freeze(repartitioned.withColumn(_BLOCK, spark_partition_id()))

    def _carried(
        self,
        blocks: DataFrame,
        order: Sequence[str],
        columns: dict[str, RunningFunction],
    ) -> DataFrame:
        """Compute the cross-block results for the first and last key of each block."""
        key = struct(*self.keys)
        block_bounds = blocks.groupBy(_BLOCK).agg(
            F.min(key).alias("_first"), F.max(key).alias("_last")
        )
        boundary_rows = blocks.join(broadcast(block_bounds), _BLOCK).filter(
            key.isin(col("_first"), col("_last"))
        )
        partial_aggregates = boundary_rows.groupBy(*self.keys, _BLOCK).agg(
            *[
                func.summary(func.value, struct(*order)).alias(name)
                for name, func in columns.items()
            ]
        )
        key_window = Window.partitionBy(*self.keys).orderBy(_BLOCK)
        return partial_aggregates.withColumns(
            {name: func.over(col(name), key_window) for name, func in columns.items()}
        )
