"""DataFrame helpers shared by the corpus operators. None of them runs Python on executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import copy_context
from functools import partial, wraps

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    transform,
    zip_with,
)

from loadstone.functions.columns import all_of
from loadstone.sources.scratch import freeze, scratch_scope

# A word is a maximal run of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"

# By default Spark keeps shuffle files until garbage collection, so a multi-step pipeline would need disk
# space for all its shuffles at once. Small Arrow batches limit buffer sizes in both the JVM and Python.
_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

# monotonically_increasing_id() stores the row number in this many low bits and the partition ID above them.
_ROW_BITS = 33


def column(name: str) -> Column:
    """Reference a column by its literal name, quoting any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def text_or_empty(name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(column(name).cast("string"), lit(""))


def packed(names: Sequence[str]) -> Column:
    """Pack the given columns into a ``row`` struct to avoid name collisions with intermediate columns."""
    fields = [column(name).alias(f"c{index}") for index, name in enumerate(names)]
    return struct(*(fields or [lit(0)])).alias("row")


def unpack_columns(
    rows: DataFrame, names: Sequence[str], added: Sequence[str]
) -> DataFrame:
    """Reverse ``packed``. The ``added`` columns are appended, or replace columns of the same name."""
    unpacked_cols = {
        name.lower(): col(f"row.c{index}").alias(name)
        for index, name in enumerate(names)
    }
    return rows.select(*(unpacked_cols | {name: col(name) for name in added}).values())


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if a lambda in the body references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared scratch directory and have Spark clean up its shuffle files."""
    conf = rows.sparkSession.conf
    original_settings = {name: conf.get(name) for name in _STEP_SETTINGS}
    try:
        for name, value in _STEP_SETTINGS.items():
            conf.set(name, value)
        return freeze(rows)
    finally:
        for name, value in original_settings.items():
            conf.set(name, value)


@contextmanager
def working_tables() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the tables materialized within this context on exit.

    Yields a ``materialize`` function for results that must outlive the context.
    """
    outer_context = copy_context()
    with scratch_scope():
        yield partial(outer_context.run, materialize)


def keeps_only_result(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a step to materialize its result and then delete its intermediate tables."""

    @wraps(step)
    def wrapper(*args, **kwargs) -> DataFrame:
        with working_tables() as materialize_result:
            return materialize_result(step(*args, **kwargs))

    return wrapper


def skew_aware_join(
    rows: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe join that lets adaptive query execution (AQE) split skewed partitions.

    Spark splits a skewed join only if both sides come directly from a shuffle. A null-safe join
    never reuses the partitioning of an aggregation, so this holds even when ``right_df`` is aggregated.
    """
    key_aliases = {key: f"_other_{key}" for key in keys}
    join_condition = all_of(
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    )
    return rows.join(
        right_df.withColumnsRenamed(key_aliases), join_condition, how
    ).drop(*key_aliases.values())


def with_exclusive_prefix_sum(
    rows: DataFrame,
    name: str,
    value: Column,
    keys: Sequence[str],
    block_col: str,
    order: Sequence[str],
) -> DataFrame:
    """Add the sum of ``value`` over preceding rows with the same keys, ordered by ``block_col`` and ``order``.

    Each window partition holds either one block's rows or one total per block, never all rows of a key.
    """
    block_totals = rows.groupBy(*keys, block_col).agg(F.sum(value).alias("_total"))
    block_offset = F.sum("_total").over(
        Window.partitionBy(*keys).orderBy(block_col)
    ) - col("_total")
    block_window = (
        Window.partitionBy(*keys, block_col)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    joined_df = skew_aware_join(
        rows,
        block_totals.select(*keys, block_col, block_offset.alias("_base")),
        [*keys, block_col],
    )
    return joined_df.withColumn(
        name, col("_base") + F.sum(value).over(block_window) - value
    ).drop("_base")


def with_global_rank(rows: DataFrame, order: str) -> DataFrame:
    """Add a consecutive ``rank`` ordered by a unique column, and the sorted partition's ID as ``block``."""
    sorted_df = materialize(
        rows.orderBy(order).withColumn("rank", monotonically_increasing_id())
    )
    sorted_df = sorted_df.withColumn("block", shiftright("rank", _ROW_BITS))
    block_counts = sorted_df.groupBy("block").count()
    block_offset = F.sum("count").over(Window.orderBy("block")) - col("count")
    rank_shifts = block_counts.select(
        "block", (block_offset - shiftleft("block", _ROW_BITS)).alias("_shift")
    )
    return (
        sorted_df.join(rank_shifts, "block")
        .withColumn("rank", col("rank") + col("_shift"))
        .drop("_shift")
    )


def merge_spans(spans: DataFrame, key: str) -> DataFrame:
    """Merge overlapping or adjacent ``[start, end)`` intervals into one sorted ``spans`` array per key."""
    bounds = spans.groupBy(key).agg(
        sort_array(collect_list("start")).alias("starts"),
        sort_array(collect_list("end")).alias("ends"),
    )
    # With starts and ends sorted independently, there is a gap wherever a start exceeds the previous end.
    merged_starts = "filter(starts, (at, i) -> i = 0 OR at > ends[i - 1])"
    merged_ends = "filter(ends, (at, i) -> i = size(ends) - 1 OR at < starts[i + 1])"
    merged_spans = f"zip_with({merged_starts}, {merged_ends}, (s, e) -> named_struct('start', s, 'end', e))"
    return bounds.select(key, expr(merged_spans).alias("spans"))


def map_span_gaps(
    spans: Column, length: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Return an array of ``func(start, length)`` for each gap around the sorted spans. Starts are 1-based."""
    starts = concat(array(lit(0)), spans["end"])
    ends = concat(spans["start"], array(length))
    return zip_with(starts, ends, lambda start, end: func(start + 1, end - start))


def total_span_length(spans: Column) -> Column:
    """Return the total length of non-overlapping spans."""
    return aggregate(
        spans,
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
