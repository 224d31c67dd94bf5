"""Query, validate and transform the version history of an SCD Type 2 dimension."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    explode,
    expr,
    greatest,
    inline,
    lead,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    when,
    zeroifnull,
)

from loadstone.functions.columns import all_of, matches_struct, exclude_names
from loadstone.functions.times import MICROSECOND, date_literal, timestamp_literal
from loadstone.operators.keys import get_latest_per_key
from loadstone.operators.running import (
    KeyedScan,
    following,
    greatest_before,
    last_seen,
    previous,
)
from loadstone.operators.type2 import ACTION, UPDATED, Dimension

SURVIVING_KEY = "surviving_sk"


def as_of(
    versions: DataFrame,
    dimension: Dimension,
    timestamps: Sequence[datetime],
    as_of_column: str = "as_of_ts",
) -> DataFrame:
    """Return each key's version as of each timestamp in one scan, using the latest if versions overlap."""
    timestamp_array = array(*[timestamp_literal(timestamp) for timestamp in timestamps])
    valid_versions = versions.select(
        explode(F.filter(timestamp_array, dimension.is_valid_at)).alias(as_of_column),
        "*",
    )
    return get_latest_per_key(
        valid_versions, [as_of_column, *dimension.keys], dimension.version_order
    )


def find_interval_issues(versions: DataFrame, dimension: Dimension) -> DataFrame:
    """Check each key's validity intervals and return one row per version and ``finding``.

    Possible findings are 'overlap', 'gap', 'inverted', 'active_with_end' and 'closed_without_end'.
    Overlaps and gaps are checked against the maximum end time of all preceding versions.
    """
    start = col(dimension.valid_from)
    end = dimension.end()
    intervals = versions.select(
        *dimension.keys, *dimension.version_order, dimension.valid_to, dimension.active
    )
    end_bound = struct(end.isNull().alias("endless"), end.alias("end"))
    scan = KeyedScan.sized_for(intervals, dimension.keys)
    windowed = scan.add(
        intervals, dimension.version_order, _reach=greatest_before(end_bound)
    )
    rules = {
        "overlap": col("_reach.endless") | (start < col("_reach.end")),
        "gap": start > col("_reach.end"),
        "inverted": end < start,
        "active_with_end": dimension.is_active() & end.isNotNull(),
        "closed_without_end": ~dimension.is_active() & end.isNull(),
    }
    findings = array_compact(
        array(*[when(condition, name) for name, condition in rules.items()])
    )
    return windowed.select(
        dimension.surrogate_key, *dimension.keys, explode(findings).alias("finding")
    )


def repair_intervals(versions: DataFrame, dimension: Dimension) -> DataFrame:
    """Fix overlapping and inverted intervals, marking changed versions 'updated' in ``load_action``.

    A version that is open, inverted or overlaps the next one is closed at the next version's start.
    If a key's last version is inverted, it becomes zero-length. Gaps are preserved. The active flag
    is recomputed from the repaired end time.
    """
    start = col(dimension.valid_from)
    end = dimension.end()
    next_start = col("_next")[dimension.valid_from]
    scan = KeyedScan.sized_for(versions, dimension.keys)
    windowed = scan.add(
        versions, dimension.version_order, _next=following(struct(dimension.valid_from))
    )
    repaired_end = when(end < start, coalesce(next_start, start)).otherwise(
        least(end, next_start)
    )
    repaired_columns = dimension.ending_at(repaired_end)
    is_unchanged = all_of(
        col(name).eqNullSafe(value) for name, value in repaired_columns.items()
    )
    return windowed.withColumns(
        {**repaired_columns, ACTION: when(~is_unchanged, UPDATED)}
    ).drop("_next")


def with_surviving_key(
    versions: DataFrame, dimension: Dimension, tracked_columns: Sequence[str]
) -> DataFrame:
    """Add ``surviving_sk``, the surrogate key of the first version in each chain.

    A chain is a run of contiguous versions with equal ``tracked_columns`` (gaps and islands). A gap,
    an overlap or an open-ended version ends the chain.
    """
    scan = KeyedScan.sized_for(versions, dimension.keys)
    is_contiguous = col("_previous")[dimension.valid_to] == col(dimension.valid_from)
    continues_chain = matches_struct(
        tracked_columns, col("_previous")
    ) & is_contiguous.eqNullSafe(True)
    previous_version = previous(struct(dimension.valid_to, *tracked_columns))
    flagged = scan.add(
        versions, dimension.version_order, _previous=previous_version
    ).select(
        *versions.columns,
        when(~continues_chain, col(dimension.surrogate_key)).alias("_head"),
    )
    chained_versions = scan.add(
        flagged, dimension.version_order, _earlier=last_seen(col("_head"))
    )
    return chained_versions.select(
        *versions.columns, coalesce("_head", "_earlier").alias(SURVIVING_KEY)
    )


def merge_version_chains(
    chained_versions: DataFrame, dimension: Dimension
) -> DataFrame:
    """Merge versions into one row per ``surviving_sk``, with its ``version_count``.

    The active flag and end time come from the chain's last version, and all other columns from its first.
    """
    columns = exclude_names(chained_versions.columns, [SURVIVING_KEY])
    end_columns = [dimension.active, dimension.valid_to]
    sort_key = struct(*dimension.version_order)
    merged = chained_versions.groupBy(*dimension.keys, SURVIVING_KEY).agg(
        min_by(struct(*exclude_names(columns, end_columns)), sort_key).alias("_first"),
        max_by(struct(*end_columns), sort_key).alias("_last"),
        count("*").alias("version_count"),
    )
    return merged.select("_first.*", "_last.*", "version_count").select(
        *columns, "version_count"
    )


def roll_back(
    versions: DataFrame, dimension: Dimension, cutoff_ts: datetime
) -> DataFrame:
    """Roll back all loads at or after ``cutoff_ts``.

    Versions inserted by those loads are removed. Versions they closed are reopened and marked
    'updated' in ``load_action``.
    """
    cutoff = timestamp_literal(cutoff_ts)
    should_reopen = dimension.end() >= cutoff
    reopened_columns = {
        name: when(should_reopen, value).otherwise(col(name))
        for name, value in dimension.ending_at(timestamp_literal(None)).items()
    }
    start = col(dimension.valid_from)
    retained_versions = versions.filter(start.isNull() | (start < cutoff))
    return retained_versions.withColumns(
        {**reopened_columns, ACTION: when(should_reopen, UPDATED)}
    )


def compute_daily_totals(
    versions: DataFrame,
    dimension: Dimension,
    group_columns: Sequence[str],
    measure_column: str,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Return ``version_count`` and ``total`` for versions valid at midnight, per ``as_of_date`` and group.

    Each version emits a positive delta on its first day and a negative delta the day after its last.
    It therefore produces two rows regardless of its duration, and the running sum processes at most
    one row per group and day.
    """
    exclusive_end = date_add(date_literal(end_date), 1)
    effective_date = greatest(
        _ceil_to_date(col(dimension.valid_from)), date_literal(start_date)
    )
    expiry_date = least(_ceil_to_date(dimension.end()), exclusive_end)
    deltas = array(
        struct(effective_date.alias("_day"), lit(1).alias("_sign")),
        struct(expiry_date.alias("_day"), lit(-1).alias("_sign")),
    )
    amount = zeroifnull(col(measure_column))
    daily_deltas = (
        versions.filter(
            col(dimension.valid_from).isNotNull() & (effective_date < expiry_date)
        )
        .select(*group_columns, amount.alias("_amount"), inline(deltas))
        .groupBy(*group_columns, "_day")
        .agg(
            F.sum("_sign").alias("_count"),
            F.sum(col("_amount") * col("_sign")).alias("_sum"),
        )
    )
    group_window = Window.partitionBy(*group_columns).orderBy("_day")
    running_totals = daily_deltas.select(
        *group_columns,
        "_day",
        date_sub(lead("_day").over(group_window), 1).alias("_through"),
        F.sum("_count").over(group_window).alias("version_count"),
        F.sum("_sum").over(group_window).alias("total"),
    )
    as_of_date = explode(sequence("_day", "_through")).alias("as_of_date")
    return running_totals.filter("version_count > 0").select(
        as_of_date, *group_columns, "version_count", "total"
    )


def _ceil_to_date(timestamp: Column) -> Column:
    """Round a timestamp up to a date. A timestamp at exactly midnight keeps its date."""
    return date_add((timestamp - expr(MICROSECOND)).cast("date"), 1)
