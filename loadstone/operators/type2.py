"""SCD type 2 and type 6 dimensions: one row for each version of a key.

Keys and tracked columns are compared directly with null-safe equality, not through hashes.
Validity intervals are half-open: the start is inclusive and the end is exclusive.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count_if, lit, nullif, struct, when

from loadstone.functions.columns import matches_struct, exclude_names
from loadstone.functions.hashing import row_hash
from loadstone.functions.times import timestamp_literal
from loadstone.operators.joins import left_join_lookup, unmatched
from loadstone.operators.keys import get_max_surrogate_key, with_surrogate_key
from loadstone.operators.running import KeyedScan, last_of_key, previous
from loadstone.operators.stamps import HASH_KEY
from loadstone.operators.type1 import align_to_schema

ACTIVE, CLOSED = "Y", "N"

# Column that records the action a load applied to each row; null for unchanged rows.
ACTION = "load_action"
INSERTED = "inserted"
UPDATED = "updated"
DELETED = "deleted"

TRACKING_RULES = ("ALL", "EXCEPT", "ONLY")


@dataclass(frozen=True)
class Dimension:
    """The key and control columns of an SCD type 2 table.

    Attributes:
        keys: The natural key columns.
        surrogate_key: The numeric column that uniquely identifies a version in the table.
        active: The flag that is 'Y' on a key's current version and 'N' on the others.
        valid_from: The start timestamp column (inclusive).
        valid_to: The end timestamp column (exclusive).
        hash_column: The row hash column for new versions, or None to skip hashing.
        open_end: The sentinel end timestamp of open versions, for tables that use one instead of null.
    """

    keys: Sequence[str]
    surrogate_key: str
    active: str = "active_ind"
    valid_from: str = "valid_from_ts"
    valid_to: str = "valid_to_ts"
    hash_column: str | None = HASH_KEY
    open_end: datetime | None = None

    @property
    def control_columns(self) -> list[str]:
        """The columns populated by the load rather than the source."""
        names = [
            self.surrogate_key,
            self.active,
            self.valid_from,
            self.valid_to,
            self.hash_column,
        ]
        return [name for name in names if name]

    @property
    def version_order(self) -> list[str]:
        """The sort columns for a key's versions. If versions overlap, the later one takes precedence."""
        return [self.valid_from, self.surrogate_key]

    def is_active(self) -> Column:
        """Return whether a row is flagged as current; never null."""
        return col(self.active).eqNullSafe(ACTIVE)

    def end(self) -> Column:
        """Return a version's end timestamp, or null if it is open."""
        end_ts = col(self.valid_to)
        return (
            nullif(end_ts, timestamp_literal(self.open_end))
            if self.open_end
            else end_ts
        )

    def is_valid_at(self, as_of: Column) -> Column:
        """Return whether a version's validity interval contains ``as_of``, ignoring the active flag."""
        return (col(self.valid_from) <= as_of) & (
            self.end().isNull() | (as_of < self.end())
        )

    def ending_at(self, end_ts: Column) -> dict[str, Column]:
        """Return column updates that close a version at ``end_ts``, or leave it open if that is null."""
        return {
            self.active: when(end_ts.isNull(), ACTIVE).otherwise(CLOSED),
            self.valid_to: coalesce(end_ts, timestamp_literal(self.open_end)),
        }

    def with_hash(self, df: DataFrame, business_columns: Sequence[str]) -> DataFrame:
        """Add a row hash of the business columns, if a hash column is configured."""
        if not self.hash_column:
            return df
        return df.withColumn(self.hash_column, row_hash(df.schema, business_columns))


def resolve_tracked_columns(
    columns: Sequence[str],
    dimension: Dimension,
    rule: str = "ALL",
    rule_columns: Sequence[str] = (),
) -> list[str]:
    """Return the columns tracked for changes: 'ALL', all 'EXCEPT' ``rule_columns``, or 'ONLY' those."""
    value_columns = exclude_names(
        columns, [*dimension.keys, *dimension.control_columns]
    )
    rule = str(rule).upper()
    if rule not in TRACKING_RULES:
        raise ValueError(
            f"the tracking rule must be one of {TRACKING_RULES}, not {rule!r}"
        )
    if rule == "ALL":
        return value_columns
    if not rule_columns:
        raise ValueError(f"the tracking rule {rule} needs a list of columns")
    if unknown := exclude_names(rule_columns, columns):
        raise ValueError(f"cannot track unknown columns {unknown}")
    unlisted_columns = exclude_names(value_columns, rule_columns)
    return (
        unlisted_columns
        if rule == "EXCEPT"
        else exclude_names(value_columns, unlisted_columns)
    )


def action_counts() -> dict[str, Column]:
    """Return aggregate expressions that count rows per load action."""
    return {
        action: count_if(col(ACTION) == action)
        for action in (INSERTED, UPDATED, DELETED)
    }


def close_versions(
    versions: DataFrame,
    batch: DataFrame,
    dimension: Dimension,
    tracked_columns: Sequence[str],
    load_ts: datetime,
    *,
    close_missing: bool,
) -> DataFrame:
    """Close the active versions superseded by the batch, and mark them in ``load_action``.

    A version that differs from its key's batch row is 'updated'. With ``close_missing``, one whose
    key is not in the batch is 'deleted'. Closed versions bypass the join. The batch must have one
    row per key.
    """
    incoming = col("_incoming")
    incoming_df = batch.select(*dimension.keys, *tracked_columns)
    active_df = versions.filter(dimension.is_active())
    action = when(
        incoming.isNull(), lit(DELETED if close_missing else None).cast("string")
    )
    action = action.when(~matches_struct(tracked_columns, incoming), UPDATED)
    close_updates = {
        name: when(col(ACTION).isNotNull(), value).otherwise(col(name))
        for name, value in dimension.ending_at(timestamp_literal(load_ts)).items()
    }
    updated_df = (
        left_join_lookup(
            active_df, incoming_df, dimension.keys, "_incoming", nulls_match=True
        )
        .select(*versions.columns, action.alias(ACTION))
        .withColumns(close_updates)
    )
    return updated_df.unionByName(
        versions.filter(~dimension.is_active()), allowMissingColumns=True
    )


def open_versions(
    df: DataFrame, dimension: Dimension, start_ts: Column, max_key: int
) -> DataFrame:
    """Create active versions with surrogate keys after ``max_key``. Requires one row per key."""
    business_columns = exclude_names(df.columns, dimension.control_columns)
    keyed_df = with_surrogate_key(df, dimension.surrogate_key, dimension.keys, max_key)
    return dimension.with_hash(keyed_df, business_columns).withColumns(
        {
            dimension.valid_from: start_ts,
            **dimension.ending_at(timestamp_literal(None)),
            ACTION: lit(INSERTED),
        }
    )


def find_rows_without_active_version(
    versions: DataFrame, batch: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return the batch rows whose key has no active version.

    After ``close_versions``, these are the new, changed and returning keys.
    """
    return unmatched(
        batch, versions.filter(dimension.is_active()), dimension.keys, nulls_match=True
    )


def apply_batch(
    versions: DataFrame,
    batch: DataFrame,
    dimension: Dimension,
    load_ts: datetime,
    *,
    close_missing: bool = False,
    tracked: Sequence[str] | None = None,
) -> DataFrame:
    """Merge a batch and return the full dimension with ``load_action``, for the caller to write."""
    if tracked is None:
        tracked = resolve_tracked_columns(versions.columns, dimension)
    batch = align_to_schema(batch, versions.drop(*dimension.control_columns).schema)
    existing_df = close_versions(
        versions, batch, dimension, tracked, load_ts, close_missing=close_missing
    )
    max_key = get_max_surrogate_key(versions, dimension.surrogate_key)
    inserts_df = find_rows_without_active_version(existing_df, batch, dimension)
    return existing_df.unionByName(
        open_versions(inserts_df, dimension, timestamp_literal(load_ts), max_key)
    )


def build_change_plan(
    versions: DataFrame,
    batch: DataFrame,
    dimension: Dimension,
    tracked_columns: Sequence[str],
) -> DataFrame:
    """Preview a full load, returning ``action``, ``rows_closed`` and ``rows_inserted`` per key.

    The action is 'new', 'returning', 'missing', 'changed' or 'unchanged'. Keys that are neither
    in the batch nor active are excluded.
    """
    keys = dimension.keys
    active_df = versions.filter(dimension.is_active())
    joined_df = left_join_lookup(
        active_df,
        batch.select(*keys, *tracked_columns),
        keys,
        "_incoming",
        nulls_match=True,
    )
    match_status = when(
        matches_struct(tracked_columns, col("_incoming")), "kept"
    ).otherwise("stale")
    status_df = (
        joined_df.select(*keys, match_status.alias("_seen"))
        .union(versions.filter(~dimension.is_active()).select(*keys, lit("closed")))
        .union(batch.select(*keys, lit("batch")))
    )
    unchanged_count, stale_count, closed_count, batch_count = (
        count_if(col("_seen") == status)
        for status in ("kept", "stale", "closed", "batch")
    )
    action = (
        when(batch_count == 0, when(stale_count > 0, "missing"))
        .when(stale_count > 0, "changed")
        .when(unchanged_count > 0, "unchanged")
        .when(closed_count > 0, "returning")
        .otherwise("new")
    )
    plan_df = status_df.groupBy(*keys).agg(
        action.alias("action"),
        stale_count.alias("rows_closed"),
        ((batch_count > 0) & (unchanged_count == 0))
        .cast("bigint")
        .alias("rows_inserted"),
    )
    return plan_df.filter(col("action").isNotNull())


def type6_columns(column: str) -> tuple[str, str]:
    """Return the SCD type 6 column names for a column's current and previous values."""
    return f"current_{column}", f"previous_{column}"


def with_current_and_previous(
    versions: DataFrame,
    dimension: Dimension,
    columns: Sequence[str],
    scan: KeyedScan | None = None,
) -> DataFrame:
    """Add SCD type 6 columns holding the key's latest value and the preceding version's value."""
    scan = scan or KeyedScan.sized_for(versions, dimension.keys)
    values = struct(*columns)
    order_by = dimension.version_order
    scanned_df = scan.add(
        versions, order_by, _last=last_of_key(values), _previous=previous(values)
    )
    derived_columns = {
        name: col(source)[column]
        for column in columns
        for name, source in zip(
            type6_columns(column), ("_last", "_previous"), strict=True
        )
    }
    return scanned_df.withColumns(derived_columns).drop("_last", "_previous")
