"""Loads that build, roll back, repair or compact slowly changing dimension (SCD) history."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, zeroifnull

from loadstone.audit import Counts
from loadstone.functions.columns import intersect_names, cast_to_schema, exclude_names
from loadstone.operators import backfill, timeline
from loadstone.operators.backfill import EXTRACT_NO, ExtractArchive
from loadstone.operators.joins import left_join_lookup, semi_join
from loadstone.operators.keys import with_surrogate_key
from loadstone.operators.type2 import ACTION, UPDATED, Dimension, action_counts
from loadstone.operators.type3 import Type3Dimension
from loadstone.plans.base import (
    Load,
    QueryLoad,
    LoadContext,
    enforce_checks,
    unique_keys,
)
from loadstone.plans.housekeeping import remove_all, remove_keys
from loadstone.plans.preflight import Preflight
from loadstone.plans.progress import reset_batch_progress
from loadstone.plans.type2 import (
    DimensionLoad,
    build_active_rows_check,
    loaded_through,
    reserve_surrogate_keys,
    set_watermark,
)
from loadstone.sources.scratch import freeze
from loadstone.sources.tables import REJECTS, TableTransaction

CHANGES = "changes"
KEY_MAP = "key_map"
REPAIRS = "repairs"


@dataclass(frozen=True, kw_only=True)
class Type2Backfill(DimensionLoad):
    """Rebuild an SCD type 2 dimension from archived extracts, as if each were applied as a full load.

    Nightly loads can continue from the result.

    Attributes:
        date_column: The column holding each row's extract date.
        order: Sort columns for deduplication. The last row per key in each extract is kept.
    """

    date_column: str
    order: Sequence[str]

    def inspect(self, batch: DataFrame | None, preflight: Preflight) -> None:
        super().inspect(batch, preflight)
        preflight.lists(order=self.order)
        preflight.source_has(batch, [self.date_column, *self.order])
        if preflight.target is not None:
            preflight.source_has(batch, self._business_schema(preflight.target).names)

    def write(self, batch: DataFrame, context: LoadContext) -> Counts:
        txn = context.draft
        dimension = self.dimension
        keys = self.dimension.keys
        columns = self._business_schema(txn.schema).names
        tracked_columns = self._tracked(txn.schema)
        archive_df = cast_to_schema(batch, txn.schema)
        extracts = ExtractArchive.from_archive(
            archive_df, keys, columns, self.date_column, self.order
        )
        versions_df = freeze(
            backfill.build_type2_from_extracts(extracts, dimension, tracked_columns)
        )
        keyed_df = with_surrogate_key(
            versions_df, dimension.surrogate_key, keys, wave=EXTRACT_NO
        )

        deleted = remove_all(txn)
        write_result = txn.append(keyed_df, spans_slices=False)
        active_df = write_result.rows.filter(dimension.is_active())
        enforce_checks(
            build_active_rows_check(
                extracts.last(), active_df, [*keys, *tracked_columns], both_ways=True
            )
        )
        latest_date = max(extracts.dates, default=None)
        set_watermark(txn, latest_date and datetime.combine(latest_date, time.min))
        return Counts(inserted=write_result.count, deleted=deleted)


@dataclass(frozen=True, kw_only=True)
class Type3Backfill(QueryLoad):
    """Rebuild an SCD type 3 table from archived extracts, as if each were loaded in order.

    Attributes:
        dimension: The target's key, history and control columns.
        date_column: The column holding each row's extract date.
        order: Sort columns for deduplication. The last row per key in each extract is kept.
    """

    dimension: Type3Dimension
    date_column: str
    order: Sequence[str]

    def inspect(self, batch: DataFrame | None, preflight: Preflight) -> None:
        compared_columns = [*self.dimension.keys, *self.dimension.tracked]
        preflight.lists(
            keys=self.dimension.keys, history=self.dimension.tracked, order=self.order
        )
        preflight.target_has([*compared_columns, *self.dimension.control_columns])
        preflight.source_has(batch, [*compared_columns, self.date_column, *self.order])

    def write(self, batch: DataFrame, context: LoadContext) -> Counts:
        txn, dimension = context.draft, self.dimension
        columns = exclude_names(
            intersect_names(txn.schema.names, batch.columns), dimension.control_columns
        )
        archive_df = cast_to_schema(batch, txn.schema)
        extracts = ExtractArchive.from_archive(
            archive_df, dimension.keys, columns, self.date_column, self.order
        )
        deleted = remove_all(txn)
        write_result = txn.append(
            backfill.build_type3_from_extracts(extracts, dimension)
        )
        latest_date = max(extracts.dates, default=None)
        set_watermark(txn, latest_date and datetime.combine(latest_date, time.min))
        return Counts(inserted=write_result.count, deleted=deleted)


@dataclass(frozen=True, kw_only=True)
class ChangeHistoryLoad(QueryLoad):
    """Merge changes into SCD type 2 history using event time instead of load time.

    The batch is appended to the target's ``changes`` section, from which the history of its keys is
    rebuilt. Late-arriving changes are therefore ordered correctly regardless of batch order. If the
    target has the surrogate key column, a version keeps its key while its start time and values are
    unchanged. Replaced versions count as deleted. Changes with a null timestamp go to ``rejects``.

    Attributes:
        dimension: The target's key and control columns.
        changed_at: The change timestamp column.
        order: Sort columns for deduplication. The last change per key and timestamp is kept.
        change_log: An existing table of prior changes to use instead of the ``changes`` section.
    """

    dimension: Dimension
    changed_at: str
    order: Sequence[str]
    change_log: str | None = None

    def inspect(self, batch: DataFrame | None, preflight: Preflight) -> None:
        dimension = self.dimension
        preflight.lists(keys=dimension.keys, order=self.order)
        preflight.target_has(
            [
                *dimension.keys,
                *exclude_names(dimension.control_columns, [dimension.surrogate_key]),
            ]
        )
        business_columns = exclude_names(
            preflight.target.names if preflight.target else [],
            dimension.control_columns,
        )
        preflight.source_has(
            batch, required_columns := [self.changed_at, *self.order, *business_columns]
        )
        if self.change_log:
            preflight.source_has(
                preflight.source(self.change_log), required_columns, self.change_log
            )

    def write(self, batch: DataFrame, context: LoadContext) -> Counts:
        txn, dimension = context.draft, self.dimension
        columns = exclude_names(txn.schema.names, dimension.control_columns)
        has_timestamp = col(self.changed_at).isNotNull()
        txn.append_missing(batch.filter(~has_timestamp), REJECTS)

        def prepare_changes(df: DataFrame) -> DataFrame:
            valid_df = df.filter(has_timestamp).select(
                *columns, *exclude_names([self.changed_at, *self.order], columns)
            )
            return cast_to_schema(valid_df, txn.schema)

        if self.change_log:
            prior_df = prepare_changes(context.warehouse.read(self.change_log))
            new_df = freeze(prepare_changes(batch))
        else:
            prior_df = txn.read(CHANGES) if txn.has(CHANGES) else None
            new_df = txn.append(prepare_changes(batch), CHANGES).rows
        changes_df = new_df
        if prior_df is not None:
            changes_df = new_df.union(
                semi_join(prior_df, new_df, dimension.keys, nulls_match=True)
            )

        versions_df = backfill.build_type2_from_changes(
            changes_df, dimension, columns, self.changed_at, self.order
        )
        if intersect_names([dimension.surrogate_key], txn.schema.names):
            versions_df = self._numbered(versions_df, txn)
        deleted = remove_keys(txn, new_df, dimension.keys, nulls_match=True)
        return Counts(
            inserted=txn.append(versions_df, spans_slices=False).count, deleted=deleted
        )

    def _numbered(self, versions_df: DataFrame, txn: TableTransaction) -> DataFrame:
        dimension = self.dimension
        sk_column = self.dimension.surrogate_key
        version_keys = [*dimension.keys, dimension.valid_from]
        join_keys = [
            *exclude_names(txn.schema.names, dimension.control_columns),
            dimension.valid_from,
        ]
        existing_keys_df = (
            txn.read().groupBy(*join_keys).agg(F.min(sk_column).alias(sk_column))
        )
        joined_df = left_join_lookup(
            versions_df, existing_keys_df, join_keys, "_known", nulls_match=True
        )
        resolved_df = freeze(
            joined_df.select(
                *versions_df.columns, col("_known")[sk_column].alias(sk_column)
            )
        )
        unmatched_df = resolved_df.filter(col(sk_column).isNull()).drop(sk_column)
        new_df = with_surrogate_key(
            unmatched_df,
            sk_column,
            version_keys,
            reserve_surrogate_keys(txn, self.dimension),
        )
        return new_df.unionByName(resolved_df.filter(col(sk_column).isNotNull()))


@dataclass(frozen=True, kw_only=True)
class Rollback(Load):
    """Roll back SCD type 2 loads at or after a cutoff so that they can be rerun.

    Reopened versions count as updated and removed versions as deleted.

    Attributes:
        dimension: The target's key and control columns.
        cut_off: The earliest load timestamp to roll back.
    """

    dimension: Dimension
    cut_off: datetime

    def prepare(self, preflight: Preflight) -> None:
        preflight.require(
            isinstance(self.cut_off, datetime),
            f"cut_off {self.cut_off!r} is not a time",
        )
        preflight.target_has(self.dimension.control_columns)

    def write(self, _prepared: None, context: LoadContext) -> Counts:
        txn = context.draft
        existing_df = txn.take_all()
        restored_df = timeline.roll_back(existing_df, self.dimension, self.cut_off)
        write_result = txn.append(
            restored_df, metrics=action_counts(), spans_slices=False
        )

        watermark = loaded_through(txn)
        if watermark and watermark >= self.cut_off:
            set_watermark(txn, self.cut_off)
        reset_batch_progress(txn.notes, self.cut_off)
        return Counts(
            updated=write_result.metrics[UPDATED],
            deleted=existing_df.count() - write_result.count,
        )


@dataclass(frozen=True, kw_only=True)
class RepairHistory(Load):
    """Repair overlaps, inverted intervals and inconsistent flags without adding or removing versions.

    Repaired versions count as updated, and their surrogate keys are written to the ``repairs`` section.

    Attributes:
        dimension: The target's key and control columns.
    """

    dimension: Dimension

    def prepare(self, preflight: Preflight) -> None:
        preflight.lists(keys=self.dimension.keys)
        preflight.target_has([*self.dimension.keys, *self.dimension.control_columns])

    def write(self, _prepared: None, context: LoadContext) -> Counts:
        txn, dimension = context.draft, self.dimension
        repaired_df = freeze(timeline.repair_intervals(txn.take_all(), dimension))
        active_df = txn.append(repaired_df, spans_slices=False).rows.filter(
            dimension.is_active()
        )
        enforce_checks(unique_keys(active_df, dimension.keys, "the active versions"))
        txn.clear(REPAIRS)
        repaired_keys_df = repaired_df.filter(col(ACTION) == UPDATED).select(
            dimension.surrogate_key
        )
        return Counts(updated=txn.append(repaired_keys_df, REPAIRS).count)


@dataclass(frozen=True, kw_only=True)
class CompactHistory(Load):
    """Merge contiguous versions that have identical values in the tracked columns.

    The target's ``key_map`` section maps every old surrogate key to ``surviving_sk``, for updating fact
    table foreign keys. Versions merged into another count as deleted, and their survivors as updated.

    Attributes:
        dimension: The target's key and control columns.
        tracked: The columns that are still tracked.
    """

    dimension: Dimension
    tracked: Sequence[str]

    def prepare(self, preflight: Preflight) -> None:
        preflight.lists(keys=self.dimension.keys, tracked=self.tracked)
        preflight.target_has(
            [*self.dimension.keys, *self.dimension.control_columns, *self.tracked]
        )

    def write(self, _prepared: None, context: LoadContext) -> Counts:
        txn, dimension = context.draft, self.dimension
        old_key = dimension.surrogate_key
        new_key = timeline.SURVIVING_KEY
        reserve_surrogate_keys(txn, dimension)
        versions_df = freeze(
            timeline.with_surviving_key(txn.take_all(), dimension, self.tracked)
        )
        merged_count = col("version_count") - 1
        write_result = txn.append(
            timeline.merge_version_chains(versions_df, dimension),
            metrics={
                "grown": count_if(merged_count > 0),
                "absorbed": zeroifnull(F.sum(merged_count)),
            },
            spans_slices=False,
        )

        key_map_df = versions_df.select(old_key, new_key)
        if txn.has(KEY_MAP):
            prior_key_map_df = (
                txn.read(KEY_MAP)
                .filter(col(old_key) != col(new_key))
                .toDF("_first", old_key)
            )
            key_map_df = key_map_df.union(
                prior_key_map_df.join(key_map_df, old_key).select("_first", new_key)
            )
        txn.clear(KEY_MAP)
        txn.append(key_map_df, KEY_MAP)
        return Counts(
            updated=write_result.metrics["grown"],
            deleted=write_result.metrics["absorbed"],
        )
