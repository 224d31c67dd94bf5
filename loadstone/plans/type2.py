"""Slowly changing dimension (SCD) type 2 and type 6 loads.

Partition the target by its active flag. A type 2 load then rewrites only the active versions and
appends those that it closes, so its cost does not grow with the length of the history. If the
target is also bucketed by key, a delta load rewrites only the buckets that contain its keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructField, StructType

from loadstone.audit import Counts
from loadstone.context import RunContext
from loadstone.errors import Failure, LoadAborted, ValidationFailure
from loadstone.functions.columns import get_fields, cast_to_schema, exclude_names
from loadstone.functions.times import timestamp_literal
from loadstone.operators import type2
from loadstone.operators.joins import left_join_lookup, unmatched
from loadstone.operators.keys import get_max_surrogate_key
from loadstone.operators.reconcile import find_digest_mismatches
from loadstone.operators.running import KeyedScan
from loadstone.operators.type1 import align_to_schema
from loadstone.operators.type2 import ACTIVE, DELETED, INSERTED, UPDATED, Dimension
from loadstone.plans.base import (
    DataCheck,
    QueryLoad,
    LoadContext,
    cast_losslessly,
    enforce_checks,
    unique_keys,
)
from loadstone.plans.preflight import Flag, Preflight, is_enabled
from loadstone.sources.scratch import freeze
from loadstone.sources.tables import TableTransaction
from loadstone.warehouse import Warehouse

DELTA, FULL = "DELTA", "FULL"

_LOADED_THROUGH = "loaded_through"
_LAST_KEY = "last_surrogate_key"
_RESERVED_KEYS = "reserved_surrogate_keys"


def loaded_through(txn: TableTransaction) -> datetime | None:
    """Return the table's watermark: the time of the latest load applied to its history."""
    watermark = txn.notes.get(_LOADED_THROUGH)
    return watermark and datetime.fromisoformat(watermark)


def set_watermark(txn: TableTransaction, watermark: datetime | None) -> None:
    """Set the earliest load time allowed for later loads, or clear it with ``None``."""
    txn.notes[_LOADED_THROUGH] = watermark and watermark.isoformat()


def advance_watermark(txn: TableTransaction, load_ts: datetime) -> None:
    """Advance the watermark to ``load_ts``, aborting if the load is backdated."""
    watermark = loaded_through(txn)
    if watermark and load_ts < watermark:
        raise LoadAborted(
            ValidationFailure(Failure.BACKDATED, f"{load_ts} is before {watermark}")
        )
    set_watermark(txn, load_ts)


def last_surrogate_key(txn: TableTransaction, dimension: Dimension) -> int:
    """Return the highest surrogate key issued so far; new versions are numbered after it.

    Use the previous load's hint, if there is one, to avoid scanning the history.
    """
    if _LAST_KEY in txn.hints:
        return txn.hints[_LAST_KEY]
    max_key = get_max_surrogate_key(txn.read(), dimension.surrogate_key)
    return max(max_key, txn.notes.get(_RESERVED_KEYS, max_key))


def reserve_surrogate_keys(txn: TableTransaction, dimension: Dimension) -> int:
    """Reserve all issued keys to prevent reuse after their rows are deleted; return the highest."""
    txn.notes[_RESERVED_KEYS] = last_surrogate_key(txn, dimension)
    return txn.notes[_RESERVED_KEYS]


def build_active_rows_check(
    batch: DataFrame, active_df: DataFrame, columns: Sequence[str], *, both_ways: bool
) -> DataCheck:
    """Build a check that every batch row matches an active row, and vice versa if ``both_ways`` (full loads)."""
    mismatches_df = find_digest_mismatches(
        batch, active_df, columns, both_ways=both_ways
    )
    return DataCheck(
        Failure.HASH_MISMATCH, "rows on which batch and target differ", mismatches_df
    )


@dataclass(frozen=True, kw_only=True)
class _ValidatedBatch:
    """A batch that has passed validation, with the steps to apply it to the target."""

    batch: DataFrame
    dimension: Dimension
    tracked: Sequence[str]
    load_ts: datetime
    last_key: int
    is_full: bool

    def close(self, versions_df: DataFrame) -> DataFrame:
        return type2.close_versions(
            versions_df,
            self.batch,
            self.dimension,
            self.tracked,
            self.load_ts,
            close_missing=self.is_full,
        )

    def new_versions(self, existing_df: DataFrame) -> DataFrame:
        """Open versions for new or changed rows. Takes the versions from before ``close`` to avoid its join."""
        active_df = existing_df.filter(self.dimension.is_active())
        changes_df = freeze(
            unmatched(self.batch, active_df, self._compared, nulls_match=True)
        )
        return type2.open_versions(
            changes_df, self.dimension, timestamp_literal(self.load_ts), self.last_key
        )

    def is_reflected_in(self, versions_df: DataFrame) -> DataCheck:
        active_df = versions_df.filter(self.dimension.is_active())
        return build_active_rows_check(
            self.batch, active_df, self._compared, both_ways=self.is_full
        )

    @property
    def _compared(self) -> list[str]:
        return [*self.dimension.keys, *self.tracked]


@dataclass(frozen=True, kw_only=True)
class DimensionLoad(QueryLoad):
    """Shared settings for loads that create type 2 versions.

    Attributes:
        dimension: The target's key and control columns.
        tracking: Which columns trigger a new version: 'ALL' business columns, all 'EXCEPT' the
            listed ones, or 'ONLY' those. Changes that affect only untracked columns are ignored.
        tracking_columns: The column list for 'EXCEPT' and 'ONLY'.
    """

    wording = {Failure.SOURCE_MISSING: Failure.INTEGRATION_SOURCE_MISSING}

    dimension: Dimension
    tracking: str = "ALL"
    tracking_columns: Sequence[str] = ()

    def inspect(self, batch: DataFrame | None, preflight: Preflight) -> None:
        keys = self.dimension.keys
        preflight.lists(keys=keys)
        preflight.target_has([*keys, *self.dimension.control_columns])
        preflight.source_has(batch, keys)
        if preflight.target is not None:
            with preflight.attempt():
                preflight.source_has(batch, self._tracked(preflight.target))

    def _business_schema(self, target_schema: StructType) -> StructType:
        return StructType(
            get_fields(
                target_schema, exclude_names(target_schema.names, self._filled_columns)
            )
        )

    def _tracked(self, target_schema: StructType) -> list[str]:
        columns = self._business_schema(target_schema).names
        return type2.resolve_tracked_columns(
            columns, self.dimension, self.tracking, self.tracking_columns
        )

    @property
    def _filled_columns(self) -> list[str]:
        return self.dimension.control_columns


@dataclass(frozen=True, kw_only=True)
class Type2Load(DimensionLoad):
    """Close the versions that a batch changes and open new ones, at the run's load time.

    The batch must have one row per key. A change counts as one update and one insert. A load dated
    before the table's watermark is rejected.

    Attributes:
        strategy: 'DELTA' leaves absent keys open. 'FULL' closes them and counts them as deleted.
        force_delete: Allow a full load with an empty batch, which closes every version.
        check_duplicates: Also fail if a key has multiple active versions after the load.
        busy_keys: Set by ``for_backlog``: the keys whose active versions are stored in the hot
            (``busy``) bucket.
    """

    strategy: str = DELTA
    force_delete: Flag = False
    check_duplicates: Flag = False
    busy_keys: DataFrame | None = field(default=None, repr=False, compare=False)

    def inspect(self, batch: DataFrame | None, preflight: Preflight) -> None:
        super().inspect(batch, preflight)
        is_valid_strategy = str(self.strategy).upper() in (DELTA, FULL)
        preflight.require(
            is_valid_strategy,
            f"strategy must be {DELTA} or {FULL}, not {self.strategy!r}",
        )
        preflight.flags(
            force_delete=self.force_delete, check_duplicates=self.check_duplicates
        )
        if batch is not None:
            preflight.target_has(batch.columns)

    def for_backlog(self, warehouse: Warehouse, run: RunContext) -> Type2Load:
        """Move the backlog keys' active versions to the hot bucket, so other rows are rewritten only once."""
        preflight = Preflight(warehouse, run, self.target, self.wording)
        backlog_df = self.prepare(preflight)
        keys = self.dimension.keys
        with warehouse.table(self.target).draft() as txn:
            if preflight.problems or not self._is_local(txn):
                return self
            hot_keys_df = freeze(
                cast_to_schema(backlog_df.select(*keys), txn.schema).distinct()
            )
            versions_df = txn.take(
                {self.dimension.active: [ACTIVE], **txn.buckets_of(hot_keys_df, keys)}
            )
            is_hot = self.dimension.is_active() & col("_busy").isNotNull()
            txn.append(
                left_join_lookup(
                    versions_df, hot_keys_df, keys, "_busy", nulls_match=True
                ),
                busy=is_hot,
            )
            txn.next_hints = txn.hints
            txn.publish()
        return replace(self, busy_keys=hot_keys_df)

    def write(self, batch: DataFrame, context: LoadContext) -> Counts:
        txn, dimension = context.draft, self.dimension
        advance_watermark(txn, context.run.load_ts)
        validated = self._admit(batch, txn, context.run.load_ts)
        counts, written_df = self._store_versions(validated, txn)
        txn.next_hints[_LAST_KEY] = validated.last_key + counts.inserted

        checks = [validated.is_reflected_in(written_df)]
        if is_enabled(self.check_duplicates):
            active_df = txn.read().filter(dimension.is_active())
            checks.append(unique_keys(active_df, dimension.keys, "the active versions"))
        enforce_checks(*checks)
        return counts

    def _is_local(self, txn: TableTransaction) -> bool:
        """Return whether the load can prune buckets that contain none of the batch's keys."""
        buckets = txn.buckets
        return (
            self.strategy.upper() == DELTA
            and bool(buckets)
            and buckets.follow_from(self.dimension.keys)
        )

    def _admit(
        self, batch: DataFrame, txn: TableTransaction, load_ts: datetime
    ) -> _ValidatedBatch:
        """Materialize the batch and validate it before anything is written."""
        dimension = self.dimension
        is_full = self.strategy.upper() == FULL
        schema = self._business_schema(txn.schema)
        batch = freeze(
            align_to_schema(
                cast_losslessly(batch.drop(*self._filled_columns), schema), schema
            )
        )
        row_counts = enforce_checks(unique_keys(batch, dimension.keys), batch=batch)
        if is_full and not row_counts["batch"] and not is_enabled(self.force_delete):
            detail = "a full load of an empty batch closes every version; set force_delete to allow it"
            raise LoadAborted(ValidationFailure(Failure.EMPTY_SOURCE, detail))
        return _ValidatedBatch(
            batch=batch,
            dimension=dimension,
            tracked=self._tracked(txn.schema),
            load_ts=load_ts,
            last_key=last_surrogate_key(txn, dimension),
            is_full=is_full,
        )

    def _store_versions(
        self, validated: _ValidatedBatch, txn: TableTransaction
    ) -> tuple[Counts, DataFrame]:
        """Apply the batch and return the row counts and all written versions, read back from storage."""
        active_column = self.dimension.active
        keys = self.dimension.keys
        has_hot_keys = self.busy_keys is not None
        partition_filter = {active_column: [ACTIVE]}
        if self._is_local(txn):
            bucketed_df = validated.batch
            if has_hot_keys:
                bucketed_df = unmatched(
                    bucketed_df, self.busy_keys, keys, nulls_match=True
                )
            partition_filter |= txn.buckets_of(bucketed_df, keys)
        write_options = {
            "spans_slices": (txn.sliced_by or "").lower() != active_column.lower(),
            "busy": has_hot_keys,
        }
        existing_df = txn.take(partition_filter)
        rewritten = txn.append(
            validated.close(existing_df), metrics=type2.action_counts(), **write_options
        )
        added = txn.append(validated.new_versions(existing_df), **write_options)
        return Counts(
            added.count, rewritten.metrics[UPDATED], rewritten.metrics[DELETED]
        ), rewritten.rows.union(added.rows)


@dataclass(frozen=True, kw_only=True)
class Type6Load(Type2Load):
    """A type 2 load whose versions also store a key's current and previous values.

    Current values are also written to closed versions, so the whole table is rewritten.

    Attributes:
        carried: The columns that get ``current_<column>`` and ``previous_<column>``. These are
            added to the target if they are missing.
    """

    carried: Sequence[str]

    def inspect(self, batch: DataFrame | None, preflight: Preflight) -> None:
        super().inspect(batch, preflight)
        preflight.lists(carried=self.carried)
        preflight.target_has(self.carried)

    @property
    def _filled_columns(self) -> list[str]:
        derived_columns = [
            name for column in self.carried for name in type2.type6_columns(column)
        ]
        return [*self.dimension.control_columns, *derived_columns]

    def _is_local(self, txn: TableTransaction) -> bool:
        return False

    def _store_versions(
        self, validated: _ValidatedBatch, txn: TableTransaction
    ) -> tuple[Counts, DataFrame]:
        txn.add_columns(
            StructField(name, field.dataType)
            for field in get_fields(txn.schema, self.carried)
            for name in exclude_names(type2.type6_columns(field.name), txn.schema.names)
        )
        existing_df = txn.take_all()
        versions_df = type2.with_current_and_previous(
            validated.close(existing_df).unionByName(
                validated.new_versions(existing_df), allowMissingColumns=True
            ),
            self.dimension,
            self.carried,
            KeyedScan.sized_for(existing_df, self.dimension.keys),
        )
        write_result = txn.append(
            versions_df, metrics=type2.action_counts(), spans_slices=False
        )
        return (
            Counts(
                *(
                    write_result.metrics[action]
                    for action in (INSERTED, UPDATED, DELETED)
                )
            ),
            write_result.rows,
        )
