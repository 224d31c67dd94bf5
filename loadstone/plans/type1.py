"""Type 1 loads: delete existing rows, insert the whole batch, and commit both atomically."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from loadstone.audit import Counts
from loadstone.context import parse_date
from loadstone.errors import Failure
from loadstone.functions.columns import exclude_names
from loadstone.functions.times import date_literal
from loadstone.operators.type1 import in_date_range
from loadstone.plans.base import (
    DataCheck,
    QueryLoad,
    LoadContext,
    cast_losslessly,
    enforce_checks,
    write_reconciled,
)
from loadstone.plans.housekeeping import remove_all, remove_keys, remove_where
from loadstone.plans.preflight import Flag, Preflight, is_enabled
from loadstone.sources.scratch import freeze
from loadstone.sources.tables import REJECTS, WriteResult


@dataclass(frozen=True, kw_only=True)
class _DeleteThenInsert(QueryLoad):
    """Base class for type 1 loads. The inserted rows are reconciled with the batch.

    Attributes:
        by_position: Match the batch's columns to the target's by position instead of by name.
    """

    by_position: bool = False

    @abstractmethod
    def _change(self, batch: DataFrame, context: LoadContext) -> Counts:
        """Apply a batch that has the target's column names and types."""

    def inspect(self, batch: DataFrame | None, preflight: Preflight) -> None:
        if batch is None or preflight.target is None:
            return
        if self.by_position:
            detail = f"the batch has {len(batch.columns)} columns and the target {len(preflight.target)}"
            preflight.require(
                len(batch.columns) == len(preflight.target),
                detail,
                Failure.SCHEMA_MISMATCH,
            )
        else:
            preflight.target_has(batch.columns)

    def write(self, batch: DataFrame, context: LoadContext) -> Counts:
        schema = context.draft.schema
        renamed_df = batch.toDF(*schema.names) if self.by_position else batch
        return self._change(cast_losslessly(renamed_df, schema), context)

    def _written(self, batch: DataFrame, context: LoadContext) -> WriteResult:
        write_result, reconciliation_check = write_reconciled(context.draft, batch)
        enforce_checks(reconciliation_check)
        return write_result

    def _insert(self, batch: DataFrame, context: LoadContext, deleted: int) -> Counts:
        return Counts(
            inserted=context.draft.include(self._written(batch, context)).count,
            deleted=deleted,
        )

    def _replace_date(
        self, batch: DataFrame, context: LoadContext, column: str, day: date
    ) -> Counts:
        """Replace one date's rows. Rows for other dates fail the load, since a rerun would duplicate them."""
        if exclude_names([column], batch.columns):
            batch = batch.withColumn(column, date_literal(day))
        deleted = remove_where(context.draft, in_date_range(column, day))
        write_result, reconciliation_check = write_reconciled(
            context.draft, batch, spans_slices=False
        )
        invalid_df = write_result.rows.filter(~in_date_range(column, day))
        enforce_checks(
            reconciliation_check,
            DataCheck(
                Failure.WRONG_DATE, f"rows whose {column} is not {day}", invalid_df
            ),
        )
        return Counts(
            inserted=context.draft.include(write_result).count, deleted=deleted
        )


@dataclass(frozen=True, kw_only=True)
class Type1Load(_DeleteThenInsert):
    """Refresh a whole table, the run date's snapshot, or the batch's keys.

    Attributes:
        full_refresh: Replace every row. Takes precedence over ``snapshot``.
        snapshot: Replace the rows for the run date, even if the batch is empty. A missing date
            column is filled with the run date. If neither flag is set, rows are replaced by key.
        date_column: The business date column, for a snapshot.
        keys: The key columns, for a load by key. A key that contains a null never matches.
        key_source: The table that supplies the keys to delete; the batch by default. Keys in this
            table but not in the batch are deleted and not reinserted.
    """

    full_refresh: Flag = False
    snapshot: Flag = True
    date_column: str | None = None
    keys: Sequence[str] = ()
    key_source: str | None = None

    def inspect(self, batch: DataFrame | None, preflight: Preflight) -> None:
        super().inspect(batch, preflight)
        preflight.flags(full_refresh=self.full_refresh, snapshot=self.snapshot)
        preflight.target_has(self.keys)
        if self.key_source:
            preflight.source_has(
                preflight.source(self.key_source), self.keys, self.key_source
            )
        elif not self.by_position:
            preflight.source_has(batch, self.keys)
        if is_enabled(self.full_refresh):
            return
        if is_enabled(self.snapshot):
            _check_date_column(self.date_column, preflight)
        else:
            preflight.lists(keys=self.keys)

    def _change(self, batch: DataFrame, context: LoadContext) -> Counts:
        if is_enabled(self.full_refresh):
            return self._insert(batch, context, deleted=remove_all(context.draft))
        if is_enabled(self.snapshot):
            return self._replace_date(
                batch, context, self.date_column, context.run.business_date
            )
        write_result = self._written(batch, context)
        keys_df = (
            context.warehouse.read(self.key_source)
            if self.key_source
            else write_result.rows
        )
        deleted = remove_keys(context.draft, keys_df, self.keys)
        return Counts(
            inserted=context.draft.include(write_result).count, deleted=deleted
        )


@dataclass(frozen=True, kw_only=True)
class Upsert(Type1Load):
    """Delete the target rows that match the batch's keys, then insert the batch."""

    snapshot: Flag = False


@dataclass(frozen=True, kw_only=True)
class FlagLoad(_DeleteThenInsert):
    """Truncate and reload, replace one date, or append if neither flag is set.

    Columns are matched by position unless ``by_position`` is turned off.

    Attributes:
        truncate: Delete every row first. Takes precedence over ``delete_insert``.
        delete_insert: Delete the rows for one date first.
        date_column: The business date column.
        date_value: The date to replace; the run date by default.
    """

    truncate: Flag = False
    delete_insert: Flag = False
    date_column: str | None = None
    date_value: date | str | None = None
    by_position: bool = True

    def inspect(self, batch: DataFrame | None, preflight: Preflight) -> None:
        super().inspect(batch, preflight)
        preflight.flags(truncate=self.truncate, delete_insert=self.delete_insert)
        if self.date_value is not None:
            preflight.dates(date_value=self.date_value)
        if is_enabled(self.delete_insert) and not is_enabled(self.truncate):
            _check_date_column(self.date_column, preflight)

    def _change(self, batch: DataFrame, context: LoadContext) -> Counts:
        if is_enabled(self.truncate):
            return self._insert(batch, context, deleted=remove_all(context.draft))
        if is_enabled(self.delete_insert):
            day = parse_date(self.date_value or context.run.run_date)
            return self._replace_date(batch, context, self.date_column, day)
        return self._insert(batch, context, deleted=0)


@dataclass(frozen=True, kw_only=True)
class DateRangeLoad(_DeleteThenInsert):
    """Reload a range of business dates in one pass, with an audit row for each date.

    Dates with no rows in the batch are cleared. Batch rows with a null or out-of-range date go to
    the target's ``rejects`` section, and reruns do not duplicate them.

    Attributes:
        date_column: The business date column.
        first_date: The first date to reload.
        last_date: The last date to reload.
    """

    date_column: str
    first_date: date | str
    last_date: date | str

    def inspect(self, batch: DataFrame | None, preflight: Preflight) -> None:
        super().inspect(batch, preflight)
        preflight.dates(first_date=self.first_date, last_date=self.last_date)
        start_date = parse_date(self.first_date)
        end_date = parse_date(self.last_date)
        preflight.require(
            not (start_date and end_date) or start_date <= end_date,
            "first_date is after last_date",
        )
        _check_date_column(self.date_column, preflight)
        if not self.by_position:
            preflight.source_has(batch, [self.date_column])

    def _change(self, batch: DataFrame, context: LoadContext) -> Counts:
        txn = context.draft
        start_date = parse_date(self.first_date)
        end_date = parse_date(self.last_date)
        days = [
            start_date + timedelta(n) for n in range((end_date - start_date).days + 1)
        ]
        in_range = in_date_range(self.date_column, start_date, end_date)

        deleted = self._per_date(txn.read().filter(in_range))
        remove_where(txn, in_range)
        batch = freeze(batch) if self.query else batch
        txn.append_missing(batch.filter(~in_range), REJECTS)
        write_result = txn.include(self._written(batch.filter(in_range), context))

        inserted = self._per_date(write_result.rows)
        counts_by_date = {
            day: Counts(inserted.get(day, 0), 0, deleted.get(day, 0)) for day in days
        }
        return Counts(
            inserted=write_result.count,
            deleted=sum(deleted.values()),
            by_date=counts_by_date,
        )

    def _per_date(self, df: DataFrame) -> dict[date, int]:
        return dict(df.groupBy(col(self.date_column).cast("date")).count().collect())


def _check_date_column(column: str | None, preflight: Preflight) -> None:
    preflight.require(column, "replacing a date needs date_column")
    if column:
        preflight.target_has([column])
