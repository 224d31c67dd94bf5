"""Slowly changing dimension (SCD) type 3 load."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, time

from pyspark.sql import DataFrame

from loadstone.audit import Counts
from loadstone.functions.columns import exclude_names
from loadstone.operators import type3
from loadstone.operators.type2 import INSERTED, UPDATED, action_counts
from loadstone.operators.type3 import Type3Dimension
from loadstone.plans.base import (
    QueryLoad,
    LoadContext,
    cast_losslessly,
    enforce_checks,
    unique_keys,
)
from loadstone.plans.preflight import Flag, Preflight, is_enabled
from loadstone.plans.type2 import (
    DimensionLoad,
    build_active_rows_check,
    advance_watermark,
)
from loadstone.sources.scratch import freeze


@dataclass(frozen=True, kw_only=True)
class Type3Load(QueryLoad):
    """Shift changed values into their history columns and insert new keys, as of the run date.

    The batch must have one row per key. Only rows whose values change count as updated. A load
    dated before the table's watermark is rejected, since it would make a stale value current.

    Attributes:
        dimension: The target's key, history and control columns.
        versions_retained: If set, the number of history columns required for each tracked column.
        add_missing_columns: Add missing history columns to the target instead of failing.
        check_duplicates: Also fail if the target has duplicate keys after the load.
    """

    wording = DimensionLoad.wording

    dimension: Type3Dimension
    versions_retained: int | None = None
    add_missing_columns: Flag = False
    check_duplicates: Flag = False

    def inspect(self, batch: DataFrame | None, preflight: Preflight) -> None:
        dimension = self.dimension
        preflight.flags(
            add_missing_columns=self.add_missing_columns,
            check_duplicates=self.check_duplicates,
        )
        preflight.lists(keys=dimension.keys, history=dimension.tracked)
        for column, history_columns in dimension.history.items():
            preflight.lists(**{f"the history of {column}": history_columns})
            preflight.require(
                self.versions_retained in (None, len(history_columns)),
                f"{column} has {len(history_columns)} history columns, not {self.versions_retained}",
            )
        compare_columns = [*dimension.keys, *dimension.tracked]
        optional_columns = (
            dimension.history_columns if is_enabled(self.add_missing_columns) else []
        )
        preflight.target_has(
            [
                *compare_columns,
                *exclude_names(dimension.control_columns, optional_columns),
            ]
        )
        preflight.source_has(batch, compare_columns)
        if batch is not None:
            preflight.target_has(batch.columns)

    def write(self, batch: DataFrame, context: LoadContext) -> Counts:
        txn, dimension = context.draft, self.dimension
        advance_watermark(txn, datetime.combine(context.run.business_date, time.min))
        txn.add_columns(dimension.missing_history(txn.schema))
        batch = freeze(
            cast_losslessly(batch.drop(*dimension.control_columns), txn.schema)
        )
        enforce_checks(unique_keys(batch, dimension.keys))

        merged_df = type3.apply_batch(
            txn.take_all(), batch, dimension, context.run.business_date
        )
        write_result = txn.append(merged_df, metrics=action_counts())

        compare_columns = [*dimension.keys, *dimension.tracked]
        checks = [
            build_active_rows_check(
                batch, write_result.rows, compare_columns, both_ways=False
            )
        ]
        if is_enabled(self.check_duplicates):
            checks.append(unique_keys(write_result.rows, dimension.keys, "the target"))
        enforce_checks(*checks)
        return Counts(
            inserted=write_result.metrics[INSERTED],
            updated=write_result.metrics[UPDATED],
        )
