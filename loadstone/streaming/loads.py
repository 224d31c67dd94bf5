"""Loads whose results are independent of batch boundaries and input order.

Duplicates and late records can arrive after any delay, so no watermark can bound the state.
State is therefore stored in the target's side tables, where it can grow beyond the
executors' disks and is committed together with the rows that depend on it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, count_if, lit, struct

from loadstone.audit import Counts
from loadstone.functions.columns import (
    intersect_names,
    all_not_null,
    cast_to_schema,
    exclude_names,
)
from loadstone.operators.joins import left_join_lookup, unmatched
from loadstone.operators.keys import get_latest_per_key
from loadstone.operators.stamps import HASH_KEY, RECORDED_TS, stamp
from loadstone.operators.type1 import align_to_schema
from loadstone.plans.base import QueryLoad, LoadContext
from loadstone.plans.housekeeping import remove_keys
from loadstone.plans.preflight import Preflight
from loadstone.sources.scratch import freeze
from loadstone.sources.tables import REJECTS

APPLIED_CHANGES = "applied_changes"
COUNTED_IDS = "counted_ids"

_MERGEABLE_AGGREGATES = {"sum": F.sum, "min": F.min, "max": F.max}


def get_new_records(
    batch: DataFrame, existing_df: DataFrame, record_id: str
) -> DataFrame:
    """Deduplicate the batch by id and return the records whose id is not in ``existing_df``.

    Only stored ids within the batch's id range are read. Producers assign increasing ids, so
    Parquet min/max statistics let Spark skip nearly all historical data.
    """
    id_col = col(record_id)
    min_id, max_id = batch.agg(F.min(id_col), F.max(id_col)).first()
    in_range_df = existing_df.filter(id_col.between(min_id, max_id) | id_col.isNull())
    return unmatched(
        batch.dropDuplicates([record_id]), in_range_df, [record_id], nulls_match=True
    )


@dataclass(frozen=True, kw_only=True)
class IdempotentAppend(QueryLoad):
    """Append the records that are not yet in an integration table.

    The row hash and load time are populated if the target has those columns.

    Attributes:
        record_id: The producer-assigned id column. Rows with the same id are duplicates.
        hash_column: The target's column for the row hash.
        time_column: The target's column for the load time.
    """

    record_id: str
    hash_column: str = HASH_KEY
    time_column: str = RECORDED_TS

    def inspect(self, batch: DataFrame | None, check: Preflight) -> None:
        check.target_has([self.record_id])
        if check.target is not None:
            check.source_has(
                batch,
                exclude_names(check.target.names, [self.hash_column, self.time_column]),
            )

    def write(self, batch: DataFrame, context: LoadContext) -> Counts:
        txn = context.draft
        aligned_df = align_to_schema(
            batch.select(*intersect_names(batch.columns, txn.schema.names)), txn.schema
        )
        new_df = get_new_records(aligned_df, txn.read(), self.record_id)
        output_df = stamp(
            new_df, context.run.load_ts, self.hash_column, self.time_column
        )
        return Counts(inserted=txn.append(output_df).count)


@dataclass(frozen=True, kw_only=True)
class LatestChangeUpsert(QueryLoad):
    """Upsert the latest change per key into an SCD type 1 table, ignoring late-arriving older changes.

    The ``applied_changes`` section stores the ordering values of the last change applied to each key.
    Changes with a null in any key column go to the ``rejects`` section. If the target is bucketed by key,
    ``applied_changes`` uses the same buckets, and a batch rewrites only the affected buckets in both.

    Attributes:
        keys: The key columns.
        order: The ordering columns that determine the latest change. Nulls sort first.
    """

    keys: Sequence[str]
    order: Sequence[str]

    def inspect(self, batch: DataFrame | None, check: Preflight) -> None:
        check.lists(keys=self.keys, order=self.order)
        check.target_has(self.keys)
        check.source_has(
            batch, [*self.order, *(check.target.names if check.target else self.keys)]
        )

    def write(self, batch: DataFrame, context: LoadContext) -> Counts:
        txn, keys = context.draft, self.keys
        txn.append(batch.filter(~all_not_null(keys)), REJECTS)
        changes_df = freeze(
            get_latest_per_key(
                cast_to_schema(batch, txn.schema).filter(all_not_null(keys)),
                keys,
                self.order,
            )
        )
        if not txn.has(APPLIED_CHANGES):
            buckets = (
                txn.buckets if txn.buckets and txn.buckets.follow_from(keys) else None
            )
            txn.define(
                changes_df.select(*keys, *self.order).schema,
                buckets=buckets,
                section=APPLIED_CHANGES,
            )
        applied_df = txn.take(txn.buckets_of(changes_df, keys), APPLIED_CHANGES)

        last_applied = col("_applied")
        is_newer = struct(*self.order) > struct(
            *[last_applied[name].alias(name) for name in self.order]
        )
        joined_df = left_join_lookup(
            changes_df, applied_df, keys, "_applied", nulls_match=False
        )
        upserts_df = freeze(
            joined_df.filter(last_applied.isNull() | is_newer).drop("_applied")
        )

        deleted = remove_keys(txn, upserts_df, keys)
        unchanged_df = unmatched(applied_df, upserts_df, keys, nulls_match=False)
        txn.append(
            unchanged_df.union(upserts_df.select(*applied_df.columns)), APPLIED_CHANGES
        )
        return Counts(inserted=txn.append(upserts_df).count, deleted=deleted)


@dataclass(frozen=True, kw_only=True)
class IncrementalAggregate(QueryLoad):
    """Merge each batch into an aggregate table with one row per group.

    Attributes:
        groups: The grouping columns. Null is a group of its own.
        measures: Maps each remaining target column to the aggregate ('sum', 'min' or 'max') applied
            to the batch column of the same name. To count, sum a column of ones.
        record_id: An optional id column for deduplicating within and across batches. Processed
            ids are stored in the ``counted_ids`` section.
    """

    groups: Sequence[str]
    measures: Mapping[str, str]
    record_id: str | None = None

    def inspect(self, batch: DataFrame | None, check: Preflight) -> None:
        columns = [*self.groups, *self.measures]
        check.lists(groups=self.groups, measures=list(self.measures))
        unsupported = set(self.measures.values()) - set(_MERGEABLE_AGGREGATES)
        check.require(
            not unsupported,
            f"measures must be one of {list(_MERGEABLE_AGGREGATES)}, not {unsupported}",
        )
        check.target_has(columns)
        check.source_has(batch, [*columns, *filter(None, [self.record_id])])

    def write(self, batch: DataFrame, context: LoadContext) -> Counts:
        txn = context.draft
        if self.record_id:
            empty_ids_df = batch.select(self.record_id).filter("false")
            seen_ids_df = (
                txn.read(COUNTED_IDS) if txn.has(COUNTED_IDS) else empty_ids_df
            )
            batch = freeze(get_new_records(batch, seen_ids_df, self.record_id))
            txn.append(batch.select(self.record_id), COUNTED_IDS)

        columns = [*self.groups, *self.measures]
        is_new = col("_is_new")
        existing_df = txn.take_all().select(*columns, lit(False).alias("_is_new"))
        aggregated_df = (
            existing_df.union(batch.select(*columns, lit(True)))
            .groupBy(*self.groups)
            .agg(
                *[
                    _MERGEABLE_AGGREGATES[agg_name](name).alias(name)
                    for name, agg_name in self.measures.items()
                ],
                bool_and(is_new).alias("_inserted"),
                bool_or(is_new).alias("_touched"),
            )
        )
        count_exprs = {name: count_if(f"_{name}") for name in ("inserted", "touched")}
        metrics = txn.append(aggregated_df, metrics=count_exprs).metrics
        return Counts(
            inserted=metrics["inserted"],
            updated=metrics["touched"] - metrics["inserted"],
        )
