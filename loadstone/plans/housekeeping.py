"""Table maintenance: delete rows with minimal rewrites and compact small files."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from loadstone.audit import Counts
from loadstone.operators.joins import semi_join, unmatched
from loadstone.operators.type1 import delete_where
from loadstone.plans.base import Load, QueryLoad, LoadContext
from loadstone.plans.preflight import Preflight
from loadstone.sources.scratch import freeze
from loadstone.sources.tables import TableTransaction


def remove_all(txn: TableTransaction) -> int:
    """Truncate the table and return the deleted row count."""
    return txn.take_all().count()


def remove_where(txn: TableTransaction, condition: Column) -> int:
    """Delete rows matching a condition and return the deleted row count."""
    return _remove_rows(
        txn, txn.read().filter(condition), lambda df: delete_where(df, condition)
    )


def remove_keys(
    txn: TableTransaction,
    keys_df: DataFrame,
    keys: Sequence[str],
    *,
    nulls_match: bool = False,
) -> int:
    """Delete rows whose key is in ``keys_df`` and return the deleted row count."""
    apply_delete = partial(
        unmatched, others=keys_df, keys=keys, nulls_match=nulls_match
    )
    if buckets := txn.buckets_of(keys_df, keys):
        existing_df = txn.take(buckets)
        return existing_df.count() - txn.append(apply_delete(existing_df)).count
    return _remove_rows(
        txn, semi_join(txn.read(), keys_df, keys, nulls_match=nulls_match), apply_delete
    )


def rewrite_affected(
    txn: TableTransaction,
    affected_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
) -> int:
    """Count affected rows with a column-pruned scan and rewrite only the partitions containing them."""
    if not txn.sliced_by:
        if count := affected_df.count():
            txn.append(transform(txn.take_all()))
        return count
    partition_counts = dict(affected_df.groupBy(txn.sliced_by).count().collect())
    if partition_counts:
        txn.append(transform(txn.take({txn.sliced_by: partition_counts})))
    return sum(partition_counts.values())


def _remove_rows(
    txn: TableTransaction,
    to_delete_df: DataFrame,
    apply_delete: Callable[[DataFrame], DataFrame],
) -> int:
    """Delete and count rows. With no partitions to prune, skip the first scan and subtract the retained count."""
    if txn.sliced_by:
        return rewrite_affected(txn, to_delete_df, apply_delete)
    existing_df = txn.take_all()
    return existing_df.count() - txn.append(apply_delete(existing_df)).count


@dataclass(frozen=True, kw_only=True)
class Purge(Load):
    """Delete rows matching a condition, preserving the table and its schema.

    Attributes:
        where: A SQL predicate or a Column. If omitted, all rows are deleted.
    """

    where: str | Column | None = None

    def prepare(self, preflight: Preflight) -> Column | None:
        condition = expr(self.where) if isinstance(self.where, str) else self.where
        if condition is not None and preflight.target is not None:
            with preflight.attempt():
                preflight.warehouse.table(self.target).read().filter(condition)
        return condition

    def write(self, condition: Column | None, context: LoadContext) -> Counts:
        if condition is None:
            return Counts(deleted=remove_all(context.draft))
        return Counts(deleted=remove_where(context.draft, condition))


@dataclass(frozen=True, kw_only=True)
class DeleteByKey(QueryLoad):
    """Delete every row whose key is in the query result.

    Attributes:
        keys: The key columns. Keys containing a null never match.
    """

    keys: Sequence[str]

    def inspect(self, batch: DataFrame | None, preflight: Preflight) -> None:
        preflight.lists(keys=self.keys)
        preflight.target_has(self.keys)
        preflight.source_has(batch, self.keys, "the key list")

    def write(self, batch: DataFrame, context: LoadContext) -> Counts:
        keys_df = freeze(batch.select(*self.keys).distinct())
        return Counts(deleted=remove_keys(context.draft, keys_df, self.keys))


@dataclass(frozen=True, kw_only=True)
class Defragment(Load):
    """Compact the small files left by repeated appends without changing any rows.

    Attributes:
        sections: The sections to compact. Defaults to all sections.
    """

    sections: Sequence[str] = ()

    def prepare(self, preflight: Preflight) -> None:
        table = preflight.warehouse.table(self.target)
        for section in self.sections:
            preflight.require(
                table.exists(section), f"{self.target} has no section {section}"
            )

    def write(self, _prepared: None, context: LoadContext) -> Counts:
        txn = context.draft
        for section in self.sections or txn.sections:
            txn.append(txn.take_all(section).hint("rebalance"), section)
        return Counts()
