"""Configurable data quality checks that run before or after loads and are audited individually."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadstone.audit import FAILED, PASSED, AuditEntry
from loadstone.context import RunContext
from loadstone.errors import raise_on_failures
from loadstone.functions.columns import exclude_names
from loadstone.operators.integrity import orphans, find_duplicate_keys, count_table_rows
from loadstone.operators.reconcile import find_unmatched_hashes, find_unmatched_rows
from loadstone.sources.scratch import create_local_dataframe
from loadstone.warehouse import Warehouse

logger = logging.getLogger(__name__)

CHECKS_MODEL = "validation"
REPORT_SCHEMA = "check_name string, failures bigint, audit_chk_fl string"


@dataclass(frozen=True)
class TableSelection:
    """A table, optionally filtered by a SQL predicate."""

    table: str
    where: str | None = None


def _read(warehouse: Warehouse, selection: TableSelection | str) -> DataFrame:
    if isinstance(selection, str):
        return warehouse.read(selection)
    return warehouse.read(selection.table).filter(selection.where or "true")


class Check(Protocol):
    """Interface for data quality checks."""

    def failures(self, warehouse: Warehouse) -> DataFrame:
        """Return one row per failure."""


@dataclass(frozen=True)
class NotEmpty:
    """Reports a single failure if there are no rows."""

    rows: TableSelection | str

    def failures(self, warehouse: Warehouse) -> DataFrame:
        return _read(warehouse, self.rows).agg(F.count("*").alias("n")).filter("n = 0")


@dataclass(frozen=True)
class ColumnsExist:
    """Reports each column missing from each table, ignoring case."""

    tables: Sequence[str]
    columns: Sequence[str]

    def failures(self, warehouse: Warehouse) -> DataFrame:
        missing_columns = [
            (table, column)
            for table in self.tables
            for column in exclude_names(self.columns, warehouse.read(table).columns)
        ]
        return create_local_dataframe(
            warehouse.spark, missing_columns, "table_name string, column_name string"
        )


@dataclass(frozen=True)
class UniqueKeys:
    """Reports each duplicate key. Nulls are treated as equal."""

    rows: TableSelection | str
    keys: Sequence[str]

    def failures(self, warehouse: Warehouse) -> DataFrame:
        return find_duplicate_keys(_read(warehouse, self.rows), self.keys)


@dataclass(frozen=True)
class HashesMatch:
    """Reports each source or target row whose stored hash is null or missing from the other table."""

    source: TableSelection | str
    target: TableSelection | str
    hash_column: str = "hash_key"

    def failures(self, warehouse: Warehouse) -> DataFrame:
        dfs = [
            _read(warehouse, selection).select(self.hash_column)
            for selection in (self.source, self.target)
        ]
        return find_unmatched_hashes(*dfs, self.hash_column)


@dataclass(frozen=True)
class RowsMatch:
    """Reports each unmatched source or target row, including extra duplicates if ``count_copies`` is set."""

    source: TableSelection | str
    target: TableSelection | str
    columns: Sequence[str]
    count_copies: bool = False

    def failures(self, warehouse: Warehouse) -> DataFrame:
        dfs = [_read(warehouse, selection) for selection in (self.source, self.target)]
        return find_unmatched_rows(*dfs, self.columns, count_copies=self.count_copies)


@dataclass(frozen=True)
class NoOrphans:
    """Reports each child row whose foreign key is null or missing from the parent."""

    child: TableSelection | str
    parent: TableSelection | str
    keys: Sequence[str]
    parent_keys: Sequence[str] | None = None

    def failures(self, warehouse: Warehouse) -> DataFrame:
        child_df = _read(warehouse, self.child)
        parent_df = _read(warehouse, self.parent)
        return orphans(child_df, parent_df, self.keys, self.parent_keys)


def run_checks(
    checks: Mapping[str, Check],
    warehouse: Warehouse,
    run: RunContext,
    model_name: str = CHECKS_MODEL,
) -> DataFrame:
    """Run all checks as one query, audit each, and report its ``failures`` count and pass flag.

    A failing check does not stop the others. A missing table or column counts as one failure.
    """
    raise_on_failures(run.problems())
    started_at = run.now()
    failure_counts = dict.fromkeys(checks, 1)
    failure_dfs = {}
    for name, check in checks.items():
        try:
            failure_dfs[name] = check.failures(warehouse)
        except (AnalysisException, LookupError, ValueError) as error:
            logger.warning("check %s cannot run: %s", name, error)
    if failure_dfs:
        failure_counts.update(count_table_rows(failure_dfs).collect())

    warehouse.audit.append(
        [
            AuditEntry.ending_now(
                run, model_name, started_at, description=name, passed=not count
            )
            for name, count in failure_counts.items()
        ]
    )
    report = [
        (name, count, FAILED if count else PASSED)
        for name, count in failure_counts.items()
    ]
    return create_local_dataframe(warehouse.spark, report, REPORT_SCHEMA)
