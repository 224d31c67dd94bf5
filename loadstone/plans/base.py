"""Base classes and the lifecycle shared by all loads.

1. Validate settings, tables and columns, and report all failures together.
2. Stage the change in a transaction on the target, and validate the written rows.
3. Commit the transaction, together with progress metadata that holds the load's audit entry.
4. Append the entry to the audit log.

A failure before step 3 leaves the target unchanged, is audited as ``ABORTED`` and is raised. If a
load is interrupted between steps 3 and 4, its next run recovers the missing entry from the progress
metadata and appends it.
"""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from typing import Any, ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import DataType, DecimalType, NullType, StringType, StructType

from loadstone.audit import AuditEntry, Counts
from loadstone.context import RunContext
from loadstone.errors import Failure, LoadAborted, ValidationFailure, raise_on_failures
from loadstone.functions.columns import intersect_names, cast_to_schema, exclude_names
from loadstone.functions.hashing import NESTED_TYPES, checksum, row_digest
from loadstone.operators.integrity import find_duplicate_keys, count_table_rows
from loadstone.operators.stamps import AUDIT_COLUMNS
from loadstone.plans.models import run_model, with_requested_keys
from loadstone.plans.preflight import Preflight
from loadstone.plans.progress import Batch, Progress
from loadstone.sources.scratch import scratch_scope
from loadstone.sources.tables import TableTransaction, WriteResult
from loadstone.warehouse import Warehouse

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadContext:
    """The warehouse, run context and target table transaction used by a load."""

    warehouse: Warehouse
    run: RunContext
    draft: TableTransaction


@dataclass(frozen=True, kw_only=True)
class Load(ABC):
    """A change to one stored table. A load holds only settings and can be run any number of times.

    Attributes:
        target: The name of the target table, which must exist.
        name: The model name in the audit log; defaults to the target's name.
        wording: Maps generic audit failure messages to layer-specific ones for this load type.
    """

    wording: ClassVar[Mapping[Failure, Failure]] = {}

    target: str
    name: str | None = None

    @property
    def model_name(self) -> str:
        """The name used for audit logging and progress tracking."""
        return self.name or self.target

    @abstractmethod
    def prepare(self, preflight: Preflight) -> Any:
        """Record all failures detectable from metadata, and return the input for ``write``."""

    @abstractmethod
    def write(self, prepared: Any, context: LoadContext) -> Counts:
        """Stage the change and validate the result, raising ``LoadAborted`` if it is invalid."""

    def complete(self, prepared: Any, context: LoadContext) -> Any:
        """Finalize the input for ``write`` with any steps that require reading data."""
        return prepared

    def for_backlog(self, warehouse: Warehouse, run: RunContext) -> Load:
        """Return the load to use when the warehouse's sources hold a backlog of batches."""
        return self

    def clean_up(self, warehouse: Warehouse) -> None:
        """Run post-commit cleanup. Does nothing by default."""
        return None

    def problems(
        self, warehouse: Warehouse, run: RunContext
    ) -> list[ValidationFailure]:
        """Return the preflight failures that would abort the load before it touches any data."""
        preflight = Preflight(warehouse, run.pinned(), self.target, self.wording)
        with scratch_scope():
            self.prepare(preflight)
        return preflight.problems

    def progress(self, warehouse: Warehouse) -> Progress:
        """Return the record of batches this load has committed to its target."""
        return Progress(warehouse.table(self.target).record()["notes"], self.model_name)

    def run(
        self,
        warehouse: Warehouse,
        run: RunContext,
        batch: Batch | None = None,
        *,
        rerun: bool = False,
    ) -> Counts:
        """Run the load and return its row counts.

        Args:
            warehouse: The warehouse containing the source and target tables.
            run: The business date and load timestamp.
            batch: Identifies the batch so that retries are idempotent. If any earlier run committed
                it, the load is skipped and the recorded counts are returned.
            rerun: Load the batch even if it was already committed.
        """
        progress = self.progress(warehouse)
        if progress.entries and not warehouse.audit.holds(progress.entries[-1]):
            warehouse.audit.append(progress.entries)
        if batch and not rerun and (previous_counts := progress.counts_of(batch)):
            logger.info("%s: %s is already loaded", self.model_name, batch)
            return previous_counts

        run = run.pinned()
        started_at = run.now()
        try:
            counts, entries = self._store(warehouse, run, started_at, batch)
        except Exception as error:
            self.audit_abort(warehouse, run, started_at, error)
            raise
        warehouse.audit.append(entries)
        logger.info("%s: %s", self.model_name, counts)
        self.clean_up(warehouse)
        return counts

    def audit_abort(
        self,
        warehouse: Warehouse,
        run: RunContext,
        started_at: datetime,
        error: Exception,
    ) -> None:
        """Log an aborted run's first failure, and audit it if the run has a valid business date."""
        failure = (
            error.problems[0].failure
            if isinstance(error, LoadAborted)
            else Failure.UNEXPECTED
        )
        logger.warning("%s: aborted: %s", self.model_name, failure)
        if run.business_date is not None:
            entry = AuditEntry.ending_now(
                run, self.model_name, started_at, description=failure, passed=False
            )
            warehouse.audit.append([entry])

    def _store(
        self,
        warehouse: Warehouse,
        run: RunContext,
        started_at: datetime,
        batch: Batch | None,
    ) -> tuple[Counts, list[AuditEntry]]:
        with warehouse.table(self.target).draft() as transaction, scratch_scope():
            preflight = Preflight(warehouse, run, self.target, self.wording)
            prepared = self.prepare(preflight)
            raise_on_failures(preflight.problems)
            context = LoadContext(warehouse, run, transaction)
            counts = self.write(self.complete(prepared, context), context)
            entries = [
                AuditEntry.ending_now(
                    replace(run, run_date=day),
                    self.model_name,
                    started_at,
                    daily_counts,
                )
                for day, daily_counts in (
                    counts.by_date or {run.business_date: counts}
                ).items()
            ]
            Progress(transaction.notes, self.model_name).note(
                batch, run.load_ts, counts, entries
            )
            transaction.publish()
        return counts, entries


@dataclass(frozen=True, kw_only=True)
class QueryLoad(Load):
    """A load whose batch is the result of a model query.

    Attributes:
        sources: The tables that the query reads. Each must exist.
        query: SQL that references the sources by name, or a function that takes their DataFrames in
            order. If omitted, the batch is the single source, without any row hash or load timestamp
            column that the target lacks. SQL may request hashes and surrogate keys; see ``plans.models``.
    """

    sources: Sequence[str]
    query: str | Callable[..., DataFrame] | None = None

    @abstractmethod
    def inspect(self, batch: DataFrame | None, preflight: Preflight) -> None:
        """Validate settings and columns. The batch is None if its query could not be planned."""

    def prepare(self, preflight: Preflight) -> DataFrame | None:
        batch = None
        with preflight.attempt():
            batch = self._plan_batch(preflight)
        with preflight.attempt():
            self.inspect(batch, preflight)
        return batch

    def complete(self, prepared: DataFrame, context: LoadContext) -> DataFrame:
        return with_requested_keys(prepared, context.warehouse)

    def _plan_batch(self, preflight: Preflight) -> DataFrame | None:
        if isinstance(self.sources, str) or not self.sources:
            raise ValueError("sources must list at least one table")
        tables = {name: preflight.source(name) for name in self.sources}
        if any(df is None for df in tables.values()):
            return None
        if isinstance(self.query, str):
            return run_model(self.query, tables, preflight)
        if self.query is not None:
            return self.query(*tables.values())
        if len(tables) > 1:
            raise ValueError("several sources need a query that combines them")
        return tables[self.sources[0]].drop(
            *exclude_names(
                AUDIT_COLUMNS, preflight.target.names if preflight.target else []
            )
        )


@dataclass(frozen=True)
class DataCheck:
    """A data quality check that aborts the load if ``offenders`` has any rows."""

    failure: Failure
    detail: str
    offenders: DataFrame


def enforce_checks(*checks: DataCheck, **tables_to_count: DataFrame) -> dict[str, int]:
    """Evaluate the checks in a single query and abort if any fail, reporting all failures.

    Any ``tables_to_count`` are counted in the same query, and their row counts are returned by name.
    """
    checks_by_id = {str(index): check for index, check in enumerate(checks)}
    violations = {check_id: check.offenders for check_id, check in checks_by_id.items()}
    counts = dict(count_table_rows({**violations, **tables_to_count}).collect())
    raise_on_failures(
        ValidationFailure(
            check.failure, f"{check.detail}: {counts[check_id]}", counts[check_id]
        )
        for check_id, check in checks_by_id.items()
        if counts[check_id]
    )
    return {name: counts[name] for name in tables_to_count}


def unique_keys(
    df: DataFrame, keys: Sequence[str], dataset_name: str = "the batch"
) -> DataCheck:
    """Build a check that fails on duplicate keys."""
    detail = f"values of {list(keys)} that repeat in {dataset_name}"
    return DataCheck(Failure.DUPLICATE_KEYS, detail, find_duplicate_keys(df, keys))


def cast_losslessly(batch: DataFrame, schema: StructType) -> DataFrame:
    """Cast a batch to the target's types, aborting on a lossy cast such as 1.9 to 1."""
    target_types = {field.name.lower(): field.dataType for field in schema}
    checks = []
    for name in intersect_names(batch.columns, target_types):
        source_type = batch.schema[name].dataType
        target_type = target_types[name.lower()]
        if source_type != target_type and not isinstance(
            source_type, (*NESTED_TYPES, NullType)
        ):
            lossy_df = batch.filter(
                ~_is_lossless_cast(col(name), source_type, target_type)
            )
            detail = f"values of {name} that {target_type.simpleString()} cannot hold"
            checks.append(DataCheck(Failure.LOSSY_CAST, detail, lossy_df))
    if checks:
        enforce_checks(*checks)
    return cast_to_schema(batch, schema)


def _is_lossless_cast(
    value: Column, source_type: DataType, target_type: DataType
) -> Column:
    """Return whether a cast preserves the value. String formatting may change: '1.5' may become 1.50."""
    cast_value = value.try_cast(target_type)
    if not isinstance(source_type, StringType):
        return cast_value.try_cast(source_type).eqNullSafe(value)
    if isinstance(target_type, DecimalType):
        cast_value = when(
            cast_value.cast("double") == value.try_cast("double"), cast_value
        )
    return value.isNull() | cast_value.isNotNull()


def write_reconciled(
    transaction: TableTransaction, batch: DataFrame, *, spans_slices: bool = True
) -> tuple[WriteResult, DataCheck]:
    """Write a batch and return the write result with a checksum reconciliation check.

    The caller is responsible for including the written rows in the transaction.

    The sum of the batch's row hashes is observed during the write and compared with that of the
    rows read back. This costs one scan and no shuffle, does not rerun the query, and detects
    missing or duplicated rows as well as values that the target's types could not represent.
    """
    checksum_expr = checksum(row_digest(batch.schema, batch.columns))
    write_result = transaction.write(
        batch, metrics={"checksum": checksum_expr}, spans_slices=spans_slices
    )
    source_type_casts = [
        col(field.name).try_cast(field.dataType) for field in batch.schema.toNullable()
    ]
    checksum_df = (
        write_result.rows.select(*source_type_casts)
        .toDF(*batch.columns)
        .agg(checksum_expr.alias("checksum"))
    )
    mismatch_df = checksum_df.filter(
        col("checksum") != lit(write_result.metrics["checksum"])
    )
    return write_result, DataCheck(
        Failure.HASH_MISMATCH, "stored checksums unlike the batch's", mismatch_df
    )
