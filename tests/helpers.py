"""Shared test helpers."""

from __future__ import annotations

import copy
from collections import Counter
from contextlib import contextmanager
from datetime import datetime

import pytest
from pyspark.sql import DataFrame

from loadstone import Failure, LoadAborted, Warehouse
from loadstone.audit import AuditLog
from loadstone.sources.scratch import create_local_dataframe


def to_multiset(rows) -> Counter:
    """Convert rows to a multiset, so that comparisons ignore order but count duplicates."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def day(day_of_month: int | None) -> datetime | None:
    """Return midnight on the given day of January 2024."""
    return day_of_month and datetime(2024, 1, day_of_month)


def with_batch(warehouse: Warehouse, rows, schema: str) -> Warehouse:
    """Return a view of the warehouse with these rows as the table ``batch``."""
    return warehouse.with_rows(
        "batch", create_local_dataframe(warehouse.spark, rows, schema)
    )


def read_audit_log(warehouse: Warehouse, *columns: str) -> list[tuple]:
    """Return the given columns of the audit log, oldest row first."""
    return [
        tuple(row)
        for row in warehouse.audit.read().orderBy("audit_sk").select(*columns).collect()
    ]


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def refused(warehouse: Warehouse, target: str, *failures: Failure):
    """Assert that a load aborts with exactly these failures, audits the first and leaves the target unchanged."""
    table = warehouse.table(target)
    state_before = table.saved_record(), table.unused_folders()
    with pytest.raises(LoadAborted) as exc_info:
        yield exc_info
    assert tuple(problem.failure for problem in exc_info.value.problems) == failures
    assert (table.saved_record(), table.unused_folders()) == state_before
    audit_rows = read_audit_log(
        warehouse, "model_status", "ins_rec_cnts", "audit_chk_desc", "audit_chk_fl"
    )
    assert audit_rows[-1] == ("ABORTED", 0, failures[0], "F")


class SimulatedCrash(BaseException):
    """Simulates the process being killed, bypassing ``except Exception`` handlers."""


class CrashingAuditLog(AuditLog):
    """An audit log that simulates a crash just after a load has been published."""

    def append(self, entries):
        raise SimulatedCrash


def with_crashing_audit_log(warehouse: Warehouse) -> Warehouse:
    """Return a view of the warehouse whose first load crashes before writing its audit row."""
    crashing_warehouse = copy.copy(warehouse)
    crashing_warehouse.audit = CrashingAuditLog(warehouse.audit.table)
    return crashing_warehouse
