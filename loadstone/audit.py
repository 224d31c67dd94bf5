"""Append-only audit log of load attempts and data quality checks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass, field
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from loadstone.context import RunContext
from loadstone.functions.times import date_literal, timestamp_literal
from loadstone.operators.keys import get_max_surrogate_key
from loadstone.sources.scratch import as_schema, create_local_dataframe
from loadstone.sources.tables import Table

# Existing reports depend on these column names and status values.
AUDIT_SCHEMA = """
    audit_sk bigint, etl_run_dt date, invocation_id string, model_name string, model_status string,
    model_exec_start_time timestamp_ntz, model_exec_end_time timestamp_ntz,
    ins_rec_cnts bigint, upd_rec_cnts bigint, del_rec_cnts bigint,
    audit_chk_desc string, audit_chk_fl string
"""
SUCCESS, ABORTED = "SUCCESS", "ABORTED"
PASSED, FAILED = "P", "F"
ALL_PASSED = "ALL CONTROLS PASSED"

_LAST_AUDIT_SK_KEY = "last_audit_sk"


@dataclass(frozen=True)
class Counts:
    """Affected row counts for a load. Multi-date loads break them down by business date in ``by_date``."""

    inserted: int = 0
    updated: int = 0
    deleted: int = 0
    by_date: Mapping[date, Counts] = field(
        default_factory=dict, compare=False, repr=False
    )


@dataclass(frozen=True)
class AuditEntry:
    """An audit record that has not yet been assigned a surrogate key."""

    etl_run_dt: date
    invocation_id: str
    model_name: str
    model_status: str
    model_exec_start_time: datetime
    model_exec_end_time: datetime
    ins_rec_cnts: int
    upd_rec_cnts: int
    del_rec_cnts: int
    audit_chk_desc: str
    audit_chk_fl: str

    @classmethod
    def ending_now(
        cls,
        run: RunContext,
        model_name: str,
        start_time: datetime,
        counts: Counts = Counts(),
        description: str = ALL_PASSED,
        passed: bool = True,
    ) -> AuditEntry:
        """Create an entry that starts at ``start_time`` and ends at the current time."""
        return cls(
            etl_run_dt=run.business_date,
            invocation_id=run.invocation_id,
            model_name=model_name,
            model_status=SUCCESS if passed else ABORTED,
            model_exec_start_time=start_time,
            model_exec_end_time=run.now(),
            ins_rec_cnts=counts.inserted,
            upd_rec_cnts=counts.updated,
            del_rec_cnts=counts.deleted,
            audit_chk_desc=str(description),
            audit_chk_fl=PASSED if passed else FAILED,
        )

    def to_note(self) -> dict:
        """Serialize the entry as JSON-compatible metadata to commit with the rows it describes."""
        return {
            name: value.isoformat() if isinstance(value, date) else value
            for name, value in vars(self).items()
        }

    @classmethod
    def from_note(cls, metadata: Mapping) -> AuditEntry:
        """Deserialize an entry from the output of ``to_note``."""
        timestamp_fields = ("model_exec_start_time", "model_exec_end_time")
        timestamps = {
            name: datetime.fromisoformat(metadata[name]) for name in timestamp_fields
        }
        return cls(
            **{
                **metadata,
                **timestamps,
                "etl_run_dt": date.fromisoformat(metadata["etl_run_dt"]),
            }
        )


class AuditLog:
    """The audit table, partitioned by business date and created on first write."""

    def __init__(self, table: Table):
        self.table = table
        self._latest: dict[str, AuditEntry] = {}

    def read(self) -> DataFrame:
        """Return all audit rows."""
        if not self.table.exists():
            return create_local_dataframe(self.table.folder.spark, [], AUDIT_SCHEMA)
        return self.table.read()

    def append(self, entries: Sequence[AuditEntry]) -> None:
        """Assign the next ``audit_sk`` values and append the entries as new files in their date partitions.

        Existing files are not listed or modified. Concurrent writers in different processes never lose
        rows but may assign duplicate keys, so use the invocation id to identify a run.
        """
        if not entries:
            return
        with self.table.lock, self.table.draft() as transaction:
            if not transaction.has():
                transaction.define(as_schema(AUDIT_SCHEMA), "etl_run_dt").notes[
                    _LAST_AUDIT_SK_KEY
                ] = 0
            last_sk = transaction.notes.get(_LAST_AUDIT_SK_KEY)
            if last_sk is None:
                last_sk = get_max_surrogate_key(transaction.read(), "audit_sk")
            rows = [
                (audit_sk, *astuple(entry))
                for audit_sk, entry in enumerate(entries, last_sk + 1)
            ]
            audit_df = create_local_dataframe(
                self.table.folder.spark, rows, AUDIT_SCHEMA
            )
            transaction.append(audit_df.coalesce(1), spans_slices=False)
            transaction.notes[_LAST_AUDIT_SK_KEY] = last_sk + len(entries)
            transaction.publish(exclusive=False)
        self._latest.update({entry.model_name: entry for entry in entries})

    def holds(self, entry: AuditEntry) -> bool:
        """Return whether the log already contains this entry."""
        if self._latest.get(entry.model_name) == entry:
            return True
        matches_entry = (
            (col("etl_run_dt") == date_literal(entry.etl_run_dt))
            & (col("invocation_id") == entry.invocation_id)
            & (col("model_name") == entry.model_name)
            & (col("model_status") == entry.model_status)
            & (
                col("model_exec_start_time")
                == timestamp_literal(entry.model_exec_start_time)
            )
        )
        return not self.read().filter(matches_entry).isEmpty()
