"""Track completed batches in the target's metadata, so progress is committed atomically with the data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from loadstone.audit import AuditEntry, Counts

BUSINESS_DATES = "business date"

# Spark replays only a stream's last micro-batch, so only the latest series with this prefix is kept.
MICRO_BATCH = "micro-batch"

_RECEIPTS = "receipts"


@dataclass(frozen=True)
class Batch:
    """Identifies a batch by ``name`` within a ``series``, such as a single business date."""

    series: str
    name: str


class Progress:
    """A model's checkpoint state, stored in the table metadata."""

    def __init__(self, notes: dict, model_name: str):
        self._receipt = notes.setdefault(_RECEIPTS, {}).setdefault(
            model_name, {"entries": [], "series": {}}
        )

    @property
    def entries(self) -> list[AuditEntry]:
        """The last load's audit entries, which may be missing from the audit log after an interruption."""
        return [AuditEntry.from_note(entry) for entry in self._receipt["entries"]]

    def names_in(self, series: str) -> list[str]:
        """Return the names of the committed batches in a series."""
        return list(self._receipt["series"].get(series, ()))

    def counts_of(self, batch: Batch) -> Counts | None:
        """Return a batch's row counts, or None if it has not been committed."""
        batch_record = self._receipt["series"].get(batch.series, {}).get(batch.name)
        return batch_record and Counts(*batch_record["counts"])

    def note(
        self,
        batch: Batch | None,
        load_ts: datetime,
        counts: Counts,
        entries: Sequence[AuditEntry],
    ) -> None:
        """Record a load that is about to be committed."""
        self._receipt["entries"] = [entry.to_note() for entry in entries]
        if batch is None:
            return
        batches_by_series = self._receipt["series"]
        if batch.series.startswith(MICRO_BATCH):
            for series in [
                name
                for name in batches_by_series
                if name.startswith(MICRO_BATCH) and name != batch.series
            ]:
                del batches_by_series[series]
        totals = [counts.inserted, counts.updated, counts.deleted]
        batches_by_series.setdefault(batch.series, {})[batch.name] = {
            "load_ts": load_ts.isoformat(),
            "counts": totals,
        }


def reset_batch_progress(notes: dict, cut_off: datetime) -> None:
    """Clear every model's progress for batches loaded at or after ``cut_off`` so they can be reprocessed."""
    for checkpoint in notes.get(_RECEIPTS, {}).values():
        for batches in checkpoint["series"].values():
            for name, batch_record in list(batches.items()):
                if datetime.fromisoformat(batch_record["load_ts"]) >= cut_off:
                    del batches[name]
