"""Execution context shared by all loads in a run."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from datetime import date, datetime
from zoneinfo import ZoneInfo

from loadstone.errors import Failure, ValidationFailure


def parse_date(value: object) -> date | None:
    """Parse a date or ISO date string, returning None for invalid input."""
    try:
        return date.fromisoformat(str(value))
    except ValueError:
        return None


@dataclass(frozen=True)
class RunContext:
    """Business date, load timestamp and invocation id of a run.

    Operators get the time from this context, never from the system clock, so runs are reproducible.

    Attributes:
        run_date: The business date, as a date or ISO string. It is validated with the rest of the
            load configuration so that all errors are reported together.
        load_ts: The wall-clock time in ``time_zone`` that is written to rows. If None, the load's
            start time is used.
        invocation_id: Correlates the audit rows of loads in the same run.
        time_zone: The time zone of ``load_ts`` and audit timestamps. Wall-clock time repeats an hour
            when daylight saving ends, so UTC is the safe choice for SCD Type 2 history.
    """

    run_date: date | str
    load_ts: datetime | None = None
    invocation_id: str = field(default_factory=lambda: str(uuid.uuid4()))
    time_zone: str = "UTC"

    @property
    def business_date(self) -> date | None:
        """``run_date`` as a date, or None if it is invalid."""
        return parse_date(self.run_date)

    def now(self) -> datetime:
        """Return the current time in the run's time zone as a naive datetime."""
        return datetime.now(ZoneInfo(self.time_zone)).replace(tzinfo=None)

    def pinned(self) -> RunContext:
        """Return a copy with ``load_ts`` resolved to a naive datetime in ``time_zone``, defaulting to now."""
        load_ts = self.load_ts or self.now()
        if load_ts.tzinfo:
            load_ts = load_ts.astimezone(ZoneInfo(self.time_zone)).replace(tzinfo=None)
        return replace(self, load_ts=load_ts)

    def problems(self) -> Iterator[ValidationFailure]:
        """Yield validation failures that prevent a load from running in this context."""
        if self.business_date is None:
            yield ValidationFailure(
                Failure.INVALID_SETTING,
                f"run date {self.run_date!r} is not an ISO date",
            )
