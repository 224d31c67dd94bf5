"""Load errors and the failure descriptions recorded in the audit log."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from enum import StrEnum


class Failure(StrEnum):
    """Failure descriptions for the audit log. Reports match on these exact strings, so do not change them."""

    SOURCE_MISSING = "STAGING TABLE DOESNOT EXIST"
    INTEGRATION_SOURCE_MISSING = "INTEGRATION TABLE DOESNOT EXIST"
    TARGET_MISSING = "TARGET TABLE DOESNOT EXIST"
    INTEGRATION_TARGET_MISSING = "INTERMEDIATE TABLE DOESNOT EXIST"
    SCHEMA_MISMATCH = "SCHEMA MISMATCH BETWEEN SOURCE AND TARGET TABLE HAPPENED"
    INTEGRATION_SCHEMA_MISMATCH = (
        "SCHEMA MISMATCH BETWEEN STG TABLE AND INT TABLE HAPPENED"
    )
    LOSSY_CAST = "VALUE DOES NOT FIT THE TARGET TYPE"
    HASH_MISMATCH = "HASH VALUE CHECK FAILED"
    DUPLICATE_KEYS = "DUPLICATE VALUE EXISTS IN SOURCE"
    INVALID_SETTING = "INVALID LOAD CONFIGURATION"
    STAGE_MISSING = "STAGE IS MISSING OR EMPTY"
    EMPTY_SOURCE = "SOURCE IS EMPTY"
    REJECTED_RECORDS = "TOO MANY REJECTED RECORDS"
    WRONG_DATE = "SOURCE HOLDS ROWS OF ANOTHER DATE"
    BACKDATED = "LOAD TIME PRECEDES AN EARLIER LOAD"
    ORPHANS = "ORPHAN KEYS EXIST"
    UNEXPECTED = "LOAD FAILED WITH AN ERROR"


@dataclass(frozen=True)
class ValidationFailure:
    """A failed validation that aborts a load. ``count`` is the number of offending rows or keys."""

    failure: Failure
    detail: str
    count: int = 1


class LoadAborted(Exception):
    """Raised when a load aborts, leaving its target unchanged. ``problems`` lists all failures found."""

    def __init__(self, *problems: ValidationFailure):
        super().__init__(*problems)
        self.problems = problems

    def __str__(self) -> str:
        return "\n".join(
            f"{problem.failure}: {problem.detail}" for problem in self.problems
        )


def raise_on_failures(failures: Iterable[ValidationFailure]) -> None:
    """Raise ``LoadAborted`` with all distinct failures, if any, so one run reports everything to fix."""
    if unique_failures := list(dict.fromkeys(failures)):
        raise LoadAborted(*unique_failures)
