"""Validate settings, tables and columns without reading data, and report all failures together."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from loadstone.context import RunContext, parse_date
from loadstone.errors import Failure, LoadAborted, ValidationFailure
from loadstone.functions.columns import exclude_names
from loadstone.warehouse import Warehouse

Flag = bool | str


def is_enabled(flag: Flag) -> bool:
    """Return whether a flag, given as a boolean or as 'Y' or 'N', is enabled."""
    return flag is True or flag == "Y"


class Preflight:
    """Collects a load's validation failures. Column checks on a missing table are skipped to avoid duplicates.

    Attributes:
        warehouse: The warehouse used to look up tables.
        run: The context of the run being validated.
        target: The target schema, or None if the table does not exist.
        problems: The failures collected so far, with the load's failure code overrides applied.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        run: RunContext,
        target: str,
        failure_overrides: Mapping[Failure, Failure],
    ):
        self._wording = failure_overrides
        self.warehouse = warehouse
        self.run = run
        self.problems = list(run.problems())
        snapshot = warehouse.table(target).draft()
        self.target = snapshot.schema if snapshot.has() else None
        self.require(
            snapshot.has(), f"table {target} does not exist", Failure.TARGET_MISSING
        )

    def require(
        self, condition: object, detail: str, failure: Failure = Failure.INVALID_SETTING
    ) -> None:
        """Record a validation failure if the condition is falsy."""
        if not condition:
            self.problems.append(
                ValidationFailure(self._wording.get(failure, failure), detail)
            )

    @contextmanager
    def attempt(self) -> Iterator[None]:
        """Record validation errors raised inside the block instead of propagating them."""
        try:
            yield
        except LoadAborted as abort_error:
            self.problems.extend(abort_error.problems)
        except AnalysisException as error:
            self.require(False, error.getMessage(), Failure.SCHEMA_MISMATCH)
        except ValueError as error:
            self.require(False, str(error))

    def source(self, table_name: str) -> DataFrame | None:
        """Return a required source table, or record a failure and return None if it is missing."""
        df = self.warehouse.find(table_name)
        self.require(
            df is not None, f"table {table_name} does not exist", Failure.SOURCE_MISSING
        )
        return df

    def flags(self, **flags: Flag) -> None:
        """Check that each flag is a boolean, 'Y' or 'N'."""
        for name, flag in flags.items():
            is_valid = isinstance(flag, bool) or flag in ("Y", "N")
            self.require(is_valid, f"{name} must be Y or N, not {flag!r}")

    def dates(self, **dates: object) -> None:
        """Check that each setting is a date or an ISO date string."""
        for name, value in dates.items():
            self.require(parse_date(value), f"{name} {value!r} is not an ISO date")

    def lists(self, **column_lists: Sequence[str]) -> None:
        """Check that each setting is a non-empty list of column names."""
        for name, columns in column_lists.items():
            self.require(
                columns and not isinstance(columns, str),
                f"{name} must list at least one column",
            )

    def target_has(self, columns: Sequence[str]) -> None:
        """Check that the target has the given columns."""
        if self.target is not None:
            self._has("the target", self.target.names, columns)

    def source_has(
        self,
        df: DataFrame | None,
        columns: Sequence[str],
        source_name: str = "the batch",
    ) -> None:
        """Check that a batch or source table has the given columns."""
        if df is not None:
            self._has(source_name, df.columns, columns)

    def _has(
        self,
        table_name: str,
        actual_columns: Sequence[str],
        required_columns: Sequence[str],
    ) -> None:
        missing_columns = (
            []
            if isinstance(required_columns, str)
            else exclude_names(required_columns, actual_columns)
        )
        self.require(
            not missing_columns,
            f"{table_name} lacks the columns {missing_columns}",
            Failure.SCHEMA_MISMATCH,
        )
