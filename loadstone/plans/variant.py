"""Loads that parse a column of JSON payloads into typed tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from loadstone.audit import Counts
from loadstone.operators.variant import (
    IS_READABLE,
    PayloadField,
    explode_payload_array,
    parse_payloads,
)
from loadstone.plans.base import QueryLoad, LoadContext
from loadstone.plans.preflight import Preflight
from loadstone.sources.tables import REJECTS


@dataclass(frozen=True, kw_only=True)
class VariantLoad(QueryLoad):
    """Overwrite a table with one typed row per payload.

    Payloads that are not valid JSON objects overwrite the target's ``rejects`` section.

    Attributes:
        payload: The column of JSON strings or variants.
        members: The JSON path and data type of each extracted column.
        carried: Passthrough columns, copied unchanged to both parsed and rejected rows.
    """

    payload: str
    members: Mapping[str, PayloadField]
    carried: Sequence[str] = ()

    def inspect(self, batch: DataFrame | None, preflight: Preflight) -> None:
        preflight.lists(members=list(self.members))
        preflight.source_has(batch, [self.payload, *self.carried])
        preflight.target_has([*self.carried, *self.members])

    def write(self, batch: DataFrame, context: LoadContext) -> Counts:
        txn = context.draft
        parsed_df = parse_payloads(batch, self.payload, self.members, self.carried)
        txn.clear()
        inserted, rejected_df = txn.append_sound(
            parsed_df, col(IS_READABLE), [*self.carried, self.payload]
        )
        txn.clear(REJECTS)
        txn.append(rejected_df, REJECTS)
        return Counts(inserted=inserted)


@dataclass(frozen=True, kw_only=True)
class FlattenLoad(VariantLoad):
    """Explode an array in the payloads and overwrite a child table with one typed row per element.

    Attributes:
        array_path: The JSON path of the array. Paths in ``members`` are relative to each element.
        index_column: The column for each element's zero-based index.
    """

    array_path: str
    index_column: str

    def inspect(self, batch: DataFrame | None, preflight: Preflight) -> None:
        super().inspect(batch, preflight)
        preflight.target_has([self.index_column])

    def write(self, batch: DataFrame, context: LoadContext) -> Counts:
        exploded_df = explode_payload_array(
            batch,
            self.payload,
            self.array_path,
            self.index_column,
            self.members,
            self.carried,
        )
        context.draft.clear()
        return Counts(inserted=context.draft.append(exploded_df).count)
