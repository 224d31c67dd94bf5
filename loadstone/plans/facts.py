"""Loads that link facts to the versions of an SCD type 2 dimension."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from loadstone.audit import Counts
from loadstone.errors import Failure
from loadstone.functions.columns import conform_to_schema, all_not_null
from loadstone.functions.times import timestamp_literal
from loadstone.operators.integrity import orphans
from loadstone.operators.joins import left_join_lookup, semi_join
from loadstone.operators.lookup import with_version_at
from loadstone.operators.timeline import SURVIVING_KEY
from loadstone.operators.type2 import Dimension, open_versions
from loadstone.plans.base import DataCheck, Load, QueryLoad, LoadContext, enforce_checks
from loadstone.plans.history import KEY_MAP
from loadstone.plans.housekeeping import rewrite_affected
from loadstone.plans.preflight import Preflight
from loadstone.plans.staging import StagingLoad
from loadstone.plans.type2 import last_surrogate_key
from loadstone.sources.scratch import freeze


@dataclass(frozen=True, kw_only=True)
class KeyedFactLoad(StagingLoad):
    """Overwrite a table with facts enriched by a point-in-time dimension lookup.

    The lookup columns are null if no version was valid at the event time. No fact is dropped or
    duplicated.

    Attributes:
        versions: The name of the SCD type 2 table.
        dimension: Its key and control columns. The facts have the same key columns.
        happened_at: The facts' event timestamp column.
        looked_up: The columns to look up from the version, usually just its surrogate key.
    """

    versions: str
    dimension: Dimension
    happened_at: str
    looked_up: Sequence[str]

    def inspect(self, batch: DataFrame | None, preflight: Preflight) -> None:
        super().inspect(batch, preflight)
        dimension = self.dimension
        preflight.lists(keys=dimension.keys, looked_up=self.looked_up)
        preflight.source_has(batch, [*dimension.keys, self.happened_at])
        required_columns = [
            *dimension.keys,
            *dimension.version_order,
            dimension.valid_to,
            *self.looked_up,
        ]
        preflight.source_has(
            preflight.source(self.versions), required_columns, self.versions
        )

    def write(self, batch: DataFrame, context: LoadContext) -> Counts:
        facts = batch.drop(*self.looked_up)
        versions = context.warehouse.read(self.versions)
        enriched_df = with_version_at(
            facts, versions, self.dimension, self.happened_at, self.looked_up
        )
        return super().write(enriched_df, context)

    @property
    def _filled_columns(self) -> list[str]:
        return list(self.looked_up)


@dataclass(frozen=True, kw_only=True)
class RekeyFacts(Load):
    """Remap fact foreign keys to the versions retained after a dimension's compaction.

    Attributes:
        versions: The name of the compacted SCD type 2 table.
        column: The target's foreign key column, which references the dimension's surrogate key.
    """

    versions: str
    column: str

    def prepare(self, preflight: Preflight) -> DataFrame | None:
        preflight.target_has([self.column])
        return preflight.source(f"{self.versions}.{KEY_MAP}")

    def write(self, key_map: DataFrame, context: LoadContext) -> Counts:
        join_keys = [self.column]
        key_changes_df = key_map.toDF(self.column, SURVIVING_KEY).filter(
            col(self.column) != col(SURVIVING_KEY)
        )

        def remap_keys(facts: DataFrame) -> DataFrame:
            joined_df = left_join_lookup(
                facts, key_changes_df, join_keys, "_move", nulls_match=False
            )
            return joined_df.withColumn(
                self.column, coalesce(col("_move")[SURVIVING_KEY], self.column)
            )

        affected_df = semi_join(
            context.draft.read(), key_changes_df, join_keys, nulls_match=False
        )
        return Counts(updated=rewrite_affected(context.draft, affected_df, remap_keys))


@dataclass(frozen=True, kw_only=True)
class InferMembers(QueryLoad):
    """Insert an inferred member for each fact key that has no version in the dimension.

    An inferred member is an active placeholder with only its key populated. The late-arriving
    dimension record closes it like any other change. Existing versions are not rewritten.

    Attributes:
        dimension: The target's key and control columns.
        seen_at: The facts' event timestamp column. A placeholder is valid from its key's earliest
            event, falling back to the load timestamp.
    """

    dimension: Dimension
    seen_at: str

    def inspect(self, batch: DataFrame | None, preflight: Preflight) -> None:
        preflight.lists(keys=self.dimension.keys)
        preflight.target_has([*self.dimension.keys, *self.dimension.control_columns])
        preflight.source_has(batch, [*self.dimension.keys, self.seen_at])

    def write(self, batch: DataFrame, context: LoadContext) -> Counts:
        transaction = context.draft
        dimension = self.dimension
        keys = self.dimension.keys
        first_seen = coalesce(
            F.min(self.seen_at), timestamp_literal(context.run.load_ts)
        )
        fact_keys_df = freeze(
            batch.filter(all_not_null(keys))
            .groupBy(*keys)
            .agg(first_seen.alias(dimension.valid_from))
        )
        existing_df = transaction.read()
        orphan_keys_df = orphans(fact_keys_df, existing_df, keys)
        placeholders_df = open_versions(
            conform_to_schema(
                orphan_keys_df, existing_df.drop(dimension.surrogate_key).schema
            ),
            dimension,
            col(dimension.valid_from),
            last_surrogate_key(transaction, dimension),
        )
        write_result = transaction.append(placeholders_df, spans_slices=False)
        enforce_checks(
            DataCheck(
                Failure.ORPHANS,
                "keys still unknown",
                orphans(fact_keys_df, transaction.read(), keys),
            )
        )
        return Counts(inserted=write_result.count)
