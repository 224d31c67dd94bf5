"""SCD type 3 dimensions: one row per key, with previous values stored in history columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, struct, when
from pyspark.sql.types import StructField, StructType

from loadstone.functions.columns import (
    intersect_names,
    conform_to_schema,
    get_fields,
    matches_struct,
    exclude_names,
    yes_no_flag,
)
from loadstone.functions.hashing import row_hash
from loadstone.functions.times import date_literal
from loadstone.operators.joins import left_join_lookup, unmatched
from loadstone.operators.stamps import HASH_KEY
from loadstone.operators.type2 import ACTION, INSERTED, UPDATED


@dataclass(frozen=True)
class Type3Dimension:
    """The key, history and control columns of an SCD type 3 table.

    Attributes:
        keys: The natural key columns, compared with null-safe equality.
        history: Maps each tracked column to its history columns, oldest first.
        update_date: The column holding the business date of a row's last change.
        hash_column: The row hash column for changed rows, or None to skip hashing.
    """

    keys: Sequence[str]
    history: Mapping[str, Sequence[str]]
    update_date: str = "update_date"
    hash_column: str | None = HASH_KEY

    @property
    def tracked(self) -> list[str]:
        """The columns whose history is tracked."""
        return list(self.history)

    @property
    def history_columns(self) -> list[str]:
        """All history columns."""
        return [name for names in self.history.values() for name in names]

    @property
    def control_columns(self) -> list[str]:
        """The columns populated by the load rather than the source."""
        return [
            name
            for name in (*self.history_columns, self.update_date, self.hash_column)
            if name
        ]

    def missing_history(self, schema: StructType) -> list[StructField]:
        """Return the history fields missing from the schema, each with its tracked column's type."""
        return [
            StructField(name, get_fields(schema, [column])[0].dataType)
            for column, names in self.history.items()
            for name in exclude_names(names, schema.names)
        ]


def change_flags(
    target: DataFrame, batch: DataFrame, dimension: Type3Dimension
) -> DataFrame:
    """Return the batch's keys and tracked columns, with a ``<column>_ind`` flag per tracked column.

    The flag is 'Y' if any target row for the key has a different value; new keys get 'N'. Comparing
    with the min and max per key is sufficient, so duplicate target keys are aggregated before the join.
    """
    values = {name: struct(col(name).alias("value")) for name in dimension.tracked}
    min_max_df = target.groupBy(*dimension.keys).agg(
        *[
            array(F.min(value), F.max(value)).alias(name)
            for name, value in values.items()
        ]
    )
    output_columns = []
    for name, value in values.items():
        min_max = col("_held")[name]
        output_columns += [
            name,
            yes_no_flag((min_max[0] != value) | (min_max[1] != value)).alias(
                f"{name}_ind"
            ),
        ]
    joined_df = left_join_lookup(
        batch, min_max_df, dimension.keys, "_held", nulls_match=True
    )
    return joined_df.select(*dimension.keys, *output_columns)


def shift_history(
    target: DataFrame, batch: DataFrame, dimension: Type3Dimension, run_date: date
) -> DataFrame:
    """Shift replaced values into their history columns, and mark changed rows in ``load_action``.

    Each tracked column shifts independently, and untracked columns are unchanged. The batch must
    have one row per key.
    """
    incoming = col("_incoming")

    def has_changed(names: Sequence[str]) -> Column:
        return incoming.isNotNull() & ~matches_struct(names, incoming)

    any_changed = has_changed(dimension.tracked)
    updates = {dimension.update_date: (any_changed, date_literal(run_date))}
    for column, history_columns in dimension.history.items():
        updates[column] = (has_changed([column]), incoming[column])
        for older, newer in pairwise([*history_columns, column]):
            updates[older] = (has_changed([column]), col(newer))
    update_exprs = {
        name: when(*update).otherwise(col(name)) for name, update in updates.items()
    }

    incoming_df = batch.select(*dimension.keys, *dimension.tracked)
    joined_df = left_join_lookup(
        target, incoming_df, dimension.keys, "_incoming", nulls_match=True
    )
    return joined_df.withColumns(
        {**update_exprs, ACTION: when(any_changed, UPDATED)}
    ).drop("_incoming")


def build_new_member_rows(
    target: DataFrame, batch: DataFrame, dimension: Type3Dimension, run_date: date
) -> DataFrame:
    """Build rows to insert for batch keys missing from the target, with null history columns."""
    unmatched_df = unmatched(batch, target, dimension.keys, nulls_match=True)
    inserts_df = unmatched_df.withColumn(dimension.update_date, date_literal(run_date))
    return conform_to_schema(inserts_df, target.schema).withColumn(
        ACTION, lit(INSERTED)
    )


def apply_batch(
    target: DataFrame, batch: DataFrame, dimension: Type3Dimension, run_date: date
) -> DataFrame:
    """Merge a batch and return the full dimension with ``load_action``.

    For updated and inserted rows, the row hash is computed from the post-merge values of the
    columns that the batch supplies.
    """
    merged_df = shift_history(target, batch, dimension, run_date).unionByName(
        build_new_member_rows(target, batch, dimension, run_date)
    )
    if not dimension.hash_column:
        return merged_df
    columns_to_hash = exclude_names(
        intersect_names(target.columns, batch.columns), dimension.control_columns
    )
    new_hash = when(
        col(ACTION).isNotNull(), row_hash(merged_df.schema, columns_to_hash)
    )
    return merged_df.withColumn(
        dimension.hash_column, new_hash.otherwise(col(dimension.hash_column))
    )
