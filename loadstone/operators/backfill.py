"""Backfill the full history of a slowly changing dimension (SCD) in one pass instead of replaying each load."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    from_json,
    get,
    lag,
    lead,
    lit,
    min_by,
    sort_array,
    struct,
    when,
)

from loadstone.functions.columns import matches_struct, exclude_names
from loadstone.functions.hashing import row_hash
from loadstone.operators.keys import get_latest_per_key
from loadstone.operators.running import KeyedScan, following, previous
from loadstone.operators.type2 import Dimension
from loadstone.operators.type3 import Type3Dimension

EXTRACT_NO = "extract_no"


@dataclass(frozen=True)
class ExtractArchive:
    """An archive of dated extracts, deduplicated to one row per key and date.

    Each key has at most one row per extract date, regardless of duplicates in the source. This
    bounds the size of every window partition and collected list below.

    Attributes:
        rows: The business columns and ``extract_no``, the index of the row's date in ``dates``.
        dates: The extract dates, in ascending order.
    """

    rows: DataFrame
    dates: Sequence[date]

    @classmethod
    def from_archive(
        cls,
        archive: DataFrame,
        keys: Sequence[str],
        columns: Sequence[str],
        date_column: str,
        order_by: Sequence[str],
    ) -> ExtractArchive:
        """Keep the latest row per key and date according to ``order_by``. Rows with a null date are dropped."""
        dated = archive.filter(col(date_column).isNotNull())
        dates = sorted(day for (day,) in dated.select(date_column).distinct().collect())
        projected = dated.select(
            *columns, *exclude_names([date_column, *order_by], columns)
        )
        latest = get_latest_per_key(projected, [*keys, date_column], order_by)
        extract_no = (
            array_position(_date_array(dates), col(date_column)).cast("int") - 1
        )
        return cls(latest.select(*columns, extract_no.alias(EXTRACT_NO)), dates)

    @property
    def columns(self) -> list[str]:
        """The business columns."""
        return exclude_names(self.rows.columns, [EXTRACT_NO])

    def date_of(self, extract_no: Column) -> Column:
        """Return the date of an extract, or null if ``extract_no`` is out of range."""
        return get(_date_array(self.dates), extract_no)

    def last(self) -> DataFrame:
        """Return the rows of the latest extract."""
        return self.rows.filter(col(EXTRACT_NO) == len(self.dates) - 1).drop(EXTRACT_NO)


def _date_array(dates: Sequence[date]) -> Column:
    return from_json(lit(json.dumps([day.isoformat() for day in dates])), "array<date>")


def build_type2_from_extracts(
    extracts: ExtractArchive, dimension: Dimension, tracked: Sequence[str]
) -> DataFrame:
    """Build the SCD Type 2 versions that a full load of each extract, at midnight on its date, would produce.

    A version is a run of consecutive extracts in which a key's tracked values are unchanged. The result
    includes the ``extract_no`` that opened each version. Surrogate keys are not yet assigned.
    """
    extract_no = col(EXTRACT_NO)
    key_window = Window.partitionBy(*dimension.keys).orderBy(EXTRACT_NO)

    def is_boundary(offset: int) -> Column:
        adjacent_row = lead(struct(EXTRACT_NO, *tracked), offset).over(key_window)
        return ~(
            matches_struct(tracked, adjacent_row)
            & (adjacent_row[EXTRACT_NO] == extract_no + offset)
        )

    flagged = extracts.rows.withColumns(
        {"_opens": is_boundary(-1), "_closes": is_boundary(1)}
    )
    last_seen = when(col("_closes"), extract_no).otherwise(
        lead(extract_no).over(key_window)
    )
    version_starts = (
        flagged.filter("_opens OR _closes")
        .withColumn("_last_seen", last_seen)
        .filter("_opens")
    )
    versions = version_starts.withColumns(
        {
            dimension.valid_from: extracts.date_of(extract_no).cast("timestamp_ntz"),
            **dimension.ending_at(
                extracts.date_of(col("_last_seen") + 1).cast("timestamp_ntz")
            ),
        }
    )
    return dimension.with_hash(versions, extracts.columns).drop(
        "_opens", "_closes", "_last_seen"
    )


def build_type3_from_extracts(
    extracts: ExtractArchive, dimension: Type3Dimension
) -> DataFrame:
    """Build the SCD Type 3 rows that loading the extracts into an empty table would produce."""
    keys = dimension.keys
    key_window = Window.partitionBy(*keys).orderBy(EXTRACT_NO)
    previous_values = lag(struct(*dimension.tracked)).over(key_window)
    changes = extracts.rows.withColumn("_previous", previous_values).filter(
        ~matches_struct(dimension.tracked, col("_previous"))
    )

    def collect_history_desc(column: str) -> Column:
        change = when(
            ~matches_struct([column], col("_previous")), struct(EXTRACT_NO, column)
        )
        return sort_array(collect_list(change), asc=False)[column]

    untracked = exclude_names(extracts.columns, [*keys, *dimension.tracked])
    members = changes.groupBy(*keys).agg(
        *[min_by(name, EXTRACT_NO).alias(name) for name in untracked],
        *[
            get(collect_history_desc(column), i).alias(name)
            for column, history_columns in dimension.history.items()
            for i, name in enumerate([column, *reversed(history_columns)])
        ],
        extracts.date_of(F.max(EXTRACT_NO)).alias(dimension.update_date),
    )
    if not dimension.hash_column:
        return members
    return members.withColumn(
        dimension.hash_column, row_hash(members.schema, extracts.columns)
    )


def build_type2_from_changes(
    changes: DataFrame,
    dimension: Dimension,
    columns: Sequence[str],
    changed_at: str,
    order_by: Sequence[str],
) -> DataFrame:
    """Build SCD Type 2 versions by event time, so arrival order does not matter.

    For changes with the same key and timestamp, the last by ``order_by`` is kept. No-op changes create
    no version, and changes with a null timestamp are dropped. Surrogate keys are not yet assigned.
    """
    keys = dimension.keys
    tracked = exclude_names(columns, keys)
    valid_changes = changes.filter(col(changed_at).isNotNull())
    scan = KeyedScan.sized_for(valid_changes, keys)
    projected = valid_changes.select(
        *columns, *exclude_names([changed_at, *order_by], columns)
    )
    deduplicated = get_latest_per_key(projected, [*keys, changed_at], order_by)

    with_previous = scan.add(
        deduplicated, [changed_at], _previous=previous(struct(changed_at, *tracked))
    )
    version_starts = with_previous.filter(
        ~matches_struct(tracked, col("_previous"))
    ).select(*columns, col(changed_at).alias(dimension.valid_from))
    versions = scan.add(
        version_starts,
        [dimension.valid_from],
        _end=following(col(dimension.valid_from)),
    )
    end_dated = versions.withColumns(dimension.ending_at(col("_end"))).drop("_end")
    return dimension.with_hash(end_dated, columns)
