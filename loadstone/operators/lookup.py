"""Point-in-time (as-of) join of facts to the dimension version valid at their event time.

A range join on key and time would fan out wherever versions overlap, and would compare every fact
of a hot key with all of its versions. Instead, the dimension is first resolved into disjoint spans.
Facts and spans are then unioned and sorted by key and time, and the latest span is forward-filled
onto each fact. This takes one sort regardless of the number of versions per key, and hot keys are
split into blocks by time range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    expr,
    lit,
    spark_partition_id,
    struct,
    when,
)

from loadstone.functions.columns import all_not_null, exclude_names
from loadstone.functions.times import epoch_micros
from loadstone.operators.running import (
    KeyedScan,
    following,
    greatest_before,
    last_seen,
    sum_before,
    sum_of_key,
)
from loadstone.operators.type2 import Dimension
from loadstone.sources.scratch import freeze

_END_OF_TIME = 2**62


def with_version_at(
    facts: DataFrame,
    versions: DataFrame,
    dimension: Dimension,
    time_column: str,
    columns: Sequence[str],
) -> DataFrame:
    """Add ``columns`` from the dimension version valid at each fact's ``time_column``.

    Facts are never dropped or duplicated. If versions overlap, the one with the latest start is
    used, with ties broken by the highest surrogate key. The added columns are null if no version
    matches or if the key or timestamp is null.
    """
    keys = dimension.keys
    keyed_versions = versions.filter(all_not_null(keys))
    spans = _build_disjoint_spans(
        keyed_versions, dimension, columns, KeyedScan.sized_for(keyed_versions, keys)
    )
    # Spans sort before facts with the same timestamp. The input partition ID breaks ties between facts
    # with the same key and timestamp, so that they can still be split into blocks.
    span_events = spans.selectExpr(
        *keys, "_start AS _at", "-1 AS _turn", "struct(_end, _version) AS _span"
    )
    fact_events = facts.select(
        *keys,
        epoch_micros(col(time_column)).alias("_at"),
        spark_partition_id().alias("_turn"),
        struct(*facts.columns).alias("_fact"),
    )
    events = fact_events.unionByName(span_events, allowMissingColumns=True)
    forward_filled = KeyedScan.sized_for(events, keys).add(
        events, ["_at", "_turn"], _latest=last_seen(col("_span"))
    )
    version = when(col("_at") < col("_latest._end"), col("_latest._version"))
    return forward_filled.filter("_turn >= 0").select(
        "_fact.*", *[version[name].alias(name) for name in columns]
    )


def _build_disjoint_spans(
    versions: DataFrame, dimension: Dimension, columns: Sequence[str], scan: KeyedScan
) -> DataFrame:
    """Return disjoint spans (``_start`` to ``_end``, in epoch microseconds) with their effective ``_version``.

    Non-overlapping versions become spans unchanged. In a well-formed dimension, that covers every version.
    """
    keys = dimension.keys
    order = dimension.version_order
    intervals = versions.select(
        *keys,
        dimension.surrogate_key,
        epoch_micros(col(dimension.valid_from)).alias("_start"),
        coalesce(epoch_micros(dimension.end()), lit(_END_OF_TIME)).alias("_end"),
        struct(*order, *exclude_names(columns, order)).alias("_version"),
    ).filter("_start < _end")
    windowed = scan.add(
        intervals,
        ["_start", dimension.surrogate_key],
        _reach=greatest_before(col("_end")),
        _next_start=following(col("_start")),
    )
    has_overlap = expr("(_start < _reach OR _next_start < _end) IS TRUE")
    flagged = freeze(
        windowed.select(
            *keys, "_start", "_end", "_version", has_overlap.alias("_overlaps")
        )
    )
    spans = flagged.filter("NOT _overlaps").drop("_overlaps")
    overlapping = flagged.filter("_overlaps")
    return (
        spans
        if overlapping.isEmpty()
        else spans.unionByName(freeze(_resolve_overlaps(overlapping, scan)))
    )


def _resolve_overlaps(intervals: DataFrame, scan: KeyedScan) -> DataFrame:
    """Split overlapping intervals at every endpoint and select the latest version for each segment.

    As in a segment tree, each key's segments are numbered and grouped into dyadic cells of 1, 2, 4, ...
    segments. An interval decomposes into at most two cells per level, each cell keeps only its latest
    version, and a segment belongs to one cell per level. An equi-join on the cell therefore finds the
    latest version without a self-join of versions, and the row count per version grows only
    logarithmically with the number of versions per key.
    """
    keys = scan.keys
    latest_version = F.max("_version").alias("_version")
    deduplicated = intervals.groupBy(*keys, "_start", "_end").agg(latest_version)
    numbered = scan.add(
        deduplicated.withColumn("_at", explode(array("_start", "_end"))),
        ["_at", "_start", "_end"],
        _piece=sum_before(lit(1)),
        _pieces=sum_of_key(lit(1)),
        _until=following(col("_at")),
    )
    endpoints = freeze(numbered.fillna(0, ["_piece"]))
    segment_ranges = endpoints.groupBy(*keys, "_start", "_end").agg(
        latest_version, F.min("_piece").alias("_first"), F.max("_piece").alias("_stop")
    )
    cells = (
        _split_into_dyadic_cells(segment_ranges)
        .groupBy(*keys, "_level", "_cell")
        .agg(latest_version)
    )
    probes = endpoints.filter("_at < _until").select(
        *keys, "_at", "_until", "_piece", _explode_levels("_pieces - 1")
    )
    probes = probes.withColumn("_cell", expr("shiftright(_piece, _level)"))
    # Force a sort-merge join: Spark's size estimates ignore exploded rows, causing oversized broadcasts.
    matches = probes.join(cells.hint("merge"), [*keys, "_level", "_cell"])
    return matches.groupBy(
        *keys, col("_at").alias("_start"), col("_until").alias("_end")
    ).agg(latest_version)


def _split_into_dyadic_cells(segment_ranges: DataFrame) -> DataFrame:
    """Explode each range ``[_first, _stop)`` into maximal dyadic cells, keyed by ``_level`` and ``_cell``."""
    first_cell = expr("shiftright(_first - 1, _level) + 1")
    last_cell = expr("shiftright(_stop, _level) - 1")
    unpaired_cells = array_compact(
        array(
            when(first_cell % 2 != 0, first_cell), when(last_cell % 2 == 0, last_cell)
        )
    )
    ranges_by_level = segment_ranges.select(
        "*", _explode_levels("_stop - _first")
    ).filter(first_cell <= last_cell)
    return ranges_by_level.withColumn("_cell", explode(unpaired_cells))


def _explode_levels(segment_count_expr: str) -> Column:
    """Generate one row per ``_level`` whose cell size is at most ``segment_count_expr``."""
    return expr(f"explode(sequence(0, length(bin({segment_count_expr})) - 1))").alias(
        "_level"
    )
