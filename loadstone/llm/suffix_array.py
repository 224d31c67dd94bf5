"""Suffix array and longest common prefix (LCP) construction by distributed prefix doubling, without Python UDFs.

A suffix's lexicographic ``name`` is an array that sorts and compares like its first ``width`` symbols. Each
pass sorts tuples of names spaced ``width`` apart and appends each tuple's rank to the name. Since a shuffle
costs far more than a wider tuple, one pass performs several doublings at once (Dementiev et al., 2008).
A sequence is excluded from later passes once the names cover its full length, so passes shrink quickly.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    lead,
    lit,
    monotonically_increasing_id,
    when,
)

from loadstone.llm.frames import skew_aware_join, materialize, with_global_rank


@dataclass(frozen=True)
class NamedSuffixes:
    """The input ``rows`` with their final ``name``, and the tuples for each width in ascending order."""

    rows: DataFrame
    levels: dict[int, DataFrame]


def name_suffixes(symbols: DataFrame, doublings_per_pass: int = 3) -> NamedSuffixes:
    """Assign lexicographic names to the suffixes of sequences given as ``doc, pos, symbol, remaining, length``.

    A document may contain several sequences, separated by gaps in ``pos``. ``length`` is the sequence
    length and ``remaining`` is the suffix length. Other columns are passed through.
    """
    growth_factor, width = 2**doublings_per_pass, 1
    df = materialize(
        _with_tuples(
            symbols.withColumn("name", array("symbol")).drop("symbol"),
            width,
            growth_factor,
        )
    )
    max_length = df.agg(F.max("length")).first()[0] or 0
    levels, finished = {width: df}, []
    while width < max_length:
        df = materialize(
            _with_tuples(
                _refine_suffix_names(df, width), width * growth_factor, growth_factor
            )
        )
        width *= growth_factor
        finished.append(df.filter(col("length") < width))
        df = df.filter(col("length") >= width)
        if width <= max_length:
            levels[width] = df
    return NamedSuffixes(
        reduce(DataFrame.unionByName, finished, df).drop("tuple"), levels
    )


def build_suffix_array(suffixes: NamedSuffixes, entries: DataFrame) -> DataFrame:
    """Sort entries, one per distinct ``name``, each with a suffix start position in ``first`` (``doc, pos``).

    Adds a consecutive ``rank``, the sorted ``block`` that contains it, and ``lcp``: the length of the
    longest common prefix with the previous suffix.
    """
    ranked = with_global_rank(entries, "name")
    predecessors = ranked.select(
        (col("rank") + 1).alias("rank"), col("first").alias("before")
    )
    pairs = ranked.join(predecessors, "rank", "left").withColumn("lcp", lit(0))
    # From the widest level down, extend the LCP by the names that match right after the known prefix.
    for width, level in reversed(suffixes.levels.items()):
        for side in ("first", "before"):
            tuples = level.select("doc", "pos", col("tuple").alias(f"{side}_tuple"))
            join_condition = (col(f"{side}.doc") == col("doc")) & (
                col(f"{side}.pos") + col("lcp") == col("pos")
            )
            pairs = pairs.join(tuples, join_condition, "left").drop("doc", "pos")
        n_matching = expr(
            "array_position(zip_with(first_tuple, before_tuple, (a, b) -> a = b), false) - 1"
        )
        increment = width * coalesce(n_matching.cast("int"), lit(0))
        pairs = pairs.withColumn("lcp", col("lcp") + increment).drop(
            "first_tuple", "before_tuple"
        )
    return pairs.drop("before")


def _with_tuples(df: DataFrame, width: int, growth_factor: int) -> DataFrame:
    """Add a ``tuple`` of the names at multiples of ``width`` from each position, padded with empty names."""
    doc_window = Window.partitionBy("doc").orderBy("pos")
    offsets = (min(multiple * width, 2**31 - 1) for multiple in range(1, growth_factor))
    empty_name = array().cast("array<long>")
    lead_names = (
        when(col("remaining") > n, lead("name", n).over(doc_window)).otherwise(
            empty_name
        )
        for n in offsets
    )
    return df.withColumn("tuple", array("name", *lead_names))


def _refine_suffix_names(df: DataFrame, width: int) -> DataFrame:
    """Append the tuple's rank to the name of every suffix longer than ``width``.

    Only distinct tuples are sorted, so duplicates add no sort cost and ranks are stable across task retries.
    """
    tuples = df.filter(col("remaining") > width).select("tuple").distinct()
    ranks = tuples.orderBy("tuple").withColumn("order", monotonically_increasing_id())
    name = when(col("order").isNull(), col("name")).otherwise(
        concat("name", array("order"))
    )
    return (
        skew_aware_join(df, ranks, ["tuple"], "left")
        .withColumn("name", name)
        .drop("order", "tuple")
    )
