"""Deduplicate runs of lines using a suffix array over line IDs. No Python code runs on the executors.

A line that occurs once cannot be part of a duplicate run, so it only separates the line ID sequences
that go into the suffix array. Suffixes that share their first ``depth`` lines form an LCP (longest
common prefix) interval in that array. All but the earliest occurrence in an interval are duplicates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    desc,
    element_at,
    explode,
    flatten,
    greatest,
    inline,
    isnull,
    lead,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from loadstone.llm.frames import (
    WORD,
    keeps_only_result,
    let,
    skew_aware_join,
    materialize,
    merge_spans,
    map_span_gaps,
    packed,
    total_span_length,
    unpack_columns,
    with_exclusive_prefix_sum,
)
from loadstone.llm.suffix_array import name_suffixes, build_suffix_array


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = 1, min_chars: int = 1, doublings_per_pass: int = 3
) -> DataFrame:
    """Remove duplicate line runs from ``text``, and add ``removed_runs`` and ``n_removed_lines``.

    A line is removed if it is in a run of at least ``min_lines`` lines and ``min_chars`` characters that
    also starts at an earlier position, ordered by ``doc_id`` and then line number. The defaults remove
    every later occurrence of a line, however short; raise either threshold to keep coincidental matches
    such as a closing brace in source code. Lines are split on LF and compared exactly. Blank lines are
    ignored when matching and are removed only inside a removed run. ``removed_runs`` lists the maximal
    runs as zero-based, half-open line ranges.

    No rows are dropped. Null and empty texts are unchanged, and a fully duplicated text becomes empty.
    Null ids sort last. Rows that share an id are ordered by text hash; if the hashes also match, they are
    treated as one document and get the same result. Run length is unbounded. Empty input returns no rows.
    """
    if min(min_lines, min_chars, doublings_per_pass) < 1:
        raise ValueError("min_lines, min_chars and doublings_per_pass must be positive")
    doc_key = struct(
        isnull("doc_id").alias("late"),
        col("doc_id").alias("id"),
        xxhash64("text").alias("tie"),
    )
    keyed = docs.select(packed(docs.columns), doc_key.alias("doc"))
    texts = docs.select(doc_key.alias("doc"), col("text").cast("string").alias("text"))
    joined = keyed.join(
        _find_duplicate_spans(texts, min_lines, min_chars, doublings_per_pass),
        "doc",
        "left",
    )

    text = col(f"row.c{[name.lower() for name in docs.columns].index('text')}")
    unchanged = struct(
        text.alias("text"),
        array().cast("array<struct<start:int,end:int>>").alias("removed_runs"),
    )
    deduplicated = let(
        split(text, "\n"), lambda lines: _remove_line_spans(lines, col("spans"))
    )
    result = joined.select(
        "row",
        inline(array(when(col("spans").isNull(), unchanged).otherwise(deduplicated))),
    )
    result = result.withColumn(
        "n_removed_lines", total_span_length(col("removed_runs"))
    )
    return unpack_columns(
        result, docs.columns, ["text", "removed_runs", "n_removed_lines"]
    )


@keeps_only_result
def _find_duplicate_spans(
    texts: DataFrame, min_lines: int, min_chars: int, doublings_per_pass: int
) -> DataFrame:
    """Return the ``spans`` to remove from each ``doc``, indexed over its non-blank lines."""
    sequences = _build_line_sequences(_find_repeated_lines(texts), min_lines, min_chars)
    suffixes = name_suffixes(sequences, doublings_per_pass)
    run_starts = suffixes.rows.filter("shortest IS NOT NULL").withColumn(
        "place", struct("doc", "pos")
    )
    entries = materialize(
        run_starts.groupBy("name", "shortest", "longest").agg(
            F.min("place").alias("first")
        )
    )

    # Identical suffixes share one suffix array entry; all but the first are duplicates in their entirety.
    duplicate_suffixes = run_starts.join(
        entries.select("name", "first"), "name"
    ).filter("place != first")
    duplicates = duplicate_suffixes.select("place", col("remaining").alias("depth"))
    duplicates = duplicates.unionByName(
        _find_later_occurrences(
            materialize(build_suffix_array(suffixes, entries).drop("name"))
        )
    )
    return merge_spans(
        duplicates.selectExpr(
            "place.doc", "place.pos AS start", "place.pos + depth AS `end`"
        ),
        "doc",
    )


def _find_repeated_lines(texts: DataFrame) -> DataFrame:
    """Return ``doc, pos, chars`` and the line ID ``symbol`` for each repeated non-blank line."""
    non_blank_lines = F.filter(split("text", "\n"), lambda line: line.rlike(WORD))
    lines = texts.select("doc", posexplode(non_blank_lines).alias("pos", "line"))
    lines = materialize(
        lines.selectExpr(
            "doc", "pos", "unhex(md5(line)) AS digest", "length(line) AS chars"
        )
    )
    repeated_digests = (
        lines.groupBy("digest")
        .count()
        .filter("count > 1")
        .sortWithinPartitions("digest")
    )
    line_ids = repeated_digests.select(
        "digest", monotonically_increasing_id().alias("symbol")
    )
    return (
        skew_aware_join(lines, line_ids, ["digest"])
        .drop("digest")
        .repartition("doc")
        .distinct()
    )


def _build_line_sequences(
    lines: DataFrame, min_lines: int, min_chars: int
) -> DataFrame:
    """Group repeated lines into contiguous sequences and compute the run lengths to check from each line.

    ``shortest`` is the minimum run length from a line that meets both thresholds, or null if none does.
    Only lengths up to ``longest`` need checking: longer runs would meet the thresholds without their
    first line, so shorter runs already cover them.
    """
    sequence_id = col("pos") - row_number().over(
        Window.partitionBy("doc").orderBy("pos")
    )
    sequence_window = Window.partitionBy("doc", "sequence")
    backward_window = sequence_window.orderBy(desc("pos"))
    sequences = lines.withColumn("sequence", sequence_id).withColumns(
        {
            "length": F.count("*").over(sequence_window).cast("int"),
            "all_chars": F.sum("chars").over(sequence_window),
            "remaining": row_number().over(backward_window),
            "chars_left": F.sum("chars").over(backward_window),
        }
    )
    sequences = sequences.filter(
        (col("length") >= min_lines) & (col("all_chars") >= min_chars)
    )
    forward_window = sequence_window.orderBy(-col("chars_left"))
    min_run_length = greatest(
        F.count("*").over(forward_window.rangeBetween(0, min_chars - 1)).cast("int"),
        lit(min_lines),
    )
    can_start_run = (col("remaining") >= min_lines) & (col("chars_left") >= min_chars)
    sequences = sequences.withColumn("shortest", when(can_start_run, min_run_length))
    max_run_length = greatest(
        "shortest", coalesce(lead("shortest").over(forward_window), "remaining")
    )
    return sequences.select(
        "doc",
        "pos",
        "symbol",
        "remaining",
        "length",
        "shortest",
        max_run_length.alias("longest"),
    )


def _find_later_occurrences(suffix_array: DataFrame) -> DataFrame:
    """Return ``place`` and ``depth`` for all but the earliest entry of each LCP interval at each depth."""
    candidates = suffix_array.select(
        "block",
        "rank",
        "first",
        "lcp",
        explode(sequence("shortest", "longest")).alias("depth"),
    )
    starts_interval = (col("lcp") < col("depth")).cast("int")
    candidates = with_exclusive_prefix_sum(
        candidates, "interval", starts_interval, ["depth"], "block", ["rank"]
    )
    candidates = materialize(
        candidates.select(
            "first", "depth", (col("interval") + starts_interval).alias("interval")
        )
    )
    originals = candidates.groupBy("depth", "interval").agg(
        F.min("first").alias("original"), F.count("*").alias("n")
    )
    duplicates = skew_aware_join(
        candidates, originals.filter("n > 1"), ["depth", "interval"]
    ).filter("first != original")
    return duplicates.select(col("first").alias("place"), "depth")


def _remove_line_spans(lines: Column, spans: Column) -> Column:
    """Remove spans indexed over non-blank lines and return a struct of ``text`` and ``removed_runs``."""

    def to_absolute_spans(line_numbers: Column) -> Column:
        def remap_span(span: Column) -> Column:
            first = line_numbers[span["start"]]
            last = line_numbers[span["end"] - 1]
            return struct(first.alias("start"), (last + 1).alias("end"))

        return transform(spans, remap_span)

    def rebuild_text(runs: Column) -> Column:
        gaps = map_span_gaps(
            runs,
            size(lines),
            lambda start, count: when(count > 0, sequence(start, start + count - 1)),
        )
        retained_lines = transform(
            flatten(array_compact(gaps)), lambda i: element_at(lines, i)
        )
        return struct(
            array_join(retained_lines, "\n").alias("text"), runs.alias("removed_runs")
        )

    non_blank_indices = array_compact(
        transform(lines, lambda line, i: when(line.rlike(WORD), i))
    )
    return let(let(non_blank_indices, to_absolute_spans), rebuild_text)
