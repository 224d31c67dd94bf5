"""Exact substring deduplication using interval expansion on Burrows-Wheeler transforms (BWTs).

A single BWT of the whole corpus would need a shuffle for every backward step. Instead, suffixes are
partitioned so that any two with a long enough common prefix land in the same small block:

1. Select an anchor (minimizer) for every minimum-length window: its substring with the smallest hash.
   Equal windows have equal anchors, and adjacent windows usually share one.
2. For each repeated anchor, extract the piece of text that covers all windows containing it.
3. Shuffle the distinct pieces by anchor. Each task builds a BWT per block and expands intervals up to
   the minimum length. Rows still in the same interval then start with the same window, and the
   smallest document id among them is that window's owner.
4. From each occurrence of a piece, remove the windows owned by an earlier document.

Hashes are used only for partitioning. Windows are compared byte for byte.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    coalesce,
    col,
    count_distinct,
    explode,
    greatest,
    inline,
    lit,
    sequence,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from loadstone.llm.batches import (
    Batches,
    byte_view,
    sliding_uint64,
    expand_ranges,
    map_batches,
    find_run_bounds,
    splitmix64_mix,
    align_batches_to_groups,
)
from loadstone.llm.burrows_wheeler import MAX_BLOCK_SYMBOLS, BurrowsWheeler
from loadstone.llm.frames import (
    keeps_only_result,
    let,
    materialize,
    merge_spans,
    map_span_gaps,
    packed,
    unpack_columns,
    working_tables,
)
from loadstone.llm.repeats import (
    deduplicate_texts,
    find_repeated_fingerprints,
    text_bytes,
    text_digest,
)

_SYMBOLS_PER_BLOCK = 60_000
_NULL_ID_SENTINEL = 2**63 - 1


@dataclass(frozen=True)
class WindowConfig:
    """Settings for detecting duplicate substrings of at least ``length`` bytes.

    If an anchor's distinct pieces exceed ``crowded_bytes``, they are split into individual windows, which
    are partitioned by their full content. This bounds the block size and does not affect results.
    """

    length: int = 50
    crowded_bytes: int = MAX_BLOCK_SYMBOLS // 2

    def __post_init__(self):
        if (
            not 1 <= self.length <= _SYMBOLS_PER_BLOCK
            or not 0 < self.crowded_bytes <= MAX_BLOCK_SYMBOLS // 2
        ):
            raise ValueError(
                f"length must lie in 1 to {_SYMBOLS_PER_BLOCK}, crowded_bytes in 1 to {MAX_BLOCK_SYMBOLS // 2}"
            )

    @property
    def anchor(self) -> int:
        """Anchor length in bytes. Shorter anchors recur by chance; longer ones are shared by fewer windows."""
        return max(1, (self.length - 1) // 2)

    @property
    def slack(self) -> int:
        """Maximum offset of an anchor within its window."""
        return self.length - self.anchor

    def anchors(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, fingerprint and offset of every selected anchor."""
        if len(data) < self.length:
            return np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64)
        hashes = _hash_substrings(data, self.anchor)
        # Pack the position into the low 32 bits so that hash ties resolve to the leftmost position.
        min_keys = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
        covered = 1
        while covered <= self.slack:
            step = min(covered, self.slack + 1 - covered)
            min_keys = np.minimum(min_keys[:-step], min_keys[step:])
            covered = covered + step
        run_bounds = find_run_bounds(min_keys)
        positions = min_keys[run_bounds[:-1]].astype(np.uint32).astype(np.int64)
        rows = offsets.searchsorted(positions, "right") - 1
        first_start = np.maximum(run_bounds[:-1], offsets[rows])
        in_bounds = first_start <= np.minimum(
            run_bounds[1:] - 1, offsets[rows + 1] - self.length
        )
        rows = rows[in_bounds]
        positions = positions[in_bounds]
        return rows, splitmix64_mix(hashes[positions]), positions - offsets[rows]


def remove_repeated_substrings(
    docs: DataFrame, windows: WindowConfig = WindowConfig()
) -> DataFrame:
    """Replace ``text`` with ``n_bytes``, the maximal ``removed_spans`` and the ``kept`` bytes.

    Texts are compared as UTF-8 bytes. A byte is removed if a window containing it also occurs in a document
    with a smaller ``doc_id``. Windows never cross documents, may overlap, and are matched against the original
    input. Spans are zero-based, half-open byte ranges. They may split a character, so ``kept`` is binary.

    No rows are dropped. Null text is treated as empty, and text shorter than a window is unchanged. Null ids
    sort last. Rows that share an id, including duplicate rows, are not deduplicated against each other. Texts
    are never truncated, and empty input produces empty output.
    """
    other_columns = [name for name in docs.columns if name.lower() != "text"]
    df = docs.select(
        packed(other_columns),
        _id_nulls_last("doc_id").alias("doc_id"),
        text_bytes().alias("data"),
    )
    df = df.select("*", text_digest(col("data"))).join(
        _find_spans_to_remove(docs, windows), "digest"
    )
    n_bytes = F.length("data")
    full_span = array(struct(lit(0).alias("start"), n_bytes.alias("end")))
    is_duplicate = (col("doc_id") > col("first_id")) & (n_bytes >= windows.length)
    df = df.withColumn(
        "removed_spans",
        when(is_duplicate, full_span).otherwise(coalesce("spans", array())),
    )

    def remove_spans(data: Column) -> Column:
        parts = map_span_gaps(
            col("removed_spans"),
            n_bytes,
            lambda pos, length: substr(data, pos, length).cast("string"),
        )
        return array_join(parts, "").cast("binary")

    df = df.withColumns(
        {"n_bytes": n_bytes.cast("long"), "kept": let(col("data"), remove_spans)}
    )
    return unpack_columns(df, other_columns, ["n_bytes", "removed_spans", "kept"])


@keeps_only_result
def _find_spans_to_remove(docs: DataFrame, windows: WindowConfig) -> DataFrame:
    """Return each text's ``digest``, its ``first_id`` and the ``spans`` to remove (null if none)."""
    with working_tables() as persist:
        unique_texts = deduplicate_texts(docs).withColumn(
            "first_id", _id_nulls_last("first_id")
        )
        metadata = persist(unique_texts.drop("text"))
        pieces = persist(_pieces(unique_texts, windows))
    unsplit_pieces, split_windows = _split_skewed_anchors(pieces, windows)
    distinct_pieces = (
        unsplit_pieces.unionByName(split_windows)
        .groupBy("route", "piece")
        .agg(F.min("first_id").alias("least"), F.max("first_id").alias("most"))
    )
    owners = materialize(_find_window_owners(distinct_pieces, windows.length))
    # Force a sort-merge join: size estimates ignore explode, so Spark would broadcast far too many windows.
    with_owners = unsplit_pieces.join(owners, "piece").unionByName(
        split_windows.hint("merge").join(owners, "piece")
    )
    duplicates = with_owners.filter("owner < first_id")
    spans = merge_spans(
        duplicates.selectExpr("text_id", "at + start AS start", "at + `end` AS `end`"),
        "text_id",
    )
    return metadata.join(spans, "text_id", "left").select("digest", "first_id", "spans")


def _pieces(texts: DataFrame, windows: WindowConfig) -> DataFrame:
    """Extract the ``piece`` around each repeated anchor, with ``text_id, first_id``, hash ``route`` and offset ``at``."""
    total_bytes = texts.agg(F.sum("n_bytes")).first()[0] or 0
    anchors = materialize(
        find_repeated_fingerprints(
            texts, windows.anchors, 2 * total_bytes / (windows.slack + 2)
        )
    )

    def split_into_excerpts(data: Column) -> Column:
        """Split a text into excerpts with a bounded number of anchors, so no single row holds all its pieces."""

        def extract_excerpt(positions: Column) -> Column:
            base = greatest(positions[0] - windows.slack, lit(0))
            excerpt = substr(
                data, base + 1, array_max(positions) + windows.length - base
            )
            return struct(
                base.alias("base"), positions.alias("places"), excerpt.alias("excerpt")
            )

        return transform("values", extract_excerpt)

    def extract_pieces(data: Column) -> Column:
        def extract_piece(anchor_pos: Column) -> Column:
            start = greatest(anchor_pos - windows.slack, lit(0))
            anchor_hash = xxhash64(
                substr(data, anchor_pos - col("base") + 1, lit(windows.anchor))
            )
            piece = substr(
                data, start - col("base") + 1, anchor_pos + windows.length - start
            )
            return struct(
                anchor_hash.alias("route"), start.alias("at"), piece.alias("piece")
            )

        return transform("places", extract_piece)

    id_columns = ["text_id", "first_id"]
    excerpts = texts.join(anchors, "text_id").select(
        *id_columns, inline(let(col("text"), split_into_excerpts))
    )
    return excerpts.select(*id_columns, inline(let(col("excerpt"), extract_pieces)))


def _split_skewed_anchors(
    pieces: DataFrame, windows: WindowConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the pieces of non-skewed anchors, and the rest split into windows keyed by their own hash."""
    max_pieces = windows.crowded_bytes // (windows.slack + windows.length + 1)
    piece_counts = pieces.groupBy("route").agg(
        count_distinct(xxhash64("piece")).alias("kinds")
    )
    skewed_keys = materialize(
        piece_counts.filter(col("kinds") > max_pieces).select("route")
    )
    shifts = explode(sequence(lit(0), F.length("piece") - windows.length))
    split_windows = pieces.join(skewed_keys, "route", "left_semi").withColumn(
        "shift", shifts
    )
    window = substr("piece", col("shift") + 1, lit(windows.length))
    split_windows = split_windows.withColumns(
        {"route": xxhash64(window), "at": col("at") + col("shift"), "piece": window}
    )
    return pieces.join(skewed_keys, "route", "left_anti"), split_windows.drop("shift")


def _find_window_owners(distinct_pieces: DataFrame, length: int) -> DataFrame:
    """Find the spans (``start``, ``end``) of each ``piece`` whose windows first occur in the same ``owner``."""

    def process_partition(batches: Batches) -> Batches:
        for batch, bounds in align_batches_to_groups(batches, "route"):
            symbol_offsets = byte_view(batch["piece"])[1][bounds[:-1]] + bounds[:-1]
            for start, end in pairwise(
                bounds[find_run_bounds(symbol_offsets // _SYMBOLS_PER_BLOCK)].tolist()
            ):
                yield _find_block_owners(batch.slice(start, end - start), length)

    partitioned = distinct_pieces.repartition("route").sortWithinPartitions("route")
    return map_batches(
        partitioned, process_partition, "piece binary, start int, end int, owner long"
    )


def _find_block_owners(block: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Find span owners within one block, omitting spans that every occurrence of the piece retains."""
    data, offsets = byte_view(block["piece"])
    sizes = np.diff(offsets)
    bwt = BurrowsWheeler(data, offsets)
    is_interval_start = bwt.common_prefixes(length) < length
    owners = np.repeat(block["least"].to_numpy(), sizes + 1)
    min_doc_ids = np.minimum.reduceat(
        owners[bwt.suffixes], np.flatnonzero(is_interval_start)
    )
    owners[bwt.suffixes] = min_doc_ids[np.cumsum(is_interval_start) - 1]

    positions = expand_ranges(bwt.starts, sizes - length + 1)
    piece_indices = np.repeat(np.arange(len(sizes)), sizes - length + 1)
    run_bounds = find_run_bounds(piece_indices, owners[positions])
    run_pieces = piece_indices[run_bounds[:-1]]
    owner = owners[positions[run_bounds[:-1]]]
    start = (positions[run_bounds[:-1]] - bwt.starts[run_pieces]).astype(np.int32)
    end = (start + np.diff(run_bounds) - 1 + length).astype(np.int32)
    spans = pa.record_batch(
        {
            "piece": block["piece"].take(run_pieces),
            "start": start,
            "end": end,
            "owner": owner,
        }
    )
    return spans.filter(pa.array(owner < block["most"].to_numpy()[run_pieces]))


def _hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of ``length`` bytes."""
    words = sliding_uint64(data) << np.uint64(8 * max(0, 8 - length))
    words ^= words >> 29
    count = len(data) - length + 1
    shifts = [*range(0, length - 8, 8), max(0, length - 8)]
    multipliers = splitmix64_mix(np.arange(1, len(shifts) + 1, dtype=np.uint64)) | 1
    hashes = np.zeros(count, np.uint64)
    for shift, multiplier in zip(shifts, multipliers, strict=True):
        hashes += words[shift : shift + count] * multiplier
    return hashes


def _id_nulls_last(name: str) -> Column:
    return coalesce(col(name).cast("long"), lit(_NULL_ID_SENTINEL))
