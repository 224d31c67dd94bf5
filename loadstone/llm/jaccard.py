"""Exact n-gram Jaccard similarity self-join using prefix filtering, with results as connected components.

When every set is sorted by ascending shingle frequency, similar sets share a shingle in their short prefixes.

1. Deduplicate identical texts and prune those whose prefix contains only unique shingles.
2. Sort the shingles of each remaining set by frequency.
3. Join on prefix shingles to assign each set a hub, the matching set with the highest centrality. Split
   each hub's sets into bounded blocks, then filter and verify the pairs within a block in one task.
4. Join on prefix shingles again to find block pairs with matching sets not yet known to be connected.
   Filter and verify the pairs across two such blocks in one task.

The unit of work, a single block or a pair of blocks, is called a tile. Each candidate pair belongs to one
task, so it is verified at most once, and candidates are never materialized as rows. A cluster of
near-duplicates is connected through its hub in step 3, in time linear in its size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    floor,
    isnull,
    least,
    lit,
    log2,
    min_by,
    pmod,
    posexplode,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

from loadstone.llm.batches import (
    Batches,
    byte_view,
    map_batches,
    split_batches_by_size,
    align_batches_to_groups,
)
from loadstone.llm.components import find_component_roots
from loadstone.llm.frames import (
    keeps_only_result,
    skew_aware_join,
    materialize,
    packed,
    unpack_columns,
)
from loadstone.llm.prefix_join import PrefixIndex
from loadstone.llm.repeats import (
    SLICE_BYTES,
    deduplicate_texts,
    find_repeated_fingerprints,
    text_bytes,
    text_digest,
)
from loadstone.llm.shingles import compute_shingle_sets

# A token stores a shingle's fingerprint in this many low bits and its log frequency in the high bits.
# Tokens therefore sort rarest first, and tokens of unique shingles are those below 2**_FINGERPRINT_BITS.
_FINGERPRINT_BITS = 56

_TILE_MEMBER_COLUMNS = ["text_id", "hub", "block", "label", "guest"]
_EDGES_PER_BATCH = 10_000


@dataclass(frozen=True)
class JaccardJoin:
    """Configuration for the Jaccard similarity join.

    Texts match if their sets of ``words``-word shingles satisfy ``100 * intersection >= percent * union``.
    ``block_shingles`` is the approximate number of shingles per block. It affects memory use, not results.
    """

    words: int = 5
    percent: int = 80
    block_shingles: int = 250_000

    def __post_init__(self):
        if min(self.words, self.block_shingles) < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "words and block_shingles must be positive, and percent lie in 1 to 100"
            )

    def least_overlap(self, size: Column) -> Column:
        """Return the minimum number of shingles that a set of this size must share with any match."""
        return ceil(size.cast("long") * self.percent / 100).cast("int")


def near_duplicate_components(
    docs: DataFrame,
    join: JaccardJoin = JaccardJoin(),
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the minimum ``doc_id`` in each row's connected component.

    The passthrough columns in ``carry`` (all columns by default) come first in the output.

    Shingles are built from the full ``text`` with ASCII letters lowercased, and compared by fingerprint.
    A text shorter than the shingle size forms a single shingle. A text that is null or has no words matches
    nothing and is its own component. Matching uses only the text, so duplicate rows get the same result
    and sharing an ID does not connect rows. ``component_id`` is null if every ID in the component is null.
    Empty input returns an empty DataFrame.
    """
    carry = docs.columns if carry is None else carry
    return unpack_columns(
        _with_components(docs, join, carry), carry, ["n_shingles", "component_id"]
    )


def drop_near_duplicates(
    docs: DataFrame, join: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Keep one row per component of ``near_duplicate_components``, with its columns unchanged.

    The row with the minimum ID is kept, with ties broken by the minimum text digest. If several rows tie
    on both, only one is kept. Rows without words match nothing, so they are all kept.
    """
    df = _with_components(docs, join, docs.columns)
    df = df.filter("n_shingles = 0 OR (leads AND doc_id <=> component_id)")
    # Only texts with exact duplicates can still appear more than once, so only those rows are shuffled again.
    df = materialize(
        df.select("row", "digest", expr("n_shingles > 0 AND copies > 1").alias("tied"))
    )
    deduplicated_df = (
        df.filter("tied")
        .groupBy("digest")
        .agg(min_by("row", to_json("row")).alias("row"))
    )
    return unpack_columns(
        df.filter("NOT tied").select("row").union(deduplicated_df.select("row")),
        docs.columns,
        [],
    )


@keeps_only_result
def similar_pairs(docs: DataFrame, join: JaccardJoin = JaccardJoin()) -> DataFrame:
    """Return ``doc_id, other_id, n_shared, n_either`` for every matching pair of distinct texts.

    Each text is identified by its minimum document ID, so exact duplicates add no pairs. Output size is
    quadratic in the size of a near-duplicate cluster, so use ``near_duplicate_components`` if only the
    clusters are needed. Edge cases are handled the same way as in that function.
    """

    def find_pairs(batches: Batches) -> Batches:
        for batch, bounds in align_batches_to_groups(batches, "low", "high"):
            for tile_members, prefix_index, candidate_filter in _iter_tiles(
                batch, bounds, join.percent
            ):
                ids = tile_members["text_id"].to_numpy()
                edges = prefix_index.links(candidate_filter)
                while edge_batch := list(islice(edges, _EDGES_PER_BATCH)):
                    left, right, intersection_sizes = np.array(edge_batch).T
                    union_sizes = (
                        prefix_index.sizes[left]
                        + prefix_index.sizes[right]
                        - intersection_sizes
                    )
                    yield pa.record_batch(
                        {
                            "a": ids[left],
                            "b": ids[right],
                            "n_shared": intersection_sizes,
                            "n_either": union_sizes,
                        }
                    )

    texts = deduplicate_texts(docs)
    token_sets = _build_sorted_token_sets(
        texts, materialize(_shingle_texts(texts, join.words, with_sets=False)), join
    )
    intra_block_tiles = materialize(_build_intra_block_tiles(token_sets, join))
    block_members = (
        intra_block_tiles.filter("NOT guest")
        .drop("low", "high", "guest")
        .withColumn("label", col("block"))
    )
    tile_members = _partition_by_tile(
        intra_block_tiles.unionByName(_build_cross_block_tiles(block_members, join))
    )
    edges = map_batches(
        tile_members, find_pairs, "a long, b long, n_shared long, n_either long"
    )
    for side in "ab":
        edges = edges.join(
            texts.selectExpr(f"text_id AS {side}", f"first_id AS {side}_id"), side
        )
    id_exprs = [
        "least(a_id, b_id) AS doc_id",
        "if(a_id < b_id OR b_id IS NULL, b_id, a_id) AS other_id",
    ]
    return edges.selectExpr(*id_exprs, "n_shared", "n_either")


def _with_components(
    docs: DataFrame, join: JaccardJoin, carry: Sequence[str]
) -> DataFrame:
    keyed_docs = docs.select(
        packed(carry),
        col("doc_id").cast("long").alias("doc_id"),
        text_digest(text_bytes()),
    )
    joined_df = keyed_docs.join(_find_text_components(docs, join), "digest")
    return joined_df.withColumn(
        "component_id", expr("if(n_shingles = 0, doc_id, component_id)")
    )


@keeps_only_result
def _find_text_components(docs: DataFrame, join: JaccardJoin) -> DataFrame:
    """Return ``n_shingles, copies, component_id, leads`` for each text ``digest``.

    ``leads`` is true for the representative text of each component.
    """
    texts = deduplicate_texts(docs)
    sizes = materialize(_shingle_texts(texts, join.words, with_sets=False))
    token_sets = _build_sorted_token_sets(texts, sizes, join)
    intra_block_roots = materialize(
        _find_tile_components(
            _build_intra_block_tiles(token_sets, join), join.percent
        ).filter("NOT guest")
    )
    block_members = token_sets.join(
        intra_block_roots.select("text_id", "hub", "block", col("root").alias("label")),
        "text_id",
    )
    cross_block_roots = _find_tile_components(
        _build_cross_block_tiles(materialize(block_members), join), join.percent
    )
    roots = find_component_roots(
        intra_block_roots.select("label", "root").union(
            cross_block_roots.select("label", "root")
        )
    )

    components_df = (
        texts.drop("text")
        .join(sizes, "text_id")
        .join(roots.toDF("text_id", "root"), "text_id", "left")
    )
    sort_key = struct(isnull("first_id"), "first_id", "digest")
    components_df = components_df.withColumn("root", coalesce("root", "text_id"))
    representatives = components_df.groupBy("root").agg(F.min(sort_key).alias("leader"))
    return skew_aware_join(components_df, representatives, ["root"]).selectExpr(
        "digest",
        "n_shingles",
        "copies",
        "leader.first_id AS component_id",
        "leader.digest = digest AS leads",
    )


def _shingle_texts(texts: DataFrame, shingle_size: int, with_sets: bool) -> DataFrame:
    """Compute ``n_shingles`` per ``text_id``, plus the fingerprints (``prints``) if ``with_sets`` is true."""

    def shingle_batches(batches: Batches) -> Batches:
        for batch in split_batches_by_size(batches, "text", SLICE_BYTES):
            row_indices, fingerprints = compute_shingle_sets(
                *byte_view(batch["text"]), shingle_size
            )
            bounds = row_indices.searchsorted(np.arange(batch.num_rows + 1))
            columns = {"text_id": batch["text_id"], "n_shingles": np.diff(bounds)}
            if with_sets:
                columns["prints"] = pa.ListArray.from_arrays(
                    bounds.astype(np.int32), fingerprints.view(np.int64)
                )
            yield pa.record_batch(columns)

    schema = "text_id long, n_shingles long" + ", prints array<long>" * with_sets
    return map_batches(texts.select("text_id", "text"), shingle_batches, schema)


@keeps_only_result
def _build_sorted_token_sets(
    texts: DataFrame, sizes: DataFrame, join: JaccardJoin
) -> DataFrame:
    """Return the sorted ``tokens`` and ``centrality`` of each text whose prefix contains a shared shingle."""

    def fingerprint_shingles(
        data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        row_indices, fingerprints = compute_shingle_sets(data, offsets, join.words)
        return row_indices, fingerprints, np.zeros(len(row_indices), np.int32)

    shared_df = find_repeated_fingerprints(
        texts, fingerprint_shingles, sizes.agg(F.sum("n_shingles")).first()[0] or 0
    )
    shared_df = shared_df.select(
        "text_id", F.size(flatten("values")).alias("n_shared")
    ).join(sizes, "text_id")
    candidate_ids = materialize(
        shared_df.filter(
            col("n_shared") >= join.least_overlap(col("n_shingles"))
        ).select("text_id")
    )
    shingle_sets = materialize(
        _shingle_texts(
            texts.join(candidate_ids, "text_id", "left_semi"),
            join.words,
            with_sets=True,
        )
    )

    shingles = shingle_sets.select("text_id", explode("prints").alias("print"))
    shingle_counts = shingles.groupBy("print").count().filter("count > 1")
    frequency_buckets = materialize(
        shingle_counts.select(
            "print", least(floor(3 * log2("count")), lit(127)).alias("grade")
        )
    )
    bucketed_shingles = shingles.join(frequency_buckets, "print", "left").fillna(
        {"grade": 0}
    )
    token = shiftleft("grade", _FINGERPRINT_BITS).bitwiseOR(
        shiftrightunsigned("print", 64 - _FINGERPRINT_BITS)
    )
    return bucketed_shingles.groupBy("text_id").agg(
        sort_array(collect_list(token)).alias("tokens"),
        F.sum("grade").alias("centrality"),
    )


def _build_prefix_postings(
    token_sets: DataFrame, join: JaccardJoin, *passthrough_cols: str
) -> DataFrame:
    """Return one row per shared prefix ``token`` of a set, with its position (``place``) and the set ``size``."""
    size = F.size("tokens")
    prefix = F.slice("tokens", 1, size - join.least_overlap(size) + 1)
    prefixes = token_sets.select(
        *passthrough_cols, size.alias("size"), prefix.alias("prefix")
    )
    postings = prefixes.select(
        *passthrough_cols, "size", posexplode("prefix").alias("place", "token")
    )
    return postings.filter(col("token") >= 1 << _FINGERPRINT_BITS)


def _build_intra_block_tiles(token_sets: DataFrame, join: JaccardJoin) -> DataFrame:
    """Assign each set to a block, adding the block's hub as a ``guest`` replica unless already a member."""
    postings = _build_prefix_postings(token_sets, join, "text_id", "centrality")
    hub_sort_key = struct(-col("centrality"), "size", "text_id")
    best_per_token = postings.groupBy("token").agg(F.min(hub_sort_key).alias("best"))
    hub_candidates = skew_aware_join(
        postings.select("token", "text_id", "size"), best_per_token, ["token"]
    )
    hubs = materialize(
        hub_candidates.groupBy("text_id", "size").agg(
            F.min("best")["text_id"].alias("hub")
        )
    )

    blocks_per_hub = hubs.groupBy("hub").agg(
        ceil(F.sum("size") / join.block_shingles).alias("parts")
    )
    block = xxhash64("hub", pmod(xxhash64("text_id"), "parts")).alias("block")
    block_assignments = skew_aware_join(hubs, blocks_per_hub, ["hub"]).select(
        "text_id", "hub", block
    )
    tile_members = block_assignments.select(
        "hub", "block", expr("stack(2, text_id, false, hub, true) AS (text_id, guest)")
    )
    tile_members = tile_members.groupBy("text_id", "hub", "block").agg(
        F.min("guest").alias("guest")
    )
    tile_cols = {"low": col("block"), "high": col("block"), "label": col("text_id")}
    return tile_members.withColumns(tile_cols).join(token_sets, "text_id")


def _build_cross_block_tiles(block_members: DataFrame, join: JaccardJoin) -> DataFrame:
    """Return the members of each block pair in which sets with different labels share a prefix token."""
    postings = _build_prefix_postings(block_members, join, "block", "label")
    # Positional filter: the largest candidate size for which the remaining tokens can give enough overlap.
    remaining_tokens = (col("size") - col("place")).cast("long")
    max_candidate_size = remaining_tokens * (100 + join.percent) / join.percent - col(
        "size"
    )
    posting_stats = postings.groupBy("token", "block", "label").agg(
        count("*").alias("n"),
        F.min("size").alias("smallest"),
        F.max(ceil(max_candidate_size)).alias("reach"),
    )
    posting_stats = materialize(posting_stats)
    label_counts = posting_stats.groupBy("token", "label").agg(F.sum("n").alias("n"))
    token_stats = label_counts.groupBy("token").agg(
        F.max(struct("n", "label"))["label"].alias("main"), count("*").alias("kinds")
    )
    posting_stats = posting_stats.join(
        materialize(token_stats.filter("kinds > 1").drop("kinds")), "token"
    )

    # Two different labels cannot both be the token's most frequent (``main``) label, so excluding it from
    # one side loses no pairs and avoids self-joining a large cluster.
    candidate_pairs = (
        posting_stats.filter("label != main")
        .alias("a")
        .join(posting_stats.alias("b"), "token")
    )
    candidate_pairs = candidate_pairs.filter(
        "a.label != b.label AND a.block != b.block AND a.smallest <= b.reach AND b.smallest <= a.reach"
    )
    tiles = candidate_pairs.selectExpr(
        "least(a.block, b.block) AS low", "greatest(a.block, b.block) AS high"
    ).distinct()
    tile_blocks = tiles.select(
        "low",
        "high",
        explode(array("low", "high")).alias("block"),
        lit(False).alias("guest"),
    )
    return materialize(tile_blocks).join(block_members, "block")


def _find_tile_components(tile_members: DataFrame, threshold_percent: int) -> DataFrame:
    """Find connected components within each ``low, high`` tile, adding the ``root`` of each member's ``label``."""

    def assign_roots(batches: Batches) -> Batches:
        for batch, bounds in align_batches_to_groups(batches, "low", "high"):
            roots = [
                prefix_index.connect(members["label"].to_numpy(), candidate_filter)
                for members, prefix_index, candidate_filter in _iter_tiles(
                    batch, bounds, threshold_percent
                )
            ]
            yield batch.select(_TILE_MEMBER_COLUMNS).append_column(
                "root", pa.array(np.concatenate(roots))
            )

    schema = "text_id long, hub long, block long, label long, guest boolean, root long"
    return map_batches(_partition_by_tile(tile_members), assign_roots, schema)


def _partition_by_tile(tile_members: DataFrame) -> DataFrame:
    """Repartition and sort so that each tile's members are contiguous, with the hub first."""
    partitioned_df = tile_members.select(
        "low", "high", "tokens", *_TILE_MEMBER_COLUMNS
    ).repartition("low", "high")
    return partitioned_df.sortWithinPartitions(
        "low", "high", col("text_id") != col("hub"), "text_id"
    )


def _iter_tiles(
    batch: pa.RecordBatch, bounds: np.ndarray, threshold_percent: int
) -> Iterator[tuple[pa.RecordBatch, PrefixIndex, Callable]]:
    """Yield the members, prefix index and candidate filter of each tile in a batch."""
    for start, end in pairwise(bounds.tolist()):
        tile_members = batch.slice(start, end - start)
        sizes = tile_members["tokens"].value_lengths().to_numpy().astype(np.int64)
        yield tile_members, PrefixIndex(
            tile_members["tokens"].flatten().to_numpy(), sizes, threshold_percent
        ), _build_candidate_filter(tile_members)


def _build_candidate_filter(
    tile_members: pa.RecordBatch,
) -> Callable[[int], np.ndarray]:
    """Build a function that maps a member's index to a boolean mask of its candidates.

    Intra-block tiles allow all pairs. Cross-block tiles allow only pairs from different blocks, excluding
    pairs of a set and its hub, which the intra-block tiles already cover.
    """
    ids, hubs, blocks = (
        tile_members[name].to_numpy() for name in ("text_id", "hub", "block")
    )
    is_intra_block = tile_members["low"][0] == tile_members["high"][0]
    return lambda i: is_intra_block | (
        (blocks != blocks[i]) & (ids != hubs[i]) & (hubs != ids[i])
    )
