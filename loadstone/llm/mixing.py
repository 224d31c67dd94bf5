"""Mix sources to target weights using a multivariate hypergeometric splitting tree.

Each source's documents are hashed into blocks, and the blocks are permuted for every epoch. A source's
quota is the number of blocks needed to reach its target. A binary tree over the output shards splits
the quotas: each node samples its left child's blocks from its own without replacement. Shards therefore
have the same composition as under a global block shuffle, the quotas are met exactly, and each shard
computes its allocation independently from the root in a logarithmic number of draws.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    cbrt,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    lit,
    pmod,
    regexp_count,
    row_number,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from loadstone.llm.batches import Batches, map_batches
from loadstone.llm.frames import (
    WORD,
    skew_aware_join,
    materialize,
    packed,
    text_or_empty,
    unpack_columns,
    with_exclusive_prefix_sum,
)
from loadstone.sources.scratch import create_local_dataframe

# Weights are configuration, so one row per source is collected and broadcast. Exceeding this is an error.
MAX_SOURCES = 100_000

# NumPy's hypergeometric sampler requires fewer than 10**9 items, so larger mixes use larger blocks.
MAX_BLOCKS = 900_000_000

Source = str | None
Weights = Mapping[Source, float]


@dataclass(frozen=True)
class MixResult:
    """The output of ``mix_sources``.

    ``documents`` contains each input row, unchanged, once for every time it is sampled. ``rows`` contains
    the same rows plus ``epoch, shard, position``. ``sources`` has ``source, source_size, target``.
    """

    documents: DataFrame
    rows: DataFrame
    sources: DataFrame


def word_count(col_name: str = "text") -> Column:
    """Count the words in a text column, returning 0 for null."""
    return regexp_count(text_or_empty(col_name), lit(WORD)).cast("long")


def mix_sources(
    docs: DataFrame,
    weights: Weights | Callable[[Sequence[Source]], Weights],
    size: Column | None = None,
    share: float = 1.0,
    max_epochs: int = 3,
    shard_size: int = 2_000_000,
    blocks_per_shard: int = 64,
    seed: int = 0,
) -> MixResult:
    """Sample rows with ``doc_id`` and ``source`` into a weighted mix of ``share`` times their total size.

    ``size`` is an integer expression that defaults to the word count of ``text``. ``weights`` maps sources
    to weights, or is a callable that builds the mapping from the sources in code-point order, null last.
    No row is sampled more than ``max_epochs`` times; a source's shortfall is redistributed to the others
    by weight. Each source ends within half a document of its target. The mix is deterministic per seed.

    Null is a valid source. A source with no weight or zero size contributes no rows. Null and negative
    sizes count as 0. Rows that share a source and id are sampled together as one document. Rows with a
    null id are keyed on all their columns instead, so only exact duplicates are sampled together.
    Texts are never truncated. Empty input returns no rows.
    """
    if min(max_epochs, shard_size, blocks_per_shard) < 1 or share < 0:
        raise ValueError(
            "max_epochs, shard_size and blocks_per_shard must be positive, share not negative"
        )
    spark = docs.sparkSession
    size = greatest((word_count() if size is None else size).cast("long"), lit(0))
    fallback_key = when(isnull("doc_id"), to_json(packed(docs.columns)))
    doc_hash = xxhash64(lit(seed), "doc_id", fallback_key)
    key_cols = [col("source").cast("string").alias("source"), doc_hash.alias("draw")]
    doc_sizes = materialize(
        docs.select(*key_cols, size.alias("size"))
        .groupBy("source", "draw")
        .agg(F.sum("size").alias("size"))
    )
    sizes = _compute_source_sizes(doc_sizes)
    weights = weights(list(sizes)) if callable(weights) else weights
    targets = compute_capped_targets(
        sizes, weights, Fraction(share) * sum(sizes.values()), max_epochs
    )
    n_shards = max(1, math.ceil(sum(targets.values()) / shard_size))

    base_plan = _build_sampling_plan(
        spark,
        sizes,
        targets,
        compute_block_size(targets, shard_size // blocks_per_shard),
        seed,
    )
    plan = materialize(_with_quotas(base_plan, doc_sizes))
    quotas = [row["quota"] for row in sorted(plan.select("index", "quota").collect())]
    block_shards = materialize(
        _assign_blocks_to_shards(spark, np.array(quotas, np.int64), n_shards, seed)
    )

    candidates = skew_aware_join(
        docs.select(packed(docs.columns), *key_cols), broadcast(plan), ["source"]
    )
    candidates = candidates.withColumn("epoch", explode(sequence(lit(0), "epochs")))
    candidates = candidates.withColumn("place", _permuted_block_position(col("epoch")))
    sampled = candidates.filter(
        (col("epoch") < col("epochs")) | (struct("place", "draw") <= col("last"))
    )
    block_number = col("epoch") * col("blocks") + col("place")
    sharded = sampled.select(
        "row", "index", "draw", "epoch", block_number.alias("turn")
    ).join(block_shards, ["index", "turn"])
    sharded = sharded.withColumn("order", xxhash64("draw", "epoch", "index"))
    shuffled = sharded.repartition("shard").sortWithinPartitions("shard", "order")
    position = (
        row_number().over(Window.partitionBy("shard").orderBy("order")).cast("long") - 1
    )
    rows = unpack_columns(
        shuffled.withColumn("position", position),
        docs.columns,
        ["epoch", "shard", "position"],
    )
    return MixResult(
        unpack_columns(shuffled, docs.columns, []),
        rows,
        base_plan.select("source", "source_size", "target"),
    )


def compute_capped_targets(
    sizes: Mapping[Source, int], weights: Weights, total: Fraction, max_epochs: int
) -> dict[Source, Fraction]:
    """Split ``total`` by weight, cap each source at ``max_epochs`` times its size, and reallocate the excess."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("weights must not be negative")
    active_weights = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    targets = dict.fromkeys(sizes, Fraction(0))
    remaining_weight = sum(active_weights.values())
    # Process sources in the order they reach their cap, so a single pass is enough.
    for source in sorted(
        active_weights, key=lambda name: sizes[name] / active_weights[name]
    ):
        targets[source] = min(
            total * active_weights[source] / remaining_weight,
            Fraction(max_epochs * sizes[source]),
        )
        total -= targets[source]
        remaining_weight -= active_weights[source]
    return targets


def compute_block_size(targets: Mapping[Source, Fraction], preferred_size: int) -> int:
    """Return the preferred block size, increased if needed to fit the targets in ``MAX_BLOCKS`` blocks."""
    return max(1, preferred_size, math.ceil(sum(targets.values()) / MAX_BLOCKS))


def allocate_shard_blocks(
    quotas: np.ndarray, n_shards: int, shard: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a shard's first block and block count for each source. Ranges are disjoint across shards."""
    total = int(quotas.sum())
    starts = np.zeros_like(quotas)
    low = 0
    high = n_shards
    while high - low > 1:
        middle = (low + high) // 2
        left_total = total * middle // n_shards - total * low // n_shards
        left_quotas = np.random.default_rng(
            [seed, low, high]
        ).multivariate_hypergeometric(quotas, left_total)
        if shard < middle:
            quotas, high = left_quotas, middle
        else:
            quotas = quotas - left_quotas
            starts = starts + left_quotas
            low = middle
    return starts, quotas


def _compute_source_sizes(doc_sizes: DataFrame) -> dict[Source, int]:
    """Return the total size of each source, with sources in code-point order and null last."""
    rows = (
        doc_sizes.groupBy("source").agg(F.sum("size")).limit(MAX_SOURCES + 1).collect()
    )
    if len(rows) > MAX_SOURCES:
        raise ValueError(
            f"more than {MAX_SOURCES} sources; map them to the classes that are to be weighted"
        )
    return dict(sorted(map(tuple, rows), key=lambda pair: (pair[0] is None, pair[0])))


def _build_sampling_plan(
    spark: SparkSession,
    sizes: Mapping[Source, int],
    targets: Mapping[Source, Fraction],
    block_size: int,
    seed: int,
) -> DataFrame:
    """Return each source's block count, full ``epochs``, target remainder ``rest`` and epoch permutations."""
    rows = []
    for index, (source, size) in enumerate(sizes.items()):
        n_blocks = max(1, math.ceil(size / block_size))
        epochs, remainder = divmod(targets[source], size or 1)
        strides, shifts = (
            np.random.default_rng([seed, index])
            .integers(n_blocks, size=(2, epochs + 1))
            .tolist()
        )
        strides = [
            next(s for s in range(low, n_blocks + 2) if math.gcd(s, n_blocks) == 1)
            for low in strides
        ]
        rows.append(
            (
                source,
                index,
                size,
                float(targets[source]),
                n_blocks,
                epochs,
                float(remainder),
                strides,
                shifts,
            )
        )
    schema = (
        "source string, index int, source_size long, target double, blocks long, epochs int, rest double, "
        "strides array<long>, shifts array<long>"
    )
    return create_local_dataframe(spark, rows, schema)


def _permuted_block_position(epoch: Column) -> Column:
    """Return the position of a row's hash-assigned block under the epoch's affine permutation."""
    return pmod(
        pmod("draw", "blocks") * col("strides")[epoch] + col("shifts")[epoch], "blocks"
    )


def _with_quotas(plan: DataFrame, doc_sizes: DataFrame) -> DataFrame:
    """Add the block ``quota`` and ``last``, the document that ends the partial epoch closest to the target."""
    partial_epoch = skew_aware_join(
        doc_sizes, broadcast(plan.filter("rest > 0")), ["source"]
    )
    partial_epoch = partial_epoch.withColumn(
        "place", _permuted_block_position(col("epochs"))
    )
    bucket = floor(col("place") / ceil(cbrt("blocks"))).alias("band")
    partial_epoch = partial_epoch.select(
        "index", "rest", "place", "draw", "size", bucket
    )
    partial_epoch = with_exclusive_prefix_sum(
        partial_epoch, "before", col("size"), ["index"], "band", ["place", "draw"]
    )
    cutoffs = (
        partial_epoch.filter("before + size / 2 < rest")
        .groupBy("index")
        .agg(F.max(struct("place", "draw")).alias("last"))
    )
    quota = col("epochs") * col("blocks") + coalesce(col("last.place") + 1, lit(0))
    return plan.join(broadcast(cutoffs), "index", "left").withColumn("quota", quota)


def _assign_blocks_to_shards(
    spark: SparkSession, quotas: np.ndarray, n_shards: int, seed: int
) -> DataFrame:
    """Return each block's ``shard``, keyed by source ``index`` and ``turn``, its number across epochs."""

    def generate_block_ranges(batches: Batches) -> Batches:
        for batch in batches:
            for shard in batch["id"].to_pylist():
                starts, counts = allocate_shard_blocks(quotas, n_shards, shard, seed)
                indices = np.flatnonzero(counts).astype(np.int32)
                columns = [
                    np.full(len(indices), shard, np.int32),
                    indices,
                    starts[indices],
                    counts[indices],
                ]
                yield pa.record_batch(
                    columns, names=["shard", "index", "first", "count"]
                )

    ranges = map_batches(
        spark.range(n_shards),
        generate_block_ranges,
        "shard int, index int, first long, count long",
    )
    return ranges.select(
        "shard",
        "index",
        expr("explode(sequence(first, first + count - 1))").alias("turn"),
    )
