"""Balanced sharding by Karmarkar-Karp differencing, keeping each group of rows in one shard.

A partial partition has up to one subset per shard; its spread is the weight difference between its
heaviest and lightest subsets. Each group starts as its own partial partition. The two with the largest
spread are repeatedly merged, pairing heaviest subsets with lightest so that their spreads cancel.

If there are too many groups for one task, they are hashed into buckets of bounded size. Differencing
reduces each bucket to one bundle per shard, and the bundles are balanced recursively. An oversized group
stays in its own bundle so that all other groups can still offset it. One entire bucket and the lightest
group of every other bucket reach the next level unbundled, to correct the remaining imbalance.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, pmod, when, xxhash64

from loadstone.llm.batches import ship_package
from loadstone.llm.frames import (
    keeps_only_result,
    materialize,
    packed,
    unpack_columns,
    with_exclusive_prefix_sum,
)

_GROUPS_PER_TASK = 8192


def assign_shards(
    df: DataFrame,
    shards: int,
    size: Column,
    group: Column,
    groups_per_task: int = _GROUPS_PER_TASK,
) -> DataFrame:
    """Add ``shard`` and a contiguous, zero-based ``slot`` within each shard. Requires a ``doc_id`` column.

    Rows with the same ``group`` share a shard, and total ``size`` is balanced across shards as far as the
    largest group allows. Slots are ordered by a hash of ID and group, so the result is deterministic.
    The input is read three times; materialize it first if it is expensive to compute.

    Null group keys form one group. Null and negative sizes count as 0. Null IDs and duplicate rows each
    get their own slot. With fewer groups than shards, the last shards stay empty. Empty input produces
    empty output.
    """
    if shards < 1:
        raise ValueError("shards must be positive")
    weight = greatest(size.cast("long"), lit(0)).alias("weight")
    keyed = df.select(
        packed(df.columns), "doc_id", xxhash64(group).alias("item"), weight
    )
    groups = materialize(
        keyed.groupBy("item").agg(
            F.sum("weight").alias("weight"), F.count("*").alias("n")
        )
    )
    num_groups, num_rows = groups.agg(F.count("*"), F.sum("n")).first()
    assignments = _balance_shards(
        groups.drop("n"), num_groups, shards, max(groups_per_task, 4 * shards)
    )

    sharded = keyed.join(assignments, "item").withColumn(
        "draw", xxhash64("doc_id", "item")
    )
    sharded = sharded.withColumn(
        "block", pmod("draw", lit(1 + math.isqrt((num_rows or 0) // shards)))
    )
    sharded = with_exclusive_prefix_sum(
        sharded, "slot", lit(1), ["shard"], "block", ["draw"]
    )
    return unpack_columns(sharded, df.columns, ["shard", "slot"])


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write rows as Parquet to a new directory, partitioned by ``shard`` and sorted by ``slot``."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def partition_by_differencing(weights: np.ndarray, num_parts: int) -> np.ndarray:
    """Return each weight's part index, where part 0 is the heaviest. Ties go to the earlier entry."""

    def make_heap_entry(subsets: list[tuple[int, int]]) -> tuple:
        subsets.sort(reverse=True)
        min_weight = subsets[-1][0] if len(subsets) == num_parts else 0
        return min_weight - subsets[0][0], subsets[0][1], subsets

    heap = [
        make_heap_entry([(weight, index)])
        for index, weight in enumerate(weights.tolist())
    ]
    heapq.heapify(heap)
    unions = []
    while len(heap) > 1:
        left = heapq.heappop(heap)[2]
        right = heapq.heappop(heap)[2]
        # Each side's heaviest subsets fill the other's empty parts; the rest are paired heaviest to lightest.
        merged = left[: num_parts - len(right)] + right[: num_parts - len(left)]
        pairs = zip(
            left[num_parts - len(right) :],
            reversed(right[num_parts - len(left) :]),
            strict=True,
        )
        for (weight, root), (child_weight, child) in pairs:
            merged.append((weight + child_weight, root))
            unions.append((root, child))
        heapq.heappush(heap, make_heap_entry(merged))

    parts = np.zeros(len(weights), np.int32)
    for part, (_, root) in enumerate(heap[0][2] if heap else []):
        parts[root] = part
    for root, child in reversed(unions):
        parts[child] = parts[root]
    return parts


@keeps_only_result
def _balance_shards(
    items: DataFrame, count: int, shards: int, per_task: int
) -> DataFrame:
    """Assign a ``shard`` to each of ``count`` rows with columns ``item`` (a hash) and ``weight``."""
    num_buckets = math.ceil(count / per_task) if count > 2 * per_task else 1

    def reduce_bucket(table: pa.Table) -> pa.Table:
        table = table.sort_by("item")
        weights = table["weight"].to_numpy()
        parts = partition_by_differencing(weights, shards)
        if num_buckets > 1:
            parts[weights.argmin()] = shards
        return table.append_column("part", pa.array(parts))

    ship_package(items.sparkSession)
    bucketed = items.withColumn("bucket", pmod("item", lit(num_buckets))).groupBy(
        "bucket"
    )
    reduced = bucketed.applyInArrow(
        reduce_bucket, "item long, weight long, bucket long, part int"
    )
    if num_buckets == 1:
        return reduced.select("item", col("part").alias("shard"))
    bundle_id = when(col("bucket") == 0, xxhash64("item")).otherwise(
        xxhash64("bucket", "part")
    )
    bundled = materialize(reduced.select("item", "weight", bundle_id.alias("bundle")))
    bundle_weights = materialize(
        bundled.groupBy("bundle").agg(F.sum("weight")).toDF("item", "weight")
    )
    assignments = _balance_shards(
        bundle_weights, bundle_weights.count(), shards, per_task
    ).toDF("bundle", "shard")
    return bundled.join(assignments, "bundle").select("item", "shard")
