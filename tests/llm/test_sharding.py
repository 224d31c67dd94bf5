"""Test Karmarkar-Karp differencing and that sharding is balanced, deterministic and co-locates groups."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, length, lit

from loadstone.llm.jobs import balanced_shards
from loadstone.llm.sharding import (
    assign_shards,
    partition_by_differencing,
    write_shards,
)
from tests.helpers import to_multiset
from tests.llm.corpus import (
    documents,
    stored,
    conflicting_columns_unchanged,
    with_conflicting_columns,
)


def reference_partition_sums(weights, num_partitions):
    partial_sums = [[weight] + [0] * (num_partitions - 1) for weight in weights]
    while len(partial_sums) > 1:
        partial_sums.sort(key=lambda sums: sums[0] - sums[-1])
        partial_sums.append(
            sorted(
                map(sum, zip(partial_sums.pop(), reversed(partial_sums.pop()))),
                reverse=True,
            )
        )
    return partial_sums[0]


def assert_shard_layout(rows, group_column):
    shards_by_group = defaultdict(set)
    slots_by_shard = defaultdict(list)
    for row in rows:
        shards_by_group[row[group_column]].add(row.shard)
        slots_by_shard[row.shard].append(row.slot)
    assert all(len(shards) == 1 for shards in shards_by_group.values())
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_differencing_outperforms_greedy_partitioning_on_classic_example():
    weights = np.array([8, 7, 6, 5, 4])
    assert np.bincount(partition_by_differencing(weights, 2), weights).tolist() == [
        16,
        14,
    ]


@given(st.integers(0, 10**6), st.integers(1, 60), st.integers(1, 7))
def test_differencing_matches_reference_implementation(
    seed, num_weights, num_partitions
):
    weights = np.random.default_rng(seed).integers(10**12, size=num_weights)
    sums = np.bincount(
        partition_by_differencing(weights, num_partitions), weights, num_partitions
    )
    assert sums.tolist() == reference_partition_sums(weights.tolist(), num_partitions)


def test_hierarchical_sharding_is_balanced_and_independent_of_input_partitioning(
    any_spark,
):
    rng = random.Random(5)
    rows = [(n, f"{n % 2500}" + "x" * (n % 2500 * 7919 % 900)) for n in range(3000)]

    def collect_assignments(docs_df):
        return assign_shards(
            docs_df, 7, length("text"), col("text"), groups_per_task=100
        ).collect()

    baseline = collect_assignments(documents(any_spark, rows))
    assert_shard_layout(baseline, "text")
    shard_sizes = np.bincount(
        [row.shard for row in baseline], [len(row.text) for row in baseline]
    )
    assert len(shard_sizes) == 7 and np.ptp(shard_sizes) <= 10
    assert to_multiset(
        collect_assignments(
            documents(any_spark, rng.sample(rows, len(rows))).repartition(3)
        )
    ) == to_multiset(baseline)


@pytest.mark.parametrize("copies", [400, 3000])
def test_balancing_compensates_for_skewed_group_across_buckets(spark, copies):
    docs_df = spark.range(6000).selectExpr(
        "id AS doc_id", f"greatest(id, {copies - 1}) AS text"
    )
    sharded_df = assign_shards(docs_df, 8, lit(10), col("text"), groups_per_task=100)
    smallest, *_, second_largest, largest = sorted(
        n for _, n in sharded_df.groupBy("shard").count().collect()
    )
    assert largest == max(copies, 750) and second_largest - smallest <= 1


def test_edge_case_and_skewed_rows_are_assigned_slots_and_written_in_order(
    spark, tmp_path
):
    rows = [(None, None), (None, None), (1, ""), (1, ""), (2, "long " * 200_000)]
    rows += [(n, "copy") for n in range(500)]
    sharded_df = assign_shards(
        with_conflicting_columns(documents(spark, rows)),
        40,
        length("text"),
        col("text"),
    )
    sharded_rows = sharded_df.collect()
    assert to_multiset((row.doc_id, row.text) for row in sharded_rows) == to_multiset(
        rows
    )
    assert all(
        conflicting_columns_unchanged(row, ["shard", "slot"]) for row in sharded_rows
    )
    assert_shard_layout(sharded_rows, "text")
    write_shards(sharded_df.select("doc_id", "shard", "slot"), str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards" / "shard=1").glob("*.parquet"))
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == list(range(500))


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(documents(spark, []), 3, lit(1), col("text")).isEmpty()


def test_sample_corpus_is_split_into_forty_balanced_shards(spark, medium_tables):
    sharded_rows = balanced_shards(spark, medium_tables).collect()
    source_rows = stored(medium_tables, "documents", "doc_id", "text")
    assert to_multiset(row[:3] for row in sharded_rows) == to_multiset(
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()))
        for doc_id, text in source_rows
    )
    assert_shard_layout(sharded_rows, "text_crc32")
    shard_sizes = Counter()
    for row in sharded_rows:
        shard_sizes[row.shard] += row.size
    assert sorted(shard_sizes) == list(range(40)) and max(
        shard_sizes.values()
    ) < 1.002 * min(shard_sizes.values())
