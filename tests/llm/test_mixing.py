"""Test source mixing: exact quotas, hypergeometric shard allocation and per-source targets."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest

from loadstone.llm.jobs import source_mix
from loadstone.llm.mixing import (
    compute_block_size,
    compute_capped_targets,
    mix_sources,
    allocate_shard_blocks,
)
from tests.helpers import to_multiset
from tests.llm.corpus import (
    documents,
    generate_random_text,
    stored,
    conflicting_columns_unchanged,
    with_conflicting_columns,
    split_words,
)


def test_redistributes_excess_from_capped_sources_by_weight():
    sizes = {"a": 1, "b": 10, "c": 89, "d": 0, None: 20}
    weights = {"a": 3, "b": 2, "c": 1, "d": 5}
    assert compute_capped_targets(sizes, weights, Fraction(120), 3) == {
        "a": 3,
        "b": 30,
        "c": 87,
        "d": 0,
        None: 0,
    }


@pytest.mark.parametrize("shards", [1, 2, 7, 64, 2000])
def test_shard_ranges_are_disjoint_and_sum_to_quotas(shards):
    quotas = np.array([700, 0, 1, 299])
    allocations = [
        allocate_shard_blocks(quotas, shards, shard, seed=3) for shard in range(shards)
    ]
    starts, counts = np.array(allocations).transpose(1, 0, 2)
    assert (counts.sum(axis=0) == quotas).all()
    assert (starts == counts.cumsum(axis=0) - counts).all()
    assert np.ptp(counts.sum(axis=1)) <= 1


def test_shard_allocation_has_hypergeometric_mean_and_variance():
    samples = [
        allocate_shard_blocks(np.array([300, 700]), 4, 2, seed)[1][0]
        for seed in range(3000)
    ]
    assert np.mean(samples) == pytest.approx(75, abs=0.5)
    assert np.var(samples) == pytest.approx(250 * 0.3 * 0.7 * 750 / 999, rel=0.1)


def test_block_size_scales_to_shard_very_large_mixes():
    targets = {"a": Fraction(10**14), "b": Fraction(3 * 10**14)}
    block_size = compute_block_size(targets, 31_250)
    num_shards = 2 * 10**8
    quotas = np.array([target // block_size + 1 for target in targets.values()])
    assert allocate_shard_blocks(quotas, num_shards, num_shards - 1, seed=0)[
        1
    ].sum() in (4, 5)
    assert compute_block_size({"a": Fraction(10**9)}, 31_250) == 31_250


def test_mix_meets_targets_and_is_independent_of_partitioning(any_spark):
    rng = random.Random(2)
    sources = ["big"] * 12 + ["mid"] * 4 + [None] * 3 + ["rare", "unwanted"]
    rows = [
        (n, generate_random_text(rng, rng.randint(0, 40)), "en", rng.choice(sources))
        for n in range(2000)
    ]
    weights = {"big": 1, "mid": 2, None: 1, "rare": 3}
    mix = mix_sources(documents(any_spark, rows), weights, shard_size=4000)
    mixed_rows = mix.rows.collect()
    word_counts = Counter()
    positions_by_shard = defaultdict(list)
    for row in mixed_rows:
        word_counts[row.source] += len(split_words(row.text))
        positions_by_shard[row.shard].append(row.position)
    for source, size, target in mix.sources.collect():
        assert abs(word_counts[source] - target) <= 20
        assert (target == 3 * size) == (source == "rare")
    assert max(Counter((row.doc_id, row.epoch) for row in mixed_rows).values()) == 1
    assert {row.epoch for row in mixed_rows} == {0, 1, 2}
    assert len(positions_by_shard) in (10, 11)
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )
    assert all(
        {row.source for row in mixed_rows if row.shard == shard} == set(weights)
        for shard in positions_by_shard
    )
    repartitioned_mix = mix_sources(
        documents(any_spark, rows[::-1]).repartition(5), weights, shard_size=4000
    )
    assert to_multiset(repartitioned_mix.rows) == to_multiset(mixed_rows)


def test_null_id_rows_are_distributed_across_shards_and_meet_target(spark):
    rng = random.Random(3)
    docs_df = documents(
        spark, [(None, generate_random_text(rng, 10)) for _ in range(2000)]
    )
    mixed_rows = mix_sources(
        docs_df, {"web": 1}, share=0.5, shard_size=1000
    ).rows.collect()
    rows_per_shard = Counter(row.shard for row in mixed_rows)
    assert (
        len(mixed_rows) == 1000
        and len(rows_per_shard) == 10
        and max(rows_per_shard.values()) < 200
    )


def test_report_counts_duplicate_rows_separately(spark, tmp_path):
    duplicate_rows = [
        (1, "a b", None, None),
        (None, "c d", None, None),
        (None, "e f", None, None),
    ]
    rows = [
        *duplicate_rows,
        *duplicate_rows,
        *((n, "g h", None, "a") for n in range(2, 14)),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    report_df = source_mix(spark, str(tmp_path)).select(
        "source", "target", "copies", "taken"
    )
    assert to_multiset(report_df) == {
        (None, 24, 2, 4): 6,
        ("a", 12, 1, 2): 6,
        ("a", 12, 0, 0): 6,
    }


def test_single_epoch_preserves_edge_case_rows(spark):
    rows = [
        (None, "a b", None, None),
        (1, None, None, None),
        (2, "", None, None),
        (3, "w " * 300_000, None, None),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows + rows[:2]))
    mix = mix_sources(docs_df, {None: 1})
    assert to_multiset(mix.documents) == to_multiset(docs_df)
    assert all(
        conflicting_columns_unchanged(row, ["shard"]) and row.shard == 0
        for row in mix.rows.collect()
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_input_without_words_returns_no_rows(spark, rows):
    assert mix_sources(documents(spark, rows), {"web": 1}).rows.isEmpty()


def test_report_accounts_for_every_document(spark, medium_tables):
    report = source_mix(spark, medium_tables).collect()
    word_counts = {
        doc_id: len(split_words(text))
        for doc_id, text in stored(medium_tables, "documents", "doc_id", "text")
    }
    assert {row.doc_id: row.size for row in report} == word_counts
    targets = {row.source: row.target for row in report}
    assert sum(targets.values()) == pytest.approx(sum(word_counts.values()))
    for source, target in targets.items():
        source_rows = [row for row in report if row.source == source]
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        assert all(
            row.taken == row.copies * row.size and row.copies <= 3
            for row in source_rows
        )
