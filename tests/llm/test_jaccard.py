"""Test the Jaccard join, its filters and connected components against brute-force references."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadstone.llm.batches import byte_view
from loadstone.llm.components import find_component_roots
from loadstone.llm.jaccard import (
    JaccardJoin,
    drop_near_duplicates,
    near_duplicate_components,
    similar_pairs,
)
from loadstone.llm.jobs import near_duplicate_groups
from loadstone.llm.prefix_join import PrefixIndex
from loadstone.llm.shingles import compute_shingle_sets
from loadstone.sources.scratch import create_local_dataframe
from tests.helpers import to_multiset
from tests.llm.corpus import (
    documents,
    generate_random_text,
    stored,
    conflicting_columns_unchanged,
    with_conflicting_columns,
)


def build_shingles(text, width=5):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def find_connected_components(sets: dict, threshold_percent: int) -> dict:
    """Map each key to the smallest key in its component, using all-pairs Jaccard similarity."""
    roots = {key: key for key in sets}
    for a, b in combinations(sets, 2):
        if roots[a] != roots[b] and (overlap := len(sets[a] & sets[b])):
            if 100 * overlap >= threshold_percent * (
                len(sets[a]) + len(sets[b]) - overlap
            ):
                min_root, max_root = sorted([roots[a], roots[b]])
                roots = {
                    key: min_root if root == max_root else root
                    for key, root in roots.items()
                }
    return roots


def brute_force_clusters(rows, config=JaccardJoin()):
    sets = {doc_id: build_shingles(text, config.words) for doc_id, text in rows}
    return [
        (doc_id, len(sets[doc_id]), root)
        for doc_id, root in find_connected_components(sets, config.percent).items()
    ]


def build_tile(sets, threshold_percent):
    return PrefixIndex(
        np.array([token for tokens in sets for token in sorted(tokens)]),
        np.array([*map(len, sets)]),
        threshold_percent,
    )


@given(
    st.lists(
        st.lists(st.sampled_from([*"aAbÉé \n\x0b\0", "abcdefgh", " "])).map("".join),
        min_size=1,
    ),
    st.integers(1, 5),
)
def test_fingerprint_overlaps_match_shingle_overlaps(texts, width):
    row_indices, fingerprints = compute_shingle_sets(*byte_view(pa.array(texts)), width)
    actual = [set(fingerprints[row_indices == i].tolist()) for i in range(len(texts))]
    expected = [build_shingles(text, width) for text in texts]
    assert len(fingerprints) == sum(map(len, expected))
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 24), max_size=24), min_size=1, max_size=12),
    st.sampled_from([30, 70, 80, 100]),
)
def test_candidate_filters_preserve_connected_components(
    excluded_sets, threshold_percent
):
    sets = [set(range(25)) - excluded for excluded in excluded_sets]
    labels = (
        build_tile(sets, threshold_percent)
        .connect(np.arange(len(sets)), lambda i: np.ones(len(sets), bool))
        .tolist()
    )
    assert {
        i: labels.index(label) for i, label in enumerate(labels)
    } == find_connected_components(dict(enumerate(sets)), threshold_percent)
    assert labels[0] == 0


def test_each_filter_prunes_candidates_that_pass_earlier_filters():
    base = list(range(100, 200))
    too_short = base[:70]
    late_overlap = [*range(20), 100, *range(121, 200)]
    different_suffix = [*base[:30], *range(300, 370)]
    similar = [*base[:95], *range(300, 305)]
    index = build_tile([base, too_short, late_overlap, different_suffix, similar], 80)
    assert index.candidates(0, np.arange(5) > 0) == [(4, 89)]


def test_finds_components_of_shuffled_chain_and_star_graphs(spark):
    chain = random.Random(8).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(100, 400)),
        (7, 7),
        (500, 500),
    ]
    expected = [(node, 0) for node in range(1, 60)] + [
        (node, 100) for node in [*range(101, 400), 999]
    ]
    assert to_multiset(
        find_component_roots(create_local_dataframe(spark, edges, "a long, b long"))
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    ("session", "join"),
    [("spark", JaccardJoin(block_shingles=400)), ("awkward_spark", JaccardJoin(2, 90))],
)
def test_mutated_copies_near_threshold_match_brute_force(request, session, join):
    rng = random.Random(9)
    texts = [generate_random_text(rng, rng.randint(30, 120)).split() for _ in range(12)]
    while len(texts) < 400:
        words = list(rng.choice(texts))
        for _ in range(rng.randrange(4)):
            start = rng.randrange(len(words))
            words[start : start + rng.randrange(3)] = rng.choices(
                ["x", "y", "z"], k=rng.randrange(3)
            )
        texts.append(words)
    rows = list(zip(rng.sample(range(400), 400), map(" ".join, texts)))
    expected = brute_force_clusters(rows, join)
    assert 30 < len({root for *_, root in expected}) < 300
    docs_df = documents(request.getfixturevalue(session), rows)
    assert to_multiset(
        near_duplicate_components(docs_df, join, carry=["doc_id"])
    ) == to_multiset(expected)

    min_id_by_text = {text: doc_id for doc_id, text in sorted(rows, reverse=True)}
    sets = sorted(
        (doc_id, build_shingles(text, join.words))
        for text, doc_id in min_id_by_text.items()
    )
    pairs = [(a, b, len(x & y), len(x | y)) for (a, x), (b, y) in combinations(sets, 2)]
    assert to_multiset(similar_pairs(docs_df, join)) == to_multiset(
        pair for pair in pairs if 100 * pair[2] >= join.percent * pair[3]
    )


def test_large_near_duplicate_cluster_is_verified_once_per_member(monkeypatch):
    overlap_calls = []
    original_overlap = PrefixIndex._overlap
    monkeypatch.setattr(
        PrefixIndex,
        "_overlap",
        lambda *args: overlap_calls.append(args) or original_overlap(*args),
    )
    sets = [[-member, *range(1, 100)] for member in range(2000)]
    assert (
        not build_tile(sets, 80)
        .connect(np.arange(2000), lambda i: np.ones(2000, bool))
        .any()
    )
    assert len(overlap_calls) == 1999


def test_handles_edge_case_rows(spark):
    long_text = " ".join(f"w{n}" for n in range(100_004))
    cases = [
        (1, None, 0, 1),
        (2, "", 0, 2),
        (3, " \n", 0, 3),
        (None, None, 0, None),
        (None, "alone", 1, None),
    ]
    cases += [
        (5, "Two  Words", 1, 4),
        (4, "two\twords", 1, 4),
        (4, "two\twords", 1, 4),
        (None, "two words", 1, 4),
    ]
    cases += [
        (6, "É", 1, 6),
        (7, "é", 1, 7),
        (7, "other", 1, 7),
        (9, long_text, 100_000, 8),
        (8, long_text + " end", 100_001, 8),
    ]
    docs_df = with_conflicting_columns(documents(spark, [case[:2] for case in cases]))
    actual_df = near_duplicate_components(docs_df)
    assert to_multiset(
        actual_df.select("doc_id", "text", "n_shingles", "component_id")
    ) == to_multiset(cases)
    deduplicated_rows = drop_near_duplicates(docs_df).collect()
    assert to_multiset([row.doc_id] for row in deduplicated_rows) == to_multiset(
        [n] for n in (1, 2, 3, None, None, 4, 6, 7, 7, 8)
    )
    assert all(conflicting_columns_unchanged(row) for row in deduplicated_rows)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_sample_corpus_matches_brute_force(spark, small_tables):
    expected = brute_force_clusters(stored(small_tables, "documents", "doc_id", "text"))
    assert to_multiset(near_duplicate_groups(spark, small_tables)) == to_multiset(
        expected
    )
