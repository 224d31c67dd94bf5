"""Test substring deduplication and longest common prefix (LCP) arrays against brute force."""

from __future__ import annotations

import hashlib
import random
from itertools import pairwise
from os.path import commonprefix

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadstone.llm.batches import byte_view
from loadstone.llm.burrows_wheeler import BurrowsWheeler
from loadstone.llm.jobs import deduplicated_substrings
from loadstone.llm.substring_dedup import WindowConfig, remove_repeated_substrings
from tests.helpers import to_multiset
from tests.llm.corpus import (
    documents,
    generate_random_text,
    find_true_runs,
    stored,
    conflicting_columns_unchanged,
    with_conflicting_columns,
)


def brute_force_substring_dedup(rows, window_size=50):
    """Yield expected deduplication results by mapping every byte window to its lowest document ID."""
    encoded_docs = [
        (doc_id, float("inf") if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    first_seen = {}
    for _, sort_key, data in sorted(encoded_docs, key=lambda doc: doc[1]):
        for offset in range(len(data) - window_size + 1):
            first_seen.setdefault(data[offset : offset + window_size], sort_key)
    for doc_id, sort_key, data in encoded_docs:
        duplicate_mask = bytearray(len(data))
        for offset in range(len(data) - window_size + 1):
            if first_seen[data[offset : offset + window_size]] < sort_key:
                duplicate_mask[offset : offset + window_size] = b"\x01" * window_size
        yield doc_id, len(data), tuple(find_true_runs(duplicate_mask)), bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )


def summarize_dedup_results(rows):
    return to_multiset(
        (row.doc_id, row.n_bytes, tuple(row.removed_spans), bytes(row.kept))
        for row in rows
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([b"\0", b"a", b"\xff", b"a" * 9]), max_size=12).map(
            b"".join
        ),
        min_size=1,
    ),
    st.integers(1, 30),
)
def test_interval_expansion_computes_capped_lcp_array(strings, limit):
    transform = BurrowsWheeler(*byte_view(pa.array(strings)))
    suffixes = [
        string[offset:] for string in strings for offset in range(len(string) + 1)
    ]
    ordered_suffixes = [suffixes[index] for index in transform.suffixes]
    assert ordered_suffixes == sorted(suffixes)
    assert transform.common_prefixes(limit).tolist() == [
        0,
        *(min(limit, len(commonprefix(pair))) for pair in pairwise(ordered_suffixes)),
    ]


@pytest.mark.parametrize(
    ("session", "windows"),
    [
        ("spark", WindowConfig()),
        ("spark", WindowConfig(50, crowded_bytes=200)),
        ("spark", WindowConfig(1)),
        ("awkward_spark", WindowConfig(13)),
    ],
)
def test_dedup_matches_brute_force_on_spliced_documents(request, session, windows):
    rng = random.Random(windows.length)
    texts = [
        generate_random_text(rng, 60),
        "ab" * 80,
        "😀" * 40,
        "".join(rng.choices("ab", k=400)),
    ]
    while len(texts) < 300:
        sources = [
            (text, rng.randrange(len(text) + 1))
            for text in rng.choices(texts, k=rng.randint(1, 5))
        ]
        texts.append(
            "".join(
                text[offset : offset + rng.randint(40, 110)]
                + generate_random_text(rng, rng.randrange(4))
                for text, offset in sources
            )
        )
    rows = list(zip(rng.sample(range(-100, 200), 300), texts))
    deduplicated_df = remove_repeated_substrings(
        documents(request.getfixturevalue(session), rows), windows
    )
    assert summarize_dedup_results(deduplicated_df.collect()) == to_multiset(
        brute_force_substring_dedup(rows, windows.length)
    )


def test_dedup_handles_edge_case_rows(spark):
    rng = random.Random(10)
    long_text = generate_random_text(rng, 60_000)
    fifty_digits = "".join(rng.choices("0123456789", k=50))
    rows = [
        (1, None),
        (2, ""),
        (3, fifty_digits[:49]),
        (4, fifty_digits[:49]),
        (5, fifty_digits),
        (5, fifty_digits),
        (5, fifty_digits + "!"),
        (6, fifty_digits),
    ]
    rows += [
        (None, long_text[:500]),
        (None, "q" * 80),
        (None, "q" * 90),
        (7, long_text + long_text),
        (8, f"<{long_text}>"),
    ]
    results = remove_repeated_substrings(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    assert summarize_dedup_results(results) == to_multiset(
        brute_force_substring_dedup(rows)
    )
    changed_docs = {row.doc_id: bytes(row.kept) for row in results if row.removed_spans}
    assert changed_docs == {6: b"", None: b"", 8: b"<>"}
    assert all(conflicting_columns_unchanged(row, ["kept"]) for row in results)


def test_long_single_byte_run_has_anchor_at_every_offset(spark):
    rows = [(1, "a" * 60), (2, "<" + "a" * 300_000 + ">")]
    results = remove_repeated_substrings(documents(spark, rows)).collect()
    assert summarize_dedup_results(results) == to_multiset(
        [(1, 60, (), b"a" * 60), (2, 300_002, ((1, 300_001),), b"<>")]
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(documents(spark, [])).isEmpty()


def test_dedup_matches_brute_force_on_sample_corpus(spark, medium_tables):
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in brute_force_substring_dedup(
            stored(medium_tables, "documents", "doc_id", "text")
        )
    ]
    assert to_multiset(deduplicated_substrings(spark, medium_tables)) == to_multiset(
        expected
    )
