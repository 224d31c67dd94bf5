"""Test line deduplication and its suffix array against brute-force references."""

from __future__ import annotations

import random
from os.path import commonprefix

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from loadstone.llm.jobs import deduplicated_lines
from loadstone.llm.line_dedup import remove_repeated_lines
from loadstone.llm.suffix_array import name_suffixes, build_suffix_array
from loadstone.sources.scratch import create_local_dataframe
from tests.helpers import to_multiset
from tests.llm.corpus import (
    documents,
    find_true_runs,
    stored,
    conflicting_columns_unchanged,
    with_conflicting_columns,
    split_words,
)


def brute_force_line_dedup(rows, min_lines=1, min_chars=1):
    """Deduplicate lines by checking every run of non-blank lines in every document."""
    seen = set()
    for doc_id, text in sorted(rows):
        lines = text.split("\n")
        nonblank_indices = [i for i, line in enumerate(lines) if split_words(line)]
        is_duplicate = [False] * len(nonblank_indices)
        for start in range(len(nonblank_indices)):
            for end in range(start + 1, len(nonblank_indices) + 1):
                run = tuple(lines[i] for i in nonblank_indices[start:end])
                if (
                    run in seen
                    and len(run) >= min_lines
                    and sum(map(len, run)) >= min_chars
                ):
                    is_duplicate[start:end] = [True] * len(run)
                seen.add(run)
        removed_indices = {
            i
            for start, end in find_true_runs(is_duplicate)
            for i in range(nonblank_indices[start], nonblank_indices[end - 1] + 1)
        }
        yield doc_id, "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        ), len(removed_indices)


@pytest.mark.parametrize("doublings", [1, 3])
def test_suffix_array_and_lcp_match_naive_sort(spark, doublings):
    rng = random.Random(6)
    sequences = [[1] * 16, [1] * 15 + [2], [1, 2] * 4] + [
        rng.choices([1, 2, 3], k=rng.randint(1, 12)) for _ in range(40)
    ]
    rows = [
        (doc, pos, symbol, len(s) - pos, len(s))
        for doc, s in enumerate(sequences)
        for pos, symbol in enumerate(s)
    ]
    named_suffixes = name_suffixes(
        create_local_dataframe(
            spark, rows, "doc int, pos int, symbol long, remaining int, length int"
        ),
        doublings,
    )
    entries_df = named_suffixes.rows.groupBy("name").agg(
        F.min(struct("doc", "pos")).alias("first")
    )
    actual = build_suffix_array(named_suffixes, entries_df).orderBy("rank").collect()
    expected = sorted({tuple(s[pos:]) for s in sequences for pos in range(len(s))})
    assert [
        tuple(sequences[row.first.doc][row.first.pos :]) for row in actual
    ] == expected
    assert [row.rank for row in actual] == list(range(len(expected)))
    assert [row.lcp for row in actual] == [
        len(commonprefix(pair)) for pair in zip([(), *expected], expected)
    ]


@pytest.mark.parametrize(
    ("session", "min_lines", "min_chars"),
    [("spark", 1, 1), ("spark", 1, 50), ("spark", 3, 1), ("awkward_spark", 2, 12)],
)
def test_random_documents_match_brute_force(request, session, min_lines, min_chars):
    rng = random.Random(min_chars)
    shared_lines = [
        "",
        " ",
        "}",
        "ok",
        "ok\r",
        "read more",
        "é" * 30,
        "x" * 49,
        "y" * 50,
        *(f"line {n}" for n in range(8)),
    ]
    rows = [
        (
            n,
            "\n".join(
                rng.choice([*shared_lines, f"own {n} {k}"])
                for k in range(rng.randrange(25))
            ),
        )
        for n in range(150)
    ]
    rows += [
        (200, rows[7][1]),
        (-1, "head\n" + rows[9][1]),
        (201, "\n".join(["}"] * 100)),
    ]
    docs_df = documents(request.getfixturevalue(session), rows)
    actual_df = remove_repeated_lines(docs_df, min_lines, min_chars).select(
        "doc_id", "text", "n_removed_lines"
    )
    assert to_multiset(actual_df) == to_multiset(
        brute_force_line_dedup(rows, min_lines, min_chars)
    )


def test_keeps_only_first_occurrence_of_short_footer_between_unique_lines(spark):
    # The footers are synthetic test data.
    footers = [
        "All rights reserved.",
        "Subscribe to our letter for more such stories",
        "*",
    ]
    rows = [(n, f"head {n}\n{footers[n % 3]}\ntail {n}") for n in range(90)]
    expected = [(n, text if n < 3 else f"head {n}\ntail {n}") for n, text in rows]
    assert to_multiset(
        remove_repeated_lines(documents(spark, rows)).select("doc_id", "text")
    ) == to_multiset(expected)


def test_handles_edge_case_rows(spark):
    boilerplate = "n" * 60
    long_text = "\n".join(f"verse {n}" for n in range(3000))
    cases = [
        (None, f"late\n{boilerplate}", "late", [(1, 2)]),
        (1, None, None, []),
        (2, "", "", []),
        (3, boilerplate, boilerplate, []),
        (3, boilerplate, boilerplate, []),
        (4, long_text, long_text, []),
        (5, f"{long_text}\n\n{boilerplate}", "", [(0, 3002)]),
        (6, f"a\n\n{boilerplate}\n\nb\n{boilerplate}", "a\n\n\nb", [(2, 3), (5, 6)]),
        (7, "z" * 1_000_000, "z" * 1_000_000, []),
    ]
    actual = remove_repeated_lines(
        with_conflicting_columns(documents(spark, [case[:2] for case in cases]))
    ).collect()
    assert to_multiset(
        (row.doc_id, row.text, *row.removed_runs) for row in actual
    ) == to_multiset(
        (doc_id, text, *removed_runs) for doc_id, _, text, removed_runs in cases
    )
    assert all(conflicting_columns_unchanged(row) for row in actual)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(documents(spark, [])).isEmpty()


def test_sample_corpus_matches_brute_force(spark, small_tables):
    actual_df = deduplicated_lines(spark, small_tables).drop("removed_runs")
    assert to_multiset(actual_df) == to_multiset(
        brute_force_line_dedup(stored(small_tables, "documents", "doc_id", "text"))
    )
