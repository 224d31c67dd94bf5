"""Test the pipeline stage by stage on a synthetic corpus with known cases, and end to end."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from loadstone.sources.scratch import freeze
from tests.helpers import to_multiset
from tests.llm.corpus import (
    documents,
    generate_random_text,
    conflicting_columns_unchanged,
    with_conflicting_columns,
)


def test_each_stage_processes_previous_stage_output(spark):
    rng = random.Random(11)
    footer = generate_random_text(rng, 15)
    texts = [generate_random_text(rng, 200) for _ in range(60)]
    rows = [(n, f"{text}\n{footer}", "en", "ab"[n % 2]) for n, text in enumerate(texts)]
    rows += [
        (100, "too short", "en", "a"),
        (101, generate_random_text(rng, 200).replace(" ", "### "), "en", "a"),
    ]
    rows += [(102, rows[3][1], "en", "a"), (103, texts[4] + " changed", "en", "a")]
    docs_df = documents(spark, rows).withColumn("n_chars", length("text").cast("long"))
    stage_outputs = []
    expected_dtypes = docs_df.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == expected_dtypes
        docs_df = freeze(stage(spark, docs_df, ""))
        stage_outputs.append(docs_df.collect())

    ids_by_stage = [sorted(row.doc_id for row in output) for output in stage_outputs]
    assert ids_by_stage[:3] == [
        [*range(60), 102, 103],
        [*range(60), 103],
        list(range(60)),
    ]
    assert [row.doc_id for row in stage_outputs[1] if footer in row.text] == [0]
    assert all(row.n_chars == len(row.text) for row in stage_outputs[3])
    assert Counter(row.source for row in stage_outputs[3]) == {"a": 20, "b": 40}
    digests = [
        (row.doc_id, hashlib.sha256(row.text.encode()).hexdigest())
        for row in stage_outputs[3]
    ]
    assert to_multiset(
        (row.doc_id, row.decoded_sha256) for row in stage_outputs[4]
    ) == to_multiset(digests)


def test_line_dedup_stage_removes_duplicate_short_footers(spark):
    # The footer is synthetic test data.
    rows = [(n, f"story {n}\nShare this page with a friend") for n in range(30)]
    actual_df = corpus_pipeline.drop_repeated_lines(
        spark, documents(spark, rows), ""
    ).select("doc_id", "text")
    assert to_multiset(actual_df) == to_multiset(
        [rows[0], *((n, f"story {n}") for n in range(1, 30))]
    )


@pytest.mark.parametrize(
    ("name", "ids"),
    [
        ("quality_rules", [None, 3, 3, 4]),
        ("line_dedup", [None, 1, 2, 3, 3, 4]),
        ("ngram_jaccard_join", [None, 1, 2, 3, 4]),
        ("source_mixing", [None, 1, 2, 3, 3, 4]),
        ("byte_level_bpe", [None, 1, 2, 3, 3, 4]),
    ],
)
def test_each_stage_handles_edge_case_rows(spark, name, ids):
    rng = random.Random(12)
    duplicate_text = generate_random_text(rng, 20_000)
    rows = [
        (None, generate_random_text(rng, 20_000)),
        (1, None),
        (2, ""),
        (3, duplicate_text),
        (3, duplicate_text),
        (4, generate_random_text(rng, 60_000)),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [(*row, None, None) for row in rows])
    ).withColumn("n_removed_lines", lit(-1))
    actual_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, "")
    actual = actual_df.collect()
    assert Counter(row.doc_id for row in actual) == Counter(ids)
    if name != corpus_pipeline.STAGES[-1][0]:
        assert actual_df.dtypes == docs_df.dtypes and all(
            conflicting_columns_unchanged(row) and row.n_removed_lines == -1
            for row in actual
        )


def test_empty_input_returns_no_rows(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_pipeline_tokenises_sample_corpus(spark, small_tables):
    actual = corpus_pipeline.run(spark, small_tables).collect()
    assert len(actual) > 100 and all(
        len(row.ids) == 4 * row.n_tokens > 0 for row in actual
    )
