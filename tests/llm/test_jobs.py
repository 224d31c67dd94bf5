"""Test that the deduplication jobs return exactly the same rows as their reference SQL queries."""

from __future__ import annotations

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from loadstone.llm import jobs
from tests.helpers import to_multiset
from tests.llm.corpus import generate_random_text, stored


@pytest.fixture(scope="module")
def corpus(medium_tables, tmp_path_factory) -> str:
    """Write the sample documents and synthetic edge cases to Parquet and return the directory."""
    passage = generate_random_text(random.Random(14), 60)
    edge_cases = [
        None,
        "",
        " \n",
        "One two",
        "one\tTWO",
        "É",
        "é",
        passage,
        f"{passage} 😀",
        f"語{passage[:50]}",
    ]
    ids, texts = zip(
        *stored(medium_tables, "documents", "doc_id", "text"),
        *enumerate(edge_cases, -len(edge_cases)),
    )
    data_dir = tmp_path_factory.mktemp("corpus")
    pq.write_table(
        pa.table({"doc_id": ids, "text": texts}), data_dir / "documents.parquet"
    )
    return str(data_dir)


@pytest.mark.parametrize("name", ["near_duplicate_groups", "deduplicated_substrings"])
def test_job_matches_reference_sql(spark, corpus, name):
    actual_df = getattr(jobs, name)(spark, corpus)
    with duckdb.connect() as connection:
        connection.read_parquet(f"{corpus}/documents.parquet").create_view("documents")
        expected = connection.sql(getattr(jobs, f"{name.upper()}_SQL"))
        assert actual_df.columns == expected.columns
        assert to_multiset(actual_df) == to_multiset(expected.fetchall())
