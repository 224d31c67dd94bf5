"""Test that token IDs round-trip through the token store and exactly match the tokenizers library."""

from __future__ import annotations

import zlib
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import substring
from tokenizers import Tokenizer

from loadstone.llm.batches import byte_view
from loadstone.llm.jobs import STORE_TOKENIZER, read_table, stored_token_ids
from loadstone.llm.library_tokenizer import LibraryTokenizer
from loadstone.llm.pieces import ID_TYPE, vocabulary_path
from loadstone.llm.token_store import TokenStore, write_token_store
from tests.helpers import to_multiset
from tests.llm.corpus import documents, stored, with_conflicting_columns

TEXT_FRAGMENTS = [
    *"' \n\t\x1c\x7f\x85   　9.,@[`{é語😀«",
    "  ",
    "'s",
    "'ll",
    "re",
    "The",
    "<|endoftext|>",
]


def build_reference_encoder(tokenizer_name: str):
    tokenizer = Tokenizer.from_file(vocabulary_path(tokenizer_name))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def expected_entries(rows):
    encode = build_reference_encoder(STORE_TOKENIZER)
    offset = 0
    for doc_id, text in rows:
        token_ids = np.array([*encode(text), 0], ID_TYPE)
        yield doc_id, offset, len(token_ids), token_ids.tobytes()
        offset += len(token_ids)


@pytest.fixture(scope="module", params=[STORE_TOKENIZER, "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = Path(vocabulary_path(request.param)).read_text("utf-8")
    return LibraryTokenizer(tokenizer_json), build_reference_encoder(request.param)


@settings(max_examples=400, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_cached_slice_encoding_matches_full_text_encoding(encoders, texts):
    tokenizer, reference_encode = encoders
    token_ids, offsets = tokenizer.encode(*byte_view(pa.array(texts)))
    assert [token_ids[start:end].tolist() for start, end in pairwise(offsets)] == [
        reference_encode(text) for text in texts
    ]


def test_store_round_trips_edge_case_rows_and_supports_lookup_by_id(spark, tmp_path):
    rows = [
        (-5, None),
        (1, ""),
        (2, "twice"),
        (2, "twice"),
        (3, "a long text " * 50_000),
        (4, "😀"),
        (None, "no id"),
    ]
    store_dir = tmp_path / "token store 100%"
    write_token_store(
        with_conflicting_columns(documents(spark, rows[::-1])),
        str(store_dir),
        vocabulary_path(STORE_TOKENIZER),
    )
    # Simulate a partial file left by a failed task attempt.
    (store_dir / "frames" / "part-00000000-999999.bin").write_bytes(b"half a file")
    store = TokenStore.open(str(store_dir))
    expected = list(expected_entries(rows))
    assert to_multiset(
        (*row[:3], bytes(row.ids)) for row in store.read(spark).collect()
    ) == to_multiset(expected)
    assert store.document(4).astype(ID_TYPE).tobytes() == expected[5][3]
    with pytest.raises(KeyError):
        store.document(99)
    with pytest.raises(FileExistsError):
        write_token_store(
            documents(spark, rows), str(store_dir), vocabulary_path(STORE_TOKENIZER)
        )
    (store_dir / "dictionary.zstd").write_bytes(b"another dictionary")
    with pytest.raises(ValueError, match="dictionary"):
        TokenStore.open(str(store_dir))


def test_zstd_dictionary_improves_compression_of_short_documents(
    spark, medium_tables, tmp_path
):
    short_docs_df = read_table(spark, medium_tables).withColumn(
        "text", substring("text", 1, 300)
    )
    store = write_token_store(
        short_docs_df,
        str(tmp_path / "store"),
        vocabulary_path(STORE_TOKENIZER),
        sample_documents=200,
    )
    token_arrays = [
        np.frombuffer(row.ids, ID_TYPE).astype(store.id_type)
        for row in store.read(spark).collect()
    ]
    size_without_dictionary = sum(
        len(zstandard.compress(token_ids.tobytes())) for token_ids in token_arrays
    )
    assert (
        store.index(spark).agg(F.sum("length")).first()[0]
        < 0.9 * size_without_dictionary
    )


def test_empty_input_creates_empty_store(spark, tmp_path):
    store = write_token_store(
        documents(spark, []), str(tmp_path / "store"), vocabulary_path(STORE_TOKENIZER)
    )
    assert TokenStore.open(store.uri).read(spark).isEmpty()


def test_sample_corpus_is_ordered_across_multiple_files(spark, small_tables):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    expected = expected_entries(
        sorted(stored(small_tables, "documents", "doc_id", "text"))
    )
    assert to_multiset(stored_token_ids(session, small_tables)) == to_multiset(
        (*entry[:3], zlib.crc32(entry[3])) for entry in expected
    )
