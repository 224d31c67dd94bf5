"""Test pre-tokenisation against a reference regex, and BPE against tiktoken and by round trip."""

from __future__ import annotations

import hashlib
from itertools import compress, pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from loadstone.llm.batches import byte_view
from loadstone.llm.bpe import Codec, decode_ids, encode_texts
from loadstone.llm.jobs import BPE_RANKS, bpe_round_trip
from loadstone.llm.pieces import ID_TYPE, PieceCache, vocabulary_path
from loadstone.llm.pretokenizer import find_piece_boundaries
from tests.helpers import to_multiset
from tests.llm.corpus import (
    documents,
    stored,
    conflicting_columns_unchanged,
    with_conflicting_columns,
)

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CHARACTER_STRATEGY = st.sampled_from(
    "'''stredvmllS  \n\t\x1c\x85  　9²!é語😀"
) | st.characters(codec="utf-8")


@pytest.fixture(scope="module")
def codec():
    return Codec(Path(vocabulary_path(BPE_RANKS)).read_bytes())


@pytest.fixture(scope="module")
def library(codec):
    return tiktoken.Encoding(
        "test",
        pat_str=PRETOKENIZER_PATTERN,
        mergeable_ranks=codec.ranks,
        special_tokens={},
    )


def test_pretokenizer_matches_regex_on_all_short_texts():
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in product("'srelx1! \n", repeat=length)
    ]
    data, offsets = byte_view(pa.array(texts))
    concatenated = data.tobytes().decode()
    actual = [
        concatenated[start:end]
        for start, end in pairwise(find_piece_boundaries(data, offsets).tolist())
    ]
    pattern = regex.compile(PRETOKENIZER_PATTERN)
    assert actual == [piece for text in texts for piece in pattern.findall(text)]


@settings(max_examples=400, deadline=None)
@given(texts=st.lists(st.text(CHARACTER_STRATEGY, max_size=40), min_size=1, max_size=6))
def test_token_ids_match_tiktoken_and_round_trip(codec, library, texts):
    ids, row_offsets = codec.encode(*byte_view(pa.array(texts)))
    assert [ids[start:end].tolist() for start, end in pairwise(row_offsets)] == [
        library.encode_ordinary(text) for text in texts
    ]
    assert codec.decode(ids)[0].tobytes() == "".join(texts).encode()


@pytest.mark.parametrize(
    ("lead", "follower"),
    [("a", r"\p{L}"), ("1", r"\p{N}"), ("\n", r"\s"), ("!", r"[^\s\p{L}\p{N}]")],
)
def test_character_classes_match_tiktoken_for_all_code_points(codec, lead, follower):
    alphabet = [
        chr(code_point)
        for code_point in range(0x110000)
        if not 0xD800 <= code_point < 0xE000
    ]
    # tiktoken drops text its pattern does not match, so a round trip filters to one character class.
    class_filter = tiktoken.Encoding(
        "sieve", pat_str=follower, mergeable_ranks=codec.ranks, special_tokens={}
    )
    data, offsets = byte_view(pa.array([lead + character for character in alphabet]))
    is_single_piece = (
        np.diff(find_piece_boundaries(data, offsets).searchsorted(offsets)) == 1
    )
    assert set(compress(alphabet, is_single_piece)) == set(
        class_filter.decode(class_filter.encode_ordinary("".join(alphabet)))
    )


def test_cache_eviction_does_not_change_results():
    cache_misses = []
    cache = PieceCache(
        lambda pieces: cache_misses.extend(pieces) or [piece * 4 for piece in pieces],
        capacity=4,
    )
    for _ in range(2):
        ids, _ = cache.ids(
            np.array([1, 2, 1, 3, 4, 5, 6], np.uint8), np.array([0, 7]), np.arange(8)
        )
        assert (ids % 256).tolist() == [1, 2, 1, 3, 4, 5, 6]
    assert b"".join(cache_misses) == bytes([1, 2, 3, 4, 5, 6, 3, 4, 5, 6])


def test_rejects_unknown_ids_and_incomplete_vocabularies(codec):
    with pytest.raises(ValueError, match="not in the vocabulary"):
        codec.decode(np.array([60_000], ID_TYPE))
    with pytest.raises(ValueError, match="256 bytes"):
        Codec(b"YQ== 0\n")


def test_edge_case_rows_round_trip_with_offsets(spark, library):
    rows = [
        (None, None),
        (1, ""),
        (2, "it's <|endoftext|> 😀"),
        (2, "it's <|endoftext|> 😀"),
        (3, "ab" * 20_000),
    ]
    rows.append((4, "many words, " * 200_000))
    encoded_df = encode_texts(
        with_conflicting_columns(documents(spark, rows)),
        vocabulary_path(BPE_RANKS),
        offsets=True,
    )
    for row in encoded_df.collect():
        expected_ids = library.encode_ordinary(dict(rows)[row.doc_id] or "")
        assert np.frombuffer(
            row.ids, ID_TYPE
        ).tolist() == expected_ids and row.n_tokens == len(expected_ids)
        assert np.diff(np.frombuffer(row.offsets, ID_TYPE), prepend=0).tolist() == [
            *map(len, library.decode_tokens_bytes(expected_ids))
        ]
        assert conflicting_columns_unchanged(row, ["ids"])
    decoded_df = decode_ids(encoded_df, vocabulary_path(BPE_RANKS)).selectExpr(
        "doc_id", "string(decoded)"
    )
    assert to_multiset(decoded_df) == to_multiset(
        (doc_id, text or "") for doc_id, text in rows
    )


def test_replaces_invalid_utf8_and_handles_empty_input(spark):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    malformed_df = spark.sql("SELECT string(X'61FF62') AS text")
    assert (
        encode_texts(malformed_df, vocabulary_path(BPE_RANKS), decoded=True)
        .first()
        .decoded
        == "a�b".encode()
    )
    assert encode_texts(documents(spark, []), vocabulary_path(BPE_RANKS)).isEmpty()


def test_sample_corpus_matches_tiktoken(spark, library, medium_tables):
    expected = []
    for doc_id, text in stored(medium_tables, "documents", "doc_id", "text"):
        ids = np.array(library.encode_ordinary(text), ID_TYPE)
        expected.append(
            (
                doc_id,
                len(ids),
                hashlib.sha256(ids).hexdigest(),
                hashlib.sha256(text.encode()).hexdigest(),
            )
        )
    assert to_multiset(bpe_round_trip(spark, medium_tables)) == to_multiset(expected)
