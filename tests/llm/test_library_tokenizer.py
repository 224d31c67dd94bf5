"""Test that splitting texts and concatenating uncached slices preserves the library's token IDs."""

from __future__ import annotations

from itertools import pairwise, product
from pathlib import Path

import pyarrow as pa
from tokenizers import Tokenizer

from loadstone.llm.batches import byte_view
from loadstone.llm.jobs import STORE_TOKENIZER
from loadstone.llm.library_tokenizer import LibraryTokenizer
from loadstone.llm.pieces import vocabulary_path


def test_sliced_encoding_matches_full_encoding_on_all_short_texts():
    tokenizer_json = Path(vocabulary_path(STORE_TOKENIZER)).read_text(encoding="utf-8")
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in product("'sé1. \n\r\xa0", repeat=length)
    ]
    ids, row_offsets = LibraryTokenizer(tokenizer_json).encode(
        *byte_view(pa.array(texts))
    )
    expected = Tokenizer.from_str(tokenizer_json).encode_batch_fast(
        texts, add_special_tokens=False
    )
    assert [ids[start:end].tolist() for start, end in pairwise(row_offsets)] == [
        encoding.ids for encoding in expected
    ]
