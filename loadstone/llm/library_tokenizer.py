"""Batch text encoding backed by the Hugging Face ``tokenizers`` library."""

from __future__ import annotations

import json

import numpy as np
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from loadstone.llm.batches import to_binary_array
from loadstone.llm.pieces import ID_TYPE, PieceCache

# Bytes that cannot start a whitespace character. All non-ASCII whitespace has one of four UTF-8 lead bytes.
_IS_NON_WHITESPACE_BYTE = (np.arange(256) > 32) & ~np.isin(
    np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3]
)
_NON_WHITESPACE_PREFIXES = frozenset(
    bytes([value]) for value in np.flatnonzero(_IS_NON_WHITESPACE_BYTE)
)
_SINGLE_SPACE_PREFIXES = frozenset(b" " + prefix for prefix in _NON_WHITESPACE_PREFIXES)


class LibraryTokenizer:
    """Encodes full texts without adding special tokens. Special-token strings are treated as plain text.

    A plain byte-level tokenizer never merges across certain boundaries, so texts are split there and
    only uncached pieces are passed to the library. Any other tokenizer receives unsplit texts.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.sliceable = _is_plain_byte_level(json.loads(tokenizer_json))
        # A byte-level token string has one character per byte.
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self.cache = PieceCache(self._packed_ids)

    def encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 texts and return a flat array of token ids with each text's offset into it."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        if self.sliceable and len(data):
            # Directly before a word in the same text, a space joins the word and a newline is its own piece.
            before_word = _IS_NON_WHITESPACE_BYTE[data[1:]] & ~is_boundary[1:-1]
            newline_before_word = (data[:-1] == 10) & before_word
            is_boundary[:-2] |= (data[:-1] == 32) & before_word | newline_before_word
            is_letter = (data | 32) - np.uint8(97) < 26
            is_boundary[1:-1] |= (
                is_letter[:-1] & ~is_letter[1:] & (data[1:] < 128) | newline_before_word
            )
        return self.cache.ids(data, offsets, np.flatnonzero(is_boundary))

    def _packed_ids(self, pieces: list[bytes]) -> list[bytes]:
        """Return the packed token ids of each piece.

        A word preceded by a space or newline can follow any piece without merging into it, so words
        are concatenated and encoded in one library call.
        """
        joinable = pieces if self.sliceable else []
        words = [piece for piece in joinable if piece[:2] in _SINGLE_SPACE_PREFIXES]
        words += [
            part
            for piece in joinable
            if piece[:1] in _NON_WHITESPACE_PREFIXES
            for part in (b"\n", piece)
        ]
        ids = np.array(self._ids(b"".join(words)), ID_TYPE)
        token_ends = np.cumsum(self.token_bytes[ids])
        word_ends = np.cumsum([0, *map(len, words)])
        packed_ids = to_binary_array(
            ids, token_ends.searchsorted(word_ends, "right")
        ).to_numpy(False)
        ids_by_word = dict(zip(words, packed_ids, strict=True))
        return [
            ids_by_word.get(piece) or np.array(self._ids(piece), ID_TYPE).tobytes()
            for piece in pieces
        ]

    def _ids(self, text: bytes) -> list[int]:
        return self.tokenizer.encode_batch_fast(
            [text.decode()], add_special_tokens=False
        )[0].ids


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space", True)
        and not config.get("normalizer")
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(character in model["vocab"] for character in ByteLevel.alphabet())
        and all(token["special"] for token in config.get("added_tokens", []))
    )
