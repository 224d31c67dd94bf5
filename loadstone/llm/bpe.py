"""Byte-level BPE encoding and decoding from a rank file with one base64 token and its rank per line."""

from __future__ import annotations

import base64
import heapq
import struct
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, make_valid_utf8
from pyspark.sql.types import StructType

from loadstone.llm.batches import (
    Batches,
    to_binary_array,
    byte_view,
    map_batches,
    split_batches_by_size,
)
from loadstone.llm.frames import packed, text_or_empty, unpack_columns
from loadstone.llm.pieces import ENCODE_BYTES, ID_TYPE, PieceCache
from loadstone.llm.pretokenizer import find_piece_boundaries


class Codec:
    """Batch BPE encoder and decoder. Texts and token IDs are stored as flat arrays with offsets."""

    def __init__(self, rank_file: bytes):
        entries = (line.split() for line in rank_file.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        if not all(bytes([value]) in self.ranks for value in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a rank for each of the 256 bytes"
            )
        tokens_by_rank = {rank: token for token, rank in self.ranks.items()}
        self.tokens = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.large_binary()
        )
        self.cache = PieceCache(
            lambda pieces: [
                struct.pack(f"<{len(ids)}I", *ids) for ids in map(self.merge, pieces)
            ]
        )

    def encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 texts, returning a flat array of token IDs and each text's offset into it."""
        return self.cache.ids(data, offsets, find_piece_boundaries(data, offsets))

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Decode token IDs, returning a flat byte array and each token's offset into it."""
        if (
            len(ids)
            and ids.max() >= len(self.tokens)
            or (tokens := self.tokens.take(ids)).null_count
        ):
            raise ValueError("an id is not in the vocabulary")
        return byte_view(tokens)

    def merge(self, piece: bytes) -> list[int]:
        """Apply BPE merges to a piece in O(n log n) time, lowest rank first and leftmost on ties."""
        get_rank, size = self.ranks.get, len(piece)
        if piece in self.ranks:
            return [self.ranks[piece]]
        # Parts are indexed by start offset; ``ends`` is 0 for a part merged into its predecessor.
        ends = list(range(1, size + 1))
        prev_starts = list(range(-1, size))
        merge_heap = [
            (rank, pos, pos + 1, pos + 2)
            for pos in range(size - 1)
            if (rank := get_rank(piece[pos : pos + 2])) is not None
        ]
        heapq.heapify(merge_heap)
        while merge_heap:
            _, start, middle, end = heapq.heappop(merge_heap)
            if ends[start] != middle or ends[middle] != end:
                continue
            ends[start], ends[middle], prev_starts[end] = end, 0, start
            if (
                start
                and (rank := get_rank(piece[prev_starts[start] : end])) is not None
            ):
                heapq.heappush(merge_heap, (rank, prev_starts[start], start, end))
            if end < size and (rank := get_rank(piece[start : ends[end]])) is not None:
                heapq.heappush(merge_heap, (rank, start, end, ends[end]))
        return [self.ranks[piece[start:end]] for start, end in enumerate(ends) if end]


def encode_texts(
    docs: DataFrame, rank_path: str, offsets: bool = False, decoded: bool = False
) -> DataFrame:
    """Replace ``text`` with ``n_tokens`` and ``ids``, packed as little-endian unsigned 32-bit integers.

    Optionally add ``offsets``, each token's end byte offset in the same packed format, and ``decoded``,
    the bytes decoded from the IDs. Special tokens are not recognized and are encoded as ordinary text.

    Rows are encoded independently and without truncation, so duplicate rows and null IDs need no special
    handling. Null text is treated as empty and produces no tokens. Invalid UTF-8 is replaced with U+FFFD
    before encoding. Empty input returns an empty DataFrame.
    """

    def encode_batch(codec: Codec, texts: pa.Array) -> dict:
        ids, row_offsets = codec.encode(*byte_view(texts))
        columns = {
            "n_tokens": np.diff(row_offsets),
            "ids": to_binary_array(ids, row_offsets),
        }
        if offsets or decoded:
            data, byte_offsets = codec.decode(ids)
        if offsets:
            token_ends = byte_offsets[1:] - np.repeat(
                byte_offsets[row_offsets[:-1]], np.diff(row_offsets)
            )
            columns["offsets"] = to_binary_array(
                token_ends.astype(ID_TYPE), row_offsets
            )
        if decoded:
            columns["decoded"] = to_binary_array(data, byte_offsets[row_offsets])
        return columns

    output_ddl = (
        "n_tokens long, ids binary"
        + ", offsets binary" * offsets
        + ", decoded binary" * decoded
    )
    return _convert_column(
        docs,
        rank_path,
        "text",
        make_valid_utf8(text_or_empty()),
        encode_batch,
        output_ddl,
    )


def decode_ids(df: DataFrame, rank_path: str) -> DataFrame:
    """Replace packed ``ids`` with ``decoded`` bytes. Null decodes to empty bytes; unknown IDs raise."""

    def decode_batch(codec: Codec, packed_ids: pa.Array) -> dict:
        id_bytes, row_offsets = byte_view(packed_ids)
        if (row_offsets % ID_TYPE.itemsize).any():
            raise ValueError(f"packed ids must have {ID_TYPE.itemsize} bytes each")
        data, byte_offsets = codec.decode(id_bytes.view(ID_TYPE))
        return {
            "decoded": to_binary_array(
                data, byte_offsets[row_offsets // ID_TYPE.itemsize]
            )
        }

    return _convert_column(
        df, rank_path, "ids", coalesce("ids", lit(b"")), decode_batch, "decoded binary"
    )


@lru_cache(maxsize=1)
def _get_codec(rank_file: bytes) -> Codec:
    """Return the worker's cached codec, so its piece cache is reused across tasks."""
    return Codec(rank_file)


def _convert_column(
    df: DataFrame,
    rank_path: str,
    column_name: str,
    input_expr: Column,
    convert: Callable[[Codec, pa.Array], dict],
    output_ddl: str,
) -> DataFrame:
    """Replace a column with the output of ``convert``, broadcasting the vocabulary to executors."""
    rank_file = df.sparkSession.sparkContext.broadcast(Path(rank_path).read_bytes())

    def convert_batches(batches: Batches) -> Batches:
        for batch in split_batches_by_size(batches, "value", ENCODE_BYTES):
            yield pa.record_batch(
                {
                    "row": batch["row"],
                    **convert(_get_codec(rank_file.value), batch["value"]),
                }
            )

    other_cols = [name for name in df.columns if name.lower() != column_name]
    packed_df = df.select(packed(other_cols), input_expr.alias("value"))
    added_schema = StructType.fromDDL(output_ddl)
    return unpack_columns(
        map_batches(
            packed_df,
            convert_batches,
            StructType([packed_df.schema["row"], *added_schema]),
        ),
        other_cols,
        added_schema.names,
    )
