"""Encode text pieces to token ids, with a cache to avoid re-encoding repeated pieces."""

from __future__ import annotations

import os
from collections.abc import Callable
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa

from loadstone.llm.batches import to_binary_array, byte_view

# Token ids are packed into Spark binary values using this dtype; unpack them with ``numpy.frombuffer``.
ID_TYPE = np.dtype("<u4")

# Approximate number of text bytes to encode per batch.
ENCODE_BYTES = 1 << 20

_MAX_CACHED_PIECES = 400_000
_MAX_CACHED_PIECE_LENGTH = 64


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return str(Path(folder) / name)


class PieceCache:
    """A bounded cache of packed token ids for short pieces. Cache misses are passed to ``encode``."""

    def __init__(
        self,
        encode: Callable[[list[bytes]], list[bytes]],
        capacity: int = _MAX_CACHED_PIECES,
    ):
        self._encode, self._capacity = encode, capacity
        self._known: dict[bytes, bytes] = {}

    def ids(
        self, data: np.ndarray, offsets: np.ndarray, piece_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts split at ``piece_offsets``; return a flat id array and each text's offset into it."""
        if not len(data):
            return np.empty(0, ID_TYPE), np.zeros_like(offsets)
        dict_encoded = to_binary_array(data, piece_offsets).dictionary_encode()
        pieces = dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        packed_ids = list(map(self._known.get, pieces))
        cache_misses = [
            i for i, piece_ids in enumerate(packed_ids) if piece_ids is None
        ]
        for i, piece_ids in zip(
            cache_misses, self._encode([pieces[i] for i in cache_misses]), strict=True
        ):
            packed_ids[i] = piece_ids
            if len(pieces[i]) <= _MAX_CACHED_PIECE_LENGTH:
                self._known[pieces[i]] = piece_ids
        if len(self._known) > self._capacity:
            # Frequent pieces tend to be cached first, so keep the older half and evict the rest.
            self._known = dict(islice(self._known.items(), self._capacity // 2))
        id_bytes, byte_offsets = byte_view(
            pa.array(packed_ids, pa.large_binary()).take(dict_encoded.indices)
        )
        return (
            id_bytes.view(ID_TYPE),
            byte_offsets[piece_offsets.searchsorted(offsets)] // ID_TYPE.itemsize,
        )
