"""Prefilters that find duplicate candidates in a corpus with no false negatives.

Most of a corpus is unique. Ruling that content out costs a few bytes per fingerprint and limits the
expensive deduplication stages to the texts and passages that actually repeat.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, monotonically_increasing_id, sha2, unhex

from loadstone.llm.batches import (
    Batches,
    to_binary_array,
    byte_view,
    map_batches,
    find_run_bounds,
    splitmix64_mix,
    split_batches_by_size,
)
from loadstone.llm.frames import materialize, text_or_empty

# Maps a text batch's bytes and offsets to parallel arrays of row indices, 64-bit fingerprints and 32-bit values.
Fingerprinter = Callable[
    [np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]
]

# Texts are processed in slices small enough for their working arrays to stay in the CPU cache.
SLICE_BYTES = 1 << 17

_FINGERPRINTS_PER_CHUNK = 500_000
_FINGERPRINTS_PER_BUCKET = 1_000_000
_VALUES_PER_RUN = 1024
_KNOWN_REPEAT = 0
_NO_TEXT_ID = -1


def text_bytes() -> Column:
    """Return ``text`` as UTF-8 bytes, treating null as empty."""
    return text_or_empty().cast("binary")


def text_digest(data: Column) -> Column:
    """Return the SHA-256 digest used as the join key to the output of ``deduplicate_texts``."""
    return unhex(sha2(data, 256)).alias("digest")


def deduplicate_texts(docs: DataFrame) -> DataFrame:
    """Return one row per distinct text: ``text_id, digest, n_bytes, first_id, copies`` and binary ``text``.

    ``first_id`` is the minimum ``doc_id`` for the text. Duplicates are combined map-side, before the shuffle.
    """
    binary_docs = docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_bytes().alias("text")
    )
    texts = binary_docs.groupBy("text").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
    )
    text_id = monotonically_increasing_id().alias("text_id")
    return materialize(
        texts.select(
            text_id, text_digest(col("text")), length("text").alias("n_bytes"), "*"
        )
    )


def find_repeated_fingerprints(
    texts: DataFrame, fingerprinter: Fingerprinter, estimated_count: float
) -> DataFrame:
    """Return, per ``text_id``, the ``values`` whose fingerprint occurs more than once in the corpus.

    Values are sorted and split into runs of bounded length. There are no false negatives, but truncating
    the fingerprints causes a few false positives per ten thousand. ``estimated_count`` is the approximate
    total number of fingerprints. They are packed for the shuffle into one row per text chunk and bucket.
    Fingerprints that repeat within a chunk are known duplicates, so they are partitioned by text ID and
    only one sentinel entry goes to the fingerprint's bucket. This avoids skew even when a fingerprint
    appears in a third of the corpus.
    """
    num_buckets = max(
        texts.sparkSession.sparkContext.defaultParallelism,
        math.ceil(estimated_count / _FINGERPRINTS_PER_BUCKET),
    )

    def hash_text_ids(text_ids: np.ndarray) -> np.ndarray:
        return splitmix64_mix(text_ids.view(np.uint64)) >> 32 << 32

    def partition_fingerprints(batches: Batches) -> Batches:
        prev_duplicates = np.empty(0, np.uint64)
        for text_ids, fingerprints, values in _iter_fingerprint_chunks(
            batches, fingerprinter
        ):
            duplicates, is_duplicate = _find_duplicates(fingerprints)
            sentinels = np.setdiff1d(duplicates, prev_duplicates, assume_unique=True)
            prev_duplicates = duplicates
            fingerprints[is_duplicate] = (
                hash_text_ids(text_ids[is_duplicate]) | _KNOWN_REPEAT
            )
            fingerprints = np.concatenate([fingerprints, sentinels])
            text_ids = np.concatenate([text_ids, np.full(len(sentinels), _NO_TEXT_ID)])
            values = np.concatenate([values, np.zeros(len(sentinels), np.int32)])
            yield _pack_buckets(
                fingerprints,
                num_buckets,
                text_ids=text_ids,
                values=values,
                prints=fingerprints.astype(np.uint32),
            )

    def select_duplicates(table: pa.Table) -> pa.Table:
        text_ids = _unpack_column(table, "text_ids", np.int64)
        fingerprints = _unpack_column(table, "prints", np.uint32)
        is_duplicate = (
            _find_duplicates(fingerprints)[1] | (fingerprints == _KNOWN_REPEAT)
        ) & (text_ids != _NO_TEXT_ID)
        text_ids = text_ids[is_duplicate]
        values = _unpack_column(table, "values", np.int32)[is_duplicate]
        return pa.table(
            _pack_buckets(
                hash_text_ids(text_ids), num_buckets, text_ids=text_ids, values=values
            )
        )

    def group_values_by_text(table: pa.Table) -> pa.Table:
        text_ids = _unpack_column(table, "text_ids", np.int64)
        values = _unpack_column(table, "values", np.int32)
        order = np.lexsort((values, text_ids))
        text_ids = text_ids[order]
        run_bounds = find_run_bounds(
            text_ids, np.arange(len(order)) // _VALUES_PER_RUN
        ).astype(np.int32)
        text_bounds = find_run_bounds(text_ids[run_bounds[:-1]]).astype(np.int32)
        nested_values = pa.ListArray.from_arrays(
            text_bounds, pa.ListArray.from_arrays(run_bounds, values[order])
        )
        return pa.table(
            {"text_id": text_ids[run_bounds[text_bounds[:-1]]], "values": nested_values}
        )

    bucket_schema = "bucket long, text_ids binary, values binary"
    bucketed = map_batches(
        texts.select("text_id", "text"),
        partition_fingerprints,
        f"{bucket_schema}, prints binary",
    )
    candidates = bucketed.groupBy("bucket").applyInArrow(
        select_duplicates, bucket_schema
    )
    return candidates.groupBy("bucket").applyInArrow(
        group_values_by_text, "text_id long, values array<array<int>>"
    )


def _iter_fingerprint_chunks(
    batches: Batches, fingerprinter: Fingerprinter
) -> Iterator[list[np.ndarray]]:
    """Yield text IDs, fingerprints and values in chunks of bounded size."""
    buffer, count = [], 0
    for batch in split_batches_by_size(batches, "text", SLICE_BYTES):
        row_indices, fingerprints, values = fingerprinter(*byte_view(batch["text"]))
        buffer.append(
            (
                batch["text_id"].to_numpy()[row_indices],
                fingerprints,
                values.astype(np.int32),
            )
        )
        count += len(row_indices)
        if count >= _FINGERPRINTS_PER_CHUNK:
            yield [np.concatenate(parts) for parts in zip(*buffer, strict=True)]
            buffer, count = [], 0
    if count:
        yield [np.concatenate(parts) for parts in zip(*buffer, strict=True)]


def _find_duplicates(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the fingerprints that occur more than once and a boolean mask of their occurrences."""
    ordered = np.sort(fingerprints)
    extra_occurrences = ordered[1:][ordered[1:] == ordered[:-1]]
    duplicates = extra_occurrences[find_run_bounds(extra_occurrences)[:-1]]
    return duplicates, pc.is_in(pa.array(fingerprints), pa.array(duplicates)).to_numpy(
        zero_copy_only=False
    )


def _pack_buckets(
    keys: np.ndarray, num_buckets: int, **columns: np.ndarray
) -> pa.RecordBatch:
    """Bucket entries by their key's upper 32 bits and pack each bucket into one row of binary columns."""
    bucket_ids = ((keys >> 32) * np.uint64(num_buckets) >> 32).astype(
        np.min_scalar_type(num_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    bounds = find_run_bounds(bucket_ids[order])
    packed_columns = {
        name: to_binary_array(values[order], bounds) for name, values in columns.items()
    }
    return pa.record_batch(
        {"bucket": bucket_ids[order[bounds[:-1]]].astype(np.int64), **packed_columns}
    )


def _unpack_column(table: pa.Table, name: str, dtype: type) -> np.ndarray:
    return np.concatenate([byte_view(chunk)[0] for chunk in table[name].chunks]).view(
        dtype
    )
