"""Streaming SHA-256 digests of texts that are stored as ordered parts and may be too large for one row."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema

from loadstone.llm.batches import Batches, map_batches
from loadstone.llm.frames import materialize


def compute_streaming_digests(
    parts: DataFrame,
    key_col: str,
    order_col: str,
    text_cols: Sequence[str],
    count_cols: Sequence[str],
) -> DataFrame:
    """For each key, sum ``count_cols`` and hash the ordered concatenation of each of ``text_cols``.

    Hex digests are returned in ``NAME_sha256`` columns. Hashing is sequential, so one task processes all
    parts of a key, but it holds only one batch in memory at a time. Null keys form their own group.
    Text and count values must not be null.
    """
    count_exprs = [col(name).cast("long") for name in count_cols]
    schema = parts.select(
        key_col,
        *count_exprs,
        *(col(name).alias(f"{name}_sha256") for name in text_cols),
    ).schema
    arrow_schema = to_arrow_schema(schema)

    def hash_partition(batches: Batches) -> Batches:
        rows = (row for batch in batches for row in batch.to_pylist())
        for key, group_rows in groupby(rows, itemgetter(key_col)):
            totals, hashers = dict.fromkeys(count_cols, 0), {
                name: hashlib.sha256() for name in text_cols
            }
            for row in group_rows:
                for name in count_cols:
                    totals[name] += row[name]
                for name in text_cols:
                    hashers[name].update(row[name].encode())
            fields = [
                key,
                *totals.values(),
                *(hasher.hexdigest() for hasher in hashers.values()),
            ]
            yield pa.record_batch([[field] for field in fields], schema=arrow_schema)

    sorted_parts = (
        parts.select(key_col, order_col, *text_cols, *count_cols)
        .repartition(key_col)
        .sortWithinPartitions(key_col, order_col)
    )
    return materialize(map_batches(sorted_parts, hash_partition, schema))
