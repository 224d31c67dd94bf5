"""Approximate nearest neighbour search using query-aware LSH (QALSH; Huang et al., 2015).

A block of vectors is indexed as one sorted array per random projection. A vector collides with a query
in a projection if it falls in a window centred on the projected query; nearby vectors collide in most
projections. Virtual rehashing widens all windows as the search radius grows, so the index is never
rebuilt. A vector is verified by computing its exact distance once its collision count reaches a
threshold. The search stops when ``k`` verified vectors lie within the radius, since any closer vector
would by then have been found with high probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from loadstone.llm.batches import ship_package

# Window half-width as a multiple of the radius. Collision counts discriminate distances best near 1.
_WINDOW_FACTOR = 1.05
_MIN_RADIUS_GROWTH = 1.08
_QUERY_BATCH_SIZE = 128
_RESULT_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "asked": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
    }
)


@dataclass(frozen=True)
class CollisionSearchConfig:
    """Configuration for the collision-counting search.

    ``miss_rate`` is the probability that a vector exactly at the final radius stays below the collision
    threshold; closer vectors are missed less often. More ``projections`` mean fewer false positives to
    verify. Each rehashing round multiplies the radius by at most ``growth``. A task holds about
    ``block_rows`` vectors and ``block_queries`` queries.
    """

    projections: int = 128
    miss_rate: float = 0.05
    growth: float = 2.0
    block_rows: int = 8192
    block_queries: int = 16384
    seed: int = 0

    def __post_init__(self):
        if min(self.projections, self.block_rows, self.block_queries) < 1:
            raise ValueError(
                "projections, block_rows and block_queries must be positive"
            )
        if self.growth <= 1 or not 0 <= self.miss_rate < 1:
            raise ValueError("growth must exceed 1 and miss_rate lie in [0, 1)")


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    search: CollisionSearchConfig = CollisionSearchConfig(),
) -> DataFrame:
    """Return each query's approximate ``k`` nearest neighbours as ``query_id, rank, vec_id, score``.

    Both inputs need ``vec_id`` and ``embedding``. Every query block is searched against every vector block.
    ``score`` is the exact Euclidean distance in double precision. Ranks start at 1, with ties broken by
    the smaller id. A query is compared with all vectors of the same dimension, except those with its id.

    Rows with a null id are skipped, as are vectors that are null, empty, all zero or contain a null or
    non-finite value. Duplicate vectors count as separate neighbours. Queries are deduplicated on id and
    embedding, so an id with several distinct embeddings gets one result set for each. Other columns are
    ignored. Empty input returns no rows.
    """
    if k < 1:
        raise ValueError("k must be positive")
    ship_package(vectors.sparkSession)
    n_row_blocks = max(1, math.ceil(vectors.count() / search.block_rows))
    n_query_blocks = max(1, math.ceil(queries.count() / search.block_queries))
    unique_queries = (
        _filter_valid_vectors(queries)
        .distinct()
        .withColumn("asked", xxhash64("embedding"))
    )
    vector_groups = _group_by_block_pair(
        _filter_valid_vectors(vectors),
        "row_block",
        n_row_blocks,
        "query_block",
        n_query_blocks,
    )
    query_groups = _group_by_block_pair(
        unique_queries, "query_block", n_query_blocks, "row_block", n_row_blocks
    )

    def search_block(vector_block: pa.Table, query_block: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _search_block(vector_block, query_block, k, search), _RESULT_SCHEMA
        )

    candidates = vector_groups.cogroup(query_groups).applyInArrow(
        search_block, "query_id long, asked long, vec_id long, score double"
    )
    rank = row_number().over(
        Window.partitionBy("query_id", "asked").orderBy("score", "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


class ProjectionIndex:
    """An index over one block of same-dimension vectors, with one sorted array per projection."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, search: CollisionSearchConfig
    ):
        self.ids = ids
        self.vectors = vectors
        self.growth = search.growth
        self.directions, self.threshold = _build_hash_family(vectors.shape[1], search)
        projected = self.directions @ vectors.T
        self.members = np.argsort(projected, axis=1)
        self.values = np.take_along_axis(projected, self.members, axis=1)
        interquartile_ranges = (
            self.values[:, 3 * len(ids) // 4] - self.values[:, len(ids) // 4]
        )
        self.first_radius = np.median(interquartile_ranges) / 16

    def distances(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> np.ndarray:
        """Return a query-by-vector distance matrix, with NaN for vectors that were not verified."""
        k = min(k, len(self.ids))
        centres = queries @ self.directions.T
        low = self._places(centres, "left")
        high = low.copy()
        radius = np.fmax(
            self.first_radius, np.abs(queries).max(axis=1) * 1e-9 + np.finfo(float).tiny
        )
        collisions = np.zeros((len(queries), len(self.ids)), np.int32)
        distances = np.full(collisions.shape, np.nan)
        active = np.arange(len(queries))
        while len(active):
            half_width = _WINDOW_FACTOR * radius[active, None]
            lower = self._places(centres[active] - half_width, "left")
            upper = self._places(centres[active] + half_width, "right")
            for query_idx, new_low, new_high in zip(active, lower, upper, strict=True):
                collisions[query_idx] += self._count(
                    new_low, low[query_idx]
                ) + self._count(high[query_idx], new_high)
                unverified = np.isnan(distances[query_idx]) & (
                    self.ids != query_ids[query_idx]
                )
                to_verify = unverified & (collisions[query_idx] >= self.threshold)
                distances[query_idx, to_verify] = np.sqrt(
                    np.square(self.vectors[to_verify] - queries[query_idx]).sum(axis=1)
                )
            low[active], high[active] = lower, upper
            kth_distance = np.partition(distances[active], k - 1)[:, k - 1]
            exhausted = ((upper - lower).min(axis=1) == len(self.ids)) | np.isinf(
                radius[active]
            )
            done = (kth_distance <= radius[active]) | exhausted
            # Collision counts grow no faster than the windows, so this step avoids a surge of false positives.
            growth = self.threshold / np.maximum(
                np.partition(collisions[active], -k)[:, -k], 1
            )
            radius[active] = np.fmin(
                radius[active] * np.clip(growth, _MIN_RADIUS_GROWTH, self.growth),
                kth_distance,
            )
            active = active[~done]
        return distances

    def _places(self, points: np.ndarray, side: str) -> np.ndarray:
        """Return the insertion index of each query's point in each projection's sorted array."""
        return np.stack(
            [
                values.searchsorted(keys, side)
                for values, keys in zip(self.values, points.T, strict=True)
            ],
            1,
        )

    def _count(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Count each vector's collisions, given one index range per projection."""
        ranges = zip(self.members, starts.tolist(), ends.tolist(), strict=True)
        return np.bincount(
            np.concatenate([row[start:end] for row, start, end in ranges]),
            minlength=len(self.ids),
        )


@lru_cache(maxsize=8)
def _build_hash_family(
    length: int, search: CollisionSearchConfig
) -> tuple[np.ndarray, int]:
    """Return random projection directions and the collision threshold.

    All but ``miss_rate`` of the vectors one radius away reach the threshold. Directions are sampled in
    orthogonal sets, which gives lower-variance counts than independent sampling. The counts are then
    not binomial, so the threshold is estimated from random unit vectors.
    """
    rng = np.random.default_rng([search.seed, length])
    shape = (length, min(length, search.projections))
    orthogonal_sets = [
        np.linalg.qr(rng.normal(size=shape))[0].T
        for _ in range(math.ceil(search.projections / length))
    ]
    directions = np.concatenate(orthogonal_sets)[: search.projections] * math.sqrt(
        length
    )
    samples = rng.normal(size=(2048, length))
    samples /= np.linalg.norm(samples, axis=1, keepdims=True)
    counts = (np.abs(samples @ directions.T) <= _WINDOW_FACTOR).sum(axis=1)
    return directions, max(
        1, int(np.quantile(counts, search.miss_rate, method="lower"))
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = exists("embedding", lambda value: value != 0)
    df = df.select(
        col("vec_id").cast("long").alias("vec_id"), col("embedding").alias("embedding")
    )
    return df.filter(col("vec_id").isNotNull() & is_finite & is_nonzero)


def _group_by_block_pair(
    df: DataFrame,
    block_col: str,
    n_blocks: int,
    other_block_col: str,
    n_other_blocks: int,
):
    """Hash rows into blocks, replicate them across the other side's blocks, and group by block pair.

    The hash includes the id so that duplicate vectors are distributed evenly.
    """
    df = df.withColumn(
        block_col, pmod(xxhash64("vec_id", "embedding"), lit(n_blocks)).cast("int")
    )
    df = df.withColumn(
        other_block_col, explode(sequence(lit(0), lit(n_other_blocks - 1)))
    )
    return df.groupBy("row_block", "query_block")


def _search_block(
    vector_block: pa.Table, query_block: pa.Table, k: int, search: CollisionSearchConfig
) -> Iterator[pa.RecordBatch]:
    """Yield each query's ``k`` nearest neighbours within one vector block."""
    vector_dims, query_dims = (
        pc.list_value_length(table["embedding"])
        for table in (vector_block, query_block)
    )
    for dim in set(vector_dims.unique().to_pylist()) & set(
        query_dims.unique().to_pylist()
    ):
        index = ProjectionIndex(
            *_to_ids_and_matrix(vector_block.filter(pc.equal(vector_dims, dim))), search
        )
        matching_queries = query_block.filter(pc.equal(query_dims, dim))
        for offset in range(0, matching_queries.num_rows, _QUERY_BATCH_SIZE):
            batch = matching_queries.slice(offset, _QUERY_BATCH_SIZE)
            query_ids, queries = _to_ids_and_matrix(batch)
            distances = index.distances(query_ids, queries, k)
            query_idx, vector_idx = np.nonzero(~np.isnan(distances))
            order = np.lexsort(
                (index.ids[vector_idx], distances[query_idx, vector_idx], query_idx)
            )
            top_k = order[
                np.arange(len(query_idx)) - query_idx.searchsorted(query_idx) < k
            ]
            query_idx = query_idx[top_k]
            vector_idx = vector_idx[top_k]
            columns = [
                query_ids[query_idx],
                batch["asked"].to_numpy()[query_idx],
                index.ids[vector_idx],
                distances[query_idx, vector_idx],
            ]
            yield pa.record_batch(columns, schema=_RESULT_SCHEMA)


def _to_ids_and_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    values = pc.list_flatten(table["embedding"]).to_numpy().astype(np.float64)
    return table["vec_id"].to_numpy(), values.reshape(table.num_rows, -1)
