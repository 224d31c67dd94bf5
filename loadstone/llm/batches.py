"""Utilities for running Arrow and NumPy code on size-bounded batches in Spark tasks."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from loadstone.sources.folders import ManagedFolder
from loadstone.sources.scratch import get_shared_folder

Batches = Iterator[pa.RecordBatch]

_PACKAGE_DIR = Path(__file__).resolve().parent.parent
_CONTEXTS_WITH_PACKAGE: WeakSet = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to executors once per application, so it need not be preinstalled."""
    sc = spark.sparkContext
    if sc in _CONTEXTS_WITH_PACKAGE or not _PACKAGE_DIR.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for source in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.write(source, source.relative_to(_PACKAGE_DIR.parent))
    folder = ManagedFolder(get_shared_folder(spark), "sources-")
    zip_name = f"{_PACKAGE_DIR.name}-sources.zip"
    folder.write_bytes(zip_name, zip_buffer.getvalue())
    sc.addPyFile((folder / zip_name).encoded_uri())
    _CONTEXTS_WITH_PACKAGE.add(sc)


def map_batches(df: DataFrame, func: Callable[[Batches], Batches], schema) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, making this package available on the executors.

    Unused Arrow memory is released after each task so that idle workers do not retain it.
    """

    def run_and_release_memory(batches: Batches) -> Batches:
        yield from func(batches)
        pa.default_memory_pool().release_unused()

    ship_package(df.sparkSession)
    return df.mapInArrow(run_and_release_memory, schema)


def byte_view(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a byte view of a string or binary array and the offsets that delimit its values."""
    has_64bit_offsets = pa.types.is_large_string(
        values.type
    ) or pa.types.is_large_binary(values.type)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(
        offsets,
        np.int64 if has_64bit_offsets else np.int32,
        values.offset + len(values) + 1,
    )
    offsets = offsets[values.offset :].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the bytes of ``items`` between consecutive element offsets."""
    offsets_buffer = pa.array(offsets * items.itemsize).cast(pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(items))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Batches:
    """Split batches at row boundaries so that each holds about ``target_bytes`` of ``column`` data."""
    for batch in batches:
        if batch.num_rows:
            start_offsets = byte_view(batch[column])[1][:-1]
            for start, end in pairwise(
                find_run_bounds(start_offsets // target_bytes).tolist()
            ):
                yield batch.slice(start, end - start)


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch rows so that no group spans batches, yielding each batch with its group boundaries.

    The input must be sorted by the integer columns in ``keys``.
    """
    pending_group = None
    for batch in batches:
        batch = (
            batch
            if pending_group is None
            else pa.concat_batches([pending_group, batch])
        )
        if batch.num_rows:
            bounds = find_run_bounds(*(batch[key].to_numpy() for key in keys))
            if bounds[-2]:
                yield batch.slice(0, bounds[-2]), bounds[:-1]
            pending_group = batch.slice(bounds[-2])
    if pending_group is not None:
        yield pending_group, np.array([0, pending_group.num_rows])


def find_run_bounds(*arrays: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the array length."""
    is_boundary = np.ones(len(arrays[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [values[1:] != values[:-1] for values in arrays]
    )
    return np.flatnonzero(is_boundary)


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte window at each offset as a little-endian uint64, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 values that diffuses every input bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
