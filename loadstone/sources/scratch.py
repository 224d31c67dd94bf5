"""Materialize intermediate results to shared storage so they survive executor loss."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path
from tempfile import TemporaryDirectory

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadstone.sources.folders import Folder, ManagedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# A directory private to its writer does not need a _SUCCESS marker.
NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}

_SCOPE: ContextVar[list[ManagedFolder]] = ContextVar("scratch_scope")


def get_shared_folder(spark: SparkSession) -> Folder:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    location = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not location:
        if not re.fullmatch(r"local(\[.*])?", sc.master):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(Path(_get_local_temp_dir().name).as_uri())
        location = sc.getCheckpointDir()
    return Folder(spark, location)


@cache
def _get_local_temp_dir() -> TemporaryDirectory:
    """Return a per-process temporary directory that is deleted on exit."""
    return TemporaryDirectory(prefix="loadstone-", ignore_cleanup_errors=True)


def freeze(df: DataFrame, *partition_columns: str) -> DataFrame:
    """Materialize a DataFrame by writing it to Parquet and reading it back.

    This truncates its lineage, gives Spark size statistics, and ensures every consumer sees the same rows.
    Partition columns come last in the result.
    """
    spark = df.sparkSession
    folder = ManagedFolder(get_shared_folder(spark), "frozen-")
    _SCOPE.get([]).append(folder)
    df.write.options(**NO_SUCCESS_MARKER_OPTIONS).partitionBy(
        *partition_columns
    ).parquet(folder.uri)
    return spark.read.schema(df.schema).parquet(folder.uri)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete all data that ``freeze`` wrote within the block. Every load runs in such a scope."""
    folders: list[ManagedFolder] = []
    token = _SCOPE.set(folders)
    try:
        yield
    finally:
        _SCOPE.reset(token)
        for folder in folders:
            folder.discard()


def as_schema(schema: StructType | str) -> StructType:
    """Parse a DDL string into a schema, or return a ``StructType`` unchanged."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from Python tuples, using Arrow to avoid starting Python workers."""
    schema = as_schema(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
