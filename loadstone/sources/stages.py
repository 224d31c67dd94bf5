"""Stages: directories of input files to be loaded.

The file listing is a DataFrame built on the executors. Paths are passed to Spark's readers in bounded
batches, so a stage can hold any number of files.
"""

from __future__ import annotations

import hashlib
import os
import posixpath
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from fnmatch import fnmatchcase
from itertools import count, islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    max_by,
    regexp_replace,
    replace,
    substr,
    substring_index,
    translate,
    url_decode,
    url_encode,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadstone.errors import Failure, LoadAborted, ValidationFailure
from loadstone.functions.times import epoch_micros
from loadstone.sources.folders import Folder, ManagedFolder
from loadstone.sources.scratch import (
    as_schema,
    freeze,
    create_local_dataframe,
    get_shared_folder,
)

FILE_NAME = "file_name"
FILE_MODIFIED = "file_modified"
FILE_PATH = "file_path"
IS_HIDDEN = "is_hidden"
SPLIT_START = "split_start"

FILES_PER_READ = 50_000

_LISTING_SCHEMA = f"{FILE_PATH} string, size bigint, {FILE_MODIFIED} timestamp_ntz"
_FILE_TIMES_SCHEMA = f"{FILE_PATH} string, {FILE_MODIFIED} timestamp_ntz, put_no int"
_READ_BYTES = 8 * 1024 * 1024

# Patterns for writer metadata and in-progress files, and for hidden paths that Spark skips.
_METADATA_FILE_PATTERN = r"(\A|/)(_SUCCESS\z|_(common_)?metadata\z|_(temporary|spark_metadata)/|\.[^/]*\.crc\z)|\._COPYING_\z"
_HIDDEN_FILE_PATTERN = r"(\A|/)[._]"


@dataclass(frozen=True)
class StagedFiles:
    """A batch of staged files: their ``paths`` relative to the stage and the ``listing`` they came from."""

    folder: Folder
    paths: Sequence[str]
    listing: DataFrame

    def read(
        self,
        source: str = "text",
        schema: StructType | None = None,
        options: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Read the files, adding ``file_path`` and ``split_start``, the byte offset of each row's split."""
        escaped_paths = [
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", f"{self.folder.uri}/{path}")
            for path in self.paths
        ]
        reader = self.folder.spark.read.option("recursiveFileLookup", True)
        df = reader.load(escaped_paths, source, schema, **(options or {}))
        root = self.folder.encoded_uri().removesuffix("/") + "/"
        path = substr(col("_metadata.file_path"), lit(len(root) + 1))
        decoded_path = url_decode(replace(path, lit("+"), lit("%2B")))
        path = when(path.contains("%"), decoded_path).otherwise(path)
        return df.withColumns(
            {FILE_PATH: path, SPLIT_START: col("_metadata.file_block_start")}
        )

    def named(self, df: DataFrame) -> DataFrame:
        """Add ``file_name`` and ``file_modified`` by joining to the listing on ``file_path``."""
        return df.join(
            self.listing.select(FILE_PATH, FILE_NAME, FILE_MODIFIED), FILE_PATH, "left"
        )


class Stage:
    """An externally managed input directory. It is listed recursively and never modified.

    Args:
        spark: The Spark session.
        location: The directory, on a file system that ``pyarrow.fs`` can also access.
        pattern: A glob such as ``*.csv`` that file names must match.
    """

    def __init__(self, spark: SparkSession, location: str, pattern: str = "*"):
        self.folder = Folder(spark, location)
        self.pattern = pattern

    def listing(self, *, required: bool = False) -> DataFrame:
        """List the currently staged files: ``file_name, file_path, size, file_modified`` (UTC) and ``is_hidden``.

        Paths with a segment starting with ``_`` or ``.`` are flagged as hidden because Spark skips them.
        Marker files such as ``_SUCCESS`` are excluded. Raises ``LoadAborted`` if the stage is missing,
        or if it is empty and ``required`` is set.
        """
        if not self.folder.exists() or self.folder.is_file():
            raise LoadAborted(
                ValidationFailure(
                    Failure.STAGE_MISSING, f"there is no folder {self.folder.uri}"
                )
            )
        entries_df = self._entries().where(
            ~col(FILE_PATH).rlike(_METADATA_FILE_PATTERN)
        )
        files_df = freeze(
            self._named(entries_df).withColumn(
                IS_HIDDEN, col(FILE_PATH).rlike(_HIDDEN_FILE_PATTERN)
            )
        )
        if required and files_df.isEmpty():
            raise LoadAborted(
                ValidationFailure(Failure.STAGE_MISSING, "the stage holds no files")
            )
        return files_df

    def in_groups(
        self, listing_df: DataFrame, batch_size: int = FILES_PER_READ
    ) -> Iterator[StagedFiles]:
        """Yield the listing's non-empty, non-hidden files in batches of at most ``batch_size``."""
        path_rows = (
            listing_df.where(~col(IS_HIDDEN) & (col("size") > 0))
            .select(FILE_PATH)
            .toLocalIterator()
        )
        while paths := [path for (path,) in islice(path_rows, batch_size)]:
            yield StagedFiles(self.folder, paths, listing_df)

    def manifest(self) -> DataFrame:
        """Return each file's name, size, MD5 and modification time (UTC, truncated to seconds).

        Hidden files are included, and an empty stage raises ``LoadAborted``. Executors hash files in
        chunks, so file size is not limited by memory. Spark's ``binaryFile`` source would load each
        file into memory and skip empty files.
        """
        filesystem, root = self._task_file_system()

        def compute_md5(path):
            digest = hashlib.md5(usedforsecurity=False)
            with filesystem.open_input_stream(
                f"{root}/{path}", compression=None
            ) as stream:
                while chunk := stream.read(_READ_BYTES):
                    digest.update(chunk)
            return digest.hexdigest()

        def add_checksums(batches):
            for batch in batches:
                yield batch.append_column(
                    "md5",
                    pa.array(map(compute_md5, batch[FILE_PATH].to_pylist()), "string"),
                )

        files_df = self._spread(self.listing(required=True))
        checksums_df = files_df.mapInArrow(
            add_checksums, StructType([*files_df.schema]).add("md5", "string")
        )
        truncated_mtime = substring_index(
            col(FILE_MODIFIED).cast("string"), ".", 1
        ).cast("timestamp_ntz")
        return checksums_df.select(
            FILE_NAME, "size", "md5", truncated_mtime.alias("last_modified")
        )

    def _entries(self) -> DataFrame:
        """List the root directory in one task, then list its subdirectories recursively in parallel."""
        (filesystem, root), pattern = self._task_file_system(), self.pattern
        schema = to_arrow_schema(as_schema(_LISTING_SCHEMA))

        def expand_directories(batches, recursive):
            for batch in batches:
                yield batch.filter(batch["size"].is_valid())
                for folder in batch.filter(batch["size"].is_null())[
                    FILE_PATH
                ].to_pylist():
                    file_infos = filesystem.get_file_info(
                        fs.FileSelector(
                            posixpath.join(root, folder), recursive=recursive
                        )
                    )
                    entries = [
                        (
                            info.path.removeprefix(root).lstrip("/"),
                            info.size,
                            (info.mtime_ns or 0) // 1000,
                        )
                        for info in file_infos
                        if (
                            fnmatchcase(info.base_name, pattern)
                            if info.is_file
                            else not recursive
                        )
                    ]
                    yield pa.RecordBatch.from_pylist(
                        [
                            dict(zip(schema.names, entry, strict=True))
                            for entry in entries
                        ],
                        schema,
                    )

        root_df = create_local_dataframe(
            self.folder.spark, [("", None, None)], _LISTING_SCHEMA
        )
        children_df = self._spread(
            root_df.mapInArrow(
                lambda batches: expand_directories(batches, False), _LISTING_SCHEMA
            )
        )
        return children_df.mapInArrow(
            lambda batches: expand_directories(batches, True), _LISTING_SCHEMA
        )

    def _named(self, entries_df: DataFrame) -> DataFrame:
        return entries_df.select(col(FILE_PATH).alias(FILE_NAME), "*")

    def _spread(self, files_df: DataFrame) -> DataFrame:
        return files_df.repartition(
            self.folder.spark.sparkContext.defaultParallelism, FILE_PATH
        )

    def _task_file_system(self) -> tuple[fs.FileSystem, str]:
        """Return a PyArrow file system usable in Python workers, and the stage's path on it."""
        uri_prefix, path = re.fullmatch(
            r"([^:/]+:(?://[^/]*)?)(.*?)/?", self.folder.uri
        ).groups()
        return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri_prefix) + quote(path))


class InternalStage(Stage):
    """A stage in a new library-managed directory. Only internal stages can be purged.

    Any string is a valid file name: characters unsafe for a file system or Spark are encoded as ``~`` plus
    two hex digits. Exact modification times are kept in a sidecar table because few storage systems
    preserve them.
    """

    def __init__(self, spark: SparkSession):
        stage_folder = ManagedFolder(get_shared_folder(spark), "stage-")
        super().__init__(spark, (stage_folder / "files").create().uri)
        self._times = stage_folder / "times"
        self._puts = count()

    def put(self, files_df: DataFrame) -> None:
        """Write each row of ``file_name``, ``content`` and ``last_modified`` (UTC) as a file.

        Each file is written to a temporary path and then moved into place, so task retries are safe.
        """
        filesystem, root = self._task_file_system()

        def write_files(batches):
            for batch in batches:
                for relative_path, content, mtime_micros in zip(
                    *(batch[c].to_pylist() for c in (FILE_PATH, "content", "micros"))
                ):
                    path = f"{root}/{relative_path}"
                    temp_path = (
                        f"{posixpath.dirname(path)}/{os.urandom(16).hex()}._COPYING_"
                    )
                    filesystem.create_dir(posixpath.dirname(path))
                    with filesystem.open_output_stream(
                        temp_path, compression=None
                    ) as stream:
                        stream.write(content)
                    if isinstance(filesystem, fs.LocalFileSystem):
                        os.utime(
                            temp_path, ns=(mtime_micros * 1000, mtime_micros * 1000)
                        )
                    filesystem.move(temp_path, path)
                yield batch.drop_columns(["content", "micros"])

        upload_df = files_df.select(
            _encode_stage_path(col(FILE_NAME)).alias(FILE_PATH),
            col("last_modified").cast("timestamp_ntz").alias(FILE_MODIFIED),
            lit(next(self._puts)).alias("put_no"),
            col("content").cast("binary"),
            epoch_micros(col("last_modified")).alias("micros"),
        )
        upload_df.mapInArrow(write_files, _FILE_TIMES_SCHEMA).write.mode(
            "append"
        ).parquet(self._times.uri)

    def purge(self, loaded_df: DataFrame) -> None:
        """Delete the files in this stage whose ``file_name`` appears in ``loaded_df``."""
        filesystem, root = self._task_file_system()

        def delete_files(rows):
            for (path,) in rows:
                if filesystem.get_file_info(f"{root}/{path}").is_file:
                    filesystem.delete_file(f"{root}/{path}")

        self.listing().join(loaded_df, FILE_NAME, "left_semi").select(
            FILE_PATH
        ).foreachPartition(delete_files)

    def _named(self, entries_df: DataFrame) -> DataFrame:
        if self._times.exists():
            mtimes_df = self.folder.spark.read.schema(_FILE_TIMES_SCHEMA).parquet(
                self._times.uri
            )
            latest_mtimes_df = mtimes_df.groupBy(FILE_PATH).agg(
                max_by(FILE_MODIFIED, "put_no").alias("_exact")
            )
            entries_df = entries_df.join(latest_mtimes_df, FILE_PATH, "left")
            entries_df = entries_df.withColumn(
                FILE_MODIFIED, coalesce("_exact", FILE_MODIFIED)
            ).drop("_exact")
        return entries_df.select(
            url_decode(translate(FILE_PATH, "~", "%")).alias(FILE_NAME), "*"
        )


def _encode_stage_path(file_name: Column) -> Column:
    """Encode a file name as a stage-relative path of safe characters, with no empty or hidden segments."""
    path = url_encode(file_name)
    for pattern, replacement in {
        r"\+": "%20",
        r"\*": "%2A",
        r"(?<!\A|%2F)%2F(?!\z)": "/",
        r"(?<=\A|/)\.": "%2E",
        r"(?<=\A|[/.])_": "%5F",
    }.items():
        path = regexp_replace(path, pattern, replacement)
    return translate(path, "%", "~")
