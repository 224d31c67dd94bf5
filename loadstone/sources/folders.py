"""Directory operations on any Hadoop-compatible file system, using Spark's credentials."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory that supports listing, reading and writing files, but not deletion."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._path_type(str(location))
        self._system = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(path)
        self.uri: str = self._path.toString()

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.uri}/{name}")

    def encoded_uri(self) -> str:
        """Return the percent-encoded URI, as it appears in Spark's ``_metadata.file_path``."""
        return self._path_type(self.uri).toUri().toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this location."""
        return self._system.exists(self._path)

    def create(self) -> Folder:
        """Create the directory if it does not exist."""
        self._system.mkdirs(self._path)
        return self

    def is_file(self) -> bool:
        """Return whether the location is a file."""
        return self._system.isFile(self._path)

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        return [entry.getPath().getName() for entry in self._entries(pattern)]

    def partitions(self, depth: int) -> list[str]:
        """List the relative ``column=value`` paths at the given depth, or the empty path for depth 0."""
        if not depth:
            return [""]
        uris = (
            entry.getPath().toString()
            for entry in self._entries("/".join(depth * ["*=*"]))
        )
        return ["/".join(uri.split("/")[-depth:]) for uri in uris]

    def read_text(self, name: str) -> str:
        """Read a small file as UTF-8 text."""
        stream = self._unchecksummed().open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create or overwrite a small file via a temporary file, so readers never see a partial write."""
        filesystem = self._unchecksummed()
        temp_path = self._child(f"pending-{uuid.uuid4().hex}")
        stream = filesystem.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        # Only the local file system overwrites on rename by default; others need the OVERWRITE option.
        if not filesystem.rename(temp_path, self._child(name)):
            hadoop = self.spark._jvm.org.apache.hadoop.fs
            gateway = self.spark.sparkContext._gateway
            options = gateway.new_array(hadoop.Options.Rename, 1)
            options[0] = hadoop.Options.Rename.OVERWRITE
            context = hadoop.FileContext.getFileContext(
                filesystem.getUri(), filesystem.getConf()
            )
            context.rename(temp_path, self._child(name), options)

    def move_files(self, pattern: str, target: Folder) -> None:
        """Move the files that match a glob pattern to ``target``. Safe to retry after an interruption."""
        target.create()
        for name in self.names(pattern):
            target_path = target._child(name)
            if not self._system.rename(
                self._child(name), target_path
            ) and not self._system.exists(target_path):
                raise OSError(f"cannot move {self.uri}/{name} to {target.uri}")

    def _unchecksummed(self):
        """Return a file system that skips local checksum files, which would make renames non-atomic."""
        return (
            self._system.getRawFileSystem()
            if self.uri.startswith("file:")
            else self._system
        )

    def _child(self, name: str):
        return self._path_type(f"{self.uri}/{name}")

    def _entries(self, pattern: str):
        return self._system.globStatus(self._child(pattern)) or []


class ManagedFolder(Folder):
    """A library-owned directory with a unique random name. The library deletes no other directories."""

    def __init__(self, parent: Folder, prefix: str):
        self.name = prefix + uuid.uuid4().hex
        super().__init__(parent.spark, f"{parent.uri}/{self.name}")

    def discard(self) -> None:
        """Delete the directory and its contents."""
        self._system.delete(self._path, True)
