"""Target tables stored as plain Parquet tables in the session catalog, using write-audit-publish.

A load writes to a staging directory, validates the output and then publishes it. Overwritten tables
or partitions are pointed at the staging directory with ``ALTER TABLE ... SET LOCATION``, and appended
files are moved into place. Any SQL reader sees exactly the current rows under the table's name. The
main table and its side tables, such as ``orders__rejects``, are called *sections*.

Each table has one metadata file, ``progress.json``, which is saved just before publishing. It holds
load progress and the table definition, so an interrupted publish is completed on the next access,
and a session without a persistent catalog can register the table again.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property, reduce
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_if,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructField, StructType

from loadstone.functions.columns import (
    all_of,
    intersect_names,
    any_of,
    conform_to_schema,
    get_fields,
    exclude_names,
)
from loadstone.sources.catalog import WHOLE_TABLE, CatalogTable, parse_partition_values
from loadstone.sources.folders import Folder, ManagedFolder
from loadstone.sources.layouts import (
    HOT_KEY_BUCKET,
    KEY_BUCKET,
    KeyBuckets,
    TableLayout,
)
from loadstone.sources.scratch import (
    NO_SUCCESS_MARKER_OPTIONS,
    as_schema,
    create_local_dataframe,
)

ROWS = "rows"
REJECTS = "rejects"

_PROGRESS_FILE = "progress.json"
_PUBLISHED_PROPERTY = "loadstone.published"
_SOUND, _FAULT = "_sound", "_fault"

_LOCKS: defaultdict[str, threading.RLock] = defaultdict(threading.RLock)


class ConcurrentLoadError(RuntimeError):
    """Another load published the table first. Nothing was changed, so the load can be rerun."""


@dataclass(frozen=True)
class WriteResult:
    """The result of a staged write: its directory, row count and observed metrics."""

    count: int
    metrics: Mapping[str, object]
    section: str
    folder: Folder
    _read: Callable[[], DataFrame]

    @cached_property
    def rows(self) -> DataFrame:
        """The written rows, read back from the staging directory."""
        return self._read()


@dataclass
class _SectionChange:
    """Pending changes to one section. ``taken`` lists the specs of the partitions to overwrite."""

    cleared: bool = False
    taken: list[dict[str, list]] = field(default_factory=list)
    added: list[WriteResult] = field(default_factory=list)

    def replaces(self, partition_path: str) -> bool:
        values = parse_partition_values(partition_path)
        string_specs = (
            {name: {v if v is None else str(v) for v in spec[name]} for name in spec}
            for spec in self.taken
        )
        return self.cleared or any(
            all(values[name] in spec[name] for name in spec) for spec in string_specs
        )


class Table:
    """A single-writer target table. Every call sees its latest published state.

    Args:
        spark: The Spark session.
        name: The qualified table name. An existing Parquet table with this name is loaded in place.
        location: The directory for staged data and the metadata file.
    """

    def __init__(self, spark: SparkSession, name: str, location: str):
        self.name = name
        self.folder = Folder(spark, location)
        self.lock = _LOCKS[self.folder.uri]

    def draft(self) -> TableTransaction:
        """Begin a transaction."""
        return TableTransaction(self)

    def exists(self, section: str = ROWS) -> bool:
        """Return whether the table, or the given section, has been published."""
        return self.draft().has(section)

    def read(self, section: str = ROWS) -> DataFrame:
        """Read the published rows, with columns in schema order."""
        return self.draft().read(section)

    def create(
        self,
        schema: StructType | str,
        sliced_by: str | None = None,
        buckets: KeyBuckets | None = None,
    ) -> Table:
        """Create an empty table, optionally partitioned by a column, by key buckets or by both."""
        self.draft().define(as_schema(schema), sliced_by, buckets).publish()
        return self

    def adopt(
        self,
        parquet_path: str,
        sliced_by: str | None = None,
        buckets: KeyBuckets | None = None,
    ) -> Table:
        """Create a table over existing Parquet files, which are never modified. The first load copies them."""
        source_uri = Folder(self.folder.spark, parquet_path).uri
        schema = self.folder.spark.read.parquet(source_uri).schema
        self.draft().define(schema, sliced_by, buckets, borrowed=source_uri).publish()
        return self

    def create_from(
        self,
        rows: DataFrame,
        sliced_by: str | None = None,
        buckets: KeyBuckets | None = None,
    ) -> Table:
        """Create a table from a copy of the given rows."""
        with self.draft().define(rows.schema, sliced_by, buckets) as txn:
            txn.append(rows)
            txn.publish()
        return self

    def unused_folders(self) -> list[str]:
        """List the data directories that no published partition references, for the owner to expire.

        Call this while no load of the table is running, and let in-flight readers finish first.
        """
        layouts = self.record()["sections"].values()
        in_use = [
            f"{uri}/"
            for layout in layouts
            for uri in (layout["location"], *layout["moved"].values())
        ]
        data_dirs = [
            f"{self.folder.uri}/{name}" for name in self.folder.names("data-*")
        ]
        return [
            uri
            for uri in data_dirs
            if not any(used.startswith(f"{uri}/") for used in in_use)
        ]

    def in_catalog(self, section: str = ROWS) -> CatalogTable:
        """Return the catalog entry for the main table or a side table."""
        return CatalogTable(
            self.folder.spark,
            self.name if section == ROWS else f"{self.name}__{section}",
        )

    def record(self) -> dict:
        """Return the table metadata, first syncing the catalog to it if needed."""
        with self.lock:
            metadata = self.saved_record()
            entry = self.in_catalog()
            table_info = entry.describe() if entry.exists() else {}
            if metadata is None:
                return {
                    "stamp": None,
                    "notes": {},
                    "hints": {},
                    "sections": self._found(table_info),
                }
            if (
                table_info.get("table_properties", {}).get(_PUBLISHED_PROPERTY)
                != metadata["stamp"]
            ):
                self._declare(metadata, None)
            return metadata

    def saved_record(self) -> dict | None:
        """Return the last saved metadata, or None if there is none."""
        with self.lock:
            return (
                json.loads(self.folder.read_text(_PROGRESS_FILE))
                if (self.folder / _PROGRESS_FILE).exists()
                else None
            )

    def commit(self, metadata: dict, previous_sections: Mapping[str, dict]) -> None:
        """Save the metadata, which is the commit point, and then apply the change."""
        with self.lock:
            self.folder.write_bytes(
                _PROGRESS_FILE, json.dumps(metadata, indent=1).encode()
            )
            self._declare(metadata, previous_sections)

    def _found(self, table_info: Mapping) -> dict:
        """Infer the section metadata of an externally created table, if one exists."""
        if not table_info:
            return {}
        if table_info.get("provider", "").lower() != "parquet" or table_info.get(
            "num_buckets"
        ):
            raise ValueError(
                f"{self.name} must be a Parquet table without CLUSTERED BY to be a target"
            )
        schema = self.in_catalog().read().schema
        partition_cols = table_info.get("partition_columns", ())
        return {
            ROWS: TableLayout(schema, table_info["location"], partition_cols).to_note()
        }

    def _declare(
        self, metadata: Mapping, previous_sections: Mapping[str, dict] | None
    ) -> None:
        """Idempotently sync the catalog to the metadata, from ``previous_sections`` or, if None, any state."""
        for section, current in metadata["sections"].items():
            pending_moves = metadata["arrivals"].get(section, [])
            previous = (
                None if previous_sections is None else previous_sections.get(section)
            )
            if current != previous or pending_moves:
                entry = self.in_catalog(section)
                layout = TableLayout.from_note(current)
                self._redefine(
                    entry, layout, previous and TableLayout.from_note(previous)
                )
                _move_files_into_partitions(pending_moves, entry, layout)
                if section != ROWS:
                    entry.set_property(_PUBLISHED_PROPERTY, metadata["stamp"])
        self.in_catalog().set_property(_PUBLISHED_PROPERTY, metadata["stamp"])

    def _redefine(
        self, entry: CatalogTable, layout: TableLayout, previous: TableLayout | None
    ) -> None:
        partition_cols = [] if layout.borrowed else layout.partitioned_by
        if previous is None or previous.borrowed:
            if (
                entry.exists()
                and entry.describe().get("partition_columns", []) != partition_cols
            ):
                entry.unregister()
            schema = layout.schema if layout.borrowed else layout.stored_schema
            entry.create(
                schema,
                partition_cols,
                layout.location,
                self.folder.uri.rpartition("/")[0],
            )
            previous = TableLayout(entry.read().schema, entry.describe()["location"])
            if partition_cols and Folder(entry.spark, layout.location).names("*=*"):
                entry.recover_partitions()
        entry.add_columns(
            [
                layout.schema[name]
                for name in exclude_names(layout.schema.names, previous.schema.names)
            ]
        )
        if layout.location != previous.location:
            entry.set_location(WHOLE_TABLE, layout.location)
        if moved := {
            path: uri
            for path, uri in layout.moved.items()
            if previous.moved.get(path) != uri
        }:
            for path in moved.keys() & entry.partitions():
                entry.set_location(path, moved.pop(path))
            entry.add_partitions(moved)


class TableTransaction:
    """Pending changes to a table, invisible to readers until ``publish``.

    Use it as a context manager, so that unpublished staging directories are deleted on exit.

    Attributes:
        notes: Small metadata values, such as streaming progress, that are committed with the rows.
        hints: Values left by the previous transaction for this one only. Set ``next_hints`` for the next.
    """

    def __init__(self, table: Table):
        self._table, self._record = table, table.record()
        self.notes: dict = self._record["notes"]
        self.hints = self._record["hints"]
        self.next_hints = {}
        self._layouts = {
            name: TableLayout.from_note(layout)
            for name, layout in self._record["sections"].items()
        }
        self._changes: defaultdict[str, _SectionChange] = defaultdict(_SectionChange)
        self._candidates: list[ManagedFolder] = []

    def __enter__(self) -> TableTransaction:
        return self

    def __exit__(self, *_exc_info) -> None:
        for folder in self._candidates:
            folder.discard()

    @property
    def schema(self) -> StructType:
        """The schema of the main table."""
        return self._layout(ROWS).schema

    @property
    def sliced_by(self) -> str | None:
        """The first partition column of the main table, if any."""
        return next(iter(self._layout(ROWS).slices), None)

    @property
    def buckets(self) -> KeyBuckets | None:
        """The key bucketing of the main table, if any."""
        return self._layout(ROWS).buckets

    @property
    def sections(self) -> list[str]:
        """The names of all sections, including the main table."""
        return list(self._layouts)

    def has(self, section: str = ROWS) -> bool:
        """Return whether the section exists, even if it is empty."""
        return section in self._layouts

    def define(
        self,
        schema: StructType,
        sliced_by: str | None = None,
        buckets: KeyBuckets | None = None,
        *,
        section: str = ROWS,
        borrowed: str | None = None,
    ) -> TableTransaction:
        """Define a new table or section, either empty or backed by the external files at ``borrowed``."""
        if self.has(section):
            raise FileExistsError(
                f"table {self._table.in_catalog(section).name} already exists"
            )
        partition_cols = (
            [column.name for column in get_fields(schema, [sliced_by])]
            if sliced_by
            else []
        )
        location = borrowed or f"{self._table.folder.uri}/data-{section}"
        self._layouts[section] = TableLayout(
            schema.toNullable(), location, partition_cols, buckets, {}, bool(borrowed)
        )
        return self

    def add_columns(self, fields: Iterable[StructField]) -> None:
        """Add columns to the schema. Existing rows read as null in the new columns."""
        self._layouts[ROWS] = replace(
            self._layout(ROWS), schema=StructType([*self.schema, *fields])
        )

    def read(self, section: str = ROWS) -> DataFrame:
        """Read a section, including this transaction's pending changes."""
        dfs = [
            self._stored(section),
            *(staged.rows for staged in self._changes[section].added),
        ]
        return reduce(DataFrame.unionByName, dfs)

    def clear(self, section: str = ROWS) -> None:
        """Truncate a section, keeping its schema."""
        if self.has(section):
            self._changes[section] = _SectionChange(cleared=True)

    def take_all(self, section: str = ROWS) -> DataFrame:
        """Truncate a section and return its rows. The caller must append the rows to retain."""
        df = self.read(section)
        self.clear(section)
        return df

    def take(
        self, column_values: Mapping[str, Iterable], section: str = ROWS
    ) -> DataFrame:
        """Mark the partitions that may contain the given values for overwrite, and return all their rows.

        Only partition columns are used for pruning, so the caller must always append the rows
        to retain.
        """
        layout = self._layout(section)
        change = self._changes[section]
        by_name = {name.lower(): list(values) for name, values in column_values.items()}
        partition_spec = {
            name: by_name[name.lower()]
            for name in intersect_names(layout.partitioned_by, by_name)
        }
        if not partition_spec or layout.borrowed or change.added:
            return self.take_all(section)
        df = self._stored(section, _build_partition_filter(partition_spec))
        change.taken.append(partition_spec)
        return df

    def buckets_of(self, rows: DataFrame, keys: Sequence[str]) -> dict[str, list[int]]:
        """Return the buckets that may hold these rows' keys, for ``take``; empty if pruning is not possible."""
        layout = self._layout(ROWS)
        if layout.borrowed or not (layout.buckets and layout.buckets.follow_from(keys)):
            return {}
        bucket_ids = rows.agg(collect_set(layout.buckets.home(layout.schema))).first()[
            0
        ]
        return {KEY_BUCKET: [HOT_KEY_BUCKET, *bucket_ids]}

    def append(
        self, rows: DataFrame, section: str = ROWS, **options: Any
    ) -> WriteResult:
        """Stage rows with ``write`` and add them to the section with ``include``."""
        return self.include(self.write(rows, section, **options))

    def append_missing(self, rows: DataFrame, section: str) -> WriteResult:
        """Idempotently append the rows that the section lacks, using ``EXCEPT ALL`` semantics."""
        if self.has(section):
            rows = conform_to_schema(rows, self._layout(section).schema).exceptAll(
                self.read(section)
            )
        return self.append(rows, section)

    def append_sound(
        self, rows: DataFrame, is_valid: Column, error_cols: Sequence[str]
    ) -> tuple[int, DataFrame]:
        """Append the valid rows and separate the invalid ones, in one write partitioned by validity.

        Returns the number of rows appended and the ``error_cols`` of the invalid rows.
        """
        layout = self._layout(ROWS)
        folder = self._candidate()
        value_cols = [
            when(is_valid, col(name)).alias(name)
            for name in intersect_names(rows.columns, layout.schema.names)
        ]
        flagged_df = rows.select(
            *value_cols,
            is_valid.alias(_SOUND),
            when(~is_valid, struct(*error_cols)).alias(_FAULT),
        )
        count = _write_partitioned(
            flagged_df, layout, folder, {"sound": count_if(_SOUND)}, [_SOUND, _FAULT]
        )["sound"]
        valid_dir, invalid_dir = (
            folder / f"{_SOUND}={flag}" for flag in ("true", "false")
        )
        self.include(
            WriteResult(
                count,
                {},
                ROWS,
                valid_dir.create(),
                lambda: _read_parquet_folder(valid_dir, layout),
            )
        )
        reader = rows.sparkSession.read.schema(flagged_df.select(_FAULT).schema)
        return count, reader.parquet(
            invalid_dir.create().uri, recursiveFileLookup=True
        ).select(f"{_FAULT}.*")

    def include(self, staged: WriteResult) -> WriteResult:
        """Add a staged write to its section's pending changes."""
        self._changes[staged.section].added.append(staged)
        return staged

    def write(
        self,
        rows: DataFrame,
        section: str = ROWS,
        *,
        metrics: Mapping[str, Column] | None = None,
        spans_slices: bool = True,
        busy: Column | bool = False,
    ) -> WriteResult:
        """Write rows to a staging directory, matching the section's columns by name.

        Args:
            rows: The rows to write. Extra columns are available to ``metrics`` but are not stored.
            section: The target section. If it does not exist, it is created with the schema of ``rows``.
            metrics: Aggregates to observe. They are collected in the write stage, where Spark counts
                each task once however often it is retried.
            spans_slices: Rebalance by the partition columns before writing, so that tasks do not each
                leave a small file in every partition. Disable it when writing one or two partitions.
            busy: The condition for routing a row to the hot-key bucket instead of its key's bucket.
        """
        if not self.has(section):
            self.define(rows.schema, section=section)
        layout = self._layout(section)
        folder = self._candidate()
        observed = _write_partitioned(
            rows,
            layout,
            folder,
            {"_count": F.count("*"), **(metrics or {})},
            [],
            spans_slices,
            busy,
        )
        return WriteResult(
            observed["_count"],
            observed,
            section,
            folder,
            lambda: _read_parquet_folder(folder, layout),
        )

    def publish(self, *, exclusive: bool = True) -> None:
        """Commit the transaction. Only append-only transactions may skip the ``exclusive`` conflict check."""
        pending_moves = {section: self._arranged(section) for section in self.sections}
        metadata = {
            "stamp": uuid.uuid4().hex,
            "notes": self.notes,
            "hints": self.next_hints,
            "sections": json.loads(
                json.dumps(
                    {name: layout.to_note() for name, layout in self._layouts.items()}
                )
            ),
            "arrivals": pending_moves,
        }
        with self._table.lock:
            if (
                exclusive
                and (self._table.saved_record() or {}).get("stamp")
                != self._record["stamp"]
            ):
                raise ConcurrentLoadError(
                    f"another load changed {self._table.name} meanwhile"
                )
            # From here on the metadata may be saved, so the staged data must survive any error.
            staging_dirs, self._candidates = self._candidates, []
            self._table.commit(metadata, self._record["sections"])
        sections_json = json.dumps(metadata["sections"])
        self._candidates = [
            folder for folder in staging_dirs if folder.name not in sections_json
        ]
        self._record = metadata
        self._changes.clear()

    def _arranged(self, section: str) -> list[tuple[str, str]]:
        """Point overwritten partitions at staging directories, and return the file moves for appends."""
        if self._layout(section).borrowed and not self._changes[section].cleared:
            if not (added := self._changes[section].added):
                return []
            self._changes[section] = _SectionChange(
                cleared=True, added=[*added, self.write(self._stored(section), section)]
            )
        layout = self._layout(section)
        change = self._changes[section]
        is_initialized = section in self._record["sections"] and not layout.borrowed
        if not is_initialized:
            layout = replace(
                layout,
                location=(self._table.folder / f"data-{section}").create().uri,
                borrowed=False,
            )

        partition_dirs, pending_moves = {}, []
        for staged in (staged for staged in change.added if staged.count):
            for path in staged.folder.partitions(len(layout.partitioned_by)):
                staging_dir = staged.folder / path
                if not change.replaces(path):
                    pending_moves.append((staging_dir.uri, path))
                elif partition_dirs.setdefault(path, staging_dir) is not staging_dir:
                    staging_dir.move_files("part-*", partition_dirs[path])
        if is_initialized and (change.cleared or change.taken):
            existing = (
                self._table.in_catalog(section).partitions()
                if layout.partitioned_by
                else [WHOLE_TABLE]
            )
            empty_dir = self._candidate()
            partition_dirs |= {
                path: (empty_dir / path).create()
                for path in existing
                if change.replaces(path) and path not in partition_dirs
            }
        moved = {
            **layout.moved,
            **{path: folder.uri for path, folder in partition_dirs.items()},
        }
        self._layouts[section] = replace(
            layout, location=moved.pop(WHOLE_TABLE, layout.location), moved=moved
        )
        return pending_moves

    def _stored(self, section: str, condition: Column | None = None) -> DataFrame:
        """Read the published rows that are not marked for overwrite."""
        layout = self._layout(section)
        change = self._changes[section]
        if change.cleared or section not in self._record["sections"]:
            return create_local_dataframe(self._table.folder.spark, [], layout.schema)
        df = self._table.in_catalog(section).read()
        if change.taken:
            df = df.filter(~any_of(map(_build_partition_filter, change.taken)))
        return conform_to_schema(
            df if condition is None else df.filter(condition), layout.schema
        )

    def _layout(self, section: str) -> TableLayout:
        if not self.has(section):
            raise FileNotFoundError(f"{self._table.name} has no published {section}")
        return self._layouts[section]

    def _candidate(self) -> ManagedFolder:
        self._candidates.append(ManagedFolder(self._table.folder, "data-"))
        return self._candidates[-1]


def _move_files_into_partitions(
    moves: Sequence[tuple[str, str]], entry: CatalogTable, layout: TableLayout
) -> None:
    """Move staged files into their target partitions, registering any new partitions."""
    existing = (
        set(entry.partitions()) if moves and layout.partitioned_by else {WHOLE_TABLE}
    )
    new_partitions = {
        path: f"{layout.location}/{path}" for _, path in moves if path not in existing
    }
    entry.add_partitions(new_partitions)
    for source_uri, path in moves:
        target_dir = Folder(
            entry.spark, new_partitions.get(path) or entry.describe(path)["location"]
        )
        Folder(entry.spark, source_uri).move_files("part-*", target_dir)


def _build_partition_filter(part: Mapping[str, list]) -> Column:
    """Build a predicate that matches the given partition values and never evaluates to null."""
    return all_of(
        coalesce(
            col(name).isin([value for value in values if value is not None]), lit(False)
        )
        | (col(name).isNull() & lit(None in values))
        for name, values in part.items()
    )


def _write_partitioned(
    rows: DataFrame,
    layout: TableLayout,
    folder: Folder,
    metrics: Mapping[str, Column],
    extra_cols: Sequence[str],
    spans_slices: bool = True,
    busy: Column | bool = False,
) -> Mapping[str, Any]:
    """Write rows partitioned by the first of ``extra_cols``, then by the layout, and return the metrics."""
    rebalance_cols = (
        intersect_names(layout.slices, rows.columns) if spans_slices else []
    )
    if layout.buckets:
        bucket = when(lit(busy), HOT_KEY_BUCKET).otherwise(
            layout.buckets.home(layout.schema)
        )
        rows = rows.withColumn(KEY_BUCKET, bucket)
        rebalance_cols += [] if busy is True else [KEY_BUCKET]
    observation = Observation()
    rows = rows.hint("rebalance", *rebalance_cols) if rebalance_cols else rows
    rows = rows.observe(
        observation, *[aggregate.alias(name) for name, aggregate in metrics.items()]
    )
    output_df = conform_to_schema(
        rows,
        StructType(
            [*layout.stored_schema, *(rows.schema[name] for name in extra_cols)]
        ),
    )
    if validated_cols := layout.checked_slices():
        output_df = output_df.withColumns(validated_cols)
    output_df.write.options(**NO_SUCCESS_MARKER_OPTIONS).partitionBy(
        *extra_cols[:1], *layout.partitioned_by
    ).parquet(folder.uri)
    return observation.get


def _read_parquet_folder(folder: Folder, layout: TableLayout) -> DataFrame:
    return conform_to_schema(
        folder.spark.read.schema(layout.stored_schema).parquet(folder.uri),
        layout.schema,
    )
