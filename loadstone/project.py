"""Project configuration: a warehouse, its loads and its checks, defined in one TOML file.

See ``examples/nightly.toml`` for the layout. An entry's ``type`` selects one of the classes below,
and its other keys set that class's attributes. ``${name}`` in any string value is replaced with
that variable's value.
"""

from __future__ import annotations

import re
import tomllib
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from pathlib import Path
from typing import Any
from zoneinfo import available_timezones

from pyspark.sql import SparkSession

from loadstone.errors import Failure, LoadAborted, ValidationFailure, raise_on_failures
from loadstone.functions.sql import register_sql_functions
from loadstone.operators.type2 import Dimension
from loadstone.operators.type3 import Type3Dimension
from loadstone.operators.variant import PayloadField
from loadstone.plans import (
    facts,
    history,
    housekeeping,
    staging,
    type1,
    type2,
    validation,
    variant,
)
from loadstone.plans.base import Load, QueryLoad
from loadstone.plans.files import FileLoad
from loadstone.plans.type3 import Type3Load
from loadstone.sources.formats import Delimited, JsonLines, SparkFormat
from loadstone.sources.layouts import KeyBuckets
from loadstone.sources.stages import Stage
from loadstone.streaming.feeds import (
    DEFAULT_BATCH_BYTES,
    StreamingSource,
    read_parquet_stream,
)
from loadstone.streaming.loads import (
    IdempotentAppend,
    LatestChangeUpsert,
    IncrementalAggregate,
)
from loadstone.warehouse import Warehouse

LOAD_TYPES = {
    "files": FileLoad,
    "variant": variant.VariantLoad,
    "flatten": variant.FlattenLoad,
    "staging": staging.StagingLoad,
    "integration": staging.IntegrationLoad,
    "type1": type1.Type1Load,
    "upsert": type1.Upsert,
    "flags": type1.FlagLoad,
    "date_range": type1.DateRangeLoad,
    "type2": type2.Type2Load,
    "type3": Type3Load,
    "type6": type2.Type6Load,
    "type2_backfill": history.Type2Backfill,
    "type3_backfill": history.Type3Backfill,
    "change_history": history.ChangeHistoryLoad,
    "rollback": history.Rollback,
    "repair_history": history.RepairHistory,
    "compact_history": history.CompactHistory,
    "keyed_facts": facts.KeyedFactLoad,
    "rekey_facts": facts.RekeyFacts,
    "infer_members": facts.InferMembers,
    "purge": housekeeping.Purge,
    "delete_by_key": housekeeping.DeleteByKey,
    "defragment": housekeeping.Defragment,
    "append_once": IdempotentAppend,
    "latest_change": LatestChangeUpsert,
    "running_totals": IncrementalAggregate,
}
CHECK_TYPES = {
    "not_empty": validation.NotEmpty,
    "columns_exist": validation.ColumnsExist,
    "unique_keys": validation.UniqueKeys,
    "hashes_match": validation.HashesMatch,
    "rows_match": validation.RowsMatch,
    "no_orphans": validation.NoOrphans,
}
FORMAT_TYPES = {"delimited": Delimited, "json_lines": JsonLines, "spark": SparkFormat}

_CONFIG_SECTIONS = ("warehouse", "sources", "tables", "formats", "loads", "checks")


@dataclass(frozen=True)
class WarehouseSettings:
    """The warehouse's storage location, database, audit table and time zone for load timestamps."""

    location: str
    database: str | None = None
    audit_table: str = "etl_audit"
    time_zone: str = "UTC"

    def __post_init__(self):
        if self.time_zone not in available_timezones():
            raise ValueError(f"{self.time_zone!r} is not a time zone")


@dataclass(frozen=True)
class TableDefinition:
    """A target table, created empty from ``schema`` or from the existing Parquet data at ``adopt``.

    It is partitioned by the ``sliced_by`` column and bucketed by ``keys``; ``buckets`` is the bucket count.
    """

    schema: str | None = None
    adopt: str | None = None
    sliced_by: str | None = None
    keys: Sequence[str] = ()
    buckets: int = 0

    def __post_init__(self):
        if (self.schema is None) == (self.adopt is None):
            raise ValueError("give either schema or adopt")
        self.key_buckets()

    def key_buckets(self) -> KeyBuckets | None:
        """Return the bucketing spec, or ``None`` if the table is not bucketed."""
        return (
            KeyBuckets(self.keys, self.buckets) if self.keys or self.buckets else None
        )


@dataclass(frozen=True)
class Project:
    """A parsed project file, ready to run."""

    warehouse: Warehouse
    time_zone: str
    sources: Mapping[str, str]
    tables: Mapping[str, TableDefinition]
    loads: Sequence[Load]
    checks: Mapping[str, validation.Check]

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        path: str | Path,
        variables: Mapping[str, str] | None = None,
    ) -> Project:
        """Read a project file, raising ``LoadAborted`` with all configuration errors if it is invalid."""
        return _ConfigParser(spark, variables or {}).project(
            tomllib.loads(Path(path).read_text("utf-8"))
        )

    def create_tables(self) -> list[str]:
        """Create the defined tables that do not exist yet, and return their names."""
        missing = [
            name for name in self.tables if not self.warehouse.table(name).exists()
        ]
        for name in missing:
            table = self.warehouse.table(name)
            definition = self.tables[name]
            if definition.adopt:
                table.adopt(
                    definition.adopt, definition.sliced_by, definition.key_buckets()
                )
            else:
                table.create(
                    definition.schema, definition.sliced_by, definition.key_buckets()
                )
        return missing

    def select(self, names: Sequence[str]) -> list[Load]:
        """Return the loads with the given model names in project order, or all loads if ``names`` is empty."""
        unknown = set(names) - {load.model_name for load in self.loads}
        raise_on_failures(
            ValidationFailure(Failure.INVALID_SETTING, f"no load is named {n}")
            for n in sorted(unknown)
        )
        return [load for load in self.loads if not names or load.model_name in names]

    def feed(self, name: str, delivered_at: str | None = None) -> StreamingSource:
        """Build a streaming source for the named load from the Parquet files in its first source's directory."""
        (load,) = self.select([name])
        path = (
            self.sources.get(load.sources[0]) if isinstance(load, QueryLoad) else None
        )
        if path is None:
            raise LoadAborted(
                ValidationFailure(
                    Failure.INVALID_SETTING, f"{name} does not start from a source path"
                )
            )
        schema = self.warehouse.read(load.sources[0]).schema
        # A size limit could split one delivery across micro-batches.
        max_bytes = None if delivered_at else DEFAULT_BATCH_BYTES
        return StreamingSource(
            read_parquet_stream(self.warehouse.spark, path, schema, max_bytes),
            load,
            delivered_at,
        )


class _ConfigParser:
    """Builds objects from parsed TOML, collecting all errors instead of failing on the first."""

    def __init__(self, spark: SparkSession, variables: Mapping[str, str]):
        self._spark = spark
        self._variables = variables
        self._problems: list[ValidationFailure] = []
        self._formats: dict = {}

    def project(self, config: dict) -> Project:
        config = self._expanded(config)
        for section in config.keys() - _CONFIG_SECTIONS:
            self._note(f"unknown part {section!r}; expected {list(_CONFIG_SECTIONS)}")
        settings = self._build(
            "warehouse", WarehouseSettings, config.get("warehouse", {})
        )
        tables = self._build_all("table", TableDefinition, config.get("tables", {}))
        self._formats = self._build_all(
            "format", self._format, config.get("formats", {})
        )
        loads = self._build_all(
            "load", self._load, dict(enumerate(config.get("loads", []), 1))
        )
        checks = self._build_all("check", self._check, config.get("checks", {}))
        raise_on_failures(self._problems)

        register_sql_functions(self._spark, settings.time_zone)
        sources = config.get("sources", {})
        warehouse = Warehouse(
            self._spark,
            settings.location,
            sources,
            settings.audit_table,
            settings.database,
        )
        return Project(
            warehouse, settings.time_zone, sources, tables, list(loads.values()), checks
        )

    def single_load(self, entry: dict) -> Load:
        load = self._build("load", self._load, self._expanded(entry))
        raise_on_failures(self._problems)
        return load

    def _expanded(self, value: Any) -> Any:
        if isinstance(value, dict):
            return {key: self._expanded(item) for key, item in value.items()}
        if isinstance(value, list):
            return [self._expanded(item) for item in value]
        return (
            re.sub(r"\$\{(\w+)}", self._variable, value)
            if isinstance(value, str)
            else value
        )

    def _variable(self, match: re.Match) -> str:
        if match[1] not in self._variables:
            self._note(f"variable {match[1]} has no value")
        return self._variables.get(match[1], match[1])

    def _build_all(self, label: str, factory: Callable, entries: Mapping) -> dict:
        return {
            name: self._build(f"{label} {name}", factory, entry)
            for name, entry in entries.items()
        }

    def _build(self, label: str, factory: Callable, entry: Mapping) -> Any:
        try:
            return factory(**entry)
        except (TypeError, ValueError) as error:
            self._note(f"{label}: {error}")
            return None

    def _note(self, detail: str) -> None:
        self._problems.append(ValidationFailure(Failure.INVALID_SETTING, detail))

    def _format(self, **entry: Any) -> Any:
        return _resolve_type(entry, FORMAT_TYPES)(**entry)

    def _check(self, **entry: Any) -> Any:
        check_cls = _resolve_type(entry, CHECK_TYPES)
        selections = {
            key: validation.TableSelection(**value)
            for key, value in entry.items()
            if isinstance(value, dict)
        }
        return check_cls(**{**entry, **selections})

    def _load(self, **entry: Any) -> Load:
        load_cls = _resolve_type(entry, LOAD_TYPES)
        if "dimension" in entry:
            is_type3 = load_cls in (Type3Load, history.Type3Backfill)
            entry["dimension"] = (Type3Dimension if is_type3 else Dimension)(
                **entry["dimension"]
            )
        if "members" in entry:
            entry["members"] = {
                name: PayloadField(**field_config)
                for name, field_config in entry["members"].items()
            }
        if "stage" in entry:
            entry["stage"] = Stage(self._spark, **entry["stage"])
            entry["named_formats"] = self._formats
        if isinstance(entry.get("file_format"), dict):
            entry["file_format"] = self._format(**entry["file_format"])
        return load_cls(**entry)


def parse_load_config(
    spark: SparkSession, text: str, variables: Mapping[str, str] | None = None
) -> Load:
    """Parse a single load from its TOML entry, for callers that manage their own warehouse."""
    return _ConfigParser(spark, variables or {}).single_load(tomllib.loads(text))


def _resolve_type(entry: dict, types: Mapping[str, type]) -> type:
    name = entry.pop("type", None)
    if name not in types:
        raise ValueError(f"type must be one of {list(types)}, not {name!r}")
    return types[name]
