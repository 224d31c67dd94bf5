"""Load staged files into a table."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.types import StructType

from loadstone.audit import Counts
from loadstone.errors import Failure, LoadAborted, ValidationFailure
from loadstone.functions.columns import get_fields, exclude_names
from loadstone.functions.times import timestamp_literal
from loadstone.plans.base import Load, LoadContext
from loadstone.plans.preflight import Flag, Preflight, is_enabled
from loadstone.sources.formats import (
    FILE_LINE,
    RAW_RECORD,
    REJECT_REASON,
    FileFormat,
    steady_splits,
)
from loadstone.sources.scratch import as_schema, freeze, create_local_dataframe
from loadstone.sources.stages import (
    FILE_MODIFIED,
    FILE_NAME,
    FILES_PER_READ,
    IS_HIDDEN,
    InternalStage,
    Stage,
)
from loadstone.sources.tables import REJECTS, TableTransaction
from loadstone.warehouse import Warehouse, run_sql

logger = logging.getLogger(__name__)

LOADED_FILES = "loaded_files"
HIDDEN_FILE = "hidden_file"
RUN_NO = "run_no"

# Lineage columns, available to the target and the transform in addition to the file columns.
ORIGIN_SCHEMA = f"{FILE_NAME} string, {FILE_MODIFIED} timestamp_ntz, {FILE_LINE} bigint, {RUN_NO} int"

_RUNS = "file_runs"
_REJECT_COLUMNS = [RUN_NO, FILE_NAME, FILE_LINE, REJECT_REASON, RAW_RECORD]


@dataclass(frozen=True, kw_only=True)
class FileLoad(Load):
    """Append valid records from a stage's new files to a table.

    Invalid records are written to the target's ``rejects`` section with their file, line and reason.
    File names are recorded in its ``loaded_files`` section. All three are committed atomically, so a
    rerun after an interruption neither skips nor duplicates a file. Files are identified by name only.
    A file that Spark treats as hidden is rejected in full, once, with the reason 'hidden_file'.

    Attributes:
        stage: The stage containing the files.
        file_format: A file format, or the name of one in ``named_formats``.
        named_formats: Reusable file formats by name.
        schema: The file schema. Defaults to the target schema without the lineage columns.
        transform: Applied to the valid records: a SQL query over the table ``staged``, or a function.
        force: Reload files that have already been loaded.
        purge: Delete files from the stage after their rows are committed. The library deletes only
            files it created, so this requires an ``InternalStage``. For other stages, the owner can
            delete the files listed in ``loaded_files``.
        allow_empty: Treat an empty stage as nothing to load instead of failing.
        max_rejects: If set, abort the load when the number of rejected records exceeds this limit.
        files_per_read: The maximum number of files passed to a single Spark read.
    """

    stage: Stage
    file_format: FileFormat | str
    named_formats: Mapping[str, FileFormat] = field(default_factory=dict)
    schema: StructType | str | None = None
    transform: str | Callable[[DataFrame], DataFrame] | None = None
    force: Flag = False
    purge: Flag = False
    allow_empty: Flag = False
    max_rejects: int | None = None
    files_per_read: int = FILES_PER_READ

    def prepare(self, preflight: Preflight) -> DataFrame | None:
        preflight.flags(
            force=self.force, purge=self.purge, allow_empty=self.allow_empty
        )
        can_purge = isinstance(self.stage, InternalStage)
        preflight.require(
            can_purge or not is_enabled(self.purge),
            "only an internal stage can be purged",
        )
        preflight.require(
            self._format, f"there is no file format named {self.file_format!r}"
        )
        if preflight.target is not None:
            with preflight.attempt():
                schema = StructType(
                    [*self._file_schema(preflight.target), *as_schema(ORIGIN_SCHEMA)]
                )
                empty_df = self._reshaped(
                    create_local_dataframe(preflight.warehouse.spark, [], schema),
                    preflight.target,
                )
                preflight.target_has(empty_df.columns)
        with preflight.attempt():
            return self.stage.listing(required=not is_enabled(self.allow_empty))
        return None

    def write(self, files_df: DataFrame, context: LoadContext) -> Counts:
        txn = context.draft
        run_no = txn.notes[_RUNS] = txn.notes.get(_RUNS, 0) + 1
        if txn.has(LOADED_FILES) and not is_enabled(self.force):
            files_df = freeze(
                files_df.join(txn.read(LOADED_FILES), FILE_NAME, "left_anti")
            )
        run_files_df = files_df.withColumns(
            {RUN_NO: lit(run_no), "load_ts": timestamp_literal(context.run.load_ts)}
        )
        inserted = 0
        rejected = self._note_files(run_files_df, txn)
        with steady_splits(files_df.sparkSession):
            for file_group in self.stage.in_groups(files_df, self.files_per_read):
                records_df = self._format.records(
                    file_group, self._file_schema(txn.schema)
                )
                count, rejected_df = self._append_good(
                    records_df.withColumn(RUN_NO, lit(run_no)), txn
                )
                inserted, rejected = (
                    inserted + count,
                    rejected + txn.append(rejected_df, REJECTS).count,
                )
        if self.max_rejects is not None and rejected > self.max_rejects:
            detail = (
                f"{rejected} bad records, and at most {self.max_rejects} are allowed"
            )
            raise LoadAborted(
                ValidationFailure(Failure.REJECTED_RECORDS, detail, rejected)
            )
        return Counts(inserted=inserted)

    def _note_files(self, files_df: DataFrame, txn: TableTransaction) -> int:
        """Record the files as loaded, reject hidden files and return the hidden file count."""
        if not txn.has(LOADED_FILES):
            txn.define(
                files_df.select(FILE_NAME, RUN_NO, "load_ts").schema,
                section=LOADED_FILES,
            )
        write_result = txn.append(
            files_df, LOADED_FILES, metrics={"hidden": count_if(IS_HIDDEN)}
        )
        if hidden_count := write_result.metrics["hidden"]:
            logger.warning(
                "%s: Spark cannot read %d files with hidden names",
                self.model_name,
                hidden_count,
            )
            null_columns = {
                FILE_LINE: lit(None).cast("bigint"),
                RAW_RECORD: lit(None).cast("string"),
            }
            rejected_df = files_df.filter(IS_HIDDEN).withColumns(
                {REJECT_REASON: lit(HIDDEN_FILE), **null_columns}
            )
            txn.append(rejected_df.select(*_REJECT_COLUMNS), REJECTS)
        return hidden_count

    def _append_good(
        self, records_df: DataFrame, txn: TableTransaction
    ) -> tuple[int, DataFrame]:
        """Append valid records and return the inserted count and the rejects. Each record is parsed once."""
        is_valid = col(REJECT_REASON).isNull()
        if self.transform is None:
            return txn.append_sound(records_df, is_valid, _REJECT_COLUMNS)
        # A transform may join or aggregate, so its input must be materialized separately.
        records_df = freeze(records_df)
        valid_df = records_df.filter(is_valid).drop(REJECT_REASON, RAW_RECORD)
        write_result = txn.append(self._reshaped(valid_df, txn.schema))
        return write_result.count, records_df.filter(~is_valid).select(*_REJECT_COLUMNS)

    def clean_up(self, warehouse: Warehouse) -> None:
        """Purge only the files loaded by this run, since a file skipped by name may contain new rows."""
        if is_enabled(self.purge):
            snapshot = warehouse.table(self.target).draft()
            self.stage.purge(
                snapshot.read(LOADED_FILES).filter(col(RUN_NO) == snapshot.notes[_RUNS])
            )

    @property
    def _format(self) -> FileFormat | None:
        if isinstance(self.file_format, str):
            return self.named_formats.get(self.file_format)
        return self.file_format

    def _file_schema(self, target_schema: StructType) -> StructType:
        if self.schema is not None:
            return as_schema(self.schema)
        return StructType(
            get_fields(
                target_schema,
                exclude_names(target_schema.names, as_schema(ORIGIN_SCHEMA).names),
            )
        )

    def _reshaped(self, df: DataFrame, target_schema: StructType) -> DataFrame:
        if isinstance(self.transform, str):
            df = run_sql(df.sparkSession, self.transform, {"staged": df})
        elif self.transform is not None:
            df = self.transform(df)
        return df.drop(
            *exclude_names(as_schema(ORIGIN_SCHEMA).names, target_schema.names)
        )
