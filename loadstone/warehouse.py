"""Name resolution for the tables that loads read and write."""

from __future__ import annotations

import copy
import hashlib
import uuid
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from loadstone.audit import AuditLog
from loadstone.sources.folders import Folder
from loadstone.sources.tables import ROWS, Table


class Warehouse:
    """Target tables in one Spark catalog database, together with their sources and audit log.

    A name is looked up in that database first (``orders.rejects`` names a side table of ``orders``),
    then among ``sources``, then anywhere in the catalog. A target may also be a qualified name.

    Args:
        spark: The Spark session.
        location: The root directory of the target tables, on storage shared by all executors.
        sources: Read-only inputs by name, each a Parquet path or a DataFrame.
        audit_table: The name of the audit log table.
        database: The database of the tables, created if needed. The default name is derived
            from the location.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        sources: Mapping[str, str | DataFrame] | None = None,
        audit_table: str = "etl_audit",
        database: str | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, location)
        self.database = (
            database
            or f"loadstone_{hashlib.sha256(self.folder.uri.encode()).hexdigest()[:16]}"
        )
        self.audit = AuditLog(self.table(audit_table))
        self._sources = dict(sources or {})
        self._overrides: dict[str, DataFrame] = {}

    def table(self, name: str) -> Table:
        """Return a handle to the named target table, which need not exist yet."""
        name = name.removeprefix(f"{self.database}.")
        qualified_name = name if "." in name else f"{self.database}.{name}"
        return Table(self.spark, qualified_name, f"{self.folder.uri}/{name}")

    def with_rows(self, name: str, df: DataFrame) -> Warehouse:
        """Return a view of the warehouse in which ``name`` resolves to ``df``, such as a single delivery."""
        view = copy.copy(self)
        view._overrides = {**self._overrides, name: df}
        return view

    def find(self, name: str) -> DataFrame | None:
        """Resolve a name to a DataFrame, or return None if it is not found."""
        if name in self._overrides:
            return self._overrides[name]
        parent_name, _, suffix = name.rpartition(".")
        for table, section in (
            (self.table(name), ROWS),
            (self.table(parent_name), suffix),
        ):
            if section in (table.saved_record() or {}).get("sections", ()):
                return table.read(section)
        source = self._sources.get(name)
        if isinstance(source, DataFrame):
            return source
        if source is not None:
            return (
                self.spark.read.parquet(source)
                if Folder(self.spark, source).exists()
                else None
            )
        try:
            return (
                self.spark.table(name) if self.spark.catalog.tableExists(name) else None
            )
        except AnalysisException:
            return None

    def read(self, name: str) -> DataFrame:
        """Resolve a name to a DataFrame, or raise ``LookupError`` if it is not found."""
        df = self.find(name)
        if df is None:
            raise LookupError(f"table {name} does not exist")
        return df

    def sql(self, query: str, tables: Sequence[str]) -> DataFrame:
        """Run a SQL query over the named tables."""
        return run_sql(self.spark, query, {name: self.read(name) for name in tables})


def run_sql(
    spark: SparkSession, query: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Run a query unchanged, binding table names for this query only.

    The names are bound as CTEs, so the session's own views are never replaced and loads
    in other threads cannot interfere. Quote side table names with backticks.
    """
    if not tables:
        return spark.sql(query)
    # Use global temp views because a micro-batch belongs to its stream's own session.
    database = spark.conf.get("spark.sql.globalTempDatabase")
    views = {name: f"source_{uuid.uuid4().hex}" for name in tables}
    try:
        for name, view in views.items():
            tables[name].createGlobalTempView(view)
        ctes = ", ".join(
            f"`{name}` AS (SELECT * FROM {database}.{view})"
            for name, view in views.items()
        )
        return spark.sql(
            f"WITH {ctes} SELECT * FROM (\n{query.strip().removesuffix(';')}\n)"
        )
    finally:
        for view in views.values():
            spark.catalog.dropGlobalTempView(view)
