"""Spark SQL helpers for managing Parquet directories as tables in the session catalog."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

# Partitions are identified by path, e.g. ``day=2024-01-02``. The empty path denotes an unpartitioned table.
WHOLE_TABLE = ""
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def parse_partition_values(path: str) -> dict[str, str | None]:
    """Parse a partition path into a mapping of column names to string values (None for null)."""
    pairs = (segment.split("=", 1) for segment in path.split("/") if segment)
    return {
        unquote(name): None if value == NULL_PARTITION else unquote(value)
        for name, value in pairs
    }


class CatalogTable:
    """A catalog table identified by its qualified name. No method deletes data files."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        *namespace, self._own_name = map(_quote_identifier, name.split("."))
        self._database = ".".join(namespace)
        self.name = f"{self._database}.{self._own_name}"

    def exists(self) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        """Read the table through the catalog."""
        return self.spark.table(self.name)

    def describe(self, partition: str = WHOLE_TABLE) -> dict:
        """Return catalog metadata, such as ``location``, for the table or one partition."""
        statement = f"DESCRIBE TABLE EXTENDED {self.name} {_partition_clause(partition)} AS JSON"
        return json.loads(self.spark.sql(statement).first()[0])

    def partitions(self) -> list[str]:
        """List the partition paths of a partitioned table."""
        return [
            path for (path,) in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        ]

    def create(
        self,
        schema: StructType,
        partition_columns: Sequence[str],
        location: str,
        db_location: str,
    ) -> None:
        """Create an external table, first creating its database at ``db_location`` if needed."""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self._database} LOCATION {_quote_literal(db_location)}"
        )
        partitioning = (
            f"PARTITIONED BY ({', '.join(map(_quote_identifier, partition_columns))})"
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({schema.toDDL()}) USING parquet "
            f"{partitioning if partition_columns else ''} LOCATION {_quote_literal(location)}"
        )

    def unregister(self) -> None:
        """Drop an external table. Managed tables are rejected because dropping them deletes their files."""
        if self.describe()["type"] != "EXTERNAL":
            raise ValueError(f"{self.name} is not an external table")
        self.spark.sql(f"DROP TABLE {self.name}")

    def add_columns(self, fields: Sequence[StructField]) -> None:
        """Add columns to the table schema."""
        if fields:
            self._alter(f"ADD COLUMNS ({StructType(list(fields)).toDDL()})")

    def add_partitions(self, locations: Mapping[str, str]) -> None:
        """Add new partitions. The in-memory catalog relocates existing ones despite ``IF NOT EXISTS``."""
        if clauses := [
            f"{_partition_clause(path)} LOCATION {_quote_literal(uri)}"
            for path, uri in locations.items()
        ]:
            self._alter(f"ADD IF NOT EXISTS {' '.join(clauses)}")

    def recover_partitions(self) -> None:
        """Discover and register the partitions under the table's location."""
        self._alter("RECOVER PARTITIONS")

    def set_location(self, partition: str, location: str) -> None:
        """Point the table or a partition at a new location. The change is atomic for readers."""
        self._alter(
            f"{_partition_clause(partition)} SET LOCATION {_quote_literal(location)}"
        )

    def set_property(self, name: str, value: str) -> None:
        """Set a table property and invalidate this session's cached file listing."""
        self._alter(
            f"SET TBLPROPERTIES ({_quote_literal(name)} = {_quote_literal(value)})"
        )
        self.spark.catalog.refreshTable(self.name)

    def _alter(self, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.name} {clause}")


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def _partition_clause(path: str) -> str:
    values = parse_partition_values(path).items()
    spec = ", ".join(
        f"{_quote_identifier(name)} = {_quote_literal(value or NULL_PARTITION)}"
        for name, value in values
    )
    return f"PARTITION ({spec})" if spec else ""
