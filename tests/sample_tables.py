"""Helpers to query the sample tables with DuckDB and create dirty copies of them."""

from __future__ import annotations

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

# Non-nullable columns for each table.
REQUIRED_COLUMNS = {
    "variant_stg": ["event_id", "loaded_ts"],
    "customer_stg": ["stg_row_id"],
    "customer_feed": ["change_id", "batch_ts"],
    "customer_log": ["change_id", "batch_ts"],
    "txn_stg": ["record_id"],
    "customer_int": ["etl_recorded_ts"],
    "customer_dim1": [],
    "customer_snap": ["stg_row_id"],
    "customer_dim2": ["customer_sk", "active_ind", "valid_from_ts"],
    "customer_hist": ["customer_sk", "active_ind", "valid_from_ts"],
    "customer_dim3": [],
    "sales_fact": ["sale_id"],
    "txn_fact": [],
    "etl_audit": [
        *("audit_sk", "etl_run_dt", "invocation_id", "model_name", "model_status"),
        *("model_exec_start_time", "audit_chk_fl"),
    ],
    "nation": ["n_nationkey", "n_name", "n_regionkey"],
    "stage_files": ["file_name", "stage_name", "last_modified", "content"],
}
TABLES_WITHOUT_DUPLICATES = {
    "customer_stg",
    "customer_dim2",
    "customer_hist",
    "nation",
    "stage_files",
}
SKEWED_COLUMNS = ("c_custkey", "txn_id", "line_no", "model_name")


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each sample table."""
    connection = duckdb.connect()
    for name in REQUIRED_COLUMNS:
        path = Path(data_dir, f"{name}.parquet")
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def run_query(data_dir: str, sql: str) -> list[tuple]:
    """Run a SQL query against the sample tables and return all result rows."""
    with connect(data_dir) as connection:
        return connection.execute(sql).fetchall()


def write_dirty_copy(data_dir: str, output_dir: Path) -> str:
    """Copy the sample tables, injecting synthetic data quality issues for testing.

    Assign about a third of each table's rows to one hot key, inject nulls and duplicate rows, and
    shuffle each table across several files.
    """
    rng = random.Random(7)
    for name, required_columns in REQUIRED_COLUMNS.items():
        table = pq.read_table(Path(data_dir, f"{name}.parquet"))
        rows = list({tuple(row.values()): row for row in table.to_pylist()}.values())
        hot_key = {
            column: rows[0][column]
            for column in SKEWED_COLUMNS
            if column in table.column_names
        }
        if "c_custkey" in hot_key:
            hot_key["c_custkey"] = 100
        for row in rows:
            if rng.random() < 1 / 3:
                row.update(hot_key)
            row.update(
                {
                    c: None
                    for c in row
                    if c not in required_columns and rng.random() < 0.06
                }
            )
        if name not in TABLES_WITHOUT_DUPLICATES:
            rows += rng.choices(rows, k=len(rows) // 10)
        rng.shuffle(rows)
        table_dir = output_dir / f"{name}.parquet"
        table_dir.mkdir()
        for part in range(3):
            pq.write_table(
                pa.Table.from_pylist(rows[part::3], table.schema),
                table_dir / f"{part}.parquet",
            )
    return str(output_dir)
