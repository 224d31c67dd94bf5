"""Table definitions, run context and batch deduplication helpers shared by the jobs."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from loadstone.context import RunContext
from loadstone.operators.keys import get_latest_per_key
from loadstone.operators.type2 import Dimension
from loadstone.operators.type3 import Type3Dimension
from loadstone.plans.base import Load
from loadstone.sources.folders import ManagedFolder
from loadstone.sources.layouts import KeyBuckets
from loadstone.sources.scratch import get_shared_folder
from loadstone.warehouse import Warehouse

RUN_DATE = date(2024, 11, 8)
LOAD_TS = datetime(2024, 11, 9, 2)

LANDED_TABLES = (
    "variant_stg",
    "customer_stg",
    "customer_feed",
    "customer_log",
    "txn_stg",
)

# Target tables and their partition columns.
TARGETS = {
    "customer_int": None,
    "customer_dim1": None,
    "customer_snap": "snapshot_date",
    "customer_dim2": "active_ind",
    "customer_hist": "active_ind",
    "customer_dim3": None,
    "sales_fact": None,
    "txn_fact": "txn_date",
}
AUDIT_TABLE = "etl_audit"

CUSTOMER_KEY = ["c_custkey"]
CUSTOMER_VALUES = ["c_name", "c_nationkey", "c_acctbal", "c_mktsegment"]
CUSTOMER_COLUMNS = [*CUSTOMER_KEY, *CUSTOMER_VALUES]
CUSTOMER_SCHEMA = "c_custkey bigint, c_name string, c_nationkey int, c_acctbal decimal(18,2), c_mktsegment string"
VALIDITY_SCHEMA = (
    "active_ind string, valid_from_ts timestamp_ntz, valid_to_ts timestamp_ntz"
)
ETL_METADATA_SCHEMA = "hash_key string, etl_recorded_ts timestamp_ntz"
CHANGE_ORDER = ["changed_ts", "change_id"]

TXN_KEY = ["txn_id", "line_no"]
TXN_COLUMNS = [
    *TXN_KEY,
    "c_custkey",
    "txn_date",
    "txn_ts",
    "amount",
    "is_reversal",
    "memo",
]
TXN_SCHEMA = (
    "txn_id bigint, line_no int, c_custkey bigint, txn_date date, txn_ts timestamp_ntz, "
    "amount decimal(18,2), is_reversal boolean, memo string"
)
MONEY_TOTAL_TYPE = "decimal(28,2)"

# Bucketing for change feed targets. Aim for about 1 GB per bucket, increasing the count as the data grows.
CUSTOMER_BUCKETS = KeyBuckets(CUSTOMER_KEY, 8)

CUSTOMER_SCD2 = Dimension(CUSTOMER_KEY, "customer_sk")
CUSTOMER_SCD3 = Type3Dimension(
    CUSTOMER_KEY,
    {
        "c_mktsegment": ["segment_prev2", "segment_prev1"],
        "c_nationkey": ["nation_prev2", "nation_prev1"],
    },
)


def table_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of an input table."""
    return f"{data_dir}/{name}.parquet"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table."""
    return spark.read.parquet(table_path(data_dir, name))


def read_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rows flagged as active in the SCD Type 2 customer dimension."""
    return read(spark, data_dir, "customer_dim2").filter(CUSTOMER_SCD2.is_active())


def open_warehouse(
    spark: SparkSession, data_dir: str, *targets: str, buckets: KeyBuckets | None = None
) -> Warehouse:
    """Create a new warehouse over the input tables, registering ``targets`` as writable tables."""
    table_names = [*LANDED_TABLES, *TARGETS, "nation"]
    sources = {name: table_path(data_dir, name) for name in table_names}
    warehouse = Warehouse(
        spark, ManagedFolder(get_shared_folder(spark), "warehouse-").uri, sources
    )
    partition_cols = {**TARGETS, AUDIT_TABLE: "etl_run_dt"}
    for name in targets:
        warehouse.table(name).adopt(
            table_path(data_dir, name), partition_cols[name], buckets
        )
    return warehouse


def tonight() -> RunContext:
    """Create a run context for ``RUN_DATE`` and ``LOAD_TS``."""
    return RunContext(RUN_DATE, LOAD_TS)


def loaded(warehouse: Warehouse, load: Load) -> DataFrame:
    """Run a load for ``RUN_DATE`` and read back its target table."""
    load.run(warehouse, tonight())
    return warehouse.read(load.target)


def latest_extract(extract: DataFrame) -> DataFrame:
    """Return the most recently staged row for each customer."""
    return get_latest_per_key(extract, CUSTOMER_KEY, ["stg_row_id"]).select(
        *CUSTOMER_COLUMNS
    )


def latest_changes(feed: DataFrame) -> DataFrame:
    """Return the latest change for each customer, treating null timestamps as the oldest."""
    changes_df = feed.select(*CUSTOMER_COLUMNS, *CHANGE_ORDER)
    return get_latest_per_key(changes_df, CUSTOMER_KEY, CHANGE_ORDER).select(
        *CUSTOMER_COLUMNS
    )


def deduplicate_records(ledger_df: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate exported ledger records. Rows with the same ``record_id`` are assumed to be identical."""
    return ledger_df.select("record_id", *columns).distinct()
