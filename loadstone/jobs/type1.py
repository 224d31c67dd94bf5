"""SCD Type 1, append and delete jobs that modify tables without tracking history."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, lit

from loadstone.jobs import sql_parts as sql
from loadstone.jobs.common import (
    CUSTOMER_COLUMNS,
    CUSTOMER_KEY,
    CUSTOMER_SCD2,
    MONEY_TOTAL_TYPE,
    RUN_DATE,
    TARGETS,
    TXN_COLUMNS,
    TXN_KEY,
    deduplicate_records,
    loaded,
    open_warehouse,
    table_path,
)
from loadstone.operators.type1 import in_date_range
from loadstone.plans.housekeeping import DeleteByKey, Purge
from loadstone.plans.type1 import DateRangeLoad, FlagLoad, Type1Load, Upsert
from loadstone.warehouse import Warehouse

OUTAGE_START = date(2024, 10, 12)
UNFINISHED_DATE = date(2024, 10, 19)
PAST_RETENTION_PREDICATE = "active_ind = 'N' AND valid_to_ts < '2024-09-01 00:00:00'"


def _open_with_partitioned_copy(
    spark: SparkSession, data_dir: str, table_name: str
) -> Warehouse:
    """Open a warehouse with a date-partitioned copy of the target, so loads touch only affected dates."""
    warehouse = open_warehouse(spark, data_dir)
    warehouse.table(table_name).create_from(
        warehouse.read(table_name), TARGETS[table_name]
    )
    return warehouse


def _open_with_transactions(
    spark: SparkSession, data_dir: str, *table_names: str
) -> Warehouse:
    """Open a warehouse with each given table initialized from ``txn_fact``, preserving its file layout."""
    warehouse = open_warehouse(spark, data_dir)
    for table_name in table_names:
        warehouse.table(table_name).adopt(table_path(data_dir, "txn_fact"))
    return warehouse


def _select_fact_columns(ledger: DataFrame) -> DataFrame:
    return ledger.select(*TXN_COLUMNS)


def scd1_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate the SCD1 customer dimension and reload it from the extract."""
    load = Type1Load(
        target="customer_dim1",
        sources=["customer_stg"],
        query=lambda df: df.select(*CUSTOMER_COLUMNS),
        full_refresh="Y",
        snapshot="Y",
        keys=CUSTOMER_KEY,
    )
    return loaded(open_warehouse(spark, data_dir, load.target), load)


SCD1_FULL_REFRESH_SQL = f"SELECT {sql.CUSTOMER} FROM customer_stg"


def scd1_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite only the business date's snapshot partition with the extract."""
    load = Type1Load(
        target="customer_snap",
        sources=["customer_stg"],
        date_column="snapshot_date",
        keys=CUSTOMER_KEY,
    )
    return loaded(_open_with_partitioned_copy(spark, data_dir, load.target), load)


SCD1_SNAPSHOT_SQL = f"""
    FROM customer_snap WHERE snapshot_date IS DISTINCT FROM {sql.BUSINESS_DATE}
    UNION ALL SELECT *, {sql.BUSINESS_DATE} FROM customer_stg
"""


def scd1_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete target rows by the integration table's keys, then insert its rows with a non-null segment."""
    load = Type1Load(
        target="customer_dim1",
        sources=["customer_int"],
        query=lambda df: df.filter("c_mktsegment IS NOT NULL").select(
            *CUSTOMER_COLUMNS
        ),
        snapshot="N",
        keys=CUSTOMER_KEY,
        key_source="customer_int",
    )
    return loaded(open_warehouse(spark, data_dir, load.target), load)


SCD1_KEYED_SQL = f"""
    FROM customer_dim1 ANTI JOIN customer_int USING (c_custkey)
    UNION ALL SELECT {sql.CUSTOMER} FROM customer_int WHERE c_mktsegment IS NOT NULL
"""


def scd1_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert ledger rows into the fact table by transaction ID and line number."""
    warehouse = _open_with_transactions(spark, data_dir, "txn_fact")
    load = Upsert(
        target="txn_fact", sources=["txn_stg"], query=_select_fact_columns, keys=TXN_KEY
    )
    return loaded(warehouse, load)


SCD1_UPSERT_SQL = f"""
    FROM txn_fact ANTI JOIN txn_stg USING (txn_id, line_no)
    UNION ALL SELECT {sql.TXN} FROM txn_stg
"""


def type1_flag_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ledger in each of the three ``FlagLoad`` modes and return totals by mode and date."""
    modes = {
        "truncate": {"query": _select_fact_columns, "truncate": "Y"},
        "replace_date": {
            "query": lambda df: _select_fact_columns(df).filter(
                in_date_range("txn_date", UNFINISHED_DATE)
            ),
            "delete_insert": "Y",
            "date_column": "txn_date",
            "date_value": UNFINISHED_DATE,
        },
        "append": {"query": _select_fact_columns},
    }
    warehouse = _open_with_transactions(
        spark, data_dir, *(f"txn_fact_{mode}" for mode in modes)
    )
    results = []
    for mode, settings in modes.items():
        load = FlagLoad(target=f"txn_fact_{mode}", sources=["txn_stg"], **settings)
        results.append(loaded(warehouse, load).withColumn("load_mode", lit(mode)))
    return (
        reduce(DataFrame.union, results)
        .groupBy("load_mode", "txn_date")
        .agg(
            count("*").alias("row_count"),
            F.sum("amount").cast(MONEY_TOTAL_TYPE).alias("amount"),
        )
    )


TYPE1_FLAG_LOAD_SQL = f"""
    SELECT load_mode, txn_date, count(*) AS row_count, sum(amount)::DECIMAL(28, 2) AS amount
    FROM (
        SELECT 'truncate' AS load_mode, txn_date, amount FROM txn_stg
        UNION ALL SELECT 'replace_date', txn_date, amount FROM txn_fact
            WHERE txn_date IS DISTINCT FROM '{UNFINISHED_DATE}'
        UNION ALL SELECT 'replace_date', txn_date, amount FROM txn_stg
            WHERE txn_date = '{UNFINISHED_DATE}'
        UNION ALL SELECT 'append', txn_date, amount FROM txn_fact
        UNION ALL SELECT 'append', txn_date, amount FROM txn_stg)
    GROUP BY ALL
"""


def scd1_date_catchup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all business dates since the outage began from the ledger in a single pass."""
    load = DateRangeLoad(
        target="txn_fact",
        sources=["txn_stg"],
        query=lambda ledger: _select_fact_columns(
            deduplicate_records(ledger, *TXN_COLUMNS)
        ),
        date_column="txn_date",
        first_date=OUTAGE_START,
        last_date=RUN_DATE,
    )
    return loaded(_open_with_partitioned_copy(spark, data_dir, load.target), load)


SCD1_DATE_CATCHUP_SQL = f"""
    FROM txn_fact WHERE (txn_date BETWEEN '{OUTAGE_START}' AND '{RUN_DATE}') IS NOT TRUE
    UNION ALL
    SELECT {sql.TXN} FROM {sql.DISTINCT_RECORDS} WHERE txn_date BETWEEN '{OUTAGE_START}' AND '{RUN_DATE}'
"""


def append_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append ledger rows to the transaction fact table, matching columns by position."""
    warehouse = _open_with_transactions(spark, data_dir, "txn_fact")
    return loaded(
        warehouse,
        FlagLoad(target="txn_fact", sources=["txn_stg"], query=_select_fact_columns),
    )


APPEND_ROWS_SQL = f"FROM txn_fact UNION ALL SELECT {sql.TXN} FROM txn_stg"


def delete_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the incomplete snapshot for the business date. Rows with a null date are retained."""
    load = Purge(target="customer_snap", where=in_date_range("snapshot_date", RUN_DATE))
    return loaded(open_warehouse(spark, data_dir, load.target), load)


DELETE_BY_DATE_SQL = (
    f"FROM customer_snap WHERE snapshot_date IS DISTINCT FROM {sql.BUSINESS_DATE}"
)


def purge_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete expired customer versions that are past the retention period."""
    load = Purge(target="customer_dim2", where=PAST_RETENTION_PREDICATE)
    return loaded(open_warehouse(spark, data_dir, load.target), load)


PURGE_TABLE_SQL = f"FROM customer_dim2 WHERE ({PAST_RETENTION_PREDICATE}) IS NOT TRUE"


def _get_inactive_customers(versions: DataFrame) -> DataFrame:
    is_current = bool_or(CUSTOMER_SCD2.is_active()).alias("is_current")
    return versions.groupBy(*CUSTOMER_KEY).agg(is_current).filter("NOT is_current")


def delete_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the transactions of customers who no longer have an active version."""
    warehouse = _open_with_transactions(spark, data_dir, "txn_fact")
    load = DeleteByKey(
        target="txn_fact",
        sources=["customer_dim2"],
        query=_get_inactive_customers,
        keys=CUSTOMER_KEY,
    )
    return loaded(warehouse, load)


DELETE_BY_KEY_SQL = f"""
    FROM txn_fact
    ANTI JOIN (SELECT c_custkey FROM customer_dim2 EXCEPT SELECT c_custkey FROM {sql.ACTIVE_VERSIONS})
        USING (c_custkey)
"""
