"""Jobs that run SCD Type 3 customer loads or preview their individual steps."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loadstone.jobs import sql_parts as sql
from loadstone.jobs.common import (
    CUSTOMER_SCD3,
    CUSTOMER_KEY,
    RUN_DATE,
    latest_extract,
    loaded,
    open_warehouse,
    read,
)
from loadstone.operators import type3
from loadstone.operators.stamps import project_on_key_hash
from loadstone.operators.type2 import ACTION
from loadstone.operators.type3 import Type3Dimension
from loadstone.plans.type3 import Type3Load

EXTRACT_LOAD = Type3Load(
    target="customer_dim3",
    sources=["customer_stg"],
    query=latest_extract,
    dimension=CUSTOMER_SCD3,
    versions_retained=2,
)

_NEW_CUSTOMERS = f"""
    SELECT {sql.CUSTOMER}, {sql.BUSINESS_DATE} AS update_date
    FROM {sql.LATEST_EXTRACT} b WHERE NOT EXISTS (FROM customer_dim3 d WHERE {sql.same("d", "b")})
"""
_SHIFTED_HISTORY = f"""
    SELECT c_custkey, c_name, if(moved, new_nation, c_nationkey) AS c_nationkey, c_acctbal,
        if(recast, new_segment, c_mktsegment) AS c_mktsegment,
        if(recast, segment_prev1, segment_prev2) AS segment_prev2,
        if(recast, c_mktsegment, segment_prev1) AS segment_prev1,
        if(moved, nation_prev1, nation_prev2) AS nation_prev2,
        if(moved, c_nationkey, nation_prev1) AS nation_prev1,
        if(moved OR recast, {sql.BUSINESS_DATE}, update_date) AS update_date
    FROM (
        SELECT d.*, b.c_mktsegment AS new_segment, b.c_nationkey AS new_nation,
            stg_row_id IS NOT NULL AND b.c_mktsegment IS DISTINCT FROM d.c_mktsegment AS recast,
            stg_row_id IS NOT NULL AND b.c_nationkey IS DISTINCT FROM d.c_nationkey AS moved
        FROM customer_dim3 d LEFT JOIN {sql.LATEST_EXTRACT} b ON {sql.same("d", "b")})
"""


def scd3_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the extract, retaining each customer's two previous segment and nation values."""
    return loaded(open_warehouse(spark, data_dir, "customer_dim3"), EXTRACT_LOAD).drop(
        "hash_key"
    )


SCD3_LOAD_SQL = f"{_SHIFTED_HISTORY} UNION ALL BY NAME {_NEW_CUSTOMERS}"


def scd3_add_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start tracking previous balances, adding their history columns as part of the load."""
    balance_dimension = Type3Dimension(
        CUSTOMER_KEY, {"c_acctbal": ["balance_prev2", "balance_prev1"]}
    )
    load = replace(EXTRACT_LOAD, dimension=balance_dimension, add_missing_columns=True)
    customers_df = loaded(open_warehouse(spark, data_dir, "customer_dim3"), load)
    return customers_df.select(
        *customers_df.drop("update_date", "hash_key").columns, "update_date"
    )


SCD3_ADD_COLUMNS_SQL = f"""
    SELECT c_custkey, c_name, c_nationkey, if(changed, new_balance, c_acctbal) AS c_acctbal,
        c_mktsegment, segment_prev2, segment_prev1, nation_prev2, nation_prev1,
        NULL::DECIMAL(18, 2) AS balance_prev2, if(changed, c_acctbal, NULL) AS balance_prev1,
        if(changed, {sql.BUSINESS_DATE}, update_date) AS update_date
    FROM (
        SELECT d.*, b.c_acctbal AS new_balance,
            stg_row_id IS NOT NULL AND b.c_acctbal IS DISTINCT FROM d.c_acctbal AS changed
        FROM customer_dim3 d LEFT JOIN {sql.LATEST_EXTRACT} b ON {sql.same("d", "b")})
    UNION ALL BY NAME {_NEW_CUSTOMERS}
"""


def _read_target_and_extract(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    extract_df = latest_extract(read(spark, data_dir, "customer_stg"))
    return read(spark, data_dir, "customer_dim3"), extract_df


def scd3_change_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the tracked columns that differ from the target for each customer in the extract."""
    flags_df = type3.change_flags(
        *_read_target_and_extract(spark, data_dir), CUSTOMER_SCD3
    )
    return project_on_key_hash(flags_df, CUSTOMER_KEY, flags_df.columns)


def _change_flag_sql(column: str) -> str:
    change_predicate = (
        f"{sql.same('d', 'b')} AND d.{column} IS DISTINCT FROM b.{column}"
    )
    return f"if(EXISTS (FROM customer_dim3 d WHERE {change_predicate}), 'Y', 'N') AS {column}_ind"


SCD3_CHANGE_FLAGS_SQL = f"""
    SELECT {sql.md5_of("c_custkey")} AS key_hash_key, c_custkey,
        c_mktsegment, {_change_flag_sql("c_mktsegment")}, c_nationkey, {_change_flag_sql("c_nationkey")}
    FROM {sql.LATEST_EXTRACT} b
"""


def scd3_shift_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the rows that the extract would update, with their history columns shifted."""
    shifted_df = type3.shift_history(
        *_read_target_and_extract(spark, data_dir), CUSTOMER_SCD3, RUN_DATE
    )
    return shifted_df.filter(col(ACTION).isNotNull()).drop(ACTION, "hash_key")


SCD3_SHIFT_HISTORY_SQL = f"{_SHIFTED_HISTORY} WHERE moved OR recast"


def scd3_insert_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the rows that would be inserted for customers not yet in the target."""
    inserts_df = type3.build_new_member_rows(
        *_read_target_and_extract(spark, data_dir), CUSTOMER_SCD3, RUN_DATE
    )
    return inserts_df.drop(ACTION, "hash_key", *CUSTOMER_SCD3.history_columns)


SCD3_INSERT_NEW_SQL = _NEW_CUSTOMERS
