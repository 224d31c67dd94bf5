"""Source-to-target reconciliation jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loadstone.jobs import sql_parts as sql
from loadstone.jobs.common import (
    CUSTOMER_COLUMNS,
    CUSTOMER_KEY,
    CUSTOMER_VALUES,
    MONEY_TOTAL_TYPE,
    TXN_COLUMNS,
    read_active_customers,
    latest_extract,
    read,
)
from loadstone.operators import reconcile

TYPE2_COMPARE_COLUMNS = ["c_custkey", "c_name", "c_nationkey", "c_mktsegment"]
TYPE3_COMPARE_COLUMNS = ["c_custkey", "c_nationkey", "c_mktsegment"]


def _anti_join_sql(left_table: str, right_table: str, columns: Sequence[str]) -> str:
    return f"""{", ".join(columns)} FROM {left_table} a
        WHERE NOT EXISTS (FROM {right_table} b WHERE {sql.same("a", "b", columns)})"""


def reconcile_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stale and missing row hashes in the integration table by recomputing them."""
    customers_df = read(spark, data_dir, "customer_int")
    return reconcile.find_stale_hashes(
        customers_df, "hash_key", CUSTOMER_COLUMNS, CUSTOMER_KEY
    )


RECONCILE_STORED_SQL = f"""
    WITH hashes AS (SELECT *, {sql.md5_of(*CUSTOMER_COLUMNS)} AS fresh FROM customer_int)
    SELECT 'stored' AS side, c_custkey, hash_key
    FROM hashes a ANTI JOIN hashes b ON a.hash_key = b.fresh
    UNION ALL
    SELECT 'computed', c_custkey, fresh FROM hashes a ANTI JOIN hashes b ON a.fresh = b.hash_key
"""


def reconcile_computed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows that exist only in the extract or only in the SCD1 customer dimension."""
    source_df = read(spark, data_dir, "customer_stg")
    target_df = read(spark, data_dir, "customer_dim1")
    return reconcile.find_unmatched_rows(source_df, target_df, CUSTOMER_COLUMNS)


RECONCILE_COMPUTED_SQL = f"""
    SELECT 'source' AS side, {_anti_join_sql("customer_stg", "customer_dim1", CUSTOMER_COLUMNS)}
    UNION ALL SELECT 'target', {_anti_join_sql("customer_dim1", "customer_stg", CUSTOMER_COLUMNS)}
"""


def reconcile_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unmatched rows between the integration table and active versions, counting duplicates."""
    source_df = read(spark, data_dir, "customer_int")
    target_df = read_active_customers(spark, data_dir)
    return reconcile.find_unmatched_rows(
        source_df, target_df, CUSTOMER_COLUMNS, count_copies=True
    )


RECONCILE_COPIES_SQL = f"""
    WITH source AS (SELECT {sql.CUSTOMER} FROM customer_int),
    target AS (SELECT {sql.CUSTOMER} FROM {sql.ACTIVE_VERSIONS})
    SELECT 'source' AS side, * FROM (FROM source EXCEPT ALL FROM target)
    UNION ALL SELECT 'target', * FROM (FROM target EXCEPT ALL FROM source)
"""


def reconcile_scd2_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate a full SCD2 load by comparing stored source and active-version hashes in both directions."""
    source_df = read(spark, data_dir, "customer_int").select("c_custkey", "hash_key")
    target_df = read_active_customers(spark, data_dir).select("c_custkey", "hash_key")
    return reconcile.find_unmatched_hashes(source_df, target_df, "hash_key")


RECONCILE_SCD2_FULL_SQL = f"""
    SELECT 'source' AS side, c_custkey, hash_key
    FROM customer_int ANTI JOIN {sql.ACTIVE_VERSIONS} USING (hash_key)
    UNION ALL
    SELECT 'target', c_custkey, hash_key FROM {sql.ACTIVE_VERSIONS} ANTI JOIN customer_int USING (hash_key)
"""


def reconcile_scd2_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate a delta SCD2 load by returning source rows with no matching active version."""
    source_df = read(spark, data_dir, "customer_int").select(*TYPE2_COMPARE_COLUMNS)
    return reconcile.missing_rows(
        source_df, read_active_customers(spark, data_dir), TYPE2_COMPARE_COLUMNS
    )


RECONCILE_SCD2_DELTA_SQL = f"SELECT {_anti_join_sql('customer_int', sql.ACTIVE_VERSIONS, TYPE2_COMPARE_COLUMNS)}"


def reconcile_scd3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate an SCD3 load by returning source rows with no target match on key and tracked columns."""
    source_df = read(spark, data_dir, "customer_int").select(*TYPE3_COMPARE_COLUMNS)
    return reconcile.missing_rows(
        source_df, read(spark, data_dir, "customer_dim3"), TYPE3_COMPARE_COLUMNS
    )


RECONCILE_SCD3_SQL = (
    f"SELECT {_anti_join_sql('customer_int', 'customer_dim3', TYPE3_COMPARE_COLUMNS)}"
)


def reconcile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return column-level differences between the extract and each active version."""
    return reconcile.find_column_differences(
        latest_extract(read(spark, data_dir, "customer_stg")),
        read_active_customers(spark, data_dir),
        CUSTOMER_KEY,
        CUSTOMER_VALUES,
        shown=["customer_sk", "c_custkey"],
    )


RECONCILE_COLUMNS_SQL = " UNION ALL ".join(
    f"""SELECT customer_sk, d.c_custkey, '{column}' AS column_name,
        d.{column}::VARCHAR AS target_value, b.{column}::VARCHAR AS source_value
    FROM {sql.ACTIVE_VERSIONS} d JOIN {sql.LATEST_EXTRACT} b ON {sql.same("d", "b")}
    WHERE d.{column} IS DISTINCT FROM b.{column}""" for column in CUSTOMER_VALUES
)


def reconcile_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare staged and loaded transactions by business date to find dates that need reloading."""
    source_df = read(spark, data_dir, "txn_stg")
    target_df = read(spark, data_dir, "txn_fact")
    summary_df = reconcile.reconcile_by_group(
        source_df, target_df, TXN_COLUMNS, "txn_date", "amount"
    )
    return summary_df.withColumn("amount_gap", col("gap").cast(MONEY_TOTAL_TYPE)).drop(
        "gap"
    )


RECONCILE_BY_DATE_SQL = f"""
    WITH source AS (SELECT {sql.TXN} FROM txn_stg)
    SELECT txn_date,
        count(*) FILTER (side = 'source') AS source_rows,
        count(*) FILTER (side = 'target') AS target_rows,
        count(*) FILTER (side = 'missing') AS missing_rows,
        count(*) FILTER (side = 'surplus') AS surplus_rows,
        (coalesce(sum(amount) FILTER (side = 'source'), 0)
            - coalesce(sum(amount) FILTER (side = 'target'), 0))::DECIMAL(28, 2) AS amount_gap
    FROM (
        SELECT 'source' AS side, * FROM source
        UNION ALL SELECT 'target', * FROM txn_fact
        UNION ALL SELECT 'missing', * FROM (FROM source EXCEPT ALL FROM txn_fact)
        UNION ALL SELECT 'surplus', * FROM (FROM txn_fact EXCEPT ALL FROM source))
    GROUP BY txn_date
"""


def reconcile_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Narrow mismatches between the integration table and active versions to small key-hash buckets."""
    source_df = read(spark, data_dir, "customer_int")
    target_df = read_active_customers(spark, data_dir)
    return reconcile.find_mismatched_buckets(
        source_df, target_df, CUSTOMER_KEY, CUSTOMER_COLUMNS
    )


RECONCILE_DRILLDOWN_SQL = f"""
    WITH copies AS (
        SELECT md5(coalesce(c_custkey::VARCHAR, 'N')) AS address,
            count(*) FILTER (is_source) AS in_source, count(*) FILTER (NOT is_source) AS in_target
        FROM (
            SELECT {sql.CUSTOMER}, true AS is_source FROM customer_int
            UNION ALL SELECT {sql.CUSTOMER}, false FROM {sql.ACTIVE_VERSIONS})
        GROUP BY {sql.CUSTOMER}),
    differing AS (
        SELECT address[:digits] AS bucket, sum(in_source)::BIGINT AS source_rows,
            sum(in_target)::BIGINT AS target_rows, count(DISTINCT address) <= 4 AS is_leaf
        FROM (SELECT *, unnest(range(1, 33)) AS digits FROM copies)
        GROUP BY bucket HAVING bool_or(in_source <> in_target))
    FROM differing
    WHERE length(bucket) = 1 OR bucket[:-2] IN (SELECT bucket FROM differing WHERE NOT is_leaf)
"""
