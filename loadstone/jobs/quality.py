"""Jobs that check key uniqueness and referential integrity, and profile staged data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loadstone.jobs import sql_parts as sql
from loadstone.jobs.common import (
    CUSTOMER_KEY,
    LANDED_TABLES,
    TARGETS,
    TXN_COLUMNS,
    TXN_KEY,
    read_active_customers,
    open_warehouse,
    read,
    tonight,
)
from loadstone.operators import integrity
from loadstone.plans.validation import (
    ColumnsExist,
    HashesMatch,
    NoOrphans,
    NotEmpty,
    TableSelection,
    UniqueKeys,
    run_checks,
)

_ACTIVE_VERSIONS = TableSelection("customer_dim2", where="active_ind = 'Y'")
_KEYED_TABLES = ["customer_stg", "customer_int", "customer_dim2", "txn_fact"]

NIGHTLY_CHECKS = {
    "source_not_empty": NotEmpty("customer_stg"),
    "key_columns_exist": ColumnsExist(_KEYED_TABLES, CUSTOMER_KEY),
    "source_keys_unique": UniqueKeys("customer_stg", CUSTOMER_KEY),
    "active_keys_unique": UniqueKeys(_ACTIVE_VERSIONS, CUSTOMER_KEY),
    "fact_keys_unique": UniqueKeys("txn_fact", TXN_KEY),
    "hashes_match": HashesMatch("customer_int", _ACTIVE_VERSIONS),
    "no_orphans": NoOrphans("txn_fact", "customer_dim2", CUSTOMER_KEY),
}


def _duplicates_sql(table: str, keys: str) -> str:
    return f"SELECT {keys}, count(*) AS row_count FROM {table} GROUP BY {keys} HAVING count(*) > 1"


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duplicate transaction line keys in staging."""
    return integrity.find_duplicate_keys(read(spark, data_dir, "txn_stg"), TXN_KEY)


DUPLICATE_KEYS_SQL = _duplicates_sql("txn_stg", "txn_id, line_no")


def duplicate_active_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the customers that have more than one active version."""
    return integrity.find_duplicate_keys(
        read_active_customers(spark, data_dir), CUSTOMER_KEY
    )


DUPLICATE_ACTIVE_KEYS_SQL = _duplicates_sql(sql.ACTIVE_VERSIONS, "c_custkey")


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ledger rows with no matching customer in the SCD1 dimension."""
    ledger = read(spark, data_dir, "txn_stg").select(
        "record_id", *TXN_KEY, *CUSTOMER_KEY
    )
    return integrity.orphans(
        ledger, read(spark, data_dir, "customer_dim1"), CUSTOMER_KEY
    )


ORPHAN_ROWS_SQL = """
    SELECT record_id, txn_id, line_no, c_custkey
    FROM txn_stg ANTI JOIN customer_dim1 USING (c_custkey)
"""


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each staging and target table, and flag empty tables."""
    tables = {name: read(spark, data_dir, name) for name in (*LANDED_TABLES, *TARGETS)}
    return integrity.count_table_rows(tables).withColumn(
        "is_empty", col("row_count") == 0
    )


ROW_COUNT_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count, count(*) = 0 AS is_empty FROM {name}"
    for name in (*LANDED_TABLES, *TARGETS)
)


def hash_collision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the transaction line keys that would collide if hashed without separators."""
    staged_keys, fact_keys = (
        read(spark, data_dir, name).select(*TXN_KEY) for name in ("txn_stg", "txn_fact")
    )
    collisions = integrity.find_concat_collisions(staged_keys.union(fact_keys), TXN_KEY)
    return collisions.withColumnRenamed("key_count", "pair_count")


HASH_COLLISION_AUDIT_SQL = """
    SELECT txn_id, line_no, txn_id::VARCHAR || line_no AS key_text,
        count(*) OVER (PARTITION BY key_text) AS pair_count
    FROM (SELECT txn_id, line_no FROM txn_stg UNION SELECT txn_id, line_no FROM txn_fact)
    WHERE key_text IS NOT NULL QUALIFY pair_count > 1
"""


def staging_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the ledger's columns for nulls, distinct values and skew, to help choose keys."""
    return integrity.profile_columns(read(spark, data_dir, "txn_stg"), TXN_COLUMNS)


STAGING_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, count(*) AS row_count,
        count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
        (SELECT coalesce(max(n), 0)
            FROM (SELECT count({column}) AS n FROM txn_stg GROUP BY {column})) AS top_count
    FROM txn_stg""" for column in TXN_COLUMNS
)


def validation_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly data quality checks, record each in the audit log, and return the results."""
    return run_checks(NIGHTLY_CHECKS, open_warehouse(spark, data_dir), tonight())


_VIOLATION_QUERIES = {
    "source_not_empty": "SELECT 1 WHERE NOT EXISTS (FROM customer_stg)",
    "key_columns_exist": f"""SELECT unnest({_KEYED_TABLES}) EXCEPT
        SELECT table_name FROM information_schema.columns WHERE lower(column_name) = 'c_custkey'""",
    "source_keys_unique": _duplicates_sql("customer_stg", "c_custkey"),
    "active_keys_unique": DUPLICATE_ACTIVE_KEYS_SQL,
    "fact_keys_unique": _duplicates_sql("txn_fact", "txn_id, line_no"),
    "hashes_match": f"""SELECT 1 FROM customer_int ANTI JOIN {sql.ACTIVE_VERSIONS} USING (hash_key)
        UNION ALL SELECT 1 FROM {sql.ACTIVE_VERSIONS} ANTI JOIN customer_int USING (hash_key)""",
    "no_orphans": "FROM txn_fact ANTI JOIN customer_dim2 USING (c_custkey)",
}
VALIDATION_SUITE_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS check_name, count(*) AS failures,
        if(count(*) = 0, 'P', 'F') AS audit_chk_fl FROM ({violation_query})"""
    for name, violation_query in _VIOLATION_QUERIES.items()
)
