"""Jobs that derive columns: hashes, regions, local times and surrogate keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loadstone.functions import hashing, times
from loadstone.functions.columns import exclude_names
from loadstone.functions.regions import nation_region
from loadstone.jobs import sql_parts as sql
from loadstone.jobs.common import (
    CUSTOMER_COLUMNS,
    CUSTOMER_SCD3,
    CUSTOMER_KEY,
    CUSTOMER_VALUES,
    LOAD_TS,
    TXN_KEY,
    read,
)
from loadstone.operators import stamps
from loadstone.operators.keys import get_max_surrogate_key, with_surrogate_key

WAREHOUSE_ZONE = "America/Chicago"


def row_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash all columns of each ledger record, regardless of data type."""
    return stamps.with_row_hash(read(spark, data_dir, "txn_stg")).select(
        "record_id", "hash_key"
    )


_RATE_TEXT = """CASE WHEN isnan(fx_rate) THEN 'NaN'
    WHEN isinf(fx_rate) THEN if(fx_rate > 0, 'Infinity', '-Infinity')
    ELSE fx_rate::VARCHAR::DECIMAL(38, 6)::VARCHAR END"""
_LEDGER_TEXTS = (
    *(
        "record_id",
        "txn_id",
        "line_no",
        "c_custkey",
        "txn_date",
        sql.timestamp_text("txn_ts"),
    ),
    *("amount", "is_reversal", "memo", _RATE_TEXT, "hex(device_tag)"),
    sql.timestamp_text("exported_ts"),
)
ROW_HASH_SQL = (
    f"SELECT record_id, {sql.md5_of(*_LEDGER_TEXTS)} AS hash_key FROM txn_stg"
)


def row_hash_concat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the legacy hash (no separators) used to match rows in older tables during a migration."""
    customers = read(spark, data_dir, "customer_int")
    legacy_hash = hashing.concat_hash(
        customers.schema, exclude_names(customers.columns, stamps.AUDIT_COLUMNS)
    )
    return customers.select("c_custkey", legacy_hash.alias("concat_hash"))


ROW_HASH_CONCAT_SQL = """
    SELECT c_custkey,
        md5(c_custkey || c_name || c_nationkey || c_acctbal || c_mktsegment) AS concat_hash
    FROM customer_int
"""


def key_value_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash each ledger record's key and tracked columns separately for change detection."""
    ledger = read(spark, data_dir, "txn_stg")
    hashed = stamps.with_key_value_hashes(
        ledger, TXN_KEY, ["memo", "amount", "c_custkey"]
    )
    return hashed.select(stamps.VALUE_HASH, stamps.KEY_HASH, "record_id", *TXN_KEY)


KEY_VALUE_HASHES_SQL = f"""
    SELECT {sql.md5_of("memo", "amount", "c_custkey")} AS value_hash_key,
        {sql.md5_of(*TXN_KEY)} AS key_hash_key, record_id, txn_id, line_no
    FROM txn_stg
"""


def value_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash the value columns of each archived customer row so that snapshots can be compared cheaply."""
    snapshots = read(spark, data_dir, "customer_snap")
    hash_column = hashing.row_hash(snapshots.schema, CUSTOMER_VALUES).alias(
        stamps.VALUE_HASH
    )
    return snapshots.select("snapshot_date", "c_custkey", hash_column)


VALUE_HASH_SQL = f"""
    SELECT snapshot_date, c_custkey, {sql.md5_of(*CUSTOMER_VALUES)} AS value_hash_key
    FROM customer_snap
"""


def key_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash the composite key of each transaction line into a single column."""
    facts = read(spark, data_dir, "txn_fact")
    return facts.select(
        *TXN_KEY, hashing.row_hash(facts.schema, TXN_KEY).alias(stamps.KEY_HASH)
    )


KEY_HASH_SQL = (
    f"SELECT txn_id, line_no, {sql.md5_of(*TXN_KEY)} AS key_hash_key FROM txn_fact"
)


def key_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the SCD3 customer dimension to its key hash and tracked columns."""
    customers = read(spark, data_dir, "customer_dim3")
    return stamps.project_on_key_hash(customers, CUSTOMER_KEY, CUSTOMER_SCD3.tracked)


KEY_PROJECTION_SQL = f"""
    SELECT {sql.md5_of("c_custkey")} AS key_hash_key, c_mktsegment, c_nationkey FROM customer_dim3
"""


def integration_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the integration layer's row hash and load timestamp to the customer extract, without writing it."""
    return stamps.stamp(
        read(spark, data_dir, "customer_stg").select(*CUSTOMER_COLUMNS), LOAD_TS
    )


INTEGRATION_STAMP_SQL = f"""
    SELECT {sql.md5_of(*CUSTOMER_COLUMNS)} AS hash_key, {sql.LOAD_TIME} AS etl_recorded_ts,
        {sql.CUSTOMER}
    FROM customer_stg
"""


def region_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each staged customer's nation key to a region."""
    region = nation_region(col("c_nationkey")).alias("region")
    return read(spark, data_dir, "customer_stg").select(
        "stg_row_id", "c_nationkey", region
    )


REGION_BUCKET_SQL = f"""
    SELECT stg_row_id, c_nationkey, {sql.region("c_nationkey")} AS region FROM customer_stg
"""


def to_time_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each ledger record's UTC timestamp to a timestamp and date in the warehouse time zone."""
    local_ts = times.to_time_zone(col("txn_ts"), WAREHOUSE_ZONE)
    return read(spark, data_dir, "txn_stg").select(
        "record_id",
        "txn_ts",
        local_ts.alias("local_ts"),
        local_ts.cast("date").alias("local_date"),
    )


TO_TIME_ZONE_SQL = f"""
    SELECT record_id, txn_ts, timezone('{WAREHOUSE_ZONE}', timezone('UTC', txn_ts)) AS local_ts,
        local_ts::DATE AS local_date
    FROM txn_stg
"""


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive surrogate keys to the customer extract, starting after the dimension's max key."""
    max_sk = get_max_surrogate_key(
        read(spark, data_dir, "customer_dim2"), "customer_sk"
    )
    extract = read(spark, data_dir, "customer_stg").select("stg_row_id", "c_custkey")
    return with_surrogate_key(extract, "customer_sk", ["stg_row_id"], max_sk)


SURROGATE_KEY_SQL = f"""
    SELECT (SELECT coalesce(max(customer_sk), 0) FROM customer_dim2)
            + row_number() OVER (ORDER BY {sql.md5_of("stg_row_id")}) AS customer_sk,
        stg_row_id, c_custkey
    FROM customer_stg
"""
