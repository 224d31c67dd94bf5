"""Streaming jobs that incrementally update tables from the ledger and the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when, zeroifnull

from loadstone.functions.times import hour_start, seconds_between
from loadstone.jobs import sql_parts as sql
from loadstone.jobs.common import (
    CHANGE_ORDER,
    CUSTOMER_BUCKETS,
    CUSTOMER_COLUMNS,
    CUSTOMER_KEY,
    CUSTOMER_SCHEMA,
    CUSTOMER_SCD2,
    MONEY_TOTAL_TYPE,
    TXN_SCHEMA,
    open_warehouse,
    table_path,
    tonight,
)
from loadstone.jobs.type2 import CHANGE_FEED_LOAD
from loadstone.operators.integrity import orphans
from loadstone.streaming.feeds import StreamingSource, read_parquet_stream
from loadstone.streaming.loads import (
    IdempotentAppend,
    LatestChangeUpsert,
    IncrementalAggregate,
)
from loadstone.warehouse import Warehouse

LEDGER_SCHEMA = f"record_id bigint, {TXN_SCHEMA}, fx_rate double, device_tag binary, exported_ts timestamp_ntz"
FEED_SCHEMA = f"change_id bigint, batch_ts timestamp_ntz, changed_ts timestamp_ntz, {CUSTOMER_SCHEMA}"

RECORD_COLUMNS = ["record_id", "txn_id", "line_no", "c_custkey", "txn_date", "amount"]
RECORDS_SCHEMA = (
    "hash_key string, record_id bigint, txn_id bigint, line_no int, c_custkey bigint, "
    "txn_date date, amount decimal(18,2)"
)
ORPHANS_SCHEMA = "c_custkey bigint, row_count bigint, first_exported timestamp_ntz, last_exported timestamp_ntz"
TOTALS_SCHEMA = f"hour_start timestamp_ntz, record_count bigint, amount {MONEY_TOTAL_TYPE}, late_count bigint"

LATE_AFTER_SECONDS = 24 * 60 * 60


def _aggregate_orphan_keys(ledger: DataFrame, versions: DataFrame) -> DataFrame:
    """Summarize orphan customer keys, aggregating to one row per key before the join to avoid skew."""
    key_stats_df = ledger.groupBy(*CUSTOMER_KEY).agg(
        count("*").alias("row_count"),
        F.min("exported_ts").alias("first_exported"),
        F.max("exported_ts").alias("last_exported"),
    )
    return orphans(
        key_stats_df, versions.filter(CUSTOMER_SCD2.is_active()), CUSTOMER_KEY
    )


def _get_hourly_increments(ledger: DataFrame) -> DataFrame:
    is_late = seconds_between(col("txn_ts"), col("exported_ts")) > LATE_AFTER_SECONDS
    return ledger.filter("txn_ts IS NOT NULL").select(
        "record_id",
        hour_start(col("txn_ts")).alias("hour_start"),
        lit(1).alias("record_count"),
        zeroifnull("amount").alias("amount"),
        when(is_late, 1).otherwise(0).alias("late_count"),
    )


RECORDS_LOAD = IdempotentAppend(
    target="txn_records", sources=["txn_stg"], record_id="record_id"
)
CURRENT_CUSTOMERS_LOAD = LatestChangeUpsert(
    target="customer_dim1",
    sources=["customer_feed"],
    keys=CUSTOMER_KEY,
    order=CHANGE_ORDER,
)
ORPHANS_LOAD = IncrementalAggregate(
    target="orphan_keys",
    sources=["txn_stg", "customer_dim2"],
    query=_aggregate_orphan_keys,
    groups=CUSTOMER_KEY,
    measures={"row_count": "sum", "first_exported": "min", "last_exported": "max"},
)
TOTALS_LOAD = IncrementalAggregate(
    target="control_totals",
    sources=["txn_stg"],
    query=_get_hourly_increments,
    groups=["hour_start"],
    measures={"record_count": "sum", "amount": "sum", "late_count": "sum"},
    record_id="record_id",
)


def _read_ledger_stream(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_parquet_stream(
        spark, table_path(data_dir, "txn_stg"), LEDGER_SCHEMA
    ).select(*columns)


def _run_and_read_target(warehouse: Warehouse, source: StreamingSource) -> DataFrame:
    source.catch_up(warehouse, tonight)
    return warehouse.read(source.load.target)


def stream_to_integration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each ledger record and its row hash exactly once, deduplicating on record ID."""
    warehouse = open_warehouse(spark, data_dir)
    warehouse.table(RECORDS_LOAD.target).create(RECORDS_SCHEMA)
    return _run_and_read_target(
        warehouse,
        StreamingSource(
            _read_ledger_stream(spark, data_dir, *RECORD_COLUMNS), RECORDS_LOAD
        ),
    )


STREAM_TO_INTEGRATION_SQL = f"""
    SELECT {sql.md5_of(*RECORD_COLUMNS)} AS hash_key, {", ".join(RECORD_COLUMNS)}
    FROM {sql.DISTINCT_RECORDS}
"""


def stream_scd1_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert into the SCD1 customer dimension. Late-arriving changes never overwrite newer ones."""
    warehouse = open_warehouse(
        spark, data_dir, CURRENT_CUSTOMERS_LOAD.target, buckets=CUSTOMER_BUCKETS
    )
    changes_df = read_parquet_stream(
        spark, table_path(data_dir, "customer_feed"), FEED_SCHEMA
    )
    return _run_and_read_target(
        warehouse, StreamingSource(changes_df, CURRENT_CUSTOMERS_LOAD)
    )


STREAM_SCD1_UPSERT_SQL = f"""
    FROM customer_dim1 ANTI JOIN customer_feed USING (c_custkey)
    UNION ALL SELECT {sql.CUSTOMER} FROM {sql.LATEST_CHANGES} WHERE c_custkey IS NOT NULL
"""


def stream_scd2_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each change feed delivery to the SCD2 customer dimension, effective at its ``batch_ts``.

    A delivery can be spread across any of the files, so each micro-batch reads all available files.
    """
    warehouse = open_warehouse(
        spark, data_dir, CHANGE_FEED_LOAD.target, buckets=CUSTOMER_BUCKETS
    )
    path = table_path(data_dir, "customer_feed")
    changes_df = read_parquet_stream(spark, path, FEED_SCHEMA, max_batch_bytes=None)
    source = StreamingSource(changes_df, CHANGE_FEED_LOAD, delivered_at="batch_ts")
    return _run_and_read_target(warehouse, source).drop("hash_key")


_LATEST_PER_DELIVERY = sql.latest_rows(
    "customer_feed", "c_custkey, batch_ts", *CHANGE_ORDER
)
_FIRST_CHANGE = f"""SELECT min(d.batch_ts) FROM delivered d
    WHERE {sql.same("d", "v")} AND NOT {sql.same("d", "v", CUSTOMER_COLUMNS)}"""
STREAM_SCD2_DELTA_SQL = f"""
    WITH delivered AS (
        SELECT *, lag(({sql.CUSTOMER})) OVER (PARTITION BY c_custkey ORDER BY batch_ts) AS earlier
        FROM {_LATEST_PER_DELIVERY}),
    versions AS (
        SELECT * EXCLUDE (hash_key), if(active_ind = 'Y', ({_FIRST_CHANGE}), NULL) AS closed_at
        FROM customer_dim2 v
        UNION ALL
        SELECT (SELECT coalesce(max(customer_sk), 0) FROM customer_dim2)
                + row_number() OVER (ORDER BY batch_ts, {sql.md5_of("c_custkey")}),
            {sql.CUSTOMER}, 'Y', batch_ts, NULL, ({_FIRST_CHANGE} AND d.batch_ts > v.batch_ts)
        FROM delivered v
        WHERE if(earlier IS NULL,
            NOT EXISTS (FROM {sql.ACTIVE_VERSIONS} a WHERE {sql.same("a", "v", CUSTOMER_COLUMNS)}),
            earlier IS DISTINCT FROM ({sql.CUSTOMER})))
    SELECT customer_sk, {sql.CUSTOMER}, if(closed_at IS NULL, active_ind, 'N') AS active_ind,
        valid_from_ts, coalesce(closed_at, valid_to_ts) AS valid_to_ts
    FROM versions
"""


def stream_orphan_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track customer keys in incoming transactions that have no matching active customer."""
    warehouse = open_warehouse(spark, data_dir)
    warehouse.table(ORPHANS_LOAD.target).create(ORPHANS_SCHEMA)
    return _run_and_read_target(
        warehouse,
        StreamingSource(
            _read_ledger_stream(spark, data_dir, "c_custkey", "exported_ts"),
            ORPHANS_LOAD,
        ),
    )


STREAM_ORPHAN_CHECK_SQL = f"""
    SELECT c_custkey, count(*) AS row_count, min(exported_ts) AS first_exported,
        max(exported_ts) AS last_exported
    FROM txn_stg ANTI JOIN {sql.ACTIVE_VERSIONS} USING (c_custkey) GROUP BY c_custkey
"""


def stream_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly control totals for source reconciliation, updating them as late records arrive."""
    warehouse = open_warehouse(spark, data_dir)
    warehouse.table(TOTALS_LOAD.target).create(TOTALS_SCHEMA)
    ledger_df = _read_ledger_stream(
        spark, data_dir, "record_id", "txn_ts", "exported_ts", "amount"
    )
    return _run_and_read_target(warehouse, StreamingSource(ledger_df, TOTALS_LOAD))


STREAM_CONTROL_TOTALS_SQL = f"""
    SELECT date_trunc('hour', txn_ts) AS hour_start, count(*) AS record_count,
        coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount,
        count(*) FILTER (exported_ts > txn_ts + INTERVAL 24 HOURS) AS late_count
    FROM {sql.DISTINCT_RECORDS} WHERE txn_ts IS NOT NULL GROUP BY 1
"""
