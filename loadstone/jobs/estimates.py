"""Jobs that profile the data with cheap approximations to help choose a load strategy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, when

from loadstone.functions.columns import all_not_null
from loadstone.functions.times import seconds_between
from loadstone.jobs.common import CUSTOMER_COLUMNS, CUSTOMER_KEY, TXN_KEY, read
from loadstone.operators import estimates


def approx_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of ledger lines and customers, per business date and overall."""
    key_sets = {"key_estimate": TXN_KEY, "customer_estimate": CUSTOMER_KEY}
    counts_df = estimates.estimate_distinct_counts(
        read(spark, data_dir, "txn_stg"), "txn_date", key_sets
    )
    level = when(col("is_total"), "all").otherwise("date")
    return counts_df.select(level.alias("level"), "txn_date", "row_count", *key_sets)


def approx_change_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the overlap between consecutive snapshots, to choose an incremental or a full load."""
    column_sets = {"key_overlap": CUSTOMER_KEY, "row_overlap": CUSTOMER_COLUMNS}
    snapshots_df = read(spark, data_dir, "customer_snap")
    return estimates.estimate_successive_overlap(
        snapshots_df, "snapshot_date", column_sets
    )


def approx_export_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate export lag percentiles in seconds, to choose a lookback window for reloads."""
    ledger_df = read(spark, data_dir, "txn_stg").filter(
        all_not_null(["txn_date", "txn_ts", "exported_ts"])
    )
    lag_seconds = floor(seconds_between(col("txn_ts"), col("exported_ts"))).cast(
        "bigint"
    )
    quantiles = {"lag_p50": 0.5, "lag_p95": 0.95, "lag_p99": 0.99}
    return estimates.estimate_quantiles(ledger_df, "txn_date", lag_seconds, quantiles)


def approx_orphan_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen transactions for orphan customer keys, comparing keys rather than rows."""
    fact_df = read(spark, data_dir, "txn_fact")
    customer_df = read(spark, data_dir, "customer_dim1")
    return estimates.find_orphan_keys(fact_df, customer_df, CUSTOMER_KEY)
