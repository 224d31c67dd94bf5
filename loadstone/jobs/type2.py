"""Jobs that run SCD Type 2 and Type 6 loads or preview their individual steps."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, when, zeroifnull

from loadstone.context import RunContext
from loadstone.functions.times import timestamp_literal
from loadstone.jobs import sql_parts as sql
from loadstone.jobs.common import (
    CUSTOMER_BUCKETS,
    CUSTOMER_VALUES,
    CUSTOMER_SCD2,
    LOAD_TS,
    TXN_KEY,
    VALIDITY_SCHEMA,
    latest_changes,
    latest_extract,
    loaded,
    open_warehouse,
    read,
    tonight,
)
from loadstone.operators import type2
from loadstone.operators.keys import get_latest_per_key
from loadstone.operators.type2 import ACTION, Dimension
from loadstone.plans.sequences import get_delivery_audit_rows, run_deliveries
from loadstone.plans.type2 import FULL, Type2Load, Type6Load
from loadstone.warehouse import Warehouse

FULL_EXTRACT_LOAD = Type2Load(
    target="customer_dim2",
    sources=["customer_stg"],
    query=latest_extract,
    dimension=CUSTOMER_SCD2,
    strategy=FULL,
)
CHANGE_FEED_LOAD = Type2Load(
    target="customer_dim2",
    sources=["customer_feed"],
    query=latest_changes,
    dimension=CUSTOMER_SCD2,
)

LINE_VALUES = ["c_custkey", "amount", "memo"]
FIRST_EXPORT_END = datetime(2024, 10, 26)
FIRST_LOAD_TS = datetime(2024, 10, 26, 2)

_FULL_LOAD_CTES = sql.build_type2_ctes(sql.LATEST_EXTRACT, full=True)


def _run_customer_load(
    spark: SparkSession, data_dir: str, load: Type2Load
) -> DataFrame:
    buckets = CUSTOMER_BUCKETS if load.sources == CHANGE_FEED_LOAD.sources else None
    return loaded(open_warehouse(spark, data_dir, load.target, buckets=buckets), load)


def scd2_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the full extract, expiring changed and missing customers and inserting new versions."""
    return _run_customer_load(spark, data_dir, FULL_EXTRACT_LOAD)


SCD2_FULL_SQL = f"{_FULL_LOAD_CTES} FROM versions"


def scd2_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the change feed, versioning changed customers without expiring those absent from it."""
    return _run_customer_load(spark, data_dir, CHANGE_FEED_LOAD)


SCD2_DELTA_SQL = f"{sql.build_type2_ctes(sql.LATEST_CHANGES, full=False)} FROM versions"


def scd2_track_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the extract as a delta, tracking changes to all business columns."""
    load = replace(FULL_EXTRACT_LOAD, strategy="DELTA", tracking="ALL")
    return _run_customer_load(spark, data_dir, load)


SCD2_TRACK_ALL_SQL = (
    f"{sql.build_type2_ctes(sql.LATEST_EXTRACT, full=False)} FROM versions"
)


def scd2_track_except(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the full extract, excluding the frequently updated balance from change tracking."""
    load = replace(FULL_EXTRACT_LOAD, tracking="EXCEPT", tracking_columns=["c_acctbal"])
    return _run_customer_load(spark, data_dir, load).drop("hash_key")


SCD2_TRACK_EXCEPT_SQL = f"""
    {sql.build_type2_ctes(sql.LATEST_EXTRACT, ["c_custkey", "c_name", "c_nationkey", "c_mktsegment"], full=True)}
    SELECT * EXCLUDE (hash_key) FROM versions
"""


def scd2_track_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the change feed, tracking changes to segment and nation only."""
    tracked_columns = ["c_mktsegment", "c_nationkey"]
    load = replace(CHANGE_FEED_LOAD, tracking="ONLY", tracking_columns=tracked_columns)
    return _run_customer_load(spark, data_dir, load).drop("hash_key")


SCD2_TRACK_ONLY_SQL = f"""
    {sql.build_type2_ctes(sql.LATEST_CHANGES, ["c_custkey", "c_nationkey", "c_mktsegment"], full=False)}
    SELECT * EXCLUDE (hash_key) FROM versions
"""


def scd6_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the full extract and populate the current and previous segment on every version."""
    load = Type6Load(**vars(FULL_EXTRACT_LOAD), carried=["c_mktsegment"])
    return _run_customer_load(spark, data_dir, load).drop("hash_key")


SCD6_LOAD_SQL = f"""
    {_FULL_LOAD_CTES}
    SELECT * EXCLUDE (hash_key),
        last_value(c_mktsegment) OVER (
            history ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
        ) AS current_c_mktsegment,
        lag(c_mktsegment) OVER history AS previous_c_mktsegment
    FROM versions
    WINDOW history AS (PARTITION BY c_custkey ORDER BY valid_from_ts, customer_sk)
"""


def apply_pending_deliveries(
    warehouse: Warehouse, run_context: RunContext
) -> DataFrame:
    """Apply pending change feed deliveries sequentially. Safe to restart after any interruption.

    Returns audit log metrics for every delivery applied so far: the number of versions inserted,
    expired, and active after that delivery.
    """
    run_deliveries(
        CHANGE_FEED_LOAD, warehouse, run_context, "customer_feed", "batch_ts"
    )
    active_count = (
        warehouse.read(CHANGE_FEED_LOAD.target)
        .filter(CUSTOMER_SCD2.is_active())
        .count()
    )
    latest_first_window = Window.partitionBy("model_name").orderBy(desc("batch_ts"))
    net_change = col("ins_rec_cnts") - col("upd_rec_cnts")
    return get_delivery_audit_rows(CHANGE_FEED_LOAD, warehouse, "batch_ts").select(
        "batch_ts",
        "ins_rec_cnts",
        "upd_rec_cnts",
        (active_count - F.sum(net_change).over(latest_first_window) + net_change).alias(
            "active_after"
        ),
    )


def _get_latest_line_values(export: DataFrame) -> DataFrame:
    lines_df = export.select("record_id", *TXN_KEY, *LINE_VALUES)
    return get_latest_per_key(lines_df, TXN_KEY, ["record_id"]).drop("record_id")


def scd2_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build SCD2 history for transaction lines in two loads: exports before the cutoff, then the rest."""
    warehouse = open_warehouse(spark, data_dir)
    run_context = tonight()
    table = warehouse.table("txn_line_history").create(
        "line_sk bigint, txn_id bigint, line_no int, c_custkey bigint, amount decimal(18,2), "
        f"memo string, {VALIDITY_SCHEMA}",
        sliced_by="active_ind",
    )
    load = Type2Load(
        target="txn_line_history",
        sources=["export"],
        query=_get_latest_line_values,
        dimension=Dimension(TXN_KEY, "line_sk", hash_column=None),
    )
    ledger_df = warehouse.read("txn_stg")
    is_before_cutoff = (
        col("exported_ts") < timestamp_literal(FIRST_EXPORT_END)
    ).eqNullSafe(True)
    first_run_context = replace(
        run_context, run_date="2024-10-25", load_ts=FIRST_LOAD_TS
    )
    load.run(
        warehouse.with_rows("export", ledger_df.filter(is_before_cutoff)),
        first_run_context,
    )
    load.run(
        warehouse.with_rows("export", ledger_df.filter(~is_before_cutoff)), run_context
    )
    return table.read()


SCD2_COMPOSITE_KEY_SQL = f"""
    WITH exports AS (
        SELECT *, if(exported_ts < '{FIRST_EXPORT_END}', TIMESTAMP '{FIRST_LOAD_TS}', {sql.LOAD_TIME})
            AS valid_from_ts
        FROM txn_stg),
    batches AS {sql.latest_rows("exports", "txn_id, line_no, valid_from_ts", "record_id")},
    versions AS (
        SELECT *, lead(valid_from_ts) OVER (PARTITION BY txn_id, line_no ORDER BY valid_from_ts)
            AS valid_to_ts
        FROM batches b
        WHERE NOT EXISTS (
            FROM batches a
            WHERE a.valid_from_ts < b.valid_from_ts
                AND {sql.same("a", "b", [*TXN_KEY, *LINE_VALUES])}))
    SELECT row_number() OVER (ORDER BY valid_from_ts, {sql.md5_of(*TXN_KEY)}) AS line_sk,
        txn_id, line_no, c_custkey, amount, memo, if(valid_to_ts IS NULL, 'Y', 'N') AS active_ind,
        valid_from_ts, valid_to_ts
    FROM versions
"""


def _read_versions_and_extract(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    extract_df = latest_extract(read(spark, data_dir, "customer_stg"))
    return read(spark, data_dir, "customer_dim2"), extract_df


def scd2_change_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each customer's change type and expired and inserted row counts for a full load."""
    versions_df, extract_df = _read_versions_and_extract(spark, data_dir)
    return type2.build_change_plan(
        versions_df, extract_df, CUSTOMER_SCD2, CUSTOMER_VALUES
    )


SCD2_CHANGE_PLAN_SQL = f"""
    {_FULL_LOAD_CTES},
    keys AS (SELECT c_custkey FROM batch UNION SELECT c_custkey FROM {sql.ACTIVE_VERSIONS}),
    counted AS (
        SELECT c_custkey,
            (SELECT count(*) FROM judged j WHERE {sql.same("j", "k")}) AS held,
            (SELECT count(*) FROM {sql.ACTIVE_VERSIONS} a WHERE {sql.same("a", "k")}) AS active,
            (SELECT count(*) FROM batch b WHERE {sql.same("b", "k")}) AS offered,
            (SELECT count(load_action) FROM judged j WHERE {sql.same("j", "k")}) AS rows_closed,
            (SELECT count(*) FROM added a WHERE {sql.same("a", "k")}) AS rows_inserted
        FROM keys k)
    SELECT c_custkey,
        CASE WHEN held = 0 THEN 'new' WHEN active = 0 THEN 'returning'
            WHEN offered = 0 THEN 'missing' WHEN rows_closed > 0 THEN 'changed'
            ELSE 'unchanged' END AS action,
        rows_closed, rows_inserted
    FROM counted
"""


def _get_versions_to_expire(
    spark: SparkSession, data_dir: str, action: str
) -> DataFrame:
    versions_df, extract_df = _read_versions_and_extract(spark, data_dir)
    classified_df = type2.close_versions(
        versions_df,
        extract_df,
        CUSTOMER_SCD2,
        CUSTOMER_VALUES,
        LOAD_TS,
        close_missing=True,
    )
    return classified_df.filter(col(ACTION) == action).drop(ACTION)


def scd2_expire_changed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the versions that would be expired because their values changed in the extract."""
    return _get_versions_to_expire(spark, data_dir, type2.UPDATED)


SCD2_EXPIRE_CHANGED_SQL = f"""
    {_FULL_LOAD_CTES}
    FROM kept SEMI JOIN (FROM judged WHERE load_action = 'updated') USING (customer_sk)
"""


def scd2_expire_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the versions that would be expired because the customer is missing from the extract."""
    return _get_versions_to_expire(spark, data_dir, type2.DELETED)


SCD2_EXPIRE_MISSING_SQL = f"""
    {_FULL_LOAD_CTES}
    FROM kept SEMI JOIN (FROM judged WHERE load_action = 'deleted') USING (customer_sk)
"""


def scd2_insert_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the versions that would be inserted for new, changed and returning customers."""
    versions_df, extract_df = _read_versions_and_extract(spark, data_dir)
    merged_df = type2.apply_batch(versions_df, extract_df, CUSTOMER_SCD2, LOAD_TS)
    return merged_df.filter(col(ACTION) == type2.INSERTED).drop(ACTION)


SCD2_INSERT_VERSIONS_SQL = f"{_FULL_LOAD_CTES} FROM added"


def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the inserted, updated and deleted row counts for a full load."""

    def sum_expired_rows(action: str):
        return zeroifnull(F.sum(when(col("action") == action, col("rows_closed"))))

    return scd2_change_plan(spark, data_dir).agg(
        zeroifnull(F.sum("rows_inserted")).alias("ins_rec_cnts"),
        sum_expired_rows("changed").alias("upd_rec_cnts"),
        sum_expired_rows("missing").alias("del_rec_cnts"),
    )


LOAD_COUNTS_SQL = f"""
    {_FULL_LOAD_CTES}
    SELECT (SELECT count(*) FROM added) AS ins_rec_cnts,
        count(*) FILTER (load_action = 'updated') AS upd_rec_cnts,
        count(*) FILTER (load_action = 'deleted') AS del_rec_cnts
    FROM judged
"""
