"""Jobs that build, query, validate and repair customer dimension history."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when, zeroifnull

from loadstone.functions.regions import nation_region
from loadstone.jobs import sql_parts as sql
from loadstone.jobs.common import (
    CUSTOMER_COLUMNS,
    CUSTOMER_KEY,
    CUSTOMER_SCHEMA,
    CUSTOMER_SCD2,
    MONEY_TOTAL_TYPE,
    RUN_DATE,
    VALIDITY_SCHEMA,
    deduplicate_records,
    loaded,
    open_warehouse,
    read,
    tonight,
)
from loadstone.operators import timeline
from loadstone.operators.joins import left_join_lookup
from loadstone.operators.keys import get_max_surrogate_key, get_latest_per_key
from loadstone.operators.lookup import with_version_at
from loadstone.operators.type3 import Type3Dimension
from loadstone.plans.facts import InferMembers, KeyedFactLoad, RekeyFacts
from loadstone.plans.history import (
    KEY_MAP,
    REPAIRS,
    ChangeHistoryLoad,
    CompactHistory,
    RepairHistory,
    Rollback,
    Type2Backfill,
    Type3Backfill,
)
from loadstone.warehouse import Warehouse

HISTORY_START = date(2024, 7, 1)
MONTH_STARTS = [datetime(2024, month, 1) for month in (8, 9, 10, 11)]
LATE_DELIVERY_TS = datetime(2024, 11, 9)
ROLLBACK_CUT_OFF = datetime(2024, 11, 1)
COMPACTION = CompactHistory(
    target="customer_dim2", dimension=CUSTOMER_SCD2, tracked=["c_mktsegment"]
)

_VALIDITY_COLUMNS = ["active_ind", "valid_from_ts", "valid_to_ts"]
_VERSION_WINDOW = "PARTITION BY c_custkey ORDER BY valid_from_ts, customer_sk"
_DEDUPED_SNAPSHOTS = sql.latest_rows(
    "(FROM customer_snap WHERE snapshot_date IS NOT NULL)",
    "c_custkey, snapshot_date",
    "stg_row_id",
)


def scd2_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an SCD2 dimension from archived weekly snapshots, as if each had been loaded in order."""
    warehouse = open_warehouse(spark, data_dir)
    warehouse.table("customer_history").create(
        f"customer_sk bigint, {CUSTOMER_SCHEMA}, {VALIDITY_SCHEMA}, hash_key string",
        "active_ind",
    )
    load = Type2Backfill(
        target="customer_history",
        sources=["customer_snap"],
        dimension=CUSTOMER_SCD2,
        date_column="snapshot_date",
        order=["stg_row_id"],
    )
    return loaded(warehouse, load).drop("hash_key")


SCD2_BACKFILL_SQL = f"""
    WITH extracts AS {_DEDUPED_SNAPSHOTS},
    calendar AS (
        SELECT snapshot_date, row_number() OVER days AS n, lead(snapshot_date) OVER days AS next_date
        FROM (SELECT DISTINCT snapshot_date FROM extracts) WINDOW days AS (ORDER BY snapshot_date)),
    versions AS (
        SELECT {sql.CUSTOMER}, min(snapshot_date)::TIMESTAMP AS valid_from_ts,
            arg_max_null(next_date, n)::TIMESTAMP AS valid_to_ts
        FROM (
            SELECT *, n - row_number() OVER (PARTITION BY {sql.CUSTOMER} ORDER BY n) AS streak
            FROM extracts JOIN calendar USING (snapshot_date))
        GROUP BY {sql.CUSTOMER}, streak)
    SELECT row_number() OVER (ORDER BY valid_from_ts, {sql.md5_of("c_custkey")}) AS customer_sk,
        {sql.CUSTOMER}, if(valid_to_ts IS NULL, 'Y', 'N') AS active_ind, valid_from_ts, valid_to_ts
    FROM versions
"""


def scd3_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an SCD3 dimension from archived weekly snapshots, keeping three previous segments."""
    history_columns = ["segment_prev3", "segment_prev2", "segment_prev1"]
    warehouse = open_warehouse(spark, data_dir)
    warehouse.table("customer_segments").create(
        "c_custkey bigint, c_name string, c_mktsegment string, segment_prev3 string, "
        "segment_prev2 string, segment_prev1 string, update_date date, hash_key string"
    )
    load = Type3Backfill(
        target="customer_segments",
        sources=["customer_snap"],
        dimension=Type3Dimension(CUSTOMER_KEY, {"c_mktsegment": history_columns}),
        date_column="snapshot_date",
        order=["stg_row_id"],
    )
    return loaded(warehouse, load).drop("hash_key")


SCD3_BACKFILL_SQL = f"""
    WITH changes AS (
        FROM {_DEDUPED_SNAPSHOTS}
        QUALIFY lag([c_mktsegment]) OVER (PARTITION BY c_custkey ORDER BY snapshot_date)
            IS DISTINCT FROM [c_mktsegment]),
    members AS (
        SELECT c_custkey, arg_min_null(c_name, snapshot_date) AS c_name,
            list(c_mktsegment ORDER BY snapshot_date DESC) AS segments,
            max(snapshot_date) AS update_date
        FROM changes GROUP BY c_custkey)
    SELECT c_custkey, c_name, segments[1] AS c_mktsegment, segments[4] AS segment_prev3,
        segments[3] AS segment_prev2, segments[2] AS segment_prev1, update_date
    FROM members
"""


def scd2_late_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build SCD2 history from the change feed in event-time order to handle late-arriving changes."""
    warehouse = open_warehouse(spark, data_dir)
    warehouse.table("customer_changes").create(
        f"{CUSTOMER_SCHEMA}, {VALIDITY_SCHEMA}, hash_key string", "active_ind"
    )
    load = ChangeHistoryLoad(
        target="customer_changes",
        sources=["customer_feed"],
        dimension=CUSTOMER_SCD2,
        changed_at="changed_ts",
        order=["change_id"],
    )
    return loaded(warehouse, load).drop("hash_key")


_DEDUPED_CHANGES = sql.latest_rows(
    "(FROM customer_feed WHERE changed_ts IS NOT NULL)",
    "c_custkey, changed_ts",
    "change_id",
)
SCD2_LATE_CHANGES_SQL = f"""
    WITH starts AS (
        FROM {_DEDUPED_CHANGES}
        QUALIFY lag(({sql.CUSTOMER})) OVER (PARTITION BY c_custkey ORDER BY changed_ts)
            IS DISTINCT FROM ({sql.CUSTOMER}))
    SELECT {sql.CUSTOMER}, if(lead(changed_ts) OVER later IS NULL, 'Y', 'N') AS active_ind,
        changed_ts AS valid_from_ts, lead(changed_ts) OVER later AS valid_to_ts
    FROM starts WINDOW later AS (PARTITION BY c_custkey ORDER BY changed_ts)
"""


def scd2_late_changes_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the late-arriving batch into the existing history. ``kept_sk`` is null for new versions."""
    warehouse = open_warehouse(spark, data_dir, "customer_hist")
    max_sk = get_max_surrogate_key(warehouse.read("customer_hist"), "customer_sk")
    load = ChangeHistoryLoad(
        target="customer_hist",
        sources=["customer_log"],
        query=f"SELECT * FROM customer_log WHERE batch_ts = TIMESTAMP_NTZ '{LATE_DELIVERY_TS}'",
        dimension=replace(CUSTOMER_SCD2, hash_column=None),
        changed_at="changed_ts",
        order=["change_id"],
        change_log="customer_log",
    )
    customer_sk = col("customer_sk")
    return loaded(warehouse, load).withColumn(
        "kept_sk", when(customer_sk <= max_sk, customer_sk)
    )


SCD2_LATE_CHANGES_INCREMENTAL_SQL = f"""
    WITH timed AS (FROM customer_log WHERE changed_ts IS NOT NULL),
    delivered AS (FROM timed WHERE batch_ts = '{LATE_DELIVERY_TS}'),
    changes AS (FROM timed t SEMI JOIN delivered d ON {sql.same("t", "d")}),
    starts AS (
        FROM {sql.latest_rows("changes", "c_custkey, changed_ts", "change_id")}
        QUALIFY lag(({sql.CUSTOMER})) OVER (PARTITION BY c_custkey ORDER BY changed_ts)
            IS DISTINCT FROM ({sql.CUSTOMER})),
    versions AS (
        SELECT {sql.CUSTOMER}, if(lead(changed_ts) OVER later IS NULL, 'Y', 'N') AS active_ind,
            changed_ts AS valid_from_ts, lead(changed_ts) OVER later AS valid_to_ts,
            (SELECT min(customer_sk) FROM customer_hist h
                WHERE h.valid_from_ts = s.changed_ts AND {sql.same("h", "s", CUSTOMER_COLUMNS)}) AS kept_sk
        FROM starts s WINDOW later AS (PARTITION BY c_custkey ORDER BY changed_ts))
    SELECT *, customer_sk AS kept_sk FROM customer_hist h ANTI JOIN delivered d ON {sql.same("h", "d")}
    UNION ALL
    SELECT coalesce(kept_sk, (SELECT coalesce(max(customer_sk), 0) FROM customer_hist) + row_number() OVER (
        PARTITION BY kept_sk ORDER BY {sql.md5_of("c_custkey", sql.timestamp_text("valid_from_ts"))})), *
    FROM versions
"""


def scd2_repair_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair validity intervals and active flags after faulty loads, marking fixed versions ``repaired``."""
    warehouse = open_warehouse(spark, data_dir, "customer_dim2")
    repaired_history = loaded(
        warehouse, RepairHistory(target="customer_dim2", dimension=CUSTOMER_SCD2)
    )
    repairs = (
        warehouse.table("customer_dim2").read(REPAIRS).withColumn("repaired", lit(True))
    )
    versions = repaired_history.select("customer_sk", "c_custkey", *_VALIDITY_COLUMNS)
    return versions.join(repairs, "customer_sk", "left").fillna({"repaired": False})


SCD2_REPAIR_HISTORY_SQL = f"""
    WITH mended AS (
        SELECT *, lead(valid_from_ts) OVER ({_VERSION_WINDOW}) AS successor, CASE
            WHEN valid_to_ts < valid_from_ts THEN coalesce(successor, valid_from_ts)
            WHEN valid_to_ts IS NULL OR valid_to_ts > successor THEN successor
            ELSE valid_to_ts END AS new_end, if(new_end IS NULL, 'Y', 'N') AS new_flag
        FROM customer_dim2)
    SELECT customer_sk, c_custkey, new_flag AS active_ind, valid_from_ts, new_end AS valid_to_ts,
        new_flag <> mended.active_ind OR new_end IS DISTINCT FROM mended.valid_to_ts AS repaired
    FROM mended
"""


def scd2_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back this month's loads of the customer dimension so that they can be rerun."""
    load = Rollback(
        target="customer_dim2", dimension=CUSTOMER_SCD2, cut_off=ROLLBACK_CUT_OFF
    )
    return loaded(open_warehouse(spark, data_dir, load.target), load)


SCD2_ROLLBACK_SQL = f"""
    SELECT * REPLACE (
        if(valid_to_ts >= '{ROLLBACK_CUT_OFF}', 'Y', active_ind) AS active_ind,
        if(valid_to_ts >= '{ROLLBACK_CUT_OFF}', NULL, valid_to_ts) AS valid_to_ts)
    FROM customer_dim2 WHERE valid_from_ts < '{ROLLBACK_CUT_OFF}'
"""


def scd2_compact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge contiguous versions with the same segment and count the versions merged into each row."""
    warehouse = open_warehouse(spark, data_dir, "customer_dim2")
    compacted = loaded(warehouse, COMPACTION).select(
        "customer_sk", "c_custkey", "c_mktsegment", *_VALIDITY_COLUMNS
    )
    version_counts = (
        warehouse.table(COMPACTION.target)
        .read(KEY_MAP)
        .groupBy(col(timeline.SURVIVING_KEY).alias("customer_sk"))
        .agg(count("*").alias("version_count"))
    )
    return compacted.join(version_counts, "customer_sk")


_VERSION_CHAIN_CTES = f"""
    WITH marked AS (
        SELECT *, (lag(valid_to_ts) OVER history = valid_from_ts
            AND lag(c_mktsegment) OVER history IS NOT DISTINCT FROM c_mktsegment) IS NOT TRUE AS head
        FROM customer_dim2 WINDOW history AS ({_VERSION_WINDOW})),
    chained AS (
        SELECT *, count_if(head) OVER history AS chain, row_number() OVER history AS n
        FROM marked WINDOW history AS ({_VERSION_WINDOW}))
"""
SCD2_COMPACT_HISTORY_SQL = f"""
    {_VERSION_CHAIN_CTES}
    SELECT arg_min(customer_sk, n) AS customer_sk, c_custkey, c_mktsegment,
        arg_max(active_ind, n) AS active_ind, min(valid_from_ts) AS valid_from_ts,
        arg_max_null(valid_to_ts, n) AS valid_to_ts, count(*) AS version_count
    FROM chained GROUP BY c_custkey, c_mktsegment, chain
"""


def inferred_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert and return an inferred member for each ledger customer missing from the dimension."""
    warehouse = open_warehouse(spark, data_dir, "customer_dim2")
    max_sk = get_max_surrogate_key(warehouse.read("customer_dim2"), "customer_sk")
    load = InferMembers(
        target="customer_dim2",
        sources=["txn_stg"],
        dimension=CUSTOMER_SCD2,
        seen_at="txn_ts",
    )
    inserted = loaded(warehouse, load).filter(col("customer_sk") > max_sk)
    return inserted.select("customer_sk", "c_custkey", *_VALIDITY_COLUMNS)


INFERRED_MEMBERS_SQL = f"""
    SELECT (SELECT coalesce(max(customer_sk), 0) FROM customer_dim2)
            + row_number() OVER (ORDER BY {sql.md5_of("c_custkey")}) AS customer_sk,
        c_custkey, 'Y' AS active_ind, coalesce(min(txn_ts), {sql.LOAD_TIME}) AS valid_from_ts,
        NULL::TIMESTAMP AS valid_to_ts
    FROM txn_stg ANTI JOIN customer_dim2 USING (c_custkey)
    WHERE c_custkey IS NOT NULL GROUP BY c_custkey
"""


def scd2_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a point-in-time snapshot of the customers at the start of each month."""
    versions = read(spark, data_dir, "customer_dim2").drop("hash_key", "active_ind")
    snapshots = timeline.as_of(versions, CUSTOMER_SCD2, MONTH_STARTS)
    return snapshots.select("as_of_ts", "customer_sk", *CUSTOMER_COLUMNS)


SCD2_AS_OF_SQL = f"""
    SELECT as_of_ts, customer_sk, {sql.CUSTOMER}
    FROM generate_series(TIMESTAMP '2024-08-01', TIMESTAMP '2024-11-01', INTERVAL 1 MONTH)
        AS months(as_of_ts)
    JOIN customer_dim2 d ON {sql.valid_at("d", "as_of_ts")}
    QUALIFY row_number() OVER (
        PARTITION BY as_of_ts, c_custkey ORDER BY valid_from_ts DESC, customer_sk DESC) = 1
"""


def scd2_interval_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the overlaps, gaps, inverted intervals and inconsistent active flags in customer history."""
    return timeline.find_interval_issues(
        read(spark, data_dir, "customer_dim2"), CUSTOMER_SCD2
    )


SCD2_INTERVAL_CHECK_SQL = f"""
    WITH placed AS (
        SELECT *, max(coalesce(valid_to_ts, 'infinity')) OVER (
            {_VERSION_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
        FROM customer_dim2)
    FROM (
        SELECT customer_sk, c_custkey, unnest([
            if(valid_from_ts < reach, 'overlap', NULL),
            if(valid_from_ts > reach, 'gap', NULL),
            if(valid_to_ts < valid_from_ts, 'inverted', NULL),
            if(active_ind = 'Y' AND valid_to_ts IS NOT NULL, 'active_with_end', NULL),
            if(active_ind <> 'Y' AND valid_to_ts IS NULL, 'closed_without_end', NULL)]) AS finding
        FROM placed)
    WHERE finding IS NOT NULL
"""


def scd2_daily_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the history into daily version counts and total balances per segment."""
    versions = read(spark, data_dir, "customer_dim2")
    daily_totals = timeline.compute_daily_totals(
        versions, CUSTOMER_SCD2, ["c_mktsegment"], "c_acctbal", HISTORY_START, RUN_DATE
    )
    return daily_totals.withColumn("balance", col("total").cast(MONEY_TOTAL_TYPE)).drop(
        "total"
    )


SCD2_DAILY_BALANCES_SQL = f"""
    SELECT midnight::DATE AS as_of_date, c_mktsegment, count(*) AS version_count,
        coalesce(sum(c_acctbal), 0)::DECIMAL(28, 2) AS balance
    FROM generate_series(TIMESTAMP '{HISTORY_START}', TIMESTAMP '{RUN_DATE}', INTERVAL 1 DAY)
        AS days(midnight)
    JOIN customer_dim2 d ON {sql.valid_at("d", "midnight")}
    GROUP BY ALL
"""


def _load_keyed_records(warehouse: Warehouse) -> DataFrame:
    warehouse.table("txn_keyed").create(
        "record_id bigint, c_custkey bigint, txn_ts timestamp_ntz, customer_sk bigint, c_mktsegment string"
    )
    load = KeyedFactLoad(
        target="txn_keyed",
        sources=["txn_stg"],
        query=lambda ledger: deduplicate_records(ledger, "c_custkey", "txn_ts"),
        versions="customer_dim2",
        dimension=CUSTOMER_SCD2,
        happened_at="txn_ts",
        looked_up=["customer_sk", "c_mktsegment"],
    )
    return loaded(warehouse, load)


def fact_key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each ledger record with the customer's surrogate key and segment as of transaction time."""
    return _load_keyed_records(open_warehouse(spark, data_dir))


FACT_KEY_LOOKUP_SQL = f"""
    SELECT record_id, t.c_custkey, txn_ts, customer_sk, c_mktsegment
    FROM {sql.DISTINCT_RECORDS} t
    LEFT JOIN customer_dim2 d ON d.c_custkey = t.c_custkey AND {sql.valid_at("d", "txn_ts")}
    QUALIFY row_number() OVER (
        PARTITION BY record_id ORDER BY valid_from_ts DESC, customer_sk DESC) = 1
"""


def fact_rekey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ledger facts with surrogate keys, compact the dimension, and rekey to the surviving versions."""
    warehouse = open_warehouse(spark, data_dir, COMPACTION.target)
    _load_keyed_records(warehouse)
    COMPACTION.run(warehouse, tonight())
    return loaded(
        warehouse,
        RekeyFacts(
            target="txn_keyed", versions=COMPACTION.target, column="customer_sk"
        ),
    )


FACT_REKEY_SQL = f"""
    {_VERSION_CHAIN_CTES},
    moves AS (
        SELECT customer_sk, first(customer_sk) OVER (PARTITION BY c_custkey, chain ORDER BY n) AS survivor
        FROM chained)
    SELECT record_id, c_custkey, txn_ts, survivor AS customer_sk, c_mktsegment
    FROM ({FACT_KEY_LOOKUP_SQL}) LEFT JOIN moves USING (customer_sk)
"""


def sales_rekey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the dimension and rekey sales facts to the surviving versions. Unmatched keys are unchanged."""
    warehouse = open_warehouse(spark, data_dir, COMPACTION.target, "sales_fact")
    COMPACTION.run(warehouse, tonight())
    return loaded(
        warehouse,
        RekeyFacts(
            target="sales_fact", versions=COMPACTION.target, column="customer_sk"
        ),
    )


SALES_REKEY_SQL = f"""
    {_VERSION_CHAIN_CTES},
    moves AS (
        SELECT customer_sk, first(customer_sk) OVER (PARTITION BY c_custkey, chain ORDER BY n) AS survivor
        FROM chained)
    SELECT sale_id, coalesce(survivor, customer_sk) AS customer_sk, sale_date, amount
    FROM sales_fact LEFT JOIN moves USING (customer_sk)
"""


def revenue_as_was_as_is(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by the customer's region at the time of sale (as-was) and current region (as-is)."""
    versions = read(spark, data_dir, "customer_dim2")
    facts = read(spark, data_dir, "txn_fact").select("c_custkey", "txn_ts", "amount")
    customer_totals = (
        with_version_at(facts, versions, CUSTOMER_SCD2, "txn_ts", ["c_nationkey"])
        .groupBy("c_custkey", nation_region(col("c_nationkey")).alias("region_then"))
        .agg(count("*").alias("row_count"), F.sum("amount").alias("amount"))
    )
    order_by = CUSTOMER_SCD2.version_order
    latest = get_latest_per_key(
        versions.select("c_custkey", "c_nationkey", *order_by), CUSTOMER_KEY, order_by
    )
    return (
        left_join_lookup(
            customer_totals,
            latest.drop(*order_by),
            CUSTOMER_KEY,
            "now",
            nulls_match=False,
        )
        .groupBy(
            "region_then", nation_region(col("now.c_nationkey")).alias("region_now")
        )
        .agg(
            F.sum("row_count").alias("row_count"),
            zeroifnull(F.sum("amount")).cast(MONEY_TOTAL_TYPE).alias("amount"),
        )
    )


_LATEST_VERSIONS = sql.latest_rows(
    "customer_dim2", "c_custkey", "valid_from_ts", "customer_sk"
)
REVENUE_AS_WAS_AS_IS_SQL = f"""
    WITH sales AS (
        SELECT t.c_custkey, amount, c_nationkey AS nation_then
        FROM (SELECT *, row_number() OVER () AS sale FROM txn_fact) t
        LEFT JOIN customer_dim2 d ON d.c_custkey = t.c_custkey AND {sql.valid_at("d", "txn_ts")}
        QUALIFY row_number() OVER (
            PARTITION BY sale ORDER BY valid_from_ts DESC, customer_sk DESC) = 1)
    SELECT {sql.region("nation_then")} AS region_then, {sql.region("c_nationkey")} AS region_now,
        count(*) AS row_count, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount
    FROM sales LEFT JOIN {_LATEST_VERSIONS} USING (c_custkey)
    GROUP BY ALL
"""
