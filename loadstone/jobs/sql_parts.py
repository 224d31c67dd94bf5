"""Shared DuckDB SQL fragments for building the jobs' reference queries."""

from __future__ import annotations

from collections.abc import Sequence

from loadstone.jobs.common import CUSTOMER_COLUMNS, LOAD_TS, RUN_DATE, TXN_COLUMNS

CUSTOMER = ", ".join(CUSTOMER_COLUMNS)
TXN = ", ".join(TXN_COLUMNS)
LOAD_TIME = f"TIMESTAMP '{LOAD_TS}'"
BUSINESS_DATE = f"DATE '{RUN_DATE}'"

ACTIVE_VERSIONS = "(SELECT * FROM customer_dim2 WHERE active_ind = 'Y')"
DISTINCT_RECORDS = "(SELECT DISTINCT ON (record_id) * FROM txn_stg)"


def latest_rows(table: str, keys: str, *order_columns: str) -> str:
    """Build a subquery that selects the latest row for each key."""
    order_by = ", ".join(f"{column} DESC NULLS LAST" for column in order_columns)
    row_number = f"row_number() OVER (PARTITION BY {keys} ORDER BY {order_by})"
    return f"(SELECT * FROM {table} QUALIFY {row_number} = 1)"


LATEST_EXTRACT = latest_rows("customer_stg", "c_custkey", "stg_row_id")
LATEST_CHANGES = latest_rows("customer_feed", "c_custkey", "changed_ts", "change_id")


def md5_of(*expressions: str) -> str:
    """Build an MD5 row hash expression. Each input must cast to its canonical string form."""
    encoded = [
        f"coalesce(length({expr}::VARCHAR) || ':' || {expr}::VARCHAR, 'N')"
        for expr in expressions
    ]
    return f"md5(concat_ws('|', {', '.join(encoded)}))"


def timestamp_text(column: str) -> str:
    """Build an expression that formats a timestamp as its canonical string."""
    return f"strftime({column}, '%Y-%m-%d %H:%M:%S.%f')"


def same(left: str, right: str, columns: Sequence[str] = ("c_custkey",)) -> str:
    """Build a null-safe equality predicate on the given columns of two table aliases."""
    return (
        "("
        + " AND ".join(f"{left}.{c} IS NOT DISTINCT FROM {right}.{c}" for c in columns)
        + ")"
    )


def region(code: str) -> str:
    """Build a CASE expression that maps a nation code to its sales region."""
    return f"""CASE WHEN {code} < 0 THEN 'UNKNOWN' WHEN {code} < 8 THEN 'NORTH AMERICA'
        WHEN {code} < 14 THEN 'SOUTH AMERICA' WHEN {code} < 19 THEN 'ASIA'
        WHEN {code} < 22 THEN 'EUROPE' WHEN {code} < 26 THEN 'ASIA PACFIC' ELSE 'UNKNOWN' END"""


def valid_at(alias: str, as_of_ts: str) -> str:
    """Build a predicate that checks whether a timestamp is within a version's validity interval."""
    valid_to = f"coalesce({alias}.valid_to_ts, 'infinity')"
    return f"({alias}.valid_from_ts <= {as_of_ts} AND {as_of_ts} < {valid_to})"


def build_type2_ctes(
    source: str, compare_columns: Sequence[str] = CUSTOMER_COLUMNS, *, full: bool
) -> str:
    """Build the ``WITH`` clause for an SCD2 customer load, including ``judged``, ``added`` and ``versions``."""
    return f"""
    WITH batch AS (SELECT {CUSTOMER} FROM {source}),
    judged AS (
        SELECT *, CASE
            WHEN active_ind <> 'Y' THEN NULL
            WHEN EXISTS (FROM batch b WHERE {same("b", "d", compare_columns)}) THEN NULL
            WHEN EXISTS (FROM batch b WHERE {same("b", "d")}) THEN 'updated'
            WHEN {full} THEN 'deleted' END AS load_action
        FROM customer_dim2 d),
    kept AS (
        SELECT customer_sk, {CUSTOMER}, if(load_action IS NULL, active_ind, 'N') AS active_ind,
            valid_from_ts, if(load_action IS NULL, valid_to_ts, {LOAD_TIME}) AS valid_to_ts, hash_key
        FROM judged),
    added AS (
        SELECT (SELECT coalesce(max(customer_sk), 0) FROM customer_dim2)
                + row_number() OVER (ORDER BY {md5_of("c_custkey")}) AS customer_sk,
            {CUSTOMER}, 'Y' AS active_ind, {LOAD_TIME} AS valid_from_ts,
            NULL::TIMESTAMP AS valid_to_ts, {md5_of(*CUSTOMER_COLUMNS)} AS hash_key
        FROM batch b
        WHERE NOT EXISTS (FROM kept k WHERE k.active_ind = 'Y' AND {same("k", "b")})),
    versions AS (FROM kept UNION ALL FROM added)
    """
