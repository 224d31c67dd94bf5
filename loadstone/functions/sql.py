"""Scalar functions for SQL models."""

from __future__ import annotations

from zoneinfo import ZoneInfo

from pyspark.sql import SparkSession

from loadstone.functions.regions import NATION_REGIONS, UNKNOWN_REGION


def register_sql_functions(spark: SparkSession, time_zone: str = "UTC") -> None:
    """Define ``nation_region(code)`` and ``warehouse_time(utc_ts)`` in the session.

    They are SQL functions, which Spark inlines into a query like any built-in expression.
    """
    when_clauses = " ".join(
        f"WHEN code BETWEEN {low} AND {high} THEN '{label}'"
        for low, high, label in NATION_REGIONS
    )
    definitions = {
        "nation_region(code BIGINT)": f"CASE {when_clauses} ELSE '{UNKNOWN_REGION}' END",
        "warehouse_time(utc_ts TIMESTAMP_NTZ)": (
            f"convert_timezone('UTC', '{ZoneInfo(time_zone).key}', utc_ts)"
        ),
    }
    for signature, body in definitions.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")
