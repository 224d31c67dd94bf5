"""Jobs that report failures, pending runs and anomalies from the audit log."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loadstone.functions.times import date_literal
from loadstone.jobs.common import AUDIT_TABLE, read
from loadstone.operators import audit_reports

FIRST_DUE = date(2024, 10, 1)
LAST_DUE = date(2024, 11, 7)
FORECAST_FROM = date(2024, 11, 1)

_COMPLETED_PREDICATE = (
    "model_status = 'SUCCESS' AND audit_chk_desc = 'ALL CONTROLS PASSED'"
)


def audit_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each model's runs, aborted runs, affected row counts and most frequent failure."""
    return audit_reports.summarize_runs(read(spark, data_dir, AUDIT_TABLE))


AUDIT_RUN_SUMMARY_SQL = """
    SELECT model_name, count(DISTINCT invocation_id) AS run_count,
        count(DISTINCT invocation_id) FILTER (model_status = 'ABORTED') AS aborted_runs,
        coalesce(sum(ins_rec_cnts) FILTER (model_status = 'SUCCESS'), 0)::BIGINT AS inserted,
        coalesce(sum(upd_rec_cnts) FILTER (model_status = 'SUCCESS'), 0)::BIGINT AS updated,
        coalesce(sum(del_rec_cnts) FILTER (model_status = 'SUCCESS'), 0)::BIGINT AS deleted,
        (SELECT audit_chk_desc FROM etl_audit f
            WHERE f.model_name = a.model_name AND model_status = 'ABORTED'
                AND audit_chk_desc IS NOT NULL
            GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS top_failure
    FROM etl_audit a GROUP BY model_name
"""


def audit_pending_reruns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the models and business dates that still have to be run or rerun."""
    return audit_reports.find_pending_runs(
        read(spark, data_dir, AUDIT_TABLE), FIRST_DUE, LAST_DUE
    )


AUDIT_PENDING_RERUNS_SQL = f"""
    WITH due AS (
        SELECT model_name,
            unnest(generate_series(DATE '{FIRST_DUE}', DATE '{LAST_DUE}', INTERVAL 1 DAY))::DATE
                AS etl_run_dt
        FROM (SELECT DISTINCT model_name FROM etl_audit)),
    done AS (
        FROM etl_audit s
        WHERE {_COMPLETED_PREDICATE} AND NOT EXISTS (
            FROM etl_audit a
            WHERE a.model_name = s.model_name AND a.etl_run_dt = s.etl_run_dt
                AND a.model_status = 'ABORTED'
                AND a.model_exec_start_time >= s.model_exec_start_time))
    SELECT model_name, etl_run_dt,
        CASE WHEN count(audit_sk) = 0 THEN 'not_run'
            WHEN bool_or(model_status = 'ABORTED') THEN 'aborted' ELSE 'unfinished' END AS reason,
        count(DISTINCT invocation_id) AS attempts
    FROM (FROM due ANTI JOIN done USING (model_name, etl_run_dt))
    LEFT JOIN etl_audit USING (model_name, etl_run_dt)
    GROUP BY model_name, etl_run_dt
"""


def audit_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag successful loads whose inserted row count is far above or below the rolling median."""
    return audit_reports.find_volume_anomalies(read(spark, data_dir, AUDIT_TABLE))


AUDIT_VOLUME_ANOMALIES_SQL = f"""
    SELECT audit_sk, model_name, etl_run_dt, ins_rec_cnts,
        median(ins_rec_cnts::DOUBLE) OVER recent AS baseline
    FROM etl_audit WHERE {_COMPLETED_PREDICATE} AND ins_rec_cnts IS NOT NULL
    WINDOW recent AS (
        PARTITION BY model_name ORDER BY etl_run_dt
        RANGE BETWEEN INTERVAL 14 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
    QUALIFY count(*) OVER recent >= 5 AND ins_rec_cnts NOT BETWEEN baseline / 4 AND baseline * 4
"""


def audit_runtime_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the runtime of this month's loads from their row volume, training only on earlier runs."""
    runs = audit_reports.get_timed_runs(read(spark, data_dir, AUDIT_TABLE))
    is_training_run = col("etl_run_dt") < date_literal(FORECAST_FROM)
    forecast = audit_reports.forecast_seconds(
        runs.filter(is_training_run), runs.filter(~is_training_run)
    )
    return forecast.select(
        "audit_sk", "model_name", "etl_run_dt", "actual_seconds", "predicted_seconds"
    )
