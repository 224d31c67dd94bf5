"""Load health reports built from the audit log."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count_distinct,
    count_if,
    date_add,
    explode,
    expr,
    greatest,
    least,
    lit,
    min_by,
    percentile_approx,
    sequence,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from loadstone.audit import ABORTED, ALL_PASSED, SUCCESS
from loadstone.functions.times import date_literal, seconds_between
from loadstone.operators.joins import left_join_lookup
from loadstone.operators.running import KeyedScan, sum_before, sum_of_key
from loadstone.operators.type1 import in_date_range

COUNT_COLUMNS = {
    "inserted": "ins_rec_cnts",
    "updated": "upd_rec_cnts",
    "deleted": "del_rec_cnts",
}

_MODEL_DAY_KEYS = ["model_name", "etl_run_dt"]
_MIN_RUNS_FOR_RATE = 4


def _is_completed() -> Column:
    """Return whether a row records the completion of a successful run rather than an individual check."""
    return (col("model_status") == SUCCESS) & (col("audit_chk_desc") == ALL_PASSED)


def _is_aborted() -> Column:
    return col("model_status") == ABORTED


def summarize_runs(audit_log: DataFrame) -> DataFrame:
    """Return each model's run count, aborted runs, rows affected by successful runs and most frequent failure."""
    succeeded = col("model_status") == SUCCESS
    runs = audit_log.groupBy("model_name", "invocation_id").agg(
        bool_or(_is_aborted()).alias("aborted"),
        *[
            F.sum(when(succeeded, col(column))).alias(name)
            for name, column in COUNT_COLUMNS.items()
        ],
    )
    model_totals = runs.groupBy("model_name").agg(
        F.count("*").alias("run_count"),
        count_if("aborted").alias("aborted_runs"),
        *[zeroifnull(F.sum(name)).alias(name) for name in COUNT_COLUMNS],
    )
    failures = audit_log.filter(_is_aborted() & col("audit_chk_desc").isNotNull())
    most_frequent = min_by("audit_chk_desc", struct(-col("count"), "audit_chk_desc"))
    failure_counts = failures.groupBy("model_name", "audit_chk_desc").count()
    top_failures = failure_counts.groupBy("model_name").agg(
        most_frequent.alias("top_failure")
    )
    return model_totals.join(top_failures, "model_name", "left")


def find_pending_runs(
    audit_log: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return the models and business dates in a range that have no completed run after their last abort, if any.

    ``reason`` is 'not_run', 'aborted' or 'unfinished', and ``attempts`` counts the invocations.
    """
    start_time = col("model_exec_start_time")
    logged_runs = (
        audit_log.filter(in_date_range("etl_run_dt", start_date, end_date))
        .groupBy(*_MODEL_DAY_KEYS)
        .agg(
            F.max(when(_is_completed(), start_time)).alias("completed"),
            F.max(when(_is_aborted(), start_time)).alias("aborted"),
            count_distinct("invocation_id").alias("attempts"),
        )
    )
    date_spine = explode(sequence(date_literal(start_date), date_literal(end_date)))
    expected_runs = (
        audit_log.select("model_name").distinct().withColumn("etl_run_dt", date_spine)
    )
    reason = (
        when(col("attempts").isNull(), "not_run")
        .when(col("aborted").isNotNull(), "aborted")
        .otherwise("unfinished")
    )
    return (
        expected_runs.join(logged_runs, _MODEL_DAY_KEYS, "left")
        .filter("completed IS NULL OR completed <= aborted")
        .select(
            *_MODEL_DAY_KEYS,
            reason.alias("reason"),
            zeroifnull("attempts").alias("attempts"),
        )
    )


def find_volume_anomalies(
    audit_log: DataFrame, days: int = 14, min_runs: int = 5, factor: float = 4
) -> DataFrame:
    """Return completed runs whose insert count is above ``baseline * factor`` or below ``baseline / factor``.

    The ``baseline`` is the exact median insert count of the model's completed runs in the preceding
    ``days`` days. At least ``min_runs`` such runs are required.
    """
    volume = col("ins_rec_cnts")
    runs = audit_log.filter(_is_completed() & volume.isNotNull())
    baselines = _compute_rolling_medians(runs, days)
    baseline = col("_usual.median")
    return (
        left_join_lookup(
            runs,
            baselines.filter(col("size") >= min_runs),
            _MODEL_DAY_KEYS,
            "_usual",
            nulls_match=False,
        )
        .filter((volume > baseline * factor) | (volume < baseline / factor))
        .select("audit_sk", *_MODEL_DAY_KEYS, volume, baseline.alias("baseline"))
    )


def _compute_rolling_medians(runs: DataFrame, days: int) -> DataFrame:
    """Compute the rolling ``median`` volume and sample ``size`` per model and day, without collecting a list.

    The median is the average of the values that have at most half of the sample on either side.
    """
    baseline_dates = sequence(date_add("etl_run_dt", 1), date_add("etl_run_dt", days))
    recent_runs = runs.select(
        "model_name", "ins_rec_cnts", explode(baseline_dates).alias("etl_run_dt")
    )
    frequencies = recent_runs.groupBy(*_MODEL_DAY_KEYS, "ins_rec_cnts").count()
    count = col("count")
    ranked = KeyedScan.sized_for(recent_runs, _MODEL_DAY_KEYS).add(
        frequencies, ["ins_rec_cnts"], below=sum_before(count), size=sum_of_key(count)
    )
    n_below = zeroifnull("below")
    size = col("size")
    median_rows = ranked.filter(2 * greatest(n_below, size - n_below - count) <= size)
    return median_rows.groupBy(*_MODEL_DAY_KEYS).agg(
        avg("ins_rec_cnts").alias("median"), F.max(size).alias("size")
    )


def get_timed_runs(audit_log: DataFrame) -> DataFrame:
    """Return completed runs with a non-null ``volume`` of affected rows and positive ``actual_seconds``."""
    volume = sum(F.abs(col(column).cast("double")) for column in COUNT_COLUMNS.values())
    seconds = seconds_between(col("model_exec_start_time"), col("model_exec_end_time"))
    with_metrics = audit_log.withColumns(
        {"volume": volume, "actual_seconds": seconds.cast("double")}
    )
    return with_metrics.filter(
        _is_completed() & expr("volume IS NOT NULL AND actual_seconds > 0")
    )


def forecast_seconds(history: DataFrame, planned_runs: DataFrame) -> DataFrame:
    """Add ``predicted_seconds`` to planned runs, based on their ``model_name`` and ``volume``.

    A fixed overhead and a per-row cost are fitted for each model from ``history``, the output of
    ``get_timed_runs``. A model without history falls back to the median coefficients of the other models,
    or to one second if there is no history at all.
    """
    costs = _fit_cost_model(history)
    medians = costs.agg(
        percentile_approx("overhead", 0.5), percentile_approx("rate", 0.5)
    ).first()
    overhead = coalesce("_cost.overhead", lit(medians[0] or 1.0))
    rate = coalesce("_cost.rate", lit(medians[1] or 0.0))
    with_costs = left_join_lookup(
        planned_runs, costs, ["model_name"], "_cost", nulls_match=True
    )
    return with_costs.withColumn(
        "predicted_seconds", overhead + rate * col("volume")
    ).drop("_cost")


def _fit_cost_model(history: DataFrame) -> DataFrame:
    """Fit a positive ``overhead`` and a non-negative ``rate`` per model by weighted least squares.

    Weighting by the inverse square of the duration minimises relative error, which keeps a stalled
    run or a spike in volume from dominating. The fit needs only sums, so it supports partial aggregation.
    """
    volume = col("volume")
    seconds = col("actual_seconds")

    def weighted_mean(value: Column) -> Column:
        return F.sum(value / seconds**2) / F.sum(1 / seconds**2)

    variance = weighted_mean(volume * volume) - weighted_mean(volume) ** 2
    slope = try_divide(
        weighted_mean(volume * seconds)
        - weighted_mean(volume) * weighted_mean(seconds),
        variance,
    )
    has_enough_data = (F.count("*") >= _MIN_RUNS_FOR_RATE) & (
        F.max(volume) > F.min(volume)
    )
    # Cap the slope so that the overhead (intercept) is at least 1% of the weighted mean duration.
    max_slope = try_divide(0.99 * weighted_mean(seconds), weighted_mean(volume))
    rate = when(has_enough_data & (slope > 0), least(slope, max_slope)).otherwise(0.0)
    return history.groupBy("model_name").agg(
        (weighted_mean(seconds) - rate * weighted_mean(volume)).alias("overhead"),
        rate.alias("rate"),
    )
