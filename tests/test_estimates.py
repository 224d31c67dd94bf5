"""Tests for approximate results against exact values, and the runtime forecast against held-out runs."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from datetime import date
from itertools import pairwise
from statistics import median

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, explode, expr, lit

from loadstone.jobs import estimates as jobs
from loadstone.jobs.monitoring import FORECAST_FROM, audit_runtime_forecast
from loadstone.operators import estimates
from loadstone.operators.audit_reports import forecast_seconds
from loadstone.sources.scratch import create_local_dataframe
from tests.helpers import to_multiset, get_final_plan
from tests.sample_tables import run_query


@pytest.fixture(params=["large", "harsh"])
def tables(request, data_root, harsh_tables):
    return harsh_tables if request.param == "harsh" else str(data_root / "sf0.1")


def test_distinct_counts_are_within_five_percent(spark, tables):
    exact = run_query(
        tables,
        """SELECT if(grouping(txn_date) = 1, 'all', 'date'), txn_date, count(*),
            count(DISTINCT txn_id || '/' || line_no), count(DISTINCT c_custkey)
        FROM txn_stg GROUP BY ROLLUP (txn_date)""",
    )
    estimated = {
        row[:3]: row[3:] for row in jobs.approx_key_counts(spark, tables).collect()
    }
    assert estimated == {
        row[:3]: pytest.approx(row[3:], rel=0.05, abs=2) for row in exact
    }


def test_overlap_estimates_approximate_jaccard_similarity(spark, tables):
    snapshots = {}
    for day, *row in run_query(
        tables, "SELECT snapshot_date, COLUMNS('^c_') FROM customer_snap"
    ):
        keys, rows = snapshots.setdefault(day, (set(), set()))
        keys.add(row[0])
        rows.add(tuple(row))
    exact = {
        (day, prev_day): [
            len(a & b) / len(a | b)
            for a, b in zip(snapshots[prev_day], snapshots[day], strict=True)
        ]
        for prev_day, day in pairwise(sorted(filter(None, snapshots)))
    }
    estimated = {
        row[:2]: list(row[2:])
        for row in jobs.approx_change_volume(spark, tables).collect()
    }
    assert estimated == {
        days: pytest.approx(similarities, abs=0.05)
        for days, similarities in exact.items()
    }


def test_overlap_is_exactly_one_for_equal_sets_and_zero_for_disjoint_sets(spark):
    days = explode(array(*[lit(date(2024, 1, n)) for n in (1, 2, 3)])).alias("day")
    df = (
        spark.range(50_000)
        .select("id", days)
        .withColumn("id", expr("if(day(day) = 3, -1 - id, id)"))
    )
    overlaps = (
        estimates.estimate_successive_overlap(df, "day", {"overlap": ["id"]})
        .orderBy("day")
        .collect()
    )
    assert [row.overlap for row in overlaps] == [1, 0]


def test_lag_quantiles_are_within_rank_tolerance(awkward_spark, tables):
    lags = dict(
        run_query(
            tables,
            """SELECT txn_date, list(lag ORDER BY lag)
            FROM (SELECT *, floor((epoch_us(exported_ts) - epoch_us(txn_ts)) / 1e6) AS lag FROM txn_stg)
            WHERE txn_date IS NOT NULL AND lag IS NOT NULL GROUP BY 1""",
        )
    )
    result = jobs.approx_export_lag(awkward_spark, tables).collect()
    assert {row.txn_date: row.row_count for row in result} == {
        day: len(values) for day, values in lags.items()
    }
    for day, row_count, *quantiles in result:
        for probability, value in zip((0.5, 0.95, 0.99), quantiles, strict=True):
            min_rank = bisect_left(lags[day], value) + 1
            max_rank = bisect_right(lags[day], value)
            tolerance = 0.002 * row_count + 1
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= probability * row_count <= max_rank + tolerance
            )


def test_orphan_screen_reports_no_valid_keys_and_misses_few_orphans(spark, tables):
    exact = run_query(
        tables,
        """SELECT c_custkey, count(*) FROM txn_fact ANTI JOIN customer_dim1 USING (c_custkey)
        WHERE c_custkey IS NOT NULL GROUP BY 1""",
    )
    detected = to_multiset(jobs.approx_orphan_screen(spark, tables))
    assert detected <= to_multiset(exact)
    assert len(exact) - len(detected) <= max(2, 0.03 * len(exact))


@pytest.mark.parametrize("parents", [100_000, 9_000_000])
def test_orphan_screen_finds_all_orphans_regardless_of_parent_size(
    awkward_spark, parents
):
    child_df = awkward_spark.range(parents - 100_000, parents + 100_000)
    parent_df = awkward_spark.range(parents)
    orphan_stats_df = estimates.find_orphan_keys(child_df, parent_df, ["id"]).agg(
        F.min("id"), count("*")
    )
    assert "Broadcast" not in get_final_plan(orphan_stats_df)
    assert to_multiset(orphan_stats_df) == to_multiset([(parents, 100_000)])


def test_forecast_beats_per_model_median_on_held_out_runs(spark, tables):
    runs = run_query(
        tables,
        """SELECT model_name, etl_run_dt, epoch(model_exec_end_time - model_exec_start_time) AS seconds
        FROM etl_audit WHERE model_status = 'SUCCESS' AND audit_chk_desc = 'ALL CONTROLS PASSED'
            AND ins_rec_cnts + upd_rec_cnts + del_rec_cnts IS NOT NULL AND seconds > 0""",
    )
    history = {}
    for model, day, seconds in runs:
        if day < FORECAST_FROM:
            history.setdefault(model, []).append(seconds)
    all_durations = [seconds for durations in history.values() for seconds in durations]

    forecast = audit_runtime_forecast(spark, tables).collect()
    assert to_multiset(row[1:3] for row in forecast) == to_multiset(
        run[:2] for run in runs if run[1] >= FORECAST_FROM
    )
    assert all(0 < row.predicted_seconds < math.inf for row in forecast)
    forecast_error = median(
        abs(row.predicted_seconds / row.actual_seconds - 1) for row in forecast
    )
    baselines = {
        row.model_name: median(history.get(row.model_name, all_durations))
        for row in forecast
    }
    baseline_error = median(
        abs(baselines[row.model_name] / row.actual_seconds - 1) for row in forecast
    )
    assert forecast_error < baseline_error


def test_forecast_fits_linear_trend_and_handles_sparse_history(spark):
    schema = "model_name string, volume double, actual_seconds double"
    linear_runs = [
        ("line", volume, 10 + volume / 2) for volume in (0, 10, 100, 1000, 5000)
    ]
    steep_runs = [("steep", volume, volume - 99) for volume in (100, 200, 300, 400)]
    history_df = create_local_dataframe(
        spark, [*linear_runs, *steep_runs, ("once", 0, 4)], schema
    )
    planned_df = create_local_dataframe(
        spark, [("line", 20, 0), ("steep", 0, 0), ("once", 9, 0), ("new", 0, 0)], schema
    )
    predicted = dict(
        forecast_seconds(history_df, planned_df)
        .select("model_name", "predicted_seconds")
        .collect()
    )
    assert (predicted["line"], predicted["once"]) == pytest.approx((20, 4))
    assert predicted["steep"] > 0 < predicted["new"]
    assert to_multiset(
        forecast_seconds(history_df.filter("false"), planned_df).select(
            "predicted_seconds"
        )
    ) == {(1,): 4}
