"""Tests for change previews, reconciliation and audit reports against hand-computed results."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from loadstone import Dimension, Type3Dimension
from loadstone.audit import AUDIT_SCHEMA
from loadstone.jobs.common import CUSTOMER_SCHEMA, VALIDITY_SCHEMA
from loadstone.jobs.streams import FEED_SCHEMA
from loadstone.jobs.type2 import apply_pending_deliveries
from loadstone.operators import audit_reports, reconcile
from loadstone.operators.integrity import find_concat_collisions
from loadstone.operators.type2 import build_change_plan
from loadstone.operators.type3 import change_flags
from loadstone.sources.scratch import create_local_dataframe
from tests.helpers import to_multiset, day

PASSED = "ALL CONTROLS PASSED"


def build_audit_log(spark, *entries):
    """Build an audit log from (model, day, invocation, status, description, inserted) tuples in start-time order."""
    rows = []
    for key, (
        model,
        day_of_month,
        invocation_id,
        status,
        description,
        inserted,
    ) in enumerate(entries, 1):
        start_time = datetime(2024, 2, 1) + timedelta(minutes=key)
        run_fields = (key, date(2024, 1, day_of_month), invocation_id, model, status)
        rows.append(
            (*run_fields, start_time, start_time, inserted, 1, None, description, "P")
        )
    return create_local_dataframe(spark, rows, AUDIT_SCHEMA)


def test_change_flags_are_null_safe_and_compare_all_rows_per_key(spark):
    schema = "id int, tier string, city string"
    target = [
        (1, "a", "x"),
        (2, None, "x"),
        (3, "a", "x"),
        (3, "b", "x"),
        (None, "a", None),
    ]
    batch = [
        (1, "a", None),
        (2, None, "x"),
        (3, "a", "x"),
        (4, "a", "x"),
        (None, "A", None),
    ]
    dimension = Type3Dimension(["id"], {"tier": ["tier_1"], "city": ["city_1"]})
    flags_df = change_flags(
        create_local_dataframe(spark, target, schema),
        create_local_dataframe(spark, batch, schema),
        dimension,
    )
    assert to_multiset(flags_df.select("id", "tier_ind", "city_ind")) == to_multiset(
        [(1, "N", "Y"), (2, "N", "N"), (3, "Y", "N"), (4, "N", "N"), (None, "Y", "N")]
    )


def test_change_plan_classifies_each_key(spark):
    versions = [
        (1, "a", "Y"),
        (2, "a", "Y"),
        (3, "a", "Y"),
        (4, "a", "N"),
        (6, "a", "N"),
    ]
    versions += [(None, "a", "Y"), (None, "b", "Y")]
    batch_df = create_local_dataframe(
        spark,
        [(1, "a"), (2, None), (4, "a"), (5, "a"), (None, "a")],
        "id int, tier string",
    )
    target_df = create_local_dataframe(
        spark, versions, "id int, tier string, active_ind string"
    )
    assert to_multiset(
        build_change_plan(target_df, batch_df, Dimension(["id"], "sk"), ["tier"])
    ) == to_multiset(
        [
            (1, "unchanged", 0, 0),
            (2, "changed", 1, 1),
            (3, "missing", 1, 0),
            (4, "returning", 0, 1),
            (5, "new", 0, 1),
            (None, "changed", 1, 0),
        ]
    )


def test_run_summary_counts_invocations_and_only_successful_rows(spark):
    audit_df = build_audit_log(
        spark,
        ("m", 1, "i1", "SUCCESS", PASSED, 10),
        ("m", 2, "i2", "ABORTED", "B", 99),
        ("m", 2, "i2", "ABORTED", "A", 0),
        ("m", 2, "i3", "SUCCESS", PASSED, 5),
        ("n", 1, "i1", "SUCCESS", PASSED, None),
    )
    assert to_multiset(audit_reports.summarize_runs(audit_df)) == to_multiset(
        [("m", 3, 1, 15, 2, 0, "A"), ("n", 1, 0, 0, 1, 0, None)]
    )


def test_pending_runs_use_latest_audit_status(spark):
    audit_df = build_audit_log(
        spark,
        ("m", 1, "i1", "ABORTED", "A", 0),
        ("m", 1, "i2", "SUCCESS", PASSED, 1),
        ("m", 2, "i3", "SUCCESS", PASSED, 1),
        ("m", 2, "i4", "ABORTED", "A", 0),
        ("m", 3, "i5", "SUCCESS", "ONE CHECK", 0),
    )
    pending_df = audit_reports.find_pending_runs(
        audit_df, date(2024, 1, 1), date(2024, 1, 4)
    )
    expected = [(2, "aborted", 2), (3, "unfinished", 1), (4, "not_run", 0)]
    assert to_multiset(pending_df) == to_multiset(
        ("m", date(2024, 1, n), reason, attempts) for n, reason, attempts in expected
    )


def test_volume_anomalies_use_trailing_median_and_require_min_runs(spark):
    volumes = [10, 900, 20, 81, 12, 1000]
    audit_df = build_audit_log(
        spark, *(("m", n, "i", "SUCCESS", PASSED, v) for n, v in enumerate(volumes, 1))
    )
    anomalies_df = audit_reports.find_volume_anomalies(
        audit_df, days=4, min_runs=3
    ).select("ins_rec_cnts", "baseline")
    assert to_multiset(anomalies_df) == to_multiset(
        [(81, 20), (12, 50.5), (1000, 50.5)]
    )


def test_reconciliation_reports_missing_rows_column_differences_and_group_totals(spark):
    schema = "id int, shop string, amount int"
    source_df = create_local_dataframe(
        spark, [(1, "a", 5), (2, "a", None), (None, None, 1), (4, "b", 2)], schema
    )
    target_df = create_local_dataframe(
        spark,
        [(1, "a", 5), (1, "a", 5), (2, "A", 3), (None, None, 1), (9, "b", 7)],
        schema,
    )
    columns = source_df.columns
    assert to_multiset(
        reconcile.missing_rows(source_df, target_df, columns)
    ) == to_multiset([(2, "a", None), (4, "b", 2)])
    differences_df = reconcile.find_column_differences(
        source_df, target_df, ["id"], columns[1:], ["id"]
    )
    assert to_multiset(differences_df) == to_multiset(
        [(2, "shop", "A", "a"), (2, "amount", "3", None)]
    )
    assert to_multiset(
        reconcile.reconcile_by_group(source_df, target_df, columns, "shop", "amount")
    ) == to_multiset(
        [
            ("a", 2, 2, 1, 1, -5),
            ("A", 0, 1, 0, 1, -3),
            ("b", 1, 1, 1, 1, -5),
            (None, 1, 1, 0, 0, 0),
        ]
    )


def test_detects_concatenated_key_collisions(spark):
    keys_df = create_local_dataframe(
        spark, [(2, 11), (2, 11), (21, 1), (3, 4), (3, 4), (211, None)], "a int, b int"
    )
    assert to_multiset(find_concat_collisions(keys_df, ["a", "b"])) == to_multiset(
        [(2, 11, "211", 2), (21, 1, "211", 2)]
    )


def test_apply_pending_deliveries_reports_counts_per_delivery(spark, warehouse, run):
    changes = [(1, 1, "a"), (1, 2, "a"), (2, 1, "b"), (2, 3, "a"), (3, 2, "a")]
    feed = [
        (n, day(sent_day), None, key, name, None, None, None)
        for n, (sent_day, key, name) in enumerate(changes)
    ]
    schema = (
        f"customer_sk bigint, {CUSTOMER_SCHEMA}, {VALIDITY_SCHEMA}, hash_key string"
    )
    warehouse.table("customer_dim2").create(schema)
    warehouse_with_feed = warehouse.with_rows(
        "customer_feed", create_local_dataframe(spark, feed, FEED_SCHEMA)
    )
    assert to_multiset(
        apply_pending_deliveries(warehouse_with_feed, run)
    ) == to_multiset([(day(1), 2, 0, 2), (day(2), 2, 1, 3), (day(3), 0, 0, 3)])
