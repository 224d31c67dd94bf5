"""Test that reconciliation and timeline checks detect injected errors and accept valid data."""

from __future__ import annotations

import hashlib
import random
from collections import Counter
from datetime import timedelta
from decimal import Decimal

from loadstone import Dimension
from loadstone.operators import integrity, reconcile, timeline
from loadstone.sources.scratch import create_local_dataframe
from tests.helpers import to_multiset, day

DIMENSION = Dimension(["id"], "sk", hash_column=None)
VERSION_SCHEMA = "sk int, id int, active_ind string, valid_from_ts timestamp_ntz, valid_to_ts timestamp_ntz"


def test_reconciliation_optionally_counts_duplicates_and_distinguishes_null_from_empty_string(
    spark,
):
    source_df = create_local_dataframe(
        spark, zip(["x", "x", "y", "y", None]), "v string"
    )
    target_df = create_local_dataframe(spark, zip(["x", ""]), "v string")
    expected_unmatched = [
        ("source", "y"),
        ("source", "y"),
        ("source", None),
        ("target", ""),
    ]
    assert to_multiset(
        reconcile.find_unmatched_rows(source_df, target_df, ["v"])
    ) == to_multiset(expected_unmatched)
    multiset_diff_df = reconcile.find_unmatched_rows(
        source_df, target_df, ["v"], count_copies=True
    )
    assert to_multiset(multiset_diff_df) == to_multiset(
        [*expected_unmatched, ("source", "x")]
    )


def test_post_load_check_detects_missing_and_extra_rows(spark):
    batch_df = create_local_dataframe(spark, [(1, None), (2, 5)], "id int, v int")
    target_df = create_local_dataframe(
        spark, [(None, 1), (2, 5), (2, 5), (3, 5)], "id int, v int"
    )
    assert (
        reconcile.find_digest_mismatches(
            batch_df, target_df, ["id", "v"], both_ways=False
        ).count()
        == 1
    )
    assert (
        reconcile.find_digest_mismatches(
            batch_df, target_df, ["id", "v"], both_ways=True
        ).count()
        == 3
    )


def split_buckets(source_rows, target_rows, prefix=""):
    for bucket in (prefix + digit for digit in "0123456789abcdef"):
        left, right = (
            [row for row in rows if row[0].startswith(bucket)]
            for rows in (source_rows, target_rows)
        )
        if Counter(left) != Counter(right):
            is_leaf = len({row[0] for row in left + right}) <= 1
            yield bucket, len(left), len(right), is_leaf
            if not is_leaf:
                yield from split_buckets(left, right, bucket)


def test_multi_pass_bucket_reconciliation_matches_brute_force(spark):
    rng = random.Random(3)
    source_rows = [(key, rng.choice([None, 1, 2])) for key in [None, *range(4000)]]
    target_rows = rng.choices(source_rows, k=4000) + [
        (key, 3) for key in range(3990, 4010)
    ]
    dfs = [
        create_local_dataframe(spark, rows, "id int, v int")
        for rows in (source_rows, target_rows)
    ]
    hashed_rows = [
        [
            (hashlib.md5(str("N" if key is None else key).encode()).hexdigest(), v)
            for key, v in rows
        ]
        for rows in (source_rows, target_rows)
    ]
    expected = to_multiset(split_buckets(*hashed_rows))
    assert max(len(bucket) for bucket, *_ in expected) > 5
    assert (
        to_multiset(
            reconcile.find_mismatched_buckets(*dfs, ["id"], ["id", "v"], leaf_keys=1)
        )
        == expected
    )


def test_composite_key_with_null_is_orphan_even_if_present_in_parent(spark):
    child_df = create_local_dataframe(
        spark, [(1, 1), (1, 9), (1, None)], "a int, b int"
    )
    parent_df = create_local_dataframe(
        spark, [(1, 1), (1, 1), (1, None)], "x bigint, y bigint"
    )
    assert to_multiset(
        integrity.orphans(child_df, parent_df, ["a", "b"], ["x", "y"])
    ) == to_multiset([(1, 9), (1, None)])


def test_profiling_empty_table_returns_zero_counts(spark):
    profile_df = integrity.profile_columns(
        create_local_dataframe(spark, [], "a int, b array<int>"), ["a", "b"]
    )
    assert to_multiset(profile_df) == to_multiset(
        [("a", 0, 0, 0, 0), ("b", 0, 0, 0, 0)]
    )


def test_interval_issues_are_reported_by_type(spark):
    valid_rows = [(1, 1, "N", day(1), day(2)), (2, 1, "Y", day(2), None)]
    invalid_rows = [
        (3, None, "N", day(1), day(9)),
        (4, None, "N", day(2), day(1)),
        (5, None, "Y", day(10), day(11)),
        (6, None, "N", day(11), None),
        (7, None, "Y", day(30), None),
    ]
    issues_df = timeline.find_interval_issues(
        create_local_dataframe(spark, valid_rows + invalid_rows, VERSION_SCHEMA),
        DIMENSION,
    )
    assert to_multiset(issues_df.drop("id")) == to_multiset(
        [
            (4, "overlap"),
            (4, "inverted"),
            (5, "gap"),
            (5, "active_with_end"),
            (6, "closed_without_end"),
            (7, "overlap"),
        ]
    )


def test_validity_interval_includes_start_and_excludes_end(spark):
    microsecond = timedelta(microseconds=1)
    rows = [
        (1, 1, "N", day(1), day(3), Decimal(5)),
        (2, 2, "N", day(1) + microsecond, day(3) + microsecond, None),
    ]
    versions_df = create_local_dataframe(
        spark, rows, f"{VERSION_SCHEMA}, worth decimal(9,2)"
    )
    expected = [(1, 1), (2, 1), (2, 2), (3, 2)]
    snapshots_df = timeline.as_of(versions_df, DIMENSION, [day(n) for n in range(1, 5)])
    assert to_multiset(snapshots_df.select("as_of_ts", "id")) == to_multiset(
        (day(n), key) for n, key in expected
    )
    daily_totals_df = timeline.compute_daily_totals(
        versions_df, DIMENSION, ["id"], "worth", day(1).date(), day(4).date()
    )
    assert to_multiset(daily_totals_df) == to_multiset(
        (day(n).date(), key, 1, 5 if key == 1 else 0) for n, key in expected
    )
