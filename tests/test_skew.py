"""Tests that operators return correct results on skewed data and distribute hot keys across tasks."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from loadstone import Dimension
from loadstone.jobs.common import read
from loadstone.jobs.monitoring import AUDIT_VOLUME_ANOMALIES_SQL
from loadstone.operators import joins, reconcile, running, type2
from loadstone.operators.audit_reports import find_volume_anomalies
from loadstone.operators.keys import get_latest_per_key, with_surrogate_key
from loadstone.operators.lookup import with_version_at
from loadstone.operators.running import KeyedScan
from loadstone.sources.scratch import create_local_dataframe
from tests.helpers import to_multiset, day, get_final_plan
from tests.sample_tables import run_query

DIMENSION = Dimension(["id"], "sk", hash_column=None)


def make_skewed_df(session, num_rows=30_000):
    """Return a DataFrame of sequentially numbered rows, a third of which have a null key."""
    key = when(col("id") % 3 != 0, col("id"))
    return session.range(0, num_rows, 1, 8).select(
        key.alias("id"), col("id").alias("sk")
    )


@pytest.fixture(scope="module")
def splitting_spark(spark):
    """Return a session with AQE skew thresholds low enough to split partitions of a few kilobytes."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "4k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    return session


def test_keyed_scan_splits_only_for_hot_keys(spark, awkward_spark):
    assert KeyedScan.sized_for(make_skewed_df(awkward_spark), ["id"]).split
    assert not KeyedScan.sized_for(make_skewed_df(awkward_spark), ["sk"]).split
    assert not KeyedScan.sized_for(make_skewed_df(spark), ["id"]).split


@pytest.mark.parametrize("split", [False, True])
def test_running_columns_match_brute_force(spark, split):
    rng = random.Random(1)
    rows = [
        (rng.choice([None, None, 1, n]), n, rng.choice([None] * 20 + [-3, 0, 5]))
        for n in range(400)
    ]
    n, value = col("n"), col("value")
    columns = {
        **{
            func.__name__: func(n)
            for func in (running.previous, running.following, running.last_of_key)
        },
        **{
            func.__name__: func(value)
            for func in (running.last_seen, running.greatest_before)
        },
        **{
            func.__name__: func(value)
            for func in (running.sum_before, running.sum_of_key)
        },
    }
    df = create_local_dataframe(spark, rows, "id int, n int, value int")
    expected = []
    for row in rows:
        group = [other for other in rows if other[0] == row[0]]
        row_numbers, index = [None, *(other[1] for other in group), None], group.index(
            row
        )
        preceding, values = (
            [v for *_, v in window if v is not None]
            for window in (group[:index], group)
        )
        running_aggs = (
            (preceding[-1], max(preceding), sum(preceding))
            if preceding
            else (None,) * 3
        )
        lag_lead_last = row_numbers[index], row_numbers[index + 2], row_numbers[-2]
        expected.append(
            (*row, *lag_lead_last, *running_aggs, sum(values) if values else None)
        )
    assert to_multiset(
        KeyedScan(["id"], split).add(df, ["n"], **columns)
    ) == to_multiset(expected)


def test_point_in_time_lookup_matches_brute_force_on_overlapping_versions(any_spark):
    rng = random.Random(2)

    def random_timestamp():
        offset = timedelta(days=rng.randint(-20, 20), microseconds=rng.randint(0, 1))
        return datetime(1970, 1, 1) + offset

    def random_key():
        return rng.choice([None, 0, rng.randint(1, 40), rng.randint(1, 40)])

    versions = [
        (
            sk,
            random_key(),
            random_timestamp(),
            rng.choice([None, *[random_timestamp()] * 12]),
        )
        for sk in range(300)
    ]
    nested_versions = [(300 + n, 99, day(n), day(31 - n)) for n in range(1, 15)]
    facts = [
        (random_key(), rng.choice([None, *[random_timestamp()] * 9]))
        for _ in range(1500)
    ]
    facts += [(99, day(n)) for n in range(1, 32)]

    def find_expected_sk(fact_key, as_of):
        valid_versions = [
            (start, sk)
            for sk, version_key, start, end in versions + nested_versions
            if fact_key is not None
            and as_of
            and version_key == fact_key
            and start <= as_of < (end or datetime.max)
        ]
        return max(valid_versions, default=(None, None))[1]

    schema = "sk int, id int, valid_from_ts timestamp_ntz, valid_to_ts timestamp_ntz"
    dimension_df = create_local_dataframe(any_spark, versions + nested_versions, schema)
    facts_df = create_local_dataframe(any_spark, facts, "id int, at timestamp_ntz")
    result_df = with_version_at(facts_df, dimension_df, DIMENSION, "at", ["sk"])
    assert to_multiset(result_df) == to_multiset(
        (*fact, find_expected_sk(*fact)) for fact in facts
    )


def test_volume_anomalies_match_sql_on_skewed_audit_log(awkward_spark, harsh_tables):
    anomalies_df = find_volume_anomalies(read(awkward_spark, harsh_tables, "etl_audit"))
    assert to_multiset(anomalies_df) == to_multiset(
        run_query(harsh_tables, AUDIT_VOLUME_ANOMALIES_SQL)
    )


def test_surrogate_keys_are_dense_and_independent_of_partitioning(spark):
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "50")
    keyed_df = with_surrogate_key(
        make_skewed_df(spark, 5_000), "new", ["sk"], after=2**40
    )
    assert to_multiset(keyed_df) == to_multiset(
        with_surrogate_key(
            make_skewed_df(other_session, 5_000).repartition(3), "new", ["sk"], 2**40
        )
    )
    assert to_multiset(keyed_df.select("new")) == to_multiset(
        zip(range(2**40 + 1, 2**40 + 5_001))
    )
    assert "SinglePartition" not in get_final_plan(keyed_df)
    assert with_surrogate_key(make_skewed_df(spark, 0), "new", ["sk"]).isEmpty()


@pytest.mark.parametrize("nulls_match", [False, True])
def test_all_join_types_use_skew_join_for_hot_key(splitting_spark, nulls_match):
    df = make_skewed_df(splitting_spark)
    lookup_df = get_latest_per_key(df, ["id"], ["sk"])
    for joined_df in (
        joins.left_join_lookup(df, lookup_df, ["id"], "found", nulls_match=nulls_match),
        joins.semi_join(df, df, ["id"], nulls_match=nulls_match),
        joins.unmatched(df, df, ["id"], nulls_match=nulls_match),
    ):
        assert "skew=true" in get_final_plan(joined_df)


def test_close_versions_uses_skew_join_for_key_with_many_active_rows(splitting_spark):
    versions_df = make_skewed_df(splitting_spark).selectExpr(
        "*",
        "'a' AS tier",
        "'Y' AS active_ind",
        "CAST(NULL AS timestamp_ntz) AS valid_to_ts",
    )
    batch_df = get_latest_per_key(versions_df, ["id"], ["sk"])
    result_df = type2.close_versions(
        versions_df, batch_df, DIMENSION, ["tier"], day(1), close_missing=True
    )
    assert "skew=true" in get_final_plan(result_df)


def test_all_surplus_duplicates_are_returned_across_multiple_partitions(spark):
    source_df = make_skewed_df(spark, 150_003)
    target_df = make_skewed_df(spark, 150_003).filter("id IS NOT NULL OR sk = 0")
    assert reconcile.find_unmatched_rows(source_df, target_df, ["id"]).isEmpty()
    unmatched_df = reconcile.find_unmatched_rows(
        source_df, target_df, ["id"], count_copies=True
    )
    partition_counts = dict(
        unmatched_df.groupBy(spark_partition_id()).count().collect()
    )
    assert sum(partition_counts.values()) == 50_000
    assert len(partition_counts) > 1
