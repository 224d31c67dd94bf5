"""Tests for hashing, time arithmetic and region labels."""

from __future__ import annotations

import hashlib
from datetime import datetime

import pytest
from pyspark.sql.functions import col, expr

from loadstone.functions import times
from loadstone.functions.hashing import (
    canonical_text,
    concat_hash,
    row_digest,
    row_hash,
)
from loadstone.functions.regions import nation_region
from loadstone.functions.sql import register_sql_functions
from loadstone.operators.stamps import with_key_value_hashes, with_row_hash
from loadstone.sources.scratch import create_local_dataframe

CANONICAL_TEXTS = {
    "-7L": "-7",
    "CAST(-0.5 AS DECIMAL(18,2))": "-0.50",
    "CAST(0 AS DECIMAL(20,10))": "0.0000000000",
    "1e7D": "10000000.000000",
    "0.0000005D": "0.000001",
    "-0.0000001D": "0.000000",
    "-1e40D": "-1" + "0" * 40 + ".000000",
    "double('NaN')": "NaN",
    "double('-Infinity')": "-Infinity",
    "double(NULL)": None,
    "true": "true",
    "DATE '0999-03-04'": "0999-03-04",
    "TIMESTAMP_NTZ '2024-10-06 02:15:00'": "2024-10-06 02:15:00.000000",
    "TIMESTAMP_NTZ '2024-01-01 00:00:00.12'": "2024-01-01 00:00:00.120000",
    "CAST(NULL AS TIMESTAMP_NTZ)": None,
    "TIMESTAMP '1970-01-01 00:00:01Z'": "1000000",
    "X'0aff'": "0AFF",
    "map('b', 1, 'a', NULL)": '[{"key":"a","value":null},{"key":"b","value":1}]',
    "named_struct('t', array(TIMESTAMP '1970-01-01 00:00:00.000001Z'))": '{"t":["1"]}',
}


def collect_column(df, expression) -> list:
    return [value for (value,) in df.select(expression).collect()]


def md5(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()


def test_canonical_text_for_each_data_type(any_spark):
    values_df = any_spark.sql(
        "SELECT " + ", ".join(f"{sql} AS c{n}" for n, sql in enumerate(CANONICAL_TEXTS))
    )
    text_df = values_df.select(
        *[canonical_text(col(field.name), field.dataType) for field in values_df.schema]
    )
    assert dict(zip(CANONICAL_TEXTS, text_df.first(), strict=True)) == CANONICAL_TEXTS


def test_row_hash_counts_code_points_and_marks_nulls(spark):
    df = create_local_dataframe(
        spark, [(7, None, "", "é😀")], "a int, b string, c string, d string"
    )
    assert collect_column(df, row_hash(df.schema, df.columns)) == [
        md5("1:7|N|0:|2:é😀")
    ]


@pytest.mark.parametrize("fingerprint", [row_hash, row_digest])
def test_hashes_distinguish_nulls_and_column_boundaries(spark, fingerprint):
    pairs = [
        ("1", "23"),
        ("12", "3"),
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("a", "N"),
        (None, None),
    ]
    df = create_local_dataframe(
        spark, [*pairs, ("a|1:b", "c"), ("a", "b|1:c")], "x string, y string"
    )
    assert (
        len(set(collect_column(df, fingerprint(df.schema, ["x", "y"]))) - {None}) == 9
    )


def test_concat_hash_preserves_legacy_collisions_and_null_propagation(spark):
    df = create_local_dataframe(spark, [(1, 23), (12, 3), (1, None)], "x int, y int")
    assert collect_column(df, concat_hash(df.schema, ["x", "y"])) == [
        md5("123"),
        md5("123"),
        None,
    ]


def test_row_hash_excludes_metadata_columns_case_insensitively(spark):
    df = create_local_dataframe(
        spark, [("stale", 1, 5)], "HASH_KEY string, Etl_Recorded_Ts int, x int"
    )
    assert collect_column(with_row_hash(df), "hash_key") == [md5("1:5")]


@pytest.mark.parametrize("keys", [[], ["nope"], "x"])
def test_key_value_hashes_reject_invalid_column_lists(spark, keys):
    with pytest.raises(ValueError):
        with_key_value_hashes(create_local_dataframe(spark, [], "x int"), keys, ["x"])


def test_nation_region_uses_first_matching_range_in_python_and_sql(spark):
    expected = {
        **dict.fromkeys([-1, 26, None], "UNKNOWN"),
        **{0: "NORTH AMERICA", 7: "NORTH AMERICA", 8: "SOUTH AMERICA"},
        **{14: "ASIA", 21: "EUROPE", 25: "ASIA PACFIC"},
    }
    codes_df = create_local_dataframe(spark, zip(expected), "code int")
    register_sql_functions(spark)
    assert collect_column(codes_df, nation_region(col("code"))) == list(
        expected.values()
    )
    assert collect_column(codes_df, expr("nation_region(code)")) == list(
        expected.values()
    )


def test_local_time_repeats_an_hour_when_dst_ends(any_spark):
    timestamps = [datetime(2024, 11, 3, 6, 30), datetime(2024, 11, 3, 7, 30), None]
    df = create_local_dataframe(any_spark, zip(timestamps), "t timestamp_ntz")
    expected = [datetime(2024, 11, 3, 1, 30), datetime(2024, 11, 3, 1, 30), None]
    register_sql_functions(any_spark, "America/Chicago")
    assert (
        collect_column(df, times.to_time_zone(col("t"), "America/Chicago")) == expected
    )
    assert collect_column(df, expr("warehouse_time(t)")) == expected


def test_time_arithmetic_ignores_dst_gap_in_session_time_zone(awkward_spark):
    timestamps = [
        datetime(2024, 10, 6, 2, 15, 0, 7),
        datetime(1969, 12, 31, 23, 59, 59, 1),
        datetime.max,
    ]
    df = create_local_dataframe(awkward_spark, zip(timestamps), "t timestamp_ntz")
    ts_col = col("t")
    expected_hours = [
        ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps
    ]
    assert collect_column(df, times.hour_start(ts_col)) == expected_hours
    assert (
        collect_column(df, times.from_epoch_micros(times.epoch_micros(ts_col)))
        == timestamps
    )
