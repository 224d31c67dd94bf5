"""Compare JSON payload processing with a pure-Python reference. The malformed payloads are synthetic."""

from __future__ import annotations

import re
from collections import defaultdict
from contextlib import suppress
from datetime import UTC, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import parse_json

from loadstone.jobs import events
from loadstone.operators.variant import PayloadField, profile_json_paths
from loadstone.plans.variant import VariantLoad
from loadstone.sources.scratch import create_local_dataframe
from tests.helpers import to_multiset, day, with_batch
from tests.line_rules import cents, parse_json_object, check_integer_range
from tests.sample_tables import run_query

TIMESTAMP_CASES = [
    *(
        "2024-10-06T02:15:00Z",
        "2024-01-01T00:30+05:30",
        "2024-01-01T00:00:00.1234567-0800",
    ),
    *(
        "2024-01-01T00:00:00-08",
        "2024-01-01T00:00:00",
        "2024-01-01",
        "2024-02-30T00:00:00Z",
    ),
    *("2024-01-01T00:00:00+25:00", "2024-01-01T00:00:61Z", "now"),
]
NUMBERS = ["7", '"7"', "7.0", '"-7.125"', "1e2", '" 7"', '"NaN"', "true", "null", "[7]"]
NUMBERS += [2**31, 2**63, "1e400", "1.23456789012345678e15", "0.004" + "9" * 38]
PAYLOAD_EDGE_CASES = [
    *(
        None,
        "",
        " {} ",
        "[{}]",
        '"{}"',
        "{} {}",
        "{},{}",
        "{}]",
        '{"a":1,"a":1}',
        '{"a":{"b":1,"b":2}}',
    ),
    '{"Type":"x","type":5,"paid":"true","customer":[1],"lines":{"0":1}}',
    '{"type":"","paid":false,"lines":[null,3,[],{"sku":1,"Qty":1}]}',
    '{"a.b":{"\\u00e9\\"":[[[]],{"":null}]},"a":{"b":1}}',
    '{"k:1,-2" :"v\\":", "\\\\":[ "a" , -1.5E+3,true,"7"],"e9":false}',
    '{"deep":' + "[" * 150 + "1" + "]" * 150 + "}",
    *(f'{{"ts":"{text}"}}' for text in TIMESTAMP_CASES),
    *(
        f'{{"total":{n},"customer":{{"key":{n}}},"lines":[{{"qty":{n},"price":{n}}}]}}'
        for n in NUMBERS
    ),
]


@pytest.fixture(scope="module")
def staged(spark, medium_tables, tmp_path_factory):
    """Stage sample and edge-case payloads; return the directory and the rows that parse as JSON objects."""
    rows = run_query(medium_tables, "FROM variant_stg") + [
        (-i, day(1), payload) for i, payload in enumerate(PAYLOAD_EDGE_CASES)
    ]
    staging_dir = tmp_path_factory.mktemp("payloads")
    df = create_local_dataframe(
        spark, rows, "event_id bigint, loaded_ts timestamp_ntz, payload string"
    )
    df.write.parquet(str(staging_dir / "variant_stg.parquet"))
    parsed_rows = [
        (event_id, loaded_ts, parse_json_object(payload))
        for event_id, loaded_ts, payload in rows
    ]
    return str(staging_dir), [row for row in parsed_rows if row[2] is not None]


def get_typed_field(parent, name, expected_type=object):
    value = parent.get(name) if isinstance(parent, dict) else None
    return value if isinstance(value, expected_type) else None


def parse_integer(value, bits):
    with suppress(ValueError):
        if type(value) is int or (
            type(value) is str and re.fullmatch("-?[0-9]+", value)
        ):
            return check_integer_range(int(value), bits)
    return None


def parse_amount(value):
    with suppress(ValueError):
        if type(value) in (int, Decimal) or (
            type(value) is str and re.fullmatch(r"-?\d+(\.\d+)?", value)
        ):
            return cents(Decimal(value))
    return None


def parse_timestamp(text):
    with suppress(TypeError, ValueError):
        if (timestamp := datetime.fromisoformat(text)).tzinfo:
            return timestamp.astimezone(UTC).replace(tzinfo=None)
    return None


def test_extracts_typed_event_columns(any_spark, staged):
    staging_dir, parsed_rows = staged
    assert to_multiset(events.variant_to_table(any_spark, staging_dir)) == to_multiset(
        (
            event_id,
            get_typed_field(event, "type", str),
            parse_timestamp(get_typed_field(event, "ts", str)),
            parse_integer(
                get_typed_field(get_typed_field(event, "customer"), "key"), 64
            ),
            parse_amount(get_typed_field(event, "total")),
            get_typed_field(event, "paid", bool),
            (
                None
                if get_typed_field(event, "lines", list) is None
                else len(event["lines"])
            ),
        )
        for event_id, _, event in parsed_rows
    )


def test_flattens_line_items(any_spark, staged):
    staging_dir, parsed_rows = staged
    assert to_multiset(events.variant_flatten(any_spark, staging_dir)) == to_multiset(
        (
            event_id,
            line_index,
            get_typed_field(line, "sku", str),
            parse_integer(get_typed_field(line, "qty"), 32),
            parse_amount(get_typed_field(line, "price")),
        )
        for event_id, _, event in parsed_rows
        for line_index, line in enumerate(get_typed_field(event, "lines", list) or [])
    )


def walk_json(value, path="$"):
    json_types = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }
    yield path, json_types.get(type(value), "number")
    if isinstance(value, dict):
        for name, child in value.items():
            yield from walk_json(child, f"{path}.{name}")
    elif isinstance(value, list):
        for child in value:
            yield from walk_json(child, f"{path}[]")


def test_profiles_json_paths_at_any_depth(spark, staged):
    staging_dir, parsed_rows = staged
    occurrences_by_path_and_type = defaultdict(list)
    for row_number, (_, loaded_ts, event) in enumerate(parsed_rows):
        for key in walk_json(event):
            occurrences_by_path_and_type[key].append((loaded_ts, row_number))
    assert to_multiset(events.variant_schema_drift(spark, staging_dir)) == to_multiset(
        (
            *key,
            len(occurrences),
            len(set(occurrences)),
            min(occurrences)[0],
            max(occurrences)[0],
        )
        for key, occurrences in occurrences_by_path_and_type.items()
    )


def test_profiles_json_paths_in_large_array(spark):
    payload = '{"lines":[' + ",".join(['{"qty":1}'] * 100_000) + "]}"
    profile_df = profile_json_paths(
        create_local_dataframe(spark, [(payload, 1)], "body string, at int"),
        "body",
        "at",
    )
    expected_counts = {
        "$": 1,
        "$.lines": 1,
        "$.lines[]": 100_000,
        "$.lines[].qty": 100_000,
    }
    assert dict(profile_df.select("path", "value_count").collect()) == expected_counts


def test_unparseable_payloads_are_quarantined_with_their_id(warehouse, run):
    table = warehouse.table("t").create("id int, n int")
    fields = {"n": PayloadField("$.a[1]", "int")}
    load = VariantLoad(
        target="t", sources=["batch"], payload="body", members=fields, carried=["id"]
    )
    batch_warehouse = with_batch(
        warehouse, [(1, '{"a":[0,5]}'), (2, "{"), (3, None)], "id int, body string"
    )
    for _ in range(2):
        load.run(batch_warehouse, run)
    assert (to_multiset(table.read()), to_multiset(table.read("rejects"))) == (
        to_multiset([(1, 5)]),
        to_multiset([(2, "{"), (3, None)]),
    )


def test_accepts_variant_typed_payload_column(spark, warehouse, run):
    json_df = create_local_dataframe(
        spark, [(1, '{"a":{"b":2},"huge":1e400}'), (2, "[]")], "id int, body string"
    )
    variant_df = json_df.withColumn("body", parse_json("body"))
    table = warehouse.table("t").create("n int")
    load = VariantLoad(
        target="t",
        sources=["v"],
        payload="body",
        members={"n": PayloadField("$.a.b", "int")},
    )
    load.run(warehouse.with_rows("v", variant_df), run)
    assert (to_multiset(table.read()), table.read("rejects").count()) == (
        to_multiset([(2,)]),
        1,
    )
    paths_df = profile_json_paths(variant_df, "body", "id").select("path")
    assert to_multiset(paths_df) == to_multiset(zip(["$", "$.a", "$.a.b", "$.huge"]))
