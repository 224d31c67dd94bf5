"""Tests for Type 1 loads and deletes on partitioned and unpartitioned tables."""

from __future__ import annotations

import hashlib
from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from loadstone import Counts, Failure
from loadstone.operators.type1 import insert, upsert
from loadstone.plans.housekeeping import DeleteByKey, Purge
from loadstone.plans.type1 import DateRangeLoad, FlagLoad, Type1Load, Upsert
from loadstone.sources.scratch import create_local_dataframe
from tests.helpers import read_audit_log, to_multiset, with_batch, refused

D1, D2, D3 = (date(2024, 1, n) for n in (1, 2, 3))
SCHEMA = "id int, day date, note string"
STORED_ROWS = [(1, D1, "old"), (2, D2, "old"), (2, D2, "old"), (None, None, "old")]
SNAPSHOT_LOAD = Type1Load(target="t", sources=["batch"], date_column="day")


@pytest.fixture(params=[None, "day"], ids=["plain", "sliced"])
def table(request, spark, warehouse):
    return warehouse.table("t").create_from(
        create_local_dataframe(spark, STORED_ROWS, SCHEMA), request.param
    )


@pytest.fixture
def sliced(spark, warehouse):
    return warehouse.table("t").create_from(
        create_local_dataframe(spark, STORED_ROWS, SCHEMA), "day"
    )


def test_empty_snapshot_deletes_only_rows_for_run_date(warehouse, table, run):
    assert SNAPSHOT_LOAD.run(with_batch(warehouse, [], SCHEMA), run) == Counts(
        deleted=2
    )
    assert to_multiset(table.read()) == to_multiset([STORED_ROWS[0], STORED_ROWS[3]])


@pytest.mark.parametrize(
    "load", [SNAPSHOT_LOAD, Upsert(target="t", sources=["batch"], keys=["id"])]
)
def test_unaffected_partitions_are_not_rewritten(warehouse, sliced, run, load):
    unaffected_files = {
        path for path in sliced.read().inputFiles() if str(D2) not in path
    }
    assert load.run(with_batch(warehouse, [(2, D2, "new")], SCHEMA), run) == Counts(
        inserted=1, deleted=2
    )
    assert unaffected_files < set(sliced.read().inputFiles())


def test_snapshot_fails_on_rows_outside_run_date(warehouse, sliced, run):
    with refused(warehouse, "t", Failure.WRONG_DATE) as exc_info:
        SNAPSHOT_LOAD.run(
            with_batch(warehouse, [(5, D2, ""), (6, D1, ""), (7, None, "")], SCHEMA),
            run,
        )
    assert exc_info.value.problems[0].count == 2


def test_full_refresh_overrides_snapshot_flag(warehouse, sliced, run):
    load = replace(SNAPSHOT_LOAD, full_refresh="Y")
    assert load.run(with_batch(warehouse, [(9,)], "id int"), run) == Counts(
        inserted=1, deleted=4
    )
    assert to_multiset(sliced.read()) == to_multiset([(9, None, None)])


def test_upsert_does_not_match_null_keys_or_deduplicate_source(
    spark, warehouse, table, run
):
    rows = [(2, D3, "a"), (2, D3, "b"), (None, None, "c")]
    operator_rows = upsert(
        table.read(), create_local_dataframe(spark, rows, SCHEMA), ["id"]
    ).collect()
    counts = Upsert(target="t", sources=["batch"], keys=["id"]).run(
        with_batch(warehouse, rows, SCHEMA), run
    )
    assert counts == Counts(inserted=3, deleted=2)
    assert (
        to_multiset(table.read())
        == to_multiset(operator_rows)
        == to_multiset([STORED_ROWS[0], STORED_ROWS[3], *rows])
    )


def test_upsert_deletes_keys_in_key_source_but_not_in_query_result(
    warehouse, sliced, run
):
    query = "SELECT * FROM batch WHERE id = 1"
    load = Upsert(
        target="t", sources=["batch"], query=query, keys=["id"], key_source="batch"
    )
    load.run(with_batch(warehouse, [(1, D1, "new"), (2, D2, "new")], SCHEMA), run)
    assert to_multiset(sliced.read()) == to_multiset([(1, D1, "new"), STORED_ROWS[3]])


@pytest.mark.parametrize(
    ("flags", "kept"),
    [
        ({}, STORED_ROWS),
        ({"delete_insert": "Y"}, STORED_ROWS[1:]),
        ({"delete_insert": "Y", "truncate": "Y"}, []),
    ],
)
def test_flags_select_load_mode_and_columns_match_by_position(
    warehouse, sliced, run, flags, kept
):
    load = FlagLoad(
        target="t", sources=["batch"], date_column="day", date_value=str(D1), **flags
    )
    counts = load.run(
        with_batch(warehouse, [(8, D1, "new")], "note int, a date, id string"), run
    )
    assert counts == Counts(inserted=1, deleted=len(STORED_ROWS) - len(kept))
    assert to_multiset(sliced.read()) == to_multiset([*kept, (8, D1, "new")])


def test_insert_fails_on_schema_mismatch(spark, warehouse, sliced, run):
    with refused(warehouse, "t", Failure.SCHEMA_MISMATCH):
        FlagLoad(target="t", sources=["batch"]).run(
            with_batch(warehouse, [(1,)], "id int"), run
        )
    with pytest.raises(ValueError, match="extra"):
        insert(sliced.read(), create_local_dataframe(spark, [], "extra int"))


def test_date_range_load_audits_each_date_and_quarantines_out_of_range_rows(
    warehouse, table, run
):
    load = DateRangeLoad(
        target="t", sources=["batch"], date_column="day", first_date=D2, last_date=D3
    )
    out_of_range_rows = [(6, D1, "early"), (7, None, "undated")]
    load.run(with_batch(warehouse, [(5, D3, "new"), *out_of_range_rows], SCHEMA), run)
    assert to_multiset(table.read()) == to_multiset(
        [STORED_ROWS[0], STORED_ROWS[3], (5, D3, "new")]
    )
    assert to_multiset(table.read("rejects")) == to_multiset(out_of_range_rows)
    assert read_audit_log(warehouse, "etl_run_dt", "ins_rec_cnts", "del_rec_cnts") == [
        (D2, 0, 2),
        (D3, 1, 0),
    ]


def test_rerun_does_not_duplicate_rejects(warehouse, sliced, run):
    load = DateRangeLoad(
        target="t", sources=["batch"], date_column="day", first_date=D2, last_date=D2
    )
    out_of_range_rows = [(6, D1, "early"), (7, None, None), (7, None, None)]
    for _ in range(2):
        load.run(with_batch(warehouse, out_of_range_rows, SCHEMA), run)
    assert to_multiset(sliced.read("rejects")) == to_multiset(out_of_range_rows)


def test_upsert_fails_on_lossy_key_cast(warehouse, sliced, run):
    load = Upsert(target="t", sources=["batch"], keys=["id"])
    with refused(warehouse, "t", Failure.LOSSY_CAST):
        load.run(with_batch(warehouse, [(1.9,)], "id double"), run)
    assert load.run(
        with_batch(warehouse, [(1.0,), (None,)], "id double"), run
    ) == Counts(inserted=2, deleted=1)


def test_string_to_numeric_cast_must_preserve_value(warehouse, run):
    table = warehouse.table("t").create("id int, price decimal(9,2)")
    load = Upsert(target="t", sources=["batch"], keys=["id"])
    schema = "id string, price string"
    with refused(warehouse, "t", Failure.LOSSY_CAST, Failure.LOSSY_CAST):
        load.run(with_batch(warehouse, [("1.9", "0.125")], schema), run)
    load.run(with_batch(warehouse, [("007", "1.5"), (None, None)], schema), run)
    assert to_multiset(table.read()) == to_multiset(
        [(7, Decimal("1.50")), (None, None)]
    )


def test_sql_model_generates_row_hashes_and_surrogate_keys_above_target_max(
    spark, warehouse, run
):
    schema = "sk bigint, digest string, id int, note string"
    table = warehouse.table("t").create_from(
        create_local_dataframe(spark, [(40, "", 1, "old")], schema)
    )
    model_sql = """SELECT next_key('t', 'sk') AS sk, ROW_HASH(id, price, id) AS digest, -- row_hash(
        id, 'row_hash(id)' AS note FROM batch"""
    load = Upsert(target="t", sources=["batch"], keys=["id"], query=model_sql)
    batch_warehouse = with_batch(
        warehouse, [(1, Decimal("0.5")), (22, None)], "id int, price decimal(9,2)"
    )
    load.run(batch_warehouse, run)
    digests = [
        hashlib.md5(encoded_row).hexdigest()
        for encoded_row in (b"1:1|4:0.50|1:1", b"2:22|N|2:22")
    ]
    assert to_multiset(table.read().drop("sk")) == to_multiset(
        zip(digests, [1, 22], 2 * ["row_hash(id)"], strict=True)
    )
    assert to_multiset(table.read().select("sk")) == to_multiset([(41,), (42,)])
    with refused(warehouse, "t", Failure.SCHEMA_MISMATCH):
        replace(load, query=model_sql.replace("'sk'", "'nope'")).run(
            batch_warehouse, run
        )


@pytest.mark.parametrize("first", [D3, "2024-02-30"])
def test_date_range_load_fails_on_invalid_range(warehouse, sliced, run, first):
    load = DateRangeLoad(
        target="t", sources=["batch"], date_column="day", first_date=first, last_date=D2
    )
    with refused(warehouse, "t", Failure.INVALID_SETTING):
        load.run(with_batch(warehouse, [], SCHEMA), run)


def test_purge_keeps_rows_where_predicate_is_null_and_truncates_without_predicate(
    warehouse, table, run
):
    schema = table.read().schema
    assert Purge(target="t", where="id > 1").run(warehouse, run) == Counts(deleted=2)
    assert to_multiset(table.read()) == to_multiset([STORED_ROWS[0], STORED_ROWS[3]])
    assert Purge(target="t").run(warehouse, run) == Counts(deleted=2)
    assert (table.read().count(), table.read().schema) == (0, schema)


def test_delete_by_key_validates_source_and_target_keys_and_counts_deletes(
    warehouse, table, run
):
    load = DeleteByKey(target="t", sources=["batch"], keys=["id"])
    with refused(warehouse, "t", Failure.SCHEMA_MISMATCH, Failure.SCHEMA_MISMATCH):
        replace(load, keys=["nope"]).run(with_batch(warehouse, [], "id int"), run)
    assert load.run(
        with_batch(warehouse, [(2,), (2,), (None,)], "id int"), run
    ) == Counts(deleted=2)
    assert to_multiset(table.read()) == to_multiset([STORED_ROWS[0], STORED_ROWS[3]])
