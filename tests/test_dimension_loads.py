"""Test SCD Type 2, 3 and 6 loads, including history backfill and repair."""

from __future__ import annotations

import hashlib
from dataclasses import replace
from datetime import datetime

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from loadstone import (
    Counts,
    Dimension,
    Failure,
    KeyBuckets,
    RunContext,
    Type3Dimension,
    Warehouse,
)
from loadstone.plans.facts import InferMembers, RekeyFacts
from loadstone.plans.history import (
    ChangeHistoryLoad,
    CompactHistory,
    RepairHistory,
    Rollback,
    Type2Backfill,
    Type3Backfill,
)
from loadstone.plans.sequences import get_delivery_audit_rows, run_deliveries, run_loads
from loadstone.plans.type2 import Type2Load, Type6Load
from loadstone.plans.type3 import Type3Load
from loadstone.sources.scratch import create_local_dataframe
from loadstone.streaming.loads import LatestChangeUpsert
from tests.helpers import (
    SimulatedCrash,
    read_audit_log,
    to_multiset,
    day,
    with_batch,
    refused,
    with_crashing_audit_log,
)

BATCH_SCHEMA = "id int, tier string, note string"
TYPE2_SCHEMA = f"sk bigint, {BATCH_SCHEMA}, active_ind string, valid_from_ts timestamp_ntz, valid_to_ts timestamp_ntz"
TYPE3_SCHEMA = (
    f"{BATCH_SCHEMA}, tier_2 string, tier_1 string, update_date date, hash_key string"
)

DIMENSION = Dimension(["id"], "sk", hash_column=None)
DELTA = Type2Load(target="t", sources=["batch"], dimension=DIMENSION)
FULL = replace(DELTA, strategy="full")
TYPE3_LOAD = Type3Load(
    target="t",
    sources=["batch"],
    dimension=Type3Dimension(["id"], {"tier": ["tier_2", "tier_1"]}),
)


def make_run_context(day_number: int) -> RunContext:
    return RunContext(day(day_number).date(), day(day_number))


def run_daily_loads(load, warehouse, *batches) -> list[Counts]:
    return [
        load.run(with_batch(warehouse, rows, BATCH_SCHEMA), make_run_context(n))
        for n, rows in enumerate(batches, 1)
    ]


def stored(warehouse, rows):
    return warehouse.table("t").create_from(
        create_local_dataframe(warehouse.spark, rows, TYPE2_SCHEMA), "active_ind"
    )


@pytest.fixture
def table(warehouse):
    return warehouse.table("t").create(TYPE2_SCHEMA, "active_ind")


def build_expected_type2_history(extracts: list[dict]) -> list[list]:
    """Build the reference SCD Type 2 history by replaying daily extracts one key at a time."""
    history, active_versions = [], {}
    for day_number, extract in enumerate(extracts, 1):
        for key in [
            key
            for key in active_versions
            if extract.get(key) != tuple(active_versions[key][1:3])
        ]:
            version = active_versions.pop(key)
            version[3], version[5] = "N", day(day_number)
        for key in extract.keys() - active_versions.keys():
            active_versions[key] = [key, *extract[key], "Y", day(day_number), None]
            history.append(active_versions[key])
    return history


EXTRACT_STRATEGY = st.dictionaries(
    st.sampled_from([None, 1, 2, 3, 4, 5]),
    st.tuples(st.sampled_from([None, "", "a"]), st.sampled_from([None, "N"])),
    min_size=3,
)


@settings(
    max_examples=3,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(EXTRACT_STRATEGY, min_size=4, max_size=4))
def test_daily_loads_and_backfill_match_reference_history(
    spark, tmp_path_factory, extracts
):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("history")))
    batches = [
        [(key, *values) for key, values in extract.items()] for extract in extracts
    ]
    daily_table, backfill_table = (
        warehouse.table(name).create(TYPE2_SCHEMA, "active_ind") for name in ("t", "u")
    )
    run_daily_loads(FULL, warehouse, *batches)
    dated_rows = [
        (*row, day(n).date()) for n, rows in enumerate(batches, 1) for row in rows
    ]
    backfill = Type2Backfill(
        target="u",
        sources=["batch"],
        dimension=DIMENSION,
        date_column="day",
        order=["note"],
    )
    backfill.run(
        with_batch(warehouse, dated_rows, f"{BATCH_SCHEMA}, day date"),
        make_run_context(9),
    )

    expected = build_expected_type2_history(extracts)
    assert to_multiset(daily_table.read().drop("sk")) == to_multiset(expected)
    assert to_multiset(daily_table.read().select("sk")) == to_multiset(
        zip(range(1, len(expected) + 1))
    )
    assert to_multiset(backfill_table.read()) == to_multiset(daily_table.read())
    assert (
        replace(FULL, target="u").run(
            with_batch(warehouse, batches[-1], BATCH_SCHEMA), make_run_context(5)
        )
        == Counts()
    )


def test_delta_load_keeps_missing_keys_active_and_closed_versions_are_not_rewritten(
    warehouse, table
):
    counts = run_daily_loads(
        DELTA, warehouse, [(1, "a", ""), (2, "a", "")], [(1, None, "")]
    )
    assert counts == [Counts(inserted=2), Counts(inserted=1, updated=1)]
    closed_files = {
        path for path in table.read().inputFiles() if "active_ind=N" in path
    }
    assert FULL.run(
        with_batch(warehouse, [(1, None, "")], BATCH_SCHEMA), make_run_context(3)
    ) == Counts(deleted=1)
    assert closed_files and closed_files < set(table.read().inputFiles())


def test_small_delta_merges_into_large_dimension(warehouse):
    table = stored(
        warehouse, [(n, n or None, "a", "", "Y", day(1), None) for n in range(100)]
    )
    batch = with_batch(
        warehouse,
        [(None, "a", ""), (1, "b", ""), (2, "a", ""), (500, "a", "")],
        BATCH_SCHEMA,
    )
    assert DELTA.run(batch, make_run_context(2)) == Counts(inserted=2, updated=1)
    assert to_multiset(
        table.read().filter("sk >= 100").select("id", "tier")
    ) == to_multiset([(1, "b"), (500, "a")])


def test_multiple_active_versions_are_compared_individually_unless_duplicate_check_is_enabled(
    warehouse,
):
    table = stored(
        warehouse,
        [(sk, 1, tier, "", "Y", day(1), None) for sk, tier in enumerate("aab")],
    )
    batch = with_batch(warehouse, [(1, "a", "")], BATCH_SCHEMA)
    with refused(warehouse, "t", Failure.DUPLICATE_KEYS):
        replace(DELTA, check_duplicates="Y").run(batch, make_run_context(2))
    assert DELTA.run(batch, make_run_context(2)) == Counts(updated=1)
    assert to_multiset(table.read().select("tier", "active_ind")) == to_multiset(
        [("a", "Y"), ("a", "Y"), ("b", "N")]
    )


def test_rejects_duplicate_batch_keys_and_backdated_loads(warehouse, table):
    DELTA.run(with_batch(warehouse, [(1, "a", "")], BATCH_SCHEMA), make_run_context(5))
    with refused(warehouse, "t", Failure.DUPLICATE_KEYS):
        DELTA.run(
            with_batch(warehouse, [(None, "a", ""), (None, "a", "")], BATCH_SCHEMA),
            make_run_context(6),
        )
    with refused(warehouse, "t", Failure.BACKDATED):
        DELTA.run(
            with_batch(warehouse, [(1, "b", "")], BATCH_SCHEMA), make_run_context(4)
        )


def test_empty_full_load_requires_force_delete(warehouse):
    stored(warehouse, [(1, 1, "a", "", "Y", day(1), None)])
    with refused(warehouse, "t", Failure.EMPTY_SOURCE) as exc_info:
        FULL.run(with_batch(warehouse, [], BATCH_SCHEMA), make_run_context(2))
    assert "force_delete" in str(exc_info.value)
    replace(FULL, force_delete="Y").run(
        with_batch(warehouse, [], BATCH_SCHEMA), make_run_context(2)
    )
    assert read_audit_log(warehouse, "model_status", "del_rec_cnts")[-1] == (
        "SUCCESS",
        1,
    )


@pytest.mark.parametrize(
    "mistake",
    [
        {"strategy": "PARTIAL"},
        {"tracking": "SOME"},
        {"tracking": "ONLY"},
        {"tracking": "ONLY", "tracking_columns": ["tie"]},
        {"dimension": replace(DIMENSION, keys=[])},
        {"dimension": replace(DIMENSION, hash_column="hash_key")},
        {"query": "SELECT *, 1 AS extra FROM batch"},
        {"query": "SELECT id, tier FROM batch"},
        {"force_delete": "maybe"},
    ],
    ids=str,
)
def test_each_invalid_type2_setting_reports_one_validation_error(
    warehouse, table, run, mistake
):
    assert (
        len(
            replace(DELTA, **mistake).problems(
                with_batch(warehouse, [], BATCH_SCHEMA), run
            )
        )
        == 1
    )


def test_supports_custom_control_columns_and_sentinel_end_date(warehouse):
    high_date = datetime(9999, 12, 31)
    dimension = Dimension(
        ["id"], "sk", "live", "since", "until", None, open_end=high_date
    )
    table = warehouse.table("t").create(
        f"sk int, {BATCH_SCHEMA}, live string, since timestamp_ntz, until timestamp_ntz"
    )
    run_daily_loads(
        replace(DELTA, dimension=dimension), warehouse, [(1, "a", "")], [(1, "b", "")]
    )
    assert to_multiset(table.read().select("sk", "live", "until")) == to_multiset(
        [(1, "N", day(2)), (2, "Y", high_date)]
    )
    Rollback(target="t", dimension=dimension, cut_off=day(2)).run(
        warehouse, make_run_context(3)
    )
    assert to_multiset(table.read().select("sk", "live", "until")) == to_multiset(
        [(1, "Y", high_date)]
    )


def test_type6_keeps_current_and_previous_values_on_every_version(warehouse, table):
    load = Type6Load(**vars(DELTA), carried=["tier"])
    counts = run_daily_loads(
        load, warehouse, [(1, "a", "")], [(1, "b", "")], [(1, None, "")]
    )
    assert counts[-1] == Counts(inserted=1, updated=1)
    tiers_df = table.read().select("tier", "previous_tier", "current_tier")
    assert to_multiset(tiers_df) == to_multiset(
        [("a", None, None), ("b", "a", None), (None, "b", None)]
    )


def test_resumed_backlog_applies_and_audits_each_delivery_exactly_once(
    warehouse, table, run
):
    changes = [
        (1, "a", "", day(1)),
        (1, "b", "", day(2)),
        (2, "a", "", day(2)),
        (1, "a", "", day(3)),
    ]
    backlog = with_batch(warehouse, changes, f"{BATCH_SCHEMA}, sent timestamp_ntz")
    load = replace(DELTA, query=lambda df: df.drop("sent"))
    with pytest.raises(SimulatedCrash):
        run_deliveries(load, with_crashing_audit_log(backlog), run, "batch", "sent")
    for _ in range(2):
        run_deliveries(load, backlog, RunContext(run.run_date), "batch", "sent")
    audit_df = get_delivery_audit_rows(load, warehouse, "sent").select(
        "sent", "ins_rec_cnts", "upd_rec_cnts"
    )
    assert to_multiset(audit_df) == to_multiset(
        [(day(1), 1, 0), (day(2), 2, 1), (day(3), 1, 1)]
    )
    assert table.read().count() == 4


def test_out_of_order_delivery_aborts_and_is_audited(warehouse, table, run):
    changes = [(1, tier, "", day(n)) for n, tier in enumerate("abc", 1)]
    load = replace(DELTA, query=lambda df: df.drop("sent"))
    schema = f"{BATCH_SCHEMA}, sent timestamp_ntz"
    run_deliveries(
        load, with_batch(warehouse, changes[::2], schema), run, "batch", "sent"
    )
    with refused(warehouse, "t", Failure.BACKDATED):
        run_deliveries(
            load, with_batch(warehouse, changes, schema), run, "batch", "sent"
        )


def get_files_by_bucket(df) -> dict[str, set[str]]:
    files = {}
    for path in df.inputFiles():
        if "active_ind=N" not in path:
            files.setdefault(path.split("key_bucket=")[1].split("/")[0], set()).add(
                path
            )
    return files


def test_delta_rewrites_only_affected_buckets_and_backlog_only_affected_keys(
    spark, warehouse, run
):
    versions_df = create_local_dataframe(
        spark,
        [(n, n or None, "a", "", "Y", day(1), None) for n in range(100)],
        TYPE2_SCHEMA,
    )
    table = warehouse.table("t").create_from(
        versions_df, "active_ind", KeyBuckets(["id"], 5)
    )
    files_before = get_files_by_bucket(table.read())
    assert DELTA.run(
        with_batch(warehouse, [(None, "b", "")], BATCH_SCHEMA), make_run_context(2)
    ) == Counts(inserted=1, updated=1)
    files_after = get_files_by_bucket(table.read())
    assert sorted(
        files_before[bucket] == files_after[bucket] for bucket in files_before
    ) == [False, True, True, True, True]

    changes = [(key, f"tier {n}", "", day(n)) for n in (3, 4) for key in range(1, 21)]
    backlog = with_batch(warehouse, changes, f"{BATCH_SCHEMA}, sent timestamp_ntz")
    run_deliveries(
        replace(DELTA, query=lambda df: df.drop("sent")), backlog, run, "batch", "sent"
    )
    assert (
        spark.table(table.name).filter("key_bucket = -1 AND active_ind = 'Y'").count()
        == 20
    )
    assert DELTA.run(
        with_batch(warehouse, [(1, "tier 4", ""), (2, "z", "")], BATCH_SCHEMA),
        make_run_context(5),
    ) == Counts(1, 1)
    assert to_multiset(table.read().groupBy("active_ind").count()) == to_multiset(
        [("Y", 100), ("N", 42)]
    )


def test_streaming_upsert_rewrites_only_affected_bucket_of_rows_and_applied_changes(
    warehouse, run
):
    table = warehouse.table("t").create(BATCH_SCHEMA, buckets=KeyBuckets(["id"], 5))
    load = LatestChangeUpsert(target="t", sources=["batch"], keys=["id"], order=["n"])
    load.run(
        with_batch(
            warehouse,
            [(key, "a", "", 5) for key in range(100)],
            f"{BATCH_SCHEMA}, n int",
        ),
        run,
    )
    files_before = {
        section: get_files_by_bucket(table.read(section))
        for section in ("rows", "applied_changes")
    }
    for change, expected_counts in [
        ((7, "b", "", 6), Counts(inserted=1, deleted=1)),
        ((7, "late", "", 4), Counts()),
    ]:
        assert (
            load.run(with_batch(warehouse, [change], f"{BATCH_SCHEMA}, n int"), run)
            == expected_counts
        )
    for section, files in files_before.items():
        assert (
            sum(
                files[bucket] == current_files
                for bucket, current_files in get_files_by_bucket(
                    table.read(section)
                ).items()
            )
            == 4
        )
    assert to_multiset(table.read().filter("tier <> 'a'")) == to_multiset(
        [(7, "b", "")]
    )


@pytest.mark.parametrize(
    ("tracking", "columns"), [("ONLY", ["tier"]), ("EXCEPT", ["note"])]
)
def test_only_tracked_column_changes_create_versions(
    warehouse, table, tracking, columns
):
    load = replace(DELTA, tracking=tracking, tracking_columns=columns)
    run_daily_loads(
        load,
        warehouse,
        [(1, "a", "x"), (2, "a", "x")],
        [(1, "a", "dropped"), (2, None, "taken")],
    )
    assert to_multiset(
        table.read().select("id", "tier", "note", "active_ind")
    ) == to_multiset([(1, "a", "x", "Y"), (2, "a", "x", "N"), (2, None, "taken", "Y")])


def test_repair_fixes_invalid_intervals_idempotently_and_preserves_gaps(warehouse, run):
    intervals = [("Y", 1, None), ("N", 2, 9), ("N", 4, 3), ("Y", 5, 6), ("N", 8, 7)]
    rows = [
        (sk, None, "a", "", flag, day(start), day(end))
        for sk, (flag, start, end) in enumerate(intervals)
    ]
    table = stored(
        warehouse,
        [
            *rows,
            (5, 1, "a", "", "N", day(1), None),
            (6, 2, "a", "", "N", day(1), day(2)),
        ],
    )
    repair = RepairHistory(target="t", dimension=DIMENSION)
    assert [repair.run(warehouse, run) for _ in range(2)] == [
        Counts(updated=6),
        Counts(),
    ]
    expected = [
        (sk, "N" if end else "Y", day(end))
        for sk, end in enumerate([2, 4, 5, 6, 8, None, 2])
    ]
    assert to_multiset(
        table.read().select("sk", "active_ind", "valid_to_ts")
    ) == to_multiset(expected)


def test_rerunning_earlier_date_is_noop_and_forced_rerun_is_rejected(warehouse):
    table = warehouse.table("t").create(TYPE3_SCHEMA)
    first_batch, second_batch = (
        with_batch(warehouse, [(1, tier, "")], BATCH_SCHEMA) for tier in "ab"
    )
    for batch, day_number in [(first_batch, 1), (second_batch, 2), (first_batch, 1)]:
        counts = run_loads([TYPE3_LOAD], batch, make_run_context(day_number))
    assert counts == {"t": Counts(inserted=1)}
    assert to_multiset(
        table.read().select("tier", "tier_1", "update_date")
    ) == to_multiset([("b", "a", day(2).date())])
    assert len(read_audit_log(warehouse, "audit_sk")) == 2
    with refused(warehouse, "t", Failure.BACKDATED):
        run_loads([TYPE3_LOAD], first_batch, make_run_context(1), rerun=True)


def test_rolled_back_date_can_be_reloaded(warehouse):
    table = stored(warehouse, [(1, 1, "a", "", "Y", day(1), None)])
    rows_before = to_multiset(table.read())
    run_loads(
        [FULL],
        with_batch(warehouse, [(1, "wrong", "")], BATCH_SCHEMA),
        make_run_context(2),
    )
    rollback = Rollback(target="t", name="undo", dimension=DIMENSION, cut_off=day(2))
    assert rollback.run(warehouse, make_run_context(3)) == Counts(updated=1, deleted=1)
    assert to_multiset(table.read()) == rows_before
    run_loads(
        [FULL], with_batch(warehouse, [(1, "b", "")], BATCH_SCHEMA), make_run_context(2)
    )
    assert to_multiset(table.read().select("tier", "active_ind")) == to_multiset(
        [("a", "N"), ("b", "Y")]
    )


def test_key_map_tracks_surrogate_keys_across_repeated_compactions(warehouse, run):
    values = [("a", "x"), ("a", "y"), ("a", "y"), ("b", "y")]
    versions = [
        (n, 1, *value, "N", day(n), day(n + 1)) for n, value in enumerate(values, 1)
    ]
    table = stored(warehouse, [*versions, (5, 1, "b", "y", "Y", day(6), None)])
    for tracked_columns in (["tier", "note"], ["tier"]):
        counts = CompactHistory(
            target="t", dimension=DIMENSION, tracked=tracked_columns
        ).run(warehouse, run)
        assert counts == Counts(updated=1, deleted=1)
    assert to_multiset(table.read().select("sk", "valid_to_ts")) == to_multiset(
        [(1, day(4)), (4, day(5)), (5, None)]
    )
    assert to_multiset(table.read("key_map")) == to_multiset(
        [(1, 1), (2, 1), (3, 1), (4, 4), (5, 5)]
    )


def test_compacted_surrogate_keys_are_not_reused_and_facts_are_rekeyed(
    spark, warehouse
):
    table = stored(
        warehouse,
        [(1, 1, "a", "x", "N", day(1), day(2)), (2, 1, "a", "y", "Y", day(2), None)],
    )
    sales_df = create_local_dataframe(
        spark,
        [(1, "east"), (2, "west"), (3, "west"), (None, "west")],
        "k int, shop string",
    )
    fact_table = warehouse.table("facts").create_from(sales_df, "shop")
    east_files = {
        path for path in fact_table.read().inputFiles() if "shop=east" in path
    }
    CompactHistory(target="t", dimension=DIMENSION, tracked=["tier"]).run(
        warehouse, make_run_context(3)
    )
    DELTA.run(with_batch(warehouse, [(7, "b", "")], BATCH_SCHEMA), make_run_context(4))
    assert to_multiset(table.read().select("sk", "id")) == to_multiset([(1, 1), (3, 7)])

    rekey = RekeyFacts(target="facts", versions="t", column="k")
    assert [rekey.run(warehouse, make_run_context(5)) for _ in range(2)] == [
        Counts(updated=1),
        Counts(),
    ]
    assert to_multiset(fact_table.read().select("k")) == to_multiset(
        zip([1, 1, 3, None])
    )
    assert east_files and east_files < set(fact_table.read().inputFiles())


def test_inferred_member_is_inserted_once_and_superseded_by_real_member(warehouse):
    table = stored(warehouse, [(7, 1, "a", "", "N", day(1), day(2))])
    fact_rows = [(1, day(1)), (2, day(3)), (2, None), (None, day(1))]
    fact_batch = with_batch(warehouse, fact_rows, "id int, at timestamp_ntz")
    load = InferMembers(
        target="t", sources=["batch"], dimension=DIMENSION, seen_at="at"
    )
    assert [load.run(fact_batch, make_run_context(4)) for _ in range(2)] == [
        Counts(inserted=1),
        Counts(),
    ]
    DELTA.run(with_batch(warehouse, [(2, "b", "")], BATCH_SCHEMA), make_run_context(5))
    assert to_multiset(table.read().filter("id = 2")) == to_multiset(
        [(8, 2, None, None, "N", day(3), day(5)), (9, 2, "b", "", "Y", day(5), None)]
    )


def test_late_changes_are_ordered_by_event_time_and_null_timestamps_are_rejected(
    warehouse, table, run
):
    undated_change = (1, "z", "", None, 9)
    change_log = [
        (1, "a", "", day(1), 1),
        (1, "a", "", day(3), 2),
        (1, "x", "", day(2), 3),
        (1, "b", "", day(2), 4),
    ]
    load = ChangeHistoryLoad(
        target="t", sources=["batch"], dimension=DIMENSION, changed_at="at", order=["n"]
    )
    changes = [*change_log, (1, "a", "", day(4), 5), undated_change]
    for _ in range(2):
        load.run(
            with_batch(warehouse, changes, f"{BATCH_SCHEMA}, at timestamp_ntz, n int"),
            run,
        )
    intervals_df = table.read().select("tier", "valid_from_ts", "valid_to_ts")
    assert to_multiset(intervals_df) == to_multiset(
        [("a", day(1), day(2)), ("b", day(2), day(3)), ("a", day(3), None)]
    )
    assert to_multiset(table.read().select("sk")) == to_multiset([(1,), (2,), (3,)])
    assert to_multiset(table.read("rejects")) == to_multiset([undated_change])


def test_late_batch_restores_or_removes_versions_and_preserves_other_surrogate_keys(
    warehouse, table, run
):
    load = ChangeHistoryLoad(
        target="t", sources=["batch"], dimension=DIMENSION, changed_at="at", order=["n"]
    )

    def load_and_get_surrogate_keys(*changes):
        rows = [
            (key, tier, "", day(day_number), day_number)
            for key, tier, day_number in changes
        ]
        load.run(
            with_batch(warehouse, rows, f"{BATCH_SCHEMA}, at timestamp_ntz, n int"), run
        )
        return {
            (row.id, row.tier, row.valid_from_ts.day): row.sk
            for row in table.read().collect()
        }

    before = load_and_get_surrogate_keys(
        (None, "a", 1), (None, "a", 5), (1, "a", 3), (2, "a", 1)
    )
    after = load_and_get_surrogate_keys((None, "b", 3), (1, "a", 2))
    assert set(before) == {(None, "a", 1), (1, "a", 3), (2, "a", 1)}
    assert set(after) == {
        (None, "a", 1),
        (None, "b", 3),
        (None, "a", 5),
        (1, "a", 2),
        (2, "a", 1),
    }
    assert all(
        after[version] == before[version] for version in after.keys() & before.keys()
    )
    assert {after[version] for version in after.keys() - before.keys()} == {4, 5, 6}


def test_type3_shifts_history_counts_tracked_changes_and_matches_backfill(warehouse):
    daily_table, backfill_table = (
        warehouse.table(name).create(TYPE3_SCHEMA) for name in ("t", "u")
    )
    batches = [
        [(None, tier, f"note {n}")]
        for n, tier in enumerate(["a", "b", None, "d", "d"], 1)
    ]
    one_update = Counts(updated=1)
    assert run_daily_loads(TYPE3_LOAD, warehouse, *batches) == [
        Counts(inserted=1),
        one_update,
        one_update,
        one_update,
        Counts(),
    ]
    digest = hashlib.md5(b"N|1:d|6:note 1").hexdigest()
    assert to_multiset(daily_table.read()) == to_multiset(
        [(None, "d", "note 1", "b", None, day(4).date(), digest)]
    )

    dated_rows = [(*rows[0], day(n).date()) for n, rows in enumerate(batches, 1)]
    backfill = Type3Backfill(
        target="u",
        sources=["batch"],
        dimension=TYPE3_LOAD.dimension,
        date_column="day",
        order=["note"],
    )
    backfill.run(
        with_batch(warehouse, dated_rows, f"{BATCH_SCHEMA}, day date"),
        make_run_context(9),
    )
    assert to_multiset(backfill_table.read()) == to_multiset(daily_table.read())


def test_type3_adds_missing_history_columns_only_when_enabled(warehouse, run):
    table = warehouse.table("t").create(TYPE3_SCHEMA)
    load = replace(
        TYPE3_LOAD,
        dimension=Type3Dimension(["id"], {"note": ["note_1"]}),
        versions_retained=2,
    )
    batch = with_batch(warehouse, [(1, "a", "x")], BATCH_SCHEMA)
    with refused(warehouse, "t", Failure.INVALID_SETTING, Failure.SCHEMA_MISMATCH):
        load.run(batch, run)
    schema_evolution_load = replace(load, versions_retained=1, add_missing_columns="Y")
    with refused(warehouse, "t", Failure.DUPLICATE_KEYS):
        schema_evolution_load.run(
            with_batch(warehouse, 2 * [(1, "a", "x")], BATCH_SCHEMA), run
        )
    assert "note_1" not in table.read().columns
    run_daily_loads(schema_evolution_load, warehouse, [(1, "a", "x")], [(1, "b", "y")])
    assert to_multiset(table.read().select("tier", "note", "note_1")) == to_multiset(
        [("a", "y", "x")]
    )
