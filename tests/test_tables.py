"""Tests for stored tables, warehouse name resolution, scratch space and the audit log."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from loadstone import Counts, Failure, KeyBuckets, Warehouse
from loadstone.audit import AuditEntry, AuditLog
from loadstone.plans.housekeeping import Defragment
from loadstone.plans.type1 import FlagLoad, Upsert
from loadstone.sources.catalog import CatalogTable
from loadstone.sources.scratch import (
    freeze,
    create_local_dataframe,
    scratch_scope,
    get_shared_folder,
)
from loadstone.sources.tables import ConcurrentLoadError
from tests.helpers import (
    SimulatedCrash,
    read_audit_log,
    to_multiset,
    with_batch,
    refused,
)

SHOP_SCHEMA = "id int, shop string, note string"
UPSERT = Upsert(target="t", sources=["batch"], keys=["id"])


def append(table, rows, section="rows"):
    with table.draft() as draft:
        draft.append(rows, section)
        draft.publish()


def test_unpublished_draft_is_not_visible_and_is_cleaned_up(spark, warehouse):
    table = warehouse.table("t").create("id bigint")
    with table.draft() as draft:
        assert draft.append(spark.range(3)).count == 3
        assert (draft.read().count(), table.read().count()) == (3, 0)
    assert table.unused_folders() == []


def test_overwrite_preserves_reader_snapshot_and_reports_unused_folders(
    spark, warehouse
):
    table = warehouse.table("t").create_from(spark.range(2))
    snapshot_df = table.read()
    with table.draft() as draft:
        draft.clear()
        draft.append(spark.range(5, 6))
        draft.publish()
    assert (to_multiset(snapshot_df), to_multiset(table.read())) == (
        to_multiset([(0,), (1,)]),
        to_multiset([(5,)]),
    )
    assert len(table.unused_folders()) == 1


def test_concurrent_write_conflict_rejects_second_commit(spark, warehouse):
    table = warehouse.table("t").create("id bigint")
    with pytest.raises(ConcurrentLoadError), table.draft() as stale_draft:
        stale_draft.append(spark.range(1))
        append(table, spark.range(7, 8))
        stale_draft.publish()
    assert to_multiset(table.read()) == to_multiset([(7,)])
    assert table.unused_folders() == []


def test_special_partition_values_round_trip(spark, warehouse):
    values = [
        None,
        " ",
        "Y",
        "007",
        "a/b=c",
        "50%",
        "x+y",
        "é😀\t",
        "{*}",
        "it's ${env:HOME}\\",
    ]
    rows = list(enumerate(values))
    table = warehouse.table("t").create_from(
        create_local_dataframe(spark, rows, "id int, Flag string"), "flag"
    )
    assert to_multiset(table.read()) == to_multiset(rows)
    for row in rows:
        assert to_multiset(table.draft().take({"FLAG": [row[1]]})) == to_multiset([row])
    with table.draft() as draft:
        draft.append(draft.take({"flag": values}).filter("id % 2 = 0"))
        draft.publish()
    assert to_multiset(table.read()) == to_multiset(rows[::2])


@pytest.mark.parametrize(
    "value", ["", "__HIVE_DEFAULT_PARTITION__", "é😀\0"], ids=ascii
)
def test_rejects_partition_value_not_representable_in_path(spark, warehouse, value):
    with pytest.raises(Exception, match="cannot hold this flag"):
        warehouse.table("t").create_from(
            create_local_dataframe(spark, [(1, value)], "id int, flag string"), "flag"
        )


@pytest.mark.parametrize(
    "layout", [(), ("shop",), ("shop", KeyBuckets(["id"], 4))], ids=str
)
def test_spark_sql_reads_current_rows_in_existing_and_new_catalogs(
    spark, warehouse, run, layout
):
    warehouse.table("t").create(SHOP_SCHEMA, *layout)
    for batch in (
        [(1, "a", "1st"), (2, None, "1st")],
        [(1, "b", "2nd")],
        [(2, None, "3rd"), (3, "c", "3rd")],
    ):
        UPSERT.run(with_batch(warehouse, batch, SHOP_SCHEMA), run)
    expected = to_multiset([(1, "b", "2nd"), (2, None, "3rd"), (3, "c", "3rd")])
    # Use another database name to simulate a new process with no tables registered in its catalog.
    reopened_warehouse = Warehouse(
        spark, warehouse.folder.uri, database=f"{warehouse.database}_later"
    )
    assert (
        to_multiset(reopened_warehouse.read("t")) == expected
        and reopened_warehouse.audit.read().count() == 3
    )
    for database in (warehouse.database, reopened_warehouse.database):
        assert (
            to_multiset(
                spark.newSession().sql(f"SELECT id, shop, note FROM {database}.t")
            )
            == expected
        )
        assert spark.newSession().table(f"{database}.etl_audit").count() == 3


@pytest.mark.parametrize("partitioning", ["", "PARTITIONED BY (shop)"])
def test_upserts_into_existing_catalog_table_by_qualified_name(
    spark, warehouse, run, tmp_path, partitioning
):
    database = f"{warehouse.database}_sales"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{tmp_path}/sales'")
    spark.sql(
        f"CREATE TABLE {database}.t (id int, note string, shop string) USING parquet {partitioning}"
    )
    spark.sql(f"INSERT INTO {database}.t VALUES (1, 'old', 'a'), (2, 'old', 'b')")
    batch_warehouse = with_batch(warehouse, [(1, "b", "new")], SHOP_SCHEMA)
    assert replace(UPSERT, target=f"{database}.t").run(batch_warehouse, run) == Counts(
        inserted=1, deleted=1
    )
    assert to_multiset(spark.table(f"{database}.t")) == to_multiset(
        [(1, "new", "b"), (2, "old", "b")]
    )
    with refused(warehouse, f"{database}.u", Failure.TARGET_MISSING):
        replace(UPSERT, target=f"{database}.u").run(batch_warehouse, run)


@pytest.mark.parametrize("step", ["set_location", "add_partitions", "set_property"])
def test_interrupted_publish_is_completed_on_next_access(
    spark, warehouse, run, monkeypatch, step
):
    def simulate_crash(*_args):
        raise SimulatedCrash

    table = warehouse.table("t").create_from(
        create_local_dataframe(spark, [(1, "a", "old"), (2, "b", "old")], SHOP_SCHEMA),
        "shop",
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(CatalogTable, step, simulate_crash)
        UPSERT.run(with_batch(warehouse, [(1, "b", "new")], SHOP_SCHEMA), run)
    assert to_multiset(table.read()) == to_multiset([(1, "b", "new"), (2, "b", "old")])


def test_append_to_overwritten_partition_preserves_existing_rows(spark, warehouse, run):
    table = warehouse.table("t").create(SHOP_SCHEMA, "shop")
    for row in [(1, "a", "old"), (1, "a", "new"), (2, "a", "added")]:
        UPSERT.run(with_batch(warehouse, [row], SHOP_SCHEMA), run)
    assert to_multiset(table.read()) == to_multiset(
        [(1, "a", "new"), (2, "a", "added")]
    )


def test_load_does_not_modify_adopted_files(spark, warehouse, run, tmp_path):
    create_local_dataframe(spark, [(1, "a", "old")], SHOP_SCHEMA).write.parquet(
        str(tmp_path / "given")
    )
    files_before = sorted((tmp_path / "given").iterdir())
    table = warehouse.table("t").adopt(str(tmp_path / "given"), "shop")
    FlagLoad(target="t", sources=["batch"]).run(
        with_batch(warehouse, [(2, "a", "new")], SHOP_SCHEMA), run
    )
    assert to_multiset(table.read()) == to_multiset([(1, "a", "old"), (2, "a", "new")])
    assert sorted((tmp_path / "given").iterdir()) == files_before


def test_filter_on_partition_column_prunes_other_partitions(spark, warehouse):
    df = create_local_dataframe(
        spark, [(1, date(2024, 1, 1)), (2, date(2024, 1, 2))], "id int, day date"
    )
    table = warehouse.table("t").create_from(df, "day")
    (pruned_file,) = [
        path for path in table.read().inputFiles() if "2024-01-02" in path
    ]
    # Deliberately corrupt the file so that any attempt to read it fails.
    Path(pruned_file.removeprefix("file://")).write_bytes(b"not parquet")
    assert to_multiset(
        table.read().filter("day = '2024-01-01'").select("id")
    ) == to_multiset([(1,)])


def test_create_rejects_existing_table_and_float_partition_column(warehouse):
    warehouse.table("t").create("id int")
    with pytest.raises(FileExistsError):
        warehouse.table("t").create("id int")
    with pytest.raises(ValueError, match="slice"):
        warehouse.table("u").create("x double", "x")


def test_defragment_compacts_files_and_preserves_rows(spark, warehouse, run):
    table = warehouse.table("t").create("id bigint")
    for section in ("rows", "rows", "rejects", "rejects"):
        append(table, spark.range(4), section)
    Defragment(target="t").run(warehouse, run)
    for name in ("t", "t.rejects"):
        assert len(warehouse.read(name).inputFiles()) == 1
        assert to_multiset(warehouse.read(name)) == to_multiset(2 * list(zip(range(4))))


def test_names_resolve_to_stored_tables_then_sources_then_catalog(spark, tmp_path):
    sources = {"t": spark.range(2), "gone": str(tmp_path / "gone")}
    warehouse = Warehouse(spark, str(tmp_path), sources)
    spark.range(3).createOrReplaceTempView("in_catalog")
    assert (warehouse.read("t").count(), warehouse.read("in_catalog").count()) == (2, 3)
    warehouse.table("t").create("id bigint")
    assert warehouse.read("t").count() == 0
    assert [warehouse.find(name) for name in ("gone", "never", "no such name")] == [
        None
    ] * 3


def test_scratch_data_is_written_to_shared_folder_and_cleaned_up(spark):
    shared_folder = get_shared_folder(spark)
    assert (
        spark.conf.get("spark.checkpoint.dir") in freeze(spark.range(1)).inputFiles()[0]
    )
    names_before = shared_folder.names()
    with scratch_scope():
        assert freeze(spark.range(3)).count() == 3
    assert shared_folder.names() == names_before


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_concurrent_audit_writers_get_distinct_keys(warehouse, run):
    def write_audit_entry(model):
        AuditLog(warehouse.audit.table).append(
            [AuditEntry.ending_now(run, model, run.now())]
        )

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(write_audit_entry, "abcd"))
    keys, models = zip(
        *read_audit_log(warehouse, "audit_sk", "model_name"), strict=True
    )
    assert (keys, sorted(models)) == ((1, 2, 3, 4), list("abcd"))


def test_audit_append_does_not_read_existing_rows(warehouse, run):
    warehouse.audit.append(
        [AuditEntry.ending_now(replace(run, run_date="2024-01-01"), "a", run.now())]
    )
    (existing_file,) = warehouse.audit.read().inputFiles()
    assert "/etl_run_dt=2024-01-01/" in existing_file
    # Deliberately corrupt the file so that any attempt to read it fails.
    Path(existing_file.removeprefix("file://")).write_bytes(b"not parquet")
    for model in "bc":
        warehouse.audit.append([AuditEntry.ending_now(run, model, run.now())])
    run_date_df = warehouse.audit.read().filter("etl_run_dt = '2024-01-02'")
    assert to_multiset(run_date_df.select("audit_sk", "model_name")) == to_multiset(
        [(2, "b"), (3, "c")]
    )
    assert warehouse.audit.table.folder.names() == ["data-rows", "progress.json"]
