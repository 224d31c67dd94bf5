"""Streaming loads match their batch results across micro-batch splits, restarts and replays."""

from __future__ import annotations

import shutil
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from loadstone.audit import AuditLog
from loadstone.jobs import streams
from loadstone.jobs.common import open_warehouse, table_path, tonight
from loadstone.jobs.type2 import CHANGE_FEED_LOAD
from loadstone.streaming.feeds import StreamingSource, read_parquet_stream
from loadstone.streaming.loads import IdempotentAppend
from tests.helpers import read_audit_log, to_multiset
from tests.sample_tables import run_query


class UnreachableLog(AuditLog):
    def append(self, entries):
        raise OSError("the audit log is unreachable")


def fail_after_first_write(source: StreamingSource, warehouse) -> None:
    """Fail after the micro-batch is written but before Spark commits it, forcing a replay."""
    original_audit_log, warehouse.audit = warehouse.audit, UnreachableLog(
        warehouse.audit.table
    )
    with pytest.raises(StreamingQueryException, match="unreachable"):
        source.catch_up(warehouse, tonight)
    warehouse.audit = original_audit_log


@pytest.mark.parametrize(
    ("load", "target_schema", "sql"),
    [
        (
            streams.RECORDS_LOAD,
            streams.RECORDS_SCHEMA,
            streams.STREAM_TO_INTEGRATION_SQL,
        ),
        (streams.ORPHANS_LOAD, streams.ORPHANS_SCHEMA, streams.STREAM_ORPHAN_CHECK_SQL),
        (streams.TOTALS_LOAD, streams.TOTALS_SCHEMA, streams.STREAM_CONTROL_TOTALS_SQL),
        (streams.CURRENT_CUSTOMERS_LOAD, None, streams.STREAM_SCD1_UPSERT_SQL),
    ],
    ids=["records", "orphans", "totals", "customers"],
)
def test_stream_matches_batch_with_shuffled_files_replay_and_restart(
    spark, harsh_tables, tmp_path, load, target_schema, sql
):
    if target_schema:
        warehouse = open_warehouse(spark, harsh_tables)
        schema = streams.LEDGER_SCHEMA
        warehouse.table(load.target).create(target_schema)
    else:
        warehouse = open_warehouse(spark, harsh_tables, load.target)
        schema = streams.FEED_SCHEMA
    *early_files, late_file = sorted(
        Path(table_path(harsh_tables, load.sources[0])).iterdir()
    )
    source = StreamingSource(
        read_parquet_stream(spark, str(tmp_path), schema, max_batch_bytes=1), load
    )

    for file in early_files:
        shutil.copy(file, tmp_path)
    fail_after_first_write(source, warehouse)
    source.catch_up(warehouse, tonight)
    shutil.copy(late_file, tmp_path)
    streaming_query = source.start(warehouse, tonight, interval="100 milliseconds")
    streaming_query.processAllAvailable()
    streaming_query.stop()

    assert to_multiset(warehouse.read(load.target)) == to_multiset(
        run_query(harsh_tables, sql)
    )
    assert read_audit_log(warehouse, "model_status") == 3 * [("SUCCESS",)]
    if not target_schema:
        null_key_rows = run_query(
            harsh_tables, "FROM customer_feed WHERE c_custkey IS NULL"
        )
        assert to_multiset(warehouse.read("customer_dim1.rejects")) == to_multiset(
            null_key_rows
        )


def test_change_batches_apply_exactly_once_and_stale_batch_fails_stream(
    spark, harsh_tables, tmp_path
):
    warehouse = open_warehouse(spark, harsh_tables, "customer_dim2")
    changes = pq.read_table(table_path(harsh_tables, "customer_feed"))
    batch_timestamps = sorted(pc.unique(changes["batch_ts"]).to_pylist())
    stream_df = read_parquet_stream(
        spark, str(tmp_path), streams.FEED_SCHEMA, max_batch_bytes=None
    )
    source = StreamingSource(stream_df, CHANGE_FEED_LOAD, delivered_at="batch_ts")

    pq.write_table(
        changes.filter(pc.field("batch_ts") < batch_timestamps[4]),
        tmp_path / "early.parquet",
    )
    fail_after_first_write(source, warehouse)
    pq.write_table(
        changes.filter(pc.field("batch_ts") >= batch_timestamps[4]),
        tmp_path / "late.parquet",
    )
    source.catch_up(warehouse, tonight)
    expected = to_multiset(run_query(harsh_tables, streams.STREAM_SCD2_DELTA_SQL))
    assert to_multiset(warehouse.read("customer_dim2").drop("hash_key")) == expected
    assert read_audit_log(warehouse, "model_status") == len(batch_timestamps) * [
        ("SUCCESS",)
    ]

    pq.write_table(
        changes.filter(pc.field("batch_ts") == batch_timestamps[0]),
        tmp_path / "stale.parquet",
    )
    with pytest.raises(StreamingQueryException, match="PRECEDES"):
        source.catch_up(warehouse, tonight)


def test_streaming_sql_model_is_idempotent_after_checkpoint_reset(
    spark, warehouse, tmp_path
):
    input_dir = tmp_path / "arrivals"
    input_dir.mkdir()
    table = warehouse.table("t").create("id bigint, twice bigint")
    load = IdempotentAppend(
        target="t",
        sources=["new"],
        query="SELECT *, id * 2 AS twice FROM new",
        record_id="id",
    )
    for run_number in (1, 2):
        pq.write_table(
            pa.table({"id": [run_number, run_number]}),
            input_dir / f"{run_number}.parquet",
        )
        stream_df = read_parquet_stream(spark, str(input_dir), "id bigint")
        StreamingSource(
            stream_df, load, checkpoint=str(tmp_path / f"checkpoint-{run_number}")
        ).catch_up(warehouse, tonight)
    assert to_multiset(table.read()) == to_multiset([(1, 2), (2, 4)])
