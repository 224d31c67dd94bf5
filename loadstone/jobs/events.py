"""Jobs that parse raw JSON order events into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadstone.jobs.common import loaded, open_warehouse, read
from loadstone.operators.variant import PayloadField, profile_json_paths
from loadstone.plans.variant import FlattenLoad, VariantLoad

EVENT_MEMBERS = {
    "event_type": PayloadField("$.type", "string"),
    "event_ts": PayloadField("$.ts", "timestamp_ntz"),
    "c_custkey": PayloadField("$.customer.key", "bigint"),
    "total": PayloadField("$.total", "decimal(18,2)"),
    "paid": PayloadField("$.paid", "boolean"),
    "line_count": PayloadField("$.lines", "int", length=True),
}
LINE_MEMBERS = {
    "sku": PayloadField("$.sku", "string"),
    "qty": PayloadField("$.qty", "int"),
    "price": PayloadField("$.price", "decimal(18,2)"),
}


def _members_to_ddl(fields: dict[str, PayloadField]) -> str:
    return ", ".join(f"{name} {field.type}" for name, field in fields.items())


def variant_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the typed order events table, quarantining malformed payloads."""
    warehouse = open_warehouse(spark, data_dir)
    warehouse.table("order_events").create(
        f"event_id bigint, {_members_to_ddl(EVENT_MEMBERS)}"
    )
    load = VariantLoad(
        target="order_events",
        sources=["variant_stg"],
        payload="payload",
        members=EVENT_MEMBERS,
        carried=["event_id"],
    )
    return loaded(warehouse, load)


def variant_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the order lines child table by exploding each event's ``lines`` array."""
    warehouse = open_warehouse(spark, data_dir)
    warehouse.table("order_lines").create(
        f"event_id bigint, line_index int, {_members_to_ddl(LINE_MEMBERS)}"
    )
    load = FlattenLoad(
        target="order_lines",
        sources=["variant_stg"],
        payload="payload",
        array_path="$.lines",
        index_column="line_index",
        members=LINE_MEMBERS,
        carried=["event_id"],
    )
    return loaded(warehouse, load)


def variant_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each JSON path and value type in the events to detect schema drift from the mappings above."""
    return profile_json_paths(
        read(spark, data_dir, "variant_stg"), "payload", "loaded_ts"
    )
