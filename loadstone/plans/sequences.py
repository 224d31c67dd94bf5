"""Run multiple loads, or one load over multiple batches, resuming from the last commit on restart."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, regexp_extract

from loadstone.audit import SUCCESS, Counts
from loadstone.context import RunContext
from loadstone.errors import Failure, LoadAborted, ValidationFailure, raise_on_failures
from loadstone.functions.times import epoch_micros, from_epoch_micros, timestamp_literal
from loadstone.plans.base import Load
from loadstone.plans.progress import BUSINESS_DATES, Batch
from loadstone.sources.scratch import freeze, scratch_scope
from loadstone.warehouse import Warehouse

# Pending deliveries are materialized once, partitioned by this column, so each run scans only its own.
_DELIVERY = "delivery_micros"


def validate_loads(
    loads: Sequence[Load], warehouse: Warehouse, run: RunContext, *, audit: bool = False
) -> None:
    """Validate the settings, tables and columns of all loads, and raise all failures together.

    If ``audit`` is set, each load that fails validation is also logged as aborted.
    """
    name_counts = Counter(load.model_name for load in loads)
    failures = [
        ValidationFailure(Failure.INVALID_SETTING, f"{count} loads are named {name}")
        for name, count in name_counts.items()
        if count > 1
    ]
    for load in loads:
        load_failures = load.problems(warehouse, run)
        if load_failures and audit:
            load.audit_abort(warehouse, run, run.now(), LoadAborted(*load_failures))
        failures += [
            replace(failure, detail=f"{load.model_name}: {failure.detail}")
            for failure in load_failures
        ]
    raise_on_failures(failures)


def run_loads(
    loads: Sequence[Load], warehouse: Warehouse, run: RunContext, *, rerun: bool = False
) -> dict[str, Counts]:
    """Run a business date's loads in order, with a shared load timestamp and invocation ID.

    Nothing is loaded unless all pending loads pass validation. Execution stops at the first failure.
    On restart, loads that have ever completed for the date are skipped unless ``rerun`` is set.
    """
    run = run.pinned()
    batch = Batch(BUSINESS_DATES, str(run.business_date))
    pending_loads = [
        load for load in loads if rerun or not load.progress(warehouse).counts_of(batch)
    ]
    validate_loads(pending_loads, warehouse, run, audit=True)
    return {
        load.model_name: load.run(warehouse, run, batch, rerun=rerun) for load in loads
    }


def run_deliveries(
    load: Load,
    warehouse: Warehouse,
    run: RunContext,
    source: str,
    delivered_at: str,
    series: str = "backlog",
) -> dict[datetime, Counts]:
    """Run a load once per delivery, oldest first, using the delivery timestamp as the load timestamp.

    Progress is committed with the target's rows, so each delivery is applied and audited exactly once,
    even after an interruption. Its timestamp is appended to the invocation ID in the audit log.
    A delivery that arrives after a newer one has been applied aborts the run, and the abort is audited.

    Args:
        load: A load that reads ``source``. It receives the rows of one delivery at a time.
        warehouse: The warehouse containing the source and target tables.
        run: Supplies the business date and the invocation ID prefix.
        source: The name of the table containing the deliveries.
        delivered_at: The delivery timestamp column in ``source``. Must not contain nulls.
        series: The batch series for these deliveries. Progress is tracked separately for each series.
    """
    source_df, delivery_ts = warehouse.read(source), col(delivered_at).cast(
        "timestamp_ntz"
    )
    timestamps = [ts for (ts,) in source_df.select(delivery_ts).distinct().collect()]
    if None in timestamps:
        raise_on_failures(
            [
                ValidationFailure(
                    Failure.INVALID_SETTING, f"{source} has rows without {delivered_at}"
                )
            ]
        )
    batches = {ts: Batch(series, ts.isoformat()) for ts in sorted(timestamps)}
    applied_times = set(
        map(datetime.fromisoformat, load.progress(warehouse).names_in(series))
    )
    pending_times = [ts for ts in batches if ts not in applied_times]

    def build_context(ts: datetime) -> RunContext:
        return replace(run, load_ts=ts, invocation_id=f"{run.invocation_id}@{ts}")

    if pending_times and applied_times and pending_times[0] < max(applied_times):
        detail = f"the delivery of {pending_times[0]} was never applied, but that of {max(applied_times)} was"
        abort_error = LoadAborted(ValidationFailure(Failure.BACKDATED, detail))
        load.audit_abort(
            warehouse, build_context(pending_times[0]), run.now(), abort_error
        )
        raise abort_error

    counts = {}
    with scratch_scope():
        if len(pending_times) > 1:
            pending_df = source_df.filter(
                delivery_ts >= timestamp_literal(pending_times[0])
            )
            source_df = freeze(
                pending_df.withColumn(_DELIVERY, epoch_micros(delivery_ts)), _DELIVERY
            )
            load = load.for_backlog(
                warehouse.with_rows(source, source_df.drop(_DELIVERY)),
                build_context(pending_times[0]),
            )
            delivery_ts = from_epoch_micros(col(_DELIVERY))
        for ts, batch in batches.items():
            delivery_df = source_df.filter(delivery_ts == timestamp_literal(ts)).drop(
                _DELIVERY
            )
            counts[ts] = load.run(
                warehouse.with_rows(source, delivery_df), build_context(ts), batch
            )
    return counts


def get_delivery_audit_rows(
    load: Load, warehouse: Warehouse, delivered_at: str
) -> DataFrame:
    """Return the audit rows for a load's applied deliveries, each with its delivery timestamp."""
    delivery_ts = regexp_extract("invocation_id", r"@([^@]+)\z", 1).try_cast(
        "timestamp_ntz"
    )
    is_applied = (col("model_name") == load.model_name) & (
        col("model_status") == SUCCESS
    )
    return (
        warehouse.audit.read()
        .filter(is_applied & delivery_ts.isNotNull())
        .withColumn(delivered_at, delivery_ts)
    )
