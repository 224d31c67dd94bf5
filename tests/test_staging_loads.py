"""Tests for staging and integration loads, and the execution steps shared by all loads."""

from __future__ import annotations

import hashlib
from dataclasses import replace

import pytest

from loadstone import Counts, RunContext
from loadstone.plans.sequences import run_loads
from loadstone.plans.type1 import FlagLoad
from loadstone.sources.scratch import create_local_dataframe
from tests.helpers import (
    SimulatedCrash,
    read_audit_log,
    with_batch,
    with_crashing_audit_log,
)

SCHEMA = "id int, name string"


@pytest.fixture
def table(spark, warehouse):
    return warehouse.table("t").create_from(
        create_local_dataframe(spark, [(0, "old")], SCHEMA)
    )


def test_crash_before_audit_write_is_recovered_exactly_once(warehouse, table, run):
    batch_warehouse = with_batch(warehouse, [(1, "a")], SCHEMA)
    loads = [FlagLoad(target="t", sources=["batch"])]
    with pytest.raises(SimulatedCrash):
        run_loads(loads, with_crashing_audit_log(batch_warehouse), run)
    assert read_audit_log(warehouse, "ins_rec_cnts") == []
    assert run_loads(loads, batch_warehouse, RunContext(run.run_date)) == {
        "t": Counts(inserted=1)
    }
    run_loads(loads, with_crashing_audit_log(batch_warehouse), run)
    assert read_audit_log(warehouse, "invocation_id", "ins_rec_cnts") == [
        (run.invocation_id, 1)
    ]
    assert table.read().count() == 2
    run_loads(loads, batch_warehouse, run, rerun=True)
    assert table.read().count() == 3
