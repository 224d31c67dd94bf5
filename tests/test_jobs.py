"""Tests that each job with a SQL specification returns exactly the same rows as that query.

Each job runs on the sample tables, and on their edge-case variant in a session with adverse settings.
"""

from __future__ import annotations

import importlib
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

from loadstone import jobs
from tests.helpers import to_multiset
from tests.sample_tables import run_query


def load_job_specs() -> dict:
    specs = {}
    for module_info in pkgutil.iter_modules(jobs.__path__):
        members = vars(importlib.import_module(f"{jobs.__name__}.{module_info.name}"))
        for name, value in members.items():
            if name.endswith("_SQL"):
                job_name = name.removesuffix("_SQL").lower()
                specs[job_name] = members[job_name], value
    return specs


JOBS = load_job_specs()


@pytest.fixture(scope="module")
def settings(spark, awkward_spark, small_tables, harsh_tables):
    return {"sample": (spark, small_tables), "harsh": (awkward_spark, harsh_tables)}


@pytest.fixture(scope="module")
def results(request, settings):
    """Run the selected jobs concurrently, since each spends most of its time waiting."""

    def run_job(job, tables):
        df = JOBS[job][0](*settings[tables])
        return df.columns, to_multiset(df)

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["job"], case["tables"]): pool.submit(run_job, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", JOBS)
@pytest.mark.parametrize("tables", ["sample", "harsh"])
def test_job_matches_sql_spec(results, settings, job, tables):
    data_dir, sql = settings[tables][1], JOBS[job][1]
    columns, rows = results[job, tables].result()
    assert columns == [name for name, *_ in run_query(data_dir, f"DESCRIBE {sql}")]
    assert rows == to_multiset(run_query(data_dir, sql))
