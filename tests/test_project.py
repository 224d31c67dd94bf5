"""Tests for project files, the CLI and configured data quality checks."""

from __future__ import annotations

import hashlib
import shutil
from pathlib import Path

import pytest

from loadstone import LoadAborted, Warehouse
from loadstone.cli import main
from loadstone.jobs.streams import STREAM_SCD1_UPSERT_SQL
from loadstone.jobs.type2 import SCD2_FULL_SQL
from loadstone.plans.validation import (
    ColumnsExist,
    NoOrphans,
    NotEmpty,
    TableSelection,
    UniqueKeys,
    run_checks,
)
from loadstone.project import Project
from tests.helpers import read_audit_log, to_multiset, with_batch
from tests.sample_tables import run_query

EXAMPLES_DIR = Path(__file__).parent.parent / "examples"


def make_cli_runner(project_file: str, **variables):
    var_args = [f"--var={name}={value}" for name, value in variables.items()]
    return lambda command, *options: main(
        [
            command,
            str(EXAMPLES_DIR / project_file),
            "--run-date=2024-11-08",
            *var_args,
            *options,
        ]
    )


def test_nightly_example_end_to_end(spark, small_tables, tmp_path, capsys):
    run_cli = make_cli_runner("nightly.toml", data=small_tables, warehouse=tmp_path)
    assert run_cli("validate") == 1
    assert "customer_dim2 does not exist" in capsys.readouterr().err
    assert (
        run_cli("init")
        == run_cli("validate")
        == run_cli("load", "--models", "customer_int")
        == 0
    )
    assert run_cli("check") == 1
    assert (
        run_cli("load", "--load-ts=2024-11-09T02:00")
        == run_cli("check")
        == run_cli("report")
        == 0
    )

    warehouse = Warehouse(spark, str(tmp_path))
    assert to_multiset(warehouse.read("customer_dim2")) == to_multiset(
        run_query(small_tables, SCD2_FULL_SQL)
    )
    assert read_audit_log(warehouse, "model_name").count(("customer_int",)) == 1
    assert "not_run" in capsys.readouterr().out
    assert run_cli("load", "--models", "nope") == 1


def test_files_example_end_to_end(spark, tmp_path, capsys):
    landing_dir = tmp_path / "drop"
    landing_dir.mkdir()
    (landing_dir / "a.csv").write_text("header\n5,Ada,15,1.50,RETAIL\n")
    (landing_dir / "b.txt").write_text(
        'title\nheader\n1|1|\\N|08.11.2024|2.50|"as is\n'
    )
    run_cli = make_cli_runner(
        "files.toml", drop=landing_dir, warehouse=tmp_path / "warehouse"
    )
    assert run_cli("init") == run_cli("load") == run_cli("files") == 0
    assert (
        hashlib.md5((landing_dir / "b.txt").read_bytes()).hexdigest()
        in capsys.readouterr().out
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    assert to_multiset(warehouse.read("customer_regions")) == to_multiset(
        [("a.csv", 5, "ASIA")]
    )
    assert to_multiset(
        warehouse.read("ledger_lines").select("c_custkey", "memo")
    ) == to_multiset([(None, '"as is')])


def test_streams_example_loads_new_files_incrementally(spark, harsh_tables, tmp_path):
    feed_dir = tmp_path / "arrivals"
    feed_dir.mkdir()
    run_cli = make_cli_runner(
        "streams.toml", data=harsh_tables, feed=feed_dir, warehouse=tmp_path
    )
    assert run_cli("init") == 0
    for file in Path(harsh_tables, "customer_feed.parquet").iterdir():
        shutil.copy(file, feed_dir)
        assert run_cli("stream", "--model=customer_dim1") == 0
    warehouse = Warehouse(spark, str(tmp_path))
    assert to_multiset(warehouse.read("customer_dim1")) == to_multiset(
        run_query(harsh_tables, STREAM_SCD1_UPSERT_SQL)
    )
    assert read_audit_log(warehouse, "model_status") == 3 * [("SUCCESS",)]


def test_all_project_file_errors_are_reported_together(spark, tmp_path):
    project_file = tmp_path / "project.toml"
    project_file.write_text("""
        warehouse.location = "${where}"
        tables.t = {}
        model = {}
        loads = [{ type = "type9" }, { type = "purge", target = "t", wher = "true" }]
        """)
    with pytest.raises(
        LoadAborted, match="(?s)where.*model.*schema or adopt.*type9.*wher"
    ):
        Project.read(spark, project_file)


def test_all_checks_run_and_are_audited_despite_errors(warehouse, run):
    checks = {
        "no table": NotEmpty("absent"),
        "no column": UniqueKeys("batch", ["nope"]),
        "no rows": NotEmpty(TableSelection("batch", "id > 9")),
        "columns": ColumnsExist(["batch"], ["ID", "boss"]),
        "orphans": NoOrphans("batch", "batch", ["boss"], parent_keys=["id"]),
    }
    report = run_checks(
        checks,
        with_batch(warehouse, [(1, None), (None, 1), (3, 9)], "id int, boss int"),
        run,
    )
    expected = list(zip(checks, [1, 1, 1, 0, 2], "FFFPF", strict=True))
    assert to_multiset(report) == to_multiset(expected)
    assert read_audit_log(warehouse, "audit_chk_desc", "audit_chk_fl") == [
        (name, flag) for name, _, flag in expected
    ]
