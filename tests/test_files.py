"""Tests for stages, file formats and file loads. The malformed records are synthetic."""

from __future__ import annotations

import gzip
import hashlib
from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from loadstone import Counts, Failure, LoadAborted
from loadstone.jobs import files as file_jobs
from loadstone.jobs.common import CUSTOMER_SCHEMA, VALIDITY_SCHEMA
from loadstone.plans.files import FileLoad
from loadstone.sources.formats import Delimited, JsonLines, SparkFormat
from loadstone.sources.scratch import create_local_dataframe
from loadstone.sources.stages import InternalStage, Stage
from tests.helpers import (
    SimulatedCrash,
    read_audit_log,
    to_multiset,
    day,
    refused,
    with_crashing_audit_log,
)
from tests.line_rules import (
    customer_from_csv,
    customer_from_json,
    ledger_from_pipes,
    numbered_records,
)
from tests.sample_tables import run_query

CSV_EDGE_CASES = [
    '1,"a ""b"", c",2,-3.5," "',
    '"1","","2","3",""""',
    ",,,,",
    "007,\\N,-0,9999999999999999.99,NULL",
    f'1,"{"x" * 50_000}",2,3,😀',
    *(" ", "1,a,2,3", "1,a,2,3,b,", '1,"a,2,3,b', '1,"a"x,2,3,b'),
    *(f"{key},a,2,3,b" for key in (" 1", "+1", "1.0", "1e3", "١", 2**63, -(2**63))),
    *(f"1,a,2,{balance},b" for balance in ("1.005", ".5", "1.", 10**16)),
    f"1,a,{2**31},3,b",
]
PIPE_DELIMITED_EDGE_CASES = [
    "\\N|\\N|\\N|\\N|\\N|\\N",
    *(f"1|2|3|29.02.2024|4|{memo}" for memo in ("", '"quoted"', " \\N", "a\rb", "a|b")),
    *(
        f"1|2|3|{text}|4|m"
        for text in ("29.02.2023", "2024-02-01", "", "01.01.0000", "01.01.2024 ")
    ),
    "|2|3|01.01.2024|4|m",
]
JSON_EDGE_CASES = [
    *(
        "{}",
        " {} ",
        "[]",
        "[{}]",
        "null",
        "7",
        "{} x",
        "{},{}",
        "{}]",
        "{'c_name':'a'}",
        '{"a":NaN}',
    ),
    '{"c_name":"\\u00e9\\n\\"","c_mktsegment":"","C_CUSTKEY":"x","z":1,"z":[2]}',
    *(
        f'{{"c_custkey":{key}}}'
        for key in ("null", '"1"', "1.0", "1e2", "true", "[1]", 2**63, "01")
    ),
    *(
        f'{{"c_acctbal":{n}}}'
        for n in ("1.005", "-1.005", "1e2", "25e-3", "1e400", '"1"', 10**16)
    ),
    *(
        f'{{"c_name":"7e1","c_acctbal":{n}}}'
        for n in ("1.23456789012345678e15", "0.004" + "9" * 38)
    ),
    '{"c_name":7}',
    '{"c_name":{}}',
]


def write_stage(spark, stage_dir: Path, files: dict[str, str], **options) -> Stage:
    for name, content in files.items():
        (stage_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (stage_dir / name).write_bytes(content.encode())
    return Stage(spark, str(stage_dir), **options)


def put(stage: InternalStage, *files: tuple) -> InternalStage:
    schema = "file_name string, content string, last_modified timestamp_ntz"
    stage.put(create_local_dataframe(stage.folder.spark, files, schema))
    return stage


@pytest.mark.parametrize(
    ("stage_name", "job", "target", "header_lines", "rule", "odd_lines"),
    [
        (
            "crm_csv",
            file_jobs.load_customer_csv,
            "crm_customers",
            1,
            customer_from_csv,
            CSV_EDGE_CASES,
        ),
        (
            "ledger_pipe",
            file_jobs.load_ledger_files,
            "ledger_lines",
            2,
            ledger_from_pipes,
            PIPE_DELIMITED_EDGE_CASES,
        ),
        (
            "web_json",
            file_jobs.load_customer_json,
            "web_customers",
            0,
            customer_from_json,
            JSON_EDGE_CASES,
        ),
    ],
    ids=["csv", "pipes", "json"],
)
def test_loaded_and_rejected_records_match_reference_parser(
    spark,
    warehouse,
    tmp_path,
    medium_tables,
    stage_name,
    job,
    target,
    header_lines,
    rule,
    odd_lines,
):
    sample_sql = (
        f"SELECT file_name, content FROM stage_files WHERE stage_name = '{stage_name}'"
    )
    files = dict(run_query(medium_tables, sample_sql))
    files["odd name/x=1/é+%[1].txt"] = "\n" * header_lines + "\r\n\r\n".join(odd_lines)
    files["empty"] = ""
    loaded_df = job(warehouse, write_stage(spark, tmp_path / "the stage", files))

    parse_results = [
        (name, line_number, line, rule(line))
        for name, content in files.items()
        for line_number, line in numbered_records(content, header_lines)
    ]
    valid_rows = [
        (name, *parsed)
        for name, _, _, parsed in parse_results
        if isinstance(parsed, tuple)
    ]
    rejects_df = warehouse.read(f"{target}.rejects").select(
        "file_name", "file_line", "raw_record", "reject_reason"
    )
    assert to_multiset(rejects_df) == to_multiset(
        result for result in parse_results if isinstance(result[3], str)
    )
    assert to_multiset(loaded_df.drop("run_no")) == to_multiset(valid_rows)
    assert to_multiset(
        warehouse.read(f"{target}.loaded_files").select("file_name")
    ) == to_multiset(zip(files))


def test_multi_split_file_skips_header_once_and_preserves_line_numbers(
    spark, tmp_path, warehouse, run
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "500")
    lines = [
        "title",
        "n",
        *(str(n) if n % 100 else "" for n in range(3, 1200)),
        "bad",
        'a"b',
    ]
    stage = write_stage(
        session, tmp_path / "stage", {"big": "\n".join(lines), "none": ""}
    )
    assert (
        next(stage.in_groups(stage.listing()))
        .read()
        .select("split_start")
        .distinct()
        .count()
        > 5
    )

    file_format = Delimited(skip_header=2)
    table = warehouse.table("t").create("file_line bigint, n int")
    FileLoad(target="t", stage=stage, file_format=file_format).run(warehouse, run)
    valid_rows = [(n, n) for n in range(3, 1200) if n % 100]
    assert to_multiset(table.read()) == to_multiset(valid_rows)
    report_df = file_format.validate(stage, "n int")
    assert to_multiset(report_df) == to_multiset(
        [("big", len(valid_rows), 1, 1, 1200), ("none", 0, 0, 0, None)]
    )


def test_parses_double_boolean_timestamp_and_binary_from_gzip_file(
    any_spark, tmp_path, warehouse, run
):
    schema = "f double, b boolean, t timestamp_ntz, x binary"
    lines = ["1e3;TRUE;2024-10-06 02:15:00.5;0aff", "-2;n;2024-01-01T00:00:00;"]
    lines += ["1f;;;", ";maybe;;", ";;noon;", ";;;abc"]
    (tmp_path / "stage").mkdir()
    (tmp_path / "stage/a.csv.gz").write_bytes(gzip.compress("\n".join(lines).encode()))
    table = warehouse.table("t").create(schema)
    stage = Stage(any_spark, str(tmp_path / "stage"))
    FileLoad(target="t", stage=stage, file_format=Delimited(delimiter=";")).run(
        warehouse, run
    )
    assert to_multiset(table.read()) == to_multiset(
        [
            (1000, True, datetime(2024, 10, 6, 2, 15, 0, 500_000), b"\x0a\xff"),
            (-2, False, day(1), None),
        ]
    )
    assert table.read("rejects").count() == 4


@pytest.mark.parametrize("name", ["parquet", "orc", "xml"])
def test_native_spark_formats_round_trip(spark, tmp_path, warehouse, name):
    rows = [
        (1, 5, date(2024, 1, 2), datetime(2024, 1, 2, 3, 4, 5, 6), Decimal("-0.01")),
        (2, *[None] * 4),
    ]
    df = create_local_dataframe(spark, rows, file_jobs.EXPORT_SCHEMA)
    df.write.save(str(tmp_path / "stage"), name, **file_jobs.FORMATS[name].options)
    totals_df = file_jobs.load_export_totals(
        warehouse, Stage(spark, str(tmp_path / "stage")), name
    )
    assert to_multiset(warehouse.read(f"export_{name}")) == to_multiset(rows)
    assert to_multiset(totals_df.filter("txn_date IS NULL")) == to_multiset(
        [(name, None, 1, 0, None, None)]
    )


def test_spark_csv_reader_loads_multiline_records(spark, tmp_path, warehouse, run):
    stage = write_stage(spark, tmp_path / "stage", {"a.csv": '1,"two\nlines"\nx,bad\n'})
    table = warehouse.table("t").create("id int, note string")
    multiline_format = SparkFormat("csv", {"multiLine": "true"})
    FileLoad(target="t", stage=stage, file_format=multiline_format).run(warehouse, run)
    assert to_multiset(table.read()) == to_multiset([(1, "two\nlines")])
    assert to_multiset(
        table.read("rejects").select("file_name", "reject_reason")
    ) == to_multiset([("a.csv", "malformed")])


def test_loaded_files_are_not_reread_unless_forced(spark, tmp_path, warehouse, run):
    stage_dir = tmp_path / "stage"
    stage = write_stage(spark, stage_dir, {"notes.txt": "not JSON"}, pattern="*.json*")
    (stage_dir / "a.json.gz").write_bytes(gzip.compress(b'{"n":1}'))
    table = warehouse.table("t").create("run_no int, file_name string, n int")
    load = FileLoad(target="t", stage=stage, file_format=JsonLines())
    with pytest.raises(SimulatedCrash):
        load.run(with_crashing_audit_log(warehouse), run)
    assert load.run(warehouse, run) == Counts()
    assert replace(load, force="Y").run(warehouse, run) == Counts(inserted=1)

    write_stage(
        spark, stage_dir, {"a.json.gz": "no longer readable", "b.json": '{"n":1}'}
    )
    load.run(warehouse, run)
    assert to_multiset(table.read()) == to_multiset(
        [(1, "a.json.gz", 1), (3, "a.json.gz", 1), (4, "b.json", 1)]
    )
    assert read_audit_log(warehouse, "ins_rec_cnts") == [(1,), (0,), (1,), (1,)]


def test_files_are_purged_only_after_rows_are_committed(spark, warehouse, run):
    stage = put(InternalStage(spark), ("a/1", "1\nx", day(1)), ("a/empty", "", day(1)))
    warehouse.table("t").create("file_name string, n int")
    load = FileLoad(
        target="t", stage=stage, file_format=Delimited(), purge="Y", max_rejects=0
    )
    with refused(warehouse, "t", Failure.REJECTED_RECORDS):
        load.run(warehouse, run)
    assert stage.listing().count() == 2
    replace(load, max_rejects=1).run(warehouse, run)
    assert stage.listing().isEmpty()
    put(stage, ("a/1", "7", day(2)))
    load.run(warehouse, run)
    put(stage, ("b", "2", day(2)))
    status_df = file_jobs.get_file_status(warehouse, "t", stage)
    assert to_multiset(status_df) == to_multiset(
        [("a/1", 1, 1, True), ("a/empty", 1, 0, False), ("b", 0, 0, True)]
    )


def test_file_load_reports_all_validation_failures_together(
    spark, tmp_path, warehouse, run
):
    (tmp_path / "empty").mkdir()
    invalid = Failure.INVALID_SETTING
    for dir_name in ("empty", "absent"):
        stage = Stage(spark, str(tmp_path / dir_name))
        with refused(
            warehouse,
            "t",
            Failure.TARGET_MISSING,
            invalid,
            invalid,
            Failure.STAGE_MISSING,
        ):
            FileLoad(target="t", stage=stage, file_format="unknown", purge="Y").run(
                warehouse, run
            )
        with pytest.raises(LoadAborted):
            stage.manifest()


def test_empty_stage_can_be_allowed(spark, warehouse):
    stage = InternalStage(spark)
    assert file_jobs.load_raw_lines(warehouse, stage, purge="Y").isEmpty()
    assert file_jobs.get_file_status(warehouse, "raw_lines", stage).isEmpty()


def test_manifest_includes_empty_files_and_truncates_timestamps_to_seconds(
    awkward_spark,
):
    files = [
        ("a b/é.gz", "é\r\n", datetime(2024, 10, 6, 2, 15, 7, 999_999)),
        ("empty", "", day(1)),
    ]
    assert to_multiset(
        put(InternalStage(awkward_spark), *files).manifest()
    ) == to_multiset(
        (
            name,
            len(content.encode()),
            hashlib.md5(content.encode()).hexdigest(),
            modified_at.replace(microsecond=0),
        )
        for name, content, modified_at in files
    )


def test_internal_stage_accepts_any_file_name_without_path_traversal(
    spark, warehouse, run
):
    names = [
        "_b.csv",
        ".c",
        "_SUCCESS",
        "x_2024-11-07T01:02:03.csv",
        "../escape",
        "/a//b/",
        "é %7E~+*._COPYING_",
    ]
    stage = put(
        InternalStage(spark), *((name, str(n), day(1)) for n, name in enumerate(names))
    )
    staged_paths = [
        path
        for path in Path(stage.folder.uri.removeprefix("file:")).rglob("*")
        if path.is_file()
    ]
    assert len(staged_paths) == len(names)
    table = warehouse.table("t").create("n int, file_name string")
    FileLoad(target="t", stage=stage, file_format=Delimited(), files_per_read=3).run(
        warehouse, run
    )
    assert to_multiset(table.read()) == to_multiset(enumerate(names))
    assert to_multiset(stage.manifest().select("file_name")) == to_multiset(zip(names))


def test_hidden_files_are_listed_and_rejected_once(spark, tmp_path, warehouse, run):
    files = {
        "a.csv": "1",
        "_b.csv": "2",
        ".old/c.csv": "3",
        "_SUCCESS": "",
        "_temporary/0/d.csv": "4",
    }
    stage = write_stage(spark, tmp_path / "stage", files)
    table = warehouse.table("t").create("n int")
    load = FileLoad(target="t", stage=stage, file_format=Delimited())
    with refused(warehouse, "t", Failure.REJECTED_RECORDS):
        replace(load, max_rejects=1).run(warehouse, run)
    assert [load.run(warehouse, run) for _ in range(2)] == [
        Counts(inserted=1),
        Counts(),
    ]
    expected_rejects = [("_b.csv", "hidden_file"), (".old/c.csv", "hidden_file")]
    assert to_multiset(
        table.read("rejects").select("file_name", "reject_reason")
    ) == to_multiset(expected_rejects)
    assert stage.manifest().count() == 3


def test_transforms_customers_and_previews_rejects(spark, warehouse):
    stage = put(
        InternalStage(spark),
        ("a", "header\n1,Ada,15,1.50,\n2,,,-0.07,\nx,,,,\n3", day(1)),
        ("b", "", day(1)),
    )
    assert to_multiset(
        file_jobs.load_regional_balances(warehouse, stage)
    ) == to_multiset([("ASIA", 1, 150), ("UNKNOWN", 2, -7)])
    assert to_multiset(file_jobs.preview_customer_rejects(stage)) == to_multiset(
        [("a", 2, 1, 1, 4), ("b", 0, 0, 0, None)]
    )


def test_pipeline_keeps_latest_record_per_key_and_recovers_from_crash(
    spark, warehouse, run
):
    stage = put(
        InternalStage(spark),
        ("z.csv", "header\n1,oldest,,,\n2,older,,,", day(1).replace(microsecond=100)),
        (
            "y.csv",
            "header\n2,newer,,1.500,\n2,rounded,,1.501,",
            day(1).replace(microsecond=900),
        ),
        ("a.csv", "header\n1,earlier name,,,", day(2)),
        ("b.csv", "header\n1,earlier line,,,\n1,last,,,\n1,bad,x,,", day(2)),
    )
    schema = (
        f"customer_sk bigint, {CUSTOMER_SCHEMA}, {VALIDITY_SCHEMA}, hash_key string"
    )
    dimension = warehouse.table("customer_dim2").create(schema)
    with pytest.raises(SimulatedCrash):
        file_jobs.load_files_to_dimension(
            with_crashing_audit_log(warehouse), stage, run
        )
    for _ in range(2):
        file_jobs.load_files_to_dimension(warehouse, stage, run)
    assert to_multiset(dimension.read().select("c_custkey", "c_name")) == to_multiset(
        [(1, "last"), (2, "newer")]
    )
    expected_inserts = [("crm_landed", 6), ("crm_int", 2), ("customer_dim2", 2)]
    assert read_audit_log(warehouse, "model_name", "ins_rec_cnts") == expected_inserts
