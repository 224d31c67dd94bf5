"""Jobs that load customer and ledger files from a stage.

These jobs read files rather than tables, so each takes the warehouse and the stage.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from loadstone.audit import Counts
from loadstone.context import RunContext
from loadstone.functions.regions import nation_region
from loadstone.jobs.common import (
    CUSTOMER_COLUMNS,
    CUSTOMER_KEY,
    CUSTOMER_SCHEMA,
    CUSTOMER_SCD2,
    MONEY_TOTAL_TYPE,
    ETL_METADATA_SCHEMA,
    loaded,
)
from loadstone.operators.keys import get_latest_per_key
from loadstone.plans.files import LOADED_FILES, FileLoad
from loadstone.plans.preflight import Flag
from loadstone.plans.sequences import run_loads
from loadstone.plans.staging import IntegrationLoad
from loadstone.plans.type2 import Type2Load
from loadstone.sources.formats import FILE_LINE, Delimited, JsonLines, SparkFormat
from loadstone.sources.stages import FILE_MODIFIED, FILE_NAME, Stage
from loadstone.warehouse import Warehouse

CUSTOMER_CSV = Delimited(skip_header=1)

FORMATS = {
    "ledger_pipe": Delimited(
        delimiter="|",
        quote=None,
        null_text="\\N",
        date_format="dd.MM.yyyy",
        skip_header=2,
    ),
    "parquet": SparkFormat("parquet"),
    "orc": SparkFormat("orc"),
    "xml": SparkFormat(
        "xml",
        {"rowTag": "record", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"},
    ),
}

LEDGER_FILE_SCHEMA = "txn_id bigint, line_no int, c_custkey bigint, txn_date date, amount decimal(18,2), memo string"
EXPORT_SCHEMA = "record_id bigint, c_custkey bigint, txn_date date, txn_ts timestamp_ntz, amount decimal(18,2)"


def _run_file_load(
    warehouse: Warehouse, table_schema: str, load: FileLoad
) -> DataFrame:
    """Create the target table if it does not exist, run the file load, and return the table."""
    _ensure_table(warehouse, load.target, table_schema)
    return loaded(warehouse, load)


def _ensure_table(warehouse: Warehouse, name: str, schema: str) -> None:
    table = warehouse.table(name)
    if not table.exists():
        table.create(schema)


def load_customer_csv(
    warehouse: Warehouse, stage: Stage, allow_empty: Flag = False
) -> DataFrame:
    """Append new CRM CSV files to a staging table, recording each row's run number and source file."""
    load = FileLoad(
        target="crm_customers",
        stage=stage,
        file_format=CUSTOMER_CSV,
        allow_empty=allow_empty,
    )
    return _run_file_load(
        warehouse, f"run_no int, file_name string, {CUSTOMER_SCHEMA}", load
    )


def load_customer_json(warehouse: Warehouse, stage: Stage) -> DataFrame:
    """Append the web shop's new JSON Lines files to a staging table."""
    load = FileLoad(target="web_customers", stage=stage, file_format=JsonLines())
    return _run_file_load(warehouse, f"file_name string, {CUSTOMER_SCHEMA}", load)


def load_ledger_files(warehouse: Warehouse, stage: Stage) -> DataFrame:
    """Append new pipe-delimited ledger files to a staging table using a named file format."""
    load = FileLoad(
        target="ledger_lines",
        stage=stage,
        file_format="ledger_pipe",
        named_formats=FORMATS,
    )
    return _run_file_load(warehouse, f"file_name string, {LEDGER_FILE_SCHEMA}", load)


def _balances_by_region(customers: DataFrame) -> DataFrame:
    return customers.select(
        nation_region(col("c_nationkey")).alias("region"),
        col("c_custkey").alias("customer_id"),
        (col("c_acctbal") * 100).cast("bigint").alias("balance_cents"),
    )


def load_regional_balances(warehouse: Warehouse, stage: Stage) -> DataFrame:
    """Load CRM CSV files, transforming each row to region, customer ID and balance in cents."""
    load = FileLoad(
        target="regional_balances",
        stage=stage,
        file_format=CUSTOMER_CSV,
        schema=CUSTOMER_SCHEMA,
        transform=_balances_by_region,
    )
    return _run_file_load(
        warehouse, "region string, customer_id bigint, balance_cents bigint", load
    )


def load_export_totals(
    warehouse: Warehouse, stage: Stage, file_format: str
) -> DataFrame:
    """Load a ledger export in the named format and return control totals per transaction date."""
    load = FileLoad(
        target=f"export_{file_format}",
        stage=stage,
        file_format=file_format,
        named_formats=FORMATS,
    )
    return (
        _run_file_load(warehouse, EXPORT_SCHEMA, load)
        .groupBy(lit(file_format).alias("file_format"), "txn_date")
        .agg(
            count("*").alias("row_count"),
            count_distinct("c_custkey").alias("customer_count"),
            F.sum("amount").cast(MONEY_TOTAL_TYPE).alias("amount"),
            F.max("txn_ts").alias("last_ts"),
        )
    )


def load_raw_lines(
    warehouse: Warehouse, stage: Stage, *, force: Flag = False, purge: Flag = False
) -> DataFrame:
    """Archive each file's raw lines, skipping the header. The stage may be empty, e.g. after a purge."""
    raw_line_format = Delimited(delimiter=None, skip_header=1)
    load = FileLoad(
        target="raw_lines",
        stage=stage,
        file_format=raw_line_format,
        force=force,
        purge=purge,
        allow_empty=True,
    )
    return _run_file_load(warehouse, "file_name string, line string", load)


def get_file_status(warehouse: Warehouse, target: str, stage: Stage) -> DataFrame:
    """Return each file's load count, its row count in the target, and whether it is still staged."""
    table = warehouse.table(target)
    sources = {
        "loaded": table.read(LOADED_FILES),
        "stored": table.read(),
        "staged": stage.listing(),
    }
    load_history, target_rows, staged_files = (
        df.select(FILE_NAME, lit(source).alias("place"))
        for source, df in sources.items()
    )
    load_count, stored_count, staged_count = (
        count_if(col("place") == source) for source in sources
    )
    return (
        load_history.union(target_rows)
        .union(staged_files)
        .groupBy(FILE_NAME)
        .agg(
            load_count.cast("int").alias("times_loaded"),
            stored_count.alias("rows_in_table"),
            (staged_count > 0).alias("still_staged"),
        )
    )


def preview_customer_rejects(stage: Stage) -> DataFrame:
    """Validate CRM files without loading, reporting reject counts, reasons and the first reject's position."""
    report = CUSTOMER_CSV.validate(stage, CUSTOMER_SCHEMA)
    return report.withColumnRenamed("malformed", "wrong_width")


def _get_latest_customers(landed: DataFrame) -> DataFrame:
    latest_records = get_latest_per_key(
        landed, CUSTOMER_KEY, [FILE_MODIFIED, FILE_NAME, FILE_LINE]
    )
    return latest_records.select(*CUSTOMER_COLUMNS)


def load_files_to_dimension(
    warehouse: Warehouse, stage: Stage, run: RunContext
) -> dict[str, Counts]:
    """Load CRM files through the staging and integration layers into the SCD2 customer dimension.

    Each layer is validated and audited, and a rerun for the same date resumes at the first layer
    that did not complete.
    """
    file_metadata_schema = (
        f"{FILE_NAME} string, {FILE_MODIFIED} timestamp_ntz, {FILE_LINE} bigint"
    )
    _ensure_table(warehouse, "crm_landed", f"{file_metadata_schema}, {CUSTOMER_SCHEMA}")
    _ensure_table(warehouse, "crm_int", f"{ETL_METADATA_SCHEMA}, {CUSTOMER_SCHEMA}")
    layers = [
        FileLoad(
            target="crm_landed",
            stage=stage,
            file_format=replace(CUSTOMER_CSV, trailing_zeros=True),
        ),
        IntegrationLoad(
            target="crm_int",
            sources=["crm_landed"],
            query=_get_latest_customers,
            keys=CUSTOMER_KEY,
            check_duplicates=True,
        ),
        Type2Load(target="customer_dim2", sources=["crm_int"], dimension=CUSTOMER_SCD2),
    ]
    return run_loads(layers, warehouse, run)
