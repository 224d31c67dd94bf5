"""Row hash and surrogate key macros for SQL models.

Any output column of a model may be one of these macro calls::

    row_hash(txn_id, line_no) AS key_hash_key
    next_key('txn_lines', 'line_sk') AS line_sk

``row_hash`` computes the stored row hash of its arguments. ``next_key`` assigns consecutive keys to the
output rows, starting after the maximum value in the given table and column. Neither can be a SQL UDF,
which has fixed argument types and sees one row at a time. Each call is instead rewritten as a struct
that carries its arguments to the output, where it is replaced with the library's own expression.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructField, StructType

from loadstone.functions.columns import exclude_names
from loadstone.functions.hashing import canonical_text, hash_canonical_texts, row_hash
from loadstone.operators.keys import get_max_surrogate_key, with_surrogate_key
from loadstone.plans.preflight import Preflight
from loadstone.sources.scratch import freeze
from loadstone.warehouse import Warehouse, run_sql

_HASH, _KEY = "row_hash", "next_key"

# Also match literals, quoted identifiers and comments so that their contents are not rewritten.
_MACRO_CALL_PATTERN = re.compile(
    rf"""(?P<hash>\b{_HASH}\s*\()
    | \b{_KEY}\s*\(\s*'(?P<table>[\w.]+)'\s*,\s*'(?P<column>\w+)'\s*\)
    | '(?:[^'\\]|\\.)*' | "(?:[^"\\]|\\.)*" | `[^`]*` | --[^\n]* | /\*.*?\*/""",
    re.IGNORECASE | re.VERBOSE | re.DOTALL,
)


def run_model(
    sql: str, tables: Mapping[str, DataFrame], preflight: Preflight
) -> DataFrame:
    """Build a model's DataFrame with its row hashes. Surrogate keys stay null until ``with_requested_keys``."""
    df = run_sql(
        preflight.warehouse.spark,
        _MACRO_CALL_PATTERN.sub(_rewrite_call_as_struct, sql),
        tables,
    )
    for column in df.schema:
        fields = (
            column.dataType.fields if isinstance(column.dataType, StructType) else []
        )
        macro_name, *macro_args = fields[0].name.split(" ") if fields else [None]
        if macro_name == f"_{_HASH}":
            positional_schema = StructType(
                [StructField(str(i), f.dataType) for i, f in enumerate(fields)]
            )
            args_struct = col(column.name).cast(positional_schema)
            canonical_values = [
                canonical_text(args_struct[str(i)], f.dataType)
                for i, f in enumerate(fields)
                if i
            ]
            df = df.withColumn(column.name, hash_canonical_texts(canonical_values))
        elif macro_name == f"_{_KEY}":
            preflight.source_has(
                preflight.source(macro_args[0]), macro_args[1:], macro_args[0]
            )
            df = df.withColumn(column.name, lit(None).cast("bigint"))
            df = df.withMetadata(column.name, {_KEY: macro_args})
    return df


def with_requested_keys(df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Populate a model's ``next_key`` columns with surrogate keys."""
    key_requests = {
        column.name: column.metadata[_KEY]
        for column in df.schema
        if _KEY in column.metadata
    }
    if not key_requests:
        return df
    value_columns = exclude_names(df.columns, key_requests)
    keyed_df = freeze(
        df.select(*value_columns, row_hash(df.schema, value_columns).alias("_identity"))
    )
    for output_column, (table, column) in key_requests.items():
        max_key = get_max_surrogate_key(warehouse.read(table), column)
        keyed_df = with_surrogate_key(keyed_df, output_column, ["_identity"], max_key)
    return keyed_df.select(*df.columns)


def _rewrite_call_as_struct(found: re.Match) -> str:
    if found["hash"]:
        return f"struct(0 AS `_{_HASH}`, "
    if found["table"]:
        return f"struct(0 AS `_{_KEY} {found['table']} {found['column']}`)"
    return found[0]
