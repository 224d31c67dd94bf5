"""Small test corpora and helpers. All text is synthetic."""

from __future__ import annotations

import random
import re

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from loadstone.sources.scratch import create_local_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

# Names that collide with the operators' internal columns, and names that need quoting.
CONFLICTING_COLUMNS = "row doc digest spans size shard slot block kept group cell index draw ids value count".split()
CONFLICTING_COLUMNS += ["a.b", "x`y"]


def documents(spark, rows) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, lang, source) tuples."""
    return create_local_dataframe(
        spark, [(*row, "en", "web")[:4] for row in rows], DOCUMENT_SCHEMA
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each conflicting column, with its own name as the value."""
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def conflicting_columns_unchanged(row, excluded_columns=()) -> bool:
    """Return whether all non-excluded conflicting columns still hold their original values."""
    return all(
        row[name] == name
        for name in CONFLICTING_COLUMNS
        if name not in excluded_columns
    )


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_random_text(rng: random.Random, num_words: int) -> str:
    """Generate space-separated random words of one to nine letters."""
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstué", k=rng.randint(1, 9)))
        for _ in range(num_words)
    )


def stored(data_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as row tuples, without Spark."""
    return [
        tuple(row.values())
        for row in pq.read_table(
            f"{data_dir}/{table}.parquet", columns=list(columns)
        ).to_pylist()
    ]


def find_true_runs(flags) -> list[tuple[int, int]]:
    """Return the half-open index range of each maximal run of true flags."""
    return [match.span() for match in re.finditer(b"\x01+", bytes(flags))]
