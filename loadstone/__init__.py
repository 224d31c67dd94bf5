"""Audited warehouse loads and slowly changing dimensions on plain Spark and Parquet."""

from loadstone.audit import Counts
from loadstone.context import RunContext
from loadstone.errors import Failure, LoadAborted
from loadstone.operators.type2 import Dimension
from loadstone.operators.type3 import Type3Dimension
from loadstone.session import build_session
from loadstone.sources.layouts import KeyBuckets
from loadstone.warehouse import Warehouse

__all__ = [
    "Counts",
    "Dimension",
    "Failure",
    "KeyBuckets",
    "LoadAborted",
    "RunContext",
    "Type3Dimension",
    "Warehouse",
    "build_session",
]
