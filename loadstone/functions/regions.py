"""Map code ranges to labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

# Inclusive nation code ranges and their region labels. The spelling matches existing reports.
NATION_REGIONS = (
    (0, 7, "NORTH AMERICA"),
    (7, 13, "SOUTH AMERICA"),
    (14, 18, "ASIA"),
    (19, 21, "EUROPE"),
    (22, 25, "ASIA PACFIC"),
)
UNKNOWN_REGION = "UNKNOWN"


def label_by_range(
    code: Column, ranges: Sequence[tuple[int, int, str]], default: str
) -> Column:
    """Return the label of the first inclusive range containing ``code``, or ``default`` if none matches."""
    labels = [when(code.between(low, high), label) for low, high, label in ranges]
    return coalesce(*labels, lit(default))


def nation_region(nation_key: Column) -> Column:
    """Map a nation code to its sales region. The result is never null."""
    return label_by_range(nation_key, NATION_REGIONS, UNKNOWN_REGION)
