"""Table layouts: Hive-style ``column=value`` partitioning and partition locations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, pmod, raise_error, when, xxhash64
from pyspark.sql.types import (
    DateType,
    IntegerType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from loadstone.functions.columns import get_fields, exclude_names
from loadstone.sources.catalog import NULL_PARTITION

KEY_BUCKET = "key_bucket"

# Can hold rows with any key. A series of loads stores the keys it is actively updating here.
HOT_KEY_BUCKET = -1

_PARTITION_COLUMN_TYPES = (DateType, StringType, IntegralType)


@dataclass(frozen=True)
class KeyBuckets:
    """Hash partitioning of keys into a ``key_bucket`` column, so that a small batch touches few files."""

    keys: Sequence[str]
    count: int

    def __post_init__(self):
        if self.count < 1 or isinstance(self.keys, str) or not self.keys:
            raise ValueError("key buckets need a list of keys and a positive count")

    def follow_from(self, keys: Sequence[str]) -> bool:
        """Return whether ``keys`` includes every bucket key and therefore determines a row's bucket."""
        return not exclude_names(self.keys, keys)

    def home(self, schema: StructType) -> Column:
        """Compute a row's bucket by hashing its keys after casting them to the table's types."""
        keys = [
            col(key.name).try_cast(key.dataType)
            for key in get_fields(schema, self.keys)
        ]
        return pmod(xxhash64(*keys), lit(self.count)).cast("int")


@dataclass(frozen=True)
class TableLayout:
    """The metadata needed to register a table in a catalog.

    Attributes:
        schema: The columns in their declared order, excluding ``key_bucket``.
        location: The table's root directory.
        slices: The partition columns, excluding ``key_bucket``.
        buckets: Optional hash partitioning by key, used as the last partition level.
        moved: The locations of partitions stored outside ``location``.
        borrowed: Whether the location holds externally owned, immutable, unpartitioned files.
    """

    schema: StructType
    location: str
    slices: Sequence[str] = ()
    buckets: KeyBuckets | None = None
    moved: Mapping[str, str] = field(default_factory=dict)
    borrowed: bool = False

    def __post_init__(self):
        for column in get_fields(self.schema, self.slices) if self.slices else ():
            if not isinstance(column.dataType, _PARTITION_COLUMN_TYPES):
                raise ValueError(
                    f"{column.name} must be a date, text or integer to slice by it"
                )
        if self.buckets:
            get_fields(self.schema, self.buckets.keys)

    @property
    def partitioned_by(self) -> list[str]:
        """All partition columns."""
        return [*self.slices, KEY_BUCKET] if self.buckets else list(self.slices)

    @property
    def stored_schema(self) -> StructType:
        """The declared columns and ``key_bucket``, if the table has one."""
        bucket_fields = [StructField(KEY_BUCKET, IntegerType())] if self.buckets else []
        return StructType([*self.schema, *bucket_fields])

    def checked_slices(self) -> dict[str, Column]:
        """Return expressions for string partition columns that raise on values a path cannot represent."""

        def validate_column(name: str) -> Column:
            is_invalid = col(name).isin("", NULL_PARTITION) | col(name).contains("\0")
            error = raise_error(f"a partition cannot hold this {name}")
            return when(is_invalid, error).otherwise(col(name))

        string_columns = (
            name
            for name in self.slices
            if isinstance(self.schema[name].dataType, StringType)
        )
        return {name: validate_column(name) for name in string_columns}

    def to_note(self) -> dict:
        """Serialize the layout to a JSON-compatible dict."""
        buckets = self.buckets and asdict(self.buckets)
        return {**vars(self), "schema": self.schema.jsonValue(), "buckets": buckets}

    @classmethod
    def from_note(cls, metadata: Mapping) -> TableLayout:
        """Deserialize a layout from the output of ``to_note``."""
        buckets = metadata["buckets"] and KeyBuckets(**metadata["buckets"])
        return cls(
            **{
                **metadata,
                "schema": StructType.fromJson(metadata["schema"]),
                "buckets": buckets,
            }
        )
