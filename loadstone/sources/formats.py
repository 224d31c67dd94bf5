"""File formats that parse staged files into typed, validated records.

Every format returns the declared columns plus:

* ``file_name``, ``file_modified`` and ``file_line``, the 1-based line number in line formats,
* ``reject_reason``, which is null for a valid record,
* ``raw_record``, the original text of a rejected record.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_if,
    from_json,
    left,
    length,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_extract_all,
    replace,
    substr,
    transform,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from loadstone.functions.columns import any_of
from loadstone.functions.parsing import (
    ISO_DATE_FORMAT,
    ISO_TIMESTAMP_FORMAT,
    from_variant,
    parse_json_members,
    parse_text,
    quote_numbers,
)
from loadstone.sources.scratch import as_schema, freeze
from loadstone.sources.stages import (
    FILE_MODIFIED,
    FILE_NAME,
    FILE_PATH,
    SPLIT_START,
    Stage,
    StagedFiles,
)

FILE_LINE = "file_line"
REJECT_REASON = "reject_reason"
RAW_RECORD = "raw_record"

# A record is malformed if it cannot be split into the declared fields.
MALFORMED, BAD_VALUE = "malformed", "bad_value"

_SPLIT_KEYS = [FILE_PATH, SPLIT_START]

# By default, the first varies with the current executor count and the second allows one task per file.
_PARALLELISM_SETTINGS = (
    "spark.sql.files.minPartitionNum",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism",
)


@contextmanager
def steady_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily pin parallelism settings so input splits stay the same if the executor count changes."""
    unset_keys = [
        key for key in _PARALLELISM_SETTINGS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


class FileFormat(ABC):
    """Base class for formats that read staged files."""

    @abstractmethod
    def records(self, files: StagedFiles, schema: StructType) -> DataFrame:
        """Parse the files. Build and fully evaluate the result within a single ``steady_splits`` block."""


@dataclass(frozen=True)
class SparkFormat(FileFormat):
    """A built-in Spark data source, such as 'parquet', 'orc' or 'xml', with its reader options.

    Also supports multiline CSV and JSON, using Spark's more lenient parsing rules. A text
    record that the reader cannot parse is rejected as malformed.
    """

    source: str
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def _is_text(self) -> bool:
        return self.source.lower() in ("csv", "json", "xml")

    def records(self, files: StagedFiles, schema: StructType) -> DataFrame:
        if self._is_text:
            read_schema = StructType([*schema, StructField(RAW_RECORD, StringType())])
            permissive_options = {
                "mode": "PERMISSIVE",
                "columnNameOfCorruptRecord": RAW_RECORD,
            }
            df = files.read(
                self.source, read_schema, {**self.options, **permissive_options}
            )
        else:
            df = files.read(self.source, schema, self.options)
            df = df.withColumn(RAW_RECORD, lit(None).cast("string"))
        reason = when(col(RAW_RECORD).isNotNull(), MALFORMED)
        validated_df = df.withColumns(
            {REJECT_REASON: reason, FILE_LINE: lit(None).cast("bigint")}
        )
        return files.named(validated_df).drop(*_SPLIT_KEYS)


@dataclass(frozen=True, kw_only=True)
class LineFormat(FileFormat):
    """UTF-8 text with one record per line. Lines end in LF or CRLF, and empty lines are skipped.

    Spark reads large files in splits. A lightweight first pass counts the lines in each split, and a
    second pass derives line numbers from those counts, so no file has to be read by a single task.

    Attributes:
        skip_header: The number of lines to skip at the start of every file.
    """

    skip_header: int = 0

    def __post_init__(self):
        if self.skip_header < 0:
            raise ValueError("skip_header cannot be negative")

    @abstractmethod
    def _cut(self, line: Column, schema: StructType) -> Column:
        """Split a line into an array of raw fields in schema order, or return null if it is malformed."""

    @abstractmethod
    def _convert(
        self, value: Column, target_field: StructField, line: Column
    ) -> Column:
        """Convert a raw field to the target type, or return null if the conversion fails."""

    def records(self, files: StagedFiles, schema: StructType) -> DataFrame:
        text, fields = col("_text"), col("_fields")
        parsed_df = self._lines(files).withColumn("_fields", self._cut(text, schema))
        parsed_df = parsed_df.withColumns(
            {f.name: self._convert(fields[i], f, text) for i, f in enumerate(schema)}
        )
        conversion_failed = any_of(
            fields[i].isNotNull() & col(name).isNull()
            for i, name in enumerate(schema.names)
        )
        reason = when(fields.isNull(), MALFORMED).when(conversion_failed, BAD_VALUE)
        reject_columns = {
            REJECT_REASON: reason,
            RAW_RECORD: when(reason.isNotNull(), text),
        }
        return parsed_df.withColumns(reject_columns).drop("_text", "_fields")

    def validate(self, stage: Stage, schema: StructType | str) -> DataFrame:
        """Validate a stage's files without loading them.

        Returns one row per file with its ``good_records``, ``malformed`` and ``bad_values``
        counts and its ``first_bad_line``.
        """
        listing_df = stage.listing()
        reason = col(REJECT_REASON)
        counts = {
            "good_records": count_if(reason.isNull()),
            "malformed": count_if(reason == MALFORMED),
            "bad_values": count_if(reason == BAD_VALUE),
        }
        metrics = {
            **counts,
            "first_bad_line": F.min(when(reason.isNotNull(), col(FILE_LINE))),
        }
        reports = [
            listing_df.select(
                FILE_NAME, *(lit(0).cast("bigint").alias(name) for name in metrics)
            ).limit(0)
        ]
        with steady_splits(stage.folder.spark):
            for files in stage.in_groups(listing_df):
                per_file = self.records(files, as_schema(schema)).groupBy(FILE_NAME)
                reports.append(
                    freeze(
                        per_file.agg(
                            *(expr.alias(name) for name, expr in metrics.items())
                        )
                    )
                )
        report_df = listing_df.select(FILE_NAME).join(
            reduce(DataFrame.union, reports), FILE_NAME, "left"
        )
        return report_df.fillna(0, list(counts))

    def _lines(self, files: StagedFiles) -> DataFrame:
        """Return the ``_text``, file metadata and line number of every non-empty, non-header line.

        Row IDs are consecutive within a split and match across both passes as long as the splits do not
        change. If they change, the load fails rather than assign wrong line numbers. The offsets have one
        row per split and are materialized so Spark knows their size and can broadcast them, which avoids
        shuffling the lines.
        """
        row_id = col("_serial")
        carriage_return = col("value").endswith("\r").cast("int")
        lines_df = files.read("text", options={"lineSep": "\n"}).select(
            *_SPLIT_KEYS,
            left("value", length("value") - carriage_return).alias("_text"),
            monotonically_increasing_id().alias("_serial"),
        )
        splits_df = lines_df.groupBy(*_SPLIT_KEYS).agg(
            count("*").alias("_lines"), F.max(row_id).alias("_last")
        )
        cumulative_lines = F.sum("_lines").over(
            Window.partitionBy(FILE_PATH).orderBy(SPLIT_START)
        )
        offsets_df = freeze(
            files.named(splits_df.withColumn("_through", cumulative_lines))
        )
        offset_from_end = col("_last") - row_id
        line_number = when(
            offset_from_end.between(0, col("_lines") - 1),
            col("_through") - offset_from_end,
        )
        line_number = line_number.otherwise(
            raise_error("a file or its splits changed while it was being loaded")
        )
        numbered_df = lines_df.join(offsets_df, _SPLIT_KEYS, "left").withColumn(
            FILE_LINE, line_number
        )
        records_df = numbered_df.filter(
            (col("_text") != "") & (col(FILE_LINE) > self.skip_header)
        )
        return records_df.select(FILE_NAME, FILE_MODIFIED, FILE_LINE, "_text")


@dataclass(frozen=True, kw_only=True)
class Delimited(LineFormat):
    """Delimited text such as CSV, parsed strictly: fields are never trimmed, rounded or padded with nulls.

    Attributes:
        delimiter: A single character, or None to treat each line as one field.
        quote: The quote character, escaped by doubling inside a quoted field, or None to disable quoting.
        null_text: The string that represents null, whether quoted or not.
        date_format: A Spark datetime pattern.
        timestamp_format: A Spark datetime pattern.
        trailing_zeros: Accept trailing zeros beyond a decimal's scale, as they do not change the value.
    """

    delimiter: str | None = ","
    quote: str | None = '"'
    null_text: str = ""
    date_format: str = ISO_DATE_FORMAT
    timestamp_format: str = ISO_TIMESTAMP_FORMAT
    trailing_zeros: bool = False

    def __post_init__(self):
        super().__post_init__()
        if len(self.delimiter or "") > 1 or len(self.quote or "") > 1:
            raise ValueError("the delimiter and the quote must be single characters")

    def _cut(self, line: Column, schema: StructType) -> Column:
        if not self.delimiter:
            return array(line)
        delimiter = _escape_regex_char(self.delimiter)
        if self.quote:
            quote = _escape_regex_char(self.quote)
            # Possessive quantifiers never backtrack, so matching takes linear time on any line.
            field_pattern = f"(?:{quote}[^{quote}]*+{quote})++|[^{quote}{delimiter}]*+"
        else:
            field_pattern = f"[^{delimiter}]*+"
        terminated_line = concat(line, lit(self.delimiter))
        is_well_formed = terminated_line.rlike(
            rf"\A(?:(?:{field_pattern}){delimiter}){{{len(schema)}}}\z"
        )
        fields = regexp_extract_all(
            terminated_line, lit(f"({field_pattern}){delimiter}")
        )
        return when(is_well_formed, transform(fields, self._content))

    def _content(self, text: Column) -> Column:
        if self.quote:
            unquoted = substr(text, lit(2), length(text) - 2)
            unescaped = replace(unquoted, lit(self.quote * 2), lit(self.quote))
            text = when(text.startswith(self.quote), unescaped).otherwise(text)
        return when(text != self.null_text, text)

    def _convert(
        self, value: Column, target_field: StructField, line: Column
    ) -> Column:
        formats = self.date_format, self.timestamp_format
        return parse_text(
            value, target_field.dataType, *formats, trailing_zeros=self.trailing_zeros
        )


def _escape_regex_char(character: str) -> str:
    return rf"\x{{{ord(character):x}}}"


@dataclass(frozen=True, kw_only=True)
class JsonLines(LineFormat):
    """One JSON object per line. Keys map to columns by exact name, and values must match the column type.

    Missing keys are read as null, and keys that are not in the schema are ignored.
    """

    def _cut(self, line: Column, schema: StructType) -> Column:
        return parse_json_members(line, schema.names)

    def _convert(
        self, value: Column, target_field: StructField, line: Column
    ) -> Column:
        raw_fields = from_json(
            quote_numbers(line),
            StructType([StructField(target_field.name, StringType())]),
        )
        return from_variant(
            value, target_field.dataType, spelling=raw_fields[target_field.name]
        )
