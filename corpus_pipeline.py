"""Convert raw documents to token ids: filter, deduplicate, mix sources and tokenize.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but
the last preserve their input columns, including extra columns of any name. Every stage accepts an
empty table, and no stage truncates long texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from loadstone.llm.frames import WORD, column, keeps_only_result, packed, unpack_columns
from loadstone.llm.jaccard import drop_near_duplicates
from loadstone.llm.jobs import cycling_weights, encode_with_digests, read_table
from loadstone.llm.line_dedup import remove_repeated_lines
from loadstone.llm.mixing import mix_sources
from loadstone.llm.quality import filter_quality


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty, short, repetitive and outlier documents. Identical rows get the same result."""
    return filter_quality(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate line sequences, keeping the first, and drop documents that this leaves without words.

    ``n_chars`` is recomputed for modified texts. Null and empty texts are unchanged, and identical
    rows get the same result.
    """
    non_text_cols = [name for name in docs.columns if name.lower() != "text"]
    length_cols = [name for name in non_text_cols if name == "n_chars"]
    deduped_df = remove_repeated_lines(
        docs.select(packed(non_text_cols), "doc_id", "text", *length_cols)
    )
    is_changed = col("n_removed_lines") > 0
    deduped_df = deduped_df.filter(~is_changed | col("text").rlike(WORD))
    deduped_df = deduped_df.withColumns(
        {
            name: when(is_changed, length("text")).otherwise(col(name))
            for name in length_cols
        }
    )
    return unpack_columns(deduped_df, non_text_cols, ["text", *length_cols]).select(
        *map(column, docs.columns)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest id per group of exact or near duplicates. Rows without words are kept."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix sources using weights that cycle through 1, 2, 3, with the null source ordered last.

    A document appears up to three times and keeps its original id.
    """
    return mix_sources(docs, cycling_weights).documents


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's packed token ids, token count and digests. A null text has no tokens."""
    return encode_with_digests(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("source_mixing", mix_to_weights),
    ("byte_level_bpe", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = keeps_only_result(stage)(spark, docs, sf_dir)
    return docs
