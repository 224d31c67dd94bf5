"""Jobs that run each corpus operator on a full table in a data directory, using production settings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    concat,
    count_distinct,
    crc32,
    length,
    lit,
    sha2,
    transform,
    xxhash64,
)

from loadstone.llm.bpe import encode_texts
from loadstone.llm.chat import format_conversations, extract_loss_texts, parse_turns
from loadstone.llm.digests import compute_streaming_digests
from loadstone.llm.frames import skew_aware_join, materialize, total_span_length
from loadstone.llm.jaccard import near_duplicate_components
from loadstone.llm.line_dedup import remove_repeated_lines
from loadstone.llm.mixing import Source, mix_sources, word_count
from loadstone.llm.neighbours import find_nearest_neighbours
from loadstone.llm.pieces import vocabulary_path
from loadstone.llm.quality import judge_quality
from loadstone.llm.repeats import text_bytes
from loadstone.llm.sharding import assign_shards
from loadstone.llm.substring_dedup import remove_repeated_substrings
from loadstone.llm.token_store import TokenStore, write_token_store
from loadstone.sources.folders import ManagedFolder
from loadstone.sources.scratch import get_shared_folder

SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
QUERY_EVERY = 100
STORE_TOKENIZER = "byte_bpe_50k.json"
BPE_RANKS = "byte_bpe_multi_50k.tiktoken"

# DuckDB SQL for the columns of ``quality_verdicts`` that do not depend on a fitted model.
TEXT_STATISTICS_SQL = r"""
WITH docs AS (
    SELECT doc_id, text, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(text, chr(10)), lambda l: regexp_matches(l, '[^\x20\x09-\x0D]')) AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)),
placed AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM docs),
windows AS (
    SELECT doc_id, place, word || ' ' || lead(word, 1) OVER w || ' ' || lead(word, 2) OVER w AS gram
    FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place)),
repeated AS (FROM windows WHERE gram IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, gram) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(3) AS steps(step) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM docs LEFT JOIN covered USING (doc_id)
"""

# DuckDB SQL for ``near_duplicate_groups``, assuming unique ids. Compares all texts that share a shingle.
NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE docs AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
placed AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(range(n)) AS place FROM docs),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS shingle
    FROM placed WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place = 0 OR place + 5 <= n),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id, b.doc_id AS other_id FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))),
reached AS (
    SELECT doc_id, doc_id AS root FROM docs
    UNION SELECT other_id, root FROM reached JOIN links USING (doc_id) WHERE root < other_id)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE doc_id = reached.doc_id) AS n_shingles,
    min(root) AS component_id
FROM reached GROUP BY doc_id
"""

# DuckDB SQL for ``deduplicated_substrings``, assuming unique ids. Checks the window at every byte offset.
DEDUPLICATED_SUBSTRINGS_SQL = """
WITH docs AS (
    SELECT doc_id, encode(coalesce(text, '')) AS data, octet_length(data) AS n_bytes FROM documents),
windows AS (
    SELECT doc_id, place, data[place:place + 49] AS ahead
    FROM (SELECT doc_id, data, unnest(generate_series(1, n_bytes)) AS place FROM docs)),
judged AS (
    SELECT doc_id, place, hex(ahead[1:1]) AS byte,
        octet_length(ahead) = 50 AND min(doc_id) OVER (PARTITION BY ahead) < doc_id AS copied
    FROM windows),
covered AS (
    SELECT *, bool_or(copied) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS gone
    FROM judged),
totals AS (
    SELECT doc_id, count(*) FILTER (gone) AS n_removed, count(*) FILTER (gone AND NOT continued) AS n_spans,
        string_agg(byte, '' ORDER BY place) FILTER (NOT gone) AS kept
    FROM (SELECT *, lag(gone, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS continued FROM covered)
    GROUP BY doc_id)
SELECT doc_id, n_bytes, coalesce(n_removed, 0) AS n_removed, coalesce(n_spans, 0) AS n_spans,
    sha256(unhex(coalesce(kept, ''))) AS kept_sha256
FROM docs LEFT JOIN totals USING (doc_id)
"""


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def compute_chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, parse the turns and loss text back from the output, and hash them.

    Unsplit conversations are hashed in place. Split ones are hashed incrementally, without reassembly.
    """
    text = col("text")
    parsed = parse_turns(text, continued_role=col("continued_role"))
    segments = format_conversations(turns).withColumn("parsed", parsed)
    turn_texts = transform(
        "parsed", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    loss_texts = extract_loss_texts(text, col("loss_spans"))
    text_cols = {
        "turns": array_join(turn_texts, ""),
        "loss": array_join(loss_texts, ""),
    }
    count_cols = {
        "n_turns": F.size("parsed"),
        "loss_chars": length("loss"),
        "formatted_chars": length(text),
        "n_messages": col("n_messages"),
    }
    parts = segments.withColumns(text_cols).withColumns(
        {name: n.cast("long") for name, n in count_cols.items()}
    )
    digest_cols = [sha2(name, 256).alias(f"{name}_sha256") for name in text_cols]
    unsplit = parts.filter("is_whole").select("conv_id", *count_cols, *digest_cols)
    split = compute_streaming_digests(
        parts.filter("NOT is_whole"),
        "conv_id",
        "segment",
        list(text_cols),
        list(count_cols),
    )
    return unsplit.unionByName(split).select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        "loss_chars",
        "loss_sha256",
        "formatted_chars",
        "n_messages",
    )


def cycling_weights(sources: Sequence[Source]) -> dict[Source, int]:
    """Assign the repeating weights 1, 2, 3 to the sources in order."""
    return {source: 1 + i % 3 for i, source in enumerate(sources)}


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    metadata_cols = [
        "doc_id",
        "source",
        word_count().alias("size"),
        xxhash64("text").alias("content"),
    ]
    metadata = materialize(read_table(spark, data_dir).select(*metadata_cols))
    mix = mix_sources(metadata, cycling_weights, col("size"))
    # Duplicate rows are sampled together, so each one has one copy per epoch in which they appear.
    copies = mix.rows.groupBy(*metadata.columns).agg(
        count_distinct("epoch").alias("copies")
    )
    joined = skew_aware_join(
        skew_aware_join(metadata, broadcast(mix.sources), ["source"]),
        copies,
        metadata.columns,
        "left",
    )
    return joined.fillna(0, ["copies"]).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "copies",
        "source",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality filters."""
    return judge_quality(read_table(spark, data_dir), carry=["doc_id"])


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to shards balanced by byte size, keeping identical texts in the same shard."""
    data = text_bytes()
    size = (length(data).cast("long") + RECORD_OVERHEAD_BYTES).alias("size")
    metadata_cols = [
        "doc_id",
        size,
        crc32(data).alias("text_crc32"),
        xxhash64(data).alias("content"),
    ]
    sharded = assign_shards(
        materialize(read_table(spark, data_dir).select(*metadata_cols)),
        SHARDS,
        col("size"),
        col("content"),
    )
    size_metric = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", size_metric, "shard", "slot", grown_shard
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with duplicate line runs removed, plus the removed line ranges."""
    return remove_repeated_lines(read_table(spark, data_dir).select("doc_id", "text"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is a multiple of ``QUERY_EVERY``."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % QUERY_EVERY == 0)
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's five-word shingle count and near-duplicate group."""
    return near_duplicate_components(read_table(spark, data_dir), carry=["doc_id"])


def deduplicated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; return removal counts and a digest of the rest."""
    return remove_repeated_substrings(
        read_table(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        "n_bytes",
        total_span_length(col("removed_spans")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store in the shared folder, then read back and checksum each one."""
    store_uri = ManagedFolder(get_shared_folder(spark), "tokens-").uri
    write_token_store(
        read_table(spark, data_dir), store_uri, vocabulary_path(STORE_TOKENIZER)
    )
    stored = TokenStore.open(store_uri).read(spark)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def encode_with_digests(docs: DataFrame) -> DataFrame:
    """BPE-encode each row and return digests of its ids and decoded bytes, followed by the packed ``ids``."""
    encoded = encode_texts(
        docs.select("doc_id", "text"), vocabulary_path(BPE_RANKS), decoded=True
    )
    digest_cols = [
        sha2(name, 256).alias(f"{name}_sha256") for name in ("ids", "decoded")
    ]
    return encoded.select("doc_id", "n_tokens", *digest_cols, "ids")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    return encode_with_digests(read_table(spark, data_dir)).drop("ids")
