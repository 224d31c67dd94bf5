"""On-disk token id storage, with each document compressed separately using a shared zstandard dictionary.

A short document has too little context to compress well, and a large block must be fully decompressed to
read one document. The dictionary supplies the context, so a lookup needs only one seek and one small frame.

    dictionary.zstd   trained on a bounded sample of serialized id arrays
    frames/*.bin      a header (magic bytes and the dictionary's SHA-256), then a zstandard frame per document
    index/            Parquet: doc_id, start, n_tokens, file, offset, length
    manifest.json     the dictionary's hash, the id dtype and the end-of-document id; written last

Each task attempt writes to a unique file name, and only the index committed by Spark references files, so
task retries and speculative execution are safe. The folder must be accessible through ``pyarrow.fs``.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, groupby, pairwise
from operator import itemgetter
from pathlib import Path
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.dataset as ds
import zstandard
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    lit,
    make_valid_utf8,
    pmod,
    substring,
    xxhash64,
)

from loadstone.llm.batches import (
    Batches,
    byte_view,
    map_batches,
    find_run_bounds,
    split_batches_by_size,
)
from loadstone.llm.frames import materialize, text_or_empty
from loadstone.llm.library_tokenizer import LibraryTokenizer
from loadstone.llm.pieces import ENCODE_BYTES, ID_TYPE
from loadstone.sources.folders import Folder
from loadstone.sources.scratch import scratch_scope

_MAGIC = b"LSTOKEN1"
_SAMPLE_CHARS = 4096
_TOKENS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class TokenStore:
    """Reader for an existing token store. ``TokenStore.open`` and ``document`` need no Spark session."""

    uri: str
    id_type: str
    end_id: int
    dictionary: bytes

    @classmethod
    def open(cls, uri: str) -> TokenStore:
        """Open the store at ``uri``. Raises ValueError if the dictionary checksum does not match the manifest."""
        manifest = json.loads(_read_file(uri, "manifest.json"))
        dictionary = _read_file(uri, "dictionary.zstd")
        if hashlib.sha256(dictionary).hexdigest() != manifest["dictionary_sha256"]:
            raise ValueError(
                f"the dictionary in {uri} is not the one that the store was written with"
            )
        return cls(uri, manifest["id_type"], manifest["end_id"], dictionary)

    @property
    def header(self) -> bytes:
        """The header of every frame file: magic bytes followed by the dictionary's SHA-256."""
        return _MAGIC + hashlib.sha256(self.dictionary).digest()

    def index(self, spark: SparkSession) -> DataFrame:
        """Read the index of document locations. ``start`` is the document's global token offset."""
        return spark.read.parquet(f"{self.uri}/index")

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all documents as ``doc_id, start, n_tokens`` and ``ids`` (little-endian 32-bit integers)."""

        def read_partition(batches: Batches) -> Batches:
            for batch in batches:
                bounds = find_run_bounds(
                    np.cumsum(batch["n_tokens"].to_numpy()) // _TOKENS_PER_BATCH
                )
                for start, end in pairwise(bounds.tolist()):
                    chunk = batch.slice(start, end - start)
                    id_arrays = list(self._arrays(chunk.to_pylist()))
                    counts = pa.array(map(len, id_arrays), pa.int64())
                    payloads = pa.array(
                        (ids.astype(ID_TYPE).tobytes() for ids in id_arrays),
                        pa.binary(),
                    )
                    yield pa.record_batch(
                        {
                            "doc_id": chunk["doc_id"],
                            "start": chunk["start"],
                            "n_tokens": counts,
                            "ids": payloads,
                        }
                    )

        # Set the partition count explicitly: the index is tiny relative to the data it references.
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        partitioned = (
            self.index(spark)
            .repartitionByRange(num_partitions, "start")
            .sortWithinPartitions("start")
        )
        return map_batches(
            partitioned,
            read_partition,
            "doc_id long, start long, n_tokens long, ids binary",
        )

    def document(self, doc_id: int) -> np.ndarray:
        """Return the token ids of the first document with ``doc_id``. Raises KeyError if there is none."""
        fs, path = _resolve_uri(self.uri)
        entries = ds.dataset(f"{path}/index", filesystem=fs).to_table(
            filter=ds.field("doc_id") == doc_id
        )
        if not entries.num_rows:
            raise KeyError(doc_id)
        [ids] = self._arrays(entries.sort_by("start").slice(0, 1).to_pylist())
        return ids

    def _arrays(self, entries: Iterable[dict]) -> Iterator[np.ndarray]:
        """Yield the token ids for each index entry, opening a file once per group of consecutive entries."""
        fs, path = _resolve_uri(self.uri)
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(self.dictionary)
        )
        for name, file_entries in groupby(entries, itemgetter("file")):
            with fs.open_input_file(f"{path}/frames/{name}") as file:
                if file.read(len(self.header)) != self.header:
                    raise ValueError(
                        f"{name} was not written with this store's dictionary"
                    )
                byte_ranges = [
                    (entry["offset"], entry["length"]) for entry in file_entries
                ]
                base_offset = min(byte_ranges)[0]
                buffer = file.read_at(sum(max(byte_ranges)) - base_offset, base_offset)
            for offset, length in byte_ranges:
                frame = buffer[offset - base_offset : offset - base_offset + length]
                yield np.frombuffer(decompressor.decompress(frame), self.id_type)


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int = 0,
    dictionary_bytes: int = 112_640,
    sample_documents: int = 4000,
    level: int = 3,
) -> TokenStore:
    """Tokenize each ``text`` in full, append ``end_id``, and write a store in ``doc_id`` order to a new folder.

    The dictionary is trained on the prefixes of at most ``sample_documents`` documents, sampled by hash.
    If there is too little training data, the raw sample is used as the dictionary. Token ids take two bytes
    if the vocabulary allows, otherwise four.

    Null or empty text is stored as just ``end_id``. Null document ids sort last, ties are broken by a hash of
    the text, and duplicate rows are all written. Other columns are ignored. Empty input produces an empty store.
    """
    spark = docs.sparkSession
    target = Folder(spark, folder)
    if target.exists():
        raise FileExistsError(target.uri)
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    max_token_id = max(
        end_id, *LibraryTokenizer(definition).tokenizer.get_vocab().values()
    )
    id_type = "<u2" if max_token_id < 1 << 16 else "<u4"
    serializer = _Serializer(spark.sparkContext.broadcast(definition), id_type, end_id)
    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        make_valid_utf8(text_or_empty()).alias("text"),
    )
    dictionary = _train_dictionary(
        texts, serializer, dictionary_bytes, sample_documents
    )
    store = TokenStore(target.uri, id_type, end_id, dictionary)

    (target / "frames").create()
    _write_file(store.uri, "dictionary.zstd", dictionary)
    with scratch_scope():
        entries = materialize(_write_frames(texts, serializer, store, level))
        _with_global_offsets(entries).write.parquet(f"{store.uri}/index")
    manifest = {
        "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(),
        "id_type": id_type,
        "end_id": end_id,
    }
    _write_file(store.uri, "manifest.json", json.dumps(manifest).encode())
    return store


@dataclass(frozen=True)
class _Serializer:
    """Serializes each text to bytes for compression: its token ids followed by ``end_id``."""

    definition: Broadcast
    id_type: str
    end_id: int

    def __call__(self, texts: pa.Array) -> list[bytes]:
        ids, offsets = _get_tokenizer(self.definition.value).encode(*byte_view(texts))
        ids, terminator = (
            ids.astype(self.id_type),
            np.array(self.end_id, self.id_type).tobytes(),
        )
        return [
            ids[start:end].tobytes() + terminator
            for start, end in pairwise(offsets.tolist())
        ]


@lru_cache(maxsize=1)
def _get_tokenizer(definition: str) -> LibraryTokenizer:
    """Return a per-worker tokenizer so that its cache is reused across tasks."""
    return LibraryTokenizer(definition)


def _train_dictionary(
    texts: DataFrame, serializer: _Serializer, size: int, max_samples: int
) -> bytes:
    def serialize_partition(batches: Batches) -> Batches:
        for batch in split_batches_by_size(batches, "text", ENCODE_BYTES):
            yield pa.record_batch(
                {"sample": pa.array(serializer(batch["text"]), pa.binary())}
            )

    is_sampled = pmod(xxhash64("doc_id"), lit(1 + texts.count() // max_samples)) == 0
    prefixes = texts.filter(is_sampled).select(
        substring("text", 1, _SAMPLE_CHARS).alias("text")
    )
    sample_df = prefixes.orderBy(xxhash64("text")).limit(max_samples)
    samples = [
        bytes(row["sample"])
        for row in map_batches(
            sample_df, serialize_partition, "sample binary"
        ).collect()
    ]
    try:
        return zstandard.train_dictionary(size, samples, k=256, d=6).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:size]


def _write_frames(
    texts: DataFrame, serializer: _Serializer, store: TokenStore, level: int
) -> DataFrame:
    """Write one file per ``doc_id`` range and return index entries with ``start`` relative to each file."""
    bytes_per_token = np.dtype(store.id_type).itemsize

    def write_partition(batches: Batches) -> Batches:
        batches = split_batches_by_size(batches, "text", ENCODE_BYTES)
        if (first_batch := next(batches, None)) is None:
            return
        context, (fs, path) = TaskContext.get(), _resolve_uri(store.uri)
        name = f"part-{context.partitionId():08d}-{context.taskAttemptId()}.bin"
        dictionary = zstandard.ZstdCompressionDict(store.dictionary)
        compressor = zstandard.ZstdCompressor(
            level, dictionary, write_checksum=True, write_dict_id=False
        )
        with fs.open_output_stream(f"{path}/frames/{name}", compression=None) as file:
            offset, start = file.write(store.header), 0
            for batch in chain([first_batch], batches):
                payloads = serializer(batch["text"])
                frames = [compressor.compress(payload) for payload in payloads]
                counts = np.array(
                    [len(payload) // bytes_per_token for payload in payloads]
                )
                lengths = np.array([len(frame) for frame in frames])
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "start": start + np.cumsum(counts) - counts,
                        "n_tokens": counts,
                        "file": pa.repeat(name, len(frames)),
                        "offset": offset + np.cumsum(lengths) - lengths,
                        "length": lengths,
                    }
                )
                offset, start = (
                    offset + file.write(b"".join(frames)),
                    start + counts.sum(),
                )

    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    partitioned = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    return map_batches(
        partitioned,
        write_partition,
        "doc_id long, start long, n_tokens long, file string, offset long, length long",
    )


def _with_global_offsets(entries: DataFrame) -> DataFrame:
    """Add the token count of preceding files to ``start``. The unpartitioned window has only one row per file."""
    totals = entries.groupBy("file").agg(F.sum("n_tokens").alias("total"))
    base_offsets = totals.select(
        "file",
        (F.sum("total").over(Window.orderBy("file")) - col("total")).alias("base"),
    )
    shifted = entries.join(base_offsets, "file").withColumn(
        "start", col("start") + col("base")
    )
    return shifted.select(*entries.columns)


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style URI (not percent-encoded) to a file system and path."""
    return FileSystem.from_uri(
        quote(uri, safe="/:@") if ":/" in uri else str(Path(uri).absolute())
    )


def _read_file(uri: str, name: str) -> bytes:
    fs, path = _resolve_uri(uri)
    with fs.open_input_stream(f"{path}/{name}", compression=None) as file:
        return file.read()


def _write_file(uri: str, name: str, content: bytes) -> None:
    fs, path = _resolve_uri(uri)
    with fs.open_output_stream(f"{path}/{name}", compression=None) as file:
        file.write(content)
