"""Token ids stored as raw binary shards, with a minimal perfect hash index from document id to payload.

A store is a directory containing:

- ``shards/``: raw little-endian unsigned token ids, with documents sorted by ascending id across shards.
- ``index/``: one ``perfect_hash`` table per bucket of keys. A key's bucket is its XXH64 modulo the bucket count.
- ``manifest.json``: the id type and the ordered lists of committed files. It is written last.

Every task attempt writes a uniquely named file, and only attempts that Spark accepted are recorded in the manifest.
A failed or retried task therefore leaves at most an orphan file that is never read.
"""

import json
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    floor,
    isnotnull,
    pmod,
    struct,
    xxhash64,
)

from gridflow.llm.arrays import Ragged, run_start_mask, lengths_to_offsets, chunk_slices
from gridflow.llm.corpus import WorkerSingleton, text_bytes
from gridflow.llm.perfect_hash import build_table, find_slots, make_memory_reader
from gridflow.llm.vocabularies import JsonVocabulary, read_vocabulary
from gridflow.llm.words import WordEncodingCache, split_words
from gridflow.sources.locations import Location
from gridflow.sources.scratch import scratch_tables

MANIFEST = "manifest.json"

_ADDRESS_FIELDS = {"shard": pa.int32(), "offset": pa.int64(), "n_tokens": pa.int64()}
_ENTRY_SCHEMA = "doc_id long, shard int, offset long, n_tokens long"
_KEYS_PER_BUCKET = 1 << 20
_TEXT_BYTES_PER_CHUNK = 4 << 20
_IDS_PER_CHUNK = 1 << 20
# Must match the seed used by Spark's xxhash64.
_BUCKET_SEED = 42


class TokenStore(NamedTuple):
    """A persisted token store. ``shards`` holds (file, token count) pairs, and ``buckets`` (file, levels) pairs."""

    uri: str
    id_type: str
    shards: list[tuple[str | None, int]]
    buckets: list[tuple[str | None, list[int]]]

    @classmethod
    def open(cls, uri: str) -> "TokenStore":
        """Open a store by its absolute path or URI. Does not require a Spark session."""
        with _open_input(uri, MANIFEST) as file:
            return cls(uri, **json.load(file))

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or None if not found. Takes a few small reads regardless of store size."""
        digest = xxhash.xxh64_digest(
            doc_id.to_bytes(8, "little", signed=True), _BUCKET_SEED
        )
        name, levels = self.buckets[
            int.from_bytes(digest, "big", signed=True) % len(self.buckets)
        ]
        if name is None:
            return None
        with _open_input(self.uri, name) as index_file:
            _, slots = find_slots(
                np.array([doc_id]), levels, partial(_read_records, index_file)
            )
        for slot in slots:
            with _open_input(self.uri, self.shards[slot["shard"]][0]) as shard_file:
                return self._read_ids(
                    shard_file, int(slot["offset"]), int(slot["n_tokens"])
                )
        return None

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Look up each row's ``doc_id`` and return its global token offset (``start``), ``n_tokens`` and ``ids``.

        ``ids`` is a single binary value of little-endian 32-bit integers. Null or unknown keys return nulls, and
        duplicate keys return one row per occurrence.
        """
        store = WorkerSingleton(keys.sparkSession, TokenStore, *self)
        lookup_keys = keys.select(col("doc_id").cast("long")).withColumn(
            "bucket", _assign_bucket(len(self.buckets))
        )
        by_bucket = lookup_keys.hint("rebalance", "bucket").sortWithinPartitions(
            "bucket"
        )
        entries = by_bucket.mapInArrow(
            lambda batches: store.get()._look_up(batches), _ENTRY_SCHEMA
        )
        # Entries are much smaller than their payloads, so base the task count on shard count rather than shuffle size.
        by_region = entries.repartition(
            max(len(self.shards), 1), "shard", floor(col("offset") / _IDS_PER_CHUNK)
        )
        by_shard = by_region.sortWithinPartitions("shard", "offset")
        output_schema = "doc_id long, start long, n_tokens long, ids binary"
        return by_shard.mapInArrow(
            lambda batches: store.get()._read_payloads(batches), output_schema
        )

    def _look_up(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, keys in _split_batches_by_key(batches, "bucket"):
            name, levels = self.buckets[bucket]
            table = b""
            if name is not None:
                with _open_input(self.uri, name) as file:
                    table = file.read()
            non_null_rows = np.flatnonzero(keys["doc_id"].is_valid())
            found, slots = find_slots(
                keys["doc_id"].drop_null().to_numpy(), levels, make_memory_reader(table)
            )
            indices = np.full(len(keys), -1)
            indices[non_null_rows[found]] = np.arange(len(found))
            indices = pa.array(indices, mask=indices < 0)
            addresses = {
                name: pa.array(slots[name].copy()).cast(dtype).take(indices)
                for name, dtype in _ADDRESS_FIELDS.items()
            }
            yield pa.RecordBatch.from_pydict({"doc_id": keys["doc_id"], **addresses})

    def _read_payloads(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        shard_offsets = lengths_to_offsets([count for _, count in self.shards])
        for shard, entries in _split_batches_by_key(batches, "shard"):
            if shard is None:
                yield _build_fetch_batch(
                    entries,
                    pa.nulls(len(entries), "int64"),
                    pa.nulls(len(entries), "binary"),
                )
                continue
            offsets = entries["offset"].to_numpy()
            counts = entries["n_tokens"].to_numpy()
            with _open_input(self.uri, self.shards[shard][0]) as file:
                for chunk in chunk_slices(lengths_to_offsets(counts), _IDS_PER_CHUNK):
                    ids = self._read_documents(file, offsets[chunk], counts[chunk])
                    yield _build_fetch_batch(
                        entries[chunk],
                        shard_offsets[shard] + offsets[chunk],
                        ids.to_binary(),
                    )

    def _read_documents(
        self, file: pa.NativeFile, offsets: np.ndarray, counts: np.ndarray
    ) -> Ragged:
        """Read each document's token ids, coalescing contiguous documents into a single read."""
        run_starts = np.flatnonzero(
            np.append(True, offsets[1:] != (offsets + counts)[:-1])
        )
        runs = map(
            partial(self._read_ids, file),
            offsets[run_starts].tolist(),
            np.add.reduceat(counts, run_starts).tolist(),
        )
        return Ragged(
            np.concatenate(list(runs), dtype="<u4"), lengths_to_offsets(counts)
        )

    def _read_ids(self, file: pa.NativeFile, offset: int, count: int) -> np.ndarray:
        itemsize = np.dtype(self.id_type).itemsize
        return np.frombuffer(
            file.read_at(count * itemsize, offset * itemsize), self.id_type, count
        )


def write_token_store(
    docs: DataFrame, path: str, tokenizer: str, end_id: int
) -> TokenStore:
    """Encode every text with a ``.json`` tokenizer, append ``end_id``, and write a new store.

    Each shard holds one range partition, so Spark's partition settings determine the shard size.

    Null or empty texts encode to just ``end_id``, and long texts are not truncated. Every row is written: null ids
    sort last, and duplicate ids are ordered by text hash. The index points to the first row for each non-null id.
    Other columns are ignored, and empty input produces an empty store.
    """
    spark = docs.sparkSession
    store_dir = Location(docs.sparkSession, path)
    if (store_dir / MANIFEST).exists():
        raise FileExistsError(f"{path} already holds a token store.")
    content = read_vocabulary(tokenizer)
    id_type = (
        "<u2" if max(JsonVocabulary(content).size - 1, end_id) < 1 << 16 else "<u4"
    )
    write_shard = partial(
        _write_shard,
        store_dir.uri(),
        WorkerSingleton(spark, _Encoder, content, end_id, id_type),
    )

    texts = docs.select(col("doc_id").cast("long"), text_bytes().alias("text"))
    sort_keys = asc_nulls_last("doc_id"), xxhash64("text")
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    with scratch_tables(spark, "token-store") as store:
        entries = store(
            sorted_texts.mapInArrow(write_shard, f"{_ENTRY_SCHEMA}, file string")
        )
        shards = _list_files_by_number(
            entries.groupBy("shard", "file").agg(F.sum("n_tokens")), missing=0
        )
        n_buckets = max(len(shards), entries.count() // _KEYS_PER_BUCKET + 1)
        deduped = (
            entries.where(isnotnull("doc_id"))
            .groupBy("doc_id")
            .agg(F.min(struct(*_ADDRESS_FIELDS)).alias("at"))
        )
        by_bucket = deduped.select(
            "doc_id", "at.*", _assign_bucket(n_buckets).alias("bucket")
        ).groupBy("bucket")
        index_files = by_bucket.applyInArrow(
            _make_bucket_writer(store_dir.uri()),
            "bucket long, file string, levels array<long>",
        )
        buckets = _list_files_by_number(index_files, missing=[], at_least=n_buckets)
    (store_dir / MANIFEST).write_text(
        json.dumps({"id_type": id_type, "shards": shards, "buckets": buckets})
    )
    return TokenStore.open(store_dir.uri())


class _Encoder:
    """Encode texts and append the end id to each.

    If the tokenizer ignores whitespace, a text's ids are the concatenation of its words' ids, so each word is
    encoded once and cached.
    """

    def __init__(self, content: bytes, end_id: int, id_type: str):
        self._vocabulary = JsonVocabulary(content)
        self._memo = WordEncodingCache(self._vocabulary.encode_words)
        self._end_id, self._id_type = end_id, id_type

    def __call__(self, texts: Ragged) -> Ragged:
        use_word_cache = self._vocabulary.ignores_white_space
        ids = (
            self._memo(split_words(texts))
            if use_word_cache
            else self._vocabulary.encode_texts(texts)
        )
        terminated_ids = np.insert(
            ids.values.astype(self._id_type), ids.offsets[1:], self._end_id
        )
        return Ragged(terminated_ids, lengths_to_offsets(ids.lengths + 1))


def _write_shard(
    uri: str, encoder: WorkerSingleton, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    shard = TaskContext.get().partitionId()
    tokens_written = 0
    name = f"shards/{shard:06d}-{uuid.uuid4().hex}.bin"
    with _open_output(uri, name) as file:
        for batch in chain([first_batch], batches):
            texts = Ragged.of_binary(batch["text"])
            for chunk in chunk_slices(texts.offsets, _TEXT_BYTES_PER_CHUNK):
                ids = encoder.get()(texts[chunk])
                file.write(ids.values)
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": batch["doc_id"][chunk],
                        "shard": np.full(len(ids), shard, np.int32),
                        "offset": tokens_written + ids.offsets[:-1],
                        "n_tokens": ids.lengths,
                        "file": pa.repeat(name, len(ids)),
                    }
                )
                tokens_written += len(ids.values)


def _make_bucket_writer(uri: str):
    def write_bucket(entries: pa.Table) -> pa.Table:
        bucket = entries["bucket"][0].as_py()
        addresses = {name: entries[name].to_numpy() for name in _ADDRESS_FIELDS}
        levels, table = build_table(entries["doc_id"].to_numpy(), **addresses)
        name = f"index/{bucket:06d}-{uuid.uuid4().hex}.mph"
        with _open_output(uri, name) as file:
            file.write(table)
        return pa.table({"bucket": [bucket], "file": [name], "levels": [levels]})

    return write_bucket


def _assign_bucket(n_buckets: int) -> Column:
    return pmod(xxhash64("doc_id"), n_buckets)


def _list_files_by_number(files: DataFrame, missing, at_least: int = 0) -> list[tuple]:
    """Collect (number, file, metadata) rows into a list indexed by number, filling gaps with ``(None, missing)``."""
    by_number = {number: (name, metadata) for number, name, metadata in files.collect()}
    return [
        by_number.get(number, (None, missing))
        for number in range(max(max(by_number, default=-1) + 1, at_least))
    ]


def _split_batches_by_key(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[tuple[int | None, pa.RecordBatch]]:
    """Split each batch into runs of consecutive rows with the same ``column`` value, yielding (key, rows) pairs."""
    for batch in batches:
        starts = np.flatnonzero(
            run_start_mask(batch[column].fill_null(-1).to_numpy())
        ).tolist()
        for start, stop in pairwise([*starts, len(batch)]):
            yield batch[column][start].as_py(), batch[start:stop]


def _build_fetch_batch(
    entries: pa.RecordBatch, starts, ids: pa.Array
) -> pa.RecordBatch:
    columns = {
        "doc_id": entries["doc_id"],
        "start": starts,
        "n_tokens": entries["n_tokens"],
        "ids": ids,
    }
    return pa.RecordBatch.from_pydict(columns)


def _read_records(
    file: pa.NativeFile, record: np.dtype, positions: np.ndarray
) -> np.ndarray:
    return np.frombuffer(
        b"".join(
            file.read_at(record.itemsize, offset) for offset in positions.tolist()
        ),
        record,
    )


def _open_input(uri: str, name: str) -> pa.NativeFile:
    fs, path = FileSystem.from_uri(f"{uri}/{name}")
    return fs.open_input_file(path)


def _open_output(uri: str, name: str) -> pa.NativeFile:
    fs, path = FileSystem.from_uri(f"{uri}/{name}")
    fs.create_dir(path.rpartition("/")[0])
    return fs.open_output_stream(path, compression=None)
