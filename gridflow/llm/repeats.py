"""Exact substring deduplication: remove long repeated passages from a corpus using run-length indexes.

A corpus is too large for one index, so it is partitioned into bounded shards that colocate all occurrences of a
string. Segments are routed by anchor (``anchors``); text whose anchor occurs once cannot repeat and is not indexed.
Each shard is indexed (``run_length_index``), and its matching statistics identify the long matches. Fingerprints are
only used for routing. Matching compares the actual bytes, so the result is exact.

An anchor too frequent for one shard is salted across several. Each shard marks its local repeats and forwards one
occurrence of every distinct window, and this smaller set goes through the same steps again with longer anchors.
"""

from collections import Counter
from collections.abc import Iterator
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    isnotnull,
    isnull,
    length,
    lit,
    pmod,
    shiftright,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from gridflow.functions.evaluation import with_pushdown_barrier
from gridflow.llm.anchors import find_anchor_segments
from gridflow.llm.arrays import (
    Ragged,
    run_start_mask,
    lengths_to_offsets,
    chunk_slices,
    struct_array,
    find_true_runs,
)
from gridflow.llm.corpus import KEY_TYPE, pack_with_key, row_key, text_bytes, unpack_row
from gridflow.llm.run_length_index import build_index
from gridflow.operators.joins import join_aggregate
from gridflow.sources.scratch import scratch_tables, materialize

Batches = Iterator[pa.RecordBatch]

# A fifty-word passage exceeds this size even if its words are short.
MIN_PASSAGE_BYTES = 200

# Anchors with at most this many occurrences are routed by the text block containing one of them. Adjacent segments
# then usually go to the same shard and are shuffled as one passage instead of several overlapping ones.
_FEW_OCCURRENCES = 128
_HOME_BLOCK_BITS = 12
_INDEX_BYTES_PER_CHUNK = 128 << 10
_TEXT_BYTES_PER_CHUNK = 1 << 20

_SEGMENT_SCHEMA = (
    f"key {KEY_TYPE}, offset long, start long, stop long, anchor long, recurs boolean"
)
_PASSAGE_SCHEMA = (
    f"key {KEY_TYPE}, offset long, content binary, salted boolean, route long"
)
# A byte range of a document. Null content means a confirmed repeat; otherwise it still needs a cross-shard check.
_MATCH_SCHEMA = f"key {KEY_TYPE}, start long, end long, content binary"
_SPAN_ARROW_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_SPANS_TYPE = "array<struct<start: long, end: long>>"


def remove_repeats(
    docs: DataFrame, min_bytes: int = 400, shard_stretches: int = 2048
) -> DataFrame:
    """Add each document's ``removed_spans`` and the ``kept_bytes`` of its UTF-8 text.

    A byte is removed if it lies in a substring of ``min_bytes`` that also occurs elsewhere, in the same document or
    another. All occurrences are removed, even overlapping ones. Spans are maximal and sorted, with an exclusive ``end``.
    Each index holds at most roughly ``shard_stretches`` occurrences of any one anchor.

    Null texts are treated as empty, and long texts are not truncated. Ids may be null or duplicated; duplicate rows
    count as repeats. Existing columns with the output names are replaced, and empty input returns no rows.
    """
    deduplicated = _remove_spans(
        docs, min_bytes, shard_stretches, whole_characters=False
    )
    return unpack_row(deduplicated, removed_spans=col("spans"), kept_bytes=col("kept"))


def drop_repeated_passages(
    docs: DataFrame, min_bytes: int = 400, shard_stretches: int = 2048
) -> DataFrame:
    """Remove the spans found by ``remove_repeats`` from each document's ``text``, keeping the input columns.

    Partially covered characters are kept. Documents that lose all their text are dropped, while those that had none
    are unchanged. An integer ``n_chars`` column, if present, is updated where the text changes.
    """
    deduplicated = _remove_spans(
        docs, min_bytes, shard_stretches, whole_characters=True
    )
    changed = size("spans") > 0
    text = when(changed, col("kept").cast("string")).otherwise(col("row.text"))
    columns = {"text": text}
    if dict(docs.dtypes).get("n_chars") in ("int", "bigint"):
        columns["n_chars"] = when(changed, length(text)).otherwise(col("row.n_chars"))
    return unpack_row(deduplicated.where(~changed | (length("kept") > 0)), **columns)


def find_repeated_spans(
    docs: DataFrame, min_bytes: int = 400, shard_stretches: int = 2048
) -> DataFrame:
    """Return the ``key`` and sorted ``spans`` of each document with repeats. Spans may overlap."""
    if min_bytes < 1 or shard_stretches < 2:
        raise ValueError(
            "A repeat needs at least one byte, and a shard at least two stretches."
        )
    texts = docs.select(
        row_key(), lit(0).cast("long").alias("offset"), text_bytes().alias("content")
    )
    slack = 2 * min_bytes // 3
    level_matches = []
    with scratch_tables(docs.sparkSession, "repeats") as store:
        for level in count():
            segments = store(
                texts.mapInArrow(
                    partial(_extract_segments, min_bytes, min_bytes - slack, level),
                    _SEGMENT_SCHEMA,
                )
            )
            candidates = texts.join(
                _route_segments(segments, shard_stretches), ["key", "offset"]
            )
            passages = candidates.mapInArrow(
                partial(_extract_passages, min_bytes), _PASSAGE_SCHEMA
            )
            shards = passages.groupBy("route").agg(
                collect_list(struct("*")).alias("passages")
            )
            level_matches.append(
                store(
                    shards.mapInArrow(partial(_search_shards, min_bytes), _MATCH_SCHEMA)
                )
            )
            texts = (
                level_matches[-1]
                .where(isnotnull("content"))
                .select("key", col("start").alias("offset"), "content")
            )
            if texts.isEmpty():
                break
            slack //= 8
        spans = reduce(DataFrame.unionByName, level_matches).where(isnull("content"))
        sorted_spans = sort_array(collect_set(struct("start", "end")))
        return materialize(
            spans.groupBy("key").agg(sorted_spans.alias("spans")), "repeats"
        )


def _split_batches(batches: Batches) -> Batches:
    for batch in batches:
        yield from (
            batch[rows]
            for rows in chunk_slices(
                Ragged.of_binary(batch["content"]).offsets, _TEXT_BYTES_PER_CHUNK
            )
        )


def _extract_segments(
    window: int, anchor_bytes: int, seed: int, batches: Batches
) -> Batches:
    for batch in _split_batches(batches):
        segments = find_anchor_segments(
            Ragged.of_binary(batch["content"]), window, anchor_bytes, seed
        )._asdict()
        text_idx = segments.pop("text")
        yield pa.RecordBatch.from_pydict(
            {name: batch[name].take(text_idx) for name in ("key", "offset")} | segments
        )


def _route_segments(segments: DataFrame, shard_stretches: int) -> DataFrame:
    """Assign a shard to each segment that may repeat, and group the segments by text."""
    block_hash = xxhash64(
        "key", shiftright(col("offset") + col("start"), _HOME_BLOCK_BITS)
    )
    anchor_stats = segments.groupBy("anchor").agg(
        F.count("*").alias("occurrences"),
        bool_or("recurs").alias("recurs"),
        F.min(block_hash).alias("home"),
    )
    repeated_anchors = anchor_stats.where(
        (col("occurrences") > 1) | col("recurs")
    ).drop("recurs")
    n_salts = ceil(col("occurrences") / shard_stretches)
    anchor_shard = xxhash64(
        "anchor", pmod(xxhash64("anchor", "key", "offset", "start"), n_salts)
    )
    route = when(
        col("occurrences") <= min(_FEW_OCCURRENCES, shard_stretches), col("home")
    ).otherwise(anchor_shard)
    routed_segment = struct(
        "start", "stop", route.alias("route"), (n_salts > 1).alias("salted")
    )
    by_text = join_aggregate(segments, repeated_anchors, ["anchor"]).groupBy(
        "key", "offset"
    )
    return by_text.agg(sort_array(collect_set(routed_segment)).alias("stretches"))


def _extract_passages(window: int, batches: Batches) -> Batches:
    """Extract the bytes of each text's routed segments, merging adjacent ones with the same route into one passage."""
    for batch in _split_batches(map(_cap_duplicate_rows, batches)):
        texts, segments = (
            Ragged.of_binary(batch["content"]),
            batch["stretches"].flatten(),
        )
        text_idx = np.repeat(
            np.arange(len(batch)), batch["stretches"].value_lengths().to_numpy()
        )
        start, stop, route = (
            segments.field(name).to_numpy() for name in ("start", "stop", "route")
        )
        run_starts = np.flatnonzero(
            run_start_mask(text_idx)
            | run_start_mask(route)
            | (start != np.roll(stop, 1))
        )
        text_idx = text_idx[run_starts]
        start = start[run_starts]
        stop = np.maximum.reduceat(stop, run_starts)
        content = texts.between(
            texts.offsets[text_idx] + start, texts.offsets[text_idx] + stop + window - 1
        )
        yield pa.RecordBatch.from_pydict(
            {
                "key": batch["key"].take(text_idx),
                "offset": batch["offset"].to_numpy()[text_idx] + start,
                "content": content.to_binary(),
                "salted": segments.field("salted").take(run_starts),
                "route": route[run_starts],
            }
        )


def _cap_duplicate_rows(texts: pa.RecordBatch) -> pa.RecordBatch:
    """Keep at most two copies of a row. Copies share a key, so salting cannot split them, and two yield the spans for all."""
    counts, keep_mask = Counter(), []
    for text_key in zip(
        *(column.to_pylist() for column in (*texts["key"].flatten(), texts["offset"]))
    ):
        counts[text_key] += 1
        keep_mask.append(counts[text_key] <= 2)
    return texts if all(keep_mask) else texts.filter(keep_mask)


def _search_shards(window: int, batches: Batches) -> Batches:
    """Index shards, batching small ones together, and yield confirmed repeats and candidates for the next level."""
    for batch in batches:
        passages = batch["passages"].flatten()
        shard_starts = lengths_to_offsets(batch["passages"].value_lengths().to_numpy())
        byte_offsets = Ragged.of_binary(passages.field("content")).offsets
        for shards in chunk_slices(byte_offsets[shard_starts], _INDEX_BYTES_PER_CHUNK):
            yield from _search_passages(
                passages[shard_starts[shards.start] : shard_starts[shards.stop]], window
            )


def _search_passages(passages: pa.StructArray, window: int) -> Batches:
    texts = Ragged.of_binary(passages.field("content"))
    index = build_index(texts)
    lcp_smaller, lcp_greater = index.matching_statistics()

    def build_match_batch(
        window_mask: np.ndarray, with_content: bool
    ) -> pa.RecordBatch:
        start, stop = find_true_runs(window_mask)
        text_idx = np.searchsorted(index.text_offsets, start, "right") - 1
        shift = (
            passages.field("offset").to_numpy()[text_idx] - index.text_offsets[text_idx]
        )
        end = stop + window - 1
        content = (
            texts.between(start - text_idx, end - text_idx).to_binary()
            if with_content
            else pa.nulls(len(text_idx), "binary")
        )
        columns = {
            "key": passages.field("key").take(text_idx),
            "start": start + shift,
            "end": end + shift,
        }
        return pa.RecordBatch.from_pydict(columns | {"content": content})

    yield build_match_batch(
        np.maximum(lcp_smaller, lcp_greater) >= window, with_content=False
    )
    salted = passages.field("salted").to_numpy(zero_copy_only=False)
    if salted.any():
        last_window = np.where(salted, index.text_offsets[1:] - 1 - window, -1)
        is_full_window = np.arange(len(lcp_smaller)) <= np.repeat(
            last_window, texts.lengths + 1
        )
        # Deduplicate windows: among identical ones, only the smallest suffix has no match with a smaller suffix.
        yield build_match_batch(
            is_full_window & (lcp_smaller < window), with_content=True
        )


def _remove_spans(
    docs: DataFrame, min_bytes: int, shard_stretches: int, whole_characters: bool
) -> DataFrame:
    """Return each document's ``row``, merged ``spans`` and ``kept`` bytes. Only texts with repeats are sent to the UDF."""

    @arrow_udf(f"spans {_SPANS_TYPE}, kept binary")
    def strip_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        removed_spans, kept_bytes = [], []
        for text, text_spans in zip(texts.to_pylist(), spans.to_pylist()):
            merged = _merge_spans(text_spans or [])
            removed_spans.append(
                _align_to_char_boundaries(text, merged) if whole_characters else merged
            )
            bounds = [0, *(bound for span in removed_spans[-1] for bound in span), None]
            kept_bytes.append(
                text
                and b"".join(
                    text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
                )
            )
        return struct_array(
            spans=pa.array(removed_spans, pa.list_(_SPAN_ARROW_TYPE)),
            kept=pa.array(kept_bytes, pa.binary()),
        )

    content = text_bytes("row.text")
    # Never broadcast the spans: they grow with the corpus and are far larger in memory than on disk.
    with_spans = pack_with_key(docs).join(
        find_repeated_spans(docs, min_bytes, shard_stretches).hint("merge"),
        "key",
        "left",
    )
    deduplicated = with_pushdown_barrier(
        with_spans, "cut", strip_spans(when(isnotnull("spans"), content), "spans")
    )
    return deduplicated.select(
        "row", "cut.spans", coalesce("cut.kept", content).alias("kept")
    )


def _merge_spans(spans: list[dict]) -> list[tuple[int, int]]:
    merged = []
    for span in spans:
        if merged and span["start"] <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], span["end"])
        else:
            merged.append((span["start"], span["end"]))
    return merged


def _align_to_char_boundaries(
    text: bytes, spans: list[tuple[int, int]]
) -> list[tuple[int, int]]:
    def is_continuation_byte(position: int) -> bool:
        return position < len(text) and text[position] & 0xC0 == 0x80

    aligned = []
    for start, end in spans:
        while start < end and is_continuation_byte(start):
            start += 1
        while start < end and is_continuation_byte(end):
            end -= 1
        if start < end:
            aligned.append((start, end))
    return aligned
