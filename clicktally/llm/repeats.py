"""Exact substring deduplication using merged Burrows-Wheeler transforms (BWTs).

A window is a substring of ``min_bytes`` bytes. An index of the whole corpus does not fit on one
machine, so Spark first co-locates the windows that could be equal:

1. A window's anchor (minimizer) is the minimum hash of its shorter substrings, so equal windows
   have equal anchors. Adjacent windows usually share an anchor and are grouped into one chunk,
   whose digest is stored in the ``piece`` column.
2. Chunks whose anchor occurs only once in the corpus contain no repeats and are dropped. Identical
   chunks are deduplicated and carry a copy count, so any number of copies costs no more than two.
3. Chunks are shuffled by anchor. Each task builds BWTs of small shards, merges them, and finds
   repeated windows from the intervals of suffixes with a common prefix of ``min_bytes``.

A hot anchor has too many distinct chunks for one merge, e.g. a boilerplate phrase that appears in
many contexts. Its chunks are split and shuffled again using longer anchors. In the worst case the
anchor spans the whole window, so merge sizes stay bounded and no repeats are missed.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from clicktally.llm import bwt
from clicktally.llm.batches import lengths_to_offsets, make_document_udf, chunk_by_size
from clicktally.llm.columns import join_lookup, to_bytes, bind_once, temp_column_name
from clicktally.session import get_shuffle_partitions
from clicktally.sources.scratch import materialize, eager_shuffle_cleanup

MIN_REPEAT_BYTES = 400
SHARD_BYTES = 2**15
SHARDS_PER_MERGE = 4
HOT_ANCHOR_BYTES = 2**19
HASH_BATCH_SIZE = 2**15
CHUNK_BATCH_SIZE = 2**13
# An odd multiplier with well-mixed bits: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
CHUNK_SCHEMA = "key binary, copies long, start int, length int, anchor long, piece binary, periodic boolean"
SPAN_SCHEMA = "key binary, spans array<struct<start: int, end: int>>"


def remove_repeated_spans(
    docs: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    crowded_bytes: int = HOT_ANCHOR_BYTES,
    text: str = "text",
) -> DataFrame:
    """Add ``repeated_spans`` and ``kept_bytes``, the text with those spans removed.

    A byte is removed if it is part of a ``min_bytes``-byte substring that also occurs elsewhere,
    including overlapping occurrences in the same text. All occurrences are removed. Spans are the
    maximal removed ranges, as byte offsets ``start`` and ``end`` (exclusive), and may split a
    multi-byte character.

    Null texts are treated as empty, and texts shorter than ``min_bytes`` are kept whole. Matches
    never cross document boundaries, and there is no limit on text length. IDs are ignored, so
    duplicate rows match each other and all have their text removed. Empty input gives empty output.
    Texts and chunks are compared by their 128-bit digests.
    """
    if min_bytes < 1:
        raise ValueError("a repeat has at least one byte")
    body = to_bytes(text)
    key = F.unhex(F.sha2(body, 256)).substr(1, 16)
    texts = docs.select(
        key.alias("key"), F.lit(1).cast("long").alias("copies"), body.alias("body")
    )
    spans_col = temp_column_name()
    with eager_shuffle_cleanup(docs.sparkSession):
        spans_df = _find_repeated_spans(
            texts, min_bytes, max(1, min_bytes // 3), crowded_bytes
        )
        lookup_df = materialize(spans_df.withColumnRenamed("spans", spans_col))
    spans = F.coalesce(spans_col, F.array())
    kept_bytes = make_document_udf(_strip_spans, "binary")(body, spans)
    joined_df = join_lookup(docs, lookup_df, {"key": key})
    return joined_df.withColumns(
        {"repeated_spans": spans, "kept_bytes": kept_bytes}
    ).drop(spans_col)


def _find_repeated_spans(
    texts: DataFrame, window: int, anchor_bytes: int, crowded_bytes: int
) -> DataFrame:
    """Return the ``spans`` covered by repeated windows for each text ``key`` that has any."""
    eligible_df = texts.select("key", "copies", "body").filter(
        F.length("body") >= window
    )
    chunks_df = materialize(
        eligible_df.mapInArrow(
            partial(_chunk_texts, window, anchor_bytes), CHUNK_SCHEMA
        )
    )
    occurrences = F.sum(F.col("copies") + F.col("periodic").cast("long")).alias(
        "occurrences"
    )
    repeated_anchors_df = (
        chunks_df.groupBy("anchor").agg(occurrences).filter(F.col("occurrences") > 1)
    )
    candidates_df = materialize(
        join_lookup(chunks_df, repeated_anchors_df, ["anchor"], "inner")
    )
    unique_chunks_df = materialize(_deduplicate_chunks(texts, candidates_df))

    is_hot_anchor = (F.col("anchor_load") > crowded_bytes) & F.lit(
        anchor_bytes < window
    )
    chunk_spans_df = (
        unique_chunks_df.filter(~is_hot_anchor)
        .select("anchor", "key", "copies", "body")
        .repartition(get_shuffle_partitions(texts.sparkSession), "anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(partial(_search_partition, window), SPAN_SCHEMA)
    )
    if not (hot_df := unique_chunks_df.filter(is_hot_anchor)).isEmpty():
        next_anchor_bytes = window - (window - anchor_bytes) // 8
        chunk_spans_df = chunk_spans_df.unionByName(
            _find_repeated_spans(hot_df, window, next_anchor_bytes, crowded_bytes)
        )

    def to_text_offsets(span: Column) -> Column:
        return F.struct(
            *((F.col("start") + span[field]).alias(field) for field in ("start", "end"))
        )

    positions_df = candidates_df.select("key", "start", "piece").distinct()
    return (
        join_lookup(
            positions_df,
            chunk_spans_df.withColumnRenamed("key", "piece"),
            ["piece"],
            "inner",
        )
        .groupBy("key")
        .agg(
            F.flatten(F.collect_list(F.transform("spans", to_text_offsets))).alias(
                "spans"
            )
        )
        .withColumn("spans", bind_once(F.sort_array("spans"), _merge_spans))
    )


def _deduplicate_chunks(texts: DataFrame, chunks_df: DataFrame) -> DataFrame:
    """Return each distinct chunk with its content, copy count and its anchor's total bytes."""
    distinct_df = chunks_df.groupBy("anchor", "piece", "length").agg(
        F.sum("copies").alias("copies"), F.min(F.struct("key", "start")).alias("origin")
    )
    anchor_sizes_df = distinct_df.groupBy("anchor").agg(
        F.sum("length").alias("anchor_load")
    )
    chunks_by_text_df = (
        join_lookup(distinct_df, anchor_sizes_df, ["anchor"])
        .groupBy("origin.key")
        .agg(F.collect_list(F.struct("*")).alias("wanted"))
    )
    # Only one copy of each text is needed; most duplicates are dropped before the shuffle.
    is_first = F.row_number().over(Window.partitionBy("key").orderBy("copies")) == 1
    unique_texts_df = (
        texts.withColumn("is_first", is_first).filter("is_first").select("key", "body")
    )
    body = F.col("body").substr(F.col("origin.start") + 1, F.col("length"))
    return (
        unique_texts_df.join(chunks_by_text_df, "key")
        .select("body", F.inline("wanted"))
        .select(
            "anchor",
            "anchor_load",
            F.col("piece").alias("key"),
            "copies",
            body.alias("body"),
        )
    )


def _merge_spans(spans: Column) -> Column:
    """Merge adjacent or overlapping spans. Both starts and ends must be in ascending order."""

    def has_gap(left: Column, right: Column) -> Column:
        return F.coalesce(left["end"] < right["start"], F.lit(True))

    first_spans = F.filter(spans, lambda span, i: has_gap(F.get(spans, i - 1), span))
    last_spans = F.filter(spans, lambda span, i: has_gap(span, F.get(spans, i + 1)))
    return F.zip_with(
        first_spans, last_spans, lambda first, last: first.withField("end", last["end"])
    )


def _strip_spans(body: bytes, spans: list[dict]) -> bytes:
    starts = [0, *(span["end"] for span in spans)]
    ends = [*(span["start"] for span in spans), len(body)]
    return b"".join(body[start:end] for start, end in zip(starts, ends))


def _rolling_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, in O(log width) passes."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left >> np.uint64(29)
    mixed ^= left
    mixed *= HASH_MULTIPLIER
    mixed += right
    return mixed


def _iter_chunks(
    body: bytes, window: int, anchor_bytes: int
) -> Iterator[tuple[int, int, int, bool]]:
    """Yield each chunk's start, length and anchor, and whether the anchor recurs within it."""
    hashes_per_window = window - anchor_bytes + 1
    for offset in range(0, len(body) - window + 1, HASH_BATCH_SIZE):
        block = np.frombuffer(
            body[offset : offset + HASH_BATCH_SIZE + window - 1], np.uint8
        )
        hashes = _rolling_reduce(
            (block + np.uint64(1)) * HASH_MULTIPLIER, anchor_bytes, _combine_hashes
        ).view(np.int64)
        anchors = _rolling_reduce(hashes, hashes_per_window, np.minimum)
        same_anchor = np.append(False, anchors[1:] == anchors[:-1])
        starts = np.flatnonzero(~same_anchor)
        lengths = np.diff(starts, append=len(anchors)) + window - 1
        periodic = np.logical_or.reduceat(
            same_anchor & (hashes[hashes_per_window - 1 :] == anchors), starts
        )
        columns = (starts + offset, lengths, anchors[starts], periodic)
        yield from zip(*(column.tolist() for column in columns))


def _chunk_texts(
    window: int, anchor_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split texts into chunks, emitting one row per chunk with a digest instead of its content."""
    # Longer anchors change more often, so less text produces the same number of chunks.
    bytes_per_batch = CHUNK_BATCH_SIZE * (window - anchor_bytes + 2) // 2
    for batch in batches:
        for row_slice in chunk_by_size(
            pc.binary_length(batch["body"]), bytes_per_batch
        ):
            chunks = [
                (
                    row_idx,
                    start,
                    length,
                    anchor,
                    xxh3_128_digest(body[start : start + length]),
                    periodic,
                )
                for row_idx, body in enumerate(
                    batch["body"][row_slice].to_pylist(), row_slice.start
                )
                for start, length, anchor, periodic in _iter_chunks(
                    body, window, anchor_bytes
                )
            ]
            row_indices, *values = zip(*chunks)
            types = (pa.int32(), pa.int32(), pa.int64(), pa.binary(), pa.bool_())
            source_rows = batch.select(["key", "copies"]).take(pa.array(row_indices))
            names = [
                *source_rows.schema.names,
                "start",
                "length",
                "anchor",
                "piece",
                "periodic",
            ]
            yield pa.record_batch(
                [*source_rows.columns, *map(pa.array, values, types)], names=names
            )


def _search_partition(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Find repeats in a partition sorted by anchor, buffering whole anchor groups for each merge."""
    rows = (row for batch in batches for row in batch.to_pylist())
    buffer, buffered_bytes = [], 0
    for _, chunks in groupby(rows, itemgetter("anchor")):
        for chunk in chunks:
            buffer.append(chunk)
            buffered_bytes += len(chunk["body"])
        if buffered_bytes >= SHARD_BYTES * SHARDS_PER_MERGE:
            yield _find_repeated_runs(buffer, buffered_bytes // SHARD_BYTES, window)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield _find_repeated_runs(buffer, SHARDS_PER_MERGE, window)


def _find_repeated_runs(
    chunks: Sequence[dict], num_shards: int, window: int
) -> pa.RecordBatch:
    """Return a span for each run of windows that repeat in ``chunks``, counting their copies."""
    shards = [chunks[i::num_shards] for i in range(min(num_shards, len(chunks)))]
    merged = bwt.merge(
        [bwt.transform([chunk["body"] for chunk in shard]) for shard in shards], window
    )
    chunks = [chunk for shard in shards for chunk in shard]

    interval_ids = np.cumsum(merged.lcp < window)
    copies = np.array([chunk["copies"] for chunk in chunks])
    occurrences = np.bincount(interval_ids, copies[merged.string])[interval_ids]
    is_repeated = (occurrences > 1) & (merged.length >= window)

    # Mark repeated window starts in one flat mask. A gap after each chunk keeps runs separate.
    offsets = lengths_to_offsets([len(chunk["body"]) + 1 for chunk in chunks])
    mask = np.zeros(offsets[-1], bool)
    mask[offsets[merged.string[is_repeated] + 1] - 1 - merged.length[is_repeated]] = (
        True
    )
    starts, stops = np.flatnonzero(np.diff(mask, prepend=False)).reshape(-1, 2).T
    chunk_indices = np.searchsorted(offsets, starts, side="right") - 1
    bounds = (
        starts - offsets[chunk_indices],
        stops - 1 + window - offsets[chunk_indices],
    )
    spans = pa.StructArray.from_arrays(
        [bound.astype(np.int32) for bound in bounds], ["start", "end"]
    )
    matched_indices, counts = np.unique(chunk_indices, return_counts=True)
    return pa.record_batch(
        {
            "key": pa.array([chunks[i]["key"] for i in matched_indices], pa.binary()),
            "spans": pa.ListArray.from_arrays(
                lengths_to_offsets(counts).astype(np.int32), spans
            ),
        }
    )
