"""Byte-level BPE that encodes each distinct word in the corpus exactly once.

1. Texts are split into pre-tokens ("words"), one block of documents at a time. Each block is
   dictionary-encoded: it stores its distinct words and the word index at each position.
2. The distinct words are hash-partitioned, so all requests for a word go to one task, which runs
   its BPE merges once. Each block requests a word only once, so frequent words cause no skew.
3. The token ids are joined back to their blocks and reassembled in position order.

Words and ids shuffled between the same pair of tasks are packed into one compressed row. Blocks are
stored in a bucketed table, so positions are never shuffled. Decoding joins each id to a lookup
table of token bytes.
"""

import base64
import heapq
from array import array
from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import count
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DataType, StructType

from clicktally.llm.batches import (
    MAX_BATCH_BYTES,
    limit_arrow_batch_size,
    lengths_to_offsets,
    concat_ranges,
    chunk_by_size,
)
from clicktally.llm.columns import to_valid_text
from clicktally.llm.planes import pack_block, unpack_block
from clicktally.llm.splitting import Splitter, make_splitter
from clicktally.llm.tokenizing import WordCache
from clicktally.session import get_shuffle_partitions
from clicktally.sources.scratch import create_scratch_database

# The pre-tokenization regex used to train the byte-level vocabularies of the GPT-2 family.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
WORD_BATCH_SIZE = 2**17
# Cache capacity per bucket: enough for nearly two million words and their ids.
BUCKET_BYTES = 2**28
# This byte never occurs in valid UTF-8, so it is a safe delimiter.
WORD_SEPARATOR = b"\xff"
UNKNOWN_TOKEN = "\N{REPLACEMENT CHARACTER}".encode()
BLOCK_SCHEMA = (
    "word_counts array<int>, places binary, positions binary, "
    "requests array<struct<bucket: int, words: binary>>"
)
RESPONSE_SCHEMA = "block long, bucket int, lengths binary, ids binary"


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file. Each line holds a base64-encoded token and its rank, which is its id."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def merge_word(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode a word by merging the lowest-ranked adjacent pair until no pair has a rank.

    The leftmost pair is merged first on ties. A heap of candidate pairs keeps this ``O(n log n)``
    for words of any length.
    """
    if word in ranks:
        return [ranks[word]]
    size, get_rank = len(word), ranks.get
    # Segments are indexed by start offset. An end of -1 marks one merged into its left neighbour.
    ends = [*range(1, size + 1), -1]
    prev_starts = list(range(-1, size))
    pairs = ((get_rank(word[i : i + 2]), i, i + 2) for i in range(size - 1))
    heap = sorted(pair for pair in pairs if pair[0] is not None)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = ends[start]
        if ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, -1, start
        if start > 0 and (rank := get_rank(word[prev_starts[start] : end])) is not None:
            heapq.heappush(heap, (rank, prev_starts[start], end))
        if end < size and (rank := get_rank(word[start : ends[end]])) is not None:
            heapq.heappush(heap, (rank, start, ends[end]))
    return [ranks[word[start:end]] for start, end in enumerate(ends) if end > 0]


def encode_texts(
    docs_df: DataFrame,
    ranks: Mapping[bytes, int],
    pattern: str = SPLIT_PATTERN,
    block_bytes: int = MAX_BATCH_BYTES,
    text_col: str = "text",
) -> DataFrame:
    """Replace the text column with an ``ids`` array of token ids. There are no special tokens.

    A null or empty text yields an empty array. Texts are never split across blocks, so a text
    longer than ``block_bytes`` produces an oversized block. No row key is required: duplicate rows
    and rows with null ids are preserved, and an empty input gives an empty output.

    Each task caches the distinct words in its bucket. There is one bucket per shuffle partition, so
    configure roughly one partition per million distinct words. The cache is capped at
    ``BUCKET_BYTES``; beyond that, some words are re-encoded, which does not change the output.
    """
    spark = docs_df.sparkSession
    buckets = get_shuffle_partitions(spark)
    limit_arrow_batch_size(spark)
    broadcast_ranks = spark.sparkContext.broadcast(ranks)

    passthrough = F.struct("*").withField("ids", F.lit(0)).dropFields(f"`{text_col}`")
    input_df = docs_df.select(
        passthrough.alias("row"), to_valid_text(text_col).alias("text")
    )
    row_type = input_df.schema["row"].dataType
    block_type = DataType.fromDDL(BLOCK_SCHEMA)
    split = make_splitter(pattern)
    pretokenize = partial(
        _pretokenize_blocks, to_arrow_schema(block_type), split, block_bytes, buckets
    )
    table_name = f"{create_scratch_database(spark)}.blocks"
    (
        input_df.mapInArrow(
            pretokenize,
            StructType(block_type.fields[:]).add("rows", ArrayType(row_type)),
        )
        .withColumn("block", F.monotonically_increasing_id())
        .write.bucketBy(buckets, "block")
        .option("compression", "zstd")
        .saveAsTable(table_name)
    )
    blocks_df = spark.table(table_name)

    responses_df = (
        blocks_df.select("block", F.inline("requests"))
        .repartitionById(buckets, "bucket")
        .mapInArrow(
            lambda requests: _encode_words(requests, broadcast_ranks.value),
            RESPONSE_SCHEMA,
        )
        .repartition(buckets, "block")
        .groupBy("block")
        .agg(
            F.sort_array(F.collect_list(F.struct("bucket", "lengths", "ids"))).alias(
                "answers"
            )
        )
    )
    encoded_df = (
        blocks_df.join(responses_df, "block", "left")
        .select("rows", "word_counts", "places", "positions", "answers")
        .mapInArrow(
            _reassemble_documents,
            DataType.fromDDL("ids array<int>").add("row", row_type),
        )
    )
    return encoded_df.select(
        F.col("row").withField("ids", F.col("ids")).alias("row")
    ).select("row.*")


def decode_ids(
    df: DataFrame, ranks: Mapping[bytes, int], ids_col: str = "ids"
) -> DataFrame:
    """Decode each row's token ids into a binary ``decoded`` column.

    A null or empty array decodes to empty bytes, and a null or unknown id decodes to the
    replacement character. The token table's size depends only on the vocabulary, so it is broadcast
    and each task hash-joins its ids against it locally, preserving their order.
    """
    limit_arrow_batch_size(df.sparkSession)
    token_table = pa.table(
        {"id": pa.array(ranks.values(), pa.int32()), "token": list(ranks)}
    )
    broadcast_tokens = df.sparkSession.sparkContext.broadcast(token_table)

    def decode_chunk(id_lists: pa.ListArray) -> pa.Array:
        tokens = broadcast_tokens.value
        matched_tokens = tokens["token"].take(
            pc.index_in(id_lists.flatten(), tokens["id"])
        )
        offsets = lengths_to_offsets(id_lists.value_lengths()).astype(np.int32)
        tokens_by_row = pa.ListArray.from_arrays(
            offsets, matched_tokens.fill_null(UNKNOWN_TOKEN).combine_chunks()
        )
        return pc.binary_join(tokens_by_row, b"")

    @F.arrow_udf("binary")
    def decode(id_lists: pa.Array) -> pa.Array:
        chunks = chunk_by_size(id_lists.value_lengths(), WORD_BATCH_SIZE)
        return pa.concat_arrays([decode_chunk(id_lists[chunk]) for chunk in chunks])

    return df.withColumn(
        "decoded", decode(F.coalesce(F.col(ids_col).cast("array<int>"), F.array()))
    )


def _pretokenize_blocks(
    schema: pa.Schema,
    split: Splitter,
    block_bytes: int,
    buckets: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Group documents into blocks and yield one pre-tokenized row per block."""
    for batch in batches:
        for chunk in chunk_by_size(pc.binary_length(batch["text"]), block_bytes):
            block = _pretokenize_block(batch["text"][chunk], split, buckets)
            rows = pa.ListArray.from_arrays(
                [0, chunk.stop - chunk.start], batch["row"][chunk]
            )
            yield pa.RecordBatch.from_pylist([block], schema).append_column(
                "rows", rows
            )


def _pretokenize_block(texts: pa.Array, split: Splitter, buckets: int) -> dict:
    """Dictionary-encode a block's words and group the distinct words into per-bucket requests.

    ``positions`` holds the word index at each position, and ``places`` maps each word index to its
    position in the requests, concatenated in bucket order. Indices are assigned in order of first
    occurrence, which keeps them small for frequent words.
    """
    word_to_index = defaultdict(count().__next__)
    positions = array("I")
    word_counts = []
    for doc_words in split(texts):
        positions.extend(map(word_to_index.__getitem__, doc_words))
        word_counts.append(len(doc_words))
    requests = defaultdict(bytearray)
    bucket_ids = array("I")
    for word in map(str.encode, word_to_index):
        bucket_ids.append(crc32(word) % buckets)
        requests[bucket_ids[-1]] += WORD_SEPARATOR + word
    return {
        "word_counts": word_counts,
        "places": pack_block(np.argsort(np.argsort(bucket_ids, kind="stable"))),
        "positions": pack_block(np.asarray(positions)),
        "requests": [
            (bucket, zstandard.compress(words[1:]))
            for bucket, words in requests.items()
        ],
    }


def _encode_words(
    requests: Iterator[pa.RecordBatch], ranks: Mapping[bytes, int]
) -> Iterator[pa.RecordBatch]:
    """Encode the words requested from one bucket, producing one response row per block."""
    cache = WordCache(
        lambda word: array("I", merge_word(word, ranks)).tobytes(), BUCKET_BYTES
    )
    encode = cache.__getitem__
    for batch in requests:
        lengths, ids = [], []
        for words in batch["words"]:
            encoded = [
                *map(encode, zstandard.decompress(words.as_py()).split(WORD_SEPARATOR))
            ]
            lengths.append(pack_block(np.fromiter(map(len, encoded), np.uint32) // 4))
            ids.append(pack_block(np.frombuffer(b"".join(encoded), np.uint32)))
        packed = {
            "lengths": pa.array(lengths, pa.binary()),
            "ids": pa.array(ids, pa.binary()),
        }
        yield pa.record_batch(
            {"block": batch["block"], "bucket": batch["bucket"], **packed}
        )


def _reassemble_documents(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build each document's token ids by concatenating the ids of its words in position order."""
    for batch in blocks:
        for rows, word_counts, request_indices, positions, responses in zip(
            *batch.columns
        ):
            responses = responses.as_py() or []
            lengths, ids = (
                np.frombuffer(
                    b"".join(unpack_block(response[field]) for response in responses),
                    np.int32,
                )
                for field in ("lengths", "ids")
            )
            request_indices = unpack_block(request_indices.as_py())
            positions = unpack_block(positions.as_py())
            starts = lengths_to_offsets(lengths)[request_indices]
            lengths = lengths[request_indices]
            doc_offsets = lengths_to_offsets(word_counts.values)
            for chunk in chunk_by_size(word_counts.values, WORD_BATCH_SIZE):
                bounds = doc_offsets[chunk.start : chunk.stop + 1]
                word_indices = positions[bounds[0] : bounds[-1]]
                offsets = lengths_to_offsets(lengths[word_indices])[
                    bounds - bounds[0]
                ].astype(np.int32)
                id_lists = pa.ListArray.from_arrays(
                    offsets,
                    ids[concat_ranges(starts[word_indices], lengths[word_indices])],
                )
                yield pa.record_batch({"ids": id_lists, "row": rows.values[chunk]})
