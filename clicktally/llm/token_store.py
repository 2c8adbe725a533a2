"""Store a corpus as a single stream of token IDs, in indexed, plane-compressed chunks.

    <folder>/data/shard-<number>-<attempt>.planes    chunks in the ``planes`` format
    <folder>/index/                                  Parquet, one row per chunk

Every chunk except the last in each shard holds a fixed number of IDs, and documents may span
chunks. An index row records a chunk's ``file``, ``offset`` and ``n_bytes``, its ``start`` and
``n_ids`` in the stream, and the ``documents`` that start in it, so any ID is reachable with one
seek. Each task attempt writes its own file and Spark commits the index last, so orphaned files from
lost executors are never referenced and a store without an index is incomplete.

Executors access the folder through Arrow filesystems: a shared path, HDFS, S3 or GCS.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from clicktally.llm.batches import broadcast
from clicktally.llm.columns import to_valid_text
from clicktally.llm.planes import BYTE_PLANES, ID_DTYPE, pack_block, read_block
from clicktally.operators.ranking import with_running_total
from clicktally.session import get_shuffle_partitions
from clicktally.sources.scratch import materialize

IDS_PER_CHUNK = 2**18
CHUNK_SCHEMA = (
    "shard int, file string, offset long, n_bytes long, n_ids long, "
    "documents array<struct<doc_id: long, first: long, n_tokens: long>>"
)
DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


def write_token_store(
    docs: DataFrame,
    folder: str,
    encode: Callable[[bytes], bytes],
    plane_bits: int = BYTE_PLANES,
    chunk_ids: int = IDS_PER_CHUNK,
    doc_id: str = "doc_id",
    text: str = "text",
) -> None:
    """Tokenize all texts and write them to a new store, sorted by document ID with nulls last.

    ``encode``, e.g. a ``TextEncoder``, must return at least one packed token ID per text. Null
    texts are encoded as empty strings, and long texts span as many chunks as needed. Rows with
    duplicate document IDs are all stored, ordered by text hash. Other columns are ignored, and
    empty input produces an empty store.
    """
    spark = docs.sparkSession
    broadcast_encode = broadcast(spark, encode)
    schema = to_arrow_schema(DataType.fromDDL(CHUNK_SCHEMA))

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(zip(*batch.columns) for batch in batches)
        encoded_docs = (
            (key.as_py(), broadcast_encode.value(body.as_py())) for key, body in rows
        )
        chunks = _split_into_chunks(encoded_docs, chunk_ids)
        if (first_chunk := next(chunks, None)) is None:
            return
        shard = TaskContext.get().partitionId()
        file = f"data/shard-{shard:06d}-{uuid4().hex}.planes"
        fs, root = FileSystem.from_uri(folder)
        fs.create_dir(f"{root}/data")
        with fs.open_output_stream(f"{root}/{file}") as stream:
            for ids, documents in chain([first_chunk], chunks):
                entry = {
                    "shard": shard,
                    "file": file,
                    "offset": stream.tell(),
                    "n_ids": len(ids),
                }
                entry["n_bytes"] = stream.write(pack_block(ids, plane_bits))
                yield pa.RecordBatch.from_pylist(
                    [entry | {"documents": documents}], schema
                )

    sort_keys = [F.asc_nulls_last("doc_id"), "text_hash", "lane"]
    sorted_df = (
        docs.select(
            F.col(doc_id).cast("long").alias("doc_id"),
            to_valid_text(text).cast("binary").alias("text"),
            F.xxhash64(text).alias("text_hash"),
            # Salt the sort key so that many identical rows can still be spread across shards.
            F.spark_partition_id().alias("lane"),
        )
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    written_df = materialize(
        sorted_df.select("doc_id", "text").mapInArrow(write_shard, CHUNK_SCHEMA)
    )
    chunks = with_running_total(written_df, [F.col("shard"), F.col("offset")], "n_ids")
    start = (F.col("running_total") - F.col("n_ids")).alias("start")
    index_df = chunks.select("file", "offset", "n_bytes", start, "n_ids", "documents")
    index_df.write.parquet(f"{folder}/index")


def read_chunk_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read a store's index, with one row per chunk."""
    return spark.read.parquet(f"{folder}/index")


def read_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Read all documents as ``doc_id``, ``start`` (stream offset), ``n_tokens`` and ``ids``.

    Token IDs are packed as little-endian unsigned 32-bit integers. A corrupt chunk fails the job.
    """
    schema = to_arrow_schema(DataType.fromDDL(DOCUMENT_SCHEMA))

    def read_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(folder)
        entries = (row.as_py() for batch in batches for row in batch.to_struct_array())
        for file, chunks in groupby(entries, itemgetter("file")):
            with fs.open_input_file(f"{root}/{file}") as stream:
                for chunk in chunks:
                    yield pa.RecordBatch.from_pylist(
                        _read_documents(stream, chunk), schema
                    )

    # The index is much smaller than the data, so its size must not determine parallelism.
    num_partitions = get_shuffle_partitions(spark)
    return (
        read_chunk_index(spark, folder)
        .where(F.size("documents") > 0)
        .repartitionByRange(num_partitions, "start")
        .sortWithinPartitions("start")
        .mapInArrow(read_chunks, DOCUMENT_SCHEMA)
    )


def _split_into_chunks(
    encoded_docs: Iterable[tuple[int | None, bytes]], chunk_ids: int
) -> Iterator[tuple[np.ndarray, list[dict]]]:
    """Yield each chunk's token IDs and the documents that start in it."""
    buffer, documents = bytearray(), []
    for doc_id, ids in encoded_docs:
        if not ids:
            raise ValueError(
                "every document needs at least one id, such as an end mark"
            )
        documents.append(
            {"doc_id": doc_id, "first": len(buffer) // 4, "n_tokens": len(ids) // 4}
        )
        buffer += ids
        while len(buffer) >= 4 * chunk_ids:
            yield np.frombuffer(buffer[: 4 * chunk_ids], ID_DTYPE), documents
            del buffer[: 4 * chunk_ids]
            documents = []
    if buffer:
        yield np.frombuffer(buffer, ID_DTYPE), documents


def _read_documents(stream: pa.NativeFile, chunk: dict) -> list[dict]:
    """Read the documents that start in a chunk. The last one may extend into later chunks."""
    last_doc = chunk["documents"][-1]
    stream.seek(chunk["offset"])
    ids = bytearray()
    while len(ids) < 4 * (last_doc["first"] + last_doc["n_tokens"]):
        ids += read_block(stream).tobytes()
    return [
        {
            "doc_id": doc["doc_id"],
            "start": chunk["start"] + doc["first"],
            "n_tokens": doc["n_tokens"],
            "ids": ids[4 * doc["first"] : 4 * (doc["first"] + doc["n_tokens"])],
        }
        for doc in chunk["documents"]
    ]
