"""Near-duplicate detection using SimHash fingerprints and meet-in-the-middle ball hashing.

Two fingerprints are within Hamming distance ``r`` if and only if some value is within about
``r / 2`` bits of both. Each fingerprint is therefore exploded into all variants in that Hamming
ball, and shuffling by variant puts near duplicates in the same bucket. Fingerprints are
deduplicated first, so bucket size is bounded by the ball size however many exact duplicates exist.
"""

from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from clicktally.llm.batches import make_document_udf
from clicktally.llm.columns import join_lookup, to_bytes, temp_column_name
from clicktally.operators.components import connected_components
from clicktally.session import get_shuffle_partitions
from clicktally.sources.scratch import materialize

FINGERPRINT_BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2
SHINGLE_BATCH_SIZE = 2**16


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash of a text as a signed long.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's shingles. ASCII
    letters are lowercased and words are split on ASCII whitespace. A text shorter than a shingle
    counts as one shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int = MAX_HAMMING_DISTANCE
) -> DataFrame:
    """Return verified ``(hub, fingerprint)`` edges connecting fingerprints within ``max_distance``.

    Instead of generating all pairs in a variant's bucket, each fingerprint is paired with the hub,
    the fingerprint closest to the variant. If two fingerprints are within the distance via that
    variant, both are also within that distance of the hub, so connectivity is preserved.
    """
    flip_masks = (
        sum(1 << bit for bit in bits)
        for num_flips in range((max_distance + 1) // 2 + 1)
        for bits in combinations(range(FINGERPRINT_BITS), num_flips)
    )
    mask_array = F.lit(np.fromiter(flip_masks, np.uint64).view(np.int64))
    variants_df = (
        fingerprints.select("fingerprint")
        .distinct()
        # The explode greatly expands the data, so the input size must not determine parallelism.
        .repartition(get_shuffle_partitions(fingerprints.sparkSession), "fingerprint")
        .select("fingerprint", F.explode(mask_array).alias("mask"))
        .select(
            "fingerprint",
            F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("variant"),
        )
    )
    variant_window = Window.partitionBy("variant").orderBy(
        _hamming_distance("variant"), "fingerprint"
    )
    hub = F.first("fingerprint").over(
        variant_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    pairs_df = variants_df.select(hub.alias("hub"), "fingerprint")
    return pairs_df.filter(_hamming_distance("hub").between(1, max_distance)).distinct()


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``fingerprint`` and the duplicate group for each input row.

    ``component`` is the minimum fingerprint in the connected component and ``component_id`` is its
    minimum ID, which is null only if all its IDs are null. Null and blank texts have fingerprint 0
    and are matched like any other. Texts are not truncated. Rows with duplicate IDs remain separate
    and are matched by text only. Empty input gives empty output.
    """
    if shingle_words < 1 or max_distance < 0:
        raise ValueError("shingles need a word, and the distance cannot be negative")
    simhash_udf = make_document_udf(
        partial(fingerprint, shingle_words=shingle_words), "long"
    )
    fingerprints_df = materialize(
        docs.select(
            F.col(doc_id).alias("doc_id"),
            F.xxhash64(text).alias("text_hash"),
            simhash_udf(to_bytes(text)).alias("fingerprint"),
        )
    )
    components_df = connected_components(
        find_near_duplicate_edges(fingerprints_df, max_distance)
    )
    distinct_df = fingerprints_df.groupBy("fingerprint").agg(
        F.min("doc_id").alias("component_id")
    )
    members_df = materialize(
        join_lookup(
            distinct_df, components_df, {"node": F.col("fingerprint")}
        ).withColumn("component", F.coalesce("component", "fingerprint"))
    )
    min_ids_df = members_df.groupBy("component").agg(
        F.min("component_id").alias("component_id")
    )
    return join_lookup(
        fingerprints_df,
        join_lookup(members_df, min_ids_df, ["component"]),
        ["fingerprint"],
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row per near-duplicate group: the one with the smallest ID, nulls last.

    Ties on ID are broken by hashes of the other columns, so the result is deterministic.
    """
    groups_df = group_near_duplicates(docs, shingle_words, max_distance, doc_id, text)
    first_doc = F.min(F.struct(F.isnull("doc_id"), "doc_id", "text_hash")).alias(
        "first"
    )
    canonical_df = (
        groups_df.groupBy("component")
        .agg(first_doc)
        .select("first.doc_id", "first.text_hash")
    )

    key_col = temp_column_name()
    rank_col = temp_column_name()
    keys_df = canonical_df.select(F.struct("doc_id", "text_hash").alias(key_col))
    # Match the key types exactly so the window and the join share a single shuffle of the texts.
    join_key = F.struct(doc_id, F.xxhash64(text)).cast(keys_df.schema[key_col].dataType)
    keyed_df = docs.withColumns(
        {key_col: join_key, rank_col: F.xxhash64(F.struct("*").cast("string"))}
    )
    ranked_df = keyed_df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(key_col).orderBy(rank_col))
    )
    return (
        ranked_df.filter(F.col(rank_col) == 1)
        .join(keys_df, key_col)
        .drop(key_col, rank_col)
    )


def _hamming_distance(other_col: str) -> Column:
    return F.bit_count(F.col("fingerprint").bitwiseXOR(F.col(other_col)))
