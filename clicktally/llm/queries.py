"""Predefined corpus reports. Each takes a SparkSession and a directory of ``<table>.parquet`` tables."""

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktally.llm.bpe import decode_ids, encode_texts, read_ranks
from clicktally.llm.columns import to_bytes
from clicktally.llm.licenses import scan_licenses
from clicktally.llm.mixing import assign_cyclic_weights, plan_mix
from clicktally.llm.neighbours import nearest_neighbours
from clicktally.llm.pii.detection import detect_pii
from clicktally.llm.pii.examples import generate_synthetic_examples
from clicktally.llm.pii.patterns import BASE_ENTITY_TYPES
from clicktally.llm.pii.semi_crf import fit_tagger
from clicktally.llm.quality import evaluate_quality
from clicktally.llm.repeats import remove_repeated_spans
from clicktally.llm.simhash import group_near_duplicates
from clicktally.llm.token_store import read_token_store, write_token_store
from clicktally.llm.tokenizing import TextEncoder, get_tokenizer_path
from clicktally.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from clicktally.sources.scratch import new_scratch_path

HELD_OUT_ONE_IN = 5
WEIGHT_CYCLE = (5, 2, 1)
QUERY_ONE_IN = 20
NEIGHBOURS = 20
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 1
BYTE_RANKS = "byte_bpe_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best-matching licence and all licences detected in it."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    licenses = F.array_sort(F.array_distinct(F.col("matches.license")))
    return scanned.select(
        "doc_id", "license", "dice", F.array_join(licenses, ",").alias("licenses")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte count in repeated spans of 400+ bytes, and a digest of the rest."""
    n_bytes = F.length(to_bytes("text")).cast("long")
    return remove_repeated_spans(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("repeated_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def is_held_out() -> Column:
    """Return whether a document belongs to the held-out evaluation split."""
    return (F.crc32(F.col("doc_id").cast("string")) % HELD_OUT_ONE_IN).eqNullSafe(0)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labelled documents, excluding the held-out split."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and number of significant passages."""
    docs = read_table(spark, data_dir, "documents")
    return score_toxicity(docs, train_toxicity_model(spark, data_dir)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.size("passages").alias("n_passages"),
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to a scratch token store and return their offsets, lengths and checksums."""
    store_path = new_scratch_path(spark, "tokens")
    encoder = TextEncoder(get_tokenizer_path(WORD_TOKENIZER), END_ID, by_word=True)
    write_token_store(read_table(spark, data_dir, "documents"), store_path, encoder)
    stored = read_token_store(spark, store_path)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled per document, with source weights cycling through 5, 2, 1."""
    docs = read_table(spark, data_dir, "documents")
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return plan_mix(docs, assign_cyclic_weights(docs, WEIGHT_CYCLE)).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours found by inner product for each vector whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % QUERY_ONE_IN == 0)
    return nearest_neighbours(vectors, queries, NEIGHBOURS)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = group_near_duplicates(read_table(spark, data_dir, "documents"))
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def compute_round_trip_digests(
    encoded: DataFrame, ranks: dict[bytes, int]
) -> DataFrame:
    """Return each document's token ids, with SHA-256 digests of the ids and the decoded output."""

    @F.arrow_udf("string")
    def hash_ids(ids: pa.Array) -> pa.Array:
        id_arrays = (doc_tokens.values.to_numpy().astype("<u4") for doc_tokens in ids)
        return pa.array(
            [sha256(id_array).hexdigest() for id_array in id_arrays], pa.string()
        )

    return decode_ids(encoded, ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        hash_ids("ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count and digests of its ids and decoded output."""
    ranks = read_ranks(get_tokenizer_path(BYTE_RANKS))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return compute_round_trip_digests(encode_texts(docs, ranks), ranks).drop("ids")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document passes the quality rules, and which rules it fails."""
    base_failed = F.arrays_overlap(
        "failed_rules", F.lit(["n_words", "repeat_word_ratio"])
    )
    return evaluate_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans per document, plus counts and a digest of the rule-based (base) spans."""

    def serialize_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(span_strings, ",")

    def count_base_spans(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    base_spans = F.filter("spans", lambda span: span["is_base"])
    tagger = fit_tagger(generate_synthetic_examples(spark))
    return detect_pii(read_table(spark, data_dir, "documents"), tagger).select(
        "doc_id",
        *(count_base_spans(kind).alias(f"n_{kind}") for kind in BASE_ENTITY_TYPES),
        F.sha2(serialize_spans(base_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )
