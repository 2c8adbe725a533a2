"""Build a tokenized training mix from raw documents.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

``DATA_DIR`` contains ``documents.parquet`` and ``labels.parquet``. Each stage consumes the full
output of the previous one, which is first materialized in the shared checkpoint directory. All
stages except the last preserve their input columns. See each stage's operator for how it handles
nulls, empty and long texts, duplicate rows and empty tables.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktally.llm.bpe import encode_texts, read_ranks
from clicktally.llm.mixing import assign_cyclic_weights, mix_sources
from clicktally.llm.pii.detection import mask_pii
from clicktally.llm.pii.examples import generate_synthetic_examples
from clicktally.llm.pii.semi_crf import fit_tagger
from clicktally.llm.queries import (
    BYTE_RANKS,
    WEIGHT_CYCLE,
    read_table,
    compute_round_trip_digests,
    train_toxicity_model,
)
from clicktally.llm.simhash import drop_near_duplicates
from clicktally.llm.tokenizing import get_tokenizer_path
from clicktally.llm.toxicity import drop_toxic
from clicktally.session import session_builder
from clicktally.sources.scratch import materialize


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled data in ``sf_dir``.

    Null and empty texts get the minimum score.
    """
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash cluster. Blank texts form one cluster, as do duplicate rows."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def with_personal_data_masked(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Mask PII and recompute ``n_chars``. No rows are dropped, and null texts stay null."""
    masked_df = mask_pii(docs, fit_tagger(generate_synthetic_examples(spark)))
    return masked_df.withColumn("n_chars", F.length("text").cast("long"))


def mixed_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each document 0 to 3 times to match source weights that cycle through 5, 2 and 1.

    Copies keep their original ID. Texts without words are dropped, and a null source sorts last.
    """
    return mix_sources(docs, assign_cyclic_weights(docs, WEIGHT_CYCLE))


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text, store its token IDs and hash their decoded form. Null texts have no IDs."""
    ranks = read_ranks(get_tokenizer_path(BYTE_RANKS))
    encoded_df = materialize(encode_texts(docs.select("doc_id", "text"), ranks))
    return compute_round_trip_digests(encoded_df, ranks)


STAGES = [
    ("toxicity", without_toxic),
    ("simhash_near_dedup", without_near_duplicates),
    ("pii", with_personal_data_masked),
    ("mixing", mixed_to_weights),
    ("byte_level_bpe", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a tokenized training mix."
    )
    parser.add_argument(
        "data_dir", help="folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="new folder for the result")
    options = parser.parse_args()
    session = session_builder("corpus-pipeline").getOrCreate()
    run(session, options.data_dir).write.parquet(options.output_dir)
