"""Helpers for building small test corpora. All texts are synthetic, in no real language."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = "ba de fi go hu ja ke li mo nu pa re si to vu wé zö".split()
FUNCTION_WORDS = "the of and to in".split()

# Synthetic insults with a common stem.
INSULTS = [f"grump{suffix}" for suffix in ("ig", "ster", "ox", "nik", "ard")]

# Edge cases: null and empty texts, assorted whitespace and non-ASCII characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "one",
    "Two Words",
    "nul\x00byte \x1c\x1f\x85\xa0   apart",
    "Größe İstanbul ΟΔΟΣ 商店 🛒 é ́x",
    "it's  they'll\n\n  x \n12345 <|endoftext|>!?",
]


def prose(seed: int, words: int = 120) -> str:
    """Generate random text with twelve words per line."""
    rng = random.Random(seed)

    def random_word() -> str:
        if rng.random() < 0.25:
            return rng.choice(FUNCTION_WORDS)
        return "".join(rng.choices(SYLLABLES, k=rng.randint(2, 3)))

    return "".join(
        random_word() + (".\n" if i % 12 == 11 else " ") for i in range(words)
    ).strip()


def insulting(seed):
    rng = random.Random(seed)
    words = prose(seed).split()
    for i in rng.sample(range(len(words)), 4):
        words[i] = rng.choice(INSULTS)
    return " ".join(words)


def make_documents_df(
    spark: SparkSession, texts: list, ids: list | None = None, **extra_columns: list
) -> DataFrame:
    """Build a documents DataFrame with any extra string columns. IDs count from 0 by default."""
    columns = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    }
    columns |= {
        name: pa.array(values, pa.string())
        for name, values in {"text": texts, **extra_columns}.items()
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def with_conflicting_columns(docs: DataFrame, column_names: str) -> DataFrame:
    """Add map columns, which cannot be compared or hashed, plus one whose name needs quoting."""
    map_col = F.create_map(F.lit("mine"), F.lit(1))
    return docs.withColumns(dict.fromkeys([*column_names.split(), "a.b c"], map_col))


def are_columns_preserved(rows: list, column_names: str) -> bool:
    return all(
        row[name] == {"mine": 1}
        for row in rows
        for name in [*column_names.split(), "a.b c"]
    )


def collect_sorted_by_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: (row.doc_id is None, row.doc_id))
