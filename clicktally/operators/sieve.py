"""Selective joins that filter out non-matching wide rows before they are shuffled."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktally.operators.combine import is_broadcastable

# 2**26 bits, giving a false positive rate of about 1 in 15 at ten million keys.
BLOOM_FILTER_WORDS = 2**20
BITS_PER_KEY = 3
# Number of hash bits needed to index a bit in a 64-bit word.
BIT_INDEX_WIDTH = 6


def selective_join(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Inner join ``df`` with a file-backed ``lookup_df``.

    The lookup is broadcast if its files are small enough. Otherwise it is shuffled, and ``df`` is
    pre-filtered with a Bloom filter of the lookup's keys. The result is the same either way.
    """
    if is_broadcastable(lookup_df):
        return df.join(F.broadcast(lookup_df), key)
    return apply_bloom_filter(df, lookup_df, key).join(lookup_df, key)


def apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str, words: int = BLOOM_FILTER_WORDS
) -> DataFrame:
    """Keep rows whose ``key`` is in ``keys_df``, plus false positives, without shuffling ``df``.

    The keys are aggregated into a blocked Bloom filter: a table of two numeric columns and at most
    ``words`` rows regardless of the key count, so it can always be broadcast. More keys only
    increase the false positive rate.
    """
    # Cast to a common type because equal numbers of different types hash differently.
    common_type = df.select(key).union(keys_df.select(key)).schema[0].dataType
    key_hash = F.xxhash64(F.col(key).cast(common_type))
    word_index = F.pmod(
        F.shiftright(key_hash, BITS_PER_KEY * BIT_INDEX_WIDTH), F.lit(words)
    )
    mask = reduce(
        Column.bitwiseOR, (_bit_mask(key_hash, n) for n in range(BITS_PER_KEY))
    )
    bloom_df = keys_df.groupBy(word_index.alias("_sieve_word")).agg(
        F.bit_or(mask).alias("_sieve_bits")
    )
    might_contain = (F.col("_sieve_word") == word_index) & (
        F.col("_sieve_bits").bitwiseAND(mask) == mask
    )
    return df.join(F.broadcast(bloom_df), might_contain, "semi")


def _bit_mask(key_hash: Column, n: int) -> Column:
    """Return a 64-bit mask with one bit set, indexed by the ``n``-th segment of the hash."""
    bit_index = F.shiftright(key_hash, n * BIT_INDEX_WIDTH).bitwiseAND(
        2**BIT_INDEX_WIDTH - 1
    )
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit_index.cast("int"))
