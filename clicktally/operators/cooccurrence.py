"""Co-occurrence counts: the number of owners shared by each pair of items.

The output is quadratic in the number of items per owner, so that cost is unavoidable. To distribute
it, each owner's items are hashed into blocks, the self-join is partitioned by owner and block pair,
and item pairs are aggregated as they stream out of the join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktally.operators.combine import salted_join
from clicktally.session import get_shuffle_partitions
from clicktally.sources.scratch import materialize

ITEMS_PER_BLOCK = 512


def count_cooccurrences(
    owner_items: DataFrame, items_per_block: int = ITEMS_PER_BLOCK
) -> DataFrame:
    """Count the ``owners`` shared by each ``item_a`` and ``item_b``, given (owner, item) rows.

    Pairs satisfy ``item_a <= item_b``. An item paired with itself gives its total owner count.
    """
    distinct_df = materialize(owner_items.toDF("owner", "item").distinct())
    block_counts = distinct_df.groupBy("owner").agg(
        F.ceil(F.count("*") / items_per_block).alias("blocks")
    )
    with_block_counts = salted_join(distinct_df, block_counts, "owner", "inner")
    join_keys = ["owner", "block_a", "block_b"]
    # The join output is far larger than its input, so input size must not determine parallelism.
    num_partitions = get_shuffle_partitions(owner_items.sparkSession)

    def build_join_side(suffix: str, other_suffix: str) -> DataFrame:
        return with_block_counts.select(
            "owner",
            F.col("item").alias(f"item_{suffix}"),
            F.pmod(F.xxhash64("item"), "blocks").alias(f"block_{suffix}"),
            F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias(
                f"block_{other_suffix}"
            ),
        ).repartition(num_partitions, *join_keys)

    return (
        build_join_side("a", "b")
        .join(build_join_side("b", "a"), join_keys)
        .filter(F.col("item_a") <= F.col("item_b"))
        .groupBy("item_a", "item_b")
        .agg(F.count("*").alias("owners"))
    )
