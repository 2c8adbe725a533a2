"""Global ranks and running totals, computed without moving all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktally.functions.amounts import coalesce_zero
from clicktally.sources.scratch import materialize


def with_running_total(
    df: DataFrame, order_by: Sequence[Column], amount_column: str
) -> DataFrame:
    """Add ``position``, ``running_total`` and ``grand_total``. ``order_by`` must have no ties.

    Rows are range partitioned and numbered within each partition. Only one summary row per shuffle
    partition is sent to a single task to compute the partition offsets.
    """
    partitioned_df = df.repartitionByRange(*order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    # Range boundaries are sampled, so materialize to make both uses see the same partitioning.
    materialized_df = materialize(partitioned_df)

    summary_window = Window.partitionBy(F.isnull("_range")).orderBy("_range")
    preceding_window = summary_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = summary_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        materialized_df.groupBy("_range")
        .agg(F.count("*").alias("rows"), F.sum(amount_column).alias("amount"))
        .select(
            "_range",
            coalesce_zero(F.sum("rows").over(preceding_window)).alias("position"),
            coalesce_zero(F.sum("amount").over(preceding_window)).alias(
                "running_total"
            ),
            F.sum("amount").over(full_window).alias("grand_total"),
        )
    )

    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        materialized_df.join(F.broadcast(offsets), "_range")
        .withColumns(
            {
                "position": F.col("position") + F.row_number().over(running_window),
                "running_total": F.col("running_total")
                + F.sum(amount_column).over(running_window),
            }
        )
        .drop("_range")
    )
