"""Audits for duplicate rows and their impact on reported sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktally.functions.amounts import (
    sum_across_devices,
    coalesce_zero,
    total,
    sum_measures,
)
from clicktally.functions.codes import is_non_duplicate
from clicktally.layout import HEADLINE_MEASURES
from clicktally.operators.attribution import (
    filter_affiliate_lines,
    count_click_duplicates,
)
from clicktally.operators.combine import union_by_name


def find_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Find duplicate affiliate transaction lines and the excess GMB the duplicate flag misses."""
    counted_gmb = total("gmb", is_non_duplicate())
    max_gmb = coalesce_zero(F.max(F.when(is_non_duplicate(), coalesce_zero("gmb"))))
    return (
        filter_affiliate_lines(lines)
        .filter(F.isnotnull("txn_id") & F.isnotnull("item_id"))
        .groupBy("txn_id", "item_id")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(is_non_duplicate()).alias("original_rows"),
            F.count_distinct("publisher_id").alias("publisher_count"),
            F.count_distinct("txn_date").alias("day_count"),
            counted_gmb.alias("counted_gmb"),
            (counted_gmb - max_gmb).alias("excess_gmb"),
        )
        .filter(F.col("row_count") > 1)
    )


def find_line_key_collisions(lines: DataFrame) -> DataFrame:
    """Find distinct (txn_id, item_id) pairs that collide when concatenated without a separator.

    The report counts these lines separately. A system that uses the concatenated string as its
    key merges them and undercounts.
    """
    concat_key = F.concat(
        F.col("txn_id").cast("string"), F.col("item_id").cast("string")
    )
    return (
        filter_affiliate_lines(lines)
        .filter(concat_key.isNotNull())
        .groupBy(concat_key.alias("joined_key"))
        .agg(
            F.count_distinct("txn_id", "item_id").alias("pair_count"),
            F.count("*").alias("row_count"),
            F.min("txn_date").alias("first_day"),
            F.max("txn_date").alias("last_day"),
        )
        .filter(F.col("pair_count") > 1)
    )


def find_duplicate_model_entries(
    business_models: DataFrame, measures: DataFrame
) -> DataFrame:
    """Find publishers with multiple business model entries and the excess from join fan-out."""
    entries = business_models.filter(F.isnotnull("publisher_id")).withColumn(
        "entry_count", F.lit(1)
    )
    duplicate_count = F.col("entry_count") - 1
    return (
        union_by_name([entries, measures.withColumn("gmb", sum_across_devices("gmb"))])
        .groupBy("publisher_id")
        .agg(*sum_measures(("entry_count", *HEADLINE_MEASURES)))
        .filter(duplicate_count > 0)
        .withColumns(
            {
                f"excess_{name}": F.col(name) * duplicate_count
                for name in HEADLINE_MEASURES
            }
        )
        .drop(*HEADLINE_MEASURES)
    )


def find_duplicate_clicks(clicks: DataFrame, lines: DataFrame) -> DataFrame:
    """Find click ids with multiple dated rows and the GMB that attribution overcounts for each."""
    click_counts = count_click_duplicates(
        clicks.filter(F.isnotnull("click_id") & F.isnotnull("click_date"))
    )
    clicks_by_tool = click_counts.select(
        "click_id", F.col("copies").alias("click_rows"), F.lit(1).alias("tool_count")
    )
    sales = filter_affiliate_lines(lines).filter(F.isnotnull("click_id"))
    sales_measures = sales.select(
        "click_id",
        F.lit(1).alias("line_count"),
        F.when(is_non_duplicate(), sales.gmb).alias("gmb"),
    )
    return (
        union_by_name([clicks_by_tool, sales_measures])
        .groupBy("click_id")
        .agg(*sum_measures(("click_rows", "tool_count", "line_count", "gmb")))
        .filter(F.col("click_rows") > 1)
        .withColumn("excess_gmb", F.col("gmb") * (F.col("click_rows") - 1))
    )
