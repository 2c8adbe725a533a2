"""Approximate distinct counts and quantiles using bounded-size sketches that merge map-side."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktally.analytics.tools import filter_tool_usage_clicks
from clicktally.functions.codes import (
    is_non_duplicate,
    is_valid,
    coalesce_unknown_id,
    sale_device,
)
from clicktally.operators.attribution import filter_affiliate_lines
from clicktally.operators.weekly import PROGRAM_WEEK_KEY, with_retail_week

# 2**14 registers: about 16 KB per sketch and a standard error of 0.8%.
HLL_LG_CONFIG_K = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

REACH_WINDOW_DAYS = 28
HEAVY_HITTER_MIN_SHARE = Fraction(1, 200)


def _hll_sketch(column: Column | str) -> Column:
    return F.hll_sketch_agg(column, HLL_LG_CONFIG_K)


def weekly_distinct_lines(lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Estimate distinct purchase lines and items per program and week."""
    lines_with_ids = filter_affiliate_lines(lines).filter(
        F.isnotnull("txn_id") & F.isnotnull("item_id")
    )
    return (
        with_retail_week(lines_with_ids, calendar, "txn_date")
        .groupBy(*PROGRAM_WEEK_KEY)
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_estimate(_hll_sketch(F.xxhash64("txn_id", "item_id"))).alias(
                "distinct_lines"
            ),
            F.hll_sketch_estimate(_hll_sketch("item_id")).alias("distinct_items"),
        )
    )


def daily_reach_sketches(clicks: DataFrame) -> DataFrame:
    """Return the valid click count and an HLL sketch of publisher ids per day and tool."""
    return (
        filter_tool_usage_clicks(clicks)
        .filter(F.isnotnull("click_date"))
        .groupBy(F.col("click_date").alias("cal_date"), "tool_id")
        .agg(
            F.count("*").alias("click_count"),
            _hll_sketch("publisher_id").alias("publishers"),
        )
    )


def trailing_reach(
    sketches: DataFrame, calendar: DataFrame, window_days: int = REACH_WINDOW_DAYS
) -> DataFrame:
    """Return each tool's trailing clicks and estimated publishers as of each retail week's end."""
    window_dates = F.sequence(
        F.date_sub("week_end_date", window_days - 1), "week_end_date"
    )
    trailing_dates_by_week = (
        calendar.select("week_end_date")
        .distinct()
        .withColumn("cal_date", F.explode(window_dates))
    )
    return (
        sketches.join(trailing_dates_by_week, "cal_date")
        .groupBy("week_end_date", "tool_id")
        .agg(
            F.sum("click_count").alias("click_count"),
            F.hll_sketch_estimate(F.hll_union_agg("publishers")).alias(
                "active_publishers"
            ),
        )
    )


def sale_quantiles(lines: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 of sale line value by program and device."""
    device = F.coalesce(sale_device(), F.lit("unknown")).alias("device")
    gmb = F.col("gmb").cast("double")
    quantiles = F.percentile_approx(gmb, list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        filter_affiliate_lines(lines)
        .filter(is_non_duplicate() & F.isnotnull("gmb"))
        .groupBy("program_id", device)
        .agg(
            F.count("*").alias("line_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def find_heavy_hitters(
    impressions: DataFrame, min_share: Fraction = HEAVY_HITTER_MIN_SHARE
) -> DataFrame:
    """Return the publisher and tool pairs with at least ``min_share`` of all valid impressions.

    No sketch is needed: counts per pair are partially aggregated before the shuffle and stay
    distributed, so ``estimated_rows`` is exact despite its name.
    """
    pair_counts = (
        impressions.filter(is_valid())
        .groupBy(coalesce_unknown_id("publisher_id"), "tool_id")
        .agg(F.count("*").alias("estimated_rows"))
    )
    return pair_counts.withColumn(
        "total_rows", pair_counts.agg(F.sum("estimated_rows")).scalar()
    ).filter(
        F.col("estimated_rows") * min_share.denominator
        >= F.col("total_rows") * min_share.numerator
    )
