"""Counts of valid impressions and clicks by day, program, publisher and tool."""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from clicktally.functions.codes import is_mobile_traffic, is_valid, coalesce_unknown_id
from clicktally.periods import ALL_DATES, Days


def _group_valid_events(
    events: DataFrame, date_column: str, date_range: Days
) -> GroupedData:
    return events.filter(is_valid() & date_range.covers(date_column)).groupBy(
        F.col(date_column).alias("cal_date"),
        coalesce_unknown_id("program_id"),
        coalesce_unknown_id("publisher_id"),
        "tool_id",
    )


def count_impressions(
    impressions: DataFrame, date_range: Days = ALL_DATES
) -> DataFrame:
    """Count valid impressions. The counts are additive across deliveries.

    ``impr_all`` counts only impressions with a non-null id, whereas ``impr_mobile`` counts rows, so
    the mobile count can exceed the total.
    """
    return _group_valid_events(impressions, "impression_date", date_range).agg(
        F.count_if(is_mobile_traffic()).alias("impr_mobile"),
        F.count("impression_id").alias("impr_all"),
    )


def aggregate_daily_impressions(
    impressions: DataFrame, date_range: Days = ALL_DATES
) -> DataFrame:
    """Count valid impressions, keeping only groups with at least one non-null impression id."""
    return count_impressions(impressions, date_range).filter(F.col("impr_all") > 0)


def aggregate_daily_clicks(
    clicks: DataFrame, date_range: Days = ALL_DATES
) -> DataFrame:
    """Count mobile and total valid clicks. A null program or publisher maps to the unknown id."""
    return _group_valid_events(clicks, "click_date", date_range).agg(
        F.count_if(is_mobile_traffic()).alias("click_mobile"),
        F.count("*").alias("click_all"),
    )


def aggregate_daily_program_clicks(
    clicks: DataFrame, date_range: Days = ALL_DATES
) -> DataFrame:
    """Count valid clicks by program and day as ``click_count``, omitting days with none."""
    return (
        clicks.filter(is_valid() & date_range.covers("click_date"))
        .groupBy(
            coalesce_unknown_id("program_id"), F.col("click_date").alias("cal_date")
        )
        .agg(F.count("*").alias("click_count"))
    )
