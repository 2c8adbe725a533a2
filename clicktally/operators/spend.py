"""Spend aggregations over publisher earnings. Null ids are not coalesced to the unknown id."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktally.functions.amounts import total
from clicktally.functions.codes import is_mobile_spend
from clicktally.layout import DAILY_KEY
from clicktally.periods import ALL_DATES, Days


def spend_aggregates() -> list[Column]:
    """Return the three spend aggregates. A null traffic source counts in ``spend_all`` only."""
    return [
        total("earning_usd", is_mobile_spend()).alias("spend_mobile"),
        total("earning_usd", ~is_mobile_spend()).alias("spend_desktop"),
        total("earning_usd").alias("spend_all"),
    ]


def _filter_earnings_by_date(earnings: DataFrame, date_range: Days) -> DataFrame:
    return earnings.filter(date_range.covers("earning_date")).withColumnRenamed(
        "earning_date", "cal_date"
    )


def aggregate_spend_by_device(
    earnings: DataFrame, date_range: Days = ALL_DATES
) -> DataFrame:
    """Aggregate mobile, desktop and total spend by day, program, publisher and tool."""
    return (
        _filter_earnings_by_date(earnings, date_range)
        .groupBy(*DAILY_KEY)
        .agg(*spend_aggregates())
    )


def aggregate_spend_by_label(
    earnings: DataFrame, date_range: Days = ALL_DATES
) -> DataFrame:
    """Aggregate spend in long format by device label. A null traffic source defaults to Desktop."""
    device = F.when(is_mobile_spend(), "Mobile").otherwise("Desktop").alias("device")
    return (
        _filter_earnings_by_date(earnings, date_range)
        .groupBy(*DAILY_KEY, device)
        .agg(total("earning_usd").alias("spend"))
    )
