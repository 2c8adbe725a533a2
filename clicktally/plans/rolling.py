"""Simulate the state of the daily table after multiple job runs, in a single query plan.

Each run has its own date range and therefore its own lookback window. Instead of one join per run,
a single join with the clicks applies the bounds of each transaction line's run.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktally.functions.dates import to_calendar_date
from clicktally.operators.attribution import (
    LINE_COLUMNS,
    LOOKBACK_DAYS,
    filter_affiliate_lines,
    filter_lookback_clicks,
    join_clicks,
)
from clicktally.operators.sales import aggregate_sales_by_device
from clicktally.operators.sieve import apply_bloom_filter
from clicktally.operators.spend import aggregate_spend_by_device
from clicktally.operators.traffic import (
    aggregate_daily_clicks,
    aggregate_daily_impressions,
)
from clicktally.periods import OPEN_WINDOW_DAYS, SETTLING_DAYS, Days
from clicktally.plans.daily import PUBLISHED_VARIANT, merge_and_label_groups
from clicktally.sources.inputs import Inputs
from clicktally.sources.schemas import FEED_DATE_COLUMNS


def simulate_daily_refreshes(
    inputs: Inputs, start_date: date, run_date: date
) -> DataFrame:
    """Build the settled days from ``start_date`` as if refreshed every midnight up to ``run_date``.

    Each day reflects its last refresh: only events loaded before that run started, and only clicks
    within that run's lookback window.
    """

    def last_refresh_date(date_column: str) -> Column:
        return F.least(F.date_add(date_column, OPEN_WINDOW_DAYS), F.lit(run_date))

    on_time_feeds = {
        feed: inputs[feed].filter(
            to_calendar_date("loaded_at") < last_refresh_date(date_column)
        )
        for feed, date_column in FEED_DATE_COLUMNS.items()
    }
    date_range = Days.settled_since(start_date, run_date)
    max_lookback_days = LOOKBACK_DAYS + OPEN_WINDOW_DAYS
    clicks = filter_lookback_clicks(inputs["ad_clicks"], date_range, max_lookback_days)
    refresh_date = last_refresh_date("txn_date")
    return _build_daily_rows(
        inputs.replacing(**on_time_feeds),
        date_range,
        clicks.select(
            "click_id",
            "tool_id",
            "click_date",
            to_calendar_date("loaded_at").alias("loaded"),
        ),
        F.datediff(refresh_date, "click_date").between(SETTLING_DAYS, max_lookback_days)
        & (F.col("loaded") < refresh_date),
    )


def simulate_backfills(inputs: Inputs, ranges: Sequence[Days]) -> DataFrame:
    """Build daily rows as if each of ``ranges``, given in ascending order, were backfilled alone."""
    full_range = Days(ranges[0].first, ranges[-1].last)
    range_by_date = {
        day: date_range for date_range in ranges for day in date_range.dates()
    }

    def get_range_bound(bound_name: str) -> Column:
        bounds = [
            getattr(range_by_date.get(day), bound_name, None)
            for day in full_range.dates()
        ]
        return F.get(F.lit(bounds), F.datediff("txn_date", F.lit(full_range.first)))

    filtered_feeds = {
        feed: inputs[feed].filter(F.col(date_column).isin(*range_by_date))
        for feed, date_column in FEED_DATE_COLUMNS.items()
    }
    return _build_daily_rows(
        inputs.replacing(**filtered_feeds),
        full_range,
        filter_lookback_clicks(inputs["ad_clicks"], full_range).select(
            "click_id", "tool_id", "click_date"
        ),
        F.col("click_date").between(
            F.date_sub(get_range_bound("first"), LOOKBACK_DAYS), get_range_bound("last")
        ),
    )


def _build_daily_rows(
    inputs: Inputs, date_range: Days, clicks: DataFrame, is_eligible: Column
) -> DataFrame:
    lines = (
        filter_affiliate_lines(inputs["txn_lines"])
        .filter(date_range.covers("txn_date"))
        .select(*LINE_COLUMNS)
    )
    # Few of a year's clicks have a sale in this range, so filter out the rest before any shuffle.
    candidate_clicks = apply_bloom_filter(clicks, lines, "click_id")
    groups = [
        aggregate_daily_impressions(inputs["ad_impressions"], date_range),
        aggregate_daily_clicks(inputs["ad_clicks"], date_range),
        aggregate_sales_by_device(
            join_clicks(
                lines, candidate_clicks, clicks.drop("click_id").columns, is_eligible
            )
        ),
        aggregate_spend_by_device(inputs["earnings"], date_range),
    ]
    return merge_and_label_groups(groups, inputs, PUBLISHED_VARIANT)
