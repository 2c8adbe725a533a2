"""Report entry points that run each analysis on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from clicktally.analytics import (
    attribution,
    estimates,
    publishers,
    quality,
    returns,
    tools,
)
from clicktally.defaults import HISTORY_WINDOW
from clicktally.functions.amounts import cast_decimals_to_double
from clicktally.operators.weekly import summarise_weeks
from clicktally.periods import Days
from clicktally.plans.daily import build_rollup_input, union_measure_groups
from clicktally.sources.dated import DatePartitionedTable, PartitionGranularity
from clicktally.sources.inputs import Inputs, InputSource, read_tables
from clicktally.sources.scratch import create_scratch_database


def attribution_coverage(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Report attribution coverage by month and program, with reasons for unattributed sales."""
    lines, clicks = read_tables(spark, data_dir, "txn_lines", "ad_clicks")
    return cast_decimals_to_double(attribution.coverage(lines, clicks))


def lookback_sensitivity(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Report the sales attributed to each tool under click lookback windows of up to a year."""
    sales_with_lag = attribution.sales_with_click_lag(
        *read_tables(spark, data_dir, "txn_lines", "ad_clicks")
    )
    return cast_decimals_to_double(
        attribution.attributed_sales_by_lookback(sales_with_lag)
    )


def lookback_drift(
    spark: SparkSession, data_dir: InputSource, days: Days = HISTORY_WINDOW
) -> DataFrame:
    """Report sales value drift between a full rebuild and daily refreshes, by month and tool."""
    tables = read_tables(spark, data_dir, "txn_lines", "ad_clicks")
    return cast_decimals_to_double(attribution.rebuild_drift(*tables, days))


def click_to_sale_lag(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Report the distribution of days from click to purchase for each program and tool."""
    sales_with_lag = attribution.sales_with_click_lag(
        *read_tables(spark, data_dir, "txn_lines", "ad_clicks")
    )
    return attribution.lag_distribution(sales_with_lag)


def allocate_unattributed_sales(
    spark: SparkSession, data_dir: InputSource
) -> DataFrame:
    """Report weekly sales by tool, allocating unattributed sales across each publisher's tools."""
    inputs = Inputs.of(spark, data_dir)
    allocated_sales = attribution.allocate_unattributed(
        union_measure_groups(inputs), inputs["retail_calendar"]
    )
    return cast_decimals_to_double(allocated_sales)


def tool_funnel_weekly(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Report each tool's weekly funnel: click rate, conversion rate, cost and return on spend."""
    inputs = Inputs.of(spark, data_dir)
    dimension_tables = inputs["tools"], inputs["tool_categories"]
    funnel = tools.weekly_funnel(
        union_measure_groups(inputs), inputs["retail_calendar"], *dimension_tables
    )
    return cast_decimals_to_double(funnel)


def category_rollup(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Roll up monthly totals at the network, program, category and tool levels."""
    inputs = Inputs.of(spark, data_dir)
    dimension_tables = inputs["tools"], inputs["tool_categories"]
    return cast_decimals_to_double(
        tools.monthly_rollup(union_measure_groups(inputs), *dimension_tables)
    )


def tool_period_comparison(
    spark: SparkSession, data_dir: InputSource, days: Days = HISTORY_WINDOW
) -> DataFrame:
    """Compare each tool's weekly clicks and sales value week over week and year over year."""
    inputs = Inputs.of(spark, data_dir).checked()
    summary = summarise_weeks(
        build_rollup_input(inputs, days), inputs["retail_calendar"]
    )
    return cast_decimals_to_double(tools.period_comparison(summary))


def tool_overlap(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Report publisher overlap between tools, to assess the impact of retiring or bundling one."""
    return tools.tool_publisher_overlap(*read_tables(spark, data_dir, "ad_clicks"))


def tool_conversion_lift(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Report each tool's conversion lift, controlling for publisher mix."""
    return tools.conversion_lift(
        *read_tables(spark, data_dir, "ad_clicks", "txn_lines")
    )


def top_publishers(
    spark: SparkSession, data_dir: InputSource, places: int = 10
) -> DataFrame:
    """Report the publishers with the highest sales value in each program and retail week."""
    tables = read_tables(spark, data_dir, "txn_lines", "publishers", "retail_calendar")
    return cast_decimals_to_double(publishers.top_publishers_by_week(*tables, places))


def publisher_daily_trend(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Report daily publisher clicks, sales value and spend, with 28-day and year-to-date totals."""
    tables = read_tables(spark, data_dir, "ad_clicks", "txn_lines", "earnings")
    return cast_decimals_to_double(
        publishers.add_rolling_totals(publishers.daily_activity(*tables))
    )


def publisher_concentration(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Rank publishers by sales value to show how concentrated the network's sales are."""
    return cast_decimals_to_double(
        publishers.sales_concentration(*read_tables(spark, data_dir, "txn_lines"))
    )


def publisher_cohorts(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Report retention of publishers, grouped by the month of their first valid click."""
    return publishers.cohort_retention(*read_tables(spark, data_dir, "ad_clicks"))


def linked_publisher_groups(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Find groups of publisher accounts that are credited with sales from each other's clicks."""
    return publishers.find_connected_publishers(
        *read_tables(spark, data_dir, "txn_lines", "ad_clicks")
    )


def sales_by_model_in_force(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Report monthly sales by each publisher's business model as of the sale date."""
    tables = read_tables(spark, data_dir, "txn_lines", "business_models")
    return cast_decimals_to_double(returns.sales_by_effective_model(*tables))


def business_model_returns(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Compare monthly incremental value and buyers with spend, by current business model."""
    tables = read_tables(spark, data_dir, "txn_lines", "earnings", "business_models")
    return cast_decimals_to_double(returns.business_model_returns(*tables))


def spend_without_activity(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Find weeks in which a publisher was paid in a program but had no valid click or sale in it."""
    tables = read_tables(
        spark, data_dir, "earnings", "ad_clicks", "txn_lines", "retail_calendar"
    )
    return cast_decimals_to_double(returns.spend_without_activity(*tables))


def spend_response_fit(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Estimate the incremental sales value associated with each extra dollar spent, by program."""
    tables = read_tables(spark, data_dir, "txn_lines", "earnings", "retail_calendar")
    return returns.fit_spend_regression(*tables)


def invalid_traffic_rates(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Report each publisher's monthly traffic rejection rates and top click rejection reason."""
    return quality.rejection_rates(
        *read_tables(spark, data_dir, "ad_impressions", "ad_clicks")
    )


def daily_click_anomalies(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Find days when a program's valid clicks spike or drop relative to the previous four weeks."""
    return quality.detect_click_anomalies(*read_tables(spark, data_dir, "ad_clicks"))


def approx_weekly_lines(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Estimate weekly distinct lines and items, which summing daily counts would overstate."""
    tables = read_tables(spark, data_dir, "txn_lines", "retail_calendar")
    return estimates.weekly_distinct_lines(*tables)


def approx_publisher_reach(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Estimate each tool's distinct publishers over four weeks from stored daily sketches."""
    clicks, calendar = read_tables(spark, data_dir, "ad_clicks", "retail_calendar")
    sketch_table = DatePartitionedTable(
        spark,
        f"{create_scratch_database(spark)}.daily_reach",
        "cal_date",
        PartitionGranularity.MONTH,
    )
    sketch_table.create(estimates.daily_reach_sketches(clicks))
    return estimates.trailing_reach(sketch_table.read(), calendar)


def approx_sale_quantiles(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Estimate the p50, p90 and p99 of sale line value by program and device."""
    return estimates.sale_quantiles(*read_tables(spark, data_dir, "txn_lines"))


def heavy_publisher_tools(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Find the publisher and tool pairs that have at least 0.5% of all valid impressions."""
    return estimates.find_heavy_hitters(*read_tables(spark, data_dir, "ad_impressions"))
