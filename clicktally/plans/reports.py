"""The daily table and its components, computed from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from clicktally.defaults import HISTORY_WINDOW, REFRESH_WINDOW
from clicktally.functions.amounts import cast_decimals_to_double
from clicktally.operators import sales, spend, traffic, weekly
from clicktally.operators.attribution import (
    LINE_COLUMNS,
    DEFAULT_ATTRIBUTION_RULES,
    AttributionRules,
    attribute_lines,
)
from clicktally.operators.combine import repeat_rows
from clicktally.operators.merge import merge_groups
from clicktally.periods import ALL_DATES, Days
from clicktally.plans.daily import (
    PUBLISHED_VARIANT,
    ReportVariant,
    build_rollup_input,
    build_daily_table,
    build_deduplicated_table,
    build_measure_groups,
)
from clicktally.sources.inputs import Inputs, InputSource


def daily_fact(
    spark: SparkSession,
    data_dir: InputSource,
    days: Days = REFRESH_WINDOW,
    edition: ReportVariant = PUBLISHED_VARIANT,
) -> DataFrame:
    """Return labelled traffic, sales and spend by device per day, program, publisher and tool."""
    return cast_decimals_to_double(
        build_daily_table(Inputs.of(spark, data_dir), days, edition)
    )


def daily_fact_deduplicated(
    spark: SparkSession, data_dir: InputSource, days: Days = REFRESH_WINDOW
) -> DataFrame:
    """Return one daily row per key, excluding redeliveries and superseded business models."""
    return cast_decimals_to_double(
        build_deduplicated_table(Inputs.of(spark, data_dir), days)
    )


def daily_measures(
    spark: SparkSession, data_dir: InputSource, days: Days = ALL_DATES
) -> DataFrame:
    """Return traffic, sales and spend on one unlabelled row per key, for computing ratios."""
    groups = build_measure_groups(Inputs.of(spark, data_dir), days)
    return cast_decimals_to_double(merge_groups(groups))


def daily_traffic(
    spark: SparkSession, data_dir: InputSource, days: Days = ALL_DATES
) -> DataFrame:
    """Return mobile and total counts of valid impressions and clicks, one row per key."""
    inputs = Inputs.of(spark, data_dir)
    impressions = traffic.aggregate_daily_impressions(inputs["ad_impressions"], days)
    return merge_groups(
        [impressions, traffic.aggregate_daily_clicks(inputs["ad_clicks"], days)]
    )


def attribute_sales(
    spark: SparkSession,
    data_dir: InputSource,
    days: Days = HISTORY_WINDOW,
    rules: AttributionRules = DEFAULT_ATTRIBUTION_RULES,
) -> DataFrame:
    """Return each affiliate line with its click's tool and date, once per matching click row."""
    inputs = Inputs.of(spark, data_dir)
    click_columns = ("tool_id", "click_date")
    lines = attribute_lines(
        inputs["txn_lines"], inputs["ad_clicks"], days, rules, carry=click_columns
    )
    return cast_decimals_to_double(
        repeat_rows(lines, "copies").select(*LINE_COLUMNS, *click_columns)
    )


def daily_sales_by_device(
    spark: SparkSession,
    data_dir: InputSource,
    days: Days = HISTORY_WINDOW,
    rules: AttributionRules = DEFAULT_ATTRIBUTION_RULES,
) -> DataFrame:
    """Return attributed sales value, transactions and new or reactivated buyers by device."""
    inputs = Inputs.of(spark, data_dir)
    lines = attribute_lines(inputs["txn_lines"], inputs["ad_clicks"], days, rules)
    return cast_decimals_to_double(sales.aggregate_sales_by_device(lines))


def same_client_sales(
    spark: SparkSession, data_dir: InputSource, days: Days = HISTORY_WINDOW
) -> DataFrame:
    """Return attributed sales by device, limited to purchases on the buyer's home site."""
    return daily_sales_by_device(
        spark, data_dir, days, AttributionRules(same_client_only=True)
    )


def all_device_totals(
    spark: SparkSession, data_dir: InputSource, days: Days = HISTORY_WINDOW
) -> DataFrame:
    """Return each tool's sales totals across all devices, and the portion with no device type."""
    inputs = Inputs.of(spark, data_dir)
    lines = attribute_lines(inputs["txn_lines"], inputs["ad_clicks"], days)
    return cast_decimals_to_double(
        sales.aggregate_sales_by_tool(lines, ("all", "no_device"))
    )


def incremental_buyers(
    spark: SparkSession, data_dir: InputSource, days: Days = HISTORY_WINDOW
) -> DataFrame:
    """Return raw and incrementality-weighted counts of new or reactivated buyers."""
    inputs = Inputs.of(spark, data_dir)
    line_columns = (
        "txn_date",
        "program_id",
        "publisher_id",
        "click_id",
        "buyer_type",
        "incr_factor",
    )
    lines = attribute_lines(
        inputs["txn_lines"], inputs["ad_clicks"], days, keep=line_columns
    )
    return cast_decimals_to_double(sales.aggregate_weighted_buyers(lines))


def daily_spend(
    spark: SparkSession, data_dir: InputSource, days: Days = ALL_DATES
) -> DataFrame:
    """Return publisher earnings by device for each day, program, publisher and tool."""
    earnings = Inputs.of(spark, data_dir)["earnings"]
    return cast_decimals_to_double(spend.aggregate_spend_by_device(earnings, days))


def spend_by_device_label(
    spark: SparkSession, data_dir: InputSource, days: Days = ALL_DATES
) -> DataFrame:
    """Return daily spend in long format, with a Mobile or Desktop label."""
    earnings = Inputs.of(spark, data_dir)["earnings"]
    return cast_decimals_to_double(spend.aggregate_spend_by_label(earnings, days))


def weekly_shares(
    spark: SparkSession, data_dir: InputSource, days: Days = HISTORY_WINDOW
) -> DataFrame:
    """Return each tool's share of its program's weekly clicks, sales, transactions and buyers."""
    inputs = Inputs.of(spark, data_dir).checked()
    summary = weekly.summarise_weeks(
        build_rollup_input(inputs, days), inputs["retail_calendar"]
    )
    return weekly.compute_tool_shares(summary)


def weekly_by_program(
    spark: SparkSession, data_dir: InputSource, days: Days = HISTORY_WINDOW
) -> DataFrame:
    """Return weekly totals with one row per week and program, rather than repeated per tool."""
    inputs = Inputs.of(spark, data_dir).checked()
    totals = weekly.weekly_by_program(
        build_rollup_input(inputs, days), inputs["retail_calendar"]
    )
    return cast_decimals_to_double(totals)
