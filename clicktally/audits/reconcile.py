"""Reconcile the daily table against independently computed totals.

Both sides are compared as decimals, so differences are exact to the cent.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from clicktally.functions.amounts import sum_across_devices, total, sum_measures
from clicktally.functions.codes import is_known, is_non_duplicate, is_valid
from clicktally.functions.dates import month_start
from clicktally.layout import (
    HEADLINE_MEASURES,
    MAIN_DEVICES,
    SALES_METRICS,
    Layout,
    sales_measures,
)
from clicktally.operators.attribution import (
    AttributionRules,
    filter_affiliate_lines,
    attribute_lines,
    filter_lookback_clicks,
)
from clicktally.operators.combine import union_by_name
from clicktally.operators.sales import (
    TOOL_DAY_KEY,
    aggregate_sales_by_device,
    aggregate_sales_by_tool,
)
from clicktally.periods import Days
from clicktally.plans.daily import build_rollup_input
from clicktally.sources.inputs import Inputs

SPOT_CHECK_CLICKS_VIEW = "spot_check_clicks"
SPOT_CHECK_SALES_VIEW = "spot_check_sales"
CONTROL_MEASURES = ("impr_all", "click_all", "gmb", "igmb", "spend_all")
# Maps each publisher report measure to its (column suffix, difference column) in discrepancy rows.
PUBLISHER_MEASURES = {
    "click_count": ("clicks", "click_difference"),
    "gmb": ("gmb", "gmb_difference"),
    "spend": ("spend", "spend_difference"),
}


def _compare_totals(
    sides: Mapping[str, DataFrame], keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Return one row per key and measure, with a total column named for each side (0 if absent)."""
    unpivoted_dfs = (
        df.groupBy(*keys)
        .agg(*sum_measures(measures))
        .unpivot(keys, measures, "measure", side)
        for side, df in sides.items()
    )
    return (
        union_by_name(unpivoted_dfs).groupBy(*keys, "measure").agg(*sum_measures(sides))
    )


def _attributed_lines_for_tool(
    lines: DataFrame, clicks: DataFrame, tool_id: str, date_range: Days
) -> DataFrame:
    tool_clicks = clicks.filter(F.col("tool_id") == tool_id)
    return attribute_lines(
        lines, tool_clicks, date_range, AttributionRules(attributed_only=True)
    )


def spot_check(inputs: Inputs, tool_id: str, date_range: Days) -> DataFrame:
    """Compute one tool's sales from source, with desktop, mobile and all-device totals.

    Registers the lookback clicks and the result as temp views for follow-up queries.
    """
    lookback_clicks = filter_lookback_clicks(inputs["ad_clicks"], date_range)
    segments = (*MAIN_DEVICES, "all")
    sales = aggregate_sales_by_tool(
        _attributed_lines_for_tool(
            inputs["txn_lines"], lookback_clicks, tool_id, date_range
        ),
        segments,
    ).select(
        *TOOL_DAY_KEY,
        *(f"{metric}_{segment}" for metric in SALES_METRICS for segment in segments),
    )
    lookback_clicks.createOrReplaceTempView(SPOT_CHECK_CLICKS_VIEW)
    sales.createOrReplaceTempView(SPOT_CHECK_SALES_VIEW)
    return sales


def reconcile_tool(
    inputs: Inputs, daily: DataFrame, tool_id: str, date_range: Days
) -> DataFrame:
    """Compare one tool's stored sales with sales recomputed from source, by day, program and measure."""
    stored = daily.filter(date_range.covers("cal_date") & (F.col("tool_id") == tool_id))
    source = aggregate_sales_by_device(
        _attributed_lines_for_tool(
            inputs["txn_lines"], inputs["ad_clicks"], tool_id, date_range
        )
    )
    sides = {"stored_value": stored, "source_value": source}
    return (
        _compare_totals(sides, ("cal_date", "program_id"), sales_measures(MAIN_DEVICES))
        .withColumn("difference", F.col("stored_value") - F.col("source_value"))
        .withColumn("agrees", F.col("difference") == 0)
    )


def _monthly_source_totals(inputs: Inputs, date_range: Days) -> DataFrame:
    """Compute totals for every month in ``date_range``, counting each source row once."""

    def group_by_month(df: DataFrame, date_column: str) -> GroupedData:
        return df.filter(date_range.covers(date_column)).groupBy(
            month_start(date_column)
        )

    impressions = group_by_month(
        inputs["ad_impressions"].filter(is_valid()), "impression_date"
    )
    clicks = group_by_month(inputs["ad_clicks"].filter(is_valid()), "click_date")
    lines = group_by_month(filter_affiliate_lines(inputs["txn_lines"]), "txn_date")
    earnings = group_by_month(inputs["earnings"], "earning_date")
    return union_by_name(
        [
            date_range.to_frame(inputs.spark).select(month_start("cal_date")),
            impressions.agg(F.count("impression_id").alias("impr_all")),
            clicks.agg(F.count("*").alias("click_all")),
            lines.agg(
                total("gmb", is_non_duplicate()).alias("gmb"),
                total("igmb").alias("igmb"),
            ),
            earnings.agg(total("earning_usd").alias("spend_all")),
        ]
    )


def reconcile_control_totals(
    inputs: Inputs, daily: DataFrame, date_range: Days
) -> DataFrame:
    """Compare the daily table with source control totals, by month and measure.

    Duplicate clicks and business model records inflate the daily table, while transaction lines
    with a null device are excluded from it.
    """
    devices = Layout.of(daily.columns).devices
    report = (
        daily.filter(date_range.covers("cal_date"))
        .select("*", month_start("cal_date"))
        .withColumns(
            {metric: sum_across_devices(metric, devices) for metric in ("gmb", "igmb")}
        )
    )
    sides = {
        "source_total": _monthly_source_totals(inputs, date_range),
        "report_total": report,
    }
    return _compare_totals(sides, ("month_start",), CONTROL_MEASURES).withColumn(
        "difference", F.col("report_total") - F.col("source_total")
    )


def diff_since_refresh(inputs: Inputs, run_date: date) -> DataFrame:
    """Compare the daily totals published by the ``run_date`` refresh with a rerun on current inputs."""
    date_range = Days.settled(run_date)
    sides = {
        side: build_rollup_input(snapshot, date_range).withColumn(
            "gmb", sum_across_devices("gmb")
        )
        for side, snapshot in (
            ("published", inputs.loaded_before(run_date)),
            ("current", inputs),
        )
    }
    return _compare_totals(sides, ("cal_date",), HEADLINE_MEASURES).withColumn(
        "difference", F.col("current") - F.col("published")
    )


def _align_publisher_reports(
    daily: DataFrame, report: DataFrame, date_range: Days
) -> list[DataFrame]:
    """Return both inputs with matching column names, filtered to known publishers in ``date_range``."""
    stored = daily.select(
        "cal_date",
        "publisher_id",
        F.col("click_all").alias("click_count"),
        sum_across_devices("gmb", Layout.of(daily.columns).devices).alias("gmb"),
        F.col("spend_all").alias("spend"),
    )
    in_scope = date_range.covers("cal_date") & is_known("publisher_id")
    return [stored.filter(in_scope), report.filter(in_scope)]


def reconcile_publishers(
    daily: DataFrame, publisher_report: DataFrame, date_range: Days
) -> DataFrame:
    """Compare the daily table with an independent report, by day, known publisher and measure."""
    sides = zip(
        ("daily_value", "report_value"),
        _align_publisher_reports(daily, publisher_report, date_range),
    )
    return (
        _compare_totals(
            dict(sides), ("cal_date", "publisher_id"), list(PUBLISHER_MEASURES)
        )
        .withColumn("difference", F.col("daily_value") - F.col("report_value"))
        .withColumn("agrees", F.col("difference") == 0)
    )


def find_publisher_discrepancies(
    daily: DataFrame, publisher_report: DataFrame, date_range: Days
) -> DataFrame:
    """Return one row per day and known publisher whose totals differ, with values from both sides."""
    stored, report = _align_publisher_reports(daily, publisher_report, date_range)
    is_stored, agg_exprs = F.col("is_stored"), []
    for measure, (suffix, diff_col) in PUBLISHER_MEASURES.items():
        stored_total = total(measure, is_stored)
        report_total = total(measure, ~is_stored)
        agg_exprs += [
            stored_total.alias(f"stored_{suffix}"),
            report_total.alias(f"report_{suffix}"),
        ]
        agg_exprs += [(stored_total - report_total).alias(diff_col)]
    status = F.when(F.min(is_stored), "stored_only").when(
        ~F.max(is_stored), "report_only"
    )
    return (
        union_by_name(
            df.withColumn("is_stored", F.lit(df is stored)) for df in (stored, report)
        )
        .groupBy("cal_date", "publisher_id")
        .agg(status.otherwise("differs").alias("status"), *agg_exprs)
        .filter(
            " OR ".join(
                f"{diff_col} <> 0" for _, diff_col in PUBLISHER_MEASURES.values()
            )
        )
    )
