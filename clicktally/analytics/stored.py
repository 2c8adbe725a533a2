"""Reports built from the stored daily table and weekly summary, without reading event feeds."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktally.functions.amounts import sum_across_devices, sum_measures
from clicktally.jobs.store import ReportTables
from clicktally.layout import HEADLINE_MEASURES, SALES_METRICS, Layout
from clicktally.operators.weekly import (
    PROGRAM_WEEK_KEY,
    compute_tool_shares,
    with_retail_week,
)
from clicktally.periods import MONTH_DAYS, Days


def tool_history(
    tables: ReportTables, tool_id: str, date_range: Days | None = None
) -> DataFrame:
    """Return the daily rows that match ``tool_id`` exactly, optionally within ``date_range``."""
    return tables.daily.read(date_range).filter(F.col("tool_id") == tool_id)


def weekly_program_totals(
    tables: ReportTables, date_range: Days | None = None
) -> DataFrame:
    """Return totals per program and week, optionally only for weeks ending in ``date_range``."""
    summary = tables.weekly.read(date_range)
    total_cols = (
        F.max(f"tot_{name}").alias(name)
        for name in Layout.of(summary.columns).weekly_measures
    )
    return summary.groupBy(*PROGRAM_WEEK_KEY).agg(
        F.max("program_name").alias("program_name"), *total_cols
    )


def scorecard(
    tables: ReportTables,
    calendar: DataFrame,
    tool_id: str,
    run_date: date | None = None,
) -> DataFrame:
    """Aggregate a tool's last 31 settled days by week and program, with its program shares.

    The date range is relative to ``run_date``, which defaults to today. Shares always cover the
    full stored week, even when the range includes only part of it.
    """
    daily = tool_history(
        tables, tool_id, Days.settled(run_date or date.today(), MONTH_DAYS)
    )
    weekly_totals = (
        with_retail_week(daily.filter(F.isnotnull("program_id")), calendar)
        .withColumn("gmb", sum_across_devices("gmb", Layout.of(daily.columns).devices))
        .groupBy(*PROGRAM_WEEK_KEY)
        .agg(
            F.count_distinct("cal_date").alias("day_count"),
            *sum_measures(HEADLINE_MEASURES),
        )
    )
    shares = compute_tool_shares(
        tables.weekly.read().filter(F.col("tool_id") == tool_id)
    )
    return weekly_totals.join(shares, list(PROGRAM_WEEK_KEY), "left").select(
        *PROGRAM_WEEK_KEY,
        "program_name",
        "day_count",
        *HEADLINE_MEASURES,
        *(f"{metric}_all_share" for metric in ("click", *SALES_METRICS)),
    )
