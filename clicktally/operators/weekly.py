"""Rolling the daily table up to retail weeks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktally.functions.amounts import sum_across_devices, safe_divide
from clicktally.layout import (
    CLICK_MEASURES,
    LABELLED_WEEKLY_KEY,
    MAIN_DEVICES,
    SALES_METRICS,
    Layout,
)
from clicktally.operators.combine import broadcast_if_small

PROGRAM_WEEK_KEY = ("week_end_date", "program_id")


def with_retail_week(
    rows: DataFrame, calendar: DataFrame, day: str = "cal_date"
) -> DataFrame:
    """Add ``week_end_date``. Rows whose day is not in the calendar drop out."""
    return rows.join(
        broadcast_if_small(calendar.withColumnRenamed("cal_date", day)), day
    )


def _aggregate_weekly(
    daily: DataFrame,
    calendar: DataFrame,
    keys: tuple[str, ...],
    labels: tuple[str, ...],
) -> DataFrame:
    """Sum the measures by ``keys``, leaving out rows without a program.

    Labels are frozen into the daily table when a day is loaded, so a week can hold an old and a
    new name; the newest wins. Grouping by the labels first keeps text out of the aggregation
    buffers of the large step, which can then hash instead of sort.
    """
    sums = [
        F.expr(f"sum({name}) AS {name}")
        for name in Layout.of(daily.columns).weekly_measures
    ]
    by_label = (
        with_retail_week(daily.filter(F.isnotnull("program_id")), calendar)
        .groupBy(*keys, *labels)
        .agg(F.max("cal_date").alias("last_seen"), *sums)
    )
    newest = F.max(F.struct("last_seen", *labels)).alias("newest")
    return (
        by_label.repartition(*PROGRAM_WEEK_KEY)
        .groupBy(*keys)
        .agg(newest, *sums)
        .withColumns({label: F.col("newest")[label] for label in labels})
        .drop("newest")
    )


def aggregate_weekly_by_tool(daily: DataFrame, calendar: DataFrame) -> DataFrame:
    """The measures by week, program and tool. ``txn`` adds up daily distinct counts."""
    labels = ("program_name", "tool_name", "category_name")
    return _aggregate_weekly(daily, calendar, (*PROGRAM_WEEK_KEY, "tool_id"), labels)


def weekly_by_program(daily: DataFrame, calendar: DataFrame) -> DataFrame:
    """The measures by week and program."""
    sums = _aggregate_weekly(daily, calendar, PROGRAM_WEEK_KEY, ("program_name",))
    return sums.select(
        *PROGRAM_WEEK_KEY, "program_name", *Layout.of(daily.columns).weekly_measures
    )


def with_program_totals(by_tool: DataFrame) -> DataFrame:
    """Put each measure's total for the week and program on every tool row, as ``tot_*``."""
    layout = Layout.of(by_tool.columns)
    program_week = Window.partitionBy(*PROGRAM_WEEK_KEY)
    totals = {
        f"tot_{name}": F.sum(name).over(program_week) for name in layout.weekly_measures
    }
    return by_tool.withColumns(totals).selectExpr(*layout.weekly_columns)


def summarise_weeks(daily: DataFrame, calendar: DataFrame) -> DataFrame:
    """The weekly summary of a daily table in either layout, from a single scan."""
    return with_program_totals(aggregate_weekly_by_tool(daily, calendar))


def compute_tool_shares(summary: DataFrame) -> DataFrame:
    """Each tool's fraction of its program's week; null where the program's total is 0.

    The ``_all`` shares of sales cover desktop and mobile, so they compare across both layouts.
    """
    shares = {name: safe_divide(name, f"tot_{name}") for name in CLICK_MEASURES}
    for kind in SALES_METRICS:
        for device in MAIN_DEVICES:
            shares[f"{kind}_{device}"] = safe_divide(
                f"{kind}_{device}", f"tot_{kind}_{device}"
            )
        shares[f"{kind}_all"] = safe_divide(
            sum_across_devices(kind, MAIN_DEVICES),
            sum_across_devices(f"tot_{kind}", MAIN_DEVICES),
        )
    named = (share.alias(f"{name}_share") for name, share in shares.items())
    return summary.select(*LABELLED_WEEKLY_KEY, *named)
