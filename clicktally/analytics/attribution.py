"""Sales-to-tool attribution coverage and click-to-sale lag analyses.

Here each line counts once, even if its click has duplicate rows. Lines are pre-aggregated by click,
day and program before the join to clicks, which bounds the row count even for a skewed click id.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktally.functions.amounts import (
    sum_across_devices,
    safe_divide,
    total,
    sum_measures,
)
from clicktally.functions.dates import month_start
from clicktally.functions.ordering import nulls_last_key
from clicktally.operators.attribution import (
    LOOKBACK_DAYS,
    count_click_duplicates,
    filter_lookback_clicks,
    filter_original_sales,
    filter_referenced_clicks,
)
from clicktally.operators.combine import salted_join, union_by_name
from clicktally.operators.weekly import with_retail_week
from clicktally.periods import REFRESH_DAYS, Days
from clicktally.sources.scratch import materialize

LOOKBACK_CHOICES = (1, 7, 30, 90, 365)


def _prepare_attribution_inputs(
    lines: DataFrame, clicks: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return sales aggregated by click, day and program, and the dated clicks they reference."""
    sales = filter_original_sales(lines)
    dated_clicks = clicks.filter(F.isnotnull("click_date")).select(
        "click_id", "click_date", "tool_id"
    )
    sales_by_click = sales.groupBy("click_id", "txn_date", "program_id").agg(
        F.count("*").alias("line_count"), total("gmb").alias("gmb")
    )
    return sales_by_click, filter_referenced_clicks(dated_clicks, sales)


def coverage(
    lines: DataFrame, clicks: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Aggregate sales by month, program and ``outcome`` (attributed, or the first failed check)."""
    sales, referenced_clicks = _prepare_attribution_inputs(lines, clicks)
    latest_click_dates = referenced_clicks.groupBy("click_id").agg(
        F.max("click_date").alias("last_click"),
        F.max(F.when(F.isnotnull("tool_id"), F.col("click_date"))).alias(
            "last_with_tool"
        ),
    )
    outcome = (
        F.when(F.isnull("click_id"), "no_click_id")
        .when(F.isnull("last_click"), "unknown_click")
        .when(F.datediff("txn_date", "last_click") > lookback_days, "expired_click")
        .when(F.datediff("txn_date", "last_with_tool") <= lookback_days, "attributed")
        .otherwise("no_tool")
    )
    total_line_count = F.sum("line_count").over(
        Window.partitionBy("month_start", "program_id")
    )
    return (
        salted_join(sales, latest_click_dates, "click_id", "left")
        .groupBy(month_start("txn_date"), "program_id", outcome.alias("outcome"))
        .agg(*sum_measures(("line_count", "gmb")))
        .withColumn("line_share", safe_divide("line_count", total_line_count))
    )


def sales_with_click_lag(lines: DataFrame, clicks: DataFrame) -> DataFrame:
    """Join sales to their click's earliest row, adding its tool and the ``lag`` in days."""
    sales, referenced_clicks = _prepare_attribution_inputs(lines, clicks)
    earliest_clicks = referenced_clicks.groupBy("click_id").agg(
        F.min(nulls_last_key("click_date", "tool_id")).alias("click")
    )
    return salted_join(sales, earliest_clicks, "click_id", "inner").select(
        "program_id",
        "click.tool_id",
        F.datediff("txn_date", "click.click_date").alias("lag"),
        "line_count",
        "gmb",
    )


def attributed_sales_by_lookback(
    sales_with_lag: DataFrame, lookbacks: Sequence[int] = LOOKBACK_CHOICES
) -> DataFrame:
    """Sum attributed sales by tool and lookback, with the line share relative to the longest."""
    within_lookback = F.col("lag") <= F.col("lookback_days")
    line_count = total("line_count", within_lookback)
    return (
        sales_with_lag.filter(F.col("lag").between(0, max(lookbacks)))
        .groupBy("tool_id", "lag")
        .agg(*sum_measures(("line_count", "gmb")))
        .withColumn("lookback_days", F.explode(F.lit(list(lookbacks))))
        .groupBy("tool_id", "lookback_days")
        .agg(
            line_count.alias("line_count"),
            total("gmb", within_lookback).alias("gmb"),
            safe_divide(line_count, total("line_count")).alias("kept_share"),
        )
    )


def lag_distribution(sales_with_lag: DataFrame) -> DataFrame:
    """Compute the mean, exact percentiles and maximum of the lag for each program and tool.

    Lags are whole days, so percentiles come from a small histogram, which avoids sorting the lines.
    """
    program_tool_window = Window.partitionBy("program_id", "tool_id")
    histogram = (
        sales_with_lag.groupBy("program_id", "tool_id", "lag")
        .agg(F.sum("line_count").alias("lines"))
        .withColumn("so_far", F.sum("lines").over(program_tool_window.orderBy("lag")))
        .withColumn("in_all", F.sum("lines").over(program_tool_window))
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("so_far") * 100 >= F.col("in_all") * percent, F.col("lag"))
        )

    return histogram.groupBy("program_id", "tool_id").agg(
        F.sum("lines").alias("line_count"),
        total("lines", F.col("lag") < 0).alias("before_click_count"),
        safe_divide(F.sum(F.col("lag") * F.col("lines")), F.sum("lines")).alias(
            "mean_lag"
        ),
        percentile(50).alias("median_lag"),
        percentile(90).alias("p90_lag"),
        F.max("lag").alias("max_lag"),
    )


def rebuild_drift(lines: DataFrame, clicks: DataFrame, date_range: Days) -> DataFrame:
    """Return sales value differences between a full rebuild of ``date_range`` and daily refreshes.

    A rebuild anchors every sale's lookback at the start of the range. The last refresh to restate
    a day starts its window on that day, so it reads clicks from a year before to eight days after.
    """
    sales, referenced_clicks = _prepare_attribution_inputs(
        lines.filter(date_range.covers("txn_date")),
        filter_lookback_clicks(clicks, date_range),
    )
    duplicate_counts = count_click_duplicates(
        referenced_clicks, ("tool_id", "click_date")
    )
    joined = salted_join(sales, duplicate_counts, "click_id", "left").fillna(
        {"copies": 1}
    )
    in_refresh_window = F.datediff("click_date", "txn_date").between(
        -LOOKBACK_DAYS, REFRESH_DAYS - 1
    )
    weighted_gmb = F.col("gmb") * F.col("copies")
    gmb_by_click = joined.withColumns(
        {
            "rebuilt_gmb": weighted_gmb,
            "refreshed_gmb": F.when(in_refresh_window, weighted_gmb),
        }
    )
    unmatched_in_refresh = (
        joined.groupBy("click_id", "txn_date", "program_id")
        .agg(
            F.max("gmb").alias("refreshed_gmb"),
            F.count_if(in_refresh_window).alias("clicks_seen"),
        )
        .filter(F.col("clicks_seen") == 0)
    )
    return (
        union_by_name([gmb_by_click, unmatched_in_refresh])
        .groupBy(month_start("txn_date"), "tool_id")
        .agg(*sum_measures(("refreshed_gmb", "rebuilt_gmb")))
        .withColumn("difference", F.col("rebuilt_gmb") - F.col("refreshed_gmb"))
        .filter(F.col("difference") != 0)
    )


def allocate_unattributed(measures: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return weekly sales value by tool, before and after allocating unattributed sales.

    A publisher's unattributed sales in a week and program are allocated to its tools in proportion
    to their clicks, and remain unattributed if it has no such clicks. Publisher totals use partial
    aggregation and are joined back, so a publisher with many tool ids never lands in a single task.
    """
    has_tool = F.isnotnull("tool_id")
    publisher_week = F.struct("week_end_date", "program_id", "publisher_id")
    tool_totals = materialize(
        with_retail_week(measures, calendar)
        .groupBy("week_end_date", "program_id", "publisher_id", "tool_id")
        .agg(
            total(sum_across_devices("gmb")).alias("gmb"),
            total("click_all").alias("clicks"),
        )
    ).withColumn("publisher_week", publisher_week)
    publisher_totals = tool_totals.groupBy("publisher_week").agg(
        total("gmb", ~has_tool).alias("untraced"),
        total("clicks", has_tool).alias("tool_clicks"),
    )
    unattributed_gmb = F.col("untraced")
    tool_clicks = F.col("tool_clicks")
    allocations = salted_join(
        tool_totals, publisher_totals, "publisher_week", "inner"
    ).withColumns(
        {
            "stays": has_tool | (tool_clicks == 0),
            "gained": unattributed_gmb * safe_divide("clicks", tool_clicks),
        }
    )
    return allocations.groupBy("week_end_date", "program_id", "tool_id").agg(
        total("gmb").alias("direct_gmb"),
        (total("gmb", F.col("stays")) + total("gained", has_tool)).alias(
            "allocated_gmb"
        ),
    )
