"""Promotional tool performance: funnels, rollups, period comparisons, overlap and lift."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktally.functions.amounts import (
    sum_across_devices,
    safe_divide,
    total,
    sum_measures,
)
from clicktally.functions.codes import in_channel, is_known, is_valid
from clicktally.functions.dates import month_start
from clicktally.layout import SALES_METRICS, Layout
from clicktally.operators.combine import salted_join
from clicktally.operators.cooccurrence import count_cooccurrences
from clicktally.operators.labels import with_tool_labels
from clicktally.operators.weekly import with_retail_week
from clicktally.sources.scratch import materialize

# Days between a week's end date and the end date of each comparison week.
COMPARISON_OFFSET_DAYS = {"week": 7, "year": 364}

# Rollup levels, from finest to coarsest grain.
ROLLUP_LEVELS = ("tool", "category", "program", "total")

LIFT_ITERATIONS = 10


def _all_device_totals(*measures: str) -> list[Column]:
    return [
        total(sum_across_devices(name) if name in SALES_METRICS else name).alias(name)
        for name in measures
    ]


def weekly_funnel(
    measures: DataFrame, calendar: DataFrame, tools: DataFrame, categories: DataFrame
) -> DataFrame:
    """Compute the weekly impression-to-sale funnel per tool, with conversion and cost ratios."""
    funnel_cols = ("impr_all", "click_all", "txn", "gmb", "igmb", "spend_all")
    by_week = with_retail_week(measures, calendar).groupBy("week_end_date", "tool_id")
    return with_tool_labels(
        by_week.agg(*_all_device_totals(*funnel_cols)), tools, categories
    ).select(
        "week_end_date",
        "tool_id",
        "tool_name",
        "category_name",
        *funnel_cols,
        safe_divide("click_all", "impr_all").alias("click_rate"),
        safe_divide("txn", "click_all").alias("conversion_rate"),
        safe_divide("spend_all", "click_all").alias("cost_per_click"),
        safe_divide("igmb", "spend_all").alias("return_on_spend"),
    )


def monthly_rollup(
    measures: DataFrame, tools: DataFrame, categories: DataFrame
) -> DataFrame:
    """Roll up monthly totals by tool, category, program and network; ``level`` gives the grain.

    Daily rows are pre-aggregated, so the four grouping sets expand only the monthly tool totals.
    """
    measure_cols = ("impr_all", "click_all", *SALES_METRICS, "spend_all")
    group_cols = ["month_start", "program_id", "category_name", "tool_id"]
    level = F.get(F.lit(list(ROLLUP_LEVELS)), F.bit_count(F.grouping_id()))
    by_month = measures.groupBy(month_start("cal_date"), "program_id", "tool_id")
    return (
        with_tool_labels(
            by_month.agg(*_all_device_totals(*measure_cols)), tools, categories
        )
        .groupingSets(
            [group_cols[:depth] for depth in range(1, len(group_cols) + 1)], *group_cols
        )
        .agg(level.alias("level"), *sum_measures(measure_cols))
        .select("month_start", "level", *group_cols[1:], *measure_cols)
    )


def period_comparison(summary: DataFrame) -> DataFrame:
    """Compare each weekly summary row with the rows exactly one week and one retail year earlier."""
    gmb = sum_across_devices("gmb", Layout.of(summary.columns).devices).alias("gmb")
    window = Window.partitionBy("program_id", "tool_id").orderBy(
        F.unix_date("week_end_date")
    )
    prior_period_cols = {
        f"{measure}_last_{period}": F.sum(measure).over(
            window.rangeBetween(-offset, -offset)
        )
        for period, offset in COMPARISON_OFFSET_DAYS.items()
        for measure in ("click_all", "gmb")
    }
    change_cols = {
        f"gmb_{period}_change": safe_divide(
            F.col("gmb") - F.col(f"gmb_last_{period}"), F.abs(f"gmb_last_{period}")
        )
        for period in COMPARISON_OFFSET_DAYS
    }
    return (
        summary.select("week_end_date", "program_id", "tool_id", "click_all", gmb)
        .withColumns(prior_period_cols)
        .withColumns(change_cols)
    )


def filter_tool_usage_clicks(clicks: DataFrame) -> DataFrame:
    """Return valid clicks with a known publisher and a non-null tool ID."""
    return clicks.filter(is_valid() & is_known("publisher_id") & F.isnotnull("tool_id"))


def tool_publisher_overlap(clicks: DataFrame) -> DataFrame:
    """Compute the Jaccard similarity of publisher sets for each tool pair sharing a publisher.

    Each publisher is counted once per tool, regardless of its click volume.
    """
    counts = materialize(
        count_cooccurrences(
            filter_tool_usage_clicks(clicks).select("publisher_id", "tool_id")
        )
    )
    is_self_pair = F.col("item_a") == F.col("item_b")
    publisher_counts = counts.filter(is_self_pair).drop("item_b")
    union_size = (
        F.col("publishers_a") + F.col("publishers_b") - F.col("shared_publishers")
    )
    return (
        counts.filter(~is_self_pair)
        .toDF("tool_a", "tool_b", "shared_publishers")
        .join(publisher_counts.toDF("tool_a", "publishers_a"), "tool_a")
        .join(publisher_counts.toDF("tool_b", "publishers_b"), "tool_b")
        .select("tool_a", "tool_b", "publishers_a", "publishers_b", "shared_publishers")
        .withColumn("overlap", safe_divide("shared_publishers", union_size))
    )


def _publisher_tool_conversions(clicks: DataFrame, lines: DataFrame) -> DataFrame:
    """Count distinct clicks per publisher and tool, and how many converted to a sale."""
    distinct_clicks = (
        filter_tool_usage_clicks(clicks)
        .filter(F.isnotnull("click_id"))
        .select("publisher_id", "tool_id", "click_id")
        .distinct()
    )
    conversions = (
        lines.filter(in_channel())
        .select("click_id", F.lit(True).alias("converted"))
        .distinct()
    )
    return (
        salted_join(distinct_clicks, conversions, "click_id", "left")
        .groupBy("publisher_id", "tool_id")
        .agg(
            F.count("*").alias("click_count"),
            F.count_if("converted").alias("converted_count"),
        )
    )


def conversion_lift(
    clicks: DataFrame, lines: DataFrame, iterations: int = LIFT_ITERATIONS
) -> DataFrame:
    """Estimate each tool's conversion lift, controlling for publisher effects; 1 is average.

    Conversions per publisher and tool are modelled as clicks x overall rate x publisher factor x
    tool lift. Factors and lifts are fitted alternately, each shrunk towards 1 by a pseudocount of
    one conversion. Clicks are scanned once, and the fit runs on one row per publisher and tool.
    Both effects use partial aggregation and are joined back with salting, so a large publisher or
    a popular tool is never concentrated in a single task.
    """
    count_cols = ("click_count", "converted_count")
    pairs = materialize(_publisher_tool_conversions(clicks, lines))
    total_clicks, total_conversions = pairs.agg(*sum_measures(count_cols)).first()
    base_rate = total_conversions / total_clicks if total_clicks else 0.0

    def estimate_effect(other_effect_col: str) -> Column:
        weighted_clicks = F.sum(F.col("click_count") * F.col(other_effect_col))
        return (1 + F.sum("converted_count")) / (1 + base_rate * weighted_clicks)

    pairs_with_lift = pairs.withColumn("lift", F.lit(1.0))
    for _ in range(iterations):
        factors = pairs_with_lift.groupBy("publisher_id").agg(
            estimate_effect("lift").alias("factor")
        )
        by_tool = salted_join(pairs, factors, "publisher_id", "inner").groupBy(
            "tool_id"
        )
        lifts = materialize(
            by_tool.agg(
                *sum_measures(count_cols), estimate_effect("factor").alias("lift")
            )
        )
        pairs_with_lift = salted_join(
            pairs, lifts.drop(*count_cols), "tool_id", "inner"
        )
    return lifts
