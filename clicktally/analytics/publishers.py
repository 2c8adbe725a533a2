"""Publisher rankings, sales concentration, trends, cohort retention and linked accounts.

Events are aggregated by publisher and period before any window function, so even the largest
publisher has at most one row per calendar day in a window partition.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktally.functions.amounts import safe_divide, total, sum_measures
from clicktally.functions.codes import is_known, is_valid
from clicktally.functions.dates import month_start
from clicktally.operators.attribution import (
    filter_affiliate_lines,
    filter_original_sales,
    filter_referenced_clicks,
)
from clicktally.operators.combine import salted_join, union_by_name
from clicktally.operators.components import connected_components
from clicktally.operators.ranking import with_running_total
from clicktally.operators.weekly import PROGRAM_WEEK_KEY, with_retail_week

ACTIVITY_MEASURES = ("click_count", "gmb", "spend")
TRAILING_DAYS = 28


def top_publishers_by_week(
    lines: DataFrame, publishers: DataFrame, calendar: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` publishers by sales per program and week, with their share of its total.

    Spark applies the limit within each task before the shuffle, so no task ranks a whole program.
    """
    sales = (
        with_retail_week(filter_original_sales(lines), calendar, "txn_date")
        .filter(F.isnotnull("program_id"))
        .groupBy(*PROGRAM_WEEK_KEY, "publisher_id")
        .agg(total("gmb").alias("gmb"))
    )
    rank_window = Window.partitionBy(*PROGRAM_WEEK_KEY).orderBy(
        F.desc("gmb"), "publisher_id"
    )
    program_sales = sales.groupBy(*PROGRAM_WEEK_KEY).agg(
        F.sum("gmb").alias("program_gmb")
    )
    return (
        sales.withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= top_n)
        .join(program_sales, list(PROGRAM_WEEK_KEY))
        .join(publishers, "publisher_id", "left")
        .withColumn("gmb_share", safe_divide("gmb", "program_gmb"))
        .select(
            *PROGRAM_WEEK_KEY,
            "position",
            "publisher_id",
            "publisher_name",
            "gmb",
            "gmb_share",
        )
    )


def daily_activity(
    clicks: DataFrame, lines: DataFrame, earnings: DataFrame
) -> DataFrame:
    """Aggregate valid clicks, sales value and spend per known publisher and active day."""
    valid_clicks = clicks.filter(is_valid()).withColumn("click_count", F.lit(1))
    events = union_by_name(
        [
            valid_clicks.withColumnRenamed("click_date", "cal_date"),
            filter_original_sales(lines).withColumnRenamed("txn_date", "cal_date"),
            earnings.withColumnsRenamed(
                {"earning_date": "cal_date", "earning_usd": "spend"}
            ),
        ]
    )
    return (
        events.filter(is_known("publisher_id") & F.isnotnull("cal_date"))
        .groupBy("publisher_id", "cal_date")
        .agg(*sum_measures(ACTIVITY_MEASURES))
    )


def add_rolling_totals(activity: DataFrame) -> DataFrame:
    """Add trailing 28-calendar-day and year-to-date totals for each measure."""
    date_window = Window.partitionBy("publisher_id").orderBy(F.unix_date("cal_date"))
    ytd_window = Window.partitionBy("publisher_id", F.year("cal_date")).orderBy(
        "cal_date"
    )
    windows_by_suffix = {
        f"{TRAILING_DAYS}d": date_window.rangeBetween(1 - TRAILING_DAYS, 0),
        "ytd": ytd_window,
    }
    return activity.withColumns(
        {
            f"{measure}_{suffix}": F.sum(measure).over(window)
            for suffix, window in windows_by_suffix.items()
            for measure in ACTIVITY_MEASURES
        }
    )


def sales_concentration(lines: DataFrame) -> DataFrame:
    """Rank publishers with positive sales, highest first, with individual and cumulative shares."""
    sales = (
        filter_original_sales(lines)
        .groupBy("publisher_id")
        .agg(total("gmb").alias("gmb"))
        .filter(F.col("gmb") > 0)
    )
    return with_running_total(
        sales, [F.desc("gmb"), F.asc("publisher_id")], "gmb"
    ).select(
        "publisher_id",
        "position",
        "gmb",
        safe_divide("gmb", "grand_total").alias("gmb_share"),
        safe_divide("running_total", "grand_total").alias("cumulative_share"),
    )


def cohort_retention(clicks: DataFrame) -> DataFrame:
    """Compute monthly publisher retention, with cohorts based on the first valid click's month."""
    monthly_clicks = (
        clicks.filter(is_valid() & is_known("publisher_id") & F.isnotnull("click_date"))
        .groupBy("publisher_id", month_start("click_date"))
        .agg(F.count("*").alias("click_count"))
        .withColumn(
            "cohort_month",
            F.min("month_start").over(Window.partitionBy("publisher_id")),
        )
    )
    months_since = F.months_between("month_start", "cohort_month").cast("int")
    # Every member of a cohort is active in its first month, so the maximum is the cohort size.
    cohort_size = F.max("active_publishers").over(Window.partitionBy("cohort_month"))
    return (
        monthly_clicks.groupBy("cohort_month", months_since.alias("months_since"))
        .agg(
            F.count("*").alias("active_publishers"),
            F.sum("click_count").alias("click_count"),
        )
        .withColumn("cohort_size", cohort_size)
        .select(
            "cohort_month",
            "months_since",
            "cohort_size",
            "active_publishers",
            "click_count",
        )
        .withColumn("retention", safe_divide("active_publishers", "cohort_size"))
    )


def find_connected_publishers(lines: DataFrame, clicks: DataFrame) -> DataFrame:
    """Group publishers credited with sales from each other's clicks, directly or transitively.

    All publishers on a converted click or its sales belong to one connected component. Each is
    linked only to the click's smallest publisher id, so a click produces one edge per publisher.
    """
    key_columns = ("click_id", "publisher_id")
    sale_publishers = (
        filter_affiliate_lines(lines)
        .filter(F.isnotnull("click_id"))
        .select(*key_columns)
    )
    click_publishers = filter_referenced_clicks(
        clicks.filter(is_known("publisher_id")).select(*key_columns), sale_publishers
    )
    click_publisher_pairs = (
        union_by_name(
            [sale_publishers, click_publishers.withColumn("clicked", F.lit(True))]
        )
        .groupBy(*key_columns)
        .agg(F.max("clicked").alias("clicked"))
    )
    is_shared_click = F.max("clicked") & (F.count("*") > 1)
    hubs = (
        click_publisher_pairs.groupBy("click_id")
        .agg(F.min("publisher_id").alias("hub"), is_shared_click.alias("links"))
        .filter("links")
    )
    edges = salted_join(click_publisher_pairs, hubs, "click_id", "inner").select(
        "publisher_id", "hub"
    )
    components = connected_components(edges).toDF("publisher_id", "group_id")
    component_sizes = components.groupBy("group_id").agg(
        F.count("*").alias("group_size")
    )
    return salted_join(components, component_sizes, "group_id", "inner").select(
        "publisher_id", "group_id", "group_size"
    )
