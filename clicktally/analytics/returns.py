"""Return-on-spend analyses by business model and by program."""

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from clicktally.functions.amounts import safe_divide, total, sum_measures
from clicktally.functions.codes import (
    in_channel,
    is_known,
    is_norb,
    is_non_duplicate,
    is_valid,
)
from clicktally.functions.dates import to_calendar_date, month_start
from clicktally.operators.attribution import (
    filter_affiliate_lines,
    filter_original_sales,
)
from clicktally.operators.combine import union_by_name
from clicktally.operators.labels import current_entries, normalize_label
from clicktally.operators.weekly import PROGRAM_WEEK_KEY, with_retail_week

PUBLISHER_WEEK_KEY = (*PROGRAM_WEEK_KEY, "publisher_id")


def sales_by_effective_model(lines: DataFrame, business_models: DataFrame) -> DataFrame:
    """Aggregate monthly sales by each publisher's business model as of the sale date.

    The as-of join unions daily sales with each day's latest model record, then forward-fills the
    latest record per publisher. A record with a null ``updated_at`` is effective from the start.
    """
    sales = (
        filter_original_sales(lines)
        .groupBy("publisher_id", F.col("txn_date").alias("day"))
        .agg(F.count("*").alias("line_count"), total("gmb").alias("gmb"))
    )
    model_updates = (
        business_models.filter(is_known("publisher_id"))
        .groupBy("publisher_id", to_calendar_date("updated_at").alias("day"))
        .agg(F.max(F.struct("updated_at", "business_model")).alias("entry"))
    )
    as_of_window = Window.partitionBy("publisher_id").orderBy(F.asc_nulls_first("day"))
    return (
        union_by_name([sales, model_updates])
        .withColumn("entry", F.max("entry").over(as_of_window))
        .filter(F.isnotnull("line_count"))
        .groupBy(
            month_start("day"),
            normalize_label("entry.business_model").alias("business_model"),
        )
        .agg(
            F.count_distinct("publisher_id").alias("publisher_count"),
            *sum_measures(("line_count", "gmb")),
        )
    )


def business_model_returns(
    lines: DataFrame, earnings: DataFrame, business_models: DataFrame
) -> DataFrame:
    """Compare monthly incremental value and buyers with spend, by current business model."""
    sales = (
        filter_affiliate_lines(lines)
        .filter(F.isnotnull("txn_date"))
        .groupBy("publisher_id", month_start("txn_date"))
        .agg(
            total("gmb", is_non_duplicate()).alias("gmb"),
            total("igmb").alias("igmb"),
            F.count_if(is_norb()).alias("norb"),
        )
    )
    spend = (
        earnings.filter(is_known("publisher_id") & F.isnotnull("earning_date"))
        .groupBy("publisher_id", month_start("earning_date"))
        .agg(total("earning_usd").alias("spend"))
    )
    label_columns = (
        normalize_label(name).alias(name)
        for name in ("business_model", "sub_business_model")
    )
    return (
        union_by_name([sales, spend])
        .join(current_entries(business_models), "publisher_id", "left")
        .groupBy("month_start", *label_columns)
        .agg(*sum_measures(("gmb", "igmb", "norb", "spend")))
        .withColumn("return_on_spend", safe_divide("igmb", "spend"))
        .withColumn("cost_per_norb", safe_divide("spend", "norb"))
    )


def _group_by_publisher_week(
    calendar: DataFrame, **events_by_date_column: DataFrame
) -> GroupedData:
    """Union the event DataFrames and group by retail week, known program and known publisher."""
    events = union_by_name(
        df.withColumnRenamed(date_column, "cal_date")
        for date_column, df in events_by_date_column.items()
    )
    events_with_known_ids = events.filter(
        is_known("program_id") & is_known("publisher_id")
    )
    return with_retail_week(events_with_known_ids, calendar).groupBy(
        *PUBLISHER_WEEK_KEY
    )


def spend_without_activity(
    earnings: DataFrame, clicks: DataFrame, lines: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Find weeks in which a publisher was paid in a program but had no valid click or sale in it."""
    grouped_events = _group_by_publisher_week(
        calendar,
        earning_date=earnings.withColumn("is_activity", F.lit(False)),
        click_date=clicks.filter(is_valid()).withColumn("is_activity", F.lit(True)),
        txn_date=lines.filter(in_channel()).withColumn("is_activity", F.lit(True)),
    )
    return (
        grouped_events.agg(
            F.count("*").alias("earning_rows"),
            total("earning_usd").alias("spend"),
            F.bool_or("is_activity").alias("active"),
        )
        .filter(~F.col("active") & (F.col("spend") > 0))
        .drop("active")
    )


def fit_spend_regression(
    lines: DataFrame, earnings: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Fit a least-squares regression of weekly publisher incremental value on spend, per program.

    ``slope`` and ``intercept`` are null if spend is constant; ``r_squared`` is null if either
    variable is constant.
    """
    observations = _group_by_publisher_week(
        calendar, txn_date=lines.filter(in_channel()), earning_date=earnings
    ).agg(total("earning_usd").alias("spend"), total("igmb").alias("igmb"))
    spend_varies, igmb_varies = (
        F.min(name) < F.max(name) for name in ("spend", "igmb")
    )
    return observations.groupBy("program_id").agg(
        F.count("*").alias("observation_count"),
        F.when(spend_varies, F.regr_slope("igmb", "spend")).alias("slope"),
        F.when(spend_varies, F.regr_intercept("igmb", "spend")).alias("intercept"),
        F.when(spend_varies & igmb_varies, F.regr_r2("igmb", "spend")).alias(
            "r_squared"
        ),
    )
