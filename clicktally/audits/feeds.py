"""Data profiling and late-arrival checks for the input tables."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktally.functions.amounts import total, sum_measures
from clicktally.functions.codes import is_mobile_spend, is_mobile_traffic
from clicktally.functions.dates import to_calendar_date
from clicktally.operators.combine import union_by_name
from clicktally.periods import OPEN_WINDOW_DAYS, SETTLING_DAYS
from clicktally.sources.inputs import Inputs
from clicktally.sources.schemas import FEED_DATE_COLUMNS


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's position, data type and null count, using a single scan."""
    column_stats = (
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(position).alias("position"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.count(field.name).alias("filled"),
        )
        for position, field in enumerate(df.schema, start=1)
    )
    return (
        df.agg(F.array(*column_stats).alias("columns"), F.count("*").alias("row_count"))
        .select(F.inline("columns"), "row_count")
        .withColumn("null_count", F.col("row_count") - F.col("filled"))
        .drop("filled")
    )


def filter_recent_rows(
    df: DataFrame, date_column: str, run_date: date, num_days: int = 3
) -> DataFrame:
    """Return rows from the ``num_days`` days ending on ``run_date``, plus any future-dated rows."""
    return df.filter(F.col(date_column) > F.lit(run_date - timedelta(num_days)))


def arrival_delays(events: DataFrame, date_column: str) -> DataFrame:
    """Count rows per event date that arrived in time for its first refresh, a later one, or none.

    A date with ``missed_rows`` remains incomplete in the daily table until it is backfilled.
    """
    delay = F.datediff(to_calendar_date("loaded_at"), date_column)
    return (
        events.filter(F.isnotnull(date_column))
        .groupBy(F.col(date_column).alias("event_date"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(delay < SETTLING_DAYS).alias("on_time_rows"),
            F.count_if((delay >= SETTLING_DAYS) & (delay < OPEN_WINDOW_DAYS)).alias(
                "restated_rows"
            ),
            F.count_if(delay >= OPEN_WINDOW_DAYS).alias("missed_rows"),
            F.max(delay).alias("max_delay_days"),
        )
    )


def backfill_ranges(delays: DataFrame) -> DataFrame:
    """Group consecutive dates with missed rows into backfill ranges.

    ``delays`` is ``arrival_delays`` output and may have several rows per date. Ranges are split at
    month boundaries to keep each backfill to a manageable size.
    """
    month = F.trunc("event_date", "month")
    row_num = F.row_number().over(Window.partitionBy(month).orderBy("event_date"))
    return (
        delays.filter(F.col("missed_rows") > 0)
        .groupBy("event_date")
        .agg(F.sum("missed_rows").alias("missed_rows"))
        .withColumn("run", F.date_sub("event_date", row_num))
        .groupBy(month, "run")
        .agg(
            F.min("event_date").alias("first_day"),
            F.max("event_date").alias("last_day"),
            F.sum("missed_rows").alias("missed_rows"),
        )
        .select("first_day", "last_day", "missed_rows")
    )


def pending_backfill_ranges(inputs: Inputs, since: date, run_date: date) -> DataFrame:
    """Return ``backfill_ranges`` for rows loaded on or after ``since`` and before ``run_date``."""
    snapshot = inputs.checked(FEED_DATE_COLUMNS).loaded_before(run_date)
    delays = union_by_name(
        arrival_delays(
            snapshot[feed].filter(to_calendar_date("loaded_at") >= F.lit(since)),
            date_column,
        )
        for feed, date_column in FEED_DATE_COLUMNS.items()
    )
    return backfill_ranges(delays)


def traffic_source_codes(
    impressions: DataFrame, clicks: DataFrame, earnings: DataFrame
) -> DataFrame:
    """Summarize each traffic source code, flagging whether it is mobile for traffic and spend."""
    row_count = F.count("*")
    feed_counts = [
        impressions.groupBy("traffic_source").agg(row_count.alias("impression_rows")),
        clicks.groupBy("traffic_source").agg(row_count.alias("click_rows")),
        earnings.groupBy("traffic_source").agg(
            row_count.alias("earning_rows"), total("earning_usd").alias("spend")
        ),
    ]
    return (
        union_by_name(feed_counts)
        .groupBy("traffic_source")
        .agg(*sum_measures(("impression_rows", "click_rows", "earning_rows", "spend")))
        .withColumn("mobile_for_traffic", is_mobile_traffic().eqNullSafe(True))
        .withColumn("mobile_for_spend", is_mobile_spend().eqNullSafe(True))
    )
