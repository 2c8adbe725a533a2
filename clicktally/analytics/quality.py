"""Traffic rejection rates and daily click anomaly detection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktally.functions.amounts import safe_divide, total, sum_measures
from clicktally.functions.codes import is_rejected, is_valid, coalesce_unknown_id
from clicktally.functions.dates import month_start
from clicktally.operators.combine import union_by_name
from clicktally.operators.traffic import aggregate_daily_program_clicks

BASELINE_DAYS = 28
ANOMALY_Z_SCORE = 3


def rejection_rates(impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    """Compute each publisher's monthly rejection rates and most frequent click rejection reason."""

    def count_by_reason(
        events: DataFrame, date_column: str, count_column: str
    ) -> DataFrame:
        return (
            events.filter(F.isnotnull(date_column))
            .groupBy(
                month_start(date_column),
                coalesce_unknown_id("publisher_id"),
                "reason_code",
            )
            .agg(F.count("*").alias(count_column))
        )

    reason_counts = [
        count_by_reason(impressions, "impression_date", "impression_rows"),
        count_by_reason(clicks, "click_date", "click_rows"),
    ]
    rate_columns = (
        safe_divide(
            total(f"{event_type}_rows", is_rejected()), total(f"{event_type}_rows")
        ).alias(f"{event_type}_reject_rate")
        for event_type in ("impression", "click")
    )
    has_click_rejection_reason = ~is_valid() & F.isnotnull("click_rows")
    top_reason = F.min(
        F.when(
            has_click_rejection_reason, F.struct(-F.col("click_rows"), "reason_code")
        )
    )
    return (
        union_by_name(reason_counts)
        .groupBy("month_start", "publisher_id")
        .agg(
            *sum_measures(("impression_rows", "click_rows")),
            *rate_columns,
            top_reason["reason_code"].alias("top_click_reason"),
        )
    )


def detect_click_anomalies(
    clicks: DataFrame,
    baseline_days: int = BASELINE_DAYS,
    threshold: float = ANOMALY_Z_SCORE,
) -> DataFrame:
    """Return days when a program's valid clicks are z-score outliers against a trailing baseline.

    Missing days between a program's first and last click are zero-filled so outages are detected.
    """
    date_window = Window.partitionBy("program_id").orderBy("cal_date")
    fill_end_date = F.coalesce(
        F.date_sub(F.lead("cal_date").over(date_window), 1), "cal_date"
    )
    daily_clicks = (
        aggregate_daily_program_clicks(clicks)
        .withColumn("until", fill_end_date)
        .select("*", F.posexplode(F.sequence("cal_date", "until")).alias("gap", "day"))
        .select(
            "program_id",
            F.col("day").alias("cal_date"),
            F.when(F.col("gap") == 0, F.col("click_count"))
            .otherwise(0)
            .alias("click_count"),
        )
    )
    baseline_window = date_window.rowsBetween(-baseline_days, -1)
    clicks_with_baseline = daily_clicks.withColumns(
        {
            "baseline_mean": F.avg("click_count").over(baseline_window),
            "baseline_stddev": F.stddev_samp("click_count").over(baseline_window),
            "known_days": F.count("*").over(baseline_window),
        }
    )
    z_score = safe_divide(
        F.col("click_count") - F.col("baseline_mean"), "baseline_stddev"
    )
    return (
        clicks_with_baseline.filter(F.col("known_days") == baseline_days)
        .drop("known_days")
        .withColumn("z_score", z_score)
        .filter(F.abs(F.round("z_score", 6)) > threshold)
    )
