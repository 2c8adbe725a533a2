"""Incremental running totals: each batch is pre-aggregated, then combined with stored totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktally.functions.amounts import sum_measures
from clicktally.functions.dates import month_start
from clicktally.layout import DAILY_KEY, MONEY_TYPE, SPEND_MEASURES, TRAFFIC_MEASURES
from clicktally.operators.merge import merge_groups
from clicktally.operators.spend import spend_aggregates
from clicktally.operators.traffic import aggregate_daily_clicks, count_impressions
from clicktally.sources.dated import DatePartitionedTable, PartitionGranularity
from clicktally.streaming.inbox import StreamJob
from clicktally.streaming.journal import BatchLog, Journal, to_journal_entries


class DailyTrafficJob(StreamJob):
    """Count valid impressions and clicks by day, program, publisher and tool.

    A batch spans weeks of dates with only a few rows each, so its counts are stored as deltas,
    which are summed on read and merged permanently during compaction.
    """

    feeds = ("ad_impressions", "ad_clicks")

    def __init__(self, spark: SparkSession, database: str):
        self.counts = Journal(
            spark, f"{database}.traffic_counts", combine=_sum_daily_traffic
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Each feed's date column is null in the other's rows, so each count sees only its own feed.
        delta_df = merge_groups(
            [count_impressions(batch_df), aggregate_daily_clicks(batch_df)]
        )
        self.counts.record(to_journal_entries(delta_df, "counts", "cal_date"), batch_id)

    def read(self) -> DataFrame:
        """Return the counts, excluding impression groups with no non-null impression ID yet.

        Those groups remain stored, as one late impression with an ID makes the whole group count.
        """
        has_impressions = F.col("impr_all") > 0
        return (
            _sum_daily_traffic(self.counts.read())
            .filter(has_impressions | (F.col("click_all") > 0))
            .withColumn(
                "impr_mobile",
                F.when(has_impressions, F.col("impr_mobile")).otherwise(0),
            )
            .select(*DAILY_KEY, *TRAFFIC_MEASURES)
        )


class MonthlySpendJob(StreamJob):
    """Sum spend by publisher and month. Late rows and clawbacks update their month, however old."""

    feeds = ("earnings",)

    def __init__(
        self,
        spark: SparkSession,
        database: str,
        grain: PartitionGranularity = PartitionGranularity.DAY,
    ):
        key_columns = ("publisher_id", "month_start")
        self.months = DatePartitionedTable(
            spark, f"{database}.monthly_spend", "month_start", grain, key_columns
        )
        self.quarantine = BatchLog(spark, f"{database}.undated_earnings")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.quarantine.record(batch_df.filter(F.isnull("earning_date")), batch_id)
        delta_df = (
            batch_df.filter(F.isnotnull("earning_date"))
            .groupBy("publisher_id", month_start("earning_date"))
            .agg(
                F.count("*").alias("earning_rows"),
                F.max("earning_date").alias("last_earning_date"),
                *spend_aggregates(),
            )
        )
        self.months.merge(delta_df, _sum_monthly_spend, batch_id)

    def read(self) -> DataFrame:
        return self.months.read()


def _sum_daily_traffic(counts: DataFrame) -> DataFrame:
    return to_journal_entries(
        counts.groupBy(*DAILY_KEY).agg(*sum_measures(TRAFFIC_MEASURES)),
        "counts",
        "cal_date",
    )


def _sum_monthly_spend(months: DataFrame) -> DataFrame:
    return months.groupBy("publisher_id", "month_start").agg(
        F.sum("earning_rows").alias("earning_rows"),
        F.max("last_earning_date").alias("last_earning_date"),
        *(F.sum(name).cast(MONEY_TYPE).alias(name) for name in SPEND_MEASURES),
    )
