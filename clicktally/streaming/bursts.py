"""Alert on publishers that send a burst of mostly rejected clicks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktally.functions.amounts import sum_measures
from clicktally.functions.codes import is_known, is_rejected
from clicktally.functions.dates import to_calendar_date
from clicktally.operators.combine import union_by_name
from clicktally.sources.dated import DatePartitionedTable, PartitionGranularity
from clicktally.streaming.inbox import StreamJob
from clicktally.streaming.journal import Journal, to_journal_entries

WINDOW_LENGTH = "10 minutes"
WINDOW_SLIDE = "5 minutes"
MIN_REJECTED_CLICKS = 5

WINDOW_KEY = ("publisher_id", "window_start", "window_end", "window_date")
WINDOW_COUNT_COLUMNS = ("click_count", "rejected_count")


def count_clicks_by_window(clicks: DataFrame) -> DataFrame:
    """Count total and rejected clicks per known publisher and sliding event-time window."""
    return (
        clicks.filter(is_known("publisher_id") & F.isnotnull("click_ts"))
        .groupBy("publisher_id", F.window("click_ts", WINDOW_LENGTH, WINDOW_SLIDE))
        .agg(
            F.count("*").alias("click_count"),
            F.count_if(is_rejected()).alias("rejected_count"),
        )
        .select(
            "publisher_id",
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            to_calendar_date("window.start").alias("window_date"),
            *WINDOW_COUNT_COLUMNS,
        )
    )


def _filter_burst_windows(versions: DataFrame) -> DataFrame:
    """Keep windows with mostly rejected clicks. Counts only grow, so the maximum is the latest."""
    latest_counts = versions.groupBy(*WINDOW_KEY).agg(
        *(F.max(name).alias(name) for name in WINDOW_COUNT_COLUMNS)
    )
    return latest_counts.filter(2 * F.col("rejected_count") > F.col("click_count"))


class ClickBurstJob(StreamJob):
    """Flag windows where a publisher has at least five rejected clicks and more rejected than valid.

    Each batch reads only the affected dates and re-aggregates only the affected windows.
    Late-arriving rejected clicks can raise an alert, and late-arriving valid clicks can retract one.
    """

    feeds = ("ad_clicks",)

    def __init__(
        self,
        spark: SparkSession,
        database: str,
        grain: PartitionGranularity = PartitionGranularity.DAY,
    ):
        self.alerts = DatePartitionedTable(
            spark, f"{database}.burst_alerts", "window_date", grain
        )
        self._counts = Journal(spark, f"{database}.click_window_counts")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._counts.record(
            to_journal_entries(
                count_clicks_by_window(batch_df), "windows", "window_date"
            ),
            batch_id,
        )
        is_current_batch = F.col("batch_id") == batch_id
        batch_counts = self._counts.entries("windows", batch_id=batch_id)
        stored_counts = self._counts.entries(
            "windows", self._counts.dates(batch_id)["windows"]
        )
        candidate_windows = (
            union_by_name(
                [
                    batch_counts,
                    stored_counts.filter(~is_current_batch).join(
                        batch_counts, list(WINDOW_KEY), "semi"
                    ),
                ]
            )
            .groupBy(*WINDOW_KEY)
            .agg(*sum_measures(WINDOW_COUNT_COLUMNS))
            .filter(F.col("rejected_count") >= MIN_REJECTED_CLICKS)
        )
        self.alerts.merge(candidate_windows, _filter_burst_windows)

    def read(self) -> DataFrame:
        return self.alerts.read().drop("window_date")
