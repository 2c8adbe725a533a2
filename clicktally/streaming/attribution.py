"""Join affiliate sale lines to their clicks, regardless of arrival order."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktally.operators.attribution import (
    LOOKBACK_DAYS,
    filter_affiliate_lines,
    join_clicks,
)
from clicktally.operators.combine import repeat_rows, union_by_name
from clicktally.periods import Days
from clicktally.streaming.inbox import LandingZone, StreamJob
from clicktally.streaming.journal import BatchLog, Journal, to_journal_entries
from clicktally.streaming.pruning import build_id_range_filter

LINE_OUTPUT_COLUMNS = (
    "txn_id",
    "item_id",
    "txn_date",
    "program_id",
    "publisher_id",
    "click_id",
    "dup_flag",
    "gmb",
)
CLICK_OUTPUT_COLUMNS = ("tool_id", "click_date")


def _join_lines_to_clicks(lines: DataFrame, clicks: DataFrame) -> DataFrame:
    joined_df = join_clicks(
        lines.select(*LINE_OUTPUT_COLUMNS), clicks, CLICK_OUTPUT_COLUMNS
    )
    return joined_df.filter(
        F.abs(F.datediff("txn_date", "click_date")) <= LOOKBACK_DAYS
    )


class SalesAttributionJob(StreamJob):
    """Join each sale line to every click row with its click ID dated within a year before or after.

    Each match is emitted by the batch that delivered the later of its two rows, so it is stored
    exactly once. Received rows are sorted by click ID, so a batch reads only the months in its
    lookback window and the Parquet pages near its own IDs.
    """

    feeds = ("txn_lines", "ad_clicks")

    def __init__(self, spark: SparkSession, database: str):
        self.matches = BatchLog(spark, f"{database}.matched_sales")
        self._received = Journal(
            spark, f"{database}.matchable_events", sort_by="click_id"
        )

    def events(self, landing_zone: LandingZone) -> DataFrame:
        lines = filter_affiliate_lines(landing_zone.feed("txn_lines")).select(
            *LINE_OUTPUT_COLUMNS
        )
        clicks = landing_zone.feed("ad_clicks").select(
            "click_id", *CLICK_OUTPUT_COLUMNS
        )
        entry_dfs = [
            to_journal_entries(lines, "lines", "txn_date"),
            to_journal_entries(clicks, "clicks", "click_date"),
        ]
        return union_by_name(entry_dfs).dropna(subset=["click_id", "entry_date"])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._received.record(batch_df, batch_id)
        dates_by_topic = self._received.dates(batch_id)
        new_lines = self._received.entries("lines", batch_id=batch_id)
        new_clicks = self._received.entries("clicks", batch_id=batch_id)
        candidate_clicks = self._partners("clicks", new_lines, dates_by_topic["lines"])
        candidate_lines = self._partners("lines", new_clicks, dates_by_topic["clicks"])
        earlier_lines = candidate_lines.filter(F.col("batch_id") < batch_id)
        matched_df = union_by_name(
            [
                _join_lines_to_clicks(new_lines, candidate_clicks),
                _join_lines_to_clicks(earlier_lines, new_clicks),
            ]
        )
        self.matches.record(repeat_rows(matched_df, "copies"), batch_id)

    def read(self) -> DataFrame:
        return self.matches.read().select(*LINE_OUTPUT_COLUMNS, *CLICK_OUTPUT_COLUMNS)

    def _partners(self, topic: str, new_df: DataFrame, dates: set[date]) -> DataFrame:
        """Return join candidates from ``topic`` for ``new_df``, whose rows fall on ``dates``."""
        date_range = (
            Days(min(dates), max(dates)).widened(LOOKBACK_DAYS, LOOKBACK_DAYS)
            if dates
            else ()
        )
        return self._received.entries(topic, date_range).filter(
            build_id_range_filter(new_df, "click_id")
        )
