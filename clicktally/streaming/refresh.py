"""Streaming jobs that incrementally refresh the daily table as event files arrive."""

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktally.functions.dates import to_calendar_date
from clicktally.jobs.store import ReportTables
from clicktally.operators.attribution import LOOKBACK_DAYS, filter_affiliate_lines
from clicktally.operators.combine import salted_join, union_by_name
from clicktally.periods import OPEN_WINDOW_DAYS, Days
from clicktally.plans.daily import DIMENSION_TABLES, build_daily_table
from clicktally.plans.rolling import simulate_daily_refreshes
from clicktally.sources.dated import PartitionGranularity
from clicktally.sources.inputs import Inputs
from clicktally.sources.schemas import FEED_DATE_COLUMNS, MANIFESTS, SCHEMAS
from clicktally.streaming.inbox import LandingZone, StreamJob
from clicktally.streaming.journal import RawEventJournal, BatchLog, to_journal_entries


class _RefreshStream(StreamJob):
    """Base class for jobs that persist incoming events and log one run record per run date."""

    feeds = tuple(FEED_DATE_COLUMNS)
    notice: str

    def __init__(self, lookups: Inputs, database: str, grain: PartitionGranularity):
        self.tables = ReportTables.in_database(lookups.spark, database, grain)
        self._lookups = lookups.checked(DIMENSION_TABLES)
        self._received = RawEventJournal(lookups.spark, f"{database}.received_events")

    def events(self, landing_zone: LandingZone) -> DataFrame:
        date_columns = FEED_DATE_COLUMNS | {MANIFESTS: "run_date"}
        return union_by_name(
            to_journal_entries(landing_zone.feed(feed), feed, date_columns[feed])
            for feed in self.feeds
        )

    def read(self) -> DataFrame:
        return self.tables.daily.read()

    def received(self, date_range: Days) -> Inputs:
        """Return the lookup tables and the events needed to report or backfill ``date_range``."""
        feed_ranges = dict.fromkeys(FEED_DATE_COLUMNS, date_range)
        feed_ranges["ad_clicks"] = date_range.widened(
            before=LOOKBACK_DAYS + OPEN_WINDOW_DAYS
        )
        events = {
            feed: self._received.entries(feed, feed_range)
            for feed, feed_range in feed_ranges.items()
        }
        return self._lookups.replacing(**events)

    def _last_run_date(self) -> date | None:
        return max(self.tables.runs.run_dates(self.notice), default=None)


class RefreshOnArrivalJob(_RefreshStream):
    """Keep the daily table's open window up to date with all events received so far.

    Each batch calls ``today`` to get the run date. A new run date recomputes the whole window, plus
    any days missed since the previous run. Otherwise a batch recomputes only its own event dates
    and the dates of transactions referred by its clicks, because a late-arriving click reattributes
    the transaction to the click's tool. ``batches`` logs each batch's run date and recomputed days.
    """

    notice = "refresh-on-arrival"

    def __init__(
        self,
        lookups: Inputs,
        database: str,
        today: Callable[[], date] = date.today,
        grain: PartitionGranularity = PartitionGranularity.DAY,
    ):
        super().__init__(lookups, database, grain)
        self.batches = BatchLog(lookups.spark, f"{database}.refresh_batches")
        self._today = today

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._received.record(batch_df, batch_id)
        last_run_date = self._last_run_date()
        run_date = max(self._today(), last_run_date or date.min)
        window = Days.settled(run_date)
        if last_run_date:
            window = Days(
                min(window.first, Days.settled(last_run_date).last + timedelta(1)),
                window.last,
            )
        inputs = self.received(window)
        dates = (
            self._affected(inputs, window, batch_id)
            if run_date == last_run_date
            else window.dates()
        )
        if dates:
            self.tables.daily.replace_dates(build_daily_table(inputs, window), dates)
        log_columns = (
            F.lit(run_date).alias("run_date"),
            F.lit(dates).cast("array<date>").alias("days"),
        )
        self.batches.record(
            inputs.spark.range(1, numPartitions=1).select(*log_columns), batch_id
        )
        if run_date != last_run_date:
            self.tables.runs.record(self.notice, window, run_date)

    def _affected(self, inputs: Inputs, window: Days, batch_id: int) -> list[date]:
        dates_by_feed = self._received.dates(batch_id)
        dates = set().union(*dates_by_feed.values())
        lookback = window.widened(before=LOOKBACK_DAYS)
        if any(day in lookback for day in dates_by_feed["ad_clicks"]):
            clicks_df = self._received.entries("ad_clicks", lookback, batch_id)
            lines_df = filter_affiliate_lines(inputs["txn_lines"]).select(
                "click_id", "txn_date"
            )
            referred_df = salted_join(
                lines_df, clicks_df.select("click_id").distinct(), "click_id", "semi"
            )
            dates.update(
                day for (day,) in referred_df.select("txn_date").distinct().collect()
            )
        return sorted(day for day in dates if day in window)


class RollingRefreshJob(_RefreshStream):
    """Maintain the daily table from ``first_day`` on, exactly as if refreshed every midnight.

    The run date is driven by the data. Each delivery includes a manifest with a ``run_date`` and
    ``event_rows``, the number of rows across all four feeds loaded before that date. The run date
    advances only once that many rows have been received, so delayed or out-of-order files cannot
    finalize a day too early. A day is immutable after its final refresh; late-arriving rows are
    retained for backfills.
    """

    feeds = (*FEED_DATE_COLUMNS, MANIFESTS)
    notice = "rolling-refresh"

    def __init__(
        self,
        lookups: Inputs,
        database: str,
        first_day: date,
        grain: PartitionGranularity = PartitionGranularity.DAY,
    ):
        super().__init__(lookups, database, grain)
        self._first_day = first_day
        self._arrivals = BatchLog(
            lookups.spark, f"{database}.received_counts", _sum_arrival_counts
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._received.record(batch_df, batch_id)
        events_df = self._received.read(batch_id).filter(F.col("topic") != MANIFESTS)
        self._arrivals.record(
            events_df.groupBy(to_calendar_date("loaded_at").alias("day")).count(),
            batch_id,
        )

        last_run_date = self._last_run_date()
        run_date = self._newest_complete(after=last_run_date)
        if run_date is None:
            return
        start_date = self._first_day
        if last_run_date:
            start_date = max(
                start_date, last_run_date - timedelta(OPEN_WINDOW_DAYS - 1)
            )
        if start_date <= Days.settled(run_date).last:
            window = Days.settled_since(start_date, run_date)
            self.tables.daily.replace_days(
                simulate_daily_refreshes(self.received(window), start_date, run_date),
                window,
            )
            self.tables.runs.record(self.notice, window, run_date)

    def late_rows(self, feed: str) -> DataFrame:
        """Return the rows of a feed that were loaded after their event date's final refresh."""
        is_late = (
            F.datediff(to_calendar_date("loaded_at"), FEED_DATE_COLUMNS[feed])
            >= OPEN_WINDOW_DAYS
        )
        return self._received.entries(feed).filter(is_late).select(SCHEMAS[feed].names)

    def _newest_complete(self, after: date | None) -> date | None:
        """Return the latest manifest run date with no missing rows. Collects only daily totals."""
        received_counts = _sum_arrival_counts(self._arrivals.read()).dropna().collect()
        manifests_df = self._received.entries(
            MANIFESTS, Days(after and after + timedelta(1))
        )
        expected_counts = (
            manifests_df.groupBy("run_date").max("event_rows").dropna().collect()
        )
        complete_dates = (
            run_date
            for run_date, expected in expected_counts
            if sum(count for day, count in received_counts if day < run_date)
            >= expected
        )
        return max(complete_dates, default=None)


def _sum_arrival_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("day").agg(F.sum("count").alias("count"))
