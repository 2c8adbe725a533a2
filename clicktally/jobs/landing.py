"""Land the raw event feeds in date-partitioned tables so reports read only their date range."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktally.operators.combine import union_by_name
from clicktally.periods import Days
from clicktally.session import run_concurrently
from clicktally.sources.dated import DatePartitionedTable, PartitionGranularity
from clicktally.sources.inputs import Inputs
from clicktally.sources.schemas import FEED_DATE_COLUMNS, SCHEMAS
from clicktally.sources.tables import Table


@dataclass(frozen=True)
class LandedFeed:
    """A feed's date-partitioned table and its quarantine table for rows with a null date."""

    name: str
    stored: DatePartitionedTable
    quarantine: Table


def get_landed_feeds(
    spark: SparkSession,
    database: str,
    grain: PartitionGranularity = PartitionGranularity.DAY,
) -> list[LandedFeed]:
    """Return the landing tables for the four feeds in ``database``."""
    return [
        LandedFeed(
            feed,
            DatePartitionedTable(
                spark, f"{database}.{feed}", date_column, grain, SCHEMAS[feed].names
            ),
            Table(spark, f"{database}.{feed}_quarantine"),
        )
        for feed, date_column in FEED_DATE_COLUMNS.items()
    ]


def land_feeds(
    inputs: Inputs,
    database: str,
    grain: PartitionGranularity = PartitionGranularity.DAY,
    days: Days | None = None,
) -> list[LandedFeed]:
    """Validate all four feeds, then write each unchanged to a same-named table in ``database``.

    If ``days`` is given, only those dates are overwritten, so a daily run only needs to cover the
    dates that can still receive late-arriving rows.
    """
    inputs.checked(FEED_DATE_COLUMNS)

    def land_feed(feed: LandedFeed) -> LandedFeed:
        df = inputs[feed.name]
        date_column = feed.stored.date_column
        if days is not None:
            feed.stored.replace_days(df.filter(days.covers(date_column)), days)
            feed.quarantine.replace(df.filter(F.isnull(date_column)))
            return feed
        # Rows with a null date go to their own partition, which avoids a second scan of the feed.
        feed.stored.replace(df)
        feed.quarantine.replace(feed.stored.read_undated())
        feed.stored.delete_undated()
        return feed

    return run_concurrently(
        inputs.spark, land_feed, get_landed_feeds(inputs.spark, database, grain)
    )


def count_landed_rows(feeds: list[LandedFeed]) -> DataFrame:
    """Count the rows in the written tables by feed, event date and status."""
    landed_df = union_by_name(
        table.read().select(
            F.lit(feed.name).alias("feed"),
            F.col(feed.stored.date_column).alias("event_date"),
            F.lit(status).alias("status"),
        )
        for feed in feeds
        for status, table in (("stored", feed.stored), ("quarantined", feed.quarantine))
    )
    return landed_df.groupBy("feed", "event_date", "status").agg(
        F.count("*").alias("row_count")
    )
