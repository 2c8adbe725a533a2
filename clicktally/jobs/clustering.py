"""Bucket clicks and transaction lines by click id so attribution can join without a shuffle."""

from __future__ import annotations

from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktally.functions.amounts import total
from clicktally.operators.attribution import (
    filter_affiliate_lines,
    attribute_lines,
    count_click_duplicates,
    filter_lookback_clicks,
)
from clicktally.operators.combine import union_by_name
from clicktally.operators.sales import sales_value_aggregates
from clicktally.periods import Days
from clicktally.session import run_concurrently, estimate_size_bytes
from clicktally.sources.clustered import ClickBucketedTable
from clicktally.sources.inputs import Inputs

BUCKETED_FEEDS = ("ad_clicks", "txn_lines")
BUCKET_BYTES = 256 * 2**20
MIN_BUCKETS = 8
MAX_BUCKETS = 2**16
# Table property that identifies the run that wrote the table.
GENERATION_PROPERTY = "clicktally.generation"


class GenerationMismatchError(RuntimeError):
    """Clicks and lines were written by different runs, so matching ids may not be co-located."""


@dataclass(frozen=True)
class BucketedFeeds:
    """Click and transaction line tables with identical bucketing."""

    clicks: ClickBucketedTable
    lines: ClickBucketedTable

    @classmethod
    def in_database(cls, spark: SparkSession, database: str) -> BucketedFeeds:
        """Return the tables that ``write_bucketed_feeds`` wrote to ``database``."""
        return cls(
            *(
                ClickBucketedTable(spark, _table_name(database, feed))
                for feed in BUCKETED_FEEDS
            )
        )


def _table_name(database: str, feed: str) -> str:
    return f"{database}.{feed}_by_click"


def _hot_ids(inputs: Inputs, buckets: int) -> list[int]:
    """Return click ids with more rows than an average bucket (always fewer than ``buckets``)."""
    ids_df = union_by_name(inputs[feed].select("click_id") for feed in BUCKETED_FEEDS)
    avg_bucket_rows = ids_df.count() / buckets
    hot_ids_df = (
        ids_df.dropna()
        .groupBy("click_id")
        .count()
        .filter(F.col("count") > avg_bucket_rows)
    )
    return [row.click_id for row in hot_ids_df.collect()]


def write_bucketed_feeds(
    inputs: Inputs, database: str, buckets: int | None = None
) -> BucketedFeeds:
    """Write all clicks and lines unchanged, deriving the default bucket count from data size."""
    inputs.checked(BUCKETED_FEEDS)
    total_bytes = sum(estimate_size_bytes(inputs[feed]) for feed in BUCKETED_FEEDS)
    buckets = buckets or min(max(total_bytes // BUCKET_BYTES, MIN_BUCKETS), MAX_BUCKETS)
    hot_ids = _hot_ids(inputs, buckets)
    generation = uuid4().hex

    def write_feed(feed: str) -> None:
        table = ClickBucketedTable(
            inputs.spark, _table_name(database, feed), buckets, hot_ids
        )
        table.replace(inputs[feed], {GENERATION_PROPERTY: generation})

    run_concurrently(inputs.spark, write_feed, BUCKETED_FEEDS)
    return BucketedFeeds.in_database(inputs.spark, database)


def sales_by_tool(feeds: BucketedFeeds, days: Days) -> DataFrame:
    """Aggregate attributed lines and sales value by tool. The joins shuffle only overflow rows."""
    if feeds.clicks.properties().get(
        GENERATION_PROPERTY
    ) != feeds.lines.properties().get(GENERATION_PROPERTY):
        raise GenerationMismatchError(
            "clustering was stopped between its two tables; run it again"
        )
    lines_df = filter_affiliate_lines(feeds.lines.bucketed_rows()).filter(
        days.covers("txn_date")
    )
    clicks_df = count_click_duplicates(
        filter_lookback_clicks(feeds.clicks.bucketed_rows(), days)
    )
    bucketed_df = lines_df.join(clicks_df, "click_id", "left").fillna({"copies": 1})
    overflow_df = attribute_lines(
        feeds.lines.overflow_rows(), feeds.clicks.overflow_rows(), days
    )
    return (
        union_by_name([bucketed_df, overflow_df])
        .groupBy("tool_id")
        .agg(total("copies").alias("line_count"), *sales_value_aggregates())
    )
