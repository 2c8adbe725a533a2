"""Deduplicate clicks by ID so that redelivered clicks do not inflate attributed sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clicktally.operators.combine import union_by_name
from clicktally.operators.dedup import (
    CLICK_COLUMNS,
    first_deliveries,
    pack_click,
    unpack_clicks,
)
from clicktally.sources.dated import DatePartitionedTable, PartitionGranularity
from clicktally.sources.scratch import cached
from clicktally.sources.tables import Table
from clicktally.streaming.inbox import LandingZone, StreamJob
from clicktally.streaming.journal import BatchLog
from clicktally.streaming.pruning import build_id_range_filter


def _select_upserts(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return incoming rows (``offered``) that are new or sort before the existing row (``held``)."""
    pruned_df = existing_df.filter(build_id_range_filter(incoming_df, "click_id"))
    click_struct = pack_click()
    matched_df = pruned_df.join(incoming_df, "click_id", "semi").select(
        "click_id", click_struct.alias("held")
    )
    return (
        incoming_df.select("click_id", click_struct.alias("offered"))
        .join(matched_df, "click_id", "left")
        .filter(F.isnull("held") | (F.col("offered") < F.col("held")))
    )


class ClickDedupJob(StreamJob):
    """Keep the first delivery of each click ID and quarantine clicks with a null ID.

    New IDs are appended. A partition is rewritten only when an incoming row supersedes an existing
    one. Replaying a batch is a no-op because its rows are already stored.
    """

    feeds = ("ad_clicks",)

    def __init__(
        self,
        spark: SparkSession,
        database: str,
        grain: PartitionGranularity = PartitionGranularity.DAY,
    ):
        table_name = f"{database}.unique_clicks"
        self.clicks = DatePartitionedTable(
            spark, table_name, "click_date", grain, CLICK_COLUMNS, ("click_id",)
        )
        self.quarantine = BatchLog(spark, f"{database}.clicks_without_id")
        self._changes = Table(spark, f"{table_name}__changes")

    def start(
        self,
        landing_zone: LandingZone,
        checkpoint_dir: str,
        interval: str | None = None,
    ) -> StreamingQuery:
        # A replayed batch must see every row written by its interrupted attempt.
        self.clicks.recover()
        if self.clicks.exists():
            self.clicks.register_partitions()
        return super().start(landing_zone, checkpoint_dir, interval)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.quarantine.record(batch_df.filter(F.isnull("click_id")), batch_id)
        incoming_df = first_deliveries(batch_df)
        if not self.clicks.exists():
            self.clicks.create(incoming_df)
            return
        # Materialize the upserts first, as they cannot be recomputed once partially applied.
        with cached(incoming_df):
            self._changes.replace(_select_upserts(incoming_df, self.clicks.read()))
        upserts_df = self._changes.read()
        updates_df = upserts_df.filter(F.isnotnull("held"))
        if not updates_df.isEmpty():
            versions_df = union_by_name(
                unpack_clicks(updates_df, struct_column)
                for struct_column in ("offered", "held")
            )
            self.clicks.merge(versions_df, first_deliveries)
        self.clicks.append(
            unpack_clicks(upserts_df.filter(F.isnull("held")), "offered")
        )

    def read(self) -> DataFrame:
        return self.clicks.read()
