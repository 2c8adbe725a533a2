"""Deduplicate redelivered events, keeping the first delivery."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktally.functions.ordering import nulls_last_key
from clicktally.sources.schemas import SCHEMAS

CLICK_COLUMNS = SCHEMAS["ad_clicks"].names

# For each click id, the row that sorts first by these columns is kept.
DEDUP_ORDER_COLUMNS = (
    "loaded_at",
    "tool_id",
    "click_ts",
    "click_date",
    "program_id",
    "publisher_id",
    "traffic_source",
    "reason_code",
)


def pack_click() -> Column:
    """Pack a click's non-id columns into a struct that sorts in deduplication order."""
    return nulls_last_key(*DEDUP_ORDER_COLUMNS)


def unpack_clicks(df: DataFrame, packed_column: str) -> DataFrame:
    """Rebuild click rows from ``click_id`` and a column of ``pack_click`` structs."""
    return df.select("click_id", f"{packed_column}.*").select(*CLICK_COLUMNS)


def first_deliveries(clicks: DataFrame) -> DataFrame:
    """Return the earliest loaded row for each click id. Clicks with a null id are dropped."""
    clicks_with_id = clicks.filter(F.isnotnull("click_id"))
    earliest_df = clicks_with_id.groupBy("click_id").agg(
        F.min(pack_click()).alias("first")
    )
    return unpack_clicks(earliest_df, "first")


def drop_redeliveries(events: DataFrame, *id_columns: str) -> DataFrame:
    """Deduplicate rows that differ only in ``loaded_at``, keeping the earliest.

    Rows with a null in any of the ``id_columns`` are all kept, since identical ones may be
    separate events.
    """
    has_ids = F.concat(*(F.col(name).cast("string") for name in id_columns)).isNotNull()
    grouped = events.filter(has_ids).groupBy(events.drop("loaded_at").columns)
    return events.filter(~has_ids).unionByName(
        grouped.agg(F.min("loaded_at").alias("loaded_at"))
    )
