"""Deduplicate the manually maintained business model list to one current entry per publisher."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktally.operators.labels import current_entries
from clicktally.sources.schemas import SCHEMAS, enforce_schema
from clicktally.sources.tables import Table


def upsert_business_models(entries_df: DataFrame, database: str) -> Table:
    """Upsert a batch of entries into the current business models table and return that table.

    An entry replaces the stored one only if it takes precedence, so the upsert is idempotent and
    independent of batch order. Entries with a null publisher id are deduplicated and quarantined.
    """
    entries_df = enforce_schema(
        entries_df, SCHEMAS["business_models"], "business_models"
    )
    target = Table(entries_df.sparkSession, f"{database}.current_business_models")
    quarantine = Table(
        entries_df.sparkSession, f"{database}.business_models_quarantine"
    )
    quarantine.merge(
        entries_df.filter(F.isnull("publisher_id")), lambda df: df.distinct()
    )
    target.merge(entries_df, current_entries)
    return target
