"""Enrich rows with names and business models from the lookup tables.

The publisher and business model tables grow with the network, so Spark broadcasts them only below
its size threshold. Above it, they are shuffled and the skewed partitions of large publishers are
split. Labels are added after aggregation, when a publisher has at most one row per day, program
and tool.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktally.operators.combine import broadcast_if_small, salted_join

UNCLASSIFIED = "unclassified"


def with_program_name(df: DataFrame, programs: DataFrame) -> DataFrame:
    """Add ``program_name``, which is null for unmatched programs."""
    return df.join(broadcast_if_small(programs), "program_id", "left")


def with_tool(df: DataFrame, tools: DataFrame) -> DataFrame:
    """Add ``tool_name`` and ``category_code``, which are null for unmatched tools."""
    return df.join(broadcast_if_small(tools), "tool_id", "left")


def with_tool_labels(
    df: DataFrame, tools: DataFrame, categories: DataFrame
) -> DataFrame:
    """Add the tool name, category code and category name."""
    return with_tool(df, tools).join(
        broadcast_if_small(categories), "category_code", "left"
    )


def with_publisher_labels(
    df: DataFrame, publishers: DataFrame, business_models: DataFrame
) -> DataFrame:
    """Add the publisher name and business model, which are null for unmatched publishers.

    As in the published report, a publisher with several business model entries fans out to one row
    per entry. Pass ``current_entries(business_models)`` to avoid this.
    """
    with_names = salted_join(df, publishers, "publisher_id", "left")
    return salted_join(
        with_names, business_models.drop("updated_at"), "publisher_id", "left"
    )


def current_entries(business_models: DataFrame) -> DataFrame:
    """Return each publisher's latest entry, breaking ties by the greatest labels (nulls lowest)."""
    latest = F.max(F.struct("updated_at", "business_model", "sub_business_model"))
    return (
        business_models.filter(F.isnotnull("publisher_id"))
        .groupBy("publisher_id")
        .agg(latest.alias("entry"))
        .select(
            "publisher_id",
            "entry.business_model",
            "entry.sub_business_model",
            "entry.updated_at",
        )
    )


def normalize_label(column: str, missing: str | None = UNCLASSIFIED) -> Column:
    """Trim and lowercase a manually entered label, returning ``missing`` if it is null or blank."""
    label = F.lower(F.trim(column))
    return F.when(label != "", label).otherwise(missing)
