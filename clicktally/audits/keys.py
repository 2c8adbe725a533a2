"""Data quality checks on the report's grouping and join keys. Null is treated as a key value."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktally.functions.amounts import (
    sum_across_devices,
    coalesce_zero,
    skew_factor,
    total,
)
from clicktally.layout import DAILY_KEY
from clicktally.operators.combine import union_by_name
from clicktally.sources.inputs import Inputs

REPORT_KEYS = (
    ("ad_impressions", ("impression_date", "program_id", "publisher_id", "tool_id")),
    ("ad_clicks", ("click_date", "program_id", "publisher_id", "tool_id")),
    ("ad_clicks", ("click_id",)),
    ("txn_lines", ("txn_date", "program_id", "publisher_id")),
    ("earnings", ("program_id", "publisher_id", "tool_id")),
    ("business_models", ("publisher_id",)),
)

# The lookup table for each ID column, and the foreign key columns of each table.
LOOKUP_TABLES = {
    "program_id": "programs",
    "publisher_id": "publishers",
    "tool_id": "tools",
    "category_code": "tool_categories",
}
FOREIGN_KEY_COLUMNS = {
    "ad_impressions": ("program_id", "publisher_id", "tool_id"),
    "ad_clicks": ("program_id", "publisher_id", "tool_id"),
    "txn_lines": ("program_id", "publisher_id"),
    "earnings": ("program_id", "publisher_id", "tool_id"),
    "tools": ("category_code",),
}


def key_statistics(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return one row with the row count, key cardinality, null-key count and largest group size."""
    has_null = reduce(or_, map(F.isnull, key_cols))
    return (
        df.groupBy(*key_cols)
        .count()
        .agg(
            F.lit(",".join(key_cols)).alias("key_name"),
            total("count").alias("row_count"),
            F.count("*").alias("distinct_keys"),
            total("count", has_null).alias("null_key_rows"),
            coalesce_zero(F.max("count")).alias("largest_group"),
        )
    )


def key_skew(events: DataFrame, date_column: str) -> DataFrame:
    """Measure a feed's data skew for three candidate distribution keys, using a single scan.

    ``skew_factor`` is 0 when all groups are the same size and approaches 100 as one dominates.
    """
    full_key = [date_column, "program_id", "publisher_id", "tool_id"]
    key_name = (
        F.when(F.grouping("program_id") == 0, "full")
        .when(F.grouping("publisher_id") == 0, "publisher")
        .otherwise("day_tool")
    )
    group_sizes = (
        events.groupBy(*full_key)
        .count()
        .groupingSets([["publisher_id"], [date_column, "tool_id"], full_key], *full_key)
        .agg(key_name.alias("key_name"), F.sum("count").alias("size"))
    )
    return group_sizes.groupBy("key_name").agg(
        F.sum("size").alias("row_count"),
        F.count("*").alias("group_count"),
        F.avg("size").alias("mean_rows"),
        F.max("size").alias("max_rows"),
        skew_factor("size").alias("skew_factor"),
    )


def null_key_rows(measures: DataFrame) -> DataFrame:
    """Return the merged daily rows with a null tool or publisher ID, with their main measures."""
    tool_is_null = F.isnull("tool_id")
    publisher_is_null = F.isnull("publisher_id")
    missing_key = (
        F.when(tool_is_null & publisher_is_null, "both")
        .when(tool_is_null, "tool")
        .otherwise("publisher")
    )
    return measures.filter(tool_is_null | publisher_is_null).select(
        *DAILY_KEY,
        missing_key.alias("missing"),
        "impr_all",
        "click_all",
        sum_across_devices("gmb").alias("gmb"),
        "spend_all",
    )


def _id_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows per non-null value of each column, using a single scan."""
    column_name = F.coalesce(*(F.when(F.isnotnull(name), name) for name in columns))
    id_value = F.coalesce(*(F.col(name).cast("string") for name in columns))
    return (
        df.groupingSets([[name] for name in columns], *columns)
        .agg(F.count("*").alias("row_count"))
        .select(
            column_name.alias("column_name"), id_value.alias("id_value"), "row_count"
        )
        .filter(F.isnotnull("id_value"))
    )


def find_unmatched_ids(inputs: Inputs) -> DataFrame:
    """Find foreign keys missing from their lookup table; the report shows these without a label."""
    inputs.checked((*FOREIGN_KEY_COLUMNS, *LOOKUP_TABLES.values()))
    referenced_ids = union_by_name(
        _id_counts(inputs[table], columns).withColumn("table_name", F.lit(table))
        for table, columns in FOREIGN_KEY_COLUMNS.items()
    )
    lookup_ids = union_by_name(
        inputs[table].select(
            F.lit(column).alias("column_name"),
            F.col(column).cast("string").alias("id_value"),
        )
        for column, table in LOOKUP_TABLES.items()
    )
    return referenced_ids.join(lookup_ids, ["column_name", "id_value"], "anti").select(
        "table_name", "column_name", "id_value", "row_count"
    )


def find_malformed_tool_ids(events: DataFrame, tools: DataFrame) -> DataFrame:
    """Find a feed's tool IDs that match ``tools`` only after trimming spaces and leading zeros."""
    normalized_id = F.ltrim(F.trim("tool_id"), F.lit("0")).alias("bare")
    lookup_ids = tools.groupBy(normalized_id).agg(
        F.min("tool_id").alias("listed_tool_id")
    )
    return (
        events.groupBy("tool_id")
        .agg(F.count("*").alias("row_count"), normalized_id)
        .join(tools, "tool_id", "anti")
        .join(lookup_ids, "bare")
        .select("tool_id", "listed_tool_id", "row_count")
    )
