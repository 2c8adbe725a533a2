"""Merge the impression, click, sales and spend measure groups into rows of the daily table.

The groups are unioned and aggregated instead of full outer joined. Null keys therefore match each
other, and because every input is already partitioned by the key, the merge needs no extra shuffle.
"""

from collections.abc import Iterable
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktally.functions.amounts import cast_decimals
from clicktally.layout import (
    CLICK_MEASURES,
    IMPRESSION_MEASURES,
    DAILY_KEY,
    MONEY_TYPE,
    SALES_MEASURES,
    SPEND_MEASURES,
)
from clicktally.operators.combine import union_by_name

GROUP_MEASURES = {
    "impressions": IMPRESSION_MEASURES,
    "clicks": CLICK_MEASURES,
    "sales": SALES_MEASURES,
    "spend": SPEND_MEASURES,
}


class MergeMode(Enum):
    """How measure groups with the same day, program, publisher and tool are combined into rows.

    ``ONE_ROW`` puts all groups on a single row, as required for computing ratios.

    ``SPEND_APART`` matches the published report: spend gets a separate row unless the key has both
    traffic and sales.

    ``IMPRESSION_KEYS`` matches the oldest version of the report: only keys with impressions are
    kept. Every other group gets a separate row with a null key, and identical rows are
    deduplicated, so totals are understated.
    """

    ONE_ROW = "one-row"
    SPEND_APART = "spend-apart"
    IMPRESSION_KEYS = "impression-keys"


def merge_groups(
    groups: Iterable[DataFrame], mode: MergeMode = MergeMode.ONE_ROW
) -> DataFrame:
    """Merge DataFrames with one row per key and disjoint measures, filling missing measures with 0.

    ``ONE_ROW`` accepts any subset of the four measure groups; the other modes require all of them.
    """
    merged_df = _collapse_by_key(cast_decimals(union_by_name(groups), MONEY_TYPE))
    if mode is MergeMode.SPEND_APART:
        return _split_spend_rows(merged_df)
    if mode is MergeMode.IMPRESSION_KEYS:
        return _apply_impression_keys(merged_df)
    measure_exprs = (
        f"coalesce({name}, 0) AS {name}"
        for name in merged_df.columns
        if name not in DAILY_KEY
    )
    return merged_df.selectExpr(*DAILY_KEY, *measure_exprs)


def _collapse_by_key(unioned_df: DataFrame) -> DataFrame:
    """Return one row per key with each measure's single value, or null if its group is missing."""
    agg_exprs = (
        F.expr(f"max({name}) AS {name}")
        for name in unioned_df.columns
        if name not in DAILY_KEY
    )
    return unioned_df.groupBy(*DAILY_KEY).agg(*agg_exprs)


def _has_group(group: str) -> Column:
    return F.isnotnull(GROUP_MEASURES[group][0])


def _split_rows(merged_df: DataFrame, **split_conditions: Column) -> DataFrame:
    """Move each group to a separate row where its split condition holds; the rest share one row.

    The ``row`` column holds the group name for a separate row, and ``shared`` otherwise.
    """
    row_labels = {
        group: F.when(~_has_group(group), None)
        .when(split_conditions.get(group, F.lit(False)), group)
        .otherwise("shared")
        for group in GROUP_MEASURES
    }
    measure_exprs = (
        f"if({group} = row, {name}, 0) AS {name}"
        for group, names in GROUP_MEASURES.items()
        for name in names
        if name in merged_df.columns
    )
    return (
        merged_df.withColumns(row_labels)
        .withColumn("row", F.explode(F.array_distinct(F.array(*row_labels))))
        .filter(F.isnotnull("row"))
        .selectExpr(*DAILY_KEY, "row", *measure_exprs)
    )


def _split_spend_rows(merged_df: DataFrame) -> DataFrame:
    has_traffic = _has_group("impressions") | _has_group("clicks")
    return _split_rows(merged_df, spend=~(has_traffic & _has_group("sales"))).drop(
        "row"
    )


def _apply_impression_keys(merged_df: DataFrame) -> DataFrame:
    no_impressions = ~_has_group("impressions")
    split_df = _split_rows(
        merged_df,
        clicks=no_impressions,
        sales=no_impressions,
        spend=no_impressions | ~_has_group("sales"),
    )
    masked_keys = {
        name: F.when(F.col("row") == "shared", F.col(name)) for name in DAILY_KEY
    }
    return split_df.withColumns(masked_keys).drop("row").distinct()
