"""Attribute purchase lines to the tool of the referring click.

A line counts once per stored row of its click, including invalid clicks and those dated after the
sale. Duplicate clicks are aggregated to a count before the join, so the cost of a click id that is
hot on both sides is linear in its rows rather than quadratic.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktally.functions.codes import (
    AFFILIATE_CHANNEL,
    in_channel,
    is_known,
    is_non_duplicate,
)
from clicktally.operators.combine import salted_join
from clicktally.periods import ALL_DATES, Days

LOOKBACK_DAYS = 365

LINE_COLUMNS = (
    "txn_id",
    "item_id",
    "txn_date",
    "program_id",
    "publisher_id",
    "click_id",
    "device_type",
    "dup_flag",
    "buyer_type",
    "gmb",
    "igmb",
)


@dataclass(frozen=True)
class AttributionRules:
    """Rules for which purchase lines are reported and which clicks are eligible for attribution.

    Attributes:
        channel: Marketing channel to report.
        lookback_days: Length of the click lookback window before the first reported day.
        same_client_only: Exclude purchases made on a site other than the buyer's own.
        attributed_only: Exclude sales that cannot be attributed to a tool.
    """

    channel: int = AFFILIATE_CHANNEL
    lookback_days: int = LOOKBACK_DAYS
    same_client_only: bool = False
    attributed_only: bool = False


DEFAULT_ATTRIBUTION_RULES = AttributionRules()


def filter_affiliate_lines(
    lines: DataFrame, rules: AttributionRules = DEFAULT_ATTRIBUTION_RULES
) -> DataFrame:
    """Return the lines in the reported channel that are credited to a known publisher."""
    lines = lines.filter(in_channel(rules.channel) & is_known("publisher_id"))
    if rules.same_client_only:
        return lines.filter(F.col("client_id") == F.col("global_client_id"))
    return lines


def filter_original_sales(lines: DataFrame) -> DataFrame:
    """Return the dated, non-duplicate affiliate lines, which count towards sales value."""
    return filter_affiliate_lines(lines).filter(
        is_non_duplicate() & ALL_DATES.covers("txn_date")
    )


def filter_lookback_clicks(
    clicks: DataFrame, days: Days, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return the clicks eligible for sales in ``days``, looking back from the first day."""
    is_eligible = days.widened(before=lookback_days).covers("click_date") & F.isnotnull(
        "click_id"
    )
    return clicks.filter(is_eligible)


def count_click_duplicates(
    clicks: DataFrame, carry: Sequence[str] = ("tool_id",)
) -> DataFrame:
    """Count the rows for each combination of click id and ``carry`` columns, as ``copies``."""
    return clicks.groupBy("click_id", *carry).agg(F.count("*").alias("copies"))


def filter_referenced_clicks(clicks: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the click rows whose id appears in ``lines``.

    Few clicks convert. Filtering out the rest first means that the large click history is shuffled
    at most once and never aggregated.
    """
    referenced_ids = lines.select("click_id").filter(F.isnotnull("click_id")).distinct()
    return salted_join(clicks, referenced_ids, "click_id", "semi")


def join_clicks(
    lines: DataFrame,
    clicks: DataFrame,
    carry: Sequence[str] = ("tool_id",),
    condition: Column | None = None,
) -> DataFrame:
    """Left join lines to clicks, adding the ``carry`` columns and the duplicate count ``copies``.

    A line with no matching click, or none that satisfies ``condition``, is kept with nulls and
    ``copies`` set to 1. Pre-aggregating the clicks collapses hot ids before the shuffle. When there
    are far fewer lines than clicks, Spark drops unmatched clicks at the scan using a runtime Bloom
    filter on the lines' click ids.
    """
    joined_df = salted_join(
        lines, count_click_duplicates(clicks, carry), "click_id", "left", condition
    )
    return joined_df.fillna({"copies": 1})


def attribute_lines(
    lines: DataFrame,
    clicks: DataFrame,
    days: Days,
    rules: AttributionRules = DEFAULT_ATTRIBUTION_RULES,
    keep: Sequence[str] = LINE_COLUMNS,
    carry: Sequence[str] = ("tool_id",),
) -> DataFrame:
    """Select the ``keep`` columns of the reported lines in ``days`` and join eligible clicks."""
    reported_lines = (
        filter_affiliate_lines(lines, rules)
        .filter(days.covers("txn_date"))
        .select(*keep)
    )
    joined_df = join_clicks(
        reported_lines, filter_lookback_clicks(clicks, days, rules.lookback_days), carry
    )
    return (
        joined_df.filter(F.isnotnull("tool_id")) if rules.attributed_only else joined_df
    )


def filter_converted_clicks(clicks: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the click rows referenced by an affiliate-channel line, regardless of publisher."""
    return filter_referenced_clicks(clicks, lines.filter(in_channel()))
