"""Query plan for the daily table.

Each feed is filtered by date at the scan and aggregated to one row per day, program, publisher and
tool before it is merged with the others. Dimension labels are joined last.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktally.layout import DAILY_KEY, RESERVED_COLUMNS, Layout
from clicktally.operators.attribution import (
    DEFAULT_ATTRIBUTION_RULES,
    AttributionRules,
    attribute_lines,
)
from clicktally.operators.combine import salted_join, union_by_name
from clicktally.operators.dedup import first_deliveries, drop_redeliveries
from clicktally.operators.labels import (
    current_entries,
    with_program_name,
    with_publisher_labels,
    with_tool_labels,
)
from clicktally.operators.merge import MergeMode, merge_groups
from clicktally.operators.sales import aggregate_sales_by_device
from clicktally.operators.spend import aggregate_spend_by_device
from clicktally.operators.traffic import (
    aggregate_daily_clicks,
    aggregate_daily_impressions,
)
from clicktally.periods import ALL_DATES, Days
from clicktally.sources.inputs import Inputs
from clicktally.sources.schemas import FEED_DATE_COLUMNS

DIMENSION_TABLES = (
    "programs",
    "publishers",
    "business_models",
    "tools",
    "tool_categories",
)


@dataclass(frozen=True)
class ReportVariant:
    """Options for a variant of the report. The defaults match the published daily report.

    Attributes:
        sales: Which transaction lines are included, and which clicks are eligible for attribution.
        merge: How traffic, sales and spend are merged into rows.
        layout: Which devices have sales columns.
        traffic_days: Date range for impression and click counts, if different from sales and spend.
    """

    sales: AttributionRules = DEFAULT_ATTRIBUTION_RULES
    merge: MergeMode = MergeMode.SPEND_APART
    layout: Layout = Layout.THREE_DEVICES
    traffic_days: Days | None = None


PUBLISHED_VARIANT = ReportVariant()


def deduplicate_inputs(inputs: Inputs) -> Inputs:
    """Drop redelivered events and keep only each publisher's current business model.

    Clicks are deduplicated across all dates, so the first delivery of a click id does not depend on
    the date range. Earnings are all kept: they have no id to distinguish a redelivery from a second
    payment.
    """
    clicks = inputs["ad_clicks"]
    return inputs.replacing(
        ad_impressions=drop_redeliveries(inputs["ad_impressions"], "impression_id"),
        ad_clicks=union_by_name(
            [first_deliveries(clicks), clicks.filter(F.isnull("click_id"))]
        ),
        txn_lines=drop_redeliveries(inputs["txn_lines"], "txn_id", "item_id"),
        business_models=current_entries(inputs["business_models"]),
    )


def build_measure_groups(
    inputs: Inputs,
    date_range: Days = ALL_DATES,
    variant: ReportVariant = PUBLISHED_VARIANT,
) -> list[DataFrame]:
    """Build the unmerged impression, click, sales and spend aggregates for ``date_range``."""
    inputs.checked(FEED_DATE_COLUMNS)
    traffic_range = variant.traffic_days or date_range
    lines = attribute_lines(
        inputs["txn_lines"], inputs["ad_clicks"], date_range, variant.sales
    )
    return [
        aggregate_daily_impressions(inputs["ad_impressions"], traffic_range),
        aggregate_daily_clicks(inputs["ad_clicks"], traffic_range),
        aggregate_sales_by_device(lines, variant.layout.devices),
        aggregate_spend_by_device(inputs["earnings"], date_range),
    ]


def union_measure_groups(inputs: Inputs, date_range: Days = ALL_DATES) -> DataFrame:
    """Union the unmerged groups for summing. Measures that do not apply to a group are null."""
    return union_by_name(build_measure_groups(inputs, date_range))


def _with_program_and_tool(df: DataFrame, inputs: Inputs) -> DataFrame:
    program_labelled = with_program_name(df, inputs["programs"])
    return with_tool_labels(
        program_labelled, inputs["tools"], inputs["tool_categories"]
    )


def build_daily_table(
    inputs: Inputs, date_range: Days, variant: ReportVariant = PUBLISHED_VARIANT
) -> DataFrame:
    """Build the daily table for ``date_range``, with monetary amounts exact to the cent.

    Keys are not unique: spend may be on a separate row, and the business model join can fan out.
    """
    inputs.checked((*FEED_DATE_COLUMNS, *DIMENSION_TABLES))
    return merge_and_label_groups(
        build_measure_groups(inputs, date_range, variant), inputs, variant
    )


def build_deduplicated_table(inputs: Inputs, date_range: Days) -> DataFrame:
    """Build the daily table with one row per key, after applying ``deduplicate_inputs``."""
    return build_daily_table(
        deduplicate_inputs(inputs), date_range, ReportVariant(merge=MergeMode.ONE_ROW)
    )


def merge_and_label_groups(
    groups: list[DataFrame], inputs: Inputs, variant: ReportVariant
) -> DataFrame:
    """Merge the four measure groups and join dimension labels to produce daily table rows."""
    merged = merge_groups(groups, variant.merge)
    publisher_labelled = with_publisher_labels(
        merged, inputs["publishers"], inputs["business_models"]
    )
    labelled = _with_program_and_tool(publisher_labelled, inputs)
    placeholders = dict.fromkeys(RESERVED_COLUMNS.values(), F.lit(0).cast("long"))
    return labelled.withColumns(placeholders).selectExpr(*variant.layout.daily_columns)


def build_rollup_input(inputs: Inputs, date_range: Days) -> DataFrame:
    """Build rows whose totals by day, program and tool exactly match those of the daily table.

    This lets a rollup skip building a daily table that it does not store. The groups stay unmerged,
    and measures are weighted by the publisher's number of business model entries instead of fanning
    out the rows.
    """
    inputs.checked((*FEED_DATE_COLUMNS, *DIMENSION_TABLES))
    groups = union_measure_groups(inputs, date_range)
    entry_counts = (
        inputs["business_models"]
        .groupBy("publisher_id")
        .agg(F.count("*").alias("entries"))
    )
    weighted_exprs = (
        f"nvl({name} * nvl(entries, 1), 0) AS {name}"
        for name in groups.drop(*DAILY_KEY).columns
    )
    weighted_df = salted_join(groups, entry_counts, "publisher_id", "left").selectExpr(
        *DAILY_KEY, *weighted_exprs
    )
    return _with_program_and_tool(weighted_df, inputs)
