"""Aggregate sales measures over attributed lines, each of which represents ``copies`` rows.

The duplicate flag excludes a line from ``gmb`` only. ``igmb``, ``txn`` and ``norb`` ignore it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktally.functions.amounts import total
from clicktally.functions.codes import is_norb, is_non_duplicate, sale_device
from clicktally.layout import DEVICES, DAILY_KEY, SALES_METRICS

TOOL_DAY_KEY = ("cal_date", "program_id", "tool_id")


def sales_value_aggregates() -> list[Column]:
    """Return the aggregate expressions for ``gmb`` and ``igmb``."""
    copies = F.col("copies")
    return [
        total(F.col("gmb") * copies, is_non_duplicate()).alias("gmb"),
        total(F.col("igmb") * copies).alias("igmb"),
    ]


def _aggregate_sales_by_segment(
    attributed_lines: DataFrame,
    keys: Sequence[str],
    segment: Column,
    reported_segments: Sequence[str],
) -> DataFrame:
    """Return one row per key, with the four sales measures for each of ``reported_segments``.

    Pre-aggregating by transaction and item turns the distinct counts into plain sums. That spreads
    hot keys across partitions and avoids expanding every row once per distinct count.
    """
    txn_items = (
        attributed_lines.withColumns(
            {"cal_date": F.col("txn_date"), "segment": segment}
        )
        .groupBy(*keys, "segment", "txn_id", "item_id")
        .agg(*sales_value_aggregates(), total("copies", is_norb()).alias("norb"))
        .withColumn(
            "txn", (F.isnotnull("txn_id") & F.isnotnull("item_id")).cast("long")
        )
    )
    return txn_items.groupBy(*keys).agg(
        *(
            F.expr(f"sum(if(segment = '{name}', {metric}, 0)) AS {metric}_{name}")
            for name in reported_segments
            for metric in SALES_METRICS
        )
    )


def aggregate_sales_by_device(
    attributed_lines: DataFrame, devices: Sequence[str] = DEVICES
) -> DataFrame:
    """Aggregate each device's sales by day, program, publisher and tool.

    A line that matches none of the ``devices`` adds to no measure, but its key still gets a row.
    """
    return _aggregate_sales_by_segment(
        attributed_lines, DAILY_KEY, sale_device(), devices
    )


def aggregate_sales_by_tool(
    attributed_lines: DataFrame, segments: Sequence[str]
) -> DataFrame:
    """Aggregate sales by day, program and tool, counting a purchase line once across publishers.

    ``segments`` may include the three devices, ``no_device`` and ``all``.
    """
    device = F.coalesce(sale_device(), F.lit("no_device"))
    if "all" not in segments:
        return _aggregate_sales_by_segment(
            attributed_lines, TOOL_DAY_KEY, device, segments
        )
    line_segments = F.when(
        device.isin(*segments), F.array(device, F.lit("all"))
    ).otherwise(F.lit(["all"]))
    return _aggregate_sales_by_segment(
        attributed_lines, TOOL_DAY_KEY, F.explode(line_segments), segments
    )


def aggregate_weighted_buyers(attributed_lines: DataFrame) -> DataFrame:
    """Count new or reactivated buyers across all devices, both raw and weighted by incrementality."""
    return (
        attributed_lines.withColumnRenamed("txn_date", "cal_date")
        .groupBy(*DAILY_KEY)
        .agg(
            total("copies", is_norb()).alias("norb"),
            total(F.col("incr_factor") * F.col("copies"), is_norb()).alias("inorb"),
        )
    )
