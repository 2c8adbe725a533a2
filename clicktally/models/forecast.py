"""Forecasting each program's daily valid clicks.

A program's day is its own level times a shape that all programs share: a weekday pattern on an
exponential trend. Pooling the shape keeps small programs from chasing their own noise. Promotion
days and outages are recognised and not learned from.
"""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktally.functions.amounts import coalesce_zero, total
from clicktally.operators.traffic import aggregate_daily_program_clicks
from clicktally.periods import Days
from clicktally.sources.scratch import materialize

SEASONALITY_WEEKS = 12
LEVEL_HALF_LIFE_DAYS = 14

# An ordinary day is within this factor of its week's typical day, allowing for the weekday.
OUTLIER_FACTOR = 1.75

# The trend is trusted up to this much growth or decline per day.
MAX_DAILY_GROWTH = 0.03


def fit_network_profile(
    totals: np.ndarray, horizon: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit whole weeks of daily network totals.

    Returns the shape of those days and of ``horizon`` more, and which given days were ordinary.
    """
    weeks = np.log1p(totals).reshape(-1, 7)
    active = weeks[weeks.any(axis=1)] if weeks.any() else weeks
    weekday = np.median(active - active.mean(axis=1, keepdims=True), axis=0)
    typical = np.median(weeks - weekday, axis=1, keepdims=True) + weekday
    ordinary = (np.abs(weeks - typical) <= np.log(OUTLIER_FACTOR)).ravel() & (
        totals > 0
    )

    day = np.arange(len(totals) + horizon)
    design = np.column_stack([day - len(totals), np.eye(7)[day % 7]])
    seen = design[: len(totals)][ordinary]
    if len(seen) < 2 * design.shape[1] or not seen[:, 1:].any(axis=0).all():
        return np.ones(len(day)), np.ones(len(totals), dtype=bool)
    effects = np.linalg.lstsq(seen, np.log(totals[ordinary]), rcond=None)[0]
    effects[0] = np.clip(effects[0], -MAX_DAILY_GROWTH, MAX_DAILY_GROWTH)
    return np.exp(design @ effects), ordinary


def _lookup_by_day(values: np.ndarray, first: date) -> Column:
    """The value for the row's ``cal_date``, counting from ``first``; null beyond ``values``."""
    return F.get(F.lit(values), F.datediff("cal_date", F.lit(first)))


def forecast_clicks(
    clicks: DataFrame, days: Days, weeks: int = SEASONALITY_WEEKS
) -> DataFrame:
    """Forecast ``days`` from the clicks before them, beside the clicks that each day then had.

    The model learns from the last ``weeks`` weeks, over which one exponential trend has to hold.
    Only their network totals leave the cluster; levels are fitted in it.
    """
    ahead = len(days.dates())
    recent = Days(days.first - timedelta(weeks=weeks), days.first - timedelta(1))
    counts = materialize(aggregate_daily_program_clicks(clicks, Days(last=days.last)))

    network = (
        counts.filter(recent.covers("cal_date")).groupBy("cal_date").sum("click_count")
    )
    totals = dict(network.collect())
    shape, ordinary = fit_network_profile(
        np.array([totals.get(day, 0) for day in recent.dates()]), ahead
    )
    weights = ordinary * 0.5 ** (np.arange(len(ordinary))[::-1] / LEVEL_HALF_LIFE_DAYS)
    weights /= weights @ shape[:-ahead]

    levels = (
        counts.filter(F.col("cal_date") < F.lit(days.first))
        .groupBy("program_id")
        .agg(
            total(F.col("click_count") * _lookup_by_day(weights, recent.first)).alias(
                "level"
            )
        )
    )
    return (
        levels.withColumn(
            "cal_date", F.explode(F.sequence(F.lit(days.first), F.lit(days.last)))
        )
        .join(counts, ["program_id", "cal_date"], "left")
        .select(
            "program_id",
            "cal_date",
            coalesce_zero("click_count").alias("actual_clicks"),
            (F.col("level") * _lookup_by_day(shape[-ahead:], days.first)).alias(
                "forecast_clicks"
            ),
        )
    )
