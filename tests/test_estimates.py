"""Test approximate aggregations against exact results."""

from bisect import bisect_left, bisect_right
from datetime import date

import pytest
from pyspark.sql import functions as F

from clicktally.analytics import estimates, reports, sql
from tests.builders import make_df, retail_calendar
from tests.comparison import run_sql


def index_by_key(arrow_table):
    """Map the first two columns of each row to its remaining values."""
    rows = [tuple(row.values()) for row in arrow_table.to_pylist()]
    return {row[:2]: row[2:] for row in rows}


@pytest.mark.parametrize("tables", ["large_sample_dir", "messy_dir", "empty_dir"])
@pytest.mark.parametrize(
    "report, statement",
    [
        (reports.approx_weekly_lines, sql.EXACT_WEEKLY_LINES_SQL),
        (reports.approx_publisher_reach, sql.EXACT_PUBLISHER_REACH_SQL),
    ],
    ids=["lines", "reach"],
)
def test_distinct_counts_are_within_five_percent(
    spark, request, tables, report, statement
):
    data_dir = request.getfixturevalue(tables)
    approx = index_by_key(report(spark, data_dir).toArrow())
    exact = index_by_key(run_sql(statement, data_dir))
    assert approx.keys() == exact.keys()
    for key, (row_count, *distinct_counts) in exact.items():
        assert approx[key][0] == row_count
        assert approx[key][1:] == pytest.approx(distinct_counts, rel=0.05, abs=2)


def test_distinct_counts_far_above_sketch_size_are_within_five_percent(spark):
    line = dict(txn_date=date(2018, 5, 1), publisher_id=1, channel_id=6)
    lines_df = (
        make_df(spark, "txn_lines", [line, line])
        .withColumn("txn_id", F.explode(F.sequence(F.lit(1), F.lit(300_000))))
        .withColumn("item_id", F.col("txn_id") % 40_000)
    )
    calendar_df = make_df(spark, "retail_calendar", retail_calendar())
    (week,) = estimates.weekly_distinct_lines(lines_df, calendar_df).collect()
    assert (week.distinct_lines, week.distinct_items) == pytest.approx(
        (300_000, 40_000), rel=0.05
    )


@pytest.mark.parametrize("tables", ["large_sample_dir", "messy_dir"])
def test_approx_quantiles_are_observed_values_within_rank_tolerance(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    approx = index_by_key(reports.approx_sale_quantiles(spark, data_dir).toArrow())
    exact = index_by_key(run_sql(sql.EXACT_SALE_VALUES_SQL, data_dir))
    assert approx.keys() == exact.keys()
    for key, (values,) in exact.items():
        line_count, *approx_values = approx[key]
        assert line_count == len(values)
        for quantile, approx_value in zip((0.5, 0.9, 0.99), approx_values, strict=True):
            assert approx_value in values
            assert bisect_left(values, approx_value) / line_count <= quantile + 0.002
            assert bisect_right(values, approx_value) / line_count >= quantile - 0.002
