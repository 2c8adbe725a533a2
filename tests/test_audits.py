"""Tests for audits whose results cannot be checked against a single reference SQL query."""

from datetime import date

from pyspark.sql import functions as F

from clicktally.analytics.publishers import daily_activity
from clicktally.audits import reconcile, reports
from clicktally.defaults import SPOT_CHECK_WINDOW, SPOT_CHECK_TOOL_ID
from clicktally.operators.dedup import first_deliveries
from clicktally.operators.labels import current_entries
from clicktally.plans.daily import build_daily_table
from clicktally.sources.scratch import materialize
from tests.builders import to_multiset

LOST_DAY = date(2018, 5, 20)


def test_preview_returns_subset_of_table_rows(spark, messy_inputs, messy_dir):
    preview_rows = to_multiset(reports.preview_table(spark, messy_dir))
    assert preview_rows.total() == 10
    assert preview_rows <= to_multiset(messy_inputs["business_models"])


def test_spot_check_replaces_views_from_previous_run(spark, messy_inputs):
    for tool_id in (SPOT_CHECK_TOOL_ID, "a"):
        reconcile.spot_check(messy_inputs, tool_id, SPOT_CHECK_WINDOW)
    assert set(
        to_multiset(spark.table(reconcile.SPOT_CHECK_SALES_VIEW).select("tool_id"))
    ) == {("a",)}
    min_click_date = (
        spark.table(reconcile.SPOT_CHECK_CLICKS_VIEW)
        .agg(F.min("click_date"))
        .first()[0]
    )
    assert min_click_date == date(2017, 4, 26)


def test_reconcile_tool_flags_only_the_missing_day(messy_inputs):
    clean_inputs = messy_inputs.replacing(
        business_models=current_entries(messy_inputs["business_models"])
    )
    daily_df = build_daily_table(clean_inputs, SPOT_CHECK_WINDOW).filter(
        F.col("cal_date") != LOST_DAY
    )
    rows = reconcile.reconcile_tool(
        clean_inputs, daily_df, SPOT_CHECK_TOOL_ID, SPOT_CHECK_WINDOW
    ).collect()
    assert len(rows) == 8 * len({(row.cal_date, row.program_id) for row in rows})
    mismatches = [row for row in rows if not row.agrees]
    assert {row.cal_date for row in mismatches} == {LOST_DAY}
    assert all(
        row.stored_value == 0 and row.difference == -row.source_value
        for row in mismatches
    )


def test_reconcile_publishers_flags_only_the_one_cent_discrepancy(messy_inputs):
    clean_inputs = messy_inputs.replacing(
        ad_clicks=materialize(first_deliveries(messy_inputs["ad_clicks"])),
        txn_lines=messy_inputs["txn_lines"].fillna({"device_type": 1}),
        business_models=current_entries(messy_inputs["business_models"]),
    )
    report_df = daily_activity(
        clean_inputs["ad_clicks"], clean_inputs["txn_lines"], clean_inputs["earnings"]
    )
    perturbed_spend_sql = (
        f"spend + IF(publisher_id = 10 AND cal_date = '{LOST_DAY}', 0.01, 0)"
    )
    comparison_df = reconcile.reconcile_publishers(
        build_daily_table(clean_inputs, SPOT_CHECK_WINDOW),
        report_df.withColumn("spend", F.expr(perturbed_spend_sql)),
        SPOT_CHECK_WINDOW,
    )
    (mismatch,) = comparison_df.filter("NOT agrees").collect()
    assert mismatch[:3] == (LOST_DAY, 10, "spend")
    assert str(mismatch.difference) == "-0.01"
