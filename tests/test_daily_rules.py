"""Test the daily table and weekly summary business rules against hand-computed results."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from clicktally.layout import Layout
from clicktally.operators.attribution import AttributionRules
from clicktally.operators.merge import MergeMode
from clicktally.operators.weekly import summarise_weeks, compute_tool_shares
from clicktally.periods import Days
from clicktally.plans.daily import ReportVariant, build_daily_table
from clicktally.sources.inputs import Inputs
from clicktally.sources.schemas import SchemaMismatchError
from tests.builders import (
    to_multiset,
    make_df,
    make_records,
    retail_calendar,
    write_tables,
)

DAY = date(2024, 1, 22)
WINDOW = Days.settled(date(2024, 1, 31))

IMPRESSIONS = make_records(
    "impression_id impression_date program_id publisher_id tool_id traffic_source reason_code",
    (1, DAY, 1, 10, "A", 1, 0),
    (None, DAY, 1, 10, "A", 2, 0),
    (3, DAY, 1, 10, "A", 0, 7),
    (None, DAY, 1, 10, "C", 1, 0),
    (5, DAY, None, None, None, 4, 0),
    (6, date(2024, 1, 30), 1, 10, "A", 0, 0),
)
CLICKS = make_records(
    "click_id click_date program_id publisher_id tool_id traffic_source reason_code",
    (100, DAY, 1, 10, "A", 0, 0),
    (101, DAY, 1, 10, "B", 3, 0),
    (102, date(2023, 1, 21), 2, 20, "A", 0, 7),
    (103, date(2023, 1, 20), 1, 10, "A", 0, 0),
    (104, DAY, None, None, None, 1, 0),
)
LINES = make_records(
    "txn_id item_id program_id publisher_id click_id channel_id device_type dup_flag buyer_type "
    "gmb igmb",
    (1, 23, 1, 10, 100, 6, 1, 0, 1, 100, 40),
    (1, 23, 1, 10, 100, 6, 1, 1, 1, 100, 40),
    (12, 3, 1, 10, 102, 6, 1, 0, 3, 50, None),
    (4, 1, 1, 10, 100, 6, None, 0, 1, 7, 3),
    (5, 1, 1, 10, 103, 6, 2, 0, 2, 20, 8),
    (6, None, None, 10, 100, 6, 9, 0, 3, 5, 1),
    (7, 1, 1, None, 100, 6, 1, 0, 1, 9, 9),
    (8, 1, 1, 10, 100, 5, 1, 0, 1, 9, 9),
    txn_date=DAY,
)
EARNINGS = make_records(
    "program_id publisher_id tool_id traffic_source earning_usd",
    (1, 10, "A", 0, 2),
    (1, 10, "A", 4, 3),
    (1, 10, "A", None, 1),
    (1, 10, "B", 0, 4),
    (None, None, None, 1, Decimal("0.50")),
    earning_date=DAY,
)

EXPECTED_TOOL_A = dict(
    impr_mobile=2, impr_all=1, click_all=1, spend_mobile=3, spend_desktop=2, spend_all=6
)
EXPECTED_TOOL_A |= dict(gmb_desktop=150, igmb_desktop=80, txn_desktop=2, norb_desktop=2)
TOOL_B_CLICKS = dict(click_mobile=1, click_all=1)
TOOL_B_SPEND = dict(spend_desktop=4, spend_all=4)
UNATTRIBUTED_MEASURES = dict(gmb_mobile=20, igmb_mobile=8, txn_mobile=1, norb_mobile=1)
EXPECTED = {
    (1, 10, "A"): [EXPECTED_TOOL_A],
    (1, 10, "B"): [TOOL_B_CLICKS, TOOL_B_SPEND],
    (1, 10, None): [UNATTRIBUTED_MEASURES],
    (None, 10, "A"): [dict(gmb_other=5, igmb_other=1)],
    (-999, -999, None): [dict(impr_all=1, click_mobile=1, click_all=1)],
    (None, None, None): [dict(spend_mobile=0.5, spend_all=0.5)],
}


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    data_dir = write_tables(
        tmp_path_factory.mktemp("by-hand"),
        ad_impressions=IMPRESSIONS,
        ad_clicks=CLICKS,
        txn_lines=LINES,
        earnings=EARNINGS,
        retail_calendar=retail_calendar(date(2024, 1, 21), weeks=2),
    )
    return Inputs.from_folder(spark, data_dir)


def nonzero_measures(daily_df):
    """Return each row's non-zero measures, grouped by (program_id, publisher_id, tool_id)."""
    measure_cols = daily_df.columns[daily_df.columns.index("impr_mobile") :]
    rows_by_key = {}
    for row in daily_df.collect():
        values = {name: row[name] for name in measure_cols if row[name] != 0}
        rows_by_key.setdefault(
            (row.program_id, row.publisher_id, row.tool_id), []
        ).append(values)
    return {key: sorted(rows, key=list) for key, rows in rows_by_key.items()}


def test_default_variant_matches_expected_measures(inputs):
    assert nonzero_measures(build_daily_table(inputs, WINDOW)) == EXPECTED


def test_one_row_merge_mode_returns_one_row_per_key(inputs):
    actual = nonzero_measures(
        build_daily_table(inputs, WINDOW, ReportVariant(merge=MergeMode.ONE_ROW))
    )
    assert actual == EXPECTED | {(1, 10, "B"): [TOOL_B_CLICKS | TOOL_B_SPEND]}


def test_attributed_only_excludes_unattributed_sales(inputs):
    variant = ReportVariant(AttributionRules(attributed_only=True))
    actual = nonzero_measures(build_daily_table(inputs, WINDOW, variant))
    assert actual == {
        key: rows for key, rows in EXPECTED.items() if rows != [UNATTRIBUTED_MEASURES]
    }


def test_extending_lookback_by_one_day_includes_oldest_click(inputs):
    actual = nonzero_measures(
        build_daily_table(
            inputs, WINDOW, ReportVariant(AttributionRules(lookback_days=366))
        )
    )
    assert actual[1, 10, "A"] == [EXPECTED_TOOL_A | UNATTRIBUTED_MEASURES]


def test_legacy_variant_nulls_keys_without_impressions(inputs):
    variant = ReportVariant(merge=MergeMode.IMPRESSION_KEYS, layout=Layout.TWO_DEVICES)
    daily_df = build_daily_table(inputs, WINDOW, variant)
    actual = nonzero_measures(daily_df)
    assert len(daily_df.columns) == 33
    assert actual.keys() == {(1, 10, "A"), (-999, -999, None), (None, None, None)}
    assert actual[None, None, None] == [
        {},
        TOOL_B_CLICKS,
        UNATTRIBUTED_MEASURES,
        TOOL_B_SPEND,
        *EXPECTED[None, None, None],
    ]


def test_duplicate_click_doubles_sums_but_not_distinct_line_counts(spark, inputs):
    inputs_with_duplicate = inputs.replacing(
        ad_clicks=make_df(spark, "ad_clicks", CLICKS + CLICKS[:1])
    )
    overrides = dict(click_all=2, gmb_desktop=250, igmb_desktop=160, norb_desktop=4)
    assert nonzero_measures(build_daily_table(inputs_with_duplicate, WINDOW))[
        1, 10, "A"
    ] == [EXPECTED_TOOL_A | overrides]


def test_business_model_join_fans_out_on_duplicate_keys(spark, inputs):
    business_models_df = make_df(
        spark, "business_models", make_records("publisher_id", (10,), (10,), (None,))
    )
    actual = nonzero_measures(
        build_daily_table(inputs.replacing(business_models=business_models_df), WINDOW)
    )
    assert actual[1, 10, "A"] == [EXPECTED_TOOL_A, EXPECTED_TOOL_A]
    assert actual[None, None, None] == EXPECTED[None, None, None]


def test_max_decimal_amounts_sum_without_precision_loss(spark, inputs):
    max_amount = Decimal("9999999999999999.99")
    earnings_df = make_df(
        spark, "earnings", [EARNINGS[0] | {"earning_usd": max_amount}] * 100
    )
    actual = nonzero_measures(
        build_daily_table(inputs.replacing(earnings=earnings_df), WINDOW)
    )
    assert actual[1, 10, "A"][0]["spend_all"] == 100 * max_amount


def test_weekly_summary_drops_null_programs_and_computes_program_totals(inputs):
    summary_df = summarise_weeks(
        build_daily_table(inputs, WINDOW), inputs["retail_calendar"]
    )
    assert len(summary_df.columns) == 42
    assert set(
        to_multiset(
            summary_df.select("program_id", "tool_id", "click_all", "tot_click_all")
        )
    ) == {
        (1, "A", 1, 2),
        (1, "B", 1, 2),
        (1, None, 0, 2),
        (-999, None, 1, 1),
    }
    shares_df = (
        compute_tool_shares(summary_df)
        .filter("tool_id IS NULL")
        .select("program_id", "gmb_all_share")
    )
    assert dict(shares_df.collect()) == {1: 20 / 170, -999: None}


def test_midweek_program_rename_yields_one_row_with_latest_name(inputs):
    monday_df = build_daily_table(inputs, WINDOW).filter(
        "tool_id = 'A' AND program_id = 1"
    )
    old_df = monday_df.withColumn("program_name", F.lit("Old"))
    new_df = old_df.withColumns(
        {"cal_date": F.date_add("cal_date", 1), "program_name": F.lit("New")}
    )
    (row,) = summarise_weeks(old_df.union(new_df), inputs["retail_calendar"]).collect()
    assert (row.program_name, row.gmb_desktop, row.tot_gmb_desktop) == ("New", 300, 300)


def test_schema_mismatch_error_lists_missing_and_mistyped_columns(inputs):
    invalid_df = inputs["ad_clicks"].drop("click_ts").withColumn("tool_id", F.lit(1))
    with pytest.raises(
        SchemaMismatchError, match="ad_clicks: click_ts is missing; tool_id is int"
    ):
        build_daily_table(inputs.replacing(ad_clicks=invalid_df), WINDOW)
