"""Check reports, audits and analytics against hand-computed values on a small synthetic dataset."""

from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from clicktally.analytics import reports as analytics
from clicktally.analytics.stored import scorecard
from clicktally.audits import reports as audits
from clicktally.audits import stored
from clicktally.functions.amounts import cast_decimals_to_double
from clicktally.jobs.reports import store_report
from clicktally.periods import Days
from clicktally.plans import reports as plans
from clicktally.sources.inputs import Inputs
from tests.builders import (
    to_multiset,
    make_df,
    make_records,
    retail_calendar,
    write_tables,
)

# Two Mondays and their week-ending Saturdays.
OLD, DAY = date(2018, 4, 16), date(2018, 5, 21)
OLD_WEEK = date(2018, 4, 21)
WEEK = date(2018, 5, 26)
APRIL, MAY = date(2018, 4, 1), date(2018, 5, 1)
COMMON_FIELDS = dict(program_id=1, loaded_at=datetime(2018, 5, 21, 12))

INPUT_TABLES = dict(
    ad_impressions=make_records(
        "impression_id publisher_id tool_id traffic_source reason_code",
        (1, 10, "7", 1, 0),
        (2, 10, "7", 0, 0),
        (3, 10, "07", 0, 5),
        impression_date=DAY,
        **COMMON_FIELDS,
    ),
    ad_clicks=make_records(
        "click_id click_date publisher_id tool_id traffic_source reason_code",
        (1, DAY, 10, "7", 1, 0),
        (2, OLD, 10, "8", 0, 0),
        (3, DAY, 11, "7", 9, 4),
        **COMMON_FIELDS,
    ),
    txn_lines=make_records(
        "txn_id publisher_id click_id device_type dup_flag buyer_type "
        "gmb igmb incr_factor client_id",
        (1, 10, 1, 1, 0, 1, 100, 50, Decimal("0.5"), 1),
        (1, 11, 1, 2, 1, 2, 100, 10, Decimal("0.25"), 2),
        (2, 10, 1, None, 0, 1, 7, 1, None, 1),
        (3, 10, 2, 2, 0, 0, 20, 4, 1, None),
        (4, 10, None, 1, 0, 3, 30, 0, 1, 1),
        (5, 11, 99, 9, 0, 0, 43, 0, 1, 2),
        item_id=1,
        txn_date=DAY,
        channel_id=6,
        global_client_id=1,
        **COMMON_FIELDS,
    ),
    earnings=make_records(
        "earning_date publisher_id tool_id traffic_source earning_usd",
        (DAY, 10, "7", 0, 4),
        (DAY, 10, "7", None, 1),
        (DAY, 10, "7", 9, 3),
        (date(2018, 5, 26), 12, None, 0, 2),
        (date(2018, 5, 30), None, "7", 0, 5),
        **COMMON_FIELDS,
    ),
    programs=make_records("program_id program_name", (1, "One")),
    publishers=make_records("publisher_id publisher_name", (10, "Ten"), (11, "Eleven")),
    business_models=make_records(
        "publisher_id business_model updated_at",
        (10, " Blog ", None),
        (11, "Coupons", datetime(2018, 5, 22)),
    ),
    tools=make_records(
        "tool_id tool_name category_code", ("7", "Banner", 1), ("8", "Link", 2)
    ),
    tool_categories=make_records("category_code category_name", (1, "Display")),
    retail_calendar=retail_calendar(),
)

# Maps each report to the columns to compare and the full set of expected rows.
EXPECTED_BY_REPORT = {
    # Transaction 1 appears under two publishers but counts once. Transaction 2 has no device.
    plans.all_device_totals: (
        "tool_id gmb_all igmb_all txn_all norb_all gmb_no_device txn_no_device",
        [
            ("7", 107, 61, 2, 3, 7, 1),
            ("8", 20, 4, 1, 0, 0, 0),
            (None, 73, 0, 2, 0, 0, 0),
        ],
    ),
    plans.incremental_buyers: (
        "publisher_id tool_id norb inorb",
        [(10, "7", 2, 0.5), (11, "7", 1, 0.25), (10, "8", 0, 0)]
        + [(10, None, 0, 0), (11, None, 0, 0)],
    ),
    plans.same_client_sales: (
        "publisher_id tool_id gmb_desktop gmb_mobile",
        [(10, "7", 100, 0), (10, None, 30, 0)],
    ),
    plans.spend_by_device_label: (
        "publisher_id device spend",
        [
            (10, "Desktop", 5),
            (10, "Mobile", 3),
            (12, "Desktop", 2),
            (None, "Desktop", 5),
        ],
    ),
    plans.weekly_by_program: (
        "week_end_date click_all impr_all gmb_desktop gmb_other txn_mobile spend_desktop",
        [(OLD_WEEK, 1, 0, 0, 0, 0, 0), (WEEK, 1, 2, 130, 43, 2, 6)],
    ),
    audits.recent_earnings: ("earning_date earning_usd", [(date(2018, 5, 30), 5)]),
    audits.null_key_audit: (
        "publisher_id missing gmb spend_all",
        [
            (10, "tool", 30, 0),
            (11, "tool", 43, 0),
            (12, "tool", 0, 2),
            (None, "publisher", 0, 5),
        ],
    ),
    audits.key_statistics: (
        "table_name row_count distinct_keys null_key_rows largest_group",
        [
            ("ad_impressions", 3, 2, 0, 2),
            ("txn_lines", 6, 2, 0, 4),
            ("earnings", 5, 3, 2, 3),
        ]
        + [
            ("ad_clicks", 3, 3, 0, 1),
            ("ad_clicks", 3, 3, 0, 1),
            ("business_models", 2, 2, 0, 1),
        ],
    ),
    audits.key_skew_report: (
        "table_name group_count max_rows skew_factor",
        [("ad_impressions", 1, 3, 0), *[("ad_impressions", 2, 2, 25)] * 2]
        + [("ad_clicks", 3, 1, 0), *[("ad_clicks", 2, 2, 25)] * 2]
        + [("earnings", 3, 3, 400 / 9)] * 3,
    ),
    audits.unknown_id_audit: (
        "table_name id_value row_count",
        [("ad_impressions", "07", 1), ("earnings", "12", 1), ("tools", "2", 1)],
    ),
    audits.tool_id_variants: ("tool_id listed_tool_id row_count", [("07", "7", 1)]),
    audits.traffic_source_codes: (
        "traffic_source click_rows spend mobile_for_traffic mobile_for_spend",
        [(0, 1, 11, 0, 0), (1, 1, 0, 1, 1), (9, 1, 3, 0, 1), (None, 0, 1, 0, 0)],
    ),
    audits.repeated_line_audit: (
        "txn_id row_count original_rows publisher_count counted_gmb excess_gmb",
        [(1, 2, 1, 2, 100, 0)],
    ),
    audits.backfill_plan: ("first_day last_day missed_rows", [(OLD, OLD, 1)]),
    analytics.attribution_coverage: (
        "outcome line_count gmb line_share",
        [
            ("attributed", 3, 127, 0.6),
            ("no_click_id", 1, 30, 0.2),
            ("unknown_click", 1, 43, 0.2),
        ],
    ),
    analytics.lookback_sensitivity: (
        "tool_id lookback_days gmb kept_share",
        [("7", days, 107, 1) for days in (1, 7, 30, 90, 365)]
        + [
            ("8", 1, 0, 0),
            ("8", 7, 0, 0),
            ("8", 30, 0, 0),
            ("8", 90, 20, 1),
            ("8", 365, 20, 1),
        ],
    ),
    analytics.click_to_sale_lag: (
        "tool_id line_count median_lag",
        [("7", 2, 0), ("8", 1, 35)],
    ),
    # Publisher 10's unattributed GMB of 30 is allocated to its only tool with clicks that week.
    # Publisher 11 has no eligible tool.
    analytics.allocate_unattributed_sales: (
        "week_end_date tool_id direct_gmb allocated_gmb",
        [
            (OLD_WEEK, "8", 0, 0),
            (WEEK, "7", 100, 130),
            (WEEK, "8", 20, 20),
            (WEEK, None, 73, 43),
        ]
        + [(date(2018, 6, 2), "7", 0, 0)],
    ),
    analytics.tool_funnel_weekly: (
        "tool_name click_rate conversion_rate cost_per_click return_on_spend",
        [
            ("Banner", 0.5, 2, 8, 7.5),
            ("Banner", None, None, None, 0),
            (None, None, None, None, 0),
        ]
        + [("Link", None, 0, 0, None), ("Link", None, None, None, None)],
    ),
    analytics.category_rollup: (
        "month_start level gmb",
        [(APRIL, level, 0) for level in ("tool", "category", "program", "total")]
        + [
            (MAY, "tool", 100),
            (MAY, "tool", 20),
            (MAY, "tool", 73),
            (MAY, "category", 100),
        ]
        + [(MAY, "category", 93), (MAY, "program", 193), (MAY, "total", 193)],
    ),
    analytics.tool_overlap: ("tool_a tool_b publishers_a overlap", [("7", "8", 1, 1)]),
    analytics.top_publishers: (
        "position publisher_name gmb gmb_share",
        [(1, "Ten", 157, 0.785), (2, "Eleven", 43, 0.215)],
    ),
    analytics.publisher_concentration: (
        "publisher_id cumulative_share",
        [(10, 0.785), (11, 1)],
    ),
    analytics.publisher_cohorts: (
        "cohort_month months_since click_count retention",
        [(APRIL, 0, 1, 1), (APRIL, 1, 1, 1)],
    ),
    analytics.publisher_daily_trend: (
        "publisher_id click_count_28d click_count_ytd gmb_ytd spend_28d",
        [(10, 1, 1, 0, 0), (10, 1, 2, 157, 8), (11, 0, 0, 43, 0), (12, 0, 0, 0, 2)],
    ),
    analytics.linked_publisher_groups: ("publisher_id group_id", [(10, 10), (11, 10)]),
    analytics.sales_by_model_in_force: (
        "business_model line_count gmb",
        [("blog", 4, 157), ("unclassified", 1, 43)],
    ),
    analytics.business_model_returns: (
        "business_model gmb return_on_spend cost_per_norb",
        [
            ("blog", 157, 55 / 8, 4),
            ("coupons", 43, None, 0),
            ("unclassified", 0, 0, None),
        ],
    ),
    analytics.spend_without_activity: (
        "week_end_date publisher_id spend",
        [(WEEK, 12, 2)],
    ),
    # Least-squares fit to the points (8, 55), (0, 10) and (2, 0).
    analytics.spend_response_fit: ("slope intercept", [(335 / 52, 5 / 26)]),
}


def count_rounded_rows(rows):
    return Counter(
        tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in rows
    )


def values(df, columns):
    return count_rounded_rows(
        cast_decimals_to_double(df).select(columns.split()).collect()
    )


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    return Inputs.from_folder(
        spark, write_tables(tmp_path_factory.mktemp("worked"), **INPUT_TABLES)
    )


@pytest.fixture(scope="module")
def tables(inputs):
    return store_report(inputs, Days(APRIL, WEEK))


@pytest.mark.parametrize(
    "report", EXPECTED_BY_REPORT, ids=lambda report: report.__name__
)
def test_report_matches_hand_computed_values(spark, inputs, report):
    columns, expected = EXPECTED_BY_REPORT[report]
    assert values(report(spark, inputs), columns) == count_rounded_rows(expected)


def test_column_profile_counts_nulls(spark, inputs):
    profile_df = audits.column_profile(spark, inputs).filter("table_name = 'earnings'")
    assert values(
        profile_df.filter("null_count > 0"), "column_name position data_type row_count"
    ) == {
        ("publisher_id", 3, "bigint", 5): 1,
        ("tool_id", 4, "string", 5): 1,
        ("traffic_source", 5, "int", 5): 1,
    }


def test_control_totals_differ_only_by_sale_with_null_device(spark, inputs):
    mismatches_df = audits.control_totals(spark, inputs).filter("difference <> 0")
    assert values(mismatches_df, "measure source_total difference") == {
        ("gmb", 200, -7): 1,
        ("igmb", 65, -1): 1,
    }


def test_click_anomalies_use_trailing_four_week_baseline(spark, inputs):
    daily_counts = enumerate([1, 3] * 14 + [9, 2])
    rows = [
        dict(click_date=OLD + timedelta(offset), reason_code=0)
        for offset, n in daily_counts
        for _ in range(n)
    ]
    anomalies_df = analytics.daily_click_anomalies(
        spark, inputs.replacing(ad_clicks=make_df(spark, "ad_clicks", rows))
    )
    assert values(
        anomalies_df, "program_id baseline_mean z_score"
    ) == count_rounded_rows([(-999, 2, 7 / (28 / 27) ** 0.5)])


def test_audits_report_loaded_periods_and_daily_load_status(tables):
    periods = values(
        stored.loaded_periods(tables), "report period_date row_count earliest_date"
    )
    assert set(periods) == {
        *[("daily", OLD, 1, OLD), ("daily", DAY, 5, OLD), ("daily", WEEK, 1, OLD)],
        *[("weekly", OLD_WEEK, 1, OLD_WEEK), ("weekly", WEEK, 3, OLD_WEEK)],
    }
    status_counts = values(stored.audit_load(tables, Days(DAY, WEEK)), "status gmb")
    assert status_counts == {("ok", 193): 1, ("empty", 0): 4, ("partial", 0): 1}


def test_scorecard_reports_monthly_tool_totals_and_shares(tables, inputs):
    scorecard_df = scorecard(
        tables, inputs["retail_calendar"], "7", run_date=date(2018, 5, 23)
    )
    columns = (
        "program_name day_count impr_all gmb spend_all click_all_share gmb_all_share"
    )
    assert values(scorecard_df, columns) == count_rounded_rows(
        [("One", 1, 2, 100, 8, 1, 100 / 150)]
    )
    assert scorecard(
        tables, inputs["retail_calendar"], "7", date(2018, 5, 22)
    ).isEmpty()


def test_cross_check_aggregates_report_rows_and_overwrites_previous_results(
    spark, tables
):
    def run_cross_check(*report_rows):
        records = make_records(
            "cal_date publisher_id click_count gmb spend", *report_rows
        )
        discrepancies_df = stored.cross_check_publisher_report(
            tables, make_df(spark, "publisher_daily_report", records), Days(DAY, DAY)
        )
        return values(
            discrepancies_df,
            "publisher_id status click_difference gmb_difference spend_difference",
        )

    matching_rows = [(DAY, 10, 2, 100, 8), (DAY, 10, -1, 50, None)]
    invalid_rows = [(None, 10, 1, 1, 1), (DAY, None, 1, 1, 1), (DAY, -999, 1, 1, 1)]
    assert run_cross_check(*matching_rows, (DAY, 11, 0, Decimal("43.01"), 0)) == {
        (11, "differs", 0, -0.01, 0): 1
    }
    assert run_cross_check(
        *matching_rows, *invalid_rows, (DAY, 13, 2, 0, 0), (DAY, 14, 0, 0, 0)
    ) == {
        (11, "stored_only", 0, 43, 0): 1,
        (13, "report_only", -2, 0, 0): 1,
    }
    assert to_multiset(tables.report_quarantine.read()) == Counter(invalid_rows)


def test_redelivered_events_do_not_inflate_deduplicated_table(spark, inputs):
    later_load = {"loaded_at": datetime(2018, 5, 23)}
    impression, click, line = (
        INPUT_TABLES[feed][0] for feed in ("ad_impressions", "ad_clicks", "txn_lines")
    )
    # Click 50 first appears long before the window, so the record inside the window is the duplicate.
    cross_window_clicks = [
        click | dict(click_id=50, click_date=date(2016, 1, 5)),
        click | later_load | dict(click_id=50),
    ]
    extra_rows = {
        "ad_impressions": [
            impression | later_load,
            *[impression | {"impression_id": None}] * 2,
        ],
        "ad_clicks": [click | later_load | {"tool_id": "6"}, *cross_window_clicks],
        "txn_lines": [line, line | later_load],
        "business_models": INPUT_TABLES["business_models"],
    }
    dfs_with_duplicates = {
        name: make_df(spark, name, INPUT_TABLES[name] + rows)
        for name, rows in extra_rows.items()
    }
    daily_df = plans.daily_fact_deduplicated(
        spark, inputs.replacing(**dfs_with_duplicates)
    )
    publisher_df = daily_df.filter("publisher_id = 10 AND tool_id IN ('6', '7')")
    assert values(
        publisher_df, "tool_id impr_all impr_mobile click_all gmb_desktop"
    ) == {("7", 2, 3, 1, 100): 1}
