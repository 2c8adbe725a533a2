"""Entry points for running the audits on a directory of input tables.

Audits that inspect stored tables first build them in their own scratch database.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktally import defaults
from clicktally.audits import feeds, keys, reconcile, repeats, stored
from clicktally.functions.amounts import cast_decimals_to_double
from clicktally.jobs.reports import store_daily, store_report
from clicktally.operators.combine import union_by_name
from clicktally.operators.merge import merge_groups
from clicktally.periods import ALL_DATES, Days
from clicktally.plans.daily import (
    build_daily_table,
    build_measure_groups,
    union_measure_groups,
)
from clicktally.sources.inputs import Inputs, InputSource
from clicktally.sources.schemas import FEED_DATE_COLUMNS, PUBLISHER_REPORT, SCHEMAS

LARGE_FEEDS = ("ad_impressions", "ad_clicks", "earnings")


def _add_table_name(table: str, df: DataFrame, column: str = "table_name") -> DataFrame:
    return df.select(F.lit(table).alias(column), "*")


def preview_table(
    spark: SparkSession,
    data_dir: InputSource,
    table: str = "business_models",
    rows: int = 10,
) -> DataFrame:
    """Return up to ``rows`` arbitrary rows from an input table."""
    return Inputs.of(spark, data_dir)[table].limit(rows)


def column_profile(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Return the position, data type and null count of every column in every input table."""
    inputs = Inputs.of(spark, data_dir).checked()
    return union_by_name(
        _add_table_name(table, feeds.profile_columns(inputs[table]))
        for table in SCHEMAS
    )


def recent_earnings(
    spark: SparkSession,
    data_dir: InputSource,
    run_date: date = defaults.RUN_DATE,
    last_days: int = 3,
) -> DataFrame:
    """Return the latest earnings rows, including future-dated ones, as a freshness check."""
    earnings = Inputs.of(spark, data_dir)["earnings"]
    return cast_decimals_to_double(
        feeds.filter_recent_rows(earnings, "earning_date", run_date, last_days)
    )


def late_arrival_profile(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Count late-arriving rows that missed the refresh and need a backfill, per feed and day."""
    inputs = Inputs.of(spark, data_dir).checked(FEED_DATE_COLUMNS)
    return union_by_name(
        _add_table_name(feed, feeds.arrival_delays(inputs[feed], date_column), "feed")
        for feed, date_column in FEED_DATE_COLUMNS.items()
    )


def backfill_plan(
    spark: SparkSession,
    data_dir: InputSource,
    since: date = defaults.LAST_BACKFILL_DATE,
    run_date: date = defaults.RUN_DATE,
) -> DataFrame:
    """Return the date ranges to backfill for late-arriving rows loaded since the last backfill."""
    return feeds.pending_backfill_ranges(Inputs.of(spark, data_dir), since, run_date)


def late_data_impact(
    spark: SparkSession,
    data_dir: InputSource,
    run_date: date = defaults.PREVIOUS_RUN_DATE,
) -> DataFrame:
    """Measure how late-arriving rows have changed the totals of an earlier refresh."""
    inputs = Inputs.of(spark, data_dir)
    return cast_decimals_to_double(reconcile.diff_since_refresh(inputs, run_date))


def traffic_source_codes(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """List the traffic source codes in use and whether each is mobile for traffic and for spend."""
    inputs = Inputs.of(spark, data_dir).checked(LARGE_FEEDS)
    return cast_decimals_to_double(
        feeds.traffic_source_codes(*(inputs[feed] for feed in LARGE_FEEDS))
    )


def key_statistics(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Return row, distinct and null counts and the largest group size per grouping or join key."""
    inputs = Inputs.of(spark, data_dir).checked(table for table, _ in keys.REPORT_KEYS)
    return union_by_name(
        _add_table_name(table, keys.key_statistics(inputs[table], key))
        for table, key in keys.REPORT_KEYS
    )


def key_skew_report(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Compare the data skew of candidate distribution keys for each large feed."""
    inputs = Inputs.of(spark, data_dir).checked(LARGE_FEEDS)
    return union_by_name(
        _add_table_name(feed, keys.key_skew(inputs[feed], FEED_DATE_COLUMNS[feed]))
        for feed in LARGE_FEEDS
    )


def null_key_audit(
    spark: SparkSession, data_dir: InputSource, days: Days = ALL_DATES
) -> DataFrame:
    """Return merged daily rows with a null tool or publisher id, and the affected measures."""
    measures = merge_groups(build_measure_groups(Inputs.of(spark, data_dir), days))
    return cast_decimals_to_double(keys.null_key_rows(measures))


def unknown_id_audit(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Return ids with no match in the lookup tables, with a row count for each."""
    return keys.find_unmatched_ids(Inputs.of(spark, data_dir))


def tool_id_variants(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Find padded variants of known tool ids, which split a tool's totals over unlabelled rows."""
    inputs = Inputs.of(spark, data_dir).checked((*LARGE_FEEDS, "tools"))
    return union_by_name(
        _add_table_name(
            feed, keys.find_malformed_tool_ids(inputs[feed], inputs["tools"])
        )
        for feed in LARGE_FEEDS
    )


def line_key_collisions(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Find transaction lines that would collide if their ids were concatenated into one key."""
    return repeats.find_line_key_collisions(Inputs.of(spark, data_dir)["txn_lines"])


def repeated_model_audit(
    spark: SparkSession, data_dir: InputSource, days: Days = defaults.HISTORY_WINDOW
) -> DataFrame:
    """Find publishers with multiple business model entries and how they inflate the daily table."""
    inputs = Inputs.of(spark, data_dir)
    duplicates = repeats.find_duplicate_model_entries(
        inputs["business_models"], union_measure_groups(inputs, days)
    )
    return cast_decimals_to_double(duplicates)


def repeated_line_audit(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Find duplicate transaction lines and the excess GMB the duplicate flag misses."""
    lines = Inputs.of(spark, data_dir)["txn_lines"]
    return cast_decimals_to_double(repeats.find_duplicate_lines(lines))


def repeated_click_audit(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Find duplicate click ids and how much they inflate attributed sales."""
    inputs = Inputs.of(spark, data_dir)
    return cast_decimals_to_double(
        repeats.find_duplicate_clicks(inputs["ad_clicks"], inputs["txn_lines"])
    )


def spot_check_tool(
    spark: SparkSession,
    data_dir: InputSource,
    tool_id: str = defaults.SPOT_CHECK_TOOL_ID,
    days: Days = defaults.SPOT_CHECK_WINDOW,
) -> DataFrame:
    """Recompute one tool's sales from source, with desktop, mobile and all-device totals."""
    inputs = Inputs.of(spark, data_dir)
    return cast_decimals_to_double(reconcile.spot_check(inputs, tool_id, days))


def control_totals(
    spark: SparkSession, data_dir: InputSource, days: Days = defaults.HISTORY_WINDOW
) -> DataFrame:
    """Reconcile the full daily table against its sources, by month and measure."""
    inputs = Inputs.of(spark, data_dir)
    return cast_decimals_to_double(
        reconcile.reconcile_control_totals(
            inputs, build_daily_table(inputs, days), days
        )
    )


def reconcile_publisher_report(
    spark: SparkSession, data_dir: InputSource, days: Days = defaults.REFRESH_WINDOW
) -> DataFrame:
    """Reconcile the latest stored days against the external publisher report, per measure."""
    inputs = Inputs.of(spark, data_dir)
    report = inputs[PUBLISHER_REPORT]
    daily = store_daily(inputs, days).daily.read(days)
    return cast_decimals_to_double(reconcile.reconcile_publishers(daily, report, days))


def publisher_report_discrepancies(
    spark: SparkSession, data_dir: InputSource, days: Days = defaults.HISTORY_WINDOW
) -> DataFrame:
    """Return each day and publisher where stored data and the external publisher report differ."""
    inputs = Inputs.of(spark, data_dir)
    report = inputs[PUBLISHER_REPORT]
    tables = store_daily(inputs, days)
    return cast_decimals_to_double(
        stored.cross_check_publisher_report(tables, report, days)
    )


def loaded_periods(
    spark: SparkSession, data_dir: InputSource, days: Days = defaults.HISTORY_WINDOW
) -> DataFrame:
    """List the stored days and retail weeks, with the earliest date in each table."""
    return stored.loaded_periods(store_report(Inputs.of(spark, data_dir), days))


def refresh_audit(
    spark: SparkSession, data_dir: InputSource, days: Days = defaults.HISTORY_WINDOW
) -> DataFrame:
    """Return a load's completion report: row counts and totals per day, including empty days."""
    tables = store_daily(Inputs.of(spark, data_dir), days)
    return cast_decimals_to_double(stored.audit_load(tables, days))


def storage_skew_report(
    spark: SparkSession, data_dir: InputSource, days: Days = defaults.HISTORY_WINDOW
) -> DataFrame:
    """Return the total size and file size skew of the stored daily and weekly tables."""
    return stored.storage_skew(store_report(Inputs.of(spark, data_dir), days))
