"""End-to-end job runners that read a directory of input tables and write to a scratch database.

Each run gets its own database, so a job's output can be previewed without modifying live tables.
Results are read back from the written tables.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from clicktally import defaults
from clicktally.analytics import stored
from clicktally.functions.amounts import cast_decimals_to_double
from clicktally.jobs import clustering, landing, rebuild
from clicktally.jobs.store import ReportTables
from clicktally.layout import Layout
from clicktally.operators.attribution import AttributionRules
from clicktally.operators.merge import MergeMode
from clicktally.periods import Days
from clicktally.plans.daily import PUBLISHED_VARIANT, ReportVariant, build_daily_table
from clicktally.sources.inputs import Inputs, InputSource
from clicktally.sources.scratch import create_scratch_database


def store_daily(
    inputs: Inputs, days: Days, edition: ReportVariant = PUBLISHED_VARIANT
) -> ReportTables:
    """Write the daily table for ``days`` to a scratch database and return its report tables."""
    daily_df = build_daily_table(inputs, days, edition)
    tables = ReportTables.scratch(inputs.spark)
    tables.daily.create(daily_df)
    return tables


def store_report(
    inputs: Inputs, days: Days, edition: ReportVariant = PUBLISHED_VARIANT
) -> ReportTables:
    """Write the daily table and weekly summary for ``days`` to scratch tables and return them."""
    tables = ReportTables.scratch(inputs.spark)
    rebuild.rebuild_tables(inputs, tables, days, edition)
    return tables


def create_month_tables(
    spark: SparkSession, data_dir: InputSource, run_date: date = defaults.RUN_DATE
) -> DataFrame:
    """Run the initial load for the latest 31 settled days and return the weekly summary."""
    inputs = Inputs.of(spark, data_dir).checked()
    tables = ReportTables.scratch(spark)
    rebuild.install(inputs, tables, run_date)
    return cast_decimals_to_double(tables.weekly.read())


def rebuild_history(
    spark: SparkSession,
    data_dir: InputSource,
    start: date = defaults.REPORTING_START,
    run_date: date = defaults.RUN_DATE,
    edition: ReportVariant = PUBLISHED_VARIANT,
) -> DataFrame:
    """Rebuild the daily and weekly tables from ``start`` and return the daily table."""
    inputs = Inputs.of(spark, data_dir).checked()
    tables = ReportTables.scratch(spark)
    rebuild.rebuild_since(inputs, tables, start, run_date, edition)
    return cast_decimals_to_double(tables.daily.read())


def rebuild_year_attributed(
    spark: SparkSession, data_dir: InputSource, run_date: date = defaults.RUN_DATE
) -> DataFrame:
    """Rebuild the year-to-date daily table, counting only sales attributed to a tool."""
    year_start = Days.settled(run_date).last.replace(month=1, day=1)
    edition = ReportVariant(sales=AttributionRules(attributed_only=True))
    return rebuild_history(spark, data_dir, year_start, run_date, edition)


def rebuild_split_windows(
    spark: SparkSession,
    data_dir: InputSource,
    traffic_days: Days = defaults.REFRESH_WINDOW,
    sales_days: Days = defaults.LONG_SALES_WINDOW,
) -> DataFrame:
    """Rebuild the daily table with a short traffic window and a longer one for other measures."""
    inputs = Inputs.of(spark, data_dir)
    tables = store_report(inputs, sales_days, ReportVariant(traffic_days=traffic_days))
    return cast_decimals_to_double(tables.daily.read())


def create_legacy_one_sided(
    spark: SparkSession,
    data_dir: InputSource,
    days: Days = defaults.LEGACY_WINDOW,
    layout: Layout = Layout.THREE_DEVICES,
) -> DataFrame:
    """Build the legacy variant of the daily table, which takes its keys from impressions only."""
    inputs = Inputs.of(spark, data_dir).checked()
    tables = ReportTables.scratch(spark)
    rebuild.create_tables(
        inputs,
        tables,
        days,
        ReportVariant(merge=MergeMode.IMPRESSION_KEYS, layout=layout),
    )
    return cast_decimals_to_double(tables.daily.read())


def weekly_summary(
    spark: SparkSession,
    data_dir: InputSource,
    days: Days = defaults.HISTORY_WINDOW,
    edition: ReportVariant = PUBLISHED_VARIANT,
) -> DataFrame:
    """Aggregate the stored daily table by retail week and tool, with program totals on each row."""
    tables = store_report(Inputs.of(spark, data_dir), days, edition)
    return cast_decimals_to_double(tables.weekly.read())


def weekly_summary_two_devices(
    spark: SparkSession, data_dir: InputSource, days: Days = defaults.HISTORY_WINDOW
) -> DataFrame:
    """Return the weekly summary in the legacy 34-column layout, for unmigrated dashboards."""
    return weekly_summary(
        spark, data_dir, days, ReportVariant(layout=Layout.TWO_DEVICES)
    )


def tool_history_slice(
    spark: SparkSession,
    data_dir: InputSource,
    tool_id: str = defaults.SPOT_CHECK_TOOL_ID,
    days: Days = defaults.HISTORY_WINDOW,
) -> DataFrame:
    """Write the daily table for ``days`` and return the rows for ``tool_id``."""
    tables = store_daily(Inputs.of(spark, data_dir), days)
    return cast_decimals_to_double(stored.tool_history(tables, tool_id, days))


def tool_scorecard(
    spark: SparkSession,
    data_dir: InputSource,
    tool_id: str = defaults.SPOT_CHECK_TOOL_ID,
    start: date = defaults.REPORTING_START,
    run_date: date = defaults.RUN_DATE,
) -> DataFrame:
    """Write both tables and return a tool's metrics and program shares for the latest month."""
    inputs = Inputs.of(spark, data_dir)
    tables = store_report(inputs, Days.settled_since(start, run_date))
    return cast_decimals_to_double(
        stored.scorecard(tables, inputs["retail_calendar"], tool_id, run_date)
    )


def export_dashboard_extract(
    spark: SparkSession, data_dir: InputSource, days: Days = defaults.HISTORY_WINDOW
) -> DataFrame:
    """Export the stored daily table to the dashboard's CSV extract and read it back."""
    tables = store_daily(Inputs.of(spark, data_dir), days)
    tables.extract.replace(tables.daily.read())
    return cast_decimals_to_double(tables.extract.read())


def land_event_feeds(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Ingest the four raw feeds and return stored and quarantined row counts per feed and day."""
    inputs = Inputs.of(spark, data_dir)
    landed_feeds = landing.land_feeds(inputs, create_scratch_database(spark))
    return landing.count_landed_rows(landed_feeds)


def clustered_attribution(
    spark: SparkSession, data_dir: InputSource, days: Days = defaults.HISTORY_WINDOW
) -> DataFrame:
    """Return attributed sales per tool, from clicks and transaction lines bucketed by click id."""
    feeds = clustering.write_bucketed_feeds(
        Inputs.of(spark, data_dir), create_scratch_database(spark)
    )
    return cast_decimals_to_double(clustering.sales_by_tool(feeds, days))
