"""Create and rebuild the report tables, and migrate their schema."""

from dataclasses import replace
from datetime import date

from pyspark.sql.types import StructType

from clicktally.jobs.store import ReportTables
from clicktally.jobs.summary import rebuild_summary
from clicktally.periods import MONTH_DAYS, Days
from clicktally.plans.daily import PUBLISHED_VARIANT, ReportVariant, build_daily_table
from clicktally.sources.inputs import Inputs


def _overwrite_report_tables(
    inputs: Inputs, tables: ReportTables, days: Days, variant: ReportVariant
) -> None:
    """Stage both tables before publishing either.

    The daily table is published last, so its presence implies that the weekly summary exists.
    """
    with tables.daily.replacing(
        build_daily_table(inputs.checked(), days, variant)
    ) as staged:
        rebuild_summary(replace(tables, daily=staged), inputs["retail_calendar"])


def create_tables(
    inputs: Inputs,
    tables: ReportTables,
    days: Days,
    variant: ReportVariant = PUBLISHED_VARIANT,
) -> None:
    """Create both tables for ``days``. Fail without changing either if the daily table exists."""
    tables.daily.require_absent()
    _overwrite_report_tables(inputs, tables, days, variant)
    tables.runs.record("create", days)


def install(inputs: Inputs, tables: ReportTables, run_date: date) -> None:
    """Run the initial load, creating both tables from the latest 31 settled days."""
    create_tables(inputs, tables, Days.settled(run_date, MONTH_DAYS))


def rebuild_tables(
    inputs: Inputs,
    tables: ReportTables,
    days: Days,
    variant: ReportVariant = PUBLISHED_VARIANT,
) -> None:
    """Overwrite both tables with only ``days``, replacing their existing data and schema."""
    _overwrite_report_tables(inputs, tables, days, variant)
    tables.runs.record("rebuild", days)


def rebuild_since(
    inputs: Inputs,
    tables: ReportTables,
    start: date,
    run_date: date,
    variant: ReportVariant = PUBLISHED_VARIANT,
) -> None:
    """Rebuild both tables from ``start`` through the latest settled day.

    The click lookback window is anchored at ``start``, so a sale may be attributed to a tool that
    the daily refresh would not have matched.
    """
    rebuild_tables(inputs, tables, Days.settled_since(start, run_date), variant)


def upgrade_layout(inputs: Inputs, tables: ReportTables, new_days: Days) -> None:
    """Add the other-device columns to a two-device daily table and write ``new_days``.

    Historical rows are not backfilled: their new columns are null, meaning not measured. The
    weekly summary, if it exists, is rebuilt to match.
    """
    calendar_df = inputs["retail_calendar"] if tables.weekly.exists() else None
    daily_df = build_daily_table(inputs, new_days)
    existing_columns = tables.daily.read().columns
    missing_fields = [
        field for field in daily_df.schema if field.name not in existing_columns
    ]
    if missing_fields:
        tables.daily.add_columns(StructType(missing_fields))
    tables.daily.replace_days(daily_df, new_days)
    if calendar_df is not None:
        rebuild_summary(tables, calendar_df)
    tables.runs.record("upgrade-layout", new_days)
