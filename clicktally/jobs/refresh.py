"""Recompute date ranges of the daily table to pick up late-arriving events.

The run date is always passed in rather than read from the clock, so a run that crosses midnight
overwrites the same dates it computed. Dates outside a job's range are left unchanged, even if stale.
"""

from collections.abc import Iterable
from datetime import date

from clicktally.jobs.store import ReportTables
from clicktally.jobs.summary import rebuild_summary, restate_weeks
from clicktally.layout import Layout
from clicktally.periods import MONTH_DAYS, Days
from clicktally.plans.daily import PUBLISHED_VARIANT, ReportVariant, build_daily_table
from clicktally.sources.inputs import Inputs

REFRESH = "refresh"
TWO_DEVICE_EDITION = ReportVariant(layout=Layout.TWO_DEVICES)


def refresh_daily(
    inputs: Inputs,
    tables: ReportTables,
    run_date: date,
    variant: ReportVariant = PUBLISHED_VARIANT,
) -> None:
    """Run the scheduled refresh: recompute the latest nine settled days, then record the run."""
    days = Days.settled(run_date)
    tables.daily.replace_days(build_daily_table(inputs, days, variant), days)
    tables.runs.record(REFRESH, days, run_date)


def refresh_daily_and_weekly(
    inputs: Inputs,
    tables: ReportTables,
    run_date: date,
    variant: ReportVariant = PUBLISHED_VARIANT,
) -> None:
    """Recompute the latest nine settled days and the summary weeks that contain them.

    The weeks depend only on the run date, so a rerun recovers from a failure between the writes.
    """
    days = Days.settled(run_date)
    tables.daily.replace_days(build_daily_table(inputs.checked(), days, variant), days)
    restate_weeks(tables, inputs["retail_calendar"], days)
    tables.runs.record(REFRESH, days, run_date)


def catch_up(
    inputs: Inputs,
    tables: ReportTables,
    run_dates: Iterable[date],
    variant: ReportVariant = PUBLISHED_VARIANT,
) -> list[date]:
    """Run the scheduled refreshes not yet recorded as complete and return their run dates.

    Each refresh reads only events loaded before its run date and skips dates that a completed job
    has written from newer data. The result is the same as if every refresh had run on schedule.
    """
    pending_run_dates = sorted(set(run_dates) - tables.runs.run_dates(REFRESH))
    for run_date in pending_run_dates:
        window, newer_ranges = Days.settled(run_date), tables.runs.written_since(
            run_date
        )
        dates = [
            day
            for day in window.dates()
            if not any(day in days for days in newer_ranges)
        ]
        daily_df = build_daily_table(inputs.loaded_before(run_date), window, variant)
        tables.daily.replace_dates(daily_df, dates)
        tables.runs.record(REFRESH, window, run_date)
    return pending_run_dates


def restate_month(
    inputs: Inputs,
    tables: ReportTables,
    run_date: date,
    variant: ReportVariant = TWO_DEVICE_EDITION,
) -> None:
    """Recompute the latest 31 settled days and rebuild the summary.

    All rows from the first recomputed date onward are replaced, so any later dates that were
    loaded before they had settled are deleted.
    """
    days = Days.settled(run_date, MONTH_DAYS)
    tables.daily.replace_tail(build_daily_table(inputs.checked(), days, variant))
    rebuild_summary(tables, inputs["retail_calendar"])
    tables.runs.record("restate-month", days, run_date)


def backfill(
    inputs: Inputs,
    tables: ReportTables,
    days: Days,
    variant: ReportVariant = PUBLISHED_VARIANT,
) -> None:
    """Recompute past dates whose events missed the refresh window, and rebuild the summary."""
    tables.daily.replace_days(build_daily_table(inputs.checked(), days, variant), days)
    rebuild_summary(tables, inputs["retail_calendar"])
    tables.runs.record("backfill", days)
