"""Full and incremental refresh of the weekly summary from the stored daily table."""

from pyspark.sql import DataFrame

from clicktally.jobs.store import ReportTables
from clicktally.operators.weekly import summarise_weeks
from clicktally.periods import Days


def rebuild_summary(tables: ReportTables, calendar_df: DataFrame) -> None:
    """Overwrite the weekly summary from the full daily table, using the daily table's layout."""
    tables.weekly.replace(summarise_weeks(tables.daily.read(), calendar_df))


def restate_weeks(
    tables: ReportTables, calendar_df: DataFrame, changed_days: Days
) -> None:
    """Recompute only the retail weeks overlapping ``changed_days``, using all their stored days."""
    if not tables.weekly.exists():
        rebuild_summary(tables, calendar_df)
        return
    affected_weeks = Days.spanning(
        calendar_df.filter(changed_days.covers("cal_date")), "week_end_date"
    )
    if affected_weeks is None:
        return
    affected_calendar_df = calendar_df.filter(affected_weeks.covers("week_end_date"))
    daily_df = tables.daily.read(Days.spanning(affected_calendar_df, "cal_date"))
    tables.weekly.replace_days(
        summarise_weeks(daily_df, affected_calendar_df), affected_weeks
    )
