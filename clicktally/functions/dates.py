"""Date expressions shared by the reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(date_column: str) -> Column:
    """Truncate a date to the first day of its month, aliased as ``month_start``."""
    return F.trunc(date_column, "month").alias("month_start")


def to_calendar_date(timestamp_column: str) -> Column:
    """Cast a ``TIMESTAMP_NTZ`` column to a date, independent of the session time zone."""
    return F.col(timestamp_column).cast("date")
