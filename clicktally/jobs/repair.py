"""Automatically backfill dates whose rows arrived too late for the daily refresh."""

from datetime import date

from pyspark.sql import functions as F

from clicktally.audits.feeds import pending_backfill_ranges
from clicktally.jobs.store import ReportTables
from clicktally.jobs.summary import rebuild_summary
from clicktally.periods import Days
from clicktally.plans.rolling import simulate_backfills
from clicktally.sources.inputs import Inputs

REPAIR = "repair"


def record_last_repair(tables: ReportTables, day: date) -> None:
    """Set the repair watermark, marking all rows loaded before ``day`` as in the daily table."""
    table = tables.last_repair
    table.replace(
        table.spark.range(1, numPartitions=1).select(F.lit(day).alias("repaired_until"))
    )


def backfill_late_arrivals(
    inputs: Inputs, tables: ReportTables, run_date: date
) -> list[Days]:
    """Backfill dates with late-arriving rows since the last repair and return their date ranges.

    Reads only events loaded before ``run_date``. Each range gets its own lookback window, as in a
    manual backfill. The watermark advances only after both tables are written, so an interrupted
    run can be retried. Initialize the watermark with ``record_last_repair``.
    """
    inputs.checked()
    tables.last_repair.recover()
    watermark = tables.last_repair.read().first().repaired_until
    if run_date <= watermark:
        return []
    # Safe to collect: there is at most one range for every two calendar days.
    range_rows = pending_backfill_ranges(inputs, watermark, run_date).collect()
    ranges = [Days(first, last) for first, last, _ in sorted(range_rows)]
    if ranges:
        dates = [day for date_range in ranges for day in date_range.dates()]
        tables.daily.replace_dates(
            simulate_backfills(inputs.loaded_before(run_date), ranges), dates
        )
        rebuild_summary(tables, inputs["retail_calendar"])
        if run_date not in tables.runs.run_dates(REPAIR):
            tables.runs.record(REPAIR, ranges, run_date)
    record_last_repair(tables, run_date)
    return ranges
