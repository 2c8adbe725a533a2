"""Default parameters for the built-in reports.

The defaults are pinned to a fixed run date, so calls that rely on them are reproducible.
``shift_to_run_date`` shifts them to another run date; the CLI uses it to default to today.
"""

from datetime import date

from clicktally.periods import Days

RUN_DATE = date(2018, 5, 29)
PREVIOUS_RUN_DATE = date(2018, 5, 22)
REPORTING_START = date(2016, 1, 1)

REFRESH_WINDOW = Days.settled(RUN_DATE)
HISTORY_WINDOW = Days.settled_since(REPORTING_START, RUN_DATE)
LONG_SALES_WINDOW = Days.settled_since(date(2018, 4, 21), RUN_DATE)
LEGACY_WINDOW = Days(date(2018, 3, 16), RUN_DATE)

LAST_BACKFILL_DATE = date(2018, 5, 1)

SPOT_CHECK_TOOL_ID = "11006"
SPOT_CHECK_WINDOW = Days.settled_since(date(2018, 4, 26), RUN_DATE)

SCORING_START = date(2018, 1, 1)
FORECAST_DAYS = Days.settled(RUN_DATE, 14)


def shift_to_run_date[Value](run_date: date, default: Value) -> Value:
    """Shift a default date or date range to ``run_date``. ``REPORTING_START`` stays fixed."""
    if isinstance(default, Days):
        return Days(
            shift_to_run_date(run_date, default.first),
            shift_to_run_date(run_date, default.last),
        )
    if isinstance(default, date) and default != REPORTING_START:
        return default + (run_date - RUN_DATE)
    return default
