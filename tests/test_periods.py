"""Test Days construction, arithmetic and validation."""

from datetime import date

import pytest

from clicktally.periods import ALL_DATES, Days


def test_settled_window_ends_two_days_before_run_date():
    assert Days.settled(date(2018, 5, 29)) == Days.parse("2018-05-19..2018-05-27")
    assert Days.settled(date(2018, 5, 29), 31) == Days.parse("2018-04-27..2018-05-27")


def test_widened_counts_days_not_years_and_preserves_open_bounds():
    assert Days(first=date(2016, 3, 1)).widened(365, 365) == Days(
        first=date(2015, 3, 2)
    )


def test_widened_clamps_to_min_and_max_dates():
    assert Days(date.min, date.max).widened(365, 365) == Days(date.min, date.max)


def test_whole_months_handles_leap_years():
    date_range = Days.parse("2016-01-31..2016-02-01")
    assert date_range.whole_months() == Days.parse("2016-01-01..2016-02-29")


def test_contains_includes_both_bounds_and_excludes_none():
    date_range = Days.parse("2018-01-01..2018-01-02")
    assert [day in date_range for day in date_range.widened(1, 1).dates()] == [
        False,
        True,
        True,
        False,
    ]
    assert date.min in ALL_DATES
    assert None not in ALL_DATES


def test_parse_rejects_end_before_start():
    with pytest.raises(ValueError, match="ends before it starts"):
        Days.parse("2018-01-02..2018-01-01")


def test_dates_raises_for_open_ended_range():
    with pytest.raises(ValueError, match="open end"):
        ALL_DATES.dates()
