"""Date ranges that define what a job reads, computes and overwrites."""

from __future__ import annotations

from calendar import monthrange
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SETTLING_DAYS = 2
REFRESH_DAYS = 9
MONTH_DAYS = 31
# Number of days between a date and the last refresh that restates it.
OPEN_WINDOW_DAYS = SETTLING_DAYS + REFRESH_DAYS - 1


def _shift_date(day: date | None, offset_days: int) -> date | None:
    """Shift ``day`` by ``offset_days``, clamping to ``date.min`` and ``date.max``."""
    return day and date.fromordinal(
        min(max(day.toordinal() + offset_days, 1), date.max.toordinal())
    )


@dataclass(frozen=True)
class Days:
    """An inclusive date range from ``first`` to ``last``. ``None`` leaves that end unbounded."""

    first: date | None = None
    last: date | None = None

    def __post_init__(self) -> None:
        if self.first and self.last and self.first > self.last:
            raise ValueError(f"the range {self} ends before it starts")

    def __str__(self) -> str:
        return f"{self.first or ''}..{self.last or ''}"

    def __contains__(self, day: date | None) -> bool:
        return day is not None and (self.first or day) <= day <= (self.last or day)

    @classmethod
    def parse(cls, text: str) -> Days:
        """Parse a bounded range such as ``2018-04-11..2018-04-20``."""
        first, last = text.split("..")
        return cls(date.fromisoformat(first), date.fromisoformat(last))

    @classmethod
    def settled(cls, run_date: date, num_days: int = REFRESH_DAYS) -> Days:
        """Return the latest ``num_days`` days past the late-arrival period as of ``run_date``."""
        last = run_date - timedelta(SETTLING_DAYS)
        return cls(last - timedelta(num_days - 1), last)

    @classmethod
    def settled_since(cls, first: date, run_date: date) -> Days:
        """Return the range from ``first`` to the latest settled date as of ``run_date``."""
        return cls(first, run_date - timedelta(SETTLING_DAYS))

    @classmethod
    def spanning(cls, df: DataFrame, column: str) -> Days | None:
        """Return the min-to-max range of a date column, or ``None`` if it has no non-null dates."""
        first, last = df.agg(F.min(column), F.max(column)).first()
        return first and cls(first, last)

    def widened(self, before: int = 0, after: int = 0) -> Days:
        """Return a copy that starts ``before`` days earlier and ends ``after`` days later."""
        return Days(_shift_date(self.first, -before), _shift_date(self.last, after))

    def whole_months(self) -> Days:
        """Return the smallest range of whole calendar months that contains this one."""
        first, last = self.first, self.last
        return Days(
            first and first.replace(day=1),
            last and last.replace(day=monthrange(last.year, last.month)[1]),
        )

    def dates(self) -> list[date]:
        """List the dates of a bounded range in ascending order."""
        if self.first is None or self.last is None:
            raise ValueError(f"the range {self} has an open end")
        return [
            self.first + timedelta(n) for n in range((self.last - self.first).days + 1)
        ]

    def covers(self, column: str) -> Column:
        """Return a predicate that checks if a date column is in range. Null dates never match."""
        date_col = F.col(column)
        in_range = date_col.isNotNull()
        if self.first:
            in_range &= date_col >= F.lit(self.first)
        if self.last:
            in_range &= date_col <= F.lit(self.last)
        return in_range

    def enforced_on(self, column: str) -> Column:
        """Return the date column with a check that fails the query on a null or out-of-range date."""
        range_error = F.raise_error(
            F.lit(f"refusing a row whose {column} is outside {self}")
        )
        return F.when(self.covers(column), F.col(column)).otherwise(range_error)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Build a date spine, one ``cal_date`` row per day, for reports that include empty days."""
        offsets = spark.range(0, len(self.dates()), numPartitions=1)
        return offsets.select(
            F.date_add(F.lit(self.first), F.col("id").cast("int")).alias("cal_date")
        )


ALL_DATES = Days()
