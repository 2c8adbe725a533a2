"""Output tables of the report jobs and the log of completed runs."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from clicktally.layout import Layout
from clicktally.periods import Days
from clicktally.sources.dated import DatePartitionedTable, PartitionGranularity
from clicktally.sources.extract import CsvExtract
from clicktally.sources.scratch import create_scratch_database
from clicktally.sources.tables import Table


class RunLog(Table):
    """Log of successful runs, used for monitoring and for resuming scheduled jobs."""

    def record(
        self, job: str, days: Days | list[Days], run_date: date | None = None
    ) -> None:
        """Log a successful run of ``job``, appending one row per date range written."""
        range_structs = (
            F.struct(
                F.lit(date_range.first).cast("date").alias("first_day"),
                F.lit(date_range.last).cast("date").alias("last_day"),
            )
            for date_range in ([days] if isinstance(days, Days) else days)
        )
        entries_df = self.spark.range(1, numPartitions=1).select(
            F.lit(job).alias("job"),
            F.lit(run_date).cast("date").alias("run_date"),
            F.inline(F.array(*range_structs)),
            F.current_timestamp().alias("finished_at"),
        )
        self.append(entries_df)

    def written_since(self, day: date) -> list[Days]:
        """Return the date ranges written by any run with an as-of date on or after ``day``.

        The as-of date is the run date. A job without one read the events available when it ran,
        so its completion date is used instead.
        """
        if not self.exists():
            return []
        as_of = F.coalesce("run_date", F.to_date("finished_at"))
        ranges_df = (
            self.read()
            .filter(as_of >= F.lit(day))
            .select("first_day", "last_day")
            .distinct()
        )
        return [Days(*bounds) for bounds in ranges_df.collect()]

    def run_dates(self, job: str) -> set[date]:
        """Return the run dates for which ``job`` has completed."""
        if not self.exists():
            return set()
        entries_df = self.read().filter((F.col("job") == job) & F.isnotnull("run_date"))
        return {
            run_date
            for (run_date,) in entries_df.select("run_date").distinct().collect()
        }


@dataclass(frozen=True)
class ReportTables:
    """The daily fact table, its derived and audit tables, and the run log."""

    daily: DatePartitionedTable
    weekly: DatePartitionedTable
    audit: DatePartitionedTable
    extract: CsvExtract
    runs: RunLog
    last_repair: Table
    label_changes: Table
    discrepancies: DatePartitionedTable
    report_quarantine: Table

    @classmethod
    def in_database(
        cls,
        spark: SparkSession,
        database: str,
        granularity: PartitionGranularity = PartitionGranularity.DAY,
    ) -> ReportTables:
        """Return the report tables under their standard names in an existing catalog database.

        ``granularity`` applies to the daily table only. The other partitioned tables are much
        smaller and are always partitioned by month.
        """
        layout = Layout.THREE_DEVICES
        return cls(
            daily=DatePartitionedTable(
                spark,
                f"{database}.daily_fact",
                "cal_date",
                granularity,
                column_order=layout.daily_columns,
                sort_by=("tool_id",),
            ),
            weekly=DatePartitionedTable(
                spark,
                f"{database}.weekly_summary",
                "week_end_date",
                PartitionGranularity.MONTH,
                column_order=layout.weekly_columns,
            ),
            audit=DatePartitionedTable(
                spark,
                f"{database}.load_audit",
                "cal_date",
                PartitionGranularity.MONTH,
                column_order=("cal_date",),
            ),
            extract=CsvExtract(spark, f"{database}.dashboard_extract"),
            runs=RunLog(spark, f"{database}.finished_runs"),
            last_repair=Table(spark, f"{database}.last_repair"),
            label_changes=Table(spark, f"{database}.label_changes"),
            discrepancies=DatePartitionedTable(
                spark,
                f"{database}.publisher_discrepancies",
                "cal_date",
                PartitionGranularity.MONTH,
                ("cal_date",),
            ),
            report_quarantine=Table(spark, f"{database}.publisher_report_quarantine"),
        )

    @classmethod
    def scratch(
        cls,
        spark: SparkSession,
        granularity: PartitionGranularity = PartitionGranularity.DAY,
    ) -> ReportTables:
        """Return the report tables in a new scratch database."""
        return cls.in_database(spark, create_scratch_database(spark), granularity)
