"""Audits of the stored report tables: date coverage, totals and file sizes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktally.audits.reconcile import find_publisher_discrepancies
from clicktally.functions.amounts import (
    sum_across_devices,
    coalesce_zero,
    skew_factor,
    total,
    cast_decimals,
)
from clicktally.functions.codes import is_known
from clicktally.jobs.store import ReportTables
from clicktally.layout import HEADLINE_MEASURES, MONEY_TYPE, Layout
from clicktally.operators.combine import union_by_name
from clicktally.periods import Days
from clicktally.sources.dated import DatePartitionedTable
from clicktally.sources.schemas import (
    DECLARED_SCHEMAS,
    PUBLISHER_REPORT,
    enforce_schema,
)


def daily_totals(daily: DataFrame) -> DataFrame:
    """Return the row count and headline measure totals for each day that has rows."""
    return daily.groupBy("cal_date").agg(
        F.count("*").alias("row_count"),
        total("impr_all").alias("impr_all"),
        total("click_all").alias("click_all"),
        total(sum_across_devices("gmb", Layout.of(daily.columns).devices)).alias("gmb"),
        total("spend_all").alias("spend_all"),
    )


def load_status(daily: DataFrame, days: Days) -> DataFrame:
    """Return ``daily_totals`` and a load status for every date in ``days``.

    The status is ``empty`` if the day has no rows, ``partial`` if any headline measure is 0,
    and ``ok`` otherwise.
    """
    status = (
        F.when(F.col("row_count") == 0, "empty")
        .when(F.lit(0).isin(*map(F.col, HEADLINE_MEASURES)), "partial")
        .otherwise("ok")
    )
    return (
        days.to_frame(daily.sparkSession)
        .join(daily_totals(daily), "cal_date", "left")
        .withColumns(
            {name: coalesce_zero(name) for name in ("row_count", *HEADLINE_MEASURES)}
        )
        .withColumn("status", status)
    )


def audit_load(tables: ReportTables, days: Days) -> DataFrame:
    """Write the load status for ``days`` to the audit table and return the stored rows."""
    tables.audit.replace_days(load_status(tables.daily.read(days), days), days)
    return tables.audit.read(days)


def cross_check_publisher_report(
    tables: ReportTables, publisher_report: DataFrame, days: Days
) -> DataFrame:
    """Store and return discrepancies between the daily table and the external publisher report.

    Existing discrepancies for ``days`` are overwritten. Report rows without a date or a known
    publisher cannot be compared, and replace the contents of the quarantine table.
    """
    report = enforce_schema(
        publisher_report,
        DECLARED_SCHEMAS[PUBLISHER_REPORT],
        PUBLISHER_REPORT,
        allow_extra=True,
    )
    has_valid_key = F.isnotnull("cal_date") & is_known("publisher_id")
    tables.report_quarantine.replace(report.filter(~has_valid_key.eqNullSafe(True)))
    discrepancies = find_publisher_discrepancies(tables.daily.read(days), report, days)
    tables.discrepancies.replace_days(cast_decimals(discrepancies, MONEY_TYPE), days)
    return tables.discrepancies.read(days)


def _report_tables_by_name(tables: ReportTables) -> dict[str, DatePartitionedTable]:
    return {"daily": tables.daily, "weekly": tables.weekly}


def loaded_periods(tables: ReportTables) -> DataFrame:
    """List the stored days and retail weeks, with row counts and each table's earliest date."""
    dates = union_by_name(
        table.read().select(
            F.lit(report).alias("report"), F.col(table.date_column).alias("period_date")
        )
        for report, table in _report_tables_by_name(tables).items()
    )
    return (
        dates.groupBy("report", "period_date")
        .agg(F.count("*").alias("row_count"))
        .withColumn(
            "earliest_date", F.min("period_date").over(Window.partitionBy("report"))
        )
    )


def storage_skew(tables: ReportTables) -> DataFrame:
    """Return the total size and file size skew of the daily and weekly tables."""
    return union_by_name(
        table.files().agg(
            F.lit(report).alias("report"),
            total("row_count").alias("row_count"),
            F.count("*").alias("file_count"),
            (total("file_size") / 2**20).alias("size_mib"),
            skew_factor("file_size").alias("skew_factor"),
        )
        for report, table in _report_tables_by_name(tables).items()
    )
