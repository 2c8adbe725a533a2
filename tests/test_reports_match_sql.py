"""Test that each built-in report with a reference SQL query matches that query's result."""

import pytest

from clicktally.analytics import sql as analytics_sql
from clicktally.audits import sql as audit_sql
from clicktally.cli import REPORTS
from clicktally.jobs import sql as job_sql
from clicktally.plans import sql as plan_sql
from tests.comparison import assert_report_matches_sql

SQL_BY_REPORT = {
    name: getattr(module, f"{name.upper()}_SQL")
    for name in REPORTS
    for module in (plan_sql, job_sql, audit_sql, analytics_sql)
    if hasattr(module, f"{name.upper()}_SQL")
}


@pytest.mark.parametrize("name", SQL_BY_REPORT)
def test_report_matches_reference_sql(spark, name, sample_dir, messy_dir, empty_dir):
    assert_report_matches_sql(
        spark, REPORTS[name], SQL_BY_REPORT[name], [sample_dir, messy_dir, empty_dir]
    )
