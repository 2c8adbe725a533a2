"""Test the spend refresh and JDBC reads against an in-memory Derby database in the driver JVM."""

import json
from datetime import date
from uuid import uuid4

import pytest

from clicktally.cli import main
from clicktally.defaults import REFRESH_WINDOW, RUN_DATE
from clicktally.plans.daily import build_daily_table
from clicktally.plans.sql import DAILY_FACT_SQL, spend_sql
from clicktally.sources.database import JdbcDatabase
from clicktally.sources.inputs import Inputs
from clicktally.sources.schemas import FEED_DATE_COLUMNS, SCHEMAS
from tests.comparison import assert_matches_sql

# Dummy credentials for testing only.
LOGIN = {"user": "app", "password": "not-a-real-password"}


@pytest.fixture
def url():
    return f"jdbc:derby:memory:{uuid4().hex};create=true"


@pytest.fixture
def warehouse(spark, url, messy_inputs):
    java_system = spark._jvm.java.lang.System
    java_system.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    warehouse = JdbcDatabase(spark, url, LOGIN)
    warehouse.write(messy_inputs["earnings"], "earnings")
    return warehouse


def test_refresh_spend_reads_connection_config_from_file(
    spark, url, warehouse, messy_dir, tmp_path
):
    config_path = tmp_path / "connection.json"
    config_path.write_text(json.dumps({"url": url, **LOGIN}))
    main(
        f"refresh-spend --connection {config_path} --run-date {RUN_DATE}".split(), spark
    )
    assert_matches_sql(
        warehouse.read("daily_spend"), spend_sql(REFRESH_WINDOW), messy_dir
    )


def test_daily_table_builds_from_jdbc_inputs(warehouse, messy_inputs, messy_dir):
    for name in SCHEMAS.keys() - {"earnings"}:
        warehouse.write(messy_inputs[name], name)
    inputs = Inputs.from_database(warehouse, {"earnings": REFRESH_WINDOW})
    partition_counts = {
        feed: inputs[feed].rdd.getNumPartitions() for feed in FEED_DATE_COLUMNS
    }
    assert partition_counts == dict.fromkeys(FEED_DATE_COLUMNS, 16) | {"earnings": 9}
    assert inputs["earnings"].count() == messy_inputs["earnings"].count()
    assert_matches_sql(
        build_daily_table(inputs, REFRESH_WINDOW), DAILY_FACT_SQL, messy_dir
    )


def test_read_days_pushes_down_date_filter_and_hides_password(warehouse, capsys):
    warehouse.read_days("earnings", "earning_date", REFRESH_WINDOW).explain("formatted")
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(earning_date,2018-05-19)" in plan
    assert "numPartitions=9" in plan
    assert LOGIN["password"] not in plan + repr(warehouse)
