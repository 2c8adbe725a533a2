"""End-to-end CLI tests covering the lifecycle of the stored tables."""

import pytest

from clicktally.cli import REPORTS, main
from clicktally.defaults import REFRESH_WINDOW
from clicktally.jobs.store import ReportTables
from clicktally.periods import Days
from clicktally.plans.sql import DAILY_FACT_SQL, daily_table_sql, spend_sql
from tests.builders import to_multiset
from tests.comparison import assert_matches_sql, assert_same_rows


@pytest.fixture
def run(spark, database):
    return lambda command: main([*command.split(), "--database", database], spark)


def test_land_install_refresh_delete_audit_export(
    spark, run, database, messy_dir, capsys
):
    run(f"land --inputs {messy_dir}")
    run(f"install --inputs {messy_dir} --run-date 2018-05-22")
    run(f"refresh --inputs {messy_dir} --landed {database} --run-date 2018-05-29")
    run("delete --days 2018-01-01..2018-05-18")
    run("audit --days 2018-05-18..2018-05-19")
    run("status")
    run(f"reconcile --inputs {messy_dir} --tool-id 11006 --days {REFRESH_WINDOW}")
    run(f"cross-check --inputs {messy_dir} --days {REFRESH_WINDOW}")
    run("export")

    tables = ReportTables.in_database(spark, database)
    assert_matches_sql(tables.extract.read(), DAILY_FACT_SQL, messy_dir)
    assert to_multiset(tables.daily.read()) == to_multiset(
        tables.daily.read(REFRESH_WINDOW)
    )
    assert [row.status for row in tables.audit.read().sort("cal_date").collect()] == [
        "empty",
        "ok",
    ]
    stdout = capsys.readouterr().out
    assert all(
        text in stdout for text in ("skew_factor", "agrees", tables.extract.location())
    )
    assert not tables.discrepancies.read().isEmpty()


def test_reports_read_stored_tables_without_input_feeds(
    spark, run, messy_dir, tmp_path
):
    run(f"rebuild --inputs {messy_dir} --days {REFRESH_WINDOW}")
    for name, options in {
        "tool_history_slice": {"tool_id": "a"},
        "weekly_shares": {},
        "weekly_by_program": {},
    }.items():
        run(f"report {name} --output {tmp_path}/{name}" + " --tool-id a" * len(options))
        from_feeds_df = REPORTS[name](spark, messy_dir, days=REFRESH_WINDOW, **options)
        assert_same_rows(
            from_feeds_df.toArrow(), spark.read.parquet(f"{tmp_path}/{name}").toArrow()
        )


def test_default_windows_are_derived_from_run_date(spark, messy_dir, tmp_path):
    command = f"report daily_fact --inputs {messy_dir} --output {tmp_path}"
    main(f"{command}/then --run-date 2018-04-22".split(), spark)
    expected_sql = daily_table_sql(Days.parse("2018-04-12..2018-04-20"))
    assert_matches_sql(spark.read.parquet(f"{tmp_path}/then"), expected_sql, messy_dir)
    main(f"{command}/today".split(), spark)
    assert spark.read.parquet(f"{tmp_path}/today").isEmpty()


def test_legacy_table_is_rebuilt_upgraded_and_backfilled(
    spark, run, database, messy_dir
):
    for command in (
        "rebuild --days 2018-04-20..2018-04-30 --traffic-days 2018-04-26..2018-04-26 --two-devices",
        "restate-month --run-date 2018-05-29 --two-devices",
        "upgrade-layout --days 2018-05-27..2018-05-27",
        "catch-up --run-dates 2018-05-22",
        f"backfill --days {REFRESH_WINDOW}",
        "summarise",
        "cluster",
        "merge-models",
    ):
        run(f"{command} --inputs {messy_dir}")

    tables = ReportTables.in_database(spark, database)
    assert_matches_sql(tables.daily.read(REFRESH_WINDOW), DAILY_FACT_SQL, messy_dir)
    before_traffic_df = tables.daily.read(Days.parse("2018-04-20..2018-04-25"))
    assert set(to_multiset(before_traffic_df.select("click_all", "gmb_other"))) == {
        (0, None)
    }
    assert tables.runs.read().count() == 5
    for table_name in ("ad_clicks_by_click", "current_business_models"):
        assert not spark.table(f"{database}.{table_name}").isEmpty()


def test_stream_processes_all_rows_in_inbox(spark, database, messy_inputs, tmp_path):
    earnings_df = messy_inputs["earnings"].filter("earning_date IS NOT NULL")
    earnings_df.write.parquet(f"{tmp_path}/earnings")
    location_args = (
        f"--inbox {tmp_path} --checkpoint {tmp_path}/progress --database {database}"
    )
    main(f"follow spend {location_args}".split(), spark)
    ingested_count = (
        spark.table(f"{database}.monthly_spend")
        .groupBy()
        .sum("earning_rows")
        .first()[0]
    )
    assert ingested_count == earnings_df.count()


def test_report_accepts_date_range_and_writes_parquet(spark, messy_dir, tmp_path):
    date_range = Days.parse("2018-04-01..2018-04-30")
    output_path = f"{tmp_path}/spend"
    main(
        f"report daily_spend --inputs {messy_dir} --days {date_range} --output {output_path}".split(),
        spark,
    )
    assert_matches_sql(
        spark.read.parquet(output_path), spend_sql(date_range), messy_dir
    )


def test_missing_input_prints_single_line_error(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        main(f"report daily_spend --inputs {tmp_path}".split(), spark)
    (line,) = capsys.readouterr().err.splitlines()
    assert "earnings.parquet" in line


@pytest.mark.parametrize(
    "command",
    [
        "",
        "report no_such_report --inputs x",
        "report tool_overlap --inputs x --tool-id 11006",
        "report daily_fact",
        "report tool_overlap --database x",
        "report tool_history_slice --database x",
        "delete --database x --days 2018-02-01..2018-01-01",
        "follow refresh --database x --inbox x --checkpoint x",
    ],
)
def test_invalid_arguments_are_rejected_before_spark_starts(command):
    with pytest.raises(SystemExit):
        main(command.split())
