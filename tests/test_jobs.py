"""Test the jobs that maintain the stored tables, using daily partitions as in a large deployment."""

from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from clicktally.audits.sql import BACKFILL_PLAN_SQL
from clicktally.audits.stored import storage_skew
from clicktally.defaults import (
    HISTORY_WINDOW,
    LAST_BACKFILL_DATE,
    REFRESH_WINDOW,
    RUN_DATE,
)
from clicktally.jobs import (
    business_models,
    clustering,
    landing,
    rebuild,
    refresh,
    relabel,
    repair,
)
from clicktally.jobs.sql import CLUSTERED_ATTRIBUTION_SQL
from clicktally.jobs.store import ReportTables
from clicktally.operators.weekly import summarise_weeks
from clicktally.periods import Days
from clicktally.plans.daily import DIMENSION_TABLES, build_daily_table
from clicktally.plans.sql import (
    CURRENT_BUSINESS_MODELS_SQL,
    DAILY_FACT_SQL,
    TWO_DEVICES,
    daily_table_sql,
    loaded_before,
)
from clicktally.sources.clustered import ClickBucketedTable
from clicktally.sources.inputs import Inputs
from clicktally.sources.schemas import SchemaMismatchError
from clicktally.sources.tables import Table, TableExistsError
from tests.builders import to_multiset, make_df, make_records
from tests.comparison import assert_matches_sql, run_sql

LAST_LOAD_DATE = date(2018, 5, 22)
LOADED_DAYS = Days(date(2018, 4, 1), RUN_DATE)
LAST_MONTH = Days.settled(RUN_DATE, 31)


class SimulatedCrash(Exception):
    """Raised to simulate the process being killed."""


def stop(*arguments):
    raise SimulatedCrash


@pytest.fixture
def tables(spark, database):
    return ReportTables.in_database(spark, database)


@pytest.fixture
def stale(tables, messy_inputs):
    """Create the daily and weekly tables from inputs loaded before LAST_LOAD_DATE."""
    rebuild.create_tables(
        messy_inputs.loaded_before(LAST_LOAD_DATE), tables, LOADED_DAYS
    )
    return tables


@pytest.fixture
def stale_two_devices(tables, messy_inputs):
    earlier_inputs = messy_inputs.loaded_before(RUN_DATE)
    rebuild.create_tables(
        earlier_inputs, tables, LOADED_DAYS, refresh.TWO_DEVICE_EDITION
    )
    return tables


def read_rows_outside_range(tables, date_range):
    return tables.daily.read().filter(~date_range.covers("cal_date"))


def assert_summary_is_current(tables, inputs):
    expected_df = summarise_weeks(tables.daily.read(), inputs["retail_calendar"])
    assert to_multiset(tables.weekly.read()) == to_multiset(expected_df)


def test_refresh_recovers_from_crash_between_writes(stale, messy_inputs):
    rows_outside_range = to_multiset(read_rows_outside_range(stale, REFRESH_WINDOW))
    april_files = {
        file for file in stale.weekly.read().inputFiles() if "=2018-04" in file
    }
    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(refresh, "restate_weeks", stop)
        refresh.refresh_daily_and_weekly(messy_inputs, stale, RUN_DATE)
    assert stale.runs.run_dates(refresh.REFRESH) == set()

    refresh.refresh_daily_and_weekly(messy_inputs, stale, RUN_DATE)
    assert stale.runs.run_dates(refresh.REFRESH) == {RUN_DATE}
    assert to_multiset(stale.daily.read(REFRESH_WINDOW)) == to_multiset(
        build_daily_table(messy_inputs, REFRESH_WINDOW)
    )
    assert (
        to_multiset(read_rows_outside_range(stale, REFRESH_WINDOW))
        == rows_outside_range
    )
    assert april_files and april_files <= set(stale.weekly.read().inputFiles())
    assert_summary_is_current(stale, messy_inputs)


def test_backfill_overwrites_only_requested_dates(stale, messy_inputs, messy_dir):
    date_range = Days.parse("2018-04-11..2018-04-26")
    rows_outside_range = to_multiset(read_rows_outside_range(stale, date_range))
    refresh.backfill(messy_inputs, stale, date_range)
    assert_matches_sql(
        stale.daily.read(date_range), daily_table_sql(date_range), messy_dir
    )
    assert to_multiset(read_rows_outside_range(stale, date_range)) == rows_outside_range
    assert_summary_is_current(stale, messy_inputs)


def test_monthly_restatement_removes_unsettled_days(
    stale_two_devices, messy_inputs, messy_dir
):
    tables = stale_two_devices
    restated_range = Days(first=LAST_MONTH.first)
    assert not tables.daily.read(Days(first=date(2018, 5, 28))).isEmpty()
    rows_outside_range = to_multiset(read_rows_outside_range(tables, restated_range))
    refresh.restate_month(messy_inputs, tables, RUN_DATE)
    expected_sql = daily_table_sql(LAST_MONTH, devices=TWO_DEVICES)
    assert_matches_sql(tables.daily.read(restated_range), expected_sql, messy_dir)
    assert (
        to_multiset(read_rows_outside_range(tables, restated_range))
        == rows_outside_range
    )
    assert len(tables.weekly.read().columns) == 34


def test_layout_upgrade_preserves_history_with_nulls_in_new_columns(
    stale_two_devices, messy_inputs, messy_dir
):
    tables = stale_two_devices
    old_columns = tables.daily.read().columns
    history = to_multiset(read_rows_outside_range(tables, LAST_MONTH))
    for _ in range(2):
        rebuild.upgrade_layout(messy_inputs, tables, LAST_MONTH)
    migrated_df = read_rows_outside_range(tables, LAST_MONTH).filter(
        "gmb_other IS NULL AND norb_other IS NULL"
    )
    assert to_multiset(migrated_df.select(*old_columns)) == history
    assert_matches_sql(
        tables.daily.read(LAST_MONTH), daily_table_sql(LAST_MONTH), messy_dir
    )
    assert len(tables.weekly.read().columns) == 42


def test_catch_up_skips_completed_runs_and_preserves_newer_data(tables, messy_inputs):
    assert refresh.catch_up(messy_inputs, tables, [RUN_DATE]) == [RUN_DATE]
    latest_rows = to_multiset(tables.daily.read())
    assert refresh.catch_up(messy_inputs, tables, [LAST_LOAD_DATE, RUN_DATE]) == [
        LAST_LOAD_DATE
    ]
    assert refresh.catch_up(messy_inputs, tables, [LAST_LOAD_DATE, RUN_DATE]) == []
    missed_run_df = build_daily_table(
        messy_inputs.loaded_before(LAST_LOAD_DATE), Days.settled(LAST_LOAD_DATE)
    )
    assert to_multiset(tables.daily.read()) == latest_rows + to_multiset(
        missed_run_df.filter(~REFRESH_WINDOW.covers("cal_date"))
    )
    assert tables.runs.read().count() == 2


def test_install_fails_without_changes_when_tables_exist(stale, messy_inputs):
    files_before = to_multiset(stale.daily.files()), to_multiset(stale.weekly.files())
    with pytest.raises(TableExistsError):
        rebuild.install(messy_inputs, stale, RUN_DATE)
    assert (
        to_multiset(stale.daily.files()),
        to_multiset(stale.weekly.files()),
    ) == files_before


def test_storage_skew_matches_written_files(spark, stale):
    for row in storage_skew(stale).collect():
        stored_df = getattr(stale, row.report).read()
        files_df = spark.read.format("binaryFile").load(stored_df.inputFiles())
        sizes = [file.length for file in files_df.select("length").collect()]
        assert (row.row_count, row.file_count) == (stored_df.count(), len(sizes))
        assert row.size_mib == sum(sizes) / 2**20
        assert row.skew_factor == pytest.approx(
            100 - 100 * sum(sizes) / len(sizes) / max(sizes)
        )


@pytest.mark.parametrize("name", ["earnings", "retail_calendar"])
def test_schema_mismatch_fails_job_before_any_write(
    spark, database, tables, messy_inputs, name
):
    df = messy_inputs[name]
    invalid_inputs = messy_inputs.replacing(**{name: df.drop(df.columns[-1])})
    with pytest.raises(SchemaMismatchError):
        rebuild.rebuild_tables(invalid_inputs, tables, LOADED_DAYS)
    assert spark.sql(f"SHOW TABLES IN {database}").filter("NOT isTemporary").isEmpty()


def test_landing_preserves_all_rows_and_produces_same_report(
    database, messy_inputs, messy_dir
):
    landing.land_feeds(messy_inputs, database)
    feeds = landing.land_feeds(messy_inputs, database)
    for feed in feeds:
        has_null_date = F.isnull(feed.stored.date_column)
        assert to_multiset(feed.stored.read()) == to_multiset(
            messy_inputs[feed.name].filter(~has_null_date)
        )
        assert to_multiset(feed.quarantine.read()) == to_multiset(
            messy_inputs[feed.name].filter(has_null_date)
        )
    for name in DIMENSION_TABLES:
        messy_inputs[name].write.saveAsTable(f"{database}.{name}")
    landed_inputs = Inputs.from_catalog(messy_inputs.spark, database)
    assert_matches_sql(
        build_daily_table(landed_inputs, REFRESH_WINDOW), DAILY_FACT_SQL, messy_dir
    )


def test_incremental_landing_loads_late_rows_only_for_requested_dates(
    database, messy_inputs
):
    earlier_inputs = messy_inputs.loaded_before(LAST_LOAD_DATE)
    landing.land_feeds(earlier_inputs, database)
    for feed in landing.land_feeds(messy_inputs, database, days=REFRESH_WINDOW):
        in_window = REFRESH_WINDOW.covers(feed.stored.date_column)
        unchanged_df = (
            earlier_inputs[feed.name]
            .dropna(subset=feed.stored.date_column)
            .filter(~in_window)
        )
        assert to_multiset(feed.stored.read()) == to_multiset(
            unchanged_df
        ) + to_multiset(messy_inputs[feed.name].filter(in_window))


def test_business_model_upsert_is_idempotent_and_order_independent(
    spark, database, messy_inputs, messy_dir
):
    business_models_df = messy_inputs["business_models"]
    null_key_df = business_models_df.limit(1).withColumn(
        "publisher_id", F.lit(None).cast("long")
    )
    newer_df = business_models_df.filter(F.col("updated_at") > datetime(2018, 3, 1))
    for batch_df in (
        newer_df,
        business_models_df.union(null_key_df),
        newer_df,
        null_key_df,
    ):
        current_table = business_models.upsert_business_models(batch_df, database)
    assert_matches_sql(current_table.read(), CURRENT_BUSINESS_MODELS_SQL, messy_dir)
    expected_quarantine_df = (
        business_models_df.union(null_key_df).filter("publisher_id IS NULL").distinct()
    )
    assert to_multiset(
        spark.table(f"{database}.business_models_quarantine")
    ) == to_multiset(expected_quarantine_df)


def test_bucketing_preserves_rows_and_spreads_hot_and_null_keys(
    database, messy_inputs, messy_dir
):
    feeds = clustering.write_bucketed_feeds(messy_inputs, database, buckets=32)
    assert to_multiset(feeds.clicks.read()) == to_multiset(messy_inputs["ad_clicks"])
    assert to_multiset(feeds.lines.read()) == to_multiset(messy_inputs["txn_lines"])
    assert set(to_multiset(feeds.lines.overflow_rows().select("click_id"))) == {
        (0,),
        (None,),
    }
    sales_by_tool_df = clustering.sales_by_tool(feeds, HISTORY_WINDOW)
    assert_matches_sql(sales_by_tool_df, CLUSTERED_ATTRIBUTION_SQL, messy_dir)


def test_partially_written_bucketed_feeds_are_rejected_until_rerun(
    database, messy_inputs, messy_dir
):
    def replace_clicks_or_crash(table, *arguments):
        (Table.replace if "ad_clicks" in table.name else stop)(table, *arguments)

    feeds = clustering.write_bucketed_feeds(messy_inputs, database, buckets=32)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(ClickBucketedTable, "replace", replace_clicks_or_crash)
        clustering.write_bucketed_feeds(messy_inputs, database, buckets=2)
    with pytest.raises(clustering.GenerationMismatchError):
        clustering.sales_by_tool(feeds, HISTORY_WINDOW)
    feeds = clustering.write_bucketed_feeds(messy_inputs, database, buckets=2)
    assert_matches_sql(
        clustering.sales_by_tool(feeds, HISTORY_WINDOW),
        CLUSTERED_ATTRIBUTION_SQL,
        messy_dir,
    )


def test_catch_up_preserves_later_backfill_and_legacy_layout(tables, messy_inputs):
    variant = refresh.TWO_DEVICE_EDITION
    backfill_range = Days.parse("2018-05-18..2018-05-19")
    refresh.backfill(messy_inputs, tables, backfill_range, variant)
    backfilled_rows = to_multiset(tables.daily.read())
    refresh.catch_up(messy_inputs, tables, [LAST_LOAD_DATE], variant)
    missed_run_df = build_daily_table(
        messy_inputs.loaded_before(LAST_LOAD_DATE),
        Days.settled(LAST_LOAD_DATE),
        variant,
    )
    assert (
        to_multiset(missed_run_df.filter(backfill_range.covers("cal_date")))
        != backfilled_rows
    )
    assert to_multiset(tables.daily.read()) == backfilled_rows + to_multiset(
        missed_run_df.filter(~backfill_range.covers("cal_date"))
    )


def test_install_can_be_retried_after_crash_before_summary_write(tables, messy_inputs):
    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(rebuild, "rebuild_summary", stop)
        rebuild.install(messy_inputs, tables, RUN_DATE)
    assert not tables.daily.exists()
    rebuild.install(messy_inputs, tables, RUN_DATE)
    assert to_multiset(tables.daily.read()) == to_multiset(
        build_daily_table(messy_inputs, LAST_MONTH)
    )
    assert_summary_is_current(tables, messy_inputs)


def test_late_arrival_backfill_processes_each_range_once_despite_crash(
    stale, messy_inputs, messy_dir
):
    rows_before = to_multiset(stale.daily.read())
    repair.record_last_repair(stale, LAST_BACKFILL_DATE)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(repair, "record_last_repair", stop)
        repair.backfill_late_arrivals(messy_inputs, stale, RUN_DATE)
    ranges = repair.backfill_late_arrivals(messy_inputs, stale, RUN_DATE)
    assert repair.backfill_late_arrivals(messy_inputs, stale, RUN_DATE) == []

    backfill_plan = run_sql(
        f"FROM ({BACKFILL_PLAN_SQL}) ORDER BY 1", messy_dir
    ).to_pylist()
    assert ranges == [Days(row["first_day"], row["last_day"]) for row in backfill_plan]
    expected = Counter(
        {
            r: n
            for r, n in rows_before.items()
            if not any(r[0] in date_range for date_range in ranges)
        }
    )
    for date_range in ranges:
        rows = run_sql(
            loaded_before(RUN_DATE, daily_table_sql(date_range)), messy_dir
        ).to_pylist()
        expected.update(tuple(row.values()) for row in rows)
    assert to_multiset(stale.daily.read()) == expected
    assert (
        stale.runs.read().filter(F.col("job") == repair.REPAIR).count()
        == len(ranges)
        > 1
    )
    assert_summary_is_current(stale, messy_inputs)


@pytest.mark.parametrize("stopped_at", ["daily.replace_dates", "label_changes.replace"])
def test_relabel_logs_each_change_once_and_skips_up_to_date_partitions(
    spark, tables, stopped_at
):
    may_1, may_2, may_3 = Days.parse("2018-05-01..2018-05-03").dates()
    existing_rows = [(may_1, 1, "blog"), (may_2, 1, "blog"), (may_2, 2, "")]
    existing_rows += [(may_2, None, None), (may_3, 1, "Blog")]
    amount_cols = dict.fromkeys(
        ["gmb_desktop", "gmb_mobile", "gmb_other", "spend_all"], F.expr("1.5")
    )
    string_cols = dict.fromkeys(
        ["sub_business_model", "tool_id"], F.lit(None).cast("string")
    )
    daily_df = spark.createDataFrame(
        existing_rows, "cal_date date, publisher_id long, business_model string"
    )
    tables.daily.create(daily_df.withColumns(amount_cols | string_cols))
    (up_to_date_file,) = (
        file for file in tables.daily.read().inputFiles() if str(may_3) in file
    )
    updates = [
        (1, "blog", None),
        (1, "Blog", datetime(2018, 5, 9)),
        (None, "stray", None),
    ]
    business_models_df = make_df(
        spark,
        "business_models",
        make_records("publisher_id business_model updated_at", *updates),
    )

    table_attr, method_name = stopped_at.split(".")
    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(getattr(tables, table_attr), method_name, stop)
        relabel.relabel_history(tables, business_models_df)
    for _ in range(2):
        relabel.relabel_history(tables, business_models_df)
        assert to_multiset(tables.label_changes.read()) == {
            (1, "blog", None, "Blog", None, 2, may_1, may_2, 9, 3): 1,
            (2, "", None, None, None, 1, may_2, may_2, 4.5, 1.5): 1,
        }
    labels = to_multiset(
        tables.daily.read().select("publisher_id", "business_model", "spend_all")
    )
    assert labels == {(1, "Blog", 1.5): 3, (2, None, 1.5): 1, (None, None, 1.5): 1}
    assert up_to_date_file in tables.daily.read().inputFiles()
