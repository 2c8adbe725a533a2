"""Check streaming jobs against brute-force results with out-of-order data, restarts and retries."""

import os
import random
import time
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from clicktally.defaults import RUN_DATE
from clicktally.operators.combine import union_by_name
from clicktally.operators.dedup import DEDUP_ORDER_COLUMNS
from clicktally.periods import Days
from clicktally.plans.sql import DAILY_FACT_SQL, DAILY_TRAFFIC_SQL
from clicktally.sources.dated import PartitionGranularity
from clicktally.sources.schemas import FEED_DATE_COLUMNS, MANIFESTS, SCHEMAS
from clicktally.streaming import journal
from clicktally.streaming.attribution import LINE_OUTPUT_COLUMNS, SalesAttributionJob
from clicktally.streaming.bursts import ClickBurstJob
from clicktally.streaming.dedup import ClickDedupJob
from clicktally.streaming.inbox import LandingZone
from clicktally.streaming.pruning import build_id_range_filter
from clicktally.streaming.refresh import RefreshOnArrivalJob, RollingRefreshJob
from clicktally.streaming.totals import DailyTrafficJob, MonthlySpendJob
from tests.builders import make_arrow_table, to_multiset, make_df
from tests.comparison import assert_matches_sql, run_reference_refreshes


@pytest.fixture(scope="module")
def events(messy_dir):
    tables = {
        name: pq.read_table(f"{messy_dir}/{name}.parquet").to_pylist()
        for name in SCHEMAS
    }
    load_dates = [
        row["loaded_at"].date() for feed in FEED_DATE_COLUMNS for row in tables[feed]
    ]
    manifests = [
        {"run_date": run_date, "event_rows": sum(day < run_date for day in load_dates)}
        for run_date in (date(2018, 5, 21), date(2018, 5, 28), RUN_DATE)
    ]
    return tables | {MANIFESTS: manifests}


@pytest.fixture
def replay(spark, events, tmp_path, monkeypatch):
    """Return a function that runs a job on three randomly ordered deliveries and reads its output.

    The second micro-batch fails after writing to the tables, so it is reprocessed on restart. The
    third delivery arrives late: it lands after the failure, with file modification times backdated
    by 70 days.
    """

    def write_delivery(job, delivery_index, days_old):
        for feed in job.feeds:
            rows = random.Random(feed).sample(events[feed], len(events[feed]))
            (tmp_path / feed).mkdir(exist_ok=True)
            path = tmp_path / feed / f"delivery-{delivery_index}.parquet"
            pq.write_table(make_arrow_table(feed, rows[delivery_index::3]), path)
            os.utime(path, (time.time() - days_old * 86_400,) * 2)

    def run_job(job):
        write_delivery(job, 0, days_old=1)
        write_delivery(job, 1, days_old=0)
        original_apply, applied_batch_ids = job.apply, []

        def apply_and_fail_once(batch, batch_id):
            original_apply(batch, batch_id)
            applied_batch_ids.append(batch_id)
            assert applied_batch_ids != [0, 1], "stopped"

        monkeypatch.setattr(job, "apply", apply_and_fail_once)
        landing_zone = LandingZone(spark, str(tmp_path), files_per_batch=1)
        checkpoint_dir = f"{tmp_path}/progress"
        with pytest.raises(StreamingQueryException, match="stopped"):
            job.start(landing_zone, checkpoint_dir).awaitTermination()
        write_delivery(job, 2, days_old=70)
        for _ in range(2):
            job.start(landing_zone, checkpoint_dir).awaitTermination()
        assert applied_batch_ids == [0, 1, 1, 2]
        return job.read()

    return run_job


def read_quarantined_rows(job):
    return to_multiset(job.quarantine.read().drop("batch_id"))


def count_rows_with_null(rows, column):
    return Counter(tuple(row.values()) for row in rows if row[column] is None)


def test_refresh_on_arrival_matches_batch_result(
    replay, messy_inputs, messy_dir, database
):
    result_df = replay(RefreshOnArrivalJob(messy_inputs, database, lambda: RUN_DATE))
    assert_matches_sql(result_df, DAILY_FACT_SQL, messy_dir)


def build_batch_entries(spark, job, **rows_by_feed):
    date_columns = FEED_DATE_COLUMNS | {MANIFESTS: "run_date"}
    feed_dfs = {
        feed: make_df(spark, feed, rows_by_feed.get(feed, [])).coalesce(1)
        for feed in job.feeds
    }
    return union_by_name(
        journal.to_journal_entries(df, feed, date_columns[feed])
        for feed, df in feed_dfs.items()
    )


def test_batch_rewrites_only_affected_partitions_until_run_date_advances(
    spark, messy_inputs, database
):
    may_20, may_21, may_28 = (date(2018, 5, day) for day in (20, 21, 28))
    run_dates = [RUN_DATE]
    job = RefreshOnArrivalJob(messy_inputs, database, lambda: run_dates[-1])

    def apply_and_get_rewritten_dates(batch_id, **rows_by_feed):
        files_before = set(job.read().inputFiles()) if batch_id else set()
        job.apply(build_batch_entries(spark, job, **rows_by_feed), batch_id)
        return {
            file.split("cal_date=")[1][:10]
            for file in set(job.read().inputFiles()) - files_before
        }

    sale = dict(txn_date=may_20, publisher_id=10, channel_id=6, click_id=7)
    earnings = [{"earning_date": day} for day in (may_21, may_28)]
    assert apply_and_get_rewritten_dates(0, txn_lines=[sale], earnings=earnings) == {
        "2018-05-20",
        "2018-05-21",
    }
    assert apply_and_get_rewritten_dates(1, earnings=earnings[:1]) == {"2018-05-21"}
    click = dict(click_id=8, click_date=date(2018, 1, 5), tool_id="a")
    assert (
        apply_and_get_rewritten_dates(2, ad_clicks=[click], earnings=earnings[1:])
        == set()
    )
    assert apply_and_get_rewritten_dates(3, ad_clicks=[click | {"click_id": 7}]) == {
        "2018-05-20"
    }
    assert job.tables.daily.read(Days(may_20, may_20)).first().tool_id == "a"
    run_dates.append(RUN_DATE + timedelta(1))
    assert "2018-05-28" in apply_and_get_rewritten_dates(4)
    assert apply_and_get_rewritten_dates(4) == set()
    assert sorted(row.run_date for row in job.tables.runs.read().collect()) == run_dates
    assert job.batches.read(4).first().run_date == run_dates[-1]


def test_rolling_refresh_waits_for_all_files_before_finalizing_a_day(
    replay, messy_inputs, messy_dir, database
):
    first_day = date(2018, 5, 12)
    result_df = replay(RollingRefreshJob(messy_inputs, database, first_day))
    assert to_multiset(result_df) == run_reference_refreshes(messy_dir, first_day)


def test_each_delivery_advances_rolling_refresh_and_records_one_run(
    spark, events, messy_inputs, messy_dir, database
):
    first_day = date(2018, 5, 5)
    run_dates = [row["run_date"] for row in events[MANIFESTS]]
    job = RollingRefreshJob(messy_inputs, database, first_day)
    for batch_id in (0, 1, 1, 2):
        start, end = [date.min, *run_dates][batch_id : batch_id + 2]
        rows_by_feed = {
            feed: [
                row for row in events[feed] if start <= row["loaded_at"].date() < end
            ]
            for feed in FEED_DATE_COLUMNS
        }
        rows_by_feed[MANIFESTS] = [events[MANIFESTS][batch_id]]
        job.apply(build_batch_entries(spark, job, **rows_by_feed), batch_id)
        assert Days.spanning(job.read(), "cal_date").last == end - timedelta(2)
    assert to_multiset(job.read()) == run_reference_refreshes(messy_dir, first_day)
    assert sorted(row.run_date for row in job.tables.runs.read().collect()) == run_dates
    late_df = messy_inputs.loaded_before(RUN_DATE)["earnings"].filter(
        "loaded_at >= earning_date + 10"
    )
    assert to_multiset(job.late_rows("earnings")) == to_multiset(late_df)


@pytest.mark.parametrize("stopped", [False, True])
def test_journal_compaction_does_not_duplicate_entries_even_if_interrupted(
    spark, database, monkeypatch, stopped
):
    monkeypatch.setattr(journal, "RUNS_PER_COMPACTION", 2)
    if stopped:
        original_sql = spark.sql
        monkeypatch.setattr(
            spark,
            "sql",
            lambda statement: "DROP IF" in statement or original_sql(statement),
        )
    event_journal = journal.Journal(spark, f"{database}.entries")
    earnings_df = make_df(spark, "earnings", [{"earning_date": RUN_DATE}, {}])
    for batch_id in (0, 1, 2, 3, 4, 4):
        event_journal.record(
            journal.to_journal_entries(earnings_df, "paid", "earning_date"), batch_id
        )
    assert to_multiset(event_journal.entries("paid").select("batch_id")) == {
        (n,): 2 for n in range(5)
    }
    assert event_journal.entries("paid", [RUN_DATE], batch_id=1).count() == 1
    assert spark.sql(f"SHOW PARTITIONS {event_journal.name}").count() == (
        16 if stopped else 4
    )


def test_raw_events_keep_arrival_order_until_sorted_by_compaction(
    spark, messy_inputs, database, monkeypatch
):
    monkeypatch.setattr(journal, "RUNS_PER_COMPACTION", 2)
    days = [date(2018, 5, day) for day in (9, 3, 7)]
    earnings = [
        {"earning_date": day}
        for may_day in days
        for day in (may_day, date(2018, 4, 1), None)
    ]
    job = RollingRefreshJob(messy_inputs, database, min(days))

    def read_stored_dates(batch_id):
        entries_df = job._received.entries("earnings", days, batch_id)
        return [row.earning_date for row in entries_df.collect()]

    for batch_id in (0, 0, 1, 2):
        job.apply(build_batch_entries(spark, job, earnings=earnings), batch_id)
        assert read_stored_dates(batch_id) == days
    assert read_stored_dates(0) == read_stored_dates(1) == sorted(days)


def test_batch_with_more_months_than_open_file_limit_is_fully_written(
    spark, database, monkeypatch
):
    monkeypatch.setattr(journal, "OPEN_FILES_PER_TASK", 2)
    days = [date(2018, month, day) for day in (1, 2) for month in (3, 1, 4, 2)]
    earnings_df = make_df(
        spark, "earnings", [{"earning_date": day} for day in days]
    ).coalesce(1)
    event_journal = journal.RawEventJournal(spark, f"{database}.entries")
    event_journal.record(
        journal.to_journal_entries(earnings_df, "paid", "earning_date"), 0
    )
    assert to_multiset(event_journal.entries("paid").drop("batch_id")) == to_multiset(
        earnings_df
    )


def test_compaction_aggregates_traffic_increments(spark, database, monkeypatch):
    monkeypatch.setattr(journal, "RUNS_PER_COMPACTION", 3)
    job = DailyTrafficJob(spark, database)
    click = {"click_date": RUN_DATE, "reason_code": 0}
    for batch_id in (0, 1, 2, 3, 3):
        job.apply(build_batch_entries(spark, job, ad_clicks=[click]), batch_id)
    assert sorted(row.click_all for row in job.counts.read().collect()) == [1, 3]
    assert job.read().first().click_all == 4


def test_id_range_filter_is_not_widened_by_outlier_ids(spark):
    ids_df = spark.range(-10, 1_000_000)
    batch_df = ids_df.filter("id IN (-3, 400000) OR id > 999000 AND id % 7 = 0")
    range_filter = build_id_range_filter(batch_df, "id")
    assert batch_df.filter(~range_filter).isEmpty()
    assert ids_df.filter(range_filter).count() < 1_100
    assert ids_df.filter(build_id_range_filter(ids_df.limit(0), "id")).isEmpty()


def test_traffic_counts_match_batch_result(replay, spark, messy_dir, database):
    assert_matches_sql(
        replay(DailyTrafficJob(spark, database)), DAILY_TRAFFIC_SQL, messy_dir
    )


def test_monthly_spend_counts_each_earning_exactly_once(
    replay, spark, events, database
):
    rows_by_publisher_month = defaultdict(list)
    for row in events["earnings"]:
        if row["earning_date"]:
            rows_by_publisher_month[
                row["publisher_id"], row["earning_date"].replace(day=1)
            ].append(row)

    def aggregate_spend(rows):
        source_amounts = [
            (row["traffic_source"], row["earning_usd"] or 0) for row in rows
        ]
        return (
            len(rows),
            max(row["earning_date"] for row in rows),
            sum(amount for source, amount in source_amounts if source),
            sum(amount for source, amount in source_amounts if source == 0),
            sum(amount for _, amount in source_amounts),
        )

    job = MonthlySpendJob(spark, database)
    assert to_multiset(replay(job)) == Counter(
        key + aggregate_spend(rows) for key, rows in rows_by_publisher_month.items()
    )
    assert read_quarantined_rows(job) == count_rows_with_null(
        events["earnings"], "earning_date"
    )


@pytest.mark.parametrize("grain", PartitionGranularity)
def test_click_dedup_keeps_earliest_record_regardless_of_arrival_order(
    replay, spark, events, database, grain
):
    def dedup_sort_key(row):
        return [(row[column] is None, row[column]) for column in DEDUP_ORDER_COLUMNS]

    earliest_by_click_id = {}
    for row in sorted(events["ad_clicks"], key=dedup_sort_key):
        earliest_by_click_id.setdefault(row["click_id"], tuple(row.values()))
    del earliest_by_click_id[None]

    job = ClickDedupJob(spark, database, grain)
    assert to_multiset(replay(job)) == Counter(earliest_by_click_id.values())
    assert read_quarantined_rows(job) == count_rows_with_null(
        events["ad_clicks"], "click_id"
    )


def test_attribution_writes_each_line_click_pair_exactly_once(
    replay, spark, events, database
):
    expected = Counter(
        (
            *(line[column] for column in LINE_OUTPUT_COLUMNS),
            click["tool_id"],
            click["click_date"],
        )
        for line in events["txn_lines"]
        if line["channel_id"] == 6 and line["publisher_id"] not in (None, -999)
        for click in events["ad_clicks"]
        if line["click_id"] == click["click_id"]
        if None not in (line["click_id"], line["txn_date"], click["click_date"])
        if abs(line["txn_date"] - click["click_date"]).days <= 365
    )
    assert to_multiset(replay(SalesAttributionJob(spark, database))) == expected


def test_active_burst_alerts_match_brute_force_result(replay, spark, events, database):
    rejected_flags_by_window = defaultdict(list)
    for row in events["ad_clicks"]:
        if row["click_ts"] and row["publisher_id"] not in (None, -999):
            latest_start = row["click_ts"] - timedelta(
                minutes=row["click_ts"].minute % 5
            )
            for start in (latest_start, latest_start - timedelta(minutes=5)):
                rejected_flags_by_window[row["publisher_id"], start].append(
                    row["reason_code"] != 0
                )
    expected = Counter(
        (
            publisher_id,
            start,
            start + timedelta(minutes=10),
            len(rejected_flags),
            sum(rejected_flags),
        )
        for (publisher_id, start), rejected_flags in rejected_flags_by_window.items()
        if sum(rejected_flags) >= 5 and 2 * sum(rejected_flags) > len(rejected_flags)
    )
    assert expected
    assert to_multiset(replay(ClickBurstJob(spark, database))) == expected


def test_late_valid_clicks_retract_alert(spark, database):
    job = ClickBurstJob(spark, database)
    click = {"publisher_id": 1, "click_ts": datetime(2018, 5, 1, 0, 2)}
    active_alert_counts = []
    for batch_id, (reason_code, num_clicks) in enumerate(
        [(1, 4), (None, 1), (0, 5), (0, 0), (7, 1)]
    ):
        job.apply(
            make_df(
                spark, "ad_clicks", [click | {"reason_code": reason_code}] * num_clicks
            ),
            batch_id,
        )
        active_alert_counts.append(job.read().count())
    assert active_alert_counts == [0, 2, 0, 0, 2]


def test_job_with_trigger_interval_keeps_processing_new_files(
    spark, database, tmp_path
):
    (tmp_path / "earnings").mkdir()
    earnings_table = make_arrow_table(
        "earnings", [{"earning_date": RUN_DATE, "earning_usd": 2}]
    )
    job = MonthlySpendJob(spark, database)
    query = job.start(
        LandingZone(spark, str(tmp_path)), f"{tmp_path}/progress", "200 milliseconds"
    )
    try:
        for file_number in (1, 2):
            pq.write_table(earnings_table, tmp_path / "upload")
            (tmp_path / "upload").rename(tmp_path / f"earnings/{file_number}.parquet")
            # The first call may return after a file listing that started before this file landed.
            query.processAllAvailable()
            query.processAllAvailable()
    finally:
        query.stop()
    assert job.read().first().spend_all == 4
