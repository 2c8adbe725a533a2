"""Scalability tests: pruning, shuffle counts and data skew handling."""

import re
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from clicktally.analytics import reports as analytics
from clicktally.analytics.attribution import allocate_unattributed
from clicktally.defaults import HISTORY_WINDOW, REFRESH_WINDOW, RUN_DATE
from clicktally.jobs import clustering, landing
from clicktally.models.clicks import build_invalid_click_examples
from clicktally.operators import attribution
from clicktally.operators.combine import salted_join
from clicktally.operators.merge import merge_groups
from clicktally.operators.sales import aggregate_sales_by_device
from clicktally.operators.sieve import selective_join, apply_bloom_filter
from clicktally.operators.traffic import (
    aggregate_daily_clicks,
    aggregate_daily_impressions,
)
from clicktally.plans.daily import build_daily_table
from clicktally.plans.rolling import simulate_daily_refreshes
from clicktally.plans.sql import DAILY_HISTORY_SQL
from tests.builders import make_df
from tests.comparison import assert_matches_sql

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SMALL_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
}


@pytest.fixture
def plan(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_date_filters_and_column_pruning_are_pushed_down_to_every_scan(
    plan, messy_inputs
):
    plan_text = plan(build_daily_table(messy_inputs, REFRESH_WINDOW), "formatted")
    for column in ("impression_date", "click_date", "txn_date", "earning_date"):
        assert f"GreaterThanOrEqual({column},2018-05-19)" in plan_text
    assert "GreaterThanOrEqual(click_date,2017-05-19)" in plan_text
    assert "struct<click_id:bigint,click_date:date,tool_id:string>" in plan_text
    assert "loaded_at" not in plan_text


def test_daily_table_plan_avoids_python_udfs_and_unscalable_operators(
    plan, messy_inputs
):
    plan_text = plan(build_daily_table(messy_inputs, REFRESH_WINDOW))
    assert not re.search(
        "Python|Cartesian|NestedLoop|Expand|SinglePartition|FullOuter", plan_text
    )


def test_only_small_static_lookup_tables_are_broadcast(
    plan, settings, monkeypatch, messy_inputs
):
    settings(NO_BROADCAST_CONF)
    join_keys = re.findall(
        r"BroadcastHashJoin \[(\w+)",
        plan(build_daily_table(messy_inputs, REFRESH_WINDOW)),
    )
    assert sorted(join_keys) == ["category_code", "program_id", "tool_id"]
    monkeypatch.setattr("clicktally.operators.combine.SMALL_INPUT_BYTES", 1)
    assert "Broadcast" not in plan(build_daily_table(messy_inputs, REFRESH_WINDOW))


def test_burst_counts_are_joined_to_clicks_without_broadcast(spark, plan):
    timestamps = [datetime(2018, 5, 1, 3, minute) for minute in (0, 1, 2, 3, 30)] + [
        None
    ]
    rows = [
        {
            "click_id": i,
            "click_ts": ts,
            "click_date": date(2018, 5, 1),
            "publisher_id": 1,
        }
        for i, ts in enumerate(timestamps)
    ]
    examples_df = build_invalid_click_examples(
        make_df(spark, "ad_clicks", rows)
    ).select("click_id", "burst")
    assert dict(examples_df.collect()) == {0: 4, 1: 4, 2: 4, 3: 4, 4: None, 5: None}
    assert "Broadcast" not in plan(examples_df)


def test_merge_groups_adds_no_shuffle(plan, messy_inputs):
    impressions_df = aggregate_daily_impressions(messy_inputs["ad_impressions"])
    merged_df = merge_groups(
        [impressions_df, aggregate_daily_clicks(messy_inputs["ad_clicks"])]
    )
    assert plan(merged_df).count("Exchange") == 2


def test_report_on_landed_feeds_prunes_partitions(plan, messy_inputs, database):
    clicks_table = landing.get_landed_feeds(messy_inputs.spark, database)[1].stored
    clicks_table.create(messy_inputs["ad_clicks"])
    plan_text = plan(
        aggregate_daily_clicks(clicks_table.read(), REFRESH_WINDOW), "formatted"
    )
    assert re.search(r"PartitionFilters: .*click_date#\d+ >= 2018-05-19", plan_text)


def test_bucketed_feeds_join_without_shuffle(plan, settings, messy_inputs, database):
    feeds = clustering.write_bucketed_feeds(messy_inputs, database)
    settings(NO_BROADCAST_CONF)
    plan_text = plan(clustering.sales_by_tool(feeds, HISTORY_WINDOW))
    join_subplan = plan_text[
        plan_text.index("Union") : plan_text.rindex("Bucketed: true")
    ]
    assert join_subplan.count("Bucketed: true") == 1
    assert "Join" in join_subplan and "Exchange" not in join_subplan


@pytest.mark.parametrize("how", ["left", "inner", "semi"])
def test_salted_join_splits_hot_key_between_aggregations_on_join_key(
    spark, plan, settings, how
):
    settings(NO_BROADCAST_CONF | SMALL_PARTITIONS_CONF)
    skewed_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key")
    df = spark.range(30_000, numPartitions=8).select(
        skewed_key, F.xxhash64("id").alias("value")
    )
    lookup_df = spark.range(30_000).groupBy(skewed_key).count()
    joined_df = salted_join(df, lookup_df, "key", how).groupBy("key").max()
    assert len(joined_df.collect()) == 20_001
    assert "skew=true" in plan(joined_df)


def test_join_clicks_spreads_skewed_click_id_across_partitions(spark, settings):
    settings(NO_BROADCAST_CONF | SMALL_PARTITIONS_CONF)
    skewed_key = (
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 9_000).alias("click_id")
    )
    df = spark.range(900_000, numPartitions=32)
    lines_df = df.select(skewed_key, F.xxhash64("id").alias("txn_id"))
    clicks_df = df.select(skewed_key)
    joined_df = attribution.join_clicks(lines_df, clicks_df, carry=())
    partition_stats_df = joined_df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.max("txn_id")
    )
    partition_sizes = [size for _, size, _ in partition_stats_df.collect()]
    assert sum(partition_sizes) == 900_000
    assert max(partition_sizes) < 90_000


def test_attribution_scans_each_feed_once_and_shuffles_five_times(
    plan, settings, messy_inputs
):
    settings(NO_BROADCAST_CONF)
    feeds = messy_inputs["txn_lines"], messy_inputs["ad_clicks"]
    plan_text = plan(
        aggregate_sales_by_device(attribution.attribute_lines(*feeds, HISTORY_WINDOW))
    )
    assert (
        plan_text.count("FileScan"),
        plan_text.count("Exchange"),
        plan_text.count("Join"),
    ) == (2, 5, 1)


def test_runtime_bloom_filter_and_skew_joins_do_not_change_daily_table(
    plan, settings, messy_inputs, messy_dir
):
    bloom_prefix = "spark.sql.optimizer.runtime.bloomFilter"
    settings(NO_BROADCAST_CONF | SMALL_PARTITIONS_CONF)
    settings(
        {
            f"{bloom_prefix}.applicationSideScanSizeThreshold": "0",
            f"{bloom_prefix}.maxNumBits": "4096",
        }
    )
    daily_df = build_daily_table(messy_inputs, HISTORY_WINDOW)
    assert re.search(r"Filter .*click_date.*might_contain", plan(daily_df))
    assert_matches_sql(daily_df, DAILY_HISTORY_SQL, messy_dir)


def test_rolling_refresh_filters_out_clicks_without_sales_before_shuffle(
    plan, settings, messy_inputs
):
    settings(NO_BROADCAST_CONF)
    plan_text = plan(
        simulate_daily_refreshes(messy_inputs, REFRESH_WINDOW.first, RUN_DATE)
    )
    assert re.search(
        r"keys=\[click_id.*partial_count.*\n(.*Project.*\n)?.*Broadcast.*Semi",
        plan_text,
    )


def test_salted_join_spreads_null_keys_across_partitions(spark, settings):
    settings(NO_BROADCAST_CONF | {"spark.sql.adaptive.enabled": "false"})
    df = spark.range(8_000).select(
        "id", F.when(F.col("id") < 10, F.col("id")).alias("key")
    )
    joined_df = salted_join(df, spark.range(10).toDF("key"), "key", "left")
    partition_counts = joined_df.groupBy(F.spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_counts) < 1_200


def test_hot_click_id_on_both_sides_does_not_cause_join_explosion(spark):
    day, num_copies = date(2018, 5, 20), 200_000
    line = dict(
        txn_date=day,
        publisher_id=1,
        click_id=7,
        channel_id=6,
        device_type=1,
        dup_flag=0,
    )
    copy_index = F.explode(F.sequence(F.lit(1), F.lit(num_copies)))
    lines_df = make_df(spark, "txn_lines", [line | dict(item_id=1, gmb=1)]).withColumn(
        "txn_id", copy_index
    )
    clicks_df = make_df(
        spark, "ad_clicks", [dict(click_id=7, click_date=day)]
    ).withColumn("n", copy_index)
    (row,) = aggregate_sales_by_device(
        attribution.attribute_lines(lines_df, clicks_df, REFRESH_WINDOW)
    ).collect()
    assert (row.gmb_desktop, row.txn_desktop) == (num_copies**2, num_copies)


def test_sales_allocation_uses_skew_join_for_publisher_with_many_tools(
    spark, plan, settings
):
    settings(NO_BROADCAST_CONF | SMALL_PARTITIONS_CONF)
    # AQE splits a skewed partition by map task, so the aggregates must span several shuffle files.
    settings({"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"})
    day = date(2018, 5, 19)
    measures_df = spark.range(30_001, numPartitions=8).selectExpr(
        f"date'{day}' AS cal_date",
        "bigint(null) AS program_id",
        "if(id <= 10000, null, id) AS publisher_id",
        "if(id > 0, md5(string(id)), null) AS tool_id",
        "if(id = 0, 20000, 0) AS gmb_desktop",
        "0 AS gmb_mobile",
        "0 AS gmb_other",
        "1 AS click_all",
    )
    calendar_df = make_df(
        spark, "retail_calendar", [dict(cal_date=day, week_end_date=day)]
    )
    allocated_df = allocate_unattributed(measures_df, calendar_df)
    amounts = sorted(row.allocated_gmb for row in allocated_df.collect())
    assert amounts == pytest.approx([0] * 20_001 + [2] * 10_000)
    assert "skew=true" in plan(allocated_df) and "Window" not in plan(allocated_df)


def test_rankings_avoid_single_partition_bottleneck(spark, plan, messy_dir):
    assert "SinglePartition" not in plan(
        analytics.publisher_concentration(spark, messy_dir)
    )
    assert re.search(
        "WindowGroupLimit.*Partial", plan(analytics.top_publishers(spark, messy_dir))
    )


def test_bloom_filter_keeps_all_matches_with_few_false_positives_across_key_types(
    spark,
):
    df = spark.range(100_000).toDF("key")
    keys_df = spark.range(0, 100_000, 10).selectExpr("int(id) AS key")
    retained_keys = {
        key for (key,) in apply_bloom_filter(df, keys_df, "key", words=2**10).collect()
    }
    assert retained_keys >= set(range(0, 100_000, 10)) and len(retained_keys) < 18_000
    assert apply_bloom_filter(df, keys_df, "key", words=1).count() == 100_000
    assert apply_bloom_filter(df, keys_df.limit(0), "key").isEmpty()


def test_selective_join_applies_bloom_filter_before_shuffle_for_large_lookup(
    spark, plan, settings, monkeypatch
):
    settings(NO_BROADCAST_CONF)
    df = spark.range(1_000).selectExpr("nullif(id % 500, 7) AS key", "id")
    lookup_df = spark.range(20).selectExpr("nullif(id % 10, 3) AS key", "id AS label")
    assert "hashpartitioning" not in plan(selective_join(df, lookup_df, "key"))
    monkeypatch.setattr("clicktally.operators.combine.SMALL_INPUT_BYTES", 1)
    joined_df = selective_join(df, lookup_df, "key")
    assert re.search(
        r"hashpartitioning\(key.*\n(.*Project.*\n)?.*Broadcast.*Semi", plan(joined_df)
    )
    assert sorted(joined_df.collect()) == sorted(df.join(lookup_df, "key").collect())
