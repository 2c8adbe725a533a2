"""Test generic DataFrame operators against brute-force results."""

import random
import re
from collections import Counter
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F

from clicktally.operators.combine import repeat_rows
from clicktally.operators.components import connected_components
from clicktally.operators.cooccurrence import count_cooccurrences
from clicktally.operators.ranking import with_running_total
from tests.builders import to_multiset


def test_repeat_rows_is_exact_across_chunk_boundaries(spark):
    counts_df = spark.range(1, 11).withColumn("times", F.col("id"))
    assert to_multiset(repeat_rows(counts_df, "times", chunk=3)) == Counter(
        {(n,): n for n in range(1, 11)}
    )


def test_connected_components_handles_long_chain_star_cycle_and_self_loop(spark):
    chain_nodes = random.Random(1).sample(range(100, 400), 300)
    star_edges = [(999, leaf) for leaf in range(500, 600)]
    edges = [
        *pairwise(chain_nodes),
        *star_edges,
        (-3, 2),
        (2, 1),
        (1, -3),
        (2, 1),
        (7, 7),
    ]
    expected = dict.fromkeys(chain_nodes, 100) | dict.fromkeys(
        [999, *range(500, 600)], 500
    )
    expected |= dict.fromkeys([-3, 1, 2], -3)
    actual_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert to_multiset(actual_df) == Counter(expected.items())


@pytest.mark.parametrize("items_per_block", [4, 1_000])
def test_cooccurrence_counts_are_independent_of_block_size(spark, items_per_block):
    rng = random.Random(2)
    items = ["", "A", "a", "a ", "é", "🛒", "\uffee"]
    rows = [(rng.randrange(60), rng.choice(items)) for _ in range(250)]
    expected = Counter(
        (a, b)
        for owner_a, a in set(rows)
        for owner_b, b in set(rows)
        if owner_a == owner_b and a <= b
    )
    actual_df = count_cooccurrences(
        spark.createDataFrame(rows, "owner long, item string"), items_per_block
    )
    assert to_multiset(actual_df) == Counter(
        (*pair, owner_count) for pair, owner_count in expected.items()
    )


def test_cooccurrence_handles_hot_key_without_collect_list_or_python_udfs(
    spark, capsys
):
    actual_df = count_cooccurrences(spark.range(2_000).select(F.lit(7), "id"))
    actual_df.explain()
    assert not re.search("collect_list|Python|Arrow", capsys.readouterr().out)
    assert actual_df.agg(F.count("*"), F.max("owners")).first() == (
        2_000 * 2_001 // 2,
        1,
    )


def test_running_totals_continue_across_range_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(500).withColumn("amount", F.col("id") % 3)
    ranked = with_running_total(df, [F.desc("amount"), F.asc("id")], "amount").collect()
    ranked.sort(key=lambda row: (-row.amount, row.id))
    assert [row.position for row in ranked] == list(range(1, 501))
    assert [row.running_total for row in ranked] == list(
        accumulate(row.amount for row in ranked)
    )
    assert {row.grand_total for row in ranked} == {499}
