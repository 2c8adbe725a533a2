"""Tests for source mixing: hand-computed targets, sampling rates and rounding to copy counts."""

import math
import random
from collections import Counter, defaultdict

import pytest

from clicktally.llm.mixing import assign_cyclic_weights, mix_sources, plan_mix
from clicktally.llm.queries import source_mix
from tests.llm.corpus import (
    make_documents_df,
    are_columns_preserved,
    with_conflicting_columns,
)


def test_targets_are_capped_redistributed_and_met_by_exponential_tilting(
    spark, as_folder
):
    # In code point order the weights are 5, 2, 1, 5 and 2. Of 60,000 words, "B" is capped at 3,000
    # and "é" at 0. Redistributing the excess pushes "a" past its 18,000 cap too, and the
    # remainder is split 1:2.
    sizes = {"B": 1_000, "a": 6_000, "b": 43_000, "é": 0, None: 10_000}
    targets = {"B": 3_000, "a": 18_000, "b": 13_000, "é": 0, None: 26_000}
    rng = random.Random(1)
    rows = [("é", None), ("é", " \n"), ("b", ""), ("b", "w " * 20_000)]
    for source, remaining in (sizes | {"b": 23_000}).items():
        while remaining:
            size = min(remaining, rng.randint(1, 150))
            rows = [*rows, (source, "w\t" * size)]
            remaining = remaining - size
    sources, texts = zip(*rows)
    mix_rows = source_mix(
        spark, as_folder(documents=make_documents_df(spark, texts, source=sources))
    ).collect()

    assert len(mix_rows) == len(rows)
    rows_by_source = defaultdict(list)
    for row in mix_rows:
        rows_by_source[row.source].append(row)
        assert (row.source_size, row.target) == pytest.approx(
            (sizes[row.source], targets[row.source])
        )
        assert (
            row.copies in (math.floor(row.rate), math.ceil(row.rate))
            and row.copies <= 3
        )
        assert row.taken == row.copies * row.size
    for source, source_rows in rows_by_source.items():
        assert sum(row.rate * row.size for row in source_rows) == pytest.approx(
            targets[source], abs=0.5
        )
        assert sum(row.taken for row in source_rows) == pytest.approx(
            targets[source], abs=5
        )
        tilts = [
            math.log(row.rate) / row.size for row in source_rows if 1e-99 < row.rate < 3
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))


def test_mix_matches_plan_regardless_of_partitioning(spark):
    texts = [f"{n} " * (1 + n % 40) for n in range(200)] + ["same text"] * 2
    ids = [*range(190), *[None] * 12]
    sources = ["x", "y", "unlisted", "x"] * 50 + ["x"] * 2
    docs_df = with_conflicting_columns(
        make_documents_df(spark, texts, ids, source=sources), "size tilt cut copies"
    )
    weights_df = spark.createDataFrame(
        [("x", 1), ("y", 3), ("absent", 9)], "source string, weight int"
    )
    plan_rows = plan_mix(docs_df, weights_df, budget_share=0.5).collect()
    mixed_df = mix_sources(docs_df.repartition(7), weights_df, budget_share=0.5)
    rows = mixed_df.collect()

    assert mixed_df.columns == docs_df.columns and are_columns_preserved(
        rows, "size tilt cut copies"
    )
    assert are_columns_preserved(plan_rows, "tilt cut")
    planned_counts = Counter(
        (row.doc_id, row.text) for row in plan_rows for _ in range(row.copies)
    )
    assert Counter((row.doc_id, row.text) for row in rows) == planned_counts
    assert {row.source for row in rows} == {"x", "y"}
    budget = sum(row.size for row in plan_rows) / 2
    assert sum(len(row.text.split()) for row in rows) == pytest.approx(budget, abs=40)


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_corpus_without_words_returns_empty_mix(spark, texts):
    docs_df = make_documents_df(spark, texts, source=[None] * len(texts))
    assert mix_sources(docs_df, assign_cyclic_weights(docs_df, (5, 2, 1))).isEmpty()
