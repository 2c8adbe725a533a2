"""Tests for maximal segment search against brute force, and toxicity scoring on held-out data."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clicktally.llm.queries import read_table, train_toxicity_model, toxicity_scores
from clicktally.llm.segments import find_maximal_segments
from clicktally.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    insulting,
    prose,
    are_columns_preserved,
    with_conflicting_columns,
)


def reference_maximal_segments(scores, offset=0):
    """Find the highest-scoring segment (shortest on ties), then recurse to its left and right."""
    spans = [(start, end) for end in range(1, len(scores) + 1) for start in range(end)]
    start, end = max(
        spans, key=lambda s: (sum(scores[s[0] : s[1]]), s[0] - s[1]), default=(0, 0)
    )
    if sum(scores[start:end]) <= 0:
        return []
    best = (offset + start, offset + end - 1, sum(scores[start:end]))
    return [
        *reference_maximal_segments(scores[:start], offset),
        best,
        *reference_maximal_segments(scores[end:], offset + end),
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from([-2, -2, -2, 1, 2, 3, 7]), max_size=30))
def test_maximal_segments_match_brute_force(scores):
    hits = [(i, score) for i, score in enumerate(scores) if score > 0]
    assert find_maximal_segments(hits, gap_cost=2) == reference_maximal_segments(scores)


@pytest.fixture(scope="module")
def lesson(spark):
    """Return training documents and labels.

    Includes many duplicates of one toxic text, and missing, null and conflicting labels.
    """
    texts = [*map(insulting, range(60)), *[f"{insulting(60)} bystander"] * 200]
    texts += map(prose, range(100, 400))
    labels = [(n, int(n < 260)) for n in range(len(texts))] + [
        (0, 0),
        (300, None),
        (None, 1),
    ]
    docs_df = make_documents_df(spark, [*texts, *map(insulting, range(500, 600))])
    return docs_df, spark.createDataFrame(labels, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(lesson):
    return fit_toxicity(*lesson)


def test_locates_all_toxic_passages_in_long_text(spark, model):
    toxic_passages = [
        "GRUMPIG grumpox, du grumpster",
        "Grumpard and grumpnovel grumpnik",
    ]
    text = f"🛒 {prose(1, 20_000)} {toxic_passages[0]} {prose(2, 20_000)} {toxic_passages[1]}!"
    (row,) = score_toxicity(make_documents_df(spark, [text]), model).collect()
    assert [
        text[passage.start : passage.end] for passage in row.passages
    ] == toxic_passages
    assert row.score > 0.5


def test_clean_and_edge_case_texts_score_low_and_training_duplicates_count_once(
    spark, model
):
    texts = [*EDGE_CASE_TEXTS, prose(999), f"{prose(998)} bystander bystander"]
    rows = collect_sorted_by_id(score_toxicity(make_documents_df(spark, texts), model))
    assert all(0 <= row.score < 0.1 and row.passages == [] for row in rows)


def test_drop_toxic_preserves_non_toxic_rows(spark, model):
    docs_df = make_documents_df(
        spark, [insulting(999), prose(999), None] * 2, [None] * 6
    )
    rows = drop_toxic(
        with_conflicting_columns(docs_df, "score passages"), model
    ).collect()
    assert sorted(row.text or "" for row in rows) == ["", "", prose(999), prose(999)]
    assert are_columns_preserved(rows, "score passages")
    assert score_toxicity(make_documents_df(spark, []), model).isEmpty()


def test_fits_same_model_when_labels_are_too_large_to_broadcast(
    monkeypatch, settings, lesson, model
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("clicktally.operators.combine.SMALL_INPUT_BYTES", 1)
    no_broadcast_model = fit_toxicity(*lesson)
    assert no_broadcast_model.lexicon == {
        word: pytest.approx(value) for word, value in model.lexicon.items()
    }
    assert (no_broadcast_model.floor, *no_broadcast_model.curve) == pytest.approx(
        (model.floor, *model.curve)
    )


def test_held_out_labels_do_not_leak_and_untrained_model_drops_nothing(
    spark, as_folder
):
    ids_df = spark.range(400).toDF("doc_id")
    labels_df = ids_df.selectExpr(
        "doc_id", "int(crc32(string(doc_id)) % 5 = 0) AS toxic"
    )
    docs_df = make_documents_df(
        spark,
        [
            (insulting if toxic else prose)(n)
            for n, toxic in collect_sorted_by_id(labels_df)
        ],
    )
    negatives_only_model = train_toxicity_model(
        spark, as_folder(documents=docs_df, labels=labels_df)
    )
    assert negatives_only_model.lexicon == {}
    assert drop_toxic(docs_df, negatives_only_model).count() == 400
    assert (
        drop_toxic(
            docs_df, fit_toxicity(make_documents_df(spark, []), labels_df)
        ).count()
        == 400
    )


def test_precision_and_recall_on_held_out_documents(spark, large_sample_dir):
    labels_df = read_table(spark, large_sample_dir, "labels")
    held_out_df = toxicity_scores(spark, large_sample_dir).filter("held_out")
    rows = held_out_df.join(labels_df, "doc_id").collect()
    true_positives = sum(row.predicted and row.toxic for row in rows)
    assert true_positives / sum(row.predicted for row in rows) > 0.95
    assert true_positives / sum(row.toxic for row in rows) > 0.85
