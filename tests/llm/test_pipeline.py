"""Tests for each corpus pipeline stage. Insults and addresses are made up for the tests."""

from collections import Counter

import corpus_pipeline
from clicktally.sources.scratch import materialize
from tests.llm.corpus import (
    make_documents_df,
    insulting,
    prose,
    are_columns_preserved,
    with_conflicting_columns,
)

CONFLICTING_COLUMNS = "score fingerprint spans size copies ids"


def test_each_stage_transforms_previous_stage_output(spark, as_folder, library_bpe):
    clean_texts = [prose(n) for n in range(100, 250)]
    long_text = prose(1, 20_000)
    pii_text = f"{prose(2)} write to someone@example.com"
    non_toxic_texts = [
        *clean_texts,
        clean_texts[0],
        clean_texts[1].title(),
        long_text,
        f"{long_text} end",
        pii_text,
        None,
        "",
    ]
    texts = [*map(insulting, range(50)), *non_toxic_texts]
    sources = [("a", "b", None)[n % 3] for n in range(len(texts))]
    docs_df = make_documents_df(spark, texts, source=sources).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    docs_df = with_conflicting_columns(
        docs_df.union(docs_df.filter("doc_id = 60")), CONFLICTING_COLUMNS
    )
    labels_df = spark.range(5, 190).selectExpr("id AS doc_id", "int(id < 50) AS toxic")
    input_dir = as_folder(documents=docs_df, labels=labels_df)

    current_df, stage_outputs = docs_df, []
    for _, stage in corpus_pipeline.STAGES:
        assert current_df.columns == docs_df.columns
        current_df = materialize(stage(spark, current_df, input_dir))
        stage_outputs.append(current_df.collect())
    non_toxic, deduplicated, masked, mixed, tokenized = stage_outputs

    assert Counter(row.text for row in non_toxic) == Counter(
        [*non_toxic_texts, texts[60]]
    )
    assert Counter(row.text for row in deduplicated) == Counter(
        [*clean_texts, long_text, pii_text, None]
    )
    changed_texts = {row.text for row in masked} - {row.text for row in deduplicated}
    assert len(masked) == len(deduplicated) and changed_texts == {
        f"{prose(2)} write to [EMAIL]"
    }
    assert all(row.n_chars == (row.text and len(row.text)) for row in masked)
    copy_counts = Counter(row.doc_id for row in mixed)
    assert max(copy_counts.values()) in (2, 3) and len(copy_counts) < len(masked)
    assert are_columns_preserved(mixed, CONFLICTING_COLUMNS)
    decoded = Counter((row.doc_id, library_bpe.decode(row.ids)) for row in tokenized)
    assert decoded == Counter((row.doc_id, row.text) for row in mixed)


def test_empty_input_returns_empty_output(spark, as_folder):
    labels_df = spark.createDataFrame([], "doc_id long, toxic int")
    input_dir = as_folder(
        documents=make_documents_df(spark, [], source=[]), labels=labels_df
    )
    assert corpus_pipeline.run(spark, input_dir).isEmpty()
