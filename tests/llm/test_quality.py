"""Tests for quality rules, using hand-computed and brute-force counts as the reference."""

import random
import re
from collections import Counter

import duckdb
import pytest

from clicktally.llm.quality import QualityRule, evaluate_quality
from clicktally.llm.queries import quality_verdicts, read_table
from clicktally.llm.sql import QUALITY_VERDICTS_SQL
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    prose,
    are_columns_preserved,
    with_conflicting_columns,
)


def brute_force_quality(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_counts_match_brute_force_on_edge_case_boundary_and_long_texts(
    spark, as_folder
):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(["a ", "b ", "#", "\n", "\r"], k=60)) for _ in range(40)
    ]
    half_repeated = " ".join(["x"] * 30 + [f"w{n}" for n in range(30)])
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        half_repeated,
        f"x {half_repeated}",
        prose(1, 60_000),
        "a " * 60_000,
    ]
    rows = collect_sorted_by_id(
        quality_verdicts(spark, as_folder(documents=make_documents_df(spark, texts)))
    )
    assert [row[1:7] for row in rows] == [
        brute_force_quality(text or "") for text in texts
    ]
    assert not any(row.kept and row.base_failed for row in rows)


def test_low_quality_texts_fail_expected_rules(spark):
    words = prose(2).split()
    failing_text_by_rule = {
        "symbol_ratio": " ".join(f"{word}##" for word in words),
        "letter_word_ratio": " 17 ".join(words),
        "capital_ratio": prose(2).upper(),
        "stop_word_ratio": " ".join(word for word in words if len(word) > 3),
        "mean_word_length": " ".join(word * 4 for word in words),
        "dup_line_ratio": prose(2) + "\nhome" * 15,
        "bullet_line_ratio": "- " + prose(2).replace("\n", "\n- "),
        "ellipsis_line_ratio": prose(2).replace(".", "..."),
    }
    *failing_rows, clean_row = collect_sorted_by_id(
        evaluate_quality(
            make_documents_df(spark, [*failing_text_by_rule.values(), prose(2)])
        )
    )
    assert all(
        rule in row.failed_rules and not row.kept
        for rule, row in zip(failing_text_by_rule, failing_rows)
    )
    assert clean_row.kept and clean_row.failed_rules == []


def test_custom_rules_are_applied_and_validated(spark):
    docs_df = make_documents_df(spark, ["a b", "a b c", None])
    assert [
        row.kept
        for row in collect_sorted_by_id(
            evaluate_quality(docs_df, [QualityRule("n_words", 1, 2)])
        )
    ] == [1, 0, 0]
    assert all(row.kept for row in evaluate_quality(docs_df, []).collect())
    with pytest.raises(ValueError, match="no_such"):
        evaluate_quality(docs_df, [QualityRule("no_such")])


def test_verdicts_match_labels_in_single_shuffle_free_jvm_stage(
    spark, sample_dir, capsys
):
    verdicts_df = quality_verdicts(spark, sample_dir)
    verdicts_df.explain()
    assert not re.search("Exchange|Python|Generate", capsys.readouterr().out)
    rows = verdicts_df.join(read_table(spark, sample_dir, "labels"), "doc_id").collect()
    assert all(row.kept == bool(row.quality) for row in rows if not row.base_failed)


def test_verdicts_match_reference_sql(spark, sample_dir, as_folder):
    sample_df = read_table(spark, sample_dir, "documents").select("doc_id", "text")
    input_dir = as_folder(
        documents=sample_df.union(make_documents_df(spark, EDGE_CASE_TEXTS))
    )
    with duckdb.connect() as connection:
        connection.read_parquet(f"{input_dir}/documents.parquet/*.parquet").create_view(
            "documents"
        )
        expected = connection.sql(QUALITY_VERDICTS_SQL).to_arrow_table()
    assert_same_rows(quality_verdicts(spark, input_dir).toArrow(), expected)


def test_handles_duplicate_rows_null_ids_column_conflicts_and_empty_input(spark):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [prose(3)] * 2, [None, None]),
        "words lines kept n_words",
    )
    rows = evaluate_quality(docs_df).collect()
    assert [(row.kept, row.n_words) for row in rows] == [(True, 120)] * 2
    assert are_columns_preserved(rows, "words lines")
    assert evaluate_quality(make_documents_df(spark, [])).isEmpty()
