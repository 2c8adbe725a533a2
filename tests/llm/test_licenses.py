"""Tests for license scanning, checked against brute-force passage-to-template matching."""

import random
import re
from itertools import pairwise

import pytest
import regex

from clicktally.llm import license_templates as wordings
from clicktally.llm.license_templates import TEMPLATES, LicenseTemplate
from clicktally.llm.licenses import (
    NORMALIZED_WORD_PATTERN,
    PARAGRAPH_END_PATTERN,
    SENTENCE_END_PATTERN,
    scan_licenses,
)
from clicktally.llm.queries import document_licenses, read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    prose,
    are_columns_preserved,
    with_conflicting_columns,
)


def bigrams(text):
    return set(
        pairwise(
            regex.findall(
                NORMALIZED_WORD_PATTERN, text.lower().replace("licenc", "licens")
            )
        )
    )


def brute_force_licenses(text, threshold):
    templates = [(template.license, bigrams(template.text)) for template in TEMPLATES]
    splits = (
        regex.split(pattern, text)
        for pattern in (PARAGRAPH_END_PATTERN, "\n", SENTENCE_END_PATTERN)
    )
    best_matches = []
    for passage in {text}.union(*splits):
        grams = bigrams(passage)
        best_matches += [
            min(
                (
                    -2 * len(grams & ref_grams) / (len(grams) + len(ref_grams)),
                    name,
                    passage,
                )
                for name, ref_grams in templates
            )
        ]
    return [
        (name, passage, -neg_dice)
        for neg_dice, name, passage in sorted(best_matches)
        if -neg_dice >= threshold
    ]


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_pruned_scan_matches_brute_force(spark, threshold):
    rng = random.Random(1)

    def add_noise(template):
        words = [word for word in template.text.split(" ") if rng.random() > 0.08]
        return " ".join(words + prose(rng.random(), rng.randint(0, 4)).split())

    texts = [*EDGE_CASE_TEXTS, *map(add_noise, TEMPLATES[::3] + TEMPLATES[-15:] * 2)]
    rows = collect_sorted_by_id(
        scan_licenses(make_documents_df(spark, texts), threshold=threshold)
    )
    expected = [brute_force_licenses(text or "", threshold) for text in texts]
    assert [list(map(tuple, row.matches)) for row in rows] == expected
    assert 20 < sum(map(bool, expected)) < len(texts)


def test_detects_and_classifies_notices_at_any_position(spark):
    bsd_notice = wordings.BSD_CONDITIONS + wordings.BSD_DISCLAIMER
    apache_comment = wordings.APACHE_GRANT.replace("\n", "\n# ")
    cases = [
        (f"{prose(1, 30_000)}\nRELEASED under the  MIT licence!", "MIT"),
        (
            f"{prose(2, 5)}. Licensed under CC BY-NC-SA 4.0. {prose(3, 5)}",
            "CC-BY-NC-SA-4.0",
        ),
        (f"{prose(4)}\n#{apache_comment}\n{prose(5)}", "Apache-2.0"),
        (f"Copyright 2020 Nobody\n{bsd_notice}", "BSD-2-Clause"),
        (
            "Her driving license was released under the counter, and the MIT campus was far",
            None,
        ),
    ]
    rows = collect_sorted_by_id(
        scan_licenses(make_documents_df(spark, [text for text, _ in cases]))
    )
    assert [row.license for row in rows] == [expected for _, expected in cases]


def test_handles_ties_duplicates_column_conflicts_and_empty_input(spark):
    tied_templates = [
        LicenseTemplate("B", "free for all"),
        LicenseTemplate("A", "free for all"),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, ["Free for all."] * 2, [None, None]), "passage dice"
    )
    rows = scan_licenses(docs, tied_templates).collect()
    assert [(row.license, row.dice) for row in rows] == [("A", 1.0)] * 2
    assert are_columns_preserved(rows, "passage")
    assert scan_licenses(make_documents_df(spark, []), tied_templates).isEmpty()
    with pytest.raises(ValueError, match="two words"):
        scan_licenses(docs, [LicenseTemplate("A", "free")])


def test_scans_sample_without_shuffle_or_python_udf(spark, sample_dir, capsys):
    scanned_df = document_licenses(spark, sample_dir)
    scanned_df.explain()
    assert not re.search("Exchange|Python", capsys.readouterr().out)
    licensed_df = read_table(spark, sample_dir, "documents").filter(
        "text RLIKE 'icense|rights reserved'"
    )
    expected = {row.doc_id for row in licensed_df.collect()}
    assert {row.doc_id for row in scanned_df.collect() if row.license} == expected
