"""Tests for PII detection: patterns against naive regexes, and the tagger against brute force.

All names, addresses, numbers and credentials here are made up for the tests.
"""

import re
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clicktally.llm import queries
from clicktally.llm.pii import semi_crf
from clicktally.llm.pii.candidates import generate_candidates, find_cue_regions
from clicktally.llm.pii.detection import detect_pii, mask_pii
from clicktally.llm.pii.examples import generate_synthetic_examples, make_example
from clicktally.llm.pii.patterns import find_base_spans
from clicktally.llm.pii.semi_crf import (
    LABELS,
    TRANSITION_FEATURES,
    predict_spans,
    fit_tagger,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    prose,
    are_columns_preserved,
    with_conflicting_columns,
)

CARD_NUMBER = "4111111111111111"


@pytest.fixture(scope="module")
def tagger(spark):
    return fit_tagger(generate_synthetic_examples(spark))


def reference_spans(text):
    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_valid_card(match):
        luhn_terms = [
            d if i % 2 == 0 else 2 * d - 9 * (d > 4)
            for i, d in enumerate(extract_digits(match)[::-1])
        ]
        return 16 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 8 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(
        st.sampled_from(
            [*"a@.+- (é1", "0.", "255.", "256", "b@c.d", "+4930", CARD_NUMBER]
        )
    )
)
def test_linear_time_patterns_match_reference_regexes(parts):
    assert list(find_base_spans("".join(parts))) == reference_spans("".join(parts))


def enumerate_segmentations(candidates, num_tokens, start=0):
    """Yield every segmentation of the tokens from ``start`` as (label, candidate or None) pairs."""
    if start == num_tokens:
        yield []
        return
    entities = [
        (label, candidate)
        for candidate in candidates
        if candidate.first == start
        for label in range(1, len(LABELS))
    ]
    for label, candidate in [(0, None), *entities]:
        for rest in enumerate_segmentations(
            candidates, num_tokens, candidate.stop if candidate else start + 1
        ):
            yield [(label, candidate), *rest]


@pytest.mark.parametrize("seed", range(3))
def test_decoding_and_gradient_match_brute_force(seed):
    text = "to 12 34-5"
    (tokens,) = find_cue_regions(text)
    candidates = list(generate_candidates(text, tokens))
    feature_ids = np.union1d(
        [feature_id for candidate in candidates for feature_id in candidate.features],
        TRANSITION_FEATURES,
    )
    weights = np.random.default_rng(seed).normal(
        0, 0.4, (len(feature_ids), len(LABELS))
    )

    def to_spans(segmentation):
        return [
            (LABELS[label], tokens[c.first].start, tokens[c.stop - 1].end)
            for label, c in segmentation
            if c
        ]

    def count_features(segmentation):
        counts, previous_label = np.zeros_like(weights), 0
        for label, candidate in segmentation:
            active_features = [
                TRANSITION_FEATURES[previous_label],
                *(candidate.features if candidate else ()),
            ]
            counts[np.searchsorted(feature_ids, active_features), label] += 1
            previous_label = label
        return counts

    segmentations = list(enumerate_segmentations(candidates, len(tokens)))
    feature_counts = np.array(
        [count_features(segmentation) for segmentation in segmentations]
    )
    scores = (feature_counts * weights).sum(axis=(1, 2))
    decoded = predict_spans(text, dict(zip(feature_ids.tolist(), weights)))
    assert sorted(decoded) == sorted(to_spans(segmentations[scores.argmax()]))

    gold_counts = feature_counts[
        [to_spans(segmentation) for segmentation in segmentations].index(
            [("phone", 6, 10)]
        )
    ]
    lattices = semi_crf._build_lattices(
        text, [{"kind": "phone", "start": 6, "end": 10}]
    )
    gradient = semi_crf._LatticeBatch(
        pa.Table.from_pylist(lattices), feature_ids
    ).gradient(weights)
    expected_counts = np.average(feature_counts, axis=0, weights=np.exp(scores))
    np.testing.assert_allclose(gradient, gold_counts - expected_counts, atol=1e-9)


def test_exact_span_precision_and_recall_on_held_out_examples(tagger):
    true_positives = num_predicted = num_gold = 0
    for text, gold_spans in map(make_example, range(10**6, 10**6 + 800)):
        predicted_spans = set(predict_spans(text, tagger))
        true_positives += len(predicted_spans & set(gold_spans))
        num_predicted = num_predicted + len(predicted_spans)
        num_gold = num_gold + len(gold_spans)
    assert true_positives / num_predicted > 0.95 and true_positives / num_gold > 0.95


def test_masks_pii_without_false_positives(spark, tagger):
    cases = {
        "🛒 mail a.b@example.com, or call (202) 555-0143.": "🛒 mail [EMAIL], or call [PHONE].",
        f"paid {CARD_NUMBER} {CARD_NUMBER} from 192.0.2.17": "paid [CARD] [CARD] from [IP]",
        'so token = "0a1b2c3d4e5f60718293a4b5c6d7e8f901234567" is': 'so token = "[SECRET]" is',
        "ask Dr. Zorblat about 221 Quibble Street today": "ask Dr. [NAME] about [ADDRESS] today",
        "root@192.0.2.17": "[EMAIL]",
    }
    clean_texts = [
        *EDGE_CASE_TEXTS,
        "Apache License, Version 2.0.",
        "in 1999 order 4111111111111112 cost $12.50",
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*cases, *clean_texts]), "spans"
    )
    rows = collect_sorted_by_id(mask_pii(docs_df, tagger))
    assert [row.text for row in rows] == [*cases.values(), *clean_texts]
    assert are_columns_preserved(rows, "spans")


def test_report_lists_spans_by_kind_for_long_texts(
    spark, tagger, as_folder, monkeypatch
):
    monkeypatch.setattr(queries, "fit_tagger", lambda examples: tagger)
    filler = f"{prose(1, 30_000)} {'x' * 200_000} {'7' * 200_000}\n"
    pii_suffix = "+1 (202) 555-0143 and a@example.org and SSN 219-09-9999"
    text = filler + pii_suffix
    input_dir = as_folder(
        documents=make_documents_df(spark, [text, text, None], [None, None, 1])
    )
    null_text_row, first_row, second_row = collect_sorted_by_id(
        queries.personal_data(spark, input_dir)
    )
    base_spans = ",".join(
        ":".join(map(str, span))
        for span in reference_spans(pii_suffix.rjust(len(text)))
    )
    assert first_row == second_row and first_row[1:6] == (
        1,
        0,
        0,
        1,
        sha256(base_spans.encode()).hexdigest(),
    )
    assert first_row.spans == f"{base_spans},ssn:{len(text) - 11}:{len(text)}"
    assert null_text_row[1:] == (0, 0, 0, 0, sha256().hexdigest(), "")
    assert detect_pii(make_documents_df(spark, []), tagger).isEmpty()
