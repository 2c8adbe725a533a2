"""Tests for BWT merging against suffix sorting, and repeated span removal against brute force."""

import random
from collections import Counter
from hashlib import sha256
from itertools import groupby, pairwise
from os.path import commonprefix

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clicktally.llm import bwt
from clicktally.llm.queries import repeated_passages
from clicktally.llm.repeats import remove_repeated_spans
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    prose,
    are_columns_preserved,
    with_conflicting_columns,
)

BYTE_STRINGS = st.lists(st.sampled_from([0, 0, 1, 255]), max_size=30).map(bytes)


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(BYTE_STRINGS, min_size=1, max_size=4), min_size=1, max_size=4),
    st.integers(1, 40),
)
def test_bwt_merge_matches_sorted_suffix_order(shards, depth):
    strings = [string for shard in shards for string in shard]
    merged = bwt.merge([bwt.transform(shard) for shard in shards], depth)
    suffixes = list(zip(merged.string.tolist(), merged.length.tolist()))
    assert sorted(suffixes) == [
        (i, length)
        for i, string in enumerate(strings)
        for length in range(len(string) + 1)
    ]
    prefixes = [
        strings[i][len(strings[i]) - length :][:depth] for i, length in suffixes
    ]
    assert prefixes == sorted(prefixes)
    assert merged.lcp.tolist() == [
        0,
        *(len(commonprefix(pair)) for pair in pairwise(prefixes)),
    ]
    if depth > 30:
        assert merged.bwt.tolist() == bwt.transform(strings).tolist()


def brute_force_repeats(texts, window_size):
    """Yield the removed spans and remaining bytes of each text by counting every window."""
    encoded_texts = [(text or "").encode() for text in texts]
    counts = Counter(
        b[i : i + window_size]
        for b in encoded_texts
        for i in range(len(b) - window_size + 1)
    )
    for encoded in encoded_texts:
        removal_mask = bytearray(len(encoded))
        for i in range(len(encoded) - window_size + 1):
            if counts[encoded[i : i + window_size]] > 1:
                removal_mask[i : i + window_size] = b"\1" * window_size
        runs = [
            list(run)
            for is_removed, run in groupby(
                range(len(encoded)), removal_mask.__getitem__
            )
            if is_removed
        ]
        kept_bytes = bytes(
            byte for byte, is_removed in zip(encoded, removal_mask) if not is_removed
        )
        yield [(run[0], run[-1] + 1) for run in runs], kept_bytes


def test_removes_repeats_of_at_least_400_bytes_without_crossing_document_boundaries(
    spark, as_folder
):
    passage = prose(1, 200).encode("ascii", "ignore").decode()
    long_text = prose(2, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *(f"{delimiter}{passage[:400]}{delimiter}" for delimiter in "12"),
        *(f"{delimiter}{passage[500:899]}{delimiter}" for delimiter in "34"),
        *[prose(3)] * 3,
        *(prose(4), prose(4)[:350], prose(4)[350:]),
        *("z" * 400, "y" * 401, "ab" * 40_000, f"{prose(5)}|{prose(5)}"),
        *(long_text, f"é{long_text[32_000:34_000]}è", f"ê{long_text[-500:]}"),
    ]
    rows = collect_sorted_by_id(
        repeated_passages(spark, as_folder(documents=make_documents_df(spark, texts)))
    )
    for row, text, (spans, kept_bytes) in zip(
        rows, texts, brute_force_repeats(texts, 400), strict=True
    ):
        num_bytes = len((text or "").encode())
        assert row[1:] == (
            num_bytes,
            num_bytes - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
    assert [row.n_removed for row in rows[len(EDGE_CASE_TEXTS) :][:4]] == [
        400,
        400,
        0,
        0,
    ]


@pytest.mark.parametrize("crowded_bytes", [10**6, 60])
def test_matches_brute_force_with_skewed_anchors(spark, crowded_bytes):
    rng = random.Random(1)
    phrases = ["a", "b", "ab", "aaaaaaaa", "a stock phrase", "\x00", "é"]
    texts = ["".join(rng.choices(phrases, k=rng.randrange(25))) for _ in range(60)]
    texts += texts[:3]
    conflicting_columns = "key body spans copies"
    docs_df = with_conflicting_columns(
        make_documents_df(spark, texts, [None] * len(texts)),
        f"{conflicting_columns} kept_bytes",
    )
    rows = remove_repeated_spans(
        docs_df, min_bytes=24, crowded_bytes=crowded_bytes
    ).collect()
    actual = [
        (row.text, (list(map(tuple, row.repeated_spans)), row.kept_bytes))
        for row in rows
    ]
    assert sorted(actual) == sorted(zip(texts, brute_force_repeats(texts, 24)))
    assert are_columns_preserved(rows, conflicting_columns)


def test_empty_input_returns_empty_output(spark):
    assert remove_repeated_spans(make_documents_df(spark, [])).isEmpty()
