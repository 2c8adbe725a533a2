"""Tests for byte-level BPE: parity with tiktoken and lossless round trips."""

import sys
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import regex
from hypothesis import given
from hypothesis import settings as example_settings
from hypothesis import strategies as st

from clicktally.llm.bpe import SPLIT_PATTERN, decode_ids, encode_texts, merge_word
from clicktally.llm.queries import bpe_round_trip
from clicktally.llm.splitting import make_splitter
from clicktally.llm.tokenizing import WordCache
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    prose,
    are_columns_preserved,
    with_conflicting_columns,
)


def reference_encode(text, ranks):
    (words,) = make_splitter(SPLIT_PATTERN)(pa.array([text]))
    return [token_id for word in words for token_id in merge_word(word.encode(), ranks)]


@example_settings(deadline=None, database=None)
@given(
    text=st.text("aethn=-0 '\n") | st.text(st.characters(exclude_categories=("Cs",)))
)
def test_splitting_and_merging_match_tiktoken(ranks, library_bpe, text):
    assert reference_encode(text, ranks) == library_bpe.encode_ordinary(text)


def test_splitting_matches_tiktoken_for_all_assigned_characters(ranks, library_bpe):
    all_chars = "".join(map(chr, range(sys.maxunicode + 1)))
    # After a letter or digit, "'s" is one token. Any other character is grouped with the apostrophe.
    text = "'s".join(regex.sub(r"[\p{Cn}\p{Cs}\p{Co}]+", "", all_chars))
    assert np.array_equal(
        reference_encode(text, ranks), library_bpe.encode_ordinary(text)
    )


def test_round_trip_is_lossless_for_edge_case_and_long_texts(
    spark, as_folder, library_bpe
):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(1, 40_000),
        "ab" * 5_000,
        " " * 999,
        *map(prose, range(20)),
    ]
    texts.append("'s".join(map(chr, range(0x10000, 0x40000, 97))))
    rows = collect_sorted_by_id(
        bpe_round_trip(spark, as_folder(documents=make_documents_df(spark, texts)))
    )
    for row, text in zip(rows, texts, strict=True):
        ids = np.array(library_bpe.encode_ordinary(text or ""), "<u4")
        digests = (
            sha256(content).hexdigest() for content in (ids, (text or "").encode())
        )
        assert row[1:] == (len(ids), *digests)


def test_preserves_columns_across_small_blocks_and_batches(
    spark, settings, ranks, library_bpe
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    texts = [prose(n % 6, n % 6 * 4) for n in range(40)] + [None] * 25
    docs = with_conflicting_columns(
        make_documents_df(spark, texts, [None] * 65), "row block id token ids decoded"
    )
    rows = decode_ids(encode_texts(docs, ranks, block_bytes=200), ranks).collect()
    assert Counter(row.decoded.decode() for row in rows) == Counter(
        text or "" for text in texts
    )
    assert all(
        row.ids == library_bpe.encode_ordinary(row.decoded.decode()) for row in rows
    )
    assert are_columns_preserved(rows, "row block id token")


def test_word_cache_memoizes_and_evicts_when_full():
    misses = []
    cache = WordCache(lambda word: misses.append(word) or word[::-1], limit=2_000)
    assert [cache[b"ab"], cache[b"ab"]] == [b"ba", b"ba"] and misses == [b"ab"]
    words = [b"%d" % n for n in range(1_000)]
    assert all(cache[word] == word[::-1] and len(cache) < 20 for word in words)


def test_ids_are_unchanged_when_bucket_exceeds_memory_limit(
    spark, monkeypatch, ranks, library_bpe
):
    monkeypatch.setattr("clicktally.llm.bpe.BUCKET_BYTES", 500)
    texts = [prose(n % 5) for n in range(20)]
    rows = collect_sorted_by_id(
        encode_texts(make_documents_df(spark, texts), ranks, block_bytes=1_000)
    )
    assert [row.ids for row in rows] == [*map(library_bpe.encode_ordinary, texts)]


def test_decode_handles_null_and_unknown_ids(spark, ranks):
    input_rows = [(0, None), (1, []), (2, [ranks[b"a"], None, -1, ranks[b"b"]])]
    rows = collect_sorted_by_id(
        decode_ids(
            spark.createDataFrame(input_rows, "doc_id long, ids array<int>"), ranks
        )
    )
    assert [row.decoded.decode() for row in rows] == ["", "", "a\ufffd\ufffdb"]


def test_empty_input_returns_empty_output(spark, ranks):
    assert decode_ids(
        encode_texts(make_documents_df(spark, []).select("text"), ranks), ranks
    ).isEmpty()
