"""Tests for the token store: round trips, the chunk index and parity with ``tokenizers``."""

from collections import Counter
from itertools import accumulate
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from clicktally.llm.planes import (
    BIT_PLANES,
    BYTE_PLANES,
    pack_block,
    read_block,
    unpack_block,
)
from clicktally.llm.queries import WORD_TOKENIZER, stored_tokens
from clicktally.llm.token_store import (
    read_chunk_index,
    read_token_store,
    write_token_store,
)
from clicktally.llm.tokenizing import TextEncoder, get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    prose,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(get_tokenizer_path(WORD_TOKENIZER), end_id=1, by_word=True)


@pytest.fixture(scope="module")
def library_ids():
    tokenizer = Tokenizer.from_file(get_tokenizer_path(WORD_TOKENIZER))

    def encode_to_bytes(text):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        return np.array([*ids, 1], "<u4").tobytes()

    return encode_to_bytes


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2**32 - 1)), st.sampled_from([BIT_PLANES, BYTE_PLANES]))
def test_block_round_trip_is_lossless(ids, plane_bits):
    assert unpack_block(pack_block(np.array(ids), plane_bits)).tolist() == ids


def test_corrupted_block_raises_error():
    block = pack_block(np.random.default_rng(1).integers(50_000, size=500))
    for corrupted in (
        block[:-9],
        block[:5],
        block[:60] + bytes([block[60] ^ 1]) + block[61:],
    ):
        with pytest.raises(ValueError):
            unpack_block(corrupted)


@settings(deadline=None, database=None)
@given(
    text=st.lists(st.text(max_size=6) | st.sampled_from(EDGE_CASE_TEXTS[1:])).map(
        "".join
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, library_ids, text):
    assert encoder(text.encode()) == library_ids(text)


def test_per_word_encoding_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="white space"):
        TextEncoder(get_tokenizer_path("byte_bpe_50k.json"), end_id=1, by_word=True)


def test_documents_are_stored_in_doc_id_order(spark, as_folder, library_ids):
    texts = [*EDGE_CASE_TEXTS, prose(1, 150_000), *map(prose, range(30))]
    encoded_texts = [library_ids(text) for text in texts]
    offsets = accumulate((len(encoded) // 4 for encoded in encoded_texts), initial=0)
    rows = collect_sorted_by_id(
        stored_tokens(spark, as_folder(documents=make_documents_df(spark, texts)))
    )
    assert [row[1:] for row in rows] == [
        (offset, len(encoded) // 4, crc32(encoded))
        for offset, encoded in zip(offsets, encoded_texts)
    ]


@pytest.mark.parametrize("plane_bits", [BIT_PLANES, BYTE_PLANES])
def test_index_locates_every_chunk(spark, tmp_path, encoder, library_ids, plane_bits):
    texts = [prose(n % 9, n % 9 * 10) for n in range(30)]
    doc_ids = [None if n % 5 == 0 else n % 3 for n in range(30)]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, texts, doc_ids), "lane text_hash ids"
    )
    write_token_store(docs_df, str(tmp_path), encoder, plane_bits, chunk_ids=64)
    (tmp_path / "data/shard-000000-lost.planes").write_bytes(
        b"what a lost executor left"
    )

    rows = sorted(
        read_token_store(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )
    assert Counter((r.doc_id, r.ids) for r in rows) == Counter(
        zip(doc_ids, map(library_ids, texts))
    )
    assert [row.doc_id for row in rows] == sorted(
        doc_ids, key=lambda doc_id: (doc_id is None, doc_id)
    )
    token_stream = np.frombuffer(b"".join(row.ids for row in rows), "<u4")
    chunks = read_chunk_index(spark, str(tmp_path)).collect()
    assert sum(chunk.n_ids for chunk in chunks) == len(token_stream)
    for chunk in chunks:
        with (tmp_path / chunk.file).open("rb") as file:
            file.seek(chunk.offset)
            assert (
                read_block(file)
                == token_stream[chunk.start : chunk.start + chunk.n_ids]
            ).all()
            assert file.tell() == chunk.offset + chunk.n_bytes


def test_empty_input_writes_empty_store(spark, tmp_path, encoder):
    write_token_store(make_documents_df(spark, []), str(tmp_path), encoder)
    assert read_token_store(spark, str(tmp_path)).isEmpty()
