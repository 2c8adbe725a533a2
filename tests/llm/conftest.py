"""Fixtures for the corpus operators."""

import pytest
import tiktoken

from clicktally.llm.bpe import SPLIT_PATTERN, read_ranks
from clicktally.llm.queries import BYTE_RANKS
from clicktally.llm.tokenizing import get_tokenizer_path


@pytest.fixture(scope="session")
def ranks():
    return read_ranks(get_tokenizer_path(BYTE_RANKS))


@pytest.fixture(scope="session")
def library_bpe(ranks):
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture
def as_folder(tmp_path):
    """Return a function that writes named DataFrames as Parquet and returns their directory."""

    def write_tables(**tables):
        for name, df in tables.items():
            df.write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write_tables
