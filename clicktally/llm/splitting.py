"""Regex pre-tokenization that exactly matches the tokenizer libraries.

The ``regex`` module may support a newer Unicode version than those libraries. It can classify a
recently added character as a letter or digit while they treat it as unassigned, which would shift
the token boundaries. Such characters are masked with an unassigned code point during matching.
"""

import sys
from collections.abc import Callable, Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Regex
from tokenizers.normalizers import Replace

UNASSIGNED_CHAR = "\U0010ffff"

Splitter = Callable[[pa.Array], Iterator[list[str]]]


def make_splitter(pattern: str) -> Splitter:
    """Return a function that yields the ``pattern`` matches for each text in a null-free array."""
    return partial(_split_texts, pattern, _build_unsupported_char_class())


def _split_texts(pattern: str, too_new: str, texts: pa.Array) -> Iterator[list[str]]:
    token_regex = regex.compile(pattern)
    for scalar, has_unsupported in zip(
        texts, pc.match_substring_regex(texts, too_new).to_pylist()
    ):
        text = scalar.as_py()
        if has_unsupported:
            matches = token_regex.finditer(regex.sub(too_new, UNASSIGNED_CHAR, text))
            yield [text[match.start() : match.end()] for match in matches]
        else:
            yield token_regex.findall(text)


@cache
def _build_unsupported_char_class() -> str:
    """Build a character class of code points assigned in ``regex`` but not in ``tokenizers``."""
    all_chars = "".join(map(chr, range(sys.maxunicode + 1)))
    assigned = regex.sub(r"[\p{Cn}\p{Cs}\p{Co}]+", "", all_chars)
    unsupported = Replace(Regex(r"\P{Cn}"), "").normalize_str(assigned)
    code_points = np.array([*map(ord, unsupported + UNASSIGNED_CHAR)])
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return "[" + "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs) + "]"
