"""Locate tokenizer files and encode text with the ``tokenizers`` library."""

import os
import struct
from collections.abc import Callable, Sequence
from pathlib import Path
from unicodedata import is_normalized

from tokenizers import Tokenizer

MAX_CACHE_BYTES = 160 * 2**20
BYTES_PER_ENTRY = 120
TRAILING_PUNCTUATION = b",.:;!?#$%&*"
PROBE_TEXT = " It's a  probe,\tof 2 lines .\r\nThe QUIXOTICAL Größe. end "


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return str(Path(folder, name))


class TextEncoder:
    """Encodes UTF-8 text as token IDs without special tokens, then appends ``end_id``.

    The tokenizer file is loaded on the driver, so executors do not need a copy.

    ``by_word`` enables a size-limited per-word cache. It requires a tokenizer that discards
    whitespace and splits letters from punctuation, so that a text's IDs are the concatenation of
    its words' IDs. Raises ``ValueError`` if this does not hold for a probe text.
    """

    def __init__(self, path: str, end_id: int, by_word: bool = False) -> None:
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end = _pack_ids([end_id])
        self._words = _WordEncoder(self._tokenizer) if by_word else None
        if (
            self(PROBE_TEXT.encode())
            != _encode(self._tokenizer, PROBE_TEXT.encode()) + self._end
        ):
            raise ValueError(
                "this tokenizer looks across white space; do not encode it by word"
            )

    def __call__(self, text: bytes) -> bytes:
        """Return the text's token IDs, packed as little-endian unsigned 32-bit integers."""
        if self._words is None:
            return _encode(self._tokenizer, text) + self._end
        return b"".join(map(self._words.__getitem__, text.split())) + self._end


class WordCache(dict):
    """Cache of packed token IDs by word, computed with ``encode`` on a cache miss.

    The cache is cleared once it exceeds ``limit`` bytes, which affects speed but not results.
    """

    def __init__(
        self, encode: Callable[[bytes], bytes], limit: int = MAX_CACHE_BYTES
    ) -> None:
        self._encode = encode
        self._limit = limit
        self._size = 0

    def __missing__(self, word: bytes) -> bytes:
        ids = self._encode(word)
        if self._size > self._limit:
            self.clear()
            self._size = 0
        self[word] = ids
        self._size += len(word) + len(ids) + BYTES_PER_ENTRY
        return ids


class _CharNormalizationMap(dict):
    """Maps each letter to its normalized mid-word form, and any other code point to a space."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer

    def __missing__(self, code_point: int) -> str:
        word = f"a{chr(code_point)}a"
        normalized = self._normalizer.normalize_str(word) if self._normalizer else word
        (pre_token, _), *rest = self._splitter.pre_tokenize_str(normalized)
        self[code_point] = pre_token[1:-1] if word.isalpha() and not rest else " "
        return self[code_point]


class _WordEncoder(WordCache):
    """Encodes individual words with a tokenizer and caches the results.

    Most uncached words are purely alphabetic. These are passed directly to the tokenizer's model,
    since normalizing and pre-tokenizing each one would cost several times as much as the merges.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__(self._ids_of)
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._spellings = _CharNormalizationMap(tokenizer)

    def _ids_of(self, word: bytes) -> bytes:
        stripped = word.rstrip(TRAILING_PUNCTUATION)
        text = word.decode()
        if stripped != word and stripped[-1:].isalpha():
            return self[stripped] + self[word[len(stripped) :]]
        if " " not in (normalized := text.translate(self._spellings)) and is_normalized(
            "NFC", text
        ):
            return _pack_ids([token.id for token in self._model.tokenize(normalized)])
        return _encode(self._tokenizer, word)


def _encode(tokenizer: Tokenizer, text: bytes) -> bytes:
    return _pack_ids(tokenizer.encode(text.decode(), add_special_tokens=False).ids)


def _pack_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
