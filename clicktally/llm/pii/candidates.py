"""Candidate entity spans and their segment-level features.

Every entity contains a cue: a digit, an at sign, a title, two capitalised words, or the value of a
name or credential field. Text away from cues has only one possible segmentation, so a document
splits into independent regions.
"""

import ipaddress
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple
from zlib import crc32

import regex

from clicktally.llm.pii.patterns import extract_digits, iban_remainder, passes_luhn

# Maximum entity length, in tokens and in whitespace-delimited words.
MAX_TOKENS, MAX_WORDS = 16, 7
NUM_FEATURE_BUCKETS = 2**22

TOKEN_PATTERN = regex.compile(r"([\p{L}\p{M}\p{N}_]+)|\S")
CUE_PATTERNS = (
    regex.compile(r"[0-9@]+|[\[(]at[\])]"),
    regex.compile(
        r"\p{Lu}\p{Ll}++(?:(?<=\b(?:Mr|Mrs|Ms|Dr|Prof))\.)? (?=\p{Lu}\p{Ll})\K"
    ),
    regex.compile(r"ame(?<=\b[Nn]ame)(?: is|:) \K\p{Lu}"),
    regex.compile(r"[:=](?<=(?i:password|passwd|secret|token|key)\W{1,3}) ?[\"']?\K\w"),
)
# Context window: up to four words on either side of a cue, within the same line.
LEFT_CONTEXT_PATTERN = regex.compile(r"(?r)(?:\S{1,40}[^\S\n]{1,4}){0,4}\S{0,200}")
RIGHT_CONTEXT_PATTERN = regex.compile(r"\S{0,200}(?:[^\S\n]{1,4}\S{1,40}){0,4}")
EMAIL_LIKE_PATTERN = regex.compile(
    r"[\w.%+-]+(@| ?[\[(]at[\])] ?)[\w-]+((\.| ?[\[(]dot[\])] ?)[\w-]+)+"
)
IBAN_LIKE_PATTERN = regex.compile(r"[A-Z]{2}[0-9]{2}( ?[A-Z0-9]){11,30}")
CARD_LIKE_PATTERN = regex.compile(r"[0-9]([ -]?[0-9]){12,18}")
IP_LIKE_PATTERN = regex.compile(
    r"[0-9]+(\.[0-9]+){3}|[0-9a-fA-F]+(::?[0-9a-fA-F]+){2,}"
)


class Token(NamedTuple):
    start: int
    end: int
    is_word: bool
    lower: str
    # The word shape, such as "Aa" for a capitalised word, or the character itself for punctuation.
    shape: str
    is_cue: bool
    after_space: bool


class Candidate(NamedTuple):
    """A candidate span over the half-open token range ``[first, stop)``."""

    first: int
    stop: int
    features: list[int]


def slot_of(feature: str) -> int:
    return crc32(feature.encode()) % NUM_FEATURE_BUCKETS


def find_cue_regions(text: str) -> Iterator[list[Token]]:
    """Yield the tokens of each cue's context window, merging windows that overlap."""
    start, end, cues = 0, -1, []
    for cue in sorted(
        match.start() for pattern in CUE_PATTERNS for match in pattern.finditer(text)
    ):
        context_start = (
            cue if cue < end else LEFT_CONTEXT_PATTERN.match(text, 0, cue).start()
        )
        if context_start > end:
            if cues:
                yield _tokenize(text, start, end, cues)
            start, cues = context_start, []
        end = max(end, RIGHT_CONTEXT_PATTERN.match(text, cue).end())
        cues.append(cue)
    if cues:
        yield _tokenize(text, start, end, cues)


def generate_candidates(text: str, tokens: list[Token]) -> Iterator[Candidate]:
    """Yield the bounded-length spans that contain a cue and no plain word, ordered by end position.

    A plain word is alphabetic and not title case, is separated from every cue by whitespace, and is
    not next to a square bracket.
    """
    cumulative_cues = [0, *accumulate(token.is_cue for token in tokens)]
    word_ids = list(accumulate(int(token.after_space) for token in tokens))
    cue_word_ids = {word_id for word_id, token in zip(word_ids, tokens) if token.is_cue}
    shapes = ["", *(token.shape for token in tokens), ""]
    is_plain = [
        shape in ("a", "A")
        and word_id not in cue_word_ids
        and not {prev_shape, next_shape} & {"[", "]"}
        for word_id, prev_shape, shape, next_shape in zip(
            word_ids, shapes, shapes[1:], shapes[2:]
        )
    ]
    for stop, last_token in enumerate(tokens, 1):
        if not last_token.is_word:
            continue
        for first in range(stop - 1, max(stop - MAX_TOKENS, 0) - 1, -1):
            if is_plain[first] or word_ids[stop - 1] - word_ids[first] >= MAX_WORDS:
                break
            if cumulative_cues[stop] > cumulative_cues[first] and (
                tokens[first].is_word or tokens[first].shape in "+("
            ):
                features = _features(text, tokens, first, stop)
                yield Candidate(first, stop, [*map(slot_of, features)])


def _tokenize(text: str, start: int, end: int, cues: list[int]) -> list[Token]:
    tokens, cue_index, prev_end = [], 0, start
    for match in TOKEN_PATTERN.finditer(text, start, end):
        prev_cue_index = cue_index
        while cue_index < len(cues) and cues[cue_index] < match.end():
            cue_index += 1
        word = match[0]
        is_word = bool(match[1])
        after_space = match.start() > prev_end
        shape = _word_shape(word) if is_word else word
        tokens.append(
            Token(
                *match.span(),
                is_word,
                word.lower(),
                shape,
                cue_index > prev_cue_index,
                after_space,
            )
        )
        prev_end = match.end()
    return tokens


def _word_shape(word: str) -> str:
    if word.isdigit():
        return "9"
    if not word.isalpha():
        return "a9" if len(word) < 16 else "a9a9"
    return (
        "Aa"
        if word[0].isupper() and word[1:].islower()
        else "A" if word.isupper() else "a"
    )


def _detect_valid_format(span: str) -> str:
    """Label the span by its format (card, IBAN, IP or email) and whether it passes validation."""
    if CARD_LIKE_PATTERN.fullmatch(span):
        return "luhn" if passes_luhn(extract_digits(span)) else "not luhn"
    if IBAN_LIKE_PATTERN.fullmatch(span):
        return "iban" if iban_remainder(span.replace(" ", "")) == 1 else "not iban"
    if IP_LIKE_PATTERN.fullmatch(span):
        try:
            return f"ip{ipaddress.ip_address(span).version}"
        except ValueError:
            return "not ip"
    return "mailbox" if EMAIL_LIKE_PATTERN.fullmatch(span) else "none"


def _span_shape(tokens: list[Token]) -> str:
    return "".join(
        [" " + token.shape if token.after_space else token.shape for token in tokens]
    )


def _features(text: str, tokens: list[Token], first: int, stop: int) -> list[str]:
    span_tokens = tokens[first:stop]
    left_context = tokens[max(first - 5, 0) : first]
    right_context = tokens[stop : stop + 2]
    span = text[span_tokens[0].start : span_tokens[-1].end]
    shape = _span_shape(span_tokens).lstrip()
    digit_group_lengths = [
        token.end - token.start for token in span_tokens if token.shape == "9"
    ]
    *_, second_prev_word, prev_word = [
        "",
        "",
        *(token.lower for token in left_context if token.is_word),
    ]
    validity = _detect_valid_format(span)
    left_shape = (
        _span_shape(left_context[-2:]).lstrip() + " " * span_tokens[0].after_space
    )
    attached_left = bool(left_context) and not (
        span_tokens[0].after_space or left_context[-1].after_space
    )
    attached_right = (
        len(right_context) == 2
        and right_context[1].is_word
        and " " not in _span_shape(right_context)
    )
    return [
        f"validity {validity}",
        f"whole {validity} {attached_left} {attached_right}",
        f"outline {shape}",
        f"groups {shape} {digit_group_lengths}",
        f"digits {min(sum(digit_group_lengths), 24)} {validity}",
        f"length {len(span).bit_length()} {span_tokens[0].shape} {span_tokens[-1].shape}",
        f"opening {span_tokens[0].lower[:4]} {span_tokens[0].shape} {len(span_tokens) == 1}",
        f"first {span_tokens[0].lower} {shape}",
        f"last {span_tokens[-1].lower}",
        f"lead {left_shape} {span_tokens[0].shape}",
        f"trail {span_tokens[-1].shape}{_span_shape(right_context)}",
        f"word before {prev_word}",
        f"word before {prev_word} {shape}",
        f"words before {second_prev_word} {prev_word}",
    ]
