"""High-confidence PII detection using regular expressions and validators."""

import re
from collections.abc import Iterator

BASE_ENTITY_TYPES = ("email", "ip", "card", "phone")
ENTITY_TYPES = (*BASE_ENTITY_TYPES, "iban", "ssn", "secret", "name", "address")

# (entity type, start, exclusive end), with offsets in code points.
Span = tuple[str, int, int]

# A match only counts if group 1 participated. Other matches consume a run that cannot start a valid
# match, so the regex engine does not retry from every character in that run.
EMAIL_PATTERN = re.compile(
    r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"
)
IP_PATTERN = re.compile(r"[0-9]++((?:\.[0-9]++){3})?")
CARD_PATTERN = re.compile(r"[0-9]((?:[\x20-]?[0-9])++)")
PHONE_PATTERN = re.compile(r"\+([0-9][\x20().0-9-]+[0-9])")
NON_DIGIT_PATTERN = re.compile(r"[^0-9]+")


def extract_digits(text: str) -> str:
    return NON_DIGIT_PATTERN.sub("", text)


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def has_byte_parts(address: str) -> bool:
    octets = (octet.lstrip("0") for octet in address.split("."))
    return all(len(octet) <= 3 and int(octet or "0") <= 255 for octet in octets)


def iban_remainder(iban: str) -> int:
    """Return the ISO 13616 mod-97 remainder of an alphanumeric IBAN, which is 1 if it is valid."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def find_base_spans(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches per entity type, skipping any that fail validation."""
    rules = []
    if "@" in text:
        rules += [("email", EMAIL_PATTERN, bool)]
    if text and not NON_DIGIT_PATTERN.fullmatch(text):
        rules += [
            ("ip", IP_PATTERN, has_byte_parts),
            ("card", CARD_PATTERN, _is_card),
            ("phone", PHONE_PATTERN, _is_phone),
        ]
    for kind, pattern, is_valid in rules:
        for match in pattern.finditer(text):
            if match.lastindex and is_valid(match[0]):
                yield kind, *match.span()


def _is_card(number: str) -> bool:
    digits = extract_digits(number)
    return 16 <= len(digits) <= 19 and passes_luhn(digits)


def _is_phone(number: str) -> bool:
    return 8 <= len(extract_digits(number)) <= 15
