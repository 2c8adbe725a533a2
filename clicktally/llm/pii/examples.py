"""Synthetic annotated sentences for training the tagger when no labelled data is available.

All content is randomly generated: entities, hard negatives that resemble PII, and nonsense filler
words, which teach the tagger not to treat an out-of-vocabulary word as a signal.
"""

import string
from collections.abc import Callable
from random import Random

from pyspark.sql import DataFrame, SparkSession

from clicktally.llm.batches import make_document_udf
from clicktally.llm.columns import with_struct_fields
from clicktally.llm.pii.patterns import iban_remainder, passes_luhn
from clicktally.llm.quality import STOP_WORDS
from clicktally.sources.scratch import materialize

NUM_EXAMPLES = 6000
EXAMPLES_PER_TASK = 1000
EXAMPLE_TYPE = (
    "struct<text: string, spans: array<struct<kind: string, start: int, end: int>>>"
)

# Common given names in English, German, French and Spanish.
GIVEN_NAMES = """
    James John Robert Michael William David Thomas Peter Mary Jane Linda Sarah Emma Alice
    Hans Klaus Stefan Anna Petra Jean Pierre Marie Sophie Juan Carlos Luis Maria Carmen
""".split()
STREET_TYPES = (
    "Street",
    "Avenue",
    "Road",
    "Lane",
    "Drive",
    "Boulevard",
    "St",
    "Ave",
    "Rd",
)

# Format placeholders: # is any digit, % a non-zero digit, x a hex digit, X an uppercase letter or
# digit, and * any letter or digit.
PLACEHOLDER_CHARSETS = {
    "#": string.digits,
    "%": string.digits[1:],
    "x": string.digits + "abcdef",
    "X": string.digits + string.ascii_uppercase,
    "*": string.digits + string.ascii_letters,
}
PHONE_FORMATS = (
    *("+% (###) ###-####", "+%# ## #### ####", "+%# ### #######", "+%##########"),
    *("+%-###-###-####", "(%##) ###-####", "%##-###-####", "%##.###.####"),
    *("0% ## ## ## ##", "0%# #### ####"),
)
CARD_FORMATS = (
    "#" * 16,
    "#" * 16,
    "#### #### #### ####",
    "####-####-####-####",
    "3### ###### #####",
)
IPV6_FORMATS = (":".join(["%xxx"] * 8), "2001:db8::%xxx", "fe80::%xx:xxxx:xxxx")
API_KEY_FORMATS = ("AKIA#" + "X" * 15, "ghp_#" + "*" * 35, "sk_live_#" + "*" * 23)
DIGEST_FORMATS = ("a#" + "x" * 30, "#b" + "x" * 38, "#c" + "x" * 62, "Q#" + "*" * 22)
PLAIN_NUMBER_FORMATS = (
    *(
        "#",
        "%#",
        "%##",
        "19##",
        "20##",
        "%####",
        "%######",
        "%,###",
        "%#.##",
        "%,###,###",
    ),
    *(
        "20##-0%-1#",
        "1#/0%/20##",
        "1#.0%.20##",
        "1#:3#",
        "1#:2#:4#",
        "19##-20##",
        "%#-%#",
        "%#th",
    ),
    *(
        "Version #.#",
        "version #",
        "v#.#.%#",
        "#.#",
        "#.#.#",
        "9##.%#.3##.#",
        "#.#.#.#.#",
    ),
    *("ISBN 978-#-###-#####-#", "% %# % %## %#", "%## %## %##", "(%#)"),
    *("+%#", "page %##", "$%#.##"),
)

# Context that may precede an entity, by entity type.
ENTITY_PREFIXES = {
    "email": ("", "", "email ", "Email: ", "write to ", "mailto:"),
    "ip": ("", "", "IP ", "host ", "address: "),
    "card": ("", "", "card ", "card number: "),
    "phone": ("", "", "call ", "Tel. ", "Phone: "),
    "iban": ("", "IBAN ", "account: "),
    "ssn": ("", "SSN ", "social security number "),
    "address": ("", "lives at ", "Address: "),
}
NAME_PREFIXES = (
    "Mr. ",
    "Mrs. ",
    "Ms. ",
    "Dr. ",
    "Prof. ",
    "Mr ",
    "Dr ",
    "my name is ",
    "Name: ",
)
CREDENTIAL_KEYWORDS = (
    "token",
    "api_key",
    "secret",
    "password",
    "passwd",
    "key",
    "access_token",
    "apikey",
)
NON_PII_PREFIXES = (
    "",
    "",
    "commit ",
    "sha256: ",
    "id = ",
    'checksum = "',
    "order ",
    "build ",
)


def generate_synthetic_examples(
    spark: SparkSession, count: int = NUM_EXAMPLES
) -> DataFrame:
    """Generate ``count`` deterministic rows of ``text`` and ground-truth ``spans``."""
    seeds = spark.range(count, numPartitions=-(-count // EXAMPLES_PER_TASK) or 1)
    examples = with_struct_fields(
        seeds, make_document_udf(make_example, EXAMPLE_TYPE)("id")
    )
    return materialize(examples.drop("id"))


def make_example(seed: int) -> tuple[str, list[tuple[str, int, int]]]:
    """Return a line of filler text with one or two entities or hard negatives, and its PII spans."""
    random = Random(seed)
    noise = (
        random.choice("!#$%&*") * random.randint(1, 3) if random.random() < 0.1 else ""
    )

    def make_filler(num_words: int) -> str:
        separators = random.choices(("", ",", ".", " |"), (20, 2, 2, 1), k=num_words)
        return "".join(
            f"{_random_filler_word(random)}{sep}{noise} " for sep in separators
        )

    text = make_filler(random.randint(0, 3))
    spans = []
    for _ in range(random.choice((1, 1, 2))):
        kind = random.choice(
            (
                *ENTITY_PREFIXES,
                "name",
                "name",
                "secret",
                "secret",
                "phone",
                *[None] * 10,
            )
        )
        prefix, value, suffix = (
            _random_entity(random, kind) if kind else _random_hard_negative(random)
        )
        if kind:
            spans.append((kind, len(text + prefix), len(text + prefix + value)))
        punctuation = random.choice(("", "", "", ",", "."))
        text += f"{prefix}{value}{suffix}{punctuation}{noise} {make_filler(random.randint(0, 3))}"
    return text.rstrip(), spans


def _fill_random_format(random: Random, *formats: str) -> str:
    return "".join(
        random.choice(PLACEHOLDER_CHARSETS.get(char, char))
        for char in random.choice(formats)
    )


def _sample_until(sample: Callable[[], str], predicate: Callable[[str], bool]) -> str:
    return next(filter(predicate, iter(sample, None)))


def _random_word(random: Random) -> str:
    num_syllables = random.randint(2, 4)
    return "".join(
        random.choice("bcdfghklmnprstvz") + random.choice("aeioué")
        for _ in range(num_syllables)
    )


def _random_filler_word(random: Random) -> str:
    word = (
        random.choice(sorted(STOP_WORDS))
        if random.random() < 0.4
        else _random_word(random)
    )
    return random.choices((word, word.title(), word.upper()), (16, 2, 1))[0]


def _random_entity(random: Random, kind: str) -> tuple[str, str, str]:
    """Return ``(prefix, value, suffix)`` for a random entity of the given type."""
    if kind == "secret":
        if random.random() < 0.25:
            return "", _fill_random_format(random, *API_KEY_FORMATS), ""
        keyword = random.choice(CREDENTIAL_KEYWORDS)
        quote = random.choice(('"', '"', "'", ""))
        prefix = (
            random.choice((keyword, keyword, keyword.upper()))
            + random.choice((" = ", "=", ": "))
            + quote
        )
        return (
            prefix,
            _fill_random_format(
                random,
                *DIGEST_FORMATS,
                *API_KEY_FORMATS,
                _random_word(random) + "##",
                "Q#******",
            ),
            quote,
        )
    if kind == "name":
        given_name = random.choice(GIVEN_NAMES)
        surname = _random_word(random).title()
        if random.random() < 0.6:
            return "", f"{given_name} {surname}", ""
        names = (
            surname,
            f"{given_name} {surname}",
            f"{_random_word(random).title()} {surname}",
        )
        return random.choice(NAME_PREFIXES), random.choice(names), ""
    generators = {
        "email": _random_email,
        "ip": _random_ip_address,
        "card": lambda _: _sample_until(
            lambda: _fill_random_format(random, *CARD_FORMATS), _is_luhn_valid
        ),
        "phone": lambda _: _fill_random_format(random, *PHONE_FORMATS),
        "iban": _random_iban,
        "ssn": lambda _: _fill_random_format(random, "%##-##-####"),
        "address": _random_street_address,
    }
    return random.choice(ENTITY_PREFIXES[kind]), generators[kind](random), ""


def _random_hard_negative(random: Random) -> tuple[str, str, str]:
    draw = random.random()
    if draw < 0.35:
        words = [
            _random_filler_word(random).title() for _ in range(random.choice((3, 3, 4)))
        ]
        return (
            random.choice(("", f"{words[0]}. ", f"{words[0]}: ")),
            " ".join(words[1:]),
            "",
        )
    if draw < 0.42:
        return (
            "",
            _sample_until(
                lambda: _fill_random_format(random, *CARD_FORMATS),
                lambda number: not _is_luhn_valid(number),
            ),
            "",
        )
    if draw < 0.55:
        return (
            random.choice(NON_PII_PREFIXES),
            _fill_random_format(random, *DIGEST_FORMATS, _random_word(random) + "##"),
            "",
        )
    return "", _fill_random_format(random, *PLAIN_NUMBER_FORMATS), ""


def _is_luhn_valid(number: str) -> bool:
    return passes_luhn(number.replace(" ", "").replace("-", ""))


def _random_email(random: Random) -> str:
    at_sign, dot = random.choice(
        (("@", "."), ("@", "."), (" [at] ", " [dot] "), ("(at)", "."))
    )
    local_part = _random_word(random) + _fill_random_format(
        random, "", "##", ".##", f".{_random_word(random)}", f"_{_random_word(random)}"
    )
    domain_labels = [
        _random_word(random) + _fill_random_format(random, "", "#")
        for _ in range(random.randint(1, 2))
    ]
    return (
        local_part
        + at_sign
        + dot.join(
            [*domain_labels, random.choice(("com", "org", "net", "de", "fr", "es"))]
        )
    )


def _random_ip_address(random: Random) -> str:
    if random.random() < 0.4:
        return _fill_random_format(random, *IPV6_FORMATS)
    return ".".join(str(random.randrange(256)) for _ in range(4))


def _random_iban(random: Random) -> str:
    country, length = random.choice((("DE", 18), ("ES", 20), ("FR", 23), ("AT", 16)))
    bban = _fill_random_format(random, "#" * length)
    iban = f"{country}{98 - iban_remainder(f'{country}00{bban}'):02d}{bban}"
    return random.choice(("", " ")).join(
        iban[i : i + 4] for i in range(0, len(iban), 4)
    )


def _random_street_address(random: Random) -> str:
    street_words = [_random_word(random).title() for _ in range(random.randint(1, 2))]
    return " ".join(
        [str(random.randint(1, 2999)), *street_words, random.choice(STREET_TYPES)]
    )
