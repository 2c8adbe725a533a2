"""Licence detection by the Dice coefficient over word bigrams.

A notice is usually a small part of its document, so the whole text and each of its paragraphs,
lines and sentences is compared with the templates. For sets of bigrams ``A`` and ``B``,

    dice = 2 |A & B| / (|A| + |B|) >= t    implies    |A & B| >= t / (2 - t) * max(|A|, |B|).

This bound prunes nearly every comparison without false negatives, through three filters:

- Prefix filter: a text is split into passages only if it contains one of a template's few longest
  bigrams, since a match cannot be missing all of them.
- Overlap filter: a passage must have enough bigrams in the template vocabulary.
- Length filter: a passage is compared only with templates of similar size.

The scan is a single projection of built-in functions, with no shuffle.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktally.llm.columns import bind_once, to_valid_text, with_struct_fields
from clicktally.llm.license_templates import TEMPLATES, LicenseTemplate

DEFAULT_THRESHOLD = 0.8

# A word is a run of letters and digits; a version number keeps its dots.
NORMALIZED_WORD_PATTERN = r"[0-9][0-9.]*[0-9]|[\p{L}\p{N}]+"
PARAGRAPH_END_PATTERN = r"\n[^\p{L}\p{N}\n]*+\n"
SENTENCE_END_PATTERN = r"[.!?]\s|\n"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    threshold: float = DEFAULT_THRESHOLD,
    text: str = "text",
) -> DataFrame:
    """Add the ``matches`` of each text, and the ``license`` and ``dice`` of the best one.

    A match is a ``passage`` with the ``license`` of its most similar template, if their ``dice``
    reaches the threshold. Matches are sorted by descending score, then by licence identifier.
    Case, punctuation, comment markers, line wrapping and the spelling "licence" are normalised.

    A text without a match, such as a null, empty or one-word text, has null ``license`` and
    ``dice``. Texts are never truncated. Rows are processed independently: duplicate rows get the
    same result, and empty input gives empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    min_overlap_ratio = threshold / (2 - threshold) - 1e-12
    template_array, vocabulary, prefix_bigrams = _compile_templates(
        docs.sparkSession, templates, min_overlap_ratio
    )

    def build_candidate(passage: Column) -> Column:
        return bind_once(
            F.array_distinct(bigrams(passage)),
            lambda passage_bigrams: F.struct(
                passage.alias("passage"),
                F.size(passage_bigrams).alias("size"),
                F.filter(passage_bigrams, lambda bigram: bigram.isin(vocabulary)).alias(
                    "known"
                ),
            ),
        )

    def passes_overlap_filter(candidate: Column) -> Column:
        return (candidate["size"] > 0) & (
            F.size(candidate["known"]) >= min_overlap_ratio * candidate["size"]
        )

    def find_best_template(candidate: Column) -> Column:
        def passes_length_filter(template: Column) -> Column:
            size = F.size(template["bigrams"])
            return size.between(
                min_overlap_ratio * candidate["size"],
                F.size(candidate["known"]) / min_overlap_ratio,
            )

        def score_template(template: Column) -> Column:
            overlap = F.size(F.array_intersect(candidate["known"], template["bigrams"]))
            dice = 2 * overlap / (candidate["size"] + F.size(template["bigrams"]))
            return F.struct(
                (-dice).alias("order"),
                template["license"].alias("license"),
                candidate["passage"].alias("passage"),
            )

        return F.array_min(
            F.transform(F.filter(template_array, passes_length_filter), score_template)
        )

    def to_match(hit: Column) -> Column:
        return hit.withField("dice", -hit["order"]).dropFields("order")

    def summarize_matches(matches: Column) -> Column:
        best = F.get(matches, 0)
        return F.struct(
            best["license"].alias("license"),
            best["dice"].alias("dice"),
            matches.alias("matches"),
        )

    def prefilter_and_split(full_text: Column) -> Column:
        has_prefix_bigram = F.exists(
            bigrams(full_text), lambda bigram: bigram.isin(prefix_bigrams)
        )
        return F.when(has_prefix_bigram, passages(full_text)).otherwise(F.array())

    candidates = F.filter(
        F.transform(
            bind_once(to_valid_text(text), prefilter_and_split), build_candidate
        ),
        passes_overlap_filter,
    )
    hits = F.filter(
        F.transform(candidates, find_best_template),
        lambda hit: -hit["order"] >= threshold,
    )
    return with_struct_fields(
        docs, bind_once(F.transform(F.sort_array(hits), to_match), summarize_matches)
    )


def passages(text: Column) -> Column:
    """Return the full text and its paragraphs, lines and sentences, deduplicated."""
    parts = (
        F.split(text, delimiter)
        for delimiter in (PARAGRAPH_END_PATTERN, "\n", SENTENCE_END_PATTERN)
    )
    return F.array_distinct(F.concat(F.array(text), *parts))


def bigrams(text: Column) -> Column:
    """Normalise a text and return its word bigrams."""

    def pair_adjacent(words: Column) -> Column:
        first_words = F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0)))
        return F.transform(
            first_words, lambda word, i: F.concat(word, F.lit(" "), words[i + 1])
        )

    normalized = F.replace(F.lower(text), F.lit("licenc"), F.lit("licens"))
    return bind_once(
        F.regexp_extract_all(normalized, F.lit(NORMALIZED_WORD_PATTERN), 0),
        pair_adjacent,
    )


def _compile_templates(
    spark: SparkSession, templates: Sequence[LicenseTemplate], min_overlap_ratio: float
) -> tuple[Column, list[str], list[str]]:
    """Return the templates as a constant array, their vocabulary and the prefix-filter bigrams."""
    template_texts = F.lit([template.text for template in templates]).cast(
        "array<string>"
    )
    bigram_lists = (
        spark.range(1).select(F.transform(template_texts, bigrams)).first()[0]
    )
    if not bigram_lists or not all(bigram_lists):
        raise ValueError("give at least one template, and at least two words in each")
    entries = []
    vocabulary = set()
    prefix_bigrams = set()
    for template, template_bigrams in zip(templates, bigram_lists):
        sorted_bigrams = sorted(
            set(template_bigrams), key=lambda bigram: (-len(bigram), bigram)
        )
        vocabulary.update(sorted_bigrams)
        prefix_bigrams.update(
            sorted_bigrams[
                : len(sorted_bigrams)
                - math.ceil(min_overlap_ratio * len(sorted_bigrams))
                + 1
            ]
        )
        bigram_array = F.split(F.lit(",".join(sorted_bigrams)), ",")
        entries.append(
            F.struct(
                F.lit(template.license).alias("license"), bigram_array.alias("bigrams")
            )
        )
    return F.array(*entries), sorted(vocabulary), sorted(prefix_bigrams)
