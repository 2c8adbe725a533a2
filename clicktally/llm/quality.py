"""Rule-based quality filtering: a table of thresholds compiled into a single projection.

The metrics follow Rae et al., "Scaling Language Models" (2021), appendix A. All of them are
row-level built-in expressions, so the filter needs no shuffle and no Python UDFs.
"""

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktally.llm.columns import (
    WORD_PATTERN,
    bind_once,
    to_valid_text,
    with_struct_fields,
)

SYMBOL_PATTERN = r"[#*$%&|<>]"
BULLET_LINE_PATTERN = r"^\s*[-*•‣◦]\s"
ELLIPSIS_LINE_PATTERN = r"(\.\.\.|…)\s*$"
REPEAT_NGRAM_SIZE = 3

# The most common function words in English, German, French and Spanish, one language per line.
STOP_WORDS = frozenset("""
    the of and to a in is that it for was with as on be by at this are from have not
    der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als
    de la le et les des en un du une que est pour qui dans par plus pas au sur
    de la que el en y a los del se las por un para con no una su al es
    """.split())

# Maps each ratio to its (numerator, denominator) counts. A zero denominator gives a ratio of 0.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "letter_word_ratio": ("n_letter_words", "n_words"),
    "capital_ratio": ("n_capitals", "word_chars"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}


class QualityRule(NamedTuple):
    """Inclusive lower and upper bounds for a count or ratio metric."""

    measure: str
    low: float = 0.0
    high: float = float("inf")


DEFAULT_RULES = (
    QualityRule("n_words", low=50),
    QualityRule("mean_word_length", low=2.5, high=12),
    QualityRule("symbol_ratio", high=0.1),
    QualityRule("letter_word_ratio", low=0.8),
    QualityRule("capital_ratio", high=0.4),
    QualityRule("stop_word_ratio", low=0.04),
    QualityRule("repeat_word_ratio", high=0.5),
    QualityRule("dup_line_ratio", high=0.5),
    QualityRule("bullet_line_ratio", high=0.9),
    QualityRule("ellipsis_line_ratio", high=0.3),
)


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Collection[str] = STOP_WORDS,
    text_col: str = "text",
) -> DataFrame:
    """Add count and ratio columns, ``failed_rules`` (out-of-range metric names) and a ``kept`` flag.

    Null or blank text scores 0 on every metric, so it fails any rule with a positive lower bound.
    Texts are evaluated without truncation, in ``O(n log n)`` time. Rows are evaluated independently:
    duplicate rows get the same result, and empty input produces empty output.
    """

    def apply_rules(counts: Column) -> Column:
        metrics = {name: counts[name] for name in count_names} | {
            name: F.coalesce(
                F.try_divide(counts[numerator], counts[denominator]), F.lit(0.0)
            )
            for name, (numerator, denominator) in RATIOS.items()
        }
        if unknown := sorted({rule.measure for rule in rules} - metrics.keys()):
            raise ValueError(
                f"unknown measures {unknown}; choose from {sorted(metrics)}"
            )
        failures = [
            F.when(
                ~metrics[rule.measure].between(rule.low, rule.high), F.lit(rule.measure)
            )
            for rule in rules
        ]
        failed_rules = F.array_compact(F.array(*failures).cast("array<string>"))
        return _named_struct(
            metrics | {"failed_rules": failed_rules, "kept": F.size(failed_rules) == 0}
        )

    def compute_counts(parsed: Column) -> Column:
        return _named_struct(
            _counts(parsed["text"], parsed["words"], parsed["lines"], stop_words)
        )

    text = to_valid_text(text_col)
    words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    count_names = list(_counts(text, words, lines, ()))
    parsed = _named_struct({"text": text, "words": words, "lines": lines})
    return with_struct_fields(
        docs, bind_once(bind_once(parsed, compute_counts), apply_rules)
    )


def _named_struct(fields: dict[str, Column]) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _counts(
    text: Column, words: Column, lines: Column, stop_words: Collection[str]
) -> dict[str, Column]:
    def count_matching(items: Column, pattern: str) -> Column:
        return F.size(F.filter(items, lambda item: item.rlike(pattern)))

    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_letter_words": F.regexp_count(text, F.lit(r"\p{L}[^\x20\x09-\x0D]*")),
        "n_stop_words": F.size(
            F.filter(words, lambda w: F.lower(w).isin(*sorted(stop_words)))
        ),
        "n_repeat_words": _count_repeated_ngram_words(words),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_bullet_lines": count_matching(lines, BULLET_LINE_PATTERN),
        "n_ellipsis_lines": count_matching(lines, ELLIPSIS_LINE_PATTERN),
    }
    return {name: value.cast("long") for name, value in counts.items()}


def _count_repeated_ngram_words(words: Column) -> Column:
    """Count the words covered by a repeated n-gram. Sorting makes duplicate n-grams adjacent."""
    num_ngrams = F.size(words) - (REPEAT_NGRAM_SIZE - 1)

    def build_ngram(start: Column) -> Column:
        phrase = F.concat_ws(
            " ", *(words[start + offset] for offset in range(REPEAT_NGRAM_SIZE))
        )
        return F.struct(phrase.alias("phrase"), start.alias("start"))

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return ngram["phrase"].isin(
                *(F.get(sorted_ngrams, index + offset)["phrase"] for offset in (-1, 1))
            )

        def get_word_positions(ngram: Column) -> Column:
            return F.sequence(ngram["start"], ngram["start"] + (REPEAT_NGRAM_SIZE - 1))

        repeated_positions = F.transform(
            F.filter(sorted_ngrams, is_duplicate), get_word_positions
        )
        return F.size(F.array_distinct(F.flatten(repeated_positions)))

    sorted_ngrams = F.sort_array(
        F.transform(F.sequence(F.lit(0), num_ngrams - 1), build_ngram)
    )
    return F.when(
        num_ngrams > 1, bind_once(sorted_ngrams, count_covered_words)
    ).otherwise(0)
