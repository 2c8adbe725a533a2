"""DuckDB SQL reference implementations of the corpus reports, used for comparison in tests."""

from clicktally.llm.columns import WORD_PATTERN
from clicktally.llm.quality import STOP_WORDS

QUALITY_VERDICTS_SQL = rf"""
    WITH texts AS MATERIALIZED (
        SELECT row_number() OVER () AS n, doc_id, coalesce(text, '') AS body,
               regexp_extract_all(body, '{WORD_PATTERN}') AS words,
               [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '{WORD_PATTERN}')]
                   AS lines
        FROM documents),
    windows AS (
        SELECT n, place, [word, lead(word) OVER own, lead(word, 2) OVER own] AS phrase
        FROM (SELECT n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
        WINDOW own AS (PARTITION BY n ORDER BY place)),
    repeats AS (
        SELECT n, count(DISTINCT place + step) AS repeated
        FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY n, phrase) > 1), range(3) steps(step)
        GROUP BY n),
    measured AS (
        SELECT *, len(words) AS n_words, len(array_to_string(words || [''], '')) AS word_chars,
               len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
               len(lines) - list_unique(lines) AS n_dup_lines,
               coalesce(repeated, 0) AS n_repeat_words,
               len([word FOR word IN words IF regexp_matches(word, '\p{{L}}')]) AS lettered,
               len([word FOR word IN words IF lower(word) IN {tuple(sorted(STOP_WORDS))}]) AS stops,
               len(regexp_extract_all(body, '\p{{Lu}}')) AS capitals,
               len([line FOR line IN lines IF regexp_matches(line, '^\s*[-*•‣◦]\s')]) AS bullets,
               len([line FOR line IN lines IF regexp_matches(line, '(\.\.\.|…)\s*$')]) AS ellipses
        FROM texts LEFT JOIN repeats USING (n)),
    judged AS (
        SELECT *, concat_ws(',',
            if(n_words < 50, 'n_words', NULL),
            if(word_chars / greatest(n_words, 1) NOT BETWEEN 2.5 AND 12, 'mean_word_length', NULL),
            if(10 * n_symbols > n_words, 'symbol_ratio', NULL),
            if(5 * lettered < 4 * greatest(n_words, 1), 'letter_word_ratio', NULL),
            if(5 * capitals > 2 * word_chars, 'capital_ratio', NULL),
            if(25 * stops < greatest(n_words, 1), 'stop_word_ratio', NULL),
            if(2 * n_repeat_words > n_words, 'repeat_word_ratio', NULL),
            if(2 * n_dup_lines > len(lines), 'dup_line_ratio', NULL),
            if(10 * bullets > 9 * len(lines), 'bullet_line_ratio', NULL),
            if(10 * ellipses > 3 * len(lines), 'ellipsis_line_ratio', NULL)) AS failed_rules
        FROM measured)
    SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
           n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
           failed_rules = '' AS kept, failed_rules
    FROM judged"""
