"""Heuristic quality filters, defined as thresholds and compiled into a single projection.

The metrics follow the filters of Rae et al. (2021). No shuffles or UDFs are required.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegauge.llm.expressions import WORD_PATTERN, let, matches, total, text_or_empty


@dataclass(frozen=True)
class Threshold:
    """A document passes if ``measure``, one of ``COUNTS`` or ``RATIOS``, lies within the bounds."""

    measure: str
    low: float = -inf
    high: float = inf


COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_capitals",
    "n_stop_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    "n_bullet_lines",
    "n_ellipsis_lines",
)
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "capital_ratio": ("n_capitals", "word_chars"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}

BASE_RULES = (Threshold("n_words", low=50), Threshold("repeat_word_ratio", high=0.5))
PROSE_RULES = (
    *BASE_RULES,
    Threshold("mean_word_length", low=3, high=12),
    Threshold("symbol_ratio", high=0.1),
    Threshold("capital_ratio", high=0.4),
    Threshold("stop_word_ratio", low=0.02),
    Threshold("dup_line_ratio", high=0.5),
    Threshold("bullet_line_ratio", high=0.9),
    Threshold("ellipsis_line_ratio", high=0.5),
)

# The most common stop words in English, German, French and Spanish, one language per line.
STOP_WORDS = frozenset("""
    a and are as at be by for from have in is it of on that the this to was with
    auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au avec dans de du en est et la le les par pas pour que qui sur un une
    al con del el es las lo los no para por se su una y
    """.split())

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_BULLET_LINE_PATTERN = r"^\s*+[-*•‣◦·]"
_NGRAM_SIZE = 3


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Threshold] = PROSE_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``COUNTS`` columns, ``failed`` measures and ``kept`` flag.

    Only lines containing a word are counted. ``n_repeat_words`` is the number of words covered by
    trigrams that occur more than once in the text. Each row is evaluated independently and in full,
    so null or duplicate ids and long texts need no special handling. Null text is treated as empty,
    with all counts and ratios 0. Bounds are inclusive. Empty input returns no rows.
    """
    results_df = docs.select(
        "doc_id", compile_quality_rules(rules, stop_words).alias("verdict")
    )
    return results_df.select("doc_id", "verdict.*")


def keep_quality(
    docs: DataFrame,
    rules: Sequence[Threshold] = PROSE_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, preserving all columns."""
    return docs.where(compile_quality_rules(rules, stop_words)["kept"])


def compile_quality_rules(
    rules: Sequence[Threshold] = PROSE_RULES, stop_words: Collection[str] = STOP_WORDS
) -> Column:
    """Compile the rules into one expression on ``text`` yielding a struct of counts and results."""

    def apply_rules(counts: Column) -> Column:
        violations = [
            F.when(
                ~_compute_measure(counts, rule.measure).between(rule.low, rule.high),
                rule.measure,
            )
            for rule in rules
        ]
        return let(
            F.array_compact(F.array(*violations).cast("array<string>")),
            lambda failed: F.struct(
                *(counts[name].alias(name) for name in COUNTS),
                failed.alias("failed"),
                (F.size(failed) == 0).alias("kept"),
            ),
        )

    return let(_compute_counts(text_or_empty(), stop_words), apply_rules)


def _compute_measure(counts: Column, name: str) -> Column:
    if name in COUNTS:
        return counts[name]
    if name not in RATIOS:
        raise ValueError(f"unknown measure {name!r}; choose from {[*COUNTS, *RATIOS]}")
    numerator, denominator = RATIOS[name]
    return counts[numerator] / F.greatest(counts[denominator], F.lit(1))


def _compute_counts(text: Column, stop_words: Collection[str]) -> Column:
    case_variants = sorted(
        {form for word in stop_words for form in (word, word.title(), word.upper())}
    )

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_stop_words": F.size(
                F.filter(words, lambda word: word.isin(case_variants))
            ),
            "n_repeat_words": _count_repeated_ngram_words(words),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_bullet_lines": F.size(
                F.filter(lines, lambda line: line.rlike(_BULLET_LINE_PATTERN))
            ),
            "n_ellipsis_lines": F.size(F.filter(lines, _ends_with_ellipsis)),
        }
        return F.struct(*(counts[name].cast("long").alias(name) for name in COUNTS))

    nonblank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(
        matches(text, WORD_PATTERN),
        lambda words: let(nonblank_lines, lambda lines: build_counts(words, lines)),
    )


def _ends_with_ellipsis(line: Column) -> Column:
    trimmed = F.btrim(line, F.lit(string.whitespace))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _count_repeated_ngram_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    A cheap sort by hash finds the candidates, so only a few n-grams need a string comparison.
    """
    start_words = F.slice(
        words, 1, F.greatest(F.size(words) - _NGRAM_SIZE + 1, F.lit(0))
    )
    hash_and_position = F.transform(
        start_words,
        lambda _, pos: F.shiftleft(
            F.xxhash64(*(words[pos + i] for i in range(_NGRAM_SIZE))), 32
        )
        + pos,
    )
    candidate_positions = F.transform(
        _find_duplicates_by_key(
            hash_and_position, lambda packed: F.shiftright(packed, 32)
        ),
        lambda packed: packed.bitwiseAND(0xFFFFFFFF).cast("int"),
    )
    ngrams = F.transform(
        candidate_positions,
        lambda pos: F.struct(
            F.array_join(F.slice(words, pos + 1, _NGRAM_SIZE), " ").alias("text"),
            pos.alias("at"),
        ),
    )

    def count_covered_words(starts: Column) -> Column:
        gaps = F.transform(starts, lambda pos, i: F.get(starts, i + 1) - pos)
        return total(F.transform(gaps, lambda gap: F.least(gap, F.lit(_NGRAM_SIZE))))

    return let(
        F.sort_array(
            _find_duplicates_by_key(ngrams, lambda ngram: ngram["text"])["at"]
        ),
        count_covered_words,
    )


def _find_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return all items with a duplicate ``key``. Items must sort by that key first."""

    def filter_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: (key(item) == key(F.get(sorted_items, i - 1)))
            | (key(item) == key(F.get(sorted_items, i + 1))),
        )

    return let(F.sort_array(items), filter_adjacent_duplicates)
