"""Detect license notices using a positional inverted index of their rarest words.

Each template is indexed by the offsets of its words with the highest inverse document frequency
(IDF) across templates. An indexed word in a text votes for the position where the template would
start. When two votes agree, the surrounding window must contain all the template's key phrases.

The index scales with the templates and is embedded in the query plan, so a scan is one projection.
"""

from __future__ import annotations

import json
import math
import re
from collections import Counter, defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegauge.llm.expressions import ascii_lower, let, matches, total, text_or_empty
from tidegauge.llm.notices import TEMPLATES, Template

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_RARE_WORDS = 4
_MAX_SLACK = 8

_POSTINGS_TYPE = "map<string, array<struct<template: int, offset: int>>>"
_ENTRIES_TYPE = (
    "array<struct<label: string, length: int, slack: int, phrases: array<string>,"
    " shares: array<struct<word: string, share: double>>>>"
)


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words`` and ``notices`` (sorted by template and position).

    A notice has a ``label``, the zero-based word offset ``start`` of its template, and a ``score``:
    the IDF-weighted fraction of the template's words that are present. Words are runs of digits,
    letters and non-ASCII characters, with A-Z lowercased. A template consisting of a single phrase
    matches at exactly the positions where that phrase occurs.

    Rows are scanned independently and in full, so null or duplicate ids and long texts need no
    special handling. Null and empty texts have no words and no notices. All templates that match
    at the same position are reported. Empty input returns no rows.
    """
    postings, entries = _build_index(templates)

    def scan(words: Column) -> Column:
        notices = _verify_alignments(
            _find_alignments(words, postings),
            words,
            _typed_literal(entries, _ENTRIES_TYPE),
        )
        return F.struct(
            F.size(words).cast("long").alias("n_words"), notices.alias("notices")
        )

    scan_result = let(matches(ascii_lower(text_or_empty()), _WORD_PATTERN), scan)
    return docs.select("doc_id", F.inline(F.array(scan_result)))


def _words(text: str) -> list[str]:
    return re.findall(_WORD_PATTERN, text.encode().lower().decode())


def _build_index(
    templates: Sequence[Template],
) -> tuple[dict[str, list[dict]], list[dict]]:
    """Build the postings for each rare word and the metadata needed to verify each template.

    The two rarest words of every key phrase are also indexed, so a notice that would pass
    verification always gets the two votes it needs.
    """
    tokenized = [_words(template.text) for template in templates]
    doc_freq = Counter(word for words in tokenized for word in set(words))
    idf = {
        word: math.log(1 + len(templates) / count) for word, count in doc_freq.items()
    }
    postings, entries = defaultdict(list), []
    for template_id, (template, words) in enumerate(zip(templates, tokenized)):
        offsets_by_idf = sorted(
            range(len(words)), key=lambda i: (-idf[words[i]], -len(words[i]))
        )
        phrases = [
            _find_phrase(words, phrase)
            for phrase in template.phrases or [template.text]
        ]
        indexed_offsets = set(offsets_by_idf[:_RARE_WORDS])
        for phrase in phrases:
            indexed_offsets.update([i for i in offsets_by_idf if i in phrase][:2])
        for i in sorted(indexed_offsets):
            postings[words[i]].append({"template": template_id, "offset": i})
        vocabulary = sorted(set(words))
        total_idf = sum(idf[word] for word in vocabulary)
        entries.append(
            {
                "label": template.label,
                "length": len(words),
                "slack": min(len(words) - len(set().union(*phrases)), _MAX_SLACK),
                "phrases": [
                    f" {' '.join(words[i] for i in phrase)} " for phrase in phrases
                ],
                "shares": [
                    {"word": word, "share": idf[word] / total_idf}
                    for word in vocabulary
                ],
            }
        )
    return postings, entries


def _find_phrase(words: list[str], phrase: str) -> range:
    phrase_words = _words(phrase)
    for start in range(len(words)):
        if (
            len(phrase_words) > 1
            and words[start : start + len(phrase_words)] == phrase_words
        ):
            return range(start, start + len(phrase_words))
    raise ValueError(f"key phrase {phrase!r} must be two or more words of its template")


def _typed_literal(value: object, data_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), data_type)


def _find_alignments(words: Column, postings: dict[str, list[dict]]) -> Column:
    """Return the sorted, distinct (``template``, ``start``) pairs with at least two votes."""
    index = _typed_literal(postings, _POSTINGS_TYPE)

    def get_votes(pos: Column) -> Column:
        return F.transform(
            index[words[pos]],
            lambda x: F.struct(
                x["template"].alias("template"), (pos - x["offset"]).alias("start")
            ),
        )

    def select_candidates(votes: Column) -> Column:
        return F.filter(
            votes,
            lambda vote, i: (vote == F.get(votes, i + 1))
            & ~vote.eqNullSafe(F.get(votes, i - 1)),
        )

    hits = F.array_compact(
        F.transform(words, lambda word, pos: F.when(word.isin(*postings), pos))
    )
    return let(F.sort_array(F.flatten(F.transform(hits, get_votes))), select_candidates)


def _verify_alignments(alignments: Column, words: Column, entries: Column) -> Column:
    """Return scored notices for the alignments whose window contains all their key phrases."""

    def verify_match(match: Column) -> Column:
        entry = entries[match["template"]]
        start = F.greatest(match["start"] - entry["slack"], F.lit(0))
        end = match["start"] + entry["length"] + entry["slack"]

        def score_window(window: Column) -> Column:
            window_text = F.concat(F.lit(" "), F.array_join(window, " "), F.lit(" "))
            present = F.filter(
                entry["shares"], lambda x: F.array_contains(window, x["word"])
            )
            score = F.round(total(present["share"], 0.0), 6)
            has_phrases = F.forall(
                entry["phrases"], lambda phrase: window_text.contains(phrase)
            )
            return F.when(has_phrases, match.withField("score", score))

        return let(F.slice(words, start + 1, end - start), score_window)

    def deduplicate_matches(verified: Column) -> Column:
        # Inserted or omitted words make parts of the same notice vote for nearby start positions.
        def is_distinct(match: Column, i: Column) -> Column:
            previous = F.get(verified, i - 1)
            exceeds_slack = (
                match["start"] - previous["start"] > entries[match["template"]]["slack"]
            )
            return (
                (i == 0) | (match["template"] != previous["template"]) | exceeds_slack
            )

        return F.filter(verified, is_distinct)

    return F.transform(
        let(
            F.array_compact(F.transform(alignments, verify_match)), deduplicate_matches
        ),
        lambda match: F.struct(
            entries[match["template"]]["label"].alias("label"),
            F.greatest(match["start"], F.lit(0)).cast("long").alias("start"),
            match["score"].alias("score"),
        ),
    )
