"""PII detection and masking using fixed-format regexes and context-based bootstrapping.

Matches of the seed rules induce lexical patterns such as "reach me at _". Patterns and the
identifiers they surround form a graph that is scored iteratively, as in Snowball (Agichtein and
Gravano, 2000): a pattern is trusted if most of its matches across the corpus are known PII, and
any other identifier matched by a trusted pattern is treated as known PII in the next round.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import count, islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegauge.llm.expressions import (
    let,
    find_match_spans,
    matches,
    prefix_scan,
    total,
    text_or_empty,
)
from tidegauge.llm.joins import row_key
from tidegauge.operators.skew import Lookup, build_bloom_filter, apply_bloom_filter
from tidegauge.scratch import Snapshot


@dataclass(frozen=True)
class Seed:
    """A regex rule for one PII format. Unless ``is_certain``, a match needs a trusted context."""

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column] = F.isnotnull
    is_certain: bool = True


@dataclass(frozen=True)
class Bootstrap:
    """Settings for pattern bootstrapping.

    A pattern is trusted once it reaches ``min_confidence`` and matches at least ``min_support``
    distinct known identifiers. Each round propagates trust one step further from the seeds.
    Iteration stops when a round finds nothing new; set ``rounds`` to limit semantic drift.
    """

    min_confidence: float = 0.7
    min_support: int = 3
    rounds: int | None = None


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    octets = F.split(value, r"\.")
    return F.forall(
        octets, lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False))
    )


def _is_card(value: Column) -> Column:
    reversed_digits = F.split(F.reverse(_digits(value)), "").cast("array<int>")
    weighted = F.transform(reversed_digits, lambda digit, i: digit * (1 + i % 2))
    luhn_sum = total(F.transform(weighted, lambda x: F.when(x > 9, x - 9).otherwise(x)))
    return F.when(
        F.length(_digits(value)).between(12, 19), luhn_sum % 10 == 0
    ).otherwise(False)


def _is_phone(value: Column) -> Column:
    return F.length(_digits(value)).between(9, 15)


# Lookbehinds and possessive quantifiers do not change the matches. They keep matching linear and
# avoid stack overflows on long inputs.
SEEDS = (
    Seed(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    Seed("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip_address),
    Seed("card", r"[0-9](?:[ -]?[0-9])++", _is_card),
    Seed("phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
    Seed("key", r"[0-9a-f]{32,64}", is_certain=False),
)
DISCOVERED_KIND = "identifier"

# Every seed match and identifier contains one of these characters, so other texts can be skipped.
_PREFILTER_PATTERN = "[0-9@_]"
_SPACED_NUMBER = r"\+?\(?[0-9][0-9 ().-]{5,30}[0-9](?![\p{L}\p{N}@])"
_JOINED_WORD = r"[\p{L}\p{M}\p{N}]++(?:[._%+@/-]++[\p{L}\p{M}\p{N}]++)*+"
_TOKEN = f"{_SPACED_NUMBER}|{_JOINED_WORD}"
_IDENTIFIER_LENGTHS = (6, 128)

# Relative token offsets that define each kind of context pattern.
_CONTEXT_OFFSETS = ((-1,), (-2, -1), (1, 2))

# Weight of an unknown identifier as negative evidence for a pattern. An ordinary word has weight 1.
_UNKNOWN_WEIGHT = 0.25

_SPANS_TYPE = "array<struct<start: int, rank: int, end: int, kind: string>>"
_BLOCK_CHARS = 1024


def find_personal_data(
    docs: DataFrame, seeds: Sequence[Seed] = SEEDS, bootstrap: Bootstrap = Bootstrap()
) -> DataFrame:
    """Return the ``doc_id`` and PII ``spans`` of each row.

    Each span has a ``kind``, a ``start`` and an exclusive ``end``, with offsets in code points.
    Seeds with ``is_certain`` yield their valid leftmost matches. Matches of any seed must contain a
    digit, ``@`` or ``_``. Bootstrapped values have the kind ``identifier`` and are tagged at every
    occurrence. Spans of different kinds may overlap. They are sorted by start, then by seed order,
    with bootstrapped spans last.

    Null and empty texts have no spans. All rows are returned, including those with null or
    duplicate ids, and duplicates do not increase a pattern's support. Long texts are not truncated.
    Empty input returns no rows.
    """
    discovered = _discover_spans(docs, seeds, bootstrap)
    certain_df = docs.select(
        "doc_id", row_key(), _find_certain_spans(seeds).alias("certain")
    )
    fields = ("kind", "start", "end")
    spans = F.transform(
        _combine_spans(), lambda x: F.struct(*(x[name].alias(name) for name in fields))
    )
    return certain_df.join(discovered.side, "row", "left").select(
        "doc_id", spans.alias("spans")
    )


def mask_personal_data(
    docs: DataFrame, seeds: Sequence[Seed] = SEEDS, bootstrap: Bootstrap = Bootstrap()
) -> DataFrame:
    """Replace each PII span in ``text`` with a tag such as ``[EMAIL]``.

    All rows and columns are preserved. Overlapping spans are merged and take the first span's tag.
    Texts without spans, including nulls, are unchanged.
    """
    discovered = _discover_spans(docs, seeds, bootstrap)
    spans_df = docs.select(
        F.struct("*").alias("doc"),
        row_key(),
        _find_certain_spans(seeds).alias("certain"),
    ).join(discovered.side, "row", "left")
    masked = let(_combine_spans(), lambda spans: _mask_spans(F.col("doc.text"), spans))
    return spans_df.select(F.inline(F.array(F.col("doc").withField("text", masked))))


def _find_certain_spans(seeds: Sequence[Seed]) -> Column:
    def find_seed_spans(rank: int, seed: Seed) -> Column:
        valid = F.filter(
            find_match_spans(F.col("text"), seed.pattern),
            lambda x: seed.is_valid(x["value"]),
        )
        return F.transform(
            valid,
            lambda x: F.struct(x["start"], F.lit(rank), x["end"], F.lit(seed.kind)),
        ).cast(_SPANS_TYPE)

    empty = F.array().cast(_SPANS_TYPE)
    spans = [
        find_seed_spans(rank, seed)
        for rank, seed in enumerate(seeds)
        if seed.is_certain
    ]
    return F.when(
        F.col("text").rlike(_PREFILTER_PATTERN), F.concat(empty, *spans)
    ).otherwise(empty)


def _combine_spans() -> Column:
    return F.sort_array(
        F.concat("certain", F.coalesce("discovered", F.array().cast(_SPANS_TYPE)))
    )


def _discover_spans(
    docs: DataFrame, seeds: Sequence[Seed], bootstrap: Bootstrap
) -> Lookup:
    """Return a lookup from ``row`` to its ``discovered`` spans, omitting rows that have none."""
    mentions = Snapshot(_extract_mentions(docs, seeds))
    graph = _build_pattern_graph(docs, mentions.rows, bootstrap)
    scores = _score_graph(graph.rows, bootstrap)
    span = F.struct("start", F.lit(len(seeds)), "end", F.lit(DISCOVERED_KIND))
    uncertain_df = mentions.rows.where("NOT is_certain").select(
        "instance", "row", "start", "end"
    )
    discovered = Lookup(
        scores.attach(uncertain_df, "instance")
        .groupBy("row")
        .agg(F.collect_set(span).cast(_SPANS_TYPE).alias("discovered"))
    )
    for intermediate in (mentions, graph, scores):
        intermediate.discard()
    return discovered


def _context_pattern_keys(token_hashes: Column, pos: Column) -> Column:
    """Return the context pattern keys for the token at ``pos``. Out-of-bounds neighbours are 0."""
    return F.array(
        *(
            F.xxhash64(
                F.lit(kind),
                *(F.coalesce(F.get(token_hashes, pos + i), F.lit(0)) for i in offsets),
            )
            for kind, offsets in enumerate(_CONTEXT_OFFSETS)
        )
    )


def _hash_lowercase_tokens(tokens: Column) -> Column:
    return F.transform(tokens, lambda token: F.xxhash64(F.lower(token)))


def _extract_mentions(docs: DataFrame, seeds: Sequence[Seed]) -> DataFrame:
    """Extract candidate identifiers with their offsets, context patterns and seed match flags."""

    def find_candidates(tokens: Column, hashes: Column) -> Column:
        def to_candidate(token: Column, pos: Column) -> Column:
            value = token["value"]
            is_candidate = F.length(value).between(*_IDENTIFIER_LENGTHS) & value.rlike(
                _PREFILTER_PATTERN
            )
            return F.when(
                is_candidate,
                token.withField("patterns", _context_pattern_keys(hashes, pos)),
            )

        return F.array_compact(F.transform(tokens, to_candidate))

    def matches_any(rules: Sequence[Seed]) -> Column:
        value = F.col("value")
        conditions = (
            value.rlike(rf"\A(?:{x.pattern})\z") & x.is_valid(value) for x in rules
        )
        return reduce(operator.or_, conditions, F.lit(False))

    candidates = let(
        find_match_spans(F.col("text"), _TOKEN),
        lambda tokens: let(
            _hash_lowercase_tokens(tokens["value"]),
            lambda hashes: find_candidates(tokens, hashes),
        ),
    )
    return (
        docs.where(F.col("text").rlike(_PREFILTER_PATTERN))
        .select(F.inline(F.array(F.struct(row_key(), candidates.alias("found")))))
        .select("row", F.inline("found"))
        .select(
            "row",
            "start",
            "end",
            "patterns",
            F.xxhash64("value").alias("instance"),
            matches_any(seeds).alias("is_seed"),
            matches_any([seed for seed in seeds if seed.is_certain]).alias(
                "is_certain"
            ),
        )
    )


def _build_pattern_graph(
    docs: DataFrame, mentions_df: DataFrame, bootstrap: Bootstrap
) -> Snapshot:
    """Build the bipartite graph of patterns and instances.

    ``n`` counts each pattern-instance pair, and ``ordinary`` counts the pattern's matches on
    non-identifier words. Patterns that could not be trusted even if all their identifiers were
    known PII are pruned.
    """
    edges = Snapshot(
        mentions_df.select(
            F.explode("patterns").alias("pattern"), "instance", "is_seed"
        )
        .groupBy("pattern", "instance", "is_seed")
        .agg(F.count("*").alias("n"))
    )
    candidates = Lookup(
        edges.rows.groupBy("pattern")
        .agg(F.count("*").alias("instances"), F.sum("n").alias("filled"))
        .where(F.col("instances") >= bootstrap.min_support)
        .drop("instances")
    )
    all_patterns = let(
        _hash_lowercase_tokens(matches(text_or_empty(), _TOKEN)),
        lambda hashes: F.flatten(
            F.transform(hashes, lambda _, pos: _context_pattern_keys(hashes, pos))
        ),
    )
    occurrences_df = docs.select(F.explode_outer(all_patterns).alias("pattern"))
    viable_patterns = Lookup(
        apply_bloom_filter(
            occurrences_df,
            build_bloom_filter(candidates.rows.select("pattern")),
            ["pattern"],
        )
        .groupBy("pattern")
        .count()
        .join(candidates.side, "pattern")
        .where(F.col("filled") >= bootstrap.min_confidence * F.col("count"))
        .selectExpr("pattern", "count - filled AS ordinary")
    )
    graph = Snapshot(viable_patterns.attach(edges.rows, "pattern"))
    for intermediate in (edges, candidates, viable_patterns):
        intermediate.discard()
    return graph


def _score_graph(graph_df: DataFrame, bootstrap: Bootstrap) -> Lookup:
    """Return each ``instance`` matched by a trusted pattern, with its PII score as ``belief``."""
    belief = F.when(F.col("is_seed"), 1.0).otherwise(F.coalesce("belief", F.lit(0.0)))
    positives = F.sum(F.col("n") * belief)
    negatives = F.sum(F.col("n") * (1 - belief)) * _UNKNOWN_WEIGHT + F.max("ordinary")
    support = F.count_if(belief > 0)
    confidence = positives / (positives + negatives) * support / (support + 1)
    noisy_or = 1 - F.exp(F.sum(F.log1p(-F.col("confidence"))))

    scores = Lookup(graph_df.selectExpr("instance", "0D AS belief").limit(0))
    for _ in islice(count(), bootstrap.rounds):
        trusted_patterns = Lookup(
            scores.attach(graph_df, "instance", "left")
            .groupBy("pattern")
            .agg(F.round(confidence, 12).alias("confidence"), support.alias("support"))
            .where(F.col("support") >= bootstrap.min_support)
            .where(F.col("confidence") >= bootstrap.min_confidence)
        )
        by_instance = trusted_patterns.attach(graph_df, "pattern").groupBy("instance")
        previous_scores = scores
        scores = Lookup(by_instance.agg(noisy_or.alias("belief")))
        previous_scores.discard()
        trusted_patterns.discard()
        if scores.count == previous_scores.count:
            break
    return scores


def _mask_spans(text: Column, spans: Column) -> Column:
    """Replace the spans in ``text`` with their tags.

    Substrings are read from fixed-size blocks because their cost grows linearly with the offset.
    """

    def build_masked_text(blocks: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            first, last = (
                F.floor(pos / _BLOCK_CHARS).cast("int") for pos in (start, end)
            )
            block_text = F.array_join(F.slice(blocks, first + 1, last - first + 1), "")
            return block_text.substr(start % _BLOCK_CHARS + 1, end - start)

        def render_prefix_and_tag(span: Column, i: Column) -> Column:
            cursor = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            tag = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(
                span["start"] >= cursor,
                F.concat(slice_text(cursor, span["start"]), tag),
            )

        suffix = slice_text(F.array_max(max_ends), F.length(text))
        return F.concat(
            F.array_join(F.transform(spans, render_prefix_and_tag), ""), suffix
        )

    masked = let(
        matches(text, f"(?s).{{1,{_BLOCK_CHARS}}}"),
        lambda blocks: let(
            prefix_scan(spans["end"], F.greatest),
            lambda max_ends: build_masked_text(blocks, max_ends),
        ),
    )
    return F.when(F.size(spans) > 0, masked).otherwise(text)
