"""Cross-document substring deduplication using suffix automata.

The reference text is split into bounded-size shards, each indexed by a suffix automaton. Documents
are streamed through the automata to compute matching statistics, and every maximal match that
meets the length threshold is removed.

Matching every document against every shard would be quadratic, so ``routing`` first pairs candidate
query segments (readers) with the reference segments (sources) they need. The most frequently
referenced sources, up to a fixed limit, form shards whose automata are broadcast. The remaining
sources are shuffled with their readers, and their automata are built inside the tasks.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegauge.llm.automaton import SuffixAutomaton
from tidegauge.llm.expressions import WORD_PATTERN, let, prefix_scan, text_bytes
from tidegauge.llm.joins import ROW_KEY_TYPE, row_key
from tidegauge.llm.routing import SEGMENT_WINDOWS, find_routes, hash_words
from tidegauge.llm.tasks import (
    arrow_schema,
    to_record_batch,
    flat_map,
    cache_per_worker,
    iter_row_chunks,
)
from tidegauge.operators.skew import Lookup, get_shuffle_partitions
from tidegauge.scratch import Snapshot
from tidegauge.session import setting

MIN_WORDS = 13
BROADCAST_SEGMENTS = 1024

_BROADCAST_SHARDS = 4
_ROUTES_PER_SHARD = 1024
_READERS_PER_COPY = 32
_NEIGHBOUR_GROUP_SIZE = 16

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SEGMENT_SCHEMA = (
    f"shard long, is_source boolean, row {ROW_KEY_TYPE}, first_word long, text binary"
)
_SPAN_SCHEMA = f"row {ROW_KEY_TYPE}, start long, end long"
_WORD_AND_SPACE_PATTERN = re.compile(WORD_PATTERN.encode() + rb"\s*")


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    broadcast_segments: int = BROADCAST_SEGMENTS,
) -> DataFrame:
    """Remove passages of at least ``min_words`` words that occur in a document with a smaller id.

    For each row, returns ``doc_id``, the remaining ``text``, ``n_words`` before removal,
    ``n_removed``, and the removed ``spans`` as end-exclusive word offsets. Words are compared by
    64-bit hash without normalisation, always against the original input. Removing a word also
    removes its trailing whitespace; all other whitespace is preserved.

    Null text becomes an empty string. Duplicates within a text or between rows with the same id
    are kept. Rows with a null id are neither deduplicated nor used as sources. Long texts are
    matched in overlapping segments without truncation. Empty input produces no rows.
    ``broadcast_segments`` limits the broadcast size and does not affect the result.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    texts = docs.select(F.col("doc_id").cast("long"), row_key(), text_bytes())
    texts_with_id = texts.where("doc_id IS NOT NULL")
    # The word-window shuffle is by far the largest, and its files are not needed after routing.
    with setting(docs.sparkSession, _SHUFFLE_CLEANUP_SETTING, "true"):
        segments = _route_segments(texts_with_id, min_words, broadcast_segments)
        matched_spans = _match_broadcast(
            segments.rows.where("shard < 0"), min_words
        ).union(_match_shuffled(segments.rows.where("shard >= 0"), min_words))
        matches = F.sort_array(F.collect_set(F.struct("start", "end"))).alias("matches")
        spans = Lookup(
            matched_spans.groupBy("row")
            .agg(matches)
            .select("row", _merge_shard_matches(F.col("matches")))
        )
    segments.discard()
    return flat_map(
        texts.join(spans.side, "row", "left").select("doc_id", "text", "spans"),
        _remove_spans,
        "doc_id long, text string, n_words long, n_removed long,"
        " spans array<struct<start: long, end: long>>",
    )


def _route_segments(
    texts: DataFrame, min_words: int, broadcast_segments: int
) -> Snapshot:
    """Return each segment's text once per shard assignment, as a source or a reader."""
    source = F.struct("source_id", "source_segment")
    routes = Snapshot(
        find_routes(texts, min_words).withColumn("source", source), n=F.count("*")
    )
    reader_counts = Lookup(
        routes.rows.groupBy("source").agg(F.count("*").alias("readers"))
    )
    n_shards = max(
        get_shuffle_partitions(texts), math.ceil(routes.stats["n"] / _ROUTES_PER_SHARD)
    )
    placements = _assign_shards(
        routes.rows, reader_counts, n_shards, broadcast_segments
    )
    # Use a shuffle hash join to avoid sorting the texts.
    routed_texts = texts.join(placements.hint("shuffle_hash"), "doc_id")
    segments = Snapshot(_split_segments(routed_texts, min_words))
    routes.discard()
    reader_counts.discard()
    return segments


def _assign_shards(
    routes: DataFrame, reader_counts: Lookup, n_shards: int, broadcast_segments: int
) -> DataFrame:
    """Assign each document's segments to shards. Broadcast shards have negative ids.

    To limit skew, a non-broadcast source with many readers is replicated across several shards,
    and its readers are distributed among them by salting.
    """
    hot_sources = reader_counts.rows.orderBy(F.desc("readers"), "source").limit(
        broadcast_segments
    )
    group_hash = F.xxhash64(
        "source_id", F.floor(F.col("source_segment") / _NEIGHBOUR_GROUP_SIZE)
    )
    salt = F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("readers") / _READERS_PER_COPY))
    shard = F.when(
        F.col("is_busy"), -1 - F.pmod(group_hash, F.lit(_BROADCAST_SHARDS))
    ).otherwise(F.pmod(F.xxhash64(group_hash, salt), F.lit(n_shards)))
    return (
        reader_counts.attach(routes, "source")
        .join(
            F.broadcast(hot_sources.selectExpr("source", "true AS is_busy")),
            "source",
            "left",
        )
        .withColumn("shard", shard)
        .selectExpr(
            "shard",
            "stack(2, doc_id, segment, false, source_id, source_segment, true)"
            " AS (doc_id, segment, is_source)",
        )
        .groupBy("doc_id")
        .agg(
            F.collect_set(F.struct("segment", "shard", "is_source")).alias("placements")
        )
    )


def _split_segments(routed_texts: DataFrame, min_words: int) -> DataFrame:
    def split_document(
        row: dict, text: bytes, placements: list[dict]
    ) -> Iterator[tuple]:
        words = text.split()
        for placement in placements:
            first_word = placement["segment"] * SEGMENT_WINDOWS
            segment = b" ".join(
                words[first_word : first_word + SEGMENT_WINDOWS + min_words - 1]
            )
            yield placement["shard"], placement["is_source"], row, first_word, segment

    return flat_map(
        routed_texts.select("row", "text", "placements"),
        split_document,
        _SEGMENT_SCHEMA,
    )


def _match_broadcast(segments: DataFrame, min_words: int) -> DataFrame:
    """Match readers against the broadcast shards' automata without shuffling the readers.

    Only the symbols are broadcast, as they are much smaller than the automaton states. Each worker
    builds the automata once.
    """
    symbols = flat_map(
        segments.where("is_source").select("shard", "row.doc_id", "text").distinct(),
        lambda shard, doc_id, text: [(shard, doc_id, _to_symbols(text))],
        "shard long, doc_id long, words array<long>",
    )
    get_automata = cache_per_worker(
        segments.sparkSession, _build_automata, sorted(map(tuple, symbols.collect()))
    )
    return flat_map(
        segments.where("NOT is_source").select("shard", "row", "first_word", "text"),
        lambda shard, *reader: _find_matching_spans(
            get_automata()[shard], *reader, min_words
        ),
        _SPAN_SCHEMA,
    )


def _build_automata(
    sources: list[tuple[int, int, list[int]]],
) -> dict[int, SuffixAutomaton]:
    return {
        shard: SuffixAutomaton(source[1:] for source in shard_sources)
        for shard, shard_sources in groupby(sources, key=lambda source: source[0])
    }


def _match_shuffled(segments: DataFrame, min_words: int) -> DataFrame:
    """Deduplicate segments and match each non-broadcast shard against its readers in one task."""
    schema = arrow_schema(_SPAN_SCHEMA)

    def match_shard(shard: pa.Table) -> pa.Table:
        columns = shard.select(["is_source", "row", "first_word", "text"])
        rows = [row for chunk in iter_row_chunks(columns.to_batches()) for row in chunk]
        sources = sorted(
            (row["doc_id"], text) for is_source, row, _, text in rows if is_source
        )
        automaton = SuffixAutomaton(
            (doc_id, _to_symbols(text)) for doc_id, text in sources
        )
        readers = (reader for is_source, *reader in rows if not is_source)
        spans = [
            span
            for reader in readers
            for span in _find_matching_spans(automaton, *reader, min_words)
        ]
        return pa.table(to_record_batch(spans, schema))

    return segments.distinct().groupBy("shard").applyInArrow(match_shard, _SPAN_SCHEMA)


def _to_symbols(text: bytes) -> list[int]:
    return hash_words(text).view("int64").tolist()


def _find_matching_spans(
    automaton: SuffixAutomaton, row: dict, first_word: int, text: bytes, min_words: int
) -> list[tuple]:
    matches = automaton.maximal_matches(_to_symbols(text), row["doc_id"], min_words)
    return [
        (row, first_word + start, first_word + end)
        for start, end in _merge_spans(matches)
    ]


def _merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _merge_shard_matches(matches: Column) -> Column:
    """Merge overlapping or adjacent matches from all shards into ``spans``. Expects sorted input."""

    def merge_intervals(max_ends: Column) -> Column:
        def is_gap_before(i: Column) -> Column:
            return F.coalesce(
                F.get(matches, i)["start"] > F.get(max_ends, i - 1), F.lit(True)
            )

        starts = F.filter(matches["start"], lambda _, i: is_gap_before(i))
        ends = F.filter(max_ends, lambda _, i: is_gap_before(i + 1))
        return F.zip_with(starts, ends, lambda start, end: F.array(start, end))

    return let(prefix_scan(matches["end"], F.greatest), merge_intervals).alias("spans")


def _remove_spans(
    doc_id: int | None, text: bytes, found: list | None
) -> Iterator[tuple]:
    spans = [(start, end) for start, end in found or []]
    words = _WORD_AND_SPACE_PATTERN.findall(text) if spans else text.split()
    if spans:
        bounds = [0, *(bound for span in spans for bound in span), len(words)]
        retained_parts = (
            b"".join(words[start:end]) for start, end in zip(bounds[::2], bounds[1::2])
        )
        text = text[: len(text) - len(text.lstrip())] + b"".join(retained_parts)
    n_removed = sum(end - start for start, end in spans)
    yield doc_id, text.decode(errors="replace"), len(words), n_removed, spans
