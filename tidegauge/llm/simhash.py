"""Near-duplicate detection using SimHash (Charikar, 2002) and count filtering on positional bytes.

Fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their 8 bytes. An inverted
index from (position, byte) to fingerprints counts the matching bytes of each pair, and the exact
distance is computed only for pairs that reach that threshold.

A global index would have only 2,048 posting lists, each growing with the corpus. Spark therefore
first shards the fingerprints by the bytes at a few anchor positions, chosen so that any ``8 - d``
positions contain a complete anchor. Each shard is then indexed on the remaining positions within a
task, which returns a spanning forest instead of every matching pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegauge.graph.components import connected_components
from tidegauge.graph.links import Graph
from tidegauge.llm.expressions import text_bytes
from tidegauge.llm.joins import ROW_KEY_TYPE, row_key, filter_kept_docs
from tidegauge.llm.tasks import flat_map
from tidegauge.operators.skew import Lookup, get_shuffle_partitions
from tidegauge.scratch import Snapshot, scratch_scope, stored

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
TILE_SIZE = 2048

_SEED = 42
_FINGERPRINT_BYTES = 8
_HASH_BATCH_SIZE = 1 << 14
_TARGET_SHARD_SIZE = 256
_POSTINGS_PER_GROUP = 50_000
_COUNTER_BATCH_SIZE = 1 << 20

# A spanning forest is sparse and a large group's edges all share its root, so use a low threshold
# for splitting hubs.
_HUB_DEGREE = 256


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Transitively group documents whose fingerprints are within Hamming distance ``max_distance``.

    Returns each row's ``doc_id``, ``row`` key and ``fingerprint``, the smallest id in its group as
    ``component_id``, and a ``kept`` flag marking the group's representative, which has that id.

    Null and blank texts have fingerprint 0 and are matched normally. Null ids sort last. Duplicate
    rows are all returned, with the same result. Long texts are not truncated. Empty input returns
    no rows. Shards with more than ``tile_size`` fingerprints are split across several tasks, which
    does not affect the result.
    """
    if not 0 <= max_distance < _FINGERPRINT_BYTES or shingle_words < 1:
        raise ValueError("max_distance must be 0 to 7, and shingle_words at least 1")
    fingerprints_df = stored(
        flat_map(
            docs.select(row_key(), text_bytes()),
            lambda row, text: [(row, fingerprint(text, shingle_words))],
            f"row {ROW_KEY_TYPE}, fingerprint long",
        )
    )
    sort_key = F.struct(F.col("row.doc_id").isNull().alias("nameless"), "row")
    aggs = [F.min(sort_key).alias("first"), F.count("*").alias("n")]
    distinct = Snapshot(
        fingerprints_df.groupBy("fingerprint").agg(*aggs), count=F.count("*")
    )
    graph = _links(distinct.rows, distinct.stats["count"], max_distance, tile_size)
    with scratch_scope():
        representatives = _find_group_representatives(distinct.rows, graph)
    distinct.discard()
    representative = F.coalesce("leader", "row")
    return representatives.attach(fingerprints_df, "fingerprint", "left").select(
        "row.doc_id",
        "fingerprint",
        representative["doc_id"].alias("component_id"),
        (representative == F.col("row")).alias("kept"),
        "row",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row per group from ``find_near_duplicates``, preserving all columns."""
    return filter_kept_docs(
        docs, find_near_duplicates(docs, shingle_words, max_distance)
    )


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash fingerprint of ``text`` as a signed long.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. ASCII letters are
    lowercased. A text with fewer than ``shingle_words`` words is treated as a single shingle.
    """
    words = text.lower().split()
    shifted_words = (
        islice(words, i, None) for i in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(64, np.uint32)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint32)
    return int(np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0])


def choose_anchors(n_fingerprints: int, max_distance: int) -> list[tuple[int, ...]]:
    """Greedily choose a few sets of byte positions so every close pair matches on at least one.

    Larger corpora use wider anchors to keep shards small.
    """
    min_matches = _FINGERPRINT_BYTES - max_distance
    target_width = math.ceil(math.log(max(n_fingerprints / _TARGET_SHARD_SIZE, 1), 256))
    candidates = list(
        combinations(range(_FINGERPRINT_BYTES), min(max(target_width, 2), min_matches))
    )
    uncovered = [
        set(shared) for shared in combinations(range(_FINGERPRINT_BYTES), min_matches)
    ]
    anchors = []
    while uncovered:
        best = max(
            candidates, key=lambda anchor: sum(x.issuperset(anchor) for x in uncovered)
        )
        uncovered = [shared for shared in uncovered if not shared.issuperset(best)]
        anchors.append(best)
    return anchors


def _links(
    distinct_df: DataFrame, n_fingerprints: int, max_distance: int, tile_size: int
) -> Graph:
    """Build a sparse fingerprint graph with the same components as the graph of all close pairs."""
    anchors = choose_anchors(n_fingerprints, max_distance)
    shard_keys = [
        F.xxhash64(
            F.lit(i),
            *(F.shiftright("fingerprint", 8 * p).bitwiseAND(255) for p in positions),
        )
        for i, positions in enumerate(anchors)
    ]
    postings_df = distinct_df.select(
        "fingerprint", F.posexplode(F.array(shard_keys)).alias("anchor", "shard")
    )
    skewed_shards = Lookup(
        postings_df.groupBy("shard")
        .agg(F.ceil(F.count("*") / tile_size).alias("tiles"))
        .where("tiles > 1")
    )
    # Split each skewed shard into one cell per pair of tiles. Every other shard is a single cell.
    cells_df = (
        skewed_shards.attach(postings_df, "shard", "left")
        .fillna(1, "tiles")
        .selectExpr("*", "pmod(xxhash64(fingerprint), tiles) AS tile")
        .selectExpr("*", "explode(sequence(0, tiles - 1)) AS other")
        .where("tiles = 1 OR tile <> other")
        .selectExpr(
            "anchor",
            "fingerprint",
            "xxhash64(shard, least(tile, other), greatest(tile, other)) AS cell",
        )
    )

    def build_spanning_forest(table: pa.Table) -> pa.Table:
        table = table.sort_by("cell")
        fingerprints = table["fingerprint"].to_numpy()
        anchor = anchors[table["anchor"][0].as_py()]
        roots = np.arange(len(fingerprints))
        for a, b in find_close_pairs(
            fingerprints, table["cell"].to_numpy(), anchor, max_distance
        ):
            roots = _union_sets(roots, a, b)
        is_child = fingerprints != fingerprints[roots]
        return pa.table(
            {"a": fingerprints[is_child], "b": fingerprints[roots[is_child]]}
        )

    n_groups = max(
        get_shuffle_partitions(distinct_df),
        math.ceil(n_fingerprints / _POSTINGS_PER_GROUP),
    )
    forest_df = (
        cells_df.withColumn("batch", F.pmod("cell", F.lit(n_groups)))
        .groupBy("anchor", "batch")
        .applyInArrow(build_spanning_forest, "a long, b long")
    )
    edges_df = forest_df.selectExpr(
        "stack(2, a, b, b, a) AS (src, dst)", "1L AS weight"
    )
    graph = Graph(edges_df.distinct(), _HUB_DEGREE)
    skewed_shards.discard()
    return graph


def find_close_pairs(
    fingerprints: np.ndarray,
    cells: np.ndarray,
    anchor: Sequence[int],
    max_distance: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs for fingerprints in the same cell within ``max_distance`` bits.

    ``cells`` must be sorted, and all fingerprints in a cell must match at the ``anchor`` positions.
    """
    byte_matrix = (
        fingerprints.astype("<i8").view(np.uint8).reshape(-1, _FINGERPRINT_BYTES)
    )
    cell_ids = np.unique(cells, return_inverse=True)[1]
    inverted_index = []
    for position in set(range(_FINGERPRINT_BYTES)).difference(anchor):
        terms = cell_ids * 256 + byte_matrix[:, position]
        postings = np.argsort(terms, kind="stable")
        ranks = np.argsort(postings)
        inverted_index.append(
            (postings, ranks, _count_following_duplicates(terms[postings])[ranks])
        )

    pair_counts = _count_following_duplicates(cells)
    split_points = (
        np.flatnonzero(np.diff(np.cumsum(pair_counts) // _COUNTER_BATCH_SIZE)) + 1
    )
    for probes in np.split(np.arange(len(fingerprints)), split_points):
        # Each probe has one counter per later member of its cell, beginning at ``counter_starts``.
        counter_starts = np.cumsum(pair_counts[probes]) - pair_counts[probes]
        counter_offsets = counter_starts - probes - 1
        match_counts = np.full(pair_counts[probes].sum(), len(anchor), np.uint8)
        for postings, ranks, n_following in inverted_index:
            n_hits = n_following[probes]
            posting_offsets = ranks[probes] + 1 - (np.cumsum(n_hits) - n_hits)
            matched_idx = postings[
                np.repeat(posting_offsets, n_hits) + np.arange(n_hits.sum())
            ]
            match_counts[np.repeat(counter_offsets, n_hits) + matched_idx] += 1
        candidates = np.flatnonzero(match_counts >= _FINGERPRINT_BYTES - max_distance)
        probe_idx = np.searchsorted(counter_starts, candidates, side="right") - 1
        a = probes[probe_idx]
        b = candidates - counter_offsets[probe_idx]
        is_close = (
            np.bitwise_count((fingerprints[a] ^ fingerprints[b]).view(np.uint64))
            <= max_distance
        )
        yield a[is_close], b[is_close]


def _count_following_duplicates(values: np.ndarray) -> np.ndarray:
    """For each element of a sorted array, count the equal elements that follow it."""
    return np.searchsorted(values, values, side="right") - np.arange(len(values)) - 1


def _union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the union-find sets of each pair ``a[i]``, ``b[i]`` and return every element's root."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _find_group_representatives(distinct_df: DataFrame, graph: Graph) -> Lookup:
    """Map each fingerprint in a group of two or more rows to the key of the group's first row."""
    components_df = connected_components(graph, graph.nodes.select("user_id"))
    labels_df = components_df.selectExpr(
        "user_id AS fingerprint", "component_id AS label"
    )
    members = Snapshot(
        distinct_df.join(labels_df, "fingerprint", "left")
        .where("n > 1 OR label IS NOT NULL")
        .selectExpr("fingerprint", "first", "coalesce(label, fingerprint) AS label")
    )
    first_rows = Lookup(
        members.rows.groupBy("label").agg(F.min("first")["row"].alias("leader"))
    )
    representatives = Lookup(
        first_rows.attach(members.rows, "label").select("fingerprint", "leader")
    )
    for intermediate in (graph, members, first_rows):
        intermediate.discard()
    return representatives
