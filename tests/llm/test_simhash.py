from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    documents,
    lowercase_ascii,
    nulls_last,
    generate_prose,
    count_row_occurrences,
    split_words,
)
from tidegauge.llm import plans
from tidegauge.llm.simhash import (
    choose_anchors,
    find_close_pairs,
    drop_near_duplicates,
    find_near_duplicates,
)

pytestmark = pytest.mark.usefixtures("concurrently")


def make_near_duplicate_chain(seed: int, count: int) -> list[str]:
    """Generate texts by successive one-word edits, so the last is dissimilar to the first."""
    rng = random.Random(seed)
    words = generate_prose(seed, 400).split()
    texts = []
    for i in range(count):
        words[rng.randrange(len(words))] = f"edit{i}"
        texts.append(" ".join(words))
    return texts


DOCS = [
    *enumerate(
        make_near_duplicate_chain(1, 120)
        + make_near_duplicate_chain(2, 10)
        + ["A b", "a  B", "É", "é"]
    ),
    *((1000 + n, generate_prose(n % 40)) for n in range(60)),
    *EDGE_CASE_DOCS,
]


def reference_fingerprint(text: str | None) -> int:
    words = split_words(lowercase_ascii(text))
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(x.encode(), seed=42).intdigest() for x in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_groups(docs: list[corpus.Doc], max_distance: int = 4) -> list[tuple]:
    fingerprints = [reference_fingerprint(text) for _, text in docs]
    groups = [{i} for i in range(len(docs))]
    for a, b in combinations(range(len(docs)), 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance and groups[
            a
        ] is not groups[b]:
            merged = groups[a] | groups[b]
            for member in merged:
                groups[member] = merged
    return [
        (doc_id, fingerprint, min((docs[i][0] for i in group), key=nulls_last))
        for (doc_id, _), fingerprint, group in zip(docs, fingerprints, groups)
    ]


@pytest.mark.parametrize(
    ("joins", "max_distance", "tile_size"),
    [("broadcast", 4, 2048), ("shuffle", 4, 5), ("broadcast", 1, 5)],
)
def test_groups_match_brute_force(sessions, joins, max_distance, tile_size):
    result = find_near_duplicates(
        documents(sessions[joins], DOCS), 4, max_distance, tile_size
    )
    actual = Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id)
        for row in result.collect()
    )
    assert actual == Counter(reference_groups(DOCS, max_distance))


def test_near_duplicate_report_matches_brute_force(spark, small):
    groups = reference_groups(corpus.read_documents(small))
    report = plans.near_duplicate_groups(spark, small)
    assert count_row_occurrences(report, "*") == Counter(
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in groups
    )


def test_deduplication_keeps_one_row_per_group(spark):
    docs = [doc for doc in DOCS if doc[0] != 906]
    deduplicated_df = drop_near_duplicates(documents(spark, docs))
    assert count_row_occurrences(deduplicated_df, "doc_id") == Counter(
        {(component_id,) for *_, component_id in reference_groups(docs)}
    )
    corpus.assert_passes_columns_through(deduplicated_df)


@pytest.mark.parametrize("max_distance", range(8))
@pytest.mark.parametrize("count", [0, 10**8, 10**11])
def test_every_minimal_set_of_shared_bytes_contains_an_anchor(count, max_distance):
    anchors = choose_anchors(count, max_distance)
    for shared_bytes in combinations(range(8), 8 - max_distance):
        assert any(set(anchor) <= set(shared_bytes) for anchor in anchors)


def test_count_filtering_finds_all_close_pairs_in_large_cell():
    rng = np.random.default_rng(0)
    bit_flips = np.uint64(1) << rng.integers(16, 64, (2500, 4), np.uint64)
    fingerprints = np.bitwise_xor.reduce(bit_flips, axis=1)
    cells = np.repeat([3, 7], [2000, 500])
    blocks = list(find_close_pairs(fingerprints.view(np.int64), cells, (0, 1), 4))
    is_close = (np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 4) & (
        cells[:, None] == cells
    )
    assert len(blocks) > 1
    assert np.array_equal(np.hstack(blocks).T, np.argwhere(np.triu(is_close, 1)))


def test_handles_empty_input_and_rejects_unsupported_max_distance(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="max_distance"):
        find_near_duplicates(documents(spark, []), max_distance=8)
