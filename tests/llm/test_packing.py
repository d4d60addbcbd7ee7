from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.building import make_df, collect_sorted_rows
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    Doc,
    documents,
    generate_prose,
    read_documents,
    count_row_occurrences,
)
from tests.llm.test_token_files import reference_token_ids
from tidegauge.llm import plans
from tidegauge.llm.packing import assemble_sequences, first_fit, pack_documents
from tidegauge.llm.tasks import get_vocabulary_path

pytestmark = pytest.mark.usefixtures("concurrently")


def assert_valid_packing(layout_df, docs: list[Doc]) -> dict[int, int]:
    """Assert every token is packed exactly once with no gaps, and return each sequence's length."""
    expected = Counter()
    for (doc_id, _), ids in zip(
        docs, reference_token_ids(plans.WORD_TOKENIZER, [doc[1] for doc in docs])
    ):
        for byte_offset in range(0, len(ids), 4 * 2048):
            chunk = ids[byte_offset : byte_offset + 4 * 2048]
            expected[
                doc_id,
                byte_offset // 4,
                len(chunk) // 4,
                zlib.crc32(chunk),
                len(ids) // 4,
            ] += 1
    chunks = layout_df.collect()
    assert Counter(chunk[:5] for chunk in chunks) == expected
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) <= 2048
    return sequence_lengths


@pytest.mark.parametrize("count", [0, 1, 2, 7, 8, 300])
def test_tournament_tree_first_fit_matches_linear_scan(count):
    lengths = random.Random(count).choices(range(1, 21), k=count)
    bin_loads = [0] * count
    expected = []
    for length in lengths:
        bin_index = next(
            index for index, load in enumerate(bin_loads) if load + length <= 20
        )
        expected.append((bin_index, bin_loads[bin_index]))
        bin_loads[bin_index] += length
    assert first_fit(lengths, 20) == expected


def test_packs_edge_case_docs_without_losing_tokens(spark):
    docs = [*EDGE_CASE_DOCS, (1, "a " * 2047), (2, "a " * 2048)]
    assert_valid_packing(plans.packing_layout(documents(spark, docs)), docs)


def test_packs_corpus_with_under_one_percent_padding(spark, small):
    sequence_lengths = assert_valid_packing(
        plans.packed_pieces(spark, small), read_documents(small)
    )
    assert sum(sequence_lengths.values()) > 0.99 * 2048 * len(sequence_lengths)


def test_layout_depends_on_seed_but_not_partitioning(spark):
    docs_df = documents(spark, [(n, generate_prose(n % 9, 20)) for n in range(200)])

    def compute_layout(df, seed):
        tokenizer_path = get_vocabulary_path(plans.WORD_TOKENIZER)
        return count_row_occurrences(
            pack_documents(df, tokenizer_path, 1, 256, group_bytes=4_000, seed=seed),
            "*",
        )

    baseline = compute_layout(docs_df, seed=0)
    assert baseline == compute_layout(docs_df.orderBy("text").coalesce(1), seed=0)
    assert baseline != compute_layout(docs_df, seed=1)


@corpus.parametrize_doc_id
@corpus.parametrize_join_strategy
def test_duplicate_rows_are_distributed_across_groups(sessions, joins, doc_id):
    unique_docs = [(n, generate_prose(n, 20)) for n in range(100)]
    duplicate_doc = (doc_id, generate_prose(100, 20))
    docs_df = corpus.make_docs_with_duplicates(
        sessions[joins], unique_docs, duplicate_doc, 2_500
    )
    layout_df = plans.packing_layout(docs_df, group_bytes=20_000)
    assert_valid_packing(layout_df, [*unique_docs, *[duplicate_doc] * 2_500])
    group_sizes = Counter(chunk.sequence_id >> 32 for chunk in layout_df.collect())
    assert max(group_sizes.values()) < 260


def test_pads_sequences_unless_length_is_power_of_two(spark):
    def serialize_ids(*token_ids):
        return np.array(token_ids, "<u4").tobytes()

    chunks = [
        (0, 2, 1, serialize_ids(7)),
        (0, 0, 2, serialize_ids(5, 6)),
        (1, 0, 4, serialize_ids(1, 2, 3, 4)),
    ]
    schema = "sequence_id long, offset long, length long, ids binary"
    assert collect_sorted_rows(
        assemble_sequences(make_df(spark, chunks, schema), 300, sequence_tokens=6)
    ) == [
        (0, 3, [0, 2], serialize_ids(5, 6, 7, 300, 300, 300)),
        (1, 4, [0], serialize_ids(1, 2, 3, 4)),
    ]


def test_empty_input_returns_no_rows(spark):
    assert plans.packing_layout(documents(spark, [])).isEmpty()
