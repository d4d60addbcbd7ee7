from __future__ import annotations

import random
from collections import Counter
from hashlib import sha256

import pytest
import tiktoken
from pyspark.errors import PythonException

from tests.building import make_df, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    documents,
    read_documents,
    count_row_occurrences,
)
from tidegauge.llm import plans
from tidegauge.llm.bpe import (
    SPLIT_PATTERN,
    BytePairCodec,
    decode_ids,
    encode_texts,
    merge_pairs,
    read_ranks,
)
from tidegauge.llm.tasks import PieceCache, get_vocabulary_path

pytestmark = pytest.mark.usefixtures("concurrently")


def make_reference_encoder(path: str):
    settings = {
        "pat_str": SPLIT_PATTERN,
        "mergeable_ranks": read_ranks(path),
        "special_tokens": {},
    }
    return tiktoken.Encoding("test", **settings).encode_ordinary


@pytest.mark.parametrize("name", [plans.BYTE_RANKS, "byte_bpe_multi_50k.tiktoken"])
def test_token_ids_match_tiktoken_and_round_trip(spark, name):
    rng = random.Random(0)
    alphabet = "aaabst  \n\t'.,09é中😀\u00a0\u2003\x1c\x85\u0301²"
    docs = [
        *((n, "".join(rng.choices(alphabet, k=80))) for n in range(300)),
        *EDGE_CASE_DOCS,
    ]
    path = get_vocabulary_path(name)
    encode = make_reference_encoder(path)
    encoded_df = encode_texts(documents(spark, docs), path)
    actual = Counter((row.doc_id, *row.ids) for row in encoded_df.collect())
    assert actual == Counter((doc_id, *encode(text or "")) for doc_id, text in docs)
    expected_texts = Counter((doc_id, (text or "").encode()) for doc_id, text in docs)
    assert (
        count_row_occurrences(decode_ids(encoded_df, path), "doc_id", "decoded")
        == expected_texts
    )


def test_report_matches_tiktoken(spark, tiny):
    encode = make_reference_encoder(get_vocabulary_path(plans.BYTE_RANKS))
    expected = Counter()
    for doc_id, text in read_documents(tiny):
        ids = encode(text)
        digests = (
            sha256(x.encode()).hexdigest() for x in (" ".join(map(str, ids)), text)
        )
        expected[doc_id, len(ids), *digests] += 1
    assert (
        count_row_occurrences(plans.byte_pair_round_trip(spark, tiny), "*") == expected
    )


@pytest.mark.parametrize("kind", [r"\p{L}", r"\p{N}", r"\s"])
def test_character_classes_match_tiktoken_for_all_code_points(kind):
    ranks = {bytes([byte]): byte for byte in range(256)}
    text = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    reference = tiktoken.Encoding(
        "test", pat_str=kind, mergeable_ranks=ranks, special_tokens={}
    )
    expected = set(bytes(reference.encode_ordinary(text)).decode())
    assert not expected.symmetric_difference(BytePairCodec(ranks, kind).split(text))


def test_newly_assigned_unicode_letters_split_as_symbols():
    path = get_vocabulary_path(plans.BYTE_RANKS)
    codec = BytePairCodec(read_ranks(path))
    encode = make_reference_encoder(path)
    for text in ("\u0558's", "a \U000323b0's 😀", "1\U00011de0'll"):
        assert codec.encode(text).tolist() == encode(text)


def test_merges_lowest_rank_first_and_leftmost_on_ties():
    ranks = {b"a": 0, b"b": 1, b"ab": 2, b"aa": 3}
    assert merge_pairs(b"aaa", ranks) == [3, 0]
    assert merge_pairs(b"aab", ranks) == [0, 2]


def test_cache_respects_capacity_and_encodes_correctly():
    cache = PieceCache(lambda pieces: (piece.upper() for piece in pieces), capacity=10)
    pieces = [b"w%d" % n for n in range(30)] + [b"long" * 50]
    for _ in range(3):
        assert cache.encode(pieces) == [piece.upper() for piece in pieces]
        assert len(cache._known) <= 10


def test_handles_empty_input_and_null_ids_and_rejects_unknown_ids(spark):
    path = get_vocabulary_path(plans.BYTE_RANKS)
    schema = "doc_id long, ids array<int>"
    assert encode_texts(documents(spark, []), path).isEmpty()
    assert collect_sorted_rows(
        decode_ids(make_df(spark, [(1, None)], schema), path)
    ) == [(1, b"")]
    with pytest.raises(PythonException, match="99999"):
        decode_ids(make_df(spark, [(1, [99_999])], schema), path).collect()
