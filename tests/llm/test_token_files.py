from __future__ import annotations

import random
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tests.building import list_data_files, collect_sorted_rows
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    documents,
    generate_prose,
    read_documents,
    count_row_occurrences,
)
from tidegauge.llm import plans
from tidegauge.llm.tasks import get_vocabulary_path
from tidegauge.llm.token_files import (
    pack_ranks,
    read_tokens,
    unpack_ranks,
    write_tokens,
)
from tidegauge.llm.tokens import ID_TYPE, DocumentEncoder

pytestmark = pytest.mark.usefixtures("concurrently")


def reference_token_ids(
    name: str, texts: list[str | None], end_id: int = 1
) -> list[bytes]:
    tokenizer = Tokenizer.from_file(get_vocabulary_path(name))
    encodings = (
        tokenizer.encode(text or "", add_special_tokens=False) for text in texts
    )
    return [
        np.array([*encoding.ids, end_id], "<u4").tobytes() for encoding in encodings
    ]


def test_word_by_word_encoding_matches_tokenizer():
    rng = random.Random(0)
    parts = [*"aAbé  ..,'s1Σ中\u00a0\u0301\x1c\n", " ", " word", "<|endoftext|>"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(20_000)]
    tokenizer_json = Path(get_vocabulary_path(plans.WORD_TOKENIZER)).read_text(
        encoding="utf-8"
    )
    encoder = DocumentEncoder(tokenizer_json, 1, ID_TYPE)
    encoded = [encoder.encode(pa.array([text]))[0].as_py() for text in texts]
    assert encoded == reference_token_ids(plans.WORD_TOKENIZER, texts)


def test_pack_ranks_control_and_data_byte_layout():
    ranks = np.array([1, 0x0302, 0x060504, 0xFFFFFFFF, 0], np.uint32)
    control, data = pack_ranks(ranks)
    assert control == bytes([0b11_10_01_00, 0])
    assert data == bytes([1, 2, 3, 4, 5, 6, 255, 255, 255, 255, 0])


@pytest.mark.parametrize("count", [0, 1, 3, 4, 5, 1000])
def test_pack_and_unpack_ranks_round_trip(count):
    boundary_values = np.array(
        [0, 255, 256, 65_535, 65_536, 2**24 - 1, 2**24, 2**32 - 1], np.uint32
    )
    ranks = np.random.default_rng(count).choice(boundary_values, count)
    assert np.array_equal(unpack_ranks(*pack_ranks(ranks), count), ranks)


@pytest.mark.parametrize(
    ("name", "end_id"), [(plans.WORD_TOKENIZER, 1), ("byte_bpe_50k.json", 70_000)]
)
def test_shards_store_token_ids_in_document_order(
    spark, tmp_path_factory, name, end_id
):
    output_dir = str(tmp_path_factory.mktemp("tokens"))
    docs = [*((n * 7 % 100, generate_prose(n)) for n in range(100)), *EDGE_CASE_DOCS]
    write_tokens(
        documents(spark, docs),
        output_dir,
        get_vocabulary_path(name),
        end_id,
        shard_tokens=9_000,
    )
    rows = collect_sorted_rows(
        read_tokens(spark, output_dir), "start", "n_tokens", "doc_id", "ids"
    )
    offsets, token_counts, doc_ids, token_ids = zip(*rows)

    expected = reference_token_ids(name, [text for _, text in docs], end_id)
    assert Counter(zip(doc_ids, token_ids)) == Counter(
        zip((doc_id for doc_id, _ in docs), expected)
    )
    assert list(doc_ids) == sorted(
        doc_ids, key=lambda doc_id: (doc_id is not None, doc_id or 0)
    )
    assert list(offsets) == [0, *accumulate(token_counts[:-1])]
    shards = [
        pq.read_table(path)["doc_id"].to_pylist()
        for path in list_data_files(f"{output_dir}/shards")
    ]
    assert len(shards) > 1 and sum(shards, []) == list(doc_ids)

    token_frequencies = Counter(np.frombuffer(b"".join(expected), "<u4").tolist())
    ranked_tokens = sorted(
        token_frequencies.items(), key=lambda entry: (-entry[1], entry[0])
    )
    vocabulary = collect_sorted_rows(spark.read.parquet(f"{output_dir}/vocabulary"))
    assert vocabulary == [(rank, *entry) for rank, entry in enumerate(ranked_tokens)]


@corpus.parametrize_doc_id
def test_duplicate_rows_are_distributed_across_shards(spark, tmp_path_factory, doc_id):
    output_dir = str(tmp_path_factory.mktemp("tokens"))
    docs_df = corpus.make_docs_with_duplicates(spark, [], (doc_id, "a b"), 2_400)
    write_tokens(
        docs_df,
        output_dir,
        get_vocabulary_path(plans.WORD_TOKENIZER),
        1,
        shard_tokens=900,
    )
    assert collect_sorted_rows(read_tokens(spark, output_dir), "start") == [
        (3 * n,) for n in range(2_400)
    ]
    assert (
        max(
            pq.read_metadata(path).num_rows
            for path in list_data_files(f"{output_dir}/shards")
        )
        < 600
    )


def test_token_file_report_matches_tokenizer(spark, tiny):
    doc_ids, texts = zip(*sorted(read_documents(tiny)))
    token_ids = reference_token_ids(plans.WORD_TOKENIZER, texts)
    token_counts = [len(encoded) // 4 for encoded in token_ids]
    expected = zip(
        doc_ids,
        accumulate(token_counts, initial=0),
        token_counts,
        map(zlib.crc32, token_ids),
    )
    assert count_row_occurrences(
        plans.token_file_contents(spark, tiny), "*"
    ) == Counter(expected)


def test_handles_empty_input_and_rejects_existing_output(spark, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("tokens"))
    args = (
        documents(spark, []),
        output_dir,
        get_vocabulary_path(plans.WORD_TOKENIZER),
        1,
    )
    write_tokens(*args)
    assert read_tokens(spark, output_dir).isEmpty()
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_tokens(*args)
