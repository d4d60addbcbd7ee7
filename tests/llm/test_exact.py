from __future__ import annotations

from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tests.building import make_df, collect_sorted_rows
from tests.comparing import assert_same_table, connect
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    documents,
    parametrize_join_strategy,
    nulls_last,
    generate_prose,
    count_row_occurrences,
    split_words,
)
from tidegauge.llm import exact, plans
from tidegauge.llm.exact import drop_exact_duplicates, exact_duplicates

pytestmark = pytest.mark.usefixtures("concurrently")

COLUMNS = ("doc_id", "keep_id", "group_size", "kept", "text_sha256")
DOCS = [
    *enumerate(["a b", "ab", "a  b", "a\t\nb", "A b", "a\u00a0b", "😀 é", "😀é "]),
    *((100 + n, generate_prose(n % 150)) for n in range(200)),
    *((1000 + n, generate_prose(0) + " " * (n % 7)) for n in range(300)),
    *EDGE_CASE_DOCS,
]


def reference_groups(docs: list[corpus.Doc]) -> dict[str, list[corpus.Doc]]:
    groups = defaultdict(list)
    for doc in sorted(docs, key=lambda doc: (-len(doc[1] or ""), nulls_last(doc[0]))):
        groups["".join(split_words(doc[1]))].append(doc)
    return groups


@pytest.mark.parametrize(
    "settings",
    [{}, {"bucket_bytes": 2_000}, {"bucket_bytes": 2_000, "key_bits": 3}],
    ids=["defaults", "small buckets", "colliding keys"],
)
def test_duplicate_groups_match_reference(spark, settings):
    expected = Counter(
        (
            doc_id,
            group[0][0],
            len(group),
            rank == 0,
            sha256(content.encode()).hexdigest(),
        )
        for content, group in reference_groups(DOCS).items()
        for rank, (doc_id, _) in enumerate(group)
    )
    assert (
        count_row_occurrences(
            exact_duplicates(documents(spark, DOCS), **settings), *COLUMNS
        )
        == expected
    )


@parametrize_join_strategy
def test_keeps_one_row_per_duplicate_group(sessions, joins):
    deduped_df = drop_exact_duplicates(documents(sessions[joins], DOCS))
    assert count_row_occurrences(deduped_df, "doc_id", "text") == Counter(
        group[0] for group in reference_groups(DOCS).values()
    )
    corpus.assert_passes_columns_through(deduped_df)


def test_splits_only_overfull_buckets_and_spreads_hot_keys_across_pages(spark):
    key_step = 2**60
    weights = [(0, 80), (key_step, 80), (2 * key_step, 80), (7 * key_step, 450)]
    keys_df = make_df(spark, weights, "key long, weight long")
    directory, depth = exact._grow_directory(keys_df, total=100, capacity=100)
    assert depth == 2
    slots = collect_sorted_rows(directory.rows, "slot", "local_depth", "pages")
    assert slots == [(0, 2, 2), (1, 2, 1), (2, 1, 5), (3, 1, 5)]


@corpus.parametrize_doc_id
def test_keeps_one_row_when_duplicates_span_pages(spark, doc_id):
    docs_df = corpus.make_docs_with_duplicates(
        spark, [(1, generate_prose(1))], (doc_id, generate_prose(0)), 600
    )
    result_df = exact_duplicates(docs_df, bucket_bytes=2_000)
    expected = {(1, 1, 1, True): 1, (doc_id, doc_id, 600, True): 1}
    assert count_row_occurrences(result_df, *COLUMNS[:4]) == expected | {
        (doc_id, doc_id, 600, False): 599
    }


def test_duplicate_rows_are_distributed_across_pages(spark):
    df = spark.range(600, numPartitions=12)
    index_df = exact._build_index(
        df.selectExpr("1 AS member", "'a' AS content", "5L AS key"), 200
    )
    max_members, total_members = index_df.agg(
        F.max(F.size("members")), F.sum(F.size("members"))
    ).first()
    assert total_members == 600 and max_members <= 150


def test_report_matches_reference_sql(spark, small):
    report_df = plans.exact_duplicate_groups(spark, small)
    corpus.assert_no_python_udfs(report_df)
    with connect(small) as connection:
        connection.read_parquet(f"{small}/documents.parquet").create_view("documents")
        expected = connection.sql(plans.EXACT_DUPLICATES_SQL).to_arrow_table()
    assert_same_table(report_df.toArrow(), expected)


def test_empty_input_returns_no_rows(spark):
    assert exact_duplicates(documents(spark, [])).isEmpty()
