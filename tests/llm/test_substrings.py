from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from tests.building import collect_sorted_rows
from tests.comparing import assert_same_table, connect
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    Doc,
    documents,
    generate_prose,
    count_row_occurrences,
    make_docs_with_duplicates,
    split_words,
)
from tidegauge.llm import plans
from tidegauge.llm.automaton import SuffixAutomaton
from tidegauge.llm.expressions import text_bytes
from tidegauge.llm.routing import SEGMENT_WINDOWS, find_routes
from tidegauge.llm.substrings import remove_repeated_passages

pytestmark = pytest.mark.usefixtures("concurrently")


def make_overlapping_docs(count: int) -> list[Doc]:
    """Build documents from spans of one source text, many close to the minimum match length."""
    rng = random.Random(0)
    source = generate_prose(0, 3000).split()
    docs = []
    for doc_id in rng.sample(range(800), count):
        parts = [" ".join(rng.choices("ab", k=40))]
        for _ in range(rng.randint(0, 5)):
            start = rng.randrange(len(source))
            length = rng.choice([12, 13, 14, 60, 300])
            parts.append(" ".join(source[start : start + length]))
            parts.append(generate_prose(rng.getrandbits(32), 1 + start % 90))
        docs.append((doc_id, "\n".join(parts)))
    return docs


def reference_substring_dedup(docs: list[Doc], window: int) -> Counter:
    def get_ngrams(words: list[str]) -> list[tuple]:
        return [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]

    first_doc_id_by_ngram = {}
    for doc_id, text in sorted(
        (doc for doc in docs if doc[0] is not None), key=lambda x: -x[0]
    ):
        first_doc_id_by_ngram.update(
            dict.fromkeys(get_ngrams(split_words(text)), doc_id)
        )
    results = Counter()
    for doc_id, text in docs:
        words, removed_positions = split_words(text), set()
        for i, ngram in enumerate(get_ngrams(words)):
            if doc_id is not None and first_doc_id_by_ngram[ngram] < doc_id:
                removed_positions.update(range(i, i + window))
        deduplicated_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        results[doc_id, len(words), len(removed_positions), deduplicated_text] += 1
    return results


@pytest.mark.parametrize(
    ("joins", "window", "broadcast_segments"),
    [("broadcast", 13, 100_000), ("broadcast", 5, 20), ("shuffle", 13, 0)],
)
def test_substring_deduplication_matches_reference(
    sessions, joins, window, broadcast_segments
):
    duplicates = [(2000 + n, generate_prose(77, 150)) for n in range(100)]
    docs = [
        *make_overlapping_docs(150),
        *duplicates,
        *EDGE_CASE_DOCS,
        (910, generate_prose(908, 30_000)),
    ]
    result = remove_repeated_passages(
        documents(sessions[joins], docs), window, broadcast_segments
    )
    rows = result.select("doc_id", "n_words", "n_removed", "text").collect()
    normalized_rows = [(*fields, " ".join(split_words(text))) for *fields, text in rows]
    assert Counter(normalized_rows) == reference_substring_dedup(docs, window)


def test_removes_same_passage_from_all_duplicate_rows(spark):
    docs_df = make_docs_with_duplicates(
        spark, [(1, generate_prose(0))], (7, f"{generate_prose(0)} postscript"), 600
    )
    result = remove_repeated_passages(docs_df, broadcast_segments=0)
    assert count_row_occurrences(result, "doc_id", "text") == {
        (1, generate_prose(0)): 1,
        (7, "postscript"): 600,
    }


def test_multi_hop_routes_link_every_repeated_ngram_to_earlier_occurrence(spark):
    docs = make_overlapping_docs(60)
    ngrams_by_segment = defaultdict(set)
    for doc_id, text in docs:
        words = split_words(text)
        for i in range(len(words) - 12):
            ngrams_by_segment[doc_id, i // SEGMENT_WINDOWS].add(
                tuple(words[i : i + 13])
            )
    texts_df = documents(spark, docs).select("doc_id", text_bytes())
    matched_ngrams = defaultdict(set)
    for doc_id, segment, *source_key in find_routes(
        texts_df, 13, max_fan_out=2
    ).collect():
        assert source_key[0] < doc_id
        matched_ngrams[doc_id, segment] |= (
            ngrams_by_segment[*source_key] & ngrams_by_segment[doc_id, segment]
        )
    for segment_key, ngrams in ngrams_by_segment.items():
        earlier_matches = (
            ngrams_by_segment[other_key] & ngrams
            for other_key in ngrams_by_segment
            if other_key[0] < segment_key[0]
        )
        assert matched_ngrams[segment_key] == set().union(*earlier_matches)


def test_removes_all_occurrences_of_passage_across_partitions(spark):
    passage = generate_prose(1, 13)
    later_df = documents(spark, [(2, f"{passage} {generate_prose(2, 500)} {passage}")])
    result = remove_repeated_passages(later_df.union(documents(spark, [(1, passage)])))
    assert collect_sorted_rows(result, "doc_id", "spans") == [
        (1, []),
        (2, [(0, 13), (513, 526)]),
    ]


def test_spans_are_maximal_and_remaining_whitespace_is_preserved(spark):
    docs = [
        (1, "a b c d x y z x y z"),
        (2, " keep\tthis\n\na b c d  x y z\nand  a b\n"),
        (3, None),
    ]
    result = remove_repeated_passages(documents(spark, docs), min_words=3)
    assert collect_sorted_rows(result, "doc_id", "text", "spans") == [
        (1, "a b c d x y z x y z", []),
        (2, " keep\tthis\n\nand  a b\n", [(2, 9)]),
        (3, "", []),
    ]


@pytest.mark.parametrize("seed", range(20))
def test_matching_statistics_match_brute_force(seed):
    rng = random.Random(seed)
    passages = [
        (n // 2, "".join(rng.choices("abc", [5, 3, 1], k=25))) for n in range(8)
    ]
    automaton = SuffixAutomaton(passages)
    query = "".join(rng.choices("abcd", [9, 5, 2, 1], k=60))
    for before_doc_id in range(5):
        earlier_text = "|".join(
            text for doc_id, text in passages if doc_id < before_doc_id
        )
        expected_lengths = [
            max(
                length
                for length in range(end + 1)
                if query[end - length : end] in earlier_text
            )
            for end in range(1, len(query) + 1)
        ]
        assert automaton.matching_statistics(query, before_doc_id) == expected_lengths


def test_repeated_passages_report_matches_reference_sql(spark, small):
    with connect(small) as connection:
        connection.read_parquet(f"{small}/documents.parquet").create_view("documents")
        expected = connection.sql(plans.REPEATED_PASSAGES_SQL).to_arrow_table()
    assert_same_table(plans.repeated_passages(spark, small).toArrow(), expected)


def test_handles_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()
