from __future__ import annotations

from collections import Counter

import pytest

from tests.building import collect_sorted_rows
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    documents,
    generate_prose,
    read_documents,
    count_row_occurrences,
    split_words,
)
from tidegauge.llm import plans
from tidegauge.llm.quality import Threshold, evaluate_quality, keep_quality

pytestmark = pytest.mark.usefixtures("concurrently")

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_counts(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for i in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference(spark):
    texts = [
        "a a a",
        "a a a a",
        "a b c x a b c",
        "a\n\n \na\na \na\r\na",
        "ab c d a bc d",
    ]
    docs = [*enumerate(texts), (99, "z " * 50_000), *EDGE_CASE_DOCS]
    expected = Counter((doc_id, *reference_counts(text)) for doc_id, text in docs)
    assert (
        count_row_occurrences(
            evaluate_quality(documents(spark, docs)), "doc_id", *COUNTS
        )
        == expected
    )


def test_quality_report_matches_reference(spark, small):
    expected = Counter()
    for doc_id, text in read_documents(small):
        counts = reference_counts(text)
        expected[
            doc_id, *counts, counts[0] < 50 or 100 * counts[-1] > 50 * counts[0]
        ] += 1
    report = plans.quality_report(spark, small)
    assert count_row_occurrences(report, "doc_id", *COUNTS, "base_failed") == expected
    assert report.where("base_failed AND kept").isEmpty()


def test_each_rule_rejects_matching_low_quality_text(spark):
    # Synthetic prose, deliberately corrupted so that each text fails exactly one rule.
    lines = [generate_prose(seed, 12) for seed in range(20)]
    failing_text_by_rule = {
        "n_words": generate_prose(1, 49),
        "repeat_word_ratio": f"{generate_prose(1)} {generate_prose(1)}",
        "mean_word_length": " ".join(
            x * 4 + " the" * (len(x) == 9) for x in generate_prose(1).split()
        ),
        "symbol_ratio": generate_prose(1).replace("q", "#").replace("z", "$"),
        "capital_ratio": generate_prose(1).upper(),
        "stop_word_ratio": generate_prose(1).replace(" ", "q ") + "q",
        "dup_line_ratio": "\n".join(["Home", "Menu"] * 4 + [generate_prose(1)]),
        "bullet_line_ratio": "\n".join(f"- {line}" for line in lines),
        "ellipsis_line_ratio": "\n".join(f"{line}..." for line in lines),
    }
    docs_df = documents(
        spark, [*enumerate(failing_text_by_rule.values()), (99, generate_prose(1, 50))]
    )
    failed_rules = [
        row[1]
        for row in collect_sorted_rows(evaluate_quality(docs_df), "doc_id", "failed")
    ]
    assert failed_rules == [*([name] for name in failing_text_by_rule), []]
    filtered_df = keep_quality(docs_df)
    assert collect_sorted_rows(filtered_df, "doc_id") == [(99,)]
    corpus.assert_passes_columns_through(filtered_df)


def test_threshold_bounds_are_inclusive(spark):
    docs_df = documents(spark, enumerate(["a", "a b", "a b c", "a b c d"]))
    assert collect_sorted_rows(
        keep_quality(docs_df, [Threshold("n_words", 2, 3)]), "doc_id"
    ) == [(1,), (2,)]
    assert keep_quality(docs_df, []).count() == 4
    with pytest.raises(ValueError, match="unknown measure"):
        evaluate_quality(docs_df, [Threshold("beauty")])


def test_quality_filter_agrees_with_labels(spark, medium):
    labels_df = spark.read.parquet(f"{medium}/labels.parquet")
    labeled_df = (
        plans.quality_report(spark, medium)
        .where("n_words >= 50")
        .join(labels_df, "doc_id")
    )
    confusion_matrix = count_row_occurrences(labeled_df, "quality", "kept")
    assert confusion_matrix[1, False] < 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] < 0.02 * confusion_matrix[0, False]


def test_rules_run_as_single_projection(spark, tiny):
    report = plans.quality_report(spark, tiny)
    corpus.assert_no_python_udfs(report)
    assert "Exchange" not in corpus.get_physical_plan(report)
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in corpus.get_physical_plan(
        report
    )


def test_handles_empty_input(spark):
    assert evaluate_quality(documents(spark, [])).isEmpty()
