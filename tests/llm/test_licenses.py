from __future__ import annotations

import re
from collections import Counter

import pytest

from tests.building import collect_sorted_rows
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    documents,
    lowercase_ascii,
    generate_prose,
    count_row_occurrences,
)
from tidegauge.llm import plans
from tidegauge.llm.licenses import scan_licenses
from tidegauge.llm.notices import TEMPLATES, Template

pytestmark = pytest.mark.usefixtures("concurrently")

BASE_PHRASE_LABELS = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
COLUMNS = ("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels")


def reference_scan(doc_id: int | None, text: str | None) -> tuple:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))
    matches = [
        (position, label)
        for phrase, label in BASE_PHRASE_LABELS.items()
        for position in range(len(words))
        if " ".join(words[position : position + phrase.count(" ") + 1]) == phrase
    ]
    positions = [position for position, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    first = min(positions, default=None)
    last = max(positions, default=None)
    return doc_id, len(words), len(matches), first, last, labels


def test_base_phrases_match_reference_scan(spark, tmp_path_factory, small):
    texts = [
        "CC-BY",
        "cc cc by by cc by",
        "by cc",
        "public license general public_LICENSE general private license",
        "All rights\n\nreserved; ALL RIGHTS RESERVED, all rights reservedé, rights reserved",
        "cc\u00a0by ccby",
        "cc by " * 5_000,
    ]
    docs = [*enumerate(texts, 5000), *EDGE_CASE_DOCS, *corpus.read_documents(small)]
    data_dir = str(tmp_path_factory.mktemp("licenses"))
    documents(spark, docs).write.parquet(f"{data_dir}/documents.parquet")
    report_df = plans.license_notices(spark, data_dir)
    assert count_row_occurrences(report_df, *COLUMNS) == Counter(
        reference_scan(*doc) for doc in docs
    )
    for base_labels, labels, score in count_row_occurrences(
        report_df, "base_labels", "labels", "score"
    ):
        assert set(base_labels.split(",")) <= {"", *labels.split(",")}
        assert 0 < score <= 1 if labels else score == 0
    corpus.assert_no_python_udfs(report_df)
    assert "Exchange" not in corpus.get_physical_plan(report_df)


def test_detects_each_template_at_correct_position(spark):
    docs = enumerate(
        f"{generate_prose(1, 30)} {template.text}. {generate_prose(2)}"
        for template in TEMPLATES
    )
    for doc_id, notices in collect_sorted_rows(
        scan_licenses(documents(spark, docs)), "doc_id", "notices"
    ):
        assert (TEMPLATES[doc_id].label, 30, 1.0) in notices


def test_fuzzy_matches_require_key_phrases(spark):
    texts = [
        "MIT License",
        "Permission is hereby granted to you, quite free of charge, to any person obtaining a copy",
        "Permission is hereby granted, for a charge, to any person obtaining a copy of this",
        f"Permission is hereby granted {generate_prose(1)} free of charge",
        "Licensed under the Apache License, Version 1.1",
        "mit einer License",
    ]
    rows = collect_sorted_rows(
        scan_licenses(documents(spark, enumerate(texts))), "doc_id", "notices"
    )
    labels = [[notice.label for notice in notices] for _, notices in rows]
    assert labels == [["mit"], ["mit"], [], [], [], []]
    assert all(0 < notices[0].score < 1 for _, notices in rows[:2])


def test_handles_empty_input_and_rejects_invalid_template(spark):
    assert scan_licenses(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="key phrase"):
        scan_licenses(
            documents(spark, []), [Template("own", "for our use", ("their use",))]
        )
