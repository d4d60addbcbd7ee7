"""Tests for PII detection and masking. All addresses, numbers, handles and keys are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from hashlib import sha256

import pytest

from tests.building import collect_sorted_rows
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    documents,
    parametrize_join_strategy,
    generate_prose,
    count_row_occurrences,
)
from tidegauge.llm import plans
from tidegauge.llm.pii import Bootstrap, find_personal_data, mask_personal_data

pytestmark = pytest.mark.usefixtures("concurrently")

SEEDS_ONLY = Bootstrap(rounds=0)


def extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def is_card(value: str) -> bool:
    luhn_digits = (
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(reversed(extract_digits(value)))
    )
    return 12 <= len(extract_digits(value)) <= 19 and sum(luhn_digits) % 10 == 0


FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text: str | None) -> tuple[tuple[str, int, int], ...]:
    spans = (
        (kind, *match.span())
        for kind, (pattern, is_valid) in FORMATS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )
    return tuple(sorted(spans, key=lambda span: span[1]))


def test_seed_spans_match_reference_regexes(spark):
    fragments = [
        *"..@@+-_ ()é😀\n",
        *("ann", "a@b.example", "x.y", "10.0.0.1", "256", "0000000000001", "7"),
        *("4111 1111 1111 1111", "4111111111111112", "+1 (202) 555-0100"),
    ]
    rng = random.Random(0)
    docs = [
        *((n, "".join(rng.choices(fragments, k=25))) for n in range(400)),
        *EDGE_CASE_DOCS,
    ]
    rows = find_personal_data(documents(spark, docs), bootstrap=SEEDS_ONLY).collect()
    expected = Counter((doc_id, reference_spans(text)) for doc_id, text in docs)
    assert (
        Counter((row.doc_id, tuple(map(tuple, row.spans))) for row in rows) == expected
    )


def test_report_matches_reference_regexes_and_discovers_secret_keys(spark, small):
    texts = dict(corpus.read_documents(small))
    report_df = plans.personal_data(spark, small)
    corpus.assert_no_python_udfs(report_df)
    rows, discovered_keys = report_df.collect(), []
    for doc_id, *counts, digest, reported_spans in rows:
        seed_spans = [
            ":".join(map(str, span)) for span in reference_spans(texts[doc_id])
        ]
        assert counts == [
            sum(span.startswith(kind) for span in seed_spans) for kind in FORMATS
        ]
        assert digest == sha256(",".join(seed_spans).encode()).hexdigest()
        for span in set(reported_spans.split(",")) - {"", *seed_spans}:
            discovered_keys.append(texts[doc_id][slice(*map(int, span.split(":")[1:]))])
    expected_keys = [
        key
        for text in texts.values()
        for key in re.findall('(?i)token = "(.*?)"', text)
    ]
    assert len(rows) == len(texts)
    assert expected_keys and Counter(discovered_keys) == Counter(expected_keys)


@parametrize_join_strategy
def test_bootstrapping_discovers_new_identifiers_from_seeds(sessions, joins):
    sentences = [
        *(f"reach me at user{n}@mail.example" for n in range(12)),
        *(f"Reach me at handle_{n}" for n in range(8)),
        *(f"my login is handle_{n}" for n in range(8)),
        "my login is zq77xk_9",
        "signed zq77xk_9",
        *(
            f"meet at room_{n}00 or at noon or at dawn, it is part_{n}00, it is"
            for n in range(12)
        ),
    ]
    texts = [
        f"{generate_prose(n, 5)} {sentence} {generate_prose(-n - 50, 5)}"
        for n, sentence in enumerate(sentences)
    ]
    docs_df = documents(sessions[joins], enumerate(texts))

    def count_identifiers(rounds: int | None) -> Counter:
        rows = find_personal_data(docs_df, bootstrap=Bootstrap(rounds=rounds)).collect()
        return Counter(
            texts[row.doc_id][span.start : span.end]
            for row in rows
            for span in row.spans
            if span.kind == "identifier"
        )

    expected_handles = {f"handle_{n}": 2 for n in range(8)}
    assert count_identifiers(rounds=1) == expected_handles
    assert count_identifiers(rounds=None) == expected_handles | {"zq77xk_9": 2}


def test_does_not_learn_pattern_from_duplicates_of_one_seed(spark):
    docs = [*[(1, "write to a@b.example")] * 50, (2, "write to desk_42")]
    assert collect_sorted_rows(find_personal_data(documents(spark, docs)))[-1] == (
        2,
        [],
    )


@parametrize_join_strategy
def test_masking_replaces_only_pii_spans(sessions, joins):
    filler = "é😀 " * 700
    cases = {
        "a@b.example": "[EMAIL]",
        "x 10.0.0.1@b.example y": "x [EMAIL] y",
        f"{filler}+1 (202) 555-0100\n{filler}10.0.0.1.": f"{filler}[PHONE]\n{filler}[IP].",
        "4111-1111-1111-1111, " * 5_000: "[CARD], " * 5_000,
        "1" * 50_000 + "@" + "1." * 20_000 + "x": "[EMAIL]",
        "1" * 100_000: "1" * 100_000,
    }
    masked_df = mask_personal_data(
        documents(sessions[joins], [*enumerate(cases), *EDGE_CASE_DOCS])
    )
    assert count_row_occurrences(masked_df, "doc_id", "text") == Counter(
        [*enumerate(cases.values()), *EDGE_CASE_DOCS]
    )
    corpus.assert_passes_columns_through(masked_df)


def test_empty_input_returns_no_rows(spark):
    assert find_personal_data(documents(spark, [])).isEmpty()
