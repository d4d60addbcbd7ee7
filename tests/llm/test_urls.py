"""Tests for URL filtering. All hosts and paths are synthetic."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.building import make_df, collect_sorted_rows
from tests.llm.corpus import (
    assert_no_python_udfs,
    parametrize_join_strategy,
    count_row_occurrences,
)
from tidegauge.llm import plans
from tidegauge.llm.urls import TreeSettings, filter_urls

pytestmark = pytest.mark.usefixtures("concurrently")


def pages(spark, rows):
    conflicting_columns = dict.fromkeys(
        ["host", "path", "template", "verdict", "shape"], F.lit("mine")
    )
    return make_df(spark, rows, "page_id long, url string, is_bad boolean").withColumns(
        conflicting_columns
    )


def test_parses_urls_and_applies_longest_matching_rule(spark):
    long_path = "/es/" + "a/" * 20_000
    cases = {
        "http://a.com/x?y#z": ("a.com", "/x", "com/", "allow"),
        "http://com/": ("com", "/", "com/", "allow"),
        "http://a.com": ("a.com", "", None, "allow"),
        "http://a.com?x=/en/": ("a.com", "", None, "allow"),
        "http://sitcom/": ("sitcom", "/", None, "allow"),
        "HTTP://M.Example.COM/en/1": (
            "m.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "http://example.com/EN/1": ("example.com", "/EN/1", "com/", "allow"),
        "x://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "://É.net/fr/\n://b.com/": ("É.net", "/fr/\n://b.com/", "net/fr/", "block"),
        "http://a.net:80/fr/": ("a.net:80", "/fr/", None, "allow"),
        f"http://a.net{long_path}": ("a.net", long_path, "net/es/", "block"),
        "a.net/fr/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(page_id, url, None) for url in cases for page_id in (1, 1, None)]
    result = filter_urls(pages(spark, rows), plans.URL_RULES)
    expected = Counter((page_id, *cases[url]) for page_id, url, _ in rows)
    assert (
        count_row_occurrences(result, "page_id", "host", "path", "rule", "verdict")
        == expected
    )


@parametrize_join_strategy
def test_learned_templates_classify_held_out_pages(sessions, joins):
    rng, rows, expected = random.Random(0), [], {}
    for page_id in range(1200):
        host = rng.choice(["a.example", "b.example"])
        section = rng.choice(["tag", "news"])
        slug = "".join(rng.choices("ghijklmnop", k=8))
        url = f"https://{host}/{rng.choice(['en', 'de', 'fr'])}/{section}/{slug}/{page_id}.html"
        is_bad = (host, section) == ("a.example", "tag")
        noisy_label = is_bad != (rng.random() < 0.1)
        rows.append((page_id, url, noisy_label if page_id % 3 else None))
        template = f"{host}/*/{section if host == 'a.example' else '*'}/*/{{n}}.html"
        expected[page_id] = (page_id, template, "block" if is_bad else "allow")
    result = filter_urls(pages(sessions[joins], rows))
    assert collect_sorted_rows(result, "page_id", "template", "verdict") == list(
        expected.values()
    )


def test_insufficient_labels_do_not_block_and_rules_override_templates(spark):
    page_counts = {"few.example": 3, "many.example": 20, "many.com": 20}
    rows = [
        (n, f"http://{host}/{n:032x}/b/c/d", True)
        for host in page_counts
        for n in range(page_counts[host])
    ]
    result = filter_urls(pages(spark, rows), plans.URL_RULES, TreeSettings(max_depth=2))
    assert set(count_row_occurrences(result, "template", "purity", "verdict")) == {
        ("few.example/*/*/**", 4 / 7, "allow"),
        ("many.example/{id}/b/c/d", 21 / 24, "block"),
        ("many.com/{id}/b/c/d", 21 / 24, "allow"),
    }


def test_url_report_classifies_every_page(spark, medium):
    report = plans.url_verdicts(spark, medium)
    assert_no_python_udfs(report)
    page_ids = count_row_occurrences(
        spark.read.parquet(f"{medium}/pages.parquet"), "page_id"
    )
    assert count_row_occurrences(report, "page_id") == page_ids
    prediction_counts = count_row_occurrences(report.where("rule IS NULL"), "verdict")
    assert prediction_counts["block",] < 0.1 * prediction_counts["allow",]


def test_handles_empty_input(spark):
    assert filter_urls(pages(spark, [])).isEmpty()
