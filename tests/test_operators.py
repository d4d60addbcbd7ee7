"""Test operators on small, hand-checkable inputs and verify invariants of their results."""

from __future__ import annotations

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tests import sample
from tests.building import (
    action,
    at,
    make_events,
    make_df,
    message,
    collect_sorted_rows,
)
from tests.comparing import assert_same_rows
from tests.sample import AS_OF, YESTERDAY
from tidegauge.functions.numbers import sum_columns
from tidegauge.operators import (
    buckets,
    conversations,
    fact_log,
    facts,
    journeys,
    kpis,
    quality,
)
from tidegauge.operators.skew import salted_join, build_bloom_filter, apply_bloom_filter
from tidegauge.schemas import MEASURES, USER_DAILY
from tidegauge.sources.folder import load_events


@pytest.fixture(scope="module")
def events(spark):
    return make_events(spark, sample.FEED, sample.MESSAGES)


def test_facts(events):
    assert (
        collect_sorted_rows(facts.user_daily(events.on_days([YESTERDAY])))
        == sample.YESTERDAYS_FACTS
    )


def test_all_attributes_come_from_earliest_feed_row(spark):
    feed = [
        action("29 10:00", 1, who=(1, 20, "a")),
        action("29 10:00", 1, who=(None, 30, "b")),
    ]
    feed.append(action("29 11:00", 1, who=(None, None, None)))
    result = facts.user_daily(make_events(spark, feed, [message("29 09:00", 1, 1)]))
    assert collect_sorted_rows(result, "gender", "age", "os") == [(None, 30, "b")]


def test_null_sender_or_receiver_counts_as_message_but_not_contact(spark):
    messages = [
        message("29 10:00", *pair) for pair in [(1, None), (None, 1), (1, 1), (1, 1)]
    ]
    result = facts.user_daily(make_events(spark, messages=messages))
    assert collect_sorted_rows(result, "user_id", *MEASURES) == [(1, 0, 0, 3, 1, 3, 1)]


def test_null_dimension_value_is_grouped_separately(spark):
    result = facts.aggregate_by_dimension(
        make_df(spark, sample.YESTERDAYS_FACTS, USER_DAILY), "os"
    )
    assert collect_sorted_rows(result, "os", *MEASURES) == [
        (None, 0, 0, 0, 0, 1, 1),
        ("Android", 0, 1, 1, 1, 3, 2),
        ("iOS", 1, 2, 3, 2, 0, 0),
    ]


def test_each_dimension_sums_to_fact_totals(spark, awkward):
    facts_df = facts.user_daily(load_events(spark, awkward))
    totals = (
        facts.audience_slices(facts_df)
        .groupBy("dimension")
        .agg(*sum_columns(*MEASURES))
    )
    assert (
        collect_sorted_rows(totals, *MEASURES)
        == collect_sorted_rows(facts_df.agg(*sum_columns(*MEASURES))) * 3
    )


def test_facts_do_not_depend_on_row_order_or_batches(spark, awkward):
    events = load_events(spark, awkward)
    shuffled = events.timed().combined().repartition(5, F.rand(1))
    first, second = map(facts.contact_tallies, shuffled.randomSplit([0.5, 0.5], seed=2))
    join_keys = ["user_id", "event_date", "receiver_id"]
    seen_contacts = first.select(*join_keys, F.lit(False).alias("is_new"))
    batches = first.withColumn("is_new", F.lit(True)), second.join(
        seen_contacts, join_keys, "left"
    ).fillna(True)
    deltas = [facts.compute_fact_deltas(batch) for batch in batches]
    merged = facts.facts_from_deltas(deltas[0].union(deltas[1]))
    assert_same_rows(merged, facts.user_daily(events))


def test_trends_exclude_days_without_events(events):
    assert collect_sorted_rows(
        kpis.select_trends(kpis.daily_kpis(events), kpis.get_trend_days(YESTERDAY))
    ) == [
        (date(2024, 1, 28), 0, 1, 0, 1, 0.0, 0),
        (YESTERDAY, 2, 3, 1, 3, 0.333, 4),
    ]


def test_digest(events):
    comparison = kpis.compare_week_over_week(kpis.daily_kpis(events), YESTERDAY)
    assert kpis.digest(comparison).first().digest.split("\n") == [
        "Report for 2024-01-29:",
        "Values a week earlier are in brackets.",
        "",
        "Messenger DAU: 2 (1)",
        "Feed DAU: 3 (1)",
        "Likes: 1 (1)",
        "Views: 3 (1)",
        "CR: 0.33 (1.0)",
        "Messages: 4 (1)",
        "",
    ]


def test_digest_with_custom_template_and_lag(events):
    comparison = kpis.compare_week_over_week(
        kpis.daily_kpis(events), YESTERDAY, lag=timedelta(days=2)
    )
    assert (
        kpis.digest(comparison, "{views_week_ago} → {cr_week_ago}").first().digest
        == "0 → n/a"
    )


def test_pure_mix_shift_has_no_rate_effect(spark):
    def make_actions(day: int, os: str, views: int, likes: int) -> list[tuple]:
        kinds = ["view"] * views + ["like"] * likes
        return [action(f"{day} 10:00", 1, kind, who=(1, 25, os)) for kind in kinds]

    feed = (
        make_actions(22, "a", 4, 2)
        + make_actions(22, "b", 4, 0)
        + make_actions(29, "a", 6, 3)
        + make_actions(29, "b", 2, 0)
    )
    result = kpis.decompose_cr_change(make_events(spark, feed).feed, ["os", "age"])
    assert collect_sorted_rows(result, "segment", "rate_effect", "mix_effect") == [
        ("25", 0.125, 0),
        ("a", 0, 0.125),
        ("b", 0, 0),
    ]


def test_buckets_align_by_timestamp_and_exclude_open_bucket(events):
    assert collect_sorted_rows(
        buckets.bucket_metrics(buckets.filter_to_poll_window(events, AS_OF))
    ) == [
        (at("29 00:00"), 1, 1, 1, 1.0, 0, 0),
        (at("29 00:15"), 1, 1, 0, 0.0, 1, 2),
        (at("29 00:30"), 0, 0, 0, None, 2, 2),
        (at("29 23:45"), 1, 1, 0, 0.0, 0, 0),
    ]


def test_source_without_events_is_reported_as_single_gap(spark):
    events = make_events(
        spark, [action("29 10:05", None), action("29 11:00", 1, "other")]
    )
    assert collect_sorted_rows(quality.source_gaps(events)) == [
        ("feed", at("29 10:15"), at("29 11:00"), 3, 0),
        ("message", at("29 10:00"), at("29 11:15"), 5, 2),
    ]


def test_gap_equal_to_timeout_does_not_split_session(spark):
    feed = [action("28 23:45:00", 1), action("29 00:45:01", 1, "like")]
    result = journeys.user_sessions(
        make_events(spark, feed, [message("29 00:15:00", 1, None)])
    )
    assert collect_sorted_rows(result) == [
        (1, at("28 23:45"), at("29 00:15"), 2, 1, 0, 1),
        (1, at("29 00:45:01"), at("29 00:45:01"), 1, 0, 1, 0),
    ]


def test_like_is_attributed_to_view_across_midnight(spark):
    likes = [
        action(time, 1, "like") for time in ("29 00:00", "29 00:20", "29 00:20:01")
    ]
    result = journeys.like_attribution(
        make_events(spark, [action("28 23:50", 1), *likes]).feed
    )
    assert collect_sorted_rows(result) == [(at("29 00:00"), 3, 1, 1200, 1800)]


def test_burst_is_detected_across_midnight(spark):
    times = ["28 23:50", "28 23:55", "28 23:55", "29 00:04", "29 00:05"]
    messages = [
        message(time, 1, receiver)
        for time, receiver in zip(times, [2, 3, 3, 4, 5], strict=True)
    ]
    messages_df = make_events(spark, messages=messages).messages
    bursts = conversations.message_bursts(messages_df, min_receivers=3)
    assert collect_sorted_rows(bursts) == [(1, 3, at("29 00:04"), 4)]
    assert conversations.message_bursts(messages_df, min_receivers=4).isEmpty()


def test_reply_must_be_strictly_later_and_within_one_hour(spark):
    messages = [
        *(message("29 10:00:00", 1, receiver) for receiver in (2, 3, 4)),
        message("29 10:00:00", 2, 1),
        message("29 11:00:00", 3, 1),
        message("29 11:00:01", 4, 1),
    ]
    result = conversations.unanswered(make_events(spark, messages=messages).messages)
    assert collect_sorted_rows(result.where("user_id = 1"), "receiver_id") == [
        (2,),
        (4,),
    ]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, how):
    df = spark.range(90).selectExpr("id", "nullif(least(id % 9, 4), 0) AS key")
    lookup = make_df(
        spark, [(1, "a"), (4, "b"), (4, "c"), (None, "d")], "key long, value string"
    )
    salted = salted_join(df, lookup, "key", {4: 5, 3: 2}, ["id"], how)
    assert collect_sorted_rows(salted) == collect_sorted_rows(
        df.join(lookup, "key", how)
    )


def test_reconciliation_distinguishes_clean_load_from_duplicate_load(spark):
    facts_df = make_df(spark, sample.YESTERDAYS_FACTS, USER_DAILY)
    log = fact_log.to_log_rows(facts_df)
    assert collect_sorted_rows(fact_log.reconcile(log, facts_df)) == [
        (YESTERDAY, 5, 0, 0, 0, False)
    ]
    assert collect_sorted_rows(fact_log.reconcile(log.union(log), facts_df)) == [
        (YESTERDAY, 5, 0, 5, 0, True)
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(100_000).selectExpr("id AS a", "-id AS b")
    filtered_df = apply_bloom_filter(
        df, build_bloom_filter(spark.range(-1000, 500)), ["a"], ["b"]
    )
    assert filtered_df.columns == df.columns
    assert filtered_df.where("a <= 1000").count() == 1001
    assert filtered_df.count() < 1050
