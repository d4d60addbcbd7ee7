"""Test plans on small inputs against hand-calculated results."""

from __future__ import annotations

import math
from datetime import date

import pytest

from tests import sample
from tests.awkward import FEED_HEADER, VALID_LINE
from tests.building import action, at, message, collect_sorted_rows, write_tables
from tidegauge.functions.clock import QUARTER_HOUR
from tidegauge.plans import (
    audience,
    conversations,
    ingest,
    journeys,
    monitoring,
    quality,
    reporting,
)

pytestmark = pytest.mark.usefixtures("concurrently")

ANDROID = (0, 30, "Android")

# One user with two views per 15-minute bucket from 10:00, plus three late Android views at 11:00.
SPIKE = [action(at("29 10:00") + n // 2 * QUARTER_HOUR, 1) for n in range(10)]
SPIKE += [action("29 11:00", 1, who=ANDROID, late=20)] * 3

# User 1 is active on the 1st, 2nd and 15th, user 2 on the 1st and 8th, and user 3 on the 8th.
VISITS = {
    "feed_actions": [action(f"{day} 10:00", 1) for day in ("01", "02", "15")]
    + [action("01 11:00", 2), action("08 11:00", 2, "like")],
    "message_actions": [
        message("08 12:00", 3, 4),
        message("08 12:00", 2, 3, who=(None, 26, None)),
    ],
}


def jan(day: int) -> date:
    return date(2024, 1, day)


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    """Return a helper that writes the given tables to a temporary directory and runs a plan."""
    return lambda plan, **tables: plan(
        spark, write_tables(tmp_path_factory.mktemp("case"), **tables)
    )


def test_monitor_replay_excludes_events_arriving_after_poll(run):
    polls = enumerate(map(at, ["29 10:14", "29 11:15", "29 11:20"]))
    replay_df = run(monitoring.monitor_replay, feed_actions=SPIKE, monitor_polls=polls)
    assert collect_sorted_rows(replay_df.where("metric = 'views'")) == [
        (1, "views", at("29 11:00"), 2, 2, 2, False),
        (2, "views", at("29 11:00"), 5, 2, 2, True),
    ]


def test_late_spike_is_false_negative_and_late_bucket_is_false_positive(run):
    late_messages = [
        message(at("29 10:00") + n * QUARTER_HOUR, 1, 2, late=20) for n in range(5)
    ]
    tables = {"message_actions": late_messages, "monitor_polls": [(1, at("29 11:15"))]}
    accuracy_df = run(monitoring.poll_accuracy, feed_actions=SPIKE, **tables)
    assert collect_sorted_rows(accuracy_df.where("metric IN ('views', 'message')")) == [
        ("message", jan(29), 0, 1, 0, 0),
        ("views", jan(29), 0, 0, 1, 0),
    ]


def test_drilldown_identifies_changed_segments(run):
    assert collect_sorted_rows(run(monitoring.alert_drilldown, feed_actions=SPIKE)) == [
        ("views", at("29 11:00"), dimension, segment, 3, 3)
        for dimension, segment in [("age", "30"), ("gender", "0"), ("os", "Android")]
    ]


def test_segment_alert_fires_when_total_is_flat(run):
    feed = [*SPIKE[:9], action("29 11:00", 1, who=ANDROID)]
    alerts = collect_sorted_rows(run(monitoring.segment_alerts, feed_actions=feed))
    assert alerts == [(1, 25, "iOS", "views", at("29 11:00"), 1, 2, 2)]


def test_seasonal_bounds_use_previous_seven_days(run):
    views = dict(enumerate([1, 2, 3, 4, 5, 6, 7, 15], start=10))
    feed = [action(f"{day} 09:00", 1) for day in views for _ in range(views[day])]
    bounds_df = run(monitoring.seasonal_alerts, feed_actions=feed).where(
        "metric = 'views' AND up > 0"
    )
    assert collect_sorted_rows(bounds_df) == [
        ("views", at("17 09:00"), 15, 2.5 - 9, 5.5 + 9, True)
    ]


def test_user_activity_alerts_skip_inactive_days(run):
    views = {"01": 1, "02": 2, "05": 3, "09": 4, "20": 10}
    feed = [action(f"{day} 09:00", 1) for day in views for _ in range(views[day])]
    alerts = collect_sorted_rows(
        run(monitoring.user_activity_alerts, feed_actions=feed)
    )
    assert alerts == [(1, "views", jan(20), 10, 1.75 - 6, 3.25 + 6)]


def test_pacing_counts_each_user_once_per_day(run):
    pacing_df = run(monitoring.intraday_pacing, feed_actions=sample.FEED)
    metrics_by_time = {row[1]: row[2:] for row in collect_sorted_rows(pacing_df)}
    assert len(metrics_by_time) == 4 * 96
    sampled_metrics = [
        metrics_by_time[at(f"29 {time}")]
        for time in ("00:00", "08:45", "09:00", "23:45")
    ]
    assert sampled_metrics == [(2, 1, 0, 0), (3, 2, 0, 0), (3, 2, 2, 1), (4, 3, 2, 1)]


def test_counts_distinct_users_at_every_grain(run):
    metrics_df = run(monitoring.multi_grain_metrics, feed_actions=sample.FEED)
    rows = collect_sorted_rows(
        metrics_df.where("ts = '2024-01-29'"), "grain", "user_feed", "views"
    )
    assert rows == [("5min", 1, 1), ("day", 3, 3), ("hour", 2, 2), ("week", 3, 4)]


def test_backtest_scores_each_rule_with_its_own_parameters(run):
    views = [2, 2, 2, 2, 5, 5]
    feed = [
        action(at("29 10:00") + n * QUARTER_HOUR, 1)
        for n in range(6)
        for _ in range(views[n])
    ]
    rule_params = [(1, 1), (1, 2), (4, 1), (6, 1), (2**31 - 1, 2**31 - 1), (0, 1)]
    incidents = [
        (1, "feed", at("29 11:10"), at("29 11:15"), None),
        (2, "feed", at("28 23:00"), at("29 11:01"), None),
        (3, "feed", at("29 11:30"), at("29 12:00"), None),
        (4, "feed", at("29 11:00"), None, None),
        (5, "message", at("29 11:00"), at("29 12:00"), None),
    ]
    rules = [
        (rule_id, "views", 4.0, *params) for rule_id, params in enumerate(rule_params)
    ]
    tables = {"feed_actions": feed, "alert_rules": rules, "incident_labels": incidents}
    scores = [
        row[1:] for row in collect_sorted_rows(run(monitoring.rule_backtest, **tables))
    ]
    assert scores == [(1, 1, 2), (2, 1, 2), (1, 1, 2), (0, 0, 0), (0, 0, 0), (0, 0, 0)]


def test_incident_baseline_uses_incident_free_days_within_data_range(run):
    users_by_day = {"10": [1, 1, 2, 3], "11": [1] * 9, "13": [1, None]}
    feed = [
        action(f"{day} 10:00", user)
        for day in users_by_day
        for user in users_by_day[day]
    ]
    incidents = [
        (1, "feed", at("13 10:00"), at("13 11:00"), None),
        (2, "feed", at("11 10:59"), at("11 12:00"), None),
        (3, "feed", at("12 11:00"), at("12 11:01"), None),
        (4, "message", at("12 10:00"), at("12 11:00"), None),
        (5, "feed", at("10 10:00"), None, None),
    ]
    feed.append(action("13 11:00", 7))
    impact_df = run(
        monitoring.incident_impact, feed_actions=feed, incident_labels=incidents
    )
    assert collect_sorted_rows(impact_df) == [
        (1, "feed", 1, 1, 2, 2, 1.5, 1, 0.5),
        (2, "feed", 0, 0, 1, 0, 0, 0, 0),
        (3, "feed", 0, 0, 1, 0, 0, 0, 0),
        (4, "message", 0, 0, 0, None, None, None, None),
    ]


def test_kpi_history_compares_week_over_week(run):
    history_df = run(reporting.kpi_history, feed_actions=sample.FEED).where(
        "metric = 'cr'"
    )
    assert collect_sorted_rows(history_df.drop("metric")) == [
        (jan(22), 1, None),
        (jan(28), 0, None),
        (jan(29), 0.33, 1),
        (jan(30), 0, None),
    ]


def test_segment_kpis(run):
    kpis_df = run(
        reporting.segment_kpis,
        feed_actions=sample.FEED,
        message_actions=sample.MESSAGES,
    )
    assert collect_sorted_rows(
        kpis_df.where("dimension = 'age' AND metric = 'dau_feed'").drop("metric")
    ) == [
        ("age", "25", 2, 1),
        ("age", "30", 1, 0),
        ("age", "40", 0, 0),
    ]


def test_cube_total_counts_multi_segment_user_once(run):
    cube_df = run(reporting.audience_cube, feed_actions=SPIKE)
    assert cube_df.count() == 1 + 7 * 2
    assert collect_sorted_rows(
        cube_df.where("grouped_by IN ('total', 'os')"), "os", "dau_feed", "views"
    ) == [
        (None, 1, 13),
        ("Android", 1, 3),
        ("iOS", 1, 10),
    ]


def test_standard_error_is_computed_at_user_level(run):
    feed = [action(f"{day} 10:00", user) for day in (22, 29) for user in (1, 2)]
    feed += [action("22 10:00", 1, "like"), *[action("29 10:00", 1, "like")] * 2]
    assert collect_sorted_rows(
        run(reporting.cr_change_significance, feed_actions=feed)
    ) == [
        (jan(22), 2, 0.5, 0.5, None, None),
        (jan(29), 2, 1, 1, 0.5, pytest.approx(0.5 / math.sqrt(1.25))),
    ]


def test_export_audit(run):
    # The error message and malformed lines are synthetic.
    valid_body = f"{FEED_HEADER}\n{VALID_LINE}\n"
    bodies = [valid_body, f"{valid_body}\n{VALID_LINE}", "Fault 1\n", None, valid_body]
    exports = [
        (export_id, "feed", at("30 00:00"), body)
        for export_id, body in enumerate(bodies)
    ]
    assert collect_sorted_rows(run(ingest.export_audit, event_exports=exports)) == [
        (0, "ok", 1, 0, 0),
        (1, "damaged", 1, 2, 1),
        (2, "rejected", 0, 0, 2),
        (3, "empty", 0, 0, 3),
        (4, "ok", 1, 0, 0),
    ]


def test_quality_audit(run):
    feed = [
        action("29 10:00", 1),
        action("29 10:00", 1, late=5),
        action("29 10:00", None, "View"),
    ]
    feed.append(action("29 11:00", 1, who=(1, None, "iOS")))
    audit = collect_sorted_rows(run(quality.event_quality_audit, feed_actions=feed))
    assert audit == [("feed", jan(29), 4, 1, 1, 1, 1, 1)]


def test_events_arriving_exactly_at_cutoff_are_late(run):
    minutes_until_load = 33 * 60
    delays = [
        (1, -1),
        (1, 14),
        (1, 15),
        (1, minutes_until_load),
        (2, minutes_until_load),
    ]
    feed = [action("20 10:00", user, late=minutes) for user, minutes in delays]
    impact = collect_sorted_rows(run(quality.late_arrival_impact, feed_actions=feed))
    assert impact == [("feed", jan(20), 5, 1, 3, 2, 1, minutes_until_load * 60)]


def test_funnel_enforces_step_order(run):
    like_times = {1: "10:00", 2: "09:00", 3: "12:00"}
    feed = [action("29 10:00", user) for user in (1, 2, 3, 4)]
    feed += [action(f"29 {time}", user, "like") for user, time in like_times.items()]
    messages = [message("29 11:00", user, None) for user in (1, 2, 3, 4)]
    funnel = collect_sorted_rows(
        run(journeys.daily_funnel, feed_actions=feed, message_actions=messages)
    )
    assert funnel == [(jan(29), 4, 2, 1, 0.5, 0.5)]


def test_conversation_pairs(run):
    message_args = [
        ("27 10:00", 2, 1),
        ("29 10:00", 1, 2),
        (None, 2, 1),
        (None, 3, 1),
        ("29 10:00", 1, 1),
    ]
    pairs_df = run(
        conversations.conversation_pairs,
        message_actions=[message(*args) for args in message_args],
    )
    assert collect_sorted_rows(pairs_df) == [
        (1, 2, 1, 2, True, at("27 10:00"), at("29 10:00"), 2),
        (1, 3, 0, 1, False, None, None, 0),
    ]


def test_reply_matches_latest_message_across_midnight(run):
    message_args = [
        ("28 23:00", 1, 2),
        ("28 23:59", 1, 2),
        ("29 00:01", 2, 1),
        ("29 00:01", 2, 1),
    ]
    message_args += [("29 00:05", 2, 1), ("29 00:06", 1, 2), ("29 00:06", 2, 1)]
    replies_df = run(
        conversations.reply_times,
        message_actions=[message(*args) for args in message_args],
    )
    assert collect_sorted_rows(replies_df) == [(1, 1, 1, 60, 60), (2, 2, 1, 60, 120)]


def test_receiver_os_breaks_ties_by_min_and_forward_fills_across_days(run):
    os_history = [
        ("27 10:00", "b"),
        ("27 10:00", "a"),
        ("27 23:00", "c"),
        ("29 09:00", None),
    ]
    feed = [
        action(time, 2, who=(1, 25, os))
        for time, os in [*os_history, ("29 12:00", "d")]
    ]
    times = [
        "27 09:59",
        "27 10:00",
        "27 22:00",
        "27 22:00",
        "29 00:00",
        "29 11:59",
        "29 12:00",
    ]
    messages = [*(message(time, 1, 2) for time in times), message("27 22:00", 3, 2)]
    flows_df = run(
        conversations.message_flows, feed_actions=feed, message_actions=messages
    )
    assert collect_sorted_rows(flows_df) == [
        (jan(27), "iOS", None, 1, 1),
        (jan(27), "iOS", "a", 4, 2),
        (jan(29), "iOS", "c", 2, 1),
        (jan(29), "iOS", "d", 1, 1),
    ]


@pytest.mark.parametrize(
    ("plan", "expected"),
    [
        (
            audience.rolling_active_users,
            {
                1: (2, 2, 2, 1),
                2: (1, 2, 2, 1 / 2),
                8: (2, 3, 3, 2 / 3),
                15: (1, 1, 3, 1 / 3),
            },
        ),
        (
            audience.product_overlap,
            {1: (2, 0, 0, 0), 2: (1, 0, 0, 0), 8: (0, 1, 1, 1), 15: (1, 0, 0, 0)},
        ),
        (
            audience.growth_accounting,
            {1: (2, 2, 0, 0, 0), 8: (2, 1, 1, 0, 1), 15: (1, 0, 0, 1, 2)},
        ),
    ],
    ids=["rolling users", "overlap", "growth"],
)
def test_audience_by_date(run, plan, expected):
    assert {
        row[0].day: row[1:] for row in collect_sorted_rows(run(plan, **VISITS))
    } == expected


def test_retention(run):
    assert collect_sorted_rows(run(audience.retention_cohorts, **VISITS)) == [
        (jan(1), 0, 2, 2, 1),
        *((jan(1), day_number, 2, 1, 0.5) for day_number in (1, 7, 14)),
        (jan(8), 0, 1, 1, 1),
    ]


def test_user_profile_uses_latest_non_null_value_per_attribute(run):
    assert collect_sorted_rows(run(audience.user_profiles, **VISITS))[:2] == [
        (1, at("01 10:00"), at("15 10:00"), 3, 2, 3, 0, 0, 1, 25, "iOS"),
        (2, at("01 11:00"), at("08 12:00"), 2, 1, 1, 1, 1, 1, 26, "iOS"),
    ]


def test_reverting_attributes_creates_new_version(run):
    feed = [
        action("01 10:00", 1),
        action("03 10:00", 1),
        action("03 11:00", 1, who=ANDROID),
    ]
    feed += [action("05 10:00", 1, who=ANDROID), action("09 10:00", 1)]
    assert collect_sorted_rows(run(audience.attribute_history, feed_actions=feed)) == [
        (1, 1, 1, 25, "iOS", jan(1), jan(5)),
        (1, 2, *ANDROID, jan(5), jan(9)),
        (1, 3, 1, 25, "iOS", jan(9), None),
    ]


def test_top_users_breaks_ties_by_id_and_computes_share_of_overall_total(run):
    feed = [action("29 10:00", user) for user in [*range(12), *[11] * 8, None]]
    top_users = collect_sorted_rows(
        run(audience.top_users, feed_actions=feed), "place", "user_id", "share"
    )
    assert top_users == [
        (1, 11, 9 / 20),
        *((user + 2, user, 1 / 20) for user in range(9)),
    ]


def test_engagement_quantiles(run):
    feed = [
        action("29 10:00", views) for views in (1, 2, 3, 4, 14) for _ in range(views)
    ]
    quantiles = collect_sorted_rows(
        run(audience.engagement_quantiles, feed_actions=feed)
    )
    assert quantiles == [(jan(29), "views", 5, 2, 3, 4, pytest.approx(13.6), 14, 1)]
