"""Tests for the physical plan properties that determine whether a query scales."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame

from tests import sample
from tests.building import make_events
from tidegauge.functions.clock import to_instant
from tidegauge.operators import alerts, facts
from tidegauge.plans import discover_plans
from tidegauge.session import setting
from tidegauge.sources.events import read_events

# Maximum number of (table scans, shuffles) allowed in each plan.
BUDGETS = {
    "user_daily": (2, 3),
    "audience_slices": (2, 5),
    "kpi_week_over_week": (2, 3),
    "weekly_trends": (2, 2),
    "kpi_history": (2, 3),
    "segment_kpis": (2, 4),
    "audience_cube": (2, 3),
    "bucket_metrics": (2, 2),
    "multi_grain_metrics": (2, 3),
    "intraday_pacing": (2, 5),
    "monitor_replay": (5, 10),
    "alert_records": (2, 3),
    "alert_context": (2, 3),
    "alert_history": (2, 3),
    "alert_episodes": (2, 3),
    "seasonal_alerts": (2, 3),
    "segment_alerts": (2, 3),
    "user_activity_alerts": (2, 2),
    "source_gaps": (2, 2),
    "late_arrival_impact": (2, 2),
    "rolling_active_users": (2, 4),
    "growth_accounting": (2, 3),
    "user_profiles": (2, 2),
    "attribute_history": (2, 2),
    "user_sessions": (2, 2),
    "like_attribution": (1, 3),
    "message_bursts": (1, 5),
}


def get_physical_plan(df: DataFrame) -> str:
    with setting(df.sparkSession, "spark.sql.maxMetadataStringLength", "10000"):
        return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BUDGETS)
def test_plan_is_jvm_only_and_within_scan_and_shuffle_budget(spark, tiny, name):
    plan = get_physical_plan(discover_plans()[name](spark, tiny))
    max_scans, max_shuffles = BUDGETS[name]
    assert plan.count("FileScan") <= max_scans
    assert plan.count("Exchange") <= max_shuffles
    assert not re.search("Python|Pandas|CartesianProduct|NestedLoopJoin", plan)
    assert "Window" not in plan or "SinglePartition" not in plan


def test_poll_pushes_down_time_range_and_prunes_attribute_columns(spark, tiny):
    scans = re.findall(
        "FileScan.*",
        get_physical_plan(discover_plans()["latest_verdicts"](spark, tiny)),
    )
    assert len(scans) == 2
    for scan in scans:
        assert "GreaterThanOrEqual(time,2024-01-29T00:00)" in scan
        assert "LessThan(time,2024-01-30T08:15)" in scan
        assert "os:string" not in scan


def test_jobs_prune_date_partitions(spark, tmp_path):
    events = make_events(spark, sample.FEED, sample.MESSAGES)
    paths = str(tmp_path / "feed"), str(tmp_path / "messages")
    for df, path in zip((events.feed, events.messages), paths, strict=True):
        df.write.partitionBy("event_date").parquet(path)
    partitioned_events = read_events(spark, *paths)
    for result_df, expected_bounds in [
        (
            facts.user_daily(partitioned_events.on_days([sample.YESTERDAY])),
            [" = 2024-01-29"],
        ),
        (
            alerts.evaluate_poll(partitioned_events, sample.AS_OF),
            [" >= 2024-01-29", " <= 2024-01-30"],
        ),
    ]:
        filters = re.findall(
            r"PartitionFilters: \[(.*?)\]", get_physical_plan(result_df)
        )
        assert len(filters) == 2
        assert all(
            bound in predicate for bound in expected_bounds for predicate in filters
        ), filters


def test_date_filter_is_pushed_down_for_timezone_aware_timestamps(spark, tmp_path):
    events_df = (
        make_events(spark, sample.FEED, sample.MESSAGES).combined().drop("event_date")
    )
    events_df.withColumn("time", to_instant(events_df.time)).write.parquet(
        path := str(tmp_path / "all")
    )
    plan = get_physical_plan(
        read_events(spark, path, path).on_days([sample.YESTERDAY]).feed
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(time,.*LessThan\(time,", plan
    )


def test_receiver_os_join_key_uses_timestamp_instead_of_date(spark, tiny):
    join_keys = re.findall(
        r"Join \[(.*?)\]",
        get_physical_plan(discover_plans()["message_flows"](spark, tiny)),
    )
    assert re.fullmatch(r"receiver_id#\w+, time#\w+", join_keys[0])


def test_top_users_applies_window_group_limit_before_shuffle(spark, tiny):
    plan = get_physical_plan(discover_plans()["top_users"](spark, tiny))
    assert re.search("WindowGroupLimit.*Partial", plan)
