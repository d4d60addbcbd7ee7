"""Test each plan against its reference SQL, where one exists."""

from __future__ import annotations

import pytest

from tests.comparing import assert_matches_sql
from tidegauge.plans import (
    discover_plans,
    audience,
    contacts,
    conversations,
    estimates,
    fact_log,
    facts,
    ingest,
    journeys,
    live,
    monitoring,
    predictions,
    quality,
    reporting,
    upkeep,
)

pytestmark = pytest.mark.usefixtures("concurrently")

SQL = {
    facts.yesterdays_facts: facts.YESTERDAYS_FACTS_SQL,
    facts.daily_etl: facts.YESTERDAYS_FACTS_SQL,
    facts.daily_etl_backfill: facts.FINISHED_DAYS_FACTS_SQL,
    facts.user_daily: facts.USER_DAILY_SQL,
    facts.catalog_fact_table: facts.USER_DAILY_SQL,
    facts.feed_user_daily: facts.FEED_USER_DAILY_SQL,
    facts.message_user_daily: facts.MESSAGE_USER_DAILY_SQL,
    facts.gender_slice: facts.GENDER_SLICE_SQL,
    facts.os_slice: facts.OS_SLICE_SQL,
    facts.age_slice: facts.AGE_SLICE_SQL,
    facts.audience_slices: facts.AUDIENCE_SLICES_SQL,
    facts.slices_as_text: facts.AUDIENCE_SLICES_SQL,
    facts.user_daily_late_merge: facts.LATE_MERGE_SQL,
    fact_log.user_daily_append: fact_log.APPENDED_LOG_SQL,
    fact_log.user_daily_reload: fact_log.RELOADED_LOG_SQL,
    fact_log.fact_log_migration: fact_log.MIGRATED_LOG_SQL,
    fact_log.fact_log_reconciliation: fact_log.RECONCILIATION_SQL,
    upkeep.idle_user_erasure: upkeep.ERASED_ROWS_SQL,
    ingest.export_ingest: ingest.EXPORTED_EVENTS_SQL,
    ingest.export_audit: ingest.EXPORT_AUDIT_SQL,
    ingest.export_merge: ingest.RECOVERED_EVENTS_SQL,
    ingest.event_landing: ingest.LANDED_EVENTS_SQL,
    quality.event_quality_audit: quality.QUALITY_AUDIT_SQL,
    quality.late_arrival_impact: quality.LATE_ARRIVALS_SQL,
    quality.source_gaps: quality.SOURCE_GAPS_SQL,
    reporting.kpi_report: reporting.WEEK_OVER_WEEK_SQL,
    reporting.kpi_week_over_week: reporting.WEEK_OVER_WEEK_SQL,
    reporting.kpi_digest: reporting.DIGEST_SQL,
    reporting.weekly_trends: reporting.WEEKLY_TRENDS_SQL,
    reporting.dau_trend: reporting.DAU_TREND_SQL,
    reporting.event_trend: reporting.EVENT_TREND_SQL,
    reporting.cr_trend: reporting.CR_TREND_SQL,
    reporting.catalog_daily_metrics: reporting.DAILY_KPIS_SQL,
    reporting.action_counts: reporting.ACTION_COUNTS_SQL,
    reporting.kpi_history: reporting.KPI_HISTORY_SQL,
    reporting.segment_kpis: reporting.SEGMENT_KPIS_SQL,
    reporting.audience_cube: reporting.AUDIENCE_CUBE_SQL,
    reporting.cr_change_significance: reporting.CR_SIGNIFICANCE_SQL,
    reporting.cr_mix_shift: reporting.CR_MIX_SHIFT_SQL,
    monitoring.anomaly_monitor: monitoring.LATEST_VERDICTS_SQL,
    monitoring.latest_verdicts: monitoring.LATEST_VERDICTS_SQL,
    monitoring.feed_buckets: monitoring.FEED_BUCKETS_SQL,
    monitoring.message_buckets: monitoring.MESSAGE_BUCKETS_SQL,
    monitoring.bucket_metrics: monitoring.BUCKET_METRICS_SQL,
    monitoring.bucket_changes: monitoring.BUCKET_CHANGES_SQL,
    monitoring.multi_grain_metrics: monitoring.MULTI_GRAIN_SQL,
    monitoring.intraday_pacing: monitoring.PACING_SQL,
    monitoring.chart_bands: monitoring.CHART_BANDS_SQL,
    monitoring.count_bands: monitoring.COUNT_BANDS_SQL,
    monitoring.ratio_bands: monitoring.RATIO_BANDS_SQL,
    monitoring.alert_records: monitoring.ALERT_RECORDS_SQL,
    monitoring.alert_context: monitoring.ALERT_CONTEXT_SQL,
    monitoring.alert_history: monitoring.ALERT_HISTORY_SQL,
    monitoring.alert_episodes: monitoring.ALERT_EPISODES_SQL,
    monitoring.alert_drilldown: monitoring.DRILLDOWN_SQL,
    monitoring.seasonal_alerts: monitoring.SEASONAL_ALERTS_SQL,
    monitoring.segment_alerts: monitoring.SEGMENT_ALERTS_SQL,
    monitoring.user_activity_alerts: monitoring.USER_ALERTS_SQL,
    monitoring.monitor_replay: monitoring.POLL_REPLAY_SQL,
    monitoring.poll_accuracy: monitoring.POLL_ACCURACY_SQL,
    monitoring.rule_backtest: monitoring.RULE_BACKTEST_SQL,
    monitoring.incident_impact: monitoring.INCIDENT_IMPACT_SQL,
    audience.rolling_active_users: audience.ROLLING_USERS_SQL,
    audience.product_overlap: audience.PRODUCT_OVERLAP_SQL,
    audience.retention_cohorts: audience.RETENTION_SQL,
    audience.growth_accounting: audience.GROWTH_SQL,
    audience.user_profiles: audience.USER_PROFILES_SQL,
    audience.attribute_history: audience.ATTRIBUTE_HISTORY_SQL,
    audience.top_users: audience.TOP_USERS_SQL,
    audience.engagement_quantiles: audience.ENGAGEMENT_SQL,
    journeys.user_sessions: journeys.SESSIONS_SQL,
    journeys.daily_funnel: journeys.FUNNEL_SQL,
    journeys.like_attribution: journeys.LIKE_ATTRIBUTION_SQL,
    conversations.conversation_pairs: conversations.PAIRS_SQL,
    conversations.reply_times: conversations.REPLY_TIMES_SQL,
    conversations.message_bursts: conversations.BURSTS_SQL,
    conversations.message_flows: conversations.FLOWS_SQL,
    contacts.contact_triangles: contacts.TRIANGLES_SQL,
    live.stream_bucket_metrics: live.CLOSED_BUCKETS_SQL,
    live.stream_alerts: live.CLOSED_VERDICTS_SQL,
    live.stream_alert_records: live.LIVE_ALERT_RECORDS_SQL,
    live.stream_segment_alerts: live.CLOSED_SEGMENT_ALERTS_SQL,
    live.stream_user_daily: facts.USER_DAILY_SQL,
    live.stream_daily_kpis: live.ROUNDED_KPIS_SQL,
    live.stream_dedup_feed: live.DISTINCT_FEED_SQL,
    live.stream_active_users: live.HOURLY_USERS_SQL,
    live.stream_feed_sessions: live.ENDED_SESSIONS_SQL,
    live.stream_unanswered_messages: live.UNANSWERED_SQL,
    live.stream_silence_watchdog: live.OUTAGES_SQL,
}

# The reference SQL for these plans is expensive: it duplicates each event for every poll that reads it.
COSTLY_SQL = {monitoring.monitor_replay, monitoring.poll_accuracy}

CASES = [
    pytest.param(plan, dataset, id=f"{plan.__name__}-{dataset}")
    for plan in SQL
    for dataset in ("tiny" if plan in COSTLY_SQL else "small", "awkward", "empty")
]


@pytest.mark.parametrize(("plan", "dataset"), CASES)
def test_plan_matches_reference_sql(spark, folders, plan, dataset):
    assert_matches_sql(plan(spark, folders[dataset]), SQL[plan], folders[dataset])


def test_only_graph_estimate_and_model_plans_lack_reference_sql():
    modules_without_sql = {
        plan.__module__ for plan in discover_plans().values() if plan not in SQL
    }
    assert modules_without_sql == {
        contacts.__name__,
        estimates.__name__,
        predictions.__name__,
    }
