"""Plans that replay stored events through the streaming jobs in arrival order, with a restart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidegauge.plans.journeys import SESSIONS_SQL
from tidegauge.plans.monitoring import (
    ALERT_HISTORY_SQL,
    ALERT_TEXT_SQL,
    BUCKET_METRICS_SQL,
    SEGMENT_ALERTS_SQL,
)
from tidegauge.plans.quality import ALL_EVENTS_SQL
from tidegauge.plans.reporting import DAILY_KPIS_SQL
from tidegauge.schemas import FEED_EVENT_COLUMNS
from tidegauge.sources.events import Events
from tidegauge.sources.folder import load_events, load_feed, load_messages, load_table
from tidegauge.streaming.alerts import alerts_job, segment_alerts_job
from tidegauge.streaming.daily import daily_kpis_job, user_daily_job
from tidegauge.streaming.feed import dedup_job, sessions_job
from tidegauge.streaming.metrics import active_users_job, bucket_metrics_job
from tidegauge.streaming.replay import replay, replay_events
from tidegauge.streaming.runner import Job
from tidegauge.streaming.unanswered import unanswered_job
from tidegauge.streaming.watchdog import watchdog_job

_ON_TIME_SQL = "abs(epoch(arrived_at - time)) <= 1800"


def _with_on_time_events_sql(
    query: str, feed: str = "true", messages: str = "true"
) -> str:
    """Wrap ``query`` so it reads only on-time rows matching each event table's predicate."""
    return f"""
    WITH kept_feed AS (FROM feed_actions WHERE {_ON_TIME_SQL} AND {feed}),
    kept_messages AS (FROM message_actions WHERE {_ON_TIME_SQL} AND {messages})
    SELECT * FROM (
        WITH feed_actions AS (FROM kept_feed), message_actions AS (FROM kept_messages) {query}
    )
    """


def _with_on_time_feed_sql(query: str) -> str:
    return _with_on_time_events_sql(query, feed="user_id IS NOT NULL", messages="false")


_MAX_FEED_TIME_SQL = "(SELECT max(time) FROM feed_actions)"
_MAX_MESSAGE_TIME_SQL = "(SELECT max(time) FROM message_actions)"
_IS_BUCKET_CLOSED_SQL = f"""
ts + INTERVAL 75 MINUTE <= {_MAX_FEED_TIME_SQL} AND ts + INTERVAL 75 MINUTE <= {_MAX_MESSAGE_TIME_SQL}
"""

CLOSED_BUCKETS_SQL = _with_on_time_events_sql(
    f"FROM ({BUCKET_METRICS_SQL}) WHERE {_IS_BUCKET_CLOSED_SQL}"
)


def stream_bucket_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six monitoring metrics, emitted once per closed 15-minute bucket."""
    return replay_events(bucket_metrics_job, load_events(spark, data_dir))[
        "buckets"
    ].read()


CLOSED_VERDICTS_SQL = _with_on_time_events_sql(
    f"FROM ({ALERT_HISTORY_SQL}) WHERE {_IS_BUCKET_CLOSED_SQL}"
)


def stream_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each closed 15-minute bucket's metrics for anomalies against recent history."""
    verdicts_df = replay_events(alerts_job, load_events(spark, data_dir))[
        "verdicts"
    ].read()
    return verdicts_df.drop("drop_vs_previous")


LIVE_ALERT_RECORDS_SQL = f"""
SELECT metric, ts, value,
       1 - value / nullif(lag(value) OVER (PARTITION BY metric ORDER BY ts), 0) AS drop_vs_previous,
       {ALERT_TEXT_SQL} AS alert_text
FROM ({CLOSED_VERDICTS_SQL}) QUALIFY is_alert
"""


def stream_alert_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each streaming alert with its relative drop and notification text."""
    return replay_events(alerts_job, load_events(spark, data_dir))["alerts"].read()


CLOSED_SEGMENT_ALERTS_SQL = _with_on_time_feed_sql(f"""
SELECT * REPLACE (value::BIGINT AS value) FROM ({SEGMENT_ALERTS_SQL})
WHERE metric IN ('user_feed', 'views', 'likes') AND ts + INTERVAL 75 MINUTE <= {_MAX_FEED_TIME_SQL}
""")


def stream_segment_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed stream alerts per audience segment, using its own history as the baseline."""
    return replay(segment_alerts_job, load_feed(spark, data_dir))["alerts"].read()


def stream_user_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table written by the streaming job, which matches the batch result."""
    return replay_events(user_daily_job, load_events(spark, data_dir))[
        "user_daily"
    ].read()


ROUNDED_KPIS_SQL = f"""
SELECT * REPLACE (round_even(cr * 100, 0) / 100 AS cr) FROM ({DAILY_KPIS_SQL})
"""


def stream_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six daily KPIs written by the streaming job, including the partial last day."""
    return replay_events(daily_kpis_job, load_events(spark, data_dir))[
        "daily_kpis"
    ].read()


DISTINCT_FEED_SQL = """
SELECT DISTINCT time, user_id, action, gender, age, os FROM feed_actions
WHERE abs(epoch(arrived_at - time)) <= 24 * 3600
"""


def stream_dedup_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered events in the feed stream."""
    return (
        replay(dedup_job, load_feed(spark, data_dir))["events"]
        .read()
        .select(*FEED_EVENT_COLUMNS)
    )


HOURLY_USERS_SQL = _with_on_time_feed_sql(f"""
SELECT time_bucket(INTERVAL 15 MINUTE, time) - back * INTERVAL 15 MINUTE AS window_start,
       window_start + INTERVAL 1 HOUR AS window_end, os,
       count(DISTINCT user_id) AS active_users, count(*) AS n_events
FROM feed_actions, range(4) t(back)
WHERE window_start + INTERVAL 2 HOUR <= {_MAX_FEED_TIME_SQL}
GROUP BY window_start, os
""")


def stream_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active feed users per OS over a one-hour window sliding every 15 minutes."""
    return replay(active_users_job, load_feed(spark, data_dir))["active_users"].read()


ENDED_SESSIONS_SQL = _with_on_time_feed_sql(f"""
SELECT * EXCLUDE (messages) FROM ({SESSIONS_SQL})
WHERE session_end + INTERVAL 90 MINUTE < {_MAX_FEED_TIME_SQL}
""")


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's feed sessions, emitted once they have closed."""
    return replay(sessions_job, load_feed(spark, data_dir))["sessions"].read()


UNANSWERED_SQL = _with_on_time_events_sql(
    f"""
    SELECT time, user_id, receiver_id FROM message_actions m
    WHERE time + INTERVAL 2 HOUR < {_MAX_MESSAGE_TIME_SQL} AND NOT EXISTS (
        FROM message_actions a WHERE a.user_id = m.receiver_id AND a.receiver_id = m.user_id
            AND a.time > m.time AND a.time <= m.time + INTERVAL 1 HOUR
    )
    """,
    messages="user_id <> receiver_id",
)


def stream_unanswered_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages that received no reply within an hour."""
    tables = replay(unanswered_job, load_messages(spark, data_dir))
    return tables["unanswered"].read().drop("batch_id")


OUTAGES_SQL = f"""
WITH arrivals AS (
    SELECT source, arrived_at, {_ON_TIME_SQL} AS is_punctual FROM ({ALL_EVENTS_SQL})
    UNION ALL
    SELECT NULL, ticked_at, NULL FROM clock_ticks
)
SELECT watched AS source, time_bucket(INTERVAL 15 MINUTE, arrived_at) AS period_start,
       period_start + INTERVAL 15 MINUTE AS period_end,
       if(count(*) FILTER (a.source = watched) = 0, 'silent', 'lagging') AS status,
       count(*) FILTER (a.source = watched) AS own_rows,
       count(*) FILTER (a.source <> watched) AS other_rows
FROM arrivals a, (VALUES ('feed'), ('message')) t(watched)
WHERE period_start + INTERVAL 20 MINUTE <= (SELECT max(arrived_at) FROM arrivals)
GROUP BY watched, period_start HAVING count(*) FILTER (a.source = watched AND is_punctual) = 0
"""


def stream_silence_watchdog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 15-minute windows where a source was silent or lagging, using the store's heartbeats."""

    def build_job(
        feed: DataFrame, messages: DataFrame, clock_df: DataFrame, output: str
    ) -> Job:
        return watchdog_job(Events(feed, messages), clock_df, output)

    events = load_events(spark, data_dir)
    heartbeats_df = load_table(spark, data_dir, "clock_ticks")
    heartbeats_df = heartbeats_df.selectExpr(
        "ticked_at AS time", "ticked_at AS arrived_at"
    )
    return replay(build_job, events.feed, events.messages, heartbeats_df)[
        "outages"
    ].read()
