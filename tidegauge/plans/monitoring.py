"""Monitoring plans: 15-minute metrics, anomaly detection and alerting."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tidegauge.jobs.anomaly_monitor import run_anomaly_monitor
from tidegauge.operators import alerts, backtest, buckets, detector, incidents, polls
from tidegauge.operators.detector import VERDICT_COLUMNS
from tidegauge.plans.defaults import AS_OF
from tidegauge.plans.quality import ALL_EVENTS_SQL
from tidegauge.plans.reporting import SEGMENTED_EVENTS_SQL
from tidegauge.schemas import FEED, MESSAGE
from tidegauge.scratch import new_scratch_path
from tidegauge.sources.folder import load_events, load_table

_QUARTER_HOUR_SQL = "time_bucket(INTERVAL 15 MINUTE, time)"
_RULE_SQL = """
if(metric = 'cr', 3, 4) AS a, if(metric = 'cr', 7, 4) AS n, if(metric = 'cr', 14, 4) AS h
"""
_POLLED_EVENTS_SQL = (
    f"FROM ({ALL_EVENTS_SQL}) WHERE time >= '2024-01-29' AND time < '2024-01-30 08:15'"
)


def buckets_sql(
    events_sql: str = ALL_EVENTS_SQL, by: str = "", ts: str = _QUARTER_HOUR_SQL
) -> str:
    """Build SQL that computes the six metrics per time bucket.

    In these helpers, ``by`` lists additional grouping keys, each followed by a comma.
    """
    return f"""
    SELECT {by} {ts} AS ts,
           count(DISTINCT user_id) FILTER (source = 'feed') AS user_feed,
           count(user_id) FILTER (action = 'view') AS views,
           count(user_id) FILTER (action = 'like') AS likes,
           likes / nullif(views, 0) AS cr,
           count(DISTINCT user_id) FILTER (source = 'message') AS user_message,
           count(user_id) FILTER (source = 'message') AS message
    FROM ({events_sql}) WHERE time IS NOT NULL GROUP BY {by} ts
    """


def series_sql(events_sql: str = ALL_EVENTS_SQL, by: str = "") -> str:
    """Build SQL for one row per bucket and metric, with rule parameters ``a``, ``n`` and ``h``."""
    return f"""
    SELECT {by} metric, ts, value, metric = 'cr' AND likes > 0 AND views = 0 AS is_infinite,
           {_RULE_SQL}
    FROM (
        SELECT *,
               unnest(['user_feed', 'views', 'likes', 'cr', 'user_message', 'message']) AS metric,
               unnest([user_feed, views, likes, cr, user_message, message]) AS value
        FROM ({buckets_sql(events_sql, by)})
    )
    """


def anomaly_detection_sql(
    series_query: str, by: str = "", rows_after: str = "0"
) -> str:
    """Build SQL that adds rolling quartiles, smoothed IQR bounds and alert flags to a series."""
    window_spec = f"PARTITION BY {by} metric ORDER BY ts"
    return f"""
    SELECT *, coalesce(value > up + 1e-9, is_infinite AND up IS NOT NULL) AS is_above,
           is_above OR coalesce(value < low - 1e-9, false) AS is_alert
    FROM (
        SELECT *, q75 - q25 AS iqr,
               avg(q25 - a * (q75 - q25)) OVER near AS low,
               avg(q75 + a * (q75 - q25)) OVER near AS up
        FROM (
            SELECT *, count(value) OVER past = n AS is_full,
                   if(is_full, quantile_cont(value, 0.25) OVER past, NULL) AS q25,
                   if(is_full, quantile_cont(value, 0.75) OVER past, NULL) AS q75
            FROM ({series_query}) WINDOW past AS ({window_spec} ROWS BETWEEN n PRECEDING AND 1 PRECEDING)
        ) WINDOW near AS ({window_spec} ROWS BETWEEN h PRECEDING AND {rows_after} FOLLOWING)
    )
    """


BUCKET_METRICS_SQL = f"""
SELECT ts, ts::DATE AS date, strftime(ts, '%H:%M') AS hm, * EXCLUDE (ts) FROM ({buckets_sql()})
"""


def bucket_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six feed and message metrics, one row per 15-minute bucket."""
    return buckets.with_clock_labels(
        buckets.bucket_metrics(load_events(spark, data_dir))
    )


FEED_BUCKETS_SQL = f"""
SELECT ts, date, hm, user_feed, views, likes, cr FROM ({BUCKET_METRICS_SQL})
WHERE ts IN (SELECT {_QUARTER_HOUR_SQL} FROM feed_actions)
"""


def feed_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four feed metrics for each 15-minute bucket that has feed events."""
    metrics_df = buckets.bucket_metrics(load_events(spark, data_dir).only(FEED))
    return buckets.with_clock_labels(metrics_df.select("ts", *buckets.FEED_METRICS))


MESSAGE_BUCKETS_SQL = f"""
SELECT ts, date, hm, user_message, message FROM ({BUCKET_METRICS_SQL})
WHERE ts IN (SELECT {_QUARTER_HOUR_SQL} FROM message_actions)
"""


def message_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two message metrics for each 15-minute bucket that has message events."""
    metrics_df = buckets.bucket_metrics(load_events(spark, data_dir).only(MESSAGE))
    return buckets.with_clock_labels(metrics_df.select("ts", *buckets.MESSAGE_METRICS))


_GRAINS_SQL = {
    "5min": "time_bucket(INTERVAL 5 MINUTE, time)",
    **{
        grain: f"date_trunc('{grain}', time)::TIMESTAMP"
        for grain in ("hour", "day", "week")
    },
}
MULTI_GRAIN_SQL = " UNION ALL ".join(
    f"SELECT '{grain}' AS grain, * FROM ({buckets_sql(ts=ts)})"
    for grain, ts in _GRAINS_SQL.items()
)


def multi_grain_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six metrics at 5-minute, hour, day and week grains, with exact user counts."""
    return buckets.multi_grain_metrics(load_events(spark, data_dir))


PACING_SQL = f"""
WITH events AS (
    SELECT *, time::DATE AS day FROM ({ALL_EVENTS_SQL})
    WHERE time IS NOT NULL AND user_id IS NOT NULL
), quarters AS (
    SELECT source, day, day + quarter * INTERVAL 15 MINUTE AS ts
    FROM (SELECT DISTINCT source, day FROM events), range(96) t(quarter)
), paced AS (
    SELECT q.source, ts, count(user_id) AS events_so_far, count(DISTINCT user_id) AS users_so_far
    FROM quarters q LEFT JOIN events e
        ON e.source = q.source AND e.day = q.day AND e.time < ts + INTERVAL 15 MINUTE
    GROUP BY ALL
)
SELECT a.*, coalesce(b.events_so_far, 0) AS events_week_ago,
       coalesce(b.users_so_far, 0) AS users_week_ago
FROM paced a LEFT JOIN paced b ON b.source = a.source AND b.ts = a.ts - INTERVAL 7 DAY
"""


def intraday_pacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cumulative intraday user and event counts with the same time a week earlier."""
    return buckets.intraday_pacing(load_events(spark, data_dir))


def _load_metric_series(
    spark: SparkSession, data_dir: str, metrics: tuple[str, ...] = buckets.METRICS
) -> DataFrame:
    return buckets.to_metric_series(
        buckets.bucket_metrics(load_events(spark, data_dir)), (), metrics
    )


def _changes_sql(series_query: str) -> str:
    return f"""
    SELECT *, lag(value) OVER (PARTITION BY metric ORDER BY ts) AS previous,
           1 - value / nullif(previous, 0) AS drop_vs_previous
    FROM ({series_query})
    """


BUCKET_CHANGES_SQL = f"""
SELECT metric, ts, value, previous, drop_vs_previous FROM ({_changes_sql(series_sql())})
"""


def bucket_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each metric's time series with the relative drop from the previous bucket."""
    return buckets.with_changes(_load_metric_series(spark, data_dir))


CHART_BANDS_SQL = f"""
SELECT metric, ts, value, q25, q75, iqr, low, up
FROM ({anomaly_detection_sql(series_sql(), rows_after="h - 1")})
"""
COUNT_BANDS_SQL = f"SELECT * FROM ({CHART_BANDS_SQL}) WHERE metric <> 'cr'"
RATIO_BANDS_SQL = f"SELECT * FROM ({CHART_BANDS_SQL}) WHERE metric = 'cr'"


def chart_bands(
    spark: SparkSession, data_dir: str, metrics: tuple[str, ...] = buckets.METRICS
) -> DataFrame:
    """Compute rolling quartiles and centred, smoothed chart bands over the full history."""
    bands_df = detector.detect_anomalies(
        _load_metric_series(spark, data_dir, metrics), centred=True
    )
    return bands_df.select("metric", "ts", "value", "q25", "q75", "iqr", "low", "up")


def count_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chart bands for the five count metrics."""
    return chart_bands(spark, data_dir, buckets.COUNT_METRICS)


def ratio_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chart band for the likes-per-view ratio."""
    return chart_bands(spark, data_dir, ("cr",))


_POLL_SQL = anomaly_detection_sql(series_sql(_POLLED_EVENTS_SQL))
LATEST_VERDICTS_SQL = f"""
SELECT metric, ts, value, low, up, is_alert FROM ({_POLL_SQL}) QUALIFY ts = max(ts) OVER ()
"""


def anomaly_monitor(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run one poll, write its alert records and chart data, and return the detection results."""
    return run_anomaly_monitor(
        load_events(spark, data_dir), as_of, new_scratch_path(spark, "monitor")
    )


def latest_verdicts(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Check each metric's latest closed 15-minute bucket for anomalies, without writing output."""
    verdicts_df = detector.newest(
        alerts.evaluate_poll(load_events(spark, data_dir), as_of)
    )
    return verdicts_df.select("metric", "ts", *VERDICT_COLUMNS)


ALERT_TEXT_SQL = """
'Metric ' || metric
|| ': current value ' || coalesce(value::VARCHAR::DECIMAL(30, 2)::VARCHAR, 'n/a')
|| ', drop from the previous value '
|| coalesce((drop_vs_previous * 100)::VARCHAR::DECIMAL(30, 2) || '%', 'n/a')
"""
ALERT_RECORDS_SQL = f"""
SELECT metric, ts, value, drop_vs_previous, {ALERT_TEXT_SQL} AS alert_text
FROM ({_changes_sql(_POLL_SQL)})
QUALIFY ts = max(ts) OVER () AND is_alert
"""


def alert_records(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return one poll's alerts, each with its value, relative drop and notification text."""
    return alerts.alert_records(
        alerts.evaluate_poll(load_events(spark, data_dir), as_of)
    )


ALERT_CONTEXT_SQL = f"""
SELECT metric, ts, value, low, up FROM ({anomaly_detection_sql(series_sql(_POLLED_EVENTS_SQL), rows_after="h - 1")})
WHERE metric IN (SELECT metric FROM ({LATEST_VERDICTS_SQL}) WHERE is_alert)
"""


def alert_context(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the recent time series and chart band for each metric that alerts in one poll."""
    return alerts.alert_context(
        alerts.evaluate_poll(load_events(spark, data_dir), as_of)
    )


_HISTORY_SQL = anomaly_detection_sql(series_sql())
ALERT_HISTORY_SQL = f"SELECT metric, ts, value, low, up, is_alert FROM ({_HISTORY_SQL})"


def alert_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run anomaly detection on every historical bucket as if it were the latest (no lookahead)."""
    return detector.detect_anomalies(_load_metric_series(spark, data_dir)).select(
        "metric", "ts", *VERDICT_COLUMNS
    )


ALERT_EPISODES_SQL = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY metric ORDER BY ts)
              - row_number() OVER (PARTITION BY metric, is_alert ORDER BY ts) AS run
    FROM ({_HISTORY_SQL})
)
SELECT metric, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_buckets,
       count(*) FILTER (is_above) AS n_above
FROM numbered WHERE is_alert GROUP BY metric, run
"""


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each metric's consecutive alerts into episodes."""
    return alerts.alert_episodes(
        detector.detect_anomalies(_load_metric_series(spark, data_dir))
    )


SEASONAL_ALERTS_SQL = f"""
WITH series AS ({series_sql()}), quartiles AS (
    SELECT s.metric, s.ts, s.value, s.is_infinite,
           if(count(p.value) = 7, quantile_cont(p.value, [0.25, 0.75]), NULL) AS q
    FROM series s CROSS JOIN range(1, 8) t(back)
    LEFT JOIN series p ON p.metric = s.metric AND p.ts = s.ts - back * INTERVAL 1 DAY
    GROUP BY ALL
)
SELECT metric, ts, value, q[1] - 3 * (q[2] - q[1]) AS low, q[2] + 3 * (q[2] - q[1]) AS up,
       coalesce(value < low - 1e-9 OR value > up + 1e-9, is_infinite AND up IS NOT NULL) AS is_alert
FROM quartiles
"""


def seasonal_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each 15-minute bucket against the same time of day on the previous seven days."""
    return detector.detect_seasonal_anomalies(
        _load_metric_series(spark, data_dir)
    ).select("metric", "ts", *VERDICT_COLUMNS)


_SEGMENT_SQL = "gender, age, os,"
SEGMENT_ALERTS_SQL = f"""
SELECT gender, age, os, metric, ts, value, low, up
FROM ({anomaly_detection_sql(series_sql(by=_SEGMENT_SQL), _SEGMENT_SQL)}) WHERE is_alert
"""


def segment_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts per (gender, age, OS) segment to catch anomalies that totals can mask."""
    return alerts.segment_alerts(load_events(spark, data_dir))


_DAY_TRUNCATED_EVENTS_SQL = (
    f"SELECT * REPLACE (time::DATE::TIMESTAMP AS time) FROM ({ALL_EVENTS_SQL})"
)
_USER_SERIES_SQL = f"""
SELECT user_id, if(metric = 'message', 'messages_sent', metric) AS metric, ts,
       value, is_infinite, a, n, h
FROM ({series_sql(_DAY_TRUNCATED_EVENTS_SQL, "user_id,")})
WHERE user_id IS NOT NULL AND metric IN ('views', 'likes', 'message')
"""
USER_ALERTS_SQL = f"""
SELECT user_id, metric, ts::DATE AS event_date, value::BIGINT AS value, low, up
FROM ({anomaly_detection_sql(_USER_SERIES_SQL, "user_id,")}) WHERE is_alert
"""


def user_activity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a user's activity is anomalous relative to their own history."""
    return alerts.user_activity_alerts(load_events(spark, data_dir))


DRILLDOWN_SQL = f"""
WITH alerts AS (
    SELECT metric, ts, lag(ts) OVER w AS previous_ts, value - lag(value) OVER w AS total_change
    FROM ({_HISTORY_SQL}) WINDOW w AS (PARTITION BY metric ORDER BY ts) QUALIFY is_alert
), counted AS (
    SELECT CASE WHEN source = 'message' THEN 'message' WHEN action = 'view' THEN 'views'
                WHEN action = 'like' THEN 'likes' END AS metric,
           {_QUARTER_HOUR_SQL} AS bucket, dimension, segment, count(*) AS n
    FROM ({SEGMENTED_EVENTS_SQL}) WHERE user_id IS NOT NULL GROUP BY ALL
)
SELECT metric, ts, dimension, segment, sum(if(bucket = ts, n, -n))::BIGINT AS segment_change,
       total_change::BIGINT AS total_change
FROM alerts JOIN counted USING (metric) WHERE bucket IN (ts, previous_ts)
GROUP BY metric, ts, dimension, segment, total_change
QUALIFY row_number() OVER (PARTITION BY metric, ts, dimension
                           ORDER BY abs(segment_change) DESC, segment NULLS FIRST) = 1
"""


def alert_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gender, OS and age that changed most for each alert on views, likes or messages."""
    return alerts.drill_down_alerts(load_events(spark, data_dir))


_EVENTS_AS_OF_POLLS_SQL = f"""
SELECT poll_id, e.* FROM monitor_polls JOIN ({ALL_EVENTS_SQL}) e
    ON time >= polled_at::DATE - INTERVAL 1 DAY
    AND time < time_bucket(INTERVAL 15 MINUTE, polled_at) AND arrived_at <= polled_at
"""
POLL_REPLAY_SQL = f"""
SELECT poll_id, metric, ts, value, low, up, is_alert
FROM ({anomaly_detection_sql(series_sql(_EVENTS_AS_OF_POLLS_SQL, "poll_id,"), "poll_id,")})
QUALIFY ts = max(ts) OVER (PARTITION BY poll_id)
"""


def monitor_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay anomaly detection for each recorded poll, using only events received by poll time."""
    polls_df = load_table(spark, data_dir, "monitor_polls")
    return polls.replay_polls(load_events(spark, data_dir), polls_df)


POLL_ACCURACY_SQL = f"""
WITH polled AS (
    SELECT metric, ts, max(is_alert) AS was_raised FROM ({POLL_REPLAY_SQL}) GROUP BY ALL
)
SELECT metric, ts::DATE AS date,
       count(*) FILTER (is_alert AND was_raised) AS confirmed,
       count(*) FILTER (was_raised) - confirmed AS false_alarms,
       count(was_raised) FILTER (is_alert) - confirmed AS overlooked,
       count(*) FILTER (is_alert) - confirmed - overlooked AS unpolled
FROM ({ALERT_HISTORY_SQL}) LEFT JOIN polled USING (metric, ts) GROUP BY metric, date
"""


def poll_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily false positives and missed alerts caused by late events and skipped polls."""
    return polls.compute_poll_accuracy(
        monitor_replay(spark, data_dir), alert_history(spark, data_dir)
    )


_TRIALS_SQL = f"""
SELECT rule_id, metric, ts, value, is_infinite,
       fence_factor AS a, history_rows AS n, smooth_rows // 2 AS h
FROM ({series_sql()}) JOIN alert_rules USING (metric)
WHERE least(fence_factor, history_rows, smooth_rows) > 0
"""
RULE_BACKTEST_SQL = f"""
SELECT r.rule_id, count(DISTINCT ts) AS n_alerts,
       count(DISTINCT ts) FILTER (incident_id IS NOT NULL) AS n_confirmed,
       count(DISTINCT incident_id) AS n_caught
FROM alert_rules r
LEFT JOIN ({anomaly_detection_sql(_TRIALS_SQL, "rule_id,")}) t ON t.rule_id = r.rule_id AND is_alert
LEFT JOIN incident_labels
    ON source = if(r.metric IN ('user_message', 'message'), 'message', 'feed') AND ts IS NOT NULL
    AND greatest(ts, started_at) < ended_at AND started_at < ts + INTERVAL 15 MINUTE
GROUP BY r.rule_id
"""


def rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each candidate alert rule against labelled incidents over the full history."""
    return backtest.backtest_rules(
        _load_metric_series(spark, data_dir),
        load_table(spark, data_dir, "alert_rules"),
        load_table(spark, data_dir, "incident_labels"),
    )


INCIDENT_IMPACT_SQL = f"""
WITH events AS ({ALL_EVENTS_SQL}), noted AS (
    FROM incident_labels WHERE source IN ('feed', 'message') AND ended_at > started_at
), shifted AS (
    SELECT incident_id, source, back,
           started_at - back * INTERVAL 1 DAY AS since, ended_at - back * INTERVAL 1 DAY AS until
    FROM noted, range(8) t(back)
), windows AS (
    FROM shifted w
    WHERE back = 0 OR since >= (SELECT min(time) FROM events e WHERE e.source = w.source)
        AND NOT EXISTS (
            FROM noted n WHERE n.source = w.source AND n.started_at < until AND n.ended_at > since
        )
), counts AS (
    SELECT incident_id, w.source, back, count(user_id) AS n, count(DISTINCT user_id) AS users
    FROM windows w LEFT JOIN events e ON e.source = w.source AND time >= since AND time < until
    GROUP BY ALL
)
SELECT incident_id, source, max(n) FILTER (back = 0) AS n_events,
       max(users) FILTER (back = 0) AS n_users, (count(*) - 1)::INT AS n_baselines,
       median(n) FILTER (back > 0) AS usual_events, median(users) FILTER (back > 0) AS usual_users,
       usual_events - n_events AS events_lost, usual_users - n_users AS users_lost
FROM counts GROUP BY incident_id, source
"""


def incident_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate events and users lost or gained per incident against an incident-free baseline."""
    labels_df = load_table(spark, data_dir, "incident_labels")
    return incidents.estimate_incident_impact(load_events(spark, data_dir), labels_df)
