"""User journey plans: sessionization, conversion funnels and like attribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidegauge.operators import journeys
from tidegauge.plans.audience import ACTIVITY_SQL
from tidegauge.sources.folder import load_events, load_feed

SESSIONS_SQL = f"""
WITH marked AS (
    SELECT *, time - lag(time) OVER (PARTITION BY user_id ORDER BY time) > INTERVAL 30 MINUTE
              AS follows_pause
    FROM ({ACTIVITY_SQL})
), numbered AS (
    SELECT *, sum(if(follows_pause, 1, 0)) OVER (PARTITION BY user_id ORDER BY time) AS session
    FROM marked
)
SELECT user_id, min(time) AS session_start, max(time) AS session_end, count(*) AS n_events,
       count(*) FILTER (action = 'view') AS views, count(*) FILTER (action = 'like') AS likes,
       count(*) FILTER (source = 'message') AS messages
FROM numbered GROUP BY user_id, session
"""


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's feed and message events, splitting on gaps of over 30 minutes."""
    return journeys.user_sessions(load_events(spark, data_dir))


FUNNEL_SQL = f"""
WITH events AS ({ACTIVITY_SQL}), viewers AS (
    SELECT user_id, date, min(time) AS viewed_at FROM events WHERE action = 'view' GROUP BY ALL
), likers AS (
    SELECT user_id, date, min(time) AS liked_at FROM events JOIN viewers USING (user_id, date)
    WHERE action = 'like' AND time >= viewed_at GROUP BY ALL
), writers AS (
    SELECT user_id, date, min(time) AS wrote_at FROM events JOIN likers USING (user_id, date)
    WHERE source = 'message' AND time >= liked_at GROUP BY ALL
)
SELECT date, count(*) AS viewed, count(liked_at) AS liked, count(wrote_at) AS messaged,
       liked / viewed AS like_rate, messaged / nullif(liked, 0) AS message_rate
FROM viewers LEFT JOIN likers USING (user_id, date) LEFT JOIN writers USING (user_id, date)
GROUP BY date
"""


def daily_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users at each step of the same-day funnel: view, then like, then message."""
    return journeys.compute_daily_funnel(load_events(spark, data_dir))


LIKE_ATTRIBUTION_SQL = f"""
WITH events AS ({ACTIVITY_SQL}), likes AS (
    SELECT l.time, if(epoch(l.time - v.time) <= 1800, epoch(l.time - v.time), NULL) AS delay
    FROM (FROM events WHERE action = 'like') l
    ASOF LEFT JOIN (FROM events WHERE action = 'view') v
        ON l.user_id = v.user_id AND l.time >= v.time
)
SELECT date_trunc('hour', time) AS ts, count(*) AS likes, count(*) - count(delay) AS unmatched,
       avg(delay) AS mean_delay_s, max(delay) AS max_delay_s
FROM likes GROUP BY ALL
"""


def like_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly view-to-like delays and counts of likes with no matching view."""
    return journeys.like_attribution(load_feed(spark, data_dir))
