"""Plans for analyzing messenger conversations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidegauge.operators import conversations
from tidegauge.plans.audience import ACTIVITY_SQL
from tidegauge.sources.folder import load_events, load_messages

PAIRS_SQL = """
SELECT least(user_id, receiver_id) AS user_a, greatest(user_id, receiver_id) AS user_b,
       count(*) FILTER (user_id < receiver_id) AS a_to_b,
       count(*) FILTER (user_id > receiver_id) AS b_to_a,
       a_to_b > 0 AND b_to_a > 0 AS is_mutual,
       min(time) AS first_time, max(time) AS last_time, count(DISTINCT time::DATE) AS active_days
FROM message_actions WHERE user_id <> receiver_id GROUP BY user_a, user_b
"""


def conversation_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate message traffic in both directions for each pair of users."""
    return conversations.aggregate_conversations(load_messages(spark, data_dir))


REPLY_TIMES_SQL = """
WITH replies AS (
    SELECT user_id, receiver_id, epoch(time - lag(time) OVER w) AS wait
    FROM message_actions WHERE time IS NOT NULL AND user_id <> receiver_id
    WINDOW w AS (PARTITION BY least(user_id, receiver_id), greatest(user_id, receiver_id)
                 ORDER BY time, user_id)
    QUALIFY lag(user_id) OVER w <> user_id
)
SELECT user_id, count(*) AS n_replies, count(DISTINCT receiver_id) AS n_partners,
       median(wait) AS median_wait_s, max(wait) AS max_wait_s
FROM replies GROUP BY user_id
"""


def reply_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reply counts and response times per user."""
    return conversations.compute_reply_times(load_messages(spark, data_dir))


BURSTS_SQL = """
WITH sent AS (FROM message_actions WHERE time IS NOT NULL AND user_id <> receiver_id)
SELECT t.user_id, count(DISTINCT m.receiver_id) AS peak_receivers, t.time AS peak_time,
       count(*) AS peak_messages
FROM (SELECT DISTINCT user_id, time FROM sent) t
JOIN sent m ON m.user_id = t.user_id AND m.time > t.time - INTERVAL 15 MINUTE AND m.time <= t.time
GROUP BY t.user_id, t.time HAVING peak_receivers >= 20
QUALIFY row_number() OVER (PARTITION BY t.user_id ORDER BY peak_receivers DESC, t.time) = 1
"""


def message_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely spam accounts: senders with at least 20 distinct receivers within 15 minutes."""
    return conversations.message_bursts(load_messages(spark, data_dir))


FLOWS_SQL = f"""
WITH sightings AS (
    SELECT user_id, time, min(os) AS os FROM ({ACTIVITY_SQL}) WHERE os IS NOT NULL
    GROUP BY user_id, time
)
SELECT m.time::DATE AS event_date, m.os AS sender_os, s.os AS receiver_os,
       count(*) AS messages, count(DISTINCT (m.user_id, m.receiver_id)) AS n_pairs
FROM (FROM ({ACTIVITY_SQL}) WHERE receiver_id IS NOT NULL) m
ASOF LEFT JOIN sightings s ON m.receiver_id = s.user_id AND m.time >= s.time
GROUP BY ALL
"""


def message_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily messages by sender and receiver OS, using the receiver's OS as of send time."""
    return conversations.message_flows(load_events(spark, data_dir))
