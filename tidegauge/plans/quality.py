"""Data quality plans for raw events: duplicates, missing values, late arrivals and source gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidegauge.operators import quality
from tidegauge.sources.folder import load_events

ALL_EVENTS_SQL = """
SELECT 'feed' AS source, * FROM feed_actions
UNION ALL BY NAME
SELECT 'message' AS source, * FROM message_actions
"""

QUALITY_AUDIT_SQL = f"""
WITH events AS (
    SELECT *, time::DATE AS event_date,
           count(DISTINCT (gender, age, os)) OVER (PARTITION BY source, time::DATE, user_id)
               AS profiles
    FROM ({ALL_EVENTS_SQL})
)
SELECT source, event_date, count(*) AS n_rows,
       count(*) - count(DISTINCT (time, user_id, action, receiver_id, gender, age, os))
           AS n_repeats,
       count(*) FILTER (user_id IS NULL) AS n_no_user,
       count(*) FILTER (gender IS NULL OR age IS NULL OR os IS NULL) AS n_no_attribute,
       count(*) - count(*) FILTER (action IN ('view', 'like') OR receiver_id IS NOT NULL)
           AS n_unusable,
       count(DISTINCT user_id) FILTER (profiles > 1) AS users_conflicting
FROM events GROUP BY ALL
"""


def event_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows, missing values and users with conflicting attributes per day."""
    return quality.audit_event_quality(load_events(spark, data_dir))


LATE_ARRIVALS_SQL = f"""
WITH events AS (
    SELECT *, arrived_at >= time::DATE + INTERVAL '1 day 19 hours' AS is_missed
    FROM ({ALL_EVENTS_SQL}) WHERE time IS NOT NULL
)
SELECT source, time::DATE AS event_date, count(*) AS n_rows,
       count(*) FILTER (arrived_at < time) AS n_early,
       count(*) FILTER (arrived_at >= time_bucket(INTERVAL 15 MINUTE, time) + INTERVAL 15 MINUTE)
           AS missed_by_monitor,
       count(*) FILTER (is_missed) AS missed_by_load,
       count(DISTINCT user_id) - count(DISTINCT user_id) FILTER (NOT is_missed) AS users_missed,
       max(epoch(arrived_at - time)) AS max_delay_s
FROM events GROUP BY ALL
"""


def late_arrival_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and users missed by the monitor and the daily load due to late arrival."""
    return quality.late_arrival_impact(load_events(spark, data_dir))


SOURCE_GAPS_SQL = f"""
WITH buckets AS (
    SELECT source, time_bucket(INTERVAL 15 MINUTE, time) AS ts, count(*) AS n
    FROM ({ALL_EVENTS_SQL}) WHERE time IS NOT NULL GROUP BY ALL
), silent AS (
    SELECT source, ts
    FROM (SELECT unnest(generate_series(min(ts), max(ts), INTERVAL 15 MINUTE)) AS ts FROM buckets),
         (VALUES ('feed'), ('message')) t(source)
    EXCEPT SELECT source, ts FROM buckets
), runs AS (
    SELECT *, ts - row_number() OVER (PARTITION BY source ORDER BY ts) * INTERVAL 15 MINUTE AS run
    FROM silent
)
SELECT r.source, min(r.ts) AS gap_start, max(r.ts) + INTERVAL 15 MINUTE AS gap_end,
       count(*) AS n_buckets, coalesce(sum(other.n), 0)::BIGINT AS other_rows
FROM runs r LEFT JOIN buckets other ON other.ts = r.ts
GROUP BY r.source, run
"""


def source_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time intervals in which the feed or message source had no events."""
    return quality.source_gaps(load_events(spark, data_dir))
