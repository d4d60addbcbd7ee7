"""Plans for audience size, growth, retention and user-level metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidegauge.operators import audience, users
from tidegauge.plans.quality import ALL_EVENTS_SQL
from tidegauge.sources.folder import load_events

ACTIVITY_SQL = f"""
SELECT *, time::DATE AS date FROM ({ALL_EVENTS_SQL}) WHERE time IS NOT NULL AND user_id IS NOT NULL
"""
_ACTIVE_DAYS_SQL = f"SELECT DISTINCT user_id, date FROM ({ACTIVITY_SQL})"

ROLLING_USERS_SQL = f"""
WITH active AS ({_ACTIVE_DAYS_SQL})
SELECT d.date,
       count(DISTINCT user_id) FILTER (a.date = d.date) AS dau,
       count(DISTINCT user_id) FILTER (a.date >= d.date - 6) AS wau,
       count(DISTINCT user_id) AS mau, dau / mau AS stickiness
FROM (SELECT DISTINCT date FROM active) d JOIN active a ON a.date BETWEEN d.date - 27 AND d.date
GROUP BY d.date
"""


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact app-wide daily, 7-day and 28-day active users, and stickiness (DAU/MAU)."""
    return audience.rolling_active_users(load_events(spark, data_dir))


_USER_ROLES_SQL = """
SELECT * FROM (
    SELECT user_id, time::DATE AS date, 'feed' AS role, action FROM feed_actions
    UNION ALL SELECT user_id, time::DATE, 'messages_sent', NULL FROM message_actions
    UNION ALL SELECT receiver_id, time::DATE, 'messages_received', NULL FROM message_actions
) WHERE user_id IS NOT NULL AND date IS NOT NULL
"""
PRODUCT_OVERLAP_SQL = f"""
SELECT date,
       count(*) FILTER (in_feed AND NOT in_messenger) AS feed_only,
       count(*) FILTER (in_messenger AND NOT in_feed) AS message_only,
       count(*) FILTER (in_feed AND in_messenger) AS feed_and_message,
       count(*) FILTER (NOT in_feed AND NOT in_messenger) AS received_only
FROM (
    SELECT date, user_id, bool_or(role = 'feed') AS in_feed,
           bool_or(role = 'messages_sent') AS in_messenger
    FROM ({_USER_ROLES_SQL}) GROUP BY ALL
) GROUP BY date
"""


def product_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily users by product usage: feed only, messenger only, both, or recipient only."""
    return audience.compute_product_overlap(load_events(spark, data_dir))


RETENTION_SQL = f"""
WITH active AS ({_ACTIVE_DAYS_SQL}),
members AS (SELECT user_id, min(date) AS cohort_date FROM active GROUP BY ALL),
cohorts AS (SELECT cohort_date, count(*) AS cohort_size FROM members GROUP BY ALL)
SELECT cohort_date, (date - cohort_date)::INTEGER AS day_number, cohort_size,
       count(*) AS retained, retained / cohort_size AS retention
FROM active JOIN members USING (user_id) JOIN cohorts USING (cohort_date)
GROUP BY cohort_date, day_number, cohort_size
"""


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily retention for user cohorts defined by first-seen date."""
    return audience.retention_cohorts(load_events(spark, data_dir))


GROWTH_SQL = f"""
WITH people AS (
    SELECT list(DISTINCT date_trunc('week', date)::DATE) AS weeks
    FROM ({_ACTIVE_DAYS_SQL}) GROUP BY user_id
)
SELECT week_start,
       count(*) FILTER (week_start IN weeks) AS active_users,
       count(*) FILTER (week_start = list_min(weeks)) AS new_users,
       count(*) FILTER (week_start IN weeks AND week_start - 7 IN weeks) AS retained,
       active_users - new_users - retained AS returned,
       count(*) FILTER (week_start NOT IN weeks AND week_start - 7 IN weeks) AS lost
FROM people, (SELECT DISTINCT unnest(weeks) AS week_start FROM people)
GROUP BY week_start
"""


def growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the weekly change in active users into new, retained, returned and lost users."""
    return audience.growth_accounting(load_events(spark, data_dir))


USER_PROFILES_SQL = f"""
WITH runs AS (
    SELECT user_id, date - row_number() OVER (PARTITION BY user_id ORDER BY date)::INTEGER AS run
    FROM ({_ACTIVE_DAYS_SQL})
), streaks AS (
    SELECT user_id, max(days) AS longest_streak
    FROM (SELECT user_id, run, count(*) AS days FROM runs GROUP BY ALL) GROUP BY ALL
)
SELECT user_id, min(time) AS first_seen, max(time) AS last_seen,
       count(DISTINCT date) AS active_days, longest_streak,
       count(*) FILTER (action = 'view') AS views, count(*) FILTER (action = 'like') AS likes,
       count(*) FILTER (source = 'message') AS messages_sent,
       last(gender ORDER BY time, gender) FILTER (gender IS NOT NULL) AS gender,
       last(age ORDER BY time, age) FILTER (age IS NOT NULL) AS age,
       last(os ORDER BY time, os) FILTER (os IS NOT NULL) AS os
FROM ({ACTIVITY_SQL}) JOIN streaks USING (user_id) GROUP BY user_id, longest_streak
"""


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lifetime profile per user: first and last activity, streak, totals and attributes."""
    return users.user_profiles(load_events(spark, data_dir))


ATTRIBUTE_HISTORY_SQL = f"""
WITH days AS (
    SELECT DISTINCT ON (user_id, date) user_id, date, gender, age, os FROM ({ACTIVITY_SQL})
    ORDER BY source, time, gender NULLS FIRST, age NULLS FIRST, os NULLS FIRST
), changes AS (
    FROM days QUALIFY (gender, age, os)
        IS DISTINCT FROM lag((gender, age, os)) OVER (PARTITION BY user_id ORDER BY date)
)
SELECT user_id, row_number() OVER w::INTEGER AS version, gender, age, os,
       date AS valid_from, lead(date) OVER w AS valid_to
FROM changes WINDOW w AS (PARTITION BY user_id ORDER BY date)
"""


def attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each user's gender, age and OS."""
    return users.attribute_history(load_events(spark, data_dir))


_DAILY_VALUES_SQL = f"""
SELECT date AS event_date, if(role = 'feed', action || 's', role) AS measure, user_id,
       count(*) AS value
FROM ({_USER_ROLES_SQL}) WHERE role <> 'feed' OR action IN ('view', 'like') GROUP BY ALL
"""
TOP_USERS_SQL = f"""
SELECT event_date, measure, row_number() OVER (w ORDER BY value DESC, user_id)::INTEGER AS place,
       user_id, value, value / sum(value) OVER w AS share
FROM ({_DAILY_VALUES_SQL}) WINDOW w AS (PARTITION BY event_date, measure) QUALIFY place <= 10
"""


def top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten users by views, likes, messages sent and messages received."""
    return users.top_users(load_events(spark, data_dir))


ENGAGEMENT_SQL = f"""
WITH users AS ({_DAILY_VALUES_SQL}), days AS (
    SELECT event_date, measure, count(*) AS n_users,
           quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
           quantile_cont(value, 0.75) AS q75, quantile_cont(value, 0.99) AS q99,
           max(value) AS max_value
    FROM users GROUP BY ALL
)
SELECT days.*, count(*) FILTER (value > q75 + 4 * (q75 - q25)) AS n_outliers
FROM days JOIN users USING (event_date, measure) GROUP BY ALL
"""


def engagement_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily quantiles of per-user activity, with outlier counts."""
    return users.compute_engagement_quantiles(load_events(spark, data_dir))
