"""Plans for the append-only fact log. Writes go to a scratch copy, never to the original log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tidegauge.functions.clock import DAY, yesterday
from tidegauge.jobs.fact_log import FactLog, migrate_fact_log
from tidegauge.operators.fact_log import reconcile
from tidegauge.plans.defaults import AS_OF
from tidegauge.plans.facts import USER_DAILY_SQL, user_daily
from tidegauge.scratch import new_scratch_path
from tidegauge.sources.folder import load_events, load_table

_LOG_ROWS_SQL = f"""
SELECT * REPLACE (
    user_id::VARCHAR AS user_id, event_date::VARCHAR AS event_date,
    coalesce(gender, 0)::BIGINT AS gender, coalesce(age, 0)::BIGINT AS age, coalesce(os, '') AS os
) FROM ({USER_DAILY_SQL})
"""


def _copy_log(spark: SparkSession, data_dir: str) -> FactLog:
    fact_log = FactLog(spark, new_scratch_path(spark, "fact-log"))
    fact_log.append_rows(load_table(spark, data_dir, "user_daily_log"))
    return fact_log


APPENDED_LOG_SQL = f"""
SELECT * FROM user_daily_log
UNION ALL
SELECT * FROM ({_LOG_ROWS_SQL}) WHERE event_date = '2024-01-29'
"""


def user_daily_append(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Append yesterday's fact rows to a copy of the log and return the result."""
    fact_log = _copy_log(spark, data_dir)
    fact_log.append_days(load_events(spark, data_dir), [yesterday(as_of)])
    return fact_log.read()


RELOADED_LOG_SQL = f"""
SELECT * FROM user_daily_log WHERE event_date NOT IN ('2024-01-28', '2024-01-29')
UNION ALL
SELECT * FROM ({_LOG_ROWS_SQL}) WHERE event_date IN ('2024-01-28', '2024-01-29')
"""


def user_daily_reload(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return a copy of the log with the last two complete days recomputed and overwritten."""
    fact_log = _copy_log(spark, data_dir)
    last_day = yesterday(as_of)
    fact_log.reload_days(load_events(spark, data_dir), [last_day - DAY, last_day])
    return fact_log.read()


_VALID_ROWS_SQL = """
FROM (
    SELECT * REPLACE (try_cast(user_id AS BIGINT) AS user_id,
                      try_cast(event_date AS DATE) AS event_date)
    FROM user_daily_log
    WHERE user_id SIMILAR TO '[0-9]+' AND event_date SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}'
) WHERE user_id IS NOT NULL AND event_date <> '1970-01-01' AND year(event_date) > 0
"""
MIGRATED_LOG_SQL = f"""
WITH collapsed AS (
    SELECT user_id, event_date, gender, age, os, max(COLUMNS('likes|views|_sent|_received'))
    FROM ({_VALID_ROWS_SQL}) GROUP BY ALL
)
SELECT user_id, event_date,
       try_cast(first(gender ORDER BY views DESC, gender, age, os) AS INTEGER) AS gender,
       try_cast(first(age ORDER BY views DESC, gender, age, os) AS INTEGER) AS age,
       first(os ORDER BY views DESC, gender, age, os) AS os,
       sum(COLUMNS('likes|views|_sent|_received'))::BIGINT
FROM collapsed GROUP BY user_id, event_date
"""


def fact_log_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the log to a typed fact table with one row per user and day, and return the table."""
    log_df = load_table(spark, data_dir, "user_daily_log")
    output_dir = new_scratch_path(spark, "migration")
    return migrate_fact_log(
        log_df, f"{output_dir}/user_daily", f"{output_dir}/quarantine"
    ).read()


RECONCILIATION_SQL = f"""
WITH logged AS (
    SELECT user_id, event_date,
           [sum(likes), sum(views), sum(messages_sent), sum(users_sent),
            sum(messages_received), sum(users_received)] AS logged
    FROM ({_VALID_ROWS_SQL}) GROUP BY user_id, event_date
), expected AS (
    SELECT user_id, event_date,
           [likes, views, messages_sent, users_sent, messages_received, users_received] AS expected
    FROM ({USER_DAILY_SQL})
)
SELECT event_date, count(expected) AS n_users, count(*) - count(logged) AS n_missing,
       count(*) FILTER (logged <> expected) AS n_wrong, count(*) - n_users AS n_unexpected,
       n_missing + n_wrong + n_unexpected > 0 AS needs_reload
FROM expected FULL JOIN logged USING (user_id, event_date)
GROUP BY event_date HAVING n_users > 0
"""


def fact_log_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the log against each day that has events, flagging the days that need a reload."""
    expected_df = user_daily(spark, data_dir)
    return reconcile(load_table(spark, data_dir, "user_daily_log"), expected_df)
