"""Table maintenance queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tidegauge.jobs.erasure import erase_inactive_users
from tidegauge.jobs.fact_log import FactLog
from tidegauge.operators.skew import sized_tasks
from tidegauge.plans.quality import ALL_EVENTS_SQL
from tidegauge.scratch import new_scratch_path
from tidegauge.sources.folder import load_feed, load_messages, load_table
from tidegauge.sources.tables import Table

INACTIVE_SINCE = date(2024, 1, 16)

ERASED_ROWS_SQL = rf"""
WITH events AS ({ALL_EVENTS_SQL}), active AS (
    SELECT user_id FROM events WHERE time >= '2024-01-16' AND user_id IS NOT NULL
), stored AS (
    SELECT source, time::DATE::VARCHAR AS day, user_id, receiver_id FROM events
    UNION ALL
    SELECT 'log', event_date,
           try_cast(regexp_extract(user_id, '^ *([0-9]+)(\.0)? *$', 1) AS BIGINT), NULL
    FROM user_daily_log
), judged AS (
    SELECT *, user_id IS NOT NULL AND user_id NOT IN (FROM active) AS deleted,
           receiver_id IS NOT NULL AND receiver_id NOT IN (FROM active) AS to_idle
    FROM stored
)
SELECT source, day, count(*) FILTER (deleted) AS n_deleted,
       count(*) FILTER (to_idle AND NOT deleted) AS n_cleared,
       count(*) - n_deleted - n_cleared AS n_unchanged,
       count(DISTINCT user_id) FILTER (deleted) AS users_erased
FROM judged GROUP BY source, day
"""


def idle_user_erasure(
    spark: SparkSession, data_dir: str, cutoff: date = INACTIVE_SINCE
) -> DataFrame:
    """Dry-run inactive user erasure on table copies and return counts per table and day."""
    scratch_dir = new_scratch_path(spark, "erasure")

    def copy_to_scratch(df: DataFrame, table_name: str) -> Table:
        table = Table(spark, f"{scratch_dir}/{table_name}", df.schema, ["event_date"])
        with sized_tasks(spark, df.count()):
            table.append(df)
        return table

    feed_table = copy_to_scratch(load_feed(spark, data_dir), "feed_actions")
    messages_table = copy_to_scratch(load_messages(spark, data_dir), "message_actions")
    fact_log = FactLog(spark, f"{scratch_dir}/user_daily_log")
    fact_log.append_rows(load_table(spark, data_dir, "user_daily_log"))
    return erase_inactive_users(cutoff, feed_table, messages_table, fact_log.table)
