"""Plans that build, aggregate, export and load the daily per-user fact table."""

from __future__ import annotations

import uuid
from datetime import datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.functions.clock import DAY, timestamp_lit, yesterday
from tidegauge.jobs.daily_etl import merge_new_arrivals, run_backfill, run_daily_etl
from tidegauge.operators import facts
from tidegauge.operators.quality import DAILY_LOAD_TIME
from tidegauge.plans.defaults import AS_OF
from tidegauge.schemas import FACT_KEY
from tidegauge.scratch import new_scratch_path
from tidegauge.sources.catalog import create_database, publish_table, read_table
from tidegauge.sources.folder import load_events, load_feed, load_messages
from tidegauge.sources.tables import get_or_create_fact_table
from tidegauge.sources.tsv import read_tsv, write_tsv

_EARLIEST_FIRST_SQL = (
    "ORDER BY time, gender NULLS FIRST, age NULLS FIRST, os NULLS FIRST"
)

FEED_USER_DAILY_SQL = f"""
SELECT user_id, time::DATE AS event_date,
       first(gender {_EARLIEST_FIRST_SQL}) AS gender,
       first(age {_EARLIEST_FIRST_SQL}) AS age,
       first(os {_EARLIEST_FIRST_SQL}) AS os,
       count(*) FILTER (action = 'like') AS likes,
       count(*) FILTER (action = 'view') AS views
FROM feed_actions
WHERE time IS NOT NULL AND user_id IS NOT NULL
GROUP BY ALL
"""


def feed_user_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's daily likes, views and attributes after a TSV round trip."""
    return _round_trip_tsv(facts.build_feed_user_daily(load_feed(spark, data_dir)))


MESSAGE_USER_DAILY_SQL = f"""
WITH sent AS (
    SELECT user_id, time::DATE AS event_date,
           first(gender {_EARLIEST_FIRST_SQL}) AS gender,
           first(age {_EARLIEST_FIRST_SQL}) AS age,
           first(os {_EARLIEST_FIRST_SQL}) AS os,
           count(*) AS messages, count(DISTINCT receiver_id) AS users
    FROM message_actions GROUP BY ALL
), received AS (
    SELECT receiver_id AS user_id, time::DATE AS event_date,
           count(*) AS messages, count(DISTINCT m.user_id) AS users
    FROM message_actions m GROUP BY ALL
)
SELECT user_id, event_date, gender, age, os,
       coalesce(sent.messages, 0) AS messages_sent,
       coalesce(sent.users, 0) AS users_sent,
       coalesce(received.messages, 0) AS messages_received,
       coalesce(received.users, 0) AS users_received
FROM sent FULL JOIN received USING (user_id, event_date)
WHERE user_id IS NOT NULL AND event_date IS NOT NULL
"""


def message_user_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export daily message and contact counts as TSV, sorted by user, and read them back."""
    daily_df = facts.build_message_user_daily(load_messages(spark, data_dir))
    return _round_trip_tsv(daily_df.orderBy(*FACT_KEY))


def _round_trip_tsv(df: DataFrame) -> DataFrame:
    export_dir = new_scratch_path(df.sparkSession, "extract")
    write_tsv(df, export_dir)
    return read_tsv(df.sparkSession, export_dir, df.schema)


USER_DAILY_SQL = f"""
SELECT user_id, event_date,
       if(f.user_id IS NULL, m.gender, f.gender) AS gender,
       if(f.user_id IS NULL, m.age, f.age) AS age,
       if(f.user_id IS NULL, m.os, f.os) AS os,
       coalesce(likes, 0) AS likes,
       coalesce(views, 0) AS views,
       coalesce(messages_sent, 0) AS messages_sent,
       coalesce(users_sent, 0) AS users_sent,
       coalesce(messages_received, 0) AS messages_received,
       coalesce(users_received, 0) AS users_received
FROM ({FEED_USER_DAILY_SQL}) f FULL JOIN ({MESSAGE_USER_DAILY_SQL}) m USING (user_id, event_date)
"""


def user_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily per-user facts from the full history of feed and message events."""
    return facts.user_daily(load_events(spark, data_dir))


YESTERDAYS_FACTS_SQL = (
    f"SELECT * FROM ({USER_DAILY_SQL}) WHERE event_date = '2024-01-29'"
)


def yesterdays_facts(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Build yesterday's per-user facts, which the daily job loads next."""
    return facts.user_daily(load_events(spark, data_dir).on_days([yesterday(as_of)]))


def daily_etl(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Return a new fact table after running the daily job twice to simulate a scheduler retry."""
    events = load_events(spark, data_dir)
    output_dir = new_scratch_path(spark, "daily-etl")
    for _ in range(2):
        table = run_daily_etl(
            events, as_of, f"{output_dir}/user_daily", f"{output_dir}/slices"
        )
    return table.read()


FINISHED_DAYS_FACTS_SQL = (
    f"SELECT * FROM ({USER_DAILY_SQL}) WHERE event_date < '2024-01-30'"
)


def daily_etl_backfill(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Backfill every complete day into a new fact table and return its contents."""
    events = load_events(spark, data_dir)
    output_dir = new_scratch_path(spark, "backfill")
    paths = f"{output_dir}/user_daily", f"{output_dir}/progress"
    # Use few, large steps: input tables not partitioned by date are fully scanned on each step.
    return run_backfill(events, None, yesterday(as_of), *paths, days_per_step=16).read()


def catalog_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all history into a new fact table and read it by name from the session catalog."""
    database_dir = new_scratch_path(spark, "database")
    database = f"facts_{uuid.uuid4().hex}"
    table = get_or_create_fact_table(spark, f"{database_dir}/user_daily")
    table.append(user_daily(spark, data_dir))
    create_database(spark, database, database_dir)
    publish_table(table, database, "user_daily")
    return read_table(spark, database, "user_daily", table.schema).select(
        *table.schema.names
    )


LATE_MERGE_SQL = f"""
WITH early_feed AS (SELECT * FROM feed_actions WHERE arrived_at < '2024-01-28 19:00'),
early_messages AS (SELECT * FROM message_actions WHERE arrived_at < '2024-01-28 19:00'),
first_load AS (
    WITH feed_actions AS (FROM early_feed), message_actions AS (FROM early_messages)
    {USER_DAILY_SQL}
)
SELECT fresh.*,
       CASE WHEN first_load.user_id IS NULL THEN 'inserted'
            WHEN fresh IS DISTINCT FROM first_load THEN 'updated'
            ELSE 'unchanged' END AS change
FROM ({USER_DAILY_SQL}) fresh LEFT JOIN first_load USING (user_id, event_date)
"""


def user_daily_late_merge(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Upsert newly arrived data into a fact table last loaded two days before ``as_of``.

    The ``change`` column marks each returned row as inserted, updated or unchanged.
    """
    events = load_events(spark, data_dir)
    last_load = datetime.combine(yesterday(as_of) - DAY, time.min) + DAILY_LOAD_TIME
    table = get_or_create_fact_table(spark, new_scratch_path(spark, "late-merge"))
    table.append(
        facts.user_daily(events.where(F.col("arrived_at") < timestamp_lit(last_load)))
    )
    changes_df = merge_new_arrivals(events, last_load, table).select(
        *FACT_KEY, "change"
    )
    return (
        table.read()
        .join(changes_df, list(FACT_KEY), "left")
        .fillna({"change": "unchanged"})
    )


def _slice_sql(group_keys: str) -> str:
    return f"""
    SELECT event_date, {group_keys},
           sum(likes)::BIGINT AS likes, sum(views)::BIGINT AS views,
           sum(messages_sent)::BIGINT AS messages_sent, sum(users_sent)::BIGINT AS users_sent,
           sum(messages_received)::BIGINT AS messages_received,
           sum(users_received)::BIGINT AS users_received
    FROM ({USER_DAILY_SQL}) GROUP BY ALL
    """


GENDER_SLICE_SQL = _slice_sql("gender")
OS_SLICE_SQL = _slice_sql("os")
AGE_SLICE_SQL = _slice_sql("age")
AUDIENCE_SLICES_SQL = " UNION ALL ".join(
    _slice_sql(f"'{dimension}' AS dimension, {dimension}::VARCHAR AS segment")
    for dimension in ("gender", "os", "age")
)


def gender_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the six per-user measures by day and gender."""
    return facts.aggregate_by_dimension(user_daily(spark, data_dir), "gender")


def os_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the six per-user measures by day and OS."""
    return facts.aggregate_by_dimension(user_daily(spark, data_dir), "os")


def age_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the six per-user measures by day and exact age."""
    return facts.aggregate_by_dimension(user_daily(spark, data_dir), "age")


def audience_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily aggregates by gender, by OS and by age in one DataFrame."""
    return facts.audience_slices(user_daily(spark, data_dir))


def slices_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily aggregates by gender, by OS and by age after a TSV round trip."""
    return _round_trip_tsv(audience_slices(spark, data_dir))
