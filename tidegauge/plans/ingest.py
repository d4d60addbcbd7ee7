"""Plans that ingest events from the main store's raw tables and the standby collector's exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidegauge.jobs.exports import ExportStore, recover_feed_events
from tidegauge.jobs.landing import EventStore
from tidegauge.operators import exports
from tidegauge.schemas import FEED, FEED_ACTIONS, MESSAGE
from tidegauge.scratch import new_scratch_path
from tidegauge.sources.events import Events
from tidegauge.sources.folder import load_table, table_path
from tidegauge.sources.tables import Table


def _field_sql(name: str) -> str:
    return rf"nullif(fields[list_position(header, '{name}')], '\N')"


def _integer_sql(field: str, sql_type: str) -> str:
    return f"if({field} SIMILAR TO '-?[0-9]+', try_cast({field} AS {sql_type}), NULL)"


def _text_sql(field: str) -> str:
    return rf"""if({field} = '', '', array_to_string([
        CASE token WHEN '\t' THEN chr(9) WHEN '\n' THEN chr(10) WHEN '\\' THEN '\' ELSE token END
        FOR token IN regexp_extract_all({field}, '(?s)\\[tn\\]|.')], ''))"""


_EXPORT_LINES_SQL = rf"""
split AS (
    SELECT *, regexp_split_to_array(body, '\r?\n') AS pieces,
           string_split(pieces[1], chr(9)) AS header,
           ['time', 'user_id', 'gender', 'age', 'os',
            if(source = 'feed', 'action', 'reciever_id')] AS wanted
    FROM event_exports
), files AS (
    SELECT *, source IN ('feed', 'message') AND list_sort(wanted) =
              list_sort([name FOR name IN header IF list_contains(wanted, name)]) AS is_usable
    FROM split
), raw AS (
    SELECT export_id, source, fetched_at, header, len(pieces) AS n_pieces,
           unnest(pieces) AS line, generate_subscripts(pieces, 1)::INTEGER AS line_no
    FROM files WHERE is_usable
), texts AS (
    SELECT *, string_split(line, chr(9)) AS fields,
           {_field_sql("time")} AS time_text, {_field_sql("user_id")} AS user_text,
           {_field_sql("gender")} AS gender_text, {_field_sql("age")} AS age_text,
           {_field_sql("os")} AS os_text,
           if(source = 'feed', {_field_sql("action")}, NULL) AS action_text,
           if(source = 'message', {_field_sql("reciever_id")}, NULL) AS receiver_text
    FROM raw WHERE line_no > 1 AND (line_no < n_pieces OR line <> '')
), lines AS (
    SELECT export_id, line_no, source, fetched_at,
           try_strptime(time_text, '%Y-%m-%d %H:%M:%S') AS time,
           {_integer_sql("user_text", "BIGINT")} AS user_id,
           {_text_sql("action_text")} AS action,
           {_integer_sql("receiver_text", "BIGINT")} AS receiver_id,
           {_integer_sql("gender_text", "INTEGER")} AS gender,
           {_integer_sql("age_text", "INTEGER")} AS age,
           {_text_sql("os_text")} AS os,
           line_no < n_pieces AND len(fields) = len(header)
               AND time_text IS NOT DISTINCT FROM time::VARCHAR
               AND (user_text IS NULL) = (user_id IS NULL)
               AND (receiver_text IS NULL) = (receiver_id IS NULL)
               AND (gender_text IS NULL) = (gender IS NULL)
               AND (age_text IS NULL) = (age IS NULL) AS is_good
    FROM texts
)"""

EXPORTED_EVENTS_SQL = f"""
WITH {_EXPORT_LINES_SQL}
SELECT export_id, line_no, source, time, user_id, action, receiver_id, gender, age, os
FROM lines WHERE is_good
"""


def export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all export files and return the typed events parsed from their valid lines."""
    store = ExportStore(spark, new_scratch_path(spark, "exports"))
    store.ingest(load_table(spark, data_dir, "event_exports"))
    events = Events(store.events[FEED].read(), store.events[MESSAGE].read())
    return events.combined().select(
        "export_id", "line_no", "source", *exports.EXPORTED_EVENT_COLUMNS
    )


EXPORT_AUDIT_SQL = f"""
WITH {_EXPORT_LINES_SQL}, counted AS (
    SELECT *,
           (SELECT count(*) FROM lines WHERE export_id = f.export_id AND is_good) AS good_lines,
           (SELECT count(*) FROM lines WHERE export_id = f.export_id AND NOT is_good) AS bad_lines
    FROM files f
)
SELECT export_id,
       CASE WHEN coalesce(body, '') = '' THEN 'empty' WHEN NOT is_usable THEN 'rejected'
            WHEN bad_lines > 0 THEN 'damaged' ELSE 'ok' END AS status,
       good_lines, bad_lines, min(export_id) OVER (PARTITION BY source, body) AS first_export_id
FROM counted
"""


def export_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each export file as ok, damaged, rejected or empty, and identify duplicates."""
    return exports.audit_exports(load_table(spark, data_dir, "event_exports"))


RECOVERED_EVENTS_SQL = f"""
WITH {_EXPORT_LINES_SQL}
SELECT time, user_id, action, gender, age, os, min(fetched_at) AS arrived_at
FROM lines x
WHERE is_good AND source = 'feed' AND NOT EXISTS (
    FROM feed_actions f
    WHERE (f.time, f.user_id, f.action, f.gender, f.age, f.os)
          IS NOT DISTINCT FROM (x.time, x.user_id, x.action, x.gender, x.age, x.os)
)
GROUP BY ALL
"""


def export_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the export files into a copy of the feed table and return the inserted events."""
    feed_copy_path = new_scratch_path(spark, "merged-feed")
    load_table(spark, data_dir, "feed_actions").write.parquet(feed_copy_path)
    exports_df = load_table(spark, data_dir, "event_exports")
    return recover_feed_events(exports_df, Table(spark, feed_copy_path, FEED_ACTIONS))


LANDED_EVENTS_SQL = """
SELECT source, time::DATE AS event_date,
       CASE WHEN time IS NULL THEN 'no_time' WHEN user_id IS NULL THEN 'no_user'
            ELSE otherwise END AS status,
       count(*) AS n_rows, count(DISTINCT user_id) AS n_users
FROM (
    SELECT 'feed' AS source, time, user_id,
           if(action IN ('view', 'like'), 'stored', 'bad_action') AS otherwise
    FROM feed_actions
    UNION ALL
    SELECT 'message', time, user_id, if(receiver_id IS NULL, 'no_receiver', 'stored')
    FROM message_actions
)
GROUP BY ALL
"""


def event_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land both raw tables and count stored and quarantined rows by source, day and status."""
    store = EventStore(spark, new_scratch_path(spark, "landing"))
    store.land(
        table_path(data_dir, "feed_actions"),
        table_path(data_dir, "message_actions"),
        "all",
    )
    return store.summary()
