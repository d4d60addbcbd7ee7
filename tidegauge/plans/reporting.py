"""Daily KPI queries: the report, its components, and historical and per-segment breakdowns."""

from __future__ import annotations

import hashlib
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tidegauge.functions.clock import WEEK, yesterday
from tidegauge.jobs.kpi_report import run_kpi_report
from tidegauge.operators import kpis
from tidegauge.plans.defaults import AS_OF
from tidegauge.plans.quality import ALL_EVENTS_SQL
from tidegauge.schemas import LIKE
from tidegauge.scratch import new_scratch_path
from tidegauge.sources.catalog import (
    create_database,
    read_catalog_events,
    register_files,
)
from tidegauge.sources.folder import load_events, load_feed, table_path

_COUNTS_SQL = """
count(DISTINCT user_id) FILTER (source = 'message') AS dau_message,
count(DISTINCT user_id) FILTER (source = 'feed') AS dau_feed,
count(user_id) FILTER (action = 'like') AS likes,
count(user_id) FILTER (action = 'view') AS views,
count(user_id) FILTER (source = 'message') AS messages
"""

DAILY_KPIS_SQL = f"""
SELECT date, dau_message, dau_feed, likes, views, likes / nullif(views, 0) AS cr, messages
FROM (SELECT time::DATE AS date, {_COUNTS_SQL} FROM ({ALL_EVENTS_SQL}) GROUP BY ALL)
WHERE date IS NOT NULL
"""


def catalog_daily_metrics(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Register the event tables in a catalog database and compute daily KPIs from them.

    The default database name is derived from a hash of ``data_dir``.
    """
    database = (
        database or f"events_{hashlib.sha256(data_dir.encode()).hexdigest()[:16]}"
    )
    create_database(spark, database, new_scratch_path(spark, "database"))
    for table_name in ("feed_actions", "message_actions"):
        register_files(spark, database, table_name, table_path(data_dir, table_name))
    return kpis.daily_kpis(read_catalog_events(spark, database))


ACTION_COUNTS_SQL = """
SELECT time::DATE AS event_date, count(user_id) AS events, count(DISTINCT user_id) AS users
FROM feed_actions WHERE action = 'like' AND time IS NOT NULL GROUP BY ALL
"""


def action_counts(spark: SparkSession, data_dir: str, action: str = LIKE) -> DataFrame:
    """Count daily events and distinct users for one feed action using Spark SQL."""
    query = """
    SELECT event_date, count(user_id) AS events, count(DISTINCT user_id) AS users
    FROM {feed} WHERE action = :action AND time IS NOT NULL GROUP BY event_date
    """
    return load_events(spark, data_dir).sql(query, action=action)


def _week_over_week_sql(events_sql: str, reports_sql: str, group_keys: str = "") -> str:
    """Build a week-over-week query that returns six metric rows per row of ``reports_sql``.

    ``group_keys`` lists additional grouping columns, each followed by a comma.
    """
    return f"""
    WITH days AS (
        SELECT {group_keys} report_date, back, report_date - back AS day
        FROM ({reports_sql}), (VALUES (0), (7)) t(back)
    ), counts AS (
        SELECT d.*, {_COUNTS_SQL}
        FROM (SELECT *, row({group_keys} day) AS key FROM days) d
        LEFT JOIN (SELECT source, user_id, action, row({group_keys} time::DATE) AS key FROM ({events_sql})) e
            ON d.key IS NOT DISTINCT FROM e.key
        GROUP BY ALL
    ), long AS (
        SELECT *,
               unnest(['dau_message', 'dau_feed', 'likes', 'views', 'cr', 'messages']) AS metric,
               unnest([dau_message, dau_feed, likes, views,
                       round_even(likes / nullif(views, 0) * 100, 0) / 100, messages]) AS figure
        FROM counts
    )
    SELECT {group_keys} metric, report_date,
           max(figure) FILTER (back = 0) AS value, max(figure) FILTER (back = 7) AS value_week_ago
    FROM long GROUP BY ALL
    """


WEEK_OVER_WEEK_SQL = _week_over_week_sql(
    ALL_EVENTS_SQL, "SELECT DATE '2024-01-29' AS report_date"
)


def kpi_report(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Write the digest and trends, then return yesterday's week-over-week KPIs."""
    return run_kpi_report(
        load_events(spark, data_dir), as_of, new_scratch_path(spark, "report")
    )


def kpi_week_over_week(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compare yesterday's KPIs with those of a week earlier, reading only those two days."""
    return kpis.unpivot_kpis(_build_week_over_week(spark, data_dir, as_of))


def _build_week_over_week(
    spark: SparkSession, data_dir: str, as_of: datetime
) -> DataFrame:
    report_date = yesterday(as_of)
    events = load_events(spark, data_dir).on_days([report_date, report_date - WEEK])
    return kpis.compare_week_over_week(kpis.daily_kpis(events), report_date)


DIGEST_SQL = rf"""
WITH labels(place, metric, label) AS (VALUES
    (1, 'dau_message', 'Messenger DAU'), (2, 'dau_feed', 'Feed DAU'), (3, 'likes', 'Likes'),
    (4, 'views', 'Views'), (5, 'cr', 'CR'), (6, 'messages', 'Messages')
), lines AS (
    SELECT *, [coalesce(if(metric = 'cr', x::VARCHAR, x::BIGINT::VARCHAR), 'n/a')
               FOR x IN [value, value_week_ago]] AS shown
    FROM ({WEEK_OVER_WEEK_SQL}) JOIN labels USING (metric)
)
SELECT report_date,
       'Report for ' || report_date || E':\nValues a week earlier are in brackets.\n\n'
       || string_agg(label || ': ' || shown[1] || ' (' || shown[2] || E')\n', '' ORDER BY place)
       AS digest
FROM lines GROUP BY report_date
"""


def kpi_digest(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Format yesterday's week-over-week KPIs as a dated text digest."""
    return kpis.digest(_build_week_over_week(spark, data_dir, as_of))


WEEKLY_TRENDS_SQL = f"""
SELECT * REPLACE (round_even(cr * 1000, 0) / 1000 AS cr)
FROM ({DAILY_KPIS_SQL}) WHERE date BETWEEN '2024-01-23' AND '2024-01-29'
"""
DAU_TREND_SQL = f"SELECT date, dau_feed, dau_message FROM ({WEEKLY_TRENDS_SQL})"
EVENT_TREND_SQL = f"SELECT date, views, likes, messages FROM ({WEEKLY_TRENDS_SQL})"
CR_TREND_SQL = f"SELECT date, cr FROM ({WEEKLY_TRENDS_SQL})"


def weekly_trends(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return DAU, event counts and CR (likes per view) for each of the last seven full days."""
    days = kpis.get_trend_days(yesterday(as_of))
    return kpis.select_trends(
        kpis.daily_kpis(load_events(spark, data_dir).on_days(days)), days
    )


def dau_trend(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Return seven days of feed and messenger DAU for the report's first chart."""
    return weekly_trends(spark, data_dir, as_of).select(
        "date", "dau_feed", "dau_message"
    )


def event_trend(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return seven days of view, like and message counts for the report's second chart."""
    return weekly_trends(spark, data_dir, as_of).select(
        "date", "views", "likes", "messages"
    )


def cr_trend(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Return seven days of CR (likes per view) for the report's third chart."""
    return weekly_trends(spark, data_dir, as_of).select("date", "cr")


_ACTIVE_DAYS_SQL = f"SELECT date AS report_date FROM ({DAILY_KPIS_SQL})"
KPI_HISTORY_SQL = f"""
SELECT report_date, metric, value, value_week_ago
FROM ({_week_over_week_sql(ALL_EVENTS_SQL, _ACTIVE_DAYS_SQL)})
"""


def kpi_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return week-over-week KPIs for every day in the event history."""
    comparison_df = kpis.compare_week_over_week_history(
        kpis.daily_kpis(load_events(spark, data_dir))
    )
    return kpis.unpivot_kpis(comparison_df).select(
        "report_date", "metric", "value", "value_week_ago"
    )


SEGMENTED_EVENTS_SQL = f"""
SELECT *, unnest(['gender', 'os', 'age']) AS dimension,
       unnest([gender::VARCHAR, os, age::VARCHAR]) AS segment
FROM ({ALL_EVENTS_SQL})
"""
_REPORTED_SEGMENTS_SQL = f"""
SELECT DISTINCT dimension, segment, DATE '2024-01-29' AS report_date
FROM ({SEGMENTED_EVENTS_SQL}) WHERE time::DATE IN ('2024-01-29', '2024-01-22')
"""
SEGMENT_KPIS_SQL = f"""
SELECT * EXCLUDE (report_date)
FROM ({_week_over_week_sql(SEGMENTED_EVENTS_SQL, _REPORTED_SEGMENTS_SQL, "dimension, segment,")})
"""


def segment_kpis(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return yesterday's week-over-week KPIs for each gender, OS and age segment."""
    return kpis.segment_kpis(load_events(spark, data_dir), yesterday(as_of))


AUDIENCE_CUBE_SQL = f"""
SELECT date, coalesce(nullif(subset, ''), 'total') AS grouped_by, gender, age, os,
       dau_feed, dau_message, likes, views, messages
FROM (
    SELECT time::DATE AS date, gender, age, os, {_COUNTS_SQL},
           concat_ws(',', if(grouping(gender) = 0, 'gender', NULL),
                     if(grouping(age) = 0, 'age', NULL), if(grouping(os) = 0, 'os', NULL)) AS subset
    FROM ({ALL_EVENTS_SQL}) WHERE time IS NOT NULL GROUP BY date, CUBE (gender, age, os)
)
"""


def audience_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts for every combination of gender, age and OS, with exact subtotals."""
    return kpis.audience_cube(load_events(spark, data_dir))


CR_SIGNIFICANCE_SQL = """
WITH users AS (
    SELECT time::DATE AS date, user_id,
           count(*) FILTER (action = 'like') AS l, count(*) FILTER (action = 'view') AS v
    FROM feed_actions
    WHERE time IS NOT NULL AND user_id IS NOT NULL AND action IN ('view', 'like') GROUP BY ALL
), days AS (
    SELECT date, count(*) AS n_users, sum(l) / sum(v) AS cr
    FROM users GROUP BY date HAVING sum(v) > 0
), errors AS (
    SELECT date, n_users, cr,
           sqrt(n_users / nullif(n_users - 1, 0) * sum((l - cr * v) ^ 2)) / sum(v) AS std_error
    FROM days JOIN users USING (date) GROUP BY date, n_users, cr
)
SELECT a.*, b.cr AS cr_week_ago,
       if(sqrt(a.std_error ^ 2 + b.std_error ^ 2) >= 1e-12,
          (a.cr - b.cr) / sqrt(a.std_error ^ 2 + b.std_error ^ 2), NULL) AS z_score
FROM errors a LEFT JOIN errors b ON b.date = a.date - 7
"""


def cr_change_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily CR (likes per view) with its standard error and week-over-week z-score."""
    return kpis.compute_cr_change_significance(load_feed(spark, data_dir))


CR_MIX_SHIFT_SQL = f"""
WITH counts AS (
    SELECT time::DATE AS date, dimension, [segment] AS key,
           count(*) FILTER (action = 'like') AS l, count(*) FILTER (action = 'view') AS v
    FROM ({SEGMENTED_EVENTS_SQL})
    WHERE time IS NOT NULL AND user_id IS NOT NULL AND action IN ('view', 'like') GROUP BY ALL
), now AS (
    SELECT date, dimension, key, l / nullif(v, 0) AS cr,
           v / sum(v) OVER w AS share, l / sum(v) OVER w AS part
    FROM counts WINDOW w AS (PARTITION BY date, dimension) QUALIFY sum(v) OVER w > 0
), old AS (SELECT * REPLACE (date + 7 AS date) FROM now)
SELECT date, dimension, key[1] AS segment,
       coalesce((now.share + old.share) / 2 * (now.cr - old.cr), 0) AS rate_effect,
       coalesce((now.cr + old.cr) / 2 * (now.share - old.share),
                coalesce(now.part, 0) - coalesce(old.part, 0)) AS mix_effect
FROM now FULL JOIN old USING (date, dimension, key)
WHERE date IN (SELECT date FROM now INTERSECT SELECT date FROM old)
"""


def cr_mix_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the week-over-week CR change into per-segment rate and mix effects."""
    return kpis.decompose_cr_change(load_feed(spark, data_dir))
