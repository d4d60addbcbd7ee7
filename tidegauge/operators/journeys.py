"""User journey analysis: sessionization, the daily funnel and like-to-view attribution."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidegauge.functions.clock import HALF_HOUR, HOUR, floor_time, seconds
from tidegauge.functions.numbers import safe_divide, sum_if, sum_columns
from tidegauge.operators.ordered import cumulative_frame, partition_with_lookback
from tidegauge.operators.traffic import count_actions, count_events
from tidegauge.schemas import FACT_KEY, LIKE, MESSAGE, VIEW
from tidegauge.sources.events import Events, filter_valid_feed_actions

SESSION_GAP = HALF_HOUR


def user_sessions(events: Events, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Sessionize each user's events in both products, splitting on inactivity longer than ``gap``.

    A time bucket of width ``gap`` cannot contain a session boundary, so events are pre-aggregated
    per bucket. With the default gap, the window processes at most 48 rows per user and day.
    """
    buckets = (
        events.identified()
        .combined()
        .groupBy("user_id", floor_time("time", gap).alias("slot"))
        .agg(F.min("time").alias("first"), F.max("time").alias("last"), *count_events())
    )
    user_window = Window.partitionBy("user_id").orderBy("first")
    return (
        buckets.withColumn(
            "follows_pause", F.col("first") > F.lag("last").over(user_window) + gap
        )
        .withColumn(
            "session", F.count_if("follows_pause").over(cumulative_frame(user_window))
        )
        .groupBy("user_id", "session")
        .agg(
            F.min("first").alias("session_start"),
            F.max("last").alias("session_end"),
            F.sum(F.col("feed_rows") + F.col("messages")).alias("n_events"),
            *sum_columns("views", "likes", "messages"),
        )
        .drop("session")
    )


def compute_daily_funnel(events: Events) -> DataFrame:
    """Count the users who viewed, then liked, then sent a message within each day.

    Steps with equal timestamps count as in order.
    """
    events = events.identified()
    time = F.col("time")
    is_view = F.col("action") == VIEW
    is_message = F.col("source") == MESSAGE
    viewers = (
        events.combined()
        .groupBy(*FACT_KEY)
        .agg(
            F.min(F.when(is_view, time)).alias("first_view"),
            F.max(F.when(is_message, time)).alias("last_message"),
        )
        .where(F.isnotnull("first_view"))
    )
    # Deduplicate to limit join skew: each user keeps at most one like per second of the day.
    likes = (
        events.feed.where(F.col("action") == LIKE).select(*FACT_KEY, "time").distinct()
    )
    users = (
        viewers.join(likes, list(FACT_KEY), "left")
        .groupBy(*FACT_KEY, "last_message")
        .agg(F.min(F.when(time >= F.col("first_view"), time)).alias("first_like"))
    )
    step_counts = users.groupBy(F.col("event_date").alias("date")).agg(
        F.count("*").alias("viewed"),
        F.count("first_like").alias("liked"),
        F.count_if(F.col("last_message") >= F.col("first_like")).alias("messaged"),
    )
    return step_counts.withColumns(
        {
            "like_rate": safe_divide("liked", "viewed"),
            "message_rate": safe_divide("messaged", "liked"),
        }
    )


def like_attribution(feed: DataFrame, lookback: timedelta = HALF_HOUR) -> DataFrame:
    """Attribute likes to the user's latest view within ``lookback`` and report delays per hour.

    ``unmatched`` counts the likes without such a view, which suggest views that were not logged.
    The window processes one row per user and distinct timestamp, partitioned by user and day.
    """
    action_counts = (
        filter_valid_feed_actions(feed).groupBy("user_id", "time").agg(*count_actions())
    )
    time = F.col("time")
    user_day_window = cumulative_frame(
        Window.partitionBy("user_id", "piece").orderBy(time)
    )
    delay = time - F.col("last_view")
    likes = (
        partition_with_lookback(action_counts, lookback)
        .withColumn(
            "last_view", F.max(F.when(F.col("views") > 0, time)).over(user_day_window)
        )
        .where("likes > 0 AND NOT is_lead_in")
        .withColumn("delay_s", F.when(delay <= lookback, seconds(delay)))
    )
    hourly = likes.groupBy(floor_time("time", HOUR).alias("ts")).agg(
        F.sum("likes").alias("likes"),
        sum_if("delay_s IS NULL", "likes", "unmatched"),
        F.expr("sum(delay_s * likes) AS total_delay_s"),
        F.max("delay_s").alias("max_delay_s"),
    )
    mean_delay = safe_divide("total_delay_s", F.expr("likes - unmatched")).alias(
        "mean_delay_s"
    )
    return hourly.select("ts", "likes", "unmatched", mean_delay, "max_delay_s")
