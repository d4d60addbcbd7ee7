"""Audience growth, retention and overlap between the two products.

A user is active on a day if they used the feed or sent a message. Receiving one does not count.
Events are first deduplicated by user and period, so each user's window partition holds at most one
row per calendar day, regardless of event volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidegauge.functions.clock import week_start
from tidegauge.functions.numbers import count_if, safe_divide, sum_if
from tidegauge.functions.reshape import fan_out
from tidegauge.operators.users import compute_user_volumes
from tidegauge.sources.events import Events

WEEK_DAYS = 7
MONTH_DAYS = 28


def active_days(events: Events) -> DataFrame:
    """Return one row per ``user_id`` and active ``date``."""
    return _get_active_users(events, F.col("event_date").alias("date"))


def _get_active_users(events: Events, period: Column) -> DataFrame:
    return events.identified().combined().select("user_id", period).distinct()


def rolling_active_users(events: Events) -> DataFrame:
    """Compute exact daily, 7-day and 28-day active users, and ``stickiness`` (DAU / MAU).

    On any date, only a user's most recent active day matters. Users are therefore aggregated by
    active day and the gap until their next one, and only these counts are exploded across later
    dates.
    """
    next_active_date = F.lead("date").over(
        Window.partitionBy("user_id").orderBy("date")
    )
    span_days = F.least(F.datediff(next_active_date, "date"), F.lit(MONTH_DAYS))
    spans = (
        active_days(events)
        .withColumn("span", span_days)
        .groupBy("date", "span")
        .agg(F.count("*").alias("users"))
        .withColumn("idle_days", F.explode(F.sequence(F.lit(0), F.col("span") - 1)))
    )
    totals = spans.groupBy(F.date_add("date", "idle_days").alias("date")).agg(
        sum_if("idle_days = 0", "users", "dau"),
        sum_if(f"idle_days < {WEEK_DAYS}", "users", "wau"),
        F.sum("users").alias("mau"),
    )
    return totals.where("dau > 0").withColumn("stickiness", safe_divide("dau", "mau"))


def compute_product_overlap(events: Events) -> DataFrame:
    """Count daily users by product usage: feed only, messenger only, both, or received only."""
    return (
        compute_user_volumes(events.timed(), ["event_date"])
        .groupBy(F.col("event_date").alias("date"))
        .agg(
            count_if("feed_rows > 0 AND messages_sent = 0", "feed_only"),
            count_if("feed_rows = 0 AND messages_sent > 0", "message_only"),
            count_if("feed_rows > 0 AND messages_sent > 0", "feed_and_message"),
            count_if("feed_rows = 0 AND messages_sent = 0", "received_only"),
        )
    )


def retention_cohorts(events: Events) -> DataFrame:
    """Compute day-N retention for cohorts defined by each user's first active date."""
    retained_counts = (
        active_days(events)
        .withColumn("cohort_date", F.min("date").over(Window.partitionBy("user_id")))
        .groupBy("cohort_date", F.datediff("date", "cohort_date").alias("day_number"))
        .agg(F.count("*").alias("retained"))
    )
    # Every user is active on day 0, so the maximum daily count is the cohort size.
    cohort_size = F.max("retained").over(Window.partitionBy("cohort_date"))
    cohorts = retained_counts.select(
        "cohort_date", "day_number", cohort_size.alias("cohort_size"), "retained"
    )
    return cohorts.withColumn("retention", safe_divide("retained", "cohort_size"))


def growth_accounting(events: Events) -> DataFrame:
    """Count weekly new, retained and returned users, and those churned since the previous week."""
    week = F.col("week_start")
    user_window = Window.partitionBy("user_id").orderBy(week)
    user_weeks = _get_active_users(
        events, week_start("event_date").alias("week_start")
    ).withColumns(
        {
            "days_since": F.datediff(week, F.lag(week).over(user_window)),
            "days_until": F.datediff(F.lead(week).over(user_window), week),
        }
    )
    this_week = {
        "week_start": "week_start",
        "status": "CASE WHEN days_since IS NULL THEN 'new'"
        " WHEN days_since = 7 THEN 'retained' ELSE 'returned' END",
    }
    next_week = {
        "week_start": "week_start + 7",
        "status": "if(days_until = 7, NULL, 'lost')",
    }
    return (
        user_weeks.select(fan_out([this_week, next_week]))
        .groupBy("week_start")
        .agg(
            count_if("status <> 'lost'", "active_users"),
            count_if("status = 'new'", "new_users"),
            count_if("status = 'retained'", "retained"),
            count_if("status = 'returned'", "returned"),
            count_if("status = 'lost'", "lost"),
        )
        .where("active_users > 0")
    )
