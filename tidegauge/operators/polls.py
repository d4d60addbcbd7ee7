"""Reconstruct metrics as of each past monitor poll, accounting for late-arriving events.

Joining events to polls would duplicate each event about 150 times. Instead, events are aggregated
once into increments per bucket and arrival time. A bucket's counts as of a poll are the running
total of those increments up to the poll time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidegauge.functions.clock import DAY, QUARTER_HOUR, floor_time, start_of_day
from tidegauge.functions.numbers import count_if, sum_if, sum_columns
from tidegauge.operators.buckets import COUNT_METRICS, to_metric_series
from tidegauge.operators.detector import (
    MONITOR_RULES,
    VERDICT_COLUMNS,
    Rules,
    detect_anomalies,
    build_per_metric_expr,
)
from tidegauge.operators.ordered import cumulative_frame
from tidegauge.operators.skew import repartition_by_keys
from tidegauge.operators.traffic import compute_increments
from tidegauge.schemas import FEED, LIKE, MESSAGE, VIEW
from tidegauge.sources.events import Events

_COUNT_COLUMNS = ("n_rows", *COUNT_METRICS)


def replay_polls(
    events: Events, polls: DataFrame, rules: Rules = MONITOR_RULES
) -> DataFrame:
    """Run anomaly detection on each poll's latest bucket, using only events received by then."""
    latest_first = Window.partitionBy("polled_at").orderBy(F.desc("ts"))
    snapshots = repartition_by_keys(get_buckets_as_of_polls(events, polls), "polled_at")
    snapshots = snapshots.withColumn("rows_back", F.row_number().over(latest_first) - 1)
    recent = snapshots.where(
        F.col("rows_back") <= max(rule.memory for rule in rules.values())
    )
    in_lookback = F.col("rows_back") <= build_per_metric_expr(
        rules, lambda rule: str(rule.memory)
    )
    series = to_metric_series(recent, ["polled_at", "rows_back"], rules).where(
        in_lookback
    )
    results = detect_anomalies(series, rules, ["polled_at"]).where("rows_back = 0")
    return polls.join(results, "polled_at").select(
        "poll_id", "metric", "ts", *VERDICT_COLUMNS
    )


def compute_poll_accuracy(replayed: DataFrame, history: DataFrame) -> DataFrame:
    """Compare poll alerts with detection results on complete data, per metric and day.

    ``false_alarms`` were raised by a poll but are not alerts on complete data. Of the true alerts,
    ``confirmed`` were raised, ``overlooked`` were evaluated but not raised, and ``unpolled`` were
    in a bucket that was never a poll's latest.
    """
    poll_alerts = replayed.groupBy("metric", "ts").agg(
        F.bool_or("is_alert").alias("was_raised")
    )
    return (
        history.join(poll_alerts, ["metric", "ts"], "left")
        .groupBy("metric", F.to_date("ts").alias("date"))
        .agg(
            count_if("is_alert AND was_raised", "confirmed"),
            count_if("NOT is_alert AND was_raised", "false_alarms"),
            count_if("is_alert AND NOT was_raised", "overlooked"),
            count_if("is_alert AND was_raised IS NULL", "unpolled"),
        )
    )


def get_buckets_as_of_polls(events: Events, polls: DataFrame) -> DataFrame:
    """Return the count metrics of every bucket visible as of each distinct ``polled_at``."""
    poll_times = polls.select(F.col("polled_at").alias("at")).distinct()
    bucket_starts = F.sequence(
        start_of_day("at") - DAY, F.col("at") - QUARTER_HOUR, F.lit(QUARTER_HOUR)
    )
    poll_buckets = poll_times.select(
        "at", F.explode(bucket_starts).alias("ts"), F.lit(True).alias("is_reading")
    )
    increments = _merge_by_next_poll(
        _compute_bucket_increments(events), poll_times
    ).withColumn("is_reading", F.lit(False))
    bucket_window = cumulative_frame(
        Window.partitionBy("ts").orderBy("at", "is_reading")
    )
    return (
        repartition_by_keys(
            increments.unionByName(poll_buckets, allowMissingColumns=True), "ts"
        )
        .withColumns(
            {
                name: F.zeroifnull(F.sum(name).over(bucket_window))
                for name in _COUNT_COLUMNS
            }
        )
        .where("is_reading AND n_rows > 0")
        .select(F.col("at").alias("polled_at"), "ts", *COUNT_METRICS)
    )


def _merge_by_next_poll(increments: DataFrame, poll_times: DataFrame) -> DataFrame:
    """Merge increments between consecutive polls to bound the number of rows per bucket.

    Each is assigned to the next poll within its quarter hour, or else to the quarter hour's end.
    """
    quarter_hour = floor_time("at").alias("quarter")
    polls = poll_times.groupBy(quarter_hour).agg(F.collect_list("at").alias("polls"))
    next_poll = F.array_min(F.filter("polls", lambda poll: poll >= F.col("at")))
    return (
        increments.select("*", quarter_hour)
        .join(polls, "quarter", "left")
        .groupBy(
            "ts", F.coalesce(next_poll, F.col("quarter") + QUARTER_HOUR).alias("at")
        )
        .agg(*sum_columns(*_COUNT_COLUMNS))
    )


def _compute_bucket_increments(events: Events) -> DataFrame:
    """Compute each bucket's count increments by the time they become visible (``at``)."""
    # Polls never read an open bucket, so all on-time events become visible when it closes.
    visible = (
        events.combined()
        .withColumn("ts", floor_time("time"))
        .withColumn("at", F.greatest("arrived_at", F.col("ts") + QUARTER_HOUR))
    )
    has_user_id = "user_id IS NOT NULL"
    count_conditions = {
        "n_rows": "true",
        "views": f"{has_user_id} AND action = '{VIEW}'",
        "likes": f"{has_user_id} AND action = '{LIKE}'",
        "message": f"{has_user_id} AND source = '{MESSAGE}'",
    }
    return (
        compute_increments(visible, ["ts", "source"], "at", count_conditions)
        .groupBy("ts", "at")
        .agg(
            *sum_columns(*count_conditions),
            sum_if(f"source = '{FEED}'", "users", "user_feed"),
            sum_if(f"source = '{MESSAGE}'", "users", "user_message"),
        )
    )
