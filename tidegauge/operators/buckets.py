"""Aggregation of the monitor's six metrics into time buckets.

A bucket exists if either source has an event in it. A source with no events in that bucket has
counts of 0, and a period with no events in either source has no row.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidegauge.functions import clock
from tidegauge.functions.clock import QUARTER_HOUR, WEEK, floor_time
from tidegauge.functions.numbers import (
    finite_or_null,
    safe_divide,
    relative_drop,
    sum_columns,
)
from tidegauge.functions.quoting import quote_string, quoted
from tidegauge.functions.reshape import unpivot_values
from tidegauge.operators.ordered import lag_by_days, cumulative_frame
from tidegauge.operators.traffic import (
    compute_increments,
    aggregate_traffic,
    aggregate_traffic_at_levels,
)
from tidegauge.schemas import FEED, MESSAGE
from tidegauge.sources.events import Events

FEED_METRICS = ("user_feed", "views", "likes", "cr")
MESSAGE_METRICS = ("user_message", "message")
METRICS = FEED_METRICS + MESSAGE_METRICS
COUNT_METRICS = tuple(name for name in METRICS if name != "cr")


def get_metric_source(metric: Column) -> Column:
    """Map a metric name to its event source."""
    return F.when(metric.isin(*MESSAGE_METRICS), MESSAGE).otherwise(FEED)


def filter_to_poll_window(
    events: Events, as_of: datetime, width: timedelta = QUARTER_HOUR
) -> Events:
    """Keep events from the start of yesterday to the end of the last complete bucket."""
    return events.between(
        clock.yesterday(as_of), clock.current_bucket_start(as_of, width)
    )


def to_metrics(totals: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Rename traffic totals to the monitor's metric names and add ``cr`` (likes / views)."""
    return totals.select(
        *keys,
        F.col("feed_users").alias("user_feed"),
        "views",
        "likes",
        safe_divide("likes", "views").alias("cr"),
        F.col("message_users").alias("user_message"),
        F.col("messages").alias("message"),
    )


def bucket_metrics(
    events: Events, by: Sequence[str] = (), width: timedelta = QUARTER_HOUR
) -> DataFrame:
    """Compute ``METRICS`` per ``by`` group and time bucket, where ``ts`` is the bucket start."""
    df = events.combined().withColumn("ts", floor_time("time", width))
    return to_metrics(aggregate_traffic(df, [*by, "ts"]), [*by, "ts"])


def with_clock_labels(buckets: DataFrame) -> DataFrame:
    """Add ``date`` and time-of-day (``hm``) columns after ``ts``."""
    labels = [F.to_date("ts").alias("date"), clock.format_clock_time("ts").alias("hm")]
    return buckets.select(
        "ts", *labels, *(name for name in buckets.columns if name != "ts")
    )


def to_metric_series(
    buckets: DataFrame, by: Sequence[str] = (), metrics: Iterable[str] = METRICS
) -> DataFrame:
    """Unpivot buckets to long format, with columns ``metric``, ``ts`` and ``value``.

    ``cr`` is infinite for buckets with likes but no views, so it exceeds any detector band.
    """
    cr = "CASE WHEN views > 0 THEN likes / views WHEN likes > 0 THEN double('inf') END"
    metric_exprs = {
        name: cr if name == "cr" else f"double({quoted(name)})" for name in metrics
    }
    return buckets.select(*by, "ts", unpivot_values(metric_exprs)).select(
        *by, "metric", "ts", "value"
    )


def with_changes(series: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``previous`` and ``drop_vs_previous``, which is positive for a decrease.

    The previous bucket is the last existing one, regardless of gaps. Infinite values become null.
    """
    series_window = Window.partitionBy(*by, "metric").orderBy("ts")
    return (
        series.withColumn("value", finite_or_null("value"))
        .withColumn("previous", F.lag("value").over(series_window))
        .withColumn("drop_vs_previous", relative_drop("value", "previous"))
    )


def multi_grain_metrics(events: Events) -> DataFrame:
    """Compute metrics at five-minute, hour, day and week ``grain``, with exact user counts."""
    df = events.combined().withColumn("start", floor_time("time", timedelta(minutes=5)))
    day_start = "CAST(to_date(start) AS TIMESTAMP_NTZ)"
    bucket_starts = {
        "5min": "start",
        "hour": f"{day_start} + hour(start) * INTERVAL 1 HOUR",
        "day": day_start,
        "week": "CAST(trunc(to_date(start), 'week') AS TIMESTAMP_NTZ)",
    }
    levels = [
        {"grain": quote_string(grain), "ts": start}
        for grain, start in bucket_starts.items()
    ]
    return to_metrics(
        aggregate_traffic_at_levels(df, ["start"], levels), ["grain", "ts"]
    )


def fill_missing_buckets(
    buckets: DataFrame, count_cols: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Expand each day that has data to all 96 quarter-hour buckets, zero-filling missing counts."""
    entries = F.collect_list(F.struct("ts", F.struct(*count_cols)))
    daily_maps = buckets.groupBy(*by, F.to_date("ts").alias("day")).agg(
        F.map_from_entries(entries).alias("known")
    )
    slots = daily_maps.select(
        *by, "known", F.explode(clock.buckets_of_day("day")).alias("ts")
    )
    slot_counts = F.try_element_at("known", "ts")
    return slots.select(
        *by, "ts", *(F.zeroifnull(slot_counts[name]).alias(name) for name in count_cols)
    )


def intraday_pacing(events: Events, lag: timedelta = WEEK) -> DataFrame:
    """Compare each source's cumulative daily events and users with the same time ``lag`` earlier.

    Each user is counted only in their first bucket of the day, which turns the running distinct
    count into a running sum.
    """
    df = events.identified().combined().withColumn("ts", floor_time("time"))
    count_cols = ("events", "users")
    increments = compute_increments(
        df, ["source", "event_date"], "ts", {"events": "true"}
    )
    buckets = increments.groupBy("source", "ts").agg(*sum_columns(*count_cols))

    day = F.to_date("ts")
    lag_keys = ["source", clock.time_of_day(F.col("ts"))]
    intraday_window = cumulative_frame(Window.partitionBy("source", day).orderBy("ts"))
    running_totals = fill_missing_buckets(buckets, count_cols, ["source"]).select(
        "source",
        "ts",
        *(
            F.sum(name).over(intraday_window).alias(f"{name}_so_far")
            for name in count_cols
        ),
    )
    lagged = {
        name: lag_by_days(f"{name}_so_far", day, lag.days, lag_keys)
        for name in count_cols
    }
    return running_totals.withColumns(
        {f"{name}_week_ago": F.zeroifnull(lagged[name]) for name in count_cols}
    )
