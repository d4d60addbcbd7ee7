"""Data quality checks on raw events: invalid rows, duplicates, late arrivals and gaps."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidegauge.functions.clock import (
    DAY,
    QUARTER_HOUR,
    floor_time,
    start_of_day,
    seconds,
)
from tidegauge.functions.numbers import count_if, sum_if, sum_columns
from tidegauge.functions.quoting import quote_string
from tidegauge.functions.reshape import fan_out
from tidegauge.operators.ordered import cumulative_frame
from tidegauge.operators.traffic import count_events
from tidegauge.schemas import ATTRIBUTES, FEED, LIKE, MESSAGE, VIEW
from tidegauge.sources.events import Events

STORED = "stored"

# Time of day at which the daily job loads the previous day's data.
DAILY_LOAD_TIME = timedelta(hours=19)

_SOURCE_DAY_KEY = ("source", "event_date")


def payload_error() -> Column:
    """Validate a combined event's payload: ``bad_action``, ``no_receiver``, or null if valid."""
    is_valid_action = F.coalesce(F.col("action").isin(VIEW, LIKE), F.lit(False))
    is_feed = F.col("source") == FEED
    return F.when(is_feed & ~is_valid_action, "bad_action").when(
        ~is_feed & F.isnull("receiver_id"), "no_receiver"
    )


def landing_status() -> Column:
    """Return a combined event's first validation error, or ``stored`` if it is valid."""
    missing_field_error = F.when(F.isnull("time"), "no_time").when(
        F.isnull("user_id"), "no_user"
    )
    return F.coalesce(missing_field_error, payload_error(), F.lit(STORED))


def audit_event_quality(events: Events) -> DataFrame:
    """Count duplicates, missing values and users with conflicting attributes per source and day.

    A duplicate matches another row on every column except ``arrived_at``. Rows with a null time are
    grouped under a null date. Each aggregation rolls up the previous one to a coarser grain.
    """
    profile_keys = ["user_id", *_SOURCE_DAY_KEY, *ATTRIBUTES]
    deduplicated_df = (
        events.combined()
        .groupBy(*profile_keys, "time", "action", "receiver_id")
        .agg(F.count("*").alias("n_rows"))
        .withColumn("fault", payload_error())
    )
    profile_counts_df = deduplicated_df.groupBy(*profile_keys).agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum(F.col("n_rows") - 1).alias("n_repeats"),
        sum_if("fault IS NOT NULL", "n_rows", "n_unusable"),
    )
    user_counts_df = profile_counts_df.groupBy("user_id", *_SOURCE_DAY_KEY).agg(
        *sum_columns("n_rows", "n_repeats", "n_unusable"),
        sum_if(
            "gender IS NULL OR age IS NULL OR os IS NULL", "n_rows", "n_no_attribute"
        ),
        F.count("*").alias("n_profiles"),
    )
    return user_counts_df.groupBy(*_SOURCE_DAY_KEY).agg(
        *sum_columns("n_rows", "n_repeats"),
        sum_if("user_id IS NULL", "n_rows", "n_no_user"),
        *sum_columns("n_no_attribute", "n_unusable"),
        count_if("user_id IS NOT NULL AND n_profiles > 1", "users_conflicting"),
    )


def late_arrival_impact(
    events: Events, load_time: timedelta = DAILY_LOAD_TIME
) -> DataFrame:
    """Count late-arriving rows missed by the monitor and the daily load, per source and day.

    The monitor misses rows that arrive after their 15-minute bucket has closed. The load misses
    rows that arrive at or after ``load_time`` on the next day. A user counts as missed if the load
    misses all of their rows.
    """
    event_time = F.col("time")
    arrived_at = F.col("arrived_at")
    load_cutoff = start_of_day("event_date") + (DAY + load_time)
    user_counts_df = (
        events.combined()
        .withColumn("ts", floor_time("time"))
        .groupBy("user_id", *_SOURCE_DAY_KEY)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(arrived_at < event_time).alias("n_early"),
            F.count_if(arrived_at >= F.col("ts") + QUARTER_HOUR).alias(
                "missed_by_monitor"
            ),
            F.count_if(arrived_at >= load_cutoff).alias("missed_by_load"),
            F.max(arrived_at - event_time).alias("max_delay"),
        )
    )
    return user_counts_df.groupBy(*_SOURCE_DAY_KEY).agg(
        *sum_columns("n_rows", "n_early", "missed_by_monitor", "missed_by_load"),
        count_if("user_id IS NOT NULL AND missed_by_load = n_rows", "users_missed"),
        seconds(F.max("max_delay")).alias("max_delay_s"),
    )


def unpivot_source_counts() -> Column:
    """Unpivot ``feed_rows`` and ``messages`` into ``source``, ``own_rows`` and ``other_rows``."""
    return fan_out(
        [
            {
                "source": quote_string(FEED),
                "own_rows": "feed_rows",
                "other_rows": "messages",
            },
            {
                "source": quote_string(MESSAGE),
                "own_rows": "messages",
                "other_rows": "feed_rows",
            },
        ]
    )


def source_gaps(events: Events, bucket_width: timedelta = QUARTER_HOUR) -> DataFrame:
    """Find each source's intervals with no events, between the overall first and last bucket.

    The monitor cannot detect these gaps because it has no row for an empty bucket. ``other_rows``
    counts the other source's events during the gap; 0 means both sources were down.
    """
    buckets_df = (
        events.combined()
        .groupBy(floor_time("time", bucket_width).alias("ts"))
        .agg(*count_events())
        .select("ts", unpivot_source_counts())
    )
    # Gaps and islands: a run is a non-empty bucket plus the empty buckets that follow it.
    source_window = Window.partitionBy("source").orderBy("ts")
    has_events = F.col("own_rows") > 0
    bucket_end = F.col("ts") + bucket_width
    runs_df = buckets_df.withColumns(
        {
            "run": F.count_if(has_events).over(cumulative_frame(source_window)),
            "next_ts": F.coalesce(F.lead("ts").over(source_window), bucket_end),
        }
    )
    gaps_df = runs_df.groupBy("source", "run").agg(
        F.min(F.when(has_events, bucket_end).otherwise(F.col("ts"))).alias("gap_start"),
        F.max("next_ts").alias("gap_end"),
        sum_if("own_rows = 0", "other_rows"),
    )
    n_buckets = (
        seconds(F.col("gap_end") - F.col("gap_start")) / bucket_width.total_seconds()
    )
    return gaps_df.where("gap_start < gap_end").select(
        "source",
        "gap_start",
        "gap_end",
        n_buckets.cast("bigint").alias("n_buckets"),
        "other_rows",
    )
