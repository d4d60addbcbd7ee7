"""Windowed streaming metrics, appended once when each window closes.

These queries chain the same two aggregations as the batch jobs, so distinct counts are exact. State
is one small row per open window and user, distributed across the cluster and evicted when the
window is emitted.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.functions.clock import (
    HOUR,
    QUARTER_HOUR,
    format_duration,
    from_stream_time,
)
from tidegauge.operators.buckets import to_metrics, with_clock_labels
from tidegauge.operators.traffic import compute_traffic_totals, count_user_events
from tidegauge.schemas import FEED, MESSAGE, STRING, TIME, build_schema
from tidegauge.sources.events import Events, identified
from tidegauge.sources.files import make_folder, glob_relative_paths
from tidegauge.streaming.runner import Job, Sink, checkpoint_path
from tidegauge.streaming.sources import (
    SKEW_TOLERANCE,
    filter_on_time_events,
    read_stream,
)

_WATERMARK_SEED_SCHEMA = build_schema(source=STRING, time=TIME, arrived_at=TIME)

# Spark numbers stateful operators from the end of the query, so this is the per-user aggregation.
_AGGREGATION_OPERATOR_ID = 1


def aggregate_closed_buckets(
    events_df: DataFrame,
    by: Sequence[str] = (),
    window_duration: timedelta = QUARTER_HOUR,
) -> DataFrame:
    """Compute monitoring metrics per bucket and ``by`` group from combined, on-time events."""
    windowed_df = events_df.withColumn(
        "bucket", F.window("event_time", format_duration(window_duration))
    )
    totals_df = compute_traffic_totals(
        count_user_events(windowed_df, [*by, "source", "bucket"]), [*by, "bucket"]
    )
    return to_metrics(
        totals_df, [*by, from_stream_time(F.col("bucket.start")).alias("ts")]
    )


def bucket_metrics_job(
    events: Events, output: str, tolerance: timedelta = SKEW_TOLERANCE
) -> Job:
    """Write the six metrics for each 15-minute window to ``buckets``.

    Each source has its own watermark, and a bucket closes when both have passed it. A lagging
    source therefore delays output but is never undercounted. The watermark delay is rounded up to
    whole buckets, so a source's latest bucket fully determines its progress.
    """
    table_path = f"{output}/buckets"
    seeds_df = _build_watermark_seed_stream(
        events.spark, checkpoint_path(table_path), f"{output}/reminders"
    )

    def apply_watermark(stream_df: DataFrame, source: str) -> DataFrame:
        source_seeds_df = seeds_df.where(F.col("source") == source).drop("source")
        seeded_df = stream_df.unionByName(source_seeds_df, allowMissingColumns=True)
        return filter_on_time_events(
            seeded_df, tolerance, extra_wait=-2 * tolerance % QUARTER_HOUR
        )

    events_df = Events(
        apply_watermark(events.feed, FEED), apply_watermark(events.messages, MESSAGE)
    ).combined()
    yield Sink.appending(
        with_clock_labels(aggregate_closed_buckets(events_df)), table_path
    )


def _build_watermark_seed_stream(
    spark: SparkSession, checkpoint_dir: str, seed_dir: str
) -> DataFrame:
    """Build a stream of seed events that restore each source's watermark after a restart.

    Spark checkpoints only the minimum watermark across sources, so buckets would stay open until
    both produce data again. However, a source's latest bucket is always open and therefore in the
    state store. A synthetic event in that bucket with a null user restores the source's watermark
    without affecting any count.
    """
    make_folder(spark, seed_dir)
    if glob_relative_paths(spark, f"{checkpoint_dir}/commits", "[0-9]*"):
        state_reader = spark.read.format("statestore").option(
            "operatorId", _AGGREGATION_OPERATOR_ID
        )
        latest_bucket_start = from_stream_time(F.max("key.bucket.start")).alias("time")
        progress_df = (
            state_reader.load(checkpoint_dir)
            .groupBy("key.source")
            .agg(latest_bucket_start)
        )
        progress_df.withColumn("arrived_at", F.col("time")).write.mode(
            "append"
        ).parquet(seed_dir)
    return read_stream(spark, seed_dir, _WATERMARK_SEED_SCHEMA)


def active_users_job(
    feed: DataFrame,
    output: str,
    length: timedelta = HOUR,
    every: timedelta = QUARTER_HOUR,
    tolerance: timedelta = SKEW_TOLERANCE,
) -> Job:
    """Write feed user and event counts per OS and sliding window to ``active_users``."""
    window = F.window("event_time", format_duration(length), format_duration(every))
    counts_df = (
        filter_on_time_events(identified(feed), tolerance)
        .groupBy("user_id", window.alias("period"), "os")
        .agg(F.count("*").alias("n_events"))
        .groupBy("period", "os")
        .agg(F.count("*").alias("active_users"), F.sum("n_events").alias("n_events"))
        .select(
            from_stream_time(F.col("period.start")).alias("window_start"),
            from_stream_time(F.col("period.end")).alias("window_end"),
            "os",
            "active_users",
            "n_events",
        )
    )
    yield Sink.appending(counts_df, f"{output}/active_users")
