"""Streaming event sources and the lateness limits that make watermarking safe."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidegauge.functions.clock import (
    HALF_HOUR,
    format_duration,
    from_instant,
    to_stream_time,
)
from tidegauge.schemas import FEED_ACTIONS, MESSAGE_ACTIONS
from tidegauge.sources.events import Events, with_event_date

# Maximum skew between arrival and event time, in either direction, that streaming monitors accept.
SKEW_TOLERANCE = HALF_HOUR

# Watermark resolution. Spark drops rows and evicts state exactly at the watermark, so jobs that
# must retain those rows add this to their watermark delay.
WATERMARK_TICK = timedelta(milliseconds=1)


def read_stream(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Stream events from a Parquet directory and add ``event_date``."""
    return with_event_date(spark.readStream.schema(schema).parquet(path))


def read_event_streams(
    spark: SparkSession, feed_path: str, messages_path: str
) -> Events:
    """Read both event tables as streams. Other streaming sources can be wrapped in ``Events``."""
    return Events(
        read_stream(spark, feed_path, FEED_ACTIONS),
        read_stream(spark, messages_path, MESSAGE_ACTIONS),
    )


def read_clock_stream(spark: SparkSession) -> DataFrame:
    """Return a heartbeat stream of one row per second, with the current time as ``arrived_at``."""
    rate_df = spark.readStream.format("rate").option("numPartitions", 1).load()
    return rate_df.select(from_instant(F.col("timestamp")).alias("arrived_at"))


def is_punctual(tolerance: timedelta = SKEW_TOLERANCE) -> Column:
    """Check that a row has an event time and arrived within ``tolerance`` of it. Never null."""
    return F.coalesce(F.expr("abs(arrived_at - time)") <= tolerance, F.lit(False))


def filter_on_time_events(
    df: DataFrame,
    tolerance: timedelta = SKEW_TOLERANCE,
    extra_wait: timedelta = timedelta(0),
) -> DataFrame:
    """Filter to on-time events and add a watermarked ``event_time`` column.

    Rows are read in arrival order. One may be early by ``tolerance`` and the next equally late, so
    the watermark delay is twice the tolerance, plus ``extra_wait``. On-time rows never fall behind
    the watermark, so results are independent of batch boundaries. A device with an incorrect clock
    cannot advance the watermark prematurely.
    """
    return (
        df.where(is_punctual(tolerance))
        .withColumn("event_time", to_stream_time(F.col("time")))
        .withWatermark("event_time", format_duration(2 * tolerance + extra_wait))
    )
