"""Alert on source outages, which event-driven monitors cannot detect."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegauge.functions.clock import (
    QUARTER_HOUR,
    format_duration,
    from_stream_time,
    to_stream_time,
)
from tidegauge.operators.quality import unpivot_source_counts
from tidegauge.operators.traffic import count_events
from tidegauge.schemas import FEED, MESSAGE
from tidegauge.sources.events import Events
from tidegauge.streaming.runner import Job, Sink
from tidegauge.streaming.sources import SKEW_TOLERANCE, is_punctual

GRACE_PERIOD = timedelta(minutes=5)


def watchdog_job(
    events: Events,
    heartbeat_df: DataFrame,
    output: str,
    window_duration: timedelta = QUARTER_HOUR,
    grace_period: timedelta = GRACE_PERIOD,
    tolerance: timedelta = SKEW_TOLERANCE,
) -> Job:
    """Append a row to ``outages`` for each unhealthy source in each arrival-time window.

    ``status`` is ``silent`` if no rows arrived. It is ``lagging`` if rows arrived (``own_rows``)
    but none within ``tolerance`` of its event time, so the streaming monitors counted nothing.
    ``other_rows`` is the other source's row count, which is 0 in a total outage.

    ``heartbeat_df`` is a stream of ``arrived_at`` timestamps, at least one per window, such as
    ``read_clock_stream``. Heartbeats open each window and advance the watermark, so the alert fires
    ``grace_period`` after the window ends even if no further events arrive.
    """
    on_time_flags = (
        F.bool_or(F.col("source").eqNullSafe(source) & is_punctual(tolerance)).alias(
            source
        )
        for source in (FEED, MESSAGE)
    )
    outages_df = (
        events.combined()
        .unionByName(heartbeat_df.select("arrived_at"), allowMissingColumns=True)
        .withColumn("heard_at", to_stream_time(F.col("arrived_at")))
        .withWatermark("heard_at", format_duration(grace_period))
        .groupBy(F.window("heard_at", format_duration(window_duration)))
        .agg(*count_events(), *on_time_flags)
        .select("window", FEED, MESSAGE, unpivot_source_counts())
        .where(f"NOT if(source = '{FEED}', {FEED}, {MESSAGE})")
        .select(
            "source",
            from_stream_time(F.col("window.start")).alias("period_start"),
            from_stream_time(F.col("window.end")).alias("period_end"),
            F.expr("if(own_rows = 0, 'silent', 'lagging') AS status"),
            "own_rows",
            "other_rows",
        )
    )
    yield Sink.appending(outages_df, f"{output}/outages")
