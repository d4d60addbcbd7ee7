"""Streaming deduplication and sessionization of feed events."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegauge.functions.clock import DAY, format_duration
from tidegauge.operators.journeys import SESSION_GAP
from tidegauge.operators.traffic import count_actions
from tidegauge.schemas import BIGINT, FEED_ACTIONS, FEED_EVENT_COLUMNS, extend
from tidegauge.sources.events import identified
from tidegauge.sources.tables import Table
from tidegauge.streaming.runner import Job, Sink
from tidegauge.streaming.sources import (
    SKEW_TOLERANCE,
    WATERMARK_TICK,
    is_punctual,
    filter_on_time_events,
)

_MERGE_LOCAL_SESSIONS_CONF = (
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
)


def dedup_job(feed: DataFrame, output: str, tolerance: timedelta = DAY) -> Job:
    """Deduplicate feed events, appending each to ``events`` as soon as it is first seen.

    An event's state is evicted once no on-time duplicate can arrive. Rows that have a null event
    time, or arrive more than ``tolerance`` from it, cannot be checked and go to ``quarantine``.

    ``dropDuplicates`` would shuffle every duplicate of an event to one task, and a client stuck in
    a retry loop can send millions. Partial aggregation collapses them before the shuffle. The
    aggregation tracks the start times of the first and latest batches containing the event, which
    is new if the two are equal.
    """
    deduplicated_df = (
        filter_on_time_events(feed, tolerance, WATERMARK_TICK)
        .withColumn("batch_began", F.current_timestamp())
        .groupBy("event_time", *FEED_EVENT_COLUMNS)
        .agg(
            F.min("arrived_at").alias("arrived_at"),
            (F.min("batch_began") == F.max("batch_began")).alias("is_new"),
        )
    )
    schema = extend(FEED_ACTIONS, batch_id=BIGINT)
    table = Table(
        feed.sparkSession, f"{output}/events", schema, ["batch_id"]
    ).create_if_absent()
    yield Sink(
        deduplicated_df.where("is_new"), table, table.write_partition, mode="update"
    )
    quarantine_df = feed.where(~is_punctual(tolerance)).select(*FEED_ACTIONS.names)
    yield Sink.appending(quarantine_df, f"{output}/quarantine")


def sessions_job(
    feed: DataFrame,
    output: str,
    gap: timedelta = SESSION_GAP,
    tolerance: timedelta = SKEW_TOLERANCE,
) -> Job:
    """Append each feed session to ``sessions`` once no on-time event can extend it.

    Inactivity longer than ``gap`` ends a session. Each task merges its events into sessions before
    the shuffle, so a hot key such as a shared account shuffles only a few rows.
    """
    sessions_df = (
        filter_on_time_events(identified(feed), tolerance, WATERMARK_TICK)
        .groupBy("user_id", F.session_window("event_time", format_duration(gap)))
        .agg(
            F.min("time").alias("session_start"),
            F.max("time").alias("session_end"),
            F.count("*").alias("n_events"),
            *count_actions(),
        )
        .drop("session_window")
    )
    yield Sink.appending(
        sessions_df, f"{output}/sessions", settings={_MERGE_LOCAL_SESSIONS_CONF: "true"}
    )
