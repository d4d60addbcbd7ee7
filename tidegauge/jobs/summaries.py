"""Sketches and samples of the event tables, for reports that do not need a full scan."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidegauge.operators.sketches import build_daily_user_sketches
from tidegauge.operators.users import is_in_panel
from tidegauge.schemas import (
    BINARY,
    DATE,
    FEED_ACTIONS,
    MESSAGE_ACTIONS,
    STRING,
    build_schema,
)
from tidegauge.scratch import Snapshot
from tidegauge.sources.events import Events, read_events
from tidegauge.sources.tables import Table

_SKETCH_SCHEMA = build_schema(source=STRING, event_date=DATE, users=BINARY, month=DATE)


def store_user_sketches(events: Events, path: str) -> Table:
    """Upsert a user sketch for each source and day in ``events``.

    ``events`` must cover complete days: yesterday for a daily run, or all history for a backfill.
    Sketches are only a few kilobytes, so the table is partitioned by month.
    """
    table = Table(events.spark, path, _SKETCH_SCHEMA, ["month"])
    sketches = Snapshot(
        build_daily_user_sketches(events).withColumn(
            "month", F.trunc("event_date", "month")
        ),
        months=F.collect_set("month"),
    )
    table.upsert(sketches.rows, ["source", "event_date"], sketches.stats["months"])
    sketches.discard()
    return table


def sample_user_panel(events: Events, output_dir: str, fraction: float = 0.1) -> Events:
    """Copy all feed rows and sent messages of a stable ``fraction`` of users to a new directory."""
    panel = events.where(is_in_panel(fraction))
    feed_path = f"{output_dir}/feed_actions"
    messages_path = f"{output_dir}/message_actions"
    panel.feed.select(*FEED_ACTIONS.names).write.parquet(feed_path)
    panel.messages.select(*MESSAGE_ACTIONS.names).write.parquet(messages_path)
    return read_events(events.spark, feed_path, messages_path)
