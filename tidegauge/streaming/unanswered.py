"""Streaming detection of unanswered messages."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegauge.functions.clock import HOUR, timestamp_lit
from tidegauge.operators.conversations import unanswered
from tidegauge.schemas import BIGINT, INT, TIME, build_schema, extend
from tidegauge.scratch import Snapshot
from tidegauge.sources.events import filter_user_to_user_messages
from tidegauge.sources.tables import Table
from tidegauge.streaming.runner import Job, Sink
from tidegauge.streaming.sources import SKEW_TOLERANCE, is_punctual

_MESSAGE_SCHEMA = build_schema(time=TIME, user_id=BIGINT, receiver_id=BIGINT)
_EXPLODE_BLOCK_SIZE = 10_000


def unanswered_job(
    messages: DataFrame,
    output: str,
    patience: timedelta = HOUR,
    tolerance: timedelta = SKEW_TOLERANCE,
) -> Job:
    """Append messages with no reply within the ``patience`` timeout to ``unanswered``.

    A message is finalized once no on-time reply can arrive. Until then it stays in the ``pending``
    table, where it can also count as a reply to other messages. A stream-stream self-join would
    pair every message in a busy conversation with every reply, which the batch operator avoids.

    ``pending`` is double-buffered across two partitions. Each batch reads the one written by the
    previous batch and overwrites the other, so a retry after a failure sees the same messages.
    """
    spark = messages.sparkSession
    report_table = Table(
        spark,
        f"{output}/unanswered",
        extend(_MESSAGE_SCHEMA, batch_id=BIGINT),
        ["batch_id"],
    )
    pending_table = Table(
        spark,
        f"{output}/pending",
        extend(_MESSAGE_SCHEMA, copies=BIGINT, half=INT),
        ["half"],
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        buffer_index = batch_id % 2
        pending_df = pending_table.read_partitions([1 - buffer_index]).drop("half")
        incoming_df = batch_df.groupBy(*_MESSAGE_SCHEMA.names).agg(
            F.count("*").alias("copies")
        )
        # The latest message always stays pending, so this is the whole stream's maximum event time.
        snapshot = Snapshot(pending_df.unionByName(incoming_df), newest=F.max("time"))
        if snapshot.stats["newest"] is not None:
            is_finalized = F.col("time") < timestamp_lit(
                snapshot.stats["newest"] - patience - 2 * tolerance
            )
            unanswered_df = unanswered(snapshot.rows, patience).where(is_finalized)
            report_table.write_partition(_explode_counts(unanswered_df), batch_id)
            pending_table.write_partition(
                snapshot.rows.where(~is_finalized), buffer_index
            )
        snapshot.discard()

    valid_df = (
        filter_user_to_user_messages(messages)
        .where(is_punctual(tolerance))
        .select(*_MESSAGE_SCHEMA.names)
    )
    yield Sink(valid_df, report_table.create_if_absent(), write_batch)


def _explode_counts(counts_df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, exploding in blocks to bound array size."""
    blocks_df = counts_df.selectExpr(
        "*", f"explode(sequence(1L, copies, {_EXPLODE_BLOCK_SIZE})) AS first"
    )
    return blocks_df.selectExpr(
        "*",
        f"explode(sequence(first, least(copies, first + {_EXPLODE_BLOCK_SIZE - 1})))",
    )
