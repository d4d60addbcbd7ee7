"""The feed and message event tables used as input by every job."""

from __future__ import annotations

from collections.abc import Callable, Collection
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidegauge.functions.clock import DAY, timestamp_lit, to_instant
from tidegauge.schemas import (
    FEED,
    FEED_ACTIONS,
    LIKE,
    MESSAGE,
    MESSAGE_ACTIONS,
    TIME,
    VIEW,
    validate_columns,
    build_schema,
)
from tidegauge.sources.files import read_parquet_schema
from tidegauge.sources.layouts import ZONED_TIME, expected_schema, normalize_events


class Events:
    """Feed actions and messages, as batch or streaming DataFrames.

    Both include ``event_date``, the date of ``time``. In date-partitioned tables it is the
    partition column, so the filters below prune partitions. Otherwise it is derived from ``time``.
    """

    def __init__(self, feed: DataFrame, messages: DataFrame) -> None:
        self.feed = with_event_date(feed)
        self.messages = with_event_date(messages)

    @property
    def spark(self) -> SparkSession:
        return self.feed.sparkSession

    def transform(self, transform_fn: Callable[[DataFrame], DataFrame]) -> Events:
        """Apply the same transformation to both tables."""
        return Events(transform_fn(self.feed), transform_fn(self.messages))

    def where(self, condition: Column) -> Events:
        """Filter both tables by a condition on their shared columns."""
        return self.transform(lambda rows: rows.where(condition))

    def with_arrivals(self) -> Events:
        """Return ``self``, or raise a ``SchemaError`` if ``arrived_at`` is missing or mistyped."""
        for source, rows in ((FEED, self.feed), (MESSAGE, self.messages)):
            validate_columns(
                rows.schema, build_schema(arrived_at=TIME), f"the {source} table"
            )
        return self

    def timed(self) -> Events:
        """Return events with a non-null ``time``."""
        return self.where(F.col("time").isNotNull())

    def identified(self) -> Events:
        """Return events with a non-null ``time`` and ``user_id``."""
        return self.transform(identified)

    def before(self, end: date | datetime) -> Events:
        """Return events that occurred before ``end``."""
        end_ts = timestamp_lit(end)
        events = self._pushed_down(lambda zoned_time: zoned_time < to_instant(end_ts))
        return events.where((F.col("time") < end_ts) & (F.col("event_date") < end_ts))

    def since(self, start: date | datetime) -> Events:
        """Return events that occurred at or after ``start``."""
        start_ts = timestamp_lit(start)
        events = self._pushed_down(
            lambda zoned_time: zoned_time >= to_instant(start_ts)
        )
        return events.where(
            (F.col("time") >= start_ts) & (F.col("event_date") >= F.to_date(start_ts))
        )

    def between(self, start: date | datetime, end: date | datetime) -> Events:
        """Return events from ``start`` (inclusive) to ``end`` (exclusive)."""
        return self.since(start).before(end)

    def on_days(self, days: Collection[date]) -> Events:
        """Return events that occurred on the given days."""
        # Without date partitioning, only the range predicate on ``time`` can be pushed down.
        in_range = self.between(min(days), max(days) + DAY) if days else self
        return in_range.where(F.col("event_date").isin(list(days)))

    def _pushed_down(self, predicate: Callable[[Column], Column]) -> Events:
        """Filter on the original zoned timestamp, if present, to enable predicate pushdown."""
        return self.transform(
            lambda rows: (
                rows.where(predicate(rows[ZONED_TIME]))
                if ZONED_TIME in rows.columns
                else rows
            )
        )

    def only(self, source: str) -> Events:
        """Return events from one source without scanning the other table."""
        is_feed = F.lit(source == FEED)
        is_message = F.lit(source == MESSAGE)
        return Events(self.feed.where(is_feed), self.messages.where(is_message))

    def combined(self) -> DataFrame:
        """Union both tables, adding a ``source`` column to distinguish them.

        ``action`` is null for messages and ``receiver_id`` is null for feed rows.
        """
        feed = self.feed.withColumn("source", F.lit(FEED))
        messages = self.messages.withColumn("source", F.lit(MESSAGE))
        return feed.unionByName(messages, allowMissingColumns=True)

    def sql(self, query: str, **parameters: object) -> DataFrame:
        """Run a Spark SQL query with ``{feed}`` and ``{messages}`` as table placeholders.

        Each keyword argument is bound to the matching ``:name`` parameter marker.
        """
        tables = {"feed": self.feed, "messages": self.messages}
        referenced_tables = {
            name: rows for name, rows in tables.items() if f"{{{name}}}" in query
        }
        return self.spark.sql(query, parameters, **referenced_tables)


def with_event_date(rows: DataFrame) -> DataFrame:
    """Add ``event_date`` unless the table already has it."""
    if "event_date" in rows.columns:
        return rows
    return rows.withColumn("event_date", F.to_date("time"))


def identified(rows: DataFrame) -> DataFrame:
    """Return rows with a non-null ``time`` and ``user_id``."""
    return rows.where("time IS NOT NULL AND user_id IS NOT NULL")


def filter_valid_feed_actions(feed: DataFrame) -> DataFrame:
    """Return views and likes with a non-null ``time`` and ``user_id``."""
    return identified(feed).where(F.col("action").isin(VIEW, LIKE))


def filter_user_to_user_messages(messages: DataFrame) -> DataFrame:
    """Return messages whose sender and receiver are non-null and different."""
    return messages.where("user_id <> receiver_id")


def read_events(spark: SparkSession, feed_path: str, messages_path: str) -> Events:
    """Read both event tables from unpartitioned or date-partitioned Parquet.

    See ``layouts`` for legacy schemas. A missing or mistyped column raises a ``SchemaError``.
    """

    def read_event_table(path: str, declared_schema: StructType) -> DataFrame:
        actual_schema = read_parquet_schema(spark, path) or declared_schema
        read_schema = expected_schema(actual_schema, declared_schema)
        validate_columns(actual_schema, read_schema, path)
        return normalize_events(spark.read.schema(read_schema).parquet(path))

    return Events(
        read_event_table(feed_path, FEED_ACTIONS),
        read_event_table(messages_path, MESSAGE_ACTIONS),
    )
