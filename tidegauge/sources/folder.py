"""Readers for a data directory with one ``<table>.parquet`` file or subdirectory per table.

These readers apply the declared schemas without validation, so building a query triggers no Spark
job. The landing job is responsible for validating untrusted files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidegauge import schemas
from tidegauge.sources.events import Events, with_event_date
from tidegauge.sources.files import read_parquet

TABLE_SCHEMAS = {
    "feed_actions": schemas.FEED_ACTIONS,
    "message_actions": schemas.MESSAGE_ACTIONS,
    "event_exports": schemas.EVENT_EXPORTS,
    "user_daily_log": schemas.USER_DAILY_LOG,
    "alert_rules": schemas.ALERT_RULES,
    "incident_labels": schemas.INCIDENT_LABELS,
    "monitor_polls": schemas.MONITOR_POLLS,
    "clock_ticks": schemas.CLOCK_TICKS,
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in ``data_dir``."""
    return f"{data_dir}/{table_name}.parquet"


def load_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Load a table using its schema from ``TABLE_SCHEMAS``."""
    return read_parquet(
        spark,
        table_path(data_dir, table_name),
        TABLE_SCHEMAS[table_name],
        validate=False,
    )


def load_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load feed actions (views and likes) with an ``event_date`` column."""
    return with_event_date(load_table(spark, data_dir, "feed_actions"))


def load_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load messages with an ``event_date`` column."""
    return with_event_date(load_table(spark, data_dir, "message_actions"))


def load_events(spark: SparkSession, data_dir: str) -> Events:
    """Load both event tables."""
    return Events(load_feed(spark, data_dir), load_messages(spark, data_dir))
