"""Ingest raw events: validate them, partition them by day and quarantine invalid rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidegauge.operators.quality import STORED, landing_status
from tidegauge.schemas import (
    BIGINT,
    DATE,
    FEED,
    FEED_ACTIONS,
    MESSAGE,
    MESSAGE_ACTIONS,
    STRING,
    extend,
)
from tidegauge.sources.events import Events, read_events
from tidegauge.sources.tables import Table


class EventStore:
    """Event tables partitioned by ``event_date``, so daily jobs can prune partitions.

    Each day is subpartitioned by delivery name. Re-ingesting a delivery overwrites only its own
    rows, and late-arriving events are added to an earlier day without rewriting it.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        def make_event_table(name: str, schema: StructType) -> Table:
            full_schema = extend(schema, event_date=DATE, delivery=STRING)
            # Skip rebalancing: raw files are in arrival order, so each task holds only a few days.
            partition_cols = ["event_date", "delivery"]
            return Table(
                spark,
                f"{base_dir}/{name}",
                full_schema,
                partition_cols,
                rebalance=False,
            )

        self._spark = spark
        self.tables = {
            FEED: make_event_table("feed_actions", FEED_ACTIONS),
            MESSAGE: make_event_table("message_actions", MESSAGE_ACTIONS),
        }
        quarantine_schema = extend(
            FEED_ACTIONS,
            receiver_id=BIGINT,
            source=STRING,
            status=STRING,
            delivery=STRING,
        )
        self.quarantine = Table(
            spark, f"{base_dir}/quarantine", quarantine_schema, ["delivery"]
        )

    def land(self, feed_path: str, messages_path: str, delivery: str) -> None:
        """Write a delivery's valid rows unchanged and quarantine the rest with their ``status``.

        A missing or mistyped column in either table raises a ``SchemaError`` before any write.
        """
        raw_events = read_events(self._spark, feed_path, messages_path).with_arrivals()
        df = raw_events.combined().withColumn("status", landing_status())
        is_valid = F.col("status") == STORED
        self.quarantine.write_partition(df.where(~is_valid), delivery)
        for source, table in self.tables.items():
            table.replace_subpartitions(
                df.where(is_valid & (F.col("source") == source)), delivery
            )

    def events(self) -> Events:
        """Read the stored events for downstream jobs."""
        return Events(self.tables[FEED].read(), self.tables[MESSAGE].read())

    def summary(self) -> DataFrame:
        """Count rows and distinct users by source, day and status."""
        columns = ["source", "event_date", "status", "user_id"]
        valid_df = self.events().combined().withColumn("status", F.lit(STORED))
        quarantined_df = self.quarantine.read().withColumn(
            "event_date", F.to_date("time")
        )
        return (
            valid_df.select(*columns)
            .union(quarantined_df.select(*columns))
            .groupBy("source", "event_date", "status")
            .agg(
                F.count("*").alias("n_rows"),
                F.count_distinct("user_id").alias("n_users"),
            )
        )
