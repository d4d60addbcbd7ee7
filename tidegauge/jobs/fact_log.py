"""Jobs that load, repair and migrate the fact log."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.functions.parsing import parse_date
from tidegauge.operators.fact_log import (
    LOG_PROBLEMS,
    to_log_rows,
    facts_from_log,
    with_log_problem,
)
from tidegauge.operators.facts import user_daily
from tidegauge.schemas import DATE, STRING, USER_DAILY_LOG, extend
from tidegauge.sources.events import Events
from tidegauge.sources.notes import MetadataFile
from tidegauge.sources.tables import Table, get_or_create_fact_table


class FactLog:
    """The fact log table, created if it does not exist.

    It is partitioned by the parsed date and keeps the raw date string as a regular column, so a
    single day can be overwritten and malformed dates are preserved exactly as received.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = extend(USER_DAILY_LOG, day=DATE)
        self.table = Table(spark, path, schema, ["day"]).create_if_absent()

    def read(self) -> DataFrame:
        """Return all rows in the log's declared schema."""
        return self.table.read().drop("day")

    def append_rows(self, df: DataFrame) -> None:
        """Append rows that already match the log schema, such as rows from another copy."""
        self.table.append(_with_day(df))

    def append_days(self, events: Events, days: Collection[date]) -> None:
        """Append the fact rows for ``days``, keeping any existing rows for those days."""
        self.append_rows(_build_log_rows(events, days))

    def reload_days(self, events: Events, days: Collection[date]) -> None:
        """Overwrite the partitions for ``days`` with recomputed fact rows."""
        self.table.replace_partitions(_with_day(_build_log_rows(events, days)), days)


def _build_log_rows(events: Events, days: Collection[date]) -> DataFrame:
    return to_log_rows(user_daily(events.on_days(days)))


def _with_day(df: DataFrame) -> DataFrame:
    return df.withColumn("day", parse_date(F.col("event_date")))


def migrate_fact_log(log: DataFrame, facts_path: str, quarantine_path: str) -> Table:
    """Migrate valid log rows to a typed fact table and quarantine the rest by ``problem``.

    A rerun replaces all output of the previous migration. Days loaded by other jobs are preserved.
    """
    spark = log.sparkSession
    quarantine = Table(
        spark, quarantine_path, extend(USER_DAILY_LOG, problem=STRING), ["problem"]
    )
    quarantine.replace_partitions(with_log_problem(log), LOG_PROBLEMS)
    facts = get_or_create_fact_table(spark, facts_path)
    manifest = MetadataFile(spark, facts_path, "migrated_days")
    days = facts.overwrite_partitions(facts_from_log(log))
    if stale_days := set(map(date.fromisoformat, manifest.read() or [])).difference(
        days
    ):
        facts.replace_partitions(facts.read_partitions([]), stale_days)
    manifest.write([day.isoformat() for day in days])
    return facts
