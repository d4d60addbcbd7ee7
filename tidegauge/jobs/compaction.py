"""Compaction of the small files left in date-partitioned tables by appends and late data."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import replace
from datetime import date, datetime
from itertools import accumulate, batched, chain

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tidegauge.functions.clock import yesterday
from tidegauge.schemas import SchemaError
from tidegauge.scratch import Snapshot
from tidegauge.sources.rewriting import (
    recover_interrupted_overwrite,
    overwrite_day_partitions,
)
from tidegauge.sources.tables import Table

ROWS_PER_FILE = 1_000_000
DAYS_PER_STEP = 31


class CompactionError(RuntimeError):
    """Raised when staged partitions do not match the table. The originals are left unchanged."""


def compact_closed_partitions(
    as_of: datetime,
    table: Table,
    rows_per_file: int = ROWS_PER_FILE,
    days_per_step: int = DAYS_PER_STEP,
) -> list[date]:
    """Compact each closed date partition to at most ``ceil(n_rows / rows_per_file)`` files.

    Returns the dates that were rewritten. Skips partitions still open at ``as_of``, rows with a
    null date, and partitions that are already compact. Original files are deleted only after a
    staged copy has been verified against them. An interrupted run is completed by the next one.
    """
    if rows_per_file < 1:
        raise ValueError("rows_per_file must be at least 1")
    if list(table.partition_by) != ["event_date"]:
        raise SchemaError(f"{table.path} is not stored by event_date alone")
    recover_interrupted_overwrite(table)
    to_compact = (
        count_partition_files(table)
        .where(F.col("event_date") <= yesterday(as_of))
        .withColumn("wanted", F.ceil(F.col("n_rows") / rows_per_file))
        .where("n_files > wanted")
    )
    target_file_counts = sorted(to_compact.select("event_date", "wanted").collect())
    for batch in batched(target_file_counts, days_per_step):
        _compact(table, dict(batch))
    return [day for day, _ in target_file_counts]


def count_partition_files(table: Table) -> DataFrame:
    """Return the row count (``n_rows``) and file count (``n_files``) of each ``event_date``."""
    return (
        table.read()
        .select("event_date", "_metadata.file_path")
        .groupBy("event_date")
        .agg(
            F.count("*").alias("n_rows"), F.count_distinct("file_path").alias("n_files")
        )
    )


def _compact(table: Table, target_file_counts: Mapping[date, int]) -> None:
    days = list(target_file_counts)
    staged = Snapshot(table.read_partitions(days))
    if _compute_checksums(staged.rows) != _compute_checksums(
        table.read_partitions(days)
    ):
        staged.discard()
        raise CompactionError(
            f"{table.path} changed between {days[0]} and {days[-1]} meanwhile"
        )

    def lookup_by_date(values: Iterable[int]) -> Column:
        return F.create_map(*map(F.lit, chain(*zip(days, values))))[F.col("event_date")]

    def repartition_for_write(df: DataFrame) -> DataFrame:
        """Repartition to one task per output file."""
        *offsets, n_partitions = accumulate(target_file_counts.values(), initial=0)
        # Hashing the position in the staged copy spreads even duplicate rows, and is deterministic
        # across task retries.
        position_hash = F.xxhash64("_metadata.file_name", "_metadata.row_index")
        partition_id = lookup_by_date(offsets) + F.pmod(
            position_hash, lookup_by_date(target_file_counts.values())
        )
        return df.repartitionById(n_partitions, partition_id.cast("int"))

    overwrite_day_partitions(
        replace(table, rebalance=False), days, staged, repartition_for_write
    )


def _compute_checksums(df: DataFrame) -> set[Row]:
    """Return each date's row count and an order-independent sum of its row hashes."""
    null_flags = (df[name].isNull() for name in df.columns)
    row_hash = F.xxhash64(*df.columns, *null_flags).cast("decimal(38, 0)")
    return set(df.groupBy("event_date").agg(F.count("*"), F.sum(row_hash)).collect())
