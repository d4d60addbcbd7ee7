"""Crash-safe partition overwrites for tables that hold the only copy of their data.

Spark overwrites a partition with a delete followed by a rename, so a crash in between loses data.
New rows are therefore staged in the scratch directory first, and a journal in the table directory
records their location and the files they replace. The next run recovers from that journal.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from datetime import date

from pyspark.sql import DataFrame

from tidegauge.scratch import Snapshot
from tidegauge.sources.notes import MetadataFile
from tidegauge.sources.tables import NULL_PARTITION, Table

Day = date | None


def overwrite_day_partitions(
    table: Table,
    days: Collection[Day],
    staged: Snapshot,
    layout_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Overwrite the given day partitions with the ``staged`` rows after applying ``layout_fn``.

    The snapshot is deleted once the overwrite succeeds.
    """
    journal = MetadataFile(table.spark, table.path, "rewrite")
    journal.write({"staged": staged.folder, "replaces": sorted(table.files(days))})
    table.replace_partitions(layout_fn(staged.rows), days)
    journal.write(None)
    staged.discard()


def recover_interrupted_overwrite(table: Table) -> None:
    """Recover the partitions that an interrupted ``overwrite_day_partitions`` began to replace.

    Partitions that still have all their original files are left unchanged. Rows appended since
    the interruption are preserved.
    """
    journal = MetadataFile(table.spark, table.path, "rewrite")
    pending_overwrite = journal.read()
    if pending_overwrite is None:
        return
    old_files = set(pending_overwrite["replaces"])
    affected_days = set(
        map(
            _parse_partition_date,
            old_files - table.files(set(map(_parse_partition_date, old_files))),
        )
    )
    if not affected_days:
        journal.write(None)
        return
    staged_df = table.spark.read.schema(table.schema).parquet(
        pending_overwrite["staged"]
    )
    new_rows_df = table.read_files(table.files(affected_days) - old_files)
    overwrite_day_partitions(
        table,
        affected_days,
        Snapshot(staged_df.union(new_rows_df.exceptAll(staged_df))),
    )


def _parse_partition_date(file: str) -> Day:
    partition_value = file.partition("/")[0].partition("=")[2]
    return (
        None
        if partition_value == NULL_PARTITION
        else date.fromisoformat(partition_value)
    )
