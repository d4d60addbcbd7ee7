"""Run streaming jobs indefinitely or until all available data is processed.

A job is a generator of sinks. A downstream sink may read an upstream sink's table, so each is
started before the generator advances. A sink named ``x`` writes to ``<output>/x`` and checkpoints
to ``<output>/checkpoints/x``. Rerunning a job with the same output directory resumes it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import ExitStack
from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tidegauge.functions.clock import format_duration
from tidegauge.session import setting
from tidegauge.sources.tables import Table
from tidegauge.streaming.deltas import DeltaTable


def checkpoint_path(table_path: str) -> str:
    """Return the checkpoint location of the query that writes to ``table_path``."""
    output, _, name = table_path.rpartition("/")
    return f"{output}/checkpoints/{name}"


@dataclass(frozen=True)
class Sink:
    """A streaming DataFrame and its target table.

    Attributes:
        rows: The streaming DataFrame.
        table: The target table.
        write_batch: The ``foreachBatch`` function, which may be called more than once per batch.
            If omitted, Spark's file sink appends each row exactly once.
        mode: The stream's output mode.
        settings: SQL settings that apply to this query only.
    """

    rows: DataFrame
    table: Table | DeltaTable
    write_batch: Callable[[DataFrame, int], None] | None = None
    mode: str = "append"
    settings: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def appending(cls, df: DataFrame, path: str, **options: Mapping[str, str]) -> Sink:
        """Create a sink that appends ``df`` to a table with the same schema."""
        return cls(df, Table(df.sparkSession, path, df.schema), **options)

    @property
    def name(self) -> str:
        return self.table.path.rpartition("/")[2]

    def start(self, **trigger: bool | str) -> StreamingQuery:
        """Start the query with the given ``DataStreamWriter.trigger`` arguments."""
        writer = self.rows.writeStream.outputMode(self.mode).trigger(**trigger)
        writer = writer.option("checkpointLocation", checkpoint_path(self.table.path))
        if self.write_batch is None:
            writer = writer.format("parquet").option("path", self.table.path)
        else:
            writer = writer.foreachBatch(self.write_batch)
        # A query copies the session configuration when it starts.
        with ExitStack() as stack:
            for key, value in self.settings.items():
                stack.enter_context(setting(self.rows.sparkSession, key, value))
            return writer.start()


Job = Iterator[Sink]


def start(
    job: Iterable[Sink], every: timedelta = timedelta(minutes=1)
) -> list[StreamingQuery]:
    """Start all of a job's queries and leave them running."""
    return [sink.start(processingTime=format_duration(every)) for sink in job]


def run_available_now(job: Iterable[Sink]) -> dict[str, Table | DeltaTable]:
    """Run a job's queries sequentially on the available data and return their tables by name."""
    tables = {}
    for sink in job:
        query = sink.start(availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        tables[sink.name] = sink.table
    return tables
