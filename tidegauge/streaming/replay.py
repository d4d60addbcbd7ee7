"""Replay historical events through a streaming job to backtest it before deployment.

Stored rows are copied unchanged into ``deliveries`` batches, split by arrival time. For each batch
the job starts, processes the available data and stops, so a replay also exercises checkpoint
recovery.

Each batch runs as a single micro-batch, during which the watermark does not advance, so all its
rows may be in state at once. The number of tasks and state stores therefore scales with row count.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegauge.functions.clock import timestamp_lit
from tidegauge.operators.skew import get_rows_per_task, sized_tasks
from tidegauge.scratch import new_scratch_path
from tidegauge.sources.events import Events
from tidegauge.sources.tables import Table
from tidegauge.streaming.runner import Job, Sink, run_available_now
from tidegauge.streaming.sources import read_stream

DEFAULT_NUM_BATCHES = 2


def replay(
    job: Callable[..., Job], *dfs: DataFrame, deliveries: int = DEFAULT_NUM_BATCHES
) -> dict[str, Table]:
    """Stream each DataFrame into ``job(*streams, output)`` and return the output tables by name."""
    spark = dfs[0].sparkSession
    replay_dir = new_scratch_path(spark, "replay")
    dfs_by_path = {
        f"{replay_dir}/inbox/{i}": df.drop("event_date") for i, df in enumerate(dfs)
    }
    boundaries = _compute_batch_boundaries(dfs, deliveries)
    boundary_flags = (
        (F.col("arrived_at") >= timestamp_lit(boundary)).cast("int")
        for boundary in boundaries
    )
    batch_index = sum(boundary_flags, start=F.lit(0))
    with sized_tasks(spark, max(df.count() for df in dfs)) as num_tasks:
        for path, input_df in dfs_by_path.items():
            writer = input_df.withColumn("delivery", batch_index).write.partitionBy(
                "delivery"
            )
            writer.option("maxRecordsPerFile", get_rows_per_task(spark)).parquet(path)

        for batch_count in range(1, len(boundaries) + 2):
            partition_glob = "delivery={" + ",".join(map(str, range(batch_count))) + "}"
            streams = [
                read_stream(spark, f"{path}/{partition_glob}", dfs_by_path[path].schema)
                for path in dfs_by_path
            ]
            results = run_available_now(
                _with_replay_settings(sink, num_tasks)
                for sink in job(*streams, f"{replay_dir}/output")
            )
    return results


def replay_events(
    job: Callable[[Events, str], Job],
    events: Events,
    deliveries: int = DEFAULT_NUM_BATCHES,
) -> dict[str, Table]:
    """Run ``replay`` for a job that takes both streams as ``Events``."""
    return replay(
        lambda feed, messages, output: job(Events(feed, messages), output),
        events.feed,
        events.messages,
        deliveries=deliveries,
    )


def _with_replay_settings(sink: Sink, num_tasks: int) -> Sink:
    """Return a copy of ``sink`` configured for temporary replay checkpoints.

    Disables checksum files and uses one state store per core instead of Spark's default of 200,
    unless the session sets a partition count or ``num_tasks`` is higher. State stores are unloaded
    on commit, so an executor never holds its entire share of a batch in memory.
    """
    spark = sink.rows.sparkSession
    partitions_conf = "spark.sql.shuffle.partitions"
    num_state_stores = int(
        spark.conf.get(partitions_conf, None) or spark.sparkContext.defaultParallelism
    )
    settings = {
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        "spark.sql.streaming.stateStore.unloadOnCommit": "true",
        partitions_conf: str(max(num_state_stores, num_tasks)),
    }
    return replace(sink, settings={**settings, **sink.settings})


def _compute_batch_boundaries(
    dfs: Sequence[DataFrame], deliveries: int
) -> list[datetime]:
    """Return evenly spaced arrival times that split the input into ``deliveries`` batches."""
    if deliveries < 2:
        return []
    arrivals_df = reduce(
        lambda a, b: a.union(b), (df.select("arrived_at") for df in dfs)
    )
    min_ts, max_ts = arrivals_df.agg(F.min("arrived_at"), F.max("arrived_at")).first()
    if min_ts is None:
        return []
    return [min_ts + (max_ts - min_ts) * i / deliveries for i in range(1, deliveries)]
