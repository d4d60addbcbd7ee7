"""Track an algorithm's snapshots and shuffles per thread, so other tests can run concurrently."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from tidegauge.scratch import Snapshot

_patch_lock = threading.Lock()


@contextmanager
def snapshots_of_this_thread() -> Iterator[tuple[list[int], list[Snapshot]]]:
    """Track this thread's snapshots, yielding their row counts and those not yet discarded."""
    row_counts = []
    live_snapshots = []
    thread_id = threading.get_ident()
    original_init = Snapshot.__init__
    original_discard = Snapshot.discard

    def tracking_init(snapshot, *args, **kwargs):
        original_init(snapshot, *args, **kwargs)
        if threading.get_ident() == thread_id:
            row_counts.append(snapshot.rows.count())
            live_snapshots.append(snapshot)

    def tracking_discard(snapshot):
        original_discard(snapshot)
        if snapshot in live_snapshots:
            live_snapshots.remove(snapshot)

    with _patch_lock, patch.multiple(
        Snapshot, __init__=tracking_init, discard=tracking_discard
    ):
        yield row_counts, live_snapshots


def make_no_broadcast_session(spark: SparkSession) -> SparkSession:
    """Create a session without AQE or auto-broadcast, so small tables are planned as large ones."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return session


@contextmanager
def shuffles_of_this_thread() -> Iterator[list[int]]:
    """Record the row count of each shuffle upstream of a snapshot created by this thread.

    Use with a session from ``make_no_broadcast_session``.
    """
    row_counts, thread_id, original_init = [], threading.get_ident(), None

    def tracking_init(snapshot, df, **kwargs):
        if threading.get_ident() == thread_id:
            df.collect()
            row_counts.extend(
                _iter_shuffle_row_counts(df._jdf.queryExecution().executedPlan())
            )
        original_init(snapshot, df, **kwargs)

    with _patch_lock:
        original_init = Snapshot.__init__
        with patch.object(Snapshot, "__init__", tracking_init):
            yield row_counts


def _iter_shuffle_row_counts(plan: JavaObject) -> Iterator[int]:
    if plan.nodeName() == "Exchange":
        yield plan.metrics().apply("shuffleRecordsWritten").value()
    children = plan.children()
    for index in range(children.size()):
        yield from _iter_shuffle_row_counts(children.apply(index))
