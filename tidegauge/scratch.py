"""Intermediate results, kept as Parquet in the shared folder named by ``spark.checkpoint.dir``.

A written table outlives any executor, cuts the lineage of an iterative job and tells the optimizer
its true size, so that only what is really small gets broadcast.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tidegauge.session import setting
from tidegauge.sources.files import get_filesystem_and_path

SCRATCH_DIR_CONF = "spark.checkpoint.dir"

# Spark includes the codegen stage ID in generated class names. Disabling this lets the repeated
# steps of an iterative query share one class, which is compiled and warmed up only once.
_CODEGEN_CLASS_ID_CONF = "spark.sql.codegen.useIdInClassName"

_scope: ContextVar[list[Snapshot]] = ContextVar("scratch_scope")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared scratch directory."""
    return f"{_get_scratch_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def _get_scratch_root(spark: SparkSession) -> str:
    configured_dir = spark.conf.get(SCRATCH_DIR_CONF, None)
    if configured_dir:
        return configured_dir
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SCRATCH_DIR_CONF} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidegauge-"))
    return sc.getCheckpointDir()


class Snapshot:
    """A DataFrame materialized in its own scratch directory.

    ``rows`` reads the data back. Each keyword argument is an aggregate metric observed during the
    write, without an extra pass over the data. The metric values are stored in ``stats``.
    """

    def __init__(self, df: DataFrame, **metrics: Column) -> None:
        self._spark = df.sparkSession
        self.folder = new_scratch_path(self._spark, "snapshot")
        observation = Observation()
        if metrics:
            metric_exprs = (metric.alias(name) for name, metric in metrics.items())
            df = df.observe(observation, *metric_exprs)
        with setting(self._spark, _CODEGEN_CLASS_ID_CONF, "false"):
            df.write.parquet(self.folder)
        self.stats: dict[str, Any] = observation.get if metrics else {}
        self.rows = self._spark.read.schema(df.schema).parquet(self.folder)

    def append(self, df: DataFrame) -> None:
        """Append rows with the same schema as new files, without updating ``stats``."""
        df.write.mode("append").parquet(self.folder)
        self.rows = self._spark.read.schema(self.rows.schema).parquet(self.folder)

    def discard(self) -> None:
        """Delete the snapshot directory. ``rows`` must not be read afterwards."""
        fs, hadoop_path = get_filesystem_and_path(self._spark, self.folder)
        fs.delete(hadoop_path, True)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete all snapshots that ``stored`` and ``iterate`` created within the block."""
    snapshots: list[Snapshot] = []
    token = _scope.set(snapshots)
    try:
        yield
    finally:
        _scope.reset(token)
        for snapshot in snapshots:
            snapshot.discard()


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df``. The result is valid until the enclosing ``scratch_scope``, if any, exits."""
    return materialize_with_cleanup(lambda: df)


def materialize_with_cleanup(build_fn: Callable[[], DataFrame]) -> DataFrame:
    """Materialize ``build_fn()`` like ``stored``, then delete its intermediate snapshots."""
    with scratch_scope():
        snapshot = Snapshot(build_fn())
    _scope.get([]).append(snapshot)
    return snapshot.rows


def iterate(
    initial_df: DataFrame, step_fn: Callable[[DataFrame], DataFrame], **metrics: Column
) -> Iterator[Snapshot]:
    """Apply ``step_fn`` indefinitely, yielding a snapshot of each iteration.

    Only the latest snapshot is retained, so storage does not grow with the number of iterations.
    """
    snapshots = _scope.get([])
    current = Snapshot(step_fn(initial_df), **metrics)
    while True:
        snapshots.append(current)
        yield current
        previous = current
        current = Snapshot(step_fn(current.rows), **metrics)
        previous.discard()
        snapshots.remove(previous)
