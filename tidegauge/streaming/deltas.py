"""Date-partitioned tables that apply each micro-batch's deltas exactly once."""

from __future__ import annotations

import math
from collections.abc import Callable, Collection
from datetime import date
from itertools import chain, count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidegauge.schemas import INT, extend
from tidegauge.sources.files import make_folder
from tidegauge.sources.notes import MetadataFile
from tidegauge.sources.tables import Table

Transform = Callable[[DataFrame], DataFrame]


class DeltaTable:
    """A Parquet table partitioned by ``event_date`` and ``slot``, with a manifest of active slots.

    Each batch is written to a free slot and compacted with the day's newest slots, as long as each
    holds no more batches than have been merged so far. A day with ``n`` batches therefore uses at
    most ``log2(n) + 1`` slots, and a row is rewritten at most that many times. A batch retried
    after a failure starts from the same manifest version, so writes are idempotent.

    ``merge`` compacts rows from multiple batches. ``finalize`` transforms them on read and defaults
    to ``merge``. The table is created if it does not exist. Free slots still contain stale rows, so
    always query the table through ``read``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        merge: Transform = lambda df: df,
        finalize: Transform | None = None,
    ) -> None:
        make_folder(spark, path)
        self.path, self.schema = path, schema
        self._slots = Table(
            spark, path, extend(schema, slot=INT), ["event_date", "slot"]
        )
        self._in_use = MetadataFile(spark, path, "slots")
        self._merge = merge
        self._present = finalize or merge

    def read(
        self, days: Collection[date] | None = None, before: float = math.inf
    ) -> DataFrame:
        """Read the given days (default: all), optionally as of just before batch ID ``before``."""
        manifest = self._in_use.read(before) or {}
        selected_days = (
            manifest.keys() if days is None else manifest.keys() & map(str, days)
        )
        return self._present(
            self._rows(
                [(day, slot) for day in selected_days for slot, _ in manifest[day]]
            )
        )

    def add(self, df: DataFrame, days: Collection[date], batch_id: int) -> None:
        """Add a micro-batch to the table. Every row's ``event_date`` must be in ``days``."""
        manifest = self._in_use.read(batch_id) or {}
        slots_to_compact = []
        target_slots = {}
        manifest_updates = {}
        for day in days:
            slots, batch_count = list(manifest.get(str(day), [])), 1
            target_slots[day] = next(
                candidate for candidate in count() if candidate not in dict(slots)
            )
            while slots and slots[-1][1] <= batch_count:
                slot, slot_batch_count = slots.pop()
                slots_to_compact.append((str(day), slot))
                batch_count += slot_batch_count
            manifest_updates[day] = [*slots, (target_slots[day], batch_count)]

        if slots_to_compact:
            df = self._merge(df.unionByName(self._rows(slots_to_compact)))
        slot = F.create_map(*map(F.lit, chain(*target_slots.items())))[
            F.col("event_date")
        ]
        written_days = self._slots.overwrite_partitions(df.withColumn("slot", slot))
        self._in_use.write(
            manifest | {str(day): manifest_updates[day] for day in written_days},
            batch_id,
        )

    def _rows(self, slots: Collection[tuple[str, int]]) -> DataFrame:
        paths = [f"event_date={day}/slot={slot}" for day, slot in slots]
        return self._slots.read_files(paths).drop("slot")
