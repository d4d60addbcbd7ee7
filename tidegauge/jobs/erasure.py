"""Erasure of inactive users from the event tables and the fact log."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import replace
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegauge.functions.numbers import count_if
from tidegauge.functions.parsing import parse_integer
from tidegauge.operators.skew import (
    Lookup,
    get_rows_per_task,
    salted_join,
    build_bloom_filter,
    sized_tasks,
    split_by_bloom_filter,
)
from tidegauge.schemas import FEED, MESSAGE
from tidegauge.scratch import Snapshot, stored
from tidegauge.sources.events import Events
from tidegauge.sources.rewriting import (
    recover_interrupted_overwrite,
    overwrite_day_partitions,
)
from tidegauge.sources.tables import Table

LOG = "log"
_ROW_OUTCOMES = ("deleted", "cleared", "unchanged")


class ErasureError(RuntimeError):
    """Raised when an inactive id remains after erasure, for example due to a concurrent write."""


def erase_inactive_users(
    cutoff: date, feed: Table, messages: Table, log: Table
) -> DataFrame:
    """Erase every user who has neither used the feed nor sent a message since ``cutoff``.

    An inactive user's events and log rows are deleted. Messages that others sent them are kept with
    the receiver set to null. Null and unparseable ids are ignored. The tables are partitioned by
    date and only affected partitions are rewritten, so a rerun writes nothing. An interrupted run
    is completed by the next one, which reports only the remaining work.

    Returns the number of deleted, cleared and unchanged rows and the distinct ``users_erased`` for
    each ``source`` and ``day``.
    """
    tables = {FEED: feed, MESSAGE: messages, LOG: log}
    for table in tables.values():
        recover_interrupted_overwrite(table)
    # Erasure never deletes an active user's rows, so the active set is stable across reruns.
    recent_events = (
        Events(feed.read(), messages.read()).since(cutoff).identified().combined()
    )
    with sized_tasks(
        feed.spark, max(table.read().count() for table in tables.values())
    ):
        active_ids = Snapshot(recent_events.selectExpr("user_id AS _id").distinct())
        try:
            reports = [
                _erase(source, table, active_ids.rows)
                for source, table in tables.items()
            ]
        finally:
            active_ids.discard()
    return reduce(lambda a, b: a.union(b), reports)


class _InactiveIds:
    """A materialized lookup of one table's inactive ids, used to classify its rows."""

    def __init__(self, source: str, table: Table, active_ids: DataFrame) -> None:
        ids = Snapshot(_summarize_ids(source, table.read(), active_ids))
        rows_per_task = get_rows_per_task(table.spark)
        try:
            hot_key_counts = ids.rows.where(F.col("n_rows") > rows_per_task).select(
                F.zeroifnull("_id"), "n_rows"
            )
            self._hot = {
                user_id: math.ceil(n_rows / rows_per_task)
                for user_id, n_rows in hot_key_counts.collect()
            }
            self._idle = Lookup(ids.rows.where("_is_idle").select("_id", "_is_idle"))
        finally:
            ids.discard()
        self._parties = _parties(source)
        self._day = table.partition_by[0]

    def with_fate(self, df: DataFrame) -> DataFrame:
        """Add the numeric ``_user`` and the outcome ``_fate`` (deleted, cleared or unchanged).

        When the lookup is too large to broadcast, only rows that pass a Bloom filter of its ids are
        shuffled. In both cases, input that is clustered by date stays clustered.
        """
        df = df.withColumns({**self._parties, "_fate": F.lit("unchanged")})
        if self._idle.is_small:
            return self._judged(df, {})
        bloom_filter = build_bloom_filter(self._idle.rows.select("_id"))
        candidates, unmatched = split_by_bloom_filter(
            df, bloom_filter, *([id_col] for id_col in self._parties)
        )
        return (
            self._judged(candidates, self._hot)
            .hint("rebalance", self._day)
            .unionByName(unmatched)
        )

    def _judged(self, df: DataFrame, hot_keys: Mapping[int, int]) -> DataFrame:
        for id_col, outcome in zip(self._parties, _ROW_OUTCOMES, strict=False):
            # Join nulls as 0 so they can be salted like any other hot key. Their match is ignored.
            keyed = df.withColumn("_id", F.zeroifnull(id_col))
            joined = salted_join(
                keyed, self._idle.side, "_id", hot_keys, df.columns, "left"
            )
            is_inactive = f"_fate = 'unchanged' AND {id_col} IS NOT NULL AND _is_idle"
            classified = joined.withColumn(
                "_fate", F.expr(f"if({is_inactive}, '{outcome}', _fate)")
            )
            df = classified.drop("_id", "_is_idle")
        return df

    def discard(self) -> None:
        """Delete the materialized ids."""
        self._idle.discard()


def _erase(source: str, table: Table, active_ids: DataFrame) -> DataFrame:
    inactive_ids = _InactiveIds(source, table, active_ids)
    try:
        report = stored(
            inactive_ids.with_fate(table.read())
            .groupBy(F.col(table.partition_by[0]).alias("partition"), "event_date")
            .agg(
                *(
                    count_if(f"_fate = '{outcome}'", f"n_{outcome}")
                    for outcome in _ROW_OUTCOMES
                ),
                F.expr(
                    "count(DISTINCT if(_fate = 'deleted', _user, NULL)) AS users_erased"
                ),
            )
        )
        affected_partitions = (
            report.where("n_deleted + n_cleared > 0").select("partition").distinct()
        )
        if days := [row.partition for row in affected_partitions.collect()]:
            retained_df = inactive_ids.with_fate(table.read_partitions(days)).where(
                "_fate <> 'deleted'"
            )
            if source == MESSAGE:
                receiver = F.expr("if(_fate = 'cleared', NULL, receiver_id)")
                retained_df = retained_df.withColumn("receiver_id", receiver)
            staged = Snapshot(retained_df.select(*table.schema.names))
            overwrite_day_partitions(replace(table, rebalance=False), days, staged)
            if (
                not _summarize_ids(source, table.read(), active_ids)
                .where("_is_idle")
                .isEmpty()
            ):
                raise ErasureError(
                    f"{table.path} still holds idle ids; run the erasure again"
                )
    finally:
        inactive_ids.discard()
    day = F.col("event_date").cast("string").alias("day")
    return report.select(F.lit(source).alias("source"), day, *report.columns[2:])


def _parties(source: str) -> dict[str, Column]:
    """Return the numeric id columns in order: ``_user``, then ``_receiver`` for messages."""
    user_id = F.col("user_id")
    if source == LOG:
        user_id = parse_integer(
            F.regexp_replace(F.trim(user_id), r"\.0\z", ""), signed=False
        )
    id_cols = {"_user": user_id} | (
        {"_receiver": F.col("receiver_id")} if source == MESSAGE else {}
    )
    return {name: id_col.cast("bigint") for name, id_col in id_cols.items()}


def _summarize_ids(source: str, df: DataFrame, active_ids: DataFrame) -> DataFrame:
    """Return each ``_id`` in ``df`` with its count (``n_rows``) and inactive flag (``_is_idle``)."""
    return (
        df.select(F.explode(F.array(*_parties(source).values())).alias("_id"))
        .groupBy("_id")
        .agg(F.count("*").alias("n_rows"))
        .join(active_ids.withColumn("_is_active", F.lit(True)), "_id", "left")
        .selectExpr(
            "_id", "n_rows", "_id IS NOT NULL AND _is_active IS NULL AS _is_idle"
        )
    )
