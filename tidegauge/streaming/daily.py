"""Incrementally update daily tables from streams, with no limit on event lateness.

With unbounded lateness, streaming state could never be evicted, so each job instead maintains a
table of the keys seen per day. Each micro-batch looks up its keys there, which makes even distinct
counts additive, and writes its deltas. Earlier batches are never recomputed. Stored keys pass
through a Bloom filter before the join, so the number shuffled is close to the batch's key count.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.functions.numbers import sum_columns
from tidegauge.operators.facts import (
    FACT_DELTA_SCHEMA,
    contact_tallies,
    compute_fact_deltas,
    facts_from_deltas,
    sum_deltas,
)
from tidegauge.operators.kpis import REPORT_CR_PLACES, to_kpis
from tidegauge.operators.skew import build_bloom_filter, apply_bloom_filter
from tidegauge.operators.traffic import compute_traffic_totals, count_user_events
from tidegauge.schemas import DAILY_KPIS, FACT_KEY
from tidegauge.scratch import Snapshot, scratch_scope, stored
from tidegauge.sources.events import Events
from tidegauge.sources.tables import Table
from tidegauge.streaming.deltas import DeltaTable, Transform
from tidegauge.streaming.runner import Job, Sink

_DAY_KEY = ["event_date"]


def open_streaming_fact_table(spark: SparkSession, output: str) -> DeltaTable:
    """Open the fact table of ``user_daily_job``. Its ``read`` returns one row per user and day."""
    return DeltaTable(
        spark, f"{output}/user_daily", FACT_DELTA_SCHEMA, sum_deltas, facts_from_deltas
    )


def user_daily_job(events: Events, output: str) -> Job:
    """Maintain the ``user_daily`` fact table, upserting each micro-batch by user and day."""
    events_df = events.timed().combined()
    fact_table = open_streaming_fact_table(events.spark, output)

    def write_facts(counts_df: DataFrame, days: Sequence[date], batch_id: int) -> None:
        fact_table.add(compute_fact_deltas(counts_df), days, batch_id)

    key_cols = [*FACT_KEY, "receiver_id"]
    yield Sink(
        events_df,
        fact_table,
        _writer(
            events_df,
            contact_tallies,
            key_cols,
            f"{fact_table.path}_pairs",
            write_facts,
        ),
    )


def daily_kpis_job(events: Events, output: str) -> Job:
    """Maintain ``daily_kpis``, upserting one row for each date in a micro-batch."""
    events_df = events.timed().combined()
    kpi_table = Table(
        events.spark, f"{output}/daily_kpis", DAILY_KPIS, ["date"]
    ).create_if_absent()

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        return count_user_events(batch_df, [*_DAY_KEY, "source"])

    def sum_by_day(deltas_df: DataFrame) -> DataFrame:
        return deltas_df.groupBy(*_DAY_KEY).agg(
            *sum_columns(*deltas_df.drop(*_DAY_KEY).columns)
        )

    schema = compute_traffic_totals(aggregate_batch(events_df), _DAY_KEY).schema
    totals_table = DeltaTable(
        events.spark, f"{kpi_table.path}_totals", schema, sum_by_day
    )

    def write_kpis(counts_df: DataFrame, days: Sequence[date], batch_id: int) -> None:
        totals_table.add(
            compute_traffic_totals(counts_df, _DAY_KEY, is_counted="is_new"),
            days,
            batch_id,
        )
        kpi_table.overwrite_partitions(
            to_kpis(totals_table.read(days), cr_places=REPORT_CR_PLACES)
        )

    key_cols = [*FACT_KEY, "source"]
    yield Sink(
        events_df,
        kpi_table,
        _writer(
            events_df, aggregate_batch, key_cols, f"{kpi_table.path}_users", write_kpis
        ),
    )


def _writer(
    events_df: DataFrame,
    aggregate_batch: Transform,
    key_cols: list[str],
    seen_keys_path: str,
    write_results: Callable[[DataFrame, Sequence[date], int], None],
) -> Callable[[DataFrame, int], None]:
    """Build a ``foreachBatch`` function that passes each batch's counts to ``write_results``.

    An added ``is_new`` column flags keys that no earlier batch contained.
    """
    seen_keys_table = DeltaTable(
        events_df.sparkSession, seen_keys_path, events_df.select(*key_cols).schema
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        snapshot = Snapshot(aggregate_batch(batch_df), days=F.collect_set("event_date"))
        if days := snapshot.stats["days"]:
            seen_df = apply_bloom_filter(
                seen_keys_table.read(days, batch_id),
                build_bloom_filter(snapshot.rows.select(*key_cols)),
                key_cols,
            )
            joined_df = snapshot.rows.join(
                seen_df.withColumn("is_new", F.lit(False)), key_cols, "left"
            )
            with scratch_scope():
                flagged_df = stored(joined_df.fillna(True, "is_new"))
                seen_keys_table.add(
                    flagged_df.where("is_new").select(*key_cols).dropna(),
                    days,
                    batch_id,
                )
                write_results(flagged_df, days, batch_id)
        snapshot.discard()

    return write_batch
