"""Traffic forecasting based on daily and weekly seasonality."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidegauge.functions.clock import DAY, QUARTER_HOUR, timestamp_lit
from tidegauge.functions.numbers import safe_divide
from tidegauge.operators.buckets import (
    COUNT_METRICS,
    bucket_metrics,
    fill_missing_buckets,
    to_metric_series,
)
from tidegauge.scratch import stored
from tidegauge.sources.events import Events

_SLOTS_PER_DAY = DAY // QUARTER_HOUR
_NEIGHBOUR_SLOTS = 2


def generate_quarter_hours(spark: SparkSession, start: date, end: date) -> DataFrame:
    """Generate one ``ts`` row per quarter hour from ``start`` to ``end`` (exclusive)."""
    steps = spark.range((end - start) // QUARTER_HOUR)
    return steps.select(
        (timestamp_lit(start) + F.lit(QUARTER_HOUR) * F.col("id")).alias("ts")
    )


def build_count_series(
    events: Events, start: date, end: date, metrics: Sequence[str] = COUNT_METRICS
) -> DataFrame:
    """Build gap-filled count series from ``start`` to ``end``, plus earlier days that have events.

    The result is materialized because it is small and models read it several times.
    """
    observed = bucket_metrics(events.before(end))
    time_spine = generate_quarter_hours(events.spark, start, end)
    buckets = fill_missing_buckets(observed.join(time_spine, "ts", "full"), metrics)
    return stored(to_metric_series(buckets, metrics=metrics))


def with_expected(series: DataFrame, training_cutoff: date) -> DataFrame:
    """Add an ``expected`` column, fitted only on rows before ``training_cutoff``.

    The expected value is a weekday level times a time-of-day profile. The profile is a median over
    all past days and neighbouring quarter hours, which makes it robust to spikes and outages.
    """
    df = series.withColumns(
        {"weekday": F.weekday("ts"), "slot": _time_of_day_slot(F.col("ts"))}
    )
    history = df.where(F.col("ts") < timestamp_lit(training_cutoff))
    levels = _compute_weekday_levels(history)
    slot_offsets = F.explode(
        F.sequence(F.lit(-_NEIGHBOUR_SLOTS), F.lit(_NEIGHBOUR_SLOTS))
    )
    intraday_profiles = (
        history.join(levels, ["metric", "weekday"])
        .withColumn("offset", slot_offsets)
        .groupBy(
            "metric",
            F.pmod(F.col("slot") + F.col("offset"), _SLOTS_PER_DAY).alias("slot"),
        )
        .agg(F.median(safe_divide("value", "level")).alias("shape"))
    )
    expected = F.zeroifnull("shape") * F.coalesce("level", F.lit(1.0))
    return (
        df.join(levels, ["metric", "weekday"], "left")
        .join(intraday_profiles, ["metric", "slot"], "left")
        .select(*series.columns, expected.alias("expected"))
    )


def _time_of_day_slot(time: Column) -> Column:
    return F.floor(
        (F.hour(time) * 60 + F.minute(time)) * 60 / QUARTER_HOUR.total_seconds()
    )


def _compute_weekday_levels(history: DataFrame) -> DataFrame:
    """Compute weekday-to-average traffic ratios, shrunk towards 1 with a half-day prior weight."""
    weekday_totals = history.groupBy("metric", "weekday").agg(
        F.sum("value").alias("total"), (F.count("*") / _SLOTS_PER_DAY).alias("days")
    )
    metric_window = Window.partitionBy("metric")
    daily_average = F.sum("total").over(metric_window) / F.sum("days").over(
        metric_window
    )
    level = (safe_divide("total", daily_average) + 0.5) / (F.col("days") + 0.5)
    return weekday_totals.select("metric", "weekday", level.alias("level"))


def forecast_traffic(events: Events, start: date, days: int = 7) -> DataFrame:
    """Return ``forecast`` and ``actual`` per count metric and quarter hour from ``start``."""
    series = with_expected(build_count_series(events, start, start + days * DAY), start)
    return series.where(F.col("ts") >= timestamp_lit(start)).select(
        "metric",
        "ts",
        F.col("value").cast("bigint").alias("actual"),
        F.col("expected").alias("forecast"),
    )
