"""Streaming anomaly detection.

Spark does not support arbitrary stateful processing after an aggregation, so each job runs several
queries. The first appends closed buckets to a table. The second streams that table in whole
batches, which preserves time order, and checks each bucket against the recent values held in state
for its series.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from datetime import timedelta

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import ArrayType, MapType

from tidegauge.functions.clock import from_instant, to_instant
from tidegauge.functions.numbers import finite_or_null, relative_drop
from tidegauge.operators.alerts import ALERT_TEMPLATE, to_alert_records
from tidegauge.operators.buckets import to_metric_series
from tidegauge.operators.detector import (
    COUNT_RULE,
    MONITOR_RULES,
    VERDICT_COLUMNS,
    Rule,
    Rules,
    with_verdicts,
)
from tidegauge.schemas import ATTRIBUTES, DOUBLE, FEED, STRING, build_schema, extend
from tidegauge.sources.events import Events, identified
from tidegauge.streaming.metrics import bucket_metrics_job, aggregate_closed_buckets
from tidegauge.streaming.runner import Job, Sink
from tidegauge.streaming.sources import SKEW_TOLERANCE, filter_on_time_events

# Pickle the state function and its helpers by value so executors do not need this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SEGMENT_METRICS = ("user_feed", "views", "likes")

_STATE_SCHEMA = build_schema(recent=MapType(STRING, ArrayType(DOUBLE)))


def alerts_job(
    events: Events,
    output: str,
    rules: Rules = MONITOR_RULES,
    tolerance: timedelta = SKEW_TOLERANCE,
    template: str = ALERT_TEMPLATE,
) -> Job:
    """Write the six metrics to ``buckets`` and their anomaly detection results to ``verdicts``.

    Each anomaly also produces a record in ``alerts`` with the notification text.
    """
    (buckets_sink,) = bucket_metrics_job(events, output, tolerance)
    yield buckets_sink
    verdicts_df = detect_stream_anomalies(
        to_metric_series(_read_sink_stream(buckets_sink), metrics=rules), rules
    )
    columns = ["metric", "ts", *VERDICT_COLUMNS, "drop_vs_previous"]
    verdicts_sink = Sink.appending(verdicts_df.select(*columns), f"{output}/verdicts")
    yield verdicts_sink
    yield Sink.appending(
        to_alert_records(_read_sink_stream(verdicts_sink), template), f"{output}/alerts"
    )


def segment_alerts_job(
    feed: DataFrame,
    output: str,
    by: Sequence[str] = ATTRIBUTES,
    rule: Rule = COUNT_RULE,
    tolerance: timedelta = SKEW_TOLERANCE,
) -> Job:
    """Write per-segment feed counts to ``segment_buckets`` and their anomalies to ``alerts``."""
    events_df = filter_on_time_events(identified(feed), tolerance).withColumn(
        "source", F.lit(FEED)
    )
    counts_df = aggregate_closed_buckets(events_df, by).select(
        *by, "ts", *SEGMENT_METRICS
    )
    buckets_sink = Sink.appending(counts_df, f"{output}/segment_buckets")
    yield buckets_sink
    series_df = to_metric_series(_read_sink_stream(buckets_sink), by, SEGMENT_METRICS)
    verdicts_df = detect_stream_anomalies(
        series_df, dict.fromkeys(SEGMENT_METRICS, rule), by
    )
    alerts_df = verdicts_df.where("is_alert").select(
        *by, "metric", "ts", F.col("value").cast("bigint"), "low", "up"
    )
    yield Sink.appending(alerts_df, f"{output}/alerts")


def _read_sink_stream(sink: Sink) -> DataFrame:
    table = sink.table
    return table.spark.readStream.schema(table.schema).parquet(table.path)


def detect_stream_anomalies(
    series_df: DataFrame, rules: Rules, by: Sequence[str] = ()
) -> DataFrame:
    """Detect anomalies in metric series whose micro-batches arrive in time order.

    This is the streaming equivalent of ``detector.detect_anomalies``. State holds the last
    ``Rule.memory`` values of each series. All series in a segment share a state row, because each
    state row costs a Python call. The output also includes ``drop_vs_previous``.
    """
    rule_params = {
        metric: (rule.fence_factor, rule.history_rows, rule.rows_before)
        for metric, rule in rules.items()
    }

    def add_bounds(
        _: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(pdf_iter).sort_values("ts")
        metrics = pdf["metric"].to_numpy()
        values = pdf["value"].to_numpy(float)
        history = dict(state.get[0]) if state.exists else {}
        bounds = np.full((2, len(pdf)), np.nan)
        previous = np.full(len(pdf), np.nan)
        for metric in rule_params.keys() & set(metrics):
            fence_factor, history_rows, rows_before = rule_params[metric]
            lookback = history_rows + rows_before
            metric_mask = metrics == metric
            series_values = np.concatenate(
                [history.get(metric, [np.nan] * lookback), values[metric_mask]]
            )
            bounds[:, metric_mask] = _compute_bounds(
                series_values, fence_factor, history_rows, rows_before
            )
            previous[metric_mask] = series_values[lookback - 1 : -1]
            history[metric] = series_values[-lookback:].tolist()
        state.update((history,))
        pdf["low"], pdf["up"] = bounds
        pdf["previous"] = previous
        yield pdf

    # Pass timestamps as epoch microseconds, because pandas timestamps only cover 1677 to 2262.
    epoch_df = series_df.withColumn("ts", F.unix_micros(to_instant(F.col("ts"))))
    bounds_df = epoch_df.groupBy(*(by or ["metric"])).applyInPandasWithState(
        add_bounds,
        extend(epoch_df.schema, low=DOUBLE, up=DOUBLE, previous=DOUBLE),
        _STATE_SCHEMA,
        "append",
        GroupStateTimeout.NoTimeout,
    )
    return (
        with_verdicts(bounds_df)
        .withColumn("ts", from_instant(F.timestamp_micros("ts")))
        .withColumn(
            "drop_vs_previous", relative_drop("value", finite_or_null("previous"))
        )
        .drop("previous")
    )


def _compute_bounds(
    values: np.ndarray, fence_factor: float, history_rows: int, rows_before: int
) -> np.ndarray:
    """Compute smoothed IQR bounds (``low``, ``up``) for the values after the initial lookback.

    NaN represents a missing value.
    """
    clean_values = np.where(np.isfinite(values), values, np.nan)
    q25, q75 = np.quantile(
        sliding_window_view(clean_values[:-1], history_rows), [0.25, 0.75], axis=1
    )
    margin = fence_factor * (q75 - q25)
    fences = sliding_window_view([q25 - margin, q75 + margin], rows_before + 1, axis=1)
    with np.errstate(invalid="ignore"):
        return np.nansum(fences, axis=2) / np.isfinite(fences).sum(axis=2)
