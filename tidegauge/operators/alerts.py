"""Alert messages, chart data, episodes and root-cause breakdowns built from detector results."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tidegauge.functions.clock import floor_time
from tidegauge.functions.numbers import sum_if
from tidegauge.functions.reshape import fan_out, unpivot_values, segments
from tidegauge.functions.text import (
    format_percentage,
    render_template,
    format_two_decimals,
)
from tidegauge.operators.buckets import (
    bucket_metrics,
    to_metric_series,
    filter_to_poll_window,
    with_changes,
)
from tidegauge.operators.detector import (
    COUNT_RULE,
    MONITOR_RULES,
    Rule,
    Rules,
    detect_anomalies,
    newest,
)
from tidegauge.operators.ordered import cumulative_frame, unbounded_frame
from tidegauge.operators.skew import repartition_by_keys
from tidegauge.operators.traffic import count_user_events
from tidegauge.schemas import ATTRIBUTES, LIKE, MESSAGE, VIEW
from tidegauge.scratch import stored
from tidegauge.sources.events import Events

ALERT_TEMPLATE = (
    "Metric {metric}: current value {value}, drop from the previous value {drop}"
)


def _metric_time_window() -> WindowSpec:
    return Window.partitionBy("metric").orderBy("ts")


def evaluate_poll(
    events: Events, as_of: datetime, rules: Rules = MONITOR_RULES
) -> DataFrame:
    """Evaluate a poll's series with centred chart bands. The latest rows are the poll's results."""
    series = to_metric_series(
        bucket_metrics(filter_to_poll_window(events, as_of)), metrics=rules
    )
    return detect_anomalies(series, rules, centred=True)


def alert_records(evaluated: DataFrame, template: str = ALERT_TEMPLATE) -> DataFrame:
    """Return one record, with message text, for each metric whose latest bucket is an alert."""
    return to_alert_records(newest(with_changes(evaluated)), template)


def to_alert_records(evaluated: DataFrame, template: str = ALERT_TEMPLATE) -> DataFrame:
    """Filter detector results to alerts and add ``alert_text``. Requires ``drop_vs_previous``.

    The template may use ``{metric}``, ``{ts}``, ``{value}``, ``{low}``, ``{up}`` and ``{drop}``.
    """
    fields = {
        "metric": F.col("metric"),
        "ts": F.col("ts"),
        "drop": format_percentage(F.col("drop_vs_previous")),
        **{name: format_two_decimals(F.col(name)) for name in ("value", "low", "up")},
    }
    text = render_template(template, fields).alias("alert_text")
    alerts = evaluated.where("is_alert")
    return alerts.select("metric", "ts", "value", "drop_vs_previous", text)


def alert_context(chart_series: DataFrame) -> DataFrame:
    """Return the full series and band for each metric whose latest bucket is an alert."""
    flagged = chart_series.withColumn(
        "alerts_now", F.last("is_alert").over(unbounded_frame(_metric_time_window()))
    )
    return flagged.where("alerts_now").select("metric", "ts", "value", "low", "up")


def alert_episodes(evaluated: DataFrame) -> DataFrame:
    """Merge each metric's consecutive alerts into one row, so an incident pages only once."""
    episode_id = F.count_if(~F.col("is_alert")).over(
        cumulative_frame(_metric_time_window())
    )
    return (
        evaluated.withColumn("episode", episode_id)
        .where("is_alert")
        .groupBy("metric", "episode")
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count("*").alias("n_buckets"),
            F.count_if("is_above").alias("n_above"),
        )
        .drop("episode")
    )


def segment_alerts(
    events: Events, by: Sequence[str] = ATTRIBUTES, rules: Rules = MONITOR_RULES
) -> DataFrame:
    """Detect alerts per audience segment, using only that segment's events and buckets."""
    # Repartition before unpivoting to shuffle one row per bucket instead of six.
    buckets = repartition_by_keys(bucket_metrics(events, by), *by)
    evaluated = detect_anomalies(to_metric_series(buckets, by, rules), rules, by)
    return evaluated.where("is_alert").select(*by, "metric", "ts", "value", "low", "up")


def user_activity_alerts(events: Events, rule: Rule = COUNT_RULE) -> DataFrame:
    """Find days on which a user's views, likes or sent messages fall outside that user's band.

    Each user's series has one point per active day.
    """
    daily_counts = repartition_by_keys(
        count_user_events(events.identified().combined(), ["event_date"]), "user_id"
    )
    metric_cols = {"views": "views", "likes": "likes", "messages_sent": "messages"}
    series = daily_counts.select("user_id", "event_date", unpivot_values(metric_cols))
    evaluated = detect_anomalies(
        series, dict.fromkeys(metric_cols, rule), ["user_id"], order="event_date"
    )
    return evaluated.where("is_alert").select(
        "user_id", "metric", "event_date", "value", "low", "up"
    )


def drill_down_alerts(
    events: Events, dimensions: Sequence[str] = ATTRIBUTES, rule: Rule = COUNT_RULE
) -> DataFrame:
    """Find the segment that changed most per dimension for each views, likes or messages alert.

    Changes are relative to the previous bucket. Ties are broken by segment string in ascending
    order, nulls first.
    """
    dimension_counts = stored(_count_by_dimensions(events, dimensions))
    metrics = ("views", "likes", "message")
    totals = dimension_counts.groupBy("ts").agg(
        *(sum_if(f"metric = '{name}'", "n", name) for name in metrics)
    )
    evaluated = detect_anomalies(
        to_metric_series(totals, metrics=metrics), dict.fromkeys(metrics, rule)
    )
    alerts = evaluated.withColumn(
        "previous_ts", F.lag("ts").over(_metric_time_window())
    ).where("is_alert")
    projections = [{"ts": "ts", "sign": "1"}, {"ts": "previous_ts", "sign": "-1"}]
    signed_buckets = alerts.select(
        "metric", F.col("ts").alias("alert_ts"), fan_out(projections)
    )

    group_keys = ["metric", "alert_ts", "dimension"]
    changes = (
        dimension_counts.join(signed_buckets, ["metric", "ts"])
        .select("metric", "alert_ts", "n", "sign", fan_out(segments(dimensions)))
        .groupBy(*group_keys, "segment")
        .agg(F.sum(F.col("n") * F.col("sign")).alias("segment_change"))
    )
    largest_change = F.min(
        F.struct(-F.abs("segment_change"), "segment", "segment_change")
    )
    top_segments = changes.groupBy(*group_keys).agg(
        largest_change.alias("mover"), F.sum("segment_change").alias("total_change")
    )
    return top_segments.select(
        *group_keys, "mover.segment", "mover.segment_change", "total_change"
    ).withColumnRenamed("alert_ts", "ts")


def _count_by_dimensions(events: Events, dimensions: Sequence[str]) -> DataFrame:
    """Count events by bucket, metric and dimensions. ``metric`` is null if none applies."""
    metric_name = (
        F.when(F.col("source") == MESSAGE, "message")
        .when(F.col("action") == VIEW, "views")
        .when(F.col("action") == LIKE, "likes")
    )
    df = events.combined().withColumns(
        {
            "ts": floor_time("time"),
            "metric": F.when(F.isnotnull("user_id"), metric_name),
        }
    )
    return df.groupBy("ts", "metric", *dimensions).agg(F.count("*").alias("n"))
