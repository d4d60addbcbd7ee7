"""Incident detection on 15-minute buckets, trained on manually labelled incidents."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidegauge.functions.clock import DAY, QUARTER_HOUR, timestamp_lit
from tidegauge.functions.quoting import quote_string
from tidegauge.functions.reshape import fan_out
from tidegauge.models.logistic import fit_probability
from tidegauge.models.rhythm import build_count_series, with_expected
from tidegauge.operators.backtest import explode_incidents_by_day
from tidegauge.operators.buckets import COUNT_METRICS
from tidegauge.schemas import FEED, MESSAGE
from tidegauge.scratch import stored
from tidegauge.sources.events import Events

_SIGNALS = ("users", "events", "intensity", "likes")
_MIN_SPREAD = 0.5


def score_incidents(
    events: Events, incidents: DataFrame, start: date, days: int = 8
) -> DataFrame:
    """Return an incident score and label per source and 15-minute bucket from ``start`` onwards.

    Features measure how far users, events and likes deviate from their seasonal baseline in the
    current and previous bucket. Training uses only buckets and incidents before ``start``, and no
    score uses data from after its own bucket.
    """
    series = with_expected(build_count_series(events, start, start + days * DAY), start)
    is_train = F.col("ts") < timestamp_lit(start)
    labelled = stored(
        _with_labels(
            _standardise_signals(_compute_signals(series), is_train), incidents
        )
    )

    features = [F.col("strongest"), F.col("strongest_before")]
    for name in _SIGNALS:
        features += [
            _damp_deviation(F.greatest(sign * F.col(name), F.lit(0)))
            for sign in (1, -1)
        ]
    score = fit_probability(
        labelled.where(is_train), features, F.col("is_incident"), penalty=0.01
    )
    return labelled.where(~is_train).select(
        "source", "ts", "is_incident", score.alias("score")
    )


def _compute_signals(series: DataFrame) -> DataFrame:
    """Compute the deviation from baseline for each of ``_SIGNALS``, per source and bucket.

    ``intensity`` is events conditioned on users, and ``likes`` is likes conditioned on views.
    """
    pivoted = (
        series.groupBy("ts")
        .pivot("metric", list(COUNT_METRICS))
        .agg(F.max("value").alias("seen"), F.max("expected").alias("usual"))
    )

    def build_residual_sql(metric: str, given: str | None = None) -> str:
        expected = f"{metric}_usual"
        if given:
            expected += f" * ({given}_seen + 1) / ({given}_usual + 1)"
        # The square root stabilises the variance, so night and day counts have similar noise.
        return f"sqrt({metric}_seen + 1) - sqrt({expected} + 1)"

    feed = {
        "source": quote_string(FEED),
        "users": build_residual_sql("user_feed"),
        "events": build_residual_sql("views"),
        "intensity": build_residual_sql("views", given="user_feed"),
        "likes": build_residual_sql("likes", given="views"),
    }
    messenger = {
        "source": quote_string(MESSAGE),
        "users": build_residual_sql("user_message"),
        "events": build_residual_sql("message"),
        "intensity": build_residual_sql("message", given="user_message"),
        "likes": "0D",
    }
    return pivoted.select("ts", fan_out([feed, messenger]))


def _standardise_signals(signals: DataFrame, is_train: Column) -> DataFrame:
    """Scale each signal by its median absolute value over the training period.

    Also adds the largest damped deviation in the current and previous bucket.
    """
    source_window = Window.partitionBy("source")

    def scale_signal(name: str) -> Column:
        median_abs = F.percentile(F.when(is_train, F.abs(name)), 0.5).over(
            source_window
        )
        return F.col(name) / F.greatest(median_abs, F.lit(_MIN_SPREAD))

    return (
        signals.withColumns({name: scale_signal(name) for name in _SIGNALS})
        .withColumn(
            "strongest",
            _damp_deviation(F.greatest(*(F.abs(name) for name in _SIGNALS))),
        )
        .withColumn(
            "strongest_before",
            F.lag("strongest", 1, 0.0).over(source_window.orderBy("ts")),
        )
    )


def _damp_deviation(deviation: Column) -> Column:
    """Suppress small deviations and log-scale large ones so outliers do not dominate the fit."""
    return F.log1p(F.pow(deviation / 2, 2))


def _with_labels(signals: DataFrame, incidents: DataFrame) -> DataFrame:
    """Add ``is_incident``, true if an incident for the same source covers the bucket's midpoint."""
    midpoint = F.col("ts") + QUARTER_HOUR / 2
    in_incident = (midpoint >= F.col("started_at")) & (midpoint < F.col("ended_at"))
    return (
        signals.withColumn("day", F.to_date("ts"))
        .join(explode_incidents_by_day(incidents), ["source", "day"], "left")
        .groupBy(*signals.columns)
        .agg((F.count_if(in_incident) > 0).alias("is_incident"))
    )
