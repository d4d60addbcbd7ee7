"""Backtesting of candidate detector rules on historical data."""

from __future__ import annotations

from collections.abc import Callable, Collection
from functools import reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidegauge.functions.clock import QUARTER_HOUR
from tidegauge.functions.numbers import finite_or_null
from tidegauge.operators.buckets import get_metric_source
from tidegauge.operators.detector import with_fences, with_quartiles, with_verdicts
from tidegauge.scratch import materialize_with_cleanup, stored


def backtest_rules(
    series: DataFrame, rules: DataFrame, incidents: DataFrame
) -> DataFrame:
    """Score each rule against the incidents recorded for its metric's source.

    ``n_alerts`` counts a rule's alerts, ``n_confirmed`` the alerts whose bucket overlaps an
    incident, and ``n_caught`` the incidents with at least one alert. Rules with an unknown metric
    or a non-positive setting score 0. Incidents without an end time never match.
    """
    alerts = evaluate_rule_table(series, rules).where("is_alert")
    alerts = alerts.select(
        "rule_id",
        "ts",
        get_metric_source(F.col("metric")).alias("source"),
        F.to_date("ts").alias("day"),
    )
    incident_days = explode_incidents_by_day(incidents)
    overlap_condition = [
        alerts.source == incident_days.source,
        alerts.day == incident_days.day,
        alerts.ts < incident_days.ended_at,
        alerts.ts + QUARTER_HOUR > incident_days.started_at,
    ]
    scores = (
        alerts.join(incident_days, overlap_condition, "left")
        .groupBy("rule_id")
        .agg(
            F.count_distinct("ts").alias("n_alerts"),
            F.count_distinct(F.when(F.isnotnull("incident_id"), F.col("ts"))).alias(
                "n_confirmed"
            ),
            F.count_distinct("incident_id").alias("n_caught"),
        )
    )
    return rules.select("rule_id").join(scores, "rule_id", "left").fillna(0)


def explode_incidents_by_day(incidents: DataFrame) -> DataFrame:
    """Explode closed incidents to one row per ``day``, so overlap checks can use an equi-join."""
    days = F.explode(F.sequence(F.to_date("started_at"), F.to_date("ended_at")))
    return incidents.where("started_at < ended_at").withColumn("day", days)


def evaluate_rule_table(series: DataFrame, rules: DataFrame) -> DataFrame:
    """Run the detector with a DataFrame of rules, returning one evaluated series per ``rule_id``.

    Window frames cannot vary by row, so rules are grouped by power-of-two ranges of lookback length
    or smoothing width, and each group gets a plan branch over only its own rows. Long lookbacks
    therefore do not slow down short ones. Rules with the same metric and lookback share quartiles.
    """
    rules = (
        rules.where(finite_or_null("fence_factor") > 0)
        .where("history_rows > 0 AND smooth_rows > 0")
        .withColumn("rows_before", F.expr("smooth_rows DIV 2"))
    )
    history_sizes, smoothing_lookbacks = rules.agg(
        F.collect_set("history_rows"), F.collect_set("rows_before")
    ).first()
    join_keys = ["metric", "history_rows"]

    def compute_quartiles() -> DataFrame:
        matched_series = stored(
            series.join(rules.select(*join_keys).distinct(), "metric")
        )
        return _apply_by_magnitude(
            matched_series, "history_rows", history_sizes, _with_rolling_quartiles
        )

    fenced = with_fences(
        materialize_with_cleanup(compute_quartiles).join(rules, join_keys),
        F.col("fence_factor"),
    )
    smoothed = _apply_by_magnitude(
        fenced, "rows_before", smoothing_lookbacks, _smooth_fences
    )
    return with_verdicts(smoothed.select("rule_id", *series.columns, "low", "up"))


def _apply_by_magnitude(
    df: DataFrame,
    column: str,
    values: Collection[int],
    transform: Callable[..., DataFrame],
) -> DataFrame:
    """Apply ``transform`` per power-of-two range of ``column``, passing the group's maximum."""
    groups = [
        list(group) for _, group in groupby(sorted(values) or [1], int.bit_length)
    ]
    branches = (
        transform(df.where(F.col(column).between(x[0], x[-1])), x[-1]) for x in groups
    )
    return reduce(lambda a, b: a.union(b), branches)


def _with_rolling_quartiles(series: DataFrame, deepest: int) -> DataFrame:
    history_window = (
        Window.partitionBy("metric", "history_rows")
        .orderBy("ts")
        .rowsBetween(-deepest, -1)
    )
    # Wrap values in a struct so that collect_list preserves nulls and their positions.
    values = F.collect_list(F.struct(finite_or_null("value").alias("value"))).over(
        history_window
    )["value"]
    history_size = F.col("history_rows")
    history = F.when(
        F.size("earlier") >= history_size,
        F.slice("earlier", -history_size, history_size),
    )
    return with_quartiles(series.withColumn("earlier", values), history).drop("earlier")


def _smooth_fences(fenced: DataFrame, most_rows_before: int) -> DataFrame:
    smoothing_window = (
        Window.partitionBy("rule_id").orderBy("ts").rowsBetween(-most_rows_before, 0)
    )
    width = F.expr("int(least(rows_before + 1, size(fences)))")

    def average_fence(fence: str) -> Column:
        non_null_values = F.array_compact(F.slice("fences", -width, width)[fence])
        return F.try_divide(
            F.aggregate(non_null_values, F.lit(0.0), lambda acc, x: acc + x),
            F.size(non_null_values),
        )

    fence_history = fenced.withColumn(
        "fences", F.collect_list(F.struct("low", "up")).over(smoothing_window)
    )
    return fence_history.withColumns(
        {fence: average_fence(fence) for fence in ("low", "up")}
    )
