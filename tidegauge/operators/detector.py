"""Anomaly detection using smoothed interquartile range (IQR) bands over recent values.

A series is a DataFrame with ``metric``, a time column, ``value`` and optional grouping keys. For
each row the detector

1. computes the quartiles of the preceding rows, provided that all their values are finite;
2. sets fences at a multiple of the IQR below and above these quartiles;
3. averages the fences of neighbouring rows into a band from ``low`` to ``up``;
4. raises an alert if the value lies outside the band.

Alerts use a trailing average, so results never change as later rows arrive. Charts use a centred
average, which is smoother but would let a spike widen its own band. The two agree on the latest
row. Windows are row-based, so missing periods are skipped.

Each series is one window partition, with one row per period regardless of event volume.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import islice

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidegauge.functions.clock import time_of_day
from tidegauge.functions.numbers import finite_or_null, sorted_quantile
from tidegauge.functions.quoting import quote_string, quoted
from tidegauge.operators.buckets import METRICS

# A value must be outside its band by more than this, so floating-point noise never raises an alert.
TOLERANCE = 1e-9


@dataclass(frozen=True)
class Rule:
    """Anomaly detector settings.

    Attributes:
        fence_factor: IQR multiplier giving the distance between a quartile and its fence.
        history_rows: Number of preceding values used to compute the quartiles.
        smooth_rows: Width of the centred moving average over the fences. For an even width, the
            extra row precedes the current one.
    """

    fence_factor: float
    history_rows: int
    smooth_rows: int

    def __post_init__(self) -> None:
        if min(self.fence_factor, self.history_rows, self.smooth_rows) <= 0:
            raise ValueError(f"all settings must be positive: {self}")

    @property
    def rows_before(self) -> int:
        """Number of preceding rows in the smoothing window."""
        return self.smooth_rows // 2

    @property
    def rows_after(self) -> int:
        """Number of following rows in the centred smoothing window used for charts."""
        return (self.smooth_rows - 1) // 2

    @property
    def memory(self) -> int:
        """Total number of preceding values that a row's result depends on."""
        return self.history_rows + self.rows_before


Rules = Mapping[str, Rule]

# Default monitor rules. The like ratio is noisier than the counts, so it uses a longer lookback.
COUNT_RULE = Rule(fence_factor=4, history_rows=4, smooth_rows=8)
RATIO_RULE = Rule(fence_factor=3, history_rows=7, smooth_rows=28)
MONITOR_RULES: Rules = {
    name: RATIO_RULE if name == "cr" else COUNT_RULE for name in METRICS
}

VERDICT_COLUMNS = ("value", "low", "up", "is_alert")


def with_quartiles(df: DataFrame, history: Column) -> DataFrame:
    """Add ``q25`` and ``q75`` of the ``history`` array. Both are null if it contains a null."""
    quartiles = {
        "q25": sorted_quantile("_history", 0.25),
        "q75": sorted_quantile("_history", 0.75),
    }
    history_df = df.withColumn("_history", F.sort_array(history))
    return history_df.withColumns(quartiles).drop("_history")


def with_fences(quartiles: DataFrame, fence_factor: Column) -> DataFrame:
    """Add ``iqr`` and the unsmoothed fences ``low`` and ``up``. Requires ``q25`` and ``q75``."""
    return (
        quartiles.withColumns({"iqr": F.expr("q75 - q25"), "_factor": fence_factor})
        .selectExpr("*", "q25 - _factor * iqr AS low", "q75 + _factor * iqr AS up")
        .drop("_factor")
    )


def with_verdicts(df: DataFrame) -> DataFrame:
    """Add ``is_above`` and ``is_alert``, which are false where the value or the band is missing.

    Infinite values are treated as outside any band, then replaced with null in the output. NaN,
    which Spark orders above every number, is treated as missing.
    """
    above = f"coalesce(value > up + {TOLERANCE} AND NOT isnan(value), false)"
    below = f"coalesce(value < low - {TOLERANCE}, false)"
    flags = {"is_above": F.expr(above), "is_alert": F.expr(f"{above} OR {below}")}
    return df.withColumns(flags | {"value": finite_or_null("value")})


def detect_anomalies(
    series: DataFrame,
    rules: Rules = MONITOR_RULES,
    by: Sequence[str] = (),
    *,
    order: str = "ts",
    centred: bool = False,
) -> DataFrame:
    """Add quartiles, a band and alert flags to every row. Metrics without a rule get no band.

    By default each row is evaluated without lookahead. Set ``centred`` to use the centred band
    shown in charts. All rules share one shuffle and one sort.
    """
    window_sql = f"PARTITION BY {', '.join(map(quoted, [*by, 'metric']))} ORDER BY {quoted(order)}"
    max_lag = max(rule.history_rows for rule in rules.values())
    lags = {
        f"_lag{n}": F.expr(f"lag(_finite, {n}) OVER ({window_sql})")
        for n in range(1, max_lag + 1)
    }

    def build_history_sql(rule: Rule) -> str:
        return f"array({', '.join(islice(lags, rule.history_rows))})"

    def build_smoothing_sql(fence: str, rule: Rule) -> str:
        frame = f"{rule.rows_before} PRECEDING AND {rule.rows_after if centred else 0} FOLLOWING"
        return f"avg({fence}) OVER ({window_sql} ROWS BETWEEN {frame})"

    lagged = series.withColumn("_finite", finite_or_null("value")).withColumns(lags)
    fenced = with_fences(
        with_quartiles(lagged, build_per_metric_expr(rules, build_history_sql)),
        build_per_metric_expr(rules, lambda rule: f"double({rule.fence_factor})"),
    ).drop("_finite", *lags)
    band = {
        fence: build_per_metric_expr(rules, partial(build_smoothing_sql, fence))
        for fence in ("low", "up")
    }
    return with_verdicts(fenced.withColumns(band))


def build_per_metric_expr(rules: Rules, build_sql: Callable[[Rule], str]) -> Column:
    """Build a CASE expression that maps each ``metric`` to the SQL generated from its rule."""
    cases = []
    for rule in dict.fromkeys(rules.values()):
        metrics = ", ".join(quote_string(name) for name in rules if rules[name] == rule)
        cases.append(f"WHEN metric IN ({metrics}) THEN {build_sql(rule)}")
    return F.expr(f"CASE {' '.join(cases)} END")


def newest(series: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the latest row of each series."""
    series_window = Window.partitionBy(*by, "metric").orderBy("ts")
    with_next_ts = series.withColumn("_next", F.lead("ts").over(series_window))
    return with_next_ts.where(F.isnull("_next")).drop("_next")


def detect_seasonal_anomalies(
    series: DataFrame, days: int = 7, fence_factor: float = 3
) -> DataFrame:
    """Evaluate each row against the same time of day over the previous ``days`` calendar days.

    This avoids alerts on the normal morning ramp-up. The band is null unless all those days have a
    value.
    """
    time_of_day_window = Window.partitionBy("metric", time_of_day(F.col("ts")))
    prior_days_window = time_of_day_window.orderBy(
        F.unix_date(F.to_date("ts"))
    ).rangeBetween(-days, -1)
    df = series.withColumn(
        "_earlier", F.collect_list(finite_or_null("value")).over(prior_days_window)
    )
    history = F.when(F.size("_earlier") == days, F.col("_earlier"))
    quartiles = with_quartiles(df, history).drop("_earlier")
    return with_verdicts(with_fences(quartiles, F.lit(fence_factor)))
