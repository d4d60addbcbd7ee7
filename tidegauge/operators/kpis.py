"""The six daily KPIs, their trends and week-over-week comparisons.

``dau_message`` counts senders only. ``cr`` is likes per view: it can exceed 1, and is null on a day
without views.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidegauge.functions.clock import DAY, WEEK
from tidegauge.functions.numbers import safe_divide, sum_if
from tidegauge.functions.quoting import quote_string, quoted
from tidegauge.functions.reshape import fan_out, segments
from tidegauge.functions.text import format_one_or_two_decimals, render_template
from tidegauge.operators.ordered import lag_by_days
from tidegauge.operators.traffic import (
    count_actions,
    aggregate_traffic,
    aggregate_traffic_at_levels,
)
from tidegauge.schemas import ATTRIBUTES
from tidegauge.sources.events import Events, filter_valid_feed_actions

KPIS = ("dau_message", "dau_feed", "likes", "views", "cr", "messages")
REPORT_CR_PLACES = 2
TREND_CR_PLACES = 3
TREND_DAYS = 7

DIGEST_TEMPLATE = """\
Report for {report_date}:
Values a week earlier are in brackets.

Messenger DAU: {dau_message} ({dau_message_week_ago})
Feed DAU: {dau_feed} ({dau_feed_week_ago})
Likes: {likes} ({likes_week_ago})
Views: {views} ({views_week_ago})
CR: {cr} ({cr_week_ago})
Messages: {messages} ({messages_week_ago})
"""

_MIN_STANDARD_ERROR = 1e-12


def to_kpis(
    totals: DataFrame, by: Sequence[str] = (), cr_places: int | None = None
) -> DataFrame:
    """Rename traffic totals per ``event_date`` to the report's KPI names and add ``cr``."""
    return totals.select(
        F.col("event_date").alias("date"),
        *by,
        F.col("message_users").alias("dau_message"),
        F.col("feed_users").alias("dau_feed"),
        "likes",
        "views",
        safe_divide("likes", "views", cr_places).alias("cr"),
        "messages",
    )


def daily_kpis(events: Events) -> DataFrame:
    """Compute the KPIs for every day with events, leaving ``cr`` unrounded."""
    return to_kpis(aggregate_traffic(events.timed().combined(), ["event_date"]))


def get_trend_days(last_day: date, n_days: int = TREND_DAYS) -> list[date]:
    """Return the ``n_days`` dates ending on ``last_day``, latest first."""
    return [last_day - offset * DAY for offset in range(n_days)]


def select_trends(daily: DataFrame, days: Sequence[date]) -> DataFrame:
    """Filter ``daily_kpis`` output to ``days`` and round ``cr`` for the trend charts."""
    filtered = daily.where(F.col("date").isin(list(days)))
    return filtered.withColumn("cr", safe_divide("likes", "views", TREND_CR_PLACES))


def compare_week_over_week(
    daily: DataFrame, day: date, by: Sequence[str] = (), lag: timedelta = WEEK
) -> DataFrame:
    """Return one day's KPIs alongside those from ``lag`` earlier, suffixed with ``_week_ago``.

    A day without events counts as 0. Without ``by`` there is always exactly one row.
    """
    both_days = daily.where(F.col("date").isin(day, day - lag))
    return _pivot_periods(both_days, by, f"date = '{day}'").withColumn(
        "report_date", F.lit(day)
    )


def compare_week_over_week_history(
    daily: DataFrame, lag: timedelta = WEEK
) -> DataFrame:
    """Compute ``compare_week_over_week`` for every day with events."""
    report_dates = F.explode(F.array("date", F.date_add("date", lag.days)))
    has_events = F.expr("bool_or(date = report_date) AS has_events")
    comparison = _pivot_periods(
        daily.withColumn("report_date", report_dates),
        ["report_date"],
        "date = report_date",
        has_events,
    )
    return comparison.where("has_events").drop("has_events")


def _pivot_periods(
    daily: DataFrame, by: Sequence[str], is_current: str, *extra_aggs: Column
) -> DataFrame:
    count_cols = [name for name in KPIS if name != "cr"]
    pivoted = daily.groupBy(*by).agg(
        *(sum_if(is_current, name) for name in count_cols),
        *(sum_if(f"NOT {is_current}", name, f"{name}_week_ago") for name in count_cols),
        *extra_aggs,
    )
    return pivoted.withColumns(
        {
            "cr": safe_divide("likes", "views", REPORT_CR_PLACES),
            "cr_week_ago": safe_divide(
                "likes_week_ago", "views_week_ago", REPORT_CR_PLACES
            ),
        }
    )


def unpivot_kpis(comparison: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unpivot a comparison to ``metric``, ``report_date``, ``value`` and ``value_week_ago``."""
    metric_rows = [
        {
            "metric": quote_string(name),
            "report_date": "report_date",
            "value": f"double({name})",
            "value_week_ago": f"double({name}_week_ago)",
        }
        for name in KPIS
    ]
    return comparison.select(*by, fan_out(metric_rows))


def digest(comparison: DataFrame, template: str = DIGEST_TEMPLATE) -> DataFrame:
    """Render the report text for each week-over-week row. Any column can be a placeholder."""
    fields = {name: F.col(name) for name in comparison.columns}
    fields |= {
        name: format_one_or_two_decimals(F.col(name)) for name in ("cr", "cr_week_ago")
    }
    return comparison.select(
        "report_date", render_template(template, fields).alias("digest")
    )


def segment_kpis(
    events: Events,
    day: date,
    dimensions: Sequence[str] = ATTRIBUTES,
    lag: timedelta = WEEK,
) -> DataFrame:
    """Compute the week-over-week comparison for each value of each dimension.

    Segments are assigned from each event's attributes, so a user can count in more than one.
    """
    combined = events.on_days([day, day - lag]).combined()
    levels = [{"event_date": "event_date", **level} for level in segments(dimensions)]
    by = ["dimension", "segment"]
    daily = to_kpis(
        aggregate_traffic_at_levels(combined, ["event_date", *dimensions], levels), by
    )
    return unpivot_kpis(compare_week_over_week(daily, day, by, lag), by).drop(
        "report_date"
    )


def decompose_cr_change(
    feed: DataFrame, dimensions: Sequence[str] = ATTRIBUTES, lag: timedelta = WEEK
) -> DataFrame:
    """Decompose each day's change in ``cr`` since ``lag`` earlier into per-segment effects.

    ``rate_effect`` is the change in the segment's own ``cr``, weighted by its mean share of views.
    ``mix_effect`` is the remainder, caused by the change in that share. Summed over a dimension's
    segments, the two equal the change in the overall ``cr``. Both days must have views.
    """
    day = F.col("event_date").alias("day")
    action_counts = (
        filter_valid_feed_actions(feed).groupBy(day, *dimensions).agg(*count_actions())
    )
    dimension_window = Window.partitionBy("date", "dimension")
    comparison = (
        action_counts.select("day", "views", "likes", fan_out(segments(dimensions)))
        .withColumn("date", F.explode(F.array("day", F.date_add("day", lag.days))))
        .groupBy("date", "dimension", "segment")
        .agg(
            *(sum_if("day = date", name) for name in ("views", "likes")),
            *(sum_if("day < date", name, f"old_{name}") for name in ("views", "likes")),
        )
        .withColumns(
            {
                f"all_{x}": F.sum(x).over(dimension_window)
                for x in ("views", "old_views")
            }
        )
        .where("all_views > 0 AND all_old_views > 0")
    )
    mean_share = (
        safe_divide("views", "all_views") + safe_divide("old_views", "all_old_views")
    ) / 2
    rate_effect = F.zeroifnull(
        mean_share
        * (safe_divide("likes", "views") - safe_divide("old_likes", "old_views"))
    )
    contribution = safe_divide("likes", "all_views") - safe_divide(
        "old_likes", "all_old_views"
    )
    effects = [
        rate_effect.alias("rate_effect"),
        (contribution - rate_effect).alias("mix_effect"),
    ]
    return comparison.select("date", "dimension", "segment", *effects)


def audience_cube(events: Events, dimensions: Sequence[str] = ATTRIBUTES) -> DataFrame:
    """Compute a daily cube over ``dimensions``, with exact distinct user counts in each subtotal.

    ``grouped_by`` names the grouping set, distinguishing a rolled-up null from an unknown value.
    """
    levels = [
        {
            "event_date": "event_date",
            "grouped_by": quote_string(",".join(subset) or "total"),
            **{name: quoted(name) if name in subset else "NULL" for name in dimensions},
        }
        for size in range(len(dimensions) + 1)
        for subset in combinations(dimensions, size)
    ]
    totals = aggregate_traffic_at_levels(
        events.timed().combined(), ["event_date", *dimensions], levels
    )
    by = ["grouped_by", *dimensions]
    return to_kpis(totals, by).select(
        "date", *by, "dau_feed", "dau_message", "likes", "views", "messages"
    )


def compute_cr_change_significance(feed: DataFrame, lag: timedelta = WEEK) -> DataFrame:
    """Compute daily ``cr``, its standard error and a z-score for its change since ``lag`` earlier.

    A user's events are not independent, so the error is estimated at user level (delta method).
    """
    day = F.col("event_date").alias("date")
    user_counts = (
        filter_valid_feed_actions(feed).groupBy("user_id", day).agg(*count_actions())
    )
    # One row per calendar day, so it is safe to broadcast.
    daily_cr = user_counts.groupBy("date").agg(
        safe_divide(F.sum("likes"), F.sum("views")).alias("cr")
    )

    n_users = F.count("*")
    squared_residuals = F.sum(F.pow(F.col("likes") - F.col("cr") * F.col("views"), 2))
    error_numerator = F.sqrt(safe_divide(n_users, n_users - 1) * squared_residuals)
    daily = (
        user_counts.join(F.broadcast(daily_cr.where(F.isnotnull("cr"))), "date")
        .groupBy("date", "cr")
        .agg(
            n_users.alias("n_users"),
            safe_divide(error_numerator, F.sum("views")).alias("std_error"),
        )
        .withColumns(
            {
                "cr_week_ago": lag_by_days("cr", F.col("date"), lag.days),
                "error_week_ago": lag_by_days("std_error", F.col("date"), lag.days),
            }
        )
    )
    diff_std_error = F.hypot("std_error", "error_week_ago")
    z_score = F.when(
        diff_std_error >= _MIN_STANDARD_ERROR,
        (F.col("cr") - F.col("cr_week_ago")) / diff_std_error,
    )
    return daily.select(
        "date", "n_users", "cr", "std_error", "cr_week_ago", z_score.alias("z_score")
    )
