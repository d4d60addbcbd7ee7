"""Approximate metrics from mergeable, bounded-size sketches, for when exact ones are too costly.

Only sketches are shuffled, never user or event rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegauge.functions.clock import seconds, week_start
from tidegauge.functions.reshape import fan_out, segments
from tidegauge.operators.audience import MONTH_DAYS, WEEK_DAYS
from tidegauge.operators.users import explode_user_roles
from tidegauge.schemas import ATTRIBUTES, FEED, MESSAGE
from tidegauge.sources.events import Events

# HyperLogLog with 2**14 registers: at most 16 KiB, with a standard error of 0.8%.
HLL_PRECISION = 14

_DELAY_QUANTILES = {"p50_s": 0.5, "p95_s": 0.95, "p99_s": 0.99}


def _sketch_users() -> Column:
    return F.hll_sketch_agg("user_id", HLL_PRECISION).alias("users")


def _estimate_users(condition: Column) -> Column:
    """Return an aggregate estimating distinct users across the sketches matching ``condition``."""
    return F.hll_sketch_estimate(
        F.hll_union_agg(F.when(condition, F.col("users")), True)
    )


def build_daily_user_sketches(events: Events) -> DataFrame:
    """Build one HyperLogLog sketch of active ``users`` per source and day."""
    return (
        events.identified()
        .combined()
        .groupBy("source", "event_date")
        .agg(_sketch_users())
    )


def estimate_active_users(sketches_df: DataFrame) -> DataFrame:
    """Estimate daily, 7-day and 28-day active users per source and for ``all`` from sketches."""
    age_days = F.col("age_days")
    return (
        sketches_df.withColumn("source", F.explode(F.array("source", F.lit("all"))))
        .withColumn("age_days", F.explode(F.sequence(F.lit(0), F.lit(MONTH_DAYS - 1))))
        .groupBy("source", F.date_add("event_date", age_days).alias("date"))
        .agg(
            _estimate_users(age_days == 0).alias("dau"),
            _estimate_users(age_days < WEEK_DAYS).alias("wau"),
            _estimate_users(age_days < MONTH_DAYS).alias("mau"),
        )
        .where("dau > 0")
    )


def estimate_segment_overlap(
    events: Events, dimensions: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Estimate weekly users of the feed, the messenger, either and both, per segment."""
    weekly_sketches_df = (
        events.identified()
        .combined()
        .groupBy(week_start("event_date").alias("week_start"), "source", *dimensions)
        .agg(_sketch_users())
    )
    source = F.col("source")
    estimates_df = (
        weekly_sketches_df.select(
            "week_start", "source", "users", fan_out(segments(dimensions))
        )
        .groupBy("week_start", "dimension", "segment")
        .agg(
            _estimate_users(source == FEED).alias("feed_users"),
            _estimate_users(source == MESSAGE).alias("message_users"),
            _estimate_users(F.lit(True)).alias("any_users"),
        )
    )
    overlap = F.col("feed_users") + F.col("message_users") - F.col("any_users")
    clamped_overlap = F.greatest(
        F.lit(0), F.least(overlap, "feed_users", "message_users")
    )
    return estimates_df.withColumn("both_users", clamped_overlap)


def estimate_delay_quantiles(events: Events, rank_error: float = 0.0005) -> DataFrame:
    """Estimate quantiles of the event-to-arrival delay in seconds, per source and day."""
    delay_quantiles = F.percentile_approx(
        F.col("arrived_at") - F.col("time"),
        list(_DELAY_QUANTILES.values()),
        math.ceil(1 / rank_error),
    )
    daily_df = (
        events.timed()
        .combined()
        .groupBy("source", "event_date")
        .agg(F.count("*").alias("n_rows"), delay_quantiles.alias("delays"))
    )
    quantile_cols = {
        name: seconds(F.col("delays")[i]) for i, name in enumerate(_DELAY_QUANTILES)
    }
    return daily_df.withColumns(quantile_cols).drop("delays")


def find_heavy_hitters(events: Events, min_share: float = 0.002) -> DataFrame:
    """Find accounts with at least ``min_share`` of a role's rows, using a frequent-items sketch.

    The error of a sketch with ``k`` counters is less than ``4 / k`` of the row count. The sketch is
    sized to keep that within a quarter of ``min_share``, so every account that reaches
    ``min_share`` is returned and none below half of it is.
    """
    error_bound = min_share / 4
    threshold = min_share - error_bound
    frequent_items = F.call_function(
        "approx_top_k",
        F.col("user_id"),
        F.lit(math.ceil(1 / (threshold - error_bound))),
        F.lit(math.ceil(4 / error_bound)),
    )
    return (
        explode_user_roles(events)
        .groupBy("role")
        .agg(frequent_items.alias("frequent"), F.count("*").alias("total_rows"))
        .select("role", F.inline("frequent").alias("user_id", "est_rows"), "total_rows")
        .where(F.col("est_rows") >= threshold * F.col("total_rows"))
    )
