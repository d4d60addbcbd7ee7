"""Empirical Bayes estimation of each user's like propensity."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegauge.functions.clock import DAY
from tidegauge.functions.numbers import safe_divide
from tidegauge.schemas import LIKE
from tidegauge.scratch import Snapshot
from tidegauge.sources.events import filter_valid_feed_actions

# Bounds on the prior's weight, expressed as an equivalent number of user events.
_MIN_PRIOR_WEIGHT = 2.0
_MAX_PRIOR_WEIGHT = 1000.0


def estimate_like_propensity(feed: DataFrame, start: date, days: int = 7) -> DataFrame:
    """Estimate the like probability of each user with feed actions in ``days`` days from ``start``.

    ``propensity`` is the user's like rate before ``start``, shrunk towards the global rate by a
    beta prior fitted to the between-user variance. This avoids overfitting to users with few
    events. ``views`` and ``likes`` are the actual counts in the prediction period.
    """
    day = F.col("event_date")
    is_like = F.col("action") == LIKE
    is_past = day < start
    user_counts = (
        filter_valid_feed_actions(feed)
        .where(day < start + days * DAY)
        .groupBy("user_id")
        .agg(
            F.count_if(~is_past & ~is_like).alias("views"),
            F.count_if(~is_past & is_like).alias("likes"),
            F.count_if(is_past).alias("past_events"),
            F.count_if(is_past & is_like).alias("past_likes"),
        )
    )
    snapshot = Snapshot(
        user_counts,
        users=F.count_if(F.col("past_events") > 0),
        events=F.sum("past_events"),
        likes=F.sum("past_likes"),
        squared_events=F.sum(F.pow("past_events", 2)),
        weighted_squared_shares=F.sum(
            safe_divide(F.pow("past_likes", 2), "past_events")
        ),
    )
    prior_mean, prior_weight = _fit_beta_prior(
        **{name: value or 0 for name, value in snapshot.stats.items()}
    )
    propensity = (F.col("past_likes") + prior_mean * prior_weight) / (
        F.col("past_events") + prior_weight
    )
    return snapshot.rows.where("views + likes > 0").select(
        "user_id", "views", "likes", propensity.alias("propensity")
    )


def _fit_beta_prior(
    users: int,
    events: int,
    likes: int,
    squared_events: float,
    weighted_squared_shares: float,
) -> tuple[float, float]:
    """Estimate the beta prior's mean and weight (in events) by the method of moments."""
    prior_mean = (likes + 1) / (events + 2)
    if users < 2:
        return prior_mean, _MIN_PRIOR_WEIGHT
    chi_squared = (weighted_squared_shares - likes**2 / events) / (
        prior_mean * (1 - prior_mean)
    )
    overdispersion = chi_squared - (users - 1)
    if overdispersion <= 0:
        return prior_mean, _MAX_PRIOR_WEIGHT
    prior_weight = (events - squared_events / events - (users - 1)) / overdispersion - 1
    # Round so that floating-point summation order does not affect the result.
    return prior_mean, round(
        min(max(prior_weight, _MIN_PRIOR_WEIGHT), _MAX_PRIOR_WEIGHT), 2
    )
