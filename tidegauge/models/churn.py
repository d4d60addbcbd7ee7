"""Weekly churn prediction, trained on the previous week's outcomes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegauge.functions.clock import DAY
from tidegauge.models.logistic import fit_probability
from tidegauge.scratch import stored
from tidegauge.sources.events import Events

LOOKBACK_DAYS = 14
HORIZON_DAYS = 7


def predict_churn(events: Events, start: date) -> DataFrame:
    """Predict each user's probability of being inactive for the week beginning at ``start``.

    Scores users active in the preceding two weeks; ``churned`` is the observed outcome. Activity
    is stored as a bitmask with one bit per day, so events need only one aggregation and there are
    at most ``2**15`` distinct training examples. The model is trained on the same windows shifted
    back one week, so no data from ``start`` onwards leaks into training.
    """
    end = start + HORIZON_DAYS * DAY
    history_start = start - (HORIZON_DAYS + LOOKBACK_DAYS) * DAY
    activity_masks = stored(
        events.between(history_start, end)
        .identified()
        .combined()
        .withColumn("days_back", F.datediff(F.lit(end - DAY), "event_date"))
        .groupBy("user_id")
        .agg(F.bit_or(F.expr("shiftleft(1L, days_back)")).alias("calendar"))
    )
    score = fit_probability(
        _split_history_and_label(activity_masks, days_back=HORIZON_DAYS),
        _build_features(),
        F.col("churned"),
        penalty=0.001,
    )
    return _split_history_and_label(activity_masks, days_back=0).select(
        "user_id",
        F.bit_count("recent").cast("bigint").alias("active_days"),
        "churned",
        score.alias("score"),
    )


def _split_history_and_label(activity_masks: DataFrame, days_back: int) -> DataFrame:
    """Split each mask into ``recent`` history and a label, skipping the last ``days_back`` days."""

    def extract_days(offset: int, n_days: int) -> Column:
        return F.shiftright("calendar", days_back + offset).bitwiseAND(2**n_days - 1)

    return activity_masks.select(
        "user_id",
        extract_days(HORIZON_DAYS, LOOKBACK_DAYS).alias("recent"),
        (extract_days(0, HORIZON_DAYS) == 0).alias("churned"),
    ).where("recent > 0")


def _build_features() -> list[Column]:
    """Build features for frequency, recency and how unusual the user's current inactivity is."""
    recent = F.col("recent")
    active_days = F.bit_count(recent)
    idle_days = F.bit_count(recent.bitwiseXOR(recent - 1)) - 1
    span_days = F.length(F.bin(recent)) - idle_days
    activity_rate = active_days / (span_days + 2)
    last_week_days = F.bit_count(recent.bitwiseAND(2**HORIZON_DAYS - 1))
    return [
        F.log(active_days),
        F.log1p(idle_days),
        F.log1p(last_week_days),
        activity_rate,
        -idle_days * F.log(1 - activity_rate),
    ]
