"""User-level metrics: activity volumes and their distributions, profiles and attribute history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidegauge.functions.numbers import count_if, safe_divide, sum_if, sum_columns
from tidegauge.functions.reshape import unpivot_values
from tidegauge.operators.facts import sighting
from tidegauge.operators.traffic import count_actions, count_events
from tidegauge.schemas import ATTRIBUTES, FACT_KEY, FEED, MESSAGE
from tidegauge.sources.events import Events

VOLUME_COLUMNS = ("views", "likes", "messages_sent", "messages_received")
SENDER = "sender"
RECEIVER = "receiver"

_QUANTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75, "q99": 0.99}
_DAY_MEASURE_KEY = ("event_date", "measure")


def explode_user_roles(events: Events) -> DataFrame:
    """Return one row per event and non-null user, with their ``role``: feed, sender or receiver."""
    feed_df = events.feed.withColumn("role", F.lit(FEED))
    senders_df = events.messages.withColumn("role", F.lit(SENDER))
    receivers_df = events.messages.withColumns(
        {"role": F.lit(RECEIVER), "user_id": F.col("receiver_id")}
    )
    roles_df = feed_df.unionByName(
        senders_df.unionByName(receivers_df), allowMissingColumns=True
    )
    return roles_df.where(F.isnotnull("user_id")).select(
        "user_id", "role", "event_date", "action"
    )


def compute_user_volumes(events: Events, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``VOLUME_COLUMNS`` and ``feed_rows`` per user, over all time or by ``event_date``."""
    return (
        explode_user_roles(events)
        .groupBy("user_id", *by)
        .agg(
            count_if(f"role = '{FEED}'", "feed_rows"),
            *count_actions(),
            count_if(f"role = '{SENDER}'", "messages_sent"),
            count_if(f"role = '{RECEIVER}'", "messages_received"),
        )
    )


def _unpivot_daily_volumes(events: Events) -> DataFrame:
    unpivot_expr = unpivot_values({name: name for name in VOLUME_COLUMNS}, "measure")
    return (
        compute_user_volumes(events.timed(), ["event_date"])
        .select(*FACT_KEY, unpivot_expr)
        .where("value > 0")
    )


def top_users(events: Events, top_n: int = 10) -> DataFrame:
    """Return the top users per day and volume measure, with their ``share`` of the daily total.

    Ties go to the smaller user ID. Each task keeps only its local top N before the ranking shuffle.
    """
    volumes_df = _unpivot_daily_volumes(events)
    rank_window = Window.partitionBy(*_DAY_MEASURE_KEY).orderBy(
        F.desc("value"), "user_id"
    )
    ranked_df = volumes_df.withColumn("place", F.row_number().over(rank_window))
    totals_df = volumes_df.groupBy(*_DAY_MEASURE_KEY).agg(F.sum("value").alias("total"))
    return (
        ranked_df.where(F.col("place") <= top_n)
        .join(totals_df, list(_DAY_MEASURE_KEY))
        .select(
            *_DAY_MEASURE_KEY,
            "place",
            "user_id",
            "value",
            safe_divide("value", "total").alias("share"),
        )
    )


def compute_engagement_quantiles(
    events: Events, iqr_multiplier: float = 4
) -> DataFrame:
    """Compute exact daily quantiles and outlier counts for each volume, excluding zero values.

    Quantiles are computed from a histogram. ``n`` events produce fewer than ``sqrt(2n)`` distinct
    values, so the histogram stays small even when the number of users is large.
    """
    histogram_df = (
        _unpivot_daily_volumes(events)
        .groupBy(*_DAY_MEASURE_KEY, "value")
        .agg(F.count("*").alias("users"))
    )
    exact_quantiles = F.percentile("value", list(_QUANTILES.values()), F.col("users"))
    quantile_cols = {
        name: F.col("quantiles")[index] for index, name in enumerate(_QUANTILES)
    }
    return (
        histogram_df.withColumn(
            "quantiles", exact_quantiles.over(Window.partitionBy(*_DAY_MEASURE_KEY))
        )
        .withColumns(quantile_cols)
        .groupBy(*_DAY_MEASURE_KEY)
        .agg(
            F.sum("users").alias("n_users"),
            *(F.first(name).alias(name) for name in _QUANTILES),
            F.max("value").alias("max_value"),
            sum_if(
                f"value > q75 + {iqr_multiplier} * (q75 - q25)", "users", "n_outliers"
            ),
        )
    )


def user_profiles(events: Events) -> DataFrame:
    """Build a lifetime profile per active user, with their longest streak and latest attributes.

    Each attribute independently takes its latest non-null value. Ties take the greatest value.
    """
    daily_df = (
        events.identified()
        .combined()
        .groupBy(*FACT_KEY, *ATTRIBUTES)
        .agg(
            F.min("time").alias("first_seen"),
            F.max("time").alias("last_seen"),
            *count_events(),
        )
    )
    user_window = Window.partitionBy("user_id").orderBy("event_date")
    streak_start = F.max(F.expr("if(days_since <= 1, NULL, event_date)")).over(
        user_window
    )
    return (
        daily_df.withColumn(
            "days_since",
            F.datediff("event_date", F.lag("event_date").over(user_window)),
        )
        .withColumn("streak", F.datediff("event_date", streak_start).cast("bigint") + 1)
        .groupBy("user_id")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            count_if("days_since IS DISTINCT FROM 0", "active_days"),
            F.max("streak").alias("longest_streak"),
            *sum_columns("views", "likes"),
            F.sum("messages").alias("messages_sent"),
            *map(_latest_non_null, ATTRIBUTES),
        )
    )


def _latest_non_null(attribute: str) -> Column:
    timestamped_value = F.when(F.isnotnull(attribute), F.struct("last_seen", attribute))
    return F.max(timestamped_value)[attribute].alias(attribute)


def attribute_history(events: Events) -> DataFrame:
    """Build an SCD Type 2 history of each user's gender, age and OS, with numbered versions.

    Daily attributes are resolved as in the fact table. ``valid_to`` is exclusive, and null for the
    current version. Inactive days do not close a version.
    """
    daily_df = (
        events.identified()
        .combined()
        .groupBy(*FACT_KEY, "source", *ATTRIBUTES)
        .agg(F.min("time").alias("time"))
        .repartition("user_id")
        .groupBy(*FACT_KEY)
        .agg(F.min(sighting(F.col("source") == MESSAGE)).alias("sighting"))
        .select(*FACT_KEY, *(f"sighting.{name}" for name in ATTRIBUTES))
    )
    user_window = Window.partitionBy("user_id").orderBy("event_date")
    attributes = F.struct(*ATTRIBUTES)
    flagged_df = daily_df.withColumn(
        "is_new", ~attributes.eqNullSafe(F.lag(attributes).over(user_window))
    )
    return flagged_df.where("is_new").select(
        "user_id",
        F.row_number().over(user_window).alias("version"),
        *ATTRIBUTES,
        F.col("event_date").alias("valid_from"),
        F.lead("event_date").over(user_window).alias("valid_to"),
    )


def is_in_panel(share: float) -> Column:
    """Return whether ``user_id`` is in a deterministic sample of users.

    Membership depends only on a hash of the ID, so it is consistent across runs and tables, and a
    larger sample is a superset of a smaller one.
    """
    if not 0 < share <= 1:
        raise ValueError("share must be above 0 and at most 1")
    max_hash = int(share * 2**64) - 2**63 - 1
    return F.isnotnull("user_id") & (F.xxhash64("user_id") <= max_hash)
