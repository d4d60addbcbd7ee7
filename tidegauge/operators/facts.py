"""The fact table: daily feed and messenger activity per user.

Each row has up to three parts: feed activity, messages sent and messages received. These are
aggregated separately, then unioned and summed, which gives the result of two full outer joins
without a join. To avoid skew, an account with millions of contacts is never collected in one task:
messages are counted per pair first, and each pair adds one contact to its sender and its receiver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from tidegauge.functions.numbers import sum_columns
from tidegauge.functions.reshape import fan_out, segments
from tidegauge.operators.skew import build_bloom_filter, apply_bloom_filter
from tidegauge.operators.traffic import count_actions, count_events
from tidegauge.schemas import (
    ATTRIBUTES,
    FACT_KEY,
    FEED_MEASURES,
    MEASURES,
    MESSAGE,
    MESSAGE_MEASURES,
    TIME,
    USER_DAILY,
    build_schema,
)
from tidegauge.scratch import stored
from tidegauge.sources.events import Events, identified

_COLUMN_TYPES = {field.name: field.dataType for field in USER_DAILY}

FACT_DELTA_SCHEMA = build_schema(
    **{name: _COLUMN_TYPES[name] for name in (*FACT_KEY, *MEASURES)},
    sighting=build_schema(
        is_message=BooleanType(), time=TIME, **{x: _COLUMN_TYPES[x] for x in ATTRIBUTES}
    ),
)


def user_daily(events: Events) -> DataFrame:
    """Return one row per user and day with feed activity, sent messages or received messages.

    ``users_sent`` and ``users_received`` count distinct non-null users. Gender, age and OS come
    from the user's earliest feed row that day, else their earliest sent message, else are null.
    """
    feed = _aggregate_feed_partials(events.feed)
    messages = _aggregate_message_partials(events.messages)
    return facts_from_deltas(feed.unionByName(messages, allowMissingColumns=True))


def build_feed_user_daily(feed: DataFrame) -> DataFrame:
    """Build the feed part of ``user_daily``: attributes, likes and views."""
    return facts_from_deltas(_aggregate_feed_partials(feed), FEED_MEASURES)


def build_message_user_daily(messages: DataFrame) -> DataFrame:
    """Build the messenger part of ``user_daily``: messages and contacts in both directions."""
    return facts_from_deltas(_aggregate_message_partials(messages), MESSAGE_MEASURES)


def compute_affected_facts(events: Events, new_events: DataFrame) -> DataFrame:
    """Recompute the ``user_daily`` rows affected by ``new_events``, a subset of combined events.

    A Bloom filter drops most unrelated events before aggregation.
    """
    user_days = new_events.selectExpr(
        "explode(array(user_id, receiver_id)) AS user_id", "event_date"
    )
    affected_keys = stored(user_days.dropna().distinct())
    bloom_filter = build_bloom_filter(affected_keys)
    feed = apply_bloom_filter(events.feed, bloom_filter, FACT_KEY)
    messages = apply_bloom_filter(
        events.messages, bloom_filter, FACT_KEY, ["receiver_id", "event_date"]
    )
    return user_daily(Events(feed, messages)).join(
        affected_keys, list(FACT_KEY), "left_semi"
    )


def contact_tallies(rows: DataFrame) -> DataFrame:
    """Aggregate combined events by user, day and receiver. Feed events have a null receiver."""
    first_snapshot = F.min(sighting(F.col("source") == MESSAGE)).alias("sighting")
    return rows.groupBy(*FACT_KEY, "receiver_id").agg(first_snapshot, *count_events())


def compute_fact_deltas(pair_counts: DataFrame) -> DataFrame:
    """Convert ``contact_tallies`` output to fact deltas. Only ``is_new`` pairs add a contact.

    This makes deltas additive across batches, unlike fact rows.
    """
    feed = pair_counts.where("user_id IS NOT NULL AND feed_rows > 0").select(
        *FACT_KEY, *FEED_MEASURES
    )
    return sum_deltas(
        feed.unionByName(
            _explode_sender_and_receiver(pair_counts, "is_new"),
            allowMissingColumns=True,
        )
    )


def sum_deltas(deltas: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Merge deltas per user and day, keeping the minimum ``sighting`` and summing each measure."""
    return deltas.groupBy(*FACT_KEY).agg(
        F.min("sighting").alias("sighting"), *sum_columns(*measures)
    )


def facts_from_deltas(
    deltas: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Aggregate deltas into one fact row per user and day."""
    attributes = (f"sighting.{name}" for name in ATTRIBUTES)
    totals = sum_deltas(deltas, measures)
    return totals.select(*FACT_KEY, *attributes, *measures).fillna(0, list(measures))


def detect_fact_changes(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return new and changed rows, with ``change`` set to ``inserted`` or ``updated``."""
    values = F.struct(*ATTRIBUTES, *MEASURES)
    before = existing.select(*FACT_KEY, values.alias("before"))
    change = F.when(F.isnull("before"), "inserted").when(
        F.col("before") != values, "updated"
    )
    compared = incoming.join(before, list(FACT_KEY), "left").withColumn(
        "change", change
    )
    return compared.where(F.isnotnull("change")).drop("before")


def aggregate_by_dimension(facts: DataFrame, dimension: str) -> DataFrame:
    """Sum the six measures by day and one attribute. Nulls form their own group.

    The contact measures are sums of per-user counts, so they count pairs, not distinct users.
    """
    return facts.groupBy("event_date", dimension).agg(*sum_columns(*MEASURES))


def audience_slices(
    facts: DataFrame, dimensions: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Compute each ``aggregate_by_dimension`` in one pass, by ``dimension`` and ``segment``."""
    preaggregated = facts.groupBy("event_date", *dimensions).agg(
        *sum_columns(*MEASURES)
    )
    return (
        preaggregated.select("event_date", fan_out(segments(dimensions)), *MEASURES)
        .groupBy("event_date", "dimension", "segment")
        .agg(*sum_columns(*MEASURES))
    )


def sighting(is_message: Column) -> Column:
    """Build a sortable attribute snapshot whose minimum gives the user's attributes for the day.

    Feed events sort before messages, then by time. Ties are broken by the smallest gender, age and
    OS, so the result does not depend on row order.
    """
    return F.struct(is_message.alias("is_message"), "time", *ATTRIBUTES)


def _aggregate_feed_partials(feed: DataFrame) -> DataFrame:
    # With the attributes in the grouping key, the large table needs only a hash aggregate. Taking
    # the minimum struct needs a sort, which then runs on about one row per user and day.
    return (
        identified(feed)
        .groupBy(*FACT_KEY, *ATTRIBUTES)
        .agg(F.min("time").alias("time"), *count_actions())
        .select(*FACT_KEY, sighting(F.lit(False)).alias("sighting"), *FEED_MEASURES)
    )


def _aggregate_message_partials(messages: DataFrame) -> DataFrame:
    pairs = messages.where(F.isnotnull("time")).groupBy(
        "user_id", "receiver_id", "event_date"
    )
    first_snapshot = F.min(sighting(F.lit(True))).alias("sighting")
    return _explode_sender_and_receiver(
        pairs.agg(F.count("*").alias("messages"), first_snapshot)
    )


def _explode_sender_and_receiver(
    pairs: DataFrame, contact_condition: str = "true"
) -> DataFrame:
    null_defaults = dict.fromkeys(["sighting", *MESSAGE_MEASURES], "NULL")
    sender = null_defaults | {
        "user_id": "user_id",
        "sighting": "sighting",
        "messages_sent": "messages",
        "users_sent": f"int({contact_condition} AND receiver_id IS NOT NULL)",
    }
    receiver = null_defaults | {
        "user_id": "receiver_id",
        "messages_received": "messages",
        "users_received": f"int({contact_condition} AND user_id IS NOT NULL)",
    }
    return pairs.select("event_date", fan_out([sender, receiver])).where(
        F.isnotnull("user_id")
    )
