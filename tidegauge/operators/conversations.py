"""User-to-user messaging analytics: traffic, replies, unanswered messages and spam bursts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidegauge.functions.clock import (
    HOUR,
    QUARTER_HOUR,
    floor_time,
    start_of_day,
    seconds,
)
from tidegauge.functions.numbers import sum_columns
from tidegauge.functions.reshape import fan_out
from tidegauge.operators.ordered import (
    cumulative_frame,
    preceding_frame,
    partition_with_lookback,
    with_previous,
    with_running_total,
)
from tidegauge.scratch import stored
from tidegauge.sources.events import Events, filter_user_to_user_messages, identified

PAIR_KEY = ("user_a", "user_b")


def _with_pair_key(messages: DataFrame) -> DataFrame:
    id_cols = ("user_id", "receiver_id")
    pair_cols = {"user_a": F.least(*id_cols), "user_b": F.greatest(*id_cols)}
    return filter_user_to_user_messages(messages).withColumns(pair_cols)


def aggregate_conversations(messages: DataFrame) -> DataFrame:
    """Aggregate traffic in both directions for each user pair with at least one message.

    ``user_a`` has the smaller id. Messages with a null time are counted but add no active day.
    """
    daily_stats = (
        _with_pair_key(messages)
        .groupBy(*PAIR_KEY, "event_date")
        .agg(
            F.count_if(F.col("user_id") == F.col("user_a")).alias("a_to_b"),
            F.count_if(F.col("user_id") == F.col("user_b")).alias("b_to_a"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
        )
    )
    return daily_stats.groupBy(*PAIR_KEY).agg(
        *sum_columns("a_to_b", "b_to_a"),
        (F.least(F.sum("a_to_b"), F.sum("b_to_a")) > 0).alias("is_mutual"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.count("event_date").alias("active_days"),
    )


def find_replies(messages: DataFrame) -> DataFrame:
    """Return messages that directly follow one from the other user, with the delay as ``wait_s``.

    Conversations are ordered by time, with ties broken by ascending sender id.
    """
    pair_messages = _with_pair_key(
        identified(messages).select("user_id", "receiver_id", "time").distinct()
    )
    pair_messages = with_previous(
        pair_messages, by=PAIR_KEY, order=["time", "user_id"], piece=F.to_date("time")
    )
    wait_seconds = seconds(F.col("time") - F.col("previous.time"))
    replies = pair_messages.where(F.col("previous.user_id") != F.col("user_id"))
    return replies.select(
        "user_id", "receiver_id", "time", wait_seconds.alias("wait_s")
    )


def compute_reply_times(messages: DataFrame) -> DataFrame:
    """Compute each user's reply count, distinct partners, and median and maximum reply time.

    The exact median is computed by ranking a user's distinct wait times in one-hour ranges, so no
    single task holds all the rows of a skewed key such as a support account.
    """
    replies = stored(find_replies(messages).drop("time"))
    user_stats = replies.groupBy("user_id").agg(
        F.count("*").alias("n_replies"),
        F.count_distinct("receiver_id").alias("n_partners"),
        F.max("wait_s").alias("max_wait_s"),
    )
    wait_counts = replies.groupBy("user_id", "wait_s").agg(F.count("*").alias("n"))
    wait_bucket = F.floor(F.col("wait_s") / HOUR.total_seconds())
    medians = (
        with_running_total(
            wait_counts, "n", by=["user_id"], order=["wait_s"], piece=wait_bucket
        )
        .where("total / 2 BETWEEN running_total - n AND running_total")
        .groupBy("user_id")
        .agg(F.avg("wait_s").alias("median_wait_s"))
    )
    return user_stats.join(medians, "user_id").select(
        "user_id", "n_replies", "n_partners", "median_wait_s", "max_wait_s"
    )


def unanswered(messages: DataFrame, timeout: timedelta = HOUR) -> DataFrame:
    """Return messages that the receiver did not reply to within ``timeout``.

    The replies in a bucket of width ``timeout`` cover one contiguous interval of earlier messages,
    so each message is compared with at most two intervals, regardless of conversation volume.
    """
    bucketed = filter_user_to_user_messages(messages).withColumn(
        "slot", floor_time("time", timeout)
    )
    answered_intervals = (
        bucketed.groupBy("user_id", "receiver_id", "slot")
        .agg((F.min("time") - timeout).alias("since"), F.max("time").alias("until"))
        .select(
            F.col("receiver_id").alias("asker"),
            F.col("user_id").alias("answerer"),
            F.explode(F.array("slot", F.col("slot") - timeout)).alias("covered_slot"),
            "since",
            "until",
        )
    )
    is_answered = [
        F.col("user_id") == F.col("asker"),
        F.col("receiver_id") == F.col("answerer"),
        F.col("slot") == F.col("covered_slot"),
        F.col("time") >= F.col("since"),
        F.col("time") < F.col("until"),
    ]
    return bucketed.join(answered_intervals, is_answered, "left_anti").drop("slot")


def message_bursts(
    messages: DataFrame, window: timedelta = QUARTER_HOUR, min_receivers: int = 20
) -> DataFrame:
    """Find likely spammers: senders with at least ``min_receivers`` receivers in a sliding window.

    Returns each sender's peak distinct receiver count, when it first occurred and the message count
    at that time. To avoid a self-join, each message emits an increment when sent and a decrement
    one window later. A running sum of these deltas gives the counts at any time.
    """
    message_counts = (
        filter_user_to_user_messages(identified(messages))
        .groupBy("user_id", "receiver_id", "time")
        .agg(F.count("*").alias("n"))
    )
    time = F.col("time")
    receiver_window = Window.partitionBy("user_id", "piece", "receiver_id").orderBy(
        time
    )
    intervals = partition_with_lookback(
        message_counts.withColumn("expiry", time + window), window
    ).withColumns(
        {
            "joins": F.when(F.lag("expiry").over(receiver_window) > time, 0).otherwise(
                1
            ),
            "leaves": F.when(
                F.lead(time).over(receiver_window) < F.col("expiry"), 0
            ).otherwise(1),
        }
    )
    increment = {"time": "time", "receivers": "joins", "messages": "n"}
    decrement = {"time": "expiry", "receivers": "-leaves", "messages": "-n"}
    deltas = (
        intervals.select("user_id", "piece", fan_out([increment, decrement]))
        .groupBy("user_id", "piece", "time")
        .agg(*sum_columns("receivers", "messages"))
    )
    running_window = cumulative_frame(
        Window.partitionBy("user_id", "piece").orderBy(time)
    )
    running_counts = deltas.withColumns(
        {x: F.sum(x).over(running_window) for x in ("receivers", "messages")}
    )
    # The receiver count only increases on a send, so its first peak is always at a send time.
    peak = F.min(F.struct(-F.col("receivers"), "time", "receivers", "messages"))
    return (
        running_counts.where(
            (F.to_date(time) == F.col("piece")) & (F.col("receivers") >= min_receivers)
        )
        .groupBy("user_id")
        .agg(peak.alias("peak"))
        .select(
            "user_id",
            F.col("peak.receivers").alias("peak_receivers"),
            F.col("peak.time").alias("peak_time"),
            F.col("peak.messages").alias("peak_messages"),
        )
    )


def get_receiver_os_as_of(events: Events, receiver_times: DataFrame) -> DataFrame:
    """Look up ``receiver_os`` for each distinct ``receiver_id`` and ``time`` in ``receiver_times``.

    Messages record only the sender's OS. The receiver's comes from their latest event with a
    non-null OS at or before that time, or is null if there is none. Ties use the smallest OS value.

    Most users have one OS per day, so a daily summary resolves most lookups. Events are sorted only
    for days with multiple OS values, partitioned by receiver and day. Lookups are deduplicated to
    one row per receiver and time, regardless of message volume.
    """
    day_keys = ["receiver_id", "event_date"]
    # A null OS distinguishes lookup rows from observations.
    lookups = (
        receiver_times.select(*day_keys, "time")
        .distinct()
        .withColumn("os", F.lit(None).cast("string"))
    )
    observations = events.identified().combined().where(F.isnotnull("os"))
    observations = observations.selectExpr(
        "user_id AS receiver_id", "event_date", "time", "os"
    )
    daily_os = stored(_get_daily_os_bounds(observations.union(lookups), day_keys))

    multi_os_days = daily_os.where("is_mixed").select(*day_keys)
    intraday_window = cumulative_frame(
        Window.partitionBy(*day_keys).orderBy("time", F.desc_nulls_last("os"))
    )
    same_day_os = F.when(
        F.expr("time >= first_seen"), F.coalesce("current_os", "closing_os")
    )
    return (
        observations.distinct()
        .join(multi_os_days, day_keys, "left_semi")
        .union(lookups)
        .withColumn("current_os", F.last("os", ignorenulls=True).over(intraday_window))
        .where(F.isnull("os"))
        .join(daily_os, day_keys)
        .select(
            "receiver_id",
            "time",
            F.coalesce(same_day_os, "opening_os").alias("receiver_os"),
        )
    )


def _get_daily_os_bounds(timeline: DataFrame, day_keys: list[str]) -> DataFrame:
    """Return the opening and closing OS for each day on which a user received a message."""
    is_observation = F.isnotnull("os")
    latest_first = F.struct(start_of_day("event_date") - F.col("last"), "os")
    prior_days_window = preceding_frame(
        Window.partitionBy("receiver_id").orderBy("event_date")
    )
    return (
        timeline.groupBy(*day_keys, "os")
        .agg(F.min("time").alias("first"), F.max("time").alias("last"))
        .repartition("receiver_id")
        .groupBy(*day_keys)
        .agg(
            F.min(F.when(is_observation, F.col("first"))).alias("first_seen"),
            F.min(F.when(is_observation, latest_first))["os"].alias("closing_os"),
            (F.count("os") > 1).alias("is_mixed"),
            F.bool_or(~is_observation).alias("is_asked"),
        )
        .withColumn(
            "opening_os", F.last("closing_os", ignorenulls=True).over(prior_days_window)
        )
        .where("is_asked")
    )


def message_flows(events: Events) -> DataFrame:
    """Count daily messages and distinct sender-receiver pairs by sender OS and receiver OS."""
    message_counts = stored(
        events.identified()
        .messages.where(F.isnotnull("receiver_id"))
        .groupBy(
            "receiver_id",
            "event_date",
            "time",
            "user_id",
            F.col("os").alias("sender_os"),
        )
        .agg(F.count("*").alias("messages"))
    )
    return (
        message_counts.join(
            get_receiver_os_as_of(events, message_counts), ["receiver_id", "time"]
        )
        .groupBy("event_date", "sender_os", "receiver_os")
        .agg(
            F.sum("messages").alias("messages"),
            F.count_distinct("user_id", "receiver_id").alias("n_pairs"),
        )
    )
