"""Tests for micro-batch boundaries, batch replay, exact thresholds and state store size."""

from __future__ import annotations

import time
from dataclasses import replace
from datetime import datetime, timedelta
from urllib.parse import urlparse

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.building import (
    action,
    at,
    list_data_files,
    make_events,
    make_df,
    message,
    collect_sorted_rows,
)
from tests.comparing import assert_matches_sql, assert_same_rows
from tidegauge.functions.clock import HOUR, QUARTER_HOUR
from tidegauge.operators.facts import user_daily
from tidegauge.operators.skew import TASK_ROWS_SETTING
from tidegauge.plans import live
from tidegauge.schemas import (
    BIGINT,
    DATE,
    FEED_ACTIONS,
    FEED_EVENT_COLUMNS,
    MESSAGE_ACTIONS,
    build_schema,
)
from tidegauge.scratch import new_scratch_path
from tidegauge.sources.events import Events
from tidegauge.sources.folder import load_events, load_feed, load_messages
from tidegauge.streaming.alerts import alerts_job, segment_alerts_job
from tidegauge.streaming.daily import daily_kpis_job, user_daily_job
from tidegauge.streaming.deltas import DeltaTable
from tidegauge.streaming.feed import dedup_job, sessions_job
from tidegauge.streaming.metrics import active_users_job, bucket_metrics_job
from tidegauge.streaming.replay import replay, replay_events
from tidegauge.streaming.runner import Sink, checkpoint_path, run_available_now, start
from tidegauge.streaming.sources import read_event_streams, read_clock_stream
from tidegauge.streaming.unanswered import unanswered_job
from tidegauge.streaming.watchdog import watchdog_job

pytestmark = pytest.mark.usefixtures("concurrently")


@pytest.fixture(scope="module")
def spark(spark):
    """Return a session with two shuffle partitions to limit the number of state stores."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return session


class StreamInput:
    """Temporary file source and output directories for a streaming test."""

    def __init__(self, spark) -> None:
        base_dir = new_scratch_path(spark, "inbox")
        self.spark = spark
        self.paths = f"{base_dir}/feed", f"{base_dir}/messages"
        self.output = f"{base_dir}/output"

    def deliver(self, feed=(), messages=()) -> Events:
        dfs = make_df(self.spark, feed, FEED_ACTIONS), make_df(
            self.spark, messages, MESSAGE_ACTIONS
        )
        for df, path in zip(dfs, self.paths, strict=True):
            df.coalesce(1).write.mode("append").parquet(path)
        return read_event_streams(self.spark, *self.paths)


def count_state_rows(sink) -> int:
    query = sink.start(availableNow=True)
    query.awaitTermination()
    return sum(operator.numRowsTotal for operator in query.lastProgress.stateOperators)


def run_with_batch_replay(job):
    """Fail a job after it writes a batch but before Spark commits it, then restart it."""
    sink = next(job)

    def write_then_fail(batch_df, batch_id):
        sink.write_batch(batch_df, batch_id)
        raise RuntimeError("killed")

    with pytest.raises(StreamingQueryException, match="killed"):
        run_available_now([replace(sink, write_batch=write_then_fail)])
    return run_available_now([sink])[sink.name].read()


def test_verdicts_do_not_depend_on_batch_boundaries(spark, awkward):
    tables = replay_events(alerts_job, load_events(spark, awkward), deliveries=6)
    assert_matches_sql(tables["buckets"].read(), live.CLOSED_BUCKETS_SQL, awkward)
    verdicts_df = tables["verdicts"].read().drop("drop_vs_previous")
    assert_matches_sql(verdicts_df, live.CLOSED_VERDICTS_SQL, awkward)
    assert_matches_sql(tables["alerts"].read(), live.LIVE_ALERT_RECORDS_SQL, awkward)


@pytest.mark.parametrize(
    ("job", "load", "table", "sql"),
    [
        (segment_alerts_job, load_feed, "alerts", live.CLOSED_SEGMENT_ALERTS_SQL),
        (active_users_job, load_feed, "active_users", live.HOURLY_USERS_SQL),
        (sessions_job, load_feed, "sessions", live.ENDED_SESSIONS_SQL),
        (unanswered_job, load_messages, "unanswered", live.UNANSWERED_SQL),
    ],
    ids=["segment alerts", "active users", "sessions", "unanswered"],
)
def test_results_do_not_depend_on_batch_boundaries(spark, tiny, job, load, table, sql):
    result_df = replay(job, load(spark, tiny), deliveries=4)[table].read()
    assert_matches_sql(result_df.drop("batch_id"), sql, tiny)


def test_bucket_stays_open_until_slower_source_watermark_advances(spark):
    stream_input = StreamInput(spark)
    feed = [action("29 10:00", 1), action("29 15:00", 1)]
    events = stream_input.deliver(feed, [message("29 11:14", 1, 2)])
    assert (
        run_available_now(bucket_metrics_job(events, stream_input.output))["buckets"]
        .read()
        .isEmpty()
    )
    events = stream_input.deliver([action("29 15:01", 1)], [message("29 11:15", 1, 2)])
    closed_buckets_df = run_available_now(
        bucket_metrics_job(events, stream_input.output)
    )["buckets"].read()
    assert collect_sorted_rows(closed_buckets_df, "hm", "views") == [("10:00", 1)]


@pytest.mark.parametrize("quiet", ["feed", "messages"])
def test_buckets_close_after_restart_with_one_idle_source(spark, quiet):
    stream_input = StreamInput(spark)
    active_source = "feed" if quiet == "messages" else "messages"

    def make_batch(source, *times):
        times = [f"29 {time_of_day}" for time_of_day in times]
        return {
            source: [
                action(ts, 1) if source == "feed" else message(ts, 1, 2) for ts in times
            ]
        }

    initial_events = stream_input.deliver(
        **make_batch(active_source, "10:00"),
        **make_batch(quiet, "10:00", "11:00", "15:00"),
    )
    assert (
        run_available_now(alerts_job(initial_events, stream_input.output))["buckets"]
        .read()
        .isEmpty()
    )
    tables = run_available_now(
        alerts_job(
            stream_input.deliver(**make_batch(active_source, "15:01")),
            stream_input.output,
        )
    )
    assert (tables["buckets"].read().count(), tables["verdicts"].read().count()) == (
        2,
        12,
    )

    final_events = stream_input.deliver(
        **make_batch(active_source, "20:00"), **make_batch(quiet, "20:00")
    )
    buckets_df = run_available_now(
        bucket_metrics_job(final_events, stream_input.output)
    )["buckets"].read()
    counts = collect_sorted_rows(
        buckets_df.where("hm = '15:00'"),
        "user_feed",
        "views",
        "user_message",
        "message",
    )
    assert counts == [(1, 1, 1, 1)]


def test_alert_record_compares_against_pre_restart_bucket(spark):
    stream_input = StreamInput(spark)
    baseline_feed = [
        action(at("29 10:00") + i * QUARTER_HOUR, 1) for i in range(4) for _ in range(4)
    ]
    initial_events = stream_input.deliver(
        [*baseline_feed, action("29 12:00", 1)], [message("29 20:00", None, 2)]
    )
    assert (
        run_available_now(alerts_job(initial_events, stream_input.output))["verdicts"]
        .read()
        .count()
        == 4 * 6
    )
    for feed in ([action("29 14:00", 1)], []):
        alerts_df = run_available_now(
            alerts_job(stream_input.deliver(feed), stream_input.output)
        )["alerts"].read()
        expected_text = (
            "Metric views: current value 1.00, drop from the previous value 75.00%"
        )
        assert collect_sorted_rows(alerts_df) == [
            ("views", at("29 12:00"), 1.0, 0.75, expected_text)
        ]


@pytest.mark.parametrize("start", [datetime(1969, 12, 31, 23), datetime(1600, 1, 1)])
def test_watermarked_jobs_include_events_at_or_before_unix_epoch(spark, start):
    times = [start + i * QUARTER_HOUR for i in range(5)]
    feed = [
        *(action(ts, 1) for ts in times),
        action(times[-1], 2, "x"),
        action(start + 9 * HOUR, 1),
    ]
    events = make_events(spark, feed, [message(start + 9 * HOUR, 1, 2)])

    def replay_and_read(job, table_name):
        return replay(job, events.feed, deliveries=1)[table_name].read()

    alert_tables = replay_events(alerts_job, events, deliveries=1)
    assert collect_sorted_rows(alert_tables["buckets"].read(), "ts", "views") == [
        (ts, 1) for ts in times
    ]
    assert collect_sorted_rows(alert_tables["alerts"].read(), "metric", "ts") == [
        ("user_feed", times[-1])
    ]
    segment_alerts = collect_sorted_rows(replay_and_read(segment_alerts_job, "alerts"))
    assert segment_alerts == [(1, 25, "iOS", "user_feed", times[-1], 2, 1.0, 1.0)]
    assert replay_and_read(dedup_job, "events").count() == len(feed)
    assert collect_sorted_rows(
        replay_and_read(sessions_job, "sessions"), "user_id", "n_events"
    ) == [(1, 5), (2, 1)]
    windows = collect_sorted_rows(replay_and_read(active_users_job, "active_users"))
    assert windows[0][:2] == (start - 3 * QUARTER_HOUR, start + QUARTER_HOUR)
    counts = [window[3:] for window in windows]
    assert counts == [(1, 1), (1, 2), (1, 3), (1, 4), (2, 5), (2, 4), (2, 3), (2, 2)]


def test_state_retains_only_open_buckets_and_bounded_history(spark):
    stream_input = StreamInput(spark)
    times = [at("29 00:00") + i * QUARTER_HOUR for i in range(60)]
    events = stream_input.deliver(
        [action(ts, 1) for ts in times], [message(times[-1], 1, 2)]
    )
    job = alerts_job(events, stream_input.output)
    open_feed_buckets, open_message_buckets = 5, 1
    assert count_state_rows(next(job)) == open_feed_buckets + open_message_buckets
    assert count_state_rows(next(job)) == 6
    state_df = spark.read.format("statestore").load(
        f"{stream_input.output}/checkpoints/verdicts"
    )
    history_df = state_df.selectExpr(
        "explode(value.groupState.recent) AS (metric, recent)"
    )
    history_sizes = dict(
        collect_sorted_rows(history_df.selectExpr("metric", "size(recent)"))
    )
    assert (history_sizes["views"], history_sizes["cr"]) == (8, 21)


def test_event_at_max_allowed_lateness_is_merged_into_session(spark):
    stream_input = StreamInput(spark)
    batches = [
        [action("29 10:00", 1), action("29 11:30", 2, late=-30)],
        [action("29 10:30", 1, late=30), action("29 20:00", 3)],
    ]
    for feed in batches:
        (sink,) = sessions_job(stream_input.deliver(feed).feed, stream_input.output)
        open_session_count = count_state_rows(sink)
    assert collect_sorted_rows(sink.table.read(), "user_id", "n_events") == [
        (1, 2),
        (2, 1),
    ]
    assert open_session_count == 1


def test_sessions_are_not_split_when_large_file_is_replayed_across_tasks(spark):
    spark = spark.newSession()
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    spark.conf.set(TASK_ROWS_SETTING, "100")
    times = [at("29 00:00") + timedelta(minutes=minute) for minute in range(400)]
    feed_df = make_events(
        spark, [*(action(ts, 1) for ts in times), action("29 12:00", 2)]
    ).feed

    def build_sinks(stream_df, output_dir):
        yield from sessions_job(stream_df, output_dir)
        yield Sink.appending(
            stream_df.select(F.spark_partition_id().alias("task")),
            f"{output_dir}/tasks",
        )

    tables = replay(build_sinks, feed_df.coalesce(1), deliveries=1)
    assert collect_sorted_rows(tables["sessions"].read()) == [
        (1, times[0], times[-1], 400, 400, 0)
    ]
    assert (
        max(
            size
            for _, size in collect_sorted_rows(
                tables["tasks"].read().groupBy("task").count()
            )
        )
        <= 200
    )


def test_dedup_accepts_event_at_max_allowed_lateness_then_evicts_state(spark):
    stream_input = StreamInput(spark)
    minutes_per_day = 24 * 60
    batches = [
        [action("01 00:00", 1), action("03 00:00", 2, late=-minutes_per_day)],
        [
            action("01 00:00", 1, late=minutes_per_day),
            action("01 00:00", 3, late=minutes_per_day),
        ],
        [
            action("01 00:00", 4, late=minutes_per_day + 1),
            action(None, 5),
            action("20 00:00", 6),
        ],
    ]
    for feed in batches:
        events_sink, quarantine_sink = dedup_job(
            stream_input.deliver(feed).feed, stream_input.output
        )
        state_row_count = count_state_rows(events_sink)
    assert collect_sorted_rows(events_sink.table.read(), "user_id") == [
        (1,),
        (2,),
        (3,),
        (6,),
    ]
    assert state_row_count == 1
    assert collect_sorted_rows(
        run_available_now([quarantine_sink])["quarantine"].read(), "user_id"
    ) == [(4,), (5,)]


def test_large_replay_adds_state_partitions_to_bound_their_size(spark):
    spark = spark.newSession()
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    spark.conf.set(TASK_ROWS_SETTING, "100")
    feed = [action(f"29 10:0{user_id % 2}", user_id) for user_id in range(300)]
    events_table = replay(dedup_job, make_events(spark, feed * 2).feed)["events"]
    assert collect_sorted_rows(events_table.read(), *FEED_ACTIONS.names) == sorted(feed)
    state_df = spark.read.format("statestore").load(checkpoint_path(events_table.path))
    partition_sizes = [
        size
        for _, size in collect_sorted_rows(state_df.groupBy("partition_id").count())
    ]
    assert sum(partition_sizes) == len(feed) and max(partition_sizes) <= 100


def test_dedup_is_idempotent_on_batch_replay(spark):
    stream_input = StreamInput(spark)
    feed_df = stream_input.deliver([action("29 10:00", 1)] * 3).feed
    deduplicated_df = run_with_batch_replay(dedup_job(feed_df, stream_input.output))
    assert collect_sorted_rows(deduplicated_df, *FEED_EVENT_COLUMNS) == [
        action("29 10:00", 1)[:-1]
    ]


def test_facts_are_idempotent_on_batch_replay(spark):
    stream_input = StreamInput(spark)
    events = stream_input.deliver([action("22 10:00", 9)], [message("22 10:00", 1, 2)])
    run_available_now(user_daily_job(events, stream_input.output))
    events = stream_input.deliver(
        messages=[message("22 09:00", 1, 2, who=(0, 9, "x"), late=9000)]
    )
    facts_df = run_with_batch_replay(user_daily_job(events, stream_input.output))
    assert collect_sorted_rows(
        facts_df, "user_id", "os", "messages_sent", "users_sent", "users_received"
    ) == [
        (1, "x", 2, 1, 0),
        (2, None, 0, 0, 1),
        (9, "iOS", 0, 0, 0),
    ]


def test_kpis_are_idempotent_on_batch_replay(spark):
    stream_input = StreamInput(spark)
    events = stream_input.deliver([action("21 10:00", 1), action("22 10:00", 1)])
    run_available_now(daily_kpis_job(events, stream_input.output))
    events = stream_input.deliver([action("22 09:00", 1, "like", late=9000)])
    kpis_df = run_with_batch_replay(daily_kpis_job(events, stream_input.output))
    assert collect_sorted_rows(kpis_df, "dau_feed", "likes", "views") == [
        (1, 0, 1),
        (1, 1, 1),
    ]


def test_batches_in_date_partition_are_compacted_into_few_files(spark):
    schema = build_schema(event_date=DATE, id=BIGINT)
    day = at("29 00:00").date()
    table = DeltaTable(spark, new_scratch_path(spark, "deltas"), schema)
    for batch_id in [*range(8), 7, *range(8, 12)]:
        table.add(make_df(spark, [(day, batch_id)], schema), [day], batch_id)
        assert len(table.read([day]).inputFiles()) == (batch_id + 1).bit_count()
    assert collect_sorted_rows(table.read(), "id") == [(i,) for i in range(12)]
    assert len(list_data_files(urlparse(table.path).path)) == 4


def test_incremental_batches_bound_file_count_and_write_only_affected_users(spark):
    stream_input = StreamInput(spark)
    (sink,) = user_daily_job(stream_input.deliver(), stream_input.output)
    feed = [action("29 10:00", user_id) for user_id in range(50)]
    messages = []
    sink.write_batch(make_events(spark, feed).combined(), 1)
    for batch_id in range(2, 21):
        messages.append(message(f"29 11:{batch_id:02}", 1, batch_id // 2 + 1))
        previous_files = set(sink.table.read().inputFiles())
        sink.write_batch(
            make_events(spark, messages=messages[-1:]).combined(), batch_id
        )
        current_files = set(sink.table.read().inputFiles())
        assert len(current_files) == batch_id.bit_count()
        is_compaction_batch = batch_id % 2 == 0
        if not is_compaction_batch:
            written_df = spark.read.parquet(*current_files - previous_files)
            assert collect_sorted_rows(written_df, "user_id") == [
                (1,),
                (batch_id // 2 + 1,),
            ]
    assert len(list_data_files(urlparse(stream_input.output).path)) <= 2 * 5
    assert_same_rows(sink.table.read(), user_daily(make_events(spark, feed, messages)))


def test_kpis_do_not_depend_on_batch_boundaries(spark, awkward):
    tables = replay_events(daily_kpis_job, load_events(spark, awkward), deliveries=7)
    assert_matches_sql(tables["daily_kpis"].read(), live.ROUNDED_KPIS_SQL, awkward)


def test_unanswered_job_is_idempotent_on_batch_replay_and_evicts_expired_state(spark):
    stream_input = StreamInput(spark)
    initial_events = stream_input.deliver(
        messages=[message("29 10:00", 1, 2), message("29 10:00", 1, 3)]
    )
    run_available_now(unanswered_job(initial_events.messages, stream_input.output))
    next_events = stream_input.deliver(
        messages=[message("29 11:00", 2, 1), message("29 13:00", 5, 6)]
    )
    unanswered_df = run_with_batch_replay(
        unanswered_job(next_events.messages, stream_input.output)
    )
    assert collect_sorted_rows(unanswered_df, "user_id", "receiver_id") == [(1, 3)]
    pending_df = spark.read.parquet(f"{stream_input.output}/pending/half=1")
    assert collect_sorted_rows(pending_df, "user_id") == [(2,), (5,)]


def test_unanswered_job_preserves_duplicate_messages(spark):
    stream_input = StreamInput(spark)
    duplicates = [message("29 10:00", 1, 2)] * 20_001
    messages_df = stream_input.deliver(
        messages=[*duplicates, message("29 13:00", 5, 6)]
    ).messages
    assert run_available_now(unanswered_job(messages_df, stream_input.output))[
        "unanswered"
    ].read().count() == len(duplicates)


def test_watchdog_distinguishes_silent_from_lagging_source_and_detects_recovery(spark):
    def make_feed_rows(
        start_minute: int, end_minute: int, delay_minutes: int
    ) -> list[tuple]:
        times = (
            at("29 10:00") + timedelta(minutes=minute - delay_minutes)
            for minute in range(start_minute, end_minute)
        )
        return [action(event_time, 1, late=delay_minutes) for event_time in times]

    # The feed is healthy, lags, is silent for two periods, then recovers. Messages arrive throughout.
    feed = (
        make_feed_rows(0, 15, delay_minutes=6)
        + make_feed_rows(15, 30, delay_minutes=31)
        + make_feed_rows(60, 90, delay_minutes=0)
    )
    messages = [
        message(row[0], 1, 2, late=6) for row in make_feed_rows(0, 90, delay_minutes=6)
    ]
    ticks = [
        (at("29 10:00") + timedelta(minutes=minute),) * 2 for minute in range(0, 100, 5)
    ]
    clock_df = make_df(spark, ticks, "time timestamp_ntz, arrived_at timestamp_ntz")

    def build_sinks(feed, messages, clock, output_dir):
        return watchdog_job(Events(feed, messages), clock, output_dir)

    events = make_events(spark, feed, messages)
    outages_df = replay(
        build_sinks, events.feed, events.messages, clock_df, deliveries=4
    )["outages"].read()
    assert collect_sorted_rows(outages_df.drop("period_end")) == [
        ("feed", at("29 10:15"), "lagging", 15, 15),
        ("feed", at("29 10:30"), "silent", 0, 15),
        ("feed", at("29 10:45"), "silent", 0, 15),
    ]


def test_watchdog_alerts_when_no_events_arrive(spark):
    stream_input = StreamInput(spark)
    one_second = timedelta(seconds=1)
    (sink,) = watchdog_job(
        stream_input.deliver(),
        read_clock_stream(spark),
        stream_input.output,
        one_second,
        one_second,
    )
    (query,) = start([sink], every=one_second)
    try:
        deadline = time.monotonic() + 120
        while sink.table.read().isEmpty() and time.monotonic() < deadline:
            query.awaitTermination(1)
    finally:
        query.stop()
    alerts_df = sink.table.read().select("source", "other_rows").distinct()
    assert collect_sorted_rows(alerts_df) == [("feed", 0), ("message", 0)]
