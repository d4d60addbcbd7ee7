"""Tests for compaction and erasure, which rewrite the only copy of the data in place."""

from __future__ import annotations

from datetime import date

import pytest

from tests import sample
from tests.building import (
    action,
    list_data_files,
    make_events,
    make_df,
    message,
    collect_sorted_rows,
)
from tests.sample import AS_OF, YESTERDAY
from tests.test_jobs import SimulatedCrash, make_log_row
from tests.watching import shuffles_of_this_thread, make_no_broadcast_session
from tidegauge.jobs import compaction
from tidegauge.jobs.compaction import CompactionError, compact_closed_partitions
from tidegauge.jobs.erasure import erase_inactive_users
from tidegauge.jobs.fact_log import FactLog
from tidegauge.operators.skew import BROADCAST_SETTING, TASK_ROWS_SETTING
from tidegauge.schemas import USER_DAILY_LOG
from tidegauge.scratch import Snapshot
from tidegauge.session import setting
from tidegauge.sources.tables import Table

FAILURE_POINTS = ["before the swap", "within the swap", "after the swap"]


def make_partitioned_table(df, table_dir, appends: int = 1) -> Table:
    table = Table(df.sparkSession, str(table_dir), df.schema, ["event_date"])
    for _ in range(appends):
        table.append(df)
    return table


def inject_swap_failure(monkeypatch, failure_point: str) -> None:
    """Fail the next partition swap. A mid-swap failure deletes the old files without writing new ones."""
    original_replace_partitions = Table.replace_partitions

    def fail_replace_partitions(table, df, days):
        monkeypatch.undo()
        if failure_point != "before the swap":
            original_replace_partitions(
                table, df if failure_point == "after the swap" else df.limit(0), days
            )
        raise SimulatedCrash

    monkeypatch.setattr(Table, "replace_partitions", fail_replace_partitions)


@pytest.fixture
def scattered(spark, tmp_path) -> Table:
    feed = [*sample.FEED, action(None, 1), *[action("29 12:00", None)] * 96]
    return make_partitioned_table(make_events(spark, feed).feed, tmp_path, appends=3)


def test_compaction_rewrites_only_closed_partitions(scattered):
    original_rows = collect_sorted_rows(scattered.read())
    open_days = [None, AS_OF.date()]
    open_partition_files = scattered.files(open_days)
    compacted_days = compact_closed_partitions(
        AS_OF, scattered, rows_per_file=200, days_per_step=2
    )
    assert compacted_days == [date(2024, 1, 22), date(2024, 1, 28), YESTERDAY]
    assert [len(scattered.files([day])) for day in compacted_days] == [1, 1, 2]
    assert (
        len(open_partition_files) == 6
        and scattered.files(open_days) == open_partition_files
    )
    assert collect_sorted_rows(scattered.read()) == original_rows

    files_before_rerun = list_data_files(scattered.path)
    assert compact_closed_partitions(AS_OF, scattered, rows_per_file=200) == []
    assert list_data_files(scattered.path) == files_before_rerun


def test_compaction_preserves_original_files_when_snapshot_is_corrupt(
    scattered, monkeypatch
):
    original_files = list_data_files(scattered.path)
    monkeypatch.setattr(
        compaction, "Snapshot", lambda df: Snapshot(df.fillna(0, "user_id"))
    )
    with pytest.raises(CompactionError):
        compact_closed_partitions(AS_OF, scattered)
    assert list_data_files(scattered.path) == original_files


@pytest.mark.parametrize("when", FAILURE_POINTS)
def test_compaction_recovers_from_crash_and_preserves_late_arriving_rows(
    spark, scattered, monkeypatch, when
):
    late_df = make_events(spark, [action("29 12:00", 77, late=2000)]).feed
    expected_rows = collect_sorted_rows(scattered.read().union(late_df))
    inject_swap_failure(monkeypatch, when)
    with pytest.raises(SimulatedCrash):
        compact_closed_partitions(AS_OF, scattered)
    scattered.append(late_df)
    compact_closed_partitions(AS_OF, scattered)
    assert collect_sorted_rows(scattered.read()) == expected_rows
    assert len(scattered.files([YESTERDAY])) == 1


@pytest.fixture
def tables(spark, tmp_path) -> tuple[Table, Table, Table]:
    """Build tables where user 1 is active exactly at the cutoff, 2 is inactive and 3 is only a receiver."""
    feed = [action("16 00:00", 1, "x"), action("15 23:59:59", 2), action(None, 2)]
    feed.append(action(None, None))
    messages = [
        message("10 10:00", 1, 2),
        message("10 10:00", 2, 1),
        message("20 10:00", None, 3),
    ]
    events = make_events(spark, feed, messages)
    fact_log = FactLog(spark, str(tmp_path / "log"))
    keys = [("1.0", "2023-12-01"), (" 02.0 ", "2023-12-01"), ("2", "0"), ("2.0.0", "0")]
    fact_log.append_rows(
        make_df(spark, [make_log_row(*key) for key in keys], USER_DAILY_LOG)
    )
    return (
        make_partitioned_table(events.feed, tmp_path / "f"),
        make_partitioned_table(events.messages, tmp_path / "m"),
        fact_log.table,
    )


def assert_erased(feed_table: Table, messages_table: Table, log_table: Table) -> None:
    assert collect_sorted_rows(feed_table.read(), "user_id") == [(None,), (1,)]
    assert collect_sorted_rows(messages_table.read(), "user_id", "receiver_id") == [
        (None, None),
        (1, None),
    ]
    assert collect_sorted_rows(log_table.read(), "user_id") == [("1.0",), ("2.0.0",)]


def test_erasure_reports_affected_rows_and_rerun_is_noop(spark, tmp_path, tables):
    with setting(spark, BROADCAST_SETTING, "-1"):
        report_df = erase_inactive_users(date(2024, 1, 16), *tables)
    assert collect_sorted_rows(report_df) == [
        ("feed", None, 1, 0, 1, 1),
        ("feed", "2024-01-15", 1, 0, 0, 1),
        ("feed", "2024-01-16", 0, 0, 1, 0),
        ("log", "0", 1, 0, 1, 1),
        ("log", "2023-12-01", 1, 0, 1, 1),
        ("message", "2024-01-10", 1, 1, 0, 1),
        ("message", "2024-01-20", 0, 1, 0, 0),
    ]
    assert_erased(*tables)
    files_before_rerun = list_data_files(tmp_path)
    assert (
        erase_inactive_users(date(2024, 1, 16), *tables)
        .where("n_deleted + n_cleared > 0")
        .isEmpty()
    )
    assert list_data_files(tmp_path) == files_before_rerun


@pytest.mark.parametrize("when", FAILURE_POINTS)
def test_erasure_recovers_from_crash_without_losing_unrelated_rows(
    tables, monkeypatch, when
):
    inject_swap_failure(monkeypatch, when)
    with pytest.raises(SimulatedCrash):
        erase_inactive_users(date(2024, 1, 16), *tables)
    erase_inactive_users(date(2024, 1, 16), *tables)
    assert_erased(*tables)


def test_erasure_without_broadcast_does_not_shuffle_active_user_rows(spark, tmp_path):
    spark = make_no_broadcast_session(spark)
    spark.conf.set(BROADCAST_SETTING, "-1")
    spark.conf.set(TASK_ROWS_SETTING, "300")
    times = [f"10 10:{i // 60:02}:{i % 60:02}" for i in range(500)]
    retained_rows = [
        action("16 00:00", 1),
        *(action(ts, user_id) for ts in times for user_id in (1, None)),
    ]
    messages = [
        message(times[0], sender, receiver)
        for sender, receiver in [(1, 0), (0, 1), (1, None), (None, 0), (1, 1)]
    ]
    events = make_events(spark, [*retained_rows, action(times[0], 0)], messages)
    feed_table = make_partitioned_table(events.feed, tmp_path / "f")
    messages_table = make_partitioned_table(events.messages, tmp_path / "m")
    log_table = FactLog(spark, str(tmp_path / "log")).table
    with shuffles_of_this_thread() as shuffle_sizes:
        report_df = erase_inactive_users(
            date(2024, 1, 16), feed_table, messages_table, log_table
        )
    assert collect_sorted_rows(report_df) == [
        ("feed", "2024-01-10", 1, 0, 1000, 1),
        ("feed", "2024-01-16", 0, 0, 1, 0),
        ("message", "2024-01-10", 1, 2, 2, 1),
    ]
    assert collect_sorted_rows(feed_table.read()) == collect_sorted_rows(
        make_events(spark, retained_rows).feed
    )
    sender_receiver_pairs = collect_sorted_rows(
        messages_table.read(), "user_id", "receiver_id"
    )
    assert sender_receiver_pairs == [(None, None), (1, None), (1, None), (1, 1)]
    assert 0 < max(shuffle_sizes) < 50
