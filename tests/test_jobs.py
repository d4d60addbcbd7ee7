"""Test batch job outputs, and that reruns and failures do not drop or duplicate rows."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from tests import sample
from tests.awkward import FEED_HEADER, VALID_LINE
from tests.building import (
    action,
    at,
    list_data_files,
    make_events,
    make_df,
    message,
    collect_sorted_rows,
    write_tables,
)
from tests.sample import AS_OF, YESTERDAY
from tests.watching import shuffles_of_this_thread, make_no_broadcast_session
from tidegauge.jobs.anomaly_monitor import run_anomaly_monitor
from tidegauge.jobs.exports import ExportStore, recover_feed_events
from tidegauge.jobs.fact_log import FactLog, migrate_fact_log
from tidegauge.jobs.kpi_report import run_kpi_report
from tidegauge.jobs.landing import EventStore
from tidegauge.operators.facts import user_daily
from tidegauge.schemas import (
    EVENT_EXPORTS,
    FEED_ACTIONS,
    USER_DAILY,
    USER_DAILY_LOG,
    SchemaError,
)
from tidegauge.sources.folder import table_path
from tidegauge.sources.tables import Table, get_or_create_fact_table


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@pytest.fixture(scope="module")
def events(spark):
    return make_events(spark, sample.FEED, sample.MESSAGES)


def read_output_text(output_dir) -> str:
    return "".join(path.read_text() for path in list_data_files(output_dir))


def inject_failure(monkeypatch, method_name: str, call: int) -> None:
    """Patch a ``Table`` method to raise on invocation number ``call``, before any side effects."""
    original = getattr(Table, method_name)
    call_counter = iter(range(1, 100))

    def fail_on_nth_call(*args):
        if next(call_counter) == call:
            raise SimulatedCrash
        return original(*args)

    monkeypatch.setattr(Table, method_name, fail_on_nth_call)


def make_sentinel_fact(day: date) -> tuple:
    return (99, day, None, None, None, 1, 1, 1, 1, 1, 1)


def make_log_row(user: str, day: str) -> tuple:
    return (user, day, 0, 0, "", 1, 1, 1, 1, 1, 1)


def test_report_writes_digest_and_trends_per_day(events, tmp_path):
    for as_of in (AS_OF, datetime(2024, 1, 23), AS_OF):
        run_kpi_report(
            events, as_of, str(tmp_path), template="{report_date}\nViews: {views}\n"
        )
    assert (
        read_output_text(tmp_path / "report_date=2024-01-22/digest")
        == "2024-01-22\nViews: 1\n"
    )
    assert (
        read_output_text(tmp_path / "report_date=2024-01-29/digest")
        == "2024-01-29\nViews: 3\n"
    )
    assert read_output_text(
        tmp_path / "report_date=2024-01-29/trends"
    ).splitlines() == [
        "date\tdau_message\tdau_feed\tlikes\tviews\tcr\tmessages",
        "2024-01-28\t0\t1\t0\t1\t0.0\t0",
        "2024-01-29\t2\t3\t1\t3\t0.333\t4",
    ]


def test_monitor_writes_alerts_and_clears_stale_alerts_on_rerun(spark, tmp_path):
    baseline = [
        action(f"30 {time}", 1)
        for time in ("07:00", "07:15", "07:30", "07:45", "08:00")
    ]
    poll_dir = tmp_path / "poll=20240130T082000"

    verdicts = run_anomaly_monitor(
        make_events(spark, baseline + baseline[-1:]), AS_OF, str(tmp_path)
    )
    assert collect_sorted_rows(verdicts.where("is_alert"), "metric", "ts") == [
        ("views", at("30 08:00"))
    ]
    alerts = spark.read.parquet(str(poll_dir / "alerts"))
    assert collect_sorted_rows(alerts, "metric", "value", "drop_vs_previous") == [
        ("views", 2, -1)
    ]
    assert (
        collect_sorted_rows(spark.read.parquet(str(poll_dir / "context")), "metric")
        == [("views",)] * 5
    )

    run_anomaly_monitor(make_events(spark, baseline), AS_OF, str(tmp_path))
    assert spark.read.parquet(str(poll_dir / "alerts")).isEmpty()


def test_log_append_preserves_existing_files(spark, events, tmp_path):
    old_rows = make_df(spark, [make_log_row("9", "2024-01-29")], USER_DAILY_LOG)
    FactLog(spark, str(tmp_path)).append_rows(old_rows)
    old_files = list_data_files(tmp_path)
    log = FactLog(spark, str(tmp_path))
    log.append_days(events, [YESTERDAY])
    assert set(old_files) < set(list_data_files(tmp_path))
    assert collect_sorted_rows(log.read().where("user_id IN ('4', '9')")) == [
        ("4", "2024-01-29", 0, 0, "", 0, 0, 0, 0, 1, 1),
        make_log_row("9", "2024-01-29"),
    ]


def test_reload_overwrites_only_requested_days(spark, events, tmp_path):
    unaffected_rows = [
        make_log_row("9", day) for day in ("", "2024-01-26", "2024-01-29 00:00:00")
    ]
    log = FactLog(spark, str(tmp_path))
    stale_rows = [make_log_row("9", "2024-01-27"), make_log_row("9", "2024-01-29")]
    log.append_rows(make_df(spark, unaffected_rows + stale_rows, USER_DAILY_LOG))
    for _ in range(2):
        log.reload_days(events, [date(2024, 1, 27), YESTERDAY])
        assert collect_sorted_rows(log.read().where("user_id = '9'")) == unaffected_rows
        assert log.read().count() == len(unaffected_rows) + len(sample.YESTERDAYS_FACTS)


def test_migration_quarantines_invalid_rows_with_reason(spark, tmp_path):
    keys = [
        ("1", "2023-12-01"),
        ("1.0", "2023-12-01"),
        ("2", "2023-12-32"),
        ("3", "1970-01-01"),
    ]
    log = make_df(spark, [make_log_row(*key) for key in keys], USER_DAILY_LOG)
    for _ in range(2):
        facts = migrate_fact_log(log, str(tmp_path / "facts"), str(tmp_path / "bad"))
    assert collect_sorted_rows(facts.read(), "user_id", "event_date") == [
        (1, date(2023, 12, 1))
    ]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "bad")), "user_id", "problem"
    ) == [
        ("1.0", "bad_user_id"),
        ("2", "bad_date"),
        ("3", "lost_date"),
    ]


def test_migration_rerun_replaces_previously_migrated_rows(spark, tmp_path):
    paths = str(tmp_path / "facts"), str(tmp_path / "bad")
    get_or_create_fact_table(spark, paths[0]).append(
        make_df(spark, [make_sentinel_fact(YESTERDAY)], USER_DAILY)
    )
    for keys in [("1", "2023-12-01"), ("x", "2023-12-01")], [
        ("1", "2023-12-02"),
        ("2", "0"),
    ]:
        facts = migrate_fact_log(
            make_df(spark, [make_log_row(*x) for x in keys], USER_DAILY_LOG), *paths
        )
    stored = collect_sorted_rows(facts.read(), "user_id", "event_date")
    assert stored == [(1, date(2023, 12, 2)), (99, YESTERDAY)]
    assert collect_sorted_rows(spark.read.parquet(paths[1]), "problem") == [
        ("bad_date",)
    ]


def make_exports_df(spark, *bodies: str | None):
    rows = [
        (export_id, "feed", at(f"30 0{export_id}:00"), body)
        for export_id, body in enumerate(bodies)
    ]
    return make_df(spark, rows, EVENT_EXPORTS)


def test_ingest_quarantines_malformed_files_and_lines(spark, tmp_path):
    # The error message and the malformed lines are synthetic.
    malformed_body = "\n".join(
        [FEED_HEADER, VALID_LINE, "", VALID_LINE.replace("25", "x"), VALID_LINE]
    )
    store = ExportStore(spark, str(tmp_path))
    store.ingest(make_exports_df(spark, malformed_body, None, "Fault 1: no answer\n"))
    assert collect_sorted_rows(store.events["feed"].read(), "export_id", "line_no") == [
        (0, 2)
    ]
    assert collect_sorted_rows(
        store.quarantine.read(), "export_id", "line_no", "problem"
    ) == [
        (0, 3, "field_count"),
        (0, 4, "bad_age"),
        (0, 5, "unterminated"),
        (1, None, "empty"),
        (2, None, "bad_header"),
    ]


def test_ingest_loads_each_file_once_despite_failures_and_reruns(
    spark, tmp_path, monkeypatch
):
    body = f"{FEED_HEADER}\n{VALID_LINE}\n"
    store = ExportStore(spark, str(tmp_path))
    store.ingest(make_exports_df(spark, body))
    inject_failure(monkeypatch, "replace_partitions", call=1)
    with pytest.raises(SimulatedCrash):
        store.ingest(make_exports_df(spark, body, body))
    for _ in range(2):
        store.ingest(make_exports_df(spark, body, body, None))
    assert collect_sorted_rows(store.events["feed"].read(), "export_id") == [(0,), (1,)]
    assert collect_sorted_rows(store.quarantine.read(), "export_id") == [(2,)]


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_recovery_adds_each_missing_event_once(
    spark, tmp_path, monkeypatch, broadcast_limit
):
    monkeypatch.setattr("tidegauge.jobs.exports._MAX_BROADCAST_HASHES", broadcast_limit)
    stored = [action("29 00:00", None)] * 2
    feed = Table(spark, str(tmp_path), FEED_ACTIONS)
    feed.append(make_df(spark, stored, FEED_ACTIONS))
    body = "\n".join(
        [FEED_HEADER, VALID_LINE, VALID_LINE.replace("\t1\tview", "\t\\N\tview"), ""]
    )
    recovered = [action("29 00:00", 1, late=24 * 60)]
    assert (
        collect_sorted_rows(
            recover_feed_events(make_exports_df(spark, body, body), feed)
        )
        == recovered
    )
    assert recover_feed_events(make_exports_df(spark, body, body), feed).isEmpty()
    assert collect_sorted_rows(feed.read()) == stored + recovered


def test_recovery_of_many_events_does_not_shuffle_unrelated_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tidegauge.jobs.exports._MAX_BROADCAST_HASHES", 0)
    spark = make_no_broadcast_session(spark)
    feed = Table(spark, str(tmp_path), FEED_ACTIONS)
    feed.append(
        make_df(
            spark, [action("29 00:00", user) for user in range(2, 1000)], FEED_ACTIONS
        )
    )
    body = "\n".join(
        [FEED_HEADER, VALID_LINE, VALID_LINE.replace("\t1\tview", "\t2\tview"), ""]
    )
    with shuffles_of_this_thread() as shuffles:
        recovered = recover_feed_events(make_exports_df(spark, body), feed)
    assert collect_sorted_rows(recovered) == [action("29 00:00", 1, late=24 * 60)]
    assert 0 < max(shuffles) < 10


def write_raw_events(output_dir, feed=(), messages=()) -> tuple[str, str]:
    data_dir = write_tables(output_dir, feed_actions=feed, message_actions=messages)
    return table_path(data_dir, "feed_actions"), table_path(data_dir, "message_actions")


def test_landing_is_idempotent_and_adds_late_events_to_their_event_date(
    spark, tmp_path
):
    store = EventStore(spark, str(tmp_path / "store"))
    feed = [*sample.FEED, action(None, None)]
    messages = [message("29 10:00", 1, None)]
    first_batch_paths = write_raw_events(tmp_path / "a", feed, messages)
    late_event = action("22 12:00", 8, late=9000)
    store.land(*first_batch_paths, "monday")
    store.land(*write_raw_events(tmp_path / "b", [late_event]), "tuesday")
    store.land(*first_batch_paths, "monday")
    assert collect_sorted_rows(store.events().feed, *FEED_ACTIONS.names) == sorted(
        [*sample.FEED, late_event]
    )
    assert collect_sorted_rows(store.quarantine.read(), "status") == [
        ("no_receiver",),
        ("no_time",),
    ]


def test_corrected_batch_replaces_its_rows_across_all_dates(spark, tmp_path):
    store = EventStore(spark, str(tmp_path / "store"))
    other_event = action("28 09:00", 9)
    store.land(*write_raw_events(tmp_path / "other", [other_event]), "other")
    for day in (28, 29):
        feed = [action("27 10:00", 1), action(f"{day} 10:00", 2)]
        store.land(*write_raw_events(tmp_path / str(day), feed), "monday")
    assert collect_sorted_rows(store.events().feed, *FEED_ACTIONS.names) == sorted(
        [*feed, other_event]
    )


def test_landing_writes_nothing_on_schema_error(spark, tmp_path):
    feed_path, _ = write_raw_events(tmp_path / "raw", sample.FEED)
    with pytest.raises(SchemaError, match="receiver_id is missing"):
        EventStore(spark, str(tmp_path / "store")).land(feed_path, feed_path, "monday")
    assert not (tmp_path / "store").exists()
