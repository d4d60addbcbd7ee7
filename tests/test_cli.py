from __future__ import annotations

import pytest

from tests import sample
from tests.building import action, make_events, collect_sorted_rows, write_tables
from tidegauge import cli
from tidegauge.functions.clock import to_instant
from tidegauge.jobs.landing import EventStore
from tidegauge.schemas import SchemaError
from tidegauge.sources import catalog
from tidegauge.sources.tables import get_or_create_fact_table

RAW_INPUT_ARGS = (
    "--feed @/raw/feed_actions.parquet --messages @/raw/message_actions.parquet"
)
AS_OF_ARGS = "--as-of 2024-01-30T08:20"


@pytest.fixture
def run(spark, tmp_path, monkeypatch, capsys):
    """Return a CLI runner that expands ``@`` to ``tmp_path``, with sample events in ``@/raw``."""
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    write_tables(
        tmp_path / "raw", feed_actions=sample.FEED, message_actions=sample.MESSAGES
    )

    def run_command(command: str) -> str:
        cli.main([arg.replace("@", str(tmp_path)) for arg in command.split()])
        return capsys.readouterr().out

    return run_command


def test_daily_pipeline_end_to_end(spark, tmp_path, run):
    landed_input_args = "--feed @/store/feed_actions --messages @/store/message_actions"
    run(f"land {RAW_INPUT_ARGS} --store @/store --delivery first")
    run(
        f"backfill {landed_input_args} --last-day 2024-01-22 --facts @/facts --progress @/progress"
    )
    run(f"daily-etl {landed_input_args} {AS_OF_ARGS} --facts @/facts --slices @/slices")
    fact_table = get_or_create_fact_table(spark, str(tmp_path / "facts"))
    assert (
        collect_sorted_rows(fact_table.read().where("event_date > '2024-01-22'"))
        == sample.YESTERDAYS_FACTS
    )
    merge_output = run(
        f"merge-late {landed_input_args} --arrived-since 2024-01-23 --facts @/facts"
    )
    assert "|inserted|    2|" in merge_output
    assert "0.33" in run(
        f"kpi-report {landed_input_args} {AS_OF_ARGS} --output @/reports"
    )
    assert "2024-01-29 23:45:00" in run(
        f"monitor {landed_input_args} {AS_OF_ARGS} --output @/monitor"
    )


@pytest.mark.parametrize("through_catalog", [False, True])
def test_main_jobs_support_legacy_schema(spark, tmp_path, run, through_catalog):
    events = make_events(spark, sample.FEED, sample.MESSAGES)
    path_args = "--feed @/f --messages @/m"
    for name, df in (("f", events.feed), ("m", events.messages)):
        legacy_df = df.withColumn("time", to_instant(df.time)).drop(
            "arrived_at", "event_date"
        )
        legacy_df.withColumnRenamed("receiver_id", "reciever_id").write.parquet(
            str(tmp_path / name)
        )
        if through_catalog:
            catalog.create_database(spark, "older", str(tmp_path / "database"))
            catalog.register_files(spark, "older", name, str(tmp_path / name))
    input_args = (
        "--database older --feed f --messages m" if through_catalog else path_args
    )

    run(f"daily-etl {input_args} {AS_OF_ARGS} --facts @/facts --slices @/slices")
    assert (
        collect_sorted_rows(
            get_or_create_fact_table(spark, str(tmp_path / "facts")).read()
        )
        == sample.YESTERDAYS_FACTS
    )
    assert "0.33" in run(f"kpi-report {input_args} {AS_OF_ARGS} --output @/reports")
    assert "2024-01-29 23:45:00" in run(
        f"monitor {input_args} {AS_OF_ARGS} --output @/monitor"
    )
    with pytest.raises(SchemaError, match="arrived_at is missing"):
        run(f"merge-late {input_args} --arrived-since 2024-01-23 --facts @/facts")
    with pytest.raises(SchemaError, match="arrived_at is missing"):
        run(f"land {path_args} --store @/store --delivery first")


def test_maintenance_commands(spark, tmp_path, run):
    events = make_events(spark, sample.FEED, sample.MESSAGES)
    for name, df in [("f", events.feed), ("m", events.messages)] * 2:
        df.write.partitionBy("event_date").mode("append").parquet(str(tmp_path / name))
    assert "Days compacted: 3" in run(f"compact --table @/f {AS_OF_ARGS}")
    run("erase-idle --feed @/f --messages @/m --log @/log --idle-since 2024-01-30")
    assert set(
        collect_sorted_rows(spark.read.parquet(str(tmp_path / "f")), "user_id")
    ) == {(1,)}
    with pytest.raises(SchemaError, match="not stored by event_date"):
        run(f"compact --table @/raw/feed_actions.parquet {AS_OF_ARGS}")


def test_erase_idle_preserves_delivery_partitions_of_landed_tables(
    spark, tmp_path, run
):
    write_tables(tmp_path / "late", feed_actions=[action("22 12:00", 8)])
    run(f"land {RAW_INPUT_ARGS} --store @/store --delivery 001")
    run(f"land {RAW_INPUT_ARGS.replace('raw', 'late')} --store @/store --delivery 002")
    landed_input_args = "--feed @/store/feed_actions --messages @/store/message_actions"
    run(f"erase-idle {landed_input_args} --log @/log --idle-since 2024-01-30")
    feed_df = EventStore(spark, str(tmp_path / "store")).events().feed
    assert collect_sorted_rows(feed_df, "user_id", "delivery") == [(1, "001")] * 5
    with pytest.raises(SchemaError, match="event_date alone"):
        run(f"compact --table @/store/feed_actions {AS_OF_ARGS}")


def test_ingest_exports_and_migrate_log_commands(spark, tmp_path, run, tiny):
    run(f"ingest-exports --exports {tiny}/event_exports.parquet --store @/exports")
    run(
        f"migrate-log --log {tiny}/user_daily_log.parquet --facts @/facts --quarantine @/bad"
    )
    for table in ("exports/feed_actions", "facts"):
        assert not spark.read.parquet(str(tmp_path / table)).isEmpty()


def test_load_log_overwrites_day_unless_append_is_set(spark, tmp_path, run):
    for option, expected_copies in [("", 1), ("--append", 2), ("", 1)]:
        run(f"load-log {RAW_INPUT_ARGS} --log @/log --days 2024-01-29 {option}")
        assert spark.read.parquet(str(tmp_path / "log")).count() == 5 * expected_copies


def test_stream_once_processes_available_data_and_stops(spark, tmp_path, run):
    run(
        "stream daily-kpis --feed @/raw/feed_* --messages @/raw/message_* --output @/live --once"
    )
    assert spark.read.parquet(str(tmp_path / "live/daily_kpis")).count() == 4


def test_lists_plans_and_accepts_as_of_only_where_supported(run):
    assert "retention_cohorts" in run("plans")
    assert "Report for 2024-01-22" in run(
        "plan kpi_digest --data @/raw --as-of 2024-01-23"
    )
    with pytest.raises(SystemExit, match="takes no --as-of"):
        run("plan kpi_history --data @/raw --as-of 2024-01-23")
