"""The command line: one subcommand for each job, and ``plan`` for the ready-made queries."""

from __future__ import annotations

import inspect
import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

from pyspark.sql import SparkSession

from tidegauge.jobs.anomaly_monitor import run_anomaly_monitor
from tidegauge.jobs.compaction import ROWS_PER_FILE, compact_closed_partitions
from tidegauge.jobs.daily_etl import (
    DAYS_PER_STEP,
    merge_new_arrivals,
    run_backfill,
    run_daily_etl,
    run_database_etl,
)
from tidegauge.jobs.erasure import erase_inactive_users
from tidegauge.jobs.exports import ExportStore
from tidegauge.jobs.fact_log import FactLog, migrate_fact_log
from tidegauge.jobs.kpi_report import run_kpi_report
from tidegauge.jobs.landing import EventStore
from tidegauge.operators.alerts import ALERT_TEMPLATE
from tidegauge.operators.kpis import DIGEST_TEMPLATE
from tidegauge.plans import discover_plans
from tidegauge.schemas import EVENT_EXPORTS, USER_DAILY_LOG
from tidegauge.session import build_session
from tidegauge.sources.catalog import read_catalog_events
from tidegauge.sources.events import Events, read_events
from tidegauge.sources.files import read_parquet
from tidegauge.sources.jdbc import Database
from tidegauge.sources.tables import open_event_table, get_or_create_fact_table
from tidegauge.streaming import (
    alerts,
    daily,
    feed,
    metrics,
    runner,
    unanswered,
    watchdog,
)
from tidegauge.streaming.sources import read_event_streams, read_clock_stream

STREAMING_JOBS: dict[str, Callable[[Events, str], runner.Job]] = {
    "buckets": metrics.bucket_metrics_job,
    "alerts": alerts.alerts_job,
    "user-daily": daily.user_daily_job,
    "daily-kpis": daily.daily_kpis_job,
    "segment-alerts": lambda events, out: alerts.segment_alerts_job(events.feed, out),
    "active-users": lambda events, out: metrics.active_users_job(events.feed, out),
    "dedup": lambda events, out: feed.dedup_job(events.feed, out),
    "sessions": lambda events, out: feed.sessions_job(events.feed, out),
    "unanswered": lambda events, out: unanswered.unanswered_job(events.messages, out),
    "watchdog": lambda events, out: watchdog.watchdog_job(
        events, read_clock_stream(events.spark), out
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the subcommand that the arguments name."""
    args = _build_parser().parse_args(argv)
    if args.command == "plans":
        for name, plan in discover_plans().items():
            print(f"{name:28}{inspect.getdoc(plan).splitlines()[0]}")
    else:
        args.run(build_session(f"tidegauge {args.command}"), args)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tidegauge", description="Feed and messenger analytics on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def command(
        run: Callable, *parents: ArgumentParser, **required: str
    ) -> ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        sub = commands.add_parser(
            name, parents=parents, help=run.__doc__, description=run.__doc__
        )
        sub.set_defaults(run=run)
        for option, meaning in required.items():
            sub.add_argument(f"--{option}", required=True, help=meaning)
        return sub

    files = ArgumentParser(add_help=False)
    files.add_argument("--feed", required=True, help="the feed's event table")
    files.add_argument("--messages", required=True, help="the messenger's event table")
    tables = ArgumentParser(add_help=False, parents=[files])
    tables.add_argument(
        "--database", help="read the tables by name from this catalog database"
    )
    clock = ArgumentParser(add_help=False)
    clock.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        default=datetime.now(UTC),
        help="default: now",
    )
    facts = "folder of the fact table"

    command(
        _daily_etl,
        tables,
        clock,
        facts=facts,
        slices="folder for the sums by attribute",
    )
    report = command(
        _kpi_report, tables, clock, output="folder for the digests and trends"
    )
    report.add_argument(
        "--template", default=DIGEST_TEMPLATE, help="the digest's wording"
    )
    monitor = command(
        _monitor, tables, clock, output="folder for the alerts and their context"
    )
    monitor.add_argument(
        "--template", default=ALERT_TEMPLATE, help="an alert's wording"
    )
    remote = command(
        _database_etl, files, clock, url="JDBC address", facts="the fact table's name"
    )
    remote.add_argument(
        "--properties", type=Path, help="JSON file with the user and password"
    )
    remote.add_argument("--receiver-column", default="receiver_id")
    backfill = command(
        _backfill, tables, facts=facts, progress="folder noting the finished days"
    )
    backfill.add_argument(
        "--first-day", type=date.fromisoformat, help="default: the beginning"
    )
    backfill.add_argument("--last-day", type=date.fromisoformat, required=True)
    backfill.add_argument("--days-per-step", type=int, default=DAYS_PER_STEP)
    merge = command(_merge_late, tables, facts=facts)
    merge.add_argument("--arrived-since", type=datetime.fromisoformat, required=True)
    command(
        _land,
        files,
        store="folder of the event store",
        delivery="a name for these files",
    )
    command(
        _ingest_exports,
        exports="table of fetched files",
        store="folder of the export store",
    )
    command(
        _migrate_log,
        log="the fact log",
        facts=facts,
        quarantine="folder for the bad rows",
    )
    load_log = command(_load_log, tables, log="folder of the fact log, stored by day")
    load_log.add_argument("--days", type=date.fromisoformat, nargs="+", required=True)
    load_log.add_argument(
        "--append", action="store_true", help="keep these days' old rows"
    )
    compact = command(
        _compact, clock, table="folder of an event table stored by event_date"
    )
    compact.add_argument("--rows-per-file", type=int, default=ROWS_PER_FILE)
    erase = command(_erase_idle, files, log="folder of the fact log, stored by day")
    erase.add_argument("--idle-since", type=date.fromisoformat, required=True)

    stream = command(
        _stream, files, output="folder for the job's tables and checkpoints"
    )
    stream.add_argument("job", choices=STREAMING_JOBS)
    stream.add_argument("--once", action="store_true", help="catch up and stop")
    stream.add_argument(
        "--every", type=float, default=60, help="seconds between micro-batches"
    )

    commands.add_parser("plans", help="List the ready-made queries.")
    plan = command(_plan, data="folder that holds <table>.parquet")
    plan.add_argument("name", choices=discover_plans(), metavar="NAME")
    plan.add_argument(
        "--as-of", type=datetime.fromisoformat, help="for plans that have a clock"
    )
    plan.add_argument(
        "--output", help="write the result to this new folder, not to the screen"
    )
    return parser


def _load_events(spark: SparkSession, args: Namespace) -> Events:
    if args.database:
        return read_catalog_events(spark, args.database, args.feed, args.messages)
    return read_events(spark, args.feed, args.messages)


def _daily_etl(spark: SparkSession, args: Namespace) -> None:
    """Load yesterday's per-user facts and write their sums by gender, OS and age."""
    run_daily_etl(_load_events(spark, args), args.as_of, args.facts, args.slices)


def _kpi_report(spark: SparkSession, args: Namespace) -> None:
    """Write yesterday's digest and the seven-day trends."""
    events = _load_events(spark, args)
    run_kpi_report(events, args.as_of, args.output, template=args.template).show()


def _monitor(spark: SparkSession, args: Namespace) -> None:
    """Judge the newest closed quarter hour and write the alerts."""
    events = _load_events(spark, args)
    run_anomaly_monitor(events, args.as_of, args.output, template=args.template).show()


def _database_etl(spark: SparkSession, args: Namespace) -> None:
    """Load yesterday's per-user facts from and to a JDBC database."""
    properties = json.loads(args.properties.read_text()) if args.properties else {}
    database = Database(spark, args.url, properties)
    run_database_etl(
        database,
        database,
        args.as_of,
        feed_table=args.feed,
        messages_table=args.messages,
        receiver_column=args.receiver_column,
        facts_table=args.facts,
    )


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Recompute the facts of a range of days, resuming after a stop."""
    events = _load_events(spark, args)
    days = (args.first_day, args.last_day)
    run_backfill(events, *days, args.facts, args.progress, args.days_per_step)


def _merge_late(spark: SparkSession, args: Namespace) -> None:
    """Correct the fact table with the events that arrived after its last load."""
    facts = get_or_create_fact_table(spark, args.facts)
    changes = merge_new_arrivals(_load_events(spark, args), args.arrived_since, facts)
    changes.groupBy("change").count().show()


def _land(spark: SparkSession, args: Namespace) -> None:
    """Check raw events, store them by day and quarantine the unusable ones."""
    EventStore(spark, args.store).land(args.feed, args.messages, args.delivery)


def _ingest_exports(spark: SparkSession, args: Namespace) -> None:
    """Load the fetched files that have not been loaded yet."""
    ExportStore(spark, args.store).ingest(
        read_parquet(spark, args.exports, EVENT_EXPORTS)
    )


def _migrate_log(spark: SparkSession, args: Namespace) -> None:
    """Turn the text-typed fact log into a typed fact table."""
    migrate_fact_log(
        read_parquet(spark, args.log, USER_DAILY_LOG), args.facts, args.quarantine
    )


def _load_log(spark: SparkSession, args: Namespace) -> None:
    """Reload days of the fact log, or append them to it."""
    log = FactLog(spark, args.log)
    load = log.append_days if args.append else log.reload_days
    load(_load_events(spark, args), args.days)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Merge the small files of an event table's finished days."""
    days = compact_closed_partitions(
        args.as_of, open_event_table(spark, args.table), args.rows_per_file
    )
    print(f"Days compacted: {len(days)}")


def _erase_idle(spark: SparkSession, args: Namespace) -> None:
    """Erase for good the accounts idle since a date, from tables stored by day."""
    tables = open_event_table(spark, args.feed), open_event_table(spark, args.messages)
    report = erase_inactive_users(
        args.idle_since, *tables, FactLog(spark, args.log).table
    )
    report.groupBy("source").sum("n_deleted", "n_cleared", "n_unchanged").show()


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on the files that appear in the event tables' folders."""
    job = STREAMING_JOBS[args.job](
        read_event_streams(spark, args.feed, args.messages), args.output
    )
    if args.once:
        runner.run_available_now(job)
    else:
        runner.start(job, timedelta(seconds=args.every))
        spark.streams.awaitAnyTermination()


def _plan(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query on a data folder."""
    plan = discover_plans()[args.name]
    if args.as_of and "as_of" not in inspect.signature(plan).parameters:
        raise SystemExit(f"{args.name} covers all history and takes no --as-of")
    result = (
        plan(spark, args.data, as_of=args.as_of)
        if args.as_of
        else plan(spark, args.data)
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)
