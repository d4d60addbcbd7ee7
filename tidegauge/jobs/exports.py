"""Jobs that ingest the standby collector's export files and backfill missing events from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidegauge.operators.exports import (
    parse_export_lines,
    extract_feed_events,
    find_missing_events,
    with_header_layout,
)
from tidegauge.operators.skew import build_bloom_filter, apply_bloom_filter, sized_tasks
from tidegauge.schemas import (
    BIGINT,
    FEED,
    FEED_ACTIONS,
    FEED_EVENT_COLUMNS,
    INT,
    MESSAGE,
    MESSAGE_ACTIONS,
    STRING,
    build_schema,
    extend,
)
from tidegauge.scratch import Snapshot, stored
from tidegauge.sources.events import with_event_date
from tidegauge.sources.tables import Table

_LINEAGE_COLUMNS = {"export_id": BIGINT, "line_no": INT}
_MAX_BROADCAST_HASHES = 2_000_000


class ExportStore:
    """Target tables for ingested export files.

    Attributes:
        events: A typed event table per source. An event's arrival time is its file's fetch time.
        quarantine: Invalid lines and rejected files, with the reason in ``problem``.
        ledger: The files ingested by each completed load.
    """

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        def make_table(name: str, schema: StructType) -> Table:
            return Table(
                spark, f"{base_path}/{name}", extend(schema, load=INT), ["load"]
            )

        self.events = {
            FEED: make_table("feed_actions", extend(FEED_ACTIONS, **_LINEAGE_COLUMNS)),
            MESSAGE: make_table(
                "message_actions", extend(MESSAGE_ACTIONS, **_LINEAGE_COLUMNS)
            ),
        }
        self.quarantine = make_table(
            "quarantine",
            build_schema(
                **_LINEAGE_COLUMNS, source=STRING, problem=STRING, text=STRING
            ),
        )
        self.ledger = make_table(
            "ledger", build_schema(export_id=BIGINT)
        ).create_if_absent()

    def ingest(self, exports: DataFrame) -> None:
        """Load the files that are not yet recorded in the ledger.

        Each load writes one numbered partition per table, and the ledger is written last. After a
        partial failure, the next run therefore reuses the load id and overwrites the partial output.
        """
        loaded = self.ledger.read()
        load_id = (loaded.agg(F.max("load")).first()[0] or 0) + 1
        new_exports = exports.join(loaded, "export_id", "left_anti")

        lines = Snapshot(
            parse_export_lines(new_exports).withColumnRenamed(
                "fetched_at", "arrived_at"
            )
        )
        valid_lines = lines.rows.where(F.isnull("problem"))
        for source, table in self.events.items():
            table.write_partition(valid_lines.where(F.col("source") == source), load_id)
        files = with_header_layout(new_exports).selectExpr(
            "export_id", "source", "rejection AS problem", "body AS text"
        )
        quarantine_candidates = lines.rows.unionByName(files, allowMissingColumns=True)
        self.quarantine.write_partition(
            quarantine_candidates.where(F.isnotnull("problem")), load_id
        )
        self.ledger.replace_partitions(
            new_exports.withColumn("load", F.lit(load_id)), [load_id]
        )
        lines.discard()


def recover_feed_events(exports: DataFrame, feed: Table) -> DataFrame:
    """Append and return the deduplicated exported feed events that are missing from the table.

    The job is idempotent and never rewrites existing rows.
    """
    newline_count = F.zeroifnull(F.sum(F.regexp_count("body", F.lit("\n"))))
    with sized_tasks(
        feed.spark, exports.where(F.col("source") == FEED).agg(newline_count).first()[0]
    ):
        candidates = Snapshot(extract_feed_events(exports), count=F.count("*"))
    existing = feed.read()
    n_candidates = candidates.stats["count"]
    with sized_tasks(feed.spark, n_candidates + existing.count()):
        existing = _prefilter_by_hash(existing, candidates.rows, n_candidates)
        missing = stored(find_missing_events(candidates.rows, existing))
    candidates.discard()
    feed.append(with_event_date(missing))
    return missing


def _prefilter_by_hash(
    df: DataFrame, candidates: DataFrame, n_candidates: int
) -> DataFrame:
    """Drop existing rows whose hash matches no candidate, to avoid shuffling them."""
    if n_candidates > _MAX_BROADCAST_HASHES:
        return apply_bloom_filter(
            df,
            build_bloom_filter(candidates.select(*FEED_EVENT_COLUMNS)),
            FEED_EVENT_COLUMNS,
        )
    event_hash = F.xxhash64(*FEED_EVENT_COLUMNS).alias("hash")
    hashes = F.broadcast(candidates.select(event_hash))
    return df.select("*", event_hash).join(hashes, "hash", "left_semi")
