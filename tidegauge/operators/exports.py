"""Parsing the tab-separated event files fetched from the standby collector.

A fetched body is an unchecked response: it may be an error text, be cut off or have its columns in
any order. Its first line says where each column is, and every later line is judged alone.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidegauge.functions.parsing import (
    NULL_FIELD,
    parse_integer,
    parse_time,
    unescape_field,
)
from tidegauge.operators.skew import repartition_by_keys
from tidegauge.schemas import ATTRIBUTES, FEED, FEED_EVENT_COLUMNS, MESSAGE

# The columns that a header must name. The collector misspells the receiver.
COMMON_COLUMNS = ("time", "user_id", "gender", "age", "os")
PAYLOAD_COLUMN = {FEED: "action", MESSAGE: "reciever_id"}

EXPORTED_EVENT_COLUMNS = ("time", "user_id", "action", "receiver_id", *ATTRIBUTES)

# A line with its line feed, or the unterminated rest of a file.
_LINE_PATTERN = r"[^\n]*+\n|[^\n]++"
_LINES_PER_CHUNK = 200
_NUM_SALT_BUCKETS = 1024


def with_header_layout(exports: DataFrame) -> DataFrame:
    """Add what each file's header says: ``positions``, ``n_fields`` and ``rejection``.

    ``rejection`` is null for a usable file, else ``empty``, ``unknown_source`` or ``bad_header``.
    """
    header = F.col("_header")
    payload = F.coalesce(
        *(
            F.when(F.col("source") == source, name)
            for source, name in PAYLOAD_COLUMN.items()
        )
    )
    wanted = {name: F.lit(name) for name in COMMON_COLUMNS} | {"payload": payload}
    named_once = (
        F.size(F.array_remove(header, x)) == F.size(header) - 1 for x in wanted.values()
    )
    rejection = (
        F.when(F.isnull("body") | (F.col("body") == ""), "empty")
        .when(payload.isNull(), "unknown_source")
        .when(~reduce(and_, named_once), "bad_header")
    )
    positions = (
        F.array_position(header, x).cast("int").alias(name)
        for name, x in wanted.items()
    )
    header_length = F.instr("body", "\n")
    first_line = F.when(header_length > 0, F.left("body", header_length)).otherwise(
        F.col("body")
    )
    return (
        exports.withColumn("_header", _split_fields(first_line))
        .withColumns(
            {
                "positions": F.struct(*positions),
                "n_fields": F.size(header),
                "rejection": rejection,
            }
        )
        .drop("_header")
    )


def parse_export_lines(exports: DataFrame) -> DataFrame:
    """Every line after the header of every usable file, with its typed values.

    ``problem`` is null on a good line, else ``unterminated``, ``field_count`` or ``bad_<column>``.
    Only a bad line keeps its ``text``, and only a good line's values mean anything.
    """
    lines = _split_lines(with_header_layout(exports).where(F.isnull("rejection")))
    raw = {
        name: F.try_element_at("fields", F.col(f"positions.{name}"))
        for name in (*COMMON_COLUMNS, "payload")
    }
    is_feed = F.col("source") == FEED
    raw["receiver_id"] = F.when(~is_feed, raw["payload"])
    parsed = {
        "time": parse_time(raw["time"]),
        "user_id": parse_integer(raw["user_id"]),
        "receiver_id": parse_integer(raw["receiver_id"]),
        "gender": parse_integer(raw["gender"], "int"),
        "age": parse_integer(raw["age"], "int"),
    }
    texts = {
        "action": F.when(is_feed, unescape_field(raw["payload"])),
        "os": unescape_field(raw["os"]),
    }
    problem = F.when(~F.col("text").endswith("\n"), "unterminated").when(
        F.size("fields") != F.col("n_fields"), "field_count"
    )
    for name in parsed:
        problem = problem.when(
            F.isnull(name) & (raw[name] != NULL_FIELD), f"bad_{name}"
        )
    judged = lines.withColumns(parsed | texts).withColumn("problem", problem)
    return judged.select(
        "export_id",
        "line_no",
        "source",
        *EXPORTED_EVENT_COLUMNS,
        "fetched_at",
        "problem",
        F.when(F.isnotnull("problem"), F.col("text")).alias("text"),
    )


def _split_lines(files: DataFrame) -> DataFrame:
    """One row per line after the header. A long file is cut into pieces for several tasks first."""

    def matches(text: str, pattern: str) -> Column:
        return F.posexplode(F.regexp_extract_all(text, F.lit(pattern), 0))

    kept = ["export_id", "source", "fetched_at", "positions", "n_fields"]
    pieces = matches("body", f"(?:{_LINE_PATTERN}){{1,{_LINES_PER_CHUNK}}}+").alias(
        "piece_no", "piece"
    )
    line_no = F.col("piece_no") * _LINES_PER_CHUNK + F.col("index") + 1
    return (
        repartition_by_keys(files.select(*kept, pieces), "export_id", "piece_no")
        .select(
            *kept, "piece_no", matches("piece", _LINE_PATTERN).alias("index", "text")
        )
        .withColumn("line_no", line_no)
        .where("line_no > 1")
        .withColumn("fields", _split_fields(F.col("text")))
    )


def _split_fields(line: Column) -> Column:
    """A line's fields, without its line end.

    As a one-row generator the split is done once, and not again for each use in a later filter.
    """
    bare = F.replace(F.replace(line, F.lit("\r\n")), F.lit("\n"))
    return F.explode(F.array(F.split(bare, "\t")))


def audit_exports(exports: DataFrame) -> DataFrame:
    """Each file's ``status``, its good and bad lines, and the first fetch with the same content."""
    counts = (
        parse_export_lines(exports)
        .groupBy("export_id")
        .agg(
            F.count_if(F.isnull("problem")).alias("good_lines"),
            F.count("problem").alias("bad_lines"),
        )
    )
    status = (
        F.when(F.col("rejection") == "empty", "empty")
        .when(F.isnotnull("rejection"), "rejected")
        .when(F.col("bad_lines") > 0, "damaged")
        .otherwise("ok")
    )
    return (
        _with_first_export_id(with_header_layout(exports))
        .join(counts, "export_id", "left")
        .fillna(0, ["good_lines", "bad_lines"])
        .select(
            "export_id",
            status.alias("status"),
            "good_lines",
            "bad_lines",
            "first_export_id",
        )
    )


def _with_first_export_id(exports: DataFrame) -> DataFrame:
    """Add ``first_export_id``.

    Only SHA-256 digests are shuffled, not bodies. One error text can be fetched any number of
    times, so copies are salted into groups that each find their own smallest id.
    """
    content = ["source", "digest"]
    files = exports.withColumns(
        {
            "digest": F.coalesce(F.sha2("body", 256), F.lit("")),
            "salt": F.pmod(F.hash("export_id"), F.lit(_NUM_SALT_BUCKETS)),
        }
    )
    firsts = (
        files.groupBy(*content, "salt")
        .agg(F.min("export_id").alias("first_export_id"))
        .withColumn(
            "first_export_id",
            F.min("first_export_id").over(Window.partitionBy(*content)),
        )
    )
    return files.join(firsts, [*content, "salt"]).drop("digest", "salt")


def extract_feed_events(exports: DataFrame) -> DataFrame:
    """Each distinct feed event on a good line, arriving with the first fetch that carried it."""
    lines = parse_export_lines(exports.where(F.col("source") == FEED)).where(
        F.isnull("problem")
    )
    return lines.groupBy(*FEED_EVENT_COLUMNS).agg(
        F.min("fetched_at").alias("arrived_at")
    )


def find_missing_events(candidates: DataFrame, feed: DataFrame) -> DataFrame:
    """The ``exported_feed_events`` that equal no stored feed row.

    This is a grouping and not a join, because there null equals null, and any number of copies of
    an event collapse before the shuffle.
    """
    stored = feed.select(*FEED_EVENT_COLUMNS, F.lit(True).alias("is_stored"))
    return (
        candidates.unionByName(stored, allowMissingColumns=True)
        .groupBy(*FEED_EVENT_COLUMNS)
        .agg(
            F.min("arrived_at").alias("arrived_at"),
            F.count("is_stored").alias("copies"),
        )
        .where("copies = 0")
        .drop("copies")
    )
