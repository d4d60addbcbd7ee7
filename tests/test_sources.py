from __future__ import annotations

import uuid
from datetime import date, datetime
from itertools import product
from pathlib import Path
from urllib.parse import urlparse

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tests import sample
from tests.building import (
    list_data_files,
    make_events,
    make_df,
    collect_sorted_rows,
    write_tables,
)
from tests.comparing import assert_same_rows
from tidegauge.plans import facts, reporting
from tidegauge.schemas import BIGINT, DATE, STRING, SchemaError, build_schema
from tidegauge.session import setting
from tidegauge.sources import catalog
from tidegauge.sources.events import read_events
from tidegauge.sources.folder import table_path
from tidegauge.sources.notes import MetadataFile
from tidegauge.sources.tables import Table
from tidegauge.sources.tsv import read_tsv, write_tsv

FIRST, SECOND, THIRD = (date(2024, 1, day) for day in (1, 2, 3))
NOTES_SCHEMA = build_schema(day=DATE, id=BIGINT, note=STRING)
QUERY_FAILURES = (PySparkException, Py4JJavaError)


@pytest.fixture
def table(spark, tmp_path) -> Table:
    table = Table(
        spark, str(tmp_path / "notes"), NOTES_SCHEMA, ["day"]
    ).create_if_absent()
    table.append(
        make_df(
            spark, [(FIRST, 1, "a"), (SECOND, 1, "b"), (SECOND, 2, "c")], NOTES_SCHEMA
        )
    )
    return table


def test_new_table_is_empty_with_declared_schema(spark, tmp_path):
    df = (
        Table(spark, str(tmp_path / "new"), NOTES_SCHEMA, ["day"])
        .create_if_absent()
        .read()
    )
    assert df.isEmpty() and df.schema == NOTES_SCHEMA


def test_create_if_absent_preserves_existing_rows(table):
    assert table.create_if_absent().read().count() == 3


def test_replace_partitions_clears_target_without_new_rows_and_ignores_other_partitions(
    spark, table
):
    replacement_df = make_df(spark, [(FIRST, 9, "x"), (THIRD, 3, "d")], NOTES_SCHEMA)
    table.replace_partitions(replacement_df, [SECOND, THIRD])
    assert collect_sorted_rows(table.read()) == [(FIRST, 1, "a"), (THIRD, 3, "d")]


def test_upsert_rewrites_only_target_partitions(spark, table):
    original_files = list_data_files(f"{table.path}/day={FIRST}")
    table.upsert(
        make_df(spark, [(SECOND, 2, "x"), (SECOND, 3, "y")], NOTES_SCHEMA),
        ["day", "id"],
        [SECOND],
    )
    assert [note for *_, note in collect_sorted_rows(table.read())] == [
        "a",
        "b",
        "x",
        "y",
    ]
    assert list_data_files(f"{table.path}/day={FIRST}") == original_files


def test_failed_partition_replacement_preserves_existing_rows(spark, table):
    failing_df = spark.range(1).selectExpr(
        f"DATE '{FIRST}' AS day", "1 div id AS id", "'x' AS note"
    )
    with pytest.raises(QUERY_FAILURES):
        table.replace_partitions(failing_df, [FIRST])
    assert table.read().count() == 3


def test_write_partition_rejects_path_traversal(spark, table):
    with pytest.raises(ValueError, match="cannot name a partition"):
        table.write_partition(table.read(), "x/../..")


def test_tsv_round_trip_preserves_arbitrary_strings(spark, tmp_path):
    tokens = [
        "",
        " ",
        "\t",
        "\n",
        "\r",
        "\0",
        '"',
        "\\",
        "N",
        "t",
        "0",
        "#",
        "é",
        "😀",
        "\u2028",
    ]
    texts = [None, "null", "x" * 100_000, *map("".join, product(tokens, repeat=3))]
    df = make_df(
        spark,
        [(text, i, text) for i, text in enumerate(texts)],
        "a string, n int, z string",
    )
    write_tsv(df, str(tmp_path / "out"))
    with setting(spark, "spark.sql.files.maxPartitionBytes", "4096"):
        assert_same_rows(read_tsv(spark, str(tmp_path / "out"), df.schema), df)


def test_tsv_round_trip_preserves_typed_values(spark, tmp_path):
    values = (-(2**63), 0.1 + 0.2, True, FIRST, datetime(2024, 3, 10, 2, 30, 0, 1))
    schema = "a long, b double, c boolean, d date, e timestamp_ntz"
    df = make_df(spark, [values, [None] * 5], schema)
    write_tsv(df, str(tmp_path / "out"))
    assert collect_sorted_rows(
        read_tsv(spark, str(tmp_path / "out"), df.schema)
    ) == collect_sorted_rows(df)


def test_write_tsv_preserves_sort_order_across_files(spark, tmp_path):
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        write_tsv(spark.range(500).repartition(7).orderBy("id"), str(tmp_path / "out"))
    lines_per_file = [
        path.read_text().splitlines() for path in list_data_files(tmp_path / "out")
    ]
    assert len(lines_per_file) > 1 and {lines[0] for lines in lines_per_file} == {"id"}
    assert [int(line) for lines in lines_per_file for line in lines[1:]] == list(
        range(500)
    )


@pytest.mark.parametrize("content", ["id\tday\tnote\n", "day\tid\tnote\n\\N\tx\ta\n"])
def test_read_tsv_fails_on_invalid_header_or_value(spark, tmp_path, content):
    # Both inputs are synthetic and intentionally malformed.
    (tmp_path / "part.tsv").write_text(content)
    with pytest.raises(QUERY_FAILURES):
        read_tsv(spark, str(tmp_path), NOTES_SCHEMA).collect()


def test_schema_error_reports_missing_columns_and_type_mismatches(spark, tmp_path):
    feed_df = make_events(spark, sample.FEED).feed.drop("os")
    feed_df.withColumn("age", feed_df.age.cast("string")).write.parquet(
        str(tmp_path / "feed")
    )
    with pytest.raises(
        SchemaError, match="age is string, not int; column os is missing"
    ):
        read_events(spark, str(tmp_path / "feed"), str(tmp_path / "feed"))


def test_sql_parameters_are_bound_as_literals(spark):
    events = make_events(spark, sample.FEED, sample.MESSAGES)
    query = "SELECT user_id FROM {feed} WHERE os = :os INTERSECT SELECT receiver_id FROM {messages}"
    assert collect_sorted_rows(events.sql(query, os="Android")) == [(2,)]
    # The SQL injection payload is synthetic test input.
    assert events.sql(query, os="' OR '' = '").isEmpty()


@pytest.fixture
def database_name(spark, tmp_path) -> str:
    name = f"test_{uuid.uuid4().hex}"
    catalog.create_database(spark, name, str(tmp_path / "database"))
    return name


def test_catalog_names_are_treated_as_identifiers(spark, tmp_path, database_name):
    data_dir = write_tables(tmp_path / "data", feed_actions=sample.FEED)
    catalog.register_files(
        spark, database_name, "select", table_path(data_dir, "feed_actions")
    )
    catalog.register_files(
        spark, database_name, "from", table_path(data_dir, "message_actions")
    )
    assert (
        catalog.read_catalog_events(spark, database_name, "select", "from").feed.count()
        == 8
    )
    # The SQL injection payload is synthetic test input.
    with pytest.raises(SchemaError, match="does not exist"):
        catalog.read_catalog_events(
            spark, database_name, "select` WHERE 1 = 1 --", "from"
        )
    with pytest.raises(SchemaError, match="column action is missing"):
        catalog.read_catalog_events(spark, database_name, "from", "from")


def test_rejects_database_registered_to_different_files(spark, tmp_path, database_name):
    first_dir = write_tables(tmp_path / "first 100%", feed_actions=sample.FEED)
    for _ in range(2):
        assert (
            reporting.catalog_daily_metrics(spark, first_dir, database_name).count()
            == 4
        )
    with pytest.raises(SchemaError, match="already stands for .*first"):
        reporting.catalog_daily_metrics(
            spark, write_tables(tmp_path / "second"), database_name
        )


def test_message_extract_is_sorted_across_files(spark, small):
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        files = sorted(facts.message_user_daily(spark, small).inputFiles())
    lines = (
        line
        for file in files
        for line in Path(urlparse(file).path).read_bytes().splitlines()[1:]
    )
    sort_keys = [
        (int(user_id), day)
        for user_id, day, *_ in (line.split(b"\t") for line in lines)
    ]
    assert len(files) > 1 and sort_keys == sorted(sort_keys)


def test_metadata_file_tolerates_partial_and_retried_writes(spark, tmp_path):
    metadata_file = MetadataFile(spark, str(tmp_path), "state")
    assert metadata_file.read() is None
    for value, version in [("first", 3), ("attempt", 5), ("second", 5)]:
        metadata_file.write(value, version)
    assert (metadata_file.read(), metadata_file.read(before=5)) == ("second", "first")
    (tmp_path / "_state.1.json").write_text('[5, "sec')
    assert metadata_file.read() == "first"


def test_republishing_table_discovers_new_partitions(spark, table, database_name):
    catalog.publish_table(table, database_name, "notes")
    assert catalog.read_table(spark, database_name, "notes", NOTES_SCHEMA).count() == 3
    table.append(make_df(spark, [(FIRST, 5, "x"), (THIRD, 5, "y")], NOTES_SCHEMA))
    catalog.publish_table(table, database_name, "notes")
    assert catalog.read_table(spark, database_name, "notes", NOTES_SCHEMA).count() == 5
