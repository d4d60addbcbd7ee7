"""Register and read catalog tables. Identifiers are always quoted to prevent SQL injection."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidegauge.functions.quoting import quote_string, quoted
from tidegauge.schemas import (
    FEED_ACTIONS,
    MESSAGE_ACTIONS,
    SchemaError,
    validate_columns,
)
from tidegauge.sources.events import Events
from tidegauge.sources.files import qualify_path
from tidegauge.sources.layouts import expected_schema, normalize_events
from tidegauge.sources.tables import Table


def create_database(spark: SparkSession, database: str, location: str) -> None:
    """Create a database if it does not exist, with managed tables stored under ``location``."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quoted(database)} {_resolve_location(spark, location)}"
    )


def register_files(
    spark: SparkSession, database: str, table_name: str, path: str
) -> None:
    """Register Parquet files as an external table with an inferred schema.

    Idempotent. Raises a ``SchemaError`` if the name already refers to a different location.
    """
    qualified_name = quoted(database, table_name)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {qualified_name} USING parquet {_resolve_location(spark, path)}"
    )
    _refresh_table(spark, qualified_name, path)


def publish_table(table: Table, database: str, table_name: str) -> None:
    """Register a table in the catalog if needed and discover its new partitions."""
    spark = table.spark
    table_name = quoted(database, table_name)
    partition_cols = ", ".join(map(quoted, table.partition_by))
    partition_clause = f"PARTITIONED BY ({partition_cols})" if partition_cols else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table_name} ({table.schema.toDDL()})"
        f" USING parquet {partition_clause} {_resolve_location(spark, table.path)}"
    )
    _refresh_table(spark, table_name, table.path)


def _resolve_location(spark: SparkSession, path: str) -> str:
    """Build a ``LOCATION`` clause with a fully qualified path.

    The catalog would resolve a relative path against its warehouse directory.
    """
    return f"LOCATION {quote_string(qualify_path(spark, path))}"


def _refresh_table(spark: SparkSession, qualified_name: str, path: str) -> None:
    """Validate the table location and discover files and partitions written outside the catalog."""
    (metadata_json,) = spark.sql(
        f"DESCRIBE TABLE EXTENDED {qualified_name} AS JSON"
    ).first()
    metadata = json.loads(metadata_json)
    location = metadata.get("location")
    if location is None or qualify_path(spark, location) != qualify_path(spark, path):
        raise SchemaError(
            f"table {qualified_name} already stands for {location or 'a view'}, not {path}"
        )
    if metadata.get("partition_columns"):
        spark.catalog.recoverPartitions(qualified_name)
    spark.catalog.refreshTable(qualified_name)


def read_table(
    spark: SparkSession, database: str, table_name: str, schema: StructType
) -> DataFrame:
    """Read a catalog table, checking that it exists and matches ``schema`` in a supported layout."""
    qualified_name = quoted(database, table_name)
    if not spark.catalog.tableExists(qualified_name):
        raise SchemaError(f"table {qualified_name} does not exist")
    df = spark.table(qualified_name)
    validate_columns(df.schema, expected_schema(df.schema, schema), qualified_name)
    return normalize_events(df)


def read_catalog_events(
    spark: SparkSession,
    database: str,
    feed_table: str = "feed_actions",
    messages_table: str = "message_actions",
) -> Events:
    """Read and validate both event tables from a database. See ``layouts`` for legacy schemas."""
    return Events(
        read_table(spark, database, feed_table, FEED_ACTIONS),
        read_table(spark, database, messages_table, MESSAGE_ACTIONS),
    )
