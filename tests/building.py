"""Helpers for building small, hand-written test inputs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidegauge.schemas import FEED_ACTIONS, MESSAGE_ACTIONS
from tidegauge.sources.events import Events
from tidegauge.sources.folder import TABLE_SCHEMAS, table_path

Time = str | datetime | None


def at(text: Time) -> datetime | None:
    """Parse ``29 08:15`` or ``29 08:15:30`` as a time in January 2024. Pass non-strings through."""
    return datetime.fromisoformat(f"2024-01-{text}") if isinstance(text, str) else text


def _make_event(
    time: Time, user_id: int | None, payload: object, who: tuple, late: float
) -> tuple:
    arrived_at = (at(time) or at("15 00:00")) + timedelta(minutes=late)
    return (at(time), user_id, payload, *who, arrived_at)


def action(
    time: Time,
    user_id: int | None,
    action_type="view",
    who=(1, 25, "iOS"),
    late: float = 0,
) -> tuple:
    """Build a feed row that arrives ``late`` minutes after its event time."""
    return _make_event(time, user_id, action_type, who, late)


def message(time: Time, sender, receiver, who=(1, 25, "iOS"), late: float = 0) -> tuple:
    """Build a message row that arrives ``late`` minutes after its event time."""
    return _make_event(time, sender, receiver, who, late)


def make_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_events(
    spark: SparkSession, feed: Iterable = (), messages: Iterable = ()
) -> Events:
    return Events(
        make_df(spark, feed, FEED_ACTIONS), make_df(spark, messages, MESSAGE_ACTIONS)
    )


def write_tables(data_dir: Path, **rows_by_table: Iterable[Sequence]) -> str:
    """Write each table as Parquet and return the directory path. Omitted tables are empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(rows_by_table.get(name, ()), schema),
            table_path(str(data_dir), name),
        )
    return str(data_dir)


def list_data_files(table_dir: Path | str) -> list[Path]:
    """List a table's part files. Each write produces new file names."""
    return sorted(Path(table_dir).rglob("part-*"))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
