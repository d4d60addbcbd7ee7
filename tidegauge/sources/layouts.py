"""Support for legacy event table schemas.

A legacy table may use zoned timestamps, have a misspelled ``reciever_id`` column or lack
``arrived_at``, in any combination. Only jobs that need ``arrived_at`` reject a table without it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampType

from tidegauge.functions.clock import from_instant
from tidegauge.schemas import TIME, build_schema

# Preserves the original zoned ``time``, as filters on the converted column cannot be pushed down.
ZONED_TIME = "zoned_time"

_LEGACY_RECEIVER_COLUMN = "reciever_id"
_ZONED_TIMESTAMP_TYPE = TimestampType()


def expected_schema(
    actual_schema: StructType, declared_schema: StructType
) -> StructType:
    """Adapt ``declared_schema`` to the event table layout used by ``actual_schema``."""
    actual_types = {field.name: field.dataType for field in actual_schema}
    expected_types = {}
    for field in declared_schema:
        name, data_type = field.name, field.dataType
        if (
            name == "receiver_id"
            and name not in actual_types
            and _LEGACY_RECEIVER_COLUMN in actual_types
        ):
            name = _LEGACY_RECEIVER_COLUMN
        if data_type == TIME and actual_types.get(name) == _ZONED_TIMESTAMP_TYPE:
            data_type = _ZONED_TIMESTAMP_TYPE
        if name in actual_types or name != "arrived_at":
            expected_types[name] = data_type
    return build_schema(**expected_types)


def normalize_events(df: DataFrame) -> DataFrame:
    """Convert zoned timestamps to UTC and rename the legacy receiver column to ``receiver_id``."""
    zoned_cols = {
        field.name for field in df.schema if field.dataType == _ZONED_TIMESTAMP_TYPE
    }
    if "time" in zoned_cols:
        df = df.withColumn(ZONED_TIME, F.col("time"))
    for name in zoned_cols & {"time", "arrived_at"}:
        df = df.withColumn(name, from_instant(F.col(name)))
    if "receiver_id" not in df.columns:
        df = df.withColumnRenamed(_LEGACY_RECEIVER_COLUMN, "receiver_id")
    return df
