"""Table schemas, shared constants and schema validation helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

FEED = "feed"
MESSAGE = "message"

VIEW = "view"
LIKE = "like"

ATTRIBUTES = ("gender", "age", "os")
FEED_MEASURES = ("likes", "views")
MESSAGE_MEASURES = (
    "messages_sent",
    "users_sent",
    "messages_received",
    "users_received",
)
MEASURES = FEED_MEASURES + MESSAGE_MEASURES
FACT_KEY = ("user_id", "event_date")

# Events have no ID, so these columns form the deduplication key for feed rows.
FEED_EVENT_COLUMNS = ("time", "user_id", "action", *ATTRIBUTES)

BIGINT = LongType()
BINARY = BinaryType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIME = TimestampNTZType()


class SchemaError(ValueError):
    """Raised when a table or required column is missing, or a column has the wrong type."""


def build_schema(**column_types: DataType) -> StructType:
    """Build a flat schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


def extend(schema: StructType, **column_types: DataType) -> StructType:
    """Return a copy of ``schema`` with the given columns appended."""
    return StructType(schema.fields + build_schema(**column_types).fields)


FEED_ACTIONS = build_schema(
    time=TIME,
    user_id=BIGINT,
    action=STRING,
    gender=INT,
    age=INT,
    os=STRING,
    arrived_at=TIME,
)
MESSAGE_ACTIONS = build_schema(
    time=TIME,
    user_id=BIGINT,
    receiver_id=BIGINT,
    gender=INT,
    age=INT,
    os=STRING,
    arrived_at=TIME,
)
USER_DAILY = build_schema(
    user_id=BIGINT,
    event_date=DATE,
    gender=INT,
    age=INT,
    os=STRING,
    **dict.fromkeys(MEASURES, BIGINT),
)
USER_DAILY_LOG = build_schema(
    user_id=STRING,
    event_date=STRING,
    gender=BIGINT,
    age=BIGINT,
    os=STRING,
    **dict.fromkeys(MEASURES, BIGINT),
)
DAILY_KPIS = build_schema(
    date=DATE,
    dau_message=BIGINT,
    dau_feed=BIGINT,
    likes=BIGINT,
    views=BIGINT,
    cr=DOUBLE,
    messages=BIGINT,
)
EVENT_EXPORTS = build_schema(
    export_id=BIGINT, source=STRING, fetched_at=TIME, body=STRING
)
ALERT_RULES = build_schema(
    rule_id=BIGINT,
    metric=STRING,
    fence_factor=DOUBLE,
    history_rows=INT,
    smooth_rows=INT,
)
INCIDENT_LABELS = build_schema(
    incident_id=BIGINT, source=STRING, started_at=TIME, ended_at=TIME, remark=STRING
)
MONITOR_POLLS = build_schema(poll_id=BIGINT, polled_at=TIME)
CLOCK_TICKS = build_schema(tick_id=BIGINT, ticked_at=TIME)


def validate_columns(
    actual_schema: StructType, declared_schema: StructType, table_name: str
) -> None:
    """Raise a ``SchemaError`` listing any declared columns that are missing or mistyped."""
    actual_types = {field.name: field.dataType for field in actual_schema}
    errors = []
    for field in declared_schema:
        if field.name not in actual_types:
            errors.append(f"column {field.name} is missing")
        elif actual_types[field.name] != field.dataType:
            actual = actual_types[field.name].simpleString()
            expected = field.dataType.simpleString()
            errors.append(f"column {field.name} is {actual}, not {expected}")
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema`` in order and cast them to their declared types."""
    return df.selectExpr(
        *(
            f"CAST(`{field.name}` AS {field.dataType.simpleString()})"
            for field in schema
        )
    )
