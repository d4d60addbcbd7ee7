"""The fact log: a legacy, append-only form of the fact table.

It stores ids and dates as strings and has no nulls. Reruns and failed loads have left it with
duplicate days and malformed rows.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegauge.functions.numbers import count_if, sum_columns
from tidegauge.functions.parsing import parse_date, parse_integer
from tidegauge.schemas import (
    ATTRIBUTES,
    FACT_KEY,
    MEASURES,
    USER_DAILY_LOG,
    conform_to_schema,
)

# Sentinel values the log uses for unknown attributes and lost dates.
ATTRIBUTE_DEFAULTS = {"gender": 0, "age": 0, "os": ""}
LOST_DATE_SENTINEL = date(1970, 1, 1)

LOG_PROBLEMS = ("bad_user_id", "bad_date", "lost_date")


def to_log_rows(facts: DataFrame) -> DataFrame:
    """Convert fact rows to the log schema, filling null attributes with defaults."""
    return conform_to_schema(facts.fillna(ATTRIBUTE_DEFAULTS), USER_DAILY_LOG)


def with_log_problem(log: DataFrame) -> DataFrame:
    """Add ``problem``: the first of ``LOG_PROBLEMS`` that applies, or null on a valid row."""
    event_date = parse_date(F.col("event_date"))
    problem = (
        F.when(parse_integer(F.col("user_id"), signed=False).isNull(), "bad_user_id")
        .when(event_date.isNull(), "bad_date")
        .when(event_date == LOST_DATE_SENTINEL, "lost_date")
    )
    return log.withColumn("problem", problem)


def reconcile(log: DataFrame, facts: DataFrame) -> DataFrame:
    """Compare the log with recomputed facts to find the days that need reloading.

    For each day in ``facts``, count the expected users and those that are missing, mismatched or
    unexpected in the log. Log rows are summed per user and day, as in any query on the log, so a
    day that was loaded twice is reported as a mismatch.
    """
    logged = (
        _get_valid_rows(log)
        .groupBy(*FACT_KEY)
        .agg(F.struct(*sum_columns(*MEASURES)).alias("logged"))
    )
    expected = facts.select(*FACT_KEY, F.struct(*MEASURES).alias("expected"))
    return (
        expected.join(logged, list(FACT_KEY), "full")
        .groupBy("event_date")
        .agg(
            F.count("expected").alias("n_users"),
            count_if("logged IS NULL", "n_missing"),
            count_if("logged <> expected", "n_wrong"),
            count_if("expected IS NULL", "n_unexpected"),
        )
        .where("n_users > 0")
        .selectExpr("*", "n_missing + n_wrong + n_unexpected > 0 AS needs_reload")
    )


def _get_valid_rows(log: DataFrame) -> DataFrame:
    typed_keys = {
        "user_id": F.col("user_id").try_cast("bigint"),
        "event_date": F.col("event_date").try_cast("date"),
    }
    return with_log_problem(log).where(F.isnull("problem")).withColumns(typed_keys)


def facts_from_log(log: DataFrame) -> DataFrame:
    """Convert valid log rows to a typed fact table with one row per user and day.

    Rows with the same key and attributes are reruns of one load, deduplicated by taking the maximum
    of each measure. Rows with different attributes are partial totals for the day: they are summed,
    and take the attributes of the row with the most views.
    """
    max_measures = (F.max(name).alias(name) for name in MEASURES)
    deduplicated = (
        _get_valid_rows(log).groupBy(*FACT_KEY, *ATTRIBUTES).agg(*max_measures)
    )
    top_attributes = F.min(
        F.struct(F.bitwise_not("views").alias("most_views_first"), *ATTRIBUTES)
    )
    return (
        deduplicated.groupBy(*FACT_KEY)
        .agg(top_attributes.alias("main"), *sum_columns(*MEASURES))
        .select(
            *FACT_KEY,
            F.col("main.gender").try_cast("int").alias("gender"),
            F.col("main.age").try_cast("int").alias("age"),
            "main.os",
            *MEASURES,
        )
    )
