"""Exact user and event counts for any grouping of the combined events.

Aggregation has two stages. Events are first counted per group and user, which pre-aggregates
high-volume accounts before the shuffle and spreads large groups across the cluster. Those counts
are then summed per group. Both sources go through the same stages, so no join is needed, and the
stages also work on streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegauge.functions.numbers import count_if, sum_if, sum_columns
from tidegauge.functions.reshape import RowSpec, fan_out
from tidegauge.operators.skew import repartition_by_keys
from tidegauge.schemas import FEED, LIKE, MESSAGE, VIEW

COUNT_COLUMNS = ("feed_rows", "views", "likes", "messages")


def count_actions() -> list[Column]:
    """Return aggregates for ``views`` and ``likes``. Only exact matches on ``action`` count."""
    return [
        count_if(f"action = '{VIEW}'", "views"),
        count_if(f"action = '{LIKE}'", "likes"),
    ]


def count_events() -> list[Column]:
    """Return aggregates that compute ``COUNT_COLUMNS`` from combined events."""
    return [
        count_if(f"source = '{FEED}'", "feed_rows"),
        *count_actions(),
        count_if(f"source = '{MESSAGE}'", "messages"),
    ]


def count_user_events(events_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``COUNT_COLUMNS`` for each user in each group."""
    return events_df.groupBy("user_id", *by).agg(*count_events())


def merge_counts(user_counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Sum per-user counts from finer-grained groups or separate batches."""
    return user_counts_df.groupBy("user_id", *by).agg(*sum_columns(*COUNT_COLUMNS))


def compute_traffic_totals(
    user_counts_df: DataFrame, by: Sequence[str], is_counted: str = "true"
) -> DataFrame:
    """Compute ``feed_users``, ``views``, ``likes``, ``message_users`` and ``messages`` per group.

    Events with a null user still produce a row for their group but are excluded from its counts.
    Rows that fail the SQL predicate ``is_counted`` contribute to event counts but not user counts.
    """
    has_user = "user_id IS NOT NULL"
    return user_counts_df.groupBy(*by).agg(
        count_if(f"{has_user} AND {is_counted} AND feed_rows > 0", "feed_users"),
        sum_if(has_user, "views"),
        sum_if(has_user, "likes"),
        count_if(f"{has_user} AND {is_counted} AND messages > 0", "message_users"),
        sum_if(has_user, "messages"),
    )


def aggregate_traffic(events_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate combined events into per-group totals with ``compute_traffic_totals``."""
    return compute_traffic_totals(count_user_events(events_df, by), by)


def aggregate_traffic_at_levels(
    events_df: DataFrame, base_keys: Sequence[str], levels: Sequence[RowSpec]
) -> DataFrame:
    """Aggregate traffic at several grouping levels in a single scan.

    Each level derives its keys from ``base_keys``, the finest grain. Counts are repartitioned by
    user before being replicated per level, so the replicated rows are merged without a shuffle.
    """
    user_counts_df = repartition_by_keys(
        count_user_events(events_df, base_keys), "user_id"
    )
    by = list(levels[0])
    exploded_df = user_counts_df.select("user_id", *COUNT_COLUMNS, fan_out(levels))
    return compute_traffic_totals(merge_counts(exploded_df, by), by)


def compute_increments(
    events_df: DataFrame,
    by: Sequence[str],
    time_col: str,
    predicates: Mapping[str, str],
) -> DataFrame:
    """Return partial count increments per group and ``time_col`` value, for the caller to sum.

    ``predicates`` maps count names to SQL conditions on events. ``users`` counts each user at their
    first occurrence in the group, which turns a running distinct count into a running sum. A single
    scan computes both: each event is emitted twice, once keyed by time and once by user.
    """
    event_spec = {"_user": "NULL", "_moment": time_col} | {
        name: f"int({predicates[name]})" for name in predicates
    }
    user_spec = dict.fromkeys(event_spec, "NULL") | {"_user": "user_id"}
    return (
        events_df.select(*by, time_col, fan_out([event_spec, user_spec]))
        .groupBy("_user", "_moment", *by)
        .agg(F.min(time_col).alias(time_col), *sum_columns(*predicates))
        .select(*by, time_col, *predicates, F.expr("int(_user IS NOT NULL) AS users"))
    )
