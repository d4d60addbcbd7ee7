"""Window operations over potentially skewed keys.

A window puts all rows of a key into one task, and one account can hold a large share of the
events. These helpers split each key's rows into ordered chunks, run the window within each chunk,
and carry over only the state that the next chunk needs.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tidegauge.functions.clock import DAY
from tidegauge.functions.numbers import sum_columns


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def preceding_frame(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def unbounded_frame(window: WindowSpec) -> WindowSpec:
    """Set the window frame to the entire partition."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def lag_by_days(
    value_col: str, date_col: Column, days: int, by: Sequence[Column | str] = ()
) -> Column:
    """Return the value exactly ``days`` calendar days earlier, or null if that day has no row."""
    epoch_day = F.unix_date(date_col)
    lag_window = Window.partitionBy(*by, F.pmod(epoch_day, F.lit(days))).orderBy(
        epoch_day
    )
    return F.first(value_col).over(lag_window.rangeBetween(-days, -days))


def partition_with_lookback(df: DataFrame, lookback: timedelta) -> DataFrame:
    """Split rows into daily chunks that overlap the previous day by ``lookback``.

    Adds ``piece`` and ``is_lead_in``. A row whose ``time`` is within ``lookback`` before midnight
    is copied to the next day's chunk with ``is_lead_in`` set. Drop these copies after windowing.
    """
    if not timedelta(0) < lookback <= DAY:
        raise ValueError("reach must be positive and at most one day")
    row_date = F.to_date("time")
    shifted_date = F.to_date(F.col("time") + lookback)
    chunks = F.when(row_date == shifted_date, F.array(row_date)).otherwise(
        F.array(row_date, shifted_date)
    )
    exploded = df.withColumn("piece", F.explode(chunks))
    return exploded.withColumn("is_lead_in", F.col("piece") != row_date)


def with_previous(
    df: DataFrame, *, by: Sequence[str], order: Sequence[str], piece: Column
) -> DataFrame:
    """Add ``previous``: a struct of the ``order`` columns of the key's preceding row, if any.

    The chunk id ``piece`` must be non-decreasing in ``order``, and keys must not be null.
    """
    df = df.withColumn("_piece", piece)
    keys = [*by, "_piece"]
    sort_key = F.struct(*order)
    cross_chunk_window = Window.partitionBy(*by).orderBy("_piece")
    chunk_boundaries = (
        df.groupBy(*keys)
        .agg(F.max(sort_key).alias("_last"))
        .select(*keys, F.lag("_last").over(cross_chunk_window).alias("_carried"))
    )
    return (
        df.withColumn(
            "previous", F.lag(sort_key).over(Window.partitionBy(*keys).orderBy(*order))
        )
        .join(chunk_boundaries, keys)
        .withColumn("previous", F.coalesce("previous", "_carried"))
        .drop("_piece", "_carried")
    )


def with_running_total(
    df: DataFrame,
    value_col: str,
    *,
    by: Sequence[str],
    order: Sequence[str],
    piece: Column,
) -> DataFrame:
    """Add a column's per-key ``running_total``, including the current row, and its ``total``.

    The chunk id ``piece`` must be non-decreasing in ``order``, and keys must not be null.
    """
    df = df.withColumn("_piece", piece)
    keys = [*by, "_piece"]
    cross_chunk_window = Window.partitionBy(*by).orderBy("_piece")
    chunk_offsets = (
        df.groupBy(*keys)
        .agg(*sum_columns(value_col))
        .select(
            *keys,
            F.zeroifnull(
                F.sum(value_col).over(preceding_frame(cross_chunk_window))
            ).alias("_carried"),
            F.sum(value_col).over(unbounded_frame(cross_chunk_window)).alias("total"),
        )
    )
    chunk_window = cumulative_frame(Window.partitionBy(*keys).orderBy(*order))
    return (
        df.withColumn("running_total", F.sum(value_col).over(chunk_window))
        .join(chunk_offsets, keys)
        .withColumn("running_total", F.col("running_total") + F.col("_carried"))
        .drop("_piece", "_carried")
    )
