"""Skew mitigation and shuffle reduction: partition sizing, salted joins and Bloom filters."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.scratch import Snapshot
from tidegauge.session import setting

BROADCAST_SETTING = "spark.tidegauge.broadcastBytes"
TASK_ROWS_SETTING = "spark.tidegauge.rowsPerTask"
_DEFAULT_BROADCAST_BYTES = 16 << 20
_DEFAULT_ROWS_PER_TASK = 1_000_000
_NUM_SALT_BUCKETS = 1024
_BLOOM_FILTER_WORDS = 1 << 20


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target row count for a task that has to sort or buffer all of its input."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(_DEFAULT_ROWS_PER_TASK)))


@contextmanager
def sized_tasks(spark: SparkSession, n_rows: int) -> Iterator[int]:
    """Temporarily raise scan and shuffle parallelism to at least what ``n_rows`` requires.

    Yields the required task count. Larger inputs then produce more tasks rather than larger ones.
    A scan still cannot split a row group.
    """
    n_tasks = math.ceil(n_rows / get_rows_per_task(spark))
    scan_key = "spark.sql.files.minPartitionNum"
    shuffle_key = "spark.sql.shuffle.partitions"
    current_conf = {
        scan_key: spark.conf.get(scan_key, None)
        or spark.sparkContext.defaultParallelism,
        shuffle_key: spark.conf.get(shuffle_key),
    }
    with ExitStack() as stack:
        for key, n_partitions in current_conf.items():
            if n_tasks > int(n_partitions):
                stack.enter_context(setting(spark, key, str(n_tasks)))
        yield n_tasks


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` into the session's full number of shuffle partitions.

    The explicit count stops adaptive query execution from coalescing partitions by byte size, which
    underestimates the work for rows about to be exploded or passed to expensive window functions.
    """
    return df.repartition(get_shuffle_partitions(df), *keys)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    hot_keys: Mapping[int, int],
    salt_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Perform an inner or left join, salting hot keys to spread their rows across tasks.

    ``hot_keys`` maps each hot key to the number of tasks it needs. Rows with those keys are salted
    with a hash of ``salt_by``, and only their ``lookup_df`` rows are replicated per salt value.
    """
    if not hot_keys:
        return df.join(lookup_df, join_key, how)
    n_salts = F.when(F.col(join_key).isin(*hot_keys), max(hot_keys.values())).otherwise(
        1
    )
    df = df.withColumn("_piece", F.pmod(F.hash(*salt_by), n_salts))
    lookup_df = lookup_df.withColumn(
        "_piece", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return df.join(lookup_df, [join_key, "_piece"], how).drop("_piece")


def build_bloom_filter(keys_df: DataFrame) -> DataFrame:
    """Build a Bloom filter from the rows of ``keys_df``, broadcast because its size is bounded."""
    word_index, bit_mask = _bloom_filter_position(keys_df.columns)
    return F.broadcast(
        keys_df.groupBy(word_index.alias("_word")).agg(
            F.bit_or(bit_mask).alias("_bits")
        )
    )


def apply_bloom_filter(
    df: DataFrame, bloom_filter: DataFrame, *keys: Sequence[str]
) -> DataFrame:
    """Keep rows where any of ``keys`` matches the Bloom filter, without a shuffle.

    The result may include false positives.
    """
    return split_by_bloom_filter(df, bloom_filter, *keys)[0]


def split_by_bloom_filter(
    df: DataFrame, bloom_filter: DataFrame, *keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible Bloom filter matches on any of ``keys`` and definite non-matches."""
    flagged_df = df.withColumn("_passes", F.lit(False))
    for key_cols in keys:
        word_index, bit_mask = _bloom_filter_position(key_cols)
        flagged_df = (
            flagged_df.withColumn("_word", word_index)
            .join(bloom_filter, "_word", "left")
            .withColumn(
                "_passes", F.col("_passes") | (bit_mask.bitwiseAND(F.col("_bits")) != 0)
            )
            .drop("_word", "_bits")
        )
    candidates_df = flagged_df.where("_passes")
    unmatched_df = flagged_df.where("_passes IS NOT TRUE")
    return candidates_df.drop("_passes"), unmatched_df.drop("_passes")


def _bloom_filter_position(key_cols: Sequence[str]) -> tuple[Column, Column]:
    key_hash = F.xxhash64(*key_cols)
    bit_mask = F.call_function(
        "shiftleft", F.expr("1L"), F.shiftrightunsigned(key_hash, 58).cast("int")
    )
    return F.pmod(key_hash, F.lit(_BLOOM_FILTER_WORDS)), bit_mask


class Lookup(Snapshot):
    """A materialized lookup table with few rows per key, whose size is measured on write.

    It is broadcast only if its JSON-serialized size is at most ``BROADCAST_SETTING`` bytes.
    """

    def __init__(self, df: DataFrame, **metrics: Column) -> None:
        size_bytes = F.sum(F.octet_length(F.to_json(F.struct(*df.columns))))
        super().__init__(df, count=F.count("*"), size=size_bytes, **metrics)
        broadcast_limit = int(
            df.sparkSession.conf.get(BROADCAST_SETTING, str(_DEFAULT_BROADCAST_BYTES))
        )
        self.count: int = self.stats["count"]
        self.is_small: bool = (self.stats["size"] or 0) <= broadcast_limit

    @property
    def side(self) -> DataFrame:
        """The lookup rows, broadcast if small, for joining to a table without hot keys."""
        return F.broadcast(self.rows) if self.is_small else self.rows

    def attach(self, df: DataFrame, join_key: str, how: str = "inner") -> DataFrame:
        """Inner- or left-join ``df`` to this lookup, spreading hot keys across tasks.

        If the lookup is too large to broadcast, ``df`` is salted with a hash of all its columns,
        and each lookup row is replicated once per salt value that actually occurs for its key.
        """
        if self.is_small:
            return df.join(self.side, join_key, how)
        salted_df = df.withColumn(
            "_salt", F.pmod(F.xxhash64(*df.columns), F.lit(_NUM_SALT_BUCKETS))
        )
        replicated_df = (
            salted_df.select(join_key, "_salt").distinct().join(self.rows, join_key)
        )
        return salted_df.join(replicated_df, [join_key, "_salt"], how).drop("_salt")
