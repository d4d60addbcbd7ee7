"""Exact deduplication using an extendible hash index (Fagin et al., 1979) on shared storage.

The leading bits of a text's hash key select a directory slot, which points to a bucket covering a
range of keys. The directory doubles while any bucket is overfull. Each bucket is then assigned to
one task, which chains the distinct texts under each key by comparing their bytes and writes the
chains to the index files. Hash collisions therefore never cause false duplicates.

Splitting a bucket cannot separate copies of the same text. Such a bucket gets overflow pages
instead, each assigned to its own task, and only one copy per page is compared across pages. Rows
that also share an id are distributed across pages by their input partition.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegauge.llm.expressions import WHITESPACE_PATTERN, text_or_empty
from tidegauge.llm.joins import row_key, filter_kept_docs
from tidegauge.operators.skew import get_shuffle_partitions
from tidegauge.scratch import Snapshot, stored

BUCKET_BYTES = 32 << 20

_KEY_BITS = 63
_ROW_OVERHEAD_BYTES = 64
_MIN_BUCKET_BYTES = 32 << 10
_BUCKETS_PER_TASK = 4

# Limit the directory size because it is broadcast. Buckets that stay overfull get overflow pages.
_MAX_DEPTH = 22
_MAX_DOUBLINGS = 4


def exact_duplicates(
    docs: DataFrame, bucket_bytes: int = BUCKET_BYTES, key_bits: int = _KEY_BITS
) -> DataFrame:
    """Group texts that are identical after removing ASCII whitespace.

    Returns each row's ``doc_id`` and ``row`` key, the ``keep_id`` of the retained row, the
    ``group_size``, a ``kept`` flag and the ``text_sha256`` of the normalized text. The text with
    the most code points is retained; ties are broken by smallest id, nulls last.

    A null text is treated as empty, so it matches any blank text. Identical rows are each counted
    and returned, and at most one of them is kept. Texts are compared in full regardless of length.
    Empty input returns no rows. Neither ``bucket_bytes`` nor ``key_bits`` affects the result.
    """
    unused_bits = _KEY_BITS - key_bits
    sort_key = F.struct(
        (-F.length(text_or_empty())).alias("shortness"),
        F.col("doc_id").isNull().alias("nameless"),
        row_key(),
    )
    content = F.regexp_replace(text_or_empty(), WHITESPACE_PATTERN, "").alias("content")
    key = F.shiftleft(
        F.shiftrightunsigned(F.xxhash64("content"), unused_bits + 1), unused_bits
    )
    records_df = docs.select(sort_key.alias("member"), content).withColumn("key", key)
    entries_df = _merge_pages(_build_index(records_df, bucket_bytes))
    members_df = entries_df.select(
        "best",
        "head",
        "group_size",
        "text_sha256",
        F.posexplode("members").alias("place", "member"),
    )
    return members_df.select(
        "member.row.doc_id",
        F.col("best.member.row.doc_id").alias("keep_id"),
        "group_size",
        F.expr("place = 0 AND head = best").alias("kept"),
        "text_sha256",
        "member.row",
    )


def drop_exact_duplicates(
    docs: DataFrame, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return the rows that ``exact_duplicates`` keeps, with all their columns."""
    return filter_kept_docs(docs, exact_duplicates(docs, bucket_bytes))


def _build_index(records_df: DataFrame, bucket_bytes: int) -> DataFrame:
    """Write one index entry per page and distinct text. Only overflow entries retain the text."""
    size_bytes = F.sum(F.octet_length("content") + _ROW_OVERHEAD_BYTES).alias("weight")
    key_sizes = Snapshot(
        records_df.groupBy("key").agg(size_bytes), total=F.sum("weight")
    )
    total = key_sizes.stats["total"] or 0
    num_tasks = max(get_shuffle_partitions(records_df), math.ceil(total / bucket_bytes))
    capacity = min(
        bucket_bytes, max(_MIN_BUCKET_BYTES, total // (num_tasks * _BUCKETS_PER_TASK))
    )
    directory, depth = _grow_directory(key_sizes.rows, total, capacity)
    key_sizes.discard()

    unused_bits = f"{depth} - local_depth"
    buckets_df = directory.rows.selectExpr(
        "slot",
        f"shiftleft(shiftright(slot, {unused_bits}), {unused_bits}) AS bucket",
        "pages",
    )
    index_df = stored(
        records_df.withColumn("slot", _directory_slot(depth))
        .join(F.broadcast(buckets_df), "slot", "left")
        .withColumn(
            "page", F.pmod(F.xxhash64("member", F.spark_partition_id()), F.col("pages"))
        )
        .repartition(num_tasks, "bucket", "page")
        .groupBy("bucket", "page", "pages", "key", "content")
        .agg(F.sort_array(F.collect_list("member")).alias("members"))
        .select(
            "bucket",
            "page",
            "key",
            "members",
            F.sha2("content", 256).alias("text_sha256"),
            F.when(F.col("pages") > 1, F.col("content")).alias("content"),
        )
    )
    directory.discard()
    return index_df


def _grow_directory(
    key_sizes_df: DataFrame, total: int, capacity: int
) -> tuple[Snapshot, int]:
    """Return each ``slot`` with its bucket's ``local_depth`` and ``pages``, and the global depth.

    A bucket is overfull if it exceeds ``capacity`` even without its largest key. Growth starts at
    the depth that the ``total`` size in bytes already requires.
    """
    depth = min(int(math.log2(max(total / capacity, 1))), _MAX_DEPTH)
    max_depth = min(depth + _MAX_DOUBLINGS, _MAX_DEPTH)
    slots_df = key_sizes_df.sparkSession.range(1 << depth).selectExpr(
        "id AS slot", f"{depth} AS local_depth", "1L AS pages", "true AS is_new"
    )
    prev_directory = None
    while True:
        loads_df = key_sizes_df.groupBy(_directory_slot(depth).alias("slot")).agg(
            F.sum("weight").alias("load"), F.max("weight").alias("heaviest")
        )
        sized_df = (
            slots_df.join(loads_df, "slot", "left")
            .fillna(0, ["load", "heaviest"])
            .selectExpr(
                "slot",
                "local_depth",
                f"if(is_new, greatest(ceil(load / {capacity}), 1), pages) AS pages",
                f"is_new AND load - heaviest > {capacity} AS overfull",
            )
        )
        directory = Snapshot(sized_df, overfull=F.count_if("overfull"))
        if prev_directory:
            prev_directory.discard()
        if not directory.stats["overfull"] or depth == max_depth:
            return directory, depth
        prev_directory, depth = directory, depth + 1
        slots_df = directory.rows.selectExpr(
            "explode(array(2 * slot, 2 * slot + 1)) AS slot",
            "local_depth + int(overfull) AS local_depth",
            "pages",
            "overfull AS is_new",
        )


def _directory_slot(depth: int) -> Column:
    return F.shiftright("key", _KEY_BITS - depth)


def _merge_pages(index_df: DataFrame) -> DataFrame:
    """Add each entry's ``head``, and the ``best`` head and ``group_size`` of its text across pages.

    A head is an entry's first member and its page. It serves as the join key for attaching the
    totals to the entries, which keeps the texts out of that join.
    """
    head = F.struct(F.col("members")[0].alias("member"), "page")
    entries_df = index_df.withColumns(
        {"head": head, "best": head, "group_size": F.size("members").cast("long")}
    )
    overflow_df = entries_df.where("content IS NOT NULL")
    totals_df = (
        overflow_df.groupBy("key", "content")
        .agg(
            F.min("head").alias("best"),
            F.sum("group_size").alias("group_size"),
            F.collect_list("head").alias("heads"),
        )
        .select("key", "best", "group_size", F.explode("heads").alias("head"))
    )
    merged_df = overflow_df.drop("content", "best", "group_size").join(
        totals_df, ["key", "head"]
    )
    return entries_df.where("content IS NULL").drop("content").unionByName(merged_df)
