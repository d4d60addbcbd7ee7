"""Pack documents into training sequences using first-fit decreasing (Johnson, 1974).

A document is split only if it is longer than a sequence. Its pieces are assigned by a seeded hash
to groups of a fixed expected size, and each group is packed independently. This shuffles the corpus
once, randomizes it for training, and keeps the sequences deterministic across task retries.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegauge.llm.expressions import let, text_or_empty
from tidegauge.llm.joins import row_key
from tidegauge.llm.tokens import (
    WORD_CACHE_SIZE,
    ID_TYPE,
    encode_documents,
    get_id_limit,
)
from tidegauge.operators.skew import Lookup, repartition_by_keys
from tidegauge.scratch import Snapshot

SEQUENCE_TOKENS = 2048
GROUP_BYTES = 2 << 20

_COPIES_PER_BLOCK = 1024
_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_LONGEST_FIRST = [
    ("length", "descending"),
    *((x, "ascending") for x in ("doc_id", "start", "ids")),
]


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    sequence_tokens: int = SEQUENCE_TOKENS,
    group_bytes: int = GROUP_BYTES,
    seed: int = 0,
    cached_words: int = WORD_CACHE_SIZE,
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each and pack them, returning one row per piece.

    Each piece has its ``doc_id``, its ``start`` and ``length`` in the document's ``doc_tokens``,
    its ``ids`` as little-endian uint32 values, a ``sequence_id`` and its ``offset`` in that
    sequence. Sequence ids are unique but not consecutive. Groups hold about ``group_bytes`` of text.

    Null and empty texts produce only ``end_id``. Every row is packed, even with a null or duplicate
    id. Pieces of equal length are ordered by id and start. Pieces of a very long text are spread
    across many groups, as are duplicates of a row. Empty input returns no rows.
    """
    if sequence_tokens < 1:
        raise ValueError("sequence_tokens must be at least 1")
    numbered_df, total_bytes = _number_duplicate_rows(docs, group_bytes)
    # Use the narrowest type that fits the token ids to reduce shuffle size.
    id_type = np.min_scalar_type(get_id_limit(tokenizer_path, end_id) - 1)

    def pack_group(group: pa.Table) -> pa.Table:
        pieces = group.drop_columns("batch").sort_by(_LONGEST_FIRST)
        bins, offsets = np.array(
            first_fit(pieces["length"].to_pylist(), sequence_tokens)
        ).T
        packed = pieces.append_column(
            "sequence_id", [(group["batch"][0].as_py() << 32) + bins]
        )
        ids = [
            np.frombuffer(x, id_type).astype(ID_TYPE).data
            for x in pieces["ids"].to_pylist()
        ]
        widened = packed.drop_columns("ids").append_column(
            "ids", pa.array(map(bytes, ids))
        )
        return widened.append_column("offset", [offsets])

    pieces = let(
        F.col("ids"),
        lambda ids: _split_into_pieces(ids, id_type.itemsize, sequence_tokens),
    )
    piece_hash = F.xxhash64(F.lit(seed), "doc_id", "start", "ids", "copy")
    return (
        encode_documents(
            numbered_df, tokenizer_path, end_id, id_type, cached_words, carry=["copy"]
        )
        .select("doc_id", "copy", F.inline(pieces))
        .withColumn(
            "batch", F.pmod(piece_hash, F.lit(math.ceil(total_bytes / group_bytes)))
        )
        .drop("copy")
        .groupBy("batch")
        .applyInArrow(pack_group, f"{_PIECES_SCHEMA}, sequence_id long, offset long")
    )


def _number_duplicate_rows(docs: DataFrame, group_bytes: int) -> tuple[DataFrame, int]:
    """Return each row's ``doc_id``, ``text`` and ``copy`` number, and the total size in bytes.

    Identical rows hash to the same group. If together they exceed ``group_bytes``, they are counted
    and regenerated from one row, salted with a zero-based ``copy``. Other rows get a null ``copy``.
    """
    keyed_df = docs.select(row_key(), "doc_id", "text")
    size_bytes = F.sum(F.octet_length(text_or_empty()) + ID_TYPE.itemsize).alias(
        "weight"
    )
    key_stats = Snapshot(
        keyed_df.groupBy("row").agg(size_bytes, F.count("*").alias("copies")),
        size=F.sum("weight"),
    )
    hot_keys = Lookup(
        key_stats.rows.where(f"copies > 1 AND weight > {group_bytes}").drop("weight")
    )
    total_bytes = key_stats.stats["size"] or 1
    key_stats.discard()
    unsalted_df = keyed_df.withColumn("copy", F.lit(None).cast("long"))
    if not hot_keys.count:
        hot_keys.discard()
        return unsalted_df, total_bytes

    blocks_df = (
        keyed_df.join(hot_keys.side, "row")
        .distinct()
        .selectExpr(
            "*", f"explode(sequence(0, copies - 1, {_COPIES_PER_BLOCK}L)) AS first"
        )
    )
    copy_numbers = f"sequence(first, least(first + {_COPIES_PER_BLOCK}, copies) - 1)"
    salted_df = repartition_by_keys(blocks_df, "row", "first").selectExpr(
        *keyed_df.columns, f"explode({copy_numbers}) AS copy"
    )
    return (
        unsalted_df.join(hot_keys.side, "row", "left_anti").unionByName(salted_df),
        total_bytes,
    )


def _split_into_pieces(ids: Column, width: int, sequence_tokens: int) -> Column:
    doc_tokens = (F.octet_length(ids) / width).cast("long")
    return F.transform(
        F.sequence(F.lit(0), doc_tokens - 1, F.lit(sequence_tokens)),
        lambda start: F.struct(
            start.alias("start"),
            F.least(doc_tokens - start, F.lit(sequence_tokens)).alias("length"),
            doc_tokens.alias("doc_tokens"),
            F.substring(
                ids, (start * width + 1).cast("int"), sequence_tokens * width
            ).alias("ids"),
        ),
    )


def assemble_sequences(
    pieces_df: DataFrame, pad_id: int, sequence_tokens: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return each ``sequence_id`` with its unpadded ``n_tokens``, piece ``offsets`` and ``ids``.

    The ids are padded to ``sequence_tokens``, unless ``n_tokens`` is a power of two.
    """
    pieces = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces")
    sequences_df = pieces_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), pieces
    )
    padded_tokens = F.expr(f"if(bit_count(n_tokens) = 1, n_tokens, {sequence_tokens})")
    ids = F.rpad(
        F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece)),
        (padded_tokens * ID_TYPE.itemsize).cast("int"),
        F.lit(np.array([pad_id], ID_TYPE).tobytes()),
    )
    offsets = F.col("pieces.offset").alias("offsets")
    return sequences_df.select("sequence_id", "n_tokens", offsets, ids.alias("ids"))


def first_fit(lengths: Sequence[int], capacity: int) -> list[tuple[int, int]]:
    """Assign each item, in order, to the first bin it fits in, and return its bin and offset.

    Each node of a tournament tree stores the maximum free space of the bins in its subtree, so
    finding a bin and updating the tree both take logarithmic time.
    """
    num_leaves = 1 << len(lengths).bit_length()
    free_space = [capacity] * (2 * num_leaves)
    assignments = []
    for length in lengths:
        node = 1
        while node < num_leaves:
            node = 2 * node + (free_space[2 * node] < length)
        assignments.append((node - num_leaves, capacity - free_space[node]))
        free_space[node] -= length
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
    return assignments
