"""Token id storage using frequency ranks and Stream VByte encoding (Lemire et al., 2018).

The most frequent id has rank 0, so most tokens take one byte. A folder holds three Parquet tables:

``vocabulary``  each ``rank`` with its ``token_id`` and ``count`` across all documents
``shards``      one file per ``doc_id`` range, with one row per document in ascending id order:
                ``shard``, token ``offset`` within the shard, ``n_tokens``, ``control`` and ``data``
``manifest``    each ``shard`` with the total token count of the preceding shards; written last

``data`` stores each rank in one to four little-endian bytes. ``control`` stores each byte length
minus one in two bits, packed four per byte, least significant bits first. Files are committed by
Spark's writer, so any file system works and a lost executor leaves no partial files.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidegauge.llm.tasks import arrow_schema, to_record_batch, flat_map, iter_row_chunks
from tidegauge.llm.tokens import ID_TYPE, encode_documents, get_id_limit
from tidegauge.operators.skew import get_shuffle_partitions
from tidegauge.scratch import Snapshot

SHARD_TOKENS = 1 << 25

_VOCABULARY_SCHEMA = "rank int, token_id long, count long"
_SHARD_SCHEMA = (
    "doc_id long, shard int, offset long, n_tokens long, control binary, data binary"
)
_MANIFEST_SCHEMA = "shard int, tokens_before long"

_CONTROL_BIT_SHIFTS = np.array([0, 2, 4, 6], np.uint8)
# Maps each control byte to a mask of which of its four ranks' 16 bytes are stored in the data.
_DATA_BYTE_MASKS = (
    np.arange(4) <= (np.arange(256)[:, None] >> _CONTROL_BIT_SHIFTS & 3)[..., None]
).reshape(256, 16)


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenize each text, append ``end_id`` and write the tables, which must not already exist.

    Null and empty texts produce only the end id. Frequency ties are broken by token id. Every row
    is written: null ``doc_id`` values sort first, and duplicate ids are ordered by a hash of their
    tokens. Texts are never split across rows. Empty input produces empty tables.
    """
    spark = docs.sparkSession
    id_limit = get_id_limit(tokenizer_path, end_id)
    id_type = np.min_scalar_type(id_limit - 1)
    encoded = Snapshot(
        encode_documents(docs, tokenizer_path, end_id, id_type),
        size=F.sum(F.octet_length("ids")),
    )
    _build_vocabulary(encoded.rows, id_type, id_limit).write.parquet(
        f"{folder}/vocabulary"
    )
    ids_by_rank = _read_ids_by_rank(spark, folder)
    ranks_by_id = np.zeros(id_limit, ID_TYPE)
    ranks_by_id[ids_by_rank] = np.arange(len(ids_by_rank))

    n_tokens = (encoded.stats["size"] or 0) // id_type.itemsize
    n_shards = max(get_shuffle_partitions(docs), math.ceil(n_tokens / shard_tokens))
    shards = _encode_shards(encoded.rows, id_type, ranks_by_id, n_shards)
    shards.write.parquet(f"{folder}/shards", compression="none")
    encoded.discard()

    preceding = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shard_sizes = (
        spark.read.schema(_SHARD_SCHEMA)
        .parquet(f"{folder}/shards")
        .groupBy("shard")
        .sum("n_tokens")
    )
    tokens_before = F.coalesce(F.sum("sum(n_tokens)").over(preceding), F.lit(0)).alias(
        "tokens_before"
    )
    shard_sizes.select("shard", tokens_before).write.parquet(f"{folder}/manifest")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, global ``start`` offset, ``n_tokens`` and original ``ids``.

    The ids are packed into one binary value as little-endian unsigned 32-bit integers.
    """
    ids_by_rank = _read_ids_by_rank(spark, folder)
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    documents = (
        spark.read.schema(_SHARD_SCHEMA)
        .parquet(f"{folder}/shards")
        .join(manifest, "shard")
        .selectExpr("doc_id", "tokens_before + offset", "n_tokens", "control", "data")
    )

    def decode(
        doc_id: int | None, start: int, count: int, *packed: bytes
    ) -> Iterator[tuple]:
        yield doc_id, start, count, ids_by_rank.take(
            unpack_ranks(*packed, count)
        ).tobytes()

    return flat_map(
        documents, decode, "doc_id long, start long, n_tokens long, ids binary"
    )


def pack_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Encode unsigned 32-bit integers as Stream VByte control and data bytes."""
    lengths = np.zeros(math.ceil(len(ranks) / 4) * 4, np.uint8)
    for bits in (8, 16, 24):
        lengths[: len(ranks)] += ranks >= 1 << bits
    control = (
        lengths[::4] | lengths[1::4] << 2 | lengths[2::4] << 4 | lengths[3::4] << 6
    )
    data = ranks.astype(ID_TYPE).view(np.uint8).take(_present(control, len(ranks)))
    return control.tobytes(), data.tobytes()


def unpack_ranks(control: bytes, data: bytes, count: int) -> np.ndarray:
    """Decode ``count`` integers encoded by ``pack_ranks``."""
    buffer = np.zeros(4 * count, np.uint8)
    buffer[_present(np.frombuffer(control, np.uint8), count)] = np.frombuffer(
        data, np.uint8
    )
    return buffer.view(ID_TYPE)


def _present(control: np.ndarray, count: int) -> np.ndarray:
    return np.flatnonzero(_DATA_BYTE_MASKS.take(control, axis=0).ravel()[: 4 * count])


def _build_vocabulary(
    encoded: DataFrame, id_type: np.dtype, id_limit: int
) -> DataFrame:
    """Build the vocabulary table by ranking token ids by frequency.

    Each task pre-aggregates its counts, and the global ranking processes only one row per id.
    """

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(id_limit, np.int64)
        for rows in iter_row_chunks(batches):
            ids = np.frombuffer(b"".join(ids for (ids,) in rows), id_type)
            counts += np.bincount(ids, minlength=id_limit)
        yield pa.record_batch(
            {"token_id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    rank = F.row_number().over(Window.orderBy(F.desc("count"), "token_id")) - 1
    return (
        encoded.select("ids")
        .mapInArrow(count_tokens, "token_id long, count long")
        .groupBy("token_id")
        .agg(F.sum("count").alias("count"))
        .select(rank.alias("rank"), "token_id", "count")
    )


def _read_ids_by_rank(spark: SparkSession, folder: str) -> np.ndarray:
    vocabulary = (
        spark.read.schema(_VOCABULARY_SCHEMA).parquet(f"{folder}/vocabulary").toArrow()
    )
    return vocabulary.sort_by("rank")["token_id"].to_numpy().astype(ID_TYPE)


def _encode_shards(
    encoded: DataFrame, id_type: np.dtype, ranks_by_id: np.ndarray, n_shards: int
) -> DataFrame:
    schema = arrow_schema(_SHARD_SCHEMA)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for rows in iter_row_chunks(batches):
            packed_rows = []
            for doc_id, shard, ids in rows:
                ranks = ranks_by_id.take(np.frombuffer(ids, id_type))
                packed_rows.append(
                    (doc_id, shard, offset, len(ranks), *pack_ranks(ranks))
                )
                offset += len(ranks)
            yield to_record_batch(packed_rows, schema)

    # A unique row id lets range partitioning split otherwise identical rows across partitions.
    return (
        encoded.withColumns(
            {"tie": F.xxhash64("ids"), "place": F.monotonically_increasing_id()}
        )
        .repartitionByRange(n_shards, "doc_id", "tie", "place")
        .sortWithinPartitions("doc_id", "tie")
        .select("doc_id", F.spark_partition_id(), "ids")
        .mapInArrow(encode_partition, _SHARD_SCHEMA)
    )
