"""Find candidate segment pairs for matching passages against earlier documents.

Documents are split into segments of ``SEGMENT_WINDOWS`` consecutive windows. When a window also
occurs in an earlier document, a route links its segment to a segment of one such document. Windows
are identified by a 64-bit hash and shuffled in packed blocks, at about nine bytes per window.

Windows are hash-partitioned into buckets of about a million. Packing is only efficient while each
task writes to a limited number of buckets, so very large corpora are shuffled in two or more hops.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegauge.llm.tasks import arrow_schema, to_record_batch, iter_row_chunks
from tidegauge.operators.skew import get_shuffle_partitions

SEGMENT_WINDOWS = 128

_WINDOWS_PER_BATCH = 1 << 20
_TEXT_BYTES_PER_BUCKET = 5 << 20
_MAX_FAN_OUT = 1 << 14
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_SHUFFLE_BLOCK_SCHEMA = "bucket long, hashes binary, owners binary, routes binary"
_ROUTE_COLUMNS = ["doc_id", "segment", "source_id", "source_segment"]


def hash_words(text: bytes) -> np.ndarray:
    """Return an unsigned 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, text.split()), np.uint64)


class _WindowBatch(NamedTuple):
    """Window hashes and routes found so far. The two rows of ``owners`` are doc and segment ids."""

    hashes: np.ndarray
    owners: np.ndarray
    routes: np.ndarray = np.empty((4, 0), np.int64)


class _ShuffleNetwork(NamedTuple):
    """A multi-stage shuffle whose bucket ids have ``hops`` digits in base ``fan_out``.

    Each hop shifts one digit of the hash into the bucket id.
    """

    fan_out: int
    hops: int

    def deal(
        self, hashes: np.ndarray, origin: int, hop: int
    ) -> list[tuple[int, np.ndarray]]:
        """Partition the hashes from bucket ``origin`` into non-empty (bucket, indices) pairs."""
        digits = (hashes >> np.uint64(24)) // self.fan_out**hop % self.fan_out
        digits = digits.astype(np.min_scalar_type(self.fan_out))
        order = np.argsort(digits, kind="stable")
        partitions = np.split(order, np.flatnonzero(np.diff(digits[order])) + 1)
        base_bucket = origin * self.fan_out % self.fan_out**self.hops
        return [
            (base_bucket + int(digits[idx[0]]), idx) for idx in partitions if len(idx)
        ]


def find_routes(
    docs: DataFrame, window_size: int, max_fan_out: int = _MAX_FAN_OUT
) -> DataFrame:
    """Return distinct routes from (``doc_id``, ``segment``) to (``source_id``, ``source_segment``).

    ``docs`` must have a non-null ``doc_id`` and a binary ``text``. Each stage resolves duplicate
    windows locally and forwards each hash for only one document, so very common passages do not
    cause bucket skew.
    """
    total_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_buckets = max(
        get_shuffle_partitions(docs), math.ceil(total_bytes / _TEXT_BYTES_PER_BUCKET), 2
    )
    hops = math.ceil(math.log(n_buckets, max_fan_out))
    network = _ShuffleNetwork(math.ceil(n_buckets ** (1 / hops)), hops)
    schema = arrow_schema(_SHUFFLE_BLOCK_SCHEMA)

    def hash_and_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for chunk in iter_row_chunks(batches) for row in chunk)
        for batch in map(_resolve_routes, _hash_windows(rows, window_size)):
            yield to_record_batch(
                _to_shuffle_blocks(batch, network, int(batch.hashes.sum()), hop=0),
                schema,
            )

    def make_shuffle_stage(hop: int) -> Callable[[pa.Table], pa.Table]:
        def process_bucket(blocks: pa.Table) -> pa.Table:
            batch = _resolve_routes(_from_shuffle_blocks(blocks))
            origin = blocks["bucket"][0].as_py()
            if hop < hops:
                return pa.table(
                    to_record_batch(
                        _to_shuffle_blocks(batch, network, origin, hop), schema
                    )
                )
            # A segment's windows span many buckets, each of which may emit the same route, so
            # repartition by document to deduplicate.
            doc_hashes = batch.routes[0].view(np.uint64) * _HASH_MULTIPLIER
            partitions = network.deal(doc_hashes, origin // network.fan_out, hop=0)
            route_blocks = [
                (bucket, None, None, _compress_longs(batch.routes[:, idx]))
                for bucket, idx in partitions
            ]
            return pa.table(to_record_batch(route_blocks, schema))

        return process_bucket

    def merge_routes(blocks: pa.Table) -> pa.Table:
        return pa.table(
            list(_deduplicate_routes(_decompress_longs(blocks["routes"], 4))),
            _ROUTE_COLUMNS,
        )

    # Sort the input so that a retried task produces the same batches.
    sorted_df = docs.select("doc_id", "text").sortWithinPartitions("doc_id", "text")
    blocks_df = sorted_df.mapInArrow(hash_and_partition, _SHUFFLE_BLOCK_SCHEMA)
    for hop in range(1, hops + 1):
        blocks_df = blocks_df.groupBy("bucket").applyInArrow(
            make_shuffle_stage(hop), _SHUFFLE_BLOCK_SCHEMA
        )
    route_schema = ", ".join(f"{name} long" for name in _ROUTE_COLUMNS)
    return (
        blocks_df.groupBy("bucket").applyInArrow(merge_routes, route_schema).distinct()
    )


def _hash_windows(
    rows: Iterable[tuple[int, bytes]], window_size: int
) -> Iterator[_WindowBatch]:
    hashes, owners, n_buffered = [], [], 0
    for doc_id, text in rows:
        word_hashes = hash_words(text)
        n_windows = len(word_hashes) - window_size + 1
        if n_windows <= 0:
            continue
        window_hashes = word_hashes[:n_windows].copy()
        for offset in range(1, window_size):
            window_hashes *= _HASH_MULTIPLIER
            window_hashes += word_hashes[offset : offset + n_windows]
        hashes.append(window_hashes)
        owners.append(
            np.stack(
                [np.full(n_windows, doc_id), np.arange(n_windows) // SEGMENT_WINDOWS]
            )
        )
        n_buffered += n_windows
        if n_buffered >= _WINDOWS_PER_BATCH:
            yield _WindowBatch(np.concatenate(hashes), np.hstack(owners))
            hashes, owners, n_buffered = [], [], 0
    if n_buffered:
        yield _WindowBatch(np.concatenate(hashes), np.hstack(owners))


def _resolve_routes(lot: _WindowBatch) -> _WindowBatch:
    """Route duplicates of each hash to its lowest ``doc_id`` and keep only that document's windows.

    One occurrence is kept per segment, since each segment may still match an earlier document.
    """
    hashes, owners, existing_routes = lot
    order = np.argsort(hashes)
    sorted_hashes = hashes[order]
    doc_ids = owners[0][order]
    is_run_start = np.ones(len(order), bool)
    is_run_start[1:] = sorted_hashes[1:] != sorted_hashes[:-1]
    run_starts = np.flatnonzero(is_run_start)
    run_ids = np.cumsum(is_run_start) - 1
    is_earliest = doc_ids == np.minimum.reduceat(doc_ids, run_starts)[run_ids]
    earliest_idx = order[is_earliest]
    earliest_runs = run_ids[is_earliest]
    source_idx = np.empty(len(run_starts), np.int64)
    source_idx[earliest_runs] = earliest_idx
    keep_mask = np.zeros(len(order), bool)
    keep_mask[
        earliest_idx[
            np.unique(earliest_runs << 32 | owners[1][earliest_idx], return_index=True)[
                1
            ]
        ]
    ] = True

    is_duplicate = ~is_earliest
    routes = np.vstack(
        [owners[:, order[is_duplicate]], owners[:, source_idx[run_ids[is_duplicate]]]]
    )
    routes = _deduplicate_routes(np.hstack([existing_routes, routes]))
    return _WindowBatch(hashes[keep_mask], owners[:, keep_mask], routes)


def _deduplicate_routes(routes: np.ndarray) -> np.ndarray:
    routes = routes[:, np.lexsort(routes[::-1])]
    is_distinct = np.ones(routes.shape[1], bool)
    is_distinct[1:] = (routes[:, 1:] != routes[:, :-1]).any(axis=0)
    return routes[:, is_distinct]


def _to_shuffle_blocks(
    lot: _WindowBatch, network: _ShuffleNetwork, origin: int, hop: int
) -> list[tuple]:
    """Serialize a batch into one block per target bucket, storing all routes in a single block."""
    partitions = network.deal(lot.hashes, origin, hop)
    routes_by_bucket = {
        partitions[origin % len(partitions)][0]: _compress_longs(lot.routes)
    }
    return [
        (
            bucket,
            lot.hashes[idx].tobytes(),
            _compress_longs(lot.owners[:, idx]),
            routes_by_bucket.get(bucket),
        )
        for bucket, idx in partitions
    ]


def _from_shuffle_blocks(blocks: pa.Table) -> _WindowBatch:
    hashes = np.frombuffer(b"".join(blocks["hashes"].to_pylist()), np.uint64)
    return _WindowBatch(
        hashes,
        _decompress_longs(blocks["owners"], 2),
        _decompress_longs(blocks["routes"], 4),
    )


def _compress_longs(values: np.ndarray) -> bytes:
    """Compress rows of slowly varying longs with delta encoding, byte stream splitting and zstd."""
    deltas = np.diff(values, prepend=0).astype("<i8").ravel()
    return zstandard.compress(deltas.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _decompress_longs(column: pa.ChunkedArray, n_rows: int) -> np.ndarray:
    arrays = [np.empty((n_rows, 0), np.int64)]
    for compressed in column.drop_null().to_pylist():
        byte_planes = np.frombuffer(zstandard.decompress(compressed), np.uint8).reshape(
            8, -1
        )
        arrays.append(
            byte_planes.T.ravel().view("<i8").reshape(n_rows, -1).cumsum(axis=1)
        )
    return np.hstack(arrays)
