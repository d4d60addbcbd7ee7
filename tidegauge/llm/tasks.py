"""Shared helpers for operators that run Python code inside Spark tasks."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_ROW_CHUNK_SIZE = 256


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def iter_row_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Yield small chunks of row tuples to avoid materialising a whole batch as Python objects."""
    for batch in batches:
        for start in range(0, batch.num_rows, _ROW_CHUNK_SIZE):
            columns = batch.slice(start, _ROW_CHUNK_SIZE).columns
            yield list(zip(*(column.to_pylist() for column in columns)))


def to_record_batch(rows: Sequence[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Convert row tuples to an Arrow record batch."""
    columns = [
        pa.array([row[i] for row in rows], field.type) for i, field in enumerate(schema)
    ]
    return pa.record_batch(columns, schema=schema)


def flat_map(
    df: DataFrame, func: Callable[..., Iterable[tuple]], ddl: str
) -> DataFrame:
    """Call ``func`` with each row's column values and flatten the results, using Arrow batches."""
    schema = arrow_schema(ddl)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in iter_row_chunks(batches):
            yield to_record_batch(
                [result for row in rows for result in func(*row)], schema
            )

    return df.mapInArrow(map_batches, ddl)


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[..., T], *args: object
) -> Callable[[], T]:
    """Broadcast ``args`` and return a getter that caches ``factory(*args)`` per Python worker."""
    broadcast_state = spark.sparkContext.broadcast({"args": args})

    def get_or_create() -> T:
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = factory(*state["args"])
        return state["built"]

    return get_or_create


def get_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path to a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


class PieceCache[Piece: (str, bytes)]:
    """Encodes text pieces, caching up to ``capacity`` short ones at about 150 bytes per entry."""

    _MAX_LENGTH = 48

    def __init__(
        self, encode_all: Callable[[list[Piece]], Iterable[bytes]], capacity: int
    ) -> None:
        self._encode_all = encode_all
        self._capacity = capacity
        self._known: dict[Piece, bytes] = {}

    def encode(self, pieces: list[Piece]) -> list[bytes]:
        """Return the encoded bytes for each piece, computing only the cache misses."""
        cache = self._known
        encodings = list(map(cache.get, pieces))
        if miss_indices := [
            i for i, encoding in enumerate(encodings) if encoding is None
        ]:
            uncached = list({pieces[i] for i in miss_indices})
            new_entries = dict(zip(uncached, self._encode_all(uncached), strict=True))
            for i in miss_indices:
                encodings[i] = new_entries[pieces[i]]
            cache.update(
                (k, v) for k, v in new_entries.items() if len(k) <= self._MAX_LENGTH
            )
        if len(cache) > self._capacity:
            # Frequent pieces tend to be cached early, so evict the newest entries first.
            while len(cache) > 0.8 * self._capacity:
                cache.popitem()
        return encodings
