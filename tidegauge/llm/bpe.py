"""Byte-level byte-pair encoding (BPE) and decoding, using a ``.tiktoken`` ranks file."""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession

from tidegauge.llm.expressions import text_bytes
from tidegauge.llm.tasks import PieceCache, flat_map, cache_per_worker

# The GPT-2 pre-tokenization pattern. Tokens never cross match boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and numbers assigned after Unicode 16, in the BMP and supplementary planes. The ``regex``
# package recognizes them, while ``tiktoken`` splits them as unassigned.
_NEW_UNICODE_BMP = (
    r"\u0558\u058B\u058C\u088F\u0C5C\u0CDC\u208F\u209D-\u209F\uA7CE\uA7CF\uA7D2\uA7D4\uA7DD\uA7E2"
    r"\uA7F1\uAB6C\uAB6D"
)
_NEW_UNICODE_SUPPLEMENTARY = (
    r"\U000107BB-\U000107BF\U00010940-\U00010959\U00010EC5-\U00010EC7\U00010ED9-\U00010EEE"
    r"\U00011B0A\U00011DB0-\U00011DDB\U00011DE0-\U00011DE9\U00011DF1\U0001246F"
    r"\U00012475-\U0001247F\U00012550-\U00012686\U00016EA0-\U00016EB8\U00016EBB-\U00016ED3"
    r"\U00016FF2-\U00016FF6\U000187F8-\U000187FF\U00018CD6-\U00018CDA\U00018D09-\U00018D20"
    r"\U00018D80-\U00018DF2\U00018E00-\U00019191\U000191A0-\U000191D2\U0001B123-\U0001B128"
    r"\U0001B168\U0001D6A6\U0001DF1F-\U0001DF24\U0001DF2B-\U0001DF81\U0001DF90-\U0001DF96"
    r"\U0001DFCD-\U0001DFFF\U0001E6C0-\U0001E6DE\U0001E6E0-\U0001E6E2\U0001E6E4\U0001E6E5"
    r"\U0001E6E7-\U0001E6ED\U0001E6F0-\U0001E6F4\U0001E6FE\U0001E6FF\U0002B73A-\U0002B73F"
    r"\U0002B81E\U0002CEA2-\U0002CEAD\U000323B0-\U00033479\U0003D000-\U0003FC3F"
)
_NEW_UNICODE_PATTERN = re.compile(f"[{_NEW_UNICODE_BMP}{_NEW_UNICODE_SUPPLEMENTARY}]")
# Supplementary-plane ranges are checked one by one, so a single-range prefilter is much faster.
_NEW_UNICODE_PREFILTER = re.compile(rf"[{_NEW_UNICODE_BMP}\U00010000-\U0010FFFF]")
_NONCHARACTER = "\uffff"

_PIECE_CACHE_SIZE = 1_300_000
_NO_RANK = 1 << 31


def encode_texts(
    docs: DataFrame,
    ranks_path: str,
    pattern: str = SPLIT_PATTERN,
    *,
    round_trip: bool = False,
) -> DataFrame:
    """Return each row's ``doc_id`` and token ``ids``, plus ``decoded`` bytes if ``round_trip``.

    There are no special tokens. Rows are encoded independently, so null and duplicate document ids
    pass through and there is no shuffle. Null and empty texts produce no tokens. Among pairs of
    equal rank, the leftmost merges first. Encoding a piece of ``n`` bytes is ``O(n log n)`` at any
    length. Empty input returns no rows. Letter and number classes follow Unicode 16.
    """
    get_codec = _make_codec_loader(docs.sparkSession, ranks_path, pattern)

    def encode_row(doc_id: int | None, text: bytes) -> Iterator[tuple]:
        ids = get_codec().encode(text.decode(errors="replace"))
        yield (
            (doc_id, ids, get_codec().decode(ids.tolist()))
            if round_trip
            else (doc_id, ids)
        )

    schema = "doc_id long, ids array<int>" + (", decoded binary" if round_trip else "")
    return flat_map(docs.select("doc_id", text_bytes()), encode_row, schema)


def decode_ids(encoded_df: DataFrame, ranks_path: str) -> DataFrame:
    """Return each row's ``doc_id`` and the ``decoded`` bytes of its ``ids``.

    The output is binary because a token sequence may end mid-character. A null array decodes to
    empty bytes. A null or out-of-vocabulary token id fails the job.
    """
    get_codec = _make_codec_loader(encoded_df.sparkSession, ranks_path, SPLIT_PATTERN)
    return flat_map(
        encoded_df.select("doc_id", "ids"),
        lambda doc_id, ids: [(doc_id, get_codec().decode(ids or []))],
        "doc_id long, decoded binary",
    )


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a token-to-rank mapping from a file with one base64 token and its rank per line."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} lacks a rank for some single byte")
    return ranks


def _make_codec_loader(
    spark: SparkSession, ranks_path: str, pattern: str
) -> Callable[[], BytePairCodec]:
    return cache_per_worker(spark, BytePairCodec, read_ranks(ranks_path), pattern)


class BytePairCodec:
    """Encodes and decodes individual texts. A token's rank is its id."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._pattern = regex.compile(pattern)
        self._pieces = PieceCache(
            lambda pieces: (
                array("i", merge_pairs(x.encode(), ranks)).tobytes() for x in pieces
            ),
            _PIECE_CACHE_SIZE,
        )

    def encode(self, text: str) -> np.ndarray:
        """Encode a text as token ids."""
        return np.frombuffer(b"".join(self._pieces.encode(self.split(text))), np.intc)

    def split(self, text: str) -> list[str]:
        """Pre-tokenize a text into pieces that are encoded independently."""
        if text.isascii() or not _NEW_UNICODE_PREFILTER.search(text):
            return self._pattern.findall(text)
        matches = self._pattern.finditer(_NEW_UNICODE_PATTERN.sub(_NONCHARACTER, text))
        return [text[match.start() : match.end()] for match in matches]

    def decode(self, ids: Iterable[int]) -> bytes:
        """Decode token ids to bytes."""
        return b"".join(map(self._tokens.__getitem__, ids))


def merge_pairs(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Merge adjacent tokens, lowest rank first, until no merge applies, and return the token ids.

    Uses a segment tree with one leaf per byte position. If a token currently starts there, the leaf
    holds ``rank * n + position`` for the pair of that token and the next, so the root identifies
    the leftmost lowest-rank pair. A merge updates three leaves: its own two and the previous one.
    """
    if piece in ranks:
        return [ranks[piece]]
    n, get_rank = len(piece), ranks.get
    no_pair = _NO_RANK * n
    pairs = [get_rank(piece[i : i + 2], _NO_RANK) * n + i for i in range(n - 1)]
    tree = [no_pair] * n + pairs + [no_pair]
    for node in range(n - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])
    next_pos = list(range(1, n + 1))
    prev_pos = list(range(-1, n))

    def update_leaf(position: int, rank: int) -> None:
        node = position + n
        min_value = rank * n + position
        while node and tree[node] != min_value:
            tree[node] = min_value
            if tree[node ^ 1] < min_value:
                min_value = tree[node ^ 1]
            node >>= 1

    while tree[1] < no_pair:
        start = tree[1] % n
        right_start = next_pos[start]
        end = next_pos[start] = next_pos[right_start]
        prev_pos[end] = start
        update_leaf(right_start, _NO_RANK)
        if start:
            update_leaf(
                prev_pos[start], get_rank(piece[prev_pos[start] : end], _NO_RANK)
            )
        update_leaf(
            start,
            get_rank(piece[start : next_pos[end]], _NO_RANK) if end < n else _NO_RANK,
        )

    ids, start = [], 0
    while start < n:
        ids.append(ranks[piece[start : next_pos[start]]])
        start = next_pos[start]
    return ids
