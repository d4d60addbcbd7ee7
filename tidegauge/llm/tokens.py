"""Document tokenization using a Hugging Face ``tokenizers`` file."""

from __future__ import annotations

import operator
from collections.abc import Iterator, Sequence
from itertools import batched, chain, compress, pairwise
from pathlib import Path
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidegauge.llm.expressions import text_or_empty
from tidegauge.llm.tasks import PieceCache, cache_per_worker

# Token ids are serialised with this dtype, so training loaders can use ``numpy.frombuffer``.
ID_TYPE = np.dtype("<u4")

WORD_CACHE_SIZE = 1_300_000

_TEXT_BATCH_SIZE = 1024
_WORDS_PER_CALL = 256
_WHITESPACE_PROBE = " One  word,\tthen\n\nanother's 12 34 ! ? \r\n"


def encode_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    id_type: np.dtype = ID_TYPE,
    cached_words: int = WORD_CACHE_SIZE,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Tokenize each row, returning its ``doc_id`` and binary ``ids`` terminated by ``end_id``.

    The tokenizer file is read only on the driver. Lowering ``cached_words`` saves worker memory at
    the cost of speed and does not affect the ids. Columns listed in ``carry`` are passed through
    unchanged.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    spark = docs.sparkSession
    get_encoder = cache_per_worker(
        spark, DocumentEncoder, tokenizer_json, end_id, id_type, cached_words
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _TEXT_BATCH_SIZE):
                chunk = batch.slice(start, _TEXT_BATCH_SIZE)
                yield chunk.drop_columns("text").append_column(
                    "ids", get_encoder().encode(chunk["text"])
                )
            pa.default_memory_pool().release_unused()

    input_df = docs.select(
        F.col("doc_id").cast("long"), *carry, text_or_empty().alias("text")
    )
    return input_df.mapInArrow(
        encode_batches, f"{input_df.drop('text').schema.toDDL()}, ids binary"
    )


class DocumentEncoder:
    """Encodes each text as a binary sequence of token ids terminated by ``end_id``.

    If the tokenizer discards whitespace, a word's ids do not depend on its position, so each
    distinct word is tokenized once and cached. Otherwise, texts are tokenized whole.
    """

    def __init__(
        self,
        tokenizer_json: str,
        end_id: int,
        id_type: np.dtype,
        cached_words: int = WORD_CACHE_SIZE,
    ) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._id_type = id_type
        self._end = np.array([end_id], id_type).tobytes()
        self._is_marked = self._find_marks()
        self._words = PieceCache(self._encode_words, cached_words)
        probe = pa.array([_WHITESPACE_PROBE])
        self._drops_spaces = self._encode_whole(probe).equals(
            self._encode_by_word(probe)
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return one binary value of token ids per input string."""
        ids = (
            self._encode_by_word(texts)
            if self._drops_spaces
            else self._encode_whole(texts)
        )
        return pc.binary_join_element_wise(ids, self._end, b"")

    def _encode_whole(self, texts: pa.Array) -> pa.Array:
        decoded = (text.decode(errors="replace") for text in _to_bytes(texts))
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False) for text in decoded
        )
        return pa.array(
            [np.array(x.ids, self._id_type).tobytes() for x in encodings], pa.binary()
        )

    def _encode_by_word(self, texts: pa.Array) -> pa.Array:
        words = pc.ascii_split_whitespace(texts)
        dict_array = words.flatten().dictionary_encode()
        encodings = pa.array(
            self._words.encode(_to_bytes(dict_array.dictionary)), pa.binary()
        )
        ids_by_text = pa.ListArray.from_arrays(
            words.offsets, encodings.take(dict_array.indices)
        )
        return pc.binary_join(ids_by_text, b"")

    def _encode_words(self, words: list[bytes]) -> Iterator[bytes]:
        texts = b" ".join(words).decode(errors="replace").split(" ")
        alpha_mask = [text.rstrip(punctuation).isalpha() for text in texts]
        alpha_batches = batched(compress(texts, alpha_mask), _WORDS_PER_CALL)
        other_batches = batched(
            compress(texts, map(operator.not_, alpha_mask)), _WORDS_PER_CALL
        )
        encodings = {
            True: chain.from_iterable(map(self._encode_together, alpha_batches)),
            False: chain.from_iterable(map(self._encode_apart, other_batches)),
        }
        return (next(encodings[is_alpha]) for is_alpha in alpha_mask)

    def _encode_apart(self, words: Sequence[str]) -> list[bytes]:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        ends = np.searchsorted(encoding.word_ids, np.arange(len(words)), side="right")
        return _split_id_bytes(np.array(encoding.ids, self._id_type), ends)

    def _encode_together(self, words: Sequence[str]) -> list[bytes]:
        """Encode alphabetic words as one string and split the ids at end-of-word markers.

        This halves the cost if the vocabulary has such markers. A word's letters form at least one
        piece, and any trailing punctuation forms another. If the total marker count equals that
        minimum, each word's piece count is known. Otherwise, fall back to ``_encode_apart``.
        """
        if self._is_marked.any():
            piece_offsets = np.cumsum([2 - word[-1].isalpha() for word in words])
            encoded = self._tokenizer.encode_batch_fast(
                [" ".join(words)], add_special_tokens=False
            )
            ids = np.array(encoded[0].ids, self._id_type)
            marker_indices = np.flatnonzero(self._is_marked[ids])
            if len(marker_indices) == piece_offsets[-1]:
                return _split_id_bytes(ids, marker_indices[piece_offsets - 1] + 1)
        return self._encode_apart(words)

    def _find_marks(self) -> np.ndarray:
        """Return a mask of the token ids that end a piece.

        The mask is all false unless the tokenizer splits punctuation into a separate piece.
        """
        vocabulary = self._tokenizer.get_vocab()
        is_marked = np.zeros(max(vocabulary.values()) + 1, bool)
        if suffix := getattr(self._tokenizer.model, "end_of_word_suffix", None):
            is_marked[
                [vocabulary[token] for token in vocabulary if token.endswith(suffix)]
            ] = True
            is_marked[list(self._tokenizer.get_added_tokens_decoder())] = True
        words = [f"a{char}" for char in punctuation]
        probe = self._tokenizer.encode(" ".join(words), add_special_tokens=False)
        return is_marked & (is_marked[probe.ids].sum() == 2 * len(words))


def _split_id_bytes(ids: np.ndarray, ends: np.ndarray) -> list[bytes]:
    id_bytes = ids.tobytes()
    return [
        id_bytes[start:end]
        for start, end in pairwise([0, *(ends * ids.itemsize).tolist()])
    ]


def _to_bytes(strings: pa.Array) -> list[bytes]:
    return strings.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()


def get_id_limit(tokenizer_path: str, end_id: int) -> int:
    """Return the exclusive upper bound on token ids, accounting for ``end_id``."""
    return max(end_id, *Tokenizer.from_file(tokenizer_path).get_vocab().values()) + 1
