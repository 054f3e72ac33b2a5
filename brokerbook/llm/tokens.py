"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import os
from collections.abc import Iterator, Sequence
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from brokerbook.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    rebatch_rows,
)
from brokerbook.llm.corpus import valid_utf8_text

TOKENIZER_ENV_VAR = "TOKENIZER_DIR"
ID_BYTES = 4

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_TOKENIZE_BATCH_BYTES = 2**22
_WORDS_PER_BATCH = 256
_WORD_SEPARATOR = " \x01 "
_WORD_CACHE_SIZE = 2**20


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer definition in `folder`, which defaults to `$TOKENIZER_DIR`."""
    folder = folder or os.environ.get(TOKENIZER_ENV_VAR)
    if not folder:
        raise ValueError(
            f"name the folder of the tokenizers, or set {TOKENIZER_ENV_VAR}"
        )
    return Path(folder) / name


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_path: Path,
    end_id: int,
    max_tokens: int,
    by_word: bool = False,
) -> DataFrame:
    """Return one row per piece: `doc_id`, zero-based `piece`, `start`, `length` and `ids` (little-endian uint32).

    `end_id` is appended to every document, so an empty text yields a single one-token piece. Only documents longer
    than `max_tokens` are split. Set `by_word` if the tokenizer drops whitespace and never merges across it: each
    distinct word is then encoded once, which produces the same ids several times faster.
    """
    worker_state = documents.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_path.read_text(encoding="utf-8")}
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers keep broadcast values between tasks, so each worker reuses a single tokenizer and word cache.
        if "encoder" not in worker_state.value:
            worker_state.value["encoder"] = (
                _CachingWordEncoder if by_word else _Encoder
            )(worker_state.value["definition"])
        for batch in rebatch_rows(batches, "text", _TOKENIZE_BATCH_BYTES):
            yield _split_into_pieces(
                batch["doc_id"],
                worker_state.value["encoder"].encode(batch["text"]),
                end_id,
                max_tokens,
            )

    texts = documents.select(
        F.col("doc_id").cast("bigint"), valid_utf8_text().alias("text")
    )
    return texts.mapInArrow(tokenize, _PIECE_SCHEMA)


class _Encoder:
    def __init__(self, definition: str):
        # Spark already runs one task per core. Extra threads would only add contention and per-thread caches.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return self._each(texts.to_pylist())

    def _each(self, texts: Sequence[str]) -> pa.ListArray:
        encodings = (
            self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
            for text in texts
        )
        return pa.array(
            (encoding.ids for [encoding] in encodings), pa.list_(pa.uint32())
        )


class _CachingWordEncoder(_Encoder):
    """Encoder that caches the ids of the first `_WORD_CACHE_SIZE` distinct words, which soon cover the frequent ones."""

    def __init__(self, definition: str):
        super().__init__(definition)
        self.words, self.ids = pa.array([], pa.string()), self._each([])
        self.divider = self._each([_WORD_SEPARATOR]).flatten().to_numpy()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        words_by_text = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = words_by_text.flatten().dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(words_by_text.offsets), ids.values
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        cache_matches = pc.index_in(self.words, words)
        hit_indices = cache_matches.drop_null().to_numpy()
        miss_indices = np.setdiff1d(
            np.arange(len(words)), hit_indices, assume_unique=True
        )
        cached_ids = self.ids.filter(cache_matches.is_valid())
        new_words = words.take(miss_indices)
        new_ids = [
            self._together(batch)
            for batch in batched(new_words.to_pylist(), _WORDS_PER_BATCH)
        ]
        if len(self.words) < _WORD_CACHE_SIZE:
            self.words, self.ids = pa.concat_arrays(
                [self.words, new_words]
            ), pa.concat_arrays([self.ids, *new_ids])
        return pa.concat_arrays([cached_ids, *new_ids]).take(
            np.argsort(np.append(hit_indices, miss_indices))
        )

    def _together(self, words: Sequence[str]) -> pa.ListArray:
        """Encode words as one delimited string, which halves the cost, or one by one if the separator is ambiguous."""
        ids = self._each([_WORD_SEPARATOR.join([*words, ""])]).flatten().to_numpy()
        word_ends = np.flatnonzero(np.isin(ids, self.divider))
        if len(self.divider) != 1 or len(word_ends) != len(words):
            return self._each(words)
        return to_list_array(
            np.delete(ids, word_ends), np.diff(word_ends, prepend=-1) - 1
        )


def _split_into_pieces(
    doc_ids: pa.Array, tokens: pa.ListArray, end_id: int, max_tokens: int
) -> pa.RecordBatch:
    token_counts = tokens.value_lengths().to_numpy().astype(np.int64) + 1
    ids = np.insert(tokens.flatten().to_numpy(), np.cumsum(token_counts - 1), end_id)
    n_pieces = -(-token_counts // max_tokens)
    doc_indices = lengths_to_parent_indices(n_pieces)
    piece_indices = concat_ranges(0, n_pieces)
    lengths = np.minimum(
        token_counts[doc_indices] - piece_indices * max_tokens, max_tokens
    )
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(lengths * ID_BYTES)),
        pa.py_buffer(ids.astype("<u4", copy=False)),
    ]
    packed_ids = pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )
    columns = [
        doc_ids.take(doc_indices),
        piece_indices.astype(np.int32),
        piece_indices * max_tokens,
        lengths,
        packed_ids,
    ]
    return pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids"])
