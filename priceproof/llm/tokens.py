"""Tokenize documents and split long ones into pieces."""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit
from tokenizers import Tokenizer

from priceproof.llm.batches import split_batch

_ID_TYPE = np.dtype("<u4")
_PIECE_COLUMNS = {"piece": "int", "start": "long", "length": "long", "ids": "binary"}

# Bytes of text tokenized per block, and the approximate limit on bytes of words cached per worker.
_BLOCK_BYTES = 2 << 20
_MAX_KNOWN_BYTES = 16 << 20
_WORDS_PER_CALL = 512


def vocabulary_file(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``folder`` (default: ``TOKENIZER_DIR``). Only the driver needs the file."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


def tokenize_to_pieces(
    docs: DataFrame,
    tokenizer_file: str | Path,
    max_tokens: int,
    eos_id: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each row of ``docs`` (``doc_id``, ``text``), append ``eos_id`` and split into pieces of ``max_tokens``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset within the document), ``length`` and
    ``ids`` (packed as little-endian uint32). Only the last piece of a document can be shorter.

    ``by_word`` requires a tokenizer that drops whitespace and never merges across it. It produces the same ids
    several times faster by encoding only the words missing from the worker's cache.

    Null or empty text yields just ``eos_id``. Duplicate rows and rows with a null ``doc_id`` are processed
    like any other. Extra columns are ignored, and empty input produces empty output.
    """
    definition = Path(tokenizer_file).read_text("utf-8")
    if by_word and not _BatchEncoder(definition).drops_white_space():
        raise ValueError(
            f"{tokenizer_file} encodes white space, so it cannot be applied word by word."
        )
    # Python workers reuse broadcast values across tasks, so the encoder stored here keeps its word cache.
    worker_state = docs.sparkSession.sparkContext.broadcast({"definition": definition})

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encoder" not in worker_state.value:
            worker_state.value["encoder"] = _BatchEncoder(
                worker_state.value["definition"]
            )
        encode = (
            worker_state.value["encoder"].by_word
            if by_word
            else worker_state.value["encoder"].each
        )
        for batch in batches:
            for block in split_batch(
                batch, pc.binary_length(batch["text"]), _BLOCK_BYTES
            ):
                yield _split_into_pieces(
                    block["doc_id"], encode(block["text"]), max_tokens, eos_id
                )

    texts = docs.select(
        col("doc_id").alias("doc_id"), coalesce("text", lit("")).alias("text")
    )
    columns = [texts.dtypes[0], *_PIECE_COLUMNS.items()]
    return texts.mapInArrow(
        tokenize, ", ".join(f"{name} {dtype}" for name, dtype in columns)
    )


class _BatchEncoder:
    """Encodes an Arrow array of texts as an array of token id lists."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # Added tokens are matched before any other processing, which makes them the cheapest word separators.
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._mark = min((token.content for token in added_tokens), default=" \0 ")
        # Arrow tables grow by appending chunks, so existing cache entries are never copied.
        self._known = pa.table(
            {"word": pa.array([], pa.string()), "ids": self.each([])}
        )

    def drops_white_space(self) -> bool:
        return np.array_equal(
            self._ids(" one  two\n"),
            np.concatenate([self._ids("one"), self._ids("two")]),
        )

    def each(self, texts: pa.Array) -> pa.ListArray:
        return pa.array(
            [self._ids(text.as_py()) for text in texts], pa.list_(pa.uint32())
        )

    def by_word(self, texts: pa.Array) -> pa.ListArray:
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.flatten().dictionary_encode()
        ids = self._recall(dict_encoded.dictionary.cast(pa.string())).take(
            dict_encoded.indices
        )
        return pa.ListArray.from_arrays(ids.offsets.take(words.offsets), ids.values)

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Encode distinct words through the cache. Frequent words tend to appear early, so entries are never evicted."""
        # index_in builds a hash table from its second argument, so pass the smaller array there.
        hit_indices = pc.index_in(self._known["word"], words)
        cached_ids = self._known["ids"].filter(hit_indices.is_valid())
        indices = np.full(len(words), -1)
        indices[hit_indices.drop_null().to_numpy()] = np.arange(len(cached_ids))
        new_words = words.filter(indices < 0)
        indices[indices < 0] = np.arange(len(cached_ids), len(words))
        batches = (
            new_words.slice(offset, _WORDS_PER_CALL)
            for offset in range(0, len(new_words), _WORDS_PER_CALL)
        )
        new_ids = pa.concat_arrays([self.each([]), *map(self._together, batches)])
        if len(new_words) and self._known["word"].nbytes < _MAX_KNOWN_BYTES:
            self._known = pa.concat_tables(
                [self._known, pa.table({"word": new_words, "ids": new_ids})]
            )
        return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(indices)

    def _together(self, words: pa.Array) -> pa.ListArray:
        """Encode separator-delimited words in one call, or one at a time if the separator is ambiguous."""
        separator_ids = self._ids(self._mark)
        ids = self._ids(self._mark.join([*words.to_pylist(), ""]))
        ends = np.flatnonzero(ids == separator_ids) if len(separator_ids) == 1 else []
        if len(ends) != len(words):
            return self.each(words)
        offsets = np.append(0, ends - np.arange(len(ends)))
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), np.delete(ids, ends)
        )

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            _ID_TYPE,
        )


def _split_into_pieces(
    doc_ids: pa.Array, ids: pa.ListArray, max_tokens: int, eos_id: int
) -> pa.RecordBatch:
    n_ids = ids.value_lengths().to_numpy().astype(np.int64)
    values = np.insert(
        ids.flatten().to_numpy().astype(_ID_TYPE, copy=False), np.cumsum(n_ids), eos_id
    )
    n_pieces = n_ids // max_tokens + 1
    row_ix = np.repeat(np.arange(len(n_ids)), n_pieces)
    piece_ix = np.arange(len(row_ix)) - (np.cumsum(n_pieces) - n_pieces)[row_ix]
    lengths = np.minimum(n_ids[row_ix] + 1 - piece_ix * max_tokens, max_tokens)
    offsets = pa.array(np.append(0, np.cumsum(lengths)) * _ID_TYPE.itemsize, pa.int32())
    data = pa.Array.from_buffers(
        pa.binary(), len(row_ix), [None, offsets.buffers()[1], pa.py_buffer(values)]
    )
    columns = [
        doc_ids.take(row_ix),
        piece_ix.astype(np.int32),
        piece_ix * max_tokens,
        lengths,
        data,
    ]
    return pa.record_batch(columns, ["doc_id", *_PIECE_COLUMNS])
