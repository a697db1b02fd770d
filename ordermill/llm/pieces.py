"""SentencePiece encoding and decoding of whole texts using the ``tokenizers`` library. Requires no shuffle."""

from __future__ import annotations

import os
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, size
from sentencepiece import SentencePieceProcessor

from ordermill.llm.arrays import bounded_slices, lengths_to_offsets, text_slices
from ordermill.llm.corpus import clean_text
from ordermill.llm.piece_model import CONTROL, WORD_BOUNDARY_MARKER, PieceModel
from ordermill.sources.workspace import distribute_library

# Byte limits for each encoded or decoded slice, each multithreaded tokenizer call, and each worker's word cache.
_SLICE_BYTES = 8 << 20
_CALL_BYTES = 256 << 10
_MEMORY_BYTES = 24 << 20

_NO_IDS = pa.array([], pa.list_(pa.int32()))


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each space that follows a word. Return the space-prefixed words and their count per text."""
    prefixed = pc.binary_join_element_wise(
        pc.if_else(pc.equal(texts, ""), "", " "), texts, ""
    )
    text_offsets = lengths_to_offsets(pc.binary_length(prefixed).to_numpy())
    data = np.frombuffer(prefixed.buffers()[2], np.uint8, text_offsets[-1])
    is_boundary = np.append(data == ord(" "), True)
    # Don't split runs of spaces and markers, which can form one piece, or before a trailing space, which starts no word.
    is_boundary[1:] &= (data != ord(" ")) & (data != WORD_BOUNDARY_MARKER.encode()[-1])
    is_boundary[text_offsets[1:] - 1] = False
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), prefixed.buffers()[2]
    )
    return words, np.diff(np.searchsorted(word_offsets, text_offsets))


class PieceCodec:
    """Encodes and decodes Arrow arrays with one model, caching the encoding of each distinct word if the model allows.

    All input to the converted tokenizer is also encoded with SentencePiece, so parity is checked for every text.
    """

    def __init__(self, serialized: bytes, threads: int = 1) -> None:
        model = PieceModel.parse(serialized)
        self._tokenizer = model.tokenizer()
        self._by_words = model.words_are_independent
        self._original = SentencePieceProcessor(
            model_proto=serialized, num_threads=threads
        )
        self._forget()

        # The second half of the lookup table holds each piece's surface form at the start of a text.
        surfaces = [model.surface(piece) for piece in model.pieces]
        strip_prefix = model.dummy_prefix or model.squeeze_spaces
        start_surfaces = [
            text[1:] if strip_prefix and piece.text[0] == WORD_BOUNDARY_MARKER else text
            for piece, text in zip(model.pieces, surfaces)
        ]
        self._surfaces = pa.array(surfaces + start_surfaces)
        self._is_shown = np.array([piece.kind != CONTROL for piece in model.pieces])
        self._leading_space = (
            self._tokenizer.token_to_id(WORD_BOUNDARY_MARKER)
            if model.squeeze_spaces
            else None
        )

    def _forget(self) -> None:
        self._known, self._ids, self._agrees = (
            pa.array([], pa.string()),
            _NO_IDS,
            np.empty(0, bool),
        )

    def _encode_each(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        encoded, parity = [_NO_IDS], []
        for row_slice in text_slices(texts, _CALL_BYTES):
            batch = texts[row_slice].to_numpy(zero_copy_only=False).tolist()
            ids = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
            encoded.append(pa.array(ids, _NO_IDS.type))
            parity.extend(map(list.__eq__, ids, self._original.encode(batch)))
        return pa.concat_arrays(encoded), np.array(parity, bool)

    def _remember(self, unique_words: pa.Array) -> np.ndarray:
        """Return the cache index of each word, encoding and caching any that are missing."""
        if self._known.nbytes + self._ids.nbytes > _MEMORY_BYTES:
            self._forget()
        input_idx = pc.index_in(self._known, unique_words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(unique_words), -1)
        cache_idx[input_idx[input_idx >= 0]] = np.flatnonzero(input_idx >= 0)
        cache_misses = unique_words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._known) + np.arange(len(cache_misses))
        ids, parity = self._encode_each(pc.utf8_slice_codeunits(cache_misses, 1))
        self._known, self._ids = pa.concat_arrays(
            [self._known, cache_misses]
        ), pa.concat_arrays([self._ids, ids])
        self._agrees = np.concatenate([self._agrees, parity])
        return cache_idx

    def encode(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the token ids of each text and whether they match SentencePiece's output."""
        if not self._by_words:
            return self._encode_each(texts)
        words, words_per_text = _words(texts)
        dict_encoded = pc.dictionary_encode(words)
        offsets = lengths_to_offsets(words_per_text)
        cache_idx = self._remember(dict_encoded.dictionary)[
            dict_encoded.indices.to_numpy()
        ]
        ids = self._ids.take(cache_idx)
        mismatch_counts = np.diff(
            np.searchsorted(np.flatnonzero(~self._agrees[cache_idx]), offsets)
        )
        return (
            pa.ListArray.from_arrays(ids.offsets.take(offsets), ids.values),
            mismatch_counts == 0,
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each id list to text, or to null if the list is null or contains a null or out-of-range id."""
        ids = pc.list_flatten(id_lists).fill_null(-1).to_numpy()
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        is_invalid_id = (ids < 0) | (ids >= len(self._is_shown))
        output_mask = self._is_shown.take(ids, mode="clip") & ~is_invalid_id
        if self._leading_space is not None:
            non_space_cumsum = lengths_to_offsets(
                output_mask & (ids != self._leading_space)
            )
            output_mask &= non_space_cumsum[1:] > np.repeat(
                non_space_cumsum[offsets[:-1]], np.diff(offsets)
            )
        lengths = np.diff(
            offsets - np.searchsorted(np.flatnonzero(~output_mask), offsets)
        )
        ids = ids[output_mask]
        ids[lengths_to_offsets(lengths)[:-1][lengths > 0]] += len(self._is_shown)
        text_bytes = pc.binary_join(
            pa.ListArray.from_arrays(
                lengths_to_offsets(lengths), self._surfaces.take(ids)
            ),
            b"",
        )
        try:
            texts = text_bytes.cast(pa.string())
        except pa.ArrowInvalid:
            texts = pa.array(
                [text.decode(errors="replace") for text in text_bytes.to_pylist()],
                pa.string(),
            )
        is_valid_row = pc.and_(
            id_lists.is_valid(),
            np.diff(np.searchsorted(np.flatnonzero(is_invalid_id), offsets)) == 0,
        )
        return pc.if_else(is_valid_row, texts, None)


@lru_cache(maxsize=1)
def _get_worker_codec(serialized: bytes, threads: int) -> PieceCodec:
    # Without this limit, tokenizers would start one thread per CPU core in every task.
    os.environ.setdefault("RAYON_NUM_THREADS", str(threads))
    return PieceCodec(serialized, threads)


def _broadcast_model(df: DataFrame, model_path: str) -> Broadcast:
    """Read and validate the model on the driver, then broadcast it so executors need no copy of the file."""
    serialized = Path(model_path).read_bytes()
    PieceModel.parse(serialized)
    distribute_library(df.sparkSession)
    return df.sparkSession.sparkContext.broadcast(serialized)


def encode_documents(docs: DataFrame, model_path: str, threads: int = 2) -> DataFrame:
    """Tokenize the ``text`` column of ``docs``, adding ``token_ids``, ``n_tokens`` and two validation flags.

    ``parity`` is true if SentencePiece produces the same ids. ``round_trip`` is true if they decode to the original
    text, which fails if the model's normalisation changes it or it contains the marker U+2581. No BOS or EOS id is
    added. A null or empty text has no ids. Rows are encoded independently, and existing columns with these four names
    are replaced.
    """
    model_broadcast = _broadcast_model(docs, model_path)

    @arrow_udf("token_ids array<int>, parity boolean, round_trip boolean")
    def encode(texts: pa.Array) -> pa.Array:
        codec = _get_worker_codec(model_broadcast.value, threads)
        results = []
        for row_slice in text_slices(texts, _SLICE_BYTES):
            ids, parity = codec.encode(texts[row_slice])
            field_arrays = [ids, parity, pc.equal(codec.decode(ids), texts[row_slice])]
            results.append(
                pa.StructArray.from_arrays(
                    field_arrays, ["token_ids", "parity", "round_trip"]
                )
            )
        return pa.concat_arrays(results)

    encoded = encode(clean_text())
    token_columns = {
        "token_ids": encoded["token_ids"],
        "n_tokens": size(encoded["token_ids"]).cast("long"),
    }
    return docs.withColumns(
        {
            **token_columns,
            "parity": encoded["parity"],
            "round_trip": encoded["round_trip"],
        }
    )


def decode_documents(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's ``token_ids`` into a ``text`` column, replacing any existing column of that name.

    Control ids are skipped, and invalid UTF-8 is replaced with U+FFFD. The text is null if the list is null or
    contains a null or out-of-range id.
    """
    model_broadcast = _broadcast_model(encoded, model_path)

    @arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        row_slices = bounded_slices(
            4 * pc.list_value_length(id_lists).fill_null(0).to_numpy(), _SLICE_BYTES
        )
        return pa.concat_arrays(
            [
                _get_worker_codec(model_broadcast.value, 1).decode(id_lists[row_slice])
                for row_slice in row_slices
            ]
        )

    return encoded.withColumn("text", decode(col("token_ids").cast("array<long>")))
