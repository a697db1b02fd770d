"""Language identification with a string kernel and kernel ridge regression.

The kernel counts the character n-grams, of every length up to a limit, that two texts have in common, and is
normalised to 1 for identical texts. Nyström's method expresses each language's regression function through the
kernel against a few landmark texts. Fitting then solves one small linear system whose terms are aggregated in Spark,
and prediction multiplies a batch's n-gram presence matrix by the landmarks' combined weights.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    col,
    length,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)

from ordermill.llm.arrays import (
    flatten_lists,
    lengths_to_offsets,
    lengths_to_run_ids,
    text_slices,
)
from ordermill.llm.corpus import clean_text, store
from ordermill.llm.draws import GOLDEN_GAMMA
from ordermill.sources.workspace import distribute_library

UNDETERMINED = "und"

_LETTER = r"\p{L}"

# Text size limit per presence matrix, and the per-row overhead counted against it, to keep each matrix under 64 MB.
_MATRIX_BYTES, _ROW_BYTES = 128 << 10, 1 << 10

# Longer texts are used as landmarks only when a language has too few shorter ones.
_LANDMARK_CHARS = 4000

# Softmax inverse temperature. Targets are 1 for the true language and 0 otherwise; this maps that margin to a score near 1.
_SHARPNESS = 12


@cache
def _build_case_fold_table() -> np.ndarray:
    """Build a code point lookup table that lowercases letters and marks and maps everything else to a space."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (
            ord(c.lower()[0] if unicodedata.category(c)[0] in "LM" else " ")
            for c in characters
        ),
        np.uint64,
    )


def _ngram_keys(text: str, max_n: int) -> Iterator[np.ndarray]:
    """Yield the hash keys of the n-grams at every position, as one array for each n from 1 to ``max_n``."""
    code_points = _build_case_fold_table()[
        np.frombuffer((text + " " * max_n).encode("utf-32-le"), np.uint32)
    ]
    keys = np.zeros(len(text), np.uint64)
    for start in range(max_n):
        keys = keys * GOLDEN_GAMMA + code_points[start : start + len(text)]
        yield keys


def _build_presence_matrix(
    texts: Sequence[str], max_n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams in ``texts`` and a text-by-n-gram presence matrix with L2-normalised rows."""
    if len(texts) == 1:
        text = f" {texts[0]} "
        windows = (
            text[start : start + _MATRIX_BYTES + max_n]
            for start in range(0, len(text), _MATRIX_BYTES)
        )
        window_ngrams = (
            pd.unique(keys[:_MATRIX_BYTES])
            for window in windows
            for keys in _ngram_keys(window, max_n)
        )
        ngrams = reduce(
            lambda acc, chunk: pd.unique(np.concatenate([acc, chunk])), window_ngrams
        )
        return ngrams, np.full((1, len(ngrams)), len(ngrams) ** -0.5, np.float32)

    # N-grams that start in the padding between texts go to an extra last row, which is discarded.
    padding = max_n - 1
    lengths = np.array([len(text) + 2 + padding for text in texts])
    row_indices = lengths_to_run_ids(lengths).astype(np.int64)
    row_indices[
        (lengths_to_offsets(lengths)[1:, None] - np.arange(1, max_n)).ravel()
    ] = len(texts)
    ngrams, blocks = [], []
    for keys in _ngram_keys(
        "".join(f" {text} {' ' * padding}" for text in texts), max_n
    ):
        col_indices, unique_keys = pd.factorize(keys, size_hint=1 << 14)
        block = np.zeros((len(texts) + 1, len(unique_keys)), bool)
        block.ravel()[row_indices * len(unique_keys) + col_indices] = True
        ngrams.append(unique_keys)
        blocks.append(block[:-1])
    matrix = np.concatenate(blocks, axis=1, dtype=np.float32)
    matrix /= np.sqrt(matrix.sum(axis=1, keepdims=True))
    return np.concatenate(ngrams), matrix


def _iter_presence_matrices(
    texts: pa.Array, vocab: pd.Index, max_n: int
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield each slice of ``texts`` with its presence matrix and each column's index in ``vocab`` (-1 if absent)."""
    for text_slice in text_slices(texts, _MATRIX_BYTES, _ROW_BYTES):
        ngrams, matrix = _build_presence_matrix(texts[text_slice].to_pylist(), max_n)
        yield text_slice, matrix, vocab.get_indexer(ngrams)


@dataclass(frozen=True)
class LanguageModel:
    """Per-language weights for the landmarks' n-grams. A final row of zeros handles out-of-vocabulary n-grams."""

    languages: tuple[str, ...]
    longest_gram: int
    grams: pd.Index
    weights: np.ndarray

    def outputs(self, texts: pa.Array) -> np.ndarray:
        """Evaluate each language's regression function on each text."""
        outputs = np.empty((len(texts), len(self.languages)))
        for text_slice, matrix, vocab_indices in _iter_presence_matrices(
            texts, self.grams, self.longest_gram
        ):
            outputs[text_slice] = matrix @ self.weights[vocab_indices]
        return outputs

    def prediction(self, spark: SparkSession) -> Column:
        """Return a struct column with the ``lang_pred`` and ``score`` predicted from the ``text`` column."""
        undetermined = struct(
            lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score")
        )
        if not self.languages:
            return undetermined
        distribute_library(spark)
        broadcast_model = spark.sparkContext.broadcast(self)

        @arrow_udf("lang_pred string, score double")
        def predict(texts: pa.Array) -> pa.Array:
            outputs = broadcast_model.value.outputs(texts)
            exp_scores = np.exp(
                _SHARPNESS * (outputs - outputs.max(axis=1, keepdims=True))
            )
            labels = pa.array(broadcast_model.value.languages).take(
                outputs.argmax(axis=1)
            )
            # Round away floating-point noise: the summation order depends on the other texts in the batch.
            return pa.StructArray.from_arrays(
                [labels, np.round(1 / exp_scores.sum(axis=1), 6)],
                ["lang_pred", "score"],
            )

        return when(col("text").rlike(_LETTER), predict(clean_text())).otherwise(
            undetermined
        )


def _sample_training_texts(docs: DataFrame, texts_per_language: int) -> DataFrame:
    """Sample about ``texts_per_language`` distinct texts per language by hash, or all of them if there are fewer."""
    labelled = docs.where(col("lang").isNotNull() & col("text").rlike(_LETTER))
    labelled = labelled.select(
        "lang", clean_text().alias("text"), xxhash64("text").alias("hash")
    )
    text_counts = store(
        labelled.groupBy("lang").agg(approx_count_distinct("hash").alias("texts")),
        "language-sizes",
    )
    sampled = labelled.join(text_counts, "lang").where(
        (col("hash") / 2.0**64 + 0.5) * col("texts") <= texts_per_language
    )
    return store(sampled.select("lang", "text", "hash").distinct(), "language-sample")


def fit_language_model(
    docs: DataFrame,
    texts_per_language: int = 2000,
    landmarks: int = 512,
    longest_gram: int = 4,
    ridge: float = 0.1,
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` columns, skipping rows with no language label or no letters.

    ``texts_per_language`` bounds the deduplicated training sample. The ``landmarks`` are split equally across
    languages, with at least one each, and they alone determine the model size. If there are no usable rows, the
    model has no languages.
    """
    sample = _sample_training_texts(docs, texts_per_language)
    languages = tuple(
        sorted(row.lang for row in sample.select("lang").distinct().collect())
    )
    if not languages:
        return LanguageModel((), longest_gram, pd.Index([]), np.zeros((1, 0)))

    rank = row_number().over(
        Window.partitionBy("lang").orderBy(length("text") > _LANDMARK_CHARS, "hash")
    )
    landmark_docs = sample.withColumn("turn", rank).where(
        col("turn") <= max(landmarks // len(languages), 1)
    )
    landmark_ngrams = [
        _build_presence_matrix([text], longest_gram)[0]
        for text in sorted(row.text for row in landmark_docs.collect())
    ]
    vocab = pd.Index(np.unique(np.concatenate(landmark_ngrams)))
    vocab_indices = [vocab.get_indexer(ngrams) for ngrams in landmark_ngrams]
    scale = np.array([len(ngrams) ** -0.5 for ngrams in landmark_ngrams])

    # Bit-packed presence matrix with one bit per (n-gram, landmark) pair.
    bitmap = np.zeros((len(vocab) + 1, -(-len(vocab_indices) // 8)), np.uint8)
    for landmark, indices in enumerate(vocab_indices):
        bitmap[indices, landmark // 8] |= 0x80 >> landmark % 8
    overlaps = np.array(
        [
            np.unpackbits(bitmap[indices], axis=1, count=len(vocab_indices)).sum(axis=0)
            for indices in vocab_indices
        ]
    )
    penalty = ridge * (
        overlaps * np.outer(scale, scale) + 1e-6 * np.eye(len(vocab_indices))
    )

    normal_matrix, rhs = _normal_equations(
        sample, languages, longest_gram, vocab, bitmap, scale
    )
    weights = np.zeros((len(vocab) + 1, len(languages)))
    for indices, coefficients in zip(
        vocab_indices, np.linalg.solve(normal_matrix + penalty, rhs) * scale[:, None]
    ):
        weights[indices] += coefficients
    return LanguageModel(languages, longest_gram, vocab, weights)


def _normal_equations(
    sample: DataFrame,
    languages: Sequence[str],
    max_n: int,
    vocab: pd.Index,
    bitmap: np.ndarray,
    scale: np.ndarray,
) -> list[np.ndarray]:
    """Compute ``K'K`` and ``K'Y``, where ``K`` is the sample-by-landmark kernel and ``Y`` holds the one-hot labels."""
    broadcast_landmarks = sample.sparkSession.sparkContext.broadcast((vocab, bitmap))
    num_cols = len(scale) + len(languages)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        local_vocab, local_bitmap = broadcast_landmarks.value
        partial_sums = np.zeros((len(scale), num_cols))
        for batch in batches:
            one_hot = batch["lang"].to_numpy(zero_copy_only=False)[:, None] == np.array(
                languages, object
            )
            for text_slice, matrix, vocab_indices in _iter_presence_matrices(
                batch["text"], local_vocab, max_n
            ):
                # Products of zeros and ones are exact in single precision.
                overlaps = np.sign(matrix) @ np.unpackbits(
                    local_bitmap[vocab_indices], axis=1, count=len(scale)
                ).astype(np.float32)
                kernel = overlaps * scale * matrix.max(axis=1, keepdims=True)
                partial_sums += kernel.T @ np.hstack([kernel, one_hot[text_slice]])
        yield pa.record_batch({"sums": [partial_sums.ravel()]})

    # The sample size is bounded, so a fixed partition count is enough. Each partition returns one matrix.
    partial_sums = flatten_lists(
        sample.repartition(8)
        .mapInArrow(aggregate_partition, "sums array<double>")
        .toArrow()["sums"]
    )
    return np.hsplit(
        partial_sums.reshape(-1, len(scale), num_cols).sum(axis=0), [len(scale)]
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` from 0 to 1 to ``docs``, based only on each row's full ``text``.

    Texts that are null or have no letters get ``und`` and 0, as do all texts if the model has no languages. Ties go
    to the language that sorts first. Existing columns with these names are overwritten. No shuffle is required.
    """
    prediction = model.prediction(docs.sparkSession)
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, that score at least ``min_score`` for one of the model's languages."""
    prediction = model.prediction(docs.sparkSession)
    return docs.where(
        (prediction["lang_pred"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )
