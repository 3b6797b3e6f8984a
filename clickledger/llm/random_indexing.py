"""Random indexing word vectors and pooled document features.

Each word has a fixed, sparse random index vector. Its context vector is the sum of the index
vectors of its adjacent words over the whole corpus. Words are hashed to a fixed number of rows, so
the model size is independent of the corpus. The sums are integers, so the result does not depend
on partitioning.
"""

from collections.abc import Iterator
from string import ascii_letters, digits, punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.llm.buffers import (
    build_byte_classes,
    mark_run_starts,
    find_words,
    hash_spans,
    to_list_array,
    iter_slices,
    get_utf8_buffers,
)

_NONZEROS = 2
_SEED = 7
_NUM_SUMMARY_FEATURES = 4

# Preserve case and treat punctuation runs as words, since both help distinguish prose from junk.
_TOKEN_BYTES = build_byte_classes(
    [*(ascii_letters + digits).encode(), *range(0x80, 0x100)], punctuation.encode()
)


def _hash_words_to_rows(
    texts: pa.Array, num_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the matrix row index of each word and the word offsets of each text."""
    data, offsets = get_utf8_buffers(texts)
    words = find_words(data, offsets, _TOKEN_BYTES)
    hashes = hash_spans(data, words.starts, words.ends) >> np.uint64(32)
    return (hashes * np.uint64(num_rows) >> np.uint64(32)).view(np.int64), words.bounds


def fit_word_vectors(corpus: DataFrame, num_rows: int, dimensions: int) -> np.ndarray:
    """Fit a ``num_rows`` by ``dimensions`` matrix of unit vectors on the corpus ``text`` column.

    Left and right neighbours use separate index vectors. Rows with no neighbours remain zero.
    """

    def sum_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(_SEED)
        columns = rng.integers(
            dimensions, size=(2, _NONZEROS, num_rows), dtype=np.int32
        )
        signs = 2 * rng.integers(2, size=columns.shape, dtype=np.int32) - 1
        sums = np.zeros((num_rows, dimensions), np.int32)
        for texts in (
            batch["text"][chunk]
            for batch in batches
            for chunk in iter_slices(batch["text"])
        ):
            word_rows, offsets = _hash_words_to_rows(texts, num_rows)
            right_indices = np.delete(np.arange(len(word_rows) + 1), offsets)
            left = word_rows[right_indices - 1]
            right = word_rows[right_indices]
            for side, (word, neighbour) in enumerate(((right, left), (left, right))):
                for column, sign in zip(columns[side], signs[side], strict=True):
                    flat_indices = word * dimensions + column.take(neighbour)
                    np.add.at(sums.reshape(-1), flat_indices, sign.take(neighbour))
        nonzero_rows = np.flatnonzero(sums.any(axis=1))
        contexts = to_list_array(
            np.arange(len(nonzero_rows) + 1) * dimensions,
            sums[nonzero_rows].reshape(-1),
        )
        yield pa.record_batch({"row": nonzero_rows, "context": contexts})

    partial_sums = corpus.select("text").mapInArrow(
        sum_contexts, "row long, context array<int>"
    )
    totals = F.array(
        [F.sum(F.col("context")[i]).cast("float") for i in range(dimensions)]
    )
    vectors = np.zeros((num_rows, dimensions), np.float32)
    for batch in (
        partial_sums.groupBy("row").agg(totals.alias("context")).toArrow().to_batches()
    ):
        sums = batch["context"].flatten().to_numpy().reshape(-1, dimensions)
        vectors[batch["row"].to_numpy()] = sums / np.linalg.norm(sums, axis=1)[
            :, None
        ].clip(min=1)
    return vectors


def pooled_size(vectors: np.ndarray) -> int:
    """Return the number of features that ``pool_word_vectors`` produces per text."""
    return 2 * vectors.shape[1] + _NUM_SUMMARY_FEATURES


def pool_word_vectors(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Pool all word vectors of each text into one feature row; texts with no words get zeros.

    The features are the mean and standard deviation of the word vectors, the squared norm of the
    mean, the log word count, the ratio of distinct vectors to words, and the fraction of vectors
    that repeat the one two positions earlier.
    """
    pooled = np.zeros((len(texts), pooled_size(vectors)), np.float32)
    for chunk in iter_slices(texts):
        word_rows, offsets = _hash_words_to_rows(texts[chunk], len(vectors))
        for features, rows in zip(
            pooled[chunk], np.split(word_rows.astype(np.int32), offsets[1:-1])
        ):
            if not len(rows):
                continue
            sorted_rows = np.sort(rows)
            run_starts = np.flatnonzero(mark_run_starts(sorted_rows))
            term_freqs = (np.append(run_starts[1:], len(rows)) - run_starts).astype(
                np.float32
            ) / len(rows)
            unique_vectors = vectors.take(sorted_rows[run_starts], axis=0)
            mean = term_freqs @ unique_vectors
            std = np.sqrt(
                np.maximum(
                    term_freqs @ (unique_vectors * unique_vectors) - mean * mean, 0
                )
            )
            repeats = np.count_nonzero(rows[2:] == rows[:-2])
            summaries = (
                mean @ mean,
                np.log(len(rows)),
                len(unique_vectors) / len(rows),
                repeats / len(rows),
            )
            features[:] = np.concatenate([mean, std, summaries])
    return pooled
