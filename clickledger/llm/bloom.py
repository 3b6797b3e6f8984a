"""Bloom filters over 64-bit hashes, built with Spark and probed inside tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.llm.buffers import mix64


def _locate_bits(hashes: np.ndarray, num_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and bit mask for each hash."""
    word_indices = (hashes >> np.uint64(32)) * np.uint64(num_words) >> np.uint64(32)
    return word_indices.view(np.int64), np.uint64(1) << (hashes & np.uint64(63))


def build_filter(hashes_df: DataFrame, num_bits: int, num_probes: int) -> np.ndarray:
    """Build a Bloom filter of about ``num_bits`` bits from a single-column DataFrame of hashes.

    Only the bitmap's words are collected to the driver, regardless of the number of keys.
    """
    num_words = -(-num_bits // 64)

    def emit_bit_masks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = batch.column(0).to_numpy().view(np.uint64)
            for _ in range(num_probes):
                word_indices, masks = _locate_bits(hashes, num_words)
                yield pa.record_batch(
                    {"word": word_indices, "bit": masks.view(np.int64)}
                )
                hashes = mix64(hashes)

    by_word = hashes_df.mapInArrow(emit_bit_masks, "word long, bit long").groupBy(
        "word"
    )
    word_indices, words = (
        col.to_numpy() for col in by_word.agg(F.bit_or("bit")).toArrow().columns
    )
    bitmap = np.zeros(num_words, np.uint64)
    bitmap[word_indices] = words.view(np.uint64)
    return bitmap


def probe_filter(bitmap: np.ndarray, num_probes: int, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of hashes that may be in the filter. There are no false negatives."""
    indices = np.arange(len(hashes))
    for _ in range(num_probes):
        word_indices, masks = _locate_bits(hashes, len(bitmap))
        hits = np.flatnonzero(bitmap.take(word_indices) & masks != 0)
        indices = indices[hits]
        hashes = mix64(hashes[hits])
    return indices
