"""Near-duplicate document detection with SimHash.

Texts are read once and never shuffled. Fingerprints are deduplicated before the search, so any
number of exact duplicates contributes a single row to the trie join.
"""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.llm.components import connected_components
from clickledger.llm.hamming import MAX_PAIR_ROWS, find_hamming_pairs
from clickledger.llm.joins import salted_left_join, exclude_documents
from clickledger.llm.tables import select_texts
from clickledger.scratch import stage_as_parquet

SEED = 42

_SHINGLE_BATCH_SIZE = 60_000


def compute_fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash: the bits set in more than half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than ``shingle_words``
    words is treated as one shingle; a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shifted_words = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(SEED)
    )
    hashes = np.fromiter(hashes, "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def fingerprint_documents(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each document's ``doc_id`` and ``fingerprint`` (a signed 64-bit integer)."""

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            binary_texts = batch["text"].cast(pa.binary())
            fingerprints = [
                compute_fingerprint(text.as_py(), shingle_words)
                for text in binary_texts
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "fingerprint": pa.array(fingerprints, pa.int64()),
                }
            )

    return select_texts(documents).mapInArrow(
        fingerprint_batches, "doc_id long, fingerprint long"
    )


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    pair_rows: int = MAX_PAIR_ROWS,
) -> DataFrame:
    """Cluster ``documents`` (doc_id, text) by the Hamming distance between their fingerprints.

    Returns one row per input row: ``doc_id``, ``fingerprint`` and ``component_id``, the smallest
    id reachable through edges of distance at most ``max_distance``. Null, empty and blank texts
    have fingerprint 0 and so form one group. Duplicate rows each get the same result. Long texts
    are not truncated, and a bit with a tied vote is 0. Other columns and rows with a null id are
    ignored. Empty input produces empty output.
    """
    fingerprints = stage_as_parquet(
        fingerprint_documents(documents, shingle_words), "fingerprints"
    )
    distinct = fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("id"))
    distinct = stage_as_parquet(distinct, "distinct-fingerprints")
    edges = find_hamming_pairs(
        distinct, max_distance, spanning=True, pair_rows=pair_rows
    )
    components = connected_components(edges).withColumnRenamed("node", "id")
    labels = distinct.join(components, "id", "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id")
    )
    grouped = salted_left_join(fingerprints, labels, "fingerprint", spread_by="doc_id")
    return grouped.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns.

    If several rows share that id, an arbitrary one is kept.
    """
    groups = group_near_duplicates(documents, shingle_words, max_distance)
    doc_stats = groups.groupBy("doc_id").agg(
        F.max(F.col("doc_id") == F.col("component_id")).alias("first"),
        F.count("*").alias("rows"),
    )
    duplicates = stage_as_parquet(
        doc_stats.filter("not first or rows > 1"), "surplus-documents"
    )
    unique_docs = exclude_documents(documents, duplicates)
    repeated_ids = duplicates.filter("first")
    if repeated_ids.isEmpty():
        return unique_docs
    repeated_docs = documents.join(
        repeated_ids, documents["doc_id"] == repeated_ids["doc_id"], "left_semi"
    )
    return unique_docs.union(repeated_docs.dropDuplicates(["doc_id"]))
