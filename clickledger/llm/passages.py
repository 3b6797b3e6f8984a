"""Exact substring deduplication across documents, using suffix arrays.

The corpus is split into fragments with a partition key (``route``) that co-locates identical
windows. Fragments are deduplicated before sorting, keeping the smallest document id. Each task
sorts the suffixes of one shard of routes; adjacent suffixes with a long enough common prefix are
duplicates of the same window.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.llm.buffers import (
    extract_spans,
    to_list_array,
    to_struct_array,
    iter_slices,
    get_utf8_buffers,
)
from clickledger.llm.external import SpillableArray, allocate_zeros
from clickledger.llm.fragments import find_shared_fragments
from clickledger.llm.induced_sorting import MAX_LCP, iter_suffixes_descending
from clickledger.llm.joins import broadcast_if_small, salted_left_join
from clickledger.llm.spans import TEXT_KEY, text_hash
from clickledger.llm.tables import select_texts
from clickledger.scratch import stage_as_parquet
from clickledger.session import overriding

SHARD_BYTES = 3 << 20
ROUTE_BYTES = 64 << 20
MEMORY_BYTES = 4 << 20

_MIN_WINDOW = 16
_DIGEST_BYTES = 32
_FRAGMENT_BATCH_SIZE = 4096
_SPANS_TYPE = "array<struct<start: long, end: long>>"
# Each step writes a staging table, after which its shuffle files only waste disk space.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def _digest() -> Column:
    return F.unhex(F.sha2("bytes", 256)).alias("digest")


class _Shard:
    """The concatenated fragments of one task, each terminated by a separator byte."""

    def __init__(self, batches: Iterator[pa.RecordBatch], memory: int):
        buffers = [
            SpillableArray(dtype, memory)
            for dtype in (np.uint8, np.uint32, np.int64, np.int64, np.uint8)
        ]
        text, fragment_at, offsets, first_ids, digests = buffers
        for batch in (
            full_batch[rows]
            for full_batch in batches
            for rows in iter_slices(full_batch["bytes"])
        ):
            data, bounds = get_utf8_buffers(batch["bytes"])
            fragment_at.append(
                np.repeat(offsets.size + np.arange(len(batch)), np.diff(bounds))
            )
            offsets.append(text.size + bounds[:-1])
            text.append(data)
            first_ids.append(batch["first_id"].to_numpy())
            digests.append(get_utf8_buffers(batch["digest"])[0])
        offsets.append(np.array([text.size]))
        self.text, self.fragment_at, self.offsets, self.first_ids, self.digests = map(
            SpillableArray.finish, buffers
        )

    def repeated(self, window: int, memory: int) -> np.ndarray:
        """Flag positions whose window also occurs in a fragment with a smaller ``first_id``."""
        duplicate_mask = allocate_zeros(len(self.text), bool, memory)
        # The last group may continue in the next batch; only its earliest document is unresolved.
        pending = np.zeros(0, np.int64)
        for positions, lcp in iter_suffixes_descending(self.text, window, memory):
            groups = np.concatenate([np.zeros_like(pending), np.cumsum(lcp < window)])
            positions = np.concatenate([pending, positions])
            last_group = groups[-1]
            fragments = self.fragment_at.take(positions)
            full_window_indices = np.flatnonzero(
                positions + window < self.offsets.take(fragments + 1)
            )
            groups = groups.take(full_window_indices)
            positions = positions.take(full_window_indices)
            doc_ids = self.first_ids.take(fragments.take(full_window_indices))
            min_doc_ids = np.full(last_group + 1, np.iinfo(np.int64).max)
            np.minimum.at(min_doc_ids, groups, doc_ids)
            is_duplicate = doc_ids > min_doc_ids.take(groups)
            duplicate_mask[positions[is_duplicate]] = True
            pending = positions[~is_duplicate & (groups == last_group)]
        return duplicate_mask


def _sort_shard(
    batches: Iterator[pa.RecordBatch], window: int, memory: int
) -> Iterator:
    """Yield the spans of each fragment that also occur in a document before its ``first_id``."""
    shard = _Shard(batches, memory)
    duplicate_mask = shard.repeated(window, memory)
    for batch_start in range(0, len(shard.first_ids), _FRAGMENT_BATCH_SIZE):
        offsets = shard.offsets[batch_start : batch_start + _FRAGMENT_BATCH_SIZE + 1]
        indices = batch_start + np.arange(len(offsets) - 1)
        edges = np.flatnonzero(
            np.diff(duplicate_mask[offsets[0] : offsets[-1]], prepend=False)
        )
        starts, ends = (offsets[0] + edges).reshape(-1, 2).T
        bounds = starts.searchsorted(offsets)
        base = offsets[:-1].repeat(np.diff(bounds))
        digests = extract_spans(
            shard.digests, indices * _DIGEST_BYTES, (indices + 1) * _DIGEST_BYTES
        )
        spans = to_list_array(
            bounds, to_struct_array(start=starts - base, end=ends - base + window - 1)
        )
        yield pa.record_batch(
            {"digest": digests, "first_id": shard.first_ids[indices], "spans": spans}
        )


def _process_skewed_routes(fragments: DataFrame, window: int) -> DataFrame:
    """Like ``_sort_shard``, but shuffle by window to handle routes too large for one task."""
    starts = F.sequence(F.lit(0).cast("long"), F.length("bytes") - window)
    windows = (
        fragments.select(_digest(), "first_id", "bytes")
        .withColumn("start", F.explode(starts))
        .withColumn("window", F.substring("bytes", F.col("start") + 1, window))
        .drop("bytes")
    )
    min_doc_ids = windows.groupBy("window").agg(F.min("first_id").alias("earliest"))
    span = F.struct("start", (F.col("start") + window).alias("end"))
    return (
        salted_left_join(windows, min_doc_ids, "window", spread_by="digest")
        .groupBy("digest", "first_id")
        .agg(
            F.collect_list(F.when(F.col("earliest") < F.col("first_id"), span)).alias(
                "spans"
            )
        )
    )


def _find_duplicate_spans(
    fragments: DataFrame, window: int, shard_bytes: int, route_bytes: int, memory: int
) -> DataFrame:
    """Partition distinct fragments by route and suffix-sort each shard to find duplicate spans."""
    route_sizes = fragments.groupBy("route").agg(F.sum("size").alias("size"))
    total_size, max_size = (
        route_sizes.agg(F.sum("size"), F.max("size")).na.fill(0).first()
    )
    skewed = None
    if max_size > route_bytes:
        skewed_routes = broadcast_if_small(
            stage_as_parquet(route_sizes.filter(F.col("size") > route_bytes), "routes")
        )
        skewed = fragments.join(skewed_routes, "route", "left_semi")
        fragments = fragments.join(skewed_routes, "route", "left_anti")
    num_shards = max(
        -(-total_size // shard_bytes),
        fragments.sparkSession.sparkContext.defaultParallelism,
    )
    spans = (
        fragments.repartition(num_shards, "route")
        .select(_digest(), "first_id", F.concat("bytes", F.lit(b"\xff")).alias("bytes"))
        .mapInArrow(
            partial(_sort_shard, window=window, memory=memory),
            f"digest binary, first_id long, spans {_SPANS_TYPE}",
        )
    )
    return (
        spans
        if skewed is None
        else spans.unionByName(_process_skewed_routes(skewed, window))
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each document's overlapping or adjacent spans and remove those byte ranges."""
    for batch in (
        full_batch[rows]
        for full_batch in batches
        for rows in iter_slices(full_batch["text"])
    ):
        data, offsets = get_utf8_buffers(batch["text"])
        spans = batch["spans"].flatten()
        doc_indices = np.arange(len(batch)).repeat(
            batch["spans"].value_lengths().fill_null(0)
        )
        # Pad each document by one position so spans cannot merge across document boundaries.
        padded_offsets = offsets + np.arange(len(offsets))
        starts, ends = (
            np.sort(field.to_numpy() + padded_offsets[doc_indices])
            for field in spans.flatten()
        )
        is_run_start = starts > np.append(-1, ends)[:-1]
        starts = starts[is_run_start]
        ends = ends[np.roll(is_run_start, -1)]
        bounds = starts.searchsorted(padded_offsets)
        doc_indices = np.arange(len(batch)).repeat(np.diff(bounds))

        split_points = np.column_stack(
            [starts - doc_indices, ends - doc_indices]
        ).reshape(-1)
        output_bytes = np.concatenate(np.split(data, split_points)[::2])
        output_offsets = offsets - np.append(0, np.cumsum(ends - starts))[bounds]
        removed = to_struct_array(
            start=starts - padded_offsets[doc_indices],
            end=ends - padded_offsets[doc_indices],
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "removed": to_list_array(bounds, removed),
                "kept": extract_spans(
                    output_bytes, output_offsets[:-1], output_offsets[1:]
                ),
            }
        )


def remove_repeated_passages(
    documents: DataFrame,
    window: int = 50,
    shard_bytes: int = SHARD_BYTES,
    route_bytes: int = ROUTE_BYTES,
    memory_bytes: int = MEMORY_BYTES,
) -> DataFrame:
    """Remove every ``window``-byte substring that also occurs in a document with a smaller id.

    Returns one row per row of ``documents`` (doc_id, text): ``doc_id``, ``removed`` (merged spans,
    as start and end UTF-8 byte offsets) and ``kept`` (the remaining bytes, which may split a
    character). Windows are matched against the original input and never cross document boundaries.
    Duplicates within a document, or between rows with the same id, are preserved. Null and empty
    texts produce an empty ``kept``, and long texts are not truncated. Extra columns and rows with
    a null id are ignored. Empty input produces empty output.

    Each task sorts about ``shard_bytes`` and spills arrays and queues larger than ``memory_bytes``
    to disk. Routes larger than ``route_bytes`` are distributed across all tasks instead, with the
    same result.
    """
    if not _MIN_WINDOW <= window <= MAX_LCP:
        raise ValueError(f"the window must have {_MIN_WINDOW} to {MAX_LCP} bytes")
    corpus = select_texts(documents).withColumn("text_hash", text_hash())
    size = F.length("bytes").cast("long")
    with overriding(corpus.sparkSession, _SHUFFLE_CLEANUP_CONF):
        fragments = stage_as_parquet(
            find_shared_fragments(corpus, window).withColumn("size", size), "fragments"
        )
        grouped = fragments.groupBy("route", "bytes", "size")
        distinct_fragments = stage_as_parquet(
            grouped.agg(F.min("doc_id").alias("first_id")), "distinct-fragments"
        )
        duplicate_spans = _find_duplicate_spans(
            distinct_fragments, window, shard_bytes, route_bytes, memory_bytes
        )

        occurrences = fragments.select(
            *TEXT_KEY, F.col("start").alias("place"), "size", _digest()
        )
        full_span = F.array(
            F.struct(F.lit(0).alias("start"), F.col("size").alias("end"))
        )
        spans_to_remove = F.when(
            F.col("doc_id") > F.col("first_id"), full_span
        ).otherwise(F.col("spans"))
        absolute_span = F.expr("struct(place + start as start, place + end as end)")
        spans = stage_as_parquet(
            salted_left_join(occurrences, duplicate_spans, "digest", spread_by="doc_id")
            .select(*TEXT_KEY, "place", F.inline(spans_to_remove))
            .groupBy(TEXT_KEY)
            .agg(F.collect_list(absolute_span).alias("spans")),
            "repeated-spans",
        )
    annotated = corpus.join(spans, TEXT_KEY, "left").drop("text_hash")
    return annotated.mapInArrow(
        _remove_spans, f"doc_id long, removed {_SPANS_TYPE}, kept binary"
    )
