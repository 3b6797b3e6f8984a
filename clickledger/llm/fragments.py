"""Split a corpus into fragments so that identical byte windows get the same shuffle key (route).

A window's *anchor* is its minimizer: the smallest hash among its shorter substrings. Identical
windows have the same anchor, and adjacent windows usually do too. A window whose anchor occurs in
only one document cannot be duplicated in another, so it is dropped. Every other window is routed
to the minimum id of the documents containing its anchor. That id is constant across a duplicated
passage, so its windows are shuffled together as long fragments.

Anchors are deduplicated within each block of documents, so even a passage that appears in every
document produces only one row per anchor and block.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickledger.llm.buffers import (
    mark_run_starts,
    extract_spans,
    sliding_uint64_view,
    mix64,
    concat_ranges,
    get_utf8_buffers,
)
from clickledger.operators.joins import get_shuffle_partitions

BLOCK_BYTES = 3 << 20
MAX_WINDOWS = 1024

_CHUNK = 1 << 15
# Content-defined chunking: about 1 in N anchors starts a fragment, so duplicates split identically.
_CUT_SPACING = 16
_BLOCKS_PER_TASK = 4
_ANCHORS = "key long, first_id long, block long, shared boolean"


def _compute_minimizers(data: np.ndarray, window: int) -> np.ndarray:
    """Return the minimizer (anchor) of each byte window."""
    ngram_size = 8 * (window // 16)
    word_hashes = mix64(sliding_uint64_view(data))
    num_ngrams = len(data) - ngram_size + 1
    hashes = word_hashes[:num_ngrams]
    for offset in range(8, ngram_size, 8):
        hashes = mix64(hashes) + word_hashes[offset : offset + num_ngrams]
    covered = 1
    while (step := min(covered, window - ngram_size + 1 - covered)) > 0:
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered += step
    return hashes


class _Block:
    """Concatenated documents, indexed as runs of windows with the same document and anchor.

    A run's key is its anchor's bucket followed by 32 more bits of the anchor hash. Anchors whose
    keys collide are treated as equal, which can only produce extra fragments.
    """

    def __init__(self, documents: pa.Table, window: int, num_buckets: int):
        self.data, self.offsets = get_utf8_buffers(documents["text"].combine_chunks())
        num_windows = max(len(self.data) - window + 1, 0)
        is_boundary = np.zeros(len(self.data) + 1, bool)
        is_boundary[self.offsets] = is_boundary[
            np.maximum(self.offsets - window + 1, 0)
        ] = True
        starts = [np.zeros(0, np.int64)]
        anchors = [np.zeros(0, np.uint64)]
        last_hash = None
        for offset in range(0, num_windows, _CHUNK):
            hashes = _compute_minimizers(
                self.data[offset : offset + _CHUNK + window - 1], window
            )
            is_run_start = mark_run_starts(hashes)
            is_run_start[0], last_hash = hashes[0] != last_hash, hashes[-1]
            run_starts = np.flatnonzero(
                is_run_start | is_boundary[offset : offset + len(hashes)]
            )
            starts.append(offset + run_starts)
            anchors.append(hashes.take(run_starts))
        bounds = np.concatenate([*starts, [num_windows]])
        doc_indices = np.arange(len(documents)).repeat(
            np.diff(bounds[:-1].searchsorted(self.offsets))
        )
        in_doc = bounds[:-1] + window <= self.offsets[doc_indices + 1]
        self.starts = bounds[:-1][in_doc]
        self.ends = bounds[1:][in_doc]
        self.owners = doc_indices[in_doc]
        hashes = mix64(np.concatenate(anchors)[in_doc]).view(np.int64)
        self.keys = (hashes >> 32) % num_buckets << 32 | hashes & 0xFFFFFFFF


def _distinct_anchors(keys: np.ndarray, ids: np.ndarray, block: int) -> pa.Table:
    """Return a block's distinct keys, each with its minimum id and whether multiple ids share it.

    Rows are sorted by id so that they compress well in the shuffle.
    """
    order = keys.argsort()
    keys, ids = keys[order], ids[order]
    group_starts = np.flatnonzero(mark_run_starts(keys))
    min_ids = np.minimum.reduceat(ids, group_starts)
    return pa.table(
        {
            "key": keys[group_starts],
            "first_id": min_ids,
            "block": np.full(len(group_starts), block),
            "shared": np.maximum.reduceat(ids, group_starts) > min_ids,
        }
    ).sort_by("first_id")


def _assign_routes(anchors: DataFrame, num_partitions: int) -> DataFrame:
    """Return ``block``, ``key`` and ``route`` for anchors that occur in multiple documents.

    A key has at most one row per block, so salting is unnecessary. A window function shuffles the
    rows once, whereas an aggregate and a join would shuffle them twice.
    """
    key_window = Window.partitionBy("key")
    is_shared = F.col("shared") | (F.count("*").over(key_window) > 1)
    route = F.min("first_id").over(key_window)
    return (
        anchors.repartition(num_partitions, "key")
        .select("block", "key", route.alias("route"), is_shared.alias("shared"))
        .filter("shared")
        .drop("shared")
    )


def _lookup_routes(keys: np.ndarray, routes: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the keys that have a route, and the matching routes."""
    routes = routes.sort_by("key")
    route_keys = np.append(routes["key"].to_numpy(), np.iinfo(np.int64).max)
    route_indices = route_keys.searchsorted(keys)
    matched_indices = np.flatnonzero(route_keys[route_indices] == keys)
    return matched_indices, routes["route"].to_numpy()[route_indices[matched_indices]]


def _split_into_fragments(block: _Block, shared: pa.Table) -> tuple[np.ndarray, ...]:
    """Return each fragment's start window, exclusive end window, document index and route."""
    runs, routes = _lookup_routes(block.keys, shared)
    starts = block.starts[runs]
    ends = block.ends[runs]
    is_start = (
        mark_run_starts(routes)
        | (starts != np.roll(ends, 1))
        | (block.keys[runs] % _CUT_SPACING == 0)
    )
    first_runs = np.flatnonzero(is_start)
    starts = starts[first_runs]
    ends = ends[np.roll(is_start, -1)]
    num_splits = -((starts - ends) // MAX_WINDOWS)
    starts = starts.repeat(num_splits) + concat_ranges(0, num_splits) * MAX_WINDOWS
    ends = np.minimum(starts + MAX_WINDOWS, ends.repeat(num_splits))
    return (
        starts,
        ends,
        block.owners[runs[first_runs]].repeat(num_splits),
        routes[first_runs].repeat(num_splits),
    )


def find_shared_fragments(corpus: DataFrame, window: int) -> DataFrame:
    """Return fragments covering every window that occurs in multiple documents.

    ``corpus`` has columns ``doc_id``, ``text_hash`` and ``text``. The result has ``doc_id``,
    ``text_hash``, ``start`` (a byte offset), ``route`` and ``bytes``. Each shared window is in
    exactly one fragment of its document, and identical windows have the same route.
    """
    total_bytes = corpus.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_blocks = max(
        -(-total_bytes // BLOCK_BYTES),
        min(get_shuffle_partitions(corpus), total_bytes // _CHUNK),
        1,
    )

    def extract_anchors(documents: pa.Table) -> pa.Table:
        block = _Block(documents, window, num_blocks)
        ids = documents["doc_id"].to_numpy()[block.owners]
        return _distinct_anchors(block.keys, ids, documents["block"][0].as_py())

    def extract_fragments(documents: pa.Table, shared: pa.Table) -> pa.Table:
        block = _Block(documents, window, num_blocks)
        starts, ends, doc_indices, routes = _split_into_fragments(block, shared)
        return pa.table(
            {
                "doc_id": documents["doc_id"].take(doc_indices),
                "text_hash": documents["text_hash"].take(doc_indices),
                "start": starts - block.offsets[doc_indices],
                "route": routes,
                "bytes": extract_spans(block.data, starts, ends + window - 1),
            }
        )

    blocks = corpus.withColumn(
        "block", F.pmod(F.xxhash64("doc_id"), F.lit(num_blocks))
    ).groupBy("block")
    num_partitions = max(get_shuffle_partitions(corpus), num_blocks // _BLOCKS_PER_TASK)
    routes = _assign_routes(
        blocks.applyInArrow(extract_anchors, _ANCHORS), num_partitions
    )
    schema = "doc_id long, text_hash long, start long, route long, bytes binary"
    return blocks.cogroup(routes.groupBy("block")).applyInArrow(
        extract_fragments, schema
    )
