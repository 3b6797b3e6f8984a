"""Self-join 64-bit fingerprints on Hamming distance by traversing pairs of binary trie nodes.

The traversal tracks the Hamming distance between the prefixes of each node pair and prunes the
pair as soon as that exceeds the budget. Spark traverses the top of the trie, using the node pair
as the shuffle key, and descends further only for pairs that are still too large for one task.
The remaining levels are traversed within tasks.

Fingerprints within distance ``d`` differ in at most ``d // 2`` bits in one of their halves. Two
tries are therefore used, each starting with a different half, with a budget of ``d // 2`` within
that half. This prunes the dense top levels, where nearly all node pairs exist.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.llm.buffers import mark_run_starts, sizes_to_offsets
from clickledger.llm.components import merge_roots
from clickledger.llm.joins import broadcast_if_small
from clickledger.operators.joins import get_shuffle_partitions
from clickledger.scratch import stage_as_parquet

MAX_PAIR_ROWS = 100_000

_BITS, _HALF = 64, 32
_LEVELS_PER_STEP = 4
_INITIAL_LEVELS = 6
_BATCH_ROWS = 20_000
_MAX_FRONTIER_SIZE = 1 << 18
_PAIR_KEY = ["trie", "depth", "low", "high"]


def _distance_budget(depth: int, max_distance: int) -> int:
    return max_distance // 2 if depth <= _HALF else max_distance


def _prefix(depth: int) -> Column:
    return F.shiftrightunsigned("bits", _BITS - depth)


def _descend(df: DataFrame, depth: int, levels: int, max_distance: int) -> DataFrame:
    """Descend ``levels`` levels, pairing each node with its partner's descendants within budget."""
    next_depth = depth + levels
    prefix = _prefix(next_depth)
    budget = _distance_budget(next_depth, max_distance)
    flip_masks = [mask for mask in range(1 << levels) if mask.bit_count() <= budget]
    base_partner = F.shiftleft("partner", levels).bitwiseOR(
        prefix.bitwiseAND((1 << levels) - 1)
    )
    return (
        df.withColumn("flip", F.explode(F.lit(flip_masks)))
        .withColumn("partner", base_partner.bitwiseXOR(F.col("flip")))
        .filter(F.bit_count(prefix.bitwiseXOR(F.col("partner"))) <= budget)
        .select(
            "trie",
            F.lit(next_depth).alias("depth"),
            F.least(prefix, "partner").alias("low"),
            F.greatest(prefix, "partner").alias("high"),
            "partner",
            "bits",
            "id",
        )
    )


def _build_node_pairs(
    fingerprints: DataFrame, max_distance: int, pair_rows: int
) -> DataFrame:
    """Assign fingerprints to candidate node pairs, with at most ``pair_rows`` rows per pair."""
    bits = F.col("fingerprint")
    swapped = F.shiftleft(bits, _HALF).bitwiseOR(F.shiftrightunsigned(bits, _HALF))
    df = fingerprints.select(
        "id",
        F.posexplode(F.array(bits, swapped)).alias("trie", "bits"),
        F.lit(0).cast("long").alias("partner"),
    )
    depth = 0
    levels = _INITIAL_LEVELS
    completed_dfs = []
    while True:
        df = _descend(df, depth, levels, max_distance)
        if depth:
            df = stage_as_parquet(df, "trie-level")
        depth += levels
        levels = min(_LEVELS_PER_STEP, _BITS - depth)
        has_both_sides = (F.min("partner") == F.col("low")) & (
            F.max("partner") == F.col("high")
        )
        pair_sizes = df.groupBy(_PAIR_KEY).agg(
            F.count("*").alias("n"), has_both_sides.alias("two_sided")
        )
        oversized_pairs = stage_as_parquet(
            pair_sizes.filter(F.col("n") > max(pair_rows, 2)), "trie-crowded"
        )
        if oversized_pairs.isEmpty():
            break
        oversized_pairs = broadcast_if_small(oversized_pairs)
        completed_dfs.append(df.join(oversized_pairs, _PAIR_KEY, "left_anti"))
        df = df.join(oversized_pairs.filter("two_sided"), _PAIR_KEY, "left_semi")
    for completed_df in completed_dfs:
        df = df.unionByName(completed_df)
    return df.drop("partner")


def _build_frontiers(
    table: pa.Table, pair_ids: np.ndarray, bits: np.ndarray
) -> list[tuple[int, np.ndarray]]:
    """Build one frontier per depth from the node pairs where the Spark traversal stopped.

    A node is a range of ``bits``, which is sorted within each pair. Each frontier column holds
    the start and end of both nodes and the Hamming distance between their prefixes.
    """
    if not len(pair_ids):
        return []
    depth, low, high = (
        table[key].to_numpy().astype(np.uint64) for key in _PAIR_KEY[1:]
    )
    prefixes = bits >> (np.uint64(_BITS) - depth)
    bounds = sizes_to_offsets(np.bincount(pair_ids))
    start, end = bounds[:-1], bounds[1:]
    split = start + np.bincount(pair_ids[prefixes == prefixes[start][pair_ids]])
    distances = np.bitwise_count(low[start] ^ high[start])
    frontier = np.array(
        [start, split, np.where(distances, split, start), end, distances], np.int32
    )
    has_both_sides = frontier[2] < frontier[3]
    return [
        (int(d), frontier[:, has_both_sides & (depth[start] == d)])
        for d in np.unique(depth)
    ]


def _traverse_frontiers(
    bits: np.ndarray, pending: list[tuple[int, np.ndarray]], max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Traverse the pending frontiers to the leaves, yielding indices of matching fingerprints."""
    while pending:
        depth, frontier = pending.pop()
        if frontier.shape[1] > _MAX_FRONTIER_SIZE:
            pending += [(depth, half) for half in np.array_split(frontier, 2, axis=1)]
            continue
        # Nodes with one fingerprint each cannot branch further, so compare them directly.
        is_leaf = (frontier[1] - frontier[0] == 1) & (frontier[3] - frontier[2] == 1)
        left = frontier[0, is_leaf]
        right = frontier[2, is_leaf]
        is_match = (left != right) & (
            np.bitwise_count(bits[left] ^ bits[right]) <= max_distance
        )
        yield left[is_match], right[is_match]
        if is_leaf.all():
            continue

        a_start, a_end, b_start, b_end, distances = frontier.compress(~is_leaf, axis=1)
        cum_ones = sizes_to_offsets(
            bits >> np.uint64(_BITS - 1 - depth) & np.uint64(1)
        ).astype(np.int32)
        a_split = a_end - (cum_ones.take(a_end) - cum_ones.take(a_start))
        b_split = b_end - (cum_ones.take(b_end) - cum_ones.take(b_start))
        can_differ = distances < _distance_budget(depth + 1, max_distance)
        children = []
        for child, allowed in (
            ((a_start, a_split, b_start, b_split, distances), True),
            ((a_split, a_end, b_split, b_end, distances), True),
            ((a_start, a_split, b_split, b_end, distances + 1), can_differ),
            (
                (a_split, a_end, b_start, b_split, distances + 1),
                can_differ & (a_start != b_start),
            ),
        ):
            valid_indices = np.flatnonzero(
                (child[0] < child[1]) & (child[2] < child[3]) & allowed
            )
            children.append([field.take(valid_indices) for field in child])
        pending.append((depth + 1, np.concatenate(children, axis=1)))


def _rebatch_by_pair(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rebatch rows sorted by node pair into tables of complete pairs, with each row's pair id."""

    def assign_pair_ids(table: pa.Table) -> np.ndarray:
        return (
            np.cumsum(
                np.any(
                    [mark_run_starts(table[key].to_numpy()) for key in _PAIR_KEY],
                    axis=0,
                )
            )
            - 1
        )

    buffered = []
    for batch in batches:
        buffered.append(batch)
        if sum(map(len, buffered)) >= _BATCH_ROWS:
            table = pa.Table.from_batches(buffered)
            pair_ids = assign_pair_ids(table)
            last_pair_start = np.searchsorted(pair_ids, pair_ids[-1])
            yield table[:last_pair_start], pair_ids[:last_pair_start]
            buffered = table[last_pair_start:].to_batches()
    if buffered:
        table = pa.Table.from_batches(buffered)
        yield table, assign_pair_ids(table)


def find_hamming_pairs(
    fingerprints: DataFrame,
    max_distance: int,
    spanning: bool = False,
    pair_rows: int = MAX_PAIR_ROWS,
) -> DataFrame:
    """Return id pairs (``left`` < ``right``) within Hamming distance ``max_distance``.

    ``fingerprints`` (id, fingerprint) must be deduplicated by fingerprint, and is read repeatedly.
    With ``spanning``, each task reduces its edges to star graphs with the same connected
    components, so a dense cluster yields about one row per member. Edges may then be duplicated.
    """

    def join_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, pair_ids in _rebatch_by_pair(batches):
            bits = table["bits"].to_numpy().view(np.uint64)
            order = np.lexsort((bits, pair_ids))
            bits = bits[order]
            ids = table["id"].to_numpy()[order]
            matches = _traverse_frontiers(
                bits, _build_frontiers(table, pair_ids, bits), max_distance
            )
            if spanning:
                roots = np.arange(len(ids))
                for left, right in matches:
                    roots = merge_roots(roots, left, right)
                members = np.flatnonzero(roots != np.arange(len(ids)))
                matches = [(roots[members], members)]
            for left, right in matches:
                endpoints = ids[left], ids[right]
                yield pa.record_batch(
                    {"left": np.minimum(*endpoints), "right": np.maximum(*endpoints)}
                )

    pairs = _build_node_pairs(fingerprints, max_distance, pair_rows)
    partitioned = pairs.repartition(
        get_shuffle_partitions(pairs), *_PAIR_KEY
    ).sortWithinPartitions(_PAIR_KEY)
    edges = partitioned.mapInArrow(join_partition, "left long, right long")
    return edges if spanning else edges.distinct()
