"""Exact set membership without a join, using a Bloom filter cascade.

The first filter contains the member keys. The second contains the first filter's false positives,
the third the members that match the second, and so on until a filter has no false positives.
A key is a member if it matches an odd number of consecutive filters, starting from the first. This
is exact for every key in the universe the cascade was built against, at a few bits per member.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.llm.bloom import build_filter, probe_filter
from clickledger.llm.buffers import to_list_array, sizes_to_offsets
from clickledger.scratch import stage_as_parquet

# Must match the seed of Spark's xxhash64, which is used to build the filters that tasks probe.
_SEED = 42


def _compute_filter_params(num_included: int, num_tested: int) -> tuple[int, int]:
    """Return the bit and probe counts that target ``num_included / 4`` false positives."""
    num_probes = max(math.ceil(math.log2(4 * max(num_tested, 1) / num_included)), 2)
    return math.ceil(num_included * num_probes / math.log(2)), num_probes


def estimate_cascade_bytes(num_members: int, universe_size: int) -> int:
    """Estimate a cascade's maximum size in bytes, allowing a few bits per key for later levels."""
    return (
        (_compute_filter_params(num_members, universe_size)[0] + 8 * num_members) // 8
        if num_members
        else 0
    )


@dataclass(frozen=True)
class FilterCascade:
    """A broadcast Bloom filter cascade with one ``(bitmap, num_probes)`` pair per level."""

    levels: Broadcast

    def members(self, keys: Column) -> Column:
        """Filter an array column to the keys that are members. Keys must not be null."""
        levels = self.levels

        @F.arrow_udf("array<string>")
        def filter_members(batch: pa.Array) -> pa.Array:
            encoded = batch.flatten().dictionary_encode()
            unique_keys = encoded.dictionary.cast(pa.binary())
            indices, is_member = np.arange(len(unique_keys)), np.zeros(
                len(unique_keys), bool
            )
            for level, (bitmap, num_probes) in enumerate(levels.value):
                salted = (
                    b"%d:%b" % (level, key)
                    for key in unique_keys.take(indices).to_pylist()
                )
                hashes = np.array(
                    [xxhash.xxh64_intdigest(key, _SEED) for key in salted], np.uint64
                )
                indices = indices[probe_filter(bitmap, num_probes, hashes)]
                is_member[indices] = level % 2 == 0
            mask = is_member[encoded.indices.to_numpy()]
            offsets = sizes_to_offsets(mask)[
                sizes_to_offsets(batch.value_lengths().to_numpy())
            ]
            return to_list_array(offsets, batch.flatten().filter(mask))

        return filter_members(keys)


def _filter_keys(
    keys_df: DataFrame, hash_col: Column, bitmap: np.ndarray, num_probes: int
) -> DataFrame:
    broadcast_bitmap = keys_df.sparkSession.sparkContext.broadcast(bitmap)

    def probe_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = batch["hash"].to_numpy().view(np.uint64)
            yield batch.select(["key"]).take(
                probe_filter(broadcast_bitmap.value, num_probes, hashes)
            )

    return (
        keys_df.select("key", hash_col.alias("hash"))
        .mapInArrow(probe_batches, "key string")
        .distinct()
    )


def build_cascade(
    members_df: DataFrame, universe_df: DataFrame, universe_size: int
) -> FilterCascade:
    """Build a cascade that distinguishes keys in ``members_df`` from all others in ``universe_df``.

    Both have a string column ``key``. Member keys must be unique; universe keys may repeat.
    ``universe_size`` is the universe's approximate distinct count and only affects cascade size.
    """
    levels = []
    included_df = members_df
    tested_df = universe_df
    num_included = members_df.count()
    num_tested = universe_size
    while num_included:
        hash_col = F.xxhash64(F.concat(F.lit(f"{len(levels)}:"), "key"))
        num_bits, num_probes = _compute_filter_params(num_included, num_tested)
        bitmap = build_filter(included_df.select(hash_col), num_bits, num_probes)
        false_positives_df = _filter_keys(tested_df, hash_col, bitmap, num_probes)
        if not levels:
            false_positives_df = false_positives_df.join(members_df, "key", "left_anti")
        levels.append((bitmap, num_probes))
        included_df, tested_df = (
            stage_as_parquet(false_positives_df, "false-positives"),
            included_df,
        )
        num_included, num_tested = included_df.count(), num_included
    return FilterCascade(members_df.sparkSession.sparkContext.broadcast(levels))
