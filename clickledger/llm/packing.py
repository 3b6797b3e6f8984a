"""Bin-pack token pieces into as few training sequences as possible.

Spark computes a histogram of piece lengths, and the packing plan is built from that histogram
alone. Spark then ranks the pieces of each length to assign them to slots in the plan.
"""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickledger.llm.configurations import plan_sequences
from clickledger.scratch import stage_as_parquet

GROUP_ROWS = 200

_SLOT_COLUMNS = [
    "length",
    "from_rank",
    "to_rank",
    "first_sequence",
    "copies",
    "first_offset",
]


def _slots(plan: Counter) -> pa.Table:
    """Build a lookup table of the rank range assigned to each (configuration, length) pair."""
    rows = []
    assigned_counts = Counter()
    sequence_id = 0
    for configuration, count in plan.items():
        offset = 0
        for length, copies in configuration:
            from_rank = assigned_counts[length]
            assigned_counts[length] += count * copies
            rows.append(
                (
                    length,
                    from_rank,
                    assigned_counts[length],
                    sequence_id,
                    copies,
                    offset,
                )
            )
            offset += length * copies
        sequence_id += count
    columns = np.array(rows, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return pa.table(list(columns), _SLOT_COLUMNS)


def _rank_pieces(
    pieces: DataFrame, length_counts: np.ndarray, group_rows: int
) -> DataFrame:
    """Assign 0-based ranks to the pieces of each length, independent of input partitioning.

    The ``n`` pieces of a length are hashed into buckets of about ``max(group_rows, sqrt(n))``
    rows, which keeps both the bucket size and the number of buckets per length small.
    """
    num_buckets = np.ceil(
        length_counts / np.maximum(group_rows, np.sqrt(length_counts))
    ).astype(np.int64)
    bucket_counts = pa.table(
        {"length": np.arange(len(length_counts)), "groups": num_buckets}
    )
    bucketed = pieces.join(
        F.broadcast(pieces.sparkSession.createDataFrame(bucket_counts)), "length"
    ).select(
        "_row",
        "doc_id",
        "piece",
        "length",
        F.pmod(F.xxhash64("doc_id", "piece"), "groups").alias("group"),
    )
    length_window = Window.partitionBy("length").orderBy("group")
    preceding_count = (F.sum("count").over(length_window) - F.col("count")).alias(
        "before"
    )
    bucket_offsets = (
        bucketed.groupBy("length", "group")
        .count()
        .select("length", "group", preceding_count)
    )
    bucket_window = Window.partitionBy("length", "group").orderBy(
        "doc_id", "piece", "_row"
    )
    return (
        bucketed.withColumn("place", F.row_number().over(bucket_window) - 1)
        .join(bucket_offsets, ["length", "group"])
        .select("_row", "length", (F.col("before") + F.col("place")).alias("rank"))
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, group_rows: int = GROUP_ROWS
) -> DataFrame:
    """Assign a ``sequence_id`` and an ``offset`` to each row of ``pieces`` (doc_id, piece, length).

    Sequences are numbered from 0, hold at most ``capacity`` tokens and have no gaps. Existing
    ``sequence_id`` and ``offset`` columns are overwritten; all others are preserved. Duplicate rows
    are packed separately, and empty input produces empty output. Raises ``ValueError`` if any
    length is null, less than 1 or greater than ``capacity``.
    """
    pieces = pieces.drop("sequence_id", "offset")
    row_id = F.monotonically_increasing_id().alias("_row")
    staged = stage_as_parquet(
        pieces.select(F.struct("*").alias("carried"), row_id), "pieces"
    )
    keys = staged.select("_row", "carried.doc_id", "carried.piece", "carried.length")

    length_or_zero = F.when(
        F.col("length").between(1, capacity), F.col("length")
    ).otherwise(0)
    length_counts = np.zeros(capacity + 1, np.int64)
    for length, count in keys.groupBy(length_or_zero).count().collect():
        length_counts[length] = count
    if length_counts[0]:
        raise ValueError(
            f"{length_counts[0]} pieces do not have a length from 1 to {capacity}"
        )

    # Safe to broadcast: the plan has only a few configurations per length, at any corpus size.
    slots = F.broadcast(
        pieces.sparkSession.createDataFrame(_slots(plan_sequences(length_counts)))
    )
    assignments = (
        _rank_pieces(keys, length_counts, group_rows)
        .join(slots, "length")
        .filter("rank >= from_rank and rank < to_rank")
        .selectExpr(
            "_row",
            "first_sequence + (rank - from_rank) div copies as sequence_id",
            "first_offset + (rank - from_rank) % copies * length as offset",
        )
    )
    return staged.join(assignments, "_row").select("carried.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its token ``ids`` and per-piece ``doc_ids`` and ``lengths``.

    The lengths are needed to mask cross-document attention during training.
    """
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )
