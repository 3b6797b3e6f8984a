"""Scalable deduplication, row numbering and running totals.

A plain window function would sort an entire table or group in one task. Instead, rows are range
partitioned, each partition is processed independently, and only per-partition totals are combined.
Sort keys must uniquely identify a row; otherwise ties are ordered arbitrarily.
"""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickledger.functions.money import total
from clickledger.scratch import materialize

_RANGE_COL = "_range"
_POSITION_COL = "_place"


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str | Column] = ()
) -> DataFrame:
    """Return the first row per ``key``. ``order_by`` can be omitted for exact duplicates.

    Spark keeps one row per key in each task before the shuffle, so skewed keys are safe. The
    result is sorted and partitioned for a join on the key.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*key).orderBy(*(order_by or key))
    )
    return (
        df.withColumn(_POSITION_COL, row_number)
        .filter(F.col(_POSITION_COL) == 1)
        .drop(_POSITION_COL)
    )


def _range_partition(df: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Range partition and sort rows. Boundaries are sampled, so the result must be materialized."""
    partitioned = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    position_cols = {
        _RANGE_COL: F.spark_partition_id(),
        _POSITION_COL: F.monotonically_increasing_id(),
    }
    return materialize(partitioned.withColumns(position_cols))


def number_rows(
    df: DataFrame, order_by: Sequence[str | Column], output_col: str, after: int = 0
) -> DataFrame:
    """Add consecutive row numbers as ``output_col``, starting at ``after + 1``."""
    partitioned = _range_partition(df, order_by)
    partition_stats = (
        partitioned.groupBy(_RANGE_COL)
        .agg(F.min(_POSITION_COL), F.count("*"))
        .collect()
    )
    offsets = [0] * (max((row[0] for row in partition_stats), default=0) + 1)
    for partition_id, min_position, row_count in sorted(partition_stats):
        offsets[partition_id] = after + 1 - min_position
        after += row_count
    offset = F.get(F.from_json(F.lit(json.dumps(offsets)), "array<bigint>"), _RANGE_COL)
    return partitioned.withColumn(output_col, F.col(_POSITION_COL) + offset).drop(
        _RANGE_COL, _POSITION_COL
    )


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[str | Column],
    measures: Mapping[str, Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a running total (``<name>_so_far``) and group total (``<name>_in_all``) per measure.

    The running total includes the current row. Both are computed per group of the ``within``
    columns, which must not be null.
    """
    partitioned = _range_partition(df, [*within, *order_by])
    partition_keys = [*within, _RANGE_COL]
    group_window = Window.partitionBy(*within)
    preceding_partitions = group_window.orderBy(_RANGE_COL).rowsBetween(
        Window.unboundedPreceding, -1
    )
    running_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(_POSITION_COL)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    sums = [total(value).alias(name) for name, value in measures.items()]
    partition_totals = partitioned.groupBy(*partition_keys).agg(*sums)
    partition_offsets = partition_totals.select(
        *partition_keys,
        *[
            F.sum(name).over(preceding_partitions).alias(f"{name}_carried")
            for name in measures
        ],
        *[F.sum(name).over(group_window).alias(f"{name}_in_all") for name in measures],
    )
    running_cols = {
        f"{name}_so_far": F.zeroifnull(F.sum(value).over(running_window))
        + F.zeroifnull(f"{name}_carried")
        for name, value in measures.items()
    }
    temp_cols = [_RANGE_COL, _POSITION_COL, *[f"{name}_carried" for name in measures]]
    return (
        partitioned.join(partition_offsets, partition_keys)
        .withColumns(running_cols)
        .drop(*temp_cols)
    )


def histogram_median(value_col: str, count_col: str) -> Column:
    """Build an aggregate for the exact median of ``value_col``, null if the total count is zero.

    The input must be a histogram with :func:`with_running_totals` applied to ``count_col``.
    """
    midpoint_offset = 2 * F.col(f"{count_col}_so_far") - F.col(f"{count_col}_in_all")
    lower = F.min(F.when(midpoint_offset >= 0, F.col(value_col)))
    upper = F.min(F.when(midpoint_offset > 0, F.col(value_col)))
    return lower / 2 + upper / 2
