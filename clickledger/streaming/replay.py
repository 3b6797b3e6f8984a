"""Replay historical data through a streaming job to test it before deployment."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickledger.operators.calendar import date_literal, collect_distinct_dates
from clickledger.session import run_concurrently, scale_partitions_for_rows
from clickledger.sources import storage
from clickledger.sources.tables import Table
from clickledger.sources.warehouse import Warehouse
from clickledger.streaming.batches import StreamConfig

NUM_BATCHES = 3


def batch_by_run(df: DataFrame, run_date_col: str) -> Column:
    """Return a batch index that splits whole runs roughly evenly across batches, in date order."""
    run_dates = collect_distinct_dates(df, run_date_col)
    cutoffs = [
        run_dates[len(run_dates) * i // NUM_BATCHES]
        for i in range(1, NUM_BATCHES)
        if run_dates
    ]
    return sum(
        (
            (F.col(run_date_col) >= date_literal(cutoff)).cast("int")
            for cutoff in cutoffs
        ),
        F.lit(0),
    )


def batch_by_file() -> Column:
    """Return a batch index that assigns whole export files to batches by hash."""
    return F.pmod(F.xxhash64("dataset", "file_name"), F.lit(NUM_BATCHES))


def replay(
    start_query: Callable[[StreamConfig], StreamingQuery],
    sources: Mapping[Table, DataFrame],
    batch_expr: Column,
) -> StreamConfig:
    """Replay ``sources`` in ``NUM_BATCHES`` batches, running the query to completion after each.

    ``batch_expr`` gives each row's zero-based batch index. All batches are staged in a single
    write per table. The stream reads and writes scratch directories only.
    """
    spark = next(iter(sources.values())).sparkSession
    staging = Warehouse.scratch(spark, "deliveries")
    landing = Warehouse.scratch(spark, "landing")
    stream = StreamConfig(landing, Warehouse.scratch(spark, "stream"))

    def stage_batches(table: Table) -> None:
        batched_df = sources[table].withColumn("delivery", batch_expr)
        with scale_partitions_for_rows(spark, batched_df.count()):
            batched_df.write.partitionBy("delivery").parquet(
                staging.path(table), compression="zstd"
            )
        storage.make_dirs(spark, landing.path(table))

    run_concurrently(spark, *[partial(stage_batches, table) for table in sources])
    for batch_index in range(NUM_BATCHES):
        for table in sources:
            staged_path = f"{staging.path(table)}/delivery={batch_index}"
            if storage.exists(spark, staged_path):
                storage.move(
                    spark, staged_path, f"{landing.path(table)}/delivery={batch_index}"
                )
        start_query(stream).awaitTermination()
    return stream
