"""Helpers for creating and configuring Spark sessions and running actions concurrently."""

import math
import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import Any
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Approximate number of rows that one task can sort or aggregate in memory.
TASK_ROWS = 1_000_000

_PARTITION_COUNT_KEYS = (
    "spark.sql.files.minPartitionNum",
    "spark.sql.shuffle.partitions",
)

# Per session and config key, a stack of values saved by active ``overriding`` blocks, oldest first.
_saved_conf: WeakKeyDictionary[SparkSession, dict[str, list[str | None]]] = (
    WeakKeyDictionary()
)
_saved_conf_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit ``master`` to use the one passed to ``spark-submit``.

    By default, a local session uses one shuffle partition per core instead of Spark's 200. It also
    limits partition coalescing for small tables, since a single task would be slow to write their
    many daily files.
    """
    builder = SparkSession.builder.appName("clickledger")
    builder = builder.config(map={**DEFAULT_SPARK_CONF, **(settings or {})})
    spark = (builder.master(master) if master else builder).getOrCreate()
    local_defaults = {
        "spark.sql.shuffle.partitions": spark.sparkContext.defaultParallelism,
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    }
    for key, value in local_defaults.items():
        if is_local(spark) and spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override Spark SQL settings for the duration of a ``with`` block.

    Threads may override the same setting concurrently. The original value is restored when the
    last block exits.
    """
    with _saved_conf_lock:
        saved_values = _saved_conf.setdefault(spark, {})
        for key, value in settings.items():
            saved_values.setdefault(key, []).append(spark.conf.get(key, None))
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _saved_conf_lock:
            for key in settings:
                previous = saved_values[key].pop()
                if previous is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, previous)


def scale_partitions_for_rows(
    spark: SparkSession, row_count: int
) -> AbstractContextManager[None]:
    """Within a ``with`` block, use at least one scan and shuffle partition per ``TASK_ROWS`` rows.

    By default, Spark splits files by compressed size and uses a fixed number of shuffle
    partitions, so rows per task grow with the table until sorts spill to disk.
    """
    min_partitions = math.ceil(row_count / TASK_ROWS)
    cores = spark.sparkContext.defaultParallelism
    keys_to_increase = [
        key
        for key in _PARTITION_COUNT_KEYS
        if int(spark.conf.get(key) or cores) < min_partitions
    ]
    return overriding(spark, dict.fromkeys(keys_to_increase, str(min_partitions)))


def halve_shuffle_partition_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Within a ``with`` block, double the shuffle partition count to halve the rows per task.

    The advisory partition size is also halved; otherwise AQE would coalesce the partitions again.
    """
    count_key = "spark.sql.shuffle.partitions"
    size_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    num_partitions = int(spark.conf.get(count_key))
    partition_bytes = parse_bytes(spark.conf.get(size_key))
    return overriding(
        spark,
        {
            count_key: str(2 * num_partitions),
            size_key: str(math.ceil(partition_bytes / 2)),
        },
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently to improve cluster utilization.

    Results are returned in argument order. If an action fails, the others finish before its
    exception is raised.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
