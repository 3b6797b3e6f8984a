"""Scratch storage that is shared by all executors and survives executor loss."""

import functools
import tempfile
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from clickledger.session import is_local

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


@functools.cache
def _get_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(
        prefix="clickledger-", ignore_cleanup_errors=True
    )


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder for this process.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return Path(_get_temp_dir().name).as_uri()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the scratch directory.

    Later actions see the same rows, even if executors are lost or the source is overwritten.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_scratch_dir(df.sparkSession))
    return df.checkpoint()


def stage_as_parquet(df: DataFrame, prefix: str, *partition_by: str) -> DataFrame:
    """Like ``materialize``, but write Parquet so that readers benefit from column pruning."""
    spark = df.sparkSession
    staging_path = new_scratch_path(spark, prefix)
    df.write.option("compression", "zstd").partitionBy(*partition_by).parquet(
        staging_path
    )
    return spark.read.schema(df.schema).parquet(staging_path)
