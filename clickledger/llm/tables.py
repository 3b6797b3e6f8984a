"""Helpers for reading the corpus tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, base_path: str, name: str) -> DataFrame:
    """Read all columns of ``<base_path>/<name>.parquet``."""
    return spark.read.parquet(f"{base_path.rstrip('/')}/{name}.parquet")


def identified(documents: DataFrame) -> DataFrame:
    """Return the rows with a non-null ``doc_id``."""
    return documents.filter(F.col("doc_id").isNotNull())


def select_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping null ids and treating null text as empty."""
    return identified(documents).select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )
