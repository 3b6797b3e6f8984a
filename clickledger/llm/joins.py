"""Join helpers for corpora with skewed keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.llm.tables import identified
from clickledger.scratch import stage_as_parquet

BROADCAST_BYTES = 32 << 20
_ROW_BYTES = 48
_SALTS = 4096


def broadcast_if_small(
    staged_df: DataFrame, payload_bytes: Column | int = 0
) -> DataFrame:
    """Mark a staged DataFrame for broadcast if its estimated size is at most ``BROADCAST_BYTES``.

    ``payload_bytes`` is the size of a row's strings and arrays. Larger DataFrames are shuffled.
    """
    estimated_bytes = (
        staged_df.agg(F.sum(F.lit(_ROW_BYTES) + payload_bytes)).first()[0] or 0
    )
    return F.broadcast(staged_df) if estimated_bytes <= BROADCAST_BYTES else staged_df


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Left-join a possibly skewed ``df`` with ``lookup_df``, which must be unique on ``key``.

    Rows are salted by ``spread_by``, and each lookup row is replicated only to the salts that
    occur with its key. ``df`` is read twice, so it should be staged.
    """
    salted_df = df.withColumn("_salt", F.pmod(F.xxhash64(spread_by), F.lit(_SALTS)))
    salted_lookup_df = salted_df.select(key, "_salt").distinct().join(lookup_df, key)
    return salted_df.join(salted_lookup_df, [key, "_salt"], "left").drop("_salt")


def exclude_documents(documents: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``excluded_df``, keeping all columns."""
    ids = broadcast_if_small(stage_as_parquet(excluded_df.select("doc_id"), "unwanted"))
    return identified(documents).join(
        ids, documents["doc_id"] == ids["doc_id"], "left_anti"
    )
