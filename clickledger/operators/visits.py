"""Validate raw visits before they are loaded as sessions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REQUIRED_COLUMNS = ("session_ts", "channel", "converted")


def rejection_reason() -> Column:
    """Return ``missing_<column>`` for the first null required column, or null for a valid visit."""
    return F.coalesce(
        *[F.when(F.col(name).isNull(), f"missing_{name}") for name in REQUIRED_COLUMNS]
    )


def get_valid_visits(raw_visits: DataFrame) -> DataFrame:
    """Return deduplicated visits with no nulls in ``REQUIRED_COLUMNS``, adding ``session_date``."""
    valid_visits = raw_visits.dropna(subset=list(REQUIRED_COLUMNS))
    return valid_visits.withColumn(
        "session_date", F.col("session_ts").cast("date")
    ).distinct()


def get_rejected_visits(raw_visits: DataFrame) -> DataFrame:
    """Return deduplicated invalid visits, with a ``reason`` naming the first missing value."""
    return (
        raw_visits.withColumn("reason", rejection_reason())
        .filter(F.col("reason").isNotNull())
        .distinct()
    )
