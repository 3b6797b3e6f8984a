"""Aggregate session, order and spend measures together.

Fact tables are unioned and summed in a single aggregation instead of being joined. Partial
aggregation before the shuffle handles skewed keys, and there is no join fan-out.
"""

import functools
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.functions.money import to_cents, total


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )


def sum_columns(*measures: str) -> list[Column]:
    """Sum each measure, keeping its column name and defaulting to 0 if it has no non-null values."""
    return [total(name).alias(name) for name in measures]


def union_and_sum(dfs: Iterable[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Union the DataFrames, group by ``keys`` and sum all other columns."""
    unioned = union_by_name(dfs)
    return unioned.groupBy(*keys).agg(
        *sum_columns(*[name for name in unioned.columns if name not in keys])
    )


def session_measures(sessions: DataFrame, *keys: str | Column) -> DataFrame:
    """Select the additive measures ``sessions`` and ``conversions`` for each session."""
    return sessions.select(
        *keys,
        F.lit(1).alias("sessions"),
        F.col("converted").cast("int").alias("conversions"),
    )


def order_measures(orders: DataFrame, *keys: str | Column) -> DataFrame:
    """Select per-order measures: ``orders``, ``units``, and revenue and gross margin in cents."""
    return orders.select(
        *keys,
        F.lit(1).alias("orders"),
        F.col("quantity").alias("units"),
        to_cents("revenue_usd").alias("revenue_cents"),
        to_cents("gross_margin_usd").alias("gross_margin_cents"),
    )


def campaign_measures(campaigns: DataFrame, *keys: str | Column) -> DataFrame:
    """Select per-campaign measures: ``campaigns`` and the full budget as ``spend_cents``."""
    return campaigns.select(
        *keys, F.lit(1).alias("campaigns"), to_cents("budget_usd").alias("spend_cents")
    )


def session_counts(sessions: DataFrame, *keys: str | Column) -> DataFrame:
    """Count ``sessions`` and ``conversions`` per group."""
    return sessions.groupBy(*keys).agg(
        F.count("*").alias("sessions"), F.count_if("converted").alias("conversions")
    )


def daily_totals(
    sessions: DataFrame, orders: DataFrame, *extra_dfs: DataFrame
) -> DataFrame:
    """Sum session, order and any extra measures per ``report_date`` and channel."""
    measure_dfs = [
        session_measures(
            sessions, F.col("session_date").alias("report_date"), "channel"
        ),
        order_measures(orders, F.col("order_date").alias("report_date"), "channel"),
    ]
    return union_and_sum([*measure_dfs, *extra_dfs], ["report_date", "channel"])


def campaign_totals(campaigns: DataFrame, *measure_dfs: DataFrame) -> DataFrame:
    """Return every campaign with the totals of its attributed measures, defaulting to 0."""
    attributed_dfs = [df.filter(F.col("campaign_id").isNotNull()) for df in measure_dfs]
    totals = union_and_sum(attributed_dfs, ["campaign_id"])
    return campaigns.join(totals, "campaign_id", "left").fillna(0, totals.columns[1:])


def orders_per_session(orders: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute ``order_count`` and ``revenue_cents`` per session from deduplicated orders."""
    keys = ["session_id", *extra_keys]
    distinct_orders = orders.select(
        *keys, "order_id", to_cents("revenue_usd").alias("revenue_cents")
    ).distinct()
    return distinct_orders.groupBy(*keys).agg(
        F.count("*").alias("order_count"), *sum_columns("revenue_cents")
    )
