"""Reports that join sessions to their orders. Duplicate rows are counted once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.functions.money import to_dollars
from clickledger.functions.rates import cvr
from clickledger.operators.joins import join_one_to_many, join_lookup
from clickledger.operators.ordering import first_per_key
from clickledger.operators.totals import (
    orders_per_session,
    session_measures,
    sum_columns,
)


def session_order_join(
    sessions: DataFrame, orders: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Left join sessions to their orders and campaign name.

    Each session yields one row per order, or a single row if it has no orders.
    """
    deduped_orders = orders.select(
        "session_id", "order_id", "product", "quantity", "revenue_usd"
    ).distinct()
    session_orders = join_one_to_many(sessions, deduped_orders, ["session_id"])
    campaign_names = campaigns.select("campaign_id", "campaign_name")
    return join_lookup(
        session_orders, campaign_names, ["campaign_id"], skewed_like=sessions
    ).select(
        "session_id",
        "order_id",
        "session_ts",
        "channel",
        "campaign_id",
        "campaign_name",
        "converted",
        "device",
        "product",
        "quantity",
        "revenue_usd",
    )


def segment_cube(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate metrics over a cube of channel, device and country.

    ``rolled_up`` is the grouping ID bitmask: 4 if channel is rolled up, 2 for device and 1 for
    country. The cube is built from totals at the finest grain, so sessions are counted only once.
    """
    dimensions = ["channel", "device", "country"]
    sum_exprs = sum_columns("sessions", "conversions", "revenue_cents")
    deduped_sessions = first_per_key(sessions, ["session_id"])
    sessions_with_revenue = deduped_sessions.join(
        orders_per_session(orders), "session_id", "left"
    )
    return (
        session_measures(sessions_with_revenue, *dimensions, "revenue_cents")
        .groupBy(*dimensions)
        .agg(*sum_exprs)
        .cube(*dimensions)
        .agg(F.grouping_id().cast("int").alias("rolled_up"), *sum_exprs)
        .select(
            "rolled_up",
            *dimensions,
            "sessions",
            "conversions",
            cvr(),
            to_dollars("revenue"),
            (to_dollars("revenue") / F.col("sessions")).alias("revenue_per_session"),
        )
    )
