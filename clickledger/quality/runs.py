"""Load summaries and ingestion lag for past daily runs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickledger.functions.money import to_dollars
from clickledger.operators.totals import (
    union_and_sum,
    order_measures,
    session_measures,
    union_by_name,
    sum_columns,
)
from clickledger.reports.views import sales_metrics


def daily_summary(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Return one row per run, flagged as ``torn`` if it wrote conversions but no orders."""
    measures = [
        session_measures(sessions, "loaded_on", "session_date"),
        order_measures(orders, "loaded_on"),
    ]
    return (
        union_by_name(measures)
        .groupBy("loaded_on")
        .agg(
            *sum_columns("sessions", "conversions", "orders", "revenue_cents"),
            F.min("session_date").alias("first_session_date"),
            F.max("session_date").alias("last_session_date"),
        )
        .select(
            "loaded_on", *sales_metrics(), "first_session_date", "last_session_date"
        )
        .withColumn("torn", (F.col("conversions") > 0) & (F.col("orders") == 0))
    )


def late_arrival_profile(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate sessions and revenue by ingestion lag in days, with cumulative shares."""

    def lag_days(date_column: str) -> Column:
        return F.datediff("loaded_on", date_column).alias("lag_days")

    def cumulative_share(measure: str) -> Column:
        running_total = F.sum(measure).over(Window.orderBy("lag_days"))
        return F.try_divide(running_total, F.sum(measure).over(Window.partitionBy()))

    measures = [
        session_measures(sessions, lag_days("session_date")),
        order_measures(orders, lag_days("order_date")),
    ]
    return union_and_sum(measures, ["lag_days"]).select(
        "lag_days",
        "sessions",
        "orders",
        to_dollars("revenue"),
        cumulative_share("sessions").alias("session_share_by_then"),
        cumulative_share("revenue_cents").alias("revenue_share_by_then"),
    )
