"""The four dashboard views. Input rows are not deduplicated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.functions.money import to_cents, to_dollars
from clickledger.functions.rates import cvr, margin_rate, roas, zero_discount_baseline
from clickledger.operators.spend import spend_measures
from clickledger.operators.totals import (
    union_and_sum,
    campaign_totals,
    daily_totals,
    order_measures,
    session_counts,
    session_measures,
)

RETURNS = ("gross_margin", "revenue")


def dashboard_views(
    campaigns: DataFrame, sessions: DataFrame, orders: DataFrame
) -> dict[str, DataFrame]:
    """Return all four views, keyed by published name."""
    return {
        "channel_daily": channel_daily(sessions, orders, campaigns),
        "discount_elasticity": discount_elasticity(sessions),
        "campaign_roas": campaign_roas(campaigns, sessions, orders),
        "product_discount_summary": product_discount_summary(orders),
    }


def sales_metrics() -> list[str | Column]:
    """Return the session, conversion, order and revenue columns to select from aggregates."""
    return ["sessions", "conversions", cvr(), "orders", to_dollars("revenue")]


def channel_daily(
    sessions: DataFrame,
    orders: DataFrame,
    campaigns: DataFrame,
    spend_model: str = "budget",
) -> DataFrame:
    """Compute traffic, revenue, spend and ROAS for each day and channel with activity."""
    totals = daily_totals(
        sessions, orders, spend_measures(sessions, campaigns, spend_model)
    )
    return totals.select(
        "report_date", "channel", *sales_metrics(), to_dollars("spend"), roas()
    )


def discount_elasticity(sessions: DataFrame) -> DataFrame:
    """Compute each discount's conversion rate lift over its channel's zero-discount baseline.

    The implied elasticity is the lift per unit of price change, so it is negative when the
    discount improves conversion. It is ``e`` where rates follow ``base_cvr * (1 - e * discount)``.
    """
    return (
        session_counts(sessions, "channel", "discount_pct")
        .withColumn("cvr", cvr())
        .withColumn("base_cvr", zero_discount_baseline("cvr"))
        .withColumn("cvr_lift", F.try_divide("cvr", "base_cvr") - 1)
        .withColumn(
            "implied_elasticity", F.try_divide(0 - F.col("cvr_lift"), "discount_pct")
        )
    )


def campaign_roas(
    campaigns: DataFrame,
    sessions: DataFrame,
    orders: DataFrame,
    roi_on: str = "gross_margin",
) -> DataFrame:
    """Compute ROAS and ROI on each campaign's budget. ``roi_on`` must be one of ``RETURNS``."""
    if roi_on not in RETURNS:
        raise ValueError(f"roi_on must be one of {RETURNS}, not {roi_on!r}")
    totals = campaign_totals(
        campaigns.withColumn("spend_cents", to_cents("budget_usd")),
        session_measures(sessions, "campaign_id"),
        order_measures(orders, "campaign_id"),
    )
    return totals.select(
        "campaign_id",
        "channel",
        "campaign_name",
        "discount_pct",
        "sessions",
        "orders",
        to_dollars("revenue"),
        to_dollars("gross_margin"),
        F.col("budget_usd").alias("spend_usd"),
        roas(),
        F.try_divide(
            F.col(f"{roi_on}_cents") - F.col("spend_cents"), "spend_cents"
        ).alias("roi"),
        F.try_divide("budget_usd", "orders").alias("cost_per_order"),
    )


def product_metrics() -> list[str | Column]:
    """Return the order, unit, revenue and margin columns to select from aggregates."""
    return [
        "orders",
        "units",
        to_dollars("revenue"),
        to_dollars("gross_margin"),
        margin_rate(),
    ]


def product_discount_summary(orders: DataFrame) -> DataFrame:
    """Aggregate revenue, margin and discount amount by product and discount tier."""
    group_cols = ["product", "discount_pct"]
    discount_cents = (to_cents("base_price_usd") - to_cents("final_price_usd")) * F.col(
        "quantity"
    )
    totals = union_and_sum(
        [
            order_measures(
                orders, *group_cols, discount_cents.alias("discount_given_cents")
            )
        ],
        group_cols,
    )
    return totals.select(*group_cols, *product_metrics(), to_dollars("discount_given"))
