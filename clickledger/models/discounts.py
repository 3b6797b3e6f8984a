"""Discount optimization based on the fitted discount response."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickledger.functions.money import to_cents, to_dollars
from clickledger.functions.rates import (
    clamp,
    is_paid,
    margin_rate,
    zero_discount_baseline,
)
from clickledger.models.elasticity import elasticity_regression
from clickledger.operators.totals import union_and_sum, order_measures, session_counts
from clickledger.policy import DISCOUNT_TIERS


def best_discount(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Estimate the margin per session at each tier and flag each paid channel's best tier.

    Observed margins per tier are noisy, so the conversion rate comes from the channel's linear
    fit, and the order list value and margin rate come from all of its orders. Cost of goods is a
    share of revenue, as in order pricing. Ties go to the lower discount.
    """
    list_value = (to_cents("base_price_usd") * F.col("quantity")).alias(
        "list_value_cents"
    )
    list_price_margin = to_dollars("list_value") / F.col("orders") * margin_rate()
    sales = union_and_sum([order_measures(orders, "channel", list_value)], ["channel"])
    margins = sales.filter("revenue_cents > 0").select(
        "channel", list_price_margin.alias("full_margin")
    )

    discount = F.col("discount_pct")
    margin = F.col("margin_per_session")
    fitted_cvr = clamp(F.col("base_cvr") + F.col("slope") * discount, 0.0, 1.0)
    rank_window = Window.partitionBy("channel").orderBy(
        F.round(margin, 9).desc(), discount
    )
    return (
        elasticity_regression(sessions.filter(is_paid()))
        .join(margins, "channel")
        .withColumn("discount_pct", F.explode(F.lit(list(DISCOUNT_TIERS))))
        .withColumn(
            "margin_per_session", fitted_cvr * F.col("full_margin") * (1 - discount)
        )
        .select(
            "channel",
            discount,
            fitted_cvr.alias("fitted_cvr"),
            margin,
            (margin - zero_discount_baseline("margin_per_session")).alias(
                "gain_per_session"
            ),
            (F.row_number().over(rank_window) == 1).alias("is_best"),
        )
    )


def product_elasticity(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Estimate the discount elasticity of each product's unit sales, controlling for channel.

    Undiscounted sessions give the baseline units per session for each product and channel.
    Applying that rate to the discounted sessions gives ``expected_units``. The elasticity is the
    ``e`` for which ``expected * (1 - e * discount)`` sums to the units actually sold at a discount.
    Only channels with both discounted and undiscounted sessions are used.
    """
    discount = F.col("discount_pct")
    count = F.col("sessions")
    units = F.col("quantity")
    traffic = (
        session_counts(sessions, "channel", "discount_pct")
        .groupBy("channel")
        .agg(
            F.sum(F.when(discount == 0, count)).alias("plain_sessions"),
            F.sum(F.when(discount > 0, count)).alias("discounted_sessions"),
            F.sum(F.when(discount > 0, count * discount)).alias("exposure"),
        )
        .dropna()
    )
    sales = orders.groupBy("product", "channel").agg(
        F.sum(F.when(discount == 0, units).otherwise(0)).alias("plain_units"),
        F.sum(F.when(discount > 0, units).otherwise(0)).alias("discounted_units"),
    )
    base_rate = F.col("plain_units") / F.col("plain_sessions")
    actual = F.sum("discounted_units")
    expected = F.sum(base_rate * F.col("discounted_sessions"))
    exposure = F.sum(base_rate * F.col("exposure"))
    return (
        sales.join(traffic, "channel")
        .groupBy("product")
        .agg(
            F.sum("plain_units").alias("undiscounted_units"),
            actual.alias("discounted_units"),
            expected.alias("expected_units"),
            F.try_divide(expected - actual, exposure).alias("elasticity"),
        )
    )
