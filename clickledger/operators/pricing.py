"""Build priced orders from converted sessions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.functions.money import deduct_rate, multiply_by_quantity
from clickledger.operators.joins import join_lookup


def price_baskets(sessions: DataFrame, products: DataFrame) -> DataFrame:
    """Price each converted session's basket with its discount, or set a rejection ``reason``.

    Unit price, revenue and margin are each rounded half up to whole cents before the next value
    is derived. The margin is null when the basket has no COGS rate.
    """
    baskets = sessions.filter("converted").withColumns(
        {"product": F.col("basket.product"), "quantity": F.col("basket.quantity")}
    )
    reason = (
        F.when(F.col("basket").isNull(), "no_basket")
        .when(F.col("base_price_usd").isNull(), "unknown_product")
        .when(F.zeroifnull("quantity") <= 0, "bad_quantity")
    )
    unit_price = deduct_rate(F.col("base_price_usd"), F.col("discount_pct"))
    revenue = multiply_by_quantity(unit_price, F.col("quantity"))
    margin = deduct_rate(revenue, F.col("basket.cogs_rate"))
    catalogue = products.select("product", "category", "base_price_usd")
    return join_lookup(baskets, catalogue, ["product"]).withColumns(
        {
            "reason": reason,
            "order_date": F.col("session_date"),
            "final_price_usd": unit_price.cast("double"),
            "revenue_usd": revenue.cast("double"),
            "gross_margin_usd": margin.cast("double"),
        }
    )


def filter_priced(baskets: DataFrame) -> DataFrame:
    """Return the successfully priced conversions, which become orders."""
    return baskets.filter("reason is null").drop("reason")


def filter_unpriced(baskets: DataFrame) -> DataFrame:
    """Return the conversions that could not be priced."""
    return baskets.filter("reason is not null")
