"""Conversion and profitability metrics. A ratio is null when its denominator is 0."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from clickledger.policy import CVR_CEILING, CVR_FLOOR, PAID_CHANNELS


def is_paid() -> Column:
    """Return whether the row's channel is a paid channel, using an exact string match."""
    return F.col("channel").isin(*PAID_CHANNELS)


def cvr() -> Column:
    """Compute the conversion rate: conversions per session."""
    return F.try_divide("conversions", "sessions").alias("cvr")


def roas() -> Column:
    """Compute return on ad spend: revenue per dollar spent."""
    return F.try_divide("revenue_cents", "spend_cents").alias("roas")


def margin_rate() -> Column:
    """Compute gross margin as a fraction of revenue."""
    return F.try_divide("gross_margin_cents", "revenue_cents").alias("margin_rate")


def zero_discount_baseline(metric: str) -> Column:
    """Return the channel's metric at zero discount. Expects one row per channel and discount."""
    baseline = F.when(F.col("discount_pct") == 0, F.col(metric))
    return F.max(baseline).over(Window.partitionBy("channel"))


def clamp(value: Column, lower: Column | float, upper: Column | float) -> Column:
    """Clamp a value to ``[lower, upper]``, preserving nulls."""
    return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)


def planned_lift() -> Column:
    """Return the expected conversion lift factor for the row's discount; null without a plan."""
    return 1 - F.col("elasticity") * F.greatest("discount_pct", F.lit(0.0))


def planned_cvr() -> Column:
    """Return the channel's planned conversion rate at the row's discount; null without a plan."""
    return clamp(F.col("base_cvr") * planned_lift(), CVR_FLOOR, CVR_CEILING)
