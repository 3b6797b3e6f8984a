"""Column expressions that format values for display."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickledger.functions.money import divide_half_even
from clickledger.policy import SLOGAN_LENGTH


def campaign_name(channel: Column, slogan: Column) -> Column:
    """Build a name such as ``Paid Search – Quiet renewals``; null if the slogan is null."""
    title = F.initcap(F.translate(channel, "_", " "))
    return F.concat(title, F.lit(" – "), F.substring(slogan, 1, SLOGAN_LENGTH))


def format_percent(numerator: Column, denominator: Column) -> Column:
    """Format a ratio of counts as a percentage, such as ``5.50%``; null if the denominator is 0."""
    basis_points = divide_half_even(numerator * 10_000, F.nullif(denominator, F.lit(0)))
    return F.concat(
        (basis_points / 100).cast("decimal(20,2)").cast("string"), F.lit("%")
    )


def format_dollars(cents: Column) -> Column:
    """Format cents as whole dollars, such as ``$1,234,568``."""
    return F.concat(F.lit("$"), F.format_number(divide_half_even(cents, F.lit(100)), 0))
