"""Null, domain and cross-table consistency checks for sessions, campaigns and orders."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger import policy
from clickledger.functions.money import to_decimal, deduct_rate, multiply_by_quantity
from clickledger.functions.rates import is_paid, margin_rate
from clickledger.operators.attribution import with_campaign_terms
from clickledger.operators.calendar import (
    merge_campaign_intervals,
    has_valid_window,
    is_live_on,
)
from clickledger.operators.joins import join_many_to_one
from clickledger.operators.ordering import first_per_key
from clickledger.operators.totals import order_measures, union_by_name
from clickledger.quality.keys import prefilter_order_sessions
from clickledger.sources.exports import DATASETS, Dataset, split_lines


def _count_violations(
    df: DataFrame, rules: Mapping[str, Column], weight: str = "1"
) -> DataFrame:
    """Count checked rows (rule is not null) and violations for each rule in a single pass."""
    evaluated = df.withColumns({f"keeps_{name}": rule for name, rule in rules.items()})
    count_exprs = ", ".join(
        f"""struct('{name}' as rule_name,
        zeroifnull(sum({weight}) filter (where keeps_{name} is not null)) as rows_checked,
        zeroifnull(sum({weight}) filter (where not keeps_{name})) as violations)"""
        for name in rules
    )
    return evaluated.selectExpr(f"array({count_exprs}) as counts").select(
        F.inline("counts")
    )


def required_nulls(lines: DataFrame) -> DataFrame:
    """Count nulls per required field, skipping export lines with the wrong field count."""

    def count_nulls(dataset: Dataset) -> DataFrame:
        complete = split_lines(lines, dataset).filter(
            f"field_count = {len(dataset.schema)}"
        )
        fields = zip(dataset.header, dataset.schema)
        rules = {
            header: F.isnotnull(field.name)
            for header, field in fields
            if not field.nullable
        }
        return _count_violations(complete, rules).select(
            F.lit(dataset.name).alias("dataset"), "*"
        )

    return union_by_name(map(count_nulls, DATASETS)).toDF(
        "dataset", "field_name", "lines_checked", "empty_values"
    )


def domain_violations(
    campaigns: DataFrame,
    sessions: DataFrame,
    orders: DataFrame,
    channels: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Count the stored values outside the allowed lists and ranges. Nulls are not checked.

    Sessions and orders are pre-aggregated by the checked columns before joining the lookup tables.
    """
    valid_channels = channels.select("channel", F.lit(True).alias("is_listed"))
    campaign_rules = {
        "campaign_channel": is_paid(),
        "campaign_discount": _is_valid_discount_tier(),
        "campaign_window": has_valid_window(),
    }
    return union_by_name(
        [
            _count_violations(campaigns, campaign_rules),
            _session_violations(sessions, valid_channels),
            _order_violations(orders, valid_channels, products),
        ]
    )


def _is_valid_discount_tier() -> Column:
    return F.col("discount_pct").isin(*policy.DISCOUNT_TIERS)


def _session_violations(sessions: DataFrame, valid_channels: DataFrame) -> DataFrame:
    counts = sessions.groupBy("channel", "discount_pct", "device", "country").count()
    rules = {
        "session_channel": F.isnotnull("is_listed"),
        "session_discount": _is_valid_discount_tier(),
        "session_device": F.col("device").isin(*policy.DEVICE_SHARES),
        "session_country": F.col("country").isin(*policy.COUNTRY_SHARES),
    }
    return _count_violations(
        counts.join(valid_channels, "channel", "left"), rules, weight="count"
    )


def _order_violations(
    orders: DataFrame, valid_channels: DataFrame, products: DataFrame
) -> DataFrame:
    product_lookup = products.select(
        "product", F.col("category").alias("listed_category")
    )
    has_price = (F.col("final_price_usd") > 0).alias("has_price")
    counts = (
        orders.groupBy(
            "channel", "product", "category", "discount_pct", "quantity", has_price
        )
        .count()
        .join(product_lookup, "product", "left")
    )
    rules = {
        "order_channel": F.isnotnull("is_listed"),
        "order_product": F.isnotnull("listed_category"),
        "order_category": F.col("category") == F.col("listed_category"),
        "order_discount": _is_valid_discount_tier(),
        "order_price": F.col("has_price"),
        "order_quantity": F.col("quantity").isin(*policy.QUANTITY_SHARES),
    }
    return _count_violations(
        counts.join(valid_channels, "channel", "left"), rules, weight="count"
    )


def order_reconcile(orders: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return distinct orders with inconsistent amounts or fields that differ from their session."""
    columns_by_flag = {
        "bad_channel": "channel",
        "bad_campaign": "campaign_id",
        "bad_discount": "discount_pct",
        "bad_date": "order_date",
    }
    session_lookup = (
        first_per_key(prefilter_order_sessions(sessions, orders), ["session_id"])
        .withColumnRenamed("session_date", "order_date")
        .select("session_id", F.struct(*columns_by_flag.values()).alias("visit"))
    )
    price = to_decimal(F.col("final_price_usd"))
    flags = {
        "bad_price": price
        != deduct_rate(F.col("base_price_usd"), F.col("discount_pct")),
        "bad_revenue": to_decimal(F.col("revenue_usd"))
        != multiply_by_quantity(price, F.col("quantity")),
        **{
            flag: F.isnotnull("visit") & ~F.equal_null(name, f"visit.{name}")
            for flag, name in columns_by_flag.items()
        },
    }
    return (
        join_many_to_one(orders, session_lookup, ["session_id"])
        .select(
            "order_id",
            "session_id",
            *[value.alias(flag) for flag, value in flags.items()],
        )
        .filter(" or ".join(flags))
        .distinct()
    )


def attribution_violations(sessions: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Return sessions with a misattributed campaign or discount, and the first rule each fails."""
    # Safe to broadcast: periods do not overlap, so each paid channel has at most one per day.
    periods = merge_campaign_intervals(campaigns.filter(is_paid())).withColumnRenamed(
        "channel", "covered"
    )
    session_date = F.col("session_date")
    discount = F.col("discount_pct")
    in_period = (F.col("channel") == F.col("covered")) & session_date.between(
        F.col("first_day"), F.col("last_day")
    )
    attributed_violation = (
        F.when(~is_paid(), "unpaid_with_campaign")
        .when(F.isnull("offered_on"), "unknown_campaign")
        .when(F.col("offered_on") != F.col("channel"), "wrong_channel")
        .when(~is_live_on(session_date), "outside_window")
        .when(F.col("offered_pct") != discount, "wrong_discount")
    )
    unattributed_violation = F.when(discount != 0, "discount_without_campaign").when(
        F.isnotnull("covered"), "missed_campaign"
    )
    violation = F.when(F.isnotnull("campaign_id"), attributed_violation).otherwise(
        unattributed_violation
    )
    return (
        with_campaign_terms(sessions, campaigns)
        .join(F.broadcast(periods), in_period, "left")
        .select("session_id", "channel", "campaign_id", violation.alias("problem"))
        .filter("problem is not null")
        .distinct()
    )


def margin_rate_bounds(orders: DataFrame) -> DataFrame:
    """Return the margin rate range and out-of-band order counts per product.

    The band check allows a rounding tolerance of half a cent.
    """
    low_pct, high_pct = policy.MARGIN_BAND_PCT
    margin = F.col("gross_margin_cents")
    revenue = F.col("revenue_cents")
    has_rate = margin.isNotNull() & (revenue > 0)
    rate = F.when(has_rate, margin_rate())
    return (
        order_measures(orders, "product")
        .groupBy("product")
        .agg(
            F.count("*").alias("orders"),
            F.count_if(has_rate).alias("measured"),
            F.min(rate).alias("min_rate"),
            F.max(rate).alias("max_rate"),
            F.count_if(has_rate & (100 * margin < low_pct * revenue - 50)).alias(
                "below_band"
            ),
            F.count_if(has_rate & (100 * margin > high_pct * revenue + 50)).alias(
                "above_band"
            ),
        )
    )
