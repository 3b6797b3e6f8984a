"""Discount effectiveness and cost reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickledger.functions.money import (
    to_cents,
    divide_half_away,
    to_dollars,
    total,
    to_wide_decimal,
)
from clickledger.functions.rates import cvr, planned_cvr, zero_discount_baseline
from clickledger.functions.stats import (
    Z_95,
    exceeds_threshold,
    rate_z_score,
    two_sided_p_value,
)
from clickledger.operators.calendar import (
    date_array,
    truncate_to_month,
    collect_date_range,
)
from clickledger.operators.totals import (
    union_and_sum,
    order_measures,
    session_counts,
    session_measures,
)
from clickledger.policy import DISCOUNT_TIERS
from clickledger.scratch import materialize


def discount_counts_with_baseline(sessions: DataFrame) -> DataFrame:
    """Return counts per channel and positive discount, with the channel's undiscounted baseline."""
    baseline = {
        f"base_{m}": F.zeroifnull(zero_discount_baseline(m))
        for m in ("sessions", "conversions")
    }
    tiers = session_counts(sessions, "channel", "discount_pct")
    return tiers.withColumns(baseline).filter(F.col("discount_pct") > 0)


def discount_lift_significance(sessions: DataFrame) -> DataFrame:
    """Run a two-proportion z-test of each discount tier against no discount in the same channel."""
    tier_size = F.col("sessions")
    base_size = F.nullifzero("base_sessions")
    pooled_cvr = (F.col("conversions") + F.col("base_conversions")) / (
        tier_size + base_size
    )
    cvr_diff = cvr() - F.col("base_conversions") / base_size
    return (
        discount_counts_with_baseline(sessions)
        .withColumn(
            "z_score", rate_z_score(cvr_diff, pooled_cvr, 1 / tier_size + 1 / base_size)
        )
        .withColumn("p_value", two_sided_p_value(F.col("z_score")))
        .withColumn("significant", exceeds_threshold(F.col("z_score"), Z_95))
    )


def discount_break_even(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Compare each tier's gross margin per session to no discount, excluding campaign budgets."""
    keys = ["channel", "discount_pct"]
    rank_window = Window.partitionBy("channel").orderBy(
        F.desc("each_cents"), "discount_pct"
    )
    return (
        union_and_sum(
            [session_measures(sessions, *keys), order_measures(orders, *keys)], keys
        )
        .filter(F.col("sessions") > 0)
        .withColumn("each_cents", F.try_divide("gross_margin_cents", "sessions"))
        .withColumn("base_cents", zero_discount_baseline("each_cents"))
        .select(
            *keys,
            "sessions",
            to_dollars("gross_margin"),
            to_dollars("each").alias("margin_per_session"),
            to_dollars("base").alias("base_margin_per_session"),
            (F.col("each_cents") > F.col("base_cents")).alias("pays_off"),
            (F.row_number().over(rank_window) == 1).alias("is_best"),
        )
    )


def discount_what_if(
    sessions: DataFrame, orders: DataFrame, channels: DataFrame
) -> DataFrame:
    """Project planned conversions and revenue with each tier applied to all channel traffic."""
    list_value = (to_cents("base_price_usd") * F.col("quantity")).alias(
        "list_value_cents"
    )
    measures = [
        session_measures(sessions, "channel"),
        order_measures(orders, "channel", list_value),
    ]
    conversions = F.col("sessions") * planned_cvr()
    list_aov = F.try_divide(to_dollars("list_value"), "orders")
    return (
        channels.join(union_and_sum(measures, ["channel"]), "channel", "left")
        .fillna(0, "sessions")
        .withColumn("discount_pct", F.explode(F.lit(list(DISCOUNT_TIERS))))
        .select(
            "channel",
            "discount_pct",
            "sessions",
            planned_cvr().alias("projected_cvr"),
            conversions.alias("projected_conversions"),
            list_aov.alias("list_value_usd"),
            (conversions * list_aov * (1 - F.col("discount_pct"))).alias(
                "projected_revenue_usd"
            ),
        )
    )


def segment_adjusted_lift(sessions: DataFrame) -> DataFrame:
    """Compute discount conversion lift per channel, stratified by month, device and country."""
    discounted = F.col("discount_pct") > 0
    control = F.col("discount_pct") == 0
    strata = sessions.groupBy(
        "channel", truncate_to_month("session_date"), "device", "country"
    ).agg(
        F.count_if(discounted).alias("sessions"),
        F.count_if(discounted & F.col("converted")).alias("conversions"),
        F.try_divide(
            F.count_if(control & F.col("converted")), F.count_if(control)
        ).alias("usual"),
    )
    has_control = F.col("usual").isNotNull()
    conversions = F.sum(F.when(has_control, F.col("conversions")))
    expected = F.sum(F.col("sessions") * F.col("usual"))
    return (
        strata.filter(F.col("sessions") > 0)
        .groupBy("channel")
        .agg(
            F.count_if(has_control).alias("strata"),
            F.sum(F.when(has_control, F.col("sessions"))).alias("discounted_sessions"),
            conversions.alias("discounted_conversions"),
            expected.alias("expected_conversions"),
            F.try_divide(conversions, expected).alias("lift_ratio"),
            total(F.when(~has_control, F.col("sessions"))).alias("unmatched_sessions"),
        )
        .filter(F.col("strata") > 0)
    )


def revenue_bridge(orders: DataFrame) -> DataFrame:
    """Split each product's monthly revenue change into a volume effect and a price effect.

    The volume effect values the change in units at last month's price; the rest is due to price.
    """
    keys = ["product", "month_start"]
    sales = materialize(
        union_and_sum(
            [order_measures(orders, "product", truncate_to_month("order_date"))], keys
        )
    )
    months = [day for day in collect_date_range(sales, "month_start") if day.day == 1]
    month_spine = (
        sales.select("product")
        .distinct()
        .withColumn("month_start", F.explode(date_array(months)))
    )

    month_window = Window.partitionBy("product").orderBy("month_start")
    prior_units = F.col("prior_units")
    prior_revenue = F.col("prior_revenue_cents")
    revenue_delta = F.col("revenue_cents") - prior_revenue
    volume_effect = divide_half_away(
        to_wide_decimal(F.col("units") - prior_units) * prior_revenue, prior_units
    )
    return (
        union_and_sum([sales, month_spine], keys)
        .withColumns(
            {
                f"prior_{m}": F.lag(m).over(month_window)
                for m in ("units", "revenue_cents")
            }
        )
        .filter(prior_units.isNotNull())
        .withColumn(
            "volume_effect_cents",
            F.when(prior_units == 0, revenue_delta).otherwise(volume_effect),
        )
        .withColumn("price_effect_cents", revenue_delta - F.col("volume_effect_cents"))
        .select(
            *keys,
            "units",
            to_dollars("revenue"),
            "prior_units",
            to_dollars("prior_revenue"),
            to_dollars("volume_effect"),
            to_dollars("price_effect"),
        )
    )
