"""Reports that compare planning assumptions with observed visitor behaviour."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickledger import policy
from clickledger.functions.money import total
from clickledger.functions.rates import planned_cvr, planned_lift
from clickledger.operators.joins import join_lookup
from clickledger.operators.ordering import histogram_median, with_running_totals
from clickledger.operators.totals import union_and_sum, session_counts
from clickledger.reports.views import discount_elasticity

_PLANNED_SHARES = {
    "device": policy.DEVICE_SHARES,
    "country": policy.COUNTRY_SHARES,
    "quantity": policy.QUANTITY_SHARES,
}


def expected_cvr(sessions: DataFrame, channels: DataFrame) -> DataFrame:
    """Return distinct sessions with the planned conversion rate for their channel and discount."""
    columns = ["session_id", "channel", "discount_pct"]
    return join_lookup(
        sessions.select(*columns).distinct(), channels, ["channel"]
    ).select(
        *columns, planned_lift().alias("lift"), planned_cvr().alias("expected_cvr")
    )


def cvr_gap(sessions: DataFrame, channels: DataFrame) -> DataFrame:
    """Compare observed and planned conversions for each planned channel and discount tier."""
    tiers = session_counts(sessions, "channel", "discount_pct")
    expected = F.col("sessions") * planned_cvr()
    return tiers.join(channels, "channel").select(
        *tiers.columns,
        planned_cvr().alias("expected_cvr"),
        expected.alias("expected_conversions"),
        (F.col("conversions") / expected).alias("observed_to_expected"),
    )


def mix_drift(sessions: DataFrame, orders: DataFrame, channels: DataFrame) -> DataFrame:
    """Compare observed and planned shares by channel, device, country and order quantity."""
    planned_channels = channels.select(
        F.lit("channel").alias("dimension"),
        F.col("channel").alias("member"),
        "planned_share",
    )
    measures = [
        _count_by_dimension(sessions, "channel", "device", "country"),
        _count_by_dimension(orders, "quantity"),
        planned_channels,
        sessions.sparkSession.range(1, numPartitions=1).select(
            _explode_planned_shares()
        ),
    ]
    dimension_total = F.sum("observed").over(Window.partitionBy("dimension"))
    share = F.try_divide("observed", dimension_total).alias("observed_share")
    return (
        union_and_sum(measures, ["dimension", "member"])
        .select("dimension", "member", "observed", share, "planned_share")
        .withColumn("share_ratio", F.try_divide("observed_share", "planned_share"))
    )


def _count_by_dimension(df: DataFrame, *dimensions: str) -> DataFrame:
    counts = df.groupBy(*dimensions).agg(F.count("*").alias("observed"))
    members = [F.col(name).cast("string").alias(name) for name in dimensions]
    return counts.unpivot("observed", members, "dimension", "member").dropna()


def _explode_planned_shares() -> Column:
    members = ", ".join(
        f"('{dimension}', '{member}', {share}d)"
        for dimension, shares in _PLANNED_SHARES.items()
        for member, share in shares.items()
    )
    return F.expr(f"inline(array({members})) as (dimension, member, planned_share)")


def engagement_profile(sessions: DataFrame, channels: DataFrame) -> DataFrame:
    """Compare median session duration and mean page views to plan, by channel and outcome.

    The exact median comes from a cumulative histogram of durations, so no single task has to hold
    all of a group's values.
    """
    keys = ["channel", "converted"]
    duration = F.col("session_duration_s")
    histogram = sessions.groupBy(*keys, duration).agg(
        F.count("*").alias("sessions"),
        F.count(duration).alias("timed"),
        F.count("pages_viewed").alias("paged"),
        F.sum(F.col("pages_viewed").cast("double")).alias("pages"),
    )
    cumulative = with_running_totals(
        histogram, [duration], {"timed": F.col("timed")}, within=keys
    )
    observed = cumulative.groupBy(*keys).agg(
        F.sum("sessions").alias("sessions"),
        histogram_median("session_duration_s", "timed").alias("median_duration_s"),
        F.try_divide(F.sum("pages"), F.sum("paged")).alias("mean_pages"),
    )
    return observed.join(channels, "channel", "left").select(
        *observed.columns,
        _planned_engagement(
            "base_duration_s",
            policy.DEFAULT_DURATION_S,
            policy.CONVERTED_DURATION_FACTOR,
        ).alias("planned_duration_s"),
        _planned_engagement(
            "base_pages", policy.DEFAULT_PAGES, policy.CONVERTED_PAGES_FACTOR
        ).alias("planned_pages"),
    )


def _planned_engagement(base_col: str, default: int, converted_factor: float) -> Column:
    factor = F.when(F.col("converted"), converted_factor).otherwise(1.0)
    return F.coalesce(base_col, F.lit(default)) * factor


def elasticity_recovery(sessions: DataFrame, channels: DataFrame) -> DataFrame:
    """Compute each planned channel's mean implied elasticity, weighted by discounted sessions."""
    weighted_mean = F.sum(F.col("implied_elasticity") * F.col("sessions")) / F.sum(
        "sessions"
    )
    tiers = discount_elasticity(sessions).filter(F.col("discount_pct") > 0)
    return (
        channels.select("channel", "elasticity")
        .join(tiers, "channel", "left")
        .groupBy("channel")
        .agg(
            F.count("discount_pct").alias("tiers"),
            total("sessions").alias("discounted_sessions"),
            weighted_mean.alias("observed_elasticity"),
            F.first("elasticity").alias("planned_elasticity"),
        )
    )
