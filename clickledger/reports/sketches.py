"""Approximate reports. Each makes a single pass and shuffles only fixed-size sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.operators.calendar import truncate_to_month
from clickledger.sources.tables import Table

# A quantile's relative rank error is at most 1/QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
QUANTILES = {"p50_s": 0.5, "p90_s": 0.9, "p99_s": 0.99}

# HyperLogLog with 2^14 registers has a standard error of 0.8%.
REGISTER_BITS = 14

# With this many counters, the frequent-items sketch error is under 0.2% of the row count. The
# threshold is halfway between 1% (must be reported) and 0.5% (lowest share that may be reported).
TRACKED_CAMPAIGNS = 1500
HEAVY_HITTER_THRESHOLD = 0.0075

DAILY_SKETCHES = Table(
    "daily_sketches",
    """session_date date not null, channel string not null, row_count bigint not null,
    sessions binary, campaigns binary""",
)


def engagement_quantiles(sessions: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 session duration per channel, device and conversion outcome."""
    group_keys = ["channel", "device", "converted"]
    estimates = F.percentile_approx(
        "session_duration_s", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        sessions.filter(F.col("session_duration_s").isNotNull())
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("sessions"),
            *[estimates[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )


def daily_sketches(sessions: DataFrame) -> DataFrame:
    """Build mergeable HyperLogLog sketches of session and campaign IDs per date and channel."""

    def build_sketch(name: str) -> Column:
        # Hash the values first because the sketch ignores empty strings.
        return F.hll_sketch_agg(
            F.when(F.isnotnull(name), F.xxhash64(name)), REGISTER_BITS
        )

    return sessions.groupBy("session_date", "channel").agg(
        F.count("*").alias("row_count"),
        build_sketch("session_id").alias("sessions"),
        build_sketch("campaign_id").alias("campaigns"),
    )


def distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct sessions and campaigns per channel and month.

    Rows with a null `month_start` hold the channel's totals across all months.
    """

    def estimate_distinct(name: str) -> Column:
        # An incrementally built sketch uses an estimator that depends on insertion order. Union
        # the sketch with itself to switch to the order-independent estimator.
        merged = F.hll_union_agg(name)
        return F.hll_sketch_estimate(F.hll_union(merged, merged)).alias(
            f"distinct_{name}"
        )

    return (
        sketches.withColumn("month_start", truncate_to_month("session_date"))
        .groupingSets(
            [["channel", "month_start"], ["channel"]], "channel", "month_start"
        )
        .agg(
            F.sum("row_count").alias("row_count"),
            estimate_distinct("sessions"),
            estimate_distinct("campaigns"),
        )
    )


def heavy_campaigns(sessions: DataFrame) -> DataFrame:
    """Return campaigns with approximately 1% or more of their channel's attributed sessions."""
    max_items = F.lit(TRACKED_CAMPAIGNS)
    return (
        sessions.filter(F.col("campaign_id").isNotNull())
        .groupBy("channel")
        .agg(
            F.call_function(
                "approx_top_k", F.col("campaign_id"), max_items, max_items
            ).alias("top"),
            F.count("*").alias("channel_sessions"),
        )
        .select(
            "channel",
            F.inline("top").alias("campaign_id", "estimated_sessions"),
            "channel_sessions",
        )
        .filter(
            F.col("estimated_sessions")
            >= HEAVY_HITTER_THRESHOLD * F.col("channel_sessions")
        )
    )
