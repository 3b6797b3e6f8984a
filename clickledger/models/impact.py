"""Causal impact of campaigns on conversions."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from clickledger.functions.rates import is_paid
from clickledger.functions.stats import Z_95
from clickledger.operators.calendar import (
    date_array,
    has_valid_window,
    is_live_on,
    collect_date_range,
)
from clickledger.operators.totals import session_counts, sum_columns
from clickledger.policy import PAID_CHANNELS
from clickledger.scratch import materialize


def campaign_causal_impact(
    campaigns: DataFrame, sessions: DataFrame, days_before: int = 28
) -> DataFrame:
    """Estimate each paid campaign's incremental conversions using difference-in-differences.

    Unpaid traffic is unaffected by campaigns and provides the daily control conversion rate. The
    pre-period (``days_before`` days before the start) gives the ratio of the channel's undiscounted
    rate to the control rate. Their product is the counterfactual rate for the sessions attributed
    to the campaign while it was live.

    ``baseline`` is ``days_before``, falling back to ``all_days`` if the pre-period has no
    undiscounted conversions to compare. ``unmatched_sessions`` counts sessions on days without
    unpaid traffic, which use the overall unpaid rate as their control. If neither baseline is
    available, the estimates are null and ``reason`` is ``no_baseline``.

    The 95% confidence interval accounts for sampling error in all four counts. Additional sessions
    driven by a campaign are not counted as part of its effect.
    """
    paid_channel = F.when(is_paid(), F.col("channel")).alias("paid_channel")
    # At most four rows per date, so derived DataFrames are small enough to broadcast.
    daily = materialize(
        session_counts(
            sessions.filter("discount_pct = 0"), paid_channel, "session_date"
        )
    )
    date_window = Window.partitionBy("paid_channel").orderBy(
        F.unix_date("session_date")
    )
    pre_period_ratios = _compute_paid_rate_ratio(
        daily, date_window.rangeBetween(-days_before, -1), "days_before"
    )
    overall_ratios = _compute_paid_rate_ratio(
        daily, Window.partitionBy("paid_channel"), "all_days"
    )
    paid_campaigns = campaigns.filter(is_paid() & has_valid_window())
    exposure = _compute_exposure(
        paid_campaigns, sessions, daily.filter("paid_channel is null")
    )
    expected = F.col("expected_conversions")
    incremental = F.col("extra_conversions")
    stderr = F.sqrt(
        F.greatest(expected * (1 - F.try_divide(expected, "sessions")), F.lit(0))
        + F.col("advantage") ** 2 * F.col("general_variance")
        + expected**2 * F.col("relative_variance")
    )
    return (
        paid_campaigns.join(exposure, ["campaign_id", "channel"], "left")
        .fillna(0, exposure.columns[2:])
        .join(F.broadcast(pre_period_ratios), ["channel", "start_date"], "left")
        .join(
            F.broadcast(overall_ratios.drop("start_date").distinct()), "channel", "left"
        )
        .withColumn("chosen", F.coalesce("days_before", "all_days"))
        .select("*", "chosen.*")
        .withColumn(
            "expected_conversions", F.col("advantage") * F.col("at_general_rate")
        )
        .withColumn(
            "extra_conversions", F.col("conversions") - F.col("expected_conversions")
        )
        .select(
            "campaign_id",
            "channel",
            "discount_pct",
            "sessions",
            "conversions",
            "unmatched_sessions",
            "baseline",
            "expected_conversions",
            incremental,
            F.try_divide(incremental, "expected_conversions").alias("relative_lift"),
            (incremental - Z_95 * stderr).alias("ci_low"),
            (incremental + Z_95 * stderr).alias("ci_high"),
            ((F.abs(incremental) > Z_95 * stderr) & (stderr > 0)).alias("significant"),
            F.when(F.isnull("baseline"), "no_baseline").alias("reason"),
        )
    )


def _compute_exposure(
    campaigns: DataFrame, sessions: DataFrame, unpaid_daily: DataFrame
) -> DataFrame:
    """Aggregate each campaign's sessions while live, with expected conversions at the unpaid rate."""
    session_count, conversions = unpaid_daily.agg(
        *sum_columns("sessions", "conversions")
    ).first()
    control_rates = unpaid_daily.selectExpr(
        "session_date",
        "conversions / sessions as rate",
        "sessions as basis",
        "true as matched",
    )
    defaults = {
        "rate": conversions / max(session_count, 1),
        "basis": max(session_count, 1),
        "matched": False,
    }
    return (
        session_counts(sessions, "campaign_id", "channel", "session_date")
        .join(F.broadcast(control_rates), "session_date", "left")
        .fillna(defaults)
        .join(campaigns, ["campaign_id", "channel"])
        .filter(is_live_on(F.col("session_date")))
        .groupBy("campaign_id", "channel")
        .agg(
            *sum_columns("sessions", "conversions"),
            F.expr("sum(if(matched, 0, sessions)) as unmatched_sessions"),
            F.expr("sum(sessions * rate) as at_general_rate"),
            F.expr(
                "sum(pow(sessions, 2) * rate * (1 - rate) / basis) as general_variance"
            ),
        )
    )


def _compute_paid_rate_ratio(
    daily: DataFrame, window: WindowSpec, baseline_name: str
) -> DataFrame:
    """Compute the paid-to-unpaid conversion rate ratio over ``window`` per channel and start date."""
    window_totals = (
        daily.sparkSession.range(1, numPartitions=1)
        .select(F.explode(F.lit([*PAID_CHANNELS, None])).alias("paid_channel"))
        .withColumn(
            "session_date",
            F.explode(date_array(collect_date_range(daily, "session_date"))),
        )
        .unionByName(daily, allowMissingColumns=True)
        .groupBy("paid_channel", "session_date")
        .agg(
            *[
                F.sum(F.sum(m)).over(window).alias(m)
                for m in ("sessions", "conversions")
            ]
        )
        .filter("conversions > 0")
    )
    rate = F.col("conversions") / F.col("sessions")
    rel_variance = (1 - rate) / F.col("conversions")
    date_window = Window.partitionBy("session_date")
    unpaid_rate, unpaid_rel_variance = (
        F.max(F.when(F.isnull("paid_channel"), value)).over(date_window)
        for value in (rate, rel_variance)
    )
    baseline_stats = F.struct(
        F.lit(baseline_name).alias("baseline"),
        (rate / unpaid_rate).alias("advantage"),
        (rel_variance + unpaid_rel_variance).alias("relative_variance"),
    )
    return window_totals.select(
        F.col("paid_channel").alias("channel"),
        F.col("session_date").alias("start_date"),
        baseline_stats.alias(baseline_name),
    ).filter(f"{baseline_name}.advantage is not null")
