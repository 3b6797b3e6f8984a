"""Discount elasticity and uplift models for conversion rates."""

import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickledger.functions.rates import cvr, clamp, is_paid
from clickledger.operators.totals import session_counts
from clickledger.policy import DEVICE_SHARES, DISCOUNT_TIERS
from clickledger.reports.discounts import discount_counts_with_baseline

# Elasticity is relative to the base conversion rate, so it is meaningless below this threshold.
MIN_BASE_CVR = 1e-6

RESAMPLES = 20_000
MIN_BOOTSTRAP_CONVERSIONS = 30

# A tier's rate is expected to lie within about 5 percent of the linear fit, which gives the fit
# a prior weight equivalent to this many observed conversions in the tier.
LINE_WEIGHT_CONVERSIONS = 400


def _with_linear_fit(tiers: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add each group's least-squares fit of conversion on discount, using per-discount counts."""
    group_window = Window.partitionBy(*group_cols)

    def sum_over_group(value: Column) -> Column:
        return F.sum(value).over(group_window)

    sessions, conversions, discount = map(
        F.col, ("sessions", "conversions", "discount_pct")
    )
    centered_discount = discount - F.col("mean_discount")
    excess_conversions = conversions - sessions * F.col("mean_cvr")
    slope = sum_over_group(centered_discount * excess_conversions) / F.col("spread")
    return (
        tiers.select(
            "*",
            F.count("*").over(group_window).alias("discounts"),
            (sum_over_group(conversions) / sum_over_group(sessions)).alias("mean_cvr"),
            (sum_over_group(sessions * discount) / sum_over_group(sessions)).alias(
                "mean_discount"
            ),
        )
        .withColumn(
            "spread", sum_over_group(sessions * centered_discount * centered_discount)
        )
        .withColumn("slope", F.when(F.col("discounts") > 1, slope).otherwise(0.0))
        .withColumn(
            "base_cvr", F.col("mean_cvr") - F.col("slope") * F.col("mean_discount")
        )
    )


def _fitted_cvr() -> Column:
    return F.col("base_cvr") + F.col("slope") * F.col("discount_pct")


def elasticity_regression(sessions: DataFrame) -> DataFrame:
    """Fit ``rate = base_cvr * (1 - elasticity * discount)`` to each channel by least squares."""
    conversions = F.col("conversions")
    non_conversions = F.col("sessions") - F.col("conversions")
    squared_residuals = (
        conversions * (1 - _fitted_cvr()) ** 2 + non_conversions * _fitted_cvr() ** 2
    )
    base_cvr = F.col("base_cvr")
    elasticity = F.when(base_cvr > MIN_BASE_CVR, (0 - F.col("slope")) / base_cvr)
    return (
        _with_linear_fit(
            session_counts(sessions, "channel", "discount_pct"), ["channel"]
        )
        .where("discounts > 1")
        .groupBy("channel", "base_cvr", "slope", "spread")
        .agg(
            F.sum("sessions").alias("sessions"),
            F.sum(squared_residuals).alias("residuals"),
        )
        .where("sessions > 2")
        .select(
            "channel",
            "sessions",
            "base_cvr",
            "slope",
            elasticity.alias("elasticity"),
            F.expr("sqrt(residuals / (sessions - 2) / spread)").alias("slope_stderr"),
        )
    )


def elasticity_bootstrap(sessions: DataFrame) -> DataFrame:
    """Bootstrap a 95% confidence interval for the implied elasticity of each tier with enough data.

    Resampling n outcomes of which c converted gives a Binomial(n, c/n) count, so the resamples are
    drawn from the counts and the sessions are read only once.
    """
    cvr_ratio = cvr() / (F.col("base_conversions") / F.col("base_sessions"))
    tiers = (
        discount_counts_with_baseline(sessions)
        .where(F.least("conversions", "base_conversions") >= MIN_BOOTSTRAP_CONVERSIONS)
        .withColumn("implied_elasticity", (1 - cvr_ratio) / F.col("discount_pct"))
    )
    schema = f"{tiers.schema.toDDL()}, ci_low double, ci_high double"
    return tiers.mapInPandas(_with_intervals, schema).drop(
        "base_sessions", "base_conversions"
    )


def _with_intervals(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for tiers in batches:
        bounds = np.reshape(
            [_bootstrap_interval(tier) for tier in tiers.itertuples()], (-1, 2)
        )
        yield tiers.assign(ci_low=bounds[:, 0], ci_high=bounds[:, 1])


def _bootstrap_interval(tier) -> np.ndarray:
    """Compute the confidence interval, seeded per tier so reruns and task retries are deterministic."""
    rng = np.random.default_rng(
        zlib.crc32(f"{tier.channel}@{tier.discount_pct}".encode())
    )
    rate, base_rate = (
        rng.binomial(sessions, conversions / sessions, RESAMPLES) / sessions
        for sessions, conversions in [
            (tier.sessions, tier.conversions),
            (tier.base_sessions, tier.base_conversions),
        ]
    )
    return np.percentile((1 - rate / base_rate) / tier.discount_pct, [2.5, 97.5])


def discount_uplift(sessions: DataFrame) -> DataFrame:
    """Fit a monotonic conversion curve over the discount tiers for each paid channel and device.

    Each tier's observed rate is shrunk towards the group's linear fit, more strongly for tiers with
    fewer sessions. Isotonic regression then pools adjacent tiers that violate the fit's direction.
    """
    group_cols = ["channel", "device"]
    eligible_sessions = sessions.where(
        is_paid()
        & F.col("device").isin(*DEVICE_SHARES)
        & F.col("discount_pct").between(min(DISCOUNT_TIERS), max(DISCOUNT_TIERS))
    )
    observed = F.struct("discount_pct", F.struct("sessions", "conversions"))
    prior_weight = LINE_WEIGHT_CONVERSIONS / F.greatest("mean_cvr", F.lit(MIN_BASE_CVR))
    tier = F.struct(
        "discount_pct",
        "sessions",
        "conversions",
        (F.col("sessions") + prior_weight).alias("weight"),
        (F.col("conversions") + prior_weight * clamp(_fitted_cvr(), 0.0, 1.0)).alias(
            "hits"
        ),
    )
    curves = (
        _with_linear_fit(
            session_counts(eligible_sessions, *group_cols, "discount_pct"), group_cols
        )
        .groupBy(*group_cols, "mean_cvr", "base_cvr", "slope")
        .agg(F.map_from_entries(F.collect_list(observed)).alias("observed"))
        .withColumn("discount_pct", F.explode(F.lit(list(DISCOUNT_TIERS))))
        .withColumn("sessions", F.expr("zeroifnull(observed[discount_pct].sessions)"))
        .withColumn(
            "conversions", F.expr("zeroifnull(observed[discount_pct].conversions)")
        )
        .groupBy(*group_cols, "slope")
        .agg(F.sort_array(F.collect_list(tier)).alias("tiers"))
        .withColumn("rates", _fit_isotonic_rates("tiers", "if(slope < 0, -1, 1)"))
    )
    return curves.select(
        *group_cols, "rates", F.posexplode("tiers").alias("place", "tier")
    ).selectExpr(
        *group_cols,
        "tier.discount_pct",
        "tier.sessions",
        "tier.conversions",
        "rates[place] as predicted_cvr",
        "rates[place] - rates[0] as uplift",
    )


def _fit_isotonic_rates(tiers_col: str, direction: str) -> Column:
    """Fit an isotonic regression of ``hits / weight`` over a short array, using the max-min formula."""

    def sum_slice(field: str) -> str:
        slice_expr = f"slice({tiers_col}.{field}, low, high - low + 1)"
        return f"aggregate({slice_expr}, 0d, (so_far, value) -> so_far + value)"

    rate = f"{direction} * {sum_slice('hits')} / {sum_slice('weight')}"
    min_rate = (
        f"array_min(transform(sequence(place, size({tiers_col})), high -> {rate}))"
    )
    fitted_rate = (
        f"{direction} * array_max(transform(sequence(1, place), low -> {min_rate}))"
    )
    return F.expr(f"transform(sequence(1, size({tiers_col})), place -> {fitted_rate})")
