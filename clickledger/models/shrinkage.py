"""Empirical Bayes shrinkage to stabilize the conversion rates of small campaigns."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickledger.functions.rates import cvr, clamp
from clickledger.functions.stats import digamma, log_gamma
from clickledger.operators.joins import join_lookup
from clickledger.operators.totals import campaign_totals, session_measures, sum_columns
from clickledger.scratch import materialize

# Bounds on the prior strength, expressed as an equivalent number of sessions.
WEAKEST, STRONGEST = 1.0, 10_000.0

# Steps per grid search: a coarse search over the full range, then a fine one around the best point.
_GRID_STEPS = 64


def campaign_cvr_shrinkage(sessions: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Shrink each campaign's conversion rate towards its channel's rate.

    Campaign rates within a channel share a beta prior whose mean is the channel's rate. The prior
    strength is estimated by maximum likelihood: it is high when campaigns differ only by sampling
    noise, and low when their true rates differ.
    """
    counts = materialize(
        campaign_totals(
            campaigns.select("campaign_id", "channel"),
            session_measures(sessions, "campaign_id"),
        )
    )
    posterior_mean = (
        "(conversions + prior_strength * prior_cvr) / (sessions + prior_strength)"
    )
    return join_lookup(
        counts, materialize(_estimate_priors(counts)), ["channel"]
    ).select(
        *counts.columns,
        "prior_cvr",
        "prior_strength",
        F.expr(posterior_mean).alias("shrunk_cvr"),
    )


def _estimate_priors(counts: DataFrame) -> DataFrame:
    """Estimate ``prior_cvr`` and ``prior_strength`` for each channel with campaign sessions."""
    channels = (
        counts.groupBy("channel")
        .agg(
            *sum_columns("sessions", "conversions"), F.max("sessions").alias("largest")
        )
        .filter("sessions > 0")
        .select("channel", "largest", cvr().alias("prior_cvr"))
    )
    estimable_channels = channels.filter(
        "largest > 1 and prior_cvr > 0 and prior_cvr < 1"
    )
    terms = materialize(_likelihood_terms(counts, estimable_channels))

    low, high = math.log(WEAKEST), math.log(STRONGEST)
    step = (high - low) / _GRID_STEPS
    coarse_grid = _evaluate_log_likelihood(
        terms.withColumns({"low": F.lit(low), "high": F.lit(high)})
    )
    best_log_strength = F.max_by("log_strength", "likelihood")
    brackets = coarse_grid.groupBy("channel").agg(
        (best_log_strength - step).alias("low"),
        (best_log_strength + step).alias("high"),
    )
    maxima = _find_likelihood_maximum(
        _evaluate_log_likelihood(terms.join(brackets, "channel"))
    )
    strength = clamp(F.exp("log_strength"), WEAKEST, STRONGEST)
    return channels.join(maxima, "channel", "left").select(
        "channel",
        "prior_cvr",
        F.coalesce(strength, F.lit(STRONGEST)).alias("prior_strength"),
    )


def _likelihood_terms(counts: DataFrame, channels: DataFrame) -> DataFrame:
    """Build the terms of the beta-binomial log-likelihood.

    Each row contributes ``times * ln(gamma(k * share + size) / gamma(k * share))``, where ``k`` is
    the prior strength. Campaigns with equal counts share a term, so N sessions give only about
    sqrt(N) terms.
    """
    outcome_counts = counts.selectExpr(
        "channel",
        "conversions as hits",
        "sessions - conversions as misses",
        "sessions as trials",
    )
    return (
        outcome_counts.unpivot("channel", None, "kind", "size")
        .filter("size > 0")
        .groupBy("channel", "kind", "size")
        .count()
        .join(channels, "channel")
        .selectExpr(
            "channel",
            "size",
            "if(kind = 'trials', -count, count) as times",
            "decode(kind, 'hits', prior_cvr, 'misses', 1 - prior_cvr, 1) as share",
        )
    )


def _evaluate_log_likelihood(terms: DataFrame) -> DataFrame:
    """Evaluate the log-likelihood and its slope on a uniform ln(k) grid from ``low`` to ``high``."""
    log_likelihood = (
        f"sum(times * ({log_gamma('(prior + size)')} - {log_gamma('prior')}))"
    )
    slope = f"sum(times * prior * ({digamma('(prior + size)')} - {digamma('prior')}))"
    return (
        terms.selectExpr("*", f"explode(sequence(0, {_GRID_STEPS})) as step")
        .selectExpr("*", f"low + (high - low) * step / {_GRID_STEPS} as log_strength")
        .selectExpr("*", "exp(log_strength) * share as prior")
        .groupBy("channel", "log_strength")
        .agg(F.expr(log_likelihood).alias("likelihood"), F.expr(slope).alias("slope"))
    )


def _find_likelihood_maximum(curve: DataFrame) -> DataFrame:
    """Find each channel's likelihood maximum by interpolating the slope's zero crossing.

    If there is no interior maximum, use the grid boundary towards which the likelihood increases.
    """
    grid_window = Window.partitionBy("channel").orderBy("log_strength")
    log_strength = F.col("log_strength")
    slope = F.col("slope")
    next_log_strength = F.lead(log_strength).over(grid_window)
    next_slope = F.lead(slope).over(grid_window)
    zero_crossing = log_strength + (next_log_strength - log_strength) * slope / (
        slope - next_slope
    )
    boundary = F.when(F.max_by(slope, log_strength) > 0, F.max(log_strength)).otherwise(
        F.min(log_strength)
    )
    return (
        curve.withColumn("zero", F.when((slope > 0) & (next_slope <= 0), zero_crossing))
        .groupBy("channel")
        .agg(F.coalesce(F.min("zero"), boundary).alias("log_strength"))
    )
