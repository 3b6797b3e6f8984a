"""Query entry points that read tables from a folder and fit each model."""

from pyspark.sql import DataFrame, SparkSession

from clickledger.models import (
    budgets,
    discounts,
    elasticity,
    forecast,
    impact,
    markets,
    markov,
    media_mix,
    propensity,
    raking,
    segments,
    shrinkage,
)
from clickledger.sources.tables import (
    CAMPAIGNS,
    MARKET_DAYS,
    ORDERS,
    SESSIONS,
    VISITORS,
)
from clickledger.sources.warehouse import read_tables


def elasticity_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each channel's base conversion rate and price elasticity by least squares."""
    return elasticity.elasticity_regression(*read_tables(spark, folder, SESSIONS))


def elasticity_bootstrap(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each discount's implied elasticity."""
    return elasticity.elasticity_bootstrap(*read_tables(spark, folder, SESSIONS))


def discount_uplift(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a smooth conversion curve over the discount tiers per paid channel and device."""
    return elasticity.discount_uplift(*read_tables(spark, folder, SESSIONS))


def best_discount(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate margin per session at each discount and flag the best one per paid channel."""
    return discounts.best_discount(*read_tables(spark, folder, SESSIONS, ORDERS))


def product_elasticity(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each product's price elasticity from how its unit sales respond to discounts."""
    return discounts.product_elasticity(*read_tables(spark, folder, SESSIONS, ORDERS))


def campaign_cvr_shrinkage(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate campaign conversion rates, shrinking small campaigns towards the channel rate."""
    return shrinkage.campaign_cvr_shrinkage(
        *read_tables(spark, folder, SESSIONS, CAMPAIGNS)
    )


def campaign_causal_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each campaign's incremental conversions against unpaid traffic and a pre-period."""
    return impact.campaign_causal_impact(
        *read_tables(spark, folder, CAMPAIGNS, SESSIONS)
    )


def budget_reallocation(spark: SparkSession, folder: str) -> DataFrame:
    """Reallocate each channel's budget towards campaigns with higher returns."""
    return budgets.budget_reallocation(*read_tables(spark, folder, CAMPAIGNS, ORDERS))


def mix_raking(spark: SparkSession, folder: str) -> DataFrame:
    """Reweight monthly conversion rates to a common channel, device and country mix."""
    return raking.compute_raking_weights(*read_tables(spark, folder, SESSIONS))


def conversion_propensity(spark: SparkSession, folder: str) -> DataFrame:
    """Predict conversion probability for the last four weeks of sessions, training on the rest."""
    return propensity.conversion_propensity(*read_tables(spark, folder, SESSIONS))


def engagement_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each session to one of four segments by duration and pages viewed."""
    return segments.assign_engagement_segments(*read_tables(spark, folder, SESSIONS))


def engagement_segment_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the size, conversion rate and typical session of each engagement segment."""
    return segments.segment_profiles(*read_tables(spark, folder, SESSIONS))


def channel_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast daily sessions per channel for the last two weeks of data, alongside actuals."""
    return forecast.channel_forecast(*read_tables(spark, folder, SESSIONS))


def media_mix_model(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the contribution of spend and discounts to each paid channel's revenue."""
    return media_mix.media_mix_model(
        *read_tables(spark, folder, CAMPAIGNS, SESSIONS, ORDERS)
    )


def markov_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute conversions to channels by their Markov chain removal effect."""
    return markov.markov_attribution(*read_tables(spark, folder, SESSIONS, VISITORS))


def market_media_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the revenue attributable to each paid channel's spend per regional market."""
    return markets.market_media_mix(*read_tables(spark, folder, MARKET_DAYS))
