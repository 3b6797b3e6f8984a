"""Report entry points that load their input tables from a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.operators import attribution, spend
from clickledger.reports import (
    campaigns,
    channels,
    discounts,
    journeys,
    planning,
    schedule,
    sketches,
    views,
    visitors,
)
from clickledger.sources.tables import CAMPAIGNS, CHANNELS, ORDERS, SESSIONS, VISITORS
from clickledger.sources.warehouse import Warehouse, read_tables


def channel_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily sessions, conversion rate, revenue, spend and ROAS per channel."""
    return views.channel_daily(*read_tables(spark, folder, SESSIONS, ORDERS, CAMPAIGNS))


def channel_daily_by_click(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily channel view using cost-per-click spend instead of prorated budgets."""
    tables = read_tables(spark, folder, SESSIONS, ORDERS, CAMPAIGNS)
    return views.channel_daily(*tables, spend_model="cpc")


def discount_elasticity(spark: SparkSession, folder: str) -> DataFrame:
    """Return conversion lift and implied price elasticity per channel and discount."""
    return views.discount_elasticity(*read_tables(spark, folder, SESSIONS))


def campaign_roas(spark: SparkSession, folder: str) -> DataFrame:
    """Return ROAS, ROI and cost per order for each campaign."""
    return views.campaign_roas(*read_tables(spark, folder, CAMPAIGNS, SESSIONS, ORDERS))


def product_discount_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue, margin and discount amount per product and discount tier."""
    return views.product_discount_summary(*read_tables(spark, folder, ORDERS))


def overall_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return the shop's overall KPIs as a single row."""
    return channels.overall_kpis(
        *read_tables(spark, folder, CAMPAIGNS, SESSIONS, ORDERS)
    )


def channel_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Rank channels by conversion rate."""
    return channels.channel_breakdown(*read_tables(spark, folder, SESSIONS))


def channel_month_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly channel metrics with subtotals and a grand total."""
    return channels.channel_month_rollup(
        *read_tables(spark, folder, SESSIONS, ORDERS, CAMPAIGNS)
    )


def channel_rolling_roas(spark: SparkSession, folder: str) -> DataFrame:
    """Return rolling seven-day metrics per channel, with week-over-week growth."""
    return channels.channel_rolling_roas(
        *read_tables(spark, folder, SESSIONS, ORDERS, CAMPAIGNS)
    )


def traffic_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Return traffic and conversion by channel, weekday and hour for campaign scheduling."""
    return channels.traffic_heatmap(*read_tables(spark, folder, SESSIONS))


def cvr_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Detect daily conversion rate anomalies per channel against the previous four weeks."""
    return channels.cvr_anomalies(*read_tables(spark, folder, SESSIONS))


def spend_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Prorate campaign budgets into daily spend per channel, preserving totals to the cent."""
    return spend.spend_daily(*read_tables(spark, folder, CAMPAIGNS))


def spend_by_click(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily spend per channel, charging each attributed session at its campaign's CPC."""
    return spend.spend_by_click(*read_tables(spark, folder, SESSIONS, CAMPAIGNS))


def session_order_join(spark: SparkSession, folder: str) -> DataFrame:
    """Return a denormalized table of every session with its campaign name and order."""
    return journeys.session_order_join(
        *read_tables(spark, folder, SESSIONS, ORDERS, CAMPAIGNS)
    )


def segment_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Build a metrics cube over channel, device and country for dashboard filters."""
    return journeys.segment_cube(*read_tables(spark, folder, SESSIONS, ORDERS))


def campaign_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the active campaign count and attributed session share per paid channel and day."""
    return schedule.campaign_coverage(*read_tables(spark, folder, SESSIONS, CAMPAIGNS))


def campaign_free_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Return the date ranges with no active campaign per paid channel, with their traffic."""
    return schedule.campaign_free_periods(
        *read_tables(spark, folder, SESSIONS, CAMPAIGNS)
    )


def campaign_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each campaign's same-channel overlaps, in total and with a higher discount."""
    return schedule.campaign_overlap(*read_tables(spark, folder, CAMPAIGNS))


def fractional_credit(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute each paid channel's daily sessions and orders equally to its active campaigns."""
    return schedule.fractional_credit(
        *read_tables(spark, folder, CAMPAIGNS, SESSIONS, ORDERS)
    )


def attribution_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each campaign's ROAS under stored and fractional attribution."""
    return schedule.attribution_comparison(
        *read_tables(spark, folder, CAMPAIGNS, SESSIONS, ORDERS)
    )


def attribute_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Assign a campaign and discount to stored sessions using the attribution rules."""
    return attribution.reattribute_sessions(
        *read_tables(spark, folder, SESSIONS, CAMPAIGNS)
    )


def live_campaigns_on(
    spark: SparkSession, folder: str, day: date | None = None
) -> DataFrame:
    """Return the status of campaigns active on `day`, which defaults to the latest session date."""
    campaigns_df, sessions_df = read_tables(spark, folder, CAMPAIGNS, SESSIONS)
    day = day or sessions_df.agg(F.max("session_date")).first()[0] or date.min
    return campaigns.live_campaigns(campaigns_df, sessions_df, day)


def campaign_budget_pacing(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each campaign's CPC spend by day with its budget and a linear pacing target."""
    return campaigns.campaign_budget_pacing(
        *read_tables(spark, folder, SESSIONS, CAMPAIGNS)
    )


def top_campaigns(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five campaigns by revenue per channel and month."""
    return campaigns.top_campaigns(*read_tables(spark, folder, ORDERS, CAMPAIGNS))


def campaign_payback(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first date on which each campaign's gross margin covered its budget."""
    return campaigns.campaign_payback(*read_tables(spark, folder, CAMPAIGNS, ORDERS))


def campaign_incremental_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Return each campaign's incremental margin over unattributed traffic, net of its budget."""
    tables = read_tables(spark, folder, CAMPAIGNS, SESSIONS, ORDERS)
    return campaigns.campaign_incremental_margin(*tables)


def campaign_revenue_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all campaigns by revenue to measure revenue concentration."""
    return campaigns.campaign_revenue_concentration(
        *read_tables(spark, folder, CAMPAIGNS, ORDERS)
    )


def campaign_age_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Return traffic and conversion per channel by days since campaign start."""
    return campaigns.campaign_age_curve(
        *read_tables(spark, folder, SESSIONS, CAMPAIGNS)
    )


def discount_lift_significance(spark: SparkSession, folder: str) -> DataFrame:
    """Test each discount's conversion lift over no discount for statistical significance."""
    return discounts.discount_lift_significance(*read_tables(spark, folder, SESSIONS))


def discount_break_even(spark: SparkSession, folder: str) -> DataFrame:
    """Identify discounts that beat the full-price margin per session, and the best per channel."""
    return discounts.discount_break_even(*read_tables(spark, folder, SESSIONS, ORDERS))


def discount_what_if(spark: SparkSession, folder: str) -> DataFrame:
    """Return planned conversions and revenue if one discount applied to all channel traffic."""
    return discounts.discount_what_if(
        *read_tables(spark, folder, SESSIONS, ORDERS, CHANNELS)
    )


def segment_adjusted_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Return discount lift per channel, stratified by month, device and country."""
    return discounts.segment_adjusted_lift(*read_tables(spark, folder, SESSIONS))


def revenue_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose each product's monthly revenue change into volume and price effects."""
    return discounts.revenue_bridge(*read_tables(spark, folder, ORDERS))


def expected_cvr(spark: SparkSession, folder: str) -> DataFrame:
    """Return every session with its expected conversion rate from the channel plan."""
    return planning.expected_cvr(*read_tables(spark, folder, SESSIONS, CHANNELS))


def cvr_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Compare observed and planned conversions per channel and discount."""
    return planning.cvr_gap(*read_tables(spark, folder, SESSIONS, CHANNELS))


def mix_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compare observed and planned distributions of channel, device, country and quantity."""
    return planning.mix_drift(*read_tables(spark, folder, SESSIONS, ORDERS, CHANNELS))


def engagement_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compare median session duration and mean page views with the plan per channel and outcome."""
    return planning.engagement_profile(*read_tables(spark, folder, SESSIONS, CHANNELS))


def elasticity_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Compare observed and planned price elasticity per channel."""
    return planning.elasticity_recovery(*read_tables(spark, folder, SESSIONS, CHANNELS))


def engagement_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate p50, p90 and p99 session duration per channel, device and conversion outcome."""
    return sketches.engagement_quantiles(*read_tables(spark, folder, SESSIONS))


def heavy_campaigns_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Return heavy-hitter campaigns per channel, with approximate attributed session counts."""
    return sketches.heavy_campaigns(*read_tables(spark, folder, SESSIONS))


def distinct_counts_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct sessions and campaigns per month from persisted daily sketches."""
    warehouse = Warehouse.scratch(spark, "sketches")
    daily_sketches_df = sketches.daily_sketches(*read_tables(spark, folder, SESSIONS))
    warehouse.replace(sketches.DAILY_SKETCHES, daily_sketches_df)
    return sketches.distinct_counts(warehouse.read(sketches.DAILY_SKETCHES))


def conversion_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Return the conversion rate and time to conversion for each visitor channel path."""
    return visitors.conversion_paths(
        *read_tables(spark, folder, SESSIONS, ORDERS, VISITORS)
    )


def customer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Return repeat buyers and margin by acquisition cohort and months since first order."""
    return visitors.customer_cohorts(*read_tables(spark, folder, ORDERS, VISITORS))
