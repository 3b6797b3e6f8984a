"""Campaign schedule reports: channel coverage, campaign overlap and fractional attribution.

Campaigns are pre-aggregated by channel and date range before being exploded by date. This bounds
the row count by the calendar rather than the number of campaigns and avoids a pairwise self-join.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickledger.functions.money import to_dollars, total
from clickledger.functions.rates import is_paid
from clickledger.operators.calendar import (
    date_array,
    date_literal,
    collect_distinct_dates,
    has_valid_window,
    explode_active_dates,
    collect_date_range,
)
from clickledger.operators.joins import join_lookup
from clickledger.operators.totals import (
    union_and_sum,
    campaign_totals,
    daily_totals,
    order_measures,
    session_measures,
    union_by_name,
    sum_columns,
)
from clickledger.policy import PAID_CHANNELS
from clickledger.scratch import materialize

_WINDOW_KEYS = ("channel", "start_date", "end_date")
_OFFER_KEYS = (*_WINDOW_KEYS, "discount_pct")
_DAILY_TIER_KEYS = ("channel", "report_date", "discount_pct")


def campaign_coverage(sessions: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Return the active campaign count and attributed session share per paid channel and day."""
    return _aggregate_paid_channel_daily(sessions, campaigns).select(
        "channel",
        "report_date",
        "live_campaigns",
        "max_discount_pct",
        "sessions",
        "attributed",
        F.try_divide("attributed", "sessions").alias("attributed_share"),
    )


def campaign_free_periods(sessions: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Return the date ranges with no active campaign per paid channel, with their traffic."""
    channel_window = Window.partitionBy("channel").orderBy("report_date")
    return (
        _aggregate_paid_channel_daily(sessions, campaigns)
        .filter(F.col("live_campaigns") == 0)
        .withColumn(
            "stretch", F.unix_date("report_date") - F.row_number().over(channel_window)
        )
        .groupBy("channel", "stretch")
        .agg(
            F.min("report_date").alias("gap_start"),
            F.max("report_date").alias("gap_end"),
            F.count("*").cast("int").alias("gap_days"),
            *sum_columns("sessions", "conversions"),
        )
        .drop("stretch")
    )


def _aggregate_paid_channel_daily(
    sessions: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Aggregate traffic and active campaigns per paid channel for each day in the session range."""
    daily_keys = ["channel", "report_date"]
    measures = session_measures(
        sessions,
        "channel",
        F.col("session_date").alias("report_date"),
        F.col("campaign_id").isNotNull().cast("int").alias("attributed"),
    )
    traffic = materialize(union_and_sum([measures], daily_keys))
    dates = collect_date_range(traffic, "report_date")
    date_spine = (
        sessions.sparkSession.range(1, numPartitions=1)
        .select(F.explode(F.lit(list(PAID_CHANNELS))).alias("channel"))
        .withColumn("report_date", F.explode(date_array(dates)))
    )
    return (
        union_by_name(
            [
                date_spine,
                traffic,
                _count_active_campaigns(campaigns, _OFFER_KEYS, dates),
            ]
        )
        .filter(is_paid())
        .groupBy(*daily_keys)
        .agg(
            *sum_columns("live_campaigns", "sessions", "conversions", "attributed"),
            F.max("discount_pct").alias("max_discount_pct"),
        )
    )


def _count_active_campaigns(
    campaigns: DataFrame, group_keys: Sequence[str], dates: Sequence[date]
) -> DataFrame:
    campaign_counts = campaigns.groupBy(*group_keys).agg(
        F.count("*").alias("live_campaigns")
    )
    return explode_active_dates(campaign_counts, dates, "report_date")


def fractional_credit(
    campaigns: DataFrame, sessions: DataFrame, orders: DataFrame
) -> DataFrame:
    """Attribute each paid channel's daily sessions and orders equally to its active campaigns."""
    daily_keys = ["channel", "report_date"]
    measures = {
        "credited_sessions": F.col("sessions"),
        "credited_conversions": F.col("conversions"),
        "credited_orders": F.col("orders"),
        "credited_revenue_usd": to_dollars("revenue"),
    }
    # One row per paid channel and date, so it is small enough to broadcast.
    traffic = materialize(
        daily_totals(sessions.filter(is_paid()), orders.filter(is_paid()))
    )
    shares = (
        _count_active_campaigns(
            campaigns, _WINDOW_KEYS, collect_distinct_dates(traffic, "report_date")
        )
        .join(F.broadcast(traffic), daily_keys)
        .withColumn(
            "sharers", F.sum("live_campaigns").over(Window.partitionBy(*daily_keys))
        )
        .groupBy(*_WINDOW_KEYS)
        .agg(
            *[
                F.sum(amount / F.col("sharers")).alias(name)
                for name, amount in measures.items()
            ]
        )
    )
    attributed = join_lookup(
        campaigns.select("campaign_id", *_WINDOW_KEYS),
        materialize(shares),
        _WINDOW_KEYS,
    )
    return attributed.select("campaign_id", "channel", *measures).fillna(
        0.0, list(measures)
    )


def attribution_comparison(
    campaigns: DataFrame, sessions: DataFrame, orders: DataFrame
) -> DataFrame:
    """Compare each campaign's sessions, revenue and ROAS under stored and fractional attribution.

    A large ROAS difference means the campaign's evaluation is sensitive to the attribution model.
    """
    totals = campaign_totals(
        campaigns.select("campaign_id", "budget_usd"),
        session_measures(sessions, "campaign_id"),
        order_measures(orders, "campaign_id"),
    )
    return totals.join(
        fractional_credit(campaigns, sessions, orders), "campaign_id"
    ).select(
        "campaign_id",
        "channel",
        "sessions",
        F.col("credited_sessions").alias("fractional_sessions"),
        to_dollars("revenue"),
        F.col("credited_revenue_usd").alias("fractional_revenue_usd"),
        F.try_divide(to_dollars("revenue"), "budget_usd").alias("roas"),
        F.try_divide("credited_revenue_usd", "budget_usd").alias("fractional_roas"),
    )


def campaign_overlap(campaigns: DataFrame) -> DataFrame:
    """For each campaign, count the other campaigns on its channel with overlapping date ranges.

    An overlapping campaign is either active on this campaign's start date or starts later in its
    date range. Active and starting counts are therefore only needed on interval boundaries: each
    start date and the day after each end date.
    """
    campaigns = campaigns.filter(has_valid_window()).select("campaign_id", *_OFFER_KEYS)
    boundary_date = F.explode(F.array("start_date", F.date_add("end_date", 1))).alias(
        "turn"
    )
    boundaries = campaigns.select(boundary_date).filter(
        F.col("turn") <= date_literal(date.max)
    )
    active_counts = _count_active_campaigns(
        campaigns, _OFFER_KEYS, collect_distinct_dates(boundaries, "turn")
    ).withColumn("is_first_day", F.col("report_date") == F.col("start_date"))

    def count_overlaps(prefix: str) -> Column:
        active = F.col(f"{prefix}_live")
        starting = F.col(f"{prefix}_starting")
        return total(F.when(F.col("is_first_day"), active).otherwise(starting))

    next_boundary = F.lead("report_date").over(
        Window.partitionBy(*_OFFER_KEYS).orderBy("report_date")
    )
    interval_days = F.datediff(
        F.coalesce(next_boundary, F.date_add("end_date", 1)), "report_date"
    )
    overlap_stats = (
        active_counts.join(
            _count_concurrent_campaigns(active_counts), list(_DAILY_TIER_KEYS)
        )
        .withColumn("days", interval_days)
        .groupBy(*_OFFER_KEYS)
        .agg(
            (count_overlaps("all") - 1).alias("rivals"),
            count_overlaps("deeper").alias("deeper_rivals"),
            F.max("all_live").alias("peak_live"),
            total(F.when(F.col("all_live") == 1, F.col("days"))).alias("solo_days"),
        )
    )
    return join_lookup(campaigns, materialize(overlap_stats), _OFFER_KEYS).select(
        "campaign_id", "channel", "rivals", "deeper_rivals", "peak_live", "solo_days"
    )


def _count_concurrent_campaigns(active_counts: DataFrame) -> DataFrame:
    """Count active and starting campaigns per channel, day and discount tier.

    The `all_*` columns cover every tier; the `deeper_*` columns cover only higher discounts.
    """
    daily_window = Window.partitionBy("channel", "report_date")
    higher_tiers_window = daily_window.orderBy(F.desc("discount_pct")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        active_counts.groupBy(*_DAILY_TIER_KEYS)
        .agg(
            F.sum("live_campaigns").alias("live"),
            F.sum(F.when(F.col("is_first_day"), F.col("live_campaigns"))).alias(
                "starting"
            ),
        )
        .select(
            *_DAILY_TIER_KEYS,
            *[
                F.sum(name).over(daily_window).alias(f"all_{name}")
                for name in ("live", "starting")
            ],
            *[
                F.sum(name).over(higher_tiers_window).alias(f"deeper_{name}")
                for name in ("live", "starting")
            ],
        )
    )
