"""Campaign-level spend and revenue reports.

Sessions and orders are pre-aggregated by campaign, or by campaign and day, before joining the
campaigns table. This avoids join skew when one campaign accounts for most of the traffic.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickledger.functions.money import to_cents, to_dollars
from clickledger.functions.rates import cvr, clamp
from clickledger.operators.calendar import (
    date_literal,
    has_valid_window,
    is_live_on,
    truncate_to_month,
    window_days,
)
from clickledger.operators.joins import join_lookup
from clickledger.operators.ordering import with_running_totals
from clickledger.operators.totals import (
    union_and_sum,
    campaign_totals,
    order_measures,
    session_counts,
    session_measures,
    sum_columns,
)
from clickledger.scratch import materialize


def live_campaigns(
    campaigns: DataFrame, sessions: DataFrame, report_date: date
) -> DataFrame:
    """Return campaigns live on ``report_date``, with the days and budget remaining after it."""
    as_of = date_literal(report_date)
    clicks = session_measures(
        sessions.filter(F.col("session_date") <= as_of), "campaign_id"
    )
    return (
        campaign_totals(campaigns.filter(is_live_on(as_of)), clicks)
        .withColumn(
            "budget_left_cents",
            to_cents("budget_usd") - F.col("sessions") * to_cents("cpc_usd"),
        )
        .select(
            as_of.alias("report_date"),
            "campaign_id",
            "channel",
            "campaign_name",
            "discount_pct",
            F.datediff("end_date", as_of).alias("days_left"),
            F.col("sessions").alias("click_count"),
            to_dollars("budget_left"),
        )
    )


def campaign_budget_pacing(sessions: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Compare cumulative click spend to linear budget pacing, per campaign and day with clicks."""
    eligible = campaigns.filter(
        has_valid_window() & (F.col("budget_usd") > 0) & F.isnotnull("cpc_usd")
    )
    running_window = Window.partitionBy("campaign_id").orderBy("session_date")
    days_elapsed = clamp(F.datediff("session_date", "start_date") + 1, 0, window_days())
    planned_spend = F.col("budget_usd") * (days_elapsed / window_days())
    return (
        session_counts(sessions, "campaign_id", "session_date")
        .join(eligible, "campaign_id")
        .withColumn(
            "spend_to_date_cents",
            F.sum("sessions").over(running_window) * to_cents("cpc_usd"),
        )
        .select(
            "campaign_id",
            F.col("session_date").alias("report_date"),
            F.col("sessions").alias("click_count"),
            to_dollars("spend_to_date"),
            planned_spend.alias("planned_to_date_usd"),
            F.try_divide(to_dollars("spend_to_date"), planned_spend).alias("pace"),
            (F.col("spend_to_date_cents") > to_cents("budget_usd")).alias(
                "over_budget"
            ),
        )
    )


def top_campaigns(orders: DataFrame, campaigns: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the top N campaigns by revenue per channel and month, with their revenue share."""
    group_keys = ["channel", "month_start"]
    sales = order_measures(orders, "campaign_id", truncate_to_month("order_date"))
    monthly = union_and_sum([sales], ["campaign_id", "month_start"]).join(
        campaigns, "campaign_id"
    )
    # Join the totals afterwards: Spark can only apply the top-N limit per task before the
    # shuffle (WindowGroupLimit) when the rank is the sole window function.
    rank_window = Window.partitionBy(*group_keys).orderBy(
        F.desc("revenue_cents"), "campaign_id"
    )
    ranked = monthly.withColumn("revenue_rank", F.row_number().over(rank_window))
    totals = monthly.groupBy(*group_keys).agg(
        F.sum("revenue_cents").alias("league_cents")
    )
    return (
        ranked.filter(F.col("revenue_rank") <= top_n)
        .join(totals, group_keys)
        .select(
            *group_keys,
            "revenue_rank",
            "campaign_id",
            "campaign_name",
            "orders",
            to_dollars("revenue"),
            F.try_divide("revenue_cents", "league_cents").alias("revenue_share"),
        )
    )


def campaign_payback(campaigns: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the first date on which each campaign's cumulative gross margin covers its budget."""
    keys = ["campaign_id", "order_date"]
    running_window = Window.partitionBy("campaign_id").orderBy("order_date")
    return (
        campaigns.filter(F.col("budget_usd") > 0)
        .join(
            union_and_sum([order_measures(orders, *keys)], keys), "campaign_id", "left"
        )
        .withColumn(
            "covered",
            F.sum("gross_margin_cents").over(running_window) >= to_cents("budget_usd"),
        )
        .groupBy("campaign_id", "budget_usd", "start_date")
        .agg(
            *sum_columns("gross_margin_cents"),
            F.min(F.when(F.col("covered"), F.col("order_date"))).alias("payback_date"),
        )
        .select(
            "campaign_id",
            "budget_usd",
            to_dollars("gross_margin"),
            "payback_date",
            F.datediff("payback_date", "start_date").alias("days_to_payback"),
        )
    )


def campaign_incremental_margin(
    campaigns: DataFrame, sessions: DataFrame, orders: DataFrame
) -> DataFrame:
    """Compute each campaign's incremental gross margin and ROI.

    The baseline is the margin of an equal number of unattributed sessions in the same channel.
    """
    is_unattributed = F.col("campaign_id").isNull()
    unattributed_measures = [
        session_measures(sessions.filter(is_unattributed), "channel"),
        order_measures(orders.filter(is_unattributed), "channel"),
    ]
    baselines = union_and_sum(unattributed_measures, ["channel"]).select(
        "channel",
        F.try_divide(to_dollars("gross_margin"), "sessions").alias(
            "margin_per_session"
        ),
    )
    totals = campaign_totals(
        join_lookup(campaigns, materialize(baselines), ["channel"]),
        session_measures(sessions, "campaign_id"),
        order_measures(orders, "campaign_id"),
    )
    baseline = F.col("sessions") * F.col("margin_per_session")
    uplift = to_dollars("gross_margin") - baseline
    return totals.select(
        "campaign_id",
        "channel",
        "sessions",
        to_dollars("gross_margin"),
        baseline.alias("baseline_margin_usd"),
        uplift.alias("incremental_margin_usd"),
        F.try_divide(uplift - F.col("budget_usd"), "budget_usd").alias(
            "incremental_roi"
        ),
    )


def campaign_revenue_concentration(
    campaigns: DataFrame, orders: DataFrame
) -> DataFrame:
    """Rank all campaigns by descending revenue and flag those that make up the top 80% of it."""
    totals = campaign_totals(campaigns, order_measures(orders, "campaign_id"))
    ranked = with_running_totals(
        totals.select("campaign_id", "revenue_cents"),
        [F.desc("revenue_cents"), "campaign_id"],
        {"campaigns": F.lit(1), "cents": F.col("revenue_cents")},
    )
    preceding_cents = F.col("cents_so_far") - F.col("revenue_cents")
    total_cents = F.col("cents_in_all")
    return ranked.select(
        "campaign_id",
        to_dollars("revenue"),
        F.col("campaigns_so_far").alias("revenue_rank"),
        F.try_divide("cents_so_far", total_cents).alias("cumulative_share"),
        F.when(total_cents != 0, preceding_cents * 5 < total_cents * 4).alias(
            "in_top_80"
        ),
    )


def campaign_age_curve(sessions: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Aggregate traffic and conversion by channel and days since the attributed campaign began."""
    launch_cvr = F.max(F.when(F.col("age_days") == 0, cvr())).over(
        Window.partitionBy("channel")
    )
    return (
        session_counts(sessions, "campaign_id", "session_date")
        .join(campaigns, "campaign_id")
        .filter(is_live_on(F.col("session_date")))
        .groupBy("channel", F.datediff("session_date", "start_date").alias("age_days"))
        .agg(F.count("*").alias("campaigns"), *sum_columns("sessions", "conversions"))
        .select("*", cvr(), F.try_divide(cvr(), launch_cvr).alias("cvr_index"))
    )
