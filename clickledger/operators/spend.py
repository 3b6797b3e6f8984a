"""Compute daily advertising spend from budgets or cost per click (CPC)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.functions.money import to_cents, to_dollars, floor_divide, total
from clickledger.operators.calendar import delta_event, levels, window_days

SPEND_MODELS = ("budget", "cpc")


def spend_daily(campaigns: DataFrame) -> DataFrame:
    """Allocate each budget evenly across the campaign's days in whole cents.

    Remainder cents go to the earliest days, so a campaign changes its channel's daily spend three
    times: when it starts, when the remainder is exhausted and when it ends.
    """
    budget_cents = to_cents("budget_usd")
    num_days = window_days()
    daily_cents = floor_divide(budget_cents, num_days)
    remainder_cents = F.pmod(budget_cents, num_days).cast("int")
    intervals = levels(
        campaigns.filter(F.col("budget_usd").isNotNull()),
        delta_event(F.col("start_date"), campaigns=1, spend_cents=daily_cents + 1),
        delta_event(
            F.date_add("start_date", remainder_cents), campaigns=0, spend_cents=-1
        ),
        delta_event(F.date_add("end_date", 1), campaigns=-1, spend_cents=-daily_cents),
    )
    spend_date = F.explode(F.sequence("first_day", "last_day")).alias("spend_date")
    return intervals.filter(F.col("campaigns") > 0).select(
        "channel", spend_date, "campaigns", "spend_cents"
    )


def spend_by_click(sessions: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Compute daily spend per channel, charging each attributed session at its campaign's CPC."""
    priced_clicks = F.col("click_count") - F.col("unpriced_clicks")
    return _aggregate_click_costs(sessions, campaigns).select(
        "channel",
        "spend_date",
        "click_count",
        "unpriced_clicks",
        to_dollars("spend"),
        F.try_divide(to_dollars("spend"), priced_clicks).alias("avg_cpc_usd"),
    )


def _aggregate_click_costs(sessions: DataFrame, campaigns: DataFrame) -> DataFrame:
    clicks = sessions.groupBy("campaign_id", "channel", "session_date").count()
    return (
        clicks.join(campaigns.select("campaign_id", "cpc_usd"), "campaign_id")
        .groupBy("channel", F.col("session_date").alias("spend_date"))
        .agg(
            F.sum("count").alias("click_count"),
            total(F.when(F.col("cpc_usd").isNull(), F.col("count"))).alias(
                "unpriced_clicks"
            ),
            total(F.col("count") * to_cents("cpc_usd")).alias("spend_cents"),
        )
    )


def spend_measures(
    sessions: DataFrame, campaigns: DataFrame, model: str = "budget"
) -> DataFrame:
    """Return ``spend_cents`` per ``report_date`` and channel using one of the ``SPEND_MODELS``."""
    if model not in SPEND_MODELS:
        raise ValueError(f"spend model must be one of {SPEND_MODELS}, not {model!r}")
    spend = (
        spend_daily(campaigns)
        if model == "budget"
        else _aggregate_click_costs(sessions, campaigns)
    )
    return spend.select(
        F.col("spend_date").alias("report_date"), "channel", "spend_cents"
    )
