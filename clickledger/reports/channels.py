"""Overall KPIs and channel performance over time."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickledger.functions.money import to_dollars
from clickledger.functions.rates import cvr, roas
from clickledger.functions.stats import exceeds_threshold, rate_z_score
from clickledger.functions.text import format_dollars, format_percent
from clickledger.operators.calendar import (
    date_array,
    truncate_to_month,
    collect_date_range,
)
from clickledger.operators.spend import spend_measures
from clickledger.operators.totals import (
    union_and_sum,
    campaign_measures,
    daily_totals,
    order_measures,
    session_counts,
    session_measures,
    union_by_name,
    sum_columns,
)
from clickledger.reports.views import sales_metrics
from clickledger.scratch import materialize

# Two-sided p = 0.001: about one false positive per thousand days under a normal distribution.
ANOMALY_Z_THRESHOLD = 3.29


def overall_kpis(
    campaigns: DataFrame, sessions: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return a single row of overall KPIs, even when the tables are empty."""
    return aggregate_kpis(
        [
            campaign_measures(campaigns),
            session_measures(sessions),
            order_measures(orders),
        ]
    )


def aggregate_kpis(measures: Iterable[DataFrame]) -> DataFrame:
    """Sum campaign, session and order measures into one row, with formatted display columns."""
    return union_and_sum(measures, []).select(
        "campaigns",
        *sales_metrics(),
        format_percent(F.col("conversions"), F.col("sessions")).alias("cvr_text"),
        format_dollars(F.col("revenue_cents")).alias("revenue_text"),
    )


def channel_breakdown(sessions: DataFrame) -> DataFrame:
    """Rank channels by descending conversion rate, breaking ties by channel name."""
    rank_window = Window.orderBy(F.desc("cvr"), "channel")
    return (
        session_counts(sessions, "channel")
        .withColumn("cvr", cvr())
        .withColumn("cvr_rank", F.row_number().over(rank_window))
    )


def channel_month_rollup(
    sessions: DataFrame, orders: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Aggregate metrics by month and channel. A null key marks the total over that dimension."""
    keys = ["month_start", "channel"]
    subtotals = (
        daily_totals(sessions, orders, spend_measures(sessions, campaigns))
        .withColumn("month_start", truncate_to_month("report_date"))
        .cube(*keys)
        .agg(
            *sum_columns(
                "sessions", "conversions", "orders", "revenue_cents", "spend_cents"
            )
        )
    )
    # cube() emits no grand total for empty input, so always add a zero row for it.
    grand_total = sessions.sparkSession.range(1, numPartitions=1).select(
        F.lit(0).alias("sessions")
    )
    totals = union_and_sum([subtotals, grand_total], keys)
    return totals.select(*keys, *sales_metrics(), to_dollars("spend"), roas())


def channel_rolling_roas(
    sessions: DataFrame, orders: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Compute rolling 7-day metrics per channel with sessions, over the full session date range."""
    daily = materialize(
        daily_totals(sessions, orders, spend_measures(sessions, campaigns))
    )
    active = daily.filter(F.col("sessions") > 0)
    dates = F.explode(date_array(collect_date_range(active, "report_date"))).alias(
        "report_date"
    )
    date_spine = (
        active.select("channel")
        .distinct()
        .select("*", dates, F.lit(True).alias("shown"))
    )

    date_window = Window.partitionBy("channel").orderBy(F.unix_date("report_date"))
    measures = ["sessions", "conversions", "revenue_cents", "spend_cents"]
    rolling_totals = union_by_name([daily, date_spine]).select(
        "channel",
        "report_date",
        "shown",
        *[
            F.zeroifnull(F.sum(m).over(date_window.rangeBetween(-6, 0))).alias(m)
            for m in measures
        ],
        F.sum("revenue_cents")
        .over(date_window.rangeBetween(-13, -7))
        .alias("prior_revenue_cents"),
    )
    return rolling_totals.filter("shown").select(
        "channel",
        "report_date",
        F.col("sessions").alias("sessions_7d"),
        cvr().alias("cvr_7d"),
        to_dollars("revenue").alias("revenue_7d_usd"),
        to_dollars("spend").alias("spend_7d_usd"),
        roas().alias("roas_7d"),
        F.try_divide("revenue_cents", "prior_revenue_cents").alias("revenue_ratio"),
    )


def traffic_heatmap(sessions: DataFrame) -> DataFrame:
    """Aggregate traffic and conversion per channel by UTC weekday and hour."""
    weekday = (F.weekday("session_date") + 1).alias("iso_weekday")
    channel_sessions = F.sum("sessions").over(Window.partitionBy("channel"))
    hourly = session_counts(
        sessions, "channel", weekday, F.hour("session_ts").alias("hour_of_day")
    )
    return hourly.select(
        "*", cvr(), (F.col("sessions") / channel_sessions).alias("channel_share")
    )


def cvr_anomalies(sessions: DataFrame, baseline_days: int = 28) -> DataFrame:
    """Flag daily conversion rate anomalies by z-score against the channel's trailing baseline."""
    lookback = (
        Window.partitionBy("channel")
        .orderBy(F.unix_date("report_date"))
        .rangeBetween(-baseline_days, -1)
    )
    baseline = F.col("baseline_cvr")
    return (
        session_counts(sessions, "channel", F.col("session_date").alias("report_date"))
        .withColumn(
            "baseline_cvr",
            F.sum("conversions").over(lookback) / F.sum("sessions").over(lookback),
        )
        .withColumn(
            "z_score", rate_z_score(cvr() - baseline, baseline, 1 / F.col("sessions"))
        )
        .withColumn(
            "is_anomaly", exceeds_threshold(F.col("z_score"), ANOMALY_Z_THRESHOLD)
        )
    )
