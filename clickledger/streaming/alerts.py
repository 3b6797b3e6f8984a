"""Streaming alerts for exhausted campaign budgets and conversions with overdue orders."""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickledger.functions.money import to_cents, to_dollars
from clickledger.operators.calendar import collect_distinct_dates, date_partition_filter
from clickledger.operators.joins import prefilter_by_keys, without_keys
from clickledger.operators.totals import (
    union_and_sum,
    orders_per_session,
    union_by_name,
    sum_columns,
)
from clickledger.scratch import materialize
from clickledger.session import run_concurrently
from clickledger.sources.tables import CAMPAIGNS, ORDERS, SESSIONS, Table
from clickledger.sources.warehouse import Warehouse
from clickledger.streaming.batches import StreamConfig

# An order is timely if it is loaded at most this many days before or after its session.
ORDER_GRACE_DAYS = 2

CAMPAIGN_CLICKS = Table(
    "campaign_clicks", "campaign_id string not null, click_count bigint not null"
)

BUDGET_ALERTS = Table(
    "budget_alerts",
    """campaign_id string not null, alert_date date not null, click_count bigint not null,
    spend_usd double not null, budget_usd double not null""",
)

# Append-only log of conversions (null order_id) and orders. May contain duplicates.
ARRIVALS = Table(
    "conversions_and_orders",
    """session_id string not null, loaded_on date not null, channel string, order_id string,
    revenue_usd double""",
    day="loaded_on",
)

ORDER_MATCHES = Table(
    "order_matches",
    """session_id string not null, channel string not null, loaded_on date not null,
    timely_orders bigint not null, revenue_usd double not null, overdue boolean not null""",
    day="loaded_on",
)


def watch_budgets(stream: StreamConfig, shop: Warehouse) -> StreamingQuery:
    """Append a row to ``BUDGET_ALERTS`` for the run in which a campaign exhausts its budget.

    Runs must arrive complete and in order. The only state is one click count per campaign.
    """

    def process_batch(sessions: DataFrame, batch_id: int) -> None:
        budgeted_campaigns = shop.read(CAMPAIGNS).filter(
            "budget_usd > 0 and cpc_usd > 0"
        )

        def alert_and_update_counts(previous_counts: DataFrame) -> DataFrame:
            per_run = sessions.groupBy("campaign_id", "loaded_on")
            clicks = union_by_name(
                [
                    previous_counts,
                    materialize(per_run.agg(F.count("*").alias("click_count"))),
                ]
            )
            stream.target.append_unseen(
                BUDGET_ALERTS,
                _find_exhausted_budgets(clicks, budgeted_campaigns),
                ["campaign_id"],
            )
            return union_and_sum([clicks.drop("loaded_on")], ["campaign_id"])

        stream.versions(CAMPAIGN_CLICKS).apply(
            batch_id, CAMPAIGN_CLICKS, alert_and_update_counts
        )

    clicks = stream.read(SESSIONS).select("campaign_id", "loaded_on").dropna()
    return stream.start("budgets", clicks, process_batch)


def _find_exhausted_budgets(clicks: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Find the run where each campaign reaches its budget. Prior totals have a null ``loaded_on``."""
    running_window = Window.partitionBy("campaign_id").orderBy(
        F.asc_nulls_first("loaded_on")
    )
    cpc = to_cents("cpc_usd")
    budget = to_cents("budget_usd")
    spend = F.col("spend_cents")
    return (
        clicks.join(campaigns, "campaign_id")
        .withColumn("clicks_so_far", F.sum("click_count").over(running_window))
        .withColumn("spend_cents", F.col("clicks_so_far") * cpc)
        .filter((spend >= budget) & (spend - F.col("click_count") * cpc < budget))
        .filter("loaded_on is not null")
        .select(
            "campaign_id",
            F.col("loaded_on").alias("alert_date"),
            F.col("clicks_so_far").alias("click_count"),
            to_dollars("spend"),
            "budget_usd",
        )
    )


def watch_orders(stream: StreamConfig) -> StreamingQuery:
    """Maintain ``ORDER_MATCHES``, which matches each conversion to its timely orders.

    A conversion is overdue until a timely order arrives. Either may arrive first: each batch
    recomputes matches for its session IDs and overwrites only partitions with changed matches.
    """
    target = stream.target
    common_cols = ["session_id", "loaded_on"]
    conversions = (
        stream.read(SESSIONS).filter("converted").select(*common_cols, "channel")
    )
    orders = stream.read(ORDERS).select(*common_cols, "order_id", "revenue_usd")

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        new_events = materialize(batch_df.distinct())
        affected_dates = _expand_by_grace_period(
            collect_distinct_dates(new_events, "loaded_on")
        )

        def read_for_batch_sessions(table: Table, dates: list[date]) -> DataFrame:
            return prefilter_by_keys(
                target.read_days(table, dates), new_events, ["session_id"]
            )

        candidates = union_by_name(
            [
                read_for_batch_sessions(
                    ARRIVALS, _expand_by_grace_period(affected_dates)
                ),
                new_events,
            ]
        )
        affected_conversions = candidates.filter(
            F.isnull("order_id") & date_partition_filter("loaded_on", affected_dates)
        )
        matches = _match_orders_to_conversions(
            affected_conversions, candidates.filter("order_id is not null")
        )
        updates = materialize(
            matches.subtract(
                read_for_batch_sessions(ORDER_MATCHES, affected_dates).select(
                    matches.columns
                )
            )
        )
        existing_df = target.read_days(
            ORDER_MATCHES, collect_distinct_dates(updates, "loaded_on")
        )
        upserted_df = union_by_name(
            [without_keys(existing_df, updates, ["session_id"]), updates]
        )
        run_concurrently(
            stream.spark,
            lambda: target.append(ARRIVALS, new_events),
            lambda: target.replace_days(ORDER_MATCHES, upserted_df),
        )

    return stream.start("orders", union_by_name([conversions, orders]), process_batch)


def _expand_by_grace_period(dates: Iterable[date]) -> list[date]:
    offsets = range(-ORDER_GRACE_DAYS, ORDER_GRACE_DAYS + 1)
    return sorted({day + timedelta(offset) for day in dates for offset in offsets})


def _match_orders_to_conversions(
    conversions: DataFrame, orders: DataFrame
) -> DataFrame:
    session_cols = ["session_id", "channel", "loaded_on"]
    order_totals = orders_per_session(orders, "loaded_on").withColumnsRenamed(
        {
            "session_id": "sold_in",
            "loaded_on": "stored_on",
            "order_count": "timely_orders",
        }
    )
    is_timely = F.abs(F.datediff("stored_on", "loaded_on")) <= ORDER_GRACE_DAYS
    return (
        conversions.select(*session_cols)
        .distinct()
        .join(
            order_totals, (F.col("sold_in") == F.col("session_id")) & is_timely, "left"
        )
        .groupBy(*session_cols)
        .agg(*sum_columns("timely_orders", "revenue_cents"))
        .select(*session_cols, "timely_orders", to_dollars("revenue"))
        .withColumn("overdue", F.col("timely_orders") == 0)
    )
