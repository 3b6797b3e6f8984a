"""Materialized reports and their incremental refreshes."""

import calendar
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.functions.money import to_cents, total
from clickledger.operators.totals import daily_totals, union_by_name, sum_columns
from clickledger.reports.views import sales_metrics
from clickledger.reports.visitors import ATTRIBUTION_MODELS, order_touches
from clickledger.sources.tables import ORDERS, SESSIONS, VISITORS, Table
from clickledger.sources.versions import VersionedDirectory
from clickledger.sources.warehouse import Warehouse

CHANNEL_REPORT = Table(
    "channel_report",
    """report_date date not null, channel string not null, sessions bigint not null,
    conversions bigint not null, cvr double, orders bigint not null, revenue_usd double not null,
    refreshed_for date""",
    day="report_date",
    cluster_by=("channel",),
)

CAMPAIGN_TOTALS = Table(
    "campaign_totals",
    """campaign_id string not null, orders bigint not null, revenue_usd double not null,
    gross_margin_usd double not null, first_order_date date not null,
    last_order_date date not null, batches bigint not null""",
)

ORDER_TOUCHES = Table(
    "order_touches",
    f"""order_id string not null, revenue_usd double not null, session_id string,
    channel string not null, campaign_id string,
    {", ".join(f"{model} double not null" for model in ATTRIBUTION_MODELS)}""",
)


def write_order_touches(target: Warehouse, source: Warehouse) -> int:
    """Write each order's touchpoints with their share of credit under every attribution model."""
    touches = order_touches(*map(source.read, (SESSIONS, ORDERS, VISITORS)))
    return target.replace(ORDER_TOUCHES, touches)


def build_channel_report(
    target: Warehouse, sessions: DataFrame, orders: DataFrame
) -> int:
    """Build the full daily channel report, overwriting any existing one."""
    return target.replace(CHANNEL_REPORT, _aggregate_channel_daily(sessions, orders))


def refresh_channel_report(
    target: Warehouse, source: Warehouse, run_date: date
) -> list[date]:
    """Recompute and return the dates affected by one run, including those of late-arriving rows.

    Each partition is fully overwritten and tagged with the run date, so the refresh is idempotent.
    """
    days = (source.runs(SESSIONS) | source.runs(ORDERS)).days_of(run_date, run_date)
    report = _aggregate_channel_daily(
        source.read_days(SESSIONS, days), source.read_days(ORDERS, days)
    )
    target.replace_days(
        CHANNEL_REPORT, report.withColumn("refreshed_for", F.lit(run_date))
    )
    return days


def _aggregate_channel_daily(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    return daily_totals(sessions, orders).select(
        "report_date", "channel", *sales_metrics()
    )


def merge_month(totals: VersionedDirectory, source: Warehouse, month: date) -> bool:
    """Merge the orders loaded during a completed calendar month as a single batch."""
    _, days_in_month = calendar.monthrange(month.year, month.month)
    orders = source.read_runs(
        ORDERS, month.replace(day=1), month.replace(day=days_in_month)
    )
    return merge_campaign_totals(totals, orders, batch=100 * month.year + month.month)


def merge_campaign_totals(
    totals: VersionedDirectory, orders: DataFrame, batch: int
) -> bool:
    """Upsert a numbered batch of orders into the campaign totals, unless it was already applied.

    Only the batch and the existing totals are read. Returns whether the batch was new.
    """
    columns = ["campaign_id", "revenue_usd", "gross_margin_usd"]
    attributed_orders = orders.filter("campaign_id is not null").select(
        "order_id", "order_date", *columns
    )
    increments = attributed_orders.distinct().selectExpr(
        *columns,
        "1 as orders",
        "order_date as first_order_date",
        "order_date as last_order_date",
    )

    def upsert_totals(existing: DataFrame) -> DataFrame:
        in_this_batch = F.bool_or(F.isnull("batches")).cast("long")
        return (
            union_by_name([existing, increments])
            .groupBy("campaign_id")
            .agg(
                *sum_columns("orders"),
                *[
                    (total(to_cents(m)) / 100).alias(m)
                    for m in ("revenue_usd", "gross_margin_usd")
                ],
                F.min("first_order_date").alias("first_order_date"),
                F.max("last_order_date").alias("last_order_date"),
                (total("batches") + in_this_batch).alias("batches"),
            )
        )

    return totals.apply(batch, CAMPAIGN_TOTALS, upsert_totals)
