"""Queries that replay stored tables through a streaming job and return its final result.

The input arrives in several batches, and the stream restarts from its checkpoint between them.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.functions.money import to_dollars
from clickledger.operators.totals import daily_totals, union_by_name
from clickledger.sources.csv_files import read_export
from clickledger.sources.exports import DATASETS
from clickledger.sources.tables import (
    CAMPAIGN_FEED,
    CAMPAIGNS,
    EXPORT_LINES,
    ORDERS,
    QUARANTINE,
    SESSIONS,
    VISIT_FEED,
)
from clickledger.sources.warehouse import Warehouse, read_tables
from clickledger.streaming import alerts, ingest, journeys, monitors
from clickledger.streaming.replay import batch_by_file, batch_by_run, replay


def channel_daily_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily sessions and conversions per channel, aggregated as session files arrive."""
    (sessions,) = read_tables(spark, folder, SESSIONS)
    stream = replay(
        monitors.track_channels,
        {SESSIONS: sessions},
        batch_by_run(sessions, "loaded_on"),
    )
    return monitors.CHANNEL_TRAFFIC.read(stream)


def product_discount_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales per product and discount, merged incrementally from each batch of orders."""
    (orders,) = read_tables(spark, folder, ORDERS)
    stream = replay(
        monitors.track_products, {ORDERS: orders}, batch_by_run(orders, "loaded_on")
    )
    return monitors.PRODUCT_SALES.read(stream)


def sliding_cvr_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return traffic and conversion rate per channel over six-hour windows that slide hourly."""
    (feed,) = read_tables(spark, folder, VISIT_FEED)
    stream = replay(
        monitors.track_sliding_windows,
        {VISIT_FEED: feed},
        batch_by_run(feed, "run_date"),
    )
    return monitors.SLIDING_TRAFFIC.read(stream)


def attribute_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return deduplicated visits, attributed to an active campaign on arrival."""
    (feed,) = read_tables(spark, folder, VISIT_FEED)
    start_query = partial(ingest.credit_arriving_visits, shop=Warehouse(spark, folder))
    stream = replay(start_query, {VISIT_FEED: feed}, batch_by_run(feed, "run_date"))
    return stream.target.read_or_empty(ingest.ATTRIBUTED_VISITS).select(
        "visit_id", "session_ts", "channel", "converted", "campaign_id", "discount_pct"
    )


def campaign_feed_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return visits attributed as of their run date, streaming both visits and campaigns."""
    source = Warehouse(spark, folder)
    feeds = {table: source.read(table) for table in (CAMPAIGN_FEED, VISIT_FEED)}
    start_query = partial(
        ingest.follow_both_feeds, shop=source.working_copy("register", CAMPAIGNS)
    )
    stream = replay(start_query, feeds, batch_by_run(feeds[VISIT_FEED], "run_date"))
    return stream.target.read_or_empty(ingest.ATTRIBUTED_VISITS).select(
        "visit_id",
        "run_date",
        "channel",
        "live_campaigns",
        "campaign_id",
        "discount_pct",
    )


def journey_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return each visitor's journeys, extended, merged and split as sessions arrive."""
    (sessions,) = read_tables(spark, folder, SESSIONS)
    start_query = partial(journeys.track_journeys, shop=Warehouse(spark, folder))
    stream = replay(
        start_query, {SESSIONS: sessions}, batch_by_run(sessions, "loaded_on")
    )
    return stream.target.read_or_empty(journeys.JOURNEYS).drop(
        "last_session_id", "ended_on"
    )


def order_ingest_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily totals of the sessions and orders derived from streamed visits."""
    (feed,) = read_tables(spark, folder, VISIT_FEED)
    start_query = partial(ingest.ingest_visits, shop=Warehouse(spark, folder))
    target = replay(
        start_query, {VISIT_FEED: feed}, batch_by_run(feed, "run_date")
    ).target
    return daily_totals(
        target.read_or_empty(SESSIONS), target.read_or_empty(ORDERS)
    ).select(
        "report_date",
        "channel",
        "sessions",
        "conversions",
        "orders",
        to_dollars("revenue"),
    )


def csv_ingest_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return export line and file counts by dataset and outcome (loaded or quarantine reason)."""
    lines = read_export(spark, folder)
    target = replay(
        ingest.ingest_exports, {EXPORT_LINES: lines}, batch_by_file()
    ).target
    quarantined = target.read_or_empty(QUARANTINE).selectExpr(
        "dataset", "reason as outcome", "file_name"
    )
    loaded = [
        target.read_or_empty(dataset.table).selectExpr(
            f"'{dataset.name}' as dataset",
            "'loaded' as outcome",
            "source_file as file_name",
        )
        for dataset in DATASETS
    ]
    return (
        union_by_name([quarantined, *loaded])
        .groupBy("dataset", "outcome", "file_name")
        .count()
        .groupBy("dataset", "outcome")
        .agg(F.sum("count").alias("line_count"), F.count("*").alias("file_count"))
    )


def session_order_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return each conversion matched to orders loaded within two days, or flagged as overdue."""
    sessions, orders = read_tables(spark, folder, SESSIONS, ORDERS)
    sources = {SESSIONS: sessions, ORDERS: orders}
    target = replay(
        alerts.watch_orders, sources, batch_by_run(orders, "loaded_on")
    ).target
    return target.read_or_empty(alerts.ORDER_MATCHES).select(
        *alerts.ORDER_MATCHES.schema.names
    )


def budget_alert_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return one alert per campaign for the run in which its clicks exhausted its budget."""
    (sessions,) = read_tables(spark, folder, SESSIONS)
    start_query = partial(alerts.watch_budgets, shop=Warehouse(spark, folder))
    stream = replay(
        start_query, {SESSIONS: sessions}, batch_by_run(sessions, "loaded_on")
    )
    return stream.target.read_or_empty(alerts.BUDGET_ALERTS)
