"""Streaming jobs that incrementally update report tables."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickledger.functions.money import to_cents
from clickledger.functions.rates import cvr
from clickledger.operators.totals import (
    union_and_sum,
    order_measures,
    session_counts,
    session_measures,
    union_by_name,
    sum_columns,
)
from clickledger.operators.visits import REQUIRED_COLUMNS
from clickledger.reports.views import product_metrics
from clickledger.session import run_concurrently
from clickledger.sources.tables import ORDERS, SESSIONS, VISIT_FEED, Table
from clickledger.streaming.batches import IncrementalAggregate, StreamConfig

# Allowed lateness for the sliding-window monitor. The batch refresh handles later visits.
MONITOR_LATENESS_DAYS = 2

_TRAFFIC_COLUMNS = "sessions bigint not null, conversions bigint not null, cvr double"

LATE_VISITS = Table("late_visits", VISIT_FEED.columns, day="run_date")


def _merge_traffic(
    stored: DataFrame, new_counts: DataFrame, keys: list[str]
) -> DataFrame:
    return union_and_sum([stored.drop("cvr"), new_counts], keys).withColumn(
        "cvr", cvr()
    )


def _merge_sessions(stored: DataFrame, sessions: DataFrame) -> DataFrame:
    keys = ["report_date", "channel"]
    return _merge_traffic(stored, session_measures(sessions, *keys), keys)


def _merge_visits(stored: DataFrame, visits: DataFrame) -> DataFrame:
    """Merge visits, pre-aggregating by hour to avoid expanding every visit into six windows."""
    hour = F.window("session_ts", "1 hour")["start"].alias("hour")
    windowed_counts = (
        session_counts(visits, "channel", hour)
        .withColumn("span", F.window("hour", "6 hours", "1 hour"))
        .withColumns(
            {"window_start": F.col("span.start"), "window_end": F.col("span.end")}
        )
        .drop("hour", "span")
    )
    return _merge_traffic(
        stored, windowed_counts, ["channel", "window_start", "window_end"]
    )


def _merge_orders(stored: DataFrame, orders: DataFrame) -> DataFrame:
    keys = ["product", "discount_pct"]
    stored_in_cents = stored.withColumns(
        {
            "revenue_cents": to_cents("revenue_usd"),
            "gross_margin_cents": to_cents("gross_margin_usd"),
        }
    )
    new_totals = order_measures(
        orders, *keys, F.col("order_date").alias("last_order_date")
    )
    return (
        union_by_name([stored_in_cents, new_totals])
        .groupBy(*keys)
        .agg(
            *sum_columns("orders", "units", "revenue_cents", "gross_margin_cents"),
            F.max("last_order_date").alias("last_order_date"),
        )
        .select(*keys, *product_metrics(), "last_order_date")
    )


CHANNEL_TRAFFIC = IncrementalAggregate(
    Table(
        "channel_traffic",
        f"report_date date not null, channel string not null, {_TRAFFIC_COLUMNS}",
    ),
    key="session_id",
    run="loaded_on",
    merge=_merge_sessions,
)

SLIDING_TRAFFIC = IncrementalAggregate(
    Table(
        "sliding_traffic",
        f"""channel string not null, window_start timestamp_ntz not null,
        window_end timestamp_ntz not null, {_TRAFFIC_COLUMNS}""",
    ),
    key="visit_id",
    run="run_date",
    merge=_merge_visits,
)

PRODUCT_SALES = IncrementalAggregate(
    Table(
        "product_sales",
        """product string not null, discount_pct double not null, orders bigint not null,
        units bigint not null, revenue_usd double not null, gross_margin_usd double not null,
        margin_rate double, last_order_date date not null""",
    ),
    key="order_id",
    run="loaded_on",
    merge=_merge_orders,
)


def track_channels(stream: StreamConfig) -> StreamingQuery:
    """Maintain ``CHANNEL_TRAFFIC``: sessions and conversions per day and channel."""
    sessions = stream.read(SESSIONS).selectExpr(
        "session_id", "loaded_on", "session_date as report_date", "channel", "converted"
    )
    return stream.start("channels", sessions, partial(CHANNEL_TRAFFIC.add, stream))


def track_products(stream: StreamConfig) -> StreamingQuery:
    """Maintain ``PRODUCT_SALES``: revenue and margin per product and discount."""
    measure_cols = ["quantity", "revenue_usd", "gross_margin_usd"]
    orders = stream.read(ORDERS).select(
        "order_id", "loaded_on", "order_date", "product", "discount_pct", *measure_cols
    )
    return stream.start("products", orders, partial(PRODUCT_SALES.add, stream))


def track_sliding_windows(stream: StreamConfig) -> StreamingQuery:
    """Maintain ``SLIDING_TRAFFIC``: traffic over six-hour windows that slide hourly.

    Visits that exceed the allowed lateness are written to ``LATE_VISITS`` instead.
    """

    def process_batch(visits: DataFrame, batch_id: int) -> None:
        is_late = (
            F.datediff("run_date", F.col("session_ts").cast("date"))
            > MONITOR_LATENESS_DAYS
        )
        on_time_visits = visits.filter(~is_late).select(
            "visit_id", "run_date", *REQUIRED_COLUMNS
        )
        late_visits = visits.filter(is_late).distinct()
        run_concurrently(
            stream.spark,
            lambda: SLIDING_TRAFFIC.add(stream, on_time_visits, batch_id),
            lambda: stream.target.append_unseen(LATE_VISITS, late_visits, ["visit_id"]),
        )

    return stream.start(
        "sliding",
        stream.read(VISIT_FEED).dropna(subset=REQUIRED_COLUMNS),
        process_batch,
    )
