"""Daily incremental load: append new campaigns, then sessions, then their orders.

The three appends are not one transaction. Instead, each step is idempotent and appends only the
missing rows, so a run that failed at any point can be completed by rerunning it. Any later run
also backfills the missing orders.

A run reads only the date partitions of its own visits. The id high-water marks and the dates with
missing orders come from the table summaries recorded on every write.
"""

import logging
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickledger.functions.ids import CAMPAIGN_IDS, ORDER_IDS, SESSION_IDS
from clickledger.functions.text import campaign_name
from clickledger.operators.attribution import credit_visits
from clickledger.operators.calendar import date_literal
from clickledger.operators.joins import without_keys
from clickledger.operators.numbering import assign_ids, get_high_water_mark
from clickledger.operators.pricing import price_baskets, filter_priced, filter_unpriced
from clickledger.operators.totals import (
    union_and_sum,
    order_measures,
    session_measures,
    union_by_name,
)
from clickledger.operators.visits import (
    get_valid_visits,
    rejection_reason,
    get_rejected_visits,
)
from clickledger.reports.views import sales_metrics
from clickledger.scratch import materialize
from clickledger.session import run_concurrently
from clickledger.sources.tables import (
    CAMPAIGN_FEED,
    CAMPAIGNS,
    ORDERS,
    PENDING_ORDERS,
    PRODUCTS,
    REJECTED_VISITS,
    SESSIONS,
    UNPRICED_CONVERSIONS,
    VISIT_FEED,
)
from clickledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

ARRIVAL_ORDER = ("run_date", "visit_id")


class Arrivals(NamedTuple):
    """The campaign requests and raw visits for one or more runs."""

    requests: DataFrame
    visits: DataFrame

    @classmethod
    def of_runs(cls, feeds: Warehouse, start_date: date, end_date: date) -> "Arrivals":
        """Read the feeds for an inclusive range of run dates. The campaign feed is optional."""
        in_range = F.col("run_date").between(
            date_literal(start_date), date_literal(end_date)
        )
        return cls(
            feeds.read_or_empty(CAMPAIGN_FEED).filter(in_range),
            feeds.read(VISIT_FEED).filter(in_range),
        )


class NumberedBatch(NamedTuple):
    """A batch of new rows and the id high-water mark before the batch."""

    rows: DataFrame
    after: int


def run_daily(
    warehouse: Warehouse, feeds: Warehouse, run_date: date, since: date | None = None
) -> DataFrame:
    """Execute one run, or all from ``since`` to ``run_date``, and summarize what each appended.

    A backfill of several runs takes a single pass and writes exactly the same rows as running them
    sequentially. Prices come from the catalogue in ``feeds``, falling back to the warehouse's.
    """
    start_date = since or run_date
    arrivals = Arrivals.of_runs(feeds, start_date, run_date)
    products = (feeds if feeds.has(PRODUCTS) else warehouse).read(PRODUCTS)
    campaigns, session_batch = append_campaigns_and_sessions(
        warehouse, arrivals, several_runs=start_date < run_date
    )
    order_batch = append_orders(warehouse, products)
    return _summarize_runs(arrivals, campaigns, session_batch, order_batch)


def append_campaigns_and_sessions(
    warehouse: Warehouse, arrivals: Arrivals, several_runs: bool = False
) -> tuple[DataFrame, NumberedBatch]:
    """Append the new campaigns, then the sessions that may be attributed to them."""
    campaigns, (visit_batch, session_dates) = run_concurrently(
        warehouse.spark,
        lambda: register_campaigns(warehouse, arrivals.requests),
        lambda: prepare_new_visits(warehouse, arrivals.visits),
    )
    append_sessions(
        warehouse,
        visit_batch.rows,
        session_dates,
        warehouse.read(CAMPAIGNS),
        as_of_run=several_runs,
    )
    return campaigns, visit_batch


def register_campaigns(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Assign sequential ids and names to unregistered requests, then append and return them."""
    if warehouse.has(CAMPAIGNS) and requests.isEmpty():
        return requests.limit(0)
    unregistered = without_keys(
        requests, warehouse.read_or_empty(CAMPAIGNS), ["request_id"]
    )
    high_water_mark = warehouse.runs(CAMPAIGNS).highest
    requests_with_ids = assign_ids(
        unregistered, CAMPAIGN_IDS, ["run_date", "request_id"], high_water_mark
    )
    campaigns = requests_with_ids.withColumns(
        {
            "campaign_name": campaign_name(F.col("channel"), F.col("slogan")),
            "added_on": F.col("run_date"),
        }
    )
    log.info("%d campaigns appended", warehouse.append(CAMPAIGNS, campaigns))
    return campaigns


def prepare_new_visits(
    warehouse: Warehouse, feed: DataFrame
) -> tuple[NumberedBatch, list[date]]:
    """Assign session ids to valid visits that are not yet stored, and quarantine invalid visits.

    Returns the new visits and the feed's session dates. A duplicate has the same date as its
    original, so deduplication only needs to scan those partitions.
    """
    session_dates, invalid_count = feed.agg(
        F.collect_set(F.col("session_ts").cast("date")), F.count(rejection_reason())
    ).first()
    high_water_mark = warehouse.runs(SESSIONS).highest
    new_visits = without_keys(
        get_valid_visits(feed),
        warehouse.read_days(SESSIONS, session_dates),
        ["visit_id"],
    )

    def quarantine_invalid_visits() -> None:
        if invalid_count:
            count = warehouse.append_unseen(
                REJECTED_VISITS, get_rejected_visits(feed), ["visit_id"]
            )
            log.info("%d visits set aside", count)

    visits_with_ids, _ = run_concurrently(
        warehouse.spark,
        lambda: assign_ids(new_visits, SESSION_IDS, ARRIVAL_ORDER, high_water_mark),
        quarantine_invalid_visits,
    )
    return NumberedBatch(visits_with_ids, high_water_mark), session_dates


def append_sessions(
    warehouse: Warehouse,
    visits: DataFrame,
    session_dates: list[date],
    campaigns: DataFrame,
    as_of_run: bool = False,
) -> None:
    """Attribute validated visits, which fall on ``session_dates``, and append them as sessions.

    Each session retains its basket so that its order can be derived from the stored row alone.
    """
    if warehouse.has(SESSIONS) and visits.isEmpty():
        log.info("no new sessions")
        return
    attributed_visits = credit_visits(visits, campaigns, as_of_run, session_dates)
    sessions = attributed_visits.withColumnRenamed("run_date", "loaded_on")
    log.info("%d sessions appended", warehouse.append(SESSIONS, sessions))


def append_orders(warehouse: Warehouse, products: DataFrame) -> NumberedBatch:
    """Price and append the missing orders for conversions loaded by daily runs.

    A conversion with a pending order reuses that order's id, and the pending order is removed.
    """
    unsettled_dates, high_water_mark = (
        warehouse.runs(SESSIONS).unsettled_days(),
        warehouse.runs(ORDERS).highest,
    )
    pending = warehouse.read(PENDING_ORDERS) if warehouse.has(PENDING_ORDERS) else None
    if pending is not None:
        high_water_mark = max(high_water_mark, get_high_water_mark(pending, ORDER_IDS))
    if not unsettled_dates and warehouse.has(ORDERS):
        return NumberedBatch(warehouse.empty(ORDERS), high_water_mark)

    conversions = warehouse.read_days(SESSIONS, unsettled_dates).filter(
        SESSIONS.unsettled
    )
    unmatched_conversions = without_keys(
        conversions, warehouse.read_days(ORDERS, unsettled_dates), ["visit_id"]
    )
    baskets = materialize(
        price_baskets(
            unmatched_conversions.withColumn("run_date", F.col("loaded_on")), products
        )
    )

    def append_priced() -> DataFrame:
        orders = _with_order_ids(filter_priced(baskets), pending, high_water_mark)
        log.info("%d orders appended", warehouse.append(ORDERS, orders))
        return orders

    def quarantine_unpriced() -> None:
        if not filter_unpriced(baskets).isEmpty():
            count = warehouse.append_unseen(
                UNPRICED_CONVERSIONS, filter_unpriced(baskets), ["visit_id"]
            )
            log.info("%d conversions could not be priced", count)

    orders, _ = run_concurrently(warehouse.spark, append_priced, quarantine_unpriced)
    if pending is not None:
        still_pending = without_keys(
            pending, warehouse.read_days(ORDERS, unsettled_dates), ["order_id"]
        )
        if still_pending.count() < pending.count():
            warehouse.replace(PENDING_ORDERS, still_pending)
    warehouse.settle(SESSIONS)
    return NumberedBatch(orders, high_water_mark)


def _with_order_ids(
    orders: DataFrame, pending: DataFrame | None, high_water_mark: int
) -> DataFrame:
    if pending is None:
        return assign_ids(orders, ORDER_IDS, ARRIVAL_ORDER, high_water_mark)
    matched = orders.join(pending.select("session_id", "order_id"), "session_id")
    unmatched = without_keys(orders, pending, ["session_id"])
    return materialize(
        union_by_name(
            [matched, assign_ids(unmatched, ORDER_IDS, ARRIVAL_ORDER, high_water_mark)]
        )
    )


def _summarize_runs(
    arrivals: Arrivals,
    campaigns: DataFrame,
    session_batch: NumberedBatch,
    order_batch: NumberedBatch,
) -> DataFrame:
    has_new_order_id = (
        (F.col("order_no") > order_batch.after).cast("int").alias("new_order_ids")
    )
    measures = [
        arrivals.requests.select("run_date"),
        arrivals.visits.select("run_date"),
        campaigns.select("run_date", F.lit(1).alias("new_campaigns")),
        session_measures(session_batch.rows, "run_date"),
        order_measures(
            order_batch.rows, F.col("loaded_on").alias("run_date"), has_new_order_id
        ),
    ]
    # An unpartitioned window is safe here: there is only one row per run.
    cumulative_window = Window.orderBy("run_date")
    return union_and_sum(measures, ["run_date"]).select(
        "run_date",
        "new_campaigns",
        *sales_metrics(),
        (F.sum("sessions").over(cumulative_window) + session_batch.after).alias(
            "last_session_no"
        ),
        (F.sum("new_order_ids").over(cumulative_window) + order_batch.after).alias(
            "last_order_no"
        ),
    )
