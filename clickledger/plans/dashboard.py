"""Publish the four dashboard views as tables in a single atomic update."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.errors import ReconciliationError
from clickledger.functions.money import to_cents, to_dollars, total
from clickledger.operators.calendar import has_valid_window
from clickledger.operators.totals import (
    union_and_sum,
    order_measures,
    session_measures,
    union_by_name,
)
from clickledger.reports import views
from clickledger.scratch import materialize
from clickledger.session import run_concurrently
from clickledger.sources.tables import CAMPAIGNS, ORDERS, SESSIONS, Table
from clickledger.sources.versions import VersionedDirectory
from clickledger.sources.warehouse import Warehouse, read_tables

Totals = Mapping[str, Mapping[str, int]]


def refresh_dashboard(
    spark: SparkSession, source_path: str, target_path: str
) -> DataFrame:
    """Write, reconcile and publish a new version of the views, and return their totals.

    Each source table's files are listed once, so rows appended during the refresh are excluded
    from every view. Consumers read the views with :func:`read_published_view`.
    """
    # List the tables in reverse order of the daily appends to preserve referential integrity.
    orders, sessions, campaigns = read_tables(
        spark, source_path, ORDERS, SESSIONS, CAMPAIGNS
    )
    views_by_name = views.dashboard_views(campaigns, sessions, orders)
    versions = VersionedDirectory(spark, target_path)
    next_version = versions.next_number()
    expected, *written_totals = run_concurrently(
        spark,
        partial(_compute_expected_totals, campaigns, sessions, orders),
        *[
            partial(_write, versions.at(next_version), name, df)
            for name, df in views_by_name.items()
        ],
    )
    totals = materialize(union_by_name(written_totals))
    for row in totals.collect():
        actual = {measure: row[measure] for measure in expected[row.view_name]}
        if actual != expected[row.view_name]:
            raise ReconciliationError(
                f"{row.view_name} has {actual}, not {expected[row.view_name]}"
            )
    versions.publish(next_version)
    return totals.select(
        "view_name",
        "row_count",
        "sessions",
        "orders",
        to_dollars("revenue"),
        to_dollars("spend"),
    )


def read_published_view(
    spark: SparkSession, dashboard_path: str, name: str
) -> DataFrame:
    """Read a view as of the last successful refresh."""
    return spark.read.parquet(
        f"{VersionedDirectory(spark, dashboard_path).current().root}/{name}.parquet"
    )


def _write(edition: Warehouse, name: str, rows: DataFrame) -> DataFrame:
    """Write a view, read it back, and return its row count and the totals of its measures."""
    table = Table(name, rows.schema.toDDL())
    edition.replace(table, rows)
    count_measures = [m for m in ("sessions", "orders") if m in rows.columns]
    money_measures = [m for m in ("revenue", "spend") if f"{m}_usd" in rows.columns]
    return edition.read(table).agg(
        F.lit(name).alias("view_name"),
        F.count("*").alias("row_count"),
        *[total(m).alias(m) for m in count_measures],
        *[total(to_cents(f"{m}_usd")).alias(f"{m}_cents") for m in money_measures],
    )


def _compute_expected_totals(
    campaigns: DataFrame, sessions: DataFrame, orders: DataFrame
) -> Totals:
    """Compute each view's control totals from the source tables, independently of the view logic."""
    fact_measures = ("sessions", "orders", "revenue_cents")
    budgets = campaigns.select(
        "campaign_id",
        F.lit(1).alias("known"),
        to_cents("budget_usd").alias("budgets"),
        F.when(has_valid_window(), to_cents("budget_usd")).alias("live_budgets"),
    )
    sales = [
        session_measures(sessions, "campaign_id"),
        order_measures(orders, "campaign_id"),
    ]
    campaign_totals = union_and_sum([budgets, *sales], ["campaign_id"])
    source_totals = campaign_totals.agg(
        *[
            total(m).alias(m)
            for m in (*fact_measures, "known", "budgets", "live_budgets")
        ],
        *[
            total(F.col(m) * F.col("known")).alias(f"credited_{m}")
            for m in fact_measures
        ],
    ).first()
    return {
        "channel_daily": {
            **{m: source_totals[m] for m in fact_measures},
            "spend_cents": source_totals.live_budgets,
        },
        "discount_elasticity": {"sessions": source_totals.sessions},
        "campaign_roas": {
            **{m: source_totals[f"credited_{m}"] for m in fact_measures},
            "spend_cents": source_totals.budgets,
            "row_count": source_totals.known,
        },
        "product_discount_summary": {
            m: source_totals[m] for m in ("orders", "revenue_cents")
        },
    }
