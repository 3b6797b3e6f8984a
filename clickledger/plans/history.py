"""Build the session and order history from raw visits and export it as CSV."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.functions.ids import ORDER_IDS, SESSION_IDS
from clickledger.functions.money import to_dollars
from clickledger.functions.rates import cvr
from clickledger.operators.attribution import credit_visits
from clickledger.operators.numbering import assign_ids
from clickledger.operators.pricing import price_baskets, filter_priced, filter_unpriced
from clickledger.operators.totals import (
    union_and_sum,
    campaign_measures,
    order_measures,
    session_measures,
)
from clickledger.operators.visits import get_valid_visits, get_rejected_visits
from clickledger.reports.channels import aggregate_kpis
from clickledger.scratch import materialize, stage_as_parquet
from clickledger.session import run_concurrently
from clickledger.sources import tables
from clickledger.sources.csv_files import read_csv, write_csv
from clickledger.sources.exports import (
    CAMPAIGN_EXPORT,
    DATASETS,
    ORDER_EXPORT,
    SESSION_EXPORT,
)
from clickledger.sources.warehouse import Warehouse, read_tables

log = logging.getLogger(__name__)


def build_history(
    spark: SparkSession, input_folder: str, output_folder: str
) -> DataFrame:
    """Export a feed's visits with ids, attribution and prices, and return a per-channel summary.

    The three CSV datasets overwrite any previous export. Visits missing a required value and
    conversions that could not be priced are written to separate tables in the same folder.
    """
    feed, campaigns, products = read_tables(
        spark, input_folder, tables.VISIT_FEED, tables.CAMPAIGNS, tables.PRODUCTS
    )
    output = Warehouse(spark, output_folder)
    visits = assign_ids(get_valid_visits(feed), SESSION_IDS, ["visit_id"])
    sessions = stage_as_parquet(credit_visits(visits, campaigns), "history")

    def export_orders() -> None:
        baskets = materialize(price_baskets(sessions, products))
        write_csv(
            assign_ids(filter_priced(baskets), ORDER_IDS, ["visit_id"]),
            ORDER_EXPORT,
            output_folder,
        )
        output.replace(tables.UNPRICED_CONVERSIONS, filter_unpriced(baskets))

    run_concurrently(
        spark,
        export_orders,
        lambda: write_csv(sessions, SESSION_EXPORT, output_folder),
        lambda: write_csv(campaigns, CAMPAIGN_EXPORT, output_folder),
        lambda: output.replace(tables.REJECTED_VISITS, get_rejected_visits(feed)),
    )
    return _summarize_export(spark, output_folder)


def _summarize_export(spark: SparkSession, folder: str) -> DataFrame:
    campaigns, sessions, orders = (
        read_csv(spark, dataset, folder) for dataset in DATASETS
    )
    is_attributed = F.isnotnull("campaign_id").cast("int").alias("attributed")
    measures = [
        campaign_measures(campaigns, "channel"),
        session_measures(sessions, "channel", is_attributed),
        order_measures(orders, "channel"),
    ]
    # Exported channels are never null, so a null read back from CSV was an empty string.
    totals = materialize(union_and_sum(measures, ["channel"]).fillna("", "channel"))
    log.info(
        "exported to %s: %s",
        folder,
        aggregate_kpis([totals.drop("channel")]).first().asDict(),
    )
    return totals.filter("sessions > 0").select(
        "channel",
        "sessions",
        "attributed",
        "conversions",
        cvr(),
        "orders",
        to_dollars("revenue"),
        to_dollars("gross_margin"),
    )
