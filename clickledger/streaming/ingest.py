"""Streaming ingestion jobs with exactly-once writes.

Campaigns and products are reloaded from ``shop`` for every batch, so changes need no restart.
"""

import dataclasses
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickledger.operators.attribution import credit_visits
from clickledger.operators.totals import union_by_name
from clickledger.operators.visits import (
    REQUIRED_COLUMNS,
    get_valid_visits,
    get_rejected_visits,
)
from clickledger.plans.daily import (
    prepare_new_visits,
    register_campaigns,
    append_orders,
    append_sessions,
)
from clickledger.plans.loading import validate_export
from clickledger.scratch import materialize
from clickledger.session import run_concurrently
from clickledger.sources.csv_files import read_text
from clickledger.sources.records import to_records
from clickledger.sources.tables import (
    CAMPAIGN_FEED,
    CAMPAIGNS,
    EXPORT_LINES,
    PRODUCTS,
    QUARANTINE,
    REJECTED_VISITS,
    VISIT_FEED,
    Table,
)
from clickledger.sources.warehouse import Warehouse
from clickledger.streaming.batches import StreamConfig

ATTRIBUTED_VISITS = Table(
    "credited_visits",
    """visit_id bigint not null, session_ts timestamp_ntz not null, channel string not null,
    converted boolean not null, campaign_id string, discount_pct double not null,
    run_date date not null, live_campaigns bigint not null""",
    day="session_date",
    day_from="session_ts",
    cluster_by=("channel", "converted"),
)


def _attribute_batch(
    target: Warehouse, batch_df: DataFrame, campaigns: DataFrame, as_of_run: bool
) -> None:
    def append_attributed_visits() -> None:
        valid_visits = get_valid_visits(
            batch_df.select("visit_id", "run_date", *REQUIRED_COLUMNS)
        )
        new_visits = materialize(
            target.unseen(ATTRIBUTED_VISITS, valid_visits, ["visit_id"])
        )
        target.append(
            ATTRIBUTED_VISITS, credit_visits(new_visits, campaigns, as_of_run)
        )

    run_concurrently(
        target.spark,
        append_attributed_visits,
        lambda: target.append_unseen(
            REJECTED_VISITS, get_rejected_visits(batch_df), ["visit_id"]
        ),
    )


def credit_arriving_visits(stream: StreamConfig, shop: Warehouse) -> StreamingQuery:
    """Append valid visits to ``ATTRIBUTED_VISITS`` with their campaign and reject the rest."""

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        _attribute_batch(stream.target, batch_df, shop.read(CAMPAIGNS), as_of_run=False)

    return stream.start("credit", stream.read(VISIT_FEED), process_batch)


def follow_both_feeds(stream: StreamConfig, shop: Warehouse) -> StreamingQuery:
    """Register new campaigns in ``shop`` and attribute each visit as of its run date.

    Runs must arrive in order, with a run's campaigns arriving together and no later than its
    visits. Campaigns added later, even if backdated, never change the attribution of earlier runs.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        campaign_feed, visit_feed = (
            batch_df.select(*table.schema.names).dropna(subset=table.schema.names[0])
            for table in (CAMPAIGN_FEED, VISIT_FEED)
        )
        register_campaigns(shop, campaign_feed)
        _attribute_batch(
            stream.target, visit_feed, shop.read(CAMPAIGNS), as_of_run=True
        )

    # List visit files first, then campaign files with no limit, so no visit precedes its campaigns.
    campaign_feed = dataclasses.replace(stream, files_per_batch=None).read(
        CAMPAIGN_FEED
    )
    return stream.start(
        "feeds", union_by_name([stream.read(VISIT_FEED), campaign_feed]), process_batch
    )


def ingest_visits(stream: StreamConfig, shop: Warehouse) -> StreamingQuery:
    """Transform incoming visits into sessions and orders using the daily pipeline's steps."""

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        visits, dates = prepare_new_visits(stream.target, batch_df)
        append_sessions(stream.target, visits.rows, dates, shop.read(CAMPAIGNS))
        append_orders(stream.target, shop.read(PRODUCTS))

    return stream.start("visits", stream.read(VISIT_FEED), process_batch)


def ingest_exports(stream: StreamConfig) -> StreamingQuery:
    """Append valid export lines to the three target tables and quarantine invalid ones.

    The input is either Parquet files of export lines or CSV files. Duplicate lines are kept, so
    the target tables are only read on a retry, to skip rows written by an earlier attempt.
    """
    target = stream.target

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        is_retry = stream.is_retry("exports", batch_id)

        def append(table: Table, df: DataFrame, *keys: str) -> int:
            return (
                target.append_unseen(table, df, keys)
                if is_retry
                else target.append(table, df)
            )

        valid_by_dataset, invalid_df = validate_export(lines)
        writes = [
            partial(append, QUARANTINE, invalid_df, "dataset", "file_name", "line_no")
        ]
        for dataset, valid_df in valid_by_dataset.items():
            output_df = valid_df.withColumn("loaded_on", F.lit(date.today()))
            writes.append(
                partial(append, dataset.table, output_df, "source_file", "source_line")
            )
        run_concurrently(stream.spark, *writes)

    if stream.landing.has(EXPORT_LINES):
        return stream.start("exports", stream.read(EXPORT_LINES), process_batch)
    text_df = read_text(stream.spark, stream.reader(), stream.landing.root)
    return stream.start(
        "exports", text_df, lambda df, batch_id: process_batch(to_records(df), batch_id)
    )
