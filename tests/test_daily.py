"""Tests for the daily run: step ordering, idempotency, and failure recovery."""

from pathlib import Path

import pytest

from clickledger.plans import deliveries, loading, rollups
from clickledger.plans.daily import register_campaigns, run_daily
from clickledger.plans.upkeep import create_pending_orders
from clickledger.sources import storage
from clickledger.sources.exports import SESSION_EXPORT
from clickledger.sources.tables import (
    CAMPAIGN_FEED,
    CAMPAIGNS,
    EXPORT_LINES,
    ORDERS,
    PENDING_ORDERS,
    REJECTED_VISITS,
    SESSIONS,
    UNPRICED_CONVERSIONS,
)
from clickledger.sources.versions import VersionedDirectory
from tests.faults import stopping_at
from tests.shop import (
    make_basket,
    make_campaign,
    csv_line,
    list_data_files,
    day,
    export_lines,
    make_order,
    make_campaign_request,
    session,
    values,
    make_visit,
)

STORED_TABLES = (CAMPAIGNS, SESSIONS, ORDERS)


@pytest.fixture(scope="module")
def feeds(shop):
    return shop(
        campaigns=[make_campaign(9999, discount_pct=0.05)],
        web_sessions=[session(9_999_998, on=-30), session(7, on=0)],
        web_orders=[make_order(41, session_id="S9999999")],
        campaign_feed=[
            make_campaign_request(1, run=2, start_date=day(0), discount_pct=0.25)
        ],
        visit_feed=[
            make_visit(20, on=0, run=1, basket=make_basket()),
            make_visit(20, on=0, run=1, basket=make_basket()),
            make_visit(22, on=1, basket=make_basket("unlisted")),
            make_visit(23, on=1, channel=None),
            make_visit(10, on=1, run=2, basket=make_basket(quantity=2)),
            make_visit(30, on=2, run=3),
        ],
    )


@pytest.fixture
def stored(feeds):
    return feeds.working_copy("daily", *STORED_TABLES)


def snapshot_tables(warehouse):
    tables = (*STORED_TABLES, REJECTED_VISITS, UNPRICED_CONVERSIONS)
    return {
        table.name: values(warehouse.read(table), *table.schema.names)
        for table in tables
    }


@pytest.fixture(scope="module")
def undisturbed(feeds):
    warehouse = feeds.working_copy("daily", *STORED_TABLES)
    for run in (1, 2, 3):
        run_daily(warehouse, feeds, day(run))
    return warehouse


def test_ids_are_sequential_and_new_campaigns_apply_once_registered(undisturbed):
    assert values(
        undisturbed.read(SESSIONS), "visit_id", "session_id", "campaign_id"
    ) == [
        (None, "S0000007", None),
        (None, "S9999998", None),
        (10, "S10000001", "CMP10000"),
        (20, "S9999999", "CMP9999"),
        (22, "S10000000", "CMP9999"),
        (30, "S10000002", "CMP10000"),
    ]


def test_orders_are_priced_even_if_an_orphan_order_references_their_session(
    undisturbed,
):
    new_orders = undisturbed.read(ORDERS).filter("visit_id is not null")
    amount_cols = ("final_price_usd", "revenue_usd", "gross_margin_usd")
    assert values(new_orders, "order_id", "session_id", "category", *amount_cols) == [
        ("ORD0000042", "S9999999", "software", 23.28, 23.28, 16.3),
        ("ORD0000043", "S10000001", "software", 18.38, 36.76, 25.73),
    ]


def test_invalid_visits_and_baskets_are_quarantined(undisturbed):
    rejected_df, unpriced_df = map(
        undisturbed.read, (REJECTED_VISITS, UNPRICED_CONVERSIONS)
    )
    assert values(rejected_df, "visit_id", "reason") == [(23, "missing_channel")]
    assert values(unpriced_df, "visit_id", "reason") == [(22, "unknown_product")]


def test_backfill_matches_daily_runs_and_preserves_existing_files(
    feeds, stored, undisturbed
):
    files_before = list_data_files(stored, SESSIONS)
    run_daily(stored, feeds, day(3), since=day(1))
    assert snapshot_tables(stored) == snapshot_tables(undisturbed)
    assert files_before < list_data_files(stored, SESSIONS)


def test_daily_run_is_idempotent(feeds, undisturbed):
    before = snapshot_tables(undisturbed)
    summary = run_daily(undisturbed, feeds, day(2))
    assert values(summary, *summary.columns) == [
        (day(2), 0, 0, 0, None, 0, 0.0, 10_000_002, 43)
    ]
    assert snapshot_tables(undisturbed) == before


@pytest.mark.parametrize("table", [SESSIONS, ORDERS], ids=lambda table: table.name)
def test_retry_completes_an_interrupted_run(feeds, stored, undisturbed, table):
    with stopping_at(table.name):
        run_daily(stored, feeds, day(3), since=day(1))
    run_daily(stored, feeds, day(3), since=day(1))
    assert snapshot_tables(stored) == snapshot_tables(undisturbed)


def test_next_run_creates_orders_missed_by_an_interrupted_run(
    feeds, stored, undisturbed
):
    run_daily(stored, feeds, day(1))
    with stopping_at(ORDERS.name):
        run_daily(stored, feeds, day(2))
    run_daily(stored, feeds, day(3))
    assert snapshot_tables(stored) == snapshot_tables(undisturbed)


def test_ids_reserved_for_pending_orders_are_not_reused(feeds, stored):
    run_daily(stored, feeds, day(1))
    for expected in (1, 0):
        assert (
            create_pending_orders(stored, stored.read(SESSIONS), stored.read(ORDERS))
            == expected
        )
    run_daily(stored, feeds, day(2))
    assert values(stored.read(PENDING_ORDERS), "order_id") == ["ORD0000043"]
    assert values(stored.read(ORDERS), "order_no") == [41, 42, 44]


def test_creating_pending_orders_before_a_retry_preserves_revenue_and_unique_ids(
    feeds, stored, undisturbed
):
    with stopping_at(ORDERS.name):
        run_daily(stored, feeds, day(3), since=day(1))
    assert (
        create_pending_orders(stored, stored.read(SESSIONS), stored.read(ORDERS)) == 2
    )
    summary = run_daily(stored, feeds, day(3), since=day(1))
    sales = [
        values(w.read(ORDERS), "session_id", "revenue_usd")
        for w in (stored, undisturbed)
    ]
    assert sales[0] == sales[1]
    assert values(stored.read(ORDERS), "order_no", "visit_id") == [
        (41, None),
        (43, 10),
        (44, 20),
    ]
    assert values(stored.read(PENDING_ORDERS), "order_id") == ["ORD0000042"]
    assert max(values(summary, "last_order_no")) == 44


def test_run_and_reports_prune_partitions_and_run_stays_within_job_limit(
    spark, shop, tmp_path
):
    feeds = shop(
        campaigns=[make_campaign(1)],
        web_sessions=[session(70, on=-40)],
        web_orders=[make_order(70, on=-40)],
        visit_feed=[make_visit(1, on=1, basket=make_basket())],
    )
    warehouse = feeds.working_copy("daily", *STORED_TABLES)
    for table in (SESSIONS, ORDERS):
        for file in list_data_files(warehouse, table):
            Path(warehouse.path(table), file).write_text(
                "spoiled for the test, so reading it fails"
            )

    spark.sparkContext.setJobGroup("one run", "")
    run_daily(warehouse, feeds, day(1)).collect()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("one run")) <= 35

    new_orders = warehouse.read_days(ORDERS, [day(1)])
    assert values(new_orders, "order_no", "session_id") == [(71, "S0000071")]
    assert rollups.refresh_channel_report(warehouse, warehouse, day(1)) == [day(1)]
    assert rollups.merge_month(
        VersionedDirectory(spark, str(tmp_path)), warehouse, day(1)
    )


def test_id_high_water_mark_is_correct_after_load_append_and_merge(shop, stored):
    def make_export(session_no):
        files = {
            "campaigns-1": [],
            "sessions-1": [csv_line(session(session_no))],
            "orders-1": [],
        }
        return shop(export_lines=export_lines(files)).read(EXPORT_LINES)

    loading.load_valid_files(make_export(50), stored, day(0))
    assert [stored.runs(table).highest for table in STORED_TABLES] == [0, 50, 0]
    deliveries.append_new(stored, make_export(70), SESSION_EXPORT, day(1))
    deliveries.append_new(stored, make_export(60), SESSION_EXPORT, day(1))
    assert stored.runs(SESSIONS).highest == 70
    deliveries.merge_sessions(stored, make_export(80), day(2))
    assert stored.runs(SESSIONS).highest == 80


def test_id_high_water_mark_includes_externally_written_files(shop, stored):
    external_df = (
        shop(web_sessions=[session(20_000_000)]).read(SESSIONS).drop(SESSIONS.day)
    )
    external_df.write.parquet(
        f"{stored.path(SESSIONS)}/{SESSIONS.day}={day(0)}", mode="append"
    )
    assert stored.runs(SESSIONS).highest == 20_000_000


def test_failure_between_data_and_metadata_writes_falls_back_to_a_scan(
    feeds, stored, undisturbed
):
    original_write_note = storage.write_note

    def failing_write_note(spark, path, text):
        if text and SESSIONS.name in path:
            raise OSError("stopped for the test")
        original_write_note(spark, path, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError):
        patch.setattr(storage, "write_note", failing_write_note)
        run_daily(stored, feeds, day(1))
    run_daily(stored, feeds, day(3), since=day(2))
    assert snapshot_tables(stored) == snapshot_tables(undisturbed)


def test_first_run_initializes_an_empty_warehouse(feeds, warehouse):
    run_daily(warehouse, feeds, day(1))
    assert values(warehouse.read(ORDERS), "order_id", "session_id") == [
        ("ORD0000001", "S0000001")
    ]


def test_campaign_registration_is_idempotent(feeds, warehouse):
    for _ in range(2):
        register_campaigns(warehouse, feeds.read(CAMPAIGN_FEED))
    registered = values(warehouse.read(CAMPAIGNS), "campaign_id", "campaign_name")
    assert registered == [("CMP0001", "Email – Fresh start")]
    assert len(list_data_files(warehouse, CAMPAIGNS)) == 1
