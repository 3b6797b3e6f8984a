"""Test published dashboard tables and materialized rollups."""

import pytest

from clickledger.errors import ReconciliationError
from clickledger.plans import rollups
from clickledger.plans.dashboard import read_published_view, refresh_dashboard
from clickledger.reports import sql, views
from clickledger.sources.tables import ORDERS, SESSIONS
from clickledger.sources.versions import VersionedDirectory
from tests.faults import stopping_at
from tests.shop import (
    assert_matches_sql,
    list_data_files,
    day,
    make_order,
    session,
    values,
)

VIEWS = (
    "channel_daily",
    "discount_elasticity",
    "campaign_roas",
    "product_discount_summary",
)


def test_publishes_only_complete_and_reconciled_refreshes(
    spark, awkward, shop, tmp_path
):
    target = str(tmp_path)
    new_source = shop(web_sessions=[session(1)])
    refresh_dashboard(spark, awkward.root, target)
    with stopping_at("campaign_roas", "replace"):
        refresh_dashboard(spark, new_source.root, target)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(ReconciliationError):
        original_view = views.discount_elasticity
        patch.setattr(
            views,
            "discount_elasticity",
            lambda df: original_view(df.filter("converted")),
        )
        refresh_dashboard(spark, new_source.root, target)

    for name in VIEWS:
        assert_matches_sql(
            read_published_view(spark, target, name),
            awkward.root,
            getattr(sql, name.upper()),
        )
    refresh_dashboard(spark, new_source.root, target)
    assert values(read_published_view(spark, target, "channel_daily"), "sessions") == [
        1
    ]


def test_refresh_writes_only_affected_date_partitions(shop, warehouse):
    source = shop(
        web_sessions=[
            session(1, on=0),
            session(2, on=1),
            session(3, on=0, loaded_on=day(9)),
        ],
        web_orders=[make_order(1, on=2, loaded_on=day(9))],
    )
    facts = source.read(SESSIONS), source.read(ORDERS)
    initial_facts = [df.filter(df.loaded_on < day(9)) for df in facts]
    rollups.build_channel_report(warehouse, *initial_facts)
    files_before = list_data_files(warehouse, rollups.CHANNEL_REPORT)
    for _ in range(2):
        assert rollups.refresh_channel_report(warehouse, source, day(9)) == [
            day(0),
            day(2),
        ]
    (unchanged_file,) = files_before & list_data_files(
        warehouse, rollups.CHANNEL_REPORT
    )
    assert str(day(1)) in unchanged_file
    report = values(
        warehouse.read(rollups.CHANNEL_REPORT), "report_date", "sessions", "orders"
    )
    assert report == [(day(0), 2, 0), (day(1), 1, 0), (day(2), 0, 1)]


def test_totals_merge_is_idempotent_and_rejects_out_of_order_batches(
    spark, shop, tmp_path
):
    totals = VersionedDirectory(spark, str(tmp_path))
    orders = shop(web_orders=[make_order(1, campaign_id="CMP0001")]).read(ORDERS)
    with stopping_at(rollups.CAMPAIGN_TOTALS.name, "replace"):
        rollups.merge_campaign_totals(totals, orders, 1)
    applied = [
        rollups.merge_campaign_totals(totals, orders, batch_id)
        for batch_id in (1, 3, 3, 1)
    ]
    assert applied == [True, True, False, False]
    with pytest.raises(ValueError, match="older"):
        rollups.merge_campaign_totals(totals, orders, 2)
    assert values(totals.read(rollups.CAMPAIGN_TOTALS), "revenue_usd", "batches") == [
        (49.0, 2)
    ]
