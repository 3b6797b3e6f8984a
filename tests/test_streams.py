"""Streams produce the same result regardless of batching and after a mid-batch failure.

The malformed lines are synthetic test data.
"""

import random
from dataclasses import replace
from functools import partial
from pathlib import Path

import pytest

from clickledger.sources.exports import SESSION_EXPORT
from clickledger.sources.tables import (
    CAMPAIGN_FEED,
    CAMPAIGNS,
    EXPORT_LINES,
    ORDERS,
    PRODUCTS,
    QUARANTINE,
    REJECTED_VISITS,
    SESSIONS,
    VISIT_FEED,
)
from clickledger.sources.warehouse import Warehouse
from clickledger.streaming import alerts, ingest, journeys, monitors, sql
from clickledger.streaming.batches import StreamConfig
from tests.awkward import make_edge_case_tables
from tests.faults import stopping_at
from tests.shop import (
    assert_matches_sql,
    make_basket,
    make_campaign,
    csv_line,
    list_data_files,
    day,
    export_lines,
    write_landing_file,
    make_order,
    make_campaign_request,
    run_sql,
    session,
    values,
    make_visit,
)


@pytest.fixture
def stream(spark, tmp_path, warehouse):
    return StreamConfig(
        Warehouse(spark, str(tmp_path / "landing")), warehouse, files_per_batch=1
    )


def land_shuffled_rows(stream, table):
    """Shuffle the edge-case rows into two landing files so that duplicates span both."""
    rows = make_edge_case_tables()[table.name]
    random.Random(3).shuffle(rows)
    for batch in (rows[::2], rows[1::2]):
        write_landing_file(stream.landing, table, batch)


def run_with_restart(start_query, table, method="append"):
    with stopping_at(table.name, method):
        start_query().awaitTermination()
    start_query().awaitTermination()


@pytest.mark.parametrize(
    "start, source, totals, definition",
    [
        (
            monitors.track_channels,
            SESSIONS,
            monitors.CHANNEL_TRAFFIC,
            sql.CHANNEL_DAILY_STREAM,
        ),
        (
            monitors.track_products,
            ORDERS,
            monitors.PRODUCT_SALES,
            sql.PRODUCT_DISCOUNT_STREAM,
        ),
    ],
    ids=["channels", "products"],
)
def test_totals_count_each_row_once(stream, awkward, start, source, totals, definition):
    land_shuffled_rows(stream, source)
    run_with_restart(partial(start, stream), totals.table, "replace")
    assert_matches_sql(totals.read(stream), awkward.root, definition)


def test_processing_time_trigger_ingests_new_files_while_running(stream):
    write_landing_file(stream.landing, SESSIONS, [session(1)])
    query = monitors.track_channels(replace(stream, every="100 milliseconds"))
    try:
        query.processAllAvailable()
        write_landing_file(stream.landing, SESSIONS, [session(1), session(2, on=-20)])
        # The first call may return based on a directory listing taken before the file landed.
        for _ in range(2):
            query.processAllAvailable()
    finally:
        query.stop()
    totals_df = monitors.CHANNEL_TRAFFIC.read(stream)
    assert values(totals_df, "report_date", "sessions") == [(day(-20), 1), (day(0), 1)]


def test_batch_replay_after_merge_is_idempotent(stream, awkward):
    land_shuffled_rows(stream, VISIT_FEED)
    run_with_restart(
        partial(monitors.track_sliding_windows, stream), monitors.LATE_VISITS
    )
    assert_matches_sql(
        monitors.SLIDING_TRAFFIC.read(stream), awkward.root, sql.SLIDING_CVR_STREAM
    )
    late_sql = f"""with {sql.COMPLETE_VISITS}
        select visit_id from visits where run_date - session_date > 2"""
    assert_matches_sql(
        stream.target.read(monitors.LATE_VISITS).select("visit_id"),
        awkward.root,
        late_sql,
    )


def test_each_visit_is_attributed_or_rejected_exactly_once(stream, awkward):
    land_shuffled_rows(stream, VISIT_FEED)
    start_query = partial(ingest.credit_arriving_visits, stream, awkward)
    run_with_restart(start_query, REJECTED_VISITS)
    attributed_df = stream.target.read(ingest.ATTRIBUTED_VISITS)
    actual_df = attributed_df.drop("session_date", "run_date", "live_campaigns")
    assert_matches_sql(actual_df, awkward.root, sql.ATTRIBUTE_STREAM)
    _, [(visit_count,)] = run_sql(
        awkward.root, "select count(distinct visit_id) from visit_feed"
    )
    assert (
        attributed_df.count() + stream.target.read(REJECTED_VISITS).count()
        == visit_count
    )


def test_sessions_and_orders_stay_consistent_after_failure_between_writes(
    stream, awkward
):
    start_query = partial(ingest.ingest_visits, stream, awkward)
    write_landing_file(
        stream.landing,
        VISIT_FEED,
        [make_visit(5, on=9, basket=make_basket()), make_visit(6, on=9)],
    )
    run_with_restart(start_query, ORDERS)
    write_landing_file(stream.landing, VISIT_FEED, [make_visit(7, on=10)])
    start_query().awaitTermination()
    write_landing_file(
        stream.landing,
        VISIT_FEED,
        [
            make_visit(5, on=9, basket=make_basket()),
            make_visit(1, basket=make_basket()),
        ],
    )
    start_query().awaitTermination()

    sessions_df = stream.target.read(SESSIONS)
    orders_df = stream.target.read(ORDERS)
    assert values(sessions_df, "session_no", "visit_id") == [
        (1, 5),
        (2, 6),
        (3, 7),
        (4, 1),
    ]
    assert values(orders_df, "order_no", "session_id") == [
        (1, "S0000001"),
        (2, "S0000004"),
    ]


def test_export_retry_preserves_source_duplicates_without_adding_rows(stream):
    files = {
        "sessions-1.csv": [csv_line(session(1))] * 2 + ["bad"],
        "orders-1.csv": [csv_line(make_order(1))],
    }
    write_landing_file(stream.landing, EXPORT_LINES, export_lines(files))
    run_with_restart(partial(ingest.ingest_exports, stream), ORDERS)
    counts = [
        stream.target.read(table).count() for table in (SESSIONS, ORDERS, QUARANTINE)
    ]
    assert counts == [2, 1, 1]


def test_csv_files_are_ingested_incrementally(stream):
    paths = [f"sessions.csv/day={index}/part-0.csv" for index in range(3)]
    for index, path in enumerate(paths):
        records = [
            ",".join(SESSION_EXPORT.header),
            csv_line(session(index, device="a\nb")),
            "bad",
        ]
        Path(stream.landing.root, path).parent.mkdir(parents=True)
        Path(stream.landing.root, path).write_text("\n".join(records))
        if index > 0:
            ingest.ingest_exports(
                replace(stream, files_per_batch=None)
            ).awaitTermination()
    sessions_df, quarantine_df = map(stream.target.read, (SESSIONS, QUARANTINE))
    assert values(sessions_df, "session_no", "device") == [
        (index, "a\nb") for index in range(3)
    ]
    assert values(quarantine_df, "file_name", "line_no") == [
        (path, 4) for path in paths
    ]


def test_running_ingest_attributes_visits_to_campaign_added_between_batches(
    stream, shop
):
    reference_data = shop().working_copy("shop", CAMPAIGNS, PRODUCTS)
    write_landing_file(stream.landing, VISIT_FEED, [make_visit(1)])
    query = ingest.ingest_visits(
        replace(stream, every="100 milliseconds"), reference_data
    )
    try:
        query.processAllAvailable()
        reference_data.append(
            CAMPAIGNS, shop(campaigns=[make_campaign(1)]).read(CAMPAIGNS)
        )
        write_landing_file(stream.landing, VISIT_FEED, [make_visit(2)])
        for _ in range(2):
            query.processAllAvailable()
    finally:
        query.stop()
    assert values(stream.target.read(SESSIONS), "campaign_id") == [None, "CMP0001"]


def test_backdated_campaign_is_registered_once_without_affecting_earlier_runs(
    stream, shop
):
    reference_data = shop(campaigns=[make_campaign(7, 20, 29)]).working_copy(
        "shop", CAMPAIGNS
    )
    write_landing_file(
        stream.landing,
        CAMPAIGN_FEED,
        [make_campaign_request(1, run=2, start_date=day(0))],
    )
    write_landing_file(
        stream.landing, VISIT_FEED, [make_visit(1, on=1), make_visit(2, on=1, run=2)]
    )
    run_with_restart(
        partial(ingest.follow_both_feeds, stream, reference_data),
        ingest.ATTRIBUTED_VISITS,
    )
    assert values(reference_data.read(CAMPAIGNS), "campaign_no") == [7, 8]
    attributed_df = stream.target.read(ingest.ATTRIBUTED_VISITS)
    assert values(attributed_df, "visit_id", "campaign_id") == [
        (1, None),
        (2, "CMP0008"),
    ]


def test_late_sessions_extend_merge_and_split_stored_journeys(stream, awkward):
    rows = make_edge_case_tables()[SESSIONS.name]
    random.Random(3).shuffle(rows)
    start_query = partial(journeys.track_journeys, stream, awkward)
    write_landing_file(stream.landing, SESSIONS, rows[60:])
    start_query().awaitTermination()
    write_landing_file(stream.landing, SESSIONS, rows[:60])
    run_with_restart(start_query, journeys.TOUCHES)
    actual_df = stream.target.read(journeys.JOURNEYS).drop(
        "last_session_id", "ended_on"
    )
    assert_matches_sql(actual_df, awkward.root, sql.JOURNEY_STREAM)


def test_new_order_rewrites_only_its_conversion_partition(stream):
    write_landing_file(
        stream.landing, SESSIONS, [session(n, on=n, converted=True) for n in range(5)]
    )
    write_landing_file(stream.landing, ORDERS, [])
    alerts.watch_orders(stream).awaitTermination()
    files_before = list_data_files(stream.target, alerts.ORDER_MATCHES)
    write_landing_file(stream.landing, ORDERS, [make_order(1, on=2)])
    alerts.watch_orders(stream).awaitTermination()
    (rewritten_file,) = files_before - list_data_files(
        stream.target, alerts.ORDER_MATCHES
    )
    assert str(day(1)) in rewritten_file


def test_orders_match_sessions_regardless_of_arrival_order(stream, awkward):
    land_shuffled_rows(stream, SESSIONS)
    land_shuffled_rows(stream, ORDERS)
    run_with_restart(
        partial(alerts.watch_orders, stream), alerts.ORDER_MATCHES, "replace_days"
    )
    matches_df = stream.target.read(alerts.ORDER_MATCHES).select(
        *alerts.ORDER_MATCHES.schema.names
    )
    assert_matches_sql(matches_df, awkward.root, sql.SESSION_ORDER_STREAM)


def test_budget_alert_is_emitted_once_across_restarts(stream, shop):
    reference_data = shop(campaigns=[make_campaign(1, budget_usd=3.3, cpc_usd=1.1)])
    start_query = partial(alerts.watch_budgets, stream, reference_data)
    clicks = [session(index, on=index, campaign_id="CMP0001") for index in range(5)]
    write_landing_file(stream.landing, SESSIONS, clicks[:1])
    start_query().awaitTermination()
    write_landing_file(stream.landing, SESSIONS, clicks[1:4])
    run_with_restart(start_query, alerts.CAMPAIGN_CLICKS, "replace")
    write_landing_file(stream.landing, SESSIONS, clicks[4:])
    start_query().awaitTermination()
    alerts_df = stream.target.read(alerts.BUDGET_ALERTS)
    assert values(alerts_df, *alerts_df.columns) == [("CMP0001", day(2), 3, 3.3, 3.3)]
