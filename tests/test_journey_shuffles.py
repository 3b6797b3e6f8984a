"""Tests that journey jobs shuffle only the rows and columns they need. All data is synthetic."""

import re
from contextlib import nullcontext

import pytest

from clickledger import streaming
from clickledger.operators import joins, journeys
from clickledger.reports import visitors as reports
from clickledger.session import overriding
from clickledger.sources.tables import ORDERS, SESSIONS, VISITORS
from clickledger.sources.warehouse import Warehouse
from clickledger.streaming.batches import StreamConfig
from clickledger.streaming.journeys import JOURNEYS, track_journeys
from tests.faults import plans_for_large_tables
from tests.shop import write_landing_file, make_order, session, values


@pytest.fixture
def shuffles(spark, monkeypatch, capsys):
    """Record the first partition key and columns of each hash shuffle in checkpointed plans."""
    dataframe_cls, recorded = type(spark.range(0)), []
    original_checkpoint = dataframe_cls.checkpoint
    exchange_pattern = (
        r"\) Exchange\nInput \[\d+\]: \[(.*)\]\nArguments: hashpartitioning\((\w+)"
    )

    def checkpoint_spy(df):
        df.explain("formatted")
        for columns, key in re.findall(exchange_pattern, capsys.readouterr().out):
            recorded.append((key, set(re.findall(r"(\w+)#", columns))))
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_spy)
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield recorded


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    """Return a function that writes sessions to the landing zone and runs the journey stream."""
    config = StreamConfig(Warehouse(spark, str(tmp_path / "landing")), warehouse)

    def ingest_sessions(source, sessions):
        write_landing_file(config.landing, SESSIONS, sessions)
        track_journeys(config, source).awaitTermination()

    return ingest_sessions


@pytest.fixture(params=["small", "large"])
def either_plan(request, spark):
    with plans_for_large_tables(spark) if request.param == "large" else nullcontext():
        yield


@pytest.fixture(scope="module")
def odd_tables(shop):
    """Return sessions, orders and visitors that cover edge cases.

    Visitor 1 orders twice in one journey and then returns; visitor 2 never orders. Two sessions
    have no visitor, two orders have no matching session, and all sessions and orders are duplicated.
    """
    channels = ["a", "", "b", "c", "a", "a", "d", "e"]
    sessions = [
        session(n, on=n, channel=name, converted=n == 2)
        for n, name in enumerate(channels)
    ]
    source = shop(
        web_sessions=sessions * 2,
        web_orders=[make_order(n, revenue_usd=10.0) for n in (1, 2, 6, 98, 99)] * 2,
        session_visitors=make_session_visitors([1, 1, 1, 1, 2, 2, None]),
    )
    sessions, orders, visitors = read_journey_inputs(source)
    return sessions, orders.replace("S0000099", None, "session_id"), visitors


def read_journey_inputs(source):
    return [source.read(table) for table in (SESSIONS, ORDERS, VISITORS)]


def make_session_visitors(visitor_ids):
    return [
        {"session_id": f"S{n:07}", "visitor_id": visitor_id}
        for n, visitor_id in enumerate(visitor_ids)
    ]


def test_batch_splits_and_aggregates_journeys_in_one_shuffle(
    shop, warehouse, deliver, shuffles
):
    deliver(
        shop(session_visitors=make_session_visitors([1, 1, 2])),
        [session(n) for n in range(4)],
    )
    assert values(warehouse.read(JOURNEYS), "visitor_id", "sessions") == [
        (None, 1),
        (1, 2),
        (2, 1),
    ]
    assert [key for key, columns in shuffles if "channel" in columns].count(
        "visitor_id"
    ) == 1
    assert not any(columns & {"journey", "campaign_id"} for _, columns in shuffles)


def test_late_session_join_excludes_unaffected_journeys(
    shop, warehouse, deliver, rows_given_to
):
    source = shop(session_visitors=make_session_visitors([*range(50), 7]))
    deliver(source, [session(n) for n in range(50)])
    join_row_counts = rows_given_to(streaming.journeys, "without_keys")
    deliver(source, [session(50)])
    assert values(warehouse.read(JOURNEYS), "sessions") == [1] * 49 + [2]
    assert join_row_counts == [1]


def test_saturated_bloom_filter_does_not_drop_or_duplicate_journeys(
    shop, warehouse, deliver, monkeypatch
):
    monkeypatch.setattr(joins, "SIEVE_WORDS", 1)
    # Every second session is redelivered. Most have no visitor; one has an empty ID and channel.
    sessions = [*map(session, range(200)), session(0, session_id="", channel="")]
    source = shop(session_visitors=make_session_visitors([1, 1, None]) * 2)
    deliver(source, sessions)
    deliver(source, sessions[::2] * 2)
    anonymous_journeys = [(f"S{n:07}", None, 1) for n in range(2, 200)]
    actual = values(
        warehouse.read(JOURNEYS), "first_session_id", "visitor_id", "sessions"
    )
    assert actual == [("", None, 1), ("S0000000", 1, 2), *anonymous_journeys]


def test_skew_detection_ignores_other_visitors_in_a_hot_bucket(spark, monkeypatch):
    monkeypatch.setattr(journeys, "BLOCK_ROWS", 4)
    monkeypatch.setattr(journeys, "BUCKETS_PER_TASK", 1)
    visitor_ids = [*range(50)] * 4 + [7] + [None] * 9
    df = spark.createDataFrame(
        [(visitor_id,) for visitor_id in visitor_ids], "visitor_id bigint"
    )
    assert values(journeys._find_skewed_visitors(df), "visitor_id", "size") == [(7, 5)]


def test_only_sessions_leading_to_an_order_are_joined_to_orders(
    shop, shuffles, rows_given_to
):
    source = shop(
        web_sessions=[session(n, on=n) for n in range(40)],
        web_orders=[make_order(2)],
        session_visitors=make_session_visitors(n // 4 for n in range(36)),
    )
    staged_row_counts = rows_given_to(reports, "stage")
    touches = reports.order_touches(*read_journey_inputs(source))
    assert values(touches, "session_id") == ["S0000000", "S0000001", "S0000002"]
    assert staged_row_counts == [3, 3]
    assert shuffles.count(("session_id", {"session_id", "visitor_id"})) == 1


@pytest.mark.usefixtures("either_plan")
def test_order_touches_handles_edge_cases(odd_tables):
    touches = reports.order_touches(*odd_tables)
    assert values(
        touches, "order_id", "session_id", "channel", "first_touch", "last_touch"
    ) == [
        ("ORD0000001", "S0000000", "a", 1, 0),
        ("ORD0000001", "S0000001", "", 0, 1),
        ("ORD0000002", "S0000000", "a", 1, 0),
        ("ORD0000002", "S0000001", "", 0, 0),
        ("ORD0000002", "S0000002", "b", 0, 1),
        ("ORD0000006", "S0000006", "d", 1, 1),
        ("ORD0000098", None, "email", 1, 1),
        ("ORD0000099", None, "email", 1, 1),
    ]


def test_conversion_paths_avoids_reshuffling_journeys(odd_tables, shuffles):
    reports.conversion_paths(*odd_tables)
    assert shuffles.count(("session_id", {"session_id", "visitor_id"})) == 1
    assert not any(columns & {"journey", "campaign_id"} for _, columns in shuffles)


@pytest.mark.usefixtures("either_plan")
def test_conversion_paths_handles_edge_cases(odd_tables):
    paths = reports.conversion_paths(*odd_tables)
    assert values(
        paths, "path", "journeys", "sessions", "revenue_usd", "median_hours"
    ) == [
        ("a", 1, 2, 0.0, None),
        ("a >  > b", 1, 3, 20.0, 48.0),
        ("c", 1, 1, 0.0, None),
        ("d", 1, 1, 10.0, None),
        ("e", 1, 1, 0.0, None),
    ]
