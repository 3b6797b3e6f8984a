"""Test that full-table rewrites sort only the necessary rows. All data is synthetic."""

import pytest

from clickledger.operators import joins, journeys
from clickledger.plans import deliveries, loading, queries, upkeep
from clickledger.session import (
    TASK_ROWS,
    halve_shuffle_partition_size,
    overriding,
    scale_partitions_for_rows,
)
from clickledger.sources.tables import EXPORT_LINES, SESSIONS
from clickledger.sources.warehouse import Warehouse
from clickledger.streaming.batches import StreamConfig
from clickledger.streaming.journeys import JOURNEYS, track_journeys
from tests.shop import (
    make_campaign,
    csv_line,
    day,
    export_lines,
    write_landing_file,
    make_order,
    session,
    values,
)


def test_partition_count_scales_with_rows_and_never_decreases(spark):
    keys = ("spark.sql.shuffle.partitions", "spark.sql.files.minPartitionNum")
    before = [spark.conf.get(key) for key in keys]
    with scale_partitions_for_rows(spark, 900 * TASK_ROWS), scale_partitions_for_rows(
        spark, 1
    ):
        assert [spark.conf.get(key) for key in keys] == ["900", "900"]
    assert [spark.conf.get(key) for key in keys] == before


def test_halving_partition_size_doubles_partition_count_and_halves_advisory_size(spark):
    keys = (
        "spark.sql.shuffle.partitions",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    )
    with overriding(spark, dict(zip(keys, ["5", "1k"]))):
        with halve_shuffle_partition_size(spark):
            assert [spark.conf.get(key) for key in keys] == ["10", "512"]
        assert [spark.conf.get(key) for key in keys] == ["5", "1k"]


@pytest.mark.parametrize("words", [1, joins.SIEVE_WORDS])
def test_duplicate_prefilter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words
):
    monkeypatch.setattr(joins, "SIEVE_WORDS", words)
    df = spark.range(330).selectExpr("id", "nullif(id % 300, 0) as key")
    unique_ids, candidate_ids = (
        values(part, "id") for part in joins.split_possible_duplicates(df, ["key"])
    )
    assert sorted(unique_ids + candidate_ids) == list(range(330))
    assert unique_ids and set(unique_ids) <= set(range(30, 300))


def test_reload_sorts_only_lines_with_duplicate_ids(spark, shop, rows_given_to):
    sessions = [session(n) for n in [*range(50), 7, 7]]
    source = shop(
        campaigns=[make_campaign(1)], web_sessions=sessions, web_orders=[make_order(1)]
    )
    sort_row_counts = [
        rows_given_to(module, "one_line_per_id") for module in (loading, queries)
    ]
    counts = queries.load_row_counts(spark, source.root).filter("dataset = 'sessions'")
    assert values(counts, "rows_exported", "rows_loaded", "rows_superseded") == [
        (52, 50, 2)
    ]
    assert [sum(sizes) for sizes in sort_row_counts] == [3, 3]


def test_load_keeps_latest_valid_line_regardless_of_id_quoting(shop, warehouse):
    ids = ["a", '"a"', '"b,1"', '"b,2"', '"b,1"', '"c""d"', "cd", "e"]
    payloads = [
        csv_line(session(1, pages_viewed=n)).partition(",")[2] for n in range(len(ids))
    ]
    lines = [f"{raw_id},{payload}" for raw_id, payload in zip(ids, payloads)]
    source = shop(export_lines=export_lines({"sessions-1.csv": [*lines, "e,cut off"]}))
    loading.load_valid_lines(source.read(EXPORT_LINES), warehouse, day(0))
    loaded = values(warehouse.read(SESSIONS), "session_id", "pages_viewed")
    assert loaded == [("a", 1), ("b,1", 4), ("b,2", 3), ('c"d', 5), ("cd", 6), ("e", 7)]


@pytest.mark.usefixtures("as_if_large")
def test_large_merge_sorts_only_incoming_and_duplicate_session_ids(
    shop, warehouse, rows_given_to
):
    exported = [
        session(1),
        session(2, pages_viewed=9),
        session(48, pages_viewed=9),
        session(50),
    ]
    source = shop(
        web_sessions=[session(n) for n in [*range(50), 7, 48]],
        export_lines=export_lines(
            {"sessions-1.csv": [csv_line(row) for row in exported]}
        ),
    )
    sort_row_counts = rows_given_to(deliveries, "first_per_key")
    join_row_counts = rows_given_to(deliveries, "without_keys")
    deliveries.merge_sessions(source, source.read(EXPORT_LINES), day(9), into=warehouse)
    merged = values(warehouse.read(SESSIONS), "session_no", "pages_viewed")
    assert merged == [(n, 9 if n in (2, 48) else 3) for n in range(51)]
    assert (sort_row_counts, join_row_counts) == ([4, 4], [3])


def test_merge_keeps_false_positives_from_saturated_prefilter(
    shop, warehouse, monkeypatch
):
    monkeypatch.setattr(joins, "SIEVE_WORDS", 1)
    exported = [csv_line(session(n, pages_viewed=9)) for n in range(0, 200, 2)]
    source = shop(
        web_sessions=[session(n) for n in [*range(200), *range(10)]],
        export_lines=export_lines({"sessions-1.csv": exported}),
    )
    deliveries.merge_sessions(source, source.read(EXPORT_LINES), day(9), into=warehouse)
    merged = values(warehouse.read(SESSIONS), "session_no", "pages_viewed")
    assert merged == [(n, 3 if n % 2 else 9) for n in range(200)]


def test_journeys_split_only_skewed_visitors_into_blocks_and_ignore_duplicates(
    spark, shop, warehouse, tmp_path, monkeypatch, rows_given_to
):
    monkeypatch.setattr(journeys, "BLOCK_ROWS", 4)
    visitor_ids = [1] * 9 + [2] * 4 + [3, None, None]
    sessions = [
        session(n, on=n, converted=n in (5, 10)) for n in range(len(visitor_ids))
    ]
    visitors = [
        {"session_id": f"S{n:07}", "visitor_id": visitor_id}
        for n, visitor_id in enumerate(visitor_ids)
    ]
    source = shop(session_visitors=visitors * 2)
    config = StreamConfig(Warehouse(spark, str(tmp_path / "landing")), warehouse)
    numbered_row_counts = rows_given_to(journeys, "number_rows")
    for batch in (sessions[:10] + sessions[11:], sessions[10:12] + sessions[-1:]):
        write_landing_file(config.landing, SESSIONS, batch)
        track_journeys(config, source).awaitTermination()
    expected_sizes = {0: 6, 6: 3, 9: 2, 11: 2, 13: 1, 14: 1, 15: 1}
    actual = values(warehouse.read(JOURNEYS), "first_session_id", "sessions")
    assert actual == [(f"S{n:07}", size) for n, size in expected_sizes.items()]
    assert numbered_row_counts == [9]


def test_compaction_sorts_only_possible_duplicates_and_scales_partitions(
    shop, warehouse, monkeypatch, rows_given_to
):
    monkeypatch.setattr("clickledger.session.TASK_ROWS", 2)
    original_replace_days = Warehouse.replace_days
    partition_counts = []

    def replace_days_spy(target, table, df):
        partition_counts.append(joins.get_shuffle_partitions(df))
        return original_replace_days(target, table, df)

    monkeypatch.setattr(Warehouse, "replace_days", replace_days_spy)
    sort_row_counts = rows_given_to(upkeep, "first_per_key")
    # These rows differ, but their hashes collide because the hash function skips nulls.
    colliding_rows = [
        session(60, device="x", country=None),
        session(60, device=None, country="x"),
    ]
    source = shop(
        web_sessions=[*(session(n) for n in [*range(50), 7, 7]), *colliding_rows]
    )
    assert upkeep.compact(source, SESSIONS, into=warehouse) == 52
    assert (sort_row_counts, partition_counts) == ([5], [27])
