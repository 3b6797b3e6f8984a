"""Test the physical plan properties that keep queries fast on large tables."""

import re

import pytest

from clickledger.catalog import QUERIES

READ_ONLY_QUERIES = [
    name
    for name, query in QUERIES.items()
    if query.__module__.split(".")[1] in ("reports", "quality")
]


@pytest.fixture
def plan(spark, awkward, capsys):
    def explain(name):
        QUERIES[name](spark, awkward.root).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_read_only_queries_avoid_cross_joins_python_udfs_and_exact_percentiles(
    plan, name
):
    plan_text = plan(name)
    assert not any(
        node in plan_text for node in ("Cartesian", "NestedLoop", "Python", "Pandas")
    )
    assert not re.search(r"\b(partial_)?(percentile|median)\(", plan_text)


def test_week_scan_uses_partition_pruning_and_predicate_pushdown(plan):
    lines = plan("partition_pruned_scan").splitlines()
    assert any(
        line.startswith("PartitionFilters") and "2024-02-26" in line for line in lines
    )
    assert any(
        line.startswith("PushedFilters") and "In(channel" in line for line in lines
    )


def test_channel_daily_avoids_joins_and_prunes_session_columns(plan):
    plan_text = plan("channel_daily")
    assert "Join" not in plan_text
    assert (
        "struct<session_ts:timestamp_ntz,channel:string,converted:boolean>" in plan_text
    )


def test_top_campaigns_applies_group_limit_before_shuffle(plan):
    assert "row_number(), 5, Partial" in plan("top_campaigns")


def test_duplicates_are_dropped_before_shuffle(plan):
    assert "row_number(), 1, Partial" in plan("session_order_join")


@pytest.mark.usefixtures("as_if_large")
def test_attribution_avoids_collect_list_for_large_campaign_tables(plan):
    assert "collect_list" not in plan("attribute_visits")


@pytest.mark.usefixtures("as_if_large")
def test_session_order_join_uses_single_join_with_skewed_keys(plan):
    assert (
        len(re.findall(r"Left keys \[\d\]: \[session_id", plan("session_order_join")))
        == 1
    )
