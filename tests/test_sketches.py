"""Test that approximate reports match exact results within their documented error bounds."""

import pandas as pd
import pytest

from clickledger.reports import queries, sketches


@pytest.fixture(params=["awkward", "sample"])
def folder(request, awkward, samples):
    return awkward.root if request.param == "awkward" else str(samples / "sf0.1")


@pytest.fixture
def sessions(folder):
    return pd.read_parquet(f"{folder}/web_sessions.parquet")


def test_quantiles_are_observed_values_within_rank_error(spark, folder, sessions):
    valid_df = sessions.dropna(subset="session_duration_s").fillna({"device": "(null)"})
    groups = valid_df.groupby(["channel", "device", "converted"]).session_duration_s
    actual = (
        queries.engagement_quantiles_approx(spark, folder).fillna("(null)").collect()
    )
    assert len(actual) == groups.ngroups
    for row in actual:
        durations = groups.get_group((row.channel, row.device, row.converted))
        assert row.sessions == len(durations)
        for name, quantile in sketches.QUANTILES.items():
            assert (durations == row[name]).any()
            assert (durations < row[name]).sum() <= (
                quantile + 0.005
            ) * row.sessions + 1
            assert (durations <= row[name]).sum() >= (
                quantile - 0.005
            ) * row.sessions - 1


def test_distinct_counts_are_within_five_percent(spark, folder, sessions):
    month = sessions.session_ts.dt.to_period("M").dt.start_time.dt.date
    groups = dict(list(sessions.groupby(["channel", month])))
    groups |= {(channel, None): group for channel, group in sessions.groupby("channel")}
    actual = queries.distinct_counts_approx(spark, folder).collect()
    assert len(actual) == len(groups)
    for row in actual:
        group = groups[row.channel, row.month_start]
        exact = [group.session_id.nunique(), group.campaign_id.nunique()]
        assert row.row_count == len(group)
        assert [row.distinct_sessions, row.distinct_campaigns] == pytest.approx(
            exact, 0.05, 2
        )


def test_distinct_counts_ignore_duplicates_and_row_order(spark):
    sessions = spark.range(30_000, numPartitions=1).selectExpr(
        "string(id) as session_id",
        "string(id % 5000) as campaign_id",
        "'email' as channel",
        "date'2024-02-29' as session_date",
    )
    duplicated_df = (
        sessions.union(sessions).coalesce(1).sortWithinPartitions("session_id")
    )
    counts, counts_with_duplicates = (
        set(
            sketches.distinct_counts(sketches.daily_sketches(df))
            .drop("row_count")
            .collect()
        )
        for df in (sessions, duplicated_df)
    )
    assert counts == counts_with_duplicates


def assert_finds_heavy_campaigns(result, sessions):
    counts = sessions.groupby(["channel", "campaign_id"]).size()
    totals = counts.groupby("channel").transform("sum")
    actual = result.toPandas().set_index(["channel", "campaign_id"])
    required, allowed = (
        set(counts.index[counts >= share * totals]) for share in (0.01, 0.005)
    )
    assert required and required <= set(actual.index) <= allowed
    assert (actual.channel_sessions == totals[actual.index]).all()
    errors = (actual.estimated_sessions - counts[actual.index]).abs()
    assert (errors <= 0.005 * totals[actual.index]).all()


def test_heavy_campaigns(spark, folder, sessions):
    assert_finds_heavy_campaigns(
        queries.heavy_campaigns_approx(spark, folder), sessions
    )


def test_heavy_campaigns_when_cardinality_exceeds_sketch_capacity(spark):
    sessions = spark.range(100_000, numPartitions=5).selectExpr(
        "'email' as channel",
        """case when id < 1000 then 'early' when id % 100 = 0 or id % 1000 = 1 then 'steady'
            when id % 250 = 2 then 'light' else string(id) end as campaign_id""",
    )
    assert_finds_heavy_campaigns(
        sketches.heavy_campaigns(sessions), sessions.toPandas()
    )
