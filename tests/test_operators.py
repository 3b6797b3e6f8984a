"""Test shared operators and helpers against plain Python reference implementations."""

import itertools
import math
from collections import Counter
from contextlib import ExitStack
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from clickledger import scratch
from clickledger.functions import money, stats, text
from clickledger.functions.ids import SESSION_IDS
from clickledger.operators import joins
from clickledger.operators.attribution import reattribute_sessions
from clickledger.operators.ordering import number_rows, with_running_totals
from clickledger.operators.spend import spend_daily
from clickledger.plans.queries import attribute_visits
from clickledger.quality.keys import id_sequence_gaps, prefilter_order_sessions
from clickledger.quality.values import attribution_violations
from clickledger.reports import schedule, views
from clickledger.session import overriding
from clickledger.sources.tables import CAMPAIGNS, ORDERS, SESSIONS
from tests.shop import (
    make_campaign,
    day,
    make_timestamp,
    make_order,
    session,
    values,
    make_visit,
)


def make_numbers_df(spark, *items):
    return spark.range(1).select(F.explode(F.lit(list(items))).alias("n"))


def test_integer_division_rounding_modes(spark):
    n, divisor = F.col("id"), F.lit(4)
    divide_fns = (money.floor_divide, money.divide_half_even, money.divide_half_away)
    assert values(
        spark.range(-11, 12), n, *[divide(n, divisor) for divide in divide_fns]
    ) == [
        (i, i // 4, round(Fraction(i, 4)), (Decimal(i) / 4).quantize(1, ROUND_HALF_UP))
        for i in range(-11, 12)
    ]


def test_formatters_round_exact_values_half_to_even(spark):
    formatted_df = spark.range(1).select(
        *[
            text.format_percent(F.lit(numerator), F.lit(20_000))
            for numerator in (1101, 1103, 0)
        ],
        *[text.format_dollars(F.lit(cents)) for cents in (123_456_750, 250)],
    )
    assert tuple(formatted_df.first()) == (
        "5.50%",
        "5.52%",
        "0.00%",
        "$1,234,568",
        "$2",
    )


def test_ids_are_zero_padded_without_truncation(spark):
    formatted_df = make_numbers_df(spark, 42, 123_456_789).select(
        SESSION_IDS.spell(F.col("n")).alias("id")
    )
    assert values(formatted_df, "id") == ["S0000042", "S123456789"]


def test_id_parsing_accepts_only_prefix_and_digits(spark):
    ids = make_numbers_df(
        spark, "S007", "S", "S-1", "S 1", "S1\n", "s1", "S1.0", "S" + "9" * 20
    )
    assert values(ids.toDF("session_id"), SESSION_IDS.number()) == [None] * 7 + [7]


def test_special_functions(spark):
    points = make_numbers_df(spark, 1e-4, 0.5, 1.96, 7.0, 1e9)
    exprs = [F.expr(stats.log_gamma("n")), F.expr(stats.digamma("n"))]
    actual = values(points, "n", *exprs, stats.two_sided_p_value(points.n))
    for x, log_gamma, digamma, p_value in actual:
        step = x * 1e-5
        assert log_gamma == pytest.approx(math.lgamma(x), 1e-12, 1e-10)
        assert digamma == pytest.approx(
            (math.lgamma(x + step) - math.lgamma(x - step)) / 2 / step
        )
        assert p_value == pytest.approx(math.erfc(x / math.sqrt(2)), abs=1.5e-7)


@pytest.mark.usefixtures("as_if_large")
def test_row_numbers_and_running_totals_span_range_partitions(spark):
    df = spark.range(500, numPartitions=7).selectExpr(
        "id", "if(id % 9 = 0, id % 2, 5) as key"
    )
    numbered_df = number_rows(df, [F.desc("id")], "place", after=2**40)
    assert values(numbered_df, "id", "place") == [
        (n, 2**40 + 500 - n) for n in range(500)
    ]

    totals_df = with_running_totals(df, ["id"], {"ids": F.col("id")}, within=["key"])
    actual = values(totals_df, "key", "id", "ids_so_far", "ids_in_all")
    for _, group in itertools.groupby(actual, key=lambda row: row[0]):
        _, ids, running_totals, totals = zip(*group)
        assert running_totals == tuple(itertools.accumulate(ids)) and set(totals) == {
            sum(ids)
        }


def test_detects_id_gaps_across_word_and_block_boundaries(spark):
    boundaries = [0, 64, 128, 2**22, 2**23, 2**43, 2**50, 2**63 - 3]
    ids = sorted(
        {base + offset for base in boundaries for offset in (-1, 0, 2)}
        - {-1, 128, 2**23}
    )
    sessions = make_numbers_df(spark, *[f"S{n}" for n in ids], "S000063", "other").toDF(
        "session_id"
    )
    assert values(id_sequence_gaps(sessions), "gap_start", "gap_end", "missing") == [
        (a + 1, b - 1, b - a - 1) for a, b in itertools.pairwise(ids) if b > a + 1
    ]


@pytest.mark.parametrize("most_bytes, spare", [(10_000, []), (100, []), (-1, [21, 22])])
def test_prefilter_keeps_all_buyers_at_any_broadcast_limit(
    shop, monkeypatch, most_bytes, spare
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", most_bytes)
    source = shop(
        web_sessions=[session(n, converted=n < 20) for n in range(30)],
        web_orders=[make_order(n) for n in [*range(1, 21), 23]],
    )
    filtered_df = prefilter_order_sessions(source.read(SESSIONS), source.read(ORDERS))
    assert values(filtered_df, SESSION_IDS.number()) == [*range(21), *spare, 23]


def test_visits_are_attributed_evenly_within_campaign_window_only(spark, shop):
    inside = [
        make_visit(
            n, session_ts=[make_timestamp(1, 0, 0), make_timestamp(3, 23, 59)][n % 2]
        )
        for n in range(6)
    ]
    outside = [
        make_visit(7, session_ts=make_timestamp(0, 23, 59)),
        make_visit(8, session_ts=make_timestamp(4, 0, 0)),
    ]
    source = shop(
        campaigns=[make_campaign(n, 1, 3) for n in (1, 2, 3)],
        visit_feed=inside + outside,
    )
    visit_counts = Counter(values(attribute_visits(spark, source.root), "campaign_id"))
    assert visit_counts == {None: 2, "CMP0001": 2, "CMP0002": 2, "CMP0003": 2}


def test_remainder_cents_are_allocated_to_earliest_days(shop):
    spend = spend_daily(shop(campaigns=[make_campaign(1, -1, 1)]).read(CAMPAIGNS))
    expected = [(day(-1), 3334), (day(0), 3333), (day(1), 3333)]
    assert values(spend, "spend_date", "spend_cents") == expected


def test_open_ended_campaign_is_not_exploded_by_day(shop):
    source = shop(
        campaigns=[make_campaign(1, end_date=date.max), make_campaign(2, 5, 9)]
    )
    num_days = (date.max - day(0)).days + 1
    assert values(schedule.campaign_overlap(source.read(CAMPAIGNS)), "solo_days") == [
        0,
        num_days - 5,
    ]


def test_reattribution_corrects_exactly_the_sessions_with_violations(awkward):
    sessions = awkward.read(SESSIONS)
    campaigns = awkward.read(CAMPAIGNS)
    reattributed_df = scratch.materialize(reattribute_sessions(sessions, campaigns))
    invalid_ids = values(attribution_violations(sessions, campaigns), "session_id")
    assert (
        invalid_ids
        and values(reattributed_df.filter("corrected"), "session_id") == invalid_ids
    )
    assert attribution_violations(reattributed_df, campaigns).isEmpty()


def test_views_support_cpc_spend_and_revenue_based_roi(shop):
    source = shop(
        campaigns=[make_campaign(1, cpc_usd=2.45)],
        web_sessions=[session(1, campaign_id="CMP0001")],
        web_orders=[make_order(1, campaign_id="CMP0001")],
    )
    campaigns, sessions, orders = map(source.read, (CAMPAIGNS, SESSIONS, ORDERS))
    assert values(views.channel_daily(sessions, orders, campaigns, "cpc"), "roas") == [
        10
    ]
    assert values(
        views.campaign_roas(campaigns, sessions, orders, "revenue"), "roi"
    ) == [-0.755]


def test_scratch_files_use_configured_checkpoint_dir(spark):
    scratch.materialize(spark.range(1))
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert scratch.new_scratch_path(spark, "job").startswith(checkpoint_dir)
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_overridden_config_is_restored_on_error(spark):
    before = spark.conf.getAll
    overrides = {"spark.sql.shuffle.partitions": "3", "x.y": "1"}
    with pytest.raises(KeyError), overriding(spark, overrides):
        raise KeyError
    assert spark.conf.getAll == before


def test_config_override_persists_until_last_overlapping_context_exits(spark):
    first, second = ExitStack(), ExitStack()
    for stack in (first, second):
        stack.enter_context(overriding(spark, {"x.y": "1"}))
    first.close()
    assert spark.conf.get("x.y") == "1"
    second.close()
    assert spark.conf.get("x.y", None) is None
