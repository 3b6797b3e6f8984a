"""Tests for dashboard views and journey reports on small datasets with hand-calculated results."""

import pytest

from clickledger.catalog import QUERIES
from tests.shop import make_campaign, day, make_timestamp, make_order, session, values


def make_session_visitor(session_no, visitor_id):
    return {"session_id": f"S{session_no:07}", "visitor_id": visitor_id}


def collect_query_rows(spark, source, query_name):
    result_df = QUERIES[query_name](spark, source.root)
    rows = values(result_df, *result_df.columns)
    return [
        tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in rows
    ]


@pytest.fixture(scope="module")
def sale(shop):
    """Create a two-day, $30 campaign whose 20% discount lifts conversion from 25% to 50%."""
    campaign_fields = {"campaign_id": "CMP0001", "discount_pct": 0.2}
    amounts = {"final_price_usd": 19.6, "revenue_usd": 58.8, "gross_margin_usd": 44.1}
    return shop(
        campaigns=[make_campaign(1, 1, 2, budget_usd=30.0, discount_pct=0.2)],
        web_sessions=[
            *[session(n, converted=n == 1) for n in range(1, 5)],
            *[session(n, on=1, converted=n == 5, **campaign_fields) for n in (5, 6)],
        ],
        web_orders=[
            make_order(1, gross_margin_usd=14.7),
            make_order(5, 1, quantity=3, **campaign_fields, **amounts),
        ],
    )


def test_channel_daily_includes_days_with_only_sales_or_only_spend(spark, sale):
    assert collect_query_rows(spark, sale, "channel_daily") == [
        (day(0), "email", 4, 1, 0.25, 1, 24.5, 0.0, None),
        (day(1), "email", 2, 1, 0.5, 1, 58.8, 15.0, 3.92),
        (day(2), "email", 0, 0, None, 0, 0.0, 15.0, 0.0),
    ]


def test_elasticity_is_cvr_lift_divided_by_relative_price_change(spark, sale):
    result_df = QUERIES["discount_elasticity"](spark, sale.root).filter(
        "discount_pct > 0"
    )
    assert values(result_df, "sessions", "cvr", "cvr_lift", "implied_elasticity") == [
        (2, 0.5, 1, -5)
    ]


def test_campaign_roas_and_roi_are_relative_to_budget(spark, sale):
    result_df = QUERIES["campaign_roas"](spark, sale.root)
    (actual,) = values(result_df, "sessions", "orders", "roas", "roi", "cost_per_order")
    assert actual == pytest.approx((2, 1, 1.96, 0.47, 30))


def test_total_discount_is_unit_discount_times_quantity(spark, sale):
    assert collect_query_rows(spark, sale, "product_discount_summary") == [
        ("relay", 0.0, 1, 1, 24.5, 14.7, 0.6, 0.0),
        ("relay", 0.2, 1, 3, 58.8, 44.1, 0.75, 14.7),
    ]


@pytest.fixture(scope="module")
def visitors(shop):
    """Create two visitors. The first converts via channels a, b, b, c. The second visits via a,
    via b exactly 720 hours later, and via d after a gap one minute longer, starting a new journey.
    """
    first_touches = [(0, "a"), (7, "b"), (7, "b"), (14, "c")]
    rows = [
        session(n, offset, channel=channel, converted=n == 3)
        for n, (offset, channel) in enumerate(first_touches)
    ]
    second_touches = [
        (make_timestamp(20), "a"),
        (make_timestamp(50), "b"),
        (make_timestamp(80, minute=1), "d"),
    ]
    rows += [
        session(n, session_ts=ts, channel=channel)
        for n, (ts, channel) in enumerate(second_touches, 4)
    ]
    return shop(
        web_sessions=rows * 2,
        web_orders=[make_order(3, on=14, channel="c", revenue_usd=90.0)] * 2,
        session_visitors=[make_session_visitor(n, 1 + n // 4) for n in range(7)],
    )


def test_paths_collapse_repeated_channels_and_split_on_inactivity_gap(spark, visitors):
    assert collect_query_rows(spark, visitors, "conversion_paths") == [
        ("a > b", 1, 2, 0, 0.0, 0.0, None),
        ("a > b > c", 1, 4, 1, 1.0, 90.0, 336.0),
        ("d", 1, 1, 0, 0.0, 0.0, None),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_median_time_to_convert_averages_middle_two_converted_journeys(spark, shop):
    """Four visitors convert after 1, 1, 2 and 9 days, and a fifth returns without converting."""
    return_days = [1, 1, 2, 9, 20]
    first_visits = [session(n, 0) for n in range(5)]
    return_visits = [
        session(n + 5, offset, converted=n < 4) for n, offset in enumerate(return_days)
    ]
    source = shop(
        web_sessions=first_visits + return_visits,
        session_visitors=[make_session_visitor(n, 1 + n % 5) for n in range(10)],
    )
    assert collect_query_rows(spark, source, "conversion_paths") == [
        ("email", 5, 10, 4, 0.8, 0.0, 36.0)
    ]


@pytest.mark.usefixtures("as_if_large")
def test_each_order_is_attributed_across_all_touchpoints_of_long_journey(spark, shop):
    """Twenty $10 orders follow ten sessions on channel a and thirty on b with the same timestamp."""
    source = shop(
        web_sessions=[
            session(n, channel="ab"[n >= 10], converted=n == 39) for n in range(40)
        ],
        web_orders=[
            make_order(39, order_id=f"ORD{n:07}", revenue_usd=10.0) for n in range(20)
        ],
        session_visitors=[make_session_visitor(n, 1) for n in range(40)],
    )
    revenue_by_model = {}
    for model, *_, revenue in collect_query_rows(
        spark, source, "multi_touch_attribution"
    ):
        revenue_by_model.setdefault(model, []).append(revenue)
    assert revenue_by_model["linear"] == revenue_by_model["time_decay"] == [50, 150]
    assert (revenue_by_model["first_touch"], revenue_by_model["last_touch"]) == (
        [200, 0],
        [0, 200],
    )


def test_each_attribution_model_allocates_expected_revenue(spark, visitors):
    revenue_by_model = {}
    for model, *_, revenue in collect_query_rows(
        spark, visitors, "multi_touch_attribution"
    ):
        revenue_by_model.setdefault(model, []).append(revenue)
    assert revenue_by_model == {
        "first_touch": [90, 0, 0],
        "last_touch": [0, 0, 90],
        "linear": [22.5, 45, 22.5],
        "time_decay": [10, 40, 40],
        "position": [36, 18, 36],
    }


def test_channels_on_sole_converting_path_have_full_removal_effect(spark, visitors):
    one_third = round(1 / 3, 9)
    assert collect_query_rows(spark, visitors, "markov_attribution") == [
        ("a", 2, 1, one_third),
        ("b", 2, 1, one_third),
        ("c", 1, 1, one_third),
        ("d", 1, 0, 0),
    ]


def test_removal_effect_handles_cycles(spark, shop):
    """Paths a > b > a and a both convert. P(a -> b) is 1/3, so b's removal effect is 1/3."""
    touches = [(1, "a", False), (1, "b", False), (1, "a", True), (2, "a", True)]
    source = shop(
        web_sessions=[
            session(n, channel=channel, converted=converted)
            for n, (_, channel, converted) in enumerate(touches)
        ],
        session_visitors=[
            make_session_visitor(n, visitor_id)
            for n, (visitor_id, _, _) in enumerate(touches)
        ],
    )
    actual = collect_query_rows(spark, source, "markov_attribution")
    assert actual == [("a", 2, 1, 1.5), ("b", 1, round(1 / 3, 9), 0.5)]
    no_conversions = shop(web_sessions=[session(1)])
    assert collect_query_rows(spark, no_conversions, "markov_attribution") == [
        ("email", 1, None, None)
    ]
