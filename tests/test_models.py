"""Test models against brute-force references, known synthetic effects and holdout data."""

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from clickledger.errors import ConvergenceError
from clickledger.models import forecast, propensity, queries, segments
from clickledger.policy import PAID_CHANNELS
from clickledger.sources.tables import SESSIONS
from clickledger.sources.warehouse import Warehouse
from tests.shop import make_campaign, day, make_order, session, values


@pytest.fixture(params=["awkward", "sample"])
def folder(request, awkward, samples):
    return awkward.root if request.param == "awkward" else str(samples / "sf0.01")


def read_sessions(data_dir):
    return pd.read_parquet(f"{data_dir}/web_sessions.parquet")


def make_sessions_with_conversions(count, converted, **seen):
    return [session(0, converted=n < converted, **seen) for n in range(count)]


def log_likelihood(counts, strength):
    alpha = strength * counts.prior_cvr.iloc[0]
    beta = strength * (1 - counts.prior_cvr.iloc[0])

    def log_rising(start, steps):
        return math.lgamma(start + steps) - math.lgamma(start)

    pairs = zip(counts.sessions, counts.conversions)
    return sum(
        log_rising(alpha, c) + log_rising(beta, n - c) - log_rising(strength, n)
        for n, c in pairs
    )


def test_prior_strength_maximizes_likelihood(spark, folder):
    result = queries.campaign_cvr_shrinkage(spark, folder).toPandas().dropna()
    for _, counts in result[result.prior_cvr.between(0, 1, "neither")].groupby(
        "channel"
    ):
        (fitted_strength,) = set(counts.prior_strength)
        grid_max = max(log_likelihood(counts, k) for k in np.geomspace(1, 10_000, 2000))
        assert 1 <= fitted_strength <= 10_000
        assert log_likelihood(counts, fitted_strength) >= grid_max - 1e-7
    posterior_alpha = result.conversions + result.prior_strength * result.prior_cvr
    assert np.allclose(
        result.shrunk_cvr, posterior_alpha / (result.sessions + result.prior_strength)
    )


def test_prior_strength_edge_cases(spark, shop):
    counts = {
        "all or nothing": [(9, 9), (9, 0)],
        "alike": [(10, 5), (10, 5)],
        "never": [(5, 0)],
        "singles": [(1, 1), (1, 0)],
        "unvisited": [(0, 0)],
    }
    campaigns, sessions = [], []
    for channel, pairs in counts.items():
        for pair in pairs:
            campaigns.append(make_campaign(len(campaigns), channel=channel))
            sessions += make_sessions_with_conversions(
                *pair, campaign_id=campaigns[-1]["campaign_id"]
            )
    source = shop(campaigns=campaigns, web_sessions=sessions)
    result = queries.campaign_cvr_shrinkage(spark, source.root)
    strengths = dict(values(result, "channel", "prior_strength"))
    assert [strengths[channel] for channel in counts] == [
        1,
        10_000,
        10_000,
        10_000,
        None,
    ]


def solve_optimal_budgets(budget, revenue):
    """Compute reference budgets by bisection on the shadow price of the budget constraint."""
    low, high = 1e-12, 1e12
    for _ in range(200):
        mid = math.sqrt(low * high)
        spend = np.clip(
            mid * revenue.clip(lower=0) ** 2 / budget, budget / 2, 2 * budget
        )
        low, high = (mid, high) if spend.sum() <= budget.sum() else (low, mid)
    return spend


@pytest.mark.usefixtures("as_if_large")
def test_reallocation_matches_bisection(spark, folder):
    result = queries.budget_reallocation(spark, folder).toPandas()
    for _, group in result.groupby("channel"):
        expected = solve_optimal_budgets(group.budget_usd, group.revenue_usd)
        assert np.allclose(group.new_budget_usd, expected, 1e-9)
    projected = result.revenue_usd * np.sqrt(result.new_budget_usd / result.budget_usd)
    assert np.allclose(result.projected_revenue_usd, projected)


def test_reallocation_with_all_budgets_at_bounds(spark, shop):
    cases = [
        ("a", 0.1, 9e9),
        ("a", 0.2, 0.01),
        ("b", 1.0, 5.0),
        ("b", 90.0, -1.0),
        ("c", 4.0, 0.0),
    ]
    source = shop(
        campaigns=[
            make_campaign(n, channel=c, budget_usd=b)
            for n, (c, b, _) in enumerate(cases)
        ],
        web_orders=[
            make_order(n, campaign_id=f"CMP{n:04}", revenue_usd=r)
            for n, (_, _, r) in enumerate(cases)
        ],
    )
    actual = values(
        queries.budget_reallocation(spark, source.root), "campaign_id", "new_budget_usd"
    )
    assert [budget for _, budget in actual] == pytest.approx([0.2, 0.1, 2.0, 45.0, 2.0])


def assert_matches_per_session_raking(spark, data_dir):
    df = read_sessions(data_dir).dropna(subset=["device", "country"])
    expected = []
    for _, month_df in df.groupby(df.session_ts.dt.to_period("M")):
        weight = pd.Series(1.0, month_df.index)
        for column in ["channel", "device", "country"] * 25:
            target = month_df[column].map(
                df[column].value_counts(normalize=True)
            ) * len(month_df)
            weight *= target / weight.groupby(month_df[column]).transform("sum")
        adjusted_cvr = np.average(month_df.converted, weights=weight)
        effective_size = weight.sum() ** 2 / (weight**2).sum()
        expected.append(
            [len(month_df), month_df.converted.mean(), adjusted_cvr, effective_size]
        )
    actual = (
        queries.mix_raking(spark, data_dir)
        .toPandas()
        .set_index("month_start")
        .sort_index()
    )
    assert np.allclose(actual, expected, rtol=1e-9)


def test_raking_matches_per_session_reference(spark, folder):
    assert_matches_per_session_raking(spark, folder)


@pytest.mark.usefixtures("as_if_large")
def test_high_cardinality_raking_matches_per_session_reference(spark, shop):
    rand = random.Random(8).randrange
    rows = [
        session(
            n,
            rand(60),
            device=f"d{rand(400)}",
            country=f"c{rand(90)}",
            converted=not rand(5),
        )
        for n in range(6000)
    ]
    assert_matches_per_session_raking(spark, shop(web_sessions=rows).root)


def test_recovers_known_elasticity_and_optimal_discount(spark, shop):
    """With rates of ``base * (1 + 1.25 * d)``, the margin ``rate * (1 - d)`` peaks at d = 0.1."""
    sessions = make_sessions_with_conversions(200, 80) + make_sessions_with_conversions(
        200, 100, discount_pct=0.2
    )
    conversions = [row for row in sessions if row["converted"]]
    orders = [
        make_order(n, discount_pct=row["discount_pct"])
        for n, row in enumerate(conversions)
    ]
    data_dir = shop(web_sessions=sessions, web_orders=orders).root
    for fit in (queries.elasticity_regression, queries.product_elasticity):
        assert values(fit(spark, data_dir), "elasticity") == pytest.approx([-1.25])
    assert values(
        queries.best_discount(spark, data_dir).where("is_best"), "discount_pct"
    ) == [0.1]


def test_bootstrap_intervals_are_deterministic_and_match_normal_approximation(
    spark, shop
):
    tiers = {0.0: (900, 30), 0.05: (400, 29), 0.1: (9000, 900), 0.12: (30, 30)}
    rows = [
        row
        for pct, counts in tiers.items()
        for row in make_sessions_with_conversions(*counts, discount_pct=pct)
    ]
    data_dir = shop(
        web_sessions=rows
        + make_sessions_with_conversions(99, 50, channel="direct", discount_pct=0.1)
    ).root
    actual = sorted(queries.elasticity_bootstrap(spark, data_dir).collect())
    assert actual == sorted(queries.elasticity_bootstrap(spark, data_dir).collect())
    assert [row.discount_pct for row in actual] == [0.1, 0.12]
    for row in actual:
        ratio = row.conversions / row.sessions * 900 / 30
        half_width = 1.96 * math.sqrt(
            1 / row.conversions - 1 / row.sessions + 1 / 30 - 1 / 900
        )
        low, mid, high = (
            1 - ratio * np.exp([half_width, 0, -half_width])
        ) / row.discount_pct
        assert row.implied_elasticity == pytest.approx(mid)
        assert [row.ci_low, row.ci_high] == pytest.approx(
            [low, high], abs=0.2 * (high - low)
        )


def test_uplift_curves_are_monotonic_and_fit_high_volume_tiers(spark, folder):
    result = (
        queries.discount_uplift(spark, folder).toPandas().sort_values("discount_pct")
    )
    for _, curve in result.groupby(["channel", "device"]):
        rates = curve.predicted_cvr
        assert len(curve) == 6 and rates.between(0, 1).all()
        assert rates.is_monotonic_increasing or rates.is_monotonic_decreasing
        assert np.allclose(curve.uplift, rates - rates.iloc[0])
    high_volume = result[result.conversions >= 50]
    rate = high_volume.conversions / high_volume.sessions
    tolerance = 0.1 * rate + 4 * np.sqrt(rate * (1 - rate) / high_volume.sessions)
    assert ((high_volume.predicted_cvr - rate).abs() <= tolerance).all()


def test_uplift_extends_decreasing_trend_to_unobserved_tiers(spark, shop):
    rows = make_sessions_with_conversions(1000, 300) + make_sessions_with_conversions(
        1000, 100, discount_pct=0.2
    )
    curve = queries.discount_uplift(spark, shop(web_sessions=rows).root).orderBy(
        "discount_pct"
    )
    assert list(curve.toPandas().predicted_cvr) == pytest.approx(
        [0.3, 0.25, 0.2, 0.15, 0.1, 0.05]
    )


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_propensity_auc_and_calibration_on_holdout(spark, samples, size):
    scored = queries.conversion_propensity(spark, str(samples / size)).toPandas()
    positives = scored.converted.sum()
    negatives = (~scored.converted).sum()
    mean_rank = scored.probability.rank()[scored.converted].mean()
    auc = (mean_rank - (positives + 1) / 2) / negatives
    assert auc >= 0.75
    assert scored.probability.mean() == pytest.approx(scored.converted.mean(), rel=0.2)


def test_propensity_scores_edge_cases_without_holdout_label_leakage(awkward):
    sessions = awkward.working_copy("by-day", SESSIONS).read(SESSIONS)
    holdout = F.col("session_date") > day(10)
    flipped = sessions.withColumn("converted", F.col("converted") != holdout)
    scores, flipped_scores = (
        values(propensity.conversion_propensity(df), "session_id", "probability")
        for df in (sessions, flipped)
    )
    assert scores == flipped_scores
    assert [key for key, _ in scores] == sorted(
        set(values(sessions.where(holdout), "session_id"))
    )
    assert all(0 <= probability <= 1 for _, probability in scores)


def test_propensity_learns_rare_channels_and_large_values_with_many_countries(shop):
    high_cvr = [{"channel": "rare"}, {"discount_pct": 0.6}, {"pages_viewed": 60}]
    low_cvr = [{}, {"discount_pct": 0.3}, {"pages_viewed": 15}]
    rows = [
        row
        for n in range(200)
        for row in make_sessions_with_conversions(300, 15, country=f"country {n}")
    ]
    rows += [
        row
        for features in high_cvr
        for row in make_sessions_with_conversions(200, 100, **features)
    ]
    rows += [
        row
        for features in low_cvr
        for row in make_sessions_with_conversions(200, 10, **features)
    ]
    model = propensity.fit_propensity(shop(web_sessions=rows).read(SESSIONS))
    test_source = shop(
        web_sessions=[
            session(n, **features) for n, features in enumerate(high_cvr + low_cvr)
        ]
    )
    actual = values(
        model.score(test_source.read(SESSIONS)), "session_id", "probability"
    )
    assert [score for _, score in actual] == pytest.approx(
        [0.5] * 3 + [0.05] * 3, abs=0.05
    )


def test_segmentation_raises_when_not_converged(awkward, monkeypatch):
    monkeypatch.setattr(segments, "MOST_STEPS", 1)
    with pytest.raises(ConvergenceError):
        segments.assign_engagement_segments(awkward.read(SESSIONS))


def test_segments_are_compact_ordered_and_deterministic(spark, folder):
    sessions = Warehouse(spark, folder).read(SESSIONS)
    actual, repartitioned = (
        segments.assign_engagement_segments(df)
        .toPandas()
        .set_index("session_id")
        .sort_index()
        for df in (sessions, sessions.repartition(5))
    )
    assert actual.equals(repartitioned)
    unique_sessions = (
        read_sessions(folder).drop_duplicates().set_index("session_id").sort_index()
    )
    features = unique_sessions[["session_duration_s", "pages_viewed"]]
    assert actual.segment.notna().equals((features > 0).all(axis=1))

    labels = actual.segment.dropna()
    log_features = np.log(features[actual.segment.notna()])
    points = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = points.groupby(labels).mean()
    assert (
        list(centroids.index) == [1, 2, 3, 4]
        and centroids.session_duration_s.is_monotonic_increasing
    )
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) + 1 == labels) >= 0.98
    assert np.choose(labels.to_numpy(int) - 1, distances.T).sum() <= 0.4 * points.size


@pytest.mark.parametrize("durations", [[7], [7, 7, 9], [1000, 1001, 1002, 10**12]])
def test_small_inputs_get_one_segment_per_distinct_point(spark, shop, durations):
    rows = [
        session(n, session_duration_s=seconds) for n, seconds in enumerate(durations)
    ]
    profiles = queries.engagement_segment_profiles(spark, shop(web_sessions=rows).root)
    actual = [
        seconds for _, seconds in values(profiles, "segment", "typical_duration_s")
    ]
    assert actual == pytest.approx(sorted(set(durations)))


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_beats_seasonal_naive_baseline(spark, samples, size):
    result = queries.channel_forecast(spark, str(samples / size)).toPandas()
    errors = result[["forecast_sessions", "naive_sessions"]].sub(
        result.actual_sessions, axis=0
    )
    assert errors.abs().sum().is_monotonic_increasing


def test_forecast_fits_trend_and_seasonality_and_ignores_spikes_and_holdout(
    spark, shop
):
    def baseline(offset):
        return (20 + 2 * (offset // 7)) * (1 if offset % 7 < 2 else 2)

    traffic = {offset: baseline(offset) for offset in range(70)} | {45: 2000, 83: 5}
    rows = [
        row
        for offset, count in traffic.items()
        for row in make_sessions_with_conversions(count, 0, on=offset)
    ]
    source = shop(
        web_sessions=rows + [session(1, on=80, channel="new"), session(2, channel="")]
    )
    result = (
        queries.channel_forecast(spark, source.root)
        .toPandas()
        .sort_values("report_date")
    )
    assert result.channel.value_counts().to_dict() == {"email": 14, "": 14}
    assert (result.forecast_sessions >= 0).all()
    email = result[result.channel == "email"]
    assert list(email.actual_sessions) == [0] * 13 + [5]
    assert (
        list(email.naive_sessions) == [baseline(offset) for offset in range(63, 70)] * 2
    )
    assert list(email.forecast_sessions) == pytest.approx(
        [baseline(offset) for offset in range(70, 84)], 0.06
    )

    future_df = forecast.channel_forecast(source.read(SESSIONS), held_out_days=0)
    expected = {(day(n), None) for n in range(84, 98)}
    assert set(values(future_df, "report_date", "actual_sessions")) == expected


def test_forecast_uses_full_history(shop):
    def forecast_total(initial_sessions):
        counts = {
            offset: initial_sessions if offset < 35 else 20 for offset in range(150)
        }
        rows = [
            row
            for offset, count in counts.items()
            for row in make_sessions_with_conversions(count, 0, on=offset)
        ]
        result = forecast.channel_forecast(shop(web_sessions=rows).read(SESSIONS))
        return sum(values(result, "forecast_sessions"))

    assert forecast_total(20) == pytest.approx(14 * 20)
    assert forecast_total(5) > 14 * 20.5


def test_causal_impact_separates_campaign_effect_from_overall_trend(spark, shop):
    before = make_sessions_with_conversions(
        1000, 50, channel="direct"
    ) + make_sessions_with_conversions(1000, 100)
    during = (
        make_sessions_with_conversions(1000, 100, on=5, channel="direct")
        + make_sessions_with_conversions(
            500, 100, on=5, campaign_id="CMP0001", discount_pct=0.1
        )
        + make_sessions_with_conversions(
            500, 200, on=5, campaign_id="CMP0002", discount_pct=0.1
        )
        + make_sessions_with_conversions(50, 50, on=20, campaign_id="CMP0001")
    )
    campaigns = [
        make_campaign(1, 3),
        make_campaign(2, 3),
        make_campaign(3, 0),
        make_campaign(4, 3),
        make_campaign(5, 9, 3),
    ]
    source = shop(campaigns=campaigns, web_sessions=before + during)
    actual = sorted(queries.campaign_causal_impact(spark, source.root).collect())
    assert [row.extra_conversions for row in actual] == pytest.approx([0, 100, 0, 0])
    assert [row.baseline for row in actual] == [
        *["days_before"] * 2,
        "all_days",
        "days_before",
    ]
    assert [row.significant for row in actual] == [False, True, False, False]
    assert actual[0].ci_low < 0 < actual[0].ci_high


def test_causal_impact_counts_days_without_unpaid_traffic_and_flags_missing_baseline(
    spark, shop
):
    attribution = {"campaign_id": "CMP0001", "discount_pct": 0.1}
    rows = make_sessions_with_conversions(
        100, 10, channel="direct"
    ) + make_sessions_with_conversions(100, 10)
    rows += make_sessions_with_conversions(
        50, 10, **attribution
    ) + make_sessions_with_conversions(50, 40, on=1, **attribution)
    source = shop(
        campaigns=[make_campaign(1), make_campaign(2, channel="paid_social")],
        web_sessions=rows,
    )
    email, social = sorted(queries.campaign_causal_impact(spark, source.root).collect())
    assert (email.sessions, email.conversions, email.unmatched_sessions) == (
        100,
        50,
        50,
    )
    assert (email.extra_conversions, email.reason) == (pytest.approx(40), None)
    assert (social.extra_conversions, social.significant) == (None, None)
    assert social.reason == "no_baseline"


def make_shop_with_campaign_effect(shop, effect):
    """Return a source with 90 days of simulated email campaigns and their true media revenue."""
    rng = random.Random(5)
    adstock = None
    true_revenue = 0.0
    spend = [rng.choice([0.0, 0.0, 100.0, 300.0]) for _ in range(90)]
    campaigns, sessions, orders = [], [], []
    for offset, budget in enumerate(spend):
        adstock = budget if adstock is None else 0.6 * adstock + 0.4 * budget
        demand = rng.randint(40, 80)
        discount = rng.choice([0.0, 0.2])
        lift = demand * effect * adstock / (adstock + np.mean(spend))
        true_revenue += lift
        revenue = lift + demand * (10 + 25 * discount) + rng.gauss(0, 10)
        campaigns.append(make_campaign(offset, offset, offset, budget_usd=budget))
        sessions += make_sessions_with_conversions(
            demand, 0, on=offset, channel="direct"
        )
        sessions += make_sessions_with_conversions(
            1, 0, on=offset, discount_pct=discount
        )
        orders.append(make_order(offset, offset, revenue_usd=round(revenue, 2)))
    sessions += make_sessions_with_conversions(1, 0, channel="paid_social")
    return (
        shop(campaigns=campaigns, web_sessions=sessions, web_orders=orders),
        true_revenue,
    )


def test_media_mix_model_recovers_known_response(spark, shop):
    source, true_revenue = make_shop_with_campaign_effect(shop, effect=30)
    email, social = sorted(queries.media_mix_model(spark, source.root).collect())
    assert email.carry_over == 0.6 and email.held_out_error < 0.02
    assert email.media_revenue_usd == pytest.approx(true_revenue, rel=0.03)
    assert 0 < email.marginal_roas < email.media_roas
    assert (social.media_revenue_usd, social.media_roas, social.held_out_error) == (
        0,
        None,
        None,
    )
    assert (email.identified, social.reason) == (True, "no_spend")


def test_media_mix_model_omits_response_curve_when_spend_has_no_effect(spark, shop):
    email, _ = sorted(
        queries.media_mix_model(
            spark, make_shop_with_campaign_effect(shop, 0)[0].root
        ).collect()
    )
    assert (email.identified, email.reason) == (False, "no_clear_effect")
    assert (email.carry_over, email.half_saturation_usd, email.marginal_roas) == (
        None,
    ) * 3


@pytest.mark.parametrize("days", [1, 27])
def test_media_mix_model_reports_channel_totals_with_insufficient_history(
    spark, shop, days
):
    source = shop(
        campaigns=[
            make_campaign(n, 0, 0, channel=name) for n, name in enumerate(PAID_CHANNELS)
        ],
        web_sessions=[session(offset, offset) for offset in range(days)],
        web_orders=[
            make_order(n, channel=name) for n, name in enumerate(PAID_CHANNELS)
        ],
    )
    result = queries.media_mix_model(spark, source.root)
    actual = values(result, "spend_usd", "revenue_usd", "media_revenue_usd", "reason")
    assert actual == [(100.0, 24.5, None, "too_few_days")] * 3


def test_market_media_mix_recovers_each_response_and_ignores_demand_confounded_spend(
    spark, shop
):
    rng, rows, true_revenue = random.Random(9), [], {}
    for market, (carry_over, num_days) in enumerate(
        [(0.0, 300), (0.8, 300), (0.4, 20)]
    ):
        spend = [rng.choice([0.0, 0.0, 100.0, 400.0]) for _ in range(num_days)]
        adstock, true_revenue[market] = spend[0], 0.0
        for offset, email in enumerate(spend):
            adstock = carry_over * adstock + (1 - carry_over) * email
            lift = 900 * adstock / (adstock + np.mean(spend))
            demand = 2000 + 3 * offset + 500 * (offset % 7 == 0)
            discount = rng.choice([0.0, 0.2])
            revenue = (
                None
                if offset % 50 == 9
                else demand + 800 * discount + lift + rng.gauss(0, 10)
            )
            true_revenue[market] += lift if revenue else 0
            report = {
                "market_id": market,
                "report_date": day(offset),
                "discount_pct": discount,
            }
            report |= {
                "email_usd": email,
                "paid_search_usd": demand / 10 + rng.uniform(0, 300),
            }
            rows += [report | {"revenue_usd": 1.0}] * (offset % 9 == 0)
            rows.append(report | {"revenue_usd": revenue})
    source = shop(market_days=[row | {"row_id": n} for n, row in enumerate(rows)])
    result = (
        queries.market_media_mix(spark, source.root).toPandas().sort_values("market_id")
    )
    email, search, social = (group for _, group in result.groupby("channel"))
    assert list(email.carry_over[:2]) == [0.0, 0.8]
    assert list(email.media_revenue_usd[:2]) == pytest.approx(
        [true_revenue[0], true_revenue[1]], rel=0.03
    )
    assert list(search.reason) == ["no_clear_effect", "no_clear_effect", "too_few_days"]
    assert list(social.reason) == ["no_spend", "no_spend", "too_few_days"]
