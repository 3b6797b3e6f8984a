"""Media mix model of how ad spend and discounts contribute to each paid channel's revenue."""

import itertools

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickledger.functions.money import to_dollars
from clickledger.functions.rates import is_paid
from clickledger.operators.calendar import date_array, collect_date_range
from clickledger.operators.spend import spend_measures
from clickledger.operators.totals import union_and_sum, order_measures, session_measures
from clickledger.scratch import materialize

# Response curve search grid. Carry-over is the share of adstock retained the next day.
# Half-saturation is the spend that gives half the maximum effect, as a multiple of mean daily spend.
CARRY_OVERS = (0.0, 0.2, 0.4, 0.6, 0.8, 0.9)
HALF_SATURATIONS = (0.25, 0.5, 1.0, 2.0, 4.0)

HELD_OUT_FRACTION = 0.2
MIN_DAYS = 28

# Allow for multiple comparisons: the best fit in the grid is often two standard errors from zero
# by chance, but rarely three.
IDENTIFIED_Z = 3.0

_RESULT_SCHEMA = """channel string, days bigint, carry_over double, half_saturation_usd double,
    spend_usd double, revenue_usd double, base_revenue_usd double, media_revenue_usd double,
    media_stderr_usd double, discount_revenue_usd double, marginal_roas double,
    held_out_error double, misfit double, reason string"""


def media_mix_model(
    campaigns: DataFrame, sessions: DataFrame, orders: DataFrame
) -> DataFrame:
    """Decompose each paid channel's revenue into base, media and discount contributions.

    Daily revenue is modelled as ``demand * (base + effect * response + c * discount)``. Demand is
    that day's unpaid traffic, which captures trend, weekly seasonality and spikes. The response is
    spend after adstock and saturation. Its parameters are selected on the earlier days, and
    ``held_out_error`` is the relative error on the later ones. ``marginal_roas`` is the revenue
    from one additional dollar of spend.

    Returns one row per paid channel in the input. If its effect is not ``identified``, the response
    parameters and marginal ROAS are null and ``reason`` is ``no_spend``, ``no_clear_effect`` or
    ``too_few_days``. For ``too_few_days``, all estimates are null.
    """
    param_cols = ["carry_over", "half_saturation_usd"]
    rank_window = Window.partitionBy("channel").orderBy("misfit", *param_cols)
    return (
        _build_paid_series(campaigns, sessions, orders)
        .withColumn("carry_over", F.explode(F.lit(list(CARRY_OVERS))))
        .groupBy("channel", "carry_over")
        .applyInPandas(_fit_saturation_grid, _RESULT_SCHEMA)
        .withColumn("place", F.row_number().over(rank_window))
        .where("place = 1")
        .drop("place", "misfit")
        .withColumn("identified", F.isnull("reason"))
        .withColumns(
            {
                n: F.when(F.col("identified"), F.col(n))
                for n in (*param_cols, "marginal_roas")
            }
        )
        .withColumn("media_share", F.try_divide("media_revenue_usd", "revenue_usd"))
        .withColumn("media_roas", F.try_divide("media_revenue_usd", "spend_usd"))
    )


def _build_paid_series(
    campaigns: DataFrame, sessions: DataFrame, orders: DataFrame
) -> DataFrame:
    """Build a gap-filled daily series of demand, spend, mean discount and revenue per paid channel."""
    keys = ["report_date", "channel"]
    discount_points = (
        F.round(100 * F.col("discount_pct")).cast("long").alias("points_off")
    )
    measures = [
        session_measures(
            sessions.withColumnRenamed("session_date", keys[0]), *keys, discount_points
        ),
        order_measures(orders.withColumnRenamed("order_date", keys[0]), *keys),
        spend_measures(sessions, campaigns),
    ]
    daily = materialize(union_and_sum(measures, keys))
    date_range = collect_date_range(
        daily.where("sessions > 0 or orders > 0"), "report_date"
    )
    date_spine = F.explode(date_array(date_range)).alias("report_date")
    paid_channels = daily.where(is_paid()).select("channel").distinct()
    demand = F.sum(F.when(~is_paid(), F.col("sessions"))).over(
        Window.partitionBy("report_date")
    )
    return (
        union_and_sum(
            [
                daily,
                paid_channels.select("channel", date_spine, F.lit(1).alias("used")),
            ],
            keys,
        )
        .withColumn("demand", 1 + F.zeroifnull(demand))
        .withColumn(
            "discount", F.zeroifnull(F.try_divide("points_off", "sessions")) / 100
        )
        .where("used = 1")
        .select(*keys, "demand", "discount", to_dollars("spend"), to_dollars("revenue"))
    )


def _fit_saturation_grid(series: pd.DataFrame) -> pd.DataFrame:
    """Fit one model per half-saturation value for a single channel and carry-over rate."""
    series = series.sort_values("report_date")
    carry_over = series["carry_over"].iloc[0]
    spend = series["spend_usd"].clip(lower=0).to_numpy()
    adstock_iter = itertools.accumulate(
        spend, lambda acc, x: x + carry_over * (acc - x)
    )
    adstock = np.fromiter(adstock_iter, float)
    mean_spend = spend.mean() or 1.0
    fits = pd.DataFrame(
        _fit_response_model(series, adstock, mean_spend * factor)
        for factor in HALF_SATURATIONS
    )
    if len(series) < MIN_DAYS:
        fits, reason = fits * np.nan, "too_few_days"
    elif not spend.any():
        reason = "no_spend"
    else:
        is_significant = (
            fits["media_revenue_usd"].round(2) > IDENTIFIED_Z * fits["media_stderr_usd"]
        )
        reason = np.where(is_significant & (np.ptp(spend) > 0), None, "no_clear_effect")
    return fits.assign(
        reason=reason,
        channel=series["channel"].iloc[0],
        days=len(series),
        carry_over=carry_over,
        spend_usd=series["spend_usd"].sum().round(2),
        revenue_usd=series["revenue_usd"].sum().round(2),
    )


def _fit_response_model(
    series: pd.DataFrame, adstock: np.ndarray, half_saturation: float
) -> dict[str, float]:
    demand = series["demand"].to_numpy(float)
    revenue = series["revenue_usd"].to_numpy()
    response = adstock / (adstock + half_saturation)
    regressors = demand[:, None] * np.column_stack(
        [np.ones(len(series)), response, series["discount"]]
    )
    # Use weighted least squares, since revenue noise scales with the square root of traffic.
    design = regressors / np.sqrt(demand)[:, None]
    target = revenue / np.sqrt(demand)

    n_train = round(len(series) * (1 - HELD_OUT_FRACTION))
    residuals = revenue - regressors @ _solve_constrained_least_squares(
        design[:n_train], target[:n_train]
    )
    coefs = _solve_constrained_least_squares(design, target)
    base_revenue, media_revenue, discount_revenue = regressors.sum(axis=0) * coefs
    residual_variance = np.sum((target - design @ coefs) ** 2) / max(
        len(series) - len(coefs), 1
    )
    media_coef_stderr = np.sqrt(
        residual_variance * np.linalg.pinv(design.T @ design)[1, 1]
    )
    marginal_revenue = coefs[1] * demand @ (response * (1 - response))
    spend = series["spend_usd"].sum()
    held_out_revenue = np.abs(revenue[n_train:]).sum()
    return {
        "half_saturation_usd": half_saturation,
        "base_revenue_usd": base_revenue,
        "media_revenue_usd": media_revenue,
        "media_stderr_usd": regressors[:, 1].sum() * media_coef_stderr,
        "discount_revenue_usd": discount_revenue,
        "marginal_roas": marginal_revenue / spend if spend else np.nan,
        "held_out_error": (
            np.abs(residuals[n_train:]).sum() / held_out_revenue
            if held_out_revenue
            else np.nan
        ),
        "misfit": np.sum(residuals[:n_train] ** 2 / demand[:n_train]),
    }


def _solve_constrained_least_squares(
    design: np.ndarray, target: np.ndarray
) -> np.ndarray:
    """Fit base, media and discount coefficients, constraining the first two to be non-negative."""
    masks = [np.array([*mask, 1]) for mask in itertools.product((1, 0), repeat=2)]
    fits = [
        np.linalg.lstsq(design * mask, target, rcond=None)[0] * mask for mask in masks
    ]
    feasible_fits = [coefs for coefs in fits if coefs[:2].min() >= 0]
    return min(feasible_fits, key=lambda coefs: np.sum((target - design @ coefs) ** 2))
