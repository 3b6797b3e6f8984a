"""Media mix model of each paid channel's revenue contribution per regional market.

Markets are fitted independently in parallel. Each group has at most one row per day, so its size is
bounded by the date range.
"""

import itertools

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.models.media_mix import CARRY_OVERS, HALF_SATURATIONS, IDENTIFIED_Z
from clickledger.operators.ordering import first_per_key
from clickledger.policy import PAID_CHANNELS

MIN_DAYS = 56

_RESPONSE_PARAM_GRID = list(itertools.product(CARRY_OVERS, HALF_SATURATIONS))
_ESTIMATE_COLUMNS = [
    "media_revenue_usd",
    "media_stderr_usd",
    "carry_over",
    "half_saturation_usd",
]
_RESULT_SCHEMA = f"""market_id bigint, channel string, days bigint, spend_usd double, revenue_usd double,
    {", ".join(f"{name} double" for name in _ESTIMATE_COLUMNS)}, reason string"""


def market_media_mix(market_days: DataFrame) -> DataFrame:
    """Estimate the revenue attributable to spend, with one row per market and paid channel.

    Revenue is modelled as day-of-week effects, a trend, a discount effect and one response curve
    per channel (adstock followed by saturation). Reports are deduplicated to the latest per market
    and date. Null spend and refunds are treated as zero spend, and days with a null revenue or
    discount are excluded from the fit.

    If an effect is not ``identified``, its response parameters are null and ``reason`` is
    ``no_clear_effect``, ``no_spend`` or ``too_few_days``. For the last two, all estimates are null.
    """
    latest_reports = first_per_key(
        market_days, ["market_id", "report_date"], [F.desc("row_id")]
    )
    return (
        latest_reports.withColumn("day", F.unix_date("report_date"))
        .drop("report_date")
        .groupBy("market_id")
        .applyInPandas(_fit_market, _RESULT_SCHEMA)
        .withColumn("identified", F.isnull("reason"))
        .withColumn("media_roas", F.try_divide("media_revenue_usd", "spend_usd"))
    )


def _fit_market(reports: pd.DataFrame) -> pd.DataFrame:
    reports = reports.sort_values("day")
    is_complete = (
        reports[["revenue_usd", "discount_pct"]].notna().all(axis=1).to_numpy()
    )
    spends = {name: reports[f"{name}_usd"].fillna(0) for name in PAID_CHANNELS}
    result = pd.DataFrame(np.nan, list(spends), _ESTIMATE_COLUMNS).assign(
        market_id=reports["market_id"].iloc[0],
        channel=list(spends),
        days=is_complete.sum(),
        spend_usd=[spend.sum().round(2) for spend in spends.values()],
        revenue_usd=reports["revenue_usd"].sum().round(2),
        reason="no_spend" if is_complete.sum() >= MIN_DAYS else "too_few_days",
    )
    active_spends = {
        name: spend.clip(lower=0) for name, spend in spends.items() if spend.max() > 0
    }
    if is_complete.sum() < MIN_DAYS or not active_spends:
        return result

    days = reports["day"].to_numpy()
    train = reports[is_complete]
    controls = [
        np.eye(7)[train["day"] % 7],
        train["day"] - days.mean(),
        train["discount_pct"],
    ]
    responses = [
        _compute_responses(days, spend.to_numpy())[:, is_complete]
        for spend in active_spends.values()
    ]
    estimates = _estimate_channel_effects(
        np.column_stack(controls), responses, train["revenue_usd"].to_numpy()
    )
    for (name, spend), (grid_idx, revenue, stderr) in zip(
        active_spends.items(), estimates, strict=True
    ):
        carry_over, half_saturation = _RESPONSE_PARAM_GRID[grid_idx]
        is_significant = round(revenue, 2) > IDENTIFIED_Z * stderr
        params = (
            (carry_over, half_saturation * spend.mean())
            if is_significant
            else (np.nan, np.nan)
        )
        result.loc[name, _ESTIMATE_COLUMNS] = (revenue, stderr, *params)
        result.loc[name, "reason"] = None if is_significant else "no_clear_effect"
    return result


def _compute_responses(days: np.ndarray, spend: np.ndarray) -> np.ndarray:
    """Compute a channel's saturated adstock per reported day, with one row per grid point."""
    carry_overs, half_saturations = np.array(_RESPONSE_PARAM_GRID).T
    adstock = np.empty((len(days), len(_RESPONSE_PARAM_GRID)))
    adstock[0] = spend[0]
    for row, gap in enumerate(np.diff(days), 1):
        adstock[row] = (
            carry_overs**gap * adstock[row - 1] + (1 - carry_overs) * spend[row]
        )
    return (adstock / (adstock + half_saturations * spend.mean())).T


def _compute_residuals(values: np.ndarray, design: np.ndarray) -> np.ndarray:
    return values - design @ np.linalg.lstsq(design, values)[0]


def _estimate_channel_effects(
    controls: np.ndarray, responses: list[np.ndarray], revenue: np.ndarray
) -> list[tuple[int, float, float]]:
    """Return each channel's parameter grid index, attributed revenue and its standard error.

    Uses coordinate descent: select the best parameters for one channel at a time, holding the
    other channels' parameters fixed, until the selection repeats.
    """
    grid_indices, seen = [0] * len(responses), set()
    while tuple(grid_indices) not in seen:
        seen.add(tuple(grid_indices))
        estimates = []
        for channel, candidates in enumerate(responses):
            other_responses = [
                responses[n][idx] for n, idx in enumerate(grid_indices) if n != channel
            ]
            design = np.column_stack([controls, *other_responses])
            target = _compute_residuals(revenue, design)
            regressors = _compute_residuals(candidates.T, design)
            sum_squares = np.square(regressors).sum(axis=0) + 1e-12
            coefs = target @ regressors / sum_squares
            best_idx = grid_indices[channel] = int((coefs**2 * sum_squares).argmax())
            residuals = target - coefs[best_idx] * regressors[:, best_idx]
            residual_variance = (
                residuals @ residuals / (len(residuals) - design.shape[1] - 1)
            )
            exposure = candidates[best_idx].sum()
            stderr = exposure * np.sqrt(residual_variance / sum_squares[best_idx])
            estimates.append((best_idx, exposure * coefs[best_idx], stderr))
    return estimates
