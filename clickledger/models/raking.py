"""Monthly conversion rates adjusted for shifts in the traffic mix."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.operators.calendar import truncate_to_month
from clickledger.operators.totals import session_counts
from clickledger.scratch import materialize

DIMENSIONS = ("channel", "device", "country")
MAX_ITERATIONS = 25


def compute_raking_weights(
    sessions: DataFrame, iterations: int = MAX_ITERATIONS
) -> DataFrame:
    """Return monthly conversion rates reweighted to the overall channel, device and country mix.

    Uses iterative proportional fitting (raking). Sessions that match on all three dimensions get
    the same weight, so the fit runs on one cell per month and combination. ``effective_sessions``
    is the effective sample size, which shows how much precision is lost to weighting.
    """
    complete_sessions = sessions.dropna(subset=DIMENSIONS)
    cells = materialize(
        session_counts(
            complete_sessions, truncate_to_month("session_date"), *DIMENSIONS
        )
    )
    monthly_totals = cells.groupBy("month_start").agg(
        F.sum("sessions").alias("month_sessions")
    )
    total_sessions = cells.agg(F.sum("sessions")).first()[0]

    cell_targets = cells.join(F.broadcast(monthly_totals), "month_start")
    for dim in DIMENSIONS:
        shares = cells.groupBy(dim).agg(
            (F.sum("sessions") / total_sessions).alias("share")
        )
        target = F.col("share") * F.col("month_sessions")
        cell_targets = (
            cell_targets.join(shares, dim)
            .withColumn(f"{dim}_target", target)
            .drop("share")
        )

    count, weight = F.col("sessions"), F.col("weight")
    effective_sample_size = F.sum(count * weight) ** 2 / F.sum(count * weight * weight)
    return (
        _fit_cell_weights(cell_targets, iterations)
        .groupBy("month_start")
        .agg(
            F.sum(count).alias("sessions"),
            (F.sum("conversions") / F.sum(count)).alias("cvr"),
            (F.sum(F.col("conversions") * weight) / F.sum(count * weight)).alias(
                "adjusted_cvr"
            ),
            F.least(effective_sample_size, F.sum(count)).alias("effective_sessions"),
        )
    )


def _fit_cell_weights(cells: DataFrame, iterations: int) -> DataFrame:
    """Run all raking iterations for each month in a single task, using about 70 bytes per cell."""

    def rake_month(month_cells: pd.DataFrame) -> pd.DataFrame:
        month_cells = month_cells.sort_values(list(DIMENSIONS))
        category_codes = {dim: pd.factorize(month_cells[dim])[0] for dim in DIMENSIONS}
        weight = np.ones(len(month_cells))
        for dim in DIMENSIONS * iterations:
            marginals = np.bincount(
                category_codes[dim], month_cells["sessions"] * weight
            )
            weight *= (
                month_cells[f"{dim}_target"].to_numpy() / marginals[category_codes[dim]]
            )
        return month_cells[["month_start", "sessions", "conversions"]].assign(
            weight=weight
        )

    schema = "month_start date, sessions bigint, conversions bigint, weight double"
    hashed_cells = cells.withColumns({dim: F.xxhash64(dim) for dim in DIMENSIONS})
    return hashed_cells.groupBy("month_start").applyInPandas(rake_month, schema)
